"""A resumable PageRank run that iterates to convergence and logs every iteration.

The run directory holds a snapshot of the input graph, plus a state and a small log file per iteration.
A state contains only the pages that received a contribution, with that ``delta``, so the many late
iterations shuffle and write very little. A page's rank is its initial rank plus its deltas in all states.
An iteration is committed once its log file references the state that it wrote.
"""

from __future__ import annotations

import math
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from linkloom.figures import log_metrics
from linkloom.graph.link_graph import LinkGraph
from linkloom.graph.pagerank import RESET_PROBABILITY, TOLERANCE, damped_contributions
from linkloom.graph.propagation import previous_value
from linkloom.sources import files
from linkloom.sources.link_table import LinkTable
from linkloom.sources.schemas import create_empty_df
from linkloom.sources.scratch import scratch_scope, write_measured

_TRACE_SCHEMA = "round_no bigint, senders bigint, links_used bigint, max_delta double, total_rank double"
_STATE_SCHEMA = "key bigint, delta double"


def trace_ranking(
    spark: SparkSession,
    table: str,
    run: str,
    tolerance: float = TOLERANCE,
    pause_after: int | None = None,
) -> DataFrame:
    """Run PageRank on the link table, checkpoint each iteration under ``run`` and return the log.

    If ``run`` holds an unfinished run, it resumes with its original links and tolerance.
    ``pause_after`` limits the number of additional iterations in this call.
    """
    if not files.exists(spark, f"{run}/run.json"):
        _initialize_run(spark, table, run, tolerance)
    graph, tolerance = _load_run(spark, run)
    entry = _read_last_log_entry(spark, run) or {
        "round_no": 0,
        "total_rank": 0.0,
        "waiting": graph.vertex_count if RESET_PROBABILITY > tolerance else 0,
    }
    max_iteration = math.inf if pause_after is None else entry["round_no"] + pause_after

    is_active = col("delta") > tolerance
    metric_exprs = {
        "senders": count_if(col("links_used") > 0),
        "links_used": F.sum("links_used"),
        "max_delta": F.max("delta"),
        "waiting": count_if(is_active),
    }
    with graph.along_links("out_degree") as links:
        step = links.step(
            delta=damped_contributions("delta"), links_used=previous_value("out_degree")
        )
        while entry["waiting"] and entry["round_no"] < max_iteration:
            state_dir = files.ManagedFolder(spark, run, "state")
            active_df = _load_state_after(entry, graph, run).where(is_active)
            # The first iteration includes every page, so the initial ranks are counted there.
            rank_increase = F.sum(
                col("delta") + (0.0 if entry["round_no"] else RESET_PROBABILITY)
            )
            metrics = write_measured(
                step(active_df), state_dir.path, gained=rank_increase, **metric_exprs
            )
            if not metrics["senders"]:
                # Only dangling pages (no outlinks) were active, so the run had already converged.
                state_dir.remove()
                break
            metrics["total_rank"] = entry["total_rank"] + metrics.pop("gained")
            entry = {
                "round_no": entry["round_no"] + 1,
                "state": state_dir.name,
                **metrics,
            }
            if not files.publish_json(
                spark, f"{run}/log/{entry['round_no']:06d}.json", entry
            ):
                raise RuntimeError(f"another job is working on the run at {run}")
            log_metrics("trace_ranking", **entry)
    return read_trace(spark, run)


def read_trace(spark: SparkSession, run: str) -> DataFrame:
    """Return one row per completed iteration of a traced run. Safe to call during the run."""
    if not files.list_folder(spark, f"{run}/log"):
        return create_empty_df(spark, _TRACE_SCHEMA)
    return spark.read.schema(_TRACE_SCHEMA).json(f"{run}/log")


def read_traced_ranks(spark: SparkSession, run: str) -> DataFrame:
    """Return each page's ``id`` and ``pagerank`` from a paused or completed traced run."""
    graph, _ = _load_run(spark, run)
    deltas_df = _initial_state(graph)
    if log_files := files.list_folder(spark, f"{run}/log"):
        entries = [files.read_json(spark, f"{run}/log/{name}") for name in log_files]
        deltas_df = deltas_df.union(_read_states(spark, run, entries))
    ranks_df = deltas_df.groupBy("key").agg(F.sum("delta").alias("pagerank"))
    return graph.with_ids(ranks_df).select("id", "pagerank")


def _initialize_run(
    spark: SparkSession, table: str, run: str, tolerance: float
) -> None:
    if tolerance <= 0:
        raise ValueError("the tolerance must be above 0")
    graph_dir = files.ManagedFolder(spark, run, "graph")
    with scratch_scope(spark):
        LinkGraph.from_links(LinkTable(spark, table).read()).write(graph_dir.path)
    files.publish_json(
        spark, f"{run}/run.json", {"graph": graph_dir.name, "tolerance": tolerance}
    )


def _load_run(spark: SparkSession, run: str) -> tuple[LinkGraph, float]:
    metadata = files.read_json(spark, f"{run}/run.json")
    return LinkGraph.read(spark, f"{run}/{metadata['graph']}"), metadata["tolerance"]


def _read_last_log_entry(spark: SparkSession, run: str) -> dict[str, Any]:
    log_files = files.list_folder(spark, f"{run}/log")
    return files.read_json(spark, f"{run}/log/{log_files[-1]}") if log_files else {}


def _load_state_after(entry: dict[str, Any], graph: LinkGraph, run: str) -> DataFrame:
    if "state" not in entry:
        return _initial_state(graph)
    return _read_states(graph.vertices.sparkSession, run, [entry])


def _initial_state(graph: LinkGraph) -> DataFrame:
    return graph.vertices.select("key", lit(RESET_PROBABILITY).alias("delta"))


def _read_states(
    spark: SparkSession, run: str, entries: list[dict[str, Any]]
) -> DataFrame:
    return spark.read.schema(_STATE_SCHEMA).parquet(
        *(f"{run}/{entry['state']}" for entry in entries)
    )
