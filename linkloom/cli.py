"""Run a job, stream or report. See ``python -m linkloom COMMAND --help`` for usage.

Each command is a library function whose parameters become options and whose docstring becomes the
help text. To add one, register it in `COMMANDS` and describe any new options in `_OPTION_HELP`.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkloom.functions.times import parse_time
from linkloom.graph import cocitation, components, density, hits, reach, seeded
from linkloom.graph.link_graph import LinkGraph
from linkloom.learning import link_suggestions, page_changes, rank_estimates, spam_hosts
from linkloom.operators.links import child_lists
from linkloom.plans import (
    convergence,
    documents,
    end_to_end,
    index_export,
    links,
    ranking,
    repairs,
)
from linkloom.reports import (
    agreement,
    crawls,
    estimates,
    quality,
    ranks,
    search,
    sites,
    what_if,
)
from linkloom.session import build_session
from linkloom.sources import schemas
from linkloom.sources.link_file import read_lines
from linkloom.sources.link_table import LinkTable
from linkloom.sources.messages import read_messages
from linkloom.sources.streams import Feed
from linkloom.sources.versioned import list_unused, read_result
from linkloom.streaming import (
    discoveries,
    ingest,
    monitors,
    referrers,
    rerank,
    stale_overwrites,
)

COMMANDS: tuple[Callable[..., Any], ...] = (
    # Document store
    documents.create_store,
    documents.read_store,
    documents.compact_store,
    documents.backfill_store,
    documents.purge_spam,
    documents.prune_stubs,
    index_export.export_changes,
    index_export.read_changes,
    list_unused,
    # Ingestion
    ingest.ingest,
    ingest.read_rejected,
    ingest.waive_rejected,
    repairs.replay_repairs,
    ingest.merge_crawls_and_ranks,
    documents.validate_messages,
    documents.write_records,
    documents.write_history,
    documents.schedule_recrawls,
    # Link table
    links.rebuild_links,
    links.attach_links,
    links.resolve_links,
    links.count_links,
    links.compact_links,
    links.refresh_links,
    links.repair_links,
    links.load_links,
    links.export_links,
    links.number_pages,
    child_lists,
    # Ranking
    ranking.rank_documents,
    ranking.rank_link_table,
    ranking.rank_link_file,
    ranking.refresh_ranks,
    ranking.publish_all_ranks,
    ranking.apply_rank_updates,
    ranking.compare_jobs,
    ranking.job_totals,
    convergence.trace_ranking,
    convergence.read_trace,
    convergence.read_traced_ranks,
    end_to_end.ingest_and_rank,
    end_to_end.rebuild_and_rank,
    read_result,
    # Monitors
    monitors.track_shards,
    monitors.read_shards,
    monitors.track_health,
    monitors.read_health,
    monitors.track_bursts,
    monitors.read_bursts,
    monitors.track_visits,
    monitors.read_visits,
    discoveries.track_discoveries,
    discoveries.read_discoveries,
    stale_overwrites.track_stale_overwrites,
    stale_overwrites.read_stale_overwrites,
    referrers.track_referrers,
    referrers.read_referrers,
    rerank.track_ranks,
    rerank.read_ranks,
    # Reports
    search.best_pages,
    search.best_pages_per_host,
    search.best_pages_per_term,
    search.best_referrers,
    sites.site_summaries,
    sites.site_rank_flows,
    sites.site_links,
    sites.site_ranks,
    crawls.frontier,
    crawls.link_changes,
    ranks.percentiles,
    ranks.movers,
    ranks.residuals,
    agreement.run_agreement,
    what_if.ranks_without_spam,
    what_if.ranks_of_merged_variants,
    quality.document_problems,
    quality.url_variants,
    quality.orphans_and_dead_ends,
    quality.link_disagreements,
    quality.degree_histogram,
    estimates.link_table_sizes,
    estimates.dominant_targets,
    estimates.rank_quantiles,
    estimates.urls_seen,
    # Link graph
    cocitation.most_cocited,
    seeded.topic_scores,
    seeded.trust_scores,
    hits.hub_and_authority_scores,
    components.weak_components,
    components.strong_components,
    components.bow_tie,
    components.communities,
    density.dense_core,
    density.local_clustering,
    reach.click_depths,
    reach.supporter_counts,
    # Machine learning models
    rank_estimates.learn_ranks,
    rank_estimates.estimate_ranks,
    page_changes.learn_changes,
    page_changes.score_changes,
    spam_hosts.spam_scores,
    link_suggestions.suggest,
    link_suggestions.suggest_and_judge,
)


class _InputOption(NamedTuple):
    """The CLI option for an input dataset's location, and the reader that loads it."""

    option: str
    read: Callable[[SparkSession, str], DataFrame | LinkGraph]


def _parquet_reader(schema: str) -> Callable[[SparkSession, str], DataFrame]:
    return lambda spark, path: spark.read.schema(schema).parquet(path)


def _links(spark: SparkSession, table: str) -> DataFrame:
    return LinkTable(spark, table).read()


# Input dataset options, keyed by parameter name.
_INPUTS = {
    "documents": _InputOption("store", documents.read_store),
    "links": _InputOption("table", _links),
    "graph": _InputOption(
        "table", lambda spark, table: LinkGraph.from_links(_links(spark, table))
    ),
    "lines": _InputOption("text", read_lines),
    "messages": _InputOption("messages", read_messages),
    "updates": _InputOption("updates", _parquet_reader(schemas.RANK_UPDATES_SCHEMA)),
    "host_labels": _InputOption(
        "host_labels", _parquet_reader(schemas.HOST_LABELS_SCHEMA)
    ),
    "start_pages": _InputOption(
        "start_pages", _parquet_reader(schemas.START_PAGES_SCHEMA)
    ),
}

# argparse settings for non-string parameters, keyed by type annotation.
_ARGPARSE_KWARGS_BY_TYPE: dict[str, dict[str, Any]] = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "datetime": {"type": parse_time},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "str | Sequence[str] | None": {"nargs": "+"},
    "Source": {"nargs": "*"},
}

_OPTION_HELP = {
    "store": "folder of the document store",
    "table": "catalog name of the link table",
    "source": "folders into which files land, such as one per shard; none for a broker",
    "home": "folder in which the link table is kept",
    "indexed": "folder of the store that the search index holds",
    "repairs": "Parquet attempts at correcting quarantined messages",
    "progress": "folder in which the stream saves its position",
    "trigger": "interval of the micro-batches, or 'until caught up'",
    "messages": "Parquet archive of crawl messages",
    "text": "link text file, or a folder of them",
    "quarantine": "folder for the input that is rejected",
    "output": "folder for the result",
    "location": "folder of the store, link table or result table",
    "snapshot": "Parquet documents with unique ids",
    "updates": "Parquet rank updates",
    "host_labels": "Parquet verdicts on hosts",
    "start_pages": "Parquet list of the crawler's start urls",
    "run": "folder of the traced run",
    "model_path": "folder of the model",
    "start_at": "earliest, latest or an ISO time",
    "train_before": "ISO time at which the training data ends",
    "strict": "stop at an invalid message",
    "up_to_seq": "last stream position to waive",
    "time_ordered": "apply writes in the order of their own times",
    "erase_content": "replace whole documents by their id and rank",
    "tolerance": "smallest gain that a page still passes on",
    "accuracy": "largest relative error of any rank",
    "tolerated_drift": "relative change up to which a rank is not stale",
    "iterations": "how many iterations to run",
    "pause_after": "iterations after which to stop for now",
    "places": "how many of the best to keep",
    "percents": "which quantiles to estimate",
    "share": "part of all rows from which a target is reported",
    "block_size": "longest child list that is paired in one task",
    "min_messages": "fetches in one minute that make a burst",
    "min_neighbours": "neighbours that a page needs within the core",
    "min_age_hours": "age below which a folder is not listed",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("linkloom").setLevel(logging.INFO)
    spark = build_session(f"linkloom {args.command}")
    for table_name, table_path in args.attach:
        LinkTable.attach(spark, table_name, table_path)
    parameters = inspect.signature(args.function).parameters.values()
    result = args.function(
        *(_resolve_argument(parameter, args, spark) for parameter in parameters)
    )

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif not isinstance(result, DataFrame):
        print(json.dumps(result))
    elif args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per function in `COMMANDS`."""
    parser = argparse.ArgumentParser(
        "linkloom", description=_format_help(__doc__).splitlines()[0]
    )
    _add_key_value_option(
        parser, "--attach", "TABLE=HOME", "first attach the link table kept in a folder"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for function in COMMANDS:
        description = _format_help(function.__doc__)
        signature = inspect.signature(function)
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=function)
        for parameter in signature.parameters.values():
            if parameter.annotation != "SparkSession":
                _add_option(subparser, parameter)
        if signature.return_annotation == "DataFrame":
            subparser.add_argument(
                "--save-to", help="new Parquet folder; else some rows are shown"
            )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option = (
        _INPUTS[parameter.name].option
        if _is_data_parameter(parameter)
        else parameter.name
    )
    required = parameter.default is inspect.Parameter.empty
    help_suffix = "" if required else " (default: %(default)s)"
    parser.add_argument(
        "--" + option.replace("_", "-"),
        dest=parameter.name,
        required=required,
        default=None if required else parameter.default,
        help=_OPTION_HELP[option] + help_suffix,
        **_ARGPARSE_KWARGS_BY_TYPE.get(
            parameter.annotation, {"metavar": option.upper()}
        ),
    )
    if parameter.annotation == "Source":
        parser.add_argument(
            f"--{option}-format", default="parquet", help="(default: parquet)"
        )
        _add_key_value_option(
            parser,
            f"--{option}-option",
            "NAME=VALUE",
            "an option of that format's reader",
        )
        _add_key_value_option(
            parser, f"--{option}-column", "NAME=SQL", "a column that it names otherwise"
        )


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        key, _, value = text.partition("=")
        return key, value

    parser.add_argument(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
    )


def _resolve_argument(
    parameter: inspect.Parameter, args: argparse.Namespace, spark: SparkSession
) -> Any:
    if parameter.annotation == "SparkSession":
        return spark
    value = getattr(args, parameter.name)
    if parameter.annotation == "Source":
        source_format, options, columns = (
            getattr(args, f"{parameter.name}_{suffix}")
            for suffix in ("format", "option", "column")
        )
        paths = [{"path": path} for path in value] or [{}]
        return [
            Feed(source_format, path | dict(options), dict(columns)) for path in paths
        ]
    return (
        _INPUTS[parameter.name].read(spark, value)
        if _is_data_parameter(parameter)
        else value
    )


def _is_data_parameter(parameter: inspect.Parameter) -> bool:
    return parameter.annotation in ("DataFrame", "LinkGraph")


def _format_help(docstring: str | None) -> str:
    return inspect.cleandoc(docstring or "").replace("`", "")
