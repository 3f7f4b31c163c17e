"""Message passing for the graph algorithms: join state to edges, then aggregate by target.

An algorithm defines a page's next state as aggregates over its `previous_value` and the messages
`sent` to it. This example finds the smallest label within three hops upstream of each page::

    with graph.along_links() as propagation:
        step = propagation.step(label=F.least(previous_value("label"), F.min(sent("label"))))
        labels = propagation.repeat(labels, step, num_steps=3).rows
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from linkloom.operators.skew import SALT_COLUMN, HotKeys
from linkloom.session import bind_to_session, clone_session
from linkloom.settings import LINKS_PER_TASK
from linkloom.sources.scratch import MaterializedResult, save

Step = Callable[[DataFrame], DataFrame]

# Number of steps chained into one job between checkpoints. A larger interval means fewer writes,
# but slower planning and more recomputation after an executor is lost.
CHECKPOINT_INTERVAL = 10

# Below this many edges, a task's startup overhead exceeds its run time.
MIN_TASK_LINKS = 20_000

_LOOP_SETTINGS = {
    # Preserve the partitioning of the cached edges in every step.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    # Keep chained steps cheap to plan, and let them share one generated class.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.selfJoinAutoResolveAmbiguity": "false",
    "spark.sql.execution.usePartitionEvaluator": "true",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.useIdInClassName": "false",
    # Key cardinality is too high for the small first-level hash map or for compression to help.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def previous_value(value: Column | str) -> Column:
    """Return a step aggregate for the page's own previous value; null if it had no state."""
    return F.max(when(col("home"), _column(value)))


def sent(value: Column | str) -> Column:
    """Return a sender or edge value as a message for the receiver to aggregate in a step."""
    return when(~col("home"), _column(value))


class Propagation:
    """Message passing over pre-partitioned edges, so each step shuffles only partial aggregates.

    ``edges`` has the keys ``src`` and ``dst`` and may have more columns; ``vertices`` and every
    state have one row per ``key``. The edges stay cached, partitioned and sorted by source, until
    the ``with`` block exits. Sources with too many edges for one task are salted. Hot targets need
    no special handling because sums and minima are combined map-side before the shuffle.

    Every page also gets a self-loop, flagged as ``home``, that carries its own state forward. Each
    step therefore reads the state once, and the query plan grows linearly with the number of steps.
    Any ``vertex_columns`` are stored on the self-loop and can be read with `previous_value`.
    """

    def __init__(
        self,
        edges: DataFrame,
        vertices: DataFrame,
        edge_count: int,
        largest: int | None = None,
        vertex_columns: Sequence[str] = (),
    ) -> None:
        self._caller = edges.sparkSession
        num_partitions = _choose_num_partitions(self._caller, edge_count)
        settings = _LOOP_SETTINGS | {
            "spark.sql.shuffle.partitions": str(num_partitions)
        }
        self._session = clone_session(self._caller, settings)
        self._hubs = HotKeys.find(
            edges, "src", largest, task_rows=edge_count // num_partitions
        )

        self_loops = vertices.selectExpr(
            "key AS src", "key AS dst", "true AS home", *vertex_columns
        )
        message_edges = edges.withColumn("home", lit(False))
        routes = bind_to_session(
            message_edges.unionByName(self_loops, allowMissingColumns=True),
            self._session,
        )
        partition_columns = ["src"]
        self._is_sender = col("key") == col("src")
        if self._hubs:
            routes = self._hubs.spread(routes, "src").withColumnRenamed(
                SALT_COLUMN, "piece"
            )
            partition_columns.append("piece")
            self._is_sender &= col(SALT_COLUMN) == col("piece")
        self._routes = routes.repartition(*partition_columns).sortWithinPartitions(
            *partition_columns
        )

    def __enter__(self) -> Self:
        self._routes.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._routes.unpersist()

    def deliveries(
        self, state: DataFrame, edge_filter: Column | None = None
    ) -> DataFrame:
        """Join each state row to its page's outgoing edges, applying ``edge_filter`` if given."""
        if state.sparkSession is not self._session:
            state = bind_to_session(state, self._session)
        if self._hubs:
            state = self._hubs.replicate(state, "key")
        join_condition = (
            self._is_sender if edge_filter is None else self._is_sender & edge_filter
        )
        return self._routes.join(state, join_condition)

    def step(self, senders: Column | None = None, **columns: Column) -> Step:
        """Build a step whose output ``columns`` aggregate `previous_value` and `sent` values.

        Only pages and edges that satisfy ``senders`` send messages. A page appears in the new state
        if it was in the previous one or received a message.
        """
        target = col("dst").alias("key")
        aggregates = [column.alias(name) for name, column in columns.items()]
        edge_filter = None if senders is None else col("home") | senders
        return (
            lambda state: self.deliveries(state, edge_filter)
            .groupBy(target)
            .agg(*aggregates)
        )

    def repeat(
        self, state: DataFrame, step: Step, num_steps: int, **metrics: Column
    ) -> MaterializedResult:
        """Run ``num_steps`` steps and return the materialized state with its ``metrics``."""
        checkpoint = self._run(
            state, step, min(num_steps, CHECKPOINT_INTERVAL), metrics
        )
        for completed in range(CHECKPOINT_INTERVAL, num_steps, CHECKPOINT_INTERVAL):
            batch_steps = min(num_steps - completed, CHECKPOINT_INTERVAL)
            previous = checkpoint
            checkpoint = self._run(checkpoint.rows, step, batch_steps, metrics)
            previous.folder.remove()
        return checkpoint

    def settle(
        self,
        state: DataFrame,
        step: Step,
        active: Column,
        on_checkpoint: Step = lambda state: state,
    ) -> DataFrame:
        """Iterate until no page is ``active``, applying ``on_checkpoint`` between batches of steps.

        Convergence is checked only at checkpoints, so a few extra steps may run. They must leave a
        converged state converged.
        """
        metrics = {"active": count_if(active)}
        checkpoint = self._run(state, step, CHECKPOINT_INTERVAL, metrics)
        while checkpoint.figures["active"]:
            previous = checkpoint
            checkpoint = self._run(
                on_checkpoint(checkpoint.rows), step, CHECKPOINT_INTERVAL, metrics
            )
            previous.folder.remove()
        return checkpoint.rows

    def _run(
        self, state: DataFrame, step: Step, num_steps: int, metrics: dict[str, Column]
    ) -> MaterializedResult:
        for _ in range(num_steps):
            state = step(state)
        return save(state, read_with=self._caller, **metrics)


def fits_one_task(spark: SparkSession, edge_count: int) -> bool:
    """Return whether the edges fit in one minimal task, so fewer would not speed up a step."""
    return edge_count <= min(MIN_TASK_LINKS, LINKS_PER_TASK.of(spark))


def _choose_num_partitions(spark: SparkSession, edge_count: int) -> int:
    parallelism = min(
        spark.sparkContext.defaultParallelism, edge_count // MIN_TASK_LINKS
    )
    return max(2, parallelism, math.ceil(edge_count / LINKS_PER_TASK.of(spark)))


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
