"""A merge-on-read document store with one current document per page id.

The store consists of a base snapshot and appended deltas, which are merged at read time. Write cost
is therefore proportional to the change, and a micro-batch never reads the store. The snapshot is
bucketed by id and the deltas are repartitioned to match, so reads never shuffle snapshot text.

A document's content and ranks are versioned independently. For each, the highest version wins,
regardless of the order in which writes are read. The metadata columns below track these versions.
All are null in an imported snapshot.

``content_version``
    The crawl that produced the content, plus a ``revision`` to break ties within that crawl. A
    redelivery has a lower revision than the first delivery; erasing or backfilling increments it.
``update_version``
    The equivalent version for the sequenced update that produced ``updated_rank``.
``rank_version``
    The time a ranking job wrote ``pagerank``. The more recently written of the two ranks wins.
``rank_reset_at``
    The time the content was written. An older rank reads as 0. If that write erased the content
    and the rank was reset, the document is treated as deleted.

Write times are commit versions by default, or event times in a time-ordered store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from linkloom.sources import files
from linkloom.sources.catalog import BucketSpec
from linkloom.sources.schemas import (
    CONTENT_COLUMNS,
    DOCUMENT_COLUMNS,
    DOCUMENTS_SCHEMA,
    create_empty_df,
)
from linkloom.sources.versioned import BatchId, TableSnapshot, VersionedTable

_CONTENT_VERSION_TYPE = "struct<arrival: bigint, seq: bigint, revision: bigint>"
_STORAGE_SCHEMA = (
    f"{DOCUMENTS_SCHEMA}, rank_reset_at bigint, content_version {_CONTENT_VERSION_TYPE}, "
    f"rank_version struct<written_at: bigint>, updated_rank double, update_version {_CONTENT_VERSION_TYPE}"
)

_VERSION_FIELD_BY_COLUMN = {
    **dict.fromkeys(
        [*CONTENT_COLUMNS, "rank_reset_at", "content_version"], "content_version"
    ),
    **dict.fromkeys(["pagerank", "rank_version"], "rank_version"),
    **dict.fromkeys(["updated_rank", "update_version"], "update_version"),
}

# Stored in data files in place of the commit version, which is not yet known at write time.
_COMMIT_TIME_PLACEHOLDER = 2**63 - 1


class DocumentStore:
    """A store of documents that are replaced by crawls and updated by ranking jobs.

    For each page, the crawl with the highest ``seq`` wins, regardless of write order. It resets the
    rank to 0 until a later rank is written. A *time-ordered* store uses event time (``arrived_at``
    and ``run_at``) for both of these orderings instead.

    Every write is atomic and returns the number of pages written.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.table = VersionedTable(
            spark, path, _STORAGE_SCHEMA, _merge_latest_writes, _with_commit_time
        )
        properties = self.table.current().properties
        if "time_ordered" not in properties:
            raise FileNotFoundError(f"there is no document store at {path}")
        self.time_ordered: bool = properties["time_ordered"]

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        snapshot: str | None = None,
        time_ordered: bool = False,
        in_place: bool = False,
    ) -> DocumentStore:
        """Create a store in an empty directory, optionally from a Parquet snapshot with unique ids.

        The snapshot is copied into buckets and never modified. A rarely updated store can read it
        ``in_place`` instead; its files must then be retained until the first `compact`.
        """
        if snapshot and not files.exists(spark, snapshot):
            raise FileNotFoundError(f"there is no snapshot at {snapshot}")
        table = VersionedTable(spark, path)
        if files.list_folder(spark, path) or not table.initialize(
            snapshot, time_ordered=time_ordered
        ):
            raise FileExistsError(f"{path} is not empty")
        store = cls(spark, path)
        if snapshot and not in_place:
            store.compact()
        return store

    @classmethod
    def open_or_create(
        cls, spark: SparkSession, path: str, time_ordered: bool = False
    ) -> DocumentStore:
        """Open the store at ``path``, creating an empty one if none exists."""
        try:
            return cls(spark, path)
        except FileNotFoundError:
            return cls.create(spark, path, time_ordered=time_ordered)

    def read(self) -> DataFrame:
        """Return the current documents."""
        return self.read_with_origin().select(*DOCUMENT_COLUMNS)

    def read_with_origin(self) -> DataFrame:
        """Return the documents with their crawl ``seq`` and ``last_writer`` (crawl, rank, none)."""
        updated_at = -col("update_version.revision")
        ranked_at = greatest("rank_version.written_at", updated_at)
        rank = when(ranked_at == updated_at, col("updated_rank")).otherwise(
            col("pagerank")
        )
        reset_at = col("rank_reset_at")
        was_reset = reset_at.isNotNull() & (ranked_at.isNull() | (ranked_at < reset_at))
        last_writer = when(was_reset, "crawl").when(ranked_at.isNotNull(), "rank")
        active_df = self._rows().where(isnotnull("url") | ~was_reset)
        return active_df.select(
            "id",
            *CONTENT_COLUMNS,
            when(was_reset, 0.0).otherwise(rank).alias("pagerank"),
            col("content_version.seq").alias("seq"),
            last_writer.otherwise("none").alias("last_writer"),
        )

    def replace_documents(
        self, records: DataFrame, batch: BatchId | None = None
    ) -> int:
        """Upsert whole documents from crawl records."""
        return self._write(self._crawl_writes(records), batch=batch)

    def upsert_ranks(self, ranks: DataFrame) -> int:
        """Upsert ``pagerank`` by ``id``, leaving the content unchanged.

        Unknown ids are inserted as stubs. Null and non-positive ranks are ignored. Among an id's
        ranks that have an ``update_seq``, the highest sequence number wins, even across calls.
        """
        return self._write(self._rank_writes(ranks))

    def apply(
        self, records: DataFrame, ranks: DataFrame, batch: BatchId | None = None
    ) -> int:
        """Apply `replace_documents` and `upsert_ranks` in a single commit."""
        return self._write(
            self._crawl_writes(records), self._rank_writes(ranks), batch=batch
        )

    def replace_with_ranks(self, ranks: DataFrame) -> int:
        """Upsert whole rows with only ``id`` and ``pagerank``, erasing any existing content."""
        positive_ranks = ranks.select("id", "pagerank").where(col("pagerank") > 0)
        return self._write(
            self._erasures(positive_ranks), self._rank_writes(positive_ranks)
        )

    def delete(self, ids: DataFrame) -> int:
        """Write tombstones for the given ids. The text stays in the data files until `compact`."""
        return self._write(self._erasures(ids))

    def refill_documents(self, records: DataFrame) -> int:
        """Backfill content: like `replace_documents`, but keep ranks and restore erased crawls."""
        incoming_df = _merge_latest_writes(
            self._in_stored_layout(self._crawl_writes(records))
        )
        crawl_version = col("new.content_version")
        version = when(
            isnull("old.url"), crawl_version.withField("revision", _next_revision())
        )
        reset_at = when(isnull("old.id"), col("new.rank_reset_at"))
        return self.table.append(
            incoming_df.alias("new")
            .join(self._rows().alias("old"), expr("new.id = old.id"), "left")
            .where(
                _is_newer(version.otherwise(crawl_version), col("old.content_version"))
            )
            .select(
                *(f"new.{name}" for name in ("id", *CONTENT_COLUMNS)),
                reset_at.otherwise(col("old.rank_reset_at")).alias("rank_reset_at"),
                version.otherwise(crawl_version).alias("content_version"),
            )
        )

    def compact(self) -> int:
        """Merge deltas into a new snapshot so reads are a plain scan. Allows concurrent writes."""
        version = self.table.current()
        size_bytes = sum(
            files.total_bytes(self.spark, self.table.locate(f)) for f in version.folders
        )
        buckets = BucketSpec.for_size(self.spark, "id", size_bytes)
        return self.table.replace(
            self._rows(version), derived_from=version, buckets=buckets
        )

    def _rows(self, version: TableSnapshot | None = None) -> DataFrame:
        """Return one merged row per id in the storage schema, including tombstones."""
        version = version or self.table.current()
        snapshot = self.table.scan_base(version)
        if not version.appended:
            return snapshot
        deltas = self.table.scan(version, list(version.appended))
        if version.buckets:
            deltas = BucketSpec(*version.buckets).deal(deltas)
        delta_is_newer = {
            version_col: _is_newer(col(f"new.{version_col}"), col(f"old.{version_col}"))
            for version_col in set(_VERSION_FIELD_BY_COLUMN.values())
        }
        latest_cols = (
            when(delta_is_newer[version_col], col(f"new.{name}"))
            .otherwise(col(f"old.{name}"))
            .alias(name)
            for name, version_col in _VERSION_FIELD_BY_COLUMN.items()
        )
        writes = _merge_latest_writes(deltas).alias("new")
        return (
            snapshot.alias("old").join(writes, "id", "full").select("id", *latest_cols)
        )

    def _crawl_writes(self, records: DataFrame) -> DataFrame:
        written_at = self._clock(col("arrived_at"))
        return records.select(
            "id",
            *CONTENT_COLUMNS,
            written_at.alias("rank_reset_at"),
            self._numbered("seq", written_at).alias("content_version"),
        )

    def _rank_writes(self, ranks: DataFrame) -> DataFrame:
        run_at = col("run_at") if "run_at" in ranks.columns else current_timestamp()
        positive_ranks = ranks.where(col("pagerank") > 0)
        if "update_seq" in ranks.columns:
            version = self._numbered("update_seq", self._clock(run_at)).alias(
                "update_version"
            )
            return positive_ranks.select(
                "id", col("pagerank").alias("updated_rank"), version
            )
        version = struct(self._clock(run_at).alias("written_at")).alias("rank_version")
        return positive_ranks.select("id", "pagerank", version)

    def _numbered(self, seq_col: str, written_at: Column) -> Column:
        return struct(
            (written_at if self.time_ordered else lit(0)).alias("arrival"),
            col(seq_col).alias("seq"),
            (-written_at).alias("revision"),
        )

    def _erasures(self, ids: DataFrame) -> DataFrame:
        stored_df = ids.select("id").join(self._rows().alias("old"), "id", "left")
        crawl_fields = ("old.content_version.arrival", "old.content_version.seq")
        return stored_df.select(
            "id",
            self._clock(current_timestamp()).alias("rank_reset_at"),
            struct(*crawl_fields, _next_revision().alias("revision")).alias(
                "content_version"
            ),
        )

    def _clock(self, event_time: Column) -> Column:
        return (
            unix_micros(event_time)
            if self.time_ordered
            else lit(_COMMIT_TIME_PLACEHOLDER)
        )

    def _in_stored_layout(self, *writes: DataFrame) -> DataFrame:
        combined_df = create_empty_df(self.spark, _STORAGE_SCHEMA)
        for write_df in writes:
            combined_df = combined_df.unionByName(write_df, allowMissingColumns=True)
        return combined_df

    def _write(self, *writes: DataFrame, batch: BatchId | None = None) -> int:
        return self.table.append(
            _merge_latest_writes(self._in_stored_layout(*writes)), batch
        )


def _merge_latest_writes(writes: DataFrame) -> DataFrame:
    """Keep each column's latest value per id. Separate aggregates allow column pruning."""
    latest_cols = (
        max_by(name, version_col).alias(name)
        for name, version_col in _VERSION_FIELD_BY_COLUMN.items()
    )
    return writes.groupBy("id").agg(*latest_cols)


def _with_commit_time(writes: DataFrame, commit: int) -> DataFrame:
    def resolve_placeholder(time_col: str, sign: int = 1) -> Column:
        return expr(
            f"if({time_col} = {sign * _COMMIT_TIME_PLACEHOLDER}, {sign * commit}, {time_col})"
        )

    def resolve_field(version_col: str, field: str, sign: int) -> Column:
        return col(version_col).withField(
            field, resolve_placeholder(f"{version_col}.{field}", sign)
        )

    return writes.withColumns(
        {
            "rank_reset_at": resolve_placeholder("rank_reset_at"),
            "content_version": resolve_field("content_version", "revision", -1),
            "update_version": resolve_field("update_version", "revision", -1),
            "rank_version": resolve_field("rank_version", "written_at", 1),
        }
    )


def _is_newer(new: Column, old: Column) -> Column:
    return coalesce(new > old, new.isNotNull())


def _next_revision() -> Column:
    return zeroifnull("old.content_version.revision") + 1
