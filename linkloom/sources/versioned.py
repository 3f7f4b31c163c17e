"""Versioned Parquet tables with atomic commits, so a failed job never exposes partial output.

Every write goes to a new folder under ``data/``. It is committed when the next numbered file
under ``versions/`` references that folder. The same file records the last micro-batch committed by
each stream, so a batch that is replayed after a crash is skipped.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from linkloom.settings import table_codec
from linkloom.sources import files
from linkloom.sources.catalog import BucketSpec
from linkloom.sources.schemas import create_empty_df
from linkloom.sources.scratch import write_measured

# Number of appended folders in one generation that are compacted into one folder of the next.
# This keeps the folder count and write amplification logarithmic in the number of appends.
MERGE_FAN_IN = 16


class ConcurrentRewriteError(RuntimeError):
    """The write was not committed because another job rewrote the rows it was derived from."""


@dataclass(frozen=True)
class BatchId:
    """Identifies a stream's micro-batch across restarts."""

    stream: str
    number: int


@dataclass(frozen=True)
class TableSnapshot:
    """One table version: a base folder and the folders appended since, with their generations.

    ``commits`` maps each generation-0 folder to the version that committed it. ``buckets`` holds
    the bucket key and bucket count of the base, if it is bucketed.
    """

    number: int = 0
    base: str | None = None
    appended: dict[str, int] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)
    commits: dict[str, int] = field(default_factory=dict)
    buckets: tuple[str, int] | None = None

    @property
    def folders(self) -> list[str]:
        """All data folders in this snapshot."""
        return [*([self.base] if self.base else []), *self.appended]

    def holds(self, batch: BatchId | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch is not None and batch.number <= self.batches.get(batch.stream, -1)

    def plus(self, folder: str, generation: int) -> TableSnapshot:
        """Return a copy of this snapshot with ``folder`` appended."""
        appended = self.appended | {folder: generation}
        commits = (
            self.commits if generation else self.commits | {folder: self.number + 1}
        )
        return dataclasses.replace(self, appended=appended, commits=commits)

    def minus(self, folders: Collection[str]) -> TableSnapshot:
        """Return a copy without the given appended folders, raising if any is missing."""
        if missing := set(folders) - self.appended.keys():
            raise ConcurrentRewriteError(f"another job has rewritten {min(missing)}")
        remaining = {
            name: gen for name, gen in self.appended.items() if name not in folders
        }
        commits = {
            name: number for name, number in self.commits.items() if name in remaining
        }
        return dataclasses.replace(self, appended=remaining, commits=commits)


class VersionedTable:
    """A table with atomic, idempotent appends and overwrites.

    ``merge`` reduces appended rows to the table's content, for example to the latest row per
    key. It must preserve the schema and give the same result when applied to subsets first.

    A writer cannot know its commit version in advance. Rows that depend on it hold a placeholder,
    and ``stamp`` is called with those rows and their commit version at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        stamp: Callable[[DataFrame, int], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = schema
        self._merge = merge
        self._stamp = stamp
        self._known = TableSnapshot()

    def current(self) -> TableSnapshot:
        """Return the latest snapshot, using binary search as listing versions would not scale."""
        latest, step = self._known.number, 1
        while files.exists(self.spark, self._version_file(latest + step)):
            latest, step = latest + step, step * 2
        while step := step // 2:
            if files.exists(self.spark, self._version_file(latest + step)):
                latest += step
        if latest != self._known.number:
            self._known = TableSnapshot(
                **files.read_json(self.spark, self._version_file(latest))
            )
        return self._known

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later writes do not affect the returned DataFrame."""
        snapshot = self.current()
        return self._merge(self.scan(snapshot, snapshot.folders))

    def scan(self, snapshot: TableSnapshot, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of a snapshot without merging their rows."""
        if not folders and self._schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        if not folders:
            return create_empty_df(self.spark, self._schema)
        unstamped = [
            name for name in folders if self._stamp and name in snapshot.commits
        ]
        dfs = [
            self._stamp(self._load([name]), snapshot.commits[name])
            for name in unstamped
        ]
        if finalized := [name for name in folders if name not in unstamped]:
            dfs.append(self._load(finalized))
        return reduce(DataFrame.union, dfs)

    def scan_base(self, snapshot: TableSnapshot) -> DataFrame:
        """Read a snapshot's base. If it is bucketed, a join on the bucket key won't shuffle it."""
        if snapshot.buckets:
            path = self.locate(snapshot.base)
            return BucketSpec(*snapshot.buckets).read(self.spark, path, self._schema)
        return self.scan(snapshot, [snapshot.base] if snapshot.base else [])

    def locate(self, folder: str) -> str:
        """Return the full path of a folder referenced by a snapshot."""
        return folder if "/" in folder else f"{self.path}/data/{folder}"

    def initialize(self, base: str | None = None, **properties: Any) -> bool:
        """Create the table on top of the files at ``base``, which are never modified.

        Returns False, and does nothing, if the table already exists.
        """
        initial = TableSnapshot(
            1, base and files.qualify_path(self.spark, base), properties=properties
        )
        return self._publish(initial)

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> int:
        """Append rows unless ``batch`` is already committed. Returns the number of rows added."""
        if self.current().holds(batch):
            return 0
        folder, row_count = self._write(rows)
        if not row_count:
            folder.remove()
            return 0
        self._commit(lambda latest: latest.plus(folder.name, generation=0), batch)
        self._merge_small_folders()
        return row_count

    def replace(
        self,
        rows: DataFrame,
        derived_from: TableSnapshot | None = None,
        batch: BatchId | None = None,
        buckets: BucketSpec | None = None,
        confirm: Callable[[], None] = lambda: None,
    ) -> int:
        """Overwrite the table with ``rows``, preserving concurrent appends.

        Earlier appends that were compacted with concurrent ones are preserved too. A table that
        is appended to during an overwrite therefore needs a ``merge`` unaffected by duplicates.

        ``confirm`` is called after all rows are written, and can abort the commit by raising.
        """
        source_snapshot = derived_from or self.current()
        if source_snapshot.holds(batch):
            return 0
        folder, row_count = self._write(rows, buckets)
        confirm()

        def rebase(latest: TableSnapshot) -> TableSnapshot:
            if latest.base != source_snapshot.base:
                raise ConcurrentRewriteError(f"another job has replaced {self.path}")
            superseded = source_snapshot.appended.keys() & latest.appended.keys()
            return dataclasses.replace(
                latest.minus(superseded), base=folder.name, buckets=buckets
            )

        self._commit(rebase, batch)
        return row_count

    def _merge_small_folders(self, generation: int = 0) -> None:
        snapshot = self.current()
        to_compact = [
            name for name, gen in snapshot.appended.items() if gen == generation
        ]
        if len(to_compact) < MERGE_FAN_IN:
            return
        folder, _ = self._write(self._merge(self.scan(snapshot, to_compact)))
        try:
            self._commit(
                lambda latest: latest.minus(to_compact).plus(
                    folder.name, generation + 1
                )
            )
        except ConcurrentRewriteError:
            folder.remove()
        self._merge_small_folders(generation + 1)

    def _load(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.load(
            list(map(self.locate, folders)), "parquet", self._schema
        )

    def _write(
        self, rows: DataFrame, buckets: BucketSpec | None = None
    ) -> tuple[files.ManagedFolder, int]:
        folder = files.ManagedFolder(self.spark, f"{self.path}/data", "write")
        if buckets:
            return folder, buckets.write(rows, folder.path)
        codec = table_codec(self.spark)
        return folder, write_measured(rows, folder.path, "parquet", codec)["count"]

    def _commit(
        self,
        update: Callable[[TableSnapshot], TableSnapshot],
        batch: BatchId | None = None,
    ) -> None:
        """Commit an update to the latest snapshot, retrying if another writer commits first."""
        while not (latest := self.current()).holds(batch):
            batches = latest.batches | ({batch.stream: batch.number} if batch else {})
            updated = dataclasses.replace(
                update(latest), number=latest.number + 1, batches=batches
            )
            if self._publish(updated):
                return

    def _publish(self, snapshot: TableSnapshot) -> bool:
        version_path = self._version_file(snapshot.number)
        if published := files.publish_json(
            self.spark, version_path, dataclasses.asdict(snapshot)
        ):
            self._known = snapshot
        return published

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:012d}.json"


def read_result(spark: SparkSession, location: str) -> DataFrame:
    """Read a table that a job overwrites in full, such as page ranks or the version history."""
    table = VersionedTable(spark, location)
    if table.current().appended:
        raise ValueError(
            f"{location} has appended rows, which only its own reader can merge"
        )
    return table.read()


def list_unused(
    spark: SparkSession, location: str, min_age_hours: float = 48
) -> list[str]:
    """List the folders that a store, link table or result table no longer references.

    The library never deletes them. They are safe to delete once the table's current readers have
    finished. Recent folders are excluded because a job may still be writing them:
    ``min_age_hours`` must exceed the duration of the longest write.
    """
    table = VersionedTable(spark, location)
    data_folders = files.list_folder(spark, f"{table.path}/data")
    snapshot = table.current()
    if not snapshot.number:
        raise FileNotFoundError(f"no table has been written to {location}")
    unused = (
        table.locate(name) for name in data_folders if name not in snapshot.folders
    )
    return [
        path
        for path in unused
        if files.get_path_age(spark, path) >= timedelta(hours=min_age_hours)
    ]
