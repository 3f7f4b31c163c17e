"""The link table: a catalog table of ``(father, child)`` page ids that may contain duplicates."""

from __future__ import annotations

import re
import uuid
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkloom.session import is_local
from linkloom.sources import files
from linkloom.sources.catalog import (
    describe_table,
    location_clause,
    passing_name,
    sql_string,
)
from linkloom.sources.schemas import LINKS_SCHEMA, create_empty_df
from linkloom.sources.scratch import shared_folder
from linkloom.sources.versioned import BatchId, ConcurrentRewriteError, VersionedTable

_HOME_PROPERTY = "linkloom.home"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class LinkTable:
    """A standard catalog table of links that any SQL client can query by name.

    The library stores the table's data and metadata under `home`, by default ``<table>_files`` in
    the database directory. The metadata tracks the data directory that the library last wrote, so
    a process without the catalog entry can recover it. Externally defined tables support reads and
    appends, regardless of their format, partitioning and bucketing.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        if not re.fullmatch(r"(\w+\.)?\w+", name, re.ASCII):
            raise ValueError(f"expected 'table' or 'database.table', got {name!r}")
        database, _, self._table = name.rpartition(".")
        self.spark = spark
        self._database = database or spark.catalog.currentDatabase()
        self.name = f"{self._database}.{self._table}"

    @classmethod
    def attach(cls, spark: SparkSession, name: str, location: str) -> LinkTable:
        """Register the table rooted at ``location`` in the catalog, creating it empty if new."""
        table = cls(spark, name)
        home = files.qualify_path(spark, location)
        if spark.catalog.tableExists(table.name) and table._recorded_home() != home:
            raise ValueError(f"the name {table.name} is taken by another table")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table._database}")
        table.home = home
        if not table.exists():
            table.replace(create_empty_df(spark, LINKS_SCHEMA))
        table.finish_appends()
        return table

    @cached_property
    def home(self) -> str:
        """The root directory for the table's data and the commit markers of its appends."""
        if recorded_home := self._recorded_home():
            return recorded_home
        details = dict(self.spark.sql(f"DESCRIBE DATABASE {self._database}").collect())
        # Database locations are reported URL-encoded, unlike table locations.
        folder = f"{unquote(details['Location'])}/{self._table.lower()}_files"
        if folder.startswith("file:") and not is_local(self.spark):
            if not folder.startswith(
                files.qualify_path(self.spark, shared_folder(self.spark)) + "/"
            ):
                raise ValueError(
                    f"executors cannot share {folder}; attach the table elsewhere"
                )
        return folder

    def exists(self) -> bool:
        """Return whether the table exists. Also syncs its catalog entry with `home`."""
        if not self.spark.catalog.databaseExists(self._database):
            return False
        if self._recorded_home() or not self.spark.catalog.tableExists(self.name):
            versioned_table = VersionedTable(self.spark, self.home)
            if not (latest_base := versioned_table.current().base):
                return False
            self._enter(versioned_table.locate(latest_base))
        return True

    def require(self) -> None:
        """Raise `ValueError` unless the table `exists`."""
        if not self.exists():
            raise ValueError(
                f"there is no link table {self.name}; rebuild, load or attach it"
            )

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows recently appended by other sessions."""
        self.require()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).select("father", "child")

    def replace(self, links: DataFrame) -> int:
        """Create or overwrite the table as plain Parquet and return the row count.

        The change is committed only after all rows are written, so ``links`` may be derived from
        the table itself and a failed run leaves the existing data intact. Consumers must be
        stopped first; the run fails if a concurrent append is detected.
        """
        size_before = self._bytes()

        def check_no_concurrent_writes() -> None:
            if self._bytes() != size_before:
                raise ConcurrentRewriteError(f"another job has written to {self.name}")

        versioned_table = VersionedTable(self.spark, self.home)
        row_count = versioned_table.replace(
            links.select("father", "child"), confirm=check_no_concurrent_writes
        )
        self._enter(versioned_table.locate(versioned_table.current().base))
        return row_count

    def append_once(self, links: DataFrame, batch: BatchId) -> None:
        """Append a micro-batch's links exactly once, even if the batch is retried.

        Columns are matched by name, and those missing from ``links`` are set to null. Spark stages
        the rows in the table's layout, and a commit marker in ``receipts`` records the winning
        attempt. Its files are then moved into the table; a retry moves only the remaining files.
        """
        label = f"{batch.stream}_{batch.number}"
        attempt_dir = files.ManagedFolder(self.spark, f"{self.home}/staged", label)
        if not files.exists(self.spark, self._receipt(label)):
            self._stage(links, attempt_dir.path)
            files.publish_json(self.spark, self._receipt(label), attempt_dir.name)
        self._finish(label)
        attempt_dir.remove()

    def finish_appends(self) -> None:
        """Complete appends that were interrupted after writing their commit marker."""
        for attempt_name in files.list_folder(self.spark, f"{self.home}/staged"):
            label, _, _ = attempt_name.rpartition("-")
            if files.exists(self.spark, self._receipt(label)):
                self._finish(label)

    def _receipt(self, label: str) -> str:
        return f"{self.home}/receipts/{label}.json"

    def _stage(self, links: DataFrame, path: str) -> None:
        aligned_cols = (
            (col(field.name) if field.name.lower() in links.columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in self.spark.table(self.name).schema
        )
        with passing_name(self.spark) as staging_table:
            location = location_clause(self.spark, path)
            self.spark.sql(f"CREATE TABLE {staging_table} LIKE {self.name} {location}")
            # Cluster by father for better compression. Spark still splits skewed partitions.
            links.hint("rebalance", "father").select(*aligned_cols).write.insertInto(
                staging_table
            )

    def _finish(self, label: str) -> None:
        staging_path = (
            f"{self.home}/staged/{files.read_json(self.spark, self._receipt(label))}"
        )
        self._move_in(staging_path, [])
        self.spark.catalog.refreshTable(self.name)

    def _move_in(self, folder: str, partition_spec: list[str]) -> None:
        """Move staged files into the table or partition, recursing into partition directories."""
        destination = None
        for name in files.list_folder(self.spark, folder):
            if "=" in name:
                column, value = map(unquote, name.split("="))
                literal = "NULL" if value == _NULL_PARTITION else sql_string(value)
                self._move_in(
                    f"{folder}/{name}", [*partition_spec, f"`{column}` = {literal}"]
                )
            else:
                destination = destination or self._location_of(partition_spec)
                files.move(self.spark, f"{folder}/{name}", f"{destination}/{name}")

    def _location_of(self, partition_spec: list[str]) -> str:
        clause = f"PARTITION ({', '.join(partition_spec)})" if partition_spec else ""
        if partition_spec:
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clause}")
        return describe_table(self.spark, f"{self.name} {clause}")["Location"]

    def _enter(self, path: str) -> None:
        """Create or update the catalog entry to point to a data directory under `home`.

        An externally defined table of the same name is renamed, as a drop could delete its data.
        """
        location = location_clause(self.spark, path)
        if self._recorded_home():
            if self._location_of([]) != files.qualify_path(self.spark, path):
                self.spark.sql(f"ALTER TABLE {self.name} SET {location}")
            return
        if self.spark.catalog.tableExists(self.name):
            backup_name = f"{self.name}_retired_{uuid.uuid4().hex[:8]}"
            self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {backup_name}")
        self.spark.sql(
            f"CREATE TABLE {self.name} ({LINKS_SCHEMA}) USING parquet {location} "
            f"TBLPROPERTIES ('{_HOME_PROPERTY}' = {sql_string(self.home)})"
        )

    def _recorded_home(self) -> str | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
            _HOME_PROPERTY
        )

    def _bytes(self) -> int | None:
        return (
            files.total_bytes(self.spark, self._location_of([]))
            if self.exists()
            else None
        )
