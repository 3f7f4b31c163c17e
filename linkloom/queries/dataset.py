"""Access to a directory of input tables, with working copies for jobs that write."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkloom.sources import files, schemas
from linkloom.sources.catalog import location_clause
from linkloom.sources.document_store import DocumentStore
from linkloom.sources.link_table import LinkTable
from linkloom.sources.messages import read_messages
from linkloom.sources.scratch import scratch_folder

TABLES = {
    "crawl_messages": schemas.CRAWL_MESSAGES_SCHEMA,
    "document_store": schemas.DOCUMENTS_SCHEMA,
    "relationships": schemas.LINKS_SCHEMA,
    "link_lines": "line string",
    "rank_updates": schemas.RANK_UPDATES_SCHEMA,
    "message_repairs": schemas.MESSAGE_REPAIRS_SCHEMA,
    "host_labels": schemas.HOST_LABELS_SCHEMA,
    "start_pages": schemas.START_PAGES_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """The input `TABLES`, each stored as a ``<name>.parquet`` file or directory under ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read an input table."""
        if name == "crawl_messages":
            return read_messages(self.spark, self.path(name))
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def new_location(self, label: str) -> str:
        """Return a unique scratch path that is valid for the lifetime of the application."""
        return scratch_folder(self.spark, label).path

    def new_table_name(self) -> str:
        """Create a database at a `new_location` and return an unused, qualified table name in it."""
        database = f"linkloom_{uuid.uuid4().hex}"
        location = location_clause(self.spark, self.new_location("database"))
        self.spark.sql(f"CREATE DATABASE {database} {location}")
        return f"{database}.links"

    def working_store(self, time_ordered: bool = False) -> DocumentStore:
        """Create a store initialized with the input documents."""
        snapshot = self.path("document_store")
        return DocumentStore.create(
            self.spark, self.new_location("store"), snapshot, time_ordered
        )

    def given_store(self) -> str:
        """Return the path of a new store that reads the input documents in place, for read-only jobs."""
        path = self.new_location("store")
        snapshot = self.path("document_store")
        return DocumentStore.create(self.spark, path, snapshot, in_place=True).path

    def working_link_table(self, appendable: bool = False) -> LinkTable:
        """Create a catalog table of the input links, copying the data only if ``appendable``."""
        table = LinkTable(self.spark, self.new_table_name())
        if appendable:
            table.replace(self.read("relationships"))
        else:
            location = location_clause(self.spark, self.path("relationships"))
            self.spark.sql(
                f"CREATE TABLE {table.name} ({schemas.LINKS_SCHEMA}) USING parquet {location}"
            )
        return table

    def link_file(self) -> str:
        """Write the input link lines as text files and return their directory."""
        path = self.new_location("link-file")
        self.read("link_lines").write.text(path)
        return path

    def shard_folders(self) -> list[str]:
        """Write the input messages to one landing directory per shard and return the paths."""
        root = self.new_location("shards")
        messages_df = self.read("crawl_messages")
        messages_df.withColumn("of", messages_df.shard).write.partitionBy("of").parquet(
            root
        )
        return [f"{root}/{name}" for name in files.list_folder(self.spark, root)] or [
            root
        ]
