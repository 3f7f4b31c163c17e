"""Queries that build, clean and inspect the link table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull, lit, zeroifnull

from linkloom.operators.links import (
    ENDPOINT_COLUMNS,
    child_lists,
    count_copies,
    parse_lines,
)
from linkloom.operators.skew import HotKeys, skew_join
from linkloom.plans import links
from linkloom.queries.dataset import Dataset
from linkloom.queries.sql_parts import (
    CRAWLS_CTE,
    GRAPH_CTE,
    PARSED_LINES_CTE,
    distinct_links_sql,
    child_links_sql,
)
from linkloom.reports import quality
from linkloom.sources.link_file import read_lines
from linkloom.sources.link_table import LinkTable
from linkloom.sources.scratch import materialize
from linkloom.streaming.ingest import ingest
from linkloom.streaming.runner import TRIGGER_AVAILABLE_NOW


def rebuild_link_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the link table from the documents' child lists and return it."""
    data = Dataset(spark, folder)
    table_name = data.new_table_name()
    links.rebuild_links(spark, data.given_store(), table_name)
    return LinkTable(spark, table_name).read()


REBUILT_LINKS_SQL = f"FROM {child_links_sql('document_store')}"


def link_table_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the link table's total and distinct rows to measure duplication from appends."""
    return links.count_links(spark, Dataset(spark, folder).working_link_table().name)


LINK_TOTALS_SQL = """
SELECT (SELECT count(*) FROM relationships) AS total_rows, count(*) AS distinct_rows
FROM (SELECT DISTINCT father, child FROM relationships)"""


def attach_link_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return link table totals after each of three runs that share only its storage location."""
    data = Dataset(spark, folder)
    table_name = data.new_table_name()
    table_path = data.new_location("links")

    @contextmanager
    def attach_temporarily() -> Iterator[LinkTable]:
        yield LinkTable.attach(spark, table_name, table_path)
        spark.sql(f"DROP TABLE {table_name}")

    def append_crawled_links(table: LinkTable) -> None:
        paths = data.path("crawl_messages"), *map(
            data.new_location, ("store", "progress")
        )
        ingest(
            spark, *paths, table.name, trigger=TRIGGER_AVAILABLE_NOW
        ).awaitTermination()

    stage_writers = {
        "loaded": lambda table: table.replace(data.read("relationships")),
        "rebuilt": lambda table: links.rebuild_links(
            spark, data.given_store(), table.name
        ),
        "appended": append_crawled_links,
    }
    stage_totals = []
    for stage, write in stage_writers.items():
        with attach_temporarily() as table:
            write(table)
        with attach_temporarily() as table:
            totals_df = count_copies(table.read()).agg(
                lit(stage).alias("stage"),
                zeroifnull(F.sum("copies")).alias("total_rows"),
                count("*").alias("distinct_rows"),
                count_distinct("father").alias("fathers"),
            )
            stage_totals.append(materialize(totals_df))
    return reduce(DataFrame.union, stage_totals)


TOTALS_BY_STAGE_SQL = f"""WITH {CRAWLS_CTE},
loaded AS (FROM relationships), rebuilt AS (FROM {child_links_sql("document_store")}),
appended AS (FROM rebuilt UNION ALL FROM {child_links_sql("crawls")})
""" + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS total_rows,
    count(DISTINCT (father, child)) AS distinct_rows, count(DISTINCT father) AS fathers
FROM {stage}""" for stage in ("loaded", "rebuilt", "appended")
)


def resolve_relative_links(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the links in each page's latest crawl to absolute web URLs."""
    data = Dataset(spark, folder)
    table_name = data.new_table_name()
    quarantine_path = data.new_location("quarantine")
    return links.resolve_links(
        spark, data.path("crawl_messages"), table_name, quarantine_path
    )


def compact_link_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the link table without duplicates or null endpoints and return it."""
    table = Dataset(spark, folder).working_link_table()
    links.compact_links(spark, table.name)
    return table.read()


COMPACTED_LINKS_SQL = f"FROM {distinct_links_sql('relationships')}"


def refresh_recrawled_links(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh recrawled pages' links from their latest crawl and return the row count per link."""
    data = Dataset(spark, folder)
    table = data.working_link_table()
    recrawled_df = links.refresh_links(spark, data.path("crawl_messages"), table.name)
    links_df = table.read()
    flags_df = recrawled_df.withColumn("recrawled", lit(True))
    return skew_join(
        count_copies(links_df),
        flags_df,
        "father",
        "left",
        HotKeys.find(links_df, "father"),
    ).select(*ENDPOINT_COLUMNS, "copies", isnotnull("recrawled").alias("refreshed"))


REFRESHED_LINKS_SQL = f"""WITH {CRAWLS_CTE}
SELECT father, child, count(*) AS copies, true AS refreshed
FROM {child_links_sql("newest_crawls")} GROUP BY ALL
UNION ALL
SELECT father, child, count(*), false FROM relationships ANTI JOIN crawls ON father = id
WHERE father NOT NULL AND child NOT NULL GROUP BY ALL"""


def repair_link_table(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the link table with the store's non-null child lists and return it."""
    data = Dataset(spark, folder)
    table = data.working_link_table()
    links.repair_links(spark, data.given_store(), table.name)
    return table.read()


REPAIRED_LINKS_SQL = f"""FROM {child_links_sql("document_store")}
UNION ALL
FROM relationships ANTI JOIN document_store ON father = id AND children NOT NULL
WHERE father NOT NULL AND child NOT NULL"""


def load_link_file(spark: SparkSession, folder: str) -> DataFrame:
    """Load the link file into a table and return each distinct line's parse result and count."""
    data = Dataset(spark, folder)
    input_path = data.link_file()
    links.load_links(
        spark, input_path, data.new_table_name(), data.new_location("quarantine")
    )
    line_counts_df = (
        read_lines(spark, input_path).groupBy("line").agg(count("*").alias("copies"))
    )
    return parse_lines(line_counts_df).select(
        "line", "accepted", *ENDPOINT_COLUMNS, "copies"
    )


LINE_VERDICTS_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT *, count(*) AS copies FROM parsed_lines GROUP BY ALL"""


def export_link_file(spark: SparkSession, folder: str) -> DataFrame:
    """Export the link table as text and read back the exported lines."""
    data = Dataset(spark, folder)
    output_path = data.new_location("export")
    links.export_links(spark, data.working_link_table().name, output_path)
    return read_lines(spark, output_path)


EXPORTED_LINES_SQL = r"""
SELECT DISTINCT father || chr(9) || child AS line FROM relationships
WHERE regexp_full_match(father, '[^ \t\n\v\f\r]+')
    AND regexp_full_match(child, '[^ \t\n\v\f\r]+')"""


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source page's sorted adjacency list and out-degree."""
    return child_lists(Dataset(spark, folder).read("relationships"))


CHILD_LISTS_SQL = f"""
SELECT father, list(child ORDER BY child) AS children, count(*) AS out_degree
FROM {distinct_links_sql("relationships")} GROUP BY father"""


def vertex_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's numeric surrogate key, its degrees and whether it is in the store."""
    data = Dataset(spark, folder)
    output_path = data.new_location("graph")
    links.number_pages(
        spark, data.working_link_table().name, data.given_store(), output_path
    )
    return spark.read.parquet(f"{output_path}/vertices").withColumnRenamed(
        "key", "vertex_key"
    )


def reconcile_links_with_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return mismatches between the link table and the documents' child lists."""
    data = Dataset(spark, folder)
    return quality.link_disagreements(
        data.read("relationships"), data.read("document_store")
    )


LINK_DISAGREEMENTS_SQL = f"""
SELECT DISTINCT father, child, 'missing' AS status, 0::bigint AS table_rows
FROM {child_links_sql("document_store")} ANTI JOIN relationships USING (father, child)
UNION ALL
SELECT father, child,
    if(father IN (SELECT id FROM document_store WHERE children NOT NULL), 'stale', 'unverifiable'),
    count(*)
FROM relationships ANTI JOIN {child_links_sql("document_store")} USING (father, child)
WHERE father NOT NULL AND child NOT NULL GROUP BY father, child"""


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the in- and out-degree distributions, which show the graph's skew."""
    return quality.degree_histogram(Dataset(spark, folder).read("relationships"))


DEGREE_HISTOGRAM_SQL = f"""WITH {GRAPH_CTE}
SELECT direction, degree, count(*) AS pages,
    sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC) / (SELECT count(*) FROM pages)
        AS share_at_least
FROM (
    SELECT unnest(['in', 'out']) AS direction, unnest([in_degree, out_degree]) AS degree FROM pages
) GROUP BY direction, degree"""
