"""Tests for versioned tables, the link table, link files and scratch directories."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from linkloom.sources import files, scratch, versioned
from linkloom.sources.catalog import sql_string
from linkloom.sources.link_file import read_lines, write_lines
from linkloom.sources.link_table import LinkTable
from linkloom.sources.versioned import BatchId, ConcurrentRewriteError, VersionedTable
from tests import made_up
from tests.comparing import assert_rows


def links_of(spark, *edges):
    return made_up.make_df(spark, "relationships", map(tuple, edges))


def inject_failure(df):
    return df.where(raise_error("made up for the test").isNull())


def test_append_is_idempotent_per_stream_and_batch(spark, tmp_path):
    for i, batch_id in enumerate(
        [BatchId("a", 0), BatchId("a", 0), BatchId("b", 0), BatchId("a", 1)]
    ):
        VersionedTable(spark, str(tmp_path)).append(spark.range(i, i + 1), batch_id)
    assert_rows(VersionedTable(spark, str(tmp_path)).read(), [(0,), (2,), (3,)])


def test_old_snapshot_stays_readable_and_is_listed_as_unused(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    old_df = table.read()
    old_dir = table.locate(table.current().base)
    table.replace(old_df.select((col("id") + 1).alias("id")))
    assert_rows(old_df, [(0,)])
    assert_rows(versioned.read_result(spark, table.path), [(1,)])
    assert versioned.list_unused(spark, table.path) == []
    assert versioned.list_unused(spark, table.path, min_age_hours=0) == [old_dir]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    for write in (table.append, table.replace):
        with pytest.raises(PySparkException, match="made up"):
            write(inject_failure(spark.range(5)))
    assert_rows(table.read(), [(0,)])


def test_rewrite_preserves_concurrent_appends_but_fails_on_concurrent_rewrite(
    spark, tmp_path
):
    table, other_writer = (VersionedTable(spark, str(tmp_path)) for _ in range(2))
    table.append(spark.range(1))
    read_version = table.current()
    other_writer.append(spark.range(1, 2))
    table.replace(spark.range(2, 3), derived_from=read_version)
    with pytest.raises(ConcurrentRewriteError):
        other_writer.replace(spark.range(3, 4), derived_from=read_version)
    assert_rows(table.read(), [(1,), (2,)])


def test_small_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MERGE_FAN_IN", 2)
    table = VersionedTable(spark, str(tmp_path), merge=lambda df: df.distinct())
    for i in range(5):
        table.append(spark.range(i + 1))
    assert sorted(table.current().appended.values()) == [0, 2]
    assert_rows(table.read(), [(i,) for i in range(5)])


def test_link_table_supports_self_overwrite(spark, table):
    link_table = LinkTable(spark, table)
    link_table.replace(links_of(spark, "ab", "ab"))
    assert link_table.replace(link_table.read().distinct()) == 1
    with pytest.raises(PySparkException, match="made up"):
        link_table.replace(inject_failure(link_table.read()))
    assert_rows(spark.sql(f"SELECT * FROM {table}"), [("a", "b")])


def test_link_table_replace_fails_on_concurrent_append(spark, table, monkeypatch):
    link_table = LinkTable(spark, table)
    link_table.replace(links_of(spark, "ab"))

    def write_with_concurrent_append(*args):
        link_table.append_once(links_of(spark, "cd"), BatchId("stream", 0))
        return scratch.write_measured(*args)

    monkeypatch.setattr(
        "linkloom.sources.versioned.write_measured", write_with_concurrent_append
    )
    with pytest.raises(ConcurrentRewriteError):
        link_table.replace(link_table.read().distinct())
    assert_rows(link_table.read(), [("a", "b"), ("c", "d")])


def test_replace_backs_up_table_with_incompatible_layout(spark, table):
    spark.range(3).write.saveAsTable(table)
    LinkTable(spark, table).replace(links_of(spark, "ab"))
    (backup_table,) = spark.catalog.listTables(pattern=f"{table}_retired_*")
    assert spark.table(backup_table.name).count() == 3
    assert_rows(spark.table(table), [("a", "b")])


@pytest.mark.parametrize(
    "layout",
    [
        "parquet",
        "orc",
        "parquet CLUSTERED BY (father) INTO 8 BUCKETS",
        "json PARTITIONED BY (unknown, child)",
    ],
)
def test_retry_after_partial_append_writes_rows_exactly_once(
    spark, table, monkeypatch, layout
):
    spark.sql(
        f"CREATE TABLE {table} (Father string, unknown int, child string) USING {layout}"
    )
    link_table = LinkTable(spark, table)
    batch_id = BatchId("stream", 0)
    original_move = files.move
    links_df = links_of(spark, "ab", "ab", "c/", "e=").repartition(3)

    def move_then_fail(session, source, destination):
        moved = original_move(session, source, destination)
        if "/part-" in destination:
            raise OSError("made up for the test")
        return moved

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move", move_then_fail)
        link_table.append_once(links_df, batch_id)
    for _ in range(2):
        link_table.append_once(links_df, batch_id)
    assert_rows(link_table.read(), map(tuple, ["ab", "ab", "c/", "e="]))
    assert_rows(spark.sql(f"SELECT child FROM {table} WHERE father = 'c'"), [("/",)])


def test_link_table_recovers_from_missing_catalog_entry(spark, table, tmp_path):
    LinkTable(spark, table).replace(links_of(spark, "ab"))
    spark.sql(f"DROP TABLE {table}")
    assert_rows(LinkTable(spark, table).read(), [("a", "b")])
    with pytest.raises(ValueError, match="is taken"):
        LinkTable.attach(spark, table, str(tmp_path))


def test_attached_tables_share_location_and_survive_failed_replace(
    spark, table, tmp_path
):
    table_a, table_b = (
        LinkTable.attach(spark, f"{table}.{name}", str(tmp_path)) for name in "ab"
    )
    table_a.replace(links_of(spark, "ab"))
    with pytest.raises(PySparkException, match="made up"):
        table_a.replace(inject_failure(table_a.read()))
    assert_rows(table_b.read(), [("a", "b")])
    table_b.append_once(links_of(spark, "cd"), BatchId("stream", 0))
    assert (
        LinkTable.attach(spark, table, str(tmp_path)).read().count()
        == table_a.read().count()
        == 2
    )
    assert versioned.list_unused(spark, str(tmp_path), min_age_hours=0)


def test_rejects_local_warehouse_on_cluster(spark, table, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="cannot share"):
        LinkTable(spark, table).replace(links_of(spark, "ab"))


def test_link_files_stay_in_database_location_with_special_characters(
    spark, table, tmp_path
):
    database_dir = tmp_path / "it's 100%20 é"
    spark.sql(f"CREATE DATABASE {table} LOCATION {sql_string(str(database_dir))}")
    link_table = LinkTable(spark, f"{table}.links")
    link_table.replace(links_of(spark, "ab"))
    link_table.append_once(links_of(spark, "cd"), BatchId("stream", 0))
    assert_rows(link_table.read(), [("a", "b"), ("c", "d")])
    assert list(tmp_path.iterdir()) == [database_dir]


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="database.table"):
        LinkTable(spark, "links; DROP TABLE other")


def test_export_directory_contains_only_latest_successful_export(spark, tmp_path):
    export_dir = tmp_path / "export"
    for line in ("a\tb", "é\t😀"):
        write_lines(made_up.make_df(spark, "link_lines", [(line,)]), str(export_dir))
    with pytest.raises(PySparkException, match="made up"):
        write_lines(inject_failure(read_lines(spark, str(export_dir))), str(export_dir))
    assert_rows(spark.read.text(str(export_dir)), [("é\t😀",)])
    assert (
        b"".join(map(Path.read_bytes, export_dir.rglob("part-*"))) == "é\t😀\n".encode()
    )
    with pytest.raises(FileExistsError):
        write_lines(read_lines(spark, str(export_dir)), str(tmp_path))


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    outer_result = scratch.save(spark.range(3), total=F.sum("id"))
    with scratch.scratch_scope(spark):
        scoped_dir = Path(scratch.save(spark.range(1)).folder.path)
        assert scoped_dir.is_relative_to(spark.conf.get(scratch.CHECKPOINT_SETTING))
        assert scoped_dir.exists()
    assert not scoped_dir.exists()
    assert (
        outer_result.count,
        outer_result.figures["total"],
        outer_result.rows.count(),
    ) == (3, 3, 3)


def test_requires_shared_checkpoint_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.linkloom.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.shared_folder(spark)
