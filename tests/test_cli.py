"""Tests for the CLI, following the usage described in the README."""

from __future__ import annotations

import base64
import inspect
import json
import shlex

import pytest

from linkloom import cli
from tests import made_up
from tests.comparing import assert_rows
from tests.made_up import make_message, make_payload


@pytest.mark.parametrize("function", cli.COMMANDS)
def test_every_command_has_help_and_parses_options_by_annotated_type(function, capsys):
    parser = cli.build_parser()
    command = function.__name__.replace("_", "-")
    with pytest.raises(SystemExit, match="0"):
        parser.parse_args([command, "--help"])
    usage = capsys.readouterr().out.split("\n\n")[0]
    value_options = [
        token.lstrip("[")
        for token in usage.split()
        if "--" in token and "]" not in token
    ]
    args = parser.parse_args(
        [command, *(f"{option}=20240315" for option in value_options)]
    )
    for name, parameter in inspect.signature(function).parameters.items():
        expects_string = parameter.annotation in (
            "str",
            "str | None",
            "DataFrame",
            "LinkGraph",
        )
        assert isinstance(getattr(args, name, None), str) == expects_string


def test_end_to_end_from_ingest_to_best_pages(spark, table, tmp_path, capsys):
    def run_cli(command):
        cli.main(shlex.split(command.replace("~", str(tmp_path))))
        return capsys.readouterr().out

    crawls = [
        make_message(1, make_payload("a", ["b", "b"])),
        make_message(2, make_payload("b")),
    ]
    made_up.append_parquet_file(tmp_path / "in", "crawl_messages", crawls)
    run_cli(
        "ingest --source ~/in --store ~/store --progress ~/at --trigger 'until caught up'"
    )
    assert json.loads(run_cli(f"rebuild-links --store ~/store --table {table}")) == {
        "rows": 2
    }
    assert "|2|1|" in run_cli(f"count-links --table {table}").replace(" ", "")
    assert (
        json.loads(run_cli("rank-documents --store ~/store --tolerance 0.01"))["links"]
        == 2
    )
    run_cli("best-pages --store ~/store --places 1 --save-to ~/best")
    top_pages_df = spark.read.parquet(str(tmp_path / "best"))
    assert_rows(top_pages_df.select("url", "pagerank"), [("b", 0.2775)])


def test_ingest_from_json_files_into_an_attached_table(spark, table, tmp_path):
    (tmp_path / "in").mkdir()
    row = {"seq": 1, "payload": base64.b64encode(make_payload("a", ["b"])).decode()}
    (tmp_path / "in" / "first.json").write_text(json.dumps([row, row], indent=1))
    command = f"""--attach {table}=~/links ingest --table {table} --store ~/store --progress ~/at
        --source ~/in --source-format json --source-option multiLine=true
        --source-column 'arrived_at=now()' --trigger 'until caught up'"""
    cli.main(shlex.split(command.replace("~", str(tmp_path))))
    assert_rows(spark.table(table), [(made_up.page_id("a"), made_up.page_id("b"))])
