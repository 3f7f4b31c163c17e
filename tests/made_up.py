"""Rows that are made up for the tests. No url, text or corrupted payload here is real."""

from __future__ import annotations

import hashlib
import json
import random
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from itertools import pairwise, permutations
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.queries.dataset import TABLES

Rows = Iterable[tuple | dict[str, Any]]

START_TIME = datetime(2024, 3, 10, tzinfo=UTC)
PORTAL_URL = "https://portal.test/"


def page_id(url: str) -> str:
    return hashlib.md5(url.encode()).hexdigest()


def make_payload(url: Any, urls: Any = (), **fields: Any) -> bytes:
    content = {
        "url": url,
        "title": "t",
        "document": "d",
        "documentType": "text/html",
        "urls": urls,
    }
    return json.dumps(content | fields).encode()


def make_message(seq: int, body: bytes, **columns: Any) -> dict[str, Any]:
    """Build a crawl message whose timestamps default to ``seq`` minutes after `START_TIME`."""
    time = START_TIME + timedelta(minutes=seq)
    row = {
        "seq": seq,
        "shard": "s0",
        "routing_key": "site",
        "sent_at": time,
        "arrived_at": time,
    }
    return row | {"payload": body} | columns


def document(url: str, urls: Sequence[str] = (), **columns: Any) -> dict[str, Any]:
    defaults = {
        "title": "t",
        "summary": "d...",
        "document_type": "text/html",
        "document_text": "d",
    }
    row = {
        "id": page_id(url),
        "url": url,
        "children": [*map(page_id, urls)],
        "pagerank": 1.0,
    }
    return defaults | row | columns


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table for a DDL schema or an input table name. Omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(TABLES.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_parquet_file(directory: Path, schema: str, rows: Rows) -> str:
    """Write the rows to a new Parquet file in ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows), directory / f"{uuid.uuid4().hex}.parquet"
    )
    return str(directory)


def write_tables(directory: Path, tables: Mapping[str, Rows]) -> Path:
    """Write every input table to ``directory``. Tables not in ``tables`` are written empty."""
    for name in TABLES:
        append_parquet_file(directory / f"{name}.parquet", name, tables.get(name, []))
    return directory


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate a small crawl dataset with hot keys of every kind and realistic bad records."""
    rng = random.Random(seed)
    urls = [f"http://site{i % 3 and i % 7}.test/{i}" for i in range(70)]
    urls += [
        PORTAL_URL,
        "HTTP://Portal.test",
        f"{PORTAL_URL}#top",
        f"{PORTAL_URL}?utm_source=x&",
        "",
        "/about",
    ]
    urls += [
        "://",
        "https://site1.test:8080?a=1&utm_x=2",
        "http://site1.test:8080?a=1",
        " é😀 ",
    ]
    messages = _generate_messages(rng, urls)
    return {
        "crawl_messages": messages,
        "document_store": _generate_documents(rng, urls),
        "relationships": _generate_links(rng, urls),
        "link_lines": _generate_lines(rng, urls),
        "rank_updates": _generate_rank_updates(rng, urls),
        "message_repairs": _generate_repairs(
            rng, urls, [row["seq"] for row in messages]
        ),
        "host_labels": [
            ("site0.test", False),
            ("site1.test", True),
            ("site2.test", None),
            ("site3.test", True),
            ("gone.test", True),
        ],
        "start_pages": [
            (PORTAL_URL, "news"),
            (PORTAL_URL, "news"),
            (PORTAL_URL, "News"),
            (urls[5], "news"),
            (urls[6], None),
            ("https://unlinked.test/", "sport"),
        ],
    }


def _generate_outlinks(rng: random.Random, url: str, urls: list[str]) -> list[str]:
    if url == PORTAL_URL:
        return rng.sample(urls, 70)
    return rng.choices(
        [*urls, url, *[PORTAL_URL] * 30, "https://new.test/"], k=rng.randrange(7)
    )


def _generate_messages(rng: random.Random, urls: list[str]) -> list[dict[str, Any]]:
    invalid_payloads = [
        b"",
        b"null",
        b"[1]",
        make_payload("x")[:-1],
        make_payload(7),
        make_payload("x", ["y", None]),
    ]
    invalid_payloads += [
        make_payload(None),
        make_payload("x") + b"{}",
        make_payload("x").replace(b'"', b"'"),
    ]
    texts = ["", "<p>a\tb</p>\r\n< >", "😀" * 160, "x" * 148 + "<p>"]
    rows = []
    for seq in rng.sample(range(-50, 10_000), 180):
        url = PORTAL_URL if rng.random() < 0.3 else rng.choice(urls[30:])
        links = rng.choice([[url, ""], _generate_outlinks(rng, url, urls)])
        body = make_payload(url, links, document=rng.choice(texts)).replace(
            b'"t"', b'"\xff t"'
        )
        offset_seconds = rng.choice([0, 10, 30, 60, 1800, 1860, 3660.000001])
        sent_at = START_TIME + timedelta(
            days=rng.choice([0, 5, 7, 14]), seconds=offset_seconds
        )
        rows.append(
            make_message(
                seq,
                rng.choice(invalid_payloads) if rng.random() < 0.15 else body,
                shard=rng.choice(["s0", "s0", "s/1", ""]),
                routing_key=rng.choice(
                    ["portal.test", "portal.test", "Portal.test", url]
                ),
                sent_at=None if rng.random() < 0.05 else sent_at,
                arrived_at=sent_at
                + timedelta(seconds=rng.choice([-5, 0, 0, 600, 601, 500_000])),
            )
        )
    rows += (
        rng.choices(rows, k=20)
        + [make_message(10_001, make_payload(PORTAL_URL, urls[:3]))] * 60
    )
    return rng.sample(rows, len(rows))


def _generate_documents(rng: random.Random, urls: list[str]) -> list[dict[str, Any]]:
    rows = [
        document(
            url,
            _generate_outlinks(rng, url, urls),
            title=rng.choice(
                [None, "", " Home home ", "ΟΔΟΣ 42", "İst_é home", "東京-home"]
            ),
            document_type=rng.choice(
                [None, "", "text/html", " Text/HTML ; charset=x", ";x"]
            ),
            pagerank=rng.choice([None, 0.0, -1.0, 0.15, 0.15, 0.15, 1e6, rng.random()]),
        )
        for url in urls[5:]
    ]
    return [
        *rows,
        {"id": page_id(urls[0]), "pagerank": 2.0},
        {"id": "", "children": [page_id(PORTAL_URL)]},
        document(urls[1], children=None),
        document(urls[2], children=[None, page_id(urls[2]), None]),
        document(urls[3], children=[None]),
        document(urls[40], id="wrongly keyed"),
    ]


def _generate_links(rng: random.Random, urls: list[str]) -> list[tuple]:
    rows = [
        (page_id(url), page_id(target))
        for url in urls
        for target in _generate_outlinks(rng, url, urls)
    ]
    rows += pairwise([page_id(PORTAL_URL), *(f"chain {i}" for i in range(24))])
    rows += permutations([f"farm {i}" for i in range(7)], 2)
    rows += [
        ("alone", "alone"),
        ("", "A"),
        ("A", "a"),
        (None, "a"),
        ("a", None),
        (None, None),
    ]
    rows += rng.choices(rows, k=100) + rows[:1] * 200
    return rng.sample(rows, len(rows))


def _generate_lines(rng: random.Random, urls: list[str]) -> list[tuple]:
    separators = [" ", "\t", " \t ", "\x0b", "\x0c", ",", "\u00a0"]
    lines = [
        page_id(url)
        + rng.choice(separators)
        + page_id(target)
        + rng.choice(["", " ", " third"])
        for url in urls
        for target in _generate_outlinks(rng, url, urls)
    ]
    lines += [
        "father child",
        "",
        " ",
        "a",
        "a ",
        f" {page_id(PORTAL_URL)} b",
        *["A A"] * 90,
    ]
    return [(line,) for line in lines]


def _generate_rank_updates(rng: random.Random, urls: list[str]) -> list[tuple]:
    ids = [*map(page_id, urls), "unstored", *[page_id(PORTAL_URL)] * 40]
    rows = [
        (
            seq,
            START_TIME + timedelta(days=rng.choice([0, 7, 14])),
            rng.choice(ids),
            rng.choice([None, 0.0, -2.0, 0.5, 0.5, rng.random(), rng.random()]),
        )
        for seq in rng.sample(range(5000), 250)
    ]
    return [
        *rows,
        *rows[:20],
        (6000, START_TIME + timedelta(days=17), "unstored", None),
    ]


def _generate_repairs(
    rng: random.Random, urls: list[str], message_seqs: list[int]
) -> list[tuple]:
    rows = []
    for repair_seq in rng.sample(range(5000), 400):
        url = rng.choice(urls)
        body = rng.choice(
            [
                b"{",
                *[
                    make_payload(
                        url, _generate_outlinks(rng, url, urls), title=str(repair_seq)
                    )
                ]
                * 3,
            ]
        )
        rows.append((repair_seq, rng.choice([*message_seqs, 99_999]), body))
    return [*rows, *rows[:40]]
