"""Texts that are made up for the tests, and plain versions of what the operators compute."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.made_up import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id key size count row turn root spans document data rest site nodes address point offset "
    "stream name order start n_tokens class_id kept score toxic _salt"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text[, source]) plus conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, source string", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def generate_text(rng: random.Random, num_words: int) -> str:
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ré", "vo", "ßi", "du"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None, width: int = 5) -> Counter:
    words = split_words((text or "").lower())
    return Counter(
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    )


def find_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src].update(components[dst])
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
