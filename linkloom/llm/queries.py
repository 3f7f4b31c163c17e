"""Queries that run the corpus operators with production settings on a folder of tables.

The folder contains ``documents``, ``embeddings``, ``pages`` and ``labels`` as ``<name>.parquet``.
Queries that can be expressed in SQL have an equivalent DuckDB statement next to the function.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    when,
)

from linkloom.llm.embedding_dedup import CollisionSearch, similar_vector_groups
from linkloom.llm.minhash_dedup import near_duplicate_groups
from linkloom.llm.mixing import Source, mix_sources
from linkloom.llm.packing import pack_documents
from linkloom.llm.quality import fit_quality
from linkloom.llm.repeated_passages import (
    SubstringDedupConfig,
    remaining_bytes,
    with_repeated_spans,
)
from linkloom.llm.sessions import in_corpus_session
from linkloom.llm.style_tree import extract_main_text
from linkloom.llm.toxicity import ToxicityModel, fit_toxicity
from linkloom.llm.url_rules import (
    apply_url_rules,
    build_pattern_rules,
    build_site_rules,
)

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3

# Crawl policy rules as (host, path prefix, verdict).
SITE_POLICY = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# If no policy rule matches, block hosts whose name contains one of these words.
BLOCKED_HOST_WORDS = (
    "ads adult bets betting casino pills poker porn spam viagra xxx".split()
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return in_corpus_session(spark.read.parquet(f"{folder}/{name}.parquet"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links and group among same-label vectors at cosine similarity >= 0.93."""
    return similar_vector_groups(
        read_table(spark, folder, "embeddings"), CollisionSearch(0.93)
    )


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def rotating_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign weights to sources by cycling through 5, 2 and 1."""
    return dict(zip(sources, cycle((5, 2, 1))))


def mixture_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document in a corpus-sized mixture."""
    return mix_sources(read_table(spark, folder, "documents"), rotating_weights).usage()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return flatten_sequences(pack_documents(read_table(spark, folder, "documents")))


def flatten_sequences(sequences: DataFrame) -> DataFrame:
    """Add a ``padding`` count and flatten ``pieces`` into one array column per field."""
    return sequences.select(
        "sequence_id",
        "capacity",
        "n_tokens",
        (col("capacity") - col("n_tokens")).alias("padding"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.start").alias("starts"),
        col("pieces.n_tokens").alias("lengths"),
        col("pieces.text").alias("texts"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict with the matching policy ``rule`` or fallback ``pattern``."""
    policy = _create_literal_df(spark, SITE_POLICY).toDF("host", "path", "verdict")
    blocklist = [(f"|*^{word}^", "block") for word in BLOCKED_HOST_WORDS]
    patterns = build_pattern_rules(
        _create_literal_df(spark, blocklist).toDF("pattern", "verdict"), priority=0
    )
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    is_policy_match = col("priority") > 0
    return apply_url_rules(pages, build_site_rules(policy).union(patterns)).select(
        "page_id",
        "host",
        "path",
        when(is_policy_match, col("rule")).alias("rule"),
        "verdict",
        when(~is_policy_match, col("rule")).alias("pattern"),
    )


URL_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), policy(site, prefix, verdict) AS (VALUES {", ".join(map(repr, SITE_POLICY))}
), judged AS (
    SELECT page_id, host, path, site || prefix AS rule, verdict,
           list_max(list_intersect(regexp_extract_all(host, '[a-z0-9]+'), {BLOCKED_HOST_WORDS}))
               AS word
    FROM parts
    LEFT JOIN policy ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(verdict, if(word IS NULL, 'allow', 'block')) AS verdict,
       if(rule IS NULL, '|*^' || word || '^', NULL) AS pattern
FROM judged
"""


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a model on ``labels.toxic``, holding out a third of the labels."""
    train_labels = read_table(spark, folder, "labels").where(~_in_fold(1, of=3))
    return fit_toxicity(read_table(spark, folder, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    score = toxicity_model(spark, folder).score("text")
    return _predict_held_out(
        read_table(spark, folder, "documents"),
        _in_fold(1, of=3),
        score,
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a model trained on 80% of the positive labels and no negatives."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    trusted = read_table(spark, folder, "labels").where(
        ~held_out & (col("quality") == 1)
    )
    return _predict_held_out(
        docs, held_out, fit_quality(docs, trusted).score("text"), QUALITY_THRESHOLD
    )


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics for substring deduplication with a 400-byte minimum match."""
    docs_with_spans = with_repeated_spans(
        read_table(spark, folder, "documents"), SubstringDedupConfig(400)
    )
    text = col("document.text")
    zero = lit(0).cast("bigint")
    removed_bytes = aggregate(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return docs_with_spans.select(
        "document.doc_id",
        coalesce(octet_length(text), zero).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2(remaining_bytes(text, col("spans")), 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _create_literal_df(spark: SparkSession, rows: Sequence[Sequence[str]]) -> DataFrame:
    structs = (struct(*map(lit, row)) for row in rows)
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
