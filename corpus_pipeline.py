"""Convert raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last return the ``documents`` columns plus any additional input columns.

Null, empty and blank texts are deduplicated to a single row, which source mixing later drops.
Identical rows are also deduplicated. A row with a null id is never treated as a duplicate of
another, and a null source is treated as a separate source. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from linkloom.llm import queries
from linkloom.llm.minhash_dedup import drop_near_duplicates
from linkloom.llm.mixing import mix_sources
from linkloom.llm.packing import pack_documents
from linkloom.llm.repeated_passages import SubstringDedupConfig, drop_repeated_passages
from linkloom.llm.sessions import in_corpus_session
from linkloom.session import build_session
from linkloom.sources.scratch import save

# Minimum passage length for substring deduplication (roughly 50 words).
PASSAGE_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Keep empty texts."""
    toxicity_score = queries.toxicity_model(spark, sf_dir).score("text")
    return in_corpus_session(docs).where(toxicity_score < queries.TOXICITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all remaining duplicated passages and drop documents left empty as a result."""
    return drop_repeated_passages(docs, SubstringDedupConfig(PASSAGE_BYTES))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight. A document appears up to three times, in full or in part."""
    return mix_sources(docs, queries.rotating_weights).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words into sequences, each with its documents' ids and texts."""
    return queries.flatten_sequences(pack_documents(docs))


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_copies),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_result = None
    for _, stage in PIPELINE_STAGES:
        result = save(stage(spark, docs, sf_dir))
        if previous_result:
            previous_result.folder.remove()
        docs, previous_result = result.rows, result
    return docs


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args()
    with build_session("linkloom corpus pipeline") as spark:
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
