"""FracMinHash sketches of texts (Irber et al., 2022).

A sketch is the sorted array of a text's shingle hashes that fall in the lowest ``fraction`` of the
hash range, so every text samples the same random subset of all possible shingles. Sketches built
with the same fraction therefore support union and intersection like the shingle sets themselves,
and containment estimates are just as accurate when the two texts differ greatly in length.

A very short text may have no hash below the threshold and keeps its minimum hash instead.
Otherwise all such texts would have the same empty sketch and be mistaken for duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    avg,
    coalesce,
    explode,
    explode_outer,
    lit,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from linkloom.llm.arrays import list_array
from linkloom.llm.words import SHINGLE_BITS, Bags, make_chunked_udf, sanitize_text
from linkloom.operators.skew import skew_join
from linkloom.sources.scratch import materialize

DEFAULT_SAMPLE_FRACTION = 1 / 4


def build_sketch(
    text: Column | str,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    shingle_words: int = 5,
) -> Column:
    """Build the sketch of a text, ignoring case, whitespace and duplicate shingles.

    A text with fewer than ``shingle_words`` words is treated as a single shingle, and a null text
    is treated as empty, so a sketch always has at least one hash.
    """
    threshold = _hash_threshold(fraction)

    def compute_sketches(texts: pa.Array) -> pa.Array:
        bags = Bags.of(texts, shingle_words)
        is_sampled = bags.hashes < threshold
        is_sampled[bags.offsets[:-1]] = True
        sampled_indices = np.flatnonzero(is_sampled)
        return list_array(
            bags.hashes[sampled_indices].view(np.int64),
            sampled_indices.searchsorted(bags.offsets),
        )

    return make_chunked_udf(compute_sketches, "array<bigint>")(sanitize_text(text))


def downsample_sketch(sketch: Column, fraction: float) -> Column:
    """Downsample a sketch, giving the same result as building it with the smaller ``fraction``."""
    return F.filter(
        sketch, lambda value, index: (value < _hash_threshold(fraction)) | (index == 0)
    )


def union_sketches(
    left: Column, right: Column, fraction: float = DEFAULT_SAMPLE_FRACTION
) -> Column:
    """Return the sketch of the union of two shingle sets. Both inputs must use at least ``fraction``."""
    return downsample_sketch(sort_array(array_union(left, right)), fraction)


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    A text with no hash below the threshold only matches texts with the same minimum hash.
    An empty array is contained only in another empty array.
    """
    overlap_ratio = try_divide(size(array_intersect(query, reference)), size(query))
    return coalesce(overlap_ratio, (size(reference) == 0).cast("double"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Return 1 if both sketches are empty."""
    union_size = size(array_union(left, right))
    return when(union_size == 0, 1.0).otherwise(
        (size(left) + size(right) - union_size) / union_size
    )


def format_sketch(sketch: Column) -> Column:
    """Format a sketch as comma-separated hexadecimal values."""
    return array_join(transform(sketch, F.hex), ",")


def build_collection_sketch(df: DataFrame, sketch: Column) -> DataFrame:
    """Union the sketches of all rows. The result grows with the input, so it has one row per ``hash``."""
    return df.select(explode(sketch).alias("hash")).distinct()


def containment_in_collection(
    docs: DataFrame, sketch: Column, collection: DataFrame
) -> DataFrame:
    """Return each ``doc_id`` with its ``containment`` in a sketch from `build_collection_sketch`.

    Rows with the same ID are aggregated together, as are all rows with a null ID.
    """
    doc_hashes = materialize(docs.select("doc_id", explode_outer(sketch).alias("hash")))
    joined = skew_join(
        doc_hashes, collection.withColumn("known", lit(1)), "hash", "left"
    )
    return joined.groupBy("doc_id").agg(avg(zeroifnull("known")).alias("containment"))


def _hash_threshold(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    return int(fraction * 2**SHINGLE_BITS)
