"""Small numpy and Arrow helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa

# The step and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers."""
    mixed = values + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, and last where they end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of these lengths: each element's run and its place in that run."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - lengths_to_offsets(lengths)[run]


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of neighbours that are equal in all columns."""
    edge = np.ones(len(columns[0]) + 1, bool)
    edge[1:-1] = reduce(
        np.logical_or, [column[1:] != column[:-1] for column in columns]
    )
    return edge.nonzero()[0]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """One Arrow list per run of values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """One Arrow list per row of a matrix."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The matrix of one or more Arrow lists of equal length."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def rebatch(
    batches: Iterable[pa.RecordBatch], size: int, key: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Regroup a task's rows into batches of about ``size`` bytes.

    Neighbouring rows with the same value in the integer column ``key`` stay in one batch.
    """
    held: list[pa.RecordBatch] = []
    room = size
    for batch in batches:
        while len(batch):
            cut = min(len(batch), max(0, -(-room * len(batch) // batch.nbytes)))
            if key is not None:
                keys = batch[key].to_numpy()
                last = keys[cut - 1] if cut else held[-1][key][-1].as_py()
                cut += np.append(keys[cut:] != last, True).argmax()
            if cut:
                held.append(batch.slice(0, cut))
                room -= held[-1].nbytes
            batch = batch.slice(cut)
            if len(batch):
                yield pa.concat_batches(held)
                held, room = [], size
    if held:
        yield pa.concat_batches(held)
