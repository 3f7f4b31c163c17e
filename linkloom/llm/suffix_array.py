"""Build the suffix array and permuted longest common prefix (LCP) array of a shard.

Uses SA-IS induced sorting (Nong, Zhang and Chan, 2009) and the irreducible-value construction of the
permuted LCP array (Kärkkäinen, Manzini and Puglisi, 2009). A text is an array of non-negative
integers ending with the sentinel 0, which must not occur anywhere else.
"""

from __future__ import annotations

import numpy as np

from linkloom.llm.arrays import run_offsets, expand_runs

_EMPTY = -1

# Each iteration reads about this many 64-bit words, even when few suffix pairs remain to compare.
_WORDS_PER_STEP = 2**12


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.intp)
    text = text.astype(np.min_scalar_type(text.max()), copy=False)
    is_s_type = _is_s_type(text)
    is_lms = is_s_type & ~np.append(True, is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    _, initial_order = _induce_both(
        text, is_s_type, lms_positions[_stable_argsort(text[lms_positions])]
    )
    ranks = _rank_lms_substrings(
        text, lms_positions, initial_order.compress(is_lms.take(initial_order))
    )
    if ranks.max() + 1 < len(lms_positions):
        lms_order = build_suffix_array(ranks)
    else:
        lms_order = np.empty(len(lms_positions), np.intp)
        lms_order[ranks] = np.arange(len(lms_positions))

    suffixes = np.concatenate(_induce_both(text, is_s_type, lms_positions[lms_order]))
    return suffixes.take(_stable_argsort(text.take(suffixes)))


def compute_permuted_lcp(
    text: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each text position, return the previous suffix in sorted order and their LCP length.

    If both suffixes are preceded by the same symbol, the LCP is that of the previous text position
    minus one. Only the remaining (irreducible) positions are compared directly.
    """
    prev_suffix = np.empty_like(suffix_array)
    prev_suffix[suffix_array] = np.roll(suffix_array, 1)
    prev_symbol = np.roll(text, 1)
    irreducible = np.flatnonzero(prev_symbol != prev_symbol.take(prev_suffix))
    match_ends = np.arange(len(text))
    match_ends[irreducible] += _match_lengths(
        text, irreducible, prev_suffix[irreducible], len(text) - irreducible
    )
    return prev_suffix, np.maximum.accumulate(match_ends) - np.arange(len(text))


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols takes the type of its last suffix."""
    run_bounds = run_offsets(text)
    symbols = text[run_bounds[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(run_bounds))


def _induce_both(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L-type and S-type suffixes, each in the order induced by ``lms_positions``.

    The S-type pass mirrors the L-type pass. The sentinel suffix is never induced and sorts first.
    """
    l_order = _induce(text, ~is_s_type, lms_positions)
    induce_mask = np.append(is_s_type[:-1], False)
    leftmost_l = l_order.compress(np.roll(induce_mask, 1).take(l_order))
    s_order_desc = _induce(text.max() - text, induce_mask, leftmost_l[::-1])
    return l_order, np.append(s_order_desc, len(text) - 1)[::-1]


def _induce(text: np.ndarray, induce_mask: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Run one induced sorting pass, bucketing each suffix's predecessor if it is in ``induce_mask``.

    Each iteration processes all slots up to the next empty one, since nothing can be inserted
    between them. The rest of the bucket it stops in can then only come from runs of that bucket's
    own symbol, so it is filled in a single operation.
    """
    no_bucket = int(text.max()) + 1
    target_buckets = np.roll(
        np.where(induce_mask, text, np.min_scalar_type(no_bucket).type(no_bucket)), 1
    )
    induced_counts = np.bincount(target_buckets, minlength=no_bucket)[:no_bucket]
    seed_buckets = text.take(seeds)
    bucket_sizes = induced_counts + np.bincount(seed_buckets, minlength=no_bucket)
    heads = bucket_sizes.cumsum() - bucket_sizes
    ends = heads + induced_counts
    seed_slots = induced_counts.cumsum().take(seed_buckets) + np.arange(len(seeds))
    slots = np.full(bucket_sizes.sum(), _EMPTY)
    slots[seed_slots] = seeds
    run_starts = _find_long_run_starts(text)

    cursor, lookahead = 0, 1
    while cursor < len(slots):
        bucket = text[slots[cursor]]
        if heads[bucket] < ends[bucket]:
            run_suffixes = _expand_run_predecessors(
                text, run_starts, slots[cursor : heads[bucket]]
            )
            slots[heads[bucket] : ends[bucket]] = run_suffixes
            heads[bucket] = ends[bucket]
            target_buckets[run_suffixes + 1] = no_bucket
        batch = slots[cursor : max(cursor, ends[bucket]) + lookahead]
        batch = batch[: (batch == _EMPTY).argmax() or len(batch)]
        cursor = cursor + len(batch)
        lookahead = len(batch) + 1024

        buckets = target_buckets.take(batch)
        order = _stable_argsort(buckets)[: np.count_nonzero(buckets != no_bucket)]
        buckets = buckets.take(order)
        bounds = run_offsets(buckets)
        bucket_ids = buckets.take(bounds[:-1]).astype(np.intp)
        counts = bounds[1:] - bounds[:-1]
        target_slots = (heads[bucket_ids] - bounds[:-1]).repeat(counts) + np.arange(
            len(order)
        )
        slots[target_slots] = batch.take(order) - 1
        heads[bucket_ids] += counts
    slots[seed_slots] = _EMPTY
    return slots.compress(slots != _EMPTY)


def _find_long_run_starts(text: np.ndarray) -> np.ndarray:
    """Return the start position of each run of two or more equal symbols."""
    equals_next = text[:-1] == text[1:]
    return np.flatnonzero(equals_next & ~np.append(False, equals_next[:-1]))


def _expand_run_predecessors(
    text: np.ndarray, run_starts: np.ndarray, pending: np.ndarray
) -> np.ndarray:
    """Return the suffixes that precede the ``pending`` ones within their runs, in scan order.

    The order is breadth-first: all immediate predecessors, then their predecessors, and so on.
    """
    in_run = pending.compress(text.take(pending - 1) == text[pending[0]])
    run_indices, distances = expand_runs(
        in_run - run_starts[run_starts.searchsorted(in_run) - 1]
    )
    return (in_run[run_indices] - 1 - distances)[_stable_argsort(distances)]


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS (leftmost S-type) substring, in text order."""
    lms_index = np.empty(len(text), np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    sorted_indices = lms_index[sorted_lms]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[sorted_indices] + 1
    lcp = _match_lengths(text, sorted_lms[1:], sorted_lms[:-1], lengths[1:])
    differs = (lengths[1:] != lengths[:-1]) | (lcp < lengths[1:])
    ranks = np.empty(len(lms_positions), np.intp)
    ranks[sorted_indices] = np.append(0, differs.cumsum())
    return ranks


def _match_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, capped at the pair's limit."""
    symbols_per_word = 8 // text.itemsize
    symbol_bits = 8 * text.itemsize
    padded = np.pad(text, (0, symbols_per_word)).astype(
        text.dtype.newbyteorder("<"), copy=False
    )
    word_at = np.ndarray(len(text), "<u8", padded, strides=padded.strides).copy()

    lengths, pairs, num_compared = np.empty(len(left), np.intp), np.arange(len(left)), 0
    while len(pairs):
        shifts = (
            num_compared
            + symbols_per_word
            * np.arange(max(1, _WORDS_PER_STEP // len(pairs)))[:, None]
        )
        num_compared += symbols_per_word * len(shifts)
        diff_bits = word_at.take(left + shifts, mode="clip")
        diff_bits ^= word_at.take(right + shifts, mode="clip")
        equal_symbols = np.bitwise_count(~diff_bits & diff_bits - 1) // symbol_bits
        num_matched = np.where(
            diff_bits != 0, shifts + equal_symbols, num_compared
        ).min(axis=0)
        lengths[pairs] = np.minimum(num_matched, limits)
        active = np.flatnonzero((num_matched == num_compared) & (num_matched < limits))
        pairs, left, right, limits = (
            array.take(active) for array in (pairs, left, right, limits)
        )
    return lengths


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of ``keys``. NumPy's built-in one is only fast for keys up to 16 bits."""
    if keys.itemsize <= 2:
        return keys.argsort(kind="stable")
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 2**32 - 1
