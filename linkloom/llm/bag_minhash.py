"""BagMinHash signatures (Ertl, 2018) for a chunk of shingle bags.

A shingle that occurs ``w`` times covers weight levels 1 to ``w``. Each (shingle, level) pair has a
rate-1 Poisson process determined only by that pair, and each of its points is assigned to a random
signature slot. A slot stores its earliest point. Two bags therefore match in a slot if and only if
the earliest point of their union belongs to both, which happens with probability equal to their
weighted Jaccard similarity.

To avoid iterating over every level, a range of levels is simulated as one process with the sum of
their rates. The range is bisected only while its next point could still update the signature.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from linkloom.llm.arrays import GOLDEN_RATIO_64, mix64, expand_runs
from linkloom.llm.words import Bags

# Times are integer ticks, so a point's time does not depend on summation order.
_TICKS_PER_UNIT = 2.0**44
_MAX_TICKS = np.iinfo(np.int64).max

# Number of points to sample per step when only a few processes remain active.
_POINTS_PER_STEP = 2**14


class _PoissonProcesses(NamedTuple):
    """Poisson processes over the weight levels ``(low, low + width]``, each with its next point.

    ``state`` is the RNG counter that is hashed to generate that point's random numbers.
    """

    owner: np.ndarray
    state: np.ndarray
    time: np.ndarray
    low: np.ndarray
    width: np.ndarray
    weight: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        return _PoissonProcesses(*(field[mask] for field in self))


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Return a signature matrix with one row of ``num_slots`` integers per bag."""
    signatures = np.full((len(bags.offsets) - 1, num_slots), _MAX_TICKS)
    state = mix64(bags.hashes)
    _run_single_levels(signatures, bags.owners, state, _sample_waiting_times(state, 1))

    ranges = _ranges_above_first_level(bags)
    while len(ranges.owner):
        can_update = ranges.time < signatures.max(axis=1)[ranges.owner]
        ranges = ranges.where(can_update & (ranges.low < ranges.weight))
        leaves = ranges.where(ranges.width == 1)
        _run_single_levels(signatures, leaves.owner, leaves.state, leaves.time)
        ranges = _split_ranges(ranges.where(ranges.width > 1))
    return signatures


def _ranges_above_first_level(bags: Bags) -> _PoissonProcesses:
    """Build the initial level ranges (1, 2], (2, 4], (4, 8], ... covering each shingle's weight."""
    repeated = np.flatnonzero(bags.counts > 1)
    _, num_ranges = np.frexp(bags.counts[repeated] - 1)
    run_idx, exponent = expand_runs(num_ranges)
    shingle, width = repeated[run_idx], 1 << exponent
    state = mix64(mix64(bags.hashes[shingle]) ^ width.view(np.uint64))
    time = _sample_waiting_times(state, width)
    return _PoissonProcesses(
        bags.owners[shingle], state, time, width, width, bags.counts[shingle]
    )


def _split_ranges(ranges: _PoissonProcesses) -> _PoissonProcesses:
    """Bisect each range; a random half keeps the next point and the other restarts at that time."""
    width = ranges.width // 2
    new_state = mix64(ranges.state ^ ranges.width.view(np.uint64))
    in_upper = (new_state >> 63).view(np.int64)
    continued = ranges._replace(low=ranges.low + in_upper * width, width=width)
    restarted = continued._replace(
        low=ranges.low + (1 - in_upper) * width,
        state=new_state,
        time=ranges.time + _sample_waiting_times(new_state, width),
    )
    return _PoissonProcesses(*map(np.concatenate, zip(continued, restarted)))


def _run_single_levels(
    signatures: np.ndarray, bag_idx: np.ndarray, state: np.ndarray, time: np.ndarray
) -> None:
    """Update ``signatures`` in place from rate-1 processes until none can lower a slot's value."""
    num_slots = signatures.shape[1]
    while len(bag_idx):
        num_points = min(max(1, _POINTS_PER_STEP // len(bag_idx)), num_slots)
        states = (
            state
            + np.arange(num_points + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
        )
        times = np.vstack([time, _sample_waiting_times(states[1:], 1)])
        for point in range(num_points):
            times[point + 1] += times[point]
        slot = ((mix64(~states[:-1]) >> 32) * np.uint64(num_slots) >> 32).view(np.int64)
        np.minimum.at(
            signatures.ravel(), (bag_idx * num_slots + slot).ravel(), times[:-1].ravel()
        )
        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag_idx])
        bag_idx = bag_idx[active]
        state = states[-1][active]
        time = times[-1][active]


def _sample_waiting_times(state: np.ndarray, rate: np.ndarray | int) -> np.ndarray:
    """Sample exponentially distributed waiting times, in ticks."""
    uniform = ((mix64(state) >> 11).view(np.int64) + 1) * 2.0**-53
    return (np.log(uniform) * (-_TICKS_PER_UNIT / rate)).astype(np.int64)
