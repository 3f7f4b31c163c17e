"""Precompute a module's test cases concurrently. On small tables one job leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

MAX_CONCURRENT_JOBS = 4


@contextmanager
def computed_ahead(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``run(**params)`` for the module's selected tests and yield the futures by node ID."""
    tests = [test for test in request.session.items if test.module is request.module]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        yield {test.nodeid: pool.submit(run, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)
