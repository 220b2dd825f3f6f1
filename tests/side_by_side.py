"""Run parametrized test cases concurrently, since each small Spark job leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_case(case)`` for each selected test using the calling module-scoped fixture; yield futures by case."""
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (case := item.callspec.params["case"]): pool.submit(run_case, case)
        for item in test_items
    }
    pool.shutdown(cancel_futures=True)
