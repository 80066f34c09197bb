"""Run a check on many queries concurrently, since a single query on tiny tables leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

MAX_CONCURRENT_QUERIES = 6


def run_checks_in_background(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    check: Callable[[SparkSession, str], None],
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` for the ``name`` parameter of each selected test that uses the calling fixture.

    Yields the futures keyed by name. Each check runs in its own Spark session to isolate its configuration.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        name: pool.submit(lambda query: check(spark.newSession(), query), name)
        for name in names
    }
    pool.shutdown(cancel_futures=True)
