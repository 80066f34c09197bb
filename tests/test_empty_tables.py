import pytest

from tests.background import run_checks_in_background
from tests.hostile_data import write_tables
from touchline.catalog import QUERIES


@pytest.fixture(scope="module")
def empty_checks(request, spark, tmp_path_factory):
    empty_tables = write_tables(tmp_path_factory.mktemp("empty"))

    def check(session, name):
        assert QUERIES[name](session, empty_tables).collect() == []

    yield from run_checks_in_background(request, spark, check)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result(empty_checks, name):
    empty_checks[name].result()
