"""Every query with a reference SQL implementation must return exactly the same result as that SQL."""

import pytest

from tests.background import run_checks_in_background
from tests.compare import assert_matches_sql
from tests.hostile_data import HOT_KEY_ROWS
from touchline.analytics import sql as analytics
from touchline.catalog import QUERIES
from touchline.operators import sql as operators
from touchline.operators.skew import HOT_KEY_ROWS_SETTING
from touchline.plans import sql as plans
from touchline.streaming import sql as streaming

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (operators, plans, analytics, streaming)
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def ordinary_checks(request, spark, tiny_tables):
    def check(session, name):
        assert_matches_sql(
            QUERIES[name](session, tiny_tables), SQL_STATEMENTS[name], tiny_tables
        )

    yield from run_checks_in_background(request, spark, check)


@pytest.fixture(scope="module")
def hostile_checks(request, spark, hostile_tables):
    def check(session, name):
        session.conf.set(HOT_KEY_ROWS_SETTING, HOT_KEY_ROWS)
        assert_matches_sql(
            QUERIES[name](session, hostile_tables), SQL_STATEMENTS[name], hostile_tables
        )

    yield from run_checks_in_background(request, spark, check)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_typical_data(ordinary_checks, name):
    ordinary_checks[name].result()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_case_data_with_hot_keys(hostile_checks, name):
    hostile_checks[name].result()
