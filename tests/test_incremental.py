import pytest

from tests.compare import rows_of
from touchline.operators.incremental import affected_keys_filter
from touchline.operators.skew import BROADCAST_ROWS_SETTING
from touchline.session import overridden

SCHEMA = "key string, timestamp long"


@pytest.mark.usefixtures("either_route")
@pytest.mark.parametrize("broadcast_rows", [1, 100], ids=["shuffled", "broadcast"])
def test_affected_keys_filter_keeps_only_keys_with_incoming_rows(
    spark, tmp_path, broadcast_rows
):
    history_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 2), (None, 3)], SCHEMA
    )
    incoming_df = spark.createDataFrame(
        [("a", 9), ("a", 7), (None, 8), ("new", 5)], SCHEMA
    )
    with overridden(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        affected_df = affected_keys_filter(
            incoming_df, ["key"], history_df, str(tmp_path)
        )(history_df)
    assert rows_of(affected_df) == [(None, 3, 8), ("a", 1, 7), ("a", 1, 7)]
