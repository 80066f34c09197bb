"""Schemas for the two CSV feeds."""

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

EVENT = "event"
IMPRESSION = "impression"

# Each feed's fields, in file order.
_FIELDS = {
    EVENT: {
        "timestamp": IntegerType(),
        "event_id": StringType(),
        "advertiser_id": IntegerType(),
        "user_id": StringType(),
        "event_type": StringType(),
    },
    IMPRESSION: {
        "timestamp": IntegerType(),
        "advertiser_id": IntegerType(),
        "creative_id": IntegerType(),
        "user_id": StringType(),
    },
}

FEEDS = tuple(_FIELDS)


def feed_schema(feed: str) -> StructType:
    """Return the schema of the ``"event"`` or ``"impression"`` feed, with every field nullable."""
    if feed not in _FIELDS:
        raise ValueError(f"unknown feed {feed!r}; expected one of {', '.join(FEEDS)}")
    return StructType(
        [StructField(name, data_type) for name, data_type in _FIELDS[feed].items()]
    )
