"""Conversion attribution on Spark: attribute clicks, visits and purchases to ad impressions.

>>> from touchline import attribute, count_of_events, read_feed
>>> events = read_feed(spark, "event", "logs/events")
>>> impressions = read_feed(spark, "impression", "logs/impressions")
>>> count_of_events(attribute(events, impressions)).show()
"""

from touchline.operators.attribution import (
    attribute,
    count_of_events,
    count_of_users,
    events_per_user,
    last_touch,
)
from touchline.operators.dedupe import clean_events, dedupe_clicks
from touchline.plans.reporting import ReportJob, publish_reports, write_reports
from touchline.sources.feeds import read_feed
from touchline.sources.schemas import feed_schema

__all__ = [
    "ReportJob",
    "attribute",
    "clean_events",
    "count_of_events",
    "count_of_users",
    "dedupe_clicks",
    "events_per_user",
    "feed_schema",
    "last_touch",
    "publish_reports",
    "read_feed",
    "write_reports",
]
