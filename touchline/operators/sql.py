"""DuckDB SQL reference implementation of the attribution steps. Used as a test oracle; not designed to scale."""

COMPLETE = "timestamp IS NOT NULL AND advertiser_id IS NOT NULL AND user_id IS NOT NULL"

ZONES = """
zones AS (
    SELECT advertiser_id, time_zone FROM advertisers
    WHERE time_zone LIKE '%/%' AND time_zone IN (SELECT name FROM pg_timezone_names())
)"""


def utc_day_sql(seconds: str) -> str:
    return f"(DATE '1970-01-01' + floor({seconds} / 86400)::INTEGER)"


def deduped_timestamps_sql(range_seconds: str = "60") -> str:
    """Build an aggregate expression that yields one row per deduplicated timestamp in each group."""
    return f"""unnest(list_reduce(
        list_transform(list_sort(list(DISTINCT timestamp::BIGINT)), lambda second: [second]),
        lambda kept, next: CASE WHEN next[1] > kept[-1] + {range_seconds} THEN kept || next ELSE kept END
    ))"""


def attribution_ctes(
    events: str = "ad_events", impressions: str = "ad_impressions"
) -> str:
    """Build the ``kept_clicks``, ``clean``, ``last_touches`` and ``attributions`` CTEs."""
    return f"""
kept_clicks AS (
    SELECT {deduped_timestamps_sql()} AS timestamp, event_id, advertiser_id, user_id, event_type
    FROM {events} WHERE event_type = 'click' AND timestamp IS NOT NULL
    GROUP BY event_id, advertiser_id, user_id, event_type
),
clean AS (
    SELECT timestamp::BIGINT AS event_timestamp, event_id, advertiser_id, user_id, event_type
    FROM {events} WHERE event_type <> 'click'
    UNION ALL
    SELECT * FROM kept_clicks
),
last_touches AS (
    SELECT advertiser_id, user_id, e.event_type, event_timestamp, max(i.timestamp)::BIGINT AS impression_timestamp
    FROM clean e JOIN {impressions} i USING (advertiser_id, user_id)
    WHERE i.timestamp < event_timestamp
    GROUP BY ALL
),
attributions AS (
    SELECT advertiser_id, user_id, event_type, impression_timestamp, min(event_timestamp) AS event_timestamp
    FROM last_touches GROUP BY ALL
)"""


STEPS = attribution_ctes()

EVENTS_AND_USERS = """
SELECT advertiser_id, event_type, count(*) AS events, count(DISTINCT user_id) AS users FROM attributions GROUP BY ALL"""

CLICK_EVENTS = "SELECT * REPLACE (timestamp::BIGINT AS timestamp) FROM ad_events WHERE event_type = 'click'"

NON_CLICK_EVENTS = "SELECT * REPLACE (timestamp::BIGINT AS timestamp) FROM ad_events WHERE event_type <> 'click'"

DEDUPE_CLICKS = f"WITH {STEPS} SELECT * FROM kept_clicks"

DEDUPE_CLICKS_BY_USER = f"""
WITH clicks AS (SELECT * FROM ad_events WHERE event_type = 'click' AND timestamp IS NOT NULL),
kept AS (SELECT advertiser_id, user_id, {deduped_timestamps_sql()} AS timestamp FROM clicks GROUP BY advertiser_id, user_id)
SELECT k.advertiser_id, k.user_id, k.timestamp, count(*) AS clicks, max(c.timestamp)::BIGINT AS last_timestamp
FROM kept k JOIN clicks c
  ON c.advertiser_id IS NOT DISTINCT FROM k.advertiser_id AND c.user_id IS NOT DISTINCT FROM k.user_id
 AND c.timestamp BETWEEN k.timestamp AND k.timestamp + 60
GROUP BY ALL"""

CLEAN_EVENTS = f"WITH {STEPS} SELECT * FROM clean"

GROUPED_IMPRESSIONS = """
SELECT advertiser_id, user_id,
       coalesce(list_sort(list(timestamp::BIGINT) FILTER (timestamp IS NOT NULL)), []) AS impression_timestamp_list
FROM ad_impressions GROUP BY advertiser_id, user_id"""

DAILY_EXPOSURE_HISTORY = f"""
SELECT advertiser_id, user_id, {utc_day_sql("second")} AS day, sum(copies)::BIGINT AS impressions,
       coalesce(list(second ORDER BY second) FILTER (copies > 0), []) AS impression_seconds,
       coalesce(list(copies ORDER BY second) FILTER (copies > 0), []) AS impression_counts
FROM (
    SELECT advertiser_id, user_id, timestamp::BIGINT AS second, count(timestamp) AS copies
    FROM ad_impressions GROUP BY 1, 2, 3
) GROUP BY 1, 2, 3"""

EVENT_IMPRESSION_JOIN = f"""
WITH {STEPS},
exposure AS (
    SELECT advertiser_id, user_id, event_timestamp, count(i.timestamp) AS impressions,
           count(*) FILTER (i.timestamp < event_timestamp) AS earlier_impressions
    FROM (SELECT DISTINCT advertiser_id, user_id, event_timestamp FROM clean)
    JOIN ad_impressions i USING (advertiser_id, user_id)
    GROUP BY ALL
)
SELECT e.*, impressions, earlier_impressions
FROM clean e JOIN exposure x
  ON x.advertiser_id = e.advertiser_id AND x.user_id = e.user_id
 AND x.event_timestamp IS NOT DISTINCT FROM e.event_timestamp"""

POTENTIAL_ATTRIBUTION = f"""
WITH {STEPS}
SELECT e.*, i.timestamp::BIGINT AS impression_timestamp
FROM clean e JOIN ad_impressions i USING (advertiser_id, user_id) WHERE i.timestamp < event_timestamp"""

LAST_TOUCH = f"WITH {STEPS} SELECT * FROM last_touches"

EFFECTIVE_ATTRIBUTION = f"WITH {STEPS} SELECT * FROM attributions"

EVENTS_PER_USER = f"""
WITH {STEPS} SELECT advertiser_id, event_type, user_id, count(*) AS count FROM attributions GROUP BY ALL"""

ACTIVITY_LOG_ATTRIBUTION = f"""
WITH activity AS (
    SELECT floor(epoch(ts))::BIGINT AS timestamp, event_id, user_id, event_type,
           CASE WHEN try(json_type(props, '$.k')) IN ('BIGINT', 'UBIGINT')
                THEN (json_extract(props, '$.k')::HUGEINT % 3)::INTEGER END AS advertiser_id
    FROM events
),
actions AS (SELECT * FROM activity WHERE event_type <> 'view'),
ad_views AS (SELECT * FROM activity WHERE event_type = 'view'),
{attribution_ctes("actions", "ad_views")}
{EVENTS_AND_USERS}"""
