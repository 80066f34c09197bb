"""DuckDB reference queries that tests use to check the final contents of each live table."""

from touchline.operators.sql import (
    COMPLETE,
    EFFECTIVE_ATTRIBUTION,
    EVENTS_AND_USERS,
    STEPS,
    attribution_ctes,
    utc_day_sql,
)
from touchline.sources.sql import PARSED_LINES

_IN_TIME = f"delivery_day - {utc_day_sql('timestamp')} <= 3"

STREAM_LOAD_EVENT_FILES = f"""
WITH {PARSED_LINES}
SELECT DISTINCT * EXCLUDE (delivery_day) FROM file_events WHERE {COMPLETE} AND event_type IS NOT NULL"""

STREAM_DEDUPE_CLICKS = f"WITH {STEPS} SELECT * EXCLUDE (event_type) FROM kept_clicks"

STREAM_EFFECTIVE_ATTRIBUTION = EFFECTIVE_ATTRIBUTION

STREAM_ATTRIBUTION_REPORTS = f"""
WITH timely_events AS (SELECT * FROM ad_events WHERE {_IN_TIME}),
timely_impressions AS (SELECT * FROM ad_impressions WHERE {_IN_TIME}),
{attribution_ctes("timely_events", "timely_impressions")}
{EVENTS_AND_USERS}"""

STREAM_HOURLY_SPEND = f"""
SELECT i.advertiser_id, campaign_id, floor(timestamp / 3600)::BIGINT * 3600 AS hour_start,
       count(*) AS impressions, sum(coalesce(cpm_cents, 0)) / 1000 AS spend_cents
FROM (SELECT DISTINCT * EXCLUDE (delivery_day) FROM ad_impressions WHERE {COMPLETE}) i
LEFT JOIN creatives USING (creative_id)
GROUP BY ALL"""

STREAM_UNMATCHED_CLICKS = f"""
SELECT advertiser_id, user_id, timestamp::BIGINT AS click_timestamp, count(*) AS click_rows
FROM ad_events e
WHERE event_type = 'click' AND {COMPLETE} AND NOT EXISTS (
    SELECT 1 FROM ad_impressions i
    WHERE i.advertiser_id = e.advertiser_id AND i.user_id = e.user_id
      AND e.timestamp::BIGINT - i.timestamp BETWEEN 1 AND 1800
)
GROUP BY ALL"""

STREAM_USER_SESSIONS = """
WITH activity AS (
    SELECT user_id, timestamp::BIGINT AS second, true AS is_event, event_type FROM ad_events
    UNION ALL
    SELECT user_id, timestamp, false, NULL FROM ad_impressions
),
gaps AS (
    SELECT *, second - lag(second) OVER (PARTITION BY user_id ORDER BY second) AS gap
    FROM activity WHERE user_id IS NOT NULL AND second IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (gap >= 1800) OVER (PARTITION BY user_id ORDER BY second) AS number FROM gaps)
SELECT user_id, min(second) AS session_start, max(second) AS session_end,
       count(*) FILTER (NOT is_event) AS impressions, count(*) FILTER (is_event) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, number"""

STREAM_CLICK_BURSTS = """
SELECT user_id, window_start, count(*) AS click_rows
FROM (
    SELECT user_id, (floor(timestamp / 60)::BIGINT - unnest(range(5))) * 60 AS window_start
    FROM ad_events WHERE event_type = 'click' AND timestamp IS NOT NULL AND user_id IS NOT NULL
)
GROUP BY ALL HAVING count(*) >= 8"""
