"""Reference implementations of the batch jobs in DuckDB SQL, used to compute expected results in tests."""

from touchline.operators.sql import (
    COMPLETE,
    EVENTS_AND_USERS,
    STEPS,
    ZONES,
    attribution_ctes,
)
from touchline.sources.sql import PARSED_LINES, parse_int_sql

ATTRIBUTION_JOB = f"""
WITH {PARSED_LINES}, {attribution_ctes("file_events", "file_impressions")},
figures AS ({EVENTS_AND_USERS})
SELECT 'count_of_events' AS report, advertiser_id, event_type, events AS count FROM figures
UNION ALL
SELECT 'count_of_users', advertiser_id, event_type, users FROM figures"""

PUBLISH_REPORTS = f"""
SELECT report || '.csv' AS file_name,
       row_number() OVER (PARTITION BY report ORDER BY advertiser_id, event_type) AS row_no,
       advertiser_id, event_type, count
FROM ({ATTRIBUTION_JOB})"""

COUNT_OF_EVENTS = f"WITH {STEPS} SELECT advertiser_id, event_type, events AS count FROM ({EVENTS_AND_USERS})"

COUNT_OF_USERS = f"WITH {STEPS} SELECT advertiser_id, event_type, users AS count FROM ({EVENTS_AND_USERS})"

LOAD_EVENT_FILES = (
    f"WITH {PARSED_LINES} SELECT * EXCLUDE (delivery_day) FROM file_events"
)

LOAD_IMPRESSION_FILES = f"""
WITH {PARSED_LINES}
SELECT timestamp AS impression_timestamp, advertiser_id, creative_id, user_id FROM file_impressions"""

QUARANTINE_BAD_LINES = f"""
WITH {PARSED_LINES},
both_feeds AS (
    SELECT 'event' AS feed, *, ['timestamp', 'event_id', 'advertiser_id', 'user_id', 'event_type'] AS header,
           [fields[1], fields[3]] AS numbers, [fields[1], fields[3], fields[4], fields[5]] AS required
    FROM event_fields
    UNION ALL
    SELECT 'impression', *, ['timestamp', 'advertiser_id', 'creative_id', 'user_id'],
           [fields[1], fields[2], fields[3]], [fields[1], fields[2], fields[4]]
    FROM impression_fields
),
judged AS (
    SELECT feed, file_name, line_no, line, CASE
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN fields IS NOT DISTINCT FROM header THEN 'header'
        WHEN len(fields) <> len(header) THEN 'field_count'
        WHEN list_count(numbers) > list_count(list_transform(numbers, lambda field: {parse_int_sql("field")}))
            THEN 'bad_number'
        WHEN list_count(required) < len(required) THEN 'missing_value'
    END AS reason
    FROM both_feeds
)
SELECT * FROM judged WHERE reason IS NOT NULL"""

MERGE_IMPRESSION_DELIVERIES = f"""
WITH {PARSED_LINES},
deliveries AS (
    SELECT *, false AS is_line FROM ad_impressions
    UNION ALL BY NAME
    SELECT *, true AS is_line FROM file_impressions
)
SELECT timestamp::BIGINT AS timestamp, advertiser_id, creative_id, user_id,
       CASE WHEN bool_and(is_line) THEN 'insert' ELSE 'update' END AS action,
       min(delivery_day) AS first_delivery, max(delivery_day) AS last_delivery, count(*) AS copies
FROM deliveries WHERE {COMPLETE}
GROUP BY 1, 2, 3, 4 HAVING bool_or(is_line)"""

UPSERT_ATTRIBUTIONS = f"""
WITH early_events AS (SELECT * FROM ad_events WHERE delivery_day < DATE '2025-04-07'),
early_impressions AS (SELECT * FROM ad_impressions WHERE delivery_day < DATE '2025-04-07'),
old_table AS (WITH {attribution_ctes("early_events", "early_impressions")} SELECT * FROM attributions),
new_table AS (WITH {STEPS} SELECT * FROM attributions)
SELECT advertiser_id, user_id, event_type, impression_timestamp,
       CASE WHEN o.event_timestamp IS NULL THEN 'insert' WHEN n.event_timestamp IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       o.event_timestamp AS old_event_timestamp, n.event_timestamp AS new_event_timestamp
FROM old_table o FULL JOIN new_table n USING (advertiser_id, user_id, event_type, impression_timestamp)
WHERE o.event_timestamp IS DISTINCT FROM n.event_timestamp"""

BACKFILL_DAILY_REPORTS = f"""
WITH {STEPS},
{ZONES}
SELECT timezone(coalesce(time_zone, 'UTC'), to_timestamp(event_timestamp))::DATE AS day,
       advertiser_id, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM attributions LEFT JOIN zones USING (advertiser_id) GROUP BY ALL"""

RETARGETING_AUDIENCE = f"""
WITH {STEPS},
responders AS (
    SELECT advertiser_id, user_id, count(*) AS responses, max(event_timestamp) AS last_response
    FROM attributions WHERE event_type IN ('click', 'visit') GROUP BY ALL
)
SELECT * FROM responders r WHERE NOT EXISTS (
    SELECT 1 FROM ad_events e
    WHERE e.event_type = 'purchase' AND e.advertiser_id = r.advertiser_id AND e.user_id = r.user_id
      AND e.timestamp >= r.last_response
)"""

ERASE_USERS = f"""
WITH {STEPS},
stores AS (
    SELECT 'events' AS store, advertiser_id, event_type, user_id FROM ad_events
    UNION ALL
    SELECT 'impressions', advertiser_id, NULL, user_id FROM ad_impressions
    UNION ALL
    SELECT 'attributions', advertiser_id, event_type, user_id FROM attributions
),
judged AS (SELECT *, NOT EXISTS (SELECT 1 FROM erasure_requests r WHERE r.user_id = s.user_id) AS stays FROM stores s)
SELECT store, advertiser_id, event_type, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
       count(DISTINCT user_id) AS users_before, count(DISTINCT user_id) FILTER (stays) AS users_after
FROM judged GROUP BY ALL"""

_FIRST_OF_APRIL = 1743465600

EXPIRE_OLD_LOGS = f"""
WITH old_events AS (SELECT * FROM ad_events WHERE {COMPLETE} AND timestamp < {_FIRST_OF_APRIL}),
old_impressions AS (SELECT * FROM ad_impressions WHERE {COMPLETE} AND timestamp < {_FIRST_OF_APRIL}),
{attribution_ctes("old_events", "old_impressions")},
latest AS (
    SELECT advertiser_id, user_id, max(timestamp)::BIGINT AS impression_timestamp FROM old_impressions GROUP BY ALL
)
SELECT 'impression' AS kind, advertiser_id, user_id, NULL AS event_type, NULL AS event_id,
       impression_timestamp AS timestamp
FROM latest
UNION ALL
SELECT 'claim', advertiser_id, user_id, event_type, NULL, event_timestamp
FROM attributions JOIN latest USING (advertiser_id, user_id, impression_timestamp)
UNION ALL
SELECT 'open_click', advertiser_id, user_id, event_type, event_id, timestamp
FROM kept_clicks WHERE timestamp >= {_FIRST_OF_APRIL} - 60"""
