"""Unoptimized DuckDB SQL reference implementations of the exact reports, used to verify results in tests."""

from touchline.operators.sql import (
    COMPLETE,
    STEPS,
    ZONES,
    attribution_ctes,
    deduped_timestamps_sql,
    utc_day_sql,
)


def _pair_join_condition(left_alias: str, right_alias: str) -> str:
    return f"{left_alias}.advertiser_id = {right_alias}.advertiser_id AND {left_alias}.user_id = {right_alias}.user_id"


LOGS = f"""
shown AS (
    SELECT DISTINCT advertiser_id, user_id, timestamp::BIGINT AS t, creative_id FROM ad_impressions WHERE {COMPLETE}
),
acted AS (
    SELECT DISTINCT advertiser_id, user_id, timestamp::BIGINT AS t, event_type
    FROM ad_events WHERE {COMPLETE} AND event_type IS NOT NULL
),
bought AS (SELECT advertiser_id, user_id, t FROM acted WHERE event_type = 'purchase'),
clicked AS (SELECT advertiser_id, user_id, t FROM acted WHERE event_type = 'click'),
first_shown AS (SELECT advertiser_id, user_id, min(t) AS t FROM shown GROUP BY ALL),
touches AS (
    SELECT *, (SELECT min(b.t) FROM bought b WHERE {_pair_join_condition("b", "s")} AND b.t > s.t) AS purchase_timestamp
    FROM shown s WHERE creative_id IS NOT NULL
)"""

_PERSONS = """
links AS (
    SELECT user_id AS a, linked_user_id AS b FROM user_links WHERE user_id IS NOT NULL AND linked_user_id IS NOT NULL
    UNION
    SELECT linked_user_id, user_id FROM user_links WHERE user_id IS NOT NULL AND linked_user_id IS NOT NULL
),
reachable(a, b) AS (SELECT a, a FROM links UNION SELECT r.a, l.b FROM reachable r JOIN links l ON l.a = r.b),
persons AS (SELECT a AS user_id, min(b) AS person_id, count(*) AS person_size FROM reachable GROUP BY a)"""

ATTRIBUTION_OUTCOMES = f"""
WITH {STEPS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY timestamp, event_id, advertiser_id, user_id, event_type) AS copy_no
    FROM ad_events
),
judged AS (
    SELECT *, (
        SELECT max(i.timestamp) FROM ad_impressions i WHERE {_pair_join_condition("i", "e")} AND i.timestamp < e.timestamp
    ) AS taken,
    CASE
        WHEN NOT ({COMPLETE}) OR event_type IS NULL THEN 'incomplete'
        WHEN event_type = 'click' AND (copy_no > 1 OR NOT EXISTS (
            SELECT 1 FROM kept_clicks k
            WHERE {_pair_join_condition("k", "e")} AND k.timestamp = e.timestamp AND k.event_id IS NOT DISTINCT FROM e.event_id
        )) THEN 'repeated_click'
        WHEN NOT EXISTS (SELECT 1 FROM ad_impressions i WHERE {_pair_join_condition("i", "e")} AND i.timestamp IS NOT NULL)
            THEN 'never_exposed'
    END AS refusal
    FROM numbered e
),
outcomes AS (
    SELECT advertiser_id, event_type, CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN taken IS NULL THEN 'no_earlier_impression'
        WHEN row_number() OVER (PARTITION BY advertiser_id, user_id, event_type, taken, refusal) = 1 THEN 'attributed'
        ELSE 'already_claimed'
    END AS outcome
    FROM judged
)
SELECT *, count(*) AS events FROM outcomes GROUP BY ALL"""

LOOKBACK_SENSITIVITY = f"""
WITH {STEPS},
limited AS (SELECT *, unnest([3600, 86400, 604800, 2592000])::BIGINT AS lookback_seconds FROM attributions),
flagged AS (SELECT *, event_timestamp - impression_timestamp <= lookback_seconds AS inside FROM limited)
SELECT advertiser_id, event_type, lookback_seconds, count(*) FILTER (inside) AS events,
       count(DISTINCT user_id) FILTER (inside) AS users, count(*) FILTER (inside) / count(*) AS share
FROM flagged GROUP BY ALL"""

DEDUPE_RANGE_SENSITIVITY = f"""
WITH {LOGS},
ranged AS (
    SELECT *, unnest([0, 10, 60, 300, 3600])::BIGINT AS range_seconds
    FROM ad_events WHERE event_type = 'click' AND {COMPLETE}
),
kept AS (
    SELECT advertiser_id, user_id, range_seconds, {deduped_timestamps_sql("range_seconds")} AS t
    FROM ranged GROUP BY event_id, advertiser_id, user_id, range_seconds
),
matched AS (SELECT *, (SELECT max(s.t) FROM shown s WHERE {_pair_join_condition("s", "k")} AND s.t < k.t) AS taken FROM kept k),
raw AS (SELECT advertiser_id, range_seconds, count(*) AS raw_clicks FROM ranged GROUP BY ALL)
SELECT advertiser_id, range_seconds, raw_clicks, count(*) AS kept_clicks,
       count(DISTINCT (user_id, taken)) FILTER (taken IS NOT NULL) AS attributed_clicks
FROM matched JOIN raw USING (advertiser_id, range_seconds) GROUP BY ALL"""

REPORTS_AS_DELIVERED = f"""
WITH sundays AS (
    SELECT delivery_day AS as_of FROM (SELECT delivery_day FROM ad_events UNION SELECT delivery_day FROM ad_impressions)
    WHERE isodow(delivery_day) = 7
),
known_events AS (
    SELECT * REPLACE ({{'as_of': as_of, 'id': user_id}} AS user_id)
    FROM ad_events JOIN sundays ON delivery_day <= as_of WHERE ad_events.user_id IS NOT NULL
),
known_impressions AS (
    SELECT * REPLACE ({{'as_of': as_of, 'id': user_id}} AS user_id)
    FROM ad_impressions JOIN sundays ON delivery_day <= as_of
),
{attribution_ctes("known_events", "known_impressions")}
SELECT user_id.as_of AS as_of, advertiser_id, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM attributions GROUP BY ALL"""

ATTRIBUTION_ROLLUP = f"""
WITH {STEPS},
weekly AS (SELECT *, date_trunc('week', {utc_day_sql("event_timestamp")})::DATE AS week_start FROM attributions)
SELECT advertiser_id, event_type, week_start, count(*) AS events, count(DISTINCT user_id) AS users
FROM weekly GROUP BY CUBE (advertiser_id, event_type, week_start) HAVING count(*) > 0"""

CREATIVE_PERFORMANCE = f"""
WITH {STEPS}, {LOGS},
credited AS (
    SELECT a.advertiser_id, event_type, min(creative_id) AS creative_id
    FROM attributions a JOIN shown s ON {_pair_join_condition("s", "a")} AND s.t = impression_timestamp
    GROUP BY a.advertiser_id, a.user_id, event_type, impression_timestamp
),
counted AS (
    SELECT s.advertiser_id, s.creative_id, impressions, count(*) FILTER (event_type = 'click') AS click_count,
           count(*) FILTER (event_type = 'visit') AS visit_count,
           count(*) FILTER (event_type = 'purchase') AS purchase_count
    FROM (SELECT advertiser_id, creative_id, count(*) AS impressions FROM shown GROUP BY ALL) s
    LEFT JOIN credited c ON c.advertiser_id = s.advertiser_id AND c.creative_id IS NOT DISTINCT FROM s.creative_id
    GROUP BY ALL
)
SELECT *, click_count / impressions AS click_rate, row_number() OVER (
    PARTITION BY advertiser_id ORDER BY purchase_count DESC, click_count DESC, creative_id NULLS LAST
)::INTEGER AS creative_rank
FROM counted"""

CAMPAIGN_COST_PER_PURCHASE = f"""
WITH {LOGS},
taken AS (
    SELECT DISTINCT s.* FROM bought b JOIN shown s ON {_pair_join_condition("s", "b")} AND s.t < b.t
    QUALIFY row_number() OVER (
        PARTITION BY b.advertiser_id, b.user_id, b.t ORDER BY s.t DESC, creative_id NULLS LAST
    ) = 1
),
totals AS (
    SELECT s.advertiser_id, campaign_id, advertiser_name, count(*) AS impressions, count(k.t) AS purchases,
           sum(coalesce(cpm_cents, 0)) / 1000 AS spend_cents
    FROM shown s
    LEFT JOIN taken k ON {_pair_join_condition("k", "s")} AND k.t = s.t AND k.creative_id IS NOT DISTINCT FROM s.creative_id
    LEFT JOIN creatives c ON c.creative_id = s.creative_id
    LEFT JOIN advertisers a ON a.advertiser_id = s.advertiser_id
    GROUP BY ALL
)
SELECT *, spend_cents / nullif(purchases, 0) AS cents_per_purchase FROM totals"""

ATTRIBUTION_LAG_PERCENTILES = f"""
WITH {STEPS},
lags AS (
    SELECT advertiser_id, event_type, count(*) AS events, list_sort(list(event_timestamp - impression_timestamp)) AS lag
    FROM attributions GROUP BY advertiser_id, event_type
)
SELECT advertiser_id, event_type, events, list_avg(lag) AS mean_lag, lag[(events * 50 + 99) // 100] AS p50_lag,
       lag[(events * 90 + 99) // 100] AS p90_lag, lag[(events * 99 + 99) // 100] AS p99_lag, lag[-1] AS max_lag
FROM lags"""

CLICK_OR_VIEW_THROUGH_PURCHASES = f"""
WITH {LOGS},
windows AS (
    SELECT b.*, click_window_days::BIGINT * 86400 AS click_limit, view_window_days::BIGINT * 86400 AS view_limit
    FROM bought b LEFT JOIN advertisers USING (advertiser_id)
),
contacts AS (
    SELECT *,
        (SELECT max(c.t) FROM clicked c
         WHERE {_pair_join_condition("c", "w")} AND c.t < w.t AND coalesce(w.t - c.t <= click_limit, true)) AS last_click,
        (SELECT max(s.t) FROM shown s
         WHERE {_pair_join_condition("s", "w")} AND s.t < w.t AND coalesce(w.t - s.t <= view_limit, true)) AS last_view
    FROM windows w
)
SELECT advertiser_id, user_id, t AS purchase_timestamp,
       CASE WHEN last_click IS NOT NULL THEN 'click' WHEN last_view IS NOT NULL THEN 'view'
            ELSE 'organic' END AS credit,
       coalesce(last_click, last_view) AS touch_timestamp
FROM contacts"""

CROSS_ADVERTISER_LAST_TOUCH = f"""
WITH {LOGS},
latest AS (
    SELECT b.advertiser_id, s.advertiser_id AS shown_advertiser_id, b.user_id
    FROM bought b LEFT JOIN shown s ON s.user_id = b.user_id AND s.t < b.t
    QUALIFY row_number() OVER (
        PARTITION BY b.advertiser_id, b.user_id, b.t
        ORDER BY s.t DESC, s.advertiser_id = b.advertiser_id DESC, s.advertiser_id
    ) = 1
)
SELECT advertiser_id, shown_advertiser_id, count(*) AS purchases, count(DISTINCT user_id) AS users
FROM latest GROUP BY ALL"""

POST_PURCHASE_IMPRESSIONS = f"""
WITH {LOGS},
flagged AS (
    SELECT *, EXISTS (SELECT 1 FROM bought b WHERE {_pair_join_condition("b", "s")} AND s.t - b.t BETWEEN 1 AND 604800) AS late
    FROM shown s
)
SELECT advertiser_id, creative_id, count(*) AS impressions, count(*) FILTER (late) AS wasted,
       count(DISTINCT user_id) FILTER (late) AS wasted_users, count(*) FILTER (late) / count(*) AS wasted_share
FROM flagged GROUP BY ALL"""

PURCHASE_JOURNEYS = f"""
WITH {LOGS}
SELECT b.advertiser_id, b.user_id, b.t AS purchase_timestamp,
       row_number() OVER (PARTITION BY b.advertiser_id, b.user_id ORDER BY b.t) AS purchase_no,
       count(s.t) AS touches, count(DISTINCT creative_id) AS creative_count,
       min(s.t) AS first_timestamp, first(creative_id ORDER BY s.t, creative_id) AS first_creative_id,
       max(s.t) AS last_timestamp, last(creative_id ORDER BY s.t, creative_id) AS last_creative_id
FROM bought b LEFT JOIN touches s ON {_pair_join_condition("s", "b")} AND s.purchase_timestamp = b.t
GROUP BY b.advertiser_id, b.user_id, b.t"""

MULTI_TOUCH_CREDIT = f"""
WITH {LOGS},
placed AS (
    SELECT *, row_number() OVER (journey ORDER BY t, creative_id) AS place, count(*) OVER journey AS size
    FROM touches WHERE purchase_timestamp IS NOT NULL
    WINDOW journey AS (PARTITION BY advertiser_id, user_id, purchase_timestamp)
)
SELECT advertiser_id, creative_id, count(*) FILTER (place = 1) AS first_touch,
       count(*) FILTER (place = size) AS last_touch, sum(1 / size) AS linear,
       sum(CASE WHEN size <= 2 THEN 1 / size WHEN place IN (1, size) THEN 0.4 ELSE 0.2 / (size - 2) END)
           AS position_based
FROM placed GROUP BY ALL"""

TIME_DECAY_CREDIT = f"""
WITH {LOGS},
shares AS (
    SELECT s.*, pow(0.5, (b.t - s.t) / 604800) AS weight,
           weight / sum(weight) OVER (PARTITION BY b.advertiser_id, b.user_id, b.t) AS share
    FROM bought b JOIN touches s ON {_pair_join_condition("s", "b")} AND b.t - s.t BETWEEN 1 AND 2592000
)
SELECT advertiser_id, creative_id, count(DISTINCT (user_id, t)) AS touches, sum(share) AS credit
FROM shares GROUP BY ALL"""

TOP_CHANNEL_PATHS = f"""
WITH {LOGS},
first_uses AS (
    SELECT s.advertiser_id, user_id, purchase_timestamp, coalesce(channel, 'unknown') AS step,
           min([t, creative_id]) AS place
    FROM touches s LEFT JOIN creatives USING (creative_id) WHERE purchase_timestamp IS NOT NULL GROUP BY ALL
),
paths AS (
    SELECT advertiser_id, string_agg(step, '>' ORDER BY place) AS path
    FROM first_uses GROUP BY advertiser_id, user_id, purchase_timestamp
),
counted AS (SELECT *, count(*) AS journeys FROM paths GROUP BY ALL)
SELECT advertiser_id, row_number() OVER (PARTITION BY advertiser_id ORDER BY journeys DESC, path)::INTEGER AS path_rank,
       path, journeys, journeys / sum(journeys) OVER (PARTITION BY advertiser_id) AS share
FROM counted QUALIFY path_rank <= 10"""

SHAPLEY_CHANNEL_CREDIT = f"""
WITH RECURSIVE {LOGS},
uses AS (
    SELECT DISTINCT s.advertiser_id, user_id, purchase_timestamp,
           CASE WHEN channel IN ('display', 'video', 'social', 'native', 'audio', 'in_app') THEN channel
                ELSE 'other' END AS channel
    FROM touches s LEFT JOIN creatives USING (creative_id)
),
players AS (SELECT advertiser_id, channel, count(*) AS journeys FROM uses GROUP BY ALL),
games AS (SELECT advertiser_id, count(*)::INTEGER AS size FROM players GROUP BY ALL),
channel_sets AS (
    SELECT advertiser_id, used, count(*) AS journeys, count(purchase_timestamp) AS won
    FROM (
        SELECT advertiser_id, purchase_timestamp, list_sort(list(channel)) AS used
        FROM uses GROUP BY advertiser_id, user_id, purchase_timestamp
    ) GROUP BY ALL
),
coalitions(advertiser_id, members) AS (
    SELECT advertiser_id, []::VARCHAR[] FROM games
    UNION ALL
    SELECT advertiser_id, list_append(members, channel)
    FROM coalitions JOIN players USING (advertiser_id) WHERE channel > coalesce(members[-1], '')
),
worths AS (
    SELECT advertiser_id, members,
           coalesce(sum(won) FILTER (list_has_all(members, used))
                    / sum(journeys) FILTER (list_has_all(members, used)), 0) AS worth
    FROM coalitions JOIN channel_sets USING (advertiser_id) GROUP BY ALL
),
arrivals AS (
    SELECT *, len(members)::INTEGER AS present, list_sort(list_append(members, channel)) AS joined
    FROM players JOIN games USING (advertiser_id) JOIN worths USING (advertiser_id)
    WHERE NOT list_contains(members, channel)
)
SELECT a.advertiser_id, channel, journeys,
       sum(factorial(present) * factorial(size - present - 1) / factorial(size) * (w.worth - a.worth)) AS shapley
FROM arrivals a JOIN worths w ON w.advertiser_id = a.advertiser_id AND w.members = a.joined GROUP BY ALL"""

CONVERSION_FUNNEL = f"""
WITH {LOGS},
to_click AS (
    SELECT *, (SELECT min(c.t) FROM clicked c WHERE {_pair_join_condition("c", "f")} AND c.t > f.t) AS click FROM first_shown f
),
to_visit AS (
    SELECT *, (
        SELECT min(a.t) FROM acted a WHERE {_pair_join_condition("a", "f")} AND event_type = 'visit' AND a.t >= click
    ) AS visit
    FROM to_click f
),
to_purchase AS (
    SELECT *, (SELECT min(b.t) FROM bought b WHERE {_pair_join_condition("b", "f")} AND b.t >= visit) AS purchase FROM to_visit f
)
SELECT advertiser_id, count(*) AS exposed, count(click) AS clicked, count(visit) AS visited,
       count(purchase) AS purchased, avg(purchase - t) AS mean_seconds
FROM to_purchase GROUP BY ALL"""

TIME_TO_FIRST_PURCHASE = f"""
WITH {LOGS},
observation AS (
    SELECT (max(delivery_day) - DATE '1970-01-01' + 1) * 86400 AS ends
    FROM (SELECT delivery_day FROM ad_events UNION SELECT delivery_day FROM ad_impressions)
),
followed AS (
    SELECT *, (SELECT min(b.t) FROM bought b WHERE {_pair_join_condition("b", "f")} AND b.t > f.t AND b.t < ends) AS purchase
    FROM first_shown f JOIN observation ON t < ends
),
days AS (
    SELECT advertiser_id, (coalesce(purchase, ends) - t) // 86400 AS day_no, count(purchase) AS bought,
           count(*) - count(purchase) AS censored
    FROM followed GROUP BY ALL
),
risks AS (
    SELECT advertiser_id, day_no,
           sum(bought + censored) OVER (PARTITION BY advertiser_id ORDER BY day_no DESC)::BIGINT AS at_risk,
           bought, censored
    FROM days
)
SELECT *, product(1 - bought / at_risk) OVER (PARTITION BY advertiser_id ORDER BY day_no) AS survival FROM risks"""

FREQUENCY_RESPONSE = f"""
WITH {LOGS},
frequencies AS (
    SELECT advertiser_id, purchase, least(count(DISTINCT t), 20)::INTEGER AS frequency
    FROM shown LEFT JOIN (SELECT advertiser_id, user_id, min(t) AS purchase FROM bought GROUP BY ALL)
        USING (advertiser_id, user_id)
    WHERE coalesce(t < purchase, true) GROUP BY advertiser_id, user_id, purchase
),
counted AS (SELECT advertiser_id, frequency, count(*) AS users, count(purchase) AS buyers FROM frequencies GROUP BY ALL)
SELECT *, sum(users) OVER (PARTITION BY advertiser_id ORDER BY frequency DESC)::BIGINT AS reached,
       buyers / reached AS purchase_rate
FROM counted"""

EXPOSURE_COHORTS = f"""
WITH {LOGS},
members AS (
    SELECT *, date_trunc('week', {utc_day_sql("t")})::DATE AS cohort_week,
           count(*) OVER (PARTITION BY advertiser_id, cohort_week) AS cohort_users
    FROM first_shown
),
counted AS (
    SELECT advertiser_id, cohort_week, (a.t - m.t) // 604800 AS week_no, cohort_users,
           count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers
    FROM members m JOIN acted a USING (advertiser_id, user_id) WHERE a.t > m.t GROUP BY ALL
)
SELECT *, active_users / cohort_users AS active_share FROM counted"""

ROLLING_REACH = f"""
WITH {LOGS},
seen AS (SELECT DISTINCT advertiser_id, user_id, {utc_day_sql("t")} AS day FROM shown)
SELECT advertiser_id, d.day, count(*) FILTER (s.day = d.day) AS daily_users,
       count(DISTINCT user_id) FILTER (d.day - s.day <= 6) AS weekly_users,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (s.day < d.day) AS new_users,
       count(DISTINCT user_id) AS total_users
FROM (SELECT DISTINCT advertiser_id, day FROM seen) d JOIN seen s USING (advertiser_id)
WHERE s.day <= d.day GROUP BY ALL"""

AUDIENCE_OVERLAP = """
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY advertiser_id) AS size
    FROM (SELECT DISTINCT advertiser_id, user_id FROM ad_impressions WHERE user_id IS NOT NULL)
)
SELECT a.advertiser_id AS advertiser_a, b.advertiser_id AS advertiser_b, a.size AS users_a, b.size AS users_b,
       count(*) AS shared_users, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.advertiser_id < b.advertiser_id
GROUP BY 1, 2, 3, 4"""

FREQUENCY_CAP_BREACHES = f"""
WITH {LOGS},
loads AS (
    SELECT *, count(*) OVER (PARTITION BY advertiser_id, user_id ORDER BY t RANGE 86399 PRECEDING) AS day_load
    FROM shown
)
SELECT advertiser_id, user_id, count(*) AS breaches, min(t) AS first_breach, max(day_load) AS peak_load
FROM loads JOIN advertisers USING (advertiser_id) WHERE day_load > frequency_cap GROUP BY ALL"""

FEED_QUALITY_PROFILE = f"""
WITH both_feeds AS (
    SELECT 'event' AS feed, *, event_type IS NULL AS untyped FROM ad_events
    UNION ALL BY NAME
    SELECT 'impression' AS feed, *, false AS untyped FROM ad_impressions
),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY feed, timestamp, event_id, advertiser_id, user_id, event_type, creative_id ORDER BY delivery_day
    ) AS copy_no
    FROM both_feeds
)
SELECT feed, delivery_day, count(*) AS row_count, count(*) FILTER (untyped OR NOT ({COMPLETE})) AS incomplete,
       count(*) FILTER (copy_no > 1) AS repeated,
       count(*) FILTER ({utc_day_sql("timestamp")} < delivery_day) AS late,
       count(*) FILTER ({utc_day_sql("timestamp")} > delivery_day) AS future,
       count(advertiser_id) FILTER (advertiser_id NOT IN (SELECT advertiser_id FROM advertisers)) AS unknown_advertiser,
       count(creative_id) FILTER (creative_id NOT IN (SELECT creative_id FROM creatives)) AS unknown_creative
FROM numbered GROUP BY feed, delivery_day"""

EVENT_ID_CONFLICTS = """
SELECT event_id, count(*) AS row_count, count(DISTINCT (advertiser_id, user_id, event_type)) AS variants,
       max(timestamp)::BIGINT - min(timestamp) AS span_seconds,
       CASE WHEN variants > 1 THEN 'reused' WHEN span_seconds > 0 THEN 'retried' ELSE 'resent' END AS kind
FROM ad_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1"""

SUSPICIOUS_CLICKERS = f"""
WITH {LOGS},
timed AS (
    SELECT *, t - (SELECT max(s.t) FROM shown s WHERE {_pair_join_condition("s", "c")} AND s.t <= c.t) AS delay,
           count(*) OVER (PARTITION BY user_id ORDER BY t RANGE 59 PRECEDING) AS in_minute
    FROM clicked c
),
seen AS (SELECT user_id, count(DISTINCT (advertiser_id, t)) AS seconds FROM shown GROUP BY ALL)
SELECT user_id, count(*) AS click_count, coalesce(max(seconds), 0) AS impressions,
       count(*) FILTER (delay <= 2) AS instant_clicks, count(*) FILTER (delay IS NULL) AS unexposed_clicks,
       max(in_minute) AS peak_minute
FROM timed LEFT JOIN seen USING (user_id) GROUP BY user_id HAVING click_count >= 20 AND 2 * click_count > impressions"""

EVENT_VOLUME_ANOMALIES = f"""
WITH calendar AS (SELECT DISTINCT delivery_day AS day FROM ad_events),
counted AS (
    SELECT advertiser_id, day, count(*) AS total
    FROM ad_events JOIN calendar ON day = {utc_day_sql("timestamp")} WHERE advertiser_id IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT advertiser_id, unnest((SELECT list(day) FROM calendar)) AS day
    FROM (SELECT DISTINCT advertiser_id FROM counted)
),
compared AS (
    SELECT advertiser_id, day, coalesce(total, 0) AS events,
           median(coalesce(total, 0)) OVER earlier::BIGINT AS baseline
    FROM grid LEFT JOIN counted USING (advertiser_id, day)
    WINDOW earlier AS (PARTITION BY advertiser_id ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 7
)
SELECT *, CASE WHEN baseline < 10 THEN 'quiet' WHEN events < baseline / 2 THEN 'drop'
               WHEN events > baseline * 2 THEN 'spike' ELSE 'normal' END AS status
FROM compared"""

IDENTITY_CLUSTERS = f"WITH RECURSIVE {_PERSONS} SELECT * FROM persons"

CROSS_DEVICE_ATTRIBUTION = f"""
WITH RECURSIVE {_PERSONS},
person_events AS (
    SELECT e.* REPLACE (coalesce(person_id, e.user_id) AS user_id)
    FROM ad_events e LEFT JOIN persons p ON p.user_id = e.user_id
),
person_impressions AS (
    SELECT i.* REPLACE (coalesce(person_id, i.user_id) AS user_id)
    FROM ad_impressions i LEFT JOIN persons p ON p.user_id = i.user_id
),
{attribution_ctes("person_events", "person_impressions")}
SELECT advertiser_id, event_type, count(*) AS events, count(DISTINCT user_id) AS persons
FROM attributions GROUP BY ALL"""

REPORT_MATURITY = f"""
WITH {STEPS},
waits AS (
    SELECT event_type, greatest(
        (SELECT min(delivery_day) FROM ad_events e
         WHERE {_pair_join_condition("e", "a")} AND e.event_type = a.event_type AND e.timestamp = a.event_timestamp),
        (SELECT min(delivery_day) FROM ad_impressions i
         WHERE {_pair_join_condition("i", "a")} AND i.timestamp = a.impression_timestamp)
    ) - {utc_day_sql("event_timestamp")} AS days
    FROM attributions a
),
counted AS (SELECT event_type, greatest(days, 0) AS days_after, count(*) AS events FROM waits GROUP BY ALL)
SELECT *, sum(events) OVER (PARTITION BY event_type ORDER BY days_after)
          / sum(events) OVER (PARTITION BY event_type) AS share_known
FROM counted"""

REPORTS_NET_OF_BOTS = f"""
WITH {STEPS},
judged AS (SELECT *, user_id NOT IN (SELECT user_id FROM ({SUSPICIOUS_CLICKERS})) AS is_valid FROM attributions)
SELECT advertiser_id, event_type, count(*) AS gross_events, count(*) FILTER (is_valid) AS net_events,
       count(DISTINCT user_id) AS gross_users, count(DISTINCT user_id) FILTER (is_valid) AS net_users
FROM judged GROUP BY ALL"""

NEW_AND_REPEAT_PURCHASES = f"""
WITH {STEPS}, {LOGS},
judged AS (
    SELECT advertiser_id, t = min(t) OVER (PARTITION BY advertiser_id, user_id) AS is_first, EXISTS (
        SELECT 1 FROM attributions a WHERE {_pair_join_condition("a", "b")} AND event_type = 'purchase' AND event_timestamp = t
    ) AS is_attributed
    FROM bought b
)
SELECT advertiser_id, count(*) FILTER (is_first) AS buyers, count(*) FILTER (is_attributed AND is_first) AS won_buyers,
       count(*) FILTER (is_attributed AND NOT is_first) AS repeat_purchases
FROM judged GROUP BY ALL"""

DAYPART_PERFORMANCE = f"""
WITH {STEPS}, {LOGS}, {ZONES},
moments AS (
    SELECT advertiser_id, impression_timestamp AS t, event_type FROM attributions
    UNION ALL
    SELECT advertiser_id, t, NULL FROM shown
),
clocks AS (
    SELECT *, timezone(coalesce(time_zone, 'UTC'), to_timestamp(t)) AS clock
    FROM moments LEFT JOIN zones USING (advertiser_id)
)
SELECT advertiser_id, (isodow(clock) - 1)::INTEGER AS weekday, hour(clock)::INTEGER AS hour,
       count(*) FILTER (event_type IS NULL) AS impressions, count(*) FILTER (event_type = 'click') AS click_count,
       count(*) FILTER (event_type = 'visit') AS visit_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM clocks GROUP BY ALL"""

FREQUENCY_CAP_SENSITIVITY = f"""
WITH {STEPS}, {LOGS},
loads AS (
    SELECT *, count(*) OVER (PARTITION BY advertiser_id, user_id ORDER BY t RANGE 86399 PRECEDING) AS day_load
    FROM shown
),
loaded AS (
    SELECT advertiser_id, event_type,
           (SELECT max(day_load) FROM loads l WHERE {_pair_join_condition("l", "a")} AND t = impression_timestamp) AS day_load
    FROM attributions a
    UNION ALL
    SELECT advertiser_id, NULL, day_load FROM loads
)
SELECT advertiser_id, cap, count(*) FILTER (event_type IS NULL) AS impressions,
       count(*) FILTER (event_type IS NULL AND day_load > cap) AS impressions_over_cap,
       count(*) FILTER (event_type = 'click' AND day_load > cap) AS clicks_at_risk,
       count(*) FILTER (event_type = 'purchase' AND day_load > cap) AS purchases_at_risk
FROM (SELECT *, unnest([1, 2, 3, 5, 10, 20]) AS cap FROM loaded) GROUP BY ALL"""

EXCLUSIVE_CHANNEL_REACH = f"""
WITH {LOGS},
reached AS (
    SELECT DISTINCT s.advertiser_id, user_id, coalesce(channel, 'unknown') AS channel
    FROM shown s LEFT JOIN creatives USING (creative_id)
)
SELECT advertiser_id, channel, count(*) AS users, count(*) FILTER (channels = 1) AS exclusive_users
FROM (SELECT *, count(*) OVER (PARTITION BY advertiser_id, user_id) AS channels FROM reached) GROUP BY ALL"""

RECONCILE_ORDERS = f"""
WITH placed AS (SELECT DISTINCT * FROM ad_orders),
bought AS (SELECT DISTINCT advertiser_id, user_id, timestamp FROM ad_events WHERE event_type = 'purchase'),
matched AS (SELECT *, true AS found FROM bought SEMI JOIN placed USING (advertiser_id, user_id, timestamp))
SELECT advertiser_id, {utc_day_sql("timestamp")} AS day,
       count(order_id) AS orders, count(*) - count(order_id) AS purchases,
       count(order_id) FILTER (found IS NULL) AS untracked_orders,
       count(*) FILTER (order_id IS NULL AND found IS NULL) AS unbacked_purchases,
       coalesce(sum(value_cents), 0)::BIGINT AS order_cents,
       coalesce(sum(value_cents) FILTER (found IS NULL), 0)::BIGINT AS untracked_cents
FROM (FROM placed UNION ALL BY NAME FROM bought) LEFT JOIN matched USING (advertiser_id, user_id, timestamp)
GROUP BY 1, 2"""

RETURN_ON_AD_SPEND = f"""
WITH {LOGS},
taken AS (
    SELECT s.*, b.t AS bought_at FROM bought b JOIN shown s ON {_pair_join_condition("s", "b")} AND s.t < b.t
    QUALIFY row_number() OVER (
        PARTITION BY b.advertiser_id, b.user_id, b.t ORDER BY s.t DESC, creative_id NULLS LAST
    ) = 1
),
earned AS (
    SELECT advertiser_id, user_id, t, creative_id, count(order_id) AS orders, sum(value_cents) AS cents
    FROM (SELECT advertiser_id, user_id, t, creative_id, min(bought_at) AS timestamp FROM taken GROUP BY ALL)
    LEFT JOIN (SELECT DISTINCT * FROM ad_orders) USING (advertiser_id, user_id, timestamp)
    GROUP BY ALL
),
totals AS (
    SELECT s.advertiser_id, campaign_id, count(k.t) AS purchases, coalesce(sum(orders), 0)::BIGINT AS orders,
           coalesce(sum(cents), 0)::BIGINT AS revenue_cents, sum(coalesce(cpm_cents, 0)) / 1000 AS spend_cents
    FROM shown s
    LEFT JOIN earned k ON {_pair_join_condition("k", "s")} AND k.t = s.t AND k.creative_id IS NOT DISTINCT FROM s.creative_id
    LEFT JOIN creatives c ON c.creative_id = s.creative_id
    GROUP BY ALL
)
SELECT *, revenue_cents / nullif(spend_cents, 0) AS roas FROM totals"""
