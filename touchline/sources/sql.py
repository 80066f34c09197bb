"""The CSV parsing rules in DuckDB SQL, as common table expressions for use in other queries."""

_FIELD_PATTERN = """(?:"([^"]*)"|([^,]*)),"""


def _split_lines_sql(table: str) -> str:
    return f"""
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '{_FIELD_PATTERN}'),
        lambda field: nullif(regexp_replace(field, '^{_FIELD_PATTERN}$', '\\1\\2'), '')
    ) AS fields
    FROM {table}"""


def parse_int_sql(field: str) -> str:
    """Build a SQL expression that parses a text field as a 32-bit integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS INTEGER) END"


PARSED_LINES = f"""
event_fields AS ({_split_lines_sql("event_lines")}),
impression_fields AS ({_split_lines_sql("impression_lines")}),
file_events AS (
    SELECT {parse_int_sql("fields[1]")} AS timestamp, fields[2] AS event_id, {parse_int_sql("fields[3]")} AS advertiser_id,
           fields[4] AS user_id, fields[5] AS event_type, delivery_day
    FROM event_fields WHERE trim(line, ' ') <> ''
),
file_impressions AS (
    SELECT {parse_int_sql("fields[1]")} AS timestamp, {parse_int_sql("fields[2]")} AS advertiser_id,
           {parse_int_sql("fields[3]")} AS creative_id, fields[4] AS user_id, delivery_day
    FROM impression_fields WHERE trim(line, ' ') <> ''
)"""
