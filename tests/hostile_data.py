"""Small synthetic test tables containing ties, nulls, boundary values and malformed lines."""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

FIRST_DAY = datetime.date(2025, 3, 3)
START = 1740960000
HOUR, DAY = 3600, 86400

USERS = [
    "ann",
    "ANN",
    "ann ",
    "",
    "gäst",
    "端末",
    "～",
    "\U0001f600",
    "x" * 3000,
    *(f"u{n}" for n in range(12)),
]
ADVERTISERS = [0, 1, 2, 3, 4, -5, 2**40]
CREATIVES = [0, 1, 2, 3, 4, 5, 6, 7, -(2**63), 2**63 - 1]
EDGE_CASE_EVENT_TYPES = [
    "Click",
    "click ",
    " visit",
    "réservation",
    "réservation",
    'a,"b"\\',
    "",
    "two\r\nlines",
]
INVALID_TIMESTAMPS = [-1, 0, -DAY - 1, 2**31 - 1, -(2**31)]

# Only the few most frequent keys in the tables reach this row count.
HOT_KEY_ROWS = 60

# Time offsets in seconds, at and around the thresholds of the time-based rules.
TIME_DELTAS = [
    0,
    0,
    1,
    2,
    3,
    10,
    11,
    59,
    60,
    61,
    300,
    301,
    1799,
    1800,
    1801,
    3600,
    3601,
    DAY - 1,
    DAY,
    7 * DAY,
    30 * DAY,
]

_INT = pa.int32()
_LONG = pa.int64()
_TEXT = pa.string()
_DATE = pa.date32()
_RAW_LINE_COLUMNS = {
    "file_name": _TEXT,
    "line_no": _LONG,
    "line": _TEXT,
    "delivery_day": _DATE,
}
COLUMNS = {
    "ad_events": {
        "timestamp": _INT,
        "event_id": _TEXT,
        "advertiser_id": _LONG,
        "user_id": _TEXT,
        "event_type": _TEXT,
        "delivery_day": _DATE,
    },
    "ad_impressions": {
        "timestamp": _INT,
        "advertiser_id": _LONG,
        "creative_id": _LONG,
        "user_id": _TEXT,
        "delivery_day": _DATE,
    },
    "event_lines": _RAW_LINE_COLUMNS,
    "impression_lines": _RAW_LINE_COLUMNS,
    "user_links": {"timestamp": _INT, "user_id": _TEXT, "linked_user_id": _TEXT},
    "advertisers": {
        "advertiser_id": _LONG,
        "advertiser_name": _TEXT,
        "time_zone": _TEXT,
        "click_window_days": _INT,
        "view_window_days": _INT,
        "frequency_cap": _INT,
    },
    "creatives": {
        "creative_id": _LONG,
        "advertiser_id": _LONG,
        "campaign_id": _LONG,
        "channel": _TEXT,
        "cpm_cents": _INT,
    },
    "events": {
        "event_id": _LONG,
        "ts": pa.timestamp("us"),
        "user_id": _LONG,
        "event_type": _TEXT,
        "props": _TEXT,
    },
    "ad_orders": {
        "order_id": _LONG,
        "timestamp": _INT,
        "advertiser_id": _LONG,
        "user_id": _TEXT,
        "value_cents": _INT,
    },
    "erasure_requests": {"user_id": _TEXT, "request_day": _DATE},
}


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to ``folder`` as Parquet. Tables that are not provided are written empty."""
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def write_adversarial_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    events, impressions = _generate_logs(rng)
    return write_tables(
        folder,
        ad_events=events,
        ad_impressions=impressions,
        event_lines=_generate_csv_lines(
            rng, "ad_events", events[::2] + _generate_logs(rng)[0][::3]
        ),
        impression_lines=_generate_csv_lines(
            rng, "ad_impressions", impressions[::2] + _generate_logs(rng)[1][::3]
        ),
        user_links=_generate_identity_links(rng),
        advertisers=[
            (0, "Zero, Ltd.", "America/New_York", 7, 1, 3),
            (1, "Ünö", "Australia/Sydney", 0, None, 0),
            (2, None, "Mars/Olympus", None, 0, None),
            (3, "Zero, Ltd.", "+09:00", 2**31 - 1, 30, 1),
            (-5, "Minus", "PST", 1, 7, 2),
            (99, "Silent", None, 1, 1, 1),
        ],
        creatives=[
            (0, 0, 10, "display", 2**31 - 1),
            (1, 0, 10, "video", 900),
            (2, 1, None, "social", None),
            (3, 1, 11, None, 250),
            (4, 2, 11, "billboard", 0),
            (5, 2, 12, "audio", 75),
            (6, 2, 12, "video", 75),
            (99, 99, 13, "native", 1),
        ],
        events=_generate_activity(rng),
        ad_orders=_generate_orders(rng, events),
        erasure_requests=[
            (user, FIRST_DAY) for user in ("ann", "ann", "", "busy", "nobody", None)
        ],
    )


def _generate_logs(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    events, impressions = [], []

    def add_random_record(timestamp: int, advertiser: int, user: str) -> None:
        if rng.random() < 0.55:
            impressions.append((timestamp, advertiser, rng.choice(CREATIVES), user))
        else:
            event_type = rng.choice(
                ["click", "click", "visit", "purchase"]
                if rng.random() < 0.9
                else EDGE_CASE_EVENT_TYPES
            )
            events.append(
                (
                    timestamp,
                    rng.choice(["a", "b", f"e{len(events)}"]),
                    advertiser,
                    user,
                    event_type,
                )
            )

    for _ in range(130):
        advertiser, user = rng.choice(ADVERTISERS), rng.choice(USERS)
        timestamp = START + rng.randrange(41 * 24) * HOUR - rng.randrange(3)
        for _ in range(rng.randrange(1, 14)):
            add_random_record(
                timestamp + rng.choice([-1, 1]) * rng.choice(TIME_DELTAS),
                advertiser,
                user,
            )
            timestamp += rng.choice([0, 0, 0, 1, 60])
    for _ in range(700):
        add_random_record(
            START
            + rng.randrange(0, 42 * 24, 19) * HOUR
            + rng.choice([-1, 1]) * rng.choice(TIME_DELTAS),
            0,
            "busy",
        )
    timestamp = START + 9 * DAY
    for _ in range(900):
        timestamp += (
            rng.choice([0, 1, 7, 30, 59, 60, 61, 62]) if rng.random() < 0.995 else HOUR
        )
        events.append((timestamp, "stuck", 1, "stuck", "click"))
        if rng.random() < 0.2:
            impressions.append((timestamp - rng.randrange(4), 1, 1, "stuck"))
    return _simulate_delivery(rng, events), _simulate_delivery(rng, impressions)


def _simulate_delivery(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Return the rows in random order with duplicates, late arrivals, invalid timestamps and nulls injected."""
    delivered = []
    for timestamp, *fields in rows:
        event_day = (timestamp - START) // DAY
        timestamp = rng.choice(INVALID_TIMESTAMPS) if rng.random() < 0.02 else timestamp
        row = [None if rng.random() < 0.03 else value for value in (timestamp, *fields)]
        for _ in range(rng.choice([1] * 8 + [2, 3])):
            arrival_day = min(
                max(event_day + rng.choice([0] * 8 + [1, 3, 4, 20]), 0), 41
            )
            delivered.append((*row, FIRST_DAY + datetime.timedelta(arrival_day)))
    rng.shuffle(delivered)
    return delivered


def _generate_csv_lines(
    rng: random.Random, table_name: str, rows: list[tuple]
) -> list[tuple]:
    """Serialize rows as CSV lines, deliberately corrupting about 20% of them."""
    header = list(COLUMNS[table_name])[:-1]
    edge_case_numbers = [
        "n/a",
        " 1",
        "1 ",
        "1.0",
        "+1",
        "001",
        "-0",
        "+",
        "1e3",
        "2147483648",
        "-2147483648",
        "0x1",
    ]
    corruptions = [
        lambda fields: header,
        lambda fields: [f'"{name}"' for name in header],
        lambda fields: [*header, "extra"],
        lambda fields: [""],
        lambda fields: ["   "],
        lambda fields: [""] * len(fields),
        lambda fields: fields[: rng.randrange(1, len(fields))],
        lambda fields: [*fields, ""],
        lambda fields: [*fields, "slot=2", "y" * 5000],
        lambda fields: [";".join(fields)],
        lambda fields: [f'"{field}"' for field in fields],
        lambda fields: [*fields[:3], '"ann,b"', *fields[4:]],
        lambda fields: [*fields[:3], "back\\slash", *fields[4:]],
        lambda fields: ["#" + fields[0], *fields[1:]],
        lambda fields: [rng.choice(edge_case_numbers), *fields[1:]],
        lambda fields: [*fields[:2], rng.choice(edge_case_numbers), *fields[3:]],
    ]
    lines = []
    for *values, day in rows:
        fields = ["" if value is None else str(value) for value in values]
        if not any(char in field for field in fields for char in '"\n'):
            fields = rng.choice(corruptions)(fields) if rng.random() < 0.2 else fields
            lines.append(
                (f"{table_name}_{day}.csv", len(lines) + 1, ",".join(fields), day)
            )
    return lines


def _generate_identity_links(rng: random.Random) -> list[tuple]:
    chain = [f"chain{n:02}" for n in range(40)]
    pairs = [
        *zip(chain, chain[1:]),
        *(("terminal", f"guest{n}") for n in range(80)),
        *[
            ("ann", "ANN"),
            ("ANN", "ann"),
            ("ann", "u1"),
            ("u1", "ANN"),
            ("u2", "u2"),
            ("u3", None),
            (None, None),
        ],
        *[
            ("", "u4"),
            ("～", "\U0001f600"),
            ("busy", "chain39"),
            ("chain00", "u5"),
            ("guest7", "u6"),
        ],
    ]
    return [(rng.choice([START, None]), *pair) for pair in pairs + pairs[::7]]


def _generate_activity(rng: random.Random) -> list[tuple]:
    edge_case_props = [
        None,
        "{",
        "{}",
        '{"k": "4"}',
        '{"k": 1.5}',
        '{"k": null}',
        '{"a": {"k": 1}}',
        "[1]",
        '{"K": 1}',
    ]
    edge_case_props += [
        '{"k": 4} junk',
        '{"k": 4}]',
        '{"k": 4}, {"k": 5}',
        '[{"k": 4}]',
        '{"k": 9223372036854775808}',
    ]
    # One time range spans the Unix epoch; the other overlaps the daylight saving gap in the test time zone.
    start_times = [
        datetime.datetime(1969, 12, 31, 23, 58),
        datetime.datetime(2025, 3, 9, 2, 58),
    ]
    return [
        (
            rng.randrange(5),
            rng.choice(start_times)
            + datetime.timedelta(milliseconds=rng.randrange(240_000)),
            rng.choice([1, 2, 3, None]),
            rng.choice(["view", "view", "click", "purchase", None]),
            (
                rng.choice(edge_case_props)
                if rng.random() < 0.2
                else f'{{"k": {rng.randrange(-4, 9)}}}'
            ),
        )
        for _ in range(1500)
    ]


def _generate_orders(rng: random.Random, events: list[tuple]) -> list[tuple]:
    """Generate zero to two orders per purchase, a few for other events, and a burst within a single second."""
    order_keys = [
        (row[0], *row[2:4])
        for row in events
        if row[4] == "purchase" or rng.random() < 0.03
    ]
    order_keys = [
        key for key in order_keys for _ in range(rng.choice([0, 1, 1, 2]))
    ] + [(0, 0, "busy")] * 80
    values_cents = [None, 0, -250, 1999, 2**31 - 1]
    orders = [
        (2**40 + i, *key, rng.choice(values_cents)) for i, key in enumerate(order_keys)
    ]
    return orders + orders[::9]
