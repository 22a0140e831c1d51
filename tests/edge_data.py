"""A small edge-case dataset covering ties, boundary values, skewed keys and invalid records.

All values, including the log lines and the corrupted text, are synthetic test data.
"""

import math
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import (
    NOON,
    SECOND,
    make_clean_event,
    to_csv_text,
    stored,
    uuid,
    make_raw_event,
)
from tillstream.plans.period import (
    REFERENCE_TIME,
    LAST_WEEK_START,
    MID_PERIOD,
    PERIOD_START,
)
from tillstream.sources.records import HEADER

ONE_MICROSECOND = timedelta(microseconds=1)
TEN_MINUTES = timedelta(minutes=10)

# EMOJI sorts after WIDE_TILDE by code point but before it by UTF-16 code unit.
WIDE_TILDE = "\N{FULLWIDTH TILDE}"
EMOJI = "\N{GRINNING FACE}"

# Pairs of (field overrides for a valid purchase, expected rejection reason or None if accepted).
VALIDATION_CASES = [
    ({}, None),
    ({"user_id": None}, "missing_required"),
    ({"event_timestamp": None, "price": -1.0}, "missing_required"),
    ({"event_id": None}, "missing_required"),
    ({"product_name": "   "}, None),
    ({"product_name": 'Pan, 12" \\ "deep"'}, None),
    ({"event_type": " PURCHASE "}, None),
    ({"event_type": "\tview"}, "bad_event_type"),
    ({"event_type": "view\N{NO-BREAK SPACE}"}, "bad_event_type"),
    ({"event_type": "click", "price": -1.0}, "bad_event_type"),
    ({"price": -0.01}, "price_below_min"),
    ({"price": -0.01, "event_type": "view"}, "price_below_min"),
    ({"price": -math.inf}, "price_below_min"),
    ({"price": 0.0}, None),
    ({"price": None}, None),
    ({"price": 1.005}, None),
    ({"price": 99999999.994}, None),
    ({"price": 99999999.995}, "price_not_storable"),
    ({"price": math.nan}, "price_not_storable"),
    ({"price": math.inf}, "price_not_storable"),
    ({"price": math.nan, "event_type": "View"}, None),
    ({"event_timestamp": "2024-01-10T12:00:00"}, "bad_timestamp"),
    ({"event_timestamp": " 2024-01-10 12:00:00"}, "bad_timestamp"),
    ({"event_timestamp": "2023-02-29 12:00:00"}, "bad_timestamp"),
    ({"event_timestamp": "2024-01-10 24:00:00", "event_id": "x"}, "bad_timestamp"),
    ({"event_timestamp": "1969-12-31 23:59:59"}, None),
    ({"event_timestamp": "1500-06-01 00:00:00"}, None),
    ({"event_timestamp": "2024-01-31 00:00:00"}, None),
    ({"event_timestamp": "2024-01-31 00:00:01"}, "future_timestamp"),
    ({"event_timestamp": "2024-01-31 00:01:00"}, "future_timestamp"),
    ({"event_timestamp": "2024-01-31 00:01:01"}, "future_timestamp"),
    ({"event_timestamp": "2024-01-31 00:00:30", "event_id": "x"}, "future_timestamp"),
    ({"event_id": uuid("padded").upper() + " "}, None),
    ({"event_id": uuid("bare").replace("-", "")}, "bad_uuid"),
    ({"event_id": " ", "user_id": "U" * 21}, "bad_uuid"),
    ({"user_id": " " + EMOJI * 20}, None),
    ({"user_id": "U" * 21, "price": math.nan}, "too_long"),
    ({"product_id": "P" * 21}, "too_long"),
    ({"product_name": "n" * 255, "product_category": "c" * 100}, None),
    ({"product_name": "n" * 5000}, "too_long"),
    ({"product_category": "c" * 101}, "too_long"),
]

_PRODUCTS = [*(f"PROD_{number:06d}" for number in range(1, 15)), WIDE_TILDE, EMOJI, ""]
_USERS = [*(f"USER_{number:06d}" for number in range(1, 9)), "user_000001", ""]
_CATEGORIES = ["Café Corner", "Cafe Corner", WIDE_TILDE, EMOJI, ""]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    return {
        "user_events": _build_user_events(rng),
        "landing_files": _build_landing_files(),
        "raw_events": _build_raw_events(rng),
        "sink_batches": _build_sink_batches(rng),
        "user_actions": _build_user_actions(rng),
        "product_catalog": _build_catalog(),
        "job_logs": _build_job_logs(rng),
    }


def _skewed_choice(rng: Random, values: list):
    return values[0] if rng.random() < 0.5 else rng.choice(values)


def _build_validation_events() -> list[dict]:
    return [
        make_raw_event(10_000 + i, **overrides)
        for i, (overrides, _) in enumerate(VALIDATION_CASES)
    ]


def _build_catalog() -> list[dict]:
    return [
        {
            "product_id": product_id,
            "product_name": "Kettle" if i % 4 else 'Two\r\nlines, "quoted" \\',
            "product_category": _CATEGORIES[i % len(_CATEGORIES)],
            "base_price": (10.05, 10.005, 100.0)[i % 3],
        }
        for i, product_id in enumerate([*_PRODUCTS[:12], "PROD_000099"])
    ]


def _build_user_events(rng: Random) -> list[dict]:
    """Build events at coarse intervals so gaps often equal a threshold or miss it by a microsecond."""
    day = timedelta(days=1)
    base_times = [PERIOD_START + days * day for days in (0, 7, 8, 14)] + [
        LAST_WEEK_START,
        REFERENCE_TIME,
    ]
    delays = [
        0 * SECOND,
        15 * SECOND,
        15 * SECOND - ONE_MICROSECOND,
        -2 * SECOND,
        TEN_MINUTES,
        9 * day,
    ]
    prices = [None, "0.00", "9.03", "9.04", "11.06", "11.07", "99999999.99"]
    events = []
    for i in range(900):
        event_time = rng.choice(base_times) + rng.randrange(-12, 12) * TEN_MINUTES
        event_time += rng.choice([0, 0, 0, 1, -1]) * ONE_MICROSECOND
        product_id = _skewed_choice(rng, _PRODUCTS)
        price = rng.choice(prices)
        default_category = _CATEGORIES[_PRODUCTS.index(product_id) % len(_CATEGORIES)]
        events.append(
            stored(
                i,
                user_id=_skewed_choice(rng, _USERS),
                product_id=product_id,
                product_name=rng.choice(["Kettle"] * 9 + ["kettle", ' a,\n"b"\\ ', ""]),
                product_category=rng.choice([default_category] * 15 + _CATEGORIES),
                event_type=rng.choice(
                    ["view"] * 12 + ["purchase"] * 6 + ["Purchase", "Total"]
                ),
                price=price and Decimal(price),
                event_timestamp=event_time,
                ingested_at=None if i % 25 == 0 else event_time + rng.choice(delays),
            )
        )
    return [
        *events,
        stored(900, event_id=uuid(900).upper()),
        stored(901, event_timestamp=datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)),
        stored(
            902, event_id=uuid("USER_000002_PROD_000001_2024-01-10 12:00:00").upper()
        ),
    ]


def _build_landing_files() -> list[dict]:
    float_literals = {"nan": "NaN", "inf": "Inf", "-inf": "-Inf"}
    validation_events = [
        e | {"price": float_literals.get(str(e["price"]), e["price"])}
        for e in _build_validation_events()
    ]
    prices = [
        "abc",
        " 1e2 ",
        "+.5",
        "5.",
        "1f",
        "0x1p3",
        "infinity",
        "nan",
        " ",
        "1,5",
        "1e999",
    ]
    prices_csv = to_csv_text(
        [make_raw_event(11_000 + n, price=price) for n, price in enumerate(prices)]
    )
    valid_csv = to_csv_text(
        [make_raw_event(i) for i in (0, 900, 12_000, 12_001, 12_001)]
    )
    record = valid_csv.splitlines()[-1]
    malformed = [
        record + ",",
        record.rpartition(",")[0],
        'a,"never closed,b',
        ",,,,,,,",
        "\t",
        "#",
    ]
    commas = "," * 30_000
    malformed += [commas, record.replace("Kettle", f'"{commas}"""')]
    malformed += [record.replace(",2024-", ',"2024-')]
    file_contents = {
        "events_20240110_120000_000001.csv": to_csv_text(validation_events),
        "events_20240110_120000_000002.csv": prices_csv,
        "events_20240110_120000_000005.csv": valid_csv,
        "events_20240110_120000_0000005.csv": "\n  \n"
        + valid_csv.replace("\r\n", "\n\n").rstrip(),
        "events_20240110_120000_000007.csv": "",
        "events_20240110_120000_000008.CSV": HEADER,
        f"events_20240110_120000_{'9' * 18}.csv": "\N{BYTE ORDER MARK}" + valid_csv,
        f"events_20240110_120000_{'9' * 19}.csv": " \r\n\r\n",
        "no header [1] 100%+{a,b}.csv": "\n".join(
            [record, HEADER, *malformed, '"",' * 7 + '""']
        ),
        ".tmp_events_20240110_120000_000003.csv": to_csv_text([make_raw_event(13_000)]),
        f"café {EMOJI}.csv": to_csv_text([make_raw_event(12_002)]),
        "_upload=1.csv": to_csv_text([make_raw_event(13_001)]),
    }
    files = [(name, NOON, text) for name, text in file_contents.items()]
    for i in range(14):
        duplicates = [
            make_raw_event(14_000 + (i + offset) // 2, price=i) for offset in (0, 1)
        ]
        modified_at = MID_PERIOD - SECOND if i > 10 else MID_PERIOD
        files.append((f"resend_{i:02d}.csv", modified_at, to_csv_text(duplicates)))
    # Invalid file names and timestamp gaps below file system resolution. The earliest file must take precedence.
    invalid_names = [
        "resend 12:00.csv",
        "../out.csv",
        "a/b.csv",
        "",
        "x" * 300,
        "~alias-0",
        "z._COPYING_",
    ]
    for i, name in enumerate(["b.csv", "a.csv", *invalid_names]):
        duplicates = [
            make_raw_event(17_000 + (i + offset) // 2, price=i) for offset in (0, 1)
        ]
        files.append(
            (name, NOON + min(i, 7) * SECOND / 10_000, to_csv_text(duplicates))
        )
    files.append(
        (
            "old.csv",
            NOON.replace(year=1969),
            to_csv_text([make_raw_event(17_001, price=69)]),
        )
    )
    column_names = ("file_name", "modified_at", "file_text")
    return [dict(zip(column_names, file, strict=True)) for file in files]


def _build_raw_events(rng: Random) -> list[dict]:
    duplicates = [
        make_raw_event(
            _skewed_choice(rng, list(range(895, 940))),
            event_type=rng.choice(["view", " VIEW", "purchase", "click"]),
            price=rng.choice([None, 1.0, 1.001, math.nan]),
            event_timestamp=rng.choice(
                ["2024-01-10 12:00:00"] + ["2024-01-31 00:00:09"] * 3
            ),
        )
        for _ in range(150)
    ]
    corrupt_rows = [
        make_raw_event(15_000, corrupt_record="a,b"),
        {"corrupt_record": ""},
    ]
    events = [
        e | {"file_name": f"f{rng.randrange(90)}"}
        for e in _build_validation_events() + duplicates
    ]
    events += [
        row | {"file_name": name}
        for row in corrupt_rows
        for name in (WIDE_TILDE, EMOJI)
    ]
    events += [
        make_raw_event(16_000 + i + offset, file_name=f"chain{i * 7 % 30}")
        for i in range(30)
        for offset in (0, 1)
    ]
    rng.shuffle(events)
    return [
        event
        | {"seq": seq, "received_at": MID_PERIOD + rng.randrange(-60, 60) * TEN_MINUTES}
        for seq, event in enumerate(events)
    ]


def _build_sink_batches(rng: Random) -> list[dict]:
    validation_events = [
        event | {"event_timestamp": NOON} for event in _build_validation_events()
    ]
    events = [
        event for event in validation_events if event["event_id"] and event["user_id"]
    ]
    for price in range(90):
        convert_case = rng.choice([str.upper, str.lower])
        event_id = convert_case(uuid(_skewed_choice(rng, range(890, 920))))
        events.append(make_clean_event(0, event_id=event_id, price=price - 3.005))
    events.append(make_clean_event(17_000, event_timestamp=NOON + ONE_MICROSECOND))
    rng.shuffle(events)
    rows = [
        e | {"batch_id": n // 6 * 2, "row_no": n % 6 + 1} for n, e in enumerate(events)
    ]
    return rows + rows[12:30]


def _build_user_actions(rng: Random) -> list[dict]:
    actions = [
        {
            "action_id": action_id,
            "user_no": _skewed_choice(rng, [2, 1, 1_234_567, None]),
            "product_id": _skewed_choice(
                rng, [*_PRODUCTS, " PROD_000001", "a\nb", None]
            ),
            "event_type": _skewed_choice(
                rng, ["purchase", "view", "Purchase ", "", None]
            ),
            "price": rng.choice(
                [None, 1.005, -1.005, 2.675, 1e22, math.nan, -math.inf]
            ),
            "occurred_at": rng.choice(
                [
                    NOON,
                    NOON + SECOND - ONE_MICROSECOND,
                    MID_PERIOD - ONE_MICROSECOND,
                    None,
                ]
            ),
        }
        for action_id in range(120)
    ]
    return [*actions, *actions[:10], {"action_id": 120}]


def _build_job_logs(rng: Random) -> list[dict]:
    messages = [
        "Streaming query started successfully",
        "Streaming query started successfully ",
        "Database operation failed (attempt 1/3): down - again",
        "Database operation failed (attempt 1/3)",
        "Database operation failed (attempt 2/3): down",
        "Database operation failed (attempt 1/5)",
        "Database operation failed after 3 attempts",
        "Batch 1: Processed 5 records, inserted 5 in 0.1",
        "note - Batch 1: Processed 5 records, inserted 5 in 0.10s",
    ]
    lines = []
    for line_no in range(600):
        instance_id = _skewed_choice(rng, range(60))
        batch_size = 10 if instance_id % 2 else rng.randrange(50)
        seconds = (
            "0.00" if instance_id % 5 == 1 else rng.choice(["0.25", "10.00", "10.01"])
        )
        batch_message = f"Batch {rng.randrange(4)}: Processed {batch_size} records, inserted 0 in {seconds}s"
        timestamp = f"{NOON + line_no * TEN_MINUTES:%Y-%m-%d %H:%M:%S},{rng.randrange(1000):03d}"
        malformed_prefixes = [
            "2024-02-30 00:00:00,000 - job - INFO - ",
            f"{timestamp} - my job - INFO - ",
            "",
        ]
        prefix = rng.choice([f"{timestamp} - job - INFO - "] * 20 + malformed_prefixes)
        line = prefix + _skewed_choice(rng, [batch_message, *messages])
        lines.append({"instance_id": instance_id, "line_no": line_no, "log_line": line})
    return lines + lines[100:200]
