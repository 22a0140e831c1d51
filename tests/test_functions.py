import math
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tests.support import columns
from tillstream.functions import identifiers, numbers, times


def apply(spark, func, *column_values):
    df = columns(
        spark,
        **{f"c{index}": list(values) for index, values in enumerate(column_values)},
    )
    return df.select(func(*map(F.col, df.columns))).toArrow()[0].to_pylist()


def test_event_id_is_md5_of_user_product_and_timestamp(spark):
    key_values = ["USER_000001", None], ["PROD_000001"] * 2, ["2024-01-01 00:00:00"] * 2
    ids = apply(spark, identifiers.derive_event_id, *key_values)
    assert ids == ["c06fd019-36d9-7b72-b014-63fe31466b01", None]


def test_entity_ids_are_zero_padded_without_truncation(spark):
    ids = apply(
        spark,
        lambda col: identifiers.format_entity_id("USER", col),
        [7, 12_345_678, None],
    )
    assert ids == ["USER_000007", "USER_12345678", None]


def test_is_uuid_requires_full_match(spark):
    valid = "C06FD019-36d9-7b72-b014-63fe31466b01"
    inputs = [
        valid,
        valid + "\n",
        " " + valid,
        valid.replace("-", ""),
        valid.replace("C", "G"),
    ]
    assert apply(spark, identifiers.is_uuid, inputs) == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_parse_event_time_accepts_only_valid_timestamps_in_expected_format(spark):
    valid = [
        "2024-02-29 23:59:59",
        "2024-03-10 02:30:00",
        "1582-10-10 00:00:00",
        "0001-01-01 00:00:00",
    ]
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00.5",
        "2024-01-01 00:00:00\n",
        "2024-1-1 0:0:0",
        "0000-01-01 00:00:00",
        "2024-01-01",
        "now",
        None,
    ]
    expected = [datetime.fromisoformat(text + "Z") for text in valid] + [None] * len(
        invalid
    )
    assert apply(spark, times.parse_event_time, valid + invalid) == expected


def test_datetime_functions_use_utc_and_support_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2024, 1, 8, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
    ]
    formatted = apply(spark, times.format_event_time, timestamps)
    assert formatted == ["2024-01-08 00:00:00", "1969-12-31 23:59:59"]
    assert apply(spark, times.utc_date, timestamps) == [
        date(2024, 1, 8),
        date(1969, 12, 31),
    ]
    assert apply(spark, times.week_start, timestamps) == [
        date(2024, 1, 8),
        date(1969, 12, 29),
    ]
    assert apply(spark, times.hour_of_day, timestamps) == [0, 23]


def test_ratios_round_half_away_from_zero_without_double_rounding(spark):
    just_below_half = (5 * 10**14 - 1, 10**17)
    pairs = [(1005, 1000), (-1005, 1000), (2, 3), just_below_half, (1, 0)]
    ratios = apply(
        spark,
        lambda numerator, denominator: numbers.rounded_ratio(
            numerator, denominator, DecimalType(20, 2)
        ),
        *zip(*pairs, strict=True),
    )
    assert ratios == [
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("0.67"),
        Decimal("0.00"),
        None,
    ]


def test_format_price_uses_two_decimal_places(spark):
    prices = [1.005, -1.005, 1e7, math.nan, math.inf, -math.inf, None]
    expected = ["1.01", "-1.01", "10000000.00", "NaN", "Inf", "-Inf", None]
    assert apply(spark, numbers.format_price, prices) == expected
