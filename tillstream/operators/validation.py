"""Validation rules and storage constraints for parsed event rows.

All checks are plain column expressions, so they work in both batch and streaming queries, need no
shuffle, and never raise on a bad value. There are two ways to apply them:

* :func:`clean_events` and its individual steps drop invalid rows;
* :func:`validate_rows` keeps every row and records the first failed rule, for jobs that quarantine
  invalid rows.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, lower, struct, trim, when

from tillstream.functions.identifiers import is_uuid
from tillstream.functions.times import (
    timestamp_or_now,
    parse_event_time,
    shift_timestamp,
)
from tillstream.schema import (
    EVENT_FIELDS,
    EVENT_TYPES,
    MAX_LENGTHS,
    PRICE_UPPER_BOUND,
    PRICE_TYPE,
    REQUIRED_FIELDS,
    TEXT_FIELDS,
    VIEW,
)

RAW_FIELDS = (*EVENT_FIELDS, "corrupt_record")

# Rejection reasons, in the order the checks are applied.
REJECT_REASONS = (
    "corrupt_record",
    "missing_required",
    "bad_event_type",
    "price_below_min",
    "bad_timestamp",
    "future_timestamp",
    "bad_uuid",
    "too_long",
    "price_not_storable",
)


@dataclass(frozen=True)
class ValidationRules:
    """Configurable validation settings. ``clock`` defaults to the current time."""

    required_fields: Sequence[str] = REQUIRED_FIELDS
    min_price: float = 0.0
    future_allowance_seconds: float = 0
    clock: datetime | None = None

    def __post_init__(self):
        if unknown := sorted(set(self.required_fields) - set(EVENT_FIELDS)):
            raise ValueError(f"Required fields that events do not have: {unknown}")


DEFAULT_RULES = ValidationRules()


def _is_parsed() -> Column:
    return col("corrupt_record").isNull()


def _all_not_null(fields: Sequence[str]) -> Column:
    return reduce(operator.and_, (col(name).isNotNull() for name in fields), lit(True))


def _has_allowed_type(allowed: Sequence[str] = EVENT_TYPES) -> Column:
    return lower("event_type").isin(*allowed)


def _meets_min_price(min_price: float) -> Column:
    return col("price").isNull() | (col("price") >= min_price)


def _has_timestamp() -> Column:
    return col("event_timestamp").isNotNull()


def _is_not_in_future(clock: Column, allowance_seconds: float) -> Column:
    return col("event_timestamp") <= shift_timestamp(
        clock, timedelta(seconds=allowance_seconds)
    )


def _storage_constraints() -> dict[str, Column]:
    length_checks = (
        length(name) <= max_length for name, max_length in MAX_LENGTHS.items()
    )
    price = col("price")
    return {
        "missing_required": _all_not_null(REQUIRED_FIELDS),
        "bad_uuid": is_uuid(col("event_id")),
        "too_long": reduce(operator.and_, length_checks),
        "bad_event_type": col("event_type").isin(*EVENT_TYPES),
        # Spark treats NaN as greater than any number, so the upper bound also rejects it.
        "price_not_storable": price.isNull()
        | ((price >= 0) & (price < PRICE_UPPER_BOUND)),
    }


def _first_failure_reason(checks: Mapping[str, Column]) -> Column:
    return coalesce(*(when(~condition, reason) for reason, condition in checks.items()))


def drop_corrupt(rows: DataFrame) -> DataFrame:
    """Filter out corrupt records and drop the ``corrupt_record`` column."""
    return rows.filter(_is_parsed()).drop("corrupt_record")


def require_fields(
    rows: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Drop rows with a null in any of the given fields."""
    return rows.filter(_all_not_null(fields))


def trim_strings(rows: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Trim surrounding spaces, but not tabs or other whitespace. All-space values become empty."""
    return rows.withColumns({name: trim(name) for name in fields})


def filter_event_type(
    rows: DataFrame, allowed: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Keep rows with an allowed event type, ignoring case."""
    return rows.filter(_has_allowed_type(allowed))


def normalize_event_type(rows: DataFrame) -> DataFrame:
    """Lowercase the event type."""
    return rows.withColumn("event_type", lower("event_type"))


def filter_min_price(rows: DataFrame, min_price: float = 0.0) -> DataFrame:
    """Drop rows priced below ``min_price``. Rows with a null price are kept."""
    return rows.filter(_meets_min_price(min_price))


def null_view_price(rows: DataFrame) -> DataFrame:
    """Set the price to null for view events, since nothing was paid."""
    return rows.withColumn(
        "price", when(~col("event_type").eqNullSafe(VIEW), col("price"))
    )


def parse_timestamps(rows: DataFrame) -> DataFrame:
    """Parse ``event_timestamp`` strings into timestamps. Malformed values become null."""
    return rows.withColumn("event_timestamp", parse_event_time(col("event_timestamp")))


def drop_bad_timestamp(rows: DataFrame) -> DataFrame:
    """Drop rows whose timestamp :func:`parse_timestamps` could not parse."""
    return rows.filter(_has_timestamp())


def drop_future_events(
    rows: DataFrame, clock: datetime | None = None, allowance_seconds: float = 0
) -> DataFrame:
    """Drop events later than ``clock`` plus a clock skew allowance. There is no maximum age."""
    return rows.filter(_is_not_in_future(timestamp_or_now(clock), allowance_seconds))


def clean_events(rows: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """Validate and normalise parsed rows without deduplicating. Extra columns pass through.

    Order matters: nulls are checked before trimming, so an all-space value is kept as an empty
    string, and the minimum price is checked before view prices are set to null.
    """
    return (
        rows.transform(drop_corrupt)
        .transform(require_fields, rules.required_fields)
        .transform(trim_strings)
        .transform(filter_event_type)
        .transform(normalize_event_type)
        .transform(filter_min_price, rules.min_price)
        .transform(null_view_price)
        .transform(parse_timestamps)
        .transform(drop_bad_timestamp)
        .transform(drop_future_events, rules.clock, rules.future_allowance_seconds)
    )


def check_storage_constraints(events: DataFrame) -> DataFrame:
    """Add ``reason``: the first storage constraint a cleaned event violates, or null."""
    return events.withColumn("reason", _first_failure_reason(_storage_constraints()))


def cast_to_storage(events: DataFrame) -> DataFrame:
    """Lowercase the event ID and round the price half up to two decimal places.

    Check storage constraints first: a price that overflows is cast to null, which looks valid.
    """
    return events.withColumns(
        {"event_id": lower("event_id"), "price": col("price").try_cast(PRICE_TYPE)}
    )


def enforce_contract(events: DataFrame) -> DataFrame:
    """Check storage constraints on cleaned events. See :func:`validate_rows` for the output."""
    return _select_validation_output(
        check_storage_constraints(events.withColumn("original", struct(*EVENT_FIELDS)))
    )


def validate_rows(
    rows: DataFrame, rules: ValidationRules = DEFAULT_RULES, now: Column | None = None
) -> DataFrame:
    """Apply validation rules and storage constraints to parsed rows without dropping any.

    ``reason`` holds the first failed rule. If it is null, the event fields are ready to store;
    otherwise they are null and ``original`` holds the raw values. Extra columns pass through.
    Split the result with :func:`select_valid_events` and :func:`rejected`.

    If ``rules.clock`` is unset and ``now`` is provided, ``now`` is used as the current time.
    """
    clock = timestamp_or_now(rules.clock) if rules.clock or now is None else now
    checks = {
        "corrupt_record": _is_parsed(),
        "missing_required": _all_not_null(
            [f"original.{name}" for name in rules.required_fields]
        ),
        "bad_event_type": _has_allowed_type(),
        "price_below_min": _meets_min_price(rules.min_price),
        "bad_timestamp": _has_timestamp(),
        "future_timestamp": _is_not_in_future(clock, rules.future_allowance_seconds),
    }
    return (
        rows.withColumn("original", struct(*RAW_FIELDS))
        .transform(trim_strings)
        .transform(parse_timestamps)
        .withColumn("reason", _first_failure_reason(checks))
        .transform(normalize_event_type)
        .transform(null_view_price)
        .withColumn(
            "reason", coalesce("reason", _first_failure_reason(_storage_constraints()))
        )
        .drop("corrupt_record")
        .transform(_select_validation_output)
    )


def _select_validation_output(judged: DataFrame) -> DataFrame:
    """Keep storage-typed fields only for valid rows, and ``original`` only for rejected rows."""
    is_valid = col("reason").isNull()
    event_columns = {name: when(is_valid, col(name)) for name in EVENT_FIELDS}
    return cast_to_storage(judged).withColumns(
        {**event_columns, "original": when(~is_valid, col("original"))}
    )


def select_valid_events(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with their storage types."""
    return validated.filter(col("reason").isNull()).drop("reason", "original")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their original values and rejection reason."""
    validation_cols = (*EVENT_FIELDS, "original", "reason")
    extra_cols = [name for name in validated.columns if name not in validation_cols]
    return validated.filter(col("reason").isNotNull()).select(
        *extra_cols, "original.*", "reason"
    )
