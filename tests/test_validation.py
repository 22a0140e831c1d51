from dataclasses import replace
from decimal import Decimal

import pytest

from tests.edge_data import VALIDATION_CASES
from tests.support import (
    NOON,
    make_df,
    collect_rows,
    uuid,
    collect_values,
    make_raw_event,
)
from tillstream.operators.validation import (
    ValidationRules,
    select_valid_events,
    clean_events,
    rejected,
    validate_rows,
)
from tillstream.plans.period import RULES

STORE_CONSTRAINT_REASONS = ("bad_uuid", "too_long", "price_not_storable")


def make_parsed_df(spark, *row_overrides):
    rows = [
        make_raw_event(seq, **overrides) | {"seq": seq}
        for seq, overrides in enumerate(row_overrides)
    ]
    return make_df(spark, "raw_events", rows)


@pytest.fixture
def faulty_rows(spark):
    return make_parsed_df(spark, *(overrides for overrides, _ in VALIDATION_CASES))


def test_rejection_reason_is_first_failed_rule(faulty_rows):
    reasons = [
        row["reason"] for row in collect_rows(validate_rows(faulty_rows, RULES), "seq")
    ]
    assert reasons == [reason for _, reason in VALIDATION_CASES]


def test_clean_events_applies_rules_but_not_store_constraints(faulty_rows):
    expected = [
        seq
        for seq, (_, reason) in enumerate(VALIDATION_CASES)
        if reason in (None, *STORE_CONSTRAINT_REASONS)
    ]
    assert collect_values(clean_events(faulty_rows, RULES), "seq") == expected


def test_valid_rows_are_normalised_and_rejected_rows_are_unchanged(spark):
    raw_fields = {
        "event_id": f" {uuid(0).upper()}",
        "user_id": " \tu ",
        "product_name": "  ",
    }
    view = {"event_type": "View"}
    validated_df = validate_rows(
        make_parsed_df(
            spark, raw_fields | {"price": 1.005}, view, raw_fields | {"price": -1.0}
        ),
        RULES,
    )

    purchase, view = collect_rows(select_valid_events(validated_df), "seq")
    assert [purchase[name] for name in raw_fields] == [uuid(0), "\tu", ""]
    assert (purchase["price"], purchase["event_timestamp"]) == (Decimal("1.01"), NOON)
    assert (view["event_type"], view["price"]) == ("view", None)

    (rejected_row,) = collect_rows(rejected(validated_df))
    assert make_raw_event(2, **raw_fields, price=-1.0).items() <= rejected_row.items()


@pytest.mark.parametrize(
    ("setting", "change", "reason"),
    [
        ({"min_price": 20.0}, {}, "price_below_min"),
        ({"min_price": -5.0}, {"price": -1.0}, "price_not_storable"),
        (
            {"future_allowance_seconds": 60},
            {"event_timestamp": "2024-01-31 00:01:00"},
            None,
        ),
        ({"required_fields": ["price"]}, {"price": None}, "missing_required"),
        ({"required_fields": []}, {"user_id": None}, "missing_required"),
        ({"clock": None}, {"event_timestamp": "2024-06-01 00:00:00"}, None),
        (
            {"clock": None},
            {"event_timestamp": "2999-01-01 00:00:00"},
            "future_timestamp",
        ),
    ],
)
def test_settings_override_rules_but_not_store_constraints(
    spark, setting, change, reason
):
    assert collect_values(
        validate_rows(make_parsed_df(spark, change), replace(RULES, **setting)),
        "reason",
    ) == [reason]


def test_unknown_required_field_raises_value_error():
    with pytest.raises(ValueError, match="colour"):
        ValidationRules(required_fields=["colour"])
