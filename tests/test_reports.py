"""Test report boundary conditions against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    NOON,
    SECOND,
    make_df,
    collect_rows,
    stored,
    uuid,
    collect_values,
)
from tillstream.reports import health, logs, products, timeliness, users

DAY = 86_400


@pytest.fixture
def events(spark):
    """Return an event DataFrame factory. ``at`` and ``stored_at`` are in seconds after noon."""

    def make_event(index, at=0, stored_at=0, **fields):
        ingested_at = None if stored_at is None else NOON + stored_at * SECOND
        return stored(
            index, event_timestamp=NOON + at * SECOND, ingested_at=ingested_at, **fields
        )

    return lambda *rows: make_df(
        spark, "user_events", [make_event(n, **r) for n, r in enumerate(rows)]
    )


def test_performance_report_computes_expected_metrics(events):
    events_df = events(
        {"stored_at": -1, "event_type": "view"},
        {"stored_at": 119.01},
        {"stored_at": None},
    )
    assert collect_rows(health.performance_report(events_df, NOON + 599 * SECOND)) == [
        {
            "total_events": 3,
            "avg_events_per_minute": Decimal("1.50"),
            "recent_events_per_minute": Decimal("0.10"),
            "avg_latency_seconds": Decimal("59.01"),
            "max_latency_seconds": Decimal("119.01"),
            "view_percentage": Decimal("33.3"),
            "purchase_percentage": Decimal("66.7"),
            "unique_event_ids": 3,
            "duplicates": 0,
        }
    ]


def test_z_score_at_threshold_is_not_flagged_as_drift(events):
    views = [{"event_type": "view"}] * 21 + [{"event_type": "view", "at": 3600}] * 22
    hours = collect_rows(health.event_mix_drift(events(*views)), "hour_start")
    assert hours[0]["z_score"] == -3
    assert [hour["drifted"] for hour in hours] == [False, True]


def test_pending_event_is_counted_in_every_outage_it_spans(events):
    commits = [{"at": offset, "stored_at": offset} for offset in (0, 600, 1201, 5000)]
    events_df = events(
        *commits, {"at": 1200, "stored_at": 5000}, {"at": 1201, "stored_at": 5000}
    )
    outages = timeliness.ingestion_outages(events_df)
    assert collect_values(outages, "gap_seconds", "waiting_events") == [
        (601, 1),
        (3799, 2),
    ]


def test_lateness_ignores_events_in_same_commit(events):
    first_commit = [{"at": -DAY}, {"at": 0}]
    second_commit = [{"at": offset, "stored_at": 1} for offset in (-60, -61, DAY)]
    profile = timeliness.late_arrival_profile(
        events(*first_commit, *second_commit), [60, 600]
    )
    assert collect_values(profile, "limit_seconds", "late_share") == [
        (60, 0.2),
        (600, 0.0),
    ]


def test_session_continues_when_gap_equals_timeout(events):
    events_df = events(
        *({"at": offset, "product_id": str(offset)} for offset in (0, 1800, 3600, 5401))
    )
    sessions = collect_values(
        users.user_sessions(events_df), "session_no", "entry_product", "exit_product"
    )
    assert sessions == [(1, "0", "3600"), (2, "5401", "5401")]


def test_attribution_lookback_window_includes_both_bounds(events):
    views = [
        {"at": offset, "event_type": "view"} for offset in (-DAY - 1, -DAY, 0, 0, 1)
    ]
    purchases = [{"at": 0}, {"at": DAY + 1}, {"at": DAY + 2}]
    attributed = users.purchase_attribution(events(*views, *purchases))
    assert collect_values(
        attributed, "views_before", "view_event_id", "seconds_to_purchase"
    ) == [
        (0, None, None),
        (1, uuid(4), DAY),
        (3, min(uuid(2), uuid(3)), 0),
    ]


def test_weekly_active_users_window_uses_calendar_days(events):
    activity = [("a", 0), ("a", 1), ("b", 7), ("b", 8), ("a", 20)]
    events_df = events(*({"user_id": user, "at": day * DAY} for user, day in activity))
    actual = collect_values(
        users.rolling_active_users(events_df), "event_date", "new_users", "weekly_users"
    )
    expected = [(0, 1, 1), (1, 0, 1), (7, 1, 2), (8, 0, 1), (20, 0, 1)]
    assert actual == [
        (date(2024, 1, 10) + timedelta(day), *counts) for day, *counts in expected
    ]


def test_reverting_to_earlier_label_creates_new_version(events):
    events_df = events(
        *({"at": offset, "product_name": name} for offset, name in enumerate("aaAaaa"))
    )
    history = products.product_label_history(events_df)
    assert collect_values(
        history, "version_no", "product_name", "valid_to", "events"
    ) == [
        (1, "a", NOON + 2 * SECOND, 2),
        (2, "A", NOON + 3 * SECOND, 1),
        (3, "a", None, 3),
    ]


def test_retry_episodes_classifies_every_outcome(spark):
    # Synthetic log messages.
    attempt_1, attempt_2 = (
        f"Database operation failed (attempt {n}/3): timeout" for n in (1, 2)
    )
    success = "Batch 7: Processed 20 records, inserted 20 in 0.29s"
    messages = [
        attempt_2,
        attempt_1,
        attempt_2,
        success,
        attempt_1,
        attempt_1,
        attempt_2,
    ]
    messages += ["Database operation failed after 3 attempts", attempt_1]
    log_rows = [
        {
            "instance_id": 1,
            "line_no": n,
            "log_line": f"2024-01-10 12:00:0{n},500 - a - B - {text}",
        }
        for n, text in enumerate(messages)
    ]
    episodes = logs.retry_episodes(make_df(spark, "job_logs", log_rows * 2))
    assert collect_values(
        episodes, "line_no", "outcome", "warnings", "duration_seconds"
    ) == [
        (1, "recovered", 2, 2),
        (4, "interrupted", 1, 1),
        (5, "failed", 2, 2),
        (8, "open", 1, None),
    ]
