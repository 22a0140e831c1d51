"""Test that the batch jobs are idempotent."""

from dataclasses import replace
from datetime import timedelta

import pytest

from tests.support import NOON, columns, make_df, stored, collect_values
from tillstream.jobs.daily_totals import DailyTotals
from tillstream.operators.validation import rejected
from tillstream.sinks.parquet_tables import UpsertTable

DAY = timedelta(days=1)


def test_daily_totals_merge_late_events_exactly_once(spark, folder):
    events = [
        stored(0),
        stored(1, product_id="old", ingested_at=None),
        stored(2, ingested_at=NOON + 5 * DAY),
        stored(3, product_id="new", ingested_at=NOON + DAY),
    ]
    for cutoff in (NOON + DAY, NOON + DAY, None, None):
        totals = DailyTotals(folder)
        totals.merge(make_df(spark, "user_events", events), cutoff)

    assert totals.merged_until() > NOON + 5 * DAY
    assert collect_values(
        totals.read(NOON + DAY), "product_id", "purchases", "merge_action"
    ) == [
        ("PROD_000001", 2, "updated"),
        ("new", 1, "inserted"),
        ("old", 1, "unchanged"),
    ]


def test_daily_totals_raise_on_unmerged_events_behind_watermark(spark, folder):
    totals = DailyTotals(folder)
    totals.merge(make_df(spark, "user_events", [stored(0)]))
    with pytest.raises(ValueError, match="totals lack"):
        totals.merge(make_df(spark, "user_events", [stored(0), stored(1)]))


def test_upsert_table_keeps_latest_row_per_key_across_merges(spark, folder):
    table = UpsertTable(folder, "key string, value long", ["key"], merge_every=2)
    writes = [("a", False), ("b", False), ("a", True), ("b", False), ("c", False)]
    for version, (key, removed) in enumerate(writes, start=8):
        table.upsert(
            columns(spark, key=[key], value=[version], removed=[removed]), version
        )
    table.upsert(columns(spark, key=["replayed"], value=[0]), 12)

    assert collect_values(table.read(), "key", "value") == [("b", 11), ("c", 12)]
    assert collect_values(table.read(before=10), "key", "value") == [("a", 8), ("b", 9)]
    superseded = sorted(int(path.rpartition("=")[2]) for path in table.superseded())
    assert superseded == [8, 9, 9, 10, 11, 11]
