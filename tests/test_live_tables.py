"""Test that live table results are unaffected by arrival order, restarts and crashes."""

from functools import partial
from itertools import product
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    NOON,
    SECOND,
    assert_same_rows,
    make_df,
    recorded_stages,
    run_sql,
    stored,
    uuid,
    collect_values,
    write_rows,
)
from tillstream.plans.index import load_expected_sql
from tillstream.plans.period import REFERENCE_TIME, RULES
from tillstream.sinks import parquet_tables
from tillstream.sources.tables import TABLE_SCHEMAS, read_table, table_path
from tillstream.streaming.intake import DeadLetterSplit, RejectAlerts, SlidingThroughput
from tillstream.streaming.sales import CategoryHourly, PriceAlerts, ProductTotals
from tillstream.streaming.visits import AbandonedViews, UserSessions

HALF_HOUR = 1800 * SECOND
DAY = 48 * HALF_HOUR


@pytest.fixture
def run_with_crash(spark, edge_data, tmp_path, monkeypatch):
    """Stream half a table, stop, write the rest, crash before checkpointing, then recover."""

    def run(live_table, source):
        rows = pq.read_table(table_path(edge_data, source)).to_pylist()
        Random(1).shuffle(rows)
        write_rows(tmp_path / "feed/first.parquet", source, rows[::2])
        stream_df = spark.readStream.schema(TABLE_SCHEMAS[source]).parquet(
            str(tmp_path / "feed")
        )
        live_table.catch_up(stream_df)

        write_rows(tmp_path / "feed/second.parquet", source, rows[1::2])
        original_write = live_table.write

        def write_and_crash(batch_df, batch_id):
            original_write(batch_df, batch_id)
            raise OSError("Crashed before saving progress")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="saving"
        ):
            patch.setattr(live_table, "write", write_and_crash)
            live_table.catch_up(stream_df)
        return live_table.catch_up(stream_df)

    return run


@pytest.mark.parametrize(
    ("make_table", "source", "query"),
    [
        (partial(RejectAlerts, rules=RULES), "raw_events", "stream_reject_alerts"),
        (SlidingThroughput, "user_events", "stream_sliding_throughput"),
        (CategoryHourly, "user_events", "stream_category_hourly"),
        (ProductTotals, "user_events", "stream_product_totals"),
        (UserSessions, "user_events", "stream_user_sessions"),
        (
            partial(AbandonedViews, clock=REFERENCE_TIME),
            "user_events",
            "stream_abandoned_views",
        ),
    ],
)
def test_rows_are_counted_exactly_once(
    run_with_crash, folder, edge_data, make_table, source, query
):
    result_df = run_with_crash(make_table(folder / "live"), source)
    assert_same_rows(result_df, run_sql(edge_data, load_expected_sql(query)))


def test_price_alerts_are_not_duplicated_on_replay(
    spark, run_with_crash, folder, edge_data
):
    alerts = PriceAlerts(
        folder / "live", read_table(spark, edge_data, "product_catalog")
    )
    expected = run_sql(edge_data, load_expected_sql("stream_price_alerts"))
    assert_same_rows(run_with_crash(alerts, "user_events"), expected)


def test_dead_letter_split_routes_each_row_exactly_once(
    spark, run_with_crash, folder, edge_data
):
    split = DeadLetterSplit(folder / "live", RULES)
    dead_letter_seqs = collect_values(run_with_crash(split, "raw_events"), "seq")
    all_seqs = collect_values(read_table(spark, edge_data, "raw_events"), "seq")
    assert (
        sorted(dead_letter_seqs + collect_values(split.valid.read(), "seq")) == all_seqs
    )


def test_late_event_merges_two_sessions(spark, folder):
    sessions = UserSessions(folder)
    initial_events = [stored(0), stored(1, event_timestamp=NOON + 2 * HALF_HOUR)]
    sessions.write(make_df(spark, "user_events", initial_events), 0)
    assert collect_values(sessions.read(), "events") == [1, 1]

    sessions.write(
        make_df(spark, "user_events", [stored(2, event_timestamp=NOON + HALF_HOUR)]), 1
    )
    session_rows = collect_values(sessions.read(), "started_at", "ended_at", "events")
    assert session_rows == [(NOON, NOON + 2 * HALF_HOUR, 3)]


def test_late_purchase_retracts_only_converted_views(spark, folder):
    views = AbandonedViews(folder, clock=NOON)
    timestamps = [NOON - HALF_HOUR - SECOND, NOON - HALF_HOUR, NOON, NOON + SECOND]
    view_events = [
        stored(n, event_type="view", event_timestamp=ts)
        for n, ts in enumerate(timestamps)
    ]
    views.write(make_df(spark, "user_events", view_events), 0)
    views.write(make_df(spark, "user_events", [stored(9)]), 1)

    remaining_views = collect_values(views.read(), "event_timestamp", "status")
    assert remaining_views == [(timestamps[0], "abandoned"), (timestamps[3], "pending")]


def test_batch_does_not_reread_its_own_purchases(spark, folder):
    pairs = product(range(500), ["view", "purchase"])
    events = [
        stored(pair, user_id=f"USER_{pair[0]}", event_type=pair[1]) for pair in pairs
    ]
    views = AbandonedViews(folder)
    with recorded_stages(spark) as stages:
        views.write(make_df(spark, "user_events", events[:-1]), 0)
    assert sum(stage.inputRecords() for stage in stages) < 100
    assert collect_values(views.read(), "user_id") == ["USER_499"]


def test_abandoned_views_handles_duplicates_null_keys_and_empty_batches(spark, folder):
    keys = [{}, {"user_id": None}, {"product_id": None}]
    view_events = [stored(n, event_type="view", **key) for n, key in enumerate(keys)]
    purchases = [stored(n + 3, **key) for n, key in enumerate(keys)]
    duplicates = (view_events + purchases) * 2
    batches = [
        (view_events[:1], [0]),
        ([], [0]),
        (duplicates, [1, 2]),
        (purchases, []),
        (view_events, [1, 2]),
    ]
    views = AbandonedViews(folder)
    for batch_id, (events, expected_ids) in enumerate(batches):
        views.write(make_df(spark, "user_events", events), batch_id)
        assert collect_values(views.read(), "event_id") == sorted(
            map(uuid, expected_ids)
        )


@pytest.mark.parametrize("make_table", [UserSessions, AbandonedViews])
def test_batch_reads_only_affected_date_partitions_after_merge(
    spark, folder, monkeypatch, make_table
):
    def write_batch(batch_id, days_ago):
        timestamps = [NOON - days * DAY + batch_id * SECOND for days in days_ago]
        pairs = product(timestamps, ["view", "purchase"])
        events = [
            stored(pair, event_timestamp=pair[0], event_type=pair[1]) for pair in pairs
        ]
        table.write(make_df(spark, "user_events", events), batch_id)

    def spy_read_paths(session, paths, *args, **kwargs):
        scanned_paths.extend(paths := list(paths))
        return read_paths(session, paths, *args, **kwargs)

    make_upsert_table = partial(parquet_tables.UpsertTable, merge_every=2)
    monkeypatch.setattr("tillstream.streaming.visits.UpsertTable", make_upsert_table)
    table = make_table(folder)
    scanned_paths = []
    read_paths = parquet_tables.read_paths
    write_batch(0, range(9))
    write_batch(1, range(9))
    monkeypatch.setattr(parquet_tables, "read_paths", spy_read_paths)
    write_batch(2, [0, 7])

    epoch_day = int(NOON.timestamp() // DAY.total_seconds())
    assert all(
        "tier-1/commit=1" in path or "commit=2" in path for path in scanned_paths
    )
    assert {path.rpartition("=")[2] for path in scanned_paths} == {
        f"{d}_{d}" for d in (epoch_day - 7, epoch_day)
    }


def test_multi_day_session_merges_events_from_any_of_its_days(spark, folder):
    sessions = UserSessions(folder)
    batches = [range(97), [-1], [48], [97]]
    for batch_id, half_hour_offsets in enumerate(batches):
        events = [
            stored(n, event_timestamp=NOON + n * HALF_HOUR) for n in half_hour_offsets
        ]
        sessions.write(make_df(spark, "user_events", events), batch_id)
    session_rows = collect_values(sessions.read(), "started_at", "ended_at", "events")
    assert session_rows == [(NOON - HALF_HOUR, NOON + 97 * HALF_HOUR, 100)]
