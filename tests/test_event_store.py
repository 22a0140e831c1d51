import shutil
from datetime import date, timedelta
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql.functions import broadcast, col, lit

from tests.support import (
    NOON,
    assert_same_rows,
    make_df,
    recorded_stages,
    stored,
    uuid,
    collect_values,
    write_rows,
)
from tillstream.folders import Folder
from tillstream.jobs.daily_totals import StoreTotals
from tillstream.operators.events import Lookup
from tillstream.reports.health import store_layout
from tillstream.sinks.event_store import EventStore, MissingCommitError
from tillstream.streaming.follower import Follower
from tillstream.streaming.sales import ProductTotals

DAY = timedelta(days=1)


@pytest.fixture
def store(spark, tmp_path):
    history = [
        stored(0, event_id=uuid(0).upper()),
        stored(1, event_timestamp=NOON - DAY),
    ]
    path = write_rows(tmp_path / "history.parquet", "user_events", history)
    return EventStore(spark, str(tmp_path / "store")).create(path)


def insert(store, commit_id, *events, row_count=None):
    df = make_df(store.spark, "user_events", list(events)).drop("ingested_at")
    return store.insert(
        df.withColumn("rank", col("price")), commit_id, ["rank"], None, row_count
    )


def remove_superseded(store):
    for path in store.superseded() + store.index.superseded():
        shutil.rmtree(path)


def fail(*_):
    raise OSError("The file system is down")


@pytest.mark.parametrize(
    "row_count", [None, 9999, 4], ids=["bucketed", "broadcast", "probed"]
)
def test_insert_keeps_first_record_per_event_id(store, row_count):
    batch = [
        stored(number, price=Decimal(price))
        for number, price in ((0, 1), (2, 3), (2, 2))
    ]
    assert insert(store, "a", *batch, row_count=row_count) == 1
    assert collect_values(store.read(), "price") == [
        Decimal(2),
        Decimal("19.99"),
        Decimal("19.99"),
    ]


def test_commit_is_idempotent(store):
    assert [insert(store, commit_id, stored(2), stored(3)) for commit_id in "aab"] == [
        2,
        2,
        0,
    ]
    assert store.create().read().count() == 4
    assert store.commits() == ["a"]


def test_failed_commit_leaves_no_partial_data(store, monkeypatch, waits):
    monkeypatch.setattr(Folder, "move", fail)
    with pytest.raises(OSError, match="down"):
        insert(store, "a", stored(2))
    assert store.read().count() == 2
    assert (store.folder / "appends").names() == []


def test_compaction_preserves_rows_and_rewrites_only_changed_partitions(store):
    store.compact()
    (unchanged_file,) = store.read([date(2024, 1, 9)]).inputFiles()
    insert(store, "a", *map(stored, range(2, 30)))
    insert(store, "b", stored(30))
    before_df = store.read()

    store.compact(rows_per_file=20)

    assert_same_rows(store.read(), before_df)
    assert store.read([date(2024, 1, 9)]).inputFiles() == [unchanged_file]
    unchanged_stats, rewritten_stats = collect_values(
        store_layout(store.read()), "events", "files"
    )
    assert unchanged_stats == (1, 1) and rewritten_stats in ((30, 1), (30, 2))
    superseded = [path.rpartition("/")[2] for path in store.superseded()]
    assert superseded == ["commit=1", "commit=2", "event_date=2024-01-10"]


def test_compacting_late_events_does_not_rewrite_full_files(store):
    insert(store, "a", *map(stored, range(2, 10)))
    store.compact(rows_per_file=5)
    full_files = set(store.find(Lookup(start=NOON)).inputFiles())

    for number in (10, 11):
        insert(store, f"late-{number}", stored(number))
        store.compact(rows_per_file=5)

    day_df = store.find(Lookup(start=NOON))
    assert day_df.count() == 11 and all(
        "2024-01-10" in file for file in day_df.inputFiles()
    )
    assert len(full_files.symmetric_difference(day_df.inputFiles())) == 1


def test_compacted_files_have_user_id_bloom_filter(store):
    store.compact()
    (file,) = store.read([NOON.date()]).inputFiles()
    probe_sql = "SELECT bloom_filter_excludes FROM parquet_bloom_probe(?, 'user_id', ?)"
    path = file.removeprefix("file://")
    excluded = [
        duckdb.execute(probe_sql, [path, user]).fetchone()
        for user in ("USER_000002", "other")
    ]
    assert excluded == [(False,), (True,)]
    assert store.find(Lookup(user_id="USER_000002")).count() == 2


def test_failed_compaction_can_be_retried(store, monkeypatch):
    insert(store, "a", stored(2))
    before_df = store.read()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="down"):
        patch.setattr(Folder, "move", fail)
        store.compact()
    assert sorted(store.read().inputFiles()) == sorted(before_df.inputFiles())

    store.compact()
    assert_same_rows(store.read(), before_df)


def test_insert_deduplicates_across_date_partitions_after_compaction(spark, store):
    insert(store, "first", stored(3))
    store.compact()
    remove_superseded(store)
    reopened = EventStore(spark, store.folder.path)
    assert insert(reopened, "first", stored(3)) == 1
    assert insert(reopened, "a", stored(0), stored(2)) == 1
    assert (
        insert(
            reopened, "b", stored(2), stored(1), stored(3, event_timestamp=NOON - DAY)
        )
        == 0
    )
    assert reopened.read().count() == 4


def test_small_commits_are_indexed_without_listing_appends(store, monkeypatch):
    listed_dirs, list_names = [], Folder.names
    store.commits()
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *args: listed_dirs.append(args[0].name) or list_names(*args),
    )
    monkeypatch.setattr("tillstream.sinks.event_store.MAX_UNINDEXED_COMMITS", 2)
    assert [insert(store, str(n), *map(stored, range(n + 1))) for n in range(2, 7)] == [
        1
    ] * 5
    assert [(run.first, run.last, run.rows) for run in store.index.runs()] == [
        (0, 3, 5)
    ]
    assert listed_dirs and "appends" not in listed_dirs


def test_live_table_catches_up_after_compaction(store, folder):
    totals = ProductTotals(folder / "totals")
    assert collect_values(totals.catch_up(store.stream()), "purchases") == [2]
    insert(store, "a", stored(2))
    store.compact()
    assert collect_values(totals.catch_up(store.stream()), "purchases") == [3]


def test_consumers_started_before_and_after_cleanup_read_all_events(store, folder):
    early, late = (
        Follower(store, ProductTotals(folder / name)) for name in ("early", "late")
    )
    early.catch_up()
    for number, consumers in ((2, [early]), (3, [early, late])):
        insert(store, str(number), stored(number))
        store.compact()
        for consumer in consumers:
            consumer.catch_up()
        remove_superseded(store)
        assert [collect_values(c.catch_up(), "purchases") for c in (early, late)] == [
            [number + 1]
        ] * 2
    with pytest.raises(MissingCommitError):
        store.stream()


def test_consumer_raises_when_unread_commit_is_deleted(store, folder):
    consumer = Follower(store, ProductTotals(folder / "totals"))
    consumer.catch_up()
    insert(store, "a", stored(2))
    store.compact()
    remove_superseded(store)
    with pytest.raises(MissingCommitError, match="commit=1"):
        consumer.catch_up()


def test_running_consumer_processes_new_commits_after_cleanup(store, folder):
    table = ProductTotals(folder / "totals")
    query = Follower(EventStore(store.spark, store.folder.path), table).start(
        interval_seconds=0.1
    )
    try:
        for number in (2, 3):
            insert(store, str(number), stored(number))
            query.processAllAvailable()
            store.compact()
            remove_superseded(store)
    finally:
        query.stop()
    assert collect_values(table.read(), "purchases") == [4]


def test_read_raises_on_gap_in_commit_sequence(spark, store):
    for number in (2, 3):
        insert(store, str(number), stored(number))
    shutil.rmtree((store.folder / "appends/commit=1").path)
    with pytest.raises(MissingCommitError):
        EventStore(spark, store.folder.path).read()


def test_totals_merge_each_commit_once_with_fixed_clock(spark, store, folder):
    totals = StoreTotals(folder / "totals")
    for number in (2, 3, 3):
        store.load(make_df(spark, "user_events", [stored(number)]), str(number))
        totals.merge(store)
    assert collect_values(totals.read(since=1), "purchases", "merge_action") == [
        (1, "unchanged"),
        (3, "updated"),
    ]


def test_state_partitions_apply_without_changing_session_conf(spark, store, folder):
    table = ProductTotals(folder / "totals")
    original_conf = spark.conf.getAll
    Follower(store, table, state_partitions=3).catch_up()
    assert [
        name for name in (table.progress / "state/0").names() if name.isdigit()
    ] == list("012")
    assert spark.conf.getAll == original_conf


def compact_and_count_per_task(store, rows_per_file):
    with recorded_stages(store.spark) as stages:
        store.compact(rows_per_file)
    write_stage = max(stages, key=lambda stage: stage.shuffleReadRecords())
    status_store = store.spark.sparkContext._jsc.sc().statusStore()
    tasks = status_store.taskList(
        write_stage.stageId(), write_stage.attemptId(), write_stage.numTasks()
    )
    task_metrics = (tasks.apply(n).taskMetrics().get() for n in range(tasks.size()))
    return [metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics]


def test_compaction_tasks_read_at_most_rows_per_file(spark, tmp_path):
    events = [stored(n, event_timestamp=NOON - n % 30 * DAY) for n in range(300)]
    store = EventStore(spark, str(tmp_path / "store"))
    store.create(write_rows(tmp_path / "history.parquet", "user_events", events))
    assert compact_and_count_per_task(store, rows_per_file=20) == [20] * 15
    assert (
        collect_values(store_layout(store.read()), "events", "files") == [(10, 1)] * 30
    )


def test_compaction_uses_one_task_per_file_for_large_partitions(spark, tmp_path):
    events = [stored(n, event_timestamp=NOON - n % 6 * DAY) for n in range(720)]
    store = EventStore(spark, str(tmp_path / "store"))
    store.restore(make_df(spark, "user_events", events))
    counts = compact_and_count_per_task(store, rows_per_file=100)
    assert len(counts) == 12 and max(counts) <= 100
    assert (
        collect_values(store_layout(store.read()), "events", "files") == [(120, 2)] * 6
    )


def test_restore_splits_large_single_partition_across_tasks(spark, tmp_path):
    ids_df = spark.range(250_000, numPartitions=1).selectExpr("string(id) AS event_id")
    events_df = ids_df.crossJoin(
        broadcast(make_df(spark, "user_events", [stored(0)]).drop("event_id"))
    )
    store = EventStore(spark, str(tmp_path / "store"))
    store.restore(events_df)
    counts = collect_values(
        store.read().groupBy("_metadata.file_name").count(), "count"
    )
    assert (
        len(store.commits()) == 1 and sum(counts) == 250_000 and max(counts) <= 100_000
    )


def test_batch_ids_are_collected_once_for_all_index_lookups(spark, store):
    insert(store, "recent", stored(2))
    ids_df = spark.range(40_000).selectExpr("md5(string(id)) AS event_id")
    existing_df = make_df(spark, "user_events", [stored(1), stored(1), stored(2)]).drop(
        "ingested_at"
    )
    events_df = ids_df.crossJoin(existing_df.drop("event_id").limit(1)).unionByName(
        existing_df
    )
    events_df = events_df.withColumn("rank", lit(0)).localCheckpoint().cache()
    with recorded_stages(spark) as stages:
        assert (
            store.insert(events_df, "batch", ["rank"], None, events_df.count())
            == 40_000
        )
    events_df.unpersist()
    assert sum(stage.resultSize() > 500_000 for stage in stages) == 1
