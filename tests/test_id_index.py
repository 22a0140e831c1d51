"""Test that deduplication reads and shuffles scale with batch size, not store size."""

from uuid import uuid4

import pytest
from pyspark.sql.functions import col, lit, upper

from tests.support import stored
from tillstream.functions.identifiers import derive_event_id
from tillstream.operators.dedup import MAX_BROADCAST_IDS
from tillstream.sinks.event_store import EventStore

STORED_EVENT_COUNT = 400_000


def events(spark, id_range):
    event_id = derive_event_id(col("id").cast("string"), lit(""), lit(""))
    df = spark.range(id_range.start, id_range.stop, id_range.step)
    default_columns = {name: lit(value) for name, value in stored(0).items()}
    return df.withColumns(default_columns | {"event_id": event_id})


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("large-store")
    history_df = events(spark, range(STORED_EVENT_COUNT)).withColumn(
        "event_id", upper("event_id")
    )
    history_df.write.parquet(f"{folder}/history")
    # With more shuffle partitions than buckets, Spark prefers to shuffle the stored IDs.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return EventStore(session, f"{folder}/store").create(f"{folder}/history")


def insert_with_metrics(store, id_range, row_count):
    """Insert events and return the counts of rows inserted, read and shuffled across all stages."""
    sc = store.spark.sparkContext
    job_group = uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows_inserted = store.insert(
            events(store.spark, id_range), job_group, ["id"], row_count=row_count
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        status_store.lastStageAttempt(n)
        for n in {n for job in jobs for n in job.stageIds}
    ]
    rows_read = sum(stage.inputRecords() for stage in stages)
    return (
        rows_inserted,
        rows_read,
        sum(stage.shuffleWriteRecords() for stage in stages),
    )


def test_small_batch_scans_small_fraction_of_stored_ids(store):
    rows_inserted, rows_read, rows_shuffled = insert_with_metrics(
        store, range(-5, 15), row_count=20
    )
    assert (
        rows_inserted == 5
        and rows_read < 0.03 * STORED_EVENT_COUNT
        and rows_shuffled <= 20
    )


@pytest.mark.parametrize(
    ("offset", "row_count"),
    [(0, MAX_BROADCAST_IDS), (1, MAX_BROADCAST_IDS + 1), (2, None)],
)
def test_stored_ids_are_not_shuffled_for_any_batch_size(store, offset, row_count):
    id_range = range(STORED_EVENT_COUNT - 3000 + offset, STORED_EVENT_COUNT + 3000, 3)
    rows_inserted, _, rows_shuffled = insert_with_metrics(store, id_range, row_count)
    assert rows_inserted == 1000 and rows_shuffled <= 2 * len(id_range)
