from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tests.edge_data import EMOJI
from tests.support import (
    NOON,
    SECOND,
    make_df,
    collect_rows,
    stored,
    uuid,
    collect_values,
)
from tillstream.operators.events import Lookup
from tillstream.sinks import database
from tillstream.sinks.database import Database, EventDatabase
from tillstream.sinks.retry import RetryPolicy


@pytest.fixture(scope="module")
def url(tmp_path_factory):
    return f"jdbc:derby:{tmp_path_factory.mktemp('derby')}/shop;create=true"


@pytest.fixture
def table(spark, url, request):
    return EventDatabase(
        spark, Database(url, f"events_{uuid(request.node.name)[:8]}")
    ).create()


def insert(table, commit_id, *events):
    events_df = make_df(table.spark, "user_events", list(events)).drop("ingested_at")
    return table.insert(
        events_df.withColumn("rank", col("price")), commit_id, ["rank"], NOON
    )


def break_connection_after_merge(monkeypatch, times):
    """Fail the next `times` transactions after the merge but before the commit."""
    failures = iter(range(times))
    original_execute = database.execute

    def flaky_execute(connection, sql, *parameters):
        affected_rows = original_execute(connection, sql, *parameters)
        if "SELECT DISTINCT" in sql and next(failures, None) is not None:
            raise ConnectionResetError("The database went away")
        return affected_rows

    monkeypatch.setattr(database, "execute", flaky_execute)


@pytest.fixture(params=["UTC", "America/New_York"])
def machine_zone(spark, request):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone(request.param))
    yield
    timezone_class.setDefault(original_timezone)


def test_values_round_trip_unchanged(table, machine_zone):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 123_456, UTC)
    event = stored(
        0, user_id=EMOJI * 20, product_name=" it's ", product_category="", price=None
    )
    event |= {"event_timestamp": dst_gap_timestamp, "ingested_at": NOON}
    assert insert(table, "a", event) == 1
    assert collect_rows(table.create().read()) == [event]


def test_insert_skips_duplicate_ids_and_replayed_commits(table):
    assert (
        insert(table, "a", stored(0, price=Decimal(3)), stored(0, price=Decimal(2)))
        == 1
    )
    assert insert(table, "a", stored(0)) == 1
    assert insert(table, "b", stored(0, price=Decimal(1)), stored(1)) == 1
    assert collect_values(table.read(), "price") == [Decimal(2), Decimal("19.99")]


def test_deduplicates_rows_staged_twice_by_task_retry(table, monkeypatch):
    original_load = table._load
    monkeypatch.setattr(
        table,
        "_load",
        lambda df, staging_table: original_load(df.union(df), staging_table),
    )
    assert insert(table, "a", stored(0), stored(1)) == 2


def test_insert_writes_exactly_once_after_two_failed_attempts(
    table, monkeypatch, waits, caplog
):
    break_connection_after_merge(monkeypatch, times=2)
    assert insert(table, "a", *map(stored, range(50))) == 50
    assert waits == [1, 2]
    assert (
        "Database operation failed (attempt 2/3): The database went away" in caplog.text
    )
    assert collect_values(table.read(), "event_id") == sorted(map(uuid, range(50)))


def test_insert_raises_and_rolls_back_when_retries_are_exhausted(
    table, monkeypatch, waits
):
    insert(table, "a", stored(0))
    break_connection_after_merge(monkeypatch, times=3)
    with pytest.raises(ConnectionResetError):
        insert(table, "b", *map(stored, range(50)))
    assert waits == [1, 2]
    assert collect_values(table.read(), "event_id") == [uuid(0)]


def test_check_constraint_rejects_batch_with_invalid_row(table, waits):
    with pytest.raises(Py4JJavaError, match="check constraint"):
        insert(table, "a", stored(0), stored(1, event_type="click"))
    assert collect_values(table.read(), "event_id") == [] and waits == []


def test_postgresql_merge_skips_conflicting_event_ids(spark):
    table = EventDatabase(spark, Database("jdbc:postgresql://db.example.com/shop"))
    assert "event_id UUID NOT NULL" in table.create_statements()[0]
    assert table.merge_statement("staging").endswith(
        "ON CONFLICT (event_id) DO NOTHING"
    )


def test_rejects_invalid_table_names_and_unsupported_databases(spark):
    with pytest.raises(ValueError, match="plain table name"):
        Database("jdbc:derby:shop", table="events; DROP TABLE events")
    with pytest.raises(ValueError, match="Unsupported"):
        EventDatabase(spark, Database("jdbc:other:shop"))


def test_retry_policy_uses_capped_exponential_backoff():
    assert list(RetryPolicy(attempts=8).waits()) == [1, 2, 4, 8, 16, 30, 30]


def test_programming_errors_are_not_retried(waits):
    with pytest.raises(ZeroDivisionError):
        RetryPolicy().run(lambda: 1 / 0)
    assert waits == []


def test_retries_connection_errors_but_not_analysis_errors(spark, tmp_path, waits):
    with pytest.raises(AnalysisException):
        RetryPolicy().run(lambda: spark.range(1).select("missing"))
    assert waits == []
    connection_error = spark._jvm.java.sql.SQLException("Connection refused", "08001")
    failed_future = spark._jvm.java.util.concurrent.CompletableFuture.failedFuture(
        connection_error
    )
    with pytest.raises(Py4JJavaError, match="refused"):
        RetryPolicy().run(failed_future.get)
    assert waits == [1, 2]


def test_find_pushes_down_filters_and_returns_exact_matches(table, capsys):
    microsecond = timedelta(microseconds=1)
    insert(
        table,
        "a",
        stored(0, user_id="u", event_timestamp=NOON - microsecond),
        stored(1, user_id="u ", product_id=EMOJI, event_type="view"),
        stored(
            2, product_category="Kid's", event_timestamp=NOON + SECOND - microsecond
        ),
        stored(3, event_timestamp=NOON + SECOND),
    )
    time_range = {"start": NOON, "end": NOON + SECOND}
    expected = {
        Lookup(user_id="u"): [0],
        Lookup(product_id=EMOJI): [1],
        Lookup(event_type="view"): [1],
        Lookup(product_category="Kid's"): [2],
        Lookup(**time_range): [1, 2],
        Lookup(event_type="purchase", **time_range): [2],
        Lookup(user_id="' OR ''='", end=NOON): [],
    }
    for event_filter, event_numbers in expected.items():
        matches_df = table.find(event_filter)
        assert collect_values(matches_df, "event_id") == sorted(
            map(uuid, event_numbers)
        )
        matches_df.explain("formatted")
        assert ") Filter" not in capsys.readouterr().out
    with table.create().transaction() as connection:
        indexes = database.get_index_names(connection, table.database.table)
    assert sum("_by_" in name for name in indexes) == 6
