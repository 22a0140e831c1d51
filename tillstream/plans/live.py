"""Queries that stream a source table into a live table and return its final contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstream.operators.events import stored_before
from tillstream.plans.period import REFERENCE_TIME, LAST_WEEK_START, MID_PERIOD, RULES
from tillstream.sinks.event_store import EventStore
from tillstream.sources.replay import replay_in_order, stream_parquet
from tillstream.sources.tables import TABLE_SCHEMAS, read_table, table_path
from tillstream.streaming.follower import Follower
from tillstream.streaming.intake import DeadLetterSplit, RejectAlerts, SlidingThroughput
from tillstream.streaming.sales import (
    CategoryHourly,
    PriceAlerts,
    ProductCounts,
    ProductTotals,
)
from tillstream.streaming.visits import AbandonedViews, UserSessions
from tillstream.workspace import create_workspace

_MIN_REPLAY_BATCHES = 3


def stream_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the parsed rows into valid events and dead letters, and return the dead letters."""
    split = DeadLetterSplit(create_workspace(spark, "dead-letters"), RULES)
    dead_letters = split.catch_up(_stream(spark, data_dir, "raw_events"))
    return dead_letters.select("seq", "file_name", "reason", "event_id")


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each hour in which the rejection rate exceeds 20%."""
    alerts = RejectAlerts(create_workspace(spark, "reject-alerts"), RULES)
    return alerts.catch_up(_stream(spark, data_dir, "raw_events"))


def stream_sliding_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track ingestion throughput and latency over a ten-minute window that slides every minute."""
    throughput = SlidingThroughput(create_workspace(spark, "throughput"))
    return throughput.catch_up(_stream(spark, data_dir, "user_events"))


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag purchases whose price deviates from the catalog price by more than 10%."""
    catalog = read_table(spark, data_dir, "product_catalog")
    alerts = PriceAlerts(create_workspace(spark, "price-alerts"), catalog)
    return alerts.catch_up(_stream(spark, data_dir, "user_events"))


def stream_category_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly sales and user counts per category, updating past hours on late events."""
    hourly_sales = CategoryHourly(create_workspace(spark, "category-hours"))
    return hourly_sales.catch_up(
        _stream_in_ingestion_order(
            spark, data_dir, "product_category", "user_id", "price"
        )
    )


def stream_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals and the latest purchase price for each product."""
    totals = ProductTotals(create_workspace(spark, "product-totals"))
    return totals.catch_up(
        _stream_in_ingestion_order(spark, data_dir, "event_id", "product_id", "price")
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain user sessions, merging two when a late event bridges the gap between them."""
    sessions = UserSessions(create_workspace(spark, "sessions"))
    return sessions.catch_up(
        _stream_in_ingestion_order(spark, data_dir, "user_id", "price")
    )


def stream_abandoned_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect views that are not followed by a purchase within 30 minutes."""
    views = AbandonedViews(
        create_workspace(spark, "abandoned-views"), clock=REFERENCE_TIME
    )
    return views.catch_up(
        _stream_in_ingestion_order(spark, data_dir, "event_id", "user_id", "product_id")
    )


def stream_store_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a store incrementally with two consumers, started before and after compaction."""
    events = read_table(spark, data_dir, "user_events")
    before_mid_period = stored_before(MID_PERIOD)
    before_last_week = stored_before(LAST_WEEK_START)
    workspace = create_workspace(spark, "followed-store")
    store = EventStore(spark, (workspace / "store").path).create()
    early_consumer, late_consumer = (
        Follower(store, ProductCounts(workspace / name)) for name in ("early", "late")
    )

    store.load(events.filter(before_mid_period), "first")
    early_consumer.catch_up()
    store.load(events.filter(before_last_week & ~before_mid_period), "second")
    store.compact()
    early_consumer.catch_up()
    workspace.discard(store.superseded())
    late_consumer.catch_up()
    store.load(events.filter(~before_last_week), "third")

    def refresh_totals(name: str, consumer: Follower) -> DataFrame:
        return consumer.catch_up().select(lit(name).alias("follower"), "*")

    return refresh_totals("early", early_consumer).union(
        refresh_totals("late", late_consumer)
    )


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def _stream_in_ingestion_order(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Replay stored events in ingestion order, selecting event type, timestamps and ``columns``."""
    events = read_table(spark, data_dir, "user_events")
    events = events.select(*columns, "event_type", "event_timestamp", "ingested_at")
    replay_path = create_workspace(spark, "feed").path
    return replay_in_order(events, "ingested_at", replay_path, _MIN_REPLAY_BATCHES)
