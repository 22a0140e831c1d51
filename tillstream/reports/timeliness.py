"""Ingestion timeliness reports: latency percentiles, outages, backlog and late arrivals.

All reports exclude events with a null ``ingested_at``.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    stack,
    timestamp_micros,
    try_divide,
    when,
    zeroifnull,
)

from tillstream.functions.measures import (
    LATENCY_TARGET,
    is_purchase,
    latency_micros,
    total,
)
from tillstream.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    timestamp_or_now,
    duration_micros,
    micros_between,
    time_bucket_index,
    to_epoch_micros,
    to_seconds,
    utc_date,
)
from tillstream.operators.ordered import max_before, with_running_aggregates
from tillstream.operators.quantiles import exact_percentiles
from tillstream.operators.summaries import build_summary_rows
from tillstream.workspace import materialize

OUTAGE_GAP = timedelta(minutes=10)
LATENESS_LIMITS_SECONDS = (60, 600, 3600, 21600, 86400)


def latency_percentiles(
    events: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    target: timedelta = LATENCY_TARGET,
) -> DataFrame:
    """Compute exact latency percentiles and the event count under ``target`` per ingestion date."""
    latencies = _filter_with_ingested_at(events).select(
        utc_date("ingested_at").alias("ingest_date"), latency_micros().alias("latency")
    )
    daily_stats = exact_percentiles(
        latencies,
        ["ingest_date"],
        "latency",
        sorted({*percentiles, 100}),
        within_goal=col("latency") < duration_micros(target),
    )
    return daily_stats.select(
        "ingest_date",
        col("rows").alias("events"),
        *(
            to_seconds(col(f"p{percent}")).alias(f"p{percent}_seconds")
            for percent in percentiles
        ),
        to_seconds(col("p100")).alias("max_seconds"),
        "within_goal",
    )


def ingestion_outages(events: DataFrame, gap: timedelta = OUTAGE_GAP) -> DataFrame:
    """Find intervals longer than ``gap`` without a commit, and the backlog at the end of each.

    Commits are grouped into time buckets of width ``gap``, so an outage always runs from one
    bucket's last commit to another's first. Only buckets are sorted, and the time range bounds
    their number.
    """
    ingested = _filter_with_ingested_at(events)
    is_delayed = col("event_timestamp") < col("ingested_at")
    prior_buckets = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    idle_micros = micros_between("stopped_at", "resumed_at")

    buckets = ingested.groupBy(time_bucket_index("ingested_at", gap).alias("slot")).agg(
        F.min("ingested_at").alias("resumed_at"),
        F.max("ingested_at").alias("last_commit"),
        count_if(is_delayed).alias("waits_ended"),
    )
    commit_gaps = buckets.select(
        "slot",
        F.max("last_commit").over(prior_buckets).alias("stopped_at"),
        "resumed_at",
        F.sum("waits_ended").over(prior_buckets).alias("ended_before"),
    )
    outages = materialize(
        commit_gaps.filter(idle_micros > duration_micros(gap)), "outages"
    )

    # The backlog at time t is the delayed events created before t minus those ingested before t.
    created_counts = (
        ingested.filter(is_delayed)
        .withColumn("slot", time_bucket_index("event_timestamp", gap))
        .join(outages, "slot", "left")
        .groupBy("slot")
        .agg(
            F.count("*").alias("begun"),
            count_if(col("event_timestamp") < col("resumed_at")).alias(
                "begun_in_outage"
            ),
        )
    )
    total_created = zeroifnull(F.sum("begun").over(prior_buckets)) + zeroifnull(
        "begun_in_outage"
    )
    return (
        created_counts.join(outages, "slot", "full")
        .select(
            "stopped_at",
            "resumed_at",
            to_seconds(idle_micros).alias("gap_seconds"),
            (total_created - col("ended_before")).alias("waiting_events"),
        )
        .filter(col("resumed_at").isNotNull())
    )


def hourly_throughput_backlog(
    events: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count created, ingested and backlogged events for each hour from ``start`` up to ``end``.

    The backlog is a running sum of events entering and leaving it, over one row per hour.
    """
    num_hours = (end - start) // HOUR

    def to_hour_index(timestamp_col: str) -> Column:
        """Return whole hours since ``start``, clamped to ``[-1, num_hours]``."""
        hour = floor(
            micros_between(timestamp_or_now(start), timestamp_col)
            / duration_micros(HOUR)
        )
        return least(greatest(hour, lit(-1)), lit(num_hours))

    count = col("count")
    zero = lit(0).cast("long")
    backlog_delta = when(col("created_in") < col("stored_in"), count)
    creation_row = ("created_in", count, zero, backlog_delta)
    ingestion_row = ("stored_in", zero, count, -backlog_delta)
    deltas = (
        _filter_with_ingested_at(events)
        .withColumn("created_in", to_hour_index("event_timestamp"))
        .withColumn("stored_in", to_hour_index("ingested_at"))
        .groupBy("created_in", "stored_in")
        .count()
        .select(stack(lit(2), *creation_row, *ingestion_row))
        .toDF("hour", "created", "ingested", "waiting")
    )
    all_hours = events.sparkSession.range(num_hours).toDF("hour")
    hour_start = timestamp_micros(
        to_epoch_micros(start) + col("hour") * duration_micros(HOUR)
    )
    return (
        deltas.unionByName(all_hours, allowMissingColumns=True)
        .groupBy("hour")
        .agg(*(total(name).alias(name) for name in ("created", "ingested", "waiting")))
        .withColumn("backlog", F.sum("waiting").over(Window.orderBy("hour")))
        .filter(col("hour").between(0, num_hours - 1))
        .select(hour_start.alias("hour_start"), "created", "ingested", "backlog")
    )


def late_arrival_profile(
    events: DataFrame, thresholds_seconds: Sequence[int] = LATENESS_LIMITS_SECONDS
) -> DataFrame:
    """Count the events that each watermark delay threshold would have dropped.

    Lateness is measured against the maximum event time across all earlier commits.
    """
    ingested = _filter_with_ingested_at(events)
    # Sort by event time within a commit so that its events cannot mark each other as late.
    order_cols = ["ingested_at", "event_timestamp"]
    arrivals = ingested.groupBy(*order_cols).agg(
        F.count("*").alias("events"), count_if(is_purchase()).alias("purchases")
    )
    arrivals = materialize(arrivals, "arrivals")
    with_max_time = with_running_aggregates(
        arrivals, [], order_cols, newest=max_before(col("event_timestamp"))
    )

    def build_lateness_aggregates(threshold: int) -> dict[str, Column]:
        is_late = (
            micros_between("event_timestamp", "newest") > threshold * MICROS_PER_SECOND
        )
        late_events = total(when(is_late, col("events")))
        return {
            "limit_seconds": lit(threshold),
            "late_events": late_events,
            "late_purchases": total(when(is_late, col("purchases"))),
            "late_share": try_divide(late_events, F.sum("events")),
        }

    return build_summary_rows(
        with_max_time, map(build_lateness_aggregates, thresholds_seconds)
    )


def _filter_with_ingested_at(events: DataFrame) -> DataFrame:
    return events.filter(col("ingested_at").isNotNull())
