"""Sessionize user events by inactivity gap.

Events are pre-aggregated per user and time slot, with slots as wide as the session gap. Events in
the same slot always belong to the same session, so only slots need sorting, and their number is
bounded by the time range even for the most active user.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit

from tillstream.functions.times import (
    duration_micros,
    micros_between,
    time_bucket_index,
)

SESSION_GAP = timedelta(minutes=30)


def aggregate_activity_spans(
    events: DataFrame, gap: timedelta, *measures: Column
) -> DataFrame:
    """Aggregate events per user and slot into ``user_id, started_at, ended_at`` and the measures."""
    return (
        events.groupBy(
            "user_id", time_bucket_index("event_timestamp", gap).alias("slot")
        )
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            *measures,
        )
        .drop("slot")
    )


def assign_session_numbers(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Add a 1-based ``session_no`` per user, shared by spans that overlap or are within ``gap``."""
    user_window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        micros_between(max_previous_end, "started_at") > duration_micros(gap), lit(True)
    )
    flagged_spans = spans.withColumn("opens", is_new_session)
    return flagged_spans.withColumn(
        "session_no", count_if("opens").over(user_window)
    ).drop("opens")
