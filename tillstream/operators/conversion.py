"""Flag views that converted to a purchase, without a range join of views and purchases.

Time is bucketed into slots as wide as the conversion window, and each slot keeps only its first
and last purchase per user and product. A view's window covers the end of its own slot and the
start of the next, so two timestamps are enough, however many purchases a shared account makes.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from tillstream.functions.times import shift_timestamp, time_bucket_index
from tillstream.operators.joins import lookup_join

CONVERSION_WINDOW = timedelta(minutes=30)

_SLOT_KEYS = ["user_id", "product_id", "slot"]


def aggregate_purchase_slots(
    purchases: DataFrame, window: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """Return each slot's last purchase time and the next slot's first, per user and product."""
    event_time = col("event_timestamp")
    is_next_slot = col("slots_back") == 1
    return (
        purchases.withColumn("slots_back", explode(lit([0, 1])))
        .withColumn("slot", time_bucket_index(event_time, window) - col("slots_back"))
        .groupBy(*_SLOT_KEYS)
        .agg(
            F.max(when(~is_next_slot, event_time)).alias("last_purchase"),
            F.min(when(is_next_slot, event_time)).alias("next_purchase"),
        )
    )


def merge_slots(slots: DataFrame) -> DataFrame:
    """Merge the :func:`aggregate_purchase_slots` results of several batches."""
    return slots.groupBy(*_SLOT_KEYS).agg(
        F.max("last_purchase").alias("last_purchase"),
        F.min("next_purchase").alias("next_purchase"),
    )


def mark_converted(
    views: DataFrame, slots: DataFrame, window: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """Add ``converted``: whether the user bought the product within the window (inclusive)."""
    event_time = col("event_timestamp")
    converted = (col("last_purchase") >= event_time) | (
        col("next_purchase") <= shift_timestamp(event_time, window)
    )
    return (
        views.withColumn("slot", time_bucket_index(event_time, window))
        .transform(lookup_join, slots, _SLOT_KEYS)
        .select(*views.columns, coalesce(converted, lit(False)).alias("converted"))
    )
