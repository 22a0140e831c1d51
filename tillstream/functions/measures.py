"""Shared measure definitions that keep aggregations consistent across reports."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tillstream.functions.times import micros_between
from tillstream.schema import PURCHASE, VIEW

SALES_COLUMNS = ("views", "purchases", "revenue")
SALES_SCHEMA = "views long, purchases long, revenue decimal(20,2)"

# Latency from event time to ingestion time should be strictly below this target.
LATENCY_TARGET = timedelta(seconds=15)


def is_view() -> Column:
    """Check whether an event is a view."""
    return col("event_type") == VIEW


def is_purchase() -> Column:
    """Check whether an event is a purchase."""
    return col("event_type") == PURCHASE


def latency_micros() -> Column:
    """Return the latency from event time to ingestion time, in microseconds."""
    return micros_between("event_timestamp", "ingested_at")


def total(amount: Column | str) -> Column:
    """Sum a column, returning zero for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts as ``decimal(20,2)``, returning zero for empty or all-null input."""
    return total(amount).cast("decimal(20,2)")


def sum_revenue() -> Column:
    """Sum purchase prices. Prices on view events do not count as revenue."""
    return sum_money(when(is_purchase(), col("price")))


def sales_aggregates() -> list[Column]:
    """Return aggregate expressions for view count, purchase count and revenue over events."""
    return [
        count_if(is_view()).alias("views"),
        count_if(is_purchase()).alias("purchases"),
        sum_revenue().alias("revenue"),
    ]


def sales_rollup_aggregates() -> list[Column]:
    """Return expressions that roll up pre-aggregated views, purchases and revenue."""
    return [
        total("views").alias("views"),
        total("purchases").alias("purchases"),
        sum_money("revenue").alias("revenue"),
    ]
