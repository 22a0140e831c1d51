"""Event store health reports: volume, throughput, latency, event mix and duplicates."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc_nulls_last,
    inline,
    input_file_name,
    lit,
    row_number,
    sqrt,
    struct,
)
from pyspark.sql.types import DecimalType

from tillstream.functions.measures import (
    is_purchase,
    is_view,
    latency_micros,
    sum_money,
    total,
)
from tillstream.functions.numbers import rounded_ratio, widen_integer
from tillstream.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    timestamp_or_now,
    duration_micros,
    micros_between,
    shift_timestamp,
    time_bucket_start,
    utc_date,
)

RECENT_PERIOD = timedelta(minutes=10)
EXPECTED_PURCHASE_SHARE = Fraction(3, 10)

_TWO_DECIMALS = DecimalType(20, 2)


def event_count(events: DataFrame) -> DataFrame:
    """Count the stored events."""
    return events.agg(F.count("*").alias("total_events"))


def event_type_counts(events: DataFrame) -> DataFrame:
    """Count events by type."""
    return events.groupBy("event_type").count()


def event_type_share(events: DataFrame) -> DataFrame:
    """Return the count and percentage per event type, plus a total row even for empty input."""
    # The store's constraints allow only two event types, so collecting their counts is safe.
    type_rows = collect_list(
        struct("event_type", lit(False).alias("is_total"), "count")
    )
    total_row = struct(
        lit("Total").alias("event_type"),
        lit(True).alias("is_total"),
        total("count").alias("count"),
    )
    return (
        event_type_counts(events)
        .agg(
            array_append(type_rows, total_row).alias("rows"),
            total("count").alias("events"),
        )
        .select(inline("rows"), "events")
        .withColumn("percentage", _percentage(col("count"), col("events")))
        .drop("events")
    )


def throughput_average(events: DataFrame) -> DataFrame:
    """Compute average events per minute between the first and last commit, including downtime."""
    return events.agg(
        F.count("*").alias("total_events"), _average_rate().alias("events_per_minute")
    )


def throughput_recent(
    events: DataFrame, clock: datetime | None = None, period: timedelta = RECENT_PERIOD
) -> DataFrame:
    """Return the count and per-minute rate of events ingested after ``clock - period``."""
    rate = _per_minute(F.count("*"), lit(duration_micros(period)))
    return events.filter(_is_recent(clock, period)).agg(
        F.count("*").alias("events"), rate.alias("events_per_minute")
    )


def latency_stats(events: DataFrame) -> DataFrame:
    """Compute the average and maximum ingestion latency in seconds."""
    return events.agg(*_latency_aggregates())


def performance_report(
    events: DataFrame, clock: datetime | None = None, period: timedelta = RECENT_PERIOD
) -> DataFrame:
    """Summarize volume, throughput, latency, event mix and duplicates in a single row."""
    row_count = F.count("*")
    recent_rate = _per_minute(
        count_if(_is_recent(clock, period)), lit(duration_micros(period))
    )
    metrics = events.agg(
        row_count.alias("total_events"),
        _average_rate().alias("avg_events_per_minute"),
        recent_rate.alias("recent_events_per_minute"),
        *_latency_aggregates(),
        _percentage(count_if(is_view()), row_count).alias("view_percentage"),
        _percentage(count_if(is_purchase()), row_count).alias("purchase_percentage"),
    )
    # Count distinct IDs separately to avoid shuffling every other partial aggregate with each ID.
    distinct_id_count = events.agg(count_distinct("event_id")).scalar()
    return metrics.withColumn("unique_event_ids", distinct_id_count).withColumn(
        "duplicates", col("total_events") - col("unique_event_ids")
    )


def duplicate_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct event IDs and duplicates per table, without normalizing the IDs."""
    row_count = F.count("*")
    distinct_id_count = count_distinct("event_id")
    counts = (
        table.agg(
            lit(name).alias("table_name"),
            row_count.alias("total_rows"),
            distinct_id_count.alias("unique_event_ids"),
            (row_count - distinct_id_count).alias("duplicates"),
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def recent_events(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently ingested events, ranked in ``place``. Event ID breaks ties."""
    newest_first = (desc_nulls_last("ingested_at"), asc("event_id"))
    rank = row_number().over(Window.orderBy(*newest_first))
    return events.orderBy(*newest_first).limit(limit).select(rank.alias("place"), "*")


def event_mix_drift(
    events: DataFrame,
    expected_share: Fraction = EXPECTED_PURCHASE_SHARE,
    z_threshold: int = 3,
) -> DataFrame:
    """Compute the z-score of each hour's purchase share against the expected one and flag drift."""
    numerator, denominator = expected_share.as_integer_ratio()
    deviation = denominator * col("purchases") - numerator * col("events")
    variance = numerator * (denominator - numerator) * col("events")
    # Compare as integers so that rounding error cannot flag a z-score exactly at the threshold.
    has_drifted = widen_integer(deviation) * deviation > z_threshold**2 * variance
    return (
        events.groupBy(time_bucket_start("event_timestamp", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("events"), count_if(is_purchase()).alias("purchases"))
        .withColumns({"z_score": deviation / sqrt(variance), "drifted": has_drifted})
    )


def store_layout(events: DataFrame) -> DataFrame:
    """Return the event count, price sum, last ingestion time and file count per event date."""
    return (
        events.withColumn("file", input_file_name())
        .groupBy(utc_date("event_timestamp").alias("event_date"))
        .agg(
            F.count("*").alias("events"),
            sum_money("price").alias("price_sum"),
            F.max("ingested_at").alias("last_ingested_at"),
            count_distinct("file").alias("files"),
        )
    )


def _percentage(numerator: Column, denominator: Column) -> Column:
    return rounded_ratio(numerator * 100, denominator, DecimalType(4, 1))


def _per_minute(count: Column, span_micros: Column) -> Column:
    return rounded_ratio(
        widen_integer(count) * duration_micros(MINUTE), span_micros, _TWO_DECIMALS
    )


def _average_rate() -> Column:
    return _per_minute(
        F.count("*"), micros_between(F.min("ingested_at"), F.max("ingested_at"))
    )


def _is_recent(clock: datetime | None, period: timedelta) -> Column:
    return col("ingested_at") > shift_timestamp(timestamp_or_now(clock), -period)


def _latency_aggregates() -> list[Column]:
    latency = latency_micros()
    one_second = lit(MICROS_PER_SECOND)
    avg_latency = rounded_ratio(
        F.sum(widen_integer(latency)),
        widen_integer(F.count(latency)) * one_second,
        _TWO_DECIMALS,
    )
    max_latency = rounded_ratio(F.max(latency), one_second, _TWO_DECIMALS)
    return [
        avg_latency.alias("avg_latency_seconds"),
        max_latency.alias("max_latency_seconds"),
    ]
