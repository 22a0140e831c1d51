"""Forecast hourly event counts per category for ingest capacity planning.

The forecast is a per-category level times a shared seasonal factor, which is an hour-of-day factor
times a weekday/weekend factor. Seasonality is pooled across all categories, which gives low-volume
ones a more precise estimate. The level is exponentially weighted towards recent days, so it adapts
to growth and category relabelling.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, try_divide, when, zeroifnull

from tillstream.functions.times import (
    HOUR,
    hour_of_day,
    hour_sequence,
    timestamp_or_now,
    is_weekend,
    duration_micros,
    micros_between,
    time_bucket_start,
)

WEEK = timedelta(days=7)

# Half-life of the exponential decay weights used to estimate a category's level.
_HALF_LIFE = timedelta(days=4)


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Count events as ``product_category, hour_start, events``, omitting hours with no events."""
    hour = time_bucket_start("event_timestamp", HOUR).alias("hour_start")
    return events.groupBy("product_category", hour).agg(count("*").alias("events"))


def forecast_traffic(
    traffic: DataFrame, start: datetime, until: datetime, horizon: timedelta = WEEK
) -> DataFrame:
    """Return hourly ``forecast_events`` over the horizon for each category seen before ``until``.

    ``traffic`` is the output of :func:`hourly_traffic`. The model is fitted on the hours between
    ``start`` and ``until``, treating hours with no events as zero.
    """
    hour = col("hour_start")
    is_historical = hour < timestamp_or_now(until)
    history = traffic.filter(is_historical)
    seasonality = _estimate_seasonality(history, start, until, horizon)

    age_in_half_lives = micros_between(hour, timestamp_or_now(until)) / duration_micros(
        _HALF_LIFE
    )
    weight = when(
        is_historical & (hour >= timestamp_or_now(start)), F.pow(0.5, age_in_half_lives)
    )
    weighted_seasonality = seasonality.agg(F.sum(weight * col("rhythm"))).scalar()
    level = try_divide("weighted_events", weighted_seasonality)
    return (
        history.groupBy("product_category")
        .agg(F.sum(weight * col("events")).alias("weighted_events"))
        .withColumn("hour_start", explode(hour_sequence(until, until + horizon)))
        .join(seasonality, "hour_start")
        .select(
            "product_category",
            "hour_start",
            zeroifnull(level * col("rhythm")).alias("forecast_events"),
        )
    )


def with_actuals(forecast: DataFrame, traffic: DataFrame) -> DataFrame:
    """Join actual event counts to the forecast, filling missing counts with zero."""
    join_keys = ["product_category", "hour_start"]
    actual = zeroifnull("events").alias("actual_events")
    return forecast.join(traffic, join_keys, "left").select(
        *join_keys, actual, "forecast_events"
    )


def _estimate_seasonality(
    history: DataFrame, start: datetime, until: datetime, horizon: timedelta
) -> DataFrame:
    """Estimate an unnormalized seasonal factor for each historical and forecast hour."""
    hours = history.sparkSession.tvf.explode(
        hour_sequence(start, until + horizon)
    ).toDF("hour_start")
    totals = history.groupBy("hour_start").agg(F.sum("events").alias("events"))
    observed = when(col("hour_start") < timestamp_or_now(until), zeroifnull("events"))

    def mean_events_by(partition_key: Column) -> Column:
        return avg(observed).over(Window.partitionBy(partition_key))

    seasonality = mean_events_by(hour_of_day("hour_start")) * mean_events_by(
        is_weekend("hour_start")
    )
    return hours.join(totals, "hour_start", "left").select(
        "hour_start", seasonality.alias("rhythm")
    )
