"""Detect hourly anomalies in event volume, latency and event mix.

Each hour is compared with a baseline for the same hour of day and day type (weekday or weekend).
The expected value and the scale are both estimated with medians, so the anomalies themselves do
not skew the baseline. Scoring runs on hourly aggregates, never on raw events.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    log1p,
    median,
    nullifzero,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tillstream.functions.measures import is_purchase, latency_micros
from tillstream.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    hour_of_day,
    hour_sequence,
    timestamp_or_now,
    is_weekend,
    time_bucket_start,
)

METRICS = ("events", "latency_seconds", "purchase_share")

# Median and mean absolute deviation of a normal distribution, in standard deviations.
_MEDIAN_ABS_DEVIATION_FACTOR = 0.6745
_MEAN_ABS_DEVIATION_FACTOR = 0.7979

# Approximate standard deviation of the square root of a Poisson count.
_COUNTING_NOISE = 0.5


def detect_anomalies(
    events: DataFrame, start: datetime, end: datetime, score_threshold: float = 5.0
) -> DataFrame:
    """Return ``observed``, ``expected``, ``score`` and an ``anomalous`` flag per hour and metric.

    The score is a robust z-score, negative when the observed value is below the expected value.
    Latency is the geometric mean over the events that occurred in the hour. Hours with no events
    have only the ``events`` metric.
    """
    metric = col("metric")
    observed = col("observed")
    expected = col("expected")
    seasonal_window = Window.partitionBy(
        metric, is_weekend("hour_start"), hour_of_day("hour_start")
    )
    # Stabilize the variance so that residuals are comparable across low- and high-volume hours.
    residual = (
        when(metric == "events", sqrt(observed) - sqrt(expected))
        .when(metric == "purchase_share", (observed - expected) * sqrt("size"))
        .otherwise((log1p(observed) - log1p(expected)) * sqrt("size"))
    )
    metric_window = Window.partitionBy(metric)
    abs_residual = F.abs("departure")
    scale = coalesce(
        nullifzero(median(abs_residual).over(metric_window))
        / _MEDIAN_ABS_DEVIATION_FACTOR,
        avg(abs_residual).over(metric_window) / _MEAN_ABS_DEVIATION_FACTOR,
    )
    scale = greatest(scale, when(metric == "events", _COUNTING_NOISE))
    return (
        _compute_hourly_metrics(events, start, end)
        .withColumn("expected", median(observed).over(seasonal_window))
        .withColumn("departure", residual)
        .withColumn("score", zeroifnull(try_divide("departure", scale)))
        .withColumn("anomalous", F.abs("score") > score_threshold)
        .select("hour_start", "metric", "observed", "expected", "score", "anomalous")
    )


def _compute_hourly_metrics(
    events: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    event_time = col("event_timestamp")
    latency = latency_micros() / MICROS_PER_SECOND
    log_latency = log1p(when(latency < 0, 0).otherwise(latency))
    hourly_metrics = (
        events.filter(
            (event_time >= timestamp_or_now(start))
            & (event_time < timestamp_or_now(end))
        )
        .groupBy(time_bucket_start(event_time, HOUR).alias("hour_start"))
        .agg(
            count("*").alias("size"),
            expm1(avg(log_latency)).alias("latency_seconds"),
            avg(is_purchase().cast("int")).alias("purchase_share"),
        )
    )
    return (
        events.sparkSession.tvf.explode(hour_sequence(start, end))
        .toDF("hour_start")
        .join(hourly_metrics, "hour_start", "left")
        .withColumn("events", zeroifnull("size").cast("double"))
        .unpivot(["hour_start", "size"], list(METRICS), "metric", "observed")
        .dropna(subset=["observed"])
    )
