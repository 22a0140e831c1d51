"""Queries that fit a model. Predictive models hold out the month's last week from training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.functions.times import timestamp_or_now
from tillstream.models.anomalies import detect_anomalies
from tillstream.models.batch_duration import fit_batch_duration
from tillstream.models.forecast import forecast_traffic, hourly_traffic, with_actuals
from tillstream.models.propensity import PropensityModel, label_views
from tillstream.models.recommendations import recommend
from tillstream.models.segments import segment_users
from tillstream.plans.period import REFERENCE_TIME, LAST_WEEK_START, PERIOD_START
from tillstream.sources.tables import read_table
from tillstream.workspace import materialize, create_workspace


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a view-to-purchase propensity model and score the last week's views."""
    events = read_table(spark, data_dir, "user_events")
    model = PropensityModel(create_workspace(spark, "propensity"))
    model.train(events, until=LAST_WEEK_START)
    scored = model.score(label_views(events.filter(_in_last_week())))
    return scored.select("event_id", "converted", "probability")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a recommender and suggest ten products that each user has not purchased."""
    return recommend(
        read_table(spark, data_dir, "user_events").filter(~_in_last_week())
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by browsing, purchasing and repeat activity."""
    return segment_users(read_table(spark, data_dir, "user_events"))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week's hourly event counts per category and join the actuals."""
    events = read_table(spark, data_dir, "user_events")
    traffic = materialize(hourly_traffic(events), "hourly-traffic")
    return with_actuals(
        forecast_traffic(traffic, PERIOD_START, LAST_WEEK_START), traffic
    )


def batch_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each job's fixed per-batch overhead and per-record cost."""
    return fit_batch_duration(read_table(spark, data_dir, "job_logs"))


def ingest_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours with anomalous volume, latency or event mix."""
    return detect_anomalies(
        read_table(spark, data_dir, "user_events"), PERIOD_START, REFERENCE_TIME
    )


def _in_last_week() -> Column:
    return col("event_timestamp") >= timestamp_or_now(LAST_WEEK_START)
