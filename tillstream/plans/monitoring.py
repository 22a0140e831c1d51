"""Queries that monitor ingestion health using the event store and job logs."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans.period import REFERENCE_TIME, PERIOD_START
from tillstream.reports import estimates, health, logs, timeliness
from tillstream.sources.tables import read_table


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the store's volume, throughput, latency, event mix and duplicates in one row."""
    return health.performance_report(
        read_table(spark, data_dir, "user_events"), REFERENCE_TIME
    )


def event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events."""
    return health.event_count(read_table(spark, data_dir, "user_events"))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events of each type."""
    return health.event_type_counts(read_table(spark, data_dir, "user_events"))


def event_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of stored events by type, with a total row."""
    return health.event_type_share(read_table(spark, data_dir, "user_events"))


def throughput_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average ingestion throughput over the whole run, including downtime."""
    return health.throughput_average(read_table(spark, data_dir, "user_events"))


def throughput_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion throughput over the last ten minutes."""
    return health.throughput_recent(
        read_table(spark, data_dir, "user_events"), REFERENCE_TIME
    )


def latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum ingestion latency."""
    return health.latency_stats(read_table(spark, data_dir, "user_events"))


def duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate event IDs before validation, before the write and in the store."""
    stages = ("raw_events", "sink_batches", "user_events")
    return health.duplicate_check(
        {name: read_table(spark, data_dir, name) for name in stages}
    )


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently ingested events."""
    return health.recent_events(read_table(spark, data_dir, "user_events"))


def event_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose purchase share deviates from the expected 30%."""
    return health.event_mix_drift(read_table(spark, data_dir, "user_events"))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily latency percentiles and the events within the 15-second target."""
    return timeliness.latency_percentiles(read_table(spark, data_dir, "user_events"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles over the whole store, including tail latency."""
    return estimates.approx_latency_percentiles(
        read_table(spark, data_dir, "user_events")
    )


def ingestion_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion outages and the event backlog at the end of each."""
    return timeliness.ingestion_outages(read_table(spark, data_dir, "user_events"))


def hourly_throughput_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events created, events ingested and the backlog for every hour of the month."""
    events = read_table(spark, data_dir, "user_events")
    return timeliness.hourly_throughput_backlog(events, PERIOD_START, REFERENCE_TIME)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that would be dropped at each of five lateness thresholds."""
    return timeliness.late_arrival_profile(read_table(spark, data_dir, "user_events"))


def batch_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's daily batches, duplicates, write throughput and overruns from its log."""
    return logs.batch_log_report(read_table(spark, data_dir, "job_logs"))


def retry_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sequence of database retries in the logs, with its duration and outcome."""
    return logs.retry_episodes(read_table(spark, data_dir, "job_logs"))


def restart_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each logged restart resumed at the next batch, and report the downtime."""
    return logs.restart_continuity(read_table(spark, data_dir, "job_logs"))
