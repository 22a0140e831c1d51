"""Audit queries for missing, duplicate and invalid data, from the landing folder to the store."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.bloom import BloomTable
from tillstream.plans.period import RULES
from tillstream.reports import estimates, landing, quality
from tillstream.sources.tables import read_table
from tillstream.workspace import create_workspace


def file_event_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events, purchases and views in each landing file."""
    return landing.file_event_tally(read_table(spark, data_dir, "landing_files"))


def landing_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landing file's name, header, columns, IDs and prices against the contract."""
    return landing.landing_file_check(read_table(spark, data_dir, "landing_files"))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that duplicate an earlier file."""
    return landing.redelivered_files(read_table(spark, data_dir, "landing_files"))


def file_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing files from gaps in the file sequence numbers."""
    return landing.file_sequence_gaps(read_table(spark, data_dir, "landing_files"))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every landed record as corrupt, rejected, duplicate or inserted."""
    files = read_table(spark, data_dir, "landing_files")
    return landing.ingest_reconciliation(
        files, read_table(spark, data_dir, "user_events"), RULES
    )


def redelivery_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster files connected by shared event IDs to trace copies and redeliveries."""
    return landing.redelivery_clusters(read_table(spark, data_dir, "raw_events"))


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed rows by day and first failed validation rule."""
    return quality.reject_reason_summary(
        read_table(spark, data_dir, "raw_events"), RULES
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs delivered with conflicting event types or prices."""
    return quality.duplicate_conflicts(read_table(spark, data_dir, "raw_events"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw string columns for nulls, blanks, padding, cardinality and length."""
    return quality.raw_column_profile(read_table(spark, data_dir, "raw_events"))


def stored_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit stored events for data quality issues that the storage constraints do not catch."""
    return quality.stored_integrity_check(read_table(spark, data_dir, "user_events"))


def catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product names and categories in stored events that do not match the catalog."""
    return quality.catalog_mismatches(
        read_table(spark, data_dir, "user_events"),
        read_table(spark, data_dir, "product_catalog"),
    )


def data_loss_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile user actions against the store as stored, missing or lost to ID collisions."""
    return quality.data_loss_check(
        read_table(spark, data_dir, "user_actions"),
        read_table(spark, data_dir, "user_events"),
    )


def approx_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of stored event IDs and check incoming IDs against it."""
    bloom_table = BloomTable(create_workspace(spark, "stored-ids"))
    estimates.save_id_bloom_filter(
        read_table(spark, data_dir, "user_events"), bloom_table
    )
    return estimates.flag_maybe_stored_ids(
        read_table(spark, data_dir, "sink_batches"), bloom_table
    )
