"""Queries that validate and transform events, as a full pipeline and as individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.functions import identifiers, times
from tillstream.jobs.batch_writer import BATCH_ORDER
from tillstream.operators import events, validation
from tillstream.plans.period import REFERENCE_TIME, RULES
from tillstream.schema import EVENT_FIELDS
from tillstream.sources.tables import read_table


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and normalise parsed rows with the full cleaning pipeline."""
    return validation.clean_events(_read_raw_events(spark, data_dir), RULES)


def enforce_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validated row's constraint violation, or its ID and price in storage format."""
    validated = validation.enforce_contract(read_table(spark, data_dir, "sink_batches"))
    return validated.select(
        *BATCH_ORDER,
        "reason",
        col("event_id").alias("stored_event_id"),
        col("price").alias("stored_price"),
    ).distinct()


def drop_corrupt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows that failed to parse."""
    return validation.drop_corrupt(_read_raw_events(spark, data_dir))


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop parsed rows with a null in any field other than price."""
    return validation.require_fields(drop_corrupt(spark, data_dir))


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from the six text fields of parsed rows."""
    return validation.trim_strings(drop_corrupt(spark, data_dir))


def filter_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep parsed rows whose event type is view or purchase, ignoring case."""
    return validation.filter_event_type(drop_corrupt(spark, data_dir))


def normalize_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the event type of parsed rows."""
    return validation.normalize_event_type(drop_corrupt(spark, data_dir))


def filter_min_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop parsed rows with a negative price."""
    return validation.filter_min_price(drop_corrupt(spark, data_dir))


def null_view_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the price to null for parsed view events."""
    return validation.null_view_price(drop_corrupt(spark, data_dir))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse the timestamps of non-corrupt rows. Malformed values become null."""
    return validation.parse_timestamps(drop_corrupt(spark, data_dir))


def drop_bad_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep parsed rows with a valid timestamp."""
    return validation.drop_bad_timestamp(parse_event_time(spark, data_dir))


def drop_future_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep parsed rows with a timestamp at or before the reference time."""
    return validation.drop_future_events(
        parse_event_time(spark, data_dir), REFERENCE_TIME
    )


def cast_to_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast validated rows that satisfy the storage constraints to the storage types."""
    batches = read_table(spark, data_dir, "sink_batches")
    return validation.select_valid_events(validation.enforce_contract(batches))


def stamp_ingested_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ingestion timestamp to validated rows."""
    return events.stamp_ingested_at(
        read_table(spark, data_dir, "sink_batches"), REFERENCE_TIME
    )


def enrich_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich user actions with the product name and category from the catalog."""
    return events.enrich_with_catalog(
        read_table(spark, data_dir, "user_actions"),
        read_table(spark, data_dir, "product_catalog"),
    )


def format_entity_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each action's user number as a user ID."""
    user_id = identifiers.format_entity_id("USER", col("user_no"))
    return read_table(spark, data_dir, "user_actions").select(
        "action_id", user_id.alias("user_id")
    )


def format_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each action's timestamp to the string format used in landing files."""
    formatted_time = times.format_event_time("occurred_at").alias("event_timestamp")
    return read_table(spark, data_dir, "user_actions").select(
        "action_id", formatted_time
    )


def derive_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a deterministic event ID for each distinct action."""
    actions = events.assign_event_ids(read_table(spark, data_dir, "user_actions"))
    return actions.select("action_id", "event_id")


def event_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored event's exact ingestion latency in seconds."""
    latencies = events.with_latency(read_table(spark, data_dir, "user_events"))
    return latencies.select(
        "event_id", "event_timestamp", "ingested_at", "latency_seconds"
    )


def _read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events").select(
        "seq", *EVENT_FIELDS, "corrupt_record"
    )
