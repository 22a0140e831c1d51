"""An event table registered in the Spark catalog, with comments, for querying in SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64

from tillstream.functions.times import utc_date
from tillstream.operators.summaries import build_summary_rows
from tillstream.schema import STORED_FIELDS, STORED_SCHEMA, TABLE_COMMENT
from tillstream.session import PARQUET_DEFAULTS, session_defaults


def create_event_table(spark: SparkSession, table_name: str, location: str) -> None:
    """Create the table if it does not exist, partitioned by an extra ``event_date`` column."""
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) (
            {STORED_SCHEMA.toDDL()},
            event_date DATE COMMENT 'UTC date of event_timestamp'
        )
        USING parquet PARTITIONED BY (event_date) LOCATION :location COMMENT :comment
        """,
        {"name": table_name, "location": location, "comment": TABLE_COMMENT},
    )


def load_history(events_df: DataFrame, table_name: str) -> None:
    """Backfill events missing from the table. Rerunning or resuming creates no duplicates."""
    existing_ids_df = events_df.sparkSession.table(table_name).select("event_id")
    if not existing_ids_df.isEmpty():
        # Compare ID counts and checksums to avoid shuffling IDs when the load is already complete.
        checksum_exprs = count("*"), F.sum(xxhash64("event_id").cast("decimal(20,0)"))
        if (
            events_df.agg(*checksum_exprs).first()
            == existing_ids_df.agg(*checksum_exprs).first()
        ):
            return
        events_df = events_df.join(
            existing_ids_df.hint("merge"), "event_id", "left_anti"
        )
    output_df = events_df.select(
        *STORED_FIELDS, utc_date("event_timestamp").alias("event_date")
    )
    with session_defaults(events_df.sparkSession, PARQUET_DEFAULTS):
        # Rebalancing coalesces small date partitions and splits skewed ones across tasks.
        output_df.hint("rebalance", "event_date").write.insertInto(table_name)


def describe_columns(spark: SparkSession, table_name: str) -> DataFrame:
    """Return the catalog metadata and non-null count of each event column."""
    table_df = spark.table(table_name).drop("event_date")
    column_summaries = (
        {
            "column_name": lit(column.name),
            "ordinal": lit(ordinal),
            "data_type": lit(column.dataType.simpleString()),
            "filled_rows": count(column.name),
            "column_comment": lit(column.metadata.get("comment", "")),
        }
        for ordinal, column in enumerate(table_df.schema, start=1)
    )
    return build_summary_rows(table_df, column_summaries)
