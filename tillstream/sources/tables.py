"""Read the tables of a dataset, stored as a folder with one Parquet file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.schema import CLEANED_COLUMNS, PARSED_COLUMNS, STORED_SCHEMA

# Lineage columns for parsed rows and for rows of validated batches, respectively.
RECEIPT_SCHEMA = "seq long, file_name string, received_at timestamp"
BATCH_SCHEMA = "batch_id long, row_no long"

# Explicit schemas avoid a schema inference job and surface column changes.
TABLE_SCHEMAS = {
    "user_events": STORED_SCHEMA,
    "landing_files": "file_name string, modified_at timestamp, file_text string",
    "raw_events": f"{RECEIPT_SCHEMA}, {PARSED_COLUMNS}",
    "sink_batches": f"{BATCH_SCHEMA}, {CLEANED_COLUMNS}",
    "user_actions": (
        "action_id long, user_no long, product_id string, event_type string, "
        "price double, occurred_at timestamp"
    ),
    "product_catalog": (
        "product_id string, product_name string, product_category string, base_price double"
    ),
    "job_logs": "instance_id long, line_no long, log_line string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a dataset."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a dataset using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
