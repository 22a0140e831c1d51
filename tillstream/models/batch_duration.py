"""Model batch duration per job to help tune batch sizes and intervals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_slope, when

from tillstream.sources.job_logs import BATCH, parse_entries


def fit_batch_duration(logs: DataFrame) -> DataFrame:
    """Fit a least-squares regression of logged batch duration on record count for each job.

    The intercept and slope are null for a job whose batches all had the same size.
    """
    seconds = col("seconds").cast("double")
    record_count = col("processed")
    sizes_vary = F.min(record_count) < F.max(record_count)
    return (
        parse_entries(logs)
        .filter(col("kind") == BATCH)
        .groupBy("instance_id")
        .agg(
            count("*").alias("batches"),
            when(sizes_vary, regr_intercept(seconds, record_count)).alias(
                "overhead_seconds"
            ),
            when(sizes_vary, regr_slope(seconds, record_count)).alias(
                "seconds_per_record"
            ),
        )
    )
