"""Replay stored rows as a stream to backfill a streaming job's tables."""

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillstream.folders import Folder, escape_glob

# By default, Spark ignores files modified more than a week before the newest file.
UNLIMITED_FILE_AGE = "3650000d"

_BATCH_BYTES_PER_CORE = 128 * 1024**2


def parquet_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Return a Parquet stream reader with no file age limit and batches sized to the cluster."""
    reader = spark.readStream.format("parquet").schema(schema)
    return reader.options(
        maxBytesPerTrigger=_batch_bytes(spark), maxFileAge=UNLIMITED_FILE_AGE
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream a Parquet file or folder in place, in batches sized to the cluster."""
    parent, sep, name = escape_glob(path).rpartition("/")
    # The file source accepts a single file only if its path is a glob pattern.
    return parquet_stream_reader(spark, schema).load(f"{parent}{sep}{{{name}}}")


def replay_in_order(
    df: DataFrame, order_by: str, path: str, min_batches: int
) -> DataFrame:
    """Stream rows by ascending ``order_by``, nulls first, in batches sized to the cluster.

    The rows are range-partitioned and written to ``path``, with file modification times set in
    partition order. A row hash breaks ties, so a skewed sort key still spreads over several files.
    """
    spark = df.sparkSession
    num_partitions = max(
        min_batches * spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )
    df.repartitionByRange(
        num_partitions, order_by, xxhash64(*df.columns)
    ).write.parquet(path)

    replay_dir = Folder(spark, path)
    file_names = replay_dir.names("part-")
    base_mtime_seconds = int(time.time()) - len(file_names)
    for index, name in enumerate(file_names):
        replay_dir.set_modified(name, (base_mtime_seconds + index) * 1000)

    num_batches = max(min_batches, replay_dir.size() / _batch_bytes(spark))
    files_per_batch = math.ceil(len(file_names) / num_batches)
    return (
        spark.readStream.schema(df.schema)
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE)
        .parquet(path)
    )


def _batch_bytes(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
