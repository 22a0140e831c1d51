"""Run checkpointed streaming queries with shared defaults, periodically or over a backlog."""

import time

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.folders import Folder
from tillstream.session import SMALL_FILE_DEFAULTS, listing_defaults, session_defaults

_STREAMING = "org.apache.spark.sql.execution.streaming"

# With no watermark, state never expires and must be stored off-heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A mounted filesystem already has atomic renames and Hadoop checksums. Spark's default
# checkpointing would only add about twenty shell commands per file.
_MOUNTED_FS_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def start_periodic_query(
    writer: DataStreamWriter, checkpoint_dir: Folder, interval_seconds: float
) -> StreamingQuery:
    """Resume from ``checkpoint_dir`` and trigger a batch at each interval until stopped."""
    interval = f"{int(interval_seconds * 1000)} milliseconds"
    return _start(writer.trigger(processingTime=interval), checkpoint_dir)


def process_backlog(writer: DataStreamWriter, checkpoint_dir: Folder) -> None:
    """Resume from ``checkpoint_dir`` and block until all available input is processed."""
    with session_defaults(
        checkpoint_dir.spark,
        SMALL_FILE_DEFAULTS | listing_defaults(checkpoint_dir.spark),
    ):
        _start(writer.trigger(availableNow=True), checkpoint_dir).awaitTermination()


def stop_between_batches(query: StreamingQuery) -> None:
    """Stop a query gracefully, as soon as any in-flight batch is written and checkpointed."""

    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return progress.batchId if progress else None

    initial_batch_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == initial_batch_id
    ):
        time.sleep(0.01)
    query.stop()


def _start(writer: DataStreamWriter, checkpoint_dir: Folder) -> StreamingQuery:
    spark = checkpoint_dir.spark
    defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        **_STATE_DEFAULTS,
        **(_MOUNTED_FS_DEFAULTS if checkpoint_dir.mount_path else {}),
    }
    # A query copies the session configuration when it starts.
    with session_defaults(spark, defaults):
        return writer.option("checkpointLocation", checkpoint_dir.path).start()
