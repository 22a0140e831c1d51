"""Base classes for tables that are incrementally updated by a streaming query."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.folders import Folder
from tillstream.sinks.parquet_tables import AppendTable, UpsertTable
from tillstream.streaming.runner import process_backlog, start_periodic_query


class LiveTable(ABC):
    """A result table and its streaming checkpoint, stored together in one folder.

    Live tables use no watermark: late events are never dropped, and the result does not depend
    on micro-batch boundaries.
    """

    output_mode = "append"

    def __init__(self, folder: Folder):
        self.folder = folder
        self.progress = folder / "progress"

    def start(
        self,
        stream_df: DataFrame,
        interval_seconds: float = 10,
        before_batch: Callable[[], None] | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the last checkpoint."""
        checkpoint_dir = Folder(stream_df.sparkSession, self.progress.path)
        return start_periodic_query(
            self._writer(stream_df, before_batch), checkpoint_dir, interval_seconds
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available input and return the table."""
        process_backlog(
            self._writer(stream_df), Folder(stream_df.sparkSession, self.progress.path)
        )
        return self.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last batch."""

    def _writer(
        self, stream_df: DataFrame, before_batch: Callable[[], None] | None = None
    ) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if before_batch:
                before_batch()
            self.write(batch_df, batch_id)

        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )


class LiveLog(LiveTable):
    """An append-only live table."""

    schema: str

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.table = AppendTable(folder / "table", self.schema)

    def new_rows(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to append for a batch."""
        return batch_df

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            self.new_rows(batch_df).select(*self.table.schema.names), batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read()


class LiveAggregate(LiveTable):
    """A live table backed by a stateful aggregation. Each batch upserts the rows that changed."""

    output_mode = "update"
    schema: str
    keys: Sequence[str]

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.table = UpsertTable(folder / "table", self.schema, self.keys)

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert, given the aggregates updated in a batch."""
        return batch_df

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # A replayed batch must still be evaluated for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(self.changed_rows(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
