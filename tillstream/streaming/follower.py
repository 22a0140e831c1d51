"""Incrementally update a live table from event store commits, across compactions."""

from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract
from pyspark.sql.streaming import StreamingQuery

from tillstream.sinks.event_store import EventStore, MissingCommitError
from tillstream.sources.listings import files_read
from tillstream.streaming.live_table import LiveTable

_START_POSITION_FILE = "start.json"


class Follower:
    """Delivers each stored event to a live table exactly once.

    A new consumer bootstraps from the store's current generation and then reads only later commits,
    so it needs no files replaced by earlier compactions and never reads the output of later ones.
    If a folder is deleted before it has been read, the consumer fails rather than skipping events.

    ``state_partitions`` is fixed when a table is first started. If 0, it defaults to the session's
    shuffle partition count when that is set, and otherwise to the number of cores.
    """

    def __init__(self, store: EventStore, table: LiveTable, state_partitions: int = 0):
        self.store = store
        self.table = table
        self.state_partitions = state_partitions
        self._read_in_time: set[str] = set()

    def start(self, interval_seconds: float = 10) -> StreamingQuery:
        """Resume from the checkpoint and consume commits until the query is stopped."""
        return self.table.start(self._stream(), interval_seconds, self._check)

    def catch_up(self) -> DataFrame:
        """Process all pending commits and return the table."""
        return self.table.catch_up(self._stream())

    @cached_property
    def _start(self) -> dict:
        """The start position: the initial ``generation`` and its per-folder ``files`` counts."""
        if not (self.table.folder / _START_POSITION_FILE).exists():
            generation = self.store.generation()
            position = {
                "generation": generation,
                "files": self.store.compacted_files(generation),
            }
            self.table.folder.write_json(_START_POSITION_FILE, position)
        return self.table.folder.read_json(_START_POSITION_FILE)

    def _stream(self) -> DataFrame:
        self._check()
        store = self.store
        if self.state_partitions:
            # Use a separate session to avoid changing the caller's configuration.
            store = EventStore(store.spark.newSession(), store.folder.path)
            store.spark.conf.set("spark.sql.shuffle.partitions", self.state_partitions)
        return store.stream(self._start["generation"], self._read_in_time)

    def _check(self) -> None:
        """Verify that completed batches fully read every folder removed since the last check."""
        if not (
            removed := self.store.removed(self._start["generation"])
            - self._read_in_time
        ):
            return
        part_dir = regexp_extract(
            "path", r"/(appends/[^/]+|generations/[^/]+/[^/]+)/[^/]+\z", 1
        )
        read_counts = (
            files_read(self.table.progress).groupBy(part_dir.alias("part")).count()
        )
        expected_counts = pa.table(
            {
                "part": list(removed),
                "files": [self._start["files"].get(p, 1) for p in removed],
            }
        )
        counts_df = self.store.spark.createDataFrame(expected_counts).join(
            read_counts, "part", "left"
        )
        if unread := counts_df.filter("count IS NULL OR count < files").first():
            raise MissingCommitError(
                f"{unread.part} of {self.store.folder.path} was removed before the table in "
                f"{self.table.folder.path} had read it. Start that table afresh"
            )
        self._read_in_time |= removed
