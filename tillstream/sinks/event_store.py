"""Append-only Parquet event store, deduplicated by event id.

Under the store's root, ``appends/`` holds one commit per batch, numbered consecutively from 1.
``generations/`` holds compacted commits, partitioned by event date. The latest generation's
manifest lists the store's folders, so publishing it switches all readers atomically. ``ids/`` is
the deduplication index. The few commits that are not indexed yet are scanned directly, so a single
rename publishes both a commit's events and its ids.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Collection, Hashable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    pmod,
    regexp_extract,
    str_to_map,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillstream.folders import Folder, escape_glob, read_paths, write_parquet
from tillstream.functions.times import utc_date
from tillstream.operators.dedup import select_stored_ids
from tillstream.operators.events import Lookup, stamp_ingested_at
from tillstream.schema import STORED_FIELDS, STORED_SCHEMA
from tillstream.sinks.id_index import IdIndex, IndexSegment
from tillstream.sinks.parquet_tables import METADATA_FILE, AppendTable
from tillstream.sinks.retry import DEFAULT_RETRY_POLICY, RetryPolicy
from tillstream.sources.replay import (
    UNLIMITED_FILE_AGE,
    parquet_stream_reader,
    stream_parquet,
)

MIN_ROWS_PER_FILE = 100_000
MAX_ROWS_PER_FILE = 4_000_000

# Restored commits are compacted later, so larger files would only increase task memory usage.
_MAX_ROWS_PER_RESTORED_FILE = 500_000

# Unindexed commits are written to a new index run once either limit is exceeded.
MAX_UNINDEXED_COMMITS = 16
MAX_UNINDEXED_ROWS = 100_000

# Larger index merges are deferred to compaction so that they never block a batch.
_MAX_ROWS_MERGED_BY_WRITER = 1_000_000

# Number of compacted commits tracked in a manifest, to detect a commit replayed after a crash.
_MAX_TRACKED_COMMITS = 100

# Sort order of compacted files, so Parquet statistics enable data skipping by type, category and
# product. User lookups use a Bloom filter; time filters use date partition pruning.
_FILE_SORT_COLUMNS = ("event_type", "product_category", "product_id", "event_timestamp")
_MANIFEST_FILE = "_manifest.json"


class MissingCommitError(LookupError):
    """Raised when events that a reader still needs were deleted after a compaction."""


class Commit(NamedTuple):
    """Metadata for one write: its sequence number, writer-assigned name and row count."""

    number: int
    name: str
    rows: int


class _CompactedPartition(NamedTuple):
    """The files that one compaction wrote for one event date."""

    day: str
    generation: int
    rows: int

    @property
    def name(self) -> str:
        return f"generations/generation={self.generation}/event_date={self.day}"


@dataclass(frozen=True)
class _Manifest:
    """The contents of a generation, covering the history and all commits up to ``absorbed``."""

    generation: int = 0
    history: str | None = None
    pieces: Sequence[_CompactedPartition] = ()
    absorbed: int = 0
    last_absorbed: Sequence[Commit] = ()


class EventStore:
    """A single-writer event store that supports concurrent compaction and reads."""

    rows_per_commit = math.inf

    def __init__(
        self, spark: SparkSession, path: str, retry: RetryPolicy = DEFAULT_RETRY_POLICY
    ):
        self.spark = spark
        self.retry = retry
        self.folder = Folder(spark, path)
        self.index = IdIndex(self.folder / "ids")
        self._appends = AppendTable(self.folder / "appends", STORED_SCHEMA)
        self._generations = self.folder / "generations"
        self._last_state: tuple[_Manifest | None, list[Commit]] = (None, [])

    def create(self, history: str | None = None) -> EventStore:
        """Initialize the store if it does not exist.

        ``history`` is a Parquet table of stored events to bootstrap from. Its ids are indexed, but
        its rows are read in place until the first compaction.
        """
        if not self._generations.partition_values("generation"):
            manifest = _Manifest(history=history and Folder(self.spark, history).uri)
            if history:
                ids = select_stored_ids(self._events(manifest, [], []))
                self.index.add([], ids, ids.count(), last=0)
            with self._generations.staging() as staging_dir:
                self._publish(staging_dir, manifest)
        return self

    def restore(self, events: DataFrame) -> None:
        """Populate a new store from another store's export, with one commit per ingestion date."""
        ingest_date = coalesce(utc_date("ingested_at").cast("string"), lit("unstamped"))
        named_df = events.select(
            *STORED_FIELDS, concat(lit("restored-"), ingest_date).alias("commit_name")
        )
        counts_by_name = sorted(named_df.groupBy("commit_name").count().collect())
        commits = [
            Commit(number, *row) for number, row in enumerate(counts_by_name, start=1)
        ]
        map_entries = ",".join(f"{commit.name}:{commit.number}" for commit in commits)
        numbered_df = named_df.withColumn(
            "commit", str_to_map(lit(map_entries))[col("commit_name")]
        )
        row_counts = Counter({commit.number: commit.rows for commit in commits})
        rows_per_file = min(
            self._fitting_file_size(row_counts.total()), _MAX_ROWS_PER_RESTORED_FILE
        )
        with self.folder.staging() as staging_dir:
            appends = AppendTable(staging_dir / "appends", STORED_SCHEMA)
            partitioned_df = (
                _repartition_by_size(numbered_df, "commit", row_counts, rows_per_file)
                if commits
                else numbered_df
            )
            write_parquet(partitioned_df, appends.folder, "commit")
            for number, name, row_count in commits:
                appends.commit_folder(number).write_json(
                    METADATA_FILE, {"name": name, "rows": row_count}
                )
            staging_dir.move("appends", self.folder, "appends")
        self.create()._update_index()

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the stored events, optionally filtered to the given UTC event dates."""
        manifest, uncompacted = self._state()
        if dates is None:
            return self._events(manifest, uncompacted, manifest.pieces)
        days = {day.isoformat() for day in dates}
        partitions = (
            partition for partition in manifest.pieces if partition.day in days
        )
        date_filter = utc_date("event_timestamp").isin(
            [lit(day).cast("date") for day in sorted(days)]
        )
        return self._events(manifest, uncompacted, partitions).filter(date_filter)

    def find(self, event_filter: Lookup) -> DataFrame:
        """Return the events matching a filter, pruning partitions outside its date range."""
        manifest, uncompacted = self._state()
        partitions = (
            p
            for p in manifest.pieces
            if event_filter.reaches(date.fromisoformat(p.day))
        )
        return self._events(manifest, uncompacted, partitions).filter(
            event_filter.matches()
        )

    def changes(self, after: int | None) -> tuple[DataFrame, int]:
        """Return events since commit ``after`` (all if ``None``) and the latest commit number."""
        manifest, uncompacted = self._state()
        latest_commit = manifest.absorbed + len(uncompacted)
        if after is None:
            return self._events(manifest, uncompacted, manifest.pieces), latest_commit
        commit_numbers = range(after + 1, latest_commit + 1)
        if missing := [
            number for number in commit_numbers if not self._appends.has(number)
        ]:
            raise MissingCommitError(
                f"Commit {missing[0]} of {self.folder.path} has been removed"
            )
        return self._appends.read(commit_numbers), latest_commit

    def generation(self) -> int:
        """Return the current generation, which equals the number of completed compactions."""
        generations = self._generations.partition_values("generation")
        if not generations:
            raise FileNotFoundError(
                f"No event store has been created at {self.folder.path}"
            )
        return max(map(int, generations))

    def stream(
        self, generation: int = 0, already_read: Collection[str] = ()
    ) -> DataFrame:
        """Stream every stored event once: a generation's snapshot, then each later commit.

        A reader must stay pinned to one generation, and any folders :meth:`removed` since then must
        be in ``already_read``. :class:`tillstream.streaming.follower.Follower` ensures
        both.
        """
        if missing := sorted(self.removed(generation).difference(already_read)):
            raise MissingCommitError(
                f"{missing[0]} of {self.folder.path} was removed unread"
            )
        manifest = self._manifest(generation)
        root = escape_glob(self.folder.path)
        self._appends.folder.create()
        commit_number = regexp_extract(
            "_metadata.file_path", r"commit=(\d+)/[^/]+\z", 1
        ).cast("long")
        # With no batch size limit, a commit is never split across micro-batches.
        commit_reader = self.spark.readStream.schema(STORED_SCHEMA).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        incremental_df = commit_reader.parquet(
            f"{root}/appends", recursiveFileLookup=True
        )
        incremental_df = incremental_df.filter(commit_number > manifest.absorbed)
        if manifest.history:
            return stream_parquet(
                self.spark, manifest.history, STORED_SCHEMA
            ).unionByName(incremental_df)
        if manifest.pieces:
            partition_paths = ",".join(partition.name for partition in manifest.pieces)
            reader = parquet_stream_reader(self.spark, STORED_SCHEMA)
            return reader.load(
                f"{root}/{{{partition_paths}}}", recursiveFileLookup=True
            ).unionByName(incremental_df)
        return incremental_df

    def compacted_files(self, generation: int) -> dict[str, int]:
        """Return the file count of each partition in a generation, keyed by relative path."""
        partitions = self._manifest(generation).pieces
        return {
            partition.name: len((self.folder / partition.name).names("part-"))
            for partition in partitions
        }

    def removed(self, generation: int) -> set[str]:
        """Return the relative paths of deleted folders in a generation and its later commits."""
        base_manifest, (manifest, uncompacted) = (
            self._manifest(generation),
            self._state(),
        )
        commit_numbers = range(
            base_manifest.absorbed + 1, manifest.absorbed + len(uncompacted) + 1
        )
        existing = set(map(int, self._appends.commits()))
        missing_partitions = {
            p.name for p in base_manifest.pieces if not (self.folder / p.name).exists()
        }
        return missing_partitions | {
            f"appends/commit={number}"
            for number in commit_numbers
            if number not in existing
        }

    def commits(self) -> list[str]:
        """Return the names of the most recently compacted commits and all uncompacted ones."""
        manifest, uncompacted = self._state()
        return [commit.name for commit in (*manifest.last_absorbed, *uncompacted)]

    def appended(self, lineage_schema: str) -> DataFrame:
        """Read inserted events with ``commit``, ``commit_no`` and their lineage columns."""
        extra_fields = StructType.fromDDL(f"{lineage_schema}, commit_name string")
        appends = AppendTable(
            self._appends.folder, StructType([*STORED_SCHEMA, *extra_fields])
        )
        commit_columns = {
            "commit_no": col("commit").cast("long"),
            "commit": col("commit_name"),
        }
        return (
            appends.read_with_commit().withColumns(commit_columns).drop("commit_name")
        )

    def insert(
        self,
        events: DataFrame,
        commit: str,
        order_by: Sequence[str],
        written_at: datetime | None = None,
        row_count: int | None = None,
    ) -> int:
        """Atomically insert the first row for each new id and return the inserted row count.

        ``events`` must already satisfy the store's limits. The ``order_by`` columns determine which
        duplicate is kept and are stored with the commit. An existing commit is not written again.
        """

        def build_new_rows() -> DataFrame:
            runs, unindexed = self._update_index()
            unindexed_ids = select_stored_ids(
                self._appends.read([commit.number for commit in unindexed])
            )
            new_events = self.index.unseen(
                events, order_by, runs, unindexed_ids, row_count
            )
            return stamp_ingested_at(new_events, written_at).select(
                *STORED_FIELDS, *order_by
            )

        return self.retry.run(lambda: self._commit(commit, build_new_rows))

    def load(self, events: DataFrame, commit: str) -> int:
        """Commit rows from another store unchanged. The caller must ensure their ids are new."""
        return self.retry.run(
            lambda: self._commit(commit, lambda: events.select(*STORED_FIELDS))
        )

    def compact(self, rows_per_file: int | None = None) -> None:
        """Compact the commits into a few files per event date, without modifying any row.

        A compacted partition is rewritten only if it holds less than one full file, so a late event
        never triggers a rewrite of its whole day. ``rows_per_file`` defaults to the largest size
        that keeps every core busy. Output is published atomically and nothing is deleted, so an
        interrupted compaction is safe to rerun; see :meth:`superseded` for cleanup.
        """
        manifest, uncompacted = self._state()
        row_counts = _rows_per_date(self._events(manifest, uncompacted, pieces=()))
        if not row_counts:
            return
        self._update_index(completely=True)
        rows_per_file = rows_per_file or self._fitting_file_size(row_counts.total())
        retained, to_rewrite = [], []
        for partition in manifest.pieces:
            day = date.fromisoformat(partition.day)
            if day in row_counts and partition.rows < rows_per_file:
                to_rewrite.append(partition)
                row_counts[day] += partition.rows
            else:
                retained.append(partition)

        generation = manifest.generation + 1
        new_partitions = [
            _CompactedPartition(day.isoformat(), generation, row_count)
            for day, row_count in row_counts.items()
        ]
        latest_commit = manifest.absorbed + len(uncompacted)
        tracked_commits = [*manifest.last_absorbed, *uncompacted][
            -_MAX_TRACKED_COMMITS:
        ]
        events = self._events(manifest, uncompacted, to_rewrite)
        with self._generations.staging() as staging_dir:
            _write_by_date(
                events, row_counts, rows_per_file, staging_dir / "generation"
            )
            self._publish(
                staging_dir,
                _Manifest(
                    generation,
                    None,
                    retained + new_partitions,
                    latest_commit,
                    tracked_commits,
                ),
            )

    def superseded(self) -> list[str]:
        """List the event folders replaced by compaction, for a retention job to delete later."""
        manifest, _ = self._state()
        compacted_commits = sorted(
            n for n in map(int, self._appends.commits()) if n <= manifest.absorbed
        )
        partition_paths = [
            (generation / name).path
            for generation in map(self._generation, range(manifest.generation))
            for name in generation.names("event_date=")
        ]
        obsolete_paths = set(partition_paths).difference(
            map(self._piece_path, manifest.pieces)
        )
        return [
            self._appends.commit_folder(number).path for number in compacted_commits
        ] + sorted(obsolete_paths)

    def _state(self) -> tuple[_Manifest, list[Commit]]:
        """Return the latest manifest and the uncompacted commits, reading only uncached entries."""
        manifest, uncompacted = self._last_state
        max_listed_commit = (
            0 if manifest else max(map(int, self._appends.commits()), default=0)
        )
        generation = self.generation()
        if not manifest or manifest.generation != generation:
            manifest = self._manifest(generation)
        uncompacted = [
            commit for commit in uncompacted if commit.number > manifest.absorbed
        ]
        commit_numbers = takewhile(
            self._appends.has, count(manifest.absorbed + len(uncompacted) + 1)
        )
        uncompacted += [
            Commit(number, **self._appends.note(number)) for number in commit_numbers
        ]
        if (latest_commit := manifest.absorbed + len(uncompacted)) < max_listed_commit:
            raise MissingCommitError(
                f"Commit {latest_commit + 1} of {self.folder.path} has been removed"
            )
        self._last_state = manifest, uncompacted
        return manifest, uncompacted

    def _commit(self, name: str, build_rows: Callable[[], DataFrame]) -> int:
        manifest, uncompacted = self._state()
        for commit in (*manifest.last_absorbed, *uncompacted):
            if commit.name == name:
                return commit.rows
        df = build_rows().withColumn("commit_name", lit(name))
        row_count = self._appends.append(
            df, manifest.absorbed + len(uncompacted) + 1, {"name": name}
        )
        if row_count > MAX_UNINDEXED_ROWS:
            self._update_index()
        return row_count

    def _update_index(
        self, completely: bool = False
    ) -> tuple[list[IndexSegment], list[Commit]]:
        """Add an index run if needed, and return the active runs and the unindexed commits."""
        # Read order matters: compaction publishes its index run before its manifest.
        (manifest, uncompacted), runs = self._state(), self.index.runs()
        unindexed = [
            commit
            for commit in uncompacted
            if not runs or commit.number > runs[-1].last
        ]
        row_count = sum(commit.rows for commit in unindexed)
        if (
            not completely
            and len(unindexed) <= MAX_UNINDEXED_COMMITS
            and row_count <= MAX_UNINDEXED_ROWS
        ):
            return runs, unindexed
        ids = select_stored_ids(
            self._appends.read([commit.number for commit in unindexed])
        )
        max_rows = math.inf if completely else _MAX_ROWS_MERGED_BY_WRITER
        self.index.add(
            runs, ids, row_count, manifest.absorbed + len(uncompacted), max_rows
        )
        return self.index.runs(), []

    def _fitting_file_size(self, total_rows: int) -> int:
        rows_per_core = total_rows // self.spark.sparkContext.defaultParallelism
        return min(max(rows_per_core // 2, MIN_ROWS_PER_FILE), MAX_ROWS_PER_FILE)

    def _generation(self, number: int) -> Folder:
        return self._generations / f"generation={number}"

    def _piece_path(self, partition: _CompactedPartition) -> str:
        return (self.folder / partition.name).path

    def _manifest(self, generation: int) -> _Manifest:
        data = self._generation(generation).read_json(_MANIFEST_FILE)
        data["pieces"] = [
            _CompactedPartition(*partition) for partition in data["pieces"]
        ]
        data["last_absorbed"] = [Commit(*commit) for commit in data["last_absorbed"]]
        return _Manifest(**data)

    def _publish(self, staging_dir: Folder, manifest: _Manifest) -> None:
        (staging_dir / "generation").write_json(_MANIFEST_FILE, asdict(manifest))
        staging_dir.move(
            "generation", self._generations, f"generation={manifest.generation}"
        )

    def _events(
        self,
        manifest: _Manifest,
        uncompacted: Iterable[Commit],
        pieces: Iterable[_CompactedPartition],
    ) -> DataFrame:
        """Read the given compacted partitions plus any uncompacted history and commits."""
        paths = [
            *([manifest.history] if manifest.history else []),
            *map(self._piece_path, pieces),
            *(
                self._appends.commit_folder(commit.number).path
                for commit in uncompacted
            ),
        ]
        return read_paths(self.spark, paths, STORED_SCHEMA, recursiveFileLookup=True)


def _rows_per_date(events: DataFrame) -> Counter[date]:
    """Count events per UTC date. Collects one row per day, regardless of data volume."""
    return Counter(dict(events.groupBy(utc_date("event_timestamp")).count().collect()))


def _assign_partition_offsets(
    row_counts: Counter, rows_per_file: int
) -> tuple[dict[Hashable, int], int]:
    """Return each value's first shuffle partition and the total number of partitions.

    Each partition holds about one file's worth of rows, and values with few rows share one. Hash
    partitioning would also colocate values with many rows, causing skew.
    """
    offsets = {}
    num_partitions = 0
    remaining_capacity = 0
    for value, row_count in sorted(row_counts.items()):
        if row_count <= remaining_capacity:
            offsets[value], remaining_capacity = (
                num_partitions - 1,
                remaining_capacity - row_count,
            )
        else:
            offsets[value], remaining_capacity = (
                num_partitions,
                rows_per_file - row_count,
            )
            num_partitions += math.ceil(row_count / rows_per_file)
    return offsets, num_partitions


def _repartition_by_size(
    events: DataFrame, column: str, row_counts: Counter, rows_per_file: int
) -> DataFrame:
    """Repartition to about ``rows_per_file`` rows per task, given row counts per column value."""

    def build_lookup(mapping: Mapping[Hashable, int]) -> Column:
        map_entries = ",".join(f"{key}:{value}" for key, value in mapping.items())
        key_type = events.schema[column].dataType.simpleString()
        return str_to_map(lit(map_entries)).cast(f"map<{key_type},int>")[col(column)]

    file_counts = {
        value: math.ceil(row_count / rows_per_file)
        for value, row_count in row_counts.items()
    }
    offsets, num_partitions = _assign_partition_offsets(row_counts, rows_per_file)
    partition_id = build_lookup(offsets) + pmod(
        xxhash64("event_id"), build_lookup(file_counts)
    ).cast("int")
    return events.repartitionById(num_partitions, partition_id)


def _write_by_date(
    events: DataFrame, row_counts: Counter[date], rows_per_file: int, folder: Folder
) -> None:
    """Write each date partition in as few files as its size requires, using one task per file."""
    dated_df = events.withColumn("event_date", utc_date("event_timestamp"))
    partitioned_df = _repartition_by_size(
        dated_df, "event_date", row_counts, rows_per_file
    )
    sorted_df = partitioned_df.sortWithinPartitions("event_date", *_FILE_SORT_COLUMNS)
    bloom_filter_options = {
        "parquet.bloom.filter.expected.ndv#user_id": min(
            rows_per_file, max(row_counts.values())
        ),
        "parquet.bloom.filter.max.bytes": 2 * MAX_ROWS_PER_FILE,
    }
    write_parquet(sorted_df, folder, "event_date", **bloom_filter_options)
