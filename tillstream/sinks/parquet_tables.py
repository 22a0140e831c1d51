"""Parquet tables with atomic, idempotent commits.

Each commit is staged in a hidden folder and published by one rename, so readers never see partial
writes. Reusing a commit name is a no-op, which makes micro-batch replays safe. This requires a
single writer per table and a file system with atomic renames, such as HDFS or a shared mount.
"""

import math
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, concat_ws, count, lit
from pyspark.sql.types import StructType

from tillstream.folders import Folder, read_paths, write_parquet
from tillstream.functions.times import DAY, time_bucket_index
from tillstream.operators.dedup import first_per_key

DataFrameFilter = Callable[[DataFrame], DataFrame]

METADATA_FILE = "_note.json"

_TIERS = 4

# No _SUCCESS marker is needed: the atomic rename already signals that a commit is complete.
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class AppendTable:
    """An append-only table with one ``commit=<name>`` subfolder per commit.

    If ``partition_by`` is set, each commit is partitioned by that column.
    """

    def __init__(
        self, folder: Folder, schema: StructType | str, partition_by: str | None = None
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by

    def commits(self) -> list[str]:
        """Return the names of the published commits."""
        return self.folder.partition_values("commit")

    def commit_folder(self, commit: str | int) -> Folder:
        """Return the folder that holds a commit's data."""
        return self.folder / f"commit={commit}"

    def has(self, commit: str | int) -> bool:
        """Return whether a commit with this name has been published."""
        return self.commit_folder(commit).exists()

    def append(
        self,
        rows: DataFrame,
        commit: str | int,
        metadata: dict | None = None,
        allow_empty: bool = False,
    ) -> int:
        """Publish rows unless the commit already exists, and return the commit's row count.

        Empty input creates no commit unless ``allow_empty`` is set. If given, ``metadata`` is
        published alongside the data, with the row count added.
        """
        if self.has(commit):
            return self.read([commit]).count()
        if self.partition_by:
            # Rebalancing coalesces small partitions and splits skewed ones across tasks.
            rows = rows.hint("rebalance", self.partition_by)
        observation = Observation()
        with self.folder.staging() as staging_dir:
            observed_df = rows.observe(observation, count("*").alias("rows"))
            write_parquet(
                observed_df, staging_dir / "rows", self.partition_by, **_NO_SUCCESS_FILE
            )
            if (row_count := observation.get["rows"]) or allow_empty:
                if metadata is not None:
                    (staging_dir / "rows").write_json(
                        METADATA_FILE, metadata | {"rows": row_count}
                    )
                staging_dir.move("rows", self.folder, f"commit={commit}")
        return row_count

    def note(self, commit: str | int) -> dict:
        """Read the metadata published with a commit."""
        return self.commit_folder(commit).read_json(METADATA_FILE)

    def read(self, commits: Sequence[str | int] | None = None) -> DataFrame:
        """Read the given commits, or all currently published commits by default."""
        return self.read_with_commit(commits).drop("commit")

    def read_commit(self, commit: str | int) -> DataFrame:
        """Read one commit, or return an empty DataFrame if it is absent (e.g. an empty write)."""
        return self.read([commit] if self.has(commit) else [])

    def read_with_commit(
        self,
        commits: Sequence[str | int] | None = None,
        partition_filter: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but include each row's commit name in a ``commit`` column.

        ``partition_filter`` selects partitions by value. Files in pruned partitions are not listed.
        """
        schema = StructType(list(self.schema)).add("commit", "string")
        folders = map(
            self.commit_folder, self.commits() if commits is None else commits
        )
        if partition_filter:
            folders = [
                folder / f"{self.partition_by}={value}"
                for folder in folders
                for value in filter(
                    partition_filter, folder.partition_values(self.partition_by)
                )
            ]
        paths = (folder.path for folder in folders)
        return read_paths(self.folder.spark, paths, schema, basePath=self.folder.path)


class UpsertTable:
    """A merge-on-read table with one row per key, updated by versioned commits (micro-batches).

    A commit holds only the changed rows, and readers take the latest row per key. Every
    ``merge_every`` commits in a tier are compacted into one commit in the next tier. Reads thus
    open few folders, and a row is rewritten once per tier regardless of table size.

    ``period`` derives a row's start and end time from its key columns. If set, commits in every
    tier are partitioned by the UTC days that rows span, so readers can prune partitions by day.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        merge_every: int = 30,
        period: tuple[Column | str, Column | str] | None = None,
    ):
        self.keys = list(keys)
        self.merge_every = merge_every
        self._period = period
        self._schema = StructType.fromDDL(f"{schema}, removed boolean")
        table_args = (
            (f"{schema}, removed boolean, days string", "days")
            if period
            else (self._schema,)
        )
        self._tiers = [
            AppendTable(folder / f"tier-{n}", *table_args) for n in range(_TIERS)
        ]

    def has(self, version: int) -> bool:
        """Return whether a commit with this version has changed the table."""
        return self._tiers[0].has(version)

    def version(self) -> int | None:
        """Return the latest version that changed a row, or ``None`` if there is none."""
        return max(map(int, self._tiers[0].commits()), default=None)

    def read(
        self,
        before: float = math.inf,
        key_filter: DataFrameFilter | None = None,
        days: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        ``key_filter`` must use key columns only. It is applied before deduplicating to the latest
        row per key, so only matching rows are shuffled. ``days``, given as days since the Unix
        epoch, selects the rows whose period overlaps any of them.
        """
        latest_df = self._newest(self._current(before), key_filter, days)
        return latest_df.filter(~col("removed")).drop("removed")

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert rows, one per key. A row with ``removed`` true is a tombstone for its key."""
        if "removed" not in rows.columns:
            rows = rows.withColumn("removed", lit(False))
        self._tiers[0].append(self._laid_out(rows.to(self._schema)), version)
        for tier, next_tier in pairwise(self._tiers):
            unmerged = self._current(version + 1).get(tier, [])
            if len(unmerged) < self.merge_every:
                break
            next_tier.append(
                self._laid_out(self._newest({tier: unmerged})), max(unmerged)
            )

    def superseded(self) -> list[str]:
        """List the folders that the table no longer needs, for a retention job to delete."""
        # The latest commit may be replayed, and is then recomputed from the preceding snapshot.
        latest_version = self.version() or 0
        required_versions = self._current(before=latest_version)
        return [
            tier.commit_folder(version).path
            for tier in self._tiers
            for version in map(int, tier.commits())
            if version < latest_version
            and version not in required_versions.get(tier, [])
        ]

    def _current(self, before: float) -> dict[AppendTable, list[int]]:
        """Return the unmerged versions per tier. A merged commit has its highest input version."""
        versions_by_tier, max_merged_version = {}, -math.inf
        for tier in reversed(self._tiers):
            if versions := [
                n for n in map(int, tier.commits()) if max_merged_version < n < before
            ]:
                versions_by_tier[tier], max_merged_version = versions, max(versions)
        return versions_by_tier

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        if not self._period:
            return rows
        first_day, last_day = (
            time_bucket_index(time_col, DAY) for time_col in self._period
        )
        return rows.withColumn("days", concat_ws("_", first_day, last_day))

    def _newest(
        self,
        versions_by_tier: dict[AppendTable, list[int]],
        key_filter: DataFrameFilter | None = None,
        days: Collection[int] | None = None,
    ) -> DataFrame:
        def overlaps_days(period: str) -> bool:
            first_day, last_day = map(int, period.split("_"))
            return any(first_day <= day <= last_day for day in days)

        if not versions_by_tier:
            return self._tiers[0].read([]).select(*self._schema.names)
        partition_filter = None if days is None else overlaps_days
        tier_dfs = (
            tier.read_with_commit(versions, partition_filter)
            for tier, versions in versions_by_tier.items()
        )
        df = reduce(DataFrame.unionByName, tier_dfs)
        if key_filter:
            df = key_filter(df)
        if sum(map(len, versions_by_tier.values())) > 1:
            df = first_per_key(df, self.keys, [-col("commit").cast("long")])
        return df.select(*self._schema.names)
