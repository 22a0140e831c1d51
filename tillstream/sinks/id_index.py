"""Exact index of stored event ids, so that deduplication cost scales with the batch size.

Like an LSM tree, the index consists of a few immutable segments, or sorted *runs*. Each holds the
lowercased ids of a range of commits, hash-bucketed and sorted into small Parquet pages. Small runs
are merged into larger ones.

- Small batch: its ids are pushed down to the scan, which reads one page of one bucket per id.
- Medium batch: its ids are broadcast and joined with the index.
- Large batch: it is shuffled to match the buckets. The indexed ids are never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from tillstream.folders import Folder
from tillstream.operators.dedup import MAX_BROADCAST_IDS, first_per_key
from tillstream.session import session_defaults

IDS_PER_PAGE = 500
IDS_PER_BUCKET = 4_000_000
MAX_LOOKUP_IDS = 5_000

_HASH = "xxhash64(event_id)"
_IDS_PER_LOOKUP = 250
_FILE_OPTIONS = {
    "parquet.page.row.count.limit": IDS_PER_PAGE,
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.enable.dictionary": False,
}

# Parquet skips pages per value for IN lists up to this length; longer lists use only min/max.
_LOOKUP_DEFAULTS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_IDS_PER_LOOKUP)
}


class IndexSegment(NamedTuple):
    """A run of ``rows`` ids from commits ``first`` to ``last``. The fields form its folder name."""

    first: int
    last: int
    rows: int
    buckets: int

    @property
    def name(self) -> str:
        return "run=" + "-".join(map(str, self))


class IdIndex:
    """A folder of sorted runs. Each is published by an atomic rename, so writers may overlap."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._scans: dict[IndexSegment, DataFrame] = {}

    def runs(self) -> list[IndexSegment]:
        """Return the active runs (those not merged into another), oldest first."""
        active_runs = []
        for run in sorted(self._all_runs(), key=lambda run: (run.first, -run.last)):
            if not active_runs or run.last > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def superseded(self) -> list[str]:
        """List the folders of runs that have been merged into another."""
        merged_runs = sorted(set(self._all_runs()).difference(self.runs()))
        return [(self.folder / run.name).path for run in merged_runs]

    def add(
        self,
        runs: Sequence[IndexSegment],
        ids: DataFrame,
        row_count: int,
        last: int,
        max_rows: float = math.inf,
    ) -> None:
        """Publish a run with the ``row_count`` ids committed after ``runs``, up to commit ``last``.

        Preceding runs are merged in while they are at most twice its size and the result fits in
        ``max_rows``. This keeps both the number of runs and the write amplification logarithmic.
        """
        retained = list(runs)
        while (
            retained
            and retained[-1].rows + row_count <= max_rows
            and (retained[-1].rows <= 2 * row_count or not row_count)
        ):
            row_count += retained[-1].rows
            ids = ids.union(self._ids(retained.pop()))
        parallelism = self.folder.spark.sparkContext.defaultParallelism
        num_buckets = (
            1
            if row_count <= MAX_BROADCAST_IDS
            else max(parallelism, math.ceil(row_count / IDS_PER_BUCKET))
        )
        run = IndexSegment(
            retained[-1].last + 1 if retained else 0, last, row_count, num_buckets
        )
        if any(run[:2] == existing[:2] for existing in runs):
            return
        with self.folder.staging() as staging_dir, _temp_table_name(
            ids.sparkSession
        ) as table:
            partitioned_df = (
                ids.repartition(num_buckets, "event_id")
                if num_buckets > 1
                else ids.coalesce(1)
            )
            keyed_df = partitioned_df.withColumn("place", expr(_sort_key_expr(run)))
            writer = keyed_df.write.bucketBy(num_buckets, "event_id").sortBy("place")
            writer.saveAsTable(
                table, "parquet", path=(staging_dir / "run").uri, **_FILE_OPTIONS
            )
            with suppress(FileExistsError):
                staging_dir.move("run", self.folder, run.name)

    def unseen(
        self,
        events: DataFrame,
        order_by: Sequence[str],
        runs: Sequence[IndexSegment],
        unindexed_ids: DataFrame,
        row_count: int | None,
    ) -> DataFrame:
        """Deduplicate by id, keeping the first row by ``order_by``, and drop already stored ids.

        ``unindexed_ids`` are stored ids not yet in any run. The caller must keep this set small
        enough to broadcast.
        """
        self._scans = {run: self._scan(run) for run in runs}
        deduped_df = first_per_key(events, ["event_id"], order_by)
        if row_count is None or row_count > MAX_BROADCAST_IDS:
            deduped_df = deduped_df.join(
                broadcast(unindexed_ids), "event_id", "left_anti"
            )
            return reduce(self._without, runs, deduped_df)

        num_pages = sum(run.rows for run in runs) // IDS_PER_PAGE
        if row_count <= min(MAX_LOOKUP_IDS, max(num_pages, _IDS_PER_LOOKUP)):
            return deduped_df.filter(
                ~col("event_id").isin(self._probe(events, runs, unindexed_ids))
            )

        # Only ids in the batch can match, which also bounds the size of the second broadcast.
        stored_ids = reduce(DataFrame.union, map(self._ids, runs), unindexed_ids)
        # Avoid a semi join: Spark would push it into each union branch and fetch the ids for each.
        matched_ids = stored_ids.join(broadcast(events.select("event_id")), "event_id")
        return deduped_df.join(broadcast(matched_ids), "event_id", "left_anti")

    def _probe(
        self, events: DataFrame, runs: Sequence[IndexSegment], unindexed_ids: DataFrame
    ) -> list[str]:
        """Return the ids in a small batch that are already stored, using point lookups."""
        scans = [unindexed_ids.withColumn("place", expr(_HASH)), *map(self._scan, runs)]
        batch_rows = events.selectExpr(
            "event_id", _HASH, *map(_sort_key_expr, runs)
        ).collect()
        incoming_ids = {row.event_id for row in batch_rows}
        probes = []
        for column_index, scan in enumerate(scans, start=1):
            sort_keys = sorted({row[column_index] for row in batch_rows})
            for start in range(0, len(sort_keys), _IDS_PER_LOOKUP):
                in_list = ", ".join(
                    f"{key}L" for key in sort_keys[start : start + _IDS_PER_LOOKUP]
                )
                probes.append(scan.filter(f"place IN ({in_list})"))
        with session_defaults(self.folder.spark, _LOOKUP_DEFAULTS):
            candidates = reduce(DataFrame.union, probes).collect() if probes else []
        return [row.event_id for row in candidates if row.event_id in incoming_ids]

    def _without(self, events: DataFrame, run: IndexSegment) -> DataFrame:
        if run.rows <= MAX_BROADCAST_IDS:
            return events.join(broadcast(self._ids(run)), "event_id", "left_anti")
        # Avoid an anti join: Spark would push it below the repartition and then shuffle the run.
        flagged_ids = self._ids(run).withColumn("_stored", lit(True)).hint("merge")
        joined_df = events.repartition(run.buckets, "event_id").join(
            flagged_ids, "event_id", "left"
        )
        return joined_df.filter(col("_stored").isNull()).drop("_stored")

    def _all_runs(self) -> list[IndexSegment]:
        return [
            IndexSegment(*map(int, name.split("-")))
            for name in self.folder.partition_values("run")
        ]

    def _ids(self, run: IndexSegment) -> DataFrame:
        return self._scan(run).select("event_id")

    def _scan(self, run: IndexSegment) -> DataFrame:
        if run in self._scans:
            return self._scans[run]
        spark = self.folder.spark
        with _temp_table_name(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} (event_id string, place long) USING parquet "
                f"CLUSTERED BY (event_id) INTO {run.buckets} BUCKETS LOCATION :location",
                {"location": (self.folder / run.name).uri},
            )
            return spark.table(table)


def _sort_key_expr(run: IndexSegment) -> str:
    """Build the SQL for a run's sort key. Its bucket prefix lets lookups skip all other buckets."""
    bucket = f"bigint(pmod(hash(event_id), {run.buckets}))"
    return f"shiftleft({bucket}, 40) + shiftrightunsigned({_HASH}, 24)"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. Dropping an external table keeps its files.
    """
    table = f"event_ids_{uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
