"""Run the producer and the ingest job concurrently and track event counts for reconciliation."""

import logging
import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tillstream.jobs.loader import BatchAudit
from tillstream.operators.events import events_from_actions
from tillstream.operators.ordered import count_before, with_running_aggregates
from tillstream.session import session_defaults
from tillstream.settings import Settings
from tillstream.sinks.landing import write_landing_files
from tillstream.streaming.ingest import IngestJob
from tillstream.streaming.runner import stop_between_batches
from tillstream.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

# ID-only rows compress so well that AQE's size-based coalescing would leave too few tasks.
_RANKING_DEFAULTS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@dataclass
class RunTotals:
    """Event counts for a run. Each produced event is inserted, a duplicate or rejected."""

    produced: int
    inserted: int = 0
    duplicates: int = 0
    rejected: int = 0

    def add(self, audit: BatchAudit) -> None:
        """Add a written batch's counts to the totals."""
        self.inserted += audit.inserted
        self.duplicates += audit.duplicates_skipped
        self.rejected += audit.quarantined


def produce_and_ingest(
    actions: DataFrame, catalog: DataFrame, settings: Settings, num_chunks: int = 2
) -> RunTotals:
    """Write the actions' events to landing files in ``action_id`` order while a job ingests them.

    Events are written in chunks, each after the previous one is committed. The job starts before
    the first write and stops once it has processed the last file.
    """
    events = events_from_actions(actions, catalog, "action_id")
    events, metrics = materialize_with_metrics(
        events, "produced-events", produced=count("*")
    )
    totals = RunTotals(produced=metrics["produced"])
    chunks = _split_into_ranges(events, totals.produced, num_chunks)

    query = IngestJob(actions.sparkSession, settings, after_batch=totals.add).start()
    try:
        for chunk in chunks:
            landing = settings.landing
            write_landing_files(
                chunk, landing.folder, landing.rows_per_file, order="action_id"
            )
            query.processAllAvailable()
    finally:
        stop_between_batches(query)
    log.info("The run has ended: %s", totals)
    return totals


def _split_into_ranges(
    events: DataFrame, row_count: int, num_ranges: int
) -> list[DataFrame]:
    """Split events into evenly sized, ascending ranges of their unique ``action_id``, nulls first."""
    if not row_count:
        return []
    action_id = col("action_id")
    row_index = col("place")
    # Rank only the IDs, so the full rows are shuffled just once more, when they are written.
    ranked_df = with_running_aggregates(
        events.select(action_id), [], ["action_id"], row_count, place=count_before()
    )
    range_starts = ranked_df.filter(
        (row_index > 0) & (row_index % math.ceil(row_count / num_ranges) == 0)
    )
    with session_defaults(events.sparkSession, _RANKING_DEFAULTS):
        boundaries = sorted(row.action_id for row in range_starts.collect())

    def filter_range(start: int | None, end: int | None) -> DataFrame:
        df = events if start is None else events.filter(action_id >= start)
        return df if end is None else df.filter(action_id.isNull() | (action_id < end))

    return [
        filter_range(start, end) for start, end in pairwise([None, *boundaries, None])
    ]
