"""Incrementally update daily product totals from newly ingested events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, unix_micros, when

from tillstream.folders import Folder
from tillstream.functions.measures import SALES_COLUMNS, sales_aggregates
from tillstream.functions.times import (
    as_utc,
    from_epoch_micros,
    to_epoch_micros,
    utc_date,
)
from tillstream.operators.events import stored_before
from tillstream.sinks.event_store import EventStore
from tillstream.sinks.parquet_tables import UpsertTable

_KEYS = ["event_date", "product_id"]
_SCHEMA = (
    "event_date date, product_id string, events long, views long, purchases long, "
    "revenue decimal(20,2), created_by_merge long, changed_by_merge long"
)


class _BaseTotals:
    """Views, purchases and revenue per event date and product.

    Each merge uses its high-water mark as the table version. The totals and the high-water mark
    are therefore committed atomically and stay consistent after a crash.
    """

    def __init__(self, folder: Folder):
        self._table = UpsertTable(folder, _SCHEMA, _KEYS)

    def _add(self, events: DataFrame, version: int) -> None:
        dated_events = events.withColumn("event_date", utc_date("event_timestamp"))
        deltas = (
            dated_events.groupBy(*_KEYS)
            .agg(count("*").alias("events"), *sales_aggregates())
            .alias("added")
        )
        joined = deltas.join(self._table.read().alias("kept"), _KEYS, "left")
        total_columns = (
            (col(f"added.{name}") + coalesce(f"kept.{name}", lit(0))).alias(name)
            for name in ("events", *SALES_COLUMNS)
        )
        updates = joined.select(
            *_KEYS,
            *total_columns,
            coalesce("created_by_merge", lit(version)).alias("created_by_merge"),
            lit(version).alias("changed_by_merge"),
        )
        self._table.upsert(updates, version)

    def _read(self, version: int | None) -> DataFrame:
        def is_after_version(column: str) -> Column:
            return lit(True) if version is None else col(column) > version

        action = (
            when(is_after_version("created_by_merge"), "inserted")
            .when(is_after_version("changed_by_merge"), "updated")
            .otherwise("unchanged")
        )
        return self._table.read().select(
            *_KEYS, *SALES_COLUMNS, action.alias("merge_action")
        )


class StoreTotals(_BaseTotals):
    """Daily totals for the Parquet event store, tracked by commit number rather than timestamp."""

    def merged_until(self) -> int | None:
        """Return the last merged commit number, or ``None`` before the first merge."""
        return self._table.version()

    def merge(self, store: EventStore) -> None:
        """Merge all commits since the last merge. Fails if any of them has been removed."""
        events, latest_commit = store.changes(after=self.merged_until())
        self._add(events, latest_commit)

    def read(self, since: int | None = None) -> DataFrame:
        """Return the totals, with each row's ``merge_action`` for commits after ``since``."""
        return self._read(since)


class DailyTotals(_BaseTotals):
    """Daily totals for any event table, tracked by ``ingested_at``, which must be increasing."""

    def merged_until(self) -> datetime | None:
        """Return the exclusive ingestion high-water mark, or ``None`` before the first merge."""
        version = self._table.version()
        return None if version is None else from_epoch_micros(version)

    def merge(self, events: DataFrame, until: datetime | None = None) -> None:
        """Merge events ingested since the last merge and before ``until``.

        Late-arriving events update the totals for their event date. If ``until`` is omitted, all
        currently stored events are covered. Events with a null ``ingested_at`` belong to the first
        merge. Merging is idempotent. Raises ``ValueError`` if new events have appeared behind the
        high-water mark, which can happen with a fixed clock.
        """
        since = self.merged_until()
        ingested_at = col("ingested_at")
        is_merged = stored_before(since) if since else lit(False)
        max_micros, prior_count = events.agg(
            unix_micros(F.max(ingested_at)), count_if(is_merged)
        ).first()
        if (
            prior_count
            and prior_count > self._table.read().agg(F.sum("events")).first()[0]
        ):
            raise ValueError(
                f"Events that the totals lack were stored as of before {since}"
            )
        until = as_utc(until) if until else from_epoch_micros((max_micros or 0) + 1)
        if not since or since < until:
            self._add(
                events.filter(stored_before(until) & ~is_merged), to_epoch_micros(until)
            )

    def read(self, since: datetime | None = None) -> DataFrame:
        """Return the totals, with each row's ``merge_action`` for merges past ``since``."""
        return self._read(since and to_epoch_micros(since))
