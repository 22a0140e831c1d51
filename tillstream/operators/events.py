"""Build events from shop actions, add ingestion timestamps, and look up events by filter."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from tillstream.functions.identifiers import derive_event_id, format_entity_id
from tillstream.functions.measures import is_purchase, latency_micros
from tillstream.functions.times import (
    as_utc,
    format_event_time,
    timestamp_or_now,
    to_seconds,
)
from tillstream.schema import EVENT_FIELDS


def enrich_with_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each product's name and category, or nulls if it is missing from the catalog.

    There is no join hint: Spark broadcasts the catalog while its files are small, and otherwise
    splits the skewed partitions of popular products.
    """
    product_details = catalog.select("product_id", "product_name", "product_category")
    return df.join(product_details, "product_id", "left")


def assign_event_ids(actions: DataFrame) -> DataFrame:
    """Deduplicate actions and add ``user_id``, a formatted ``event_timestamp`` and ``event_id``."""
    formatted = actions.dropDuplicates(["action_id"]).withColumns(
        {
            "user_id": format_entity_id("USER", col("user_no")),
            "event_timestamp": format_event_time("occurred_at"),
        }
    )
    event_id = derive_event_id(
        col("user_id"), col("product_id"), col("event_timestamp")
    )
    return formatted.withColumn("event_id", event_id)


def events_from_actions(
    actions: DataFrame, catalog: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build one event per action, without validation or filtering. Only purchases keep a price."""
    events = enrich_with_catalog(assign_event_ids(actions), catalog)
    priced = events.withColumn("price", when(is_purchase(), col("price")))
    return priced.select(*EVENT_FIELDS, *extra_columns)


def stamp_ingested_at(
    events: DataFrame, written_at: datetime | None = None
) -> DataFrame:
    """Set ``ingested_at`` on all rows to ``written_at``, defaulting to the current time."""
    return events.withColumn("ingested_at", timestamp_or_now(written_at))


def stored_before(cutoff: datetime) -> Column:
    """Return a predicate for events whose ``ingested_at`` is null or before ``cutoff``."""
    return col("ingested_at").isNull() | (col("ingested_at") < timestamp_or_now(cutoff))


def with_latency(events: DataFrame) -> DataFrame:
    """Add ``latency_seconds``, the exact delay between event time and ingestion time."""
    return events.withColumn("latency_seconds", to_seconds(latency_micros()))


@dataclass(frozen=True)
class Lookup:
    """Event conditions combined with AND. Strings match exactly; ``end`` is exclusive."""

    user_id: str | None = None
    product_id: str | None = None
    event_type: str | None = None
    product_category: str | None = None
    start: datetime | None = None
    end: datetime | None = None

    def reaches(self, day: date) -> bool:
        """Return whether ``day`` is between the UTC dates of ``start`` and ``end``, inclusive."""
        start_date = as_utc(self.start).date() if self.start else date.min
        end_date = as_utc(self.end).date() if self.end else date.max
        return start_date <= day <= end_date

    def texts(self) -> dict[str, str]:
        """Return the string equality filters, keyed by column name."""
        names = ("user_id", "product_id", "event_type", "product_category")
        return {
            name: value for name in names if (value := getattr(self, name)) is not None
        }

    def matches(self) -> Column:
        """Build a predicate from simple comparisons that Spark can push down to Parquet."""
        conditions = [col(name) == value for name, value in self.texts().items()]
        if self.start is not None:
            conditions.append(col("event_timestamp") >= timestamp_or_now(self.start))
        if self.end is not None:
            conditions.append(col("event_timestamp") < timestamp_or_now(self.end))
        return reduce(operator.and_, conditions, lit(True))


def lookup_events(events: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Run named lookups in one scan, returning a row per lookup (``access_path``) and match."""
    predicates = {name: lookup.matches() for name, lookup in lookups.items()}
    access_paths = array(
        *(when(predicate, name) for name, predicate in predicates.items())
    )
    return (
        events.filter(reduce(operator.or_, predicates.values(), lit(False)))
        .select(explode(access_paths).alias("access_path"), "*")
        .filter(col("access_path").isNotNull())
    )
