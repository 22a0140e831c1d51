"""First-write-wins deduplication, within a batch and against stored events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lower, min_by, struct

# Validated ids have 36 characters, so this limits a broadcast to tens of megabytes.
MAX_BROADCAST_IDS = 250_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``, with the key columns first.

    Uses an aggregate rather than a ranking window: partial aggregation runs before the shuffle, so
    a heavily duplicated key shuffles only one row per task.
    """
    first_row = min_by(struct("*").dropFields(*keys), struct(*order))
    return df.groupBy(*keys).agg(first_row.alias("_first")).select(*keys, "_first.*")


def select_stored_ids(stored: DataFrame) -> DataFrame:
    """Return the stored event ids, lowercased for comparison with incoming ids."""
    return stored.select(lower("event_id").alias("event_id"))


def prepare_stored_ids_for_join(
    events: DataFrame, stored: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Return the stored ids to join against ``events``, with a join strategy hint.

    If ``row_count`` indicates a small batch, its ids are broadcast to filter the stored events,
    which avoids shuffling the store. Otherwise a sort-merge join is used. The hint is explicit
    because Spark greatly underestimates the size of the id column and would broadcast it.
    """
    if row_count is None or row_count > MAX_BROADCAST_IDS:
        return select_stored_ids(stored).hint("merge")
    incoming_ids = broadcast(events.select("event_id"))
    # Stored ids are unique, so there are no more matches than incoming ids.
    return broadcast(
        select_stored_ids(stored).join(incoming_ids, "event_id", "left_semi")
    )


def deduplicate_new_events(
    events: DataFrame,
    stored: DataFrame,
    order: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Return the first row, by ``order``, for each lowercase ``event_id`` not in ``stored``."""
    stored_ids = prepare_stored_ids_for_join(events, stored, row_count)
    return first_per_key(events, ["event_id"], order).join(
        stored_ids, "event_id", "left_anti"
    )
