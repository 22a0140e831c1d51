"""Live tables of user activity in which late events can retract existing rows.

Spark's session windows and stream joins emit a row only after the watermark has passed it, and drop
later data. These tables accept arbitrarily late events, so each micro-batch is merged directly into
the result table, which supports both inserts and deletes. The tables are partitioned by day. Each
batch reads only the partitions its events can affect, and filters them to the users in that batch.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
    timestamp_micros,
    when,
)

from tillstream.folders import Folder
from tillstream.functions.measures import is_purchase, is_view, sum_money, sum_revenue
from tillstream.functions.times import (
    DAY,
    timestamp_or_now,
    duration_micros,
    shift_timestamp,
    time_bucket_index,
)
from tillstream.operators.conversion import (
    CONVERSION_WINDOW,
    mark_converted,
    merge_slots,
    aggregate_purchase_slots,
)
from tillstream.operators.sessions import (
    SESSION_GAP,
    aggregate_activity_spans,
    assign_session_numbers,
)
from tillstream.sinks.parquet_tables import UpsertTable
from tillstream.streaming.live_table import LiveTable
from tillstream.workspace import cached

_USER_PRODUCT_KEYS = ["user_id", "product_id"]


def _days_within_margin(batch_df: DataFrame, margin: timedelta) -> list[int]:
    """Return the distinct UTC days within ``margin`` of the batch's events.

    Only one row per calendar day is collected, so the result stays small.
    """
    first_day, last_day = (
        time_bucket_index(shift_timestamp("event_timestamp", offset), DAY)
        for offset in (-margin, margin)
    )
    days_df = batch_df.select(explode(sequence(first_day, last_day))).distinct()
    return [day for (day,) in days_df.collect()]


class UserSessions(LiveTable):
    """Sessions per user. A late event that bridges two sessions merges them into one."""

    _KEYS = ("user_id", "started_at", "ended_at")

    def __init__(self, folder: Folder, gap: timedelta = SESSION_GAP):
        super().__init__(folder)
        self.gap = gap
        self._sessions = UpsertTable(
            folder / "sessions",
            "user_id string, started_at timestamp, ended_at timestamp, events long, "
            "revenue decimal(20,2)",
            self._KEYS,
            period=("started_at", "ended_at"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("user_id", "event_timestamp", "event_type", "price")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_spans_df = aggregate_activity_spans(
                batch_df,
                self.gap,
                count("*").alias("events"),
                sum_revenue().alias("revenue"),
            )
            users_df = batch_df.select("user_id").distinct()
            stored_sessions_df = self._sessions.read(
                batch_id,
                lambda sessions_df: sessions_df.join(users_df, "user_id", "left_semi"),
                _days_within_margin(batch_df, self.gap),
            )
            spans_df = new_spans_df.withColumn("is_fresh", lit(True)).unionByName(
                stored_sessions_df.withColumn("is_fresh", lit(False))
            )
            self._sessions.upsert(
                self._changes(assign_session_numbers(spans_df, self.gap)), batch_id
            )

    def read(self) -> DataFrame:
        return self._sessions.read()

    def _changes(self, spans_df: DataFrame) -> DataFrame:
        """Return upserts for sessions with new events, and tombstones for those they supersede."""
        session_window = Window.partitionBy("user_id", "session_no")
        session_bounds = struct(
            F.min("started_at").over(session_window).alias("started_at"),
            F.max("ended_at").over(session_window).alias("ended_at"),
        )
        span_bounds = struct("started_at", "ended_at")
        is_superseded = ~col("is_fresh") & (span_bounds != col("bounds"))
        changes = array(
            col("bounds").withField("removed", lit(False)),
            when(is_superseded, span_bounds.withField("removed", lit(True))),
        )
        return (
            spans_df.withColumns(
                {
                    "bounds": session_bounds,
                    "is_touched": bool_or("is_fresh").over(session_window),
                }
            )
            .filter("is_touched")
            .select("user_id", "events", "revenue", inline(changes))
            .filter(col("removed").isNotNull())
            .groupBy(*self._KEYS, "removed")
            .agg(F.sum("events").alias("events"), sum_money("revenue").alias("revenue"))
        )


class AbandonedViews(LiveTable):
    """Views with no purchase in the conversion window. A late purchase retracts views it converts.

    A view is ``pending`` if its window is still open as of ``clock``, and ``abandoned`` otherwise.
    """

    _COLUMNS = ("event_id", "user_id", "product_id", "event_timestamp")

    def __init__(
        self,
        folder: Folder,
        window: timedelta = CONVERSION_WINDOW,
        clock: datetime | None = None,
    ):
        super().__init__(folder)
        self.window = window
        self.clock = clock
        slot_start = timestamp_micros(col("slot") * duration_micros(window))
        # All columns form the key, so each batch adds its slots without overwriting earlier ones.
        self._purchases = UpsertTable(
            folder / "purchases",
            "user_id string, product_id string, slot long, last_purchase timestamp, "
            "next_purchase timestamp",
            [*_USER_PRODUCT_KEYS, "slot", "last_purchase", "next_purchase"],
            period=(slot_start, slot_start),
        )
        self._views = UpsertTable(
            folder / "views",
            "event_id string, user_id string, product_id string, event_timestamp timestamp",
            self._COLUMNS,
            period=("event_timestamp", "event_timestamp"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self._COLUMNS, "event_type")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        purchase_slots_df = aggregate_purchase_slots(
            batch_df.filter(is_purchase()), self.window
        )
        with cached(batch_df), cached(purchase_slots_df):
            days = _days_within_margin(batch_df, self.window)
            self._purchases.upsert(purchase_slots_df, batch_id)

            inserts_df = self._unconverted(
                batch_df.filter(is_view()), purchase_slots_df, days, batch_id
            )
            deletes_df = self._withdrawn(purchase_slots_df, days, batch_id)
            changes_df = inserts_df.withColumn("removed", lit(False)).unionByName(
                deletes_df.withColumn("removed", lit(True))
            )
            self._views.upsert(changes_df, batch_id)

    def read(self) -> DataFrame:
        is_window_open = shift_timestamp(
            "event_timestamp", self.window
        ) > timestamp_or_now(self.clock)
        status = when(is_window_open, "pending").otherwise("abandoned")
        return self._views.read().withColumn("status", status)

    def _unconverted(
        self,
        views_df: DataFrame,
        purchase_slots_df: DataFrame,
        days: list[int],
        batch_id: int,
    ) -> DataFrame:
        """Return new views not converted by a purchase in this batch or an earlier one."""
        slot = time_bucket_index("event_timestamp", self.window).alias("slot")
        view_keys_df = views_df.select(*_USER_PRODUCT_KEYS, slot).distinct()
        stored_slots_df = self._purchases.read(
            batch_id,
            lambda slots_df: slots_df.join(
                view_keys_df, view_keys_df.columns, "left_semi"
            ),
            days,
        )
        # Drop null user or product keys so they never match, as in the semi join above.
        all_slots_df = purchase_slots_df.dropna(subset=_USER_PRODUCT_KEYS).unionByName(
            stored_slots_df
        )
        marked_df = mark_converted(views_df, merge_slots(all_slots_df), self.window)
        return marked_df.filter(~col("converted")).select(*self._COLUMNS)

    def _withdrawn(
        self, purchase_slots_df: DataFrame, days: list[int], batch_id: int
    ) -> DataFrame:
        """Return views from earlier batches that are converted by this batch's purchases."""

        def filter_converted(views_df: DataFrame) -> DataFrame:
            return mark_converted(views_df, purchase_slots_df, self.window).filter(
                "converted"
            )

        return self._views.read(batch_id, filter_converted, days)
