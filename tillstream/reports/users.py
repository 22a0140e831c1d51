"""User reports: activity, sessions, purchase attribution, cohort retention and active users."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    date_add,
    date_diff,
    explode,
    lag,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from tillstream.functions.measures import (
    SALES_COLUMNS,
    is_purchase,
    is_view,
    sales_aggregates,
    sales_rollup_aggregates,
    total,
)
from tillstream.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    duration_micros,
    utc_date,
    week_start,
)
from tillstream.operators.ordered import (
    count_before,
    min_before,
    with_running_aggregates,
)
from tillstream.operators.sessions import (
    SESSION_GAP,
    aggregate_activity_spans,
    assign_session_numbers,
)

# Tie-break order for equal timestamps, chosen to make both lookback window bounds inclusive.
_WINDOW_OPENS, _VIEW, _PURCHASE = range(3)


def user_activity_summary(events: DataFrame) -> DataFrame:
    """Summarize sales, active days, first and last activity and most frequent category per user."""
    event_time = col("event_timestamp")
    top_category = F.min(struct(-col("events"), "product_category"))["product_category"]
    activity = (
        events.groupBy("user_id", "product_category")
        .agg(
            *sales_aggregates(),
            count("*").alias("events"),
            F.min(event_time).alias("first_seen"),
            F.max(event_time).alias("last_seen"),
            F.max(when(is_purchase(), event_time)).alias("last_purchase_at"),
        )
        .groupBy("user_id")
        .agg(
            *sales_rollup_aggregates(),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max("last_purchase_at").alias("last_purchase_at"),
            top_category.alias("favourite_category"),
        )
    )
    active_days = events.groupBy("user_id").agg(
        count_distinct(utc_date(event_time)).alias("active_days")
    )
    return activity.join(active_days, "user_id").select(
        "user_id",
        *SALES_COLUMNS,
        "active_days",
        "first_seen",
        "last_seen",
        "last_purchase_at",
        "favourite_category",
    )


def user_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize events per user and return each session's entry product, exit product and sales.

    A new session starts after more than ``gap`` of inactivity.
    """
    event = struct("event_timestamp", "event_id", "product_id")
    spans = aggregate_activity_spans(
        events,
        gap,
        F.min(event).alias("entry"),
        F.max(event).alias("exit"),
        *sales_aggregates(),
    )
    return (
        assign_session_numbers(spans, gap)
        .groupBy("user_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.min("entry")["product_id"].alias("entry_product"),
            F.max("exit")["product_id"].alias("exit_product"),
            *sales_rollup_aggregates(),
        )
    )


def purchase_attribution(events: DataFrame, lookback: timedelta = DAY) -> DataFrame:
    """Attribute each purchase to the buyer's last view of the product within ``lookback``.

    To avoid joining views to purchases, a running view count is read at the start and end of each
    purchase's lookback window. The difference is the number of views in the window.
    """
    keys = ["user_id", "product_id"]
    step, time_micros = col("step"), col("time")
    steps = when(is_view(), lit([_VIEW])).when(
        is_purchase(), lit([_WINDOW_OPENS, _PURCHASE])
    )
    offset_micros = when(step == _WINDOW_OPENS, duration_micros(lookback)).otherwise(0)
    timeline = events.withColumn("step", explode(steps)).select(
        *keys,
        (unix_micros("event_timestamp") - offset_micros).alias("time"),
        "step",
        "event_id",
    )
    view = when(step == _VIEW, struct((-time_micros).alias("negated_time"), "event_id"))
    with_view_stats = with_running_aggregates(
        timeline,
        keys,
        ["time", "step", "event_id"],
        views=count_before(step == _VIEW),
        latest=min_before(view),
    )
    lag_micros = time_micros + col("latest.negated_time")
    lag_seconds = call_function("div", lag_micros, lit(MICROS_PER_SECOND))

    def get_value_at_purchase(value: Column) -> Column:
        return F.max(
            when((step == _PURCHASE) & (lag_micros <= duration_micros(lookback)), value)
        )

    return (
        with_view_stats.filter(step != _VIEW)
        .groupBy("event_id", *keys)
        .agg(
            (F.max("views") - F.min("views")).alias("views_before"),
            get_value_at_purchase(col("latest.event_id")).alias("view_event_id"),
            get_value_at_purchase(lag_seconds).alias("seconds_to_purchase"),
        )
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    # Deduplicate to one row per user and week, which limits skew from very active accounts.
    user_weeks = events.select(
        "user_id", week_start("event_timestamp").alias("week")
    ).distinct()
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_week",
            (date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
            cohort_users.alias("cohort_users"),
            "active_users",
            (col("active_users") / cohort_users).alias("retention"),
        )
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Count daily, new and rolling seven-day active users for each date with events.

    Each active day counts a user towards the seven dates starting on that day, except those already
    covered by their previous active day. This turns distinct counts over overlapping windows into
    sums.
    """
    user_days = events.select(
        "user_id", utc_date("event_timestamp").alias("date")
    ).distinct()
    prev_date = lag("date").over(Window.partitionBy("user_id").orderBy("date"))
    activity_counts = (
        user_days.select(
            "date",
            prev_date.isNull().alias("is_new"),
            least(date_diff("date", prev_date), lit(7)).alias("uncovered_days"),
        )
        .groupBy("date", "is_new", "uncovered_days")
        .count()
    )
    days_ahead = col("days_ahead")
    user_count = col("count")
    return (
        activity_counts.withColumn("days_ahead", explode(lit(list(range(7)))))
        .groupBy(date_add("date", days_ahead).alias("event_date"))
        .agg(
            total(when(days_ahead == 0, user_count)).alias("daily_users"),
            total(when((days_ahead == 0) & col("is_new"), user_count)).alias(
                "new_users"
            ),
            total(when(days_ahead >= 7 - col("uncovered_days"), user_count)).alias(
                "weekly_users"
            ),
        )
        .filter(col("daily_users") > 0)
    )
