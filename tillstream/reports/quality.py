"""Data quality reports for raw records and stored events."""

import operator
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    floor,
    length,
    lit,
    lower,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from tillstream.functions.identifiers import derive_event_id
from tillstream.functions.measures import is_purchase, is_view, total
from tillstream.functions.numbers import rounded_ratio
from tillstream.functions.times import (
    format_event_time,
    timestamp_or_now,
    micros_between,
    to_seconds,
    utc_date,
)
from tillstream.operators.dedup import prepare_stored_ids_for_join
from tillstream.operators.events import assign_event_ids
from tillstream.operators.summaries import build_summary_rows
from tillstream.operators.validation import (
    DEFAULT_RULES,
    ValidationRules,
    drop_corrupt,
    null_view_price,
    require_fields,
    validate_rows,
)
from tillstream.schema import REQUIRED_FIELDS


def reject_reason_summary(
    rows: DataFrame, rules: ValidationRules = DEFAULT_RULES
) -> DataFrame:
    """Count each day's parsed rows by first failed rule, labelling valid rows ``accepted``."""
    daily_total = F.sum("records").over(Window.partitionBy("received_date"))
    return (
        validate_rows(rows, rules)
        .fillna({"reason": "accepted"})
        .groupBy(utc_date("received_at").alias("received_date"), "reason")
        .agg(F.count("*").alias("records"), count_distinct("file_name").alias("files"))
        .withColumn("share", col("records") / daily_total)
    )


def duplicate_conflicts(rows: DataFrame) -> DataFrame:
    """Find event IDs with conflicting types or prices. The store keeps only the first version."""
    keys = ["event_id", "event_type"]
    versions = (
        require_fields(drop_corrupt(rows), keys)
        .withColumns({name: lower(trim(name)) for name in keys})
        .transform(null_view_price)
        .groupBy(*keys, "price")
        .agg(F.count("*").alias("deliveries"), F.min("seq").alias("seq"))
    )
    first_is_view = F.min(when(is_view(), col("seq"))).eqNullSafe(F.min("seq"))
    return (
        versions.groupBy("event_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("versions"),
            F.min("seq").alias("first_seq"),
            (first_is_view & bool_or(is_purchase())).alias("purchase_lost"),
        )
        .filter(col("versions") > 1)
    )


def raw_column_profile(rows: DataFrame) -> DataFrame:
    """Profile required fields in non-corrupt rows: nulls, blanks, padding, cardinality, length."""
    value_counts = (
        drop_corrupt(rows)
        .unpivot([], list(REQUIRED_FIELDS), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    all_fields = rows.sparkSession.tvf.explode(lit(list(REQUIRED_FIELDS))).toDF(
        "column_name"
    )
    value, count = col("value"), col("count")
    is_blank = trim(value) == ""
    return (
        value_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total(when(value.isNull(), count)).alias("null_values"),
            total(when(is_blank, count)).alias("blank_values"),
            total(when(~is_blank & (trim(value) != value), count)).alias(
                "padded_values"
            ),
            F.count(value).alias("distinct_values"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
        )
    )


def stored_integrity_check(events: DataFrame) -> DataFrame:
    """Count violations of each integrity rule that the store's constraints do not enforce."""
    derived_id = derive_event_id(
        col("user_id"), col("product_id"), format_event_time("event_timestamp")
    )
    text_cols = ("user_id", "product_id", "product_name", "product_category")
    violation_conditions = {
        "id_mismatch": lower("event_id") != derived_id,
        "priced_view": is_view() & col("price").isNotNull(),
        "unpriced_purchase": is_purchase() & (zeroifnull("price") <= 0),
        "blank_field": reduce(operator.or_, (trim(name) == "" for name in text_cols)),
        "unstamped": col("ingested_at").isNull(),
        "stored_early": col("ingested_at") < col("event_timestamp"),
    }
    checks = (
        {"check_name": lit(name), "violations": count_if(condition)}
        for name, condition in violation_conditions.items()
    )
    return build_summary_rows(events, checks).withColumn(
        "passed", col("violations") == 0
    )


def catalog_mismatches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find product names and categories in stored events that do not match the catalog."""
    event_labels = events.groupBy("product_id", "product_name", "product_category").agg(
        F.count("*").alias("events"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )
    catalog_labels = catalog.select(
        "product_id",
        col("product_name").alias("catalog_name"),
        col("product_category").alias("catalog_category"),
    )
    name_differs = col("product_name") != col("catalog_name")
    category_differs = col("product_category") != col("catalog_category")
    mismatch_type = (
        when(col("catalog_name").isNull(), "unknown_product")
        .when(name_differs & category_differs, "both_differ")
        .when(name_differs, "name_differs")
        .when(category_differs, "category_differs")
    )
    return (
        event_labels.join(catalog_labels, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "product_category",
            mismatch_type.alias("problem"),
            "catalog_name",
            "catalog_category",
            "events",
            "first_seen",
            "last_seen",
        )
        .filter(col("problem").isNotNull())
    )


def data_loss_check(actions: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Reconcile producer actions with the store: stored IDs, missing IDs and collisions per day."""
    events = assign_event_ids(
        require_fields(actions, ["user_no", "product_id", "occurred_at"])
    )
    is_stored = col("event_id").isin(prepare_stored_ids_for_join(events, stored_events))
    missing_count = count_if(~col("is_stored"))
    return (
        # An event ID is derived from the action's timestamp to the second, so it maps to one date.
        events.groupBy("event_id")
        .agg(
            F.min(utc_date("occurred_at")).alias("action_date"),
            F.count("*").alias("actions"),
        )
        .withColumn("is_stored", is_stored)
        .groupBy("action_date")
        .agg(
            F.sum("actions").alias("actions"),
            count_if("is_stored").alias("stored_ids"),
            missing_count.alias("missing_ids"),
            (F.sum("actions") - F.count("*")).alias("collided"),
            rounded_ratio(missing_count * 100, F.count("*"), DecimalType(5, 2)).alias(
                "loss_percentage"
            ),
        )
    )


def quarantine_ageing(
    history: DataFrame, replays: Mapping[str, str], clock: datetime | None = None
) -> DataFrame:
    """Count quarantined, released and still-open rows by received date and original reason.

    ``history`` has columns ``received_at, reason, released_by``. ``replays`` maps each output
    column name to the replay commit whose released rows it counts.
    """
    released_by = col("released_by")
    is_open = released_by.isNull()
    max_age_micros = micros_between(
        F.min(when(is_open, col("received_at"))), timestamp_or_now(clock)
    )
    return history.groupBy(
        utc_date("received_at").alias("received_date"), "reason"
    ).agg(
        F.count("*").alias("quarantined"),
        *(
            count_if(released_by == commit).alias(name)
            for name, commit in replays.items()
        ),
        count_if(is_open).alias("still_open"),
        floor(to_seconds(max_age_micros)).cast("long").alias("oldest_open_seconds"),
    )
