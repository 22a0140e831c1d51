"""Sketch-based approximations for queries that would otherwise shuffle the whole event store."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    lower,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from tillstream.functions.measures import latency_micros
from tillstream.functions.times import start_of_week, to_seconds, utc_date
from tillstream.operators.bloom import BloomTable
from tillstream.operators.dedup import select_stored_ids

# Sketch sizes. Respectively, they give a 0.8% standard error for distinct counts, a rank error
# within 0.02% at 99% confidence, and a frequency error of at most 0.03% of the total row count.
_HLL_LG_CONFIG_K = 14
_QUANTILE_SKETCH_SIZE = 16_384
_MAX_ITEMS_TRACKED = 10_000

_MERGE_GROUPS = 256


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Count events and build a HyperLogLog user sketch (at most 16 KB) per date and category."""
    # Hash first: the sketch ignores empty strings, but an empty ID still counts as a user.
    user_sketch = hll_sketch_agg(xxhash64("user_id"), _HLL_LG_CONFIG_K)
    return events.groupBy(
        utc_date("event_timestamp").alias("event_date"), "product_category"
    ).agg(count("*").alias("events"), user_sketch.alias("users"))


def estimate_distinct_users(
    sketches: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Merge :func:`daily_user_sketches` into event counts and distinct user estimates per group."""
    approx_users = hll_sketch_estimate(hll_union_agg("users"))
    return sketches.groupBy(*group_cols).agg(
        F.sum("events").alias("events"), approx_users.alias("approx_users")
    )


def weekly_users(sketches: DataFrame) -> DataFrame:
    """Return event counts and estimated distinct users per week and category."""
    return estimate_distinct_users(
        sketches, start_of_week("event_date").alias("week_start"), "product_category"
    )


def approx_latency_percentiles(
    events: DataFrame, per_milles: Sequence[int] = (500, 900, 950, 990, 999)
) -> DataFrame:
    """Estimate the given per-mille quantiles with a KLL sketch. Each is an observed latency."""
    merged_sketch = (
        events.groupBy(_merge_group())
        .agg(
            kll_sketch_agg_bigint(latency_micros(), _QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            )
        )
        .agg(kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("events", kll_sketch_get_n_bigint("sketch"))
    )
    ranks = lit([per_mille / 1000 for per_mille in per_milles])
    latencies = when(col("events") > 0, kll_sketch_get_quantile_bigint("sketch", ranks))
    return merged_sketch.select(
        posexplode(lit(list(per_milles))).alias("index", "per_mille"),
        "events",
        latencies.alias("latencies"),
    ).select(
        "per_mille",
        "events",
        to_seconds(get("latencies", "index")).alias("approx_seconds"),
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the users and products that account for at least ``min_share`` of all events.

    Counts may be slightly overestimated but are never underestimated, so there are no false
    negatives, though keys just below the threshold may be included.
    """
    keys = events.select(
        col("user_id").alias("user"), col("product_id").alias("product")
    )
    max_items_tracked = lit(_MAX_ITEMS_TRACKED)
    top_k = lit(math.ceil(2 / min_share))
    sketch = call_function("approx_top_k_accumulate", "key_value", max_items_tracked)
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    return (
        keys.unpivot([], keys.columns, "key_type", "key_value")
        .groupBy("key_type", _merge_group())
        .agg(sketch.alias("sketch"), count("*").alias("events"))
        .groupBy("key_type")
        .agg(
            call_function("approx_top_k_estimate", merged_sketch, top_k).alias(
                "leaders"
            ),
            F.sum("events").alias("total_events"),
        )
        .select(
            "key_type",
            inline("leaders").alias("key_value", "approx_events"),
            "total_events",
        )
        .filter(col("approx_events") / col("total_events") >= min_share)
    )


def save_id_bloom_filter(stored_events: DataFrame, bloom_table: BloomTable) -> None:
    """Save a Bloom filter of the stored event IDs, using about two bytes per ID."""
    bloom_table.save(select_stored_ids(stored_events), "event_id")


def flag_maybe_stored_ids(incoming: DataFrame, bloom_table: BloomTable) -> DataFrame:
    """Return distinct lowercased IDs with a ``maybe_stored`` flag that is false only for new IDs."""
    ids = incoming.select(lower("event_id").alias("event_id")).distinct()
    return bloom_table.probe(ids, "event_id", "maybe_stored")


def _merge_group() -> Column:
    """Bucket partial sketches by partition ID so that no single task has to merge them all."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
