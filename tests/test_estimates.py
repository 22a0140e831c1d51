"""Compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col, lit, timestamp_seconds, when

from tests.support import collect_rows, run_sql, collect_values
from tillstream.plans import audits, monitoring, shop
from tillstream.reports import estimates


def test_approx_weekly_users_are_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT date_trunc('week', event_date)::DATE AS week_start, product_category,
            count(*) AS events, count(DISTINCT user_id) AS users
        FROM {{measured}} GROUP BY ALL
    """
    keys = ("week_start", "product_category")
    approx_rows = collect_rows(shop.approx_distinct_users(spark, data_dir), *keys)
    for approx, exact in zip(
        approx_rows, collect_rows(run_sql(data_dir, exact_sql), *keys), strict=True
    ):
        exact_users = exact.pop("users")
        assert abs(approx.pop("approx_users") - exact_users) <= max(
            2, 0.05 * exact_users
        )
        assert approx == exact


def test_latency_percentiles_are_within_rank_tolerance(spark, data_dir):
    exact_sql = (
        "SELECT latency FROM {{measured}} WHERE latency IS NOT NULL ORDER BY latency"
    )
    latencies = run_sql(data_dir, exact_sql)["latency"].to_pylist()
    rows = collect_rows(
        monitoring.approx_latency_percentiles(spark, data_dir), "per_mille"
    )

    assert [row["per_mille"] for row in rows] == [500, 900, 950, 990, 999]
    for row in rows:
        assert row["events"] == len(latencies)
        assert row["approx_seconds"] in (latencies or [None])
        min_rank = bisect_left(latencies, row["approx_seconds"]) + 1
        max_rank = bisect_right(latencies, row["approx_seconds"])
        tolerance = 1 + 0.0005 * len(latencies)
        assert (
            min_rank - tolerance
            <= len(latencies) * row["per_mille"] / 1000
            <= max_rank + tolerance
        )


def test_latency_percentiles_stay_accurate_beyond_sketch_capacity(spark):
    row_count = 1_000_003
    events_df = spark.range(row_count, numPartitions=12).select(
        timestamp_seconds(lit(0)).alias("event_timestamp"),
        timestamp_seconds(col("id") * 7919 % row_count).alias("ingested_at"),
    )
    for row in collect_rows(estimates.approx_latency_percentiles(events_df)):
        assert (
            abs(float(row["approx_seconds"]) / row_count - row["per_mille"] / 1000)
            <= 0.0005
        )


def test_heavy_hitters_are_exact_for_small_dataset(spark, data_dir):
    exact_sql = """
        SELECT *, (SELECT count(*) FROM user_events) AS total_events
        FROM (
            SELECT 'user', user_id, count(*) FROM user_events GROUP BY user_id
            UNION ALL SELECT 'product', product_id, count(*) FROM user_events GROUP BY product_id
        ) counts (key_type, key_value, approx_events)
        WHERE approx_events * 100 >= total_events
    """
    keys = ("key_type", "key_value")
    actual = collect_rows(shop.approx_heavy_hitters(spark, data_dir), *keys)
    assert actual == collect_rows(run_sql(data_dir, exact_sql), *keys)


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    unique_id = col("id").cast("string")
    user_id = when(bucket < 10, "robot").when(bucket < 17, "keen").otherwise(unique_id)
    events_df = spark.range(300_000).select(
        user_id.alias("user_id"), lit("").alias("product_id")
    )

    product, robot = collect_values(
        estimates.find_heavy_hitters(events_df), "key_value", "approx_events"
    )
    assert product == ("", 300_000)
    assert robot[0] == "robot" and abs(robot[1] - 3000) <= 300


def test_approx_seen_ids_has_no_false_negatives(spark, data_dir):
    exact_sql = """
        SELECT DISTINCT lower(event_id) AS event_id,
            lower(event_id) IN (SELECT lower(event_id) FROM user_events) AS is_stored
        FROM sink_batches
    """
    is_stored = {
        row["event_id"]: row["is_stored"]
        for row in collect_rows(run_sql(data_dir, exact_sql))
    }
    actual = collect_values(
        audits.approx_seen_ids(spark, data_dir), "event_id", "maybe_stored"
    )

    assert [event_id for event_id, _ in actual] == sorted(is_stored)
    assert all(maybe_stored for event_id, maybe_stored in actual if is_stored[event_id])
    new_id_flags = [
        maybe_stored for event_id, maybe_stored in actual if not is_stored[event_id]
    ]
    assert sum(new_id_flags) <= 0.01 * len(new_id_flags) + 5
