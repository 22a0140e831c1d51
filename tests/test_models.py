"""Compare models with baselines on held-out data and check their invariants on all datasets."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    rand,
    randn,
    sequence,
    sin,
    sqrt,
    timestamp_seconds,
    when,
)

from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    run_sql,
    stored,
    collect_values,
)
from tillstream.models.anomalies import detect_anomalies
from tillstream.models.segments import reseed_empty_segments, segment_users
from tillstream.plans import learning, shop
from tillstream.plans.period import REFERENCE_TIME, PERIOD_START

HOUR = timedelta(hours=1)
SPLIT_DATE = pd.Timestamp("2024-01-24")

LABELLED_VIEWS_SQL = """
    SELECT event_id, product_id, event_timestamp, EXISTS (
        FROM {{measured}} bought
        WHERE bought.is_purchase AND bought.user_id = seen.user_id
            AND bought.product_id = seen.product_id
            AND bought.event_timestamp - seen.event_timestamp
                BETWEEN INTERVAL 0 MINUTE AND INTERVAL 30 MINUTE
    ) AS converted
    FROM {{measured}} seen
    WHERE is_view
"""


def load_events(data_dir):
    return run_sql(data_dir, "SELECT * FROM {{measured}}").to_pandas()


def compute_roc_auc(labels, scores):
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


def test_propensity_beats_product_conversion_rate_baseline(
    spark, data_dir, sample_data
):
    views = (
        run_sql(data_dir, LABELLED_VIEWS_SQL)
        .to_pandas()
        .set_index("event_id")
        .sort_index()
    )
    training = views[views.event_timestamp < SPLIT_DATE]
    held_out = views[views.event_timestamp >= SPLIT_DATE]
    scored = learning.purchase_propensity(spark, data_dir).toArrow().to_pandas()
    scored = scored.set_index("event_id").sort_index()

    assert scored.converted.equals(held_out.converted)
    assert scored.probability.between(0, 1).all()
    if data_dir == sample_data:
        conversion_rates = held_out.product_id.map(
            training.groupby("product_id").converted.mean()
        )
        baseline_auc = compute_roc_auc(
            held_out.converted, conversion_rates.fillna(training.converted.mean())
        )
        assert (
            compute_roc_auc(scored.converted, scored.probability) > baseline_auc + 0.03
        )
        assert scored.probability.mean() == pytest.approx(
            scored.converted.mean(), abs=0.03
        )


def test_recommendations_beat_popularity_baseline(spark, data_dir, sample_data):
    events = load_events(data_dir)
    is_training = events.event_timestamp < SPLIT_DATE
    training = events[is_training]
    held_out = events[~is_training]
    purchased = (
        training[training.is_purchase].groupby("user_id").product_id.agg(set).to_dict()
    )
    relevant = (
        held_out[held_out.is_purchase].groupby("user_id").product_id.agg(set).to_dict()
    )
    buyer_counts = (
        training[training.is_purchase].groupby("product_id").user_id.nunique().to_dict()
    )
    best_sellers = sorted(
        set(training.product_id), key=lambda item: (-buyer_counts.get(item, 0), item)
    )
    recommendations = (
        learning.product_recommendations(spark, data_dir).toArrow().to_pandas()
    )

    assert set(recommendations.user_id) == set(training.user_id)
    hits = baseline_hits = 0
    for user, user_recs in recommendations.sort_values("place").groupby("user_id"):
        eligible = [
            item for item in best_sellers if item not in purchased.get(user, ())
        ]
        assert list(user_recs.place) == list(range(1, len(eligible[:10]) + 1))
        assert user_recs.product_id.is_unique and set(user_recs.product_id) <= set(
            eligible
        )
        assert (
            user_recs.score.is_monotonic_decreasing
            and user_recs.score.between(0, 1).all()
        )
        hits += not relevant.get(user, set()).isdisjoint(user_recs.product_id)
        baseline_hits += not relevant.get(user, set()).isdisjoint(eligible[:10])
    if data_dir == sample_data:
        assert hits > 1.3 * baseline_hits


def test_users_are_assigned_to_nearest_centroid(spark, data_dir):
    users = learning.user_segments(spark, data_dir)
    features_sql = """
        SELECT user_id, count(*) FILTER (is_view) AS views,
            count(*) FILTER (is_purchase) AS purchases, count(DISTINCT event_date) AS active_days
        FROM {{measured}} GROUP BY user_id
    """
    assert_same_rows(users.drop("segment"), run_sql(data_dir, features_sql))

    users = users.toArrow().to_pandas()
    if len(users):
        log_features = np.log1p(users[["views", "purchases", "active_days"]])
        points = (
            (log_features - log_features.mean()) / log_features.std(ddof=0)
        ).fillna(0)
        centroids = points.groupby(users.segment).mean()
        assert (
            list(centroids.index) == [0, 1, 2, 3]
            and centroids.sum(axis=1).is_monotonic_increasing
        )
        distances = np.linalg.norm(
            points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        assert (distances.argmin(axis=1) == users.segment).mean() >= 0.97


@pytest.mark.parametrize(
    ("purchases", "segments"),
    [([2, 2], [0, 0]), ([1, 1, 9], [0, 0, 1]), ([1, 98, 99, 100], [0, 1, 2, 3])],
)
def test_small_input_gets_one_segment_per_distinct_feature_vector(
    spark, purchases, segments
):
    events = [
        stored(0, user_id=str(n))
        for n, count in enumerate(purchases)
        for _ in range(count)
    ]
    users = segment_users(make_df(spark, "user_events", events))
    assert [user["segment"] for user in collect_rows(users, "user_id")] == segments


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, data_dir, sample_data):
    events = load_events(data_dir)
    training = events[events.event_timestamp < SPLIT_DATE]
    hourly_counts = events.groupby(
        ["product_category", events.event_timestamp.dt.floor("h")]
    ).size()
    hourly_counts, training_totals = (
        hourly_counts.to_dict(),
        training.product_category.value_counts(),
    )
    forecast = collect_rows(
        learning.traffic_forecast(spark, data_dir), "product_category", "hour_start"
    )

    keys = [
        (row["product_category"], row["hour_start"].replace(tzinfo=None))
        for row in forecast
    ]
    assert keys == [
        (category, SPLIT_DATE + n * HOUR)
        for category in sorted(training_totals.index)
        for n in range(168)
    ]
    actual = np.array([hourly_counts.get(key, 0) for key in keys])
    predicted = np.array([row["forecast_events"] for row in forecast])
    assert [row["actual_events"] for row in forecast] == list(actual)
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if data_dir == sample_data:
        seasonal_naive = [
            hourly_counts.get((category, hour - 168 * HOUR), 0)
            for category, hour in keys
        ]
        mean = [training_totals[category] / (23 * 24) for category, _ in keys]
        errors = [
            ((actual - estimate) ** 2).sum()
            for estimate in (predicted, seasonal_naive, mean)
        ]
        assert errors[0] < min(errors[1:])


def test_anomaly_detection_flags_only_injected_anomalies(spark):
    outage_hour = 100
    slow_hour = 300
    no_sales_hour = 500
    hour = col("id")
    event_type = when((rand(2) < 0.3) & (col("id") != no_sales_hour), "purchase")
    base_volume = (
        200 + 100 * sin(hour * np.pi / 12) + when(hour % 168 >= 120, 80).otherwise(0)
    )
    epoch_seconds = int(PERIOD_START.timestamp()) + hour * 3600
    latency = rand(3) * when(hour == slow_hour, 600).otherwise(60)
    events = (
        spark.range(720, numPartitions=4)
        .where(hour != outage_hour)
        .withColumn("size", (base_volume + randn(1) * sqrt(base_volume)).cast("int"))
        .select("id", explode(sequence(lit(1), "size")))
        .select(
            event_type.otherwise("view").alias("event_type"),
            timestamp_seconds(epoch_seconds).alias("event_timestamp"),
            timestamp_seconds(epoch_seconds + latency).alias("ingested_at"),
        )
    )
    anomalies = detect_anomalies(events, PERIOD_START, REFERENCE_TIME).where(
        "anomalous"
    )
    assert collect_values(anomalies, "hour_start", "metric") == [
        (PERIOD_START + outage_hour * HOUR, "events"),
        (PERIOD_START + slow_hour * HOUR, "latency_seconds"),
        (PERIOD_START + no_sales_hour * HOUR, "purchase_share"),
    ]


def test_anomaly_detection_scores_every_hour(spark, data_dir):
    hourly_scores = (
        learning.ingest_anomaly_detection(spark, data_dir).toArrow().to_pandas()
    )
    assert (hourly_scores.metric == "events").sum() == 720
    assert np.isfinite(hourly_scores.score).all()


def test_navigation_rank_matches_closed_form_solution(spark, data_dir):
    views = (
        load_events(data_dir)
        .query("is_view")
        .sort_values(["event_timestamp", "event_id"])
    )
    previous = views.groupby("user_id")[["product_id", "event_timestamp"]].shift()
    is_transition = (views.event_timestamp - previous.event_timestamp <= HOUR / 2) & (
        views.product_id != previous.product_id
    )
    products = sorted(set(views.product_id))
    weights = pd.crosstab(
        previous.product_id[is_transition].values,
        views.product_id[is_transition].values,
    )
    weights = weights.reindex(index=products, columns=products, fill_value=0).to_numpy(
        float
    )
    transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    scores = np.linalg.solve(
        np.eye(len(products)) - 0.85 * transition_matrix.T, np.ones(len(products))
    )

    ranks = collect_rows(shop.product_navigation_rank(spark, data_dir), "product_id")
    assert [row["product_id"] for row in ranks] == products
    assert [row["moves_in"] for row in ranks] == list(weights.sum(axis=0))
    assert [row["moves_out"] for row in ranks] == list(weights.sum(axis=1))
    assert [row["score"] for row in ranks] == pytest.approx(
        scores / scores.sum(), rel=0.001
    )


def test_empty_segment_is_reseeded_at_farthest_point(spark):
    points = spark.createDataFrame(
        [([0.0], 3), ([1.0], 1), ([9.0], 1), ([20.0], 1)],
        "position array<double>, count long",
    )
    assert sorted(reseed_empty_segments(points, [[1.0], [1.0], [99.0]], 3)) == [
        [0.25],
        [9.0],
        [20.0],
    ]
