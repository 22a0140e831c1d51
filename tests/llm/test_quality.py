import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    make_corpus_df,
    random_text,
    run_sql,
    read_table_rows,
)
from tests.support import assert_same_rows, columns, collect_rows
from tillstream.llm import queries, robust
from tillstream.llm.quality import COUNT_COLUMNS, assess_quality, drop_low_quality
from tillstream.llm.statements import TEXT_STATISTICS_SQL


def test_quality_outliers_matches_sql_counts_and_unseen_labels(spark, sample_data):
    result = queries.quality_outliers(spark, sample_data).toArrow()
    expected = run_sql(sample_data, TEXT_STATISTICS_SQL)
    assert_same_rows(result.select(expected.column_names), expected)

    kept_by_id = {
        row["doc_id"]: row["kept"]
        for row in result.to_pylist()
        if not row["base_failed"]
    }
    labels = [
        row
        for row in read_table_rows(sample_data, "labels")
        if row["doc_id"] in kept_by_id
    ]
    low_quality_kept, high_quality_kept = (
        [kept_by_id[row["doc_id"]] for row in labels if row["quality"] == q]
        for q in (0, 1)
    )
    assert np.mean(low_quality_kept) < 0.05 and np.mean(high_quality_kept) > 0.98


def test_counts_and_base_rules_handle_boundary_cases(spark):
    repeated = random_text("repeated", 25)
    texts = [
        None,
        "😀é\xa0#\x0b<|>",
        "a b\n \n \na b\na b\r\na b",
        "x x x x y",
        "x x x",
    ]
    texts += [random_text(0, 49), random_text(0, 50)]
    texts += [
        f"{repeated} {random_text(0, filler_length)} {repeated}"
        for filler_length in (49, 50)
    ]
    texts += ["again and " * 30_000]
    rows = collect_by_id(assess_quality(make_corpus_df(spark, texts)))

    counts = [
        tuple(rows[n][name] for name in COUNT_COLUMNS) for n in (0, 1, 2, 3, 4, 9)
    ]
    assert counts[:3] == [(0, 0, 0, 0, 0), (2, 7, 4, 0, 0), (8, 8, 0, 2, 8)]
    assert counts[3:] == [
        (5, 5, 0, 0, 4),
        (3, 3, 0, 0, 0),
        (60_000, 240_000, 0, 0, 60_000),
    ]
    assert [n for n in range(10) if not rows[n]["base_failed"]] == [6, 8]
    assert not any(row["kept"] for row in rows.values() if row["base_failed"])


def test_outliers_are_detected_per_source(spark):
    def make_table_text(seed):
        return random_text(seed, 60).replace(" ", " | ")

    rows = [(n, random_text(n, 80), "en", "web") for n in range(300)]
    rows += [(n, make_table_text(n), "en", None) for n in range(300, 360)]
    rows += [
        (-1, make_table_text(-1), "en", source) for source in ("web", None, "too small")
    ]
    rows += [(-2, random_text(-2, 80), lang, "too small") for lang in ("en", None)]
    filtered_rows = drop_low_quality(make_corpus_df(spark, rows)).toArrow().to_pylist()

    assert sum(row["doc_id"] >= 0 for row in filtered_rows) == 360
    injected_keys = {
        (row["doc_id"], row["lang"], row["source"])
        for row in filtered_rows
        if row["doc_id"] < 0
    }
    assert injected_keys == {
        (-1, "en", None),
        (-2, "en", "too small"),
        (-2, None, "too small"),
    }


@pytest.mark.parametrize("max_broadcast", [100, 0], ids=["broadcast", "shuffled"])
def test_mcd_matches_mean_and_covariance_of_nearest_points(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(robust, "MAX_BROADCAST_GROUPS", max_broadcast)
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([5, -3], [[100, 80], [80, 100]], 1600)
    x = np.vstack([inliers, rng.normal([60, -60], 1, (400, 2))])
    points_df = columns(
        spark, key=list(range(len(x))), group=[0] * len(x), x=x.tolist()
    )
    (model,) = collect_rows(robust.fit_mcd(points_df, 2))

    precision = np.reshape(model["precision"], (2, 2))
    centered = x - model["center"]
    nearest = np.argsort((centered @ precision * centered).sum(axis=1))[:1500]
    # Consistency correction: the central 75% of a bivariate normal has 1 - ln(4) / 3 of its variance.
    covariance = np.cov(x[nearest].T) / (1 - np.log(4) / 3) + np.eye(2)
    assert nearest.max() < len(inliers)
    assert model["center"] == pytest.approx(x[nearest].mean(axis=0), abs=0.2)
    assert np.linalg.inv(precision) == pytest.approx(covariance, rel=0.03)
    assert model["log_determinant"] == pytest.approx(-np.linalg.slogdet(precision)[1])


def test_chi_square_quantiles_match_reference_values():
    assert robust.chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)
    assert robust.chi_square_quantile(0.5, 2) == pytest.approx(np.log(4))
