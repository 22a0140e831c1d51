"""Compare the generic operators with brute-force reference implementations."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, md5, spark_partition_id

from tests.support import columns, collect_rows, collect_values
from tillstream.operators import ordered
from tillstream.operators.bloom import BloomTable
from tillstream.operators.cooccurrence import count_cooccurrences
from tillstream.operators.graphs import (
    connected_components,
    build_group_edges,
    page_rank,
)
from tillstream.operators.quantiles import exact_percentiles
from tillstream.session import session_defaults


def make_skewed_df(spark, count):
    """Build skewed rows: about 50% on one hot key, 25% on null and the rest across many keys."""
    rng = Random(count)
    return columns(
        spark,
        key=[
            rng.choice(["hot", "hot", None, str(rng.randrange(99))])
            for _ in range(count)
        ],
        place=rng.sample(range(count), count),
        value=[rng.randrange(1000) if n % 40 == 0 else None for n in range(count)],
    )


@pytest.mark.parametrize(
    ("count", "keys"), [(2000, ["key"]), (2000, []), (12, ["key"])]
)
def test_running_aggregates_match_sequential_scan_per_key(spark, count, keys):
    value = col("value")
    result = ordered.with_running_aggregates(
        make_skewed_df(spark, count),
        keys,
        ["place"],
        rows=ordered.count_before(),
        high=ordered.count_before(value > 500),
        most=ordered.max_before(value),
        least=ordered.min_before(value),
        last=ordered.last_before(value),
        next=ordered.first_after(value),
    )
    rows_by_key = {}
    for row in collect_rows(result, "place"):
        rows_by_key.setdefault(tuple(row[key] for key in keys), []).append(row)
    assert sum(map(len, rows_by_key.values())) == count

    for group in rows_by_key.values():
        non_null = [
            (n, row["value"]) for n, row in enumerate(group) if row["value"] is not None
        ]
        for position, row in enumerate(group):
            preceding = [number for n, number in non_null if n < position]
            following = [number for n, number in non_null if n > position]
            assert (row["rows"], row["high"]) == (
                position,
                sum(number > 500 for number in preceding),
            )
            assert row["most"] == max(preceding, default=None)
            assert row["least"] == min(preceding, default=None)
            assert row["last"] == (preceding[-1] if preceding else None)
            assert row["next"] == (following[0] if following else None)


def test_running_aggregates_split_hot_key_across_partitions(spark):
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        df = make_skewed_df(spark, 4000)
        result = ordered.with_running_aggregates(
            df, ["key"], ["place"], rows=ordered.count_before()
        )
        result_rows = collect_rows(result.withColumn("task", spark_partition_id()))
    partition_counts = Counter(
        row["task"] for row in result_rows if row["key"] == "hot"
    )
    assert max(partition_counts.values()) < partition_counts.total() / 2


def test_exact_percentiles_match_nearest_rank(spark):
    rng = Random(3)
    groups = {
        "single": [5],
        "tied": [2**20] * 99 + [-1],
        "dense": [rng.randrange(-50, 50) for _ in range(1000)],
        "wide": [rng.randrange(-(10**15), 10**15) for _ in range(777)],
    }
    keys = [key for key, values in groups.items() for _ in values]
    df = columns(spark, key=keys, value=sum(groups.values(), []))
    percentiles = [1, 50, 99, 100]
    result = exact_percentiles(
        df, ["key"], "value", percentiles, negative=col("value") < 0
    )

    assert collect_rows(result, "key") == [
        {
            "key": key,
            "rows": len(values),
            "negative": sum(value < 0 for value in values),
        }
        | {
            f"p{p}": sorted(values)[math.ceil(p * len(values) / 100) - 1]
            for p in percentiles
        }
        for key, values in sorted(groups.items())
    ]


def test_cooccurrences_match_brute_force_pair_counts(spark):
    rng = Random(4)
    items = [f"item{number:03d}" for number in range(500)]
    baskets = [items, [], *(sorted(rng.sample(items[:30], n % 6)) for n in range(300))]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    with session_defaults(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        result = count_cooccurrences(columns(spark, items=baskets), entries_at_once=100)
        actual = collect_values(result, "item_a", "item_b", "baskets")
    assert actual == sorted((*pair, count) for pair, count in pair_counts.items())


def test_connected_components_finds_long_chain_star_and_pair(spark):
    chain = range(300)
    star = range(1000, 1200)
    pair = range(2000, 2002)
    edges = [*zip(chain, chain[1:], strict=False), *((node, star[7]) for node in star)]
    sources, targets = zip(*edges, tuple(pair), tuple(pair), (3000, 3000), strict=True)
    components = connected_components(columns(spark, source=sources, target=targets))
    nodes_by_component = {}
    for row in collect_rows(components, "node"):
        nodes_by_component.setdefault(row["component"], []).append(row["node"])
    assert list(nodes_by_component.values()) == [list(chain), list(star), list(pair)]


def test_large_group_produces_one_edge_per_row(spark):
    df = columns(
        spark, group=["huge"] * 3000 + ["pair"] * 2 + ["lone"], member=range(3003)
    )
    edges = build_group_edges(df, "group", "member")
    assert edges.count() == 3003
    assert collect_values(
        connected_components(edges).groupBy("component").count(), "count"
    ) == [2, 3000]


def test_page_rank_matches_closed_form_solution(spark):
    rng, n_nodes = Random(5), 40
    weights = np.zeros((n_nodes, n_nodes))
    for _ in range(70):
        weights[rng.randrange(30), rng.choice([0, rng.randrange(35)])] += 1
    weights[0, 36] = weights[36, 37] = weights[37, 36] = 1
    sources, targets = weights.nonzero()
    edges = columns(
        spark, source=sources, target=targets, weight=weights[sources, targets]
    )

    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / n_nodes
    )
    expected = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition_matrix.T, np.full(n_nodes, 0.15 / n_nodes)
    )

    scores = collect_rows(page_rank(spark.range(n_nodes).toDF("node"), edges), "node")
    assert [row["score"] for row in scores] == pytest.approx(expected, rel=0.001)


def test_bloom_table_has_no_false_negatives_and_few_false_positives(spark, folder):
    df = spark.range(60_000).select("id", md5(col("id").cast("string")).alias("value"))
    BloomTable(folder / "bloom").save(df.filter("id < 30000"), "value")

    matched_df = (
        BloomTable(folder / "bloom").probe(df, "value", "found").filter("found")
    )
    membership_counts = Counter(
        row_id < 30_000 for row_id in collect_values(matched_df, "id")
    )
    assert membership_counts[True] == 30_000 and membership_counts[False] < 90
