from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from tests.llm.support import make_corpus_df, run_sql
from tests.support import assert_same_rows, collect_rows, collect_values
from tillstream.llm import queries
from tillstream.llm.mixing import MixConfig, mix_sources, named_weights, plan_mix
from tillstream.llm.statements import SOURCE_TARGETS_SQL


def assert_near_targets(rows):
    docs_by_source = defaultdict(list)
    for row in rows:
        docs_by_source[row["source"]].append(row)
    for docs in docs_by_source.values():
        target, epochs = docs[0]["target"], docs[0]["target"] / max(
            docs[0]["source_size"], 1
        )
        sampled_size = sum(doc["copies"] * doc["size"] for doc in docs)
        assert abs(sampled_size - target) <= max(doc["size"] for doc in docs)
        assert all(abs(doc["copies"] - epochs) < 1 for doc in docs)


def test_source_mix_matches_reference_sql_and_meets_targets(spark, sample_data):
    result = queries.source_mix(spark, sample_data).toArrow()
    expected = run_sql(sample_data, SOURCE_TARGETS_SQL)
    assert_same_rows(result.select(expected.column_names), expected)
    assert_near_targets(result.to_pylist())


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    # Source weights in code point order are 5, 2, 1, 5, plus 2 for the null source. The budget is 600.
    sizes = {"B": 10, "a": 90, "é": 100, "😀": 0, None: 200}
    rows = [
        (n, "w " * size or None, "en", source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    plan_df = plan_mix(make_corpus_df(spark, rows), queries.TRAINING_MIX)
    targets = dict(collect_values(plan_df, "source", "target"))
    assert targets == pytest.approx(
        {"B": 20, "a": 180, "é": 400 / 3, "😀": 0, None: 800 / 3}
    )


def test_skewed_source_sampling_is_independent_of_partitioning(spark):
    rows = [(n, "w " * (n % 37), "en", None if n % 9 else "rare") for n in range(3000)]
    docs = make_corpus_df(spark, rows)
    config = MixConfig(named_weights({None: 3, "rare": 1}), budget=0.6)
    plan = plan_mix(docs, config).toArrow()

    assert_near_targets(plan.to_pylist())
    assert_same_rows(plan_mix(docs.repartition(7), config), plan)
    assert collect_rows(
        plan_mix(docs, replace(config, seed=1)), "doc_id"
    ) != collect_rows(plan, "doc_id")


def test_assigns_copy_numbers_and_excludes_unweighted_sources(spark):
    rows = [(1, "a b", "en", "web")] * 2 + [
        (1, "a b", "en", "spam"),
        (None, None, None, "web"),
    ]
    mixed_df = mix_sources(
        make_corpus_df(spark, rows), MixConfig(named_weights({"web": 1}), budget=9)
    )
    assert Counter(collect_values(mixed_df, "doc_id", "source")) == {
        (1, "web"): 4,
        (None, "web"): 2,
    }
    assert collect_values(mixed_df.filter("doc_id = 1"), "copy_no") == [1, 2, 3, 4]
