import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    collect_by_id,
    make_corpus_df,
    random_text,
    read_table_rows,
    tokenize_words,
)
from tests.support import columns, recorded_stages, collect_values
from tillstream.llm import queries
from tillstream.llm.frames import save
from tillstream.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)


def plain_fingerprint(text):
    tokens = tokenize_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_edges(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def test_simhash_groups_match_brute_force(spark, sample_data):
    fingerprints = {
        doc["doc_id"]: plain_fingerprint(doc["text"])
        for doc in read_table_rows(sample_data, "documents")
    }
    components = reference_components(fingerprints, brute_force_edges(fingerprints, 3))
    result = queries.simhash_groups(spark, sample_data)
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    )
    assert collect_values(result, "doc_id", "fingerprint", "component_id") == expected


def test_near_duplicates_are_grouped_transitively(spark):
    words = tokenize_words(random_text(0, 2200))
    texts = [" ".join(words[offset : offset + 2000]) for offset in range(0, 200, 2)]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    components = reference_components(fingerprints, brute_force_edges(fingerprints, 3))
    result = near_duplicate_groups(make_corpus_df(spark, texts))
    assert dict(collect_values(result, "doc_id", "component_id")) == components
    assert (
        max(
            (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count()
            for doc_id, component_id in components.items()
        )
        > 3
    )


@pytest.mark.parametrize(("distance", "bucket_size"), [(3, 4096), (3, 2), (5, 4096)])
def test_hamming_edges_preserve_components_with_skewed_buckets(
    spark, distance, bucket_size
):
    rng = Random(1)
    values = {rng.getrandbits(64) for _ in range(3)}
    while len(values) < 200:
        bits = rng.sample(range(rng.choice([6, 16, 64, 64])), rng.randint(1, 6))
        values.add(rng.choice(sorted(values)) ^ sum(1 << bit for bit in bits))
    fingerprints = {value - (value >> 63 << 64): value for value in values}

    edges_df = find_hamming_edges(
        columns(spark, fingerprint=list(fingerprints)), distance, bucket_size
    )
    expected = reference_components(
        fingerprints, brute_force_edges(fingerprints, distance)
    )
    assert (
        reference_components(fingerprints, collect_values(edges_df, "source", "target"))
        == expected
    )
    assert 3 < len(set(expected.values())) < 150


def test_handles_short_blank_and_very_long_texts(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "oNE\t",
        "two words",
        "É a b",
        "é a b",
        random_text(0, 30_000),
    ]
    rows = collect_by_id(near_duplicate_groups(make_corpus_df(spark, texts)))
    assert [rows[n]["fingerprint"] % 2**64 for n in range(9)] == list(
        map(plain_fingerprint, texts)
    )
    assert [rows[n]["component_id"] for n in range(9)] == [0, 0, 0, 3, 3, 5, 6, 7, 8]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (random_text(seed, 40) for seed in range(3))
    rows = [
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (9, text_a.upper()),
        (7, text_b),
        (None, text_c),
        (None, text_c),
    ]
    deduplicated_df = drop_near_duplicates(make_corpus_df(spark, rows))
    assert collect_values(deduplicated_df, "text", "doc_id") == sorted(
        [(text_a, 7), (text_b, 7), (text_c, None)]
    )


def test_drop_near_duplicates_does_not_collect_probes_to_driver(spark):
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "md5(string(id)) AS text")
    with recorded_stages(spark) as stages:
        assert drop_near_duplicates(docs_df).count() == 20_000
    assert max(stage.resultSize() for stage in stages) < 1_000_000


@pytest.mark.parametrize("bucket_size", [4096, 2])
def test_probes_are_not_broadcast_for_small_fingerprint_table(
    spark, capsys, bucket_size
):
    fingerprints_df = save(spark.range(3).toDF("fingerprint"), "fingerprints")
    find_hamming_edges(fingerprints_df, 3, bucket_size).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_are_not_broadcast_with_many_near_duplicates(spark, monkeypatch):
    fingerprints_df = spark.range(100_000).selectExpr(
        "named_struct('doc_id', id, 'text_hash', xxhash64(id)) AS key",
        "xxhash64(id DIV 2) ^ (id % 2) AS fingerprint",
    )
    monkeypatch.setattr(
        "tillstream.llm.simhash._fingerprints", lambda *_: fingerprints_df
    )
    with recorded_stages(spark) as stages:
        groups_df = near_duplicate_groups(make_corpus_df(spark, []))
        assert groups_df.filter("component_id = doc_id - doc_id % 2").count() == 100_000
    assert max(stage.resultSize() for stage in stages) < 400_000
