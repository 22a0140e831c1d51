import math
from pathlib import Path
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    make_corpus_df,
    random_text,
    read_table_rows,
)
from tests.support import columns, recorded_stages, collect_values
from tillstream.llm import queries
from tillstream.llm.neighbours import BlockMaxIndex, ScanIndex
from tillstream.llm.toxicity import ToxicitySettings, fit_isotonic_curve, score_toxicity


def test_block_max_index_finds_exact_neighbours_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (900, 12)) * (rng.random((900, 12)) < 0.2)
    dense = np.array(sorted(map(tuple, dense[dense.any(axis=1)])), float)
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors, 12, block_size=4)
    block_reads = []
    original_score_block = index._score_block
    monkeypatch.setattr(
        index,
        "_score_block",
        lambda *args: block_reads.append(1) or original_score_block(*args),
    )

    for row, vector in list(zip(dense, vectors))[::9]:
        expected_cosines = (dense @ row).round(9)
        neighbour_ids, cosines = index.search(vector, 5)
        assert (
            neighbour_ids.tolist()
            == np.argsort(-expected_cosines, kind="stable")[:5].tolist()
        )
        assert cosines == pytest.approx(expected_cosines[neighbour_ids])
    assert len(block_reads) < len(dense[::9]) * index.n_blocks / 3


def test_scan_index_finds_exact_neighbours_with_common_and_rare_terms():
    rng = np.random.default_rng(0)
    dense = rng.random((100, 900)) * (rng.random((100, 900)) < 0.1)
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = ScanIndex(
        dense.nonzero()[1], dense[dense > 0], (dense > 0).sum(axis=1), 900
    )
    results = index.search([(np.flatnonzero(row), row[row > 0]) for row in dense], 5)
    assert [neighbour_ids.tolist() for neighbour_ids, _ in results] == np.argsort(
        -dense @ dense.T
    )[:, :5].tolist()


def test_isotonic_curve_pools_adjacent_violators():
    xs, ys = fit_isotonic_curve(
        [(0.1, 0, 2), (0.4, 1, 1), (0.6, 0, 1), (0.9, 0, 1), (0.9, 1, 3)]
    )
    assert xs == pytest.approx([0.1, 0.5, 0.9]) and ys == pytest.approx([0, 0.5, 0.75])


def test_held_out_labels_are_predicted_and_excluded_from_neighbours(spark, sample_data):
    rows = collect_by_id(queries.toxicity_scores(spark, sample_data))
    assert all(
        row["held_out"] == (crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows.items()
    )
    neighbour_ids = {
        neighbour["doc_id"] for row in rows.values() for neighbour in row["neighbours"]
    }
    assert neighbour_ids and not any(
        rows[doc_id]["held_out"] for doc_id in neighbour_ids
    )

    labelled_rows = [
        rows[label["doc_id"]] | label
        for label in read_table_rows(sample_data, "labels")
    ]
    held_out = [
        (row["toxic"], row["predicted"], row["score"])
        for row in labelled_rows
        if row["held_out"]
    ]
    toxic, predicted, scores = np.array(held_out).T
    assert toxic[predicted == 1].mean() > 0.9 and predicted[toxic == 1].mean() > 0.5
    assert np.mean((scores - toxic) ** 2) < toxic.var() / 2


def test_score_depends_only_on_text_and_reports_terms_and_neighbours(spark):
    # "zut" and "zyx" are insults made up for the test.
    texts = [f"{random_text(n, 30)} {'zut zyx' * (n < 10)}" for n in range(100)]
    texts += [
        f"{random_text('long', 30_000)} ZUT!",
        texts[0],
        random_text("clean", 30),
        None,
    ]
    toxic_flags = [int(n < 10) for n in range(100)]
    labels_df = columns(
        spark,
        doc_id=[*range(100), 0, 102, None, 999],
        toxic=[*toxic_flags, 0, None, 1, 1],
    )
    rows = collect_by_id(score_toxicity(make_corpus_df(spark, texts), labels_df))

    assert rows[101]["score"] == rows[0]["score"] > 0.9 and rows[100]["score"] > 0.5
    assert rows[102]["score"] == rows[103]["score"] == 0
    zut_idf, zyx_idf = (
        math.log(105 / (1 + doc_frequency)) + 1 for doc_frequency in (12, 11)
    )
    long_weight, short_weight = (1 + math.log(length) for length in (16_384, 32))
    norm_product = math.hypot(zut_idf, long_weight) * math.hypot(
        zut_idf, zyx_idf, short_weight
    )
    expected_cosine = pytest.approx(
        (zut_idf * zut_idf + long_weight * short_weight) / norm_product
    )
    assert rows[100]["terms"] == ["zut"]
    assert rows[100]["neighbours"] == [
        {"doc_id": 0, "cosine": expected_cosine, "toxic": 10, "harmless": 0}
    ]


def test_term_incidental_to_long_texts_flags_only_short_texts(spark):
    texts = [f"{random_text(n, 20 if n < 30 else 3000)} zut" for n in range(42)]
    texts += [random_text(n, 20) for n in range(42, 400)]
    labels_df = columns(
        spark, doc_id=list(range(400)), toxic=[int(n < 30) for n in range(400)]
    )
    unlabelled = [f"{random_text('short', 25)} zut", f"{random_text('long', 2500)} zut"]
    rows = collect_by_id(
        score_toxicity(make_corpus_df(spark, texts + unlabelled), labels_df)
    )
    assert rows[400]["score"] > 0.9 and rows[401]["score"] < 0.1


def test_toxic_near_duplicates_do_not_dominate_term_selection(spark):
    texts = [f"{random_text('copied', 200)} {random_text(n, 1)}" for n in range(40)]
    texts += [f"{random_text(n, 30)} {'zut' * (n < 60)}" for n in range(40, 300)]
    labels_df = columns(
        spark, doc_id=list(range(300)), toxic=[int(n < 60) for n in range(300)]
    )
    scores_df = score_toxicity(
        make_corpus_df(spark, [*texts, "zut"]),
        labels_df,
        ToxicitySettings(max_terms=20),
    )
    assert collect_by_id(scores_df)[300]["score"] > 0.9


def test_uses_all_discriminative_terms_and_finds_neighbours_without_them(spark):
    # The insults are made up for the test. "zyx" occurs in too few examples to be discriminative.
    insults = [
        f"z{first}{second}"
        for first in ascii_lowercase[:24]
        for second in ascii_lowercase
    ]
    texts = [f"{' '.join(insults)} {random_text(n, 1)}" for n in range(10)]
    texts += [f"zyx {random_text(n, 1)}" for n in (10, 11, 12)] + [
        random_text(n, 30) for n in range(13, 100)
    ]
    labels_df = columns(
        spark, doc_id=list(range(100)), toxic=[int(n < 13) for n in range(100)]
    )
    rows = collect_by_id(
        score_toxicity(
            make_corpus_df(spark, [*texts, insults[-1], "zyx", texts[50]]), labels_df
        )
    )

    assert rows[0]["terms"] == insults and rows[100]["terms"] == insults[-1:]
    assert {neighbour["doc_id"] for neighbour in rows[101]["neighbours"]} == {
        10,
        11,
        12,
    }
    assert (
        rows[101]["terms"] == []
        and rows[101]["score"] > 0.9
        and rows[102]["score"] < 0.1
    )


def test_scores_are_zero_without_labels(spark):
    labels_df = columns(spark, doc_id=[0], toxic=[1]).limit(0)
    assert collect_values(
        score_toxicity(make_corpus_df(spark, ["a", ""]), labels_df), "score"
    ) == [0, 0]


def test_scan_index_ranks_cosines_beyond_float32_precision():
    rng = np.random.default_rng(0)
    dense = 1 + rng.random((200, 600)) / 1000
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    indexed_vectors = dense.astype(np.float32)
    index = ScanIndex(
        indexed_vectors.nonzero()[1], indexed_vectors.ravel(), np.full(200, 600), 600
    )
    results = index.search([(np.arange(600), row) for row in dense], 5)
    expected = np.argsort(-(dense @ indexed_vectors.T).round(9), kind="stable")[:, :5]
    assert [neighbour_ids.tolist() for neighbour_ids, _ in results] == expected.tolist()


def test_examples_are_broadcast_once_for_calibration_and_scoring(spark):
    def get_temp_file_sizes():
        return {
            file: file.stat().st_size
            for file in Path(spark.sparkContext._temp_dir).iterdir()
        }

    docs_df = make_corpus_df(
        spark,
        [f"{random_text('shared', 1000)} {random_text(n, 1)}" for n in range(200)],
    )
    labels_df = columns(
        spark, doc_id=list(range(200)), toxic=[n % 2 for n in range(200)]
    )
    existing_files = get_temp_file_sizes()
    scores_df = score_toxicity(docs_df, labels_df)
    assert (
        sum(
            size > 1_000_000
            for file, size in get_temp_file_sizes().items()
            if file not in existing_files
        )
        == 1
    )
    assert len(collect_by_id(scores_df)) == 200


def test_collected_examples_use_under_four_bytes_per_term(spark):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(map(str, rng.choice(4000, 2000, replace=False))) for _ in range(300)
    ]
    labels_df = columns(
        spark, doc_id=list(range(300)), toxic=[n % 2 for n in range(300)]
    )
    with recorded_stages(spark) as stages:
        score_toxicity(make_corpus_df(spark, texts), labels_df)
    files_by_mtime = sorted(
        Path(spark.sparkContext._temp_dir).iterdir(), key=lambda f: f.stat().st_mtime
    )
    assert max(stage.resultSize() for stage in stages) < 4 * 300 * 2000
    assert 300 * 2000 < files_by_mtime[-1].stat().st_size < 4 * 300 * 2000


def test_weights_are_preserved_for_large_counts_and_term_id_gaps(spark):
    large_vocab_text = " ".join(f"m{n}" for n in range(70_000))
    large_gap_text = f"{'a ' * 255}{'b ' * 70_000}z"
    labels_df = columns(spark, doc_id=[0, 1], toxic=[0, 0])
    rows = collect_by_id(
        score_toxicity(
            make_corpus_df(spark, [large_vocab_text, large_gap_text, large_gap_text]),
            labels_df,
        )
    )
    expected_cosine = pytest.approx(1)
    assert rows[2]["neighbours"] == [
        {"doc_id": 1, "cosine": expected_cosine, "toxic": 0, "harmless": 1}
    ]


def test_scan_index_is_exact_with_many_queries_and_mostly_rare_terms():
    rng = np.random.default_rng(0)
    dense = rng.random((300, 4000)) * (rng.random((300, 4000)) < 0.05)
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = ScanIndex(
        dense.nonzero()[1], dense[dense > 0], (dense > 0).sum(axis=1), 4000
    )
    results = index.search([(np.flatnonzero(row), row[row > 0]) for row in dense], 5)
    assert [neighbour_ids.tolist() for neighbour_ids, _ in results] == np.argsort(
        -dense @ dense.T
    )[:, :5].tolist()


def build_scan_index(dense):
    return ScanIndex(
        dense.nonzero()[1], dense[dense > 0], (dense > 0).sum(axis=1), dense.shape[1]
    )


def normalize_rows(dense):
    return dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-12)


def assert_matches_brute_force(index, indexed_vectors, query_vectors, k):
    results = index.search(
        [(np.flatnonzero(row), row[row > 0]) for row in query_vectors], k
    )
    for (neighbour_ids, cosines), expected_cosines in zip(
        results, (query_vectors @ indexed_vectors.T).round(9), strict=True
    ):
        expected_ids = np.argsort(-expected_cosines, kind="stable")[
            : min(k, np.count_nonzero(expected_cosines))
        ]
        assert (
            neighbour_ids.tolist() == expected_ids.tolist()
            and cosines.tolist() == expected_cosines[expected_ids].tolist()
        )


def test_scan_index_prunes_unrelated_clusters(monkeypatch):
    rng = np.random.default_rng(0)
    on_topic = rng.integers(0, 4, (1200, 1)) == np.arange(4000) % 4
    is_stop_word = np.arange(4000) < 20
    has_term = rng.random(on_topic.shape) < (on_topic | is_stop_word) / np.linspace(
        1, 20, 4000
    )
    dense = normalize_rows(has_term * (1 + np.log(1201 / (1 + has_term.sum(axis=0)))))
    indexed_vectors = dense[:900].astype(np.float32)
    query_vectors = dense[900:]
    index = build_scan_index(indexed_vectors)
    pair_counts = []
    original_products = type(index.clusters[0]).products

    def products_spy(cluster, rows):
        pair_counts.append(len(rows) * len(cluster.matrix))
        return original_products(cluster, rows)

    monkeypatch.setattr(type(index.clusters[0]), "products", products_spy)
    assert_matches_brute_force(index, indexed_vectors, query_vectors, 10)
    assert sum(pair_counts) < len(query_vectors) * len(indexed_vectors) / 2


@pytest.mark.parametrize("size", [0, 1, 7, 400])
def test_scan_index_is_exact_with_duplicate_empty_sparse_and_dense_vectors(size):
    rng = np.random.default_rng(0)
    density = np.resize([0, 0.0005, 0.003, 0.05, 0.9], (size + 50, 1))
    dense = normalize_rows(1.0 * (rng.random((size + 50, 3000)) < density))
    dense[2::7] = dense[3]
    indexed_vectors = dense[:size].astype(np.float32)
    assert_matches_brute_force(
        build_scan_index(indexed_vectors), indexed_vectors, dense, 10
    )


def test_scores_null_empty_and_duplicate_rows_without_discriminative_terms(spark):
    texts = [random_text(n, 30) for n in range(40)]
    ids = [*range(40), 0, None, 40, 41]
    docs_df = columns(spark, doc_id=ids, text=[*texts, texts[0], texts[0], None, ""])
    labels_df = columns(spark, doc_id=[*range(42), None], toxic=[1, *[0] * 41, 1])
    rows = score_toxicity(docs_df, labels_df).collect()

    duplicates = [row[1:] for row in rows if row.doc_id in (0, None)]
    assert len(rows) == len(ids) and duplicates == [duplicates[0]] * 3
    assert tuple(duplicates[0][-1][0]) == (0, pytest.approx(1), 1, 0)
    assert [row[1:] for row in rows if row.doc_id in (40, 41)] == [(0, [], [])] * 2
