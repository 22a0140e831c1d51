from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    make_corpus_df,
    random_text,
    read_table_rows,
)
from tests.support import collect_values
from tillstream.llm import queries
from tillstream.llm.crf import forward_backward
from tillstream.llm.language import fit_language_model, identify_languages

ALPHABETS = {"la": "abcdeé", "el": "αβγδε"}


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 2, 2, 7, 8, 11])
    scores = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    posteriors = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for positions in (
        list(range(*span)) for span in pairwise(bounds) if span[0] < span[1]
    ):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        transition_scores = transitions[paths[:, :-1], paths[:, 1:]]
        log_scores = scores[positions, paths].sum(axis=1) + transition_scores.sum(
            axis=1
        )
        for path, probability in zip(
            paths, np.exp(log_scores) / np.exp(log_scores).sum()
        ):
            posteriors[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)

    actual_posteriors, actual_counts = forward_backward(scores, bounds, transitions)
    assert actual_posteriors == pytest.approx(
        posteriors
    ) and actual_counts == pytest.approx(transition_counts)


def test_predicts_language_of_held_out_documents(spark, sample_data):
    rows = collect_by_id(queries.language_id(spark, sample_data))
    assert all(
        row["held_out"] == (crc32(str(n).encode()) % 5 == 0) for n, row in rows.items()
    )
    assert all(0 <= row["score"] <= 1 for row in rows.values())
    docs = [
        rows[doc["doc_id"]] | doc for doc in read_table_rows(sample_data, "documents")
    ]
    assert (
        np.mean([doc["lang_pred"] == doc["lang"] for doc in docs if doc["held_out"]])
        > 0.98
    )


def test_detects_language_spans_and_resolves_ambiguous_words_from_context(spark):
    rows = [
        (n, f"{random_text(n, 9, ALPHABETS[lang])} ok", lang)
        for lang in ALPHABETS
        for n in range(40)
    ]
    model = fit_language_model(
        make_corpus_df(spark, [*rows, (0, None, "xx"), (0, "12", "xx"), (0, "a", None)])
    )
    latin, greek = (
        f"{random_text(0, 4, alphabet)} ok {random_text(1, 4, alphabet)}"
        for alphabet in ALPHABETS.values()
    )
    text = f"😀 {latin}, 12 — {greek} {greek}"
    long_text = f"{latin} {random_text(2, 20_000, ALPHABETS['el'])}"
    predictions = collect_by_id(
        identify_languages(
            make_corpus_df(spark, [text, long_text, None, "", "12 😀 ?"]), model
        )
    )

    spans = [
        (span["lang"], text[span["start"] : span["end"]])
        for span in predictions[0]["spans"]
    ]
    assert spans == [("la", latin), ("el", f"{greek} {greek}")]
    assert [predictions[n]["language"] for n in range(5)] == [
        "el",
        "el",
        "und",
        "und",
        "und",
    ]
    assert [predictions[n]["score"] for n in range(5)] == pytest.approx(
        [2 / 3, 1, 0, 0, 0], abs=0.01
    )
    assert (
        model.languages == ["el", "la"]
        and model.transitions[0, 0] > model.transitions[0, 1]
    )


@pytest.mark.parametrize(
    ("lang", "expected"), [("en", ("en", 1.0)), (None, ("und", 0.0))]
)
def test_handles_single_language_and_unlabeled_training_data(spark, lang, expected):
    docs = make_corpus_df(spark, [(0, "word", lang)])
    predictions_df = identify_languages(docs, fit_language_model(docs))
    assert collect_values(predictions_df, "language", "score") == [expected]
