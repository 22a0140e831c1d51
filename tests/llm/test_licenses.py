from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    make_corpus_df,
    random_text,
    read_table_rows,
)
from tillstream.llm import queries
from tillstream.llm.alignment import (
    GAP_SCORE,
    MATCH_SCORE,
    MISMATCH_SCORE,
    banded_alignment,
)
from tillstream.llm.license_templates import STANDARD_TEMPLATES, Template
from tillstream.llm.licenses import scan_licenses, winnow

TOKEN_LISTS = st.lists(st.integers(0, 3), min_size=1, max_size=12)


@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(-3, 8), st.integers(0, 12))
@settings(deadline=None, database=None, max_examples=300)
def test_alignment_score_matches_full_dp_table_within_band(
    pattern, text, diagonal, band
):
    table = np.zeros((len(pattern) + 1, len(text) + 1), int)
    for i, j in product(range(len(pattern)), range(len(text))):
        if abs(j - i - diagonal) <= band:
            diag_score = table[i, j] + (
                MATCH_SCORE if pattern[i] == text[j] else MISMATCH_SCORE
            )
            table[i + 1, j + 1] = max(
                0, diag_score, table[i, j + 1] + GAP_SCORE, table[i + 1, j] + GAP_SCORE
            )

    score, alignment = banded_alignment(
        np.array(pattern), np.array(text), diagonal, band
    )
    assert score == table.max() <= MATCH_SCORE * len(alignment)
    assert all(pattern[i] == text[j] for i, j in alignment.items())
    assert [alignment[i] for i in sorted(alignment)] == sorted(set(alignment.values()))


def test_winnow_selects_rightmost_minimum_hash_per_window():
    assert winnow(np.array([7, 3, 9, 3, 8, 9, 9, 1]), 3).tolist() == [1, 3, 4, 7]


def test_each_template_matches_only_its_own_license(spark):
    license_texts = [
        t.text.replace("{", "").replace("}", "").strip() for t in STANDARD_TEMPLATES
    ]
    texts = [f"Größe 😀 — it is\n{text}\n{random_text(0, 9)}" for text in license_texts]
    rows = collect_by_id(scan_licenses(make_corpus_df(spark, texts)))
    for n, template in enumerate(STANDARD_TEMPLATES):
        (match,) = rows[n]["matches"]
        assert (match["license"], match["coverage"]) == (template.license, 1.0)
        assert texts[n][match["start"] : match["end"]] == license_texts[n].rstrip("./")


def test_matches_edited_license_text_and_ignores_unknown_licenses(spark):
    mit_text = next(
        t.text for t in STANDARD_TEMPLATES if (t.license, t.kind) == ("MIT", "text")
    )
    edited = mit_text.replace("free of charge,", "").replace(
        "any person", "any natural or legal entity"
    )
    texts = [
        f"{random_text(0, 30_000)} ALL RIGHTS\nRESERVED {edited} all rights reserved",
        "Released under the Example License.",
        "Licensed under the Apache License, Version 1.1. All rights",
        "reserved",
        None,
    ]
    rows = collect_by_id(scan_licenses(make_corpus_df(spark, texts)))
    assert rows[0]["licenses"] == ["LicenseRef-All-Rights-Reserved", "MIT"]
    assert [0.9 < match["coverage"] < 1 for match in rows[0]["matches"]] == [
        False,
        True,
        False,
    ]
    assert [rows[n]["matches"] for n in range(1, 5)] == [[]] * 4


def test_rejects_template_too_short_to_fingerprint(spark):
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(
            make_corpus_df(spark, []), [Template("X", "notice", "Public domain")]
        )


def test_detects_exactly_the_declared_licenses(spark, sample_data):
    keywords = {
        "Apache-2.0": "apache license",
        "CC-BY-NC-4.0": "cc by-nc",
        "GPL-3.0": "gnu general",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "mit license",
    }
    rows = collect_by_id(queries.license_scan(spark, sample_data))
    for doc in read_table_rows(sample_data, "documents"):
        expected = [
            name for name, keyword in keywords.items() if keyword in doc["text"].lower()
        ]
        assert rows[doc["doc_id"]]["licenses"] == expected
