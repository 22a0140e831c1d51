import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import tokenize_words
from tillstream.llm.tokens import split_terms, split_words, rolling_hashes, rolling_min

TEXTS = st.lists(st.none() | st.text("aB1 \n\x0b\x00.é—\xa0😀"), min_size=1, max_size=5)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokens_and_offsets_match_regex_reference(texts):
    array = pa.array(texts, pa.string())
    assert split_words(array).strings().to_pylist() == [
        word for text in texts for word in tokenize_words(text)
    ]

    terms = split_terms(array)
    matches = [match for text in texts for match in re.finditer(r"\w+", text or "")]
    assert terms.strings().to_pylist() == [match[0].lower() for match in matches]
    spans = terms.character_offsets(
        terms.owners(), np.stack([terms.starts, terms.ends])
    )
    assert spans.T.tolist() == [list(match.span()) for match in matches]


def test_token_hash_depends_on_every_byte():
    tokens = [
        f"{'a' * prefix_length}{suffix}"
        for prefix_length in range(70)
        for suffix in ("a", "b", "\0")
    ]
    first, second = (
        split_words(pa.array([" ".join(tokens)] * 2)).hashes().reshape(2, -1)
    )
    assert (first == second).all() and len(set(first)) == len(tokens)


def test_term_hashes_are_case_insensitive():
    lower, upper = (
        split_terms(pa.array(["straße οδός", "STRASSE ΟΔΌΣ"])).hashes().reshape(2, -1)
    )
    assert (lower == upper).all()


@given(st.lists(st.integers(0, 2), max_size=30), st.integers(1, 12))
@settings(deadline=None, database=None)
def test_rolling_min_and_hashes_match_sliding_windows(values, window_size):
    windows = [
        tuple(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    array = np.array(values, np.int64)
    assert rolling_min(array, window_size).tolist() == list(map(min, windows))
    hashes = rolling_hashes(array, window_size).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
