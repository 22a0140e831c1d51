from random import Random

import pytest

from tests.llm.support import (
    collect_by_id,
    make_corpus_df,
    random_text,
    run_sql,
    tokenize_words,
)
from tests.support import assert_same_rows, collect_values
from tillstream.llm import queries
from tillstream.llm.statements import REPEATED_WINDOWS_SQL
from tillstream.llm.substrings import remove_repeated_passages


def reference_substring_dedup(rows, window_size):
    def enumerate_windows(text):
        return enumerate(
            zip(*(tokenize_words(text)[offset:] for offset in range(window_size)))
        )

    min_doc_ids = {}
    for doc_id, text in sorted(rows, reverse=True):
        min_doc_ids |= {window: doc_id for _, window in enumerate_windows(text)}
    for doc_id, text in rows:
        starts = [
            start
            for start, window in enumerate_windows(text)
            if min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        yield doc_id, " ".join(
            word
            for i, word in enumerate(tokenize_words(text))
            if i not in removed_positions
        ), len(removed_positions)


def test_substring_dedup_matches_sql(spark, sample_data):
    result = queries.substring_dedup(spark, sample_data)
    assert_same_rows(result, run_sql(sample_data, REPEATED_WINDOWS_SQL))


@pytest.mark.parametrize(("length", "cell_pieces"), [(9, 2000), (9, 3), (1, 50)])
def test_removes_overlapping_repeats_regardless_of_cell_size(
    spark, length, cell_pieces
):
    rng = Random(length)
    vocabulary = ["a", "aa", "é", "A"]
    texts = [
        " ".join(rng.choices(vocabulary, [6, 3, 1, 1], k=n % 70)) for n in range(150)
    ]
    texts += ["a " * 300, "a\taa\n" * 100, "aa a " * 90]
    rows = [(rng.randrange(-40, 80), text) for text in texts]
    rows += rows[-20:]

    result = remove_repeated_passages(
        make_corpus_df(spark, rows).repartition(3), length, cell_pieces
    )
    assert collect_values(result, "doc_id", "text", "n_removed") == sorted(
        reference_substring_dedup(rows, length)
    )


def test_removes_50_word_repeat_at_end_of_long_text_but_keeps_49_word_repeat(spark):
    passage = random_text("passage", 50)
    prefix = random_text("lead", 40_000)
    rows = [(None, passage), (1, f"{passage} {passage}"), (2, f"{prefix}\n{passage}")]
    rows += [(3, passage.rpartition(" ")[0] + " other"), (4, None)]
    result = collect_by_id(remove_repeated_passages(make_corpus_df(spark, rows)))

    removed_counts = {doc_id: row["n_removed"] for doc_id, row in result.items()}
    assert removed_counts == {None: 0, 1: 0, 2: 50, 3: 0, 4: 0}
    assert result[2]["text"] == prefix and result[2]["spans"] == [
        {"start": 40_000, "end": 40_050}
    ]
    assert (result[4]["text"], result[4]["n_words"]) == ("", 0)
