from itertools import product
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_benchmark_df,
    collect_by_id,
    make_corpus_df,
    random_text,
    read_table_rows,
)
from tests.support import collect_values
from tillstream.llm import queries
from tillstream.llm.decontamination import drop_contaminated, find_contamination
from tillstream.llm.tiling import greedy_tiles

TOKEN_LISTS = st.lists(st.integers(0, 2), max_size=20)


def reference_tiles(item, text, min_tile):
    item, text, tiles = dict(enumerate(item)), dict(enumerate(text)), []

    def match_length(starts):
        length = 0
        while item.get(starts[0] + length, "end") == text.get(starts[1] + length):
            length += 1
        return length

    while (
        length := match_length(
            best := max(product(item, text), key=match_length, default=(0, 0))
        )
    ) >= min_tile:
        tiles.append((*best, length))
        for offset in range(length):
            del item[best[0] + offset], text[best[1] + offset]
    return sorted(tiles)


@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 4))
@settings(deadline=None, database=None, max_examples=300)
def test_greedy_tiles_match_brute_force(item, text, min_tile):
    assert greedy_tiles(item, dict(enumerate(text)), min_tile) == reference_tiles(
        item, text, min_tile
    )


def test_detects_reordered_items_case_insensitively_and_ignores_fragments(spark):
    first, second, third, fourth = parts = [
        random_text(n, 5, "abcdeßé") for n in range(4)
    ]
    texts = [
        f"{random_text('lead', 30_000)} {fourth}, {second}! filler {first}\n{third}".upper(),
        f"{first} filler {third}",
        f"{first} {first} {second.rpartition(' ')[0]}",
        None,
    ]
    items = [(8, " ".join(parts)), (5, ". ".join(parts)), (1, None), (2, "filler")]
    rows = collect_by_id(
        find_contamination(
            make_corpus_df(spark, texts), make_benchmark_df(spark, items)
        )
    )

    actual = [
        (rows[n]["n_items"], rows[n]["item_id"], rows[n]["coverage"]) for n in range(4)
    ]
    assert actual == [(1, 5, 1.0), (1, 5, 0.5), (0, None, None), (0, None, None)]
    assert [tuple(tile.values()) for tile in rows[1]["tiles"]] == [
        (0, 0, 5),
        (10, 6, 5),
    ]


def test_finds_all_matches_when_items_share_ngrams(spark):
    rng = Random(3)
    items, texts = (
        [rng.choices("abc", k=rng.randint(4, n)) for _ in range(30)] for n in (16, 30)
    )
    result_df = find_contamination(
        make_corpus_df(spark, list(map(" ".join, texts))),
        make_benchmark_df(spark, list(map(" ".join, items))),
    )

    def is_covered(item, text):
        return 2 * sum(tile[2] for tile in reference_tiles(item, text, 4)) >= len(item)

    expected = [
        sum(is_covered(item, text) for item in set(map(tuple, items))) for text in texts
    ]
    assert collect_values(result_df, "doc_id", "n_items") == list(enumerate(expected))


def test_empty_benchmark_keeps_all_documents(spark):
    assert (
        drop_contaminated(
            make_corpus_df(spark, ["a b c d e", None]), make_benchmark_df(spark, [])
        ).count()
        == 2
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, sample_data):
    items = [
        item["text"].casefold() for item in read_table_rows(sample_data, "benchmark")
    ]
    texts = {
        doc["doc_id"]: doc["text"].casefold()
        for doc in read_table_rows(sample_data, "documents")
    }
    expected_ids = sorted(
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    )
    flagged_df = queries.benchmark_contamination(spark, sample_data).filter(
        "contaminated"
    )
    assert expected_ids and collect_values(flagged_df, "doc_id") == expected_ids
