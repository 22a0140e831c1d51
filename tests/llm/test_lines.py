import re
from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from tests.llm.support import (
    collect_by_id,
    make_corpus_df,
    random_text,
    read_table_rows,
    tokenize_words,
)
from tests.support import collect_values
from tillstream.llm import lines, queries
from tillstream.llm.lines import (
    TemplateRules,
    drop_template_lines,
    remove_template_lines,
)

NAMES = ["Ada", "Bo", "Cy", "Di", "Ed"]


def test_masks_variable_fields_and_preserves_prose(spark):
    def make_page(n, name):
        body = [
            random_text(n, 9),
            "",
            f"In the {random_text((n, 1), 7)}",
            f"It is so {name}",
            f"{n} {n}.5",
        ]
        boilerplate = [
            f"Posted by {name} in {name}ville on the main board",
            f" Page {n}  of 9\r",
        ]
        return "\n".join(body), "\n".join([boilerplate[0], *body, boilerplate[1]])

    bodies, texts = zip(*(make_page(n, name) for n, name in enumerate(NAMES)))
    rows = collect_by_id(remove_template_lines(make_corpus_df(spark, list(texts))))

    assert tuple(rows[n]["text"] for n in range(5)) == bodies
    assert (rows[0]["n_lines"], rows[0]["n_dropped"]) == (7, 2)
    assert rows[0]["dropped"] == [
        {"line_no": 0, "template": "Posted by <*> in <*> on the main board"},
        {"line_no": 6, "template": "Page <*> of <*>"},
    ]


@pytest.mark.parametrize("towns", [40, 300])
def test_detects_high_cardinality_template_despite_outlier_lines(spark, towns):
    # The bylines are synthetic test data.
    byline = "Posted by {} in {} on the main board"
    texts = [
        byline.format(random_text(n, 1), random_text((n % towns, 1), 1))
        for n in range(300)
    ]
    dissimilar, similar = (
        f"Posted by staff at night {word} the main board" for word in ("for", "on")
    )
    rows = collect_by_id(
        remove_template_lines(make_corpus_df(spark, [*texts, dissimilar, similar]))
    )

    assert [rows[n]["text"] for n in range(302)] == [""] * 300 + [dissimilar, ""]
    templates = {rows[n]["dropped"][0]["template"] for n in range(300)}
    assert templates == {"Posted by <*> in <*> on the main board"}
    assert (
        rows[301]["dropped"][0]["template"] == "Posted by <*> <*> <*> on the main board"
    )


def test_detects_variable_fields_throughout_line(spark):
    # The bylines are synthetic test data.
    byline = "Posted by {} on the forum under {} and last edited by {} today"
    texts = [byline.format(*tokenize_words(random_text(n, 3))) for n in range(200)]
    rows = collect_by_id(remove_template_lines(make_corpus_df(spark, texts)))
    expected = [{"line_no": 0, "template": byline.format(*["<*>"] * 3)}]
    assert [rows[n]["dropped"] for n in range(200)] == [expected] * 200


@pytest.mark.parametrize("keep_first", [False, True])
def test_dropped_lines_match_brute_force(spark, keep_first):
    def iter_templates(line):
        tokens = tokenize_words(line)
        for positions in (*combinations(range(2, 8), 3), *combinations(range(2, 8), 4)):
            if sum(tokens[pos] != "7" for pos in positions) >= 2:
                yield tuple((pos, tokens[pos]) for pos in (0, 1, *positions))

    def should_drop(doc_id, line):
        doc_id_sets = [
            docs_by_template[t]
            for t in iter_templates(line)
            if len(docs_by_template[t]) >= 5
        ]
        return any(min(doc_ids) < doc_id or not keep_first for doc_ids in doc_id_sets)

    rng = Random(0)
    docs_by_template = defaultdict(set)
    line_pool = [
        " ".join(["So", "xyz"[n % 3], *rng.choices("abcd7", k=6)]) for n in range(400)
    ]
    pages = [rng.choices(line_pool, k=3) for _ in range(70)]
    for n, page in enumerate(pages):
        for template in (
            template for line in page for template in iter_templates(line)
        ):
            docs_by_template[template].add(n)
    docs = make_corpus_df(spark, ["\n".join(page) for page in pages])
    rows = collect_by_id(
        remove_template_lines(docs, TemplateRules(keep_first=keep_first))
    )

    assert 30 < sum(row["n_dropped"] for row in rows.values()) < 180
    for n, page in enumerate(pages):
        assert rows[n]["text"] == "\n".join(
            line for line in page if not should_drop(n, line)
        )


def test_keeps_lines_below_distinct_text_threshold(spark):
    texts = [f"{name}\nin four texts\nin four texts" for name in NAMES[:4]]
    texts += ["in exact copies"] * 6 + [
        None,
        "",
        "\n".join(tokenize_words(random_text(0, 5000))),
    ]
    rows = collect_by_id(remove_template_lines(make_corpus_df(spark, texts)))
    assert [rows[n]["text"] for n in range(len(texts))] == texts
    assert [rows[n]["n_lines"] for n in (10, 11, 12)] == [0, 1, 5000]


def test_keep_first_preserves_lines_in_first_text(spark):
    rows = [(n, f"Share this\n{name}") for n, name in enumerate(NAMES[:4])]
    rows += [(9, rows[0][1]), (None, "Share this")]
    result_df = drop_template_lines(
        make_corpus_df(spark, rows), TemplateRules(keep_first=True)
    )
    expected = [(None, ""), rows[0], (1, "Bo"), (2, "Cy"), (3, "Di"), (9, rows[0][1])]
    assert collect_values(result_df, "doc_id", "text") == expected


def test_drops_all_frequent_lines_and_reports_only_frequent_templates(
    spark, sample_data
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_data, "documents")
    }
    texts_by_line = defaultdict(set)
    for text in texts.values():
        for line in text.split("\n"):
            texts_by_line[" ".join(tokenize_words(line))].add(text)
    rows = collect_by_id(queries.line_dedup(spark, sample_data))

    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        dropped_line_nos = {entry["line_no"] for entry in row["dropped"]}
        retained_lines = [
            line
            for n, line in enumerate(texts[doc_id].split("\n"))
            if n not in dropped_line_nos
        ]
        assert row["text"] == "\n".join(retained_lines)
        assert all(
            len(texts_by_line[" ".join(tokenize_words(line))]) < 5
            for line in retained_lines
        )
    for template in {
        entry["template"] for row in rows.values() for entry in row["dropped"]
    }:
        pattern = re.compile(r"\S+".join(map(re.escape, template.split("<*>"))))
        matching_lines = filter(pattern.fullmatch, texts_by_line)
        assert len(set().union(*(texts_by_line[line] for line in matching_lines))) >= 5


def test_prunes_candidate_pairs_that_share_tokens_but_no_template(spark, monkeypatch):
    def spy_possible_pairs(*args):
        pairs_df = original_possible_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    pair_counts = []
    original_possible_pairs = lines._possible_pairs
    monkeypatch.setattr(lines, "_possible_pairs", spy_possible_pairs)
    # Each token appears in 20 grid lines, and no two of those lines share a second token.
    grid = [(x, y, (x + y) % 20) for x in range(20) for y in range(20)]
    similar = [(0, 0, z) for z in range(1, 20)]
    texts = [
        " ".join(["So it", *(random_text(n, 1) for n in seeds)])
        for seeds in grid + similar
    ]
    rows = collect_by_id(remove_template_lines(make_corpus_df(spark, texts)))

    assert [rows[n]["text"] for n in range(419)] == ["", *texts[1:400], *[""] * 19]
    assert 0 < sum(pair_counts) < len(texts)
