from collections import Counter

import corpus_pipeline
from tests.llm.support import read_table_rows, tokenize_words


def test_each_stage_consumes_previous_stage_output(spark, sample_data, monkeypatch):
    stage_dfs = []
    original_save = corpus_pipeline.save
    monkeypatch.setattr(
        corpus_pipeline,
        "save",
        lambda *args: stage_dfs.append(original_save(*args)) or stage_dfs[-1],
    )
    result = corpus_pipeline.run(spark, sample_data)
    raw = read_table_rows(sample_data, "documents")
    filtered, stripped, deduplicated, decontaminated, mixed = (
        df.toArrow().to_pylist() for df in stage_dfs
    )

    def texts_by_id(rows):
        return {row["doc_id"]: row["text"] for row in rows}

    assert [df.columns for df in stage_dfs[:-1]] == [list(raw[0])] * 4
    assert result.columns == [*raw[0], "copy_no"]

    assert texts_by_id(filtered).items() < texts_by_id(raw).items() and len(
        filtered
    ) > 0.75 * len(raw)
    assert min(len(tokenize_words(row["text"])) for row in filtered) >= 50

    assert texts_by_id(stripped).keys() == texts_by_id(filtered).keys() and texts_by_id(
        stripped
    ) != texts_by_id(filtered)
    assert all(row["n_chars"] == len(row["text"]) for row in stripped)
    line_counts = Counter(
        line
        for text in set(texts_by_id(stripped).values())
        for line in set(text.split("\n"))
    )
    assert max(line_counts.values()) < 5

    assert texts_by_id(deduplicated).items() < texts_by_id(stripped).items()
    assert len(set(texts_by_id(deduplicated).values())) == len(deduplicated)

    benchmark_texts = [
        item["text"] for item in read_table_rows(sample_data, "benchmark")
    ]
    contaminated_ids = {
        row["doc_id"]
        for row in deduplicated
        if any(text in row["text"] for text in benchmark_texts)
    }
    assert (
        contaminated_ids
        and texts_by_id(decontaminated).keys()
        == texts_by_id(deduplicated).keys() - contaminated_ids
    )

    assert texts_by_id(mixed).items() <= texts_by_id(decontaminated).items()
    words_before, words_after = (
        sum(len(tokenize_words(row["text"])) for row in rows)
        for rows in (decontaminated, mixed)
    )
    assert (
        1.45 < words_after / words_before < 1.55
        and max(row["copy_no"] for row in mixed) == 2
    )
