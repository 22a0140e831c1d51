"""Test every operator and pipeline stage on nulls, duplicates, column name collisions and empty input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import length, lit

from corpus_pipeline import PIPELINE_STAGES
from tests.llm.support import make_benchmark_df, make_corpus_df, random_text
from tillstream.llm.decontamination import find_contamination
from tillstream.llm.extraction import extract_main_text
from tillstream.llm.language import fit_language_model, identify_languages
from tillstream.llm.licenses import scan_licenses
from tillstream.llm.lines import remove_template_lines
from tillstream.llm.mixing import plan_mix
from tillstream.llm.quality import assess_quality
from tillstream.llm.queries import TRAINING_MIX
from tillstream.llm.simhash import near_duplicate_groups
from tillstream.llm.substrings import remove_repeated_passages
from tillstream.llm.toxicity import score_toxicity

ROWS = [
    *[(1, random_text(1, 70), "en", "web")] * 2,
    (1, random_text(2, 70), None, None),
    (None, random_text(3, 70), "de", "web"),
    (None, None, None, None),
    (2, "", "", ""),
    (3, " \n\0", "en", "web"),
    (-(2**63), "x" * 200_000, "en", "web"),
]
CONFLICTING_COLUMNS = (
    """key row _salt words lines drops origin cohort group size copies count fingerprint
    spans score kept terms item_id repeat_no n_words dotted.name""".split()
)

OPERATORS = {
    "simhash": near_duplicate_groups,
    "contamination": lambda docs: find_contamination(
        docs, make_benchmark_df(docs.sparkSession, ROWS)
    ),
    "mixing": lambda docs: plan_mix(docs, TRAINING_MIX),
    "licenses": scan_licenses,
    "substrings": remove_repeated_passages,
    "quality": assess_quality,
    "toxicity": lambda docs: score_toxicity(
        docs, docs.withColumn("toxic", length("lang") / 2)
    ),
    "extraction": lambda docs: extract_main_text(
        docs.selectExpr("*", "doc_id AS page_id", "source AS url", "text AS html")
    ).withColumnRenamed("page_id", "doc_id"),
    "language": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "lines": remove_template_lines,
}


@pytest.fixture(scope="module", params=[ROWS, []], ids=["odd", "empty"])
def docs(spark, request):
    return make_corpus_df(spark, request.param).select(
        "*", *(lit(n).alias(n) for n in CONFLICTING_COLUMNS)
    )


@pytest.fixture(scope="module")
def results(spark, docs, sample_data):
    """Run all operators and stages concurrently, as each uses few cores. Return futures by name."""

    def run(name):
        stage = dict(PIPELINE_STAGES).get(name)
        return (
            stage(spark, docs, sample_data) if stage else OPERATORS[name](docs)
        ).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run, name) for name in OPERATORS | dict(PIPELINE_STAGES)
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row(docs, results, name):
    output_ids = results[name].result()["doc_id"]
    input_ids = docs.toArrow()["doc_id"]
    assert Counter(output_ids.to_pylist()) == Counter(input_ids.to_pylist())


@pytest.mark.parametrize(
    ("name", "distinct_rows"),
    [
        ("quality_rules", 3),
        ("line_dedup", 7),
        ("simhash_near_dedup", 6),
        ("benchmark_decontamination", 7),
        ("source_mixing", 6),
    ],
)
def test_stage_leaves_retained_rows_unchanged(docs, results, name, distinct_rows):
    def to_row_set(table):
        return {tuple(row.values()) for row in table.select(docs.columns).to_pylist()}

    output_rows = to_row_set(results[name].result())
    input_rows = to_row_set(docs.toArrow())
    assert output_rows <= input_rows and len(output_rows) == (
        distinct_rows if input_rows else 0
    )
