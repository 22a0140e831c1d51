"""Reject documents whose statistics are outliers for their language and source.

Fixed thresholds do not generalize across languages. Instead, a robust mean and covariance are
fitted per cohort (language and source), and each document is scored by its Mahalanobis distance
under that model. The text is scanned once, and everything runs as Spark SQL.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    regexp_count,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tillstream.llm.frames import (
    WORD_PATTERN,
    pack_keyed_rows,
    select_keyed_texts,
    save,
    words_of,
)
from tillstream.llm.robust import (
    join_group_stats,
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each feature is log(count / total + offset) / scale. The offset smooths out ratios well below it,
# and the scale is the spread that is tolerated even in a group with zero variance.
_FEATURES = (
    ("word_chars", "n_words", 0.0, 0.08),
    ("n_symbols", "word_chars", 0.02, 0.2),
    ("n_capitals", "word_chars", 0.1, 0.2),
    ("n_dup_lines", "n_lines", 0.35, 0.2),
    ("n_repeat_words", "n_words", 0.25, 0.2),
)
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds, and outlier detection settings for the documents that pass them.

    A document is an outlier if its distance exceeds the ``confidence`` quantile expected for
    normally distributed features. A cohort with fewer than ``min_group`` documents falls back to
    the model for its language, or to the corpus-wide model if the language is also too small.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    confidence: float = 0.999
    min_group: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS`` and ``base_failed, kept, distance`` for each row.

    The counts cover words, code points in words, symbols, non-blank lines that duplicate an earlier
    line, and words in a trigram that occurs more than once in the text. Documents that fail a base
    rule are rejected, are excluded from model fitting and have a null distance.

    Null text has zero words, and a null ``lang`` or ``source`` is grouped like any other value.
    Identical documents in a group get the same result. Duplicate rows are each counted and
    returned, extra columns are ignored, and an empty corpus returns no rows.
    """
    return _score_quality(docs, rules).select(
        "key.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter the corpus to the rows that :func:`assess_quality` marks as ``kept``."""
    rejected = _score_quality(docs, rules).filter("NOT kept").select("key", "cohort")
    rows = pack_keyed_rows(docs).withColumn(
        "cohort", _group_id("row.lang", "row.source")
    )
    accepted = rows.join(
        save(rejected, "quality-rejects"), ["key", "cohort"], "left_anti"
    )
    return accepted.select("row.*")


def _score_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    features = (
        log(greatest(col(count) / greatest(total, lit(1)) + offset, lit(1e-9))) / scale
        for count, total, offset, scale in _FEATURES
    )
    stats = _compute_text_stats(docs).withColumns(
        {"base_failed": base_failed, "x": array(*features)}
    )
    stats = save(stats, "quality-counts")
    valid_docs = stats.filter("NOT base_failed")

    reference_groups = save(
        _select_reference_groups(valid_docs, rules.min_group), "quality-groups"
    )
    n_cohorts = reference_groups.count()
    groups_to_fit = reference_groups.select(
        "group", lit(True).alias("needed")
    ).distinct()
    points = valid_docs.select("key", "x", explode(_group_hierarchy()).alias("group"))
    points = join_group_stats(
        points, save(groups_to_fit, "quality-needed"), "group", n_cohorts
    ).filter("needed")
    models = reference_groups.join(
        fit_mcd(points, len(_FEATURES), rules.support), "group"
    )

    threshold = chi_square_quantile(rules.confidence, len(_FEATURES)) ** 0.5
    distance = when(~col("base_failed"), sqrt(F.abs(squared_distance(len(_FEATURES)))))
    return (
        join_group_stats(stats, models, "cohort", n_cohorts)
        .withColumn("distance", F.round(distance, 6))
        .withColumn("kept", coalesce(col("distance") <= threshold, lit(False)))
    )


def _group_id(*columns: str) -> Column:
    return xxhash64(to_json(array(*(col(name).cast("string") for name in columns))))


def _group_hierarchy() -> Column:
    """Return a row's group ids from finest to coarsest: cohort, language, corpus."""
    return array("cohort", "language", lit(0))


def _select_reference_groups(valid_docs: DataFrame, min_group: int) -> DataFrame:
    """Return ``cohort, group``, mapping each cohort to the group whose model scores it."""
    cohort_counts = valid_docs.groupBy("cohort", "language").count()
    language_counts = cohort_counts.groupBy("language").agg(
        F.sum("count").alias("speakers")
    )
    level = (col("count") < min_group).cast("int") + (col("speakers") < min_group).cast(
        "int"
    )
    return cohort_counts.join(language_counts, "language").select(
        "cohort", get(_group_hierarchy(), level).alias("group")
    )


def _compute_text_stats(docs: DataFrame) -> DataFrame:
    group_ids = _group_id("lang", "source").alias("cohort"), _group_id("lang").alias(
        "language"
    )
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    return (
        select_keyed_texts(docs, *group_ids)
        .withColumns({"words": words_of("text"), "lines": lines})
        .withColumn("windows", _sorted_windows(col("words")))
        .select(
            "key",
            "cohort",
            "language",
            *(v.cast("long").alias(n) for n, v in counts.items())
        )
    )


def _sorted_windows(words: Column) -> Column:
    """Return ``hash, start`` for each sliding window, sorted so that duplicates are adjacent."""

    def hash_window(first_word: Column, start: Column) -> Column:
        next_words = (get(words, start + offset) for offset in range(1, _REPEAT_WINDOW))
        return struct(
            xxhash64(first_word, *next_words).alias("hash"), start.alias("start")
        )

    n_windows = greatest(size(words) - _REPEAT_WINDOW + 1, lit(0))
    return sort_array(transform(F.slice(words, 1, n_windows), hash_window))


def _count_repeated_words(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(windows, index - 1)
        next_window = get(windows, index + 1)
        return (window["hash"] == prev_window["hash"]) | (
            window["hash"] == next_window["hash"]
        )

    def get_positions(window: Column) -> Column:
        return array(*(window["start"] + offset for offset in range(_REPEAT_WINDOW)))

    return size(
        array_distinct(
            flatten(transform(F.filter(windows, is_duplicate), get_positions))
        )
    )
