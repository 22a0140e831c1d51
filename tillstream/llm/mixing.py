"""Mix sources to target weights by systematic sampling.

Within a source, a running sum of expected copy counts assigns each document an interval. All
intervals are shifted by one random offset, and a document is sampled once per integer in its
interval, so its copy count differs from the expected value by less than one. Because documents are
sorted by size, a source's word count differs from its target by less than its longest document.

Sources are processed as distributed rows: there may be millions, and one may dominate the corpus.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillstream.llm.frames import (
    join_once,
    pack_keyed_rows,
    select_keyed_texts,
    salted_join,
    save,
    words_of,
)
from tillstream.operators.ordered import (
    count_before,
    with_running_aggregates,
    sum_before,
)

# Adds a ``weight`` column to a DataFrame of ``source, source_size``.
Weighting = Callable[[DataFrame], DataFrame]

# Copy counts are summed as fixed-point integers so the sample does not depend on partitioning.
_COPY_SCALE = 10**14


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating ``budget`` times the corpus word count across sources by weight.

    Each source is capped at ``max_epochs`` epochs, and its excess is redistributed to the others by
    weight. If every source reaches the cap, the mix falls short of the budget.
    """

    weighting: Weighting
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source by name, falling back to ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_cases = (
            when(col("source").eqNullSafe(name), w) for name, w in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(default)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns weights round-robin in code point order, null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", col("source").isNull())
        ranked = with_running_aggregates(
            flagged, [], ["unnamed", "source"], rank=count_before()
        )
        weight_index = (col("rank") % len(weights)).cast("int")
        weight = get(lit([float(weight) for weight in weights]), weight_index)
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies`` per row, with sizes in words.

    A null text has size 0, and null is treated as its own source. A source with no words or no
    weight has target 0. Ties in size are broken by a document hash, so results are deterministic.
    Duplicate rows are counted and sampled separately, other columns are ignored, and an empty
    corpus returns no rows.
    """
    return _assign_copies(docs, config).select(
        "key.doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row according to :func:`plan_mix`, numbering the copies in ``copy_no``.

    Duplicate rows share one ``copy_no`` sequence. An existing ``copy_no`` column is replaced.
    """
    copy_counts = (
        _assign_copies(docs, config)
        .groupBy("key", "origin")
        .agg(F.sum("copies").alias("copies"), count("*").alias("n_rows"))
        .filter("copies > 0")
    )
    return (
        pack_keyed_rows(docs)
        .withColumn("origin", _origin("row.source"))
        .transform(join_once, save(copy_counts, "mix-plan"), ["key", "origin"])
        .withColumn("copy_no", explode(sequence(lit(1), "copies")))
        .select(col("row").withField("copy_no", col("copy_no")).alias("row"))
        .select("row.*")
    )


def _origin(source_col: str) -> Column:
    """Wrap the source column in a struct to make a null-safe join key."""
    return struct(col(source_col).cast("string").alias("source"))


def _assign_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    doc_sizes = select_keyed_texts(docs, _origin("source").alias("origin")).select(
        "key",
        "origin",
        size(words_of("text")).cast("long").alias("size"),
        xxhash64(lit(config.seed), "key").alias("lot"),
    )
    doc_sizes = save(doc_sizes, "mix-sizes")
    expected_copies = salted_join(
        doc_sizes, _compute_source_targets(doc_sizes, config), ["origin"], "lot"
    )
    expected_copies = save(expected_copies, "mix-expected")

    running_totals = with_running_aggregates(
        expected_copies, ["origin"], ["size", "lot"], before=sum_before(col("expected"))
    )
    interval_start = col("before") + pmod(
        xxhash64(lit(config.seed), "origin"), lit(_COPY_SCALE)
    )
    n_copies = call_function(
        "div", interval_start % _COPY_SCALE + col("expected"), lit(_COPY_SCALE)
    )
    return running_totals.withColumn("copies", n_copies)


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``origin, source_size, target`` and the scaled ``expected`` copies per document."""
    sources = doc_sizes.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    sources = config.weighting(save(sources, "mix-sources"))
    sources = sources.withColumns(
        {
            "weight": greatest(col("weight").cast("double"), lit(0.0)),
            "limit": col("source_size") * float(config.max_epochs),
        }
    )
    sources = save(sources, "mix-weights")
    target = least("limit", col("weight") * _words_per_weight(sources, config.budget))
    expected_copies = zeroifnull(try_divide(target, col("source_size"))) * _COPY_SCALE
    return sources.select(
        _origin("source").alias("origin"),
        "source_size",
        target.alias("target"),
        expected_copies.cast("decimal(24, 0)").alias("expected"),
    )


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the words allocated per unit of weight after redistributing excess (water-filling).

    Sources reach their caps in order of ``limit / weight``. Each source gives a candidate rate by
    treating the sources before it as capped and the rest as uncapped. No candidate exceeds the true
    rate and one equals it, so the maximum is exact.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    if not total_weight:
        return 0.0
    weighted = sources.filter("weight > 0").withColumn(
        "full_at", col("limit") / col("weight")
    )
    aggregates = {"full": sum_before(col("limit")), "gone": sum_before(col("weight"))}
    running_totals = with_running_aggregates(
        weighted, [], ["full_at", "source"], **aggregates
    )
    candidate_rate = try_divide(
        total_words * budget - col("full"), total_weight - col("gone")
    )
    return running_totals.agg(F.max(candidate_rate)).first()[0]
