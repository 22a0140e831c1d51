"""Compute exact percentiles of large groups by histogram refinement instead of a full sort.

The first pass builds a histogram of each group's integer values. Its counts locate the range of
buckets (``run``), and then the bucket, containing each target rank. The second pass counts
individual values in those buckets only, so no task has to sort more than one bucket's values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    lit,
    shiftright,
    when,
)

from tillstream.workspace import materialize

# For values in microseconds, a bucket spans about a second and a bucket range about 18 minutes.
_BUCKET_BITS = 20
_RUN_BITS = 10


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    /,
    **counts: Column,
) -> DataFrame:
    """Return the row count (``rows``) and a ``p<percent>`` column for each percentile, per key.

    Uses the nearest-rank method (1-based, rounded up), so ``p100`` is the maximum. ``counts`` are
    conditions whose matching rows are counted in the same pass. Keys and values must not be null.
    """
    values = df.withColumns(
        {"bucket": shiftright(column, _BUCKET_BITS), "weight": lit(1)}
    )
    buckets = values.groupBy(*keys, "bucket").agg(
        count("*").alias("weight"),
        *(count_if(condition).alias(name) for name, condition in counts.items()),
    )
    buckets = materialize(buckets, "histogram").withColumn(
        "run", shiftright("bucket", _RUN_BITS)
    )
    bucket_ranges = buckets.groupBy(*keys, "run").agg(F.sum("weight").alias("weight"))

    target_rank = call_function("div", col("percent") * col("rows") + 99, lit(100))
    targets = (
        buckets.groupBy(*keys)
        .agg(
            F.sum("weight").alias("rows"), *(F.sum(name).alias(name) for name in counts)
        )
        .withColumn("percent", explode(lit(list(percentiles))))
        .withColumn("position", target_rank)
        .transform(_locate_positions, bucket_ranges, keys, "run")
        .transform(_locate_positions, buckets, [*keys, "run"], "bucket")
    )
    percentile_values = _locate_positions(
        materialize(targets, "percentile-buckets"), values, [*keys, "bucket"], column
    )
    return percentile_values.groupBy(*keys, "rows", *counts).agg(
        *(
            F.min(when(col("percent") == p, col(column))).alias(f"p{p}")
            for p in percentiles
        )
    )


def _locate_positions(
    wanted: DataFrame, weighted: DataFrame, within: Sequence[str], part: str
) -> DataFrame:
    """Add the ``part`` containing each target rank, and make ``position`` relative to its start."""
    weight = col("weight")
    preceding_weight = (
        F.sum(weight).over(Window.partitionBy(*within, "percent").orderBy(part))
        - weight
    )
    return (
        weighted.select(*within, part, weight)
        .join(wanted, list(within))
        .groupBy(*wanted.columns, part)
        .agg(F.sum(weight).alias("weight"))
        .withColumn("position", col("position") - preceding_weight)
        .filter(col("position").between(1, weight))
        .drop("weight")
    )
