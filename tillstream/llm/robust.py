"""Minimum covariance determinant (MCD) estimation for any number of groups, in pure Spark SQL.

The estimate is the mean and covariance of the subset of a group's rows whose covariance has the
smallest determinant. It is initialized at the coordinate-wise median and refined by concentration
steps, which refit on the rows nearest to the previous estimate (Rousseeuw and Van Driessen, 1999).

Every covariance is regularized by adding the identity matrix, so it stays invertible when a feature
is constant in a group. Features must therefore be scaled so that a difference of 1 is negligible.

Each step is a single pass. Rows are pre-aggregated by group and narrow distance bucket before the
shuffle, so any group is reduced to at most a few thousand rows before its subset is selected.
"""

import math
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    least,
    lit,
    log,
    log1p,
    percentile,
    posexplode,
    rint,
    sort_array,
    struct,
    transform,
    when,
)

from tillstream.llm.frames import salted_join, save

MAX_BROADCAST_GROUPS = 20_000

_BANDS_PER_LOG_UNIT = 100
_TOLERANCE = 0.01


def join_group_stats(
    rows: DataFrame, group_stats: DataFrame, on: str, n_groups: int
) -> DataFrame:
    """Left-join ``rows`` to a narrow table of at most ``n_groups`` rows.

    Small tables are broadcast. Otherwise the join is salted on the ``key`` column of ``rows``.
    """
    if n_groups <= MAX_BROADCAST_GROUPS:
        return rows.join(broadcast(group_stats), on, "left")
    return salted_join(rows, group_stats, [on], "key", "left")


def fit_mcd(
    points: DataFrame, dimensions: int, support: float = 0.75, max_steps: int = 20
) -> DataFrame:
    """Fit one ``group, center, precision, log_determinant`` row per group from ``key, group, x``.

    ``x`` and ``center`` are arrays, and ``precision`` is the inverse covariance in row-major order.
    The estimate tolerates an outlier fraction of up to ``1 - support`` per group. A group has
    converged when a step changes its determinant by less than 1%.
    """
    models = save(_initial_median_estimate(points, dimensions), "mcd-start")
    n_active = models.count()
    for _ in range(max_steps):
        if not n_active:
            break
        active_points = join_group_stats(
            points, models.filter("moving"), "group", n_active
        ).filter("moving")
        updated_models = _concentration_step(active_points, dimensions, support)
        models = save(
            models.filter("NOT moving").unionByName(updated_models), "mcd-step"
        )
        n_active = models.filter("moving").count()
    return models.drop("moving")


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from ``center`` under ``precision``."""
    terms = (
        f"(x[{i}] - center[{i}]) * (x[{j}] - center[{j}]) * precision[{i * dimensions + j}]"
        + (" * 2" if i < j else "")
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return expr(" + ".join(terms))


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom at ``value``."""
    shape, x = dof / 2, value / 2
    log_terms = (
        (shape + n) * math.log(x) - x - math.lgamma(shape + n + 1) for n in range(400)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _initial_median_estimate(points: DataFrame, dimensions: int) -> DataFrame:
    identity = [float(i == j) for i, j in product(range(dimensions), repeat=2)]
    return (
        points.select("group", posexplode("x").alias("axis", "value"))
        .groupBy("group", "axis", (rint(col("value") * 10) / 10).alias("value"))
        .count()
        .repartition("group")
        .groupBy("group", "axis")
        .agg(percentile("value", 0.5, col("count")).alias("median"))
        .groupBy("group")
        .agg(
            sort_array(collect_list(struct("axis", "median")))["median"].alias(
                "center"
            ),
            lit(identity).alias("precision"),
            lit(math.inf).alias("log_determinant"),
            lit(True).alias("moving"),
        )
    )


def _concentration_step(
    active_points: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Refit each group on its nearest rows. The bucket at the cutoff gets a fractional weight."""
    axes = range(dimensions)
    moments = {f"m{i}": f"x[{i}]" for i in axes}
    moments |= {
        f"m{i}_{j}": f"x[{i}] * x[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }
    bucket = floor(log1p(squared_distance(dimensions)) * _BANDS_PER_LOG_UNIT).alias(
        "band"
    )
    group_window = Window.partitionBy("group")
    n_preceding = F.sum("n").over(group_window.orderBy("band")) - col("n")
    n_remaining = ceil(F.sum("n").over(group_window) * support) - n_preceding

    # Correct for the variance lost by truncating a normal distribution to its central part.
    consistency = support / chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )
    covariance = (
        f"(m{min(i, j)}_{max(i, j)} - m{i} * m{j}) * {consistency}D + {int(i == j)}"
        for i, j in product(axes, repeat=2)
    )
    return (
        active_points.groupBy("group", "log_determinant", bucket)
        .agg(
            expr("count(*) AS n"),
            *(expr(f"sum({v}) AS {m}") for m, v in moments.items()),
        )
        .withColumn("used", least(n_remaining / col("n"), lit(1.0)))
        .filter("used > 0")
        .groupBy("group", "log_determinant")
        .agg(*(expr(f"sum(used * {m}) / sum(used * n) AS {m}") for m in moments))
        .withColumn(
            "solved",
            _invert_matrix(expr(f"array({', '.join(covariance)})"), dimensions),
        )
        .selectExpr(
            "group",
            f"array({', '.join(f'm{i}' for i in axes)}) AS center",
            "solved.matrix AS precision",
            "solved.log_determinant",
            f"abs(log_determinant - solved.log_determinant) > {_TOLERANCE} AS moving",
        )
    )


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Invert a positive definite matrix (Gauss-Jordan), returning ``matrix, log_determinant``."""

    def eliminate(acc: Column, k: Column) -> Column:
        entries = acc["matrix"]
        pivot = entries[k * size + k]

        def update_entry(value: Column, index: Column) -> Column:
            i, j = (index / size).cast("int"), index % size
            return (
                when((i == k) & (j == k), 1 / pivot)
                .when(i == k, value / pivot)
                .when(j == k, -value / pivot)
                .otherwise(
                    value - entries[i * size + k] * entries[k * size + j] / pivot
                )
            )

        return struct(
            transform(entries, update_entry).alias("matrix"),
            (acc["log_determinant"] + log(pivot)).alias("log_determinant"),
        )

    initial_state = struct(matrix.alias("matrix"), lit(0.0).alias("log_determinant"))
    return aggregate(lit(list(range(size))), initial_state, eliminate)
