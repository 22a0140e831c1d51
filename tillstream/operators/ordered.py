"""Skew-tolerant running aggregates over each key's preceding or following rows.

A window partitioned by key sends all of a key's rows to one task. :func:`with_running_aggregates`
first detects hot keys and range-partitions their rows into blocks of roughly equal size. The
window then runs within each block, which needs only one summary row from each of the key's other
blocks. The rows are shuffled once, regardless of their distribution.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    asc,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

MIN_BLOCKS = 64
MAX_BLOCKS = 16_384

_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 16
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a key's preceding rows, or its following rows if ``ahead``.

    ``fold`` aggregates over a window, ``summarize`` over a whole block (it also receives the row
    positions), and ``combine`` merges a block's local result with that of the other blocks.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    ahead: bool = False


@dataclass(frozen=True)
class _BlockBoundaries:
    """A sorted constant array of block start ``positions``, and the hashes of the split keys."""

    positions: Column
    count: int
    key_hashes: list[int]


def count_before(condition: Column | None = None) -> RunningAggregate:
    """Count the preceding rows, optionally only those matching ``condition``."""
    return sum_before(lit(1) if condition is None else condition.cast("int"))


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows, or return zero if there are none."""
    return RunningAggregate(
        value=value,
        fold=F.sum,
        summarize=lambda value, _: F.sum(value),
        combine=lambda local, carryover: zeroifnull(local) + zeroifnull(carryover),
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum value over the preceding rows."""
    return RunningAggregate(value, F.max, lambda value, _: F.max(value), greatest)


def min_before(value: Column) -> RunningAggregate:
    """Return the minimum value over the preceding rows."""
    return RunningAggregate(value, F.min, lambda value, _: F.min(value), least)


def last_before(value: Column) -> RunningAggregate:
    """Return the last non-null value in the preceding rows."""
    return RunningAggregate(
        value=value,
        fold=lambda value: last(value, ignorenulls=True),
        summarize=lambda value, position: max_by(
            value, when(value.isNotNull(), position)
        ),
        combine=coalesce,
    )


def first_after(value: Column) -> RunningAggregate:
    """Return the first non-null value in the following rows."""
    return replace(
        last_before(value),
        summarize=lambda value, position: min_by(
            value, when(value.isNotNull(), position)
        ),
        ahead=True,
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
    /,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregate ``columns`` per key, in ``order``. Empty ``keys`` aggregate globally.

    Hot keys are detected by sampling, which affects only load balancing and never the result. The
    input is scanned more than once, so materialize it first if it is expensive to compute. Passing
    ``row_count`` saves one of those scans.
    """
    key_hash = xxhash64(lit(0), *keys)
    position = struct(key_hash.alias("key_hash"), *order)
    boundaries = _sample_block_boundaries(
        rows, position, rows.count() if row_count is None else row_count
    )
    if not boundaries.count:
        local_columns = _build_window_columns(columns, keys, order)
        return rows.withColumns(
            {
                name: agg.combine(local_columns[name], lit(None))
                for name, agg in columns.items()
            }
        )

    is_hot_key = key_hash.isin(boundaries.key_hashes)
    blocks = rows.withColumn("_position", when(is_hot_key, position))
    blocks = blocks.withColumn("_block", _block_number(col("_position"), boundaries))
    block_keys = ["_block", *keys]
    local_columns = _build_window_columns(columns, block_keys, order)
    # Each hot key has a boundary and each boundary adds a block: at most 2 * MAX_BLOCKS rows.
    carryover = broadcast(
        _compute_block_carryover(blocks.filter(is_hot_key), columns, keys, order)
    )
    results = (
        agg.combine(col(f"_near_{name}"), col(f"_far_{name}")).alias(name)
        for name, agg in columns.items()
    )
    return (
        blocks.withColumns(
            {f"_near_{name}": value for name, value in local_columns.items()}
        )
        .join(carryover, struct(*block_keys) == col("_carried_to"), "left")
        .select(*rows.columns, *results)
    )


def _sample_block_boundaries(
    rows: DataFrame, position: Column, row_count: int
) -> _BlockBoundaries:
    """Sample the rows to find block boundaries for keys that fill at least one block.

    The sample size depends on the number of blocks, not on the data volume. The boundaries are
    collected to the driver, so they are identical across stages and task retries.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = min(max(num_partitions * _BLOCKS_PER_TASK, MIN_BLOCKS), MAX_BLOCKS)
    fraction = min(1.0, num_blocks * _SAMPLES_PER_BLOCK / max(row_count, 1))

    def ends_full_block(sampled: Column, index: Column) -> Column:
        block_start = get("sample", index - _SAMPLES_PER_BLOCK)
        return (index % _SAMPLES_PER_BLOCK == 0) & (
            block_start["key_hash"] == sampled["key_hash"]
        )

    boundaries = (
        rows.select(position.alias("position"))
        .sample(fraction, seed=0)
        .agg(sort_array(collect_list("position")).alias("sample"))
        .select(
            F.slice(F.filter("sample", ends_full_block), 1, MAX_BLOCKS).alias("cuts")
        )
    )
    positions_json, count, key_hashes = boundaries.select(
        to_json("cuts", _TIMESTAMP_FORMAT_OPTIONS),
        size("cuts"),
        array_distinct("cuts.key_hash"),
    ).first()
    positions = from_json(
        lit(positions_json),
        boundaries.schema["cuts"].dataType,
        _TIMESTAMP_FORMAT_OPTIONS,
    )
    return _BlockBoundaries(positions, count, key_hashes)


def _block_number(position: Column, boundaries: _BlockBoundaries) -> Column:
    """Count the boundaries at or before ``position`` by binary search; null for a null position."""

    def advance(block: Column, step: Column) -> Column:
        can_advance = get(boundaries.positions, block + step - 1) <= position
        return call_function("if", can_advance, block + step, block)

    steps = [2**power for power in reversed(range(boundaries.count.bit_length()))]
    return when(position.isNotNull(), aggregate(lit(steps), lit(0), advance))


def _build_window_columns(
    columns: Mapping[str, RunningAggregate],
    partition_keys: Sequence[str],
    order: Sequence[str],
) -> dict[str, Column]:
    return {
        name: agg.fold(agg.value).over(
            _build_window_spec(partition_keys, order, agg.ahead)
        )
        for name, agg in columns.items()
    }


def _compute_block_carryover(
    blocks: DataFrame,
    columns: Mapping[str, RunningAggregate],
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Compute the aggregate values carried into each block from the other blocks of its key."""
    summaries = blocks.groupBy("_block", *keys).agg(
        *(
            agg.summarize(agg.value, struct(*order)).alias(name)
            for name, agg in columns.items()
        )
    )
    summary_aggs = {
        name: replace(agg, value=col(name)) for name, agg in columns.items()
    }
    carryover_columns = _build_window_columns(summary_aggs, keys, ["_block"])
    return summaries.select(
        struct("_block", *keys).alias("_carried_to"),
        *(value.alias(f"_far_{name}") for name, value in carryover_columns.items()),
    )


def _build_window_spec(
    partition_keys: Sequence[str], order: Sequence[str], look_ahead: bool
) -> WindowSpec:
    # An unbounded-following frame takes quadratic time, so look ahead by reversing the sort order.
    direction = desc if look_ahead else asc
    window = Window.partitionBy(*partition_keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)
