"""Count item co-occurrences across baskets as a sparse matrix product.

With baskets as the rows of a binary matrix B, the counts are the upper triangle of ``B.T @ B``.
Each task computes the product for its own partition, one item's row at a time, and Spark sums the
partial counts. Baskets are never exploded into pairs for the shuffle, so basket size needs no cap,
even if a basket holds the whole catalog.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_ENTRIES_PER_CHUNK = 1_000_000
_ROWS_PER_OUTPUT_BATCH = 100_000


def count_cooccurrences(
    baskets: DataFrame, entries_at_once: int = _MAX_ENTRIES_PER_CHUNK
) -> DataFrame:
    """Count the baskets containing each item pair, returning ``item_a, item_b, baskets``.

    Each row's ``items`` must be sorted, distinct strings. ``item_a`` sorts before ``item_b``.
    A task holds about ``entries_at_once`` items in memory.
    """

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, entries_at_once):
            yield from _iter_pair_counts(chunk)

    return (
        baskets.filter(size("items") > 1)
        .select("items")
        .mapInArrow(count_partition_pairs, "item_a string, item_b string, baskets long")
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], entries_at_once: int
) -> Iterator[pa.ListArray]:
    buffer, entry_count = [], 0
    for batch in batches:
        buffer.append(batch["items"])
        entry_count += len(batch["items"].flatten())
        if entry_count >= entries_at_once:
            yield pa.concat_arrays(buffer)
            buffer, entry_count = [], 0
    if entry_count:
        yield pa.concat_arrays(buffer)


def _iter_pair_counts(baskets: pa.ListArray) -> Iterator[pa.RecordBatch]:
    encoded = baskets.flatten().dictionary_encode()
    pending, pending_rows = [], 0
    for item, paired_items, counts in _iter_cooccurrence_rows(
        encoded.indices.to_numpy(), pc.list_value_length(baskets).to_numpy()
    ):
        pending.append((np.full(len(paired_items), item), paired_items, counts))
        pending_rows += len(paired_items)
        if (
            pending_rows >= _ROWS_PER_OUTPUT_BATCH
            or item == len(encoded.dictionary) - 1
        ):
            codes_a, codes_b, pair_counts = map(
                np.concatenate, zip(*pending, strict=True)
            )
            names = encoded.dictionary
            yield pa.record_batch(
                {
                    "item_a": names.take(codes_a),
                    "item_b": names.take(codes_b),
                    "baskets": pair_counts,
                }
            )
            pending, pending_rows = [], 0


def _iter_cooccurrence_rows(
    items: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each item, the items that follow it in any basket, and their co-occurrence counts.

    ``items`` holds the flattened baskets, and ``sizes`` holds their lengths.
    """
    basket_ends = np.repeat(np.cumsum(sizes), sizes)
    offsets_by_item = np.split(
        np.argsort(items, kind="stable"), np.cumsum(np.bincount(items))[:-1]
    )
    for item, offsets in enumerate(offsets_by_item):
        ends = basket_ends[offsets]
        lengths = ends - offsets - 1
        suffix_offsets = np.arange(lengths.sum()) + np.repeat(
            ends - np.cumsum(lengths), lengths
        )
        yield item, *np.unique(items[suffix_offsets], return_counts=True)
