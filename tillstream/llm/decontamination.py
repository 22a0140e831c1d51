"""Detect benchmark contamination in a corpus using greedy string tiling (Wise, 1993).

A *tile* is a contiguous sequence of terms shared by a benchmark item and a document. Tiles are
matched longest first and never overlap. They may appear in any order, so an item is detected even
if its sentences are reordered.

Texts are scanned once and never shuffled. A fixed-size bitmap prefilters their *seeds* (n-grams of
the minimum tile length), so only spans that may occur in the benchmark reach the join.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from tillstream.llm.frames import (
    KEY_FIELD,
    select_keyed_texts,
    list_lengths,
    map_chunks,
    salted_join,
    save,
    exclude_keys,
)
from tillstream.llm.tiling import greedy_tiles
from tillstream.llm.tokens import to_list_array, split_terms, rolling_hashes

FILTER_BITS = 1 << 26

_TILES_TYPE = "array<struct<item_start: int, doc_start: int, length: int>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, item_id, coverage, tiles`` for each input row.

    A benchmark item (an ``item_id, text`` row) contaminates a document if tiles of ``min_tile`` or
    more terms cover at least the fraction ``min_coverage`` of the item's terms. Case and
    punctuation are ignored. The last three columns describe the item with the highest coverage,
    breaking ties by lowest ID, and are null for clean documents. Tile positions are zero-based term
    offsets.

    Items with identical terms are deduplicated. Null texts and texts shorter than ``min_tile`` never
    match, on either side, and an empty benchmark matches nothing. Duplicate rows are preserved,
    other columns are ignored, and an empty corpus produces no rows.
    """
    return _compute_contamination(docs, benchmark, min_tile, min_coverage).select(
        "key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Remove the rows flagged by :func:`find_contamination` from the corpus."""
    results = _compute_contamination(docs, benchmark, min_tile, min_coverage)
    return exclude_keys(
        docs, save(results.filter("n_items > 0").select("key"), "contaminated")
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    items = save(_prepare_benchmark_items(benchmark, min_tile), "benchmark-items")
    seeds = items.select("item", posexplode("seeds").alias("place", "seed"))
    excerpts = save(_extract_excerpts(docs, seeds, min_tile), "benchmark-excerpts")

    doc_seeds = excerpts.select("key", explode(array_distinct("seeds")).alias("seed"))
    seed_index = _build_seed_index(seeds, min_tile, min_coverage)
    pairs = (
        salted_join(doc_seeds, seed_index, ["seed"], "key")
        .select("key", "item")
        .distinct()
    )
    pairs = salted_join(
        save(pairs, "benchmark-pairs"), items.drop("seeds"), ["item"], "key"
    )
    candidate_excerpts = (
        excerpts.filter(size("seeds") > 0).drop("seeds").dropDuplicates(["key"])
    )
    scored_pairs = map_chunks(
        pairs.join(candidate_excerpts, "key"),
        partial(_tile_pairs, min_tile=min_tile),
        f"{KEY_FIELD}, item_id long, coverage double, tiles {_TILES_TYPE}",
        list_lengths("terms"),
    )

    match = struct("item_id", "coverage", "tiles")
    best_match = min_by(match, struct(-col("coverage"), "item_id", "tiles")).alias(
        "best"
    )
    matches = scored_pairs.filter(col("coverage") >= min_coverage)
    matches = matches.groupBy("key").agg(count("*").alias("n_items"), best_match)
    return excerpts.select("key").join(matches, "key", "left")


def _prepare_benchmark_items(benchmark: DataFrame, min_tile: int) -> DataFrame:
    """Return ``item, item_id, item_terms, seeds`` for each distinct term sequence."""

    def hash_items(chunk: pa.RecordBatch) -> dict:
        tokens = split_terms(chunk["text"])
        terms = tokens.hashes()
        row_indices = tokens.owners()
        window_starts = tokens.window_starts(min_tile)
        seeds = rolling_hashes(terms, min_tile)[window_starts]
        return {
            "item_id": chunk["item_id"],
            "item_terms": to_list_array(terms, row_indices, len(chunk)),
            "seeds": to_list_array(seeds, row_indices[window_starts], len(chunk)),
        }

    texts = benchmark.select(col("item_id").cast("long"), col("text").cast("string"))
    return (
        map_chunks(
            texts, hash_items, "item_id long, item_terms array<long>, seeds array<long>"
        )
        .groupBy("item_terms", "seeds")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", xxhash64("item_terms"))
    )


def _build_seed_index(
    seeds: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    """Build a ``seed, item`` inverted index for generating candidate pairs.

    A phrase common to many items would pair each of them with every document that contains it. To
    avoid this, each item's most frequent seeds are pruned, provided they cannot reach
    ``min_coverage`` on their own. Any document that covers an item still has an indexed seed of it.
    """
    seed_counts = seeds.groupBy("seed").agg(count("*").alias("uses"))
    sorted_seeds = sort_array(collect_list(struct("place", "seed", "uses"))).alias(
        "seeds"
    )
    n_terms = size("uses") + min_tile - 1
    max_uses_by_term = transform(
        sequence(lit(1), n_terms),
        lambda pos: array_max(
            F.slice(
                "uses", greatest(pos - min_tile + 1, lit(1)), least(pos, lit(min_tile))
            )
        ),
    )
    min_terms = greatest(floor(n_terms * min_coverage), lit(1)).cast("int")
    return (
        salted_join(seeds, seed_counts, ["seed"], "item")
        .groupBy("item")
        .agg(sorted_seeds)
        .withColumn("uses", transform("seeds", lambda seed: seed["uses"]))
        .withColumn(
            "most_uses",
            try_element_at(sort_array(max_uses_by_term, asc=False), min_terms),
        )
        .select("item", "most_uses", inline("seeds"))
        .filter("uses <= most_uses")
        .select("seed", "item")
        .distinct()
    )


def _extract_excerpts(docs: DataFrame, seeds: DataFrame, min_tile: int) -> DataFrame:
    """Return each row's ``seeds`` that pass the bitmap filter, with their terms and positions."""
    set_bits = (
        seeds.groupBy(expr(f"shiftright(seed & {FILTER_BITS - 1}, 6)").alias("slot"))
        .agg(expr("bit_or(shiftleft(1L, int(seed & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[set_bits["slot"].to_numpy()] = set_bits["bits"].to_numpy()
    bitmap_bc = docs.sparkSession.sparkContext.broadcast(bitmap)

    def filter_seeds(chunk: pa.RecordBatch) -> dict:
        tokens = split_terms(chunk["text"])
        terms = tokens.hashes()
        row_indices = tokens.owners()
        hashes = rolling_hashes(terms, min_tile)
        hits = np.flatnonzero(
            bitmap_bc.value[(hashes & FILTER_BITS - 1) >> 6] >> (hashes & 63) & 1
        )
        hits = hits[row_indices[hits] == row_indices[hits + min_tile - 1]]
        term_indices = np.unique(hits[:, None] + np.arange(min_tile))
        return {
            "key": chunk["key"],
            "seeds": to_list_array(hashes[hits], row_indices[hits], len(chunk)),
            "terms": to_list_array(
                terms[term_indices], row_indices[term_indices], len(chunk)
            ),
            "places": to_list_array(
                term_indices - tokens.bounds[row_indices[term_indices]],
                row_indices[term_indices],
                len(chunk),
            ),
        }

    schema = f"{KEY_FIELD}, seeds array<long>, terms array<long>, places array<int>"
    return map_chunks(select_keyed_texts(docs), filter_seeds, schema)


def _tile_pairs(pairs: pa.RecordBatch, min_tile: int) -> dict:
    coverages, tilings = [], []
    for item_terms, doc_terms, positions in zip(
        pairs["item_terms"], pairs["terms"], pairs["places"]
    ):
        tiles = greedy_tiles(
            item_terms.as_py(),
            dict(zip(positions.as_py(), doc_terms.as_py())),
            min_tile,
        )
        coverages.append(sum(length for _, _, length in tiles) / len(item_terms))
        tilings.append(tiles)
    return {
        "key": pairs["key"],
        "item_id": pairs["item_id"],
        "coverage": coverages,
        "tiles": tilings,
    }
