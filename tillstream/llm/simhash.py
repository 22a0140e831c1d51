"""Near-duplicate detection with SimHash and multi-index hashing.

If two fingerprints differ in at most ``d`` bits, one of their halves differs in at most ``d // 2``.
Each half is therefore an index key: every fingerprint probes the small Hamming ball around its
halves, and the candidates are verified on all 64 bits (Norouzi, Punjani and Fleet, CVPR 2012).

Only distinct fingerprints are searched, so exact duplicates add no search cost.
"""

from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from tillstream.llm.frames import (
    KEY_FIELD,
    join_once,
    pack_keyed_rows,
    select_keyed_texts,
    list_lengths,
    map_chunks,
    salted_join,
    save,
)
from tillstream.operators.graphs import connected_components

HASH_SEED = 42
BUCKET_SIZE = 4096

_SEGMENT_WIDTHS = (32, 16, 8, 4)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row.

    Fingerprints are signed 64-bit integers that match within Hamming distance ``max_distance``.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. ASCII letters are lowercased, and text shorter than a shingle is a single shingle.
    Null and blank texts have fingerprint zero, which is matched like any other. Duplicate rows are
    all returned, extra columns are ignored, and an empty corpus returns no rows.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping the smallest id (nulls last)."""
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    canonical = grouped.filter(col("key") == col("first"))
    canonical = save(
        canonical.groupBy("key").agg(count("*").alias("n_rows")), "simhash-firsts"
    )
    return join_once(pack_keyed_rows(docs), canonical, ["key"]).select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``key, fingerprint, first``, where ``first`` is the group's canonical document key."""
    fingerprints = save(_fingerprints(docs, shingle_words), "simhash-fingerprints")
    distinct = fingerprints.groupBy("fingerprint").agg(
        _min_key_nulls_last("key").alias("first")
    )
    distinct = save(distinct, "simhash-distinct")
    components = connected_components(find_hamming_edges(distinct, max_distance))
    members = distinct.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    # Force a sort-merge join: based on this file's size alone, Spark would broadcast the matched
    # members and their component keys.
    members = save(members, "simhash-members").hint("merge")

    matched = members.filter(col("component").isNotNull())
    component_keys = matched.groupBy("component").agg(
        _min_key_nulls_last("first").alias("first")
    )
    resolved = salted_join(
        matched.drop("first"), component_keys, ["component"], "fingerprint"
    )
    canonical = (
        members.filter(col("component").isNull())
        .unionByName(resolved)
        .drop("component")
    )
    # Avoid a broadcast: both sides have about one row per document and take 10x their file size
    # in memory.
    return salted_join(fingerprints.hint("merge"), canonical, ["fingerprint"], "key")


def _min_key_nulls_last(key: str) -> Column:
    return F.min(struct(col(key)["doc_id"].isNull(), col(key).alias("key")))["key"]


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_chunk(chunk: pa.RecordBatch) -> dict:
        texts = chunk["text"].fill_null("").cast(pa.binary()).to_pylist()
        fingerprints = [
            _compute_fingerprint(text.lower().split(), shingle_words) for text in texts
        ]
        return {"key": chunk["key"], "fingerprint": fingerprints}

    return map_chunks(
        select_keyed_texts(docs), fingerprint_chunk, f"{KEY_FIELD}, fingerprint long"
    )


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return ``source, target`` edges between distinct ``fingerprint`` values.

    The edges yield the same connected components as all pairs within ``max_distance`` bits.

    Buckets with more than ``bucket_size`` entries are not scanned. Instead, the fingerprints that
    probe such a bucket are re-indexed within it on their unused bits. After four levels, a bucket's
    entries nearly agree on 60 bits, which bounds its size regardless of data skew.
    """
    members = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", "fingerprint AS unused"
    )
    matches = []
    for width in _SEGMENT_WIDTHS:
        entries = _generate_probes(members, width, radius=0)
        probes = _generate_probes(members, width, radius=max_distance // 2)
        skewed_buckets = (
            entries.groupBy("bucket").count().filter(col("count") > bucket_size)
        )
        skewed_buckets = save(skewed_buckets, "simhash-crowded")
        if width == _SEGMENT_WIDTHS[-1] or skewed_buckets.isEmpty():
            matches.append(_verify_candidates(probes, entries, max_distance))
            break
        probes = salted_join(probes, skewed_buckets, ["bucket"], "fingerprint", "left")
        probes = save(probes, "simhash-probes").hint("merge")
        non_skewed = probes.filter("count IS NULL")
        matches.append(
            _verify_candidates(non_skewed, non_skewed.filter("is_entry"), max_distance)
        )
        members = probes.filter("count IS NOT NULL")
    all_matches = reduce(DataFrame.union, matches)
    return map_chunks(
        all_matches, _spanning_edges, "source long, target long", list_lengths("near")
    )


def _generate_probes(members: DataFrame, width: int, radius: int) -> DataFrame:
    """Generate the buckets within ``radius`` bits of each half of a member's unused bits.

    For each pair of segments, only the larger probes the smaller, which halves the row count. Each
    member still explodes into dozens of rows, but Spark estimates one and would broadcast the
    result without the merge hint.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range(radius + 1)
        for bits in combinations(range(width), n_bits)
    ]
    mask = (1 << width) - 1
    return (
        members.withColumn("half", explode(lit([0, 1])))
        .withColumn("segment", expr(f"shiftright(unused, half * {width}) & {mask}L"))
        .withColumn("flip", explode(lit(np.array(flip_masks, np.int64))))
        .filter("(segment ^ flip) <= segment")
        .selectExpr(
            "fingerprint",
            "xxhash64(bucket, half) ^ segment ^ flip AS bucket",
            f"shiftright(unused, (1 - half) * {width}) & {mask}L AS unused",
            "flip = 0 AS is_entry",
        )
        .hint("merge")
    )


def _verify_candidates(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``fingerprint, near``: the other entries within ``max_distance`` of each probe."""

    def is_match(candidate: Column) -> Column:
        return bit_count(candidate.bitwiseXOR(col("fingerprint"))).between(
            1, max_distance
        )

    buckets = entries.groupBy("bucket").agg(
        collect_list("fingerprint").alias("entries")
    )
    return (
        probes.join(buckets, "bucket")
        .filter(exists("entries", is_match))
        .select("fingerprint", F.filter("entries", is_match).alias("near"))
    )


def _spanning_edges(chunk: pa.RecordBatch) -> dict:
    """Reduce a chunk's matches to at most one edge per fingerprint, preserving connectivity."""
    sources = chunk["fingerprint"].take(pc.list_parent_indices(chunk["near"]))
    nodes, endpoints = np.unique(
        np.append(sources, chunk["near"].flatten()), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return {"source": nodes[is_non_root], "target": nodes[roots[is_non_root]]}
