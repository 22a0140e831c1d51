"""Remove passages duplicated from earlier documents, using sharded Aho-Corasick automata.

Scanning the corpus once per shard would cost corpus size times shard count. Instead, each sliding
window of words gets an *anchor* (a minimizer): the smallest hash of its short n-grams. Identical
windows have the same anchor, so it serves as the partition key:

1. Each document is split into *pieces*, runs of consecutive windows with the same anchor. A piece
   whose anchor occurs in no other document cannot be a duplicate, so its text is not shuffled.
2. The remaining pieces are grouped by anchor into *cells*. A skewed anchor is salted across many
   cells of bounded size, which exchange the smallest document id of each of their windows.
3. Cells are batched into shards. Each shard finds its repeated passages, compiles them into an
   automaton and scans its pieces to locate every occurrence.
"""

from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from tillstream.llm.frames import (
    KEY_FIELD,
    select_keyed_texts,
    list_lengths,
    map_chunks,
    salted_join,
    save,
    words_of,
)
from tillstream.llm.tokens import (
    concat_ranges,
    split_words,
    rolling_hashes,
    rolling_min,
)

CELL_PIECES = 500

_SHARD_PIECES = 500
_CELL_KEYS = ["anchor", "part"]


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, cell_pieces: int = CELL_PIECES
) -> DataFrame:
    """Deduplicate passages and return ``doc_id, text, n_words, n_removed, spans`` for each row.

    A word is removed if it is part of ``window_words`` consecutive words that also occur in a
    document with a smaller id. Windows are matched against the original input. ``text`` is the
    remaining words joined by single spaces, and ``spans`` lists the removed word ranges
    ``[start, end)`` in order; they may overlap.

    Null text has zero words. Repeats within a single document or id are kept. Rows with a null id
    are excluded from matching, so they neither lose words nor cause removals. Duplicate rows are
    all returned, extra columns are ignored, and an empty corpus returns no rows.
    ``cell_pieces`` controls memory use per task and does not affect the result.
    """
    texts = select_keyed_texts(docs)
    cells = save(_build_cells(texts, window_words, cell_pieces), "passage-cells")
    unsalted = cells.filter("parts = 1")
    salted = cells.filter("parts > 1")
    enriched = salted.join(
        _find_cross_cell_duplicates(salted, window_words), _CELL_KEYS, "left"
    )
    occurrences = map_chunks(
        enriched.unionByName(unsalted, allowMissingColumns=True).select(
            "pieces", "elsewhere"
        ),
        partial(_find_duplicate_spans, window_words=window_words),
        f"{KEY_FIELD}, start int, end int",
        list_lengths("pieces"),
        _SHARD_PIECES,
    )
    spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
    return _remove_spans(
        texts, save(occurrences.groupBy("key").agg(spans), "passage-spans")
    )


def _split_into_pieces(chunk: pa.RecordBatch, window_words: int) -> dict:
    tokens = split_words(chunk["text"])
    ngram_words = max(1, window_words // 4)
    ngrams_per_window = window_words - ngram_words + 1
    windows = tokens.window_starts(window_words)
    ngram_hashes = rolling_hashes(tokens.hashes(), ngram_words)
    anchors = rolling_min(ngram_hashes, ngrams_per_window)[windows]
    doc_indices = tokens.owners()[windows]

    is_run_start = np.ones(len(windows), np.bool_)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    # Periodic text keeps the same anchor indefinitely, so split long runs to bound piece size.
    runs = np.flatnonzero(is_run_start)
    n_pieces = -(-np.diff(runs, append=len(windows)) // ngrams_per_window)
    starts = (
        np.repeat(runs, n_pieces)
        + concat_ranges(np.zeros_like(runs), n_pieces) * ngrams_per_window
    )
    return {
        "key": chunk["key"].take(doc_indices[starts]),
        "anchor": anchors[starts],
        "start": windows[starts] - tokens.bounds[doc_indices[starts]],
        "length": np.diff(starts, append=len(windows)) + window_words - 1,
    }


def _build_cells(texts: DataFrame, window_words: int, cell_pieces: int) -> DataFrame:
    """Return ``anchor, part, parts, pieces`` for anchors shared by multiple documents."""
    pieces = map_chunks(
        texts.filter(col("key.doc_id").isNotNull()),
        partial(_split_into_pieces, window_words=window_words),
        f"{KEY_FIELD}, anchor long, start int, length int",
    )
    pieces = save(pieces, "passage-pieces")
    shared_anchors = (
        pieces.groupBy("anchor")
        .agg(
            ceil(count("*") / cell_pieces).alias("parts"),
            (F.min("key.doc_id") < F.max("key.doc_id")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    candidates = (
        salted_join(pieces, shared_anchors, ["anchor"], "key")
        .groupBy("key")
        .agg(collect_set(struct("anchor", "parts", "start", "length")).alias("wanted"))
    )

    text = array_join(F.slice("words", col("start") + 1, col("length")), " ").alias(
        "text"
    )
    salt = pmod(xxhash64("key", "start"), "parts").alias("part")
    return (
        texts.join(save(candidates, "passage-candidates"), "key")
        .withColumn("words", words_of("text"))
        .select("key", "words", inline("wanted"))
        .select("anchor", salt, "parts", struct("key", "start", text).alias("piece"))
        .repartition(*_CELL_KEYS)
        .groupBy(*_CELL_KEYS, "parts")
        .agg(collect_list("piece").alias("pieces"))
    )


class _Shard:
    """The pieces in a batch of cells, with the position, hash and document id of each window."""

    def __init__(self, cells: pa.RecordBatch, window_words: int):
        self.pieces = cells["pieces"].flatten()
        self.tokens = split_words(self.pieces.field("text"))
        self.piece_of_word = self.tokens.owners()
        self.doc_of_piece = self.pieces.field("key").field("doc_id").to_numpy()
        self.windows = self.tokens.window_starts(window_words)
        self.hashes = rolling_hashes(self.tokens.hashes(), window_words)[self.windows]
        self.piece_of_window = self.piece_of_word[self.windows]
        self.doc_of_window = self.doc_of_piece[self.piece_of_window]


def _find_cross_cell_duplicates(cells: DataFrame, window_words: int) -> DataFrame:
    """For each salted cell, find the windows that occur in another cell with a smaller doc id."""

    def get_min_doc_ids(chunk: pa.RecordBatch) -> dict:
        shard = _Shard(chunk, window_words)
        cell_of_window = pc.list_parent_indices(chunk["pieces"]).take(
            shard.piece_of_window
        )
        group_keys = {name: chunk[name].take(cell_of_window) for name in _CELL_KEYS}
        group_keys["window"] = shard.hashes
        table = pa.table(group_keys | {"doc": shard.doc_of_window})
        min_docs = table.group_by(list(group_keys), use_threads=False).aggregate(
            [("doc", "min")]
        )
        return {name: min_docs[name].combine_chunks() for name in min_docs.column_names}

    local_min = map_chunks(
        cells,
        get_min_doc_ids,
        "anchor long, part long, window long, doc_min long",
        list_lengths("pieces"),
        _SHARD_PIECES,
    )
    local_min = save(local_min, "passage-windows")
    global_min = local_min.groupBy("anchor", "window").agg(
        F.min("doc_min").alias("first_doc")
    )
    return (
        salted_join(local_min, global_min, ["anchor", "window"], "part")
        .filter("first_doc < doc_min")
        .groupBy(*_CELL_KEYS)
        .agg(collect_list(struct("window", "first_doc")).alias("elsewhere"))
    )


def _find_recurring_passages(
    shard: _Shard, cross_cell_matches: pa.StructArray
) -> tuple[np.ndarray, ...]:
    """Return the first window, last window and smallest document id of each repeated passage.

    A passage is a maximal run of windows that always occur together. Every occurrence of a
    repeated window therefore falls within an occurrence of exactly one passage.
    """
    unique_hashes, first_indices, hash_ids, counts = np.unique(
        shard.hashes, return_index=True, return_inverse=True, return_counts=True
    )
    min_doc = shard.doc_of_window[first_indices]
    max_doc = shard.doc_of_window[first_indices]
    np.minimum.at(min_doc, hash_ids, shard.doc_of_window)
    np.maximum.at(max_doc, hash_ids, shard.doc_of_window)
    matched_ids = unique_hashes.searchsorted(
        cross_cell_matches.field("window").to_numpy()
    )
    np.minimum.at(
        min_doc, matched_ids, cross_cell_matches.field("first_doc").to_numpy()
    )

    successors = np.where(
        np.diff(shard.piece_of_window, append=-1) == 0, np.roll(hash_ids, -1), -1
    )
    expected = successors[first_indices]
    merges_next = (
        (expected >= 0) & (counts == counts[expected]) & (min_doc == min_doc[expected])
    )
    merges_next[hash_ids[successors != expected[hash_ids]]] = False

    repeated = np.sort(first_indices[min_doc < max_doc])
    is_passage_end = ~merges_next[hash_ids[repeated]]
    starts = repeated[np.roll(is_passage_end, 1)]
    ends = repeated[is_passage_end]
    return shard.windows[starts], shard.windows[ends], min_doc[hash_ids[starts]]


def _find_duplicate_spans(cells: pa.RecordBatch, window_words: int) -> dict:
    """Return the spans of the shard's repeated passages, excluding each one's earliest document."""
    shard = _Shard(cells, window_words)
    first_windows, last_windows, min_doc = _find_recurring_passages(
        shard, cells["elsewhere"].flatten()
    )
    lengths = last_windows - first_windows + window_words
    tokens = shard.tokens

    # Latin-1 gives one character per byte. Patterns include the surrounding spaces so that only
    # whole words match.
    text = " " + tokens.data.decode("latin-1")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    byte_ranges = zip(
        tokens.starts[first_windows].tolist(),
        tokens.ends[first_windows + lengths - 1].tolist(),
    )
    for passage_id, (start, end) in enumerate(byte_ranges):
        automaton.add_word(text[start : end + 2], passage_id)
    automaton.make_automaton()
    matches = list(automaton.iter(text)) if len(automaton) else []
    match_ends, passage_ids = np.array(matches, np.int64).reshape(-1, 2).T

    last_words = tokens.ends.searchsorted(match_ends - 1)
    piece_indices = shard.piece_of_word[last_words]
    offsets = last_words + 1 - lengths[passage_ids] - tokens.bounds[piece_indices]
    is_duplicate = (offsets >= 0) & (
        shard.doc_of_piece[piece_indices] > min_doc[passage_ids]
    )
    starts = shard.pieces.field("start").to_numpy()[piece_indices] + offsets
    return {
        "key": shard.pieces.field("key").take(piece_indices[is_duplicate]),
        "start": starts[is_duplicate],
        "end": (starts + lengths[passage_ids])[is_duplicate],
    }


def _remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    def slice_words(start: Column, end: Column) -> Column:
        return F.slice("words", start + 1, greatest(end - start, lit(0)))

    gap_starts = array_prepend("spans.end", 0)
    gap_ends = array_append("spans.start", size("words"))
    return (
        texts.join(spans, "key", "left")
        .withColumns({"words": words_of("text"), "spans": coalesce("spans", array())})
        .withColumn("kept", flatten(zip_with(gap_starts, gap_ends, slice_words)))
        .select(
            "key.doc_id",
            concat_ws(" ", "kept").alias("text"),
            size("words").cast("long").alias("n_words"),
            (size("words") - size("kept")).cast("long").alias("n_removed"),
            "spans",
        )
    )
