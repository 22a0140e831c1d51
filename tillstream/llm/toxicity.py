"""Score toxicity with a k-nearest-neighbour vote over labelled examples, using TF-IDF cosine.

A few abusive words determine a long document's label, so its neighbours over the full vocabulary
would only share its topic. Vectors are therefore restricted to discriminative terms selected from
the labels. An extra feature counts all words, which separates an incidental stem in a long text
from the same stem in a short abusive one. Texts with no discriminative terms fall back to a search
over the examples' full vocabulary. Document frequencies come from the whole corpus, and both
searches are exact.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    log,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tillstream.llm.frames import (
    CHUNK_BYTES,
    KEY_FIELD,
    select_keyed_texts,
    map_chunks,
    save,
    broadcast_model,
)
from tillstream.llm.neighbours import BlockMaxIndex, ScanIndex, Vector
from tillstream.llm.tokens import to_list_array, split_terms

STEM_LENGTHS = (4, 6)

_TOP_TERMS_PER_EXAMPLE = 8
_FITTING_STEPS = 5000
_BAG_SCHEMA = "terms array<int>, counts array<int>, length long"
_PACKED_BAG_SCHEMA = (
    "doc_id long, text_hash long, toxic int, size int, gaps binary, counts binary"
)
_PREDICTION_SCHEMA = (
    "score double, terms array<string>, "
    "neighbours array<struct<doc_id: long, cosine: double, toxic: int, harmless: int>>"
)

# A document's term IDs, term frequencies and word count. The word count is rounded down to a power
# of two so that many documents share a bag and its cached search. It is 0 if there are no terms.
_BagOfWords = tuple[tuple[int, ...], tuple[int, ...], int]
_CalibrationCurve = tuple[np.ndarray, np.ndarray]
_TermOccurrences = tuple[np.ndarray, np.ndarray, pa.Array]


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for toxicity scoring.

    The model uses at most ``max_examples`` labelled texts, sampled by hash.

    A term is a case-folded word or a prefix stem. It is a candidate if it is at least ``min_lift``
    times as frequent in toxic examples as in the others, with a likelihood-ratio statistic of at
    least ``min_evidence``. All candidates are used unless ``max_terms`` is set.
    """

    neighbours: int = 10
    max_examples: int = 20_000
    max_terms: int | None = None
    min_lift: float = 10.0
    min_evidence: float = 20.0


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Train on ``doc_id, toxic`` labels and return ``doc_id, score, terms, neighbours`` per row.

    The score estimates the probability of label 1 and depends only on the text. To explain it,
    ``terms`` lists the text's discriminative terms and ``neighbours`` lists the nearest vectors,
    each with its lowest example ID and its toxic and harmless example counts. Ties are broken by
    the vectors' terms.

    For a text with no discriminative terms, ``terms`` is empty and the neighbours are individual
    examples, with ties broken by ID. If it shares no term with any example (e.g. a null or empty
    text), its score is the toxic rate among examples with no discriminative terms.

    With no labels, all scores are 0. Labels with a null field or no matching document are ignored.
    Examples are deduplicated by text and count as toxic if any duplicate is. Duplicate input rows
    are all returned, extra columns are ignored, and an empty corpus returns no rows.
    """
    texts = select_keyed_texts(docs)
    examples = save(
        _sample_examples(texts, labels, settings.max_examples), "toxicity-examples"
    )
    labelled = texts.join(broadcast(examples), "key")
    labelled = labelled.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "key"
    )
    labelled = save(labelled.dropDuplicates(["key"]), "toxicity-texts")
    term_counts = save(_count_terms_by_label(labelled), "toxicity-terms")
    vocabulary = _select_candidate_terms(term_counts, examples, settings)
    build_bags = partial(_build_bags, vocabulary=pa.array(vocabulary, pa.string()))
    bags = save(
        map_chunks(labelled, build_bags, f"{KEY_FIELD}, {_BAG_SCHEMA}"), "toxicity-bags"
    )
    if settings.max_terms is not None:
        selected_ids = _select_top_term_ids(bags, examples, settings.max_terms)
        bags, vocabulary = _filter_bag_terms(bags, selected_ids), [
            vocabulary[i] for i in selected_ids
        ]

    all_terms = term_counts.select("term").toArrow()["term"].combine_chunks().sort()
    discriminative_ids = _lookup_term_ids(pa.array(vocabulary, pa.string()), all_terms)
    all_terms = broadcast_model(docs.sparkSession, all_terms)
    idf = _compute_idf(texts, all_terms)

    labelled_bags = bags.join(broadcast(examples), "key").distinct().toArrow()
    model = _Model(
        labelled_bags, vocabulary, idf[discriminative_ids], settings.neighbours
    )
    fallback = _FallbackModel(
        labelled, all_terms, idf, model.base_rate, settings.neighbours
    )
    all_terms.destroy()
    fallback = broadcast_model(docs.sparkSession, fallback)
    curve = _fit_fallback_calibration(
        labelled.join(bags.filter(F.size("terms") > 0), "key", "left_anti"), fallback
    )
    score_chunk = partial(_score_chunk, model=model, wide=fallback, curve=curve)
    return map_chunks(texts, score_chunk, f"doc_id long, {_PREDICTION_SCHEMA}")


def _fit_fallback_calibration(
    examples: DataFrame, wide: Broadcast
) -> _CalibrationCurve:
    """Fit a calibration curve for the fallback model ``wide`` on leave-one-out vote shares."""
    outcomes = map_chunks(
        examples,
        lambda chunk: wide.value.left_out(chunk),
        "share double, toxic boolean",
    )
    # Few of these examples are toxic, so isotonic regression would overfit.
    return _fit_logistic_curve(sorted(outcomes.collect()))


def _score_chunk(
    chunk: pa.RecordBatch, model: "_Model", wide: Broadcast, curve: _CalibrationCurve
) -> dict:
    """Score ``key, text`` rows, falling back to ``wide`` for texts with no discriminative terms."""
    occurrences = _extract_terms(chunk["text"])
    bags = _bags_from_rows(
        pa.table(
            _build_bags(chunk, pa.array(model.vocabulary, pa.string()), occurrences)
        )
    )
    vectors = [
        vector
        for vector, bag in zip(wide.value.vectors(chunk, occurrences), bags)
        if not bag[0]
    ]
    fallback_predictions = wide.value.verdicts(vectors, curve)
    predict = cache(model.verdict)
    scores, terms, neighbours = zip(
        *(predict(bag) if bag[0] else next(fallback_predictions) for bag in bags)
    )
    doc_ids = chunk["key"].field("doc_id")
    return {
        "doc_id": doc_ids,
        "score": scores,
        "terms": terms,
        "neighbours": neighbours,
    }


def _sample_examples(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return ``key, toxic`` for up to ``limit`` distinct labelled texts, sampled by hash."""
    doc_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    return (
        texts.select("key.*")
        .join(doc_labels, "doc_id")
        .groupBy("text_hash")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .orderBy("text_hash")
        .limit(limit)
        .select(struct("doc_id", "text_hash").alias("key"), "toxic")
    )


def _extract_terms(texts: pa.Array) -> _TermOccurrences:
    """Dictionary-encode all word and stem occurrences as ``(text_indices, codes, dictionary)``."""
    tokens = split_terms(texts)
    words = tokens.strings().dictionary_encode()
    unique_words = words.dictionary.cast(pa.string())
    word_codes = words.indices.to_numpy()
    dictionaries, codes = [unique_words], [word_codes]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(unique_words, 0, length), "*", ""
        )
        stems = pc.if_else(
            pc.greater(pc.utf8_length(unique_words), length), stems, None
        )
        stems = stems.dictionary_encode(null_encoding="encode")
        codes.append(stems.indices.to_numpy()[word_codes] + sum(map(len, dictionaries)))
        dictionaries.append(stems.dictionary)
    text_indices = np.tile(tokens.owners(), len(codes))
    return text_indices, np.concatenate(codes), pa.concat_arrays(dictionaries)


def _count_pairs(
    text_indices: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    pairs, counts = np.unique(text_indices << 32 | term_ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _count_chunk_terms_by_label(chunk: pa.RecordBatch) -> dict:
    text_indices, codes, dictionary = _extract_terms(chunk["text"])
    text_indices, codes, _ = _count_pairs(text_indices, codes)
    is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[text_indices]
    return {
        "term": dictionary,
        "toxic": np.bincount(codes[is_toxic], minlength=len(dictionary)),
        "harmless": np.bincount(codes[~is_toxic], minlength=len(dictionary)),
    }


def _count_terms_by_label(labelled: DataFrame) -> DataFrame:
    """Return each term's document frequency by label, as ``term, toxic, harmless``."""
    return (
        map_chunks(
            labelled,
            _count_chunk_terms_by_label,
            "term string, toxic long, harmless long",
        )
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"))
    )


def _select_candidate_terms(
    term_counts: DataFrame, examples: DataFrame, settings: ToxicitySettings
) -> list[str]:
    """Return the terms that meet the lift and G-test thresholds, most discriminative first."""
    n_toxic, n_harmless = examples.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    toxic = col("toxic")
    harmless = col("harmless")

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        summands = (
            n * log(try_divide(n, positives + negatives))
            for n in (positives, negatives)
        )
        return sum(map(zeroifnull, summands))

    g_statistic = 2 * (
        log_likelihood(toxic, harmless)
        + log_likelihood(n_toxic - toxic, n_harmless - harmless)
        - log_likelihood(lit(n_toxic), lit(n_harmless))
    )
    candidates = (
        term_counts.filter(toxic * n_harmless >= harmless * n_toxic * settings.min_lift)
        .filter(g_statistic >= settings.min_evidence)
        .orderBy(g_statistic.desc(), "term")
    )
    return [row.term for row in candidates.collect()]


def _select_top_term_ids(bags: DataFrame, examples: DataFrame, limit: int) -> list[int]:
    """Return up to ``limit`` IDs of candidates that rank among the top terms of a toxic example.

    Near-duplicates of one toxic text make all of its words look discriminative. They share the same
    few top terms, so they cannot displace the terms that explain the other examples.
    """
    toxic_bags = bags.join(broadcast(examples.filter("toxic")), "key")
    top_terms = toxic_bags.select(
        explode(F.slice("terms", 1, _TOP_TERMS_PER_EXAMPLE)).alias("term")
    ).distinct()
    return [row.term for row in top_terms.orderBy("term").limit(limit).collect()]


def _filter_bag_terms(bags: DataFrame, selected_ids: list[int]) -> DataFrame:
    """Filter each bag to the selected terms and reindex their IDs."""
    id_array = lit(selected_ids).cast("array<int>")
    selected_pairs = F.filter(
        arrays_zip("terms", "counts"), lambda pair: pair["terms"].isin(selected_ids)
    )
    new_ids = transform(
        "kept.terms", lambda term_id: array_position(id_array, term_id).cast("int") - 1
    )
    length = when(F.size("kept") > 0, col("length")).otherwise(0).alias("length")
    return bags.withColumn("kept", selected_pairs).select(
        "key", new_ids.alias("terms"), "kept.counts", length
    )


def _lookup_term_ids(terms: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each term's vocabulary index, or -1 if it is out of vocabulary."""
    # index_in builds a hash table from its second argument, too slow for a large vocabulary.
    positions = pc.index_in(vocabulary, terms)
    term_ids = np.full(len(terms), -1, np.int32)
    term_ids[positions.drop_null().to_numpy()] = pc.indices_nonzero(
        positions.is_valid()
    ).to_numpy()
    return term_ids


def _build_bags(
    chunk: pa.RecordBatch, vocabulary: pa.Array, words: _TermOccurrences | None = None
) -> dict:
    text_indices, codes, dictionary = words or _extract_terms(chunk["text"])
    term_ids = _lookup_term_ids(dictionary, vocabulary)[codes]
    n_words = np.bincount(text_indices, minlength=len(chunk)) // (1 + len(STEM_LENGTHS))
    text_indices, term_ids, counts = _count_pairs(
        text_indices[term_ids >= 0], term_ids[term_ids >= 0]
    )
    return {
        "key": chunk["key"],
        "terms": to_list_array(term_ids, text_indices, len(chunk)),
        "counts": to_list_array(counts, text_indices, len(chunk)),
        "length": [2 ** n.bit_length() // 2 for n in n_words.tolist()],
    }


def _compute_idf(texts: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency over the whole corpus."""
    count_chunk = partial(_count_document_frequencies, vocabulary=vocabulary)
    # Use larger chunks: each one scans the whole vocabulary, and no index is in memory yet.
    doc_counts = map_chunks(
        texts, count_chunk, "term long, texts long", chunk_size=2 * CHUNK_BYTES
    )
    doc_counts = doc_counts.groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    frequencies = np.zeros(len(vocabulary.value))
    frequencies[doc_counts["term"].to_numpy()] = doc_counts["texts"].to_numpy()
    return np.log((1 + texts.count()) / (1 + frequencies)) + 1


def _bags_from_rows(rows: pa.RecordBatch | pa.Table) -> list[_BagOfWords]:
    term_ids, counts = (
        map(tuple, rows[name].to_pylist()) for name in ("terms", "counts")
    )
    return list(zip(term_ids, counts, rows["length"].to_pylist()))


def _count_document_frequencies(chunk: pa.RecordBatch, vocabulary: Broadcast) -> dict:
    term_ids = _build_bags(chunk, vocabulary.value)["terms"].values.to_numpy()
    return dict(zip(("term", "texts"), np.unique(term_ids, return_counts=True)))


def _build_packed_bags(chunk: pa.RecordBatch, vocabulary: Broadcast) -> dict:
    """Pack each example's bag as delta-encoded term IDs plus counts, about three bytes per term."""
    bags = _build_bags(chunk, vocabulary.value)
    gaps = (
        np.diff(term_ids.values.to_numpy(), prepend=0) for term_ids in bags["terms"]
    )
    return {
        "doc_id": chunk["key"].field("doc_id"),
        "text_hash": chunk["key"].field("text_hash"),
        "toxic": chunk["toxic"].cast(pa.int32()),
        "size": pc.list_value_length(bags["terms"]),
        "gaps": [_pack_values(row_gaps, np.uint16) for row_gaps in gaps],
        "counts": [
            _pack_values(row_counts.values.to_numpy(), np.uint8)
            for row_counts in bags["counts"]
        ],
    }


def _pack_values(values: np.ndarray, dtype: type) -> bytes:
    """Pack values into a narrow dtype, appending those at or above its maximum as int64."""
    max_value = np.iinfo(dtype).max
    overflow = values[values >= max_value].astype(np.int64)
    return np.minimum(values, max_value).astype(dtype).tobytes() + overflow.tobytes()


def _unpack_values(packed: bytes, dtype: type, size: int) -> np.ndarray:
    clipped = np.frombuffer(packed, dtype, size)
    values = clipped.astype(np.int64)
    values[clipped == np.iinfo(dtype).max] = np.frombuffer(
        packed[clipped.nbytes :], np.int64
    )
    return values


class _Model:
    """A k-NN model over discriminative terms that calibrates vote shares into probabilities."""

    def __init__(
        self, examples: pa.Table, vocabulary: list[str], idf: np.ndarray, k: int
    ):
        self.vocabulary, self.k = vocabulary, k
        self.any_word = len(vocabulary)
        self.rarities = np.append(idf, 1.0)
        examples_by_bag = defaultdict(list)
        for bag, key, toxic in zip(
            _bags_from_rows(examples), examples["key"], examples["toxic"].to_pylist()
        ):
            examples_by_bag[bag].append((key["doc_id"].as_py(), toxic))
        empty_bag_labels = [toxic for _, toxic in examples_by_bag.pop(((), (), 0), [])]
        self.base_rate = float(np.mean(empty_bag_labels or [0]))

        # Sorting puts vectors with the same terms into the same blocks, which tightens the bounds.
        bags = sorted(examples_by_bag)
        self.first_ids = np.array(
            [min(examples_by_bag[bag])[0] for bag in bags], np.int64
        )
        self.sizes = np.array([len(examples_by_bag[bag]) for bag in bags], np.int64)
        self.toxic = np.array(
            [sum(toxic for _, toxic in examples_by_bag[bag]) for bag in bags], np.int64
        )
        vectors = [self._vector(bag) for bag in bags]
        self.index = BlockMaxIndex(vectors, len(self.rarities))
        self.curve = self._calibration(vectors)

    def verdict(self, bag: _BagOfWords) -> tuple[float, list[str], list[tuple]]:
        """Return the score, terms and neighbours for a text with discriminative terms."""
        neighbours, cosines = self.index.search(self._vector(bag), self.k)
        toxic_counts = self.toxic[neighbours]
        total_counts = self.sizes[neighbours]
        vote_share = _weighted_vote(cosines, toxic_counts, total_counts, self.base_rate)
        score = (
            np.interp(vote_share, *self.curve) if len(neighbours) else self.base_rate
        )
        columns = (
            self.first_ids[neighbours],
            cosines,
            toxic_counts,
            total_counts - toxic_counts,
        )
        neighbour_rows = list(zip(*(column.tolist() for column in columns)))
        return score, [self.vocabulary[term_id] for term_id in bag[0]], neighbour_rows

    def _vector(self, bag: _BagOfWords) -> Vector:
        term_ids, counts, length = bag
        if term_ids:
            term_ids = (*term_ids, self.any_word)
            counts = (*counts, length)
        indices = np.array(term_ids, np.int64)
        weights = (1 + np.log(counts)) * self.rarities[indices]
        return indices, weights / np.linalg.norm(weights)

    def _calibration(self, vectors: list[Vector]) -> tuple[np.ndarray, np.ndarray]:
        """Fit an isotonic calibration curve on leave-one-out vote shares."""
        outcomes = [(0.0, 0, 1), (1.0, 1, 1)]
        for i, vector in enumerate(vectors):
            neighbours, cosines = self.index.search(
                vector, self.k + (self.sizes[i] == 1)
            )
            is_self = neighbours == i
            for label, count in enumerate(
                [self.sizes[i] - self.toxic[i], self.toxic[i]]
            ):
                if count:
                    vote_counts = (
                        self.toxic[neighbours] - label * is_self,
                        self.sizes[neighbours] - is_self,
                    )
                    outcomes.append(
                        (
                            _weighted_vote(cosines, *vote_counts, self.base_rate),
                            label,
                            count,
                        )
                    )
        return fit_isotonic_curve(outcomes)


class _FallbackModel:
    """A k-NN model over the examples' full vocabulary, for texts with no discriminative terms.

    Examples are broadcast as packed bags. Their vectors and index need several times as much
    memory, so they are built lazily by the processes that run searches.
    """

    def __init__(
        self,
        labelled: DataFrame,
        vocabulary: Broadcast,
        idf: np.ndarray,
        base_rate: float,
        k: int,
    ):
        self.vocabulary = vocabulary.value
        self.rarities = idf
        self.base_rate, self.k = base_rate, k
        packed_bags = map_chunks(
            labelled,
            partial(_build_packed_bags, vocabulary=vocabulary),
            _PACKED_BAG_SCHEMA,
        )
        packed_bags = sorted(packed_bags.collect())
        metadata = np.array([row[:4] for row in packed_bags], np.int64).reshape(-1, 4)
        self.ids, self.hashes, self.toxic, self.sizes = metadata.T
        self.bags = [(row.gaps, row.counts) for row in packed_bags]

    @cached_property
    def index(self) -> ScanIndex:
        """Build the search index on first access and release the packed bags."""
        term_ids, weights = (
            np.empty(self.sizes.sum(), dtype) for dtype in (np.int32, np.float32)
        )
        for (gaps, counts), size, end in zip(
            self.bags, self.sizes, np.cumsum(self.sizes)
        ):
            bag = _unpack_values(gaps, np.uint16, size).cumsum(), _unpack_values(
                counts, np.uint8, size
            )
            term_ids[end - size : end], weights[end - size : end] = self._vector(*bag)
        del self.bags
        return ScanIndex(term_ids, weights, self.sizes, len(self.vocabulary))

    def verdicts(
        self, vectors: list[Vector], curve: _CalibrationCurve
    ) -> Iterator[tuple[float, list[str], list[tuple]]]:
        """Yield the score, terms (always empty) and neighbours for each text vector."""
        for neighbours, cosines in self.index.search(vectors, self.k):
            vote_share = self._share(neighbours, cosines)
            toxic = self.toxic[neighbours]
            score = np.interp(vote_share, *curve) if len(neighbours) else self.base_rate
            columns = self.ids[neighbours], np.minimum(cosines, 1), toxic, 1 - toxic
            yield score, [], list(zip(*(column.tolist() for column in columns)))

    def vectors(
        self, chunk: pa.RecordBatch, words: _TermOccurrences | None = None
    ) -> list[Vector]:
        """Return a TF-IDF vector for each ``key, text`` row, reusing ``words`` if provided."""
        bags = _build_bags(chunk, self.vocabulary, words)
        term_ids, counts = (
            bags[name].values.to_numpy() for name in ("terms", "counts")
        )
        offsets = bags["terms"].offsets.to_numpy()[1:-1]
        return list(
            map(self._vector, np.split(term_ids, offsets), np.split(counts, offsets))
        )

    def _vector(self, term_ids: np.ndarray, counts: np.ndarray) -> Vector:
        weights = (1 + np.log(counts)) * self.rarities[term_ids]
        return term_ids, weights / np.linalg.norm(weights)

    def _share(self, neighbours: np.ndarray, cosines: np.ndarray) -> float:
        return _weighted_vote(
            cosines, self.toxic[neighbours], np.ones(len(neighbours)), self.base_rate
        )

    def left_out(self, chunk: pa.RecordBatch) -> dict:
        """Return each example's leave-one-out vote share and label."""
        vote_shares = []
        results = self.index.search(self.vectors(chunk), self.k + 1)
        for text_hash, (neighbours, cosines) in zip(
            chunk["key"].field("text_hash").to_numpy(), results
        ):
            other_indices = np.flatnonzero(self.hashes[neighbours] != text_hash)[
                : self.k
            ]
            vote_shares.append(
                self._share(neighbours[other_indices], cosines[other_indices])
            )
        return {"share": vote_shares, "toxic": chunk["toxic"]}


def _weighted_vote(
    cosines: np.ndarray,
    toxic_counts: np.ndarray,
    total_counts: np.ndarray,
    base_rate: float,
) -> float:
    """Return the similarity-weighted toxic vote share, smoothed with one vote at the base rate."""
    weights = cosines / (1.1 - cosines)
    return (weights @ toxic_counts + base_rate) / (weights @ total_counts + 1)


def _fit_logistic_curve(
    outcomes: list[tuple[float, bool]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a sigmoid to ``(x, y)`` pairs by Platt scaling (Platt, 1999) and return its points.

    The curve is constant if all labels are equal.
    """
    grid = np.linspace(0, 1, 1001)
    xs, ys = np.array(outcomes, float).reshape(-1, 2).T
    if len(set(ys)) < 2:
        return grid, np.full(len(grid), ys.max(initial=0))
    targets = np.where(
        ys, (ys.sum() + 1) / (ys.sum() + 2), 1 / (len(ys) - ys.sum() + 2)
    )
    design = np.vander(xs, 2)
    coefficients = np.zeros(2)
    # The sigmoid's derivative is at most 1/4, so these updates never overshoot.
    update_matrix = 4 * np.linalg.pinv(design)
    for _ in range(_FITTING_STEPS):
        coefficients += update_matrix @ (
            targets - (1 + np.tanh(design @ coefficients / 2)) / 2
        )
    return grid, (1 + np.tanh(np.polyval(coefficients, grid) / 2)) / 2


def fit_isotonic_curve(
    outcomes: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return isotonic regression points for ``(x, y, count)`` using pool adjacent violators."""
    pools = []
    for x, y, count in sorted(outcomes, key=lambda outcome: (outcome[0], -outcome[1])):
        pool = np.array([x, y, 1.0]) * count
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    xs, ys, counts = np.array(pools).T
    return xs / counts, ys / counts
