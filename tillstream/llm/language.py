"""Identify word-level and document-level languages with a linear-chain CRF.

A word's features are its prefixes, suffixes and character n-grams, and the languages whose lexicon
contains it. Learned transitions use context to disambiguate words shared by several languages.
Training needs only document labels: excerpts are concatenated into synthetic code-switched text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    create_map,
    lit,
    sort_array,
    xxhash64,
)

from tillstream.llm.crf import forward_backward
from tillstream.llm.frames import CHUNK_BYTES, map_chunks, save
from tillstream.llm.tokens import (
    to_list_array,
    concatenate,
    parent_indices_from_offsets,
    concat_ranges,
    mix_hashes,
    split_terms,
    rolling_hashes,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 17
_NGRAM_LENGTHS = (1, 2, 3)
_AFFIX_LENGTHS = (3, 4)
_MAX_LEXICON_WORD_LENGTH = 40
_RUNS_PER_SEQUENCE = 3
_SEQUENCES_PER_STEP = 32
_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.5
_SPANS_TYPE = "array<struct<lang: string, start: int, end: int>>"


@dataclass(frozen=True)
class LanguageSettings:
    """Model size limits and training settings.

    The lexicon is built from all labelled texts and keeps up to ``max_lexicon`` words, ranked by
    relative frequency within a language. Training runs for ``steps`` steps on up to
    ``max_examples`` texts, roughly balanced across languages. Each text contributes one excerpt of
    up to ``example_words`` words.
    """

    max_lexicon: int = 20_000
    max_examples: int = 8_000
    example_words: int = 48
    steps: int = 200
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters (``weights[feature, language]``, ``transitions[from, to]``) and lexicon."""

    languages: list[str]
    lexicon: pa.Array
    lexicon_features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model on ``text, lang`` rows, ignoring rows with a null value or no letters."""
    labelled_df = docs.select(col("text").cast("string"), col("lang").cast("string"))
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    text_hashes_df = save(
        labelled_df.select("lang", xxhash64("text").alias("lot")).distinct(),
        "language-lots",
    )
    doc_counts = dict(
        text_hashes_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")

    lexicon = _build_lexicon(labelled_df, settings.max_lexicon).toArrow()
    model = LanguageModel(
        languages=sorted(doc_counts),
        lexicon=lexicon["word"].combine_chunks(),
        lexicon_features=np.append(lexicon["feature"].to_numpy(), 0),
        weights=np.zeros((1 << _FEATURE_BITS, len(doc_counts)), np.float32),
        transitions=np.zeros((len(doc_counts), len(doc_counts))),
    )
    if len(doc_counts) > 1:
        _train(
            model,
            _sample_examples(labelled_df, text_hashes_df, doc_counts, settings),
            settings,
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, language, score, spans`` for each input row.

    ``language`` has the highest expected word count, and ``score`` is its expected fraction of the
    words; ties are broken alphabetically. ``spans`` groups consecutive words with the same most
    likely ``lang``, as code point offsets ``[start, end)``. Null texts and texts without letters
    are labelled ``und`` with score 0, as are all texts if the model has no languages. Duplicate
    rows are preserved, other columns are ignored, and an empty corpus returns no rows.
    """
    texts_df = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    if not model.languages:
        defaults = {"language": lit(UNDETERMINED), "score": lit(0.0)}
        return texts_df.select("doc_id").withColumns(
            defaults | {"spans": array().cast(_SPANS_TYPE)}
        )
    return map_chunks(
        texts_df,
        partial(_predict_languages, model=model),
        f"doc_id long, language string, score double, spans {_SPANS_TYPE}",
        chunk_size=8 * CHUNK_BYTES // (4 + len(model.languages)),
        similar_sizes=True,
    )


class _EncodedWords:
    """Dictionary-encoded terms that contain a letter; ``numbers`` indexes into ``distinct``."""

    def __init__(self, texts: pa.Array):
        self.tokens = split_terms(texts)
        terms = self.tokens.strings().dictionary_encode()
        self.distinct = terms.dictionary.cast(pa.string())
        has_letter = pc.match_substring_regex(self.distinct, r"\pL").take(terms.indices)
        self.places = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        self.numbers = terms.indices.to_numpy()[self.places]
        self.bounds = self.places.searchsorted(self.tokens.bounds)
        self.owners = parent_indices_from_offsets(self.bounds)


def _count_words(chunk: pa.RecordBatch) -> dict:
    words = _EncodedWords(chunk["text"])
    languages = chunk["lang"].dictionary_encode()
    language_ids = languages.indices.to_numpy().astype(np.int64)[words.owners]
    pairs, counts = np.unique(language_ids << 32 | words.numbers, return_counts=True)
    return {
        "lang": languages.dictionary.take(pairs >> 32),
        "word": words.distinct.take(pairs & 0xFFFFFFFF),
        "uses": counts,
    }


def _build_lexicon(labelled_df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` words, each with a ``feature`` hash of languages it is common in."""
    schema = "lang string, word string, uses long"
    counts_df = map_chunks(
        labelled_df, _count_words, schema, chunk_size=2 * CHUNK_BYTES
    )
    counts_df = save(
        counts_df.groupBy("lang", "word").agg(F.sum("uses").alias("uses")),
        "language-words",
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("uses").alias("total"))
    return (
        counts_df.filter(F.length("word") <= _MAX_LEXICON_WORD_LENGTH)
        .join(broadcast(totals_df), "lang")
        .orderBy((col("uses") / col("total")).desc(), "word", "lang")
        .limit(limit)
        .groupBy("word")
        .agg(xxhash64(sort_array(collect_list("lang"))).alias("feature"))
    )


def _sample_examples(
    labelled_df: DataFrame,
    text_hashes_df: DataFrame,
    doc_counts: dict[str, int],
    settings: LanguageSettings,
) -> pa.Table:
    """Sample training excerpts as ``lang, lot, words`` rows, where ``lot`` is the text hash.

    Hashes are scaled by each language's document count, so rare languages are sampled at a higher
    rate.
    """

    def extract_excerpts(chunk: pa.RecordBatch) -> dict:
        words = _EncodedWords(chunk["text"])
        lengths = np.diff(words.bounds)
        counts = np.minimum(lengths, settings.example_words)
        indices = concat_ranges(
            words.bounds[:-1] + chunk["lot"].to_numpy() % (lengths - counts + 1), counts
        )
        excerpt_words = words.distinct.take(words.numbers[indices])
        excerpt_words = pc.utf8_slice_codeunits(
            excerpt_words, 0, _MAX_LEXICON_WORD_LENGTH
        )
        excerpts = to_list_array(excerpt_words, words.owners[indices], len(chunk))
        return {"lang": chunk["lang"], "lot": chunk["lot"], "words": excerpts}

    doc_count_map = create_map(
        *(lit(value) for entry in doc_counts.items() for value in entry)
    )
    priority = F.abs(col("lot").cast("double")) * doc_count_map[col("lang")]
    sample_df = text_hashes_df.orderBy(priority, "lot", "lang").limit(
        settings.max_examples
    )
    texts_df = labelled_df.withColumn("lot", xxhash64("text")).join(
        broadcast(sample_df), ["lang", "lot"]
    )
    excerpts_df = map_chunks(
        texts_df, extract_excerpts, "lang string, lot long, words array<string>"
    )
    return (
        excerpts_df.distinct()
        .toArrow()
        .sort_by([("lot", "ascending"), ("lang", "ascending")])
    )


def _extract_features(
    words: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed feature IDs and offsets; word ``i`` uses ``offsets[i]:offsets[i+1]``."""
    delimited, _ = concatenate(pc.binary_join_element_wise("^", words, ""))
    code_points = np.frombuffer(
        delimited.decode().encode("utf-32-le"), np.uint32
    ).astype(np.int64)
    word_offsets = np.append(0, np.cumsum(pc.utf8_length(words).to_numpy() + 2))
    word_indices = parent_indices_from_offsets(word_offsets)
    is_word_start = np.diff(word_indices, prepend=-1) > 0
    remaining = word_offsets[word_indices + 1] - np.arange(len(code_points))

    # An affix is an n-gram that includes the word's start or end marker.
    ngram_masks = {length: remaining >= length for length in _NGRAM_LENGTHS}
    ngram_masks |= {
        n + 1: is_word_start & (remaining > n) | (remaining == n + 1)
        for n in _AFFIX_LENGTHS
    }
    padded = np.append(code_points, np.zeros(max(ngram_masks), np.int64))
    hashes = [
        rolling_hashes(padded, length)[: len(code_points)] for length in ngram_masks
    ]
    lexicon_indices = pc.index_in(words, model.lexicon).fill_null(-1).to_numpy()
    hashes.append(model.lexicon_features[lexicon_indices][word_indices])
    feature_mask = np.column_stack([*ngram_masks.values(), is_word_start])

    features = mix_hashes(np.column_stack(hashes)[feature_mask].view(np.uint64))
    cumulative_counts = np.append(
        0, np.cumsum(sum(ngram_masks.values()) + is_word_start)
    )
    return (features >> np.uint64(64 - _FEATURE_BITS)).view(
        np.int64
    ), cumulative_counts[word_offsets]


def _emission_scores(
    feature_ids: np.ndarray, offsets: np.ndarray, model: LanguageModel
) -> np.ndarray:
    return np.add.reduceat(model.weights.take(feature_ids, axis=0), offsets[:-1])


def _train(
    model: LanguageModel, examples: pa.Table, settings: LanguageSettings
) -> None:
    """Train the model in place with AdaGrad, maximizing the likelihood of concatenated excerpts."""
    excerpts = examples["words"].combine_chunks()
    words = excerpts.flatten()
    offsets = excerpts.offsets.to_numpy()
    language_ids = pc.index_in(examples["lang"], pa.array(model.languages)).to_numpy()
    one_hot = np.eye(len(model.languages))
    weight_grad_sq = np.full_like(model.weights, 0.1)
    transition_grad_sq = np.full_like(model.transitions, 0.1)
    rng = np.random.default_rng(settings.seed)

    for _ in range(settings.steps):
        batch_indices = rng.integers(
            len(excerpts), size=_SEQUENCES_PER_STEP * _RUNS_PER_SEQUENCE
        )
        max_lengths = np.diff(offsets)[batch_indices]
        lengths = np.minimum(
            max_lengths,
            rng.integers(settings.example_words, size=len(batch_indices)) + 1,
        )
        starts = offsets[batch_indices] + rng.integers(max_lengths - lengths + 1)
        sequence_offsets = np.append(0, np.cumsum(lengths))[::_RUNS_PER_SEQUENCE]
        targets = one_hot[np.repeat(language_ids[batch_indices], lengths)]
        same_sequence = np.diff(parent_indices_from_offsets(sequence_offsets)) == 0

        feature_ids, feature_offsets = _extract_features(
            words.take(concat_ranges(starts, lengths)), model
        )
        scores = _emission_scores(feature_ids, feature_offsets, model)
        posteriors, expected_transitions = forward_backward(
            scores, sequence_offsets, model.transitions
        )

        active_ids, inverse_indices = np.unique(feature_ids, return_inverse=True)
        errors = (targets - posteriors)[parent_indices_from_offsets(feature_offsets)]
        gradient = np.column_stack(
            [np.bincount(inverse_indices, error) for error in errors.T]
        )
        weight_grad_sq[active_ids] += gradient**2
        model.weights[active_ids] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[active_ids])
        )
        gradient = (
            targets[:-1][same_sequence].T @ targets[1:][same_sequence]
            - expected_transitions
        )
        transition_grad_sq += gradient**2
        model.transitions[:] += (
            _TRANSITION_LEARNING_RATE * gradient / np.sqrt(transition_grad_sq)
        )


def _predict_languages(chunk: pa.RecordBatch, model: LanguageModel) -> dict:
    words = _EncodedWords(chunk["text"])
    scores = _emission_scores(*_extract_features(words.distinct, model), model).take(
        words.numbers, axis=0
    )
    posteriors, _ = forward_backward(scores, words.bounds, model.transitions)
    expected_counts = np.column_stack(
        [np.bincount(words.owners, p, len(chunk)) for p in posteriors.T]
    )
    n_words = np.diff(words.bounds)
    languages = np.array([*model.languages, UNDETERMINED], object)
    return {
        "doc_id": chunk["doc_id"],
        "language": languages[np.where(n_words, expected_counts.argmax(axis=1), -1)],
        "score": np.minimum(expected_counts.max(axis=1) / np.maximum(n_words, 1), 1.0),
        "spans": _build_spans(words, posteriors.argmax(axis=1), languages),
    }


def _build_spans(
    words: _EncodedWords, labels: np.ndarray, languages: np.ndarray
) -> pa.ListArray:
    span_keys = words.owners * len(languages) + labels
    first_indices = np.flatnonzero(np.diff(span_keys, prepend=-1))
    last_indices = np.flatnonzero(np.diff(span_keys, append=-1))
    tokens = words.tokens
    doc_indices = words.owners[first_indices]
    offsets = np.stack(
        [
            tokens.starts[words.places[first_indices]],
            tokens.ends[words.places[last_indices]],
        ]
    )
    columns = pa.array(
        languages[labels[first_indices]], pa.string()
    ), *tokens.character_offsets(doc_indices, offsets)
    spans = pa.StructArray.from_arrays(columns, ["lang", "start", "end"])
    return to_list_array(spans, doc_indices, len(words.bounds) - 1)
