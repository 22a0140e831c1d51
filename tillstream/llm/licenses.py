"""Detect license statements using winnowed fingerprints and banded alignment.

Template fingerprints are selected by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) and
stored in an inverted index. Each hit in a document identifies a candidate template and diagonal,
and only a band around that diagonal is aligned. The corpus is scanned once, without a shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, sort_array

from tillstream.llm.alignment import MATCH_SCORE, banded_alignment
from tillstream.llm.frames import map_chunks
from tillstream.llm.license_templates import STANDARD_TEMPLATES, Template
from tillstream.llm.tokens import split_terms, rolling_hashes

# Limit the index size because every task holds a copy in memory.
MAX_TEMPLATE_CHARACTERS = 10_000_000

# Texts that share NGRAM_SIZE + WINNOW_WINDOW - 1 consecutive terms always share a fingerprint.
NGRAM_SIZE = 3
WINNOW_WINDOW = 2

_FILTER_MASK = (1 << 20) - 1
_MATCHES_TYPE = "array<struct<license: string, kind: string, coverage: double, start: int, end: int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Return ``doc_id, licenses, matches`` for each input row.

    A template matches when at least a ``min_coverage`` fraction of its terms align in order and
    each braced phrase matches contiguously. Case and punctuation are ignored. ``matches`` lists the
    ``license``, template ``kind``, ``coverage`` and code point offsets ``[start, end)``, in text
    order. Overlaps are resolved by fit score, then coverage, then template order. ``licenses``
    contains the distinct matched license names, sorted.

    Null and empty texts have no matches. Duplicate rows are preserved, other columns are ignored,
    and an empty corpus returns no rows.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates have more than {MAX_TEMPLATE_CHARACTERS} characters"
        )
    scan_chunk = partial(_scan, index=_FingerprintIndex(templates, min_coverage))
    texts_df = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return map_chunks(
        texts_df, scan_chunk, f"doc_id long, matches {_MATCHES_TYPE}"
    ).select(
        "doc_id",
        sort_array(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the sliding-window minima, taking the rightmost on ties."""
    window = min(window, len(hashes))
    reversed_windows = np.lib.stride_tricks.sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(
        np.arange(len(reversed_windows)) + window - 1 - reversed_windows.argmin(axis=1)
    )


@dataclass(frozen=True)
class _Pattern:
    """A compiled template: its term hashes, and the positions and terms of its required phrases."""

    template: Template
    terms: np.ndarray
    phrases: list[range]
    required: frozenset[int]

    @property
    def band(self) -> int:
        return 4 + len(self.terms) // 8


class _Match(NamedTuple):
    fit: int
    coverage: float
    pattern: int
    first: int
    last: int


def _compile_template(template: Template) -> _Pattern:
    tokens = split_terms(pa.array(re.split("[{}]", template.text)))
    terms = tokens.hashes()
    if len(terms) < NGRAM_SIZE:
        raise ValueError(f"A template needs {NGRAM_SIZE} words: {template.text!r}")
    phrases = [range(*bounds) for bounds in pairwise(tokens.bounds.tolist())][1::2]
    required_terms = frozenset(int(terms[pos]) for phrase in phrases for pos in phrase)
    return _Pattern(template, terms, phrases, required_terms)


class _FingerprintIndex:
    """Inverted index from fingerprints to ``(pattern_id, position)`` postings."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self.min_coverage = min_coverage
        self.patterns = [_compile_template(template) for template in templates]
        self.postings = defaultdict(list)
        self.may_have = np.zeros(_FILTER_MASK + 1, np.bool_)
        for pattern_id, pattern in enumerate(self.patterns):
            ngram_hashes = rolling_hashes(pattern.terms, NGRAM_SIZE)
            for pos in winnow(ngram_hashes, WINNOW_WINDOW).tolist():
                self.postings[int(ngram_hashes[pos])].append((pattern_id, pos))
                self.may_have[ngram_hashes[pos] & _FILTER_MASK] = True

    def hits(self, terms: np.ndarray) -> list[tuple[int, int]]:
        """Return the position and fingerprint of each n-gram found in the index."""
        ngram_hashes = rolling_hashes(terms, NGRAM_SIZE)
        positions = np.flatnonzero(self.may_have[ngram_hashes & _FILTER_MASK])
        return [
            hit
            for hit in zip(positions.tolist(), ngram_hashes[positions].tolist())
            if hit[1] in self.postings
        ]

    def matches(
        self, terms: np.ndarray, hits: list[tuple[int, int]]
    ) -> Iterator[_Match]:
        """Yield matches, aligning each pattern once per group of nearby candidate diagonals."""
        candidates = {
            (pattern_id, pos - offset)
            for pos, fingerprint in hits
            for pattern_id, offset in self.postings[fingerprint]
        }
        last_covered = (-1, 0)
        for pattern_id, diagonal in sorted(candidates):
            if (pattern_id, diagonal) > last_covered:
                last_covered = (
                    pattern_id,
                    diagonal + self.patterns[pattern_id].band // 4,
                )
                if match := self._align(terms, pattern_id, diagonal):
                    yield match

    def _align(
        self, terms: np.ndarray, pattern_id: int, diagonal: int
    ) -> _Match | None:
        pattern = self.patterns[pattern_id]
        length, band = len(pattern.terms), pattern.band
        band_terms = terms[max(diagonal - band, 0) : diagonal + length + band]
        if not pattern.required.issubset(band_terms.tolist()):
            return None
        score, alignment = banded_alignment(pattern.terms, terms, diagonal, band)

        def is_contiguous(phrase: range) -> bool:
            shifts = {
                alignment[pos] - pos if pos in alignment else None for pos in phrase
            }
            return len(shifts) <= 1 and None not in shifts

        if len(alignment) / length < self.min_coverage or not all(
            map(is_contiguous, pattern.phrases)
        ):
            return None
        # Penalize unmatched terms so an incidental word match cannot favour a longer template.
        fit = score - MATCH_SCORE * (length - len(alignment))
        return _Match(
            fit,
            len(alignment) / length,
            pattern_id,
            min(alignment.values()),
            max(alignment.values()),
        )


def _resolve_overlaps(matches: Iterator[_Match]) -> list[_Match]:
    selected_matches, covered_positions = [], set()
    for match in sorted(
        matches, key=lambda m: (-m.fit, -m.coverage, m.pattern, m.first)
    ):
        if covered_positions.isdisjoint(span := range(match.first, match.last + 1)):
            covered_positions.update(span)
            selected_matches.append(match)
    return sorted(selected_matches, key=lambda match: match.first)


def _scan(chunk: pa.RecordBatch, index: _FingerprintIndex) -> dict:
    tokens = split_terms(chunk["text"])
    terms = tokens.hashes()
    doc_indices = tokens.owners()
    match_records, offsets = [], []
    for doc_index, hits in groupby(
        index.hits(terms), key=lambda hit: doc_indices[hit[0]]
    ):
        start, end = tokens.bounds[doc_index : doc_index + 2].tolist()
        doc_hits = [
            (pos - start, fingerprint)
            for pos, fingerprint in hits
            if pos + NGRAM_SIZE <= end
        ]
        for match in _resolve_overlaps(index.matches(terms[start:end], doc_hits)):
            template = index.patterns[match.pattern].template
            match_records.append((template.license, template.kind, match.coverage))
            offsets.append(
                (
                    doc_index,
                    tokens.starts[start + match.first],
                    tokens.ends[start + match.last],
                )
            )

    offsets = np.array(offsets, np.int64).reshape(-1, 3).T
    spans = tokens.character_offsets(offsets[0], offsets[1:]).T.tolist()
    matches = [[] for _ in range(len(chunk))]
    for doc_index, match, span in zip(offsets[0], match_records, spans):
        matches[doc_index].append((*match, *span))
    return {"doc_id": chunk["doc_id"], "matches": matches}
