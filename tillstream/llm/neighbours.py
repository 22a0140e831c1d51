"""Exact cosine nearest-neighbour search with a block-max inverted index (Ding and Suel, 2011)."""

import math
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

from tillstream.llm.tokens import concat_ranges

BLOCK_SIZE = 128

# Similarities are rounded to this many digits so that summation order never affects tie-breaking.
_ROUNDING_DIGITS = 9

_DENSE_TERMS = 512
_QUERY_BATCH_SIZE = 256
_POSTINGS_PER_ROW = 8

# Clustering only affects how much of a search can be pruned, not its results.
_NUM_CLUSTERS = 32
_CLUSTERING_TERMS = 512
_CLUSTERING_STEPS = 5

# Sparse vector: ascending term ids and their positive, L2-normalized weights.
Vector = tuple[np.ndarray, np.ndarray]


class BlockMaxIndex:
    """Inverted index that splits posting lists into blocks and stores each block's maximum weight.

    The maxima give an upper bound on the cosine similarity of any vector in a block. A search visits
    blocks in descending order of their bounds and stops at the first that cannot improve the result.
    """

    def __init__(
        self, vectors: Sequence[Vector], n_terms: int, block_size: int = BLOCK_SIZE
    ):
        self.block_size = block_size
        self.n_blocks = len(vectors) // block_size + 1
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(terms) for terms, _ in vectors]
        )
        terms = np.concatenate(
            [np.empty(0, np.int64), *(terms for terms, _ in vectors)]
        )
        weights = np.concatenate([np.empty(0), *(weights for _, weights in vectors)])

        term_block_ids = terms * self.n_blocks + vector_ids // block_size
        order = np.argsort(term_block_ids, kind="stable")
        self.places = (vector_ids[order] % block_size).astype(np.int16)
        self.weights = weights[order]
        self.offsets = term_block_ids[order].searchsorted(
            np.arange(n_terms * self.n_blocks + 1)
        )
        self.maxima = np.zeros((n_terms, self.n_blocks))
        np.maximum.at(self.maxima.reshape(-1), term_block_ids, weights)

    def search(self, query: Vector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and cosine similarities of the ``k`` nearest vectors that share a query term.

        Ties are broken by ascending vector id.
        """
        terms, weights = query
        upper_bounds = weights @ self.maxima[terms]
        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        for block in np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]:
            if (
                len(top_ids) == k
                and upper_bounds[block] + 10.0**-_ROUNDING_DIGITS < top_scores[-1]
            ):
                break
            scores = self._score_block(query, block)
            matches = np.flatnonzero(scores)
            top_ids = np.append(top_ids, matches + block * self.block_size)
            top_scores = np.append(top_scores, scores[matches])
            top_k = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_k]
            top_scores = top_scores[top_k]
        return top_ids, top_scores

    def _score_block(self, query: Vector, block: int) -> np.ndarray:
        terms, weights = query
        term_block_ids = terms * self.n_blocks + block
        counts = self.offsets[term_block_ids + 1] - self.offsets[term_block_ids]
        postings = concat_ranges(self.offsets[term_block_ids], counts)
        products = self.weights[postings] * np.repeat(weights, counts)
        return np.bincount(self.places[postings], products).round(_ROUNDING_DIGITS)


class ScanIndex:
    """Index for vectors with so many terms that block-max pruning is ineffective.

    Vectors are clustered by the terms they contain. Each cluster stores its most frequent terms in
    a dense matrix, and the remaining terms go in posting lists that are scanned in full. A query is
    multiplied, in the dtype of the weights, only with clusters that could contain a neighbour. All
    vectors within rounding error of the top ``k`` are then rescored in full precision.
    """

    def __init__(
        self, terms: np.ndarray, weights: np.ndarray, sizes: np.ndarray, n_terms: int
    ):
        """Index vectors of the given ``sizes``, concatenated in ``terms`` and ``weights``."""
        self.size = len(sizes)
        self.precision = weights.dtype
        spans = pairwise([0, *np.cumsum(sizes)])
        vectors = [(terms[start:end], weights[start:end]) for start, end in spans]
        labels = _assign_clusters(vectors, n_terms)
        # A vector's internal id is its position in this ordering.
        self.order = np.argsort(labels, kind="stable")
        self.edges = np.append(
            np.unique(labels[self.order], return_index=True)[1], self.size
        )
        vectors = [vectors[vector_id] for vector_id in self.order]

        self.clusters = []
        sparse_counts = np.zeros(n_terms, np.int32)
        for start, end in pairwise(self.edges):
            counts = _count_terms(vectors[start:end], n_terms)
            # Longer vectors share more terms. The mean width is at most _DENSE_TERMS.
            width = _DENSE_TERMS * math.sqrt(
                counts.sum() / (end - start) / max(sizes.mean(), 1)
            )
            top_terms = _most_frequent_terms(counts, int(width))
            self.clusters.append(_Cluster(slice(start, end), top_terms, self.precision))
            counts[top_terms] = 0
            sparse_counts += counts
        self.postings = _Postings(sparse_counts, self.size, self.precision)
        self._fill(vectors, n_terms)

        dense_terms = [
            np.empty(0, np.int64),
            *(cluster.terms for cluster in self.clusters),
        ]
        self.places = _term_positions(np.unique(np.concatenate(dense_terms)), n_terms)
        self.columns = [
            self.places[cluster.terms].astype(np.intp) for cluster in self.clusters
        ]
        self.n_columns = self.places.max(initial=-1) + 1
        # Upper bound on the float32 error of a dot product over the dense terms of two unit vectors.
        self.error = max(_DENSE_TERMS, *map(len, dense_terms)) * float(
            np.finfo(np.float32).eps
        )

    def search(
        self, queries: Sequence[Vector], k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the same result as :meth:`BlockMaxIndex.search` for each query."""
        n_batches = math.ceil(len(queries) / _QUERY_BATCH_SIZE)
        for start, end in pairwise(
            np.linspace(0, len(queries), n_batches + 1, dtype=int)
        ):
            yield from self._search_batch(queries[start:end], k)

    def _fill(self, vectors: Sequence[Vector], n_terms: int) -> None:
        # Insert one vector at a time, since sorting all postings takes several times their memory.
        for cluster in self.clusters:
            positions = _term_positions(cluster.terms, n_terms)
            for row, (terms, weights) in enumerate(vectors[cluster.span]):
                columns = positions.take(terms)
                is_sparse = columns < 0
                cluster.matrix[row].put(columns[~is_sparse], weights[~is_sparse])
                self.postings.add(
                    cluster.span.start + row, terms[is_sparse], weights[is_sparse]
                )

    def _search_batch(
        self, queries: Sequence[Vector], k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sparse_scores = np.empty((len(queries), self.size))
        # Terms that are not dense in any cluster map to the extra last column, which is never read.
        dense_queries = np.zeros((len(queries), self.n_columns + 1))
        for row, (terms, weights) in enumerate(queries):
            sparse_scores[row] = self.postings.sums(terms, weights)
            dense_queries[row, self.places[terms]] = weights
        estimates = sparse_scores.astype(self.precision)
        thresholds = self._add_dense_terms(
            estimates, dense_queries.astype(self.precision), k
        )
        for row, threshold in enumerate(thresholds):
            candidates = np.flatnonzero(estimates[row] > threshold)
            candidates = candidates[
                estimates[row, candidates] > self._floor(estimates[row, candidates], k)
            ]
            scores = self._cosines(candidates, dense_queries[row], sparse_scores[row])
            top_k = np.lexsort((self.order[candidates], -scores))[
                : min(k, np.count_nonzero(scores))
            ]
            yield self.order[candidates[top_k]], scores[top_k]

    def _add_dense_terms(
        self, estimates: np.ndarray, dense_queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Add dense scores in place for unpruned clusters and return each query's score threshold."""
        thresholds = np.zeros(len(estimates), self.precision)
        upper_bounds = np.empty((len(self.clusters), len(estimates)))
        squared_weights = np.square(dense_queries.T, order="C")
        for cluster, columns, bound in zip(self.clusters, self.columns, upper_bounds):
            # By Cauchy-Schwarz, the dense terms add at most the product of the two dense norms.
            max_scores = np.outer(
                np.sqrt(squared_weights[columns].sum(axis=0)), cluster.lengths
            )
            max_scores += estimates[:, cluster.span]
            bound[:] = max_scores.max(axis=1)
        # Score each query's highest-bound cluster first to set the threshold for pruning the rest.
        is_top_cluster = upper_bounds == upper_bounds.max(axis=0, initial=0)
        for is_first_pass in (True, False):
            should_score = (is_top_cluster == is_first_pass) & (
                upper_bounds > thresholds
            )
            for cluster, columns, rows in zip(
                self.clusters, self.columns, should_score
            ):
                if rows.any():
                    scores = cluster.products(dense_queries[rows].take(columns, axis=1))
                    scores += estimates[rows, cluster.span]
                    estimates[rows, cluster.span] = scores
                    if is_first_pass:
                        thresholds[rows] = np.maximum(
                            thresholds[rows], self._floor(scores, k)
                        )
        return thresholds

    def _floor(self, estimates: np.ndarray, k: int) -> np.ndarray | int:
        """Return the threshold an estimate must exceed to be a top-``k`` candidate."""
        if estimates.shape[-1] <= k:
            return 0
        return np.partition(estimates, -k)[..., -k] - 2 * self.error

    def _cosines(
        self, candidates: np.ndarray, dense_query: np.ndarray, sparse_scores: np.ndarray
    ) -> np.ndarray:
        """Compute full-precision cosine similarities for candidate ids given in ascending order."""
        scores = sparse_scores[candidates]
        spans = pairwise(candidates.searchsorted(self.edges).tolist())
        for cluster, columns, (start, end) in zip(self.clusters, self.columns, spans):
            if start < end:
                dense_rows = cluster.matrix[candidates[start:end] - cluster.span.start]
                scores[start:end] += dense_rows @ dense_query[columns]
        return scores.round(_ROUNDING_DIGITS)


class _Cluster:
    """Dense weight matrix for a ``span`` of similar vectors over their most frequent ``terms``."""

    def __init__(self, span: slice, terms: np.ndarray, dtype: np.dtype):
        self.span, self.terms = span, terms
        self.matrix = np.zeros((span.stop - span.start, len(terms)), dtype)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The L2 norm of each row."""
        return np.sqrt(np.einsum("ij,ij->i", self.matrix, self.matrix))

    def products(self, queries: np.ndarray) -> np.ndarray:
        """Return the dot product of each query with each vector over the cluster's dense terms."""
        return queries @ self.matrix.T


class _Postings:
    """Per-term posting lists of vector ids and weights, preallocated for ``counts`` entries.

    Each list is stored as short fixed-width rows, with the last row padded with zero weights,
    because NumPy fetches such a row about as fast as a single value.
    """

    def __init__(self, counts: np.ndarray, size: int, dtype: np.dtype):
        self.size = size
        self.rows = (counts + _POSTINGS_PER_ROW - 1) // _POSTINGS_PER_ROW
        self.starts = np.cumsum(self.rows) - self.rows
        self.filled = np.zeros_like(counts)
        self.numbers = np.zeros(
            (self.rows.sum(), _POSTINGS_PER_ROW), np.min_scalar_type(size)
        )
        self.weights = np.zeros(self.numbers.shape, dtype)

    def add(self, vector_id: int, terms: np.ndarray, weights: np.ndarray) -> None:
        """Append a vector to the posting lists of the given terms."""
        write_offsets = self.filled.take(terms)
        postings = self.starts.take(terms) * _POSTINGS_PER_ROW + write_offsets
        self.numbers.put(postings, vector_id)
        self.weights.put(postings, weights)
        self.filled.put(terms, write_offsets + 1)

    def sums(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the posting lists' contribution to a query's cosine similarity with each vector."""
        counts = self.rows[terms]
        rows = concat_ranges(self.starts[terms], counts)
        products = np.repeat(weights, counts * _POSTINGS_PER_ROW)
        products *= self.weights.take(rows, axis=0).ravel()
        return np.bincount(self.numbers.take(rows, axis=0).ravel(), products, self.size)


def _assign_clusters(vectors: Sequence[Vector], n_terms: int) -> np.ndarray:
    """Return each vector's cluster label, using k-means on the presence of the most frequent terms."""
    if not vectors:
        return np.empty(0, np.int64)
    positions = _term_positions(
        _most_frequent_terms(_count_terms(vectors, n_terms), _CLUSTERING_TERMS), n_terms
    )
    points = np.zeros((len(vectors), _CLUSTERING_TERMS), np.float32)
    for point, (terms, _) in zip(points, vectors):
        columns = positions.take(terms)
        point[columns[columns >= 0]] = 1
    centroids = points[:: len(points) // _NUM_CLUSTERS + 1]
    for _ in range(_CLUSTERING_STEPS):
        labels = np.argmin(
            (centroids**2).sum(axis=1) - 2 * (points @ centroids.T), axis=1
        )
        membership = (labels == np.unique(labels)[:, None]).astype(np.float32)
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return labels


def _count_terms(vectors: Sequence[Vector], n_terms: int) -> np.ndarray:
    counts = np.zeros(n_terms, np.int32)
    for terms, _ in vectors:
        np.add.at(counts, terms, np.int32(1))
    return counts


def _most_frequent_terms(counts: np.ndarray, limit: int) -> np.ndarray:
    present_terms = np.flatnonzero(counts)
    return np.sort(
        present_terms[np.argsort(-counts[present_terms], kind="stable")[:limit]]
    )


def _term_positions(terms: np.ndarray, n_terms: int) -> np.ndarray:
    """Return a lookup array mapping each term id to its position in ``terms``, or -1 if absent."""
    positions = np.full(n_terms, -1, np.int32)
    positions[terms] = np.arange(len(terms))
    return positions
