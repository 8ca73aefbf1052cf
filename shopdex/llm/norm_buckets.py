"""Exact top-k inner product search between term sets and sparse integer vectors, using buckets.

This follows LEMP (Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015). A bucket holds vectors of similar
norm. By the Cauchy-Schwarz inequality, a query can skip a bucket if the product of their norms is
below its threshold, the k-th best score so far. Within a bucket, a few focus coordinates are
scanned and the rest are upper-bounded, and only vectors that can still reach the threshold are
scored exactly.
"""

from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shopdex.llm.text import lengths_to_bounds, bounds_to_group_ids, concat_ranges

_QUERY_BATCH_SIZE = 256
_PROBE_BATCH_SIZE = 1 << 20
# Unscanned coordinates may contribute up to this fraction of a query's threshold.
_UNSCANNED_FRACTION = 0.25
# Loosens floating-point bounds so that rounding error never prunes a true result or a tie.
TOLERANCE_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class TermSets:
    """Queries as sparse binary vectors. ``bounds`` holds each query's offsets into ``terms``."""

    terms: np.ndarray
    bounds: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def norms(self) -> np.ndarray:
        return np.sqrt(self.sizes)

    def take(self, queries: np.ndarray) -> "TermSets":
        sizes = self.sizes[queries]
        return TermSets(
            self.terms[concat_ranges(self.bounds[queries], sizes)],
            lengths_to_bounds(sizes),
        )


@dataclass(frozen=True)
class Bucket:
    """Sparse vectors with their ids and norms. ``bounds`` holds each vector's entry offsets."""

    ids: np.ndarray
    norms: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray
    bounds: np.ndarray

    @cached_property
    def coordinates(self) -> "_Coordinates":
        """The inverted index, built lazily so that a bucket skipped by all queries costs nothing."""
        return _Coordinates(self)


class _Coordinates:
    """A bucket's inverted index, sorted by term then vector, with each term's maximum impact."""

    def __init__(self, bucket: Bucket):
        self._size = len(bucket.ids)
        keys = bucket.terms.astype(np.int64) * self._size + bounds_to_group_ids(
            bucket.bounds
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self.impacts = bucket.impacts[order]
        terms, self.vectors = np.divmod(self._keys, self._size)
        self._starts = np.flatnonzero(np.diff(terms, prepend=-1))
        self._terms, self._counts = terms[self._starts], np.diff(
            self._starts, append=len(terms)
        )
        self._peaks = np.maximum.reduceat(self.impacts, self._starts)

    def lists(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, length and maximum impact of each term's posting list."""
        idx = self._terms.searchsorted(terms).clip(max=len(self._terms) - 1)
        is_present = self._terms[idx] == terms
        return (
            self._starts[idx],
            self._counts[idx] * is_present,
            self._peaks[idx] * is_present,
        )

    def values(self, terms: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        keys = terms.astype(np.int64) * self._size + vectors
        idx = self._keys.searchsorted(keys).clip(max=len(self._keys) - 1)
        return self.impacts[idx] * (self._keys[idx] == keys)


class BucketSearch:
    """Tracks each query's top ``k`` vectors over the visited buckets, breaking ties by lowest id.

    Only scores that reach the query's initial threshold, which must be positive, are kept.
    ``pairs`` counts the query-vector pairs that were considered (``offered``), passed the norm
    bound (``in_reach``) and were scored exactly (``rescored``).
    """

    def __init__(self, queries: TermSets, thresholds: np.ndarray, k: int):
        self._queries = queries
        self._bars = thresholds.copy()
        self._k = k
        self._scores, self._ids = np.zeros((2, len(thresholds), k), np.int64)
        self.pairs = Counter()

    def visit(self, bucket: Bucket) -> None:
        upper_bounds = self._queries.norms * bucket.norms.max() * TOLERANCE_FACTOR
        query_ids = np.flatnonzero(upper_bounds >= self._bars)
        size = len(bucket.ids)
        self.pairs.update(
            offered=len(upper_bounds) * size, in_reach=len(query_ids) * size
        )
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            batch = query_ids[start : start + _QUERY_BATCH_SIZE]
            rows, vectors = self._survivors(batch, bucket)
            self.pairs.update(rescored=len(rows))
            scores = self._exact_scores(batch[rows], vectors, bucket)
            self._keep_best(batch, rows, bucket.ids[vectors], scores)

    def results(self) -> list[np.ndarray]:
        """Return the query indices, vector ids and scores of the current top-k results."""
        queries, ranks = np.nonzero(self._scores)
        return [queries, self._ids[queries, ranks], self._scores[queries, ranks]]

    def _survivors(
        self, query_ids: np.ndarray, bucket: Bucket
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs whose partial score plus a bound on the rest reaches the threshold."""
        queries = self._queries.take(query_ids)
        index = bucket.coordinates
        rows = bounds_to_group_ids(queries.bounds)
        shape = (len(query_ids), len(bucket.ids))
        starts, counts, max_impacts = index.lists(queries.terms)
        # Skip long, low-impact posting lists; the remaining ones are the focus coordinates.
        order = np.lexsort((max_impacts / np.maximum(counts, 1), rows))
        starts = starts[order]
        counts = counts[order]
        max_impacts = max_impacts[order]
        prefix_sums = lengths_to_bounds(max_impacts)
        cumulative_impacts = prefix_sums[1:] - prefix_sums[queries.bounds[rows]]
        is_skipped = (
            cumulative_impacts < _UNSCANNED_FRACTION * self._bars[query_ids][rows]
        )

        entries = concat_ranges(starts[~is_skipped], counts[~is_skipped])
        cells = (rows * shape[1])[~is_skipped].repeat(
            counts[~is_skipped]
        ) + index.vectors[entries]
        values = index.impacts[entries].astype(np.float64)
        partial_scores, squares = (
            np.bincount(cells, weights, np.prod(shape)).reshape(shape)
            for weights in (values, values**2)
        )
        self._raise_bars(query_ids, partial_scores)

        thresholds = self._bars[query_ids] / TOLERANCE_FACTOR
        skipped_bounds = np.bincount(rows, max_impacts * is_skipped, len(query_ids))
        n_skipped = np.bincount(rows, is_skipped & (counts > 0), len(query_ids))
        pairs = rows, vectors = np.nonzero(
            partial_scores >= (thresholds - skipped_bounds)[:, None]
        )
        residual_squares = (
            bucket.norms[vectors] ** 2 * TOLERANCE_FACTOR - squares[pairs]
        ).clip(min=0)
        is_candidate = (
            partial_scores[pairs] + np.sqrt(n_skipped[rows] * residual_squares)
            >= thresholds[rows]
        )
        return rows[is_candidate], vectors[is_candidate]

    def _raise_bars(self, query_ids: np.ndarray, partial_scores: np.ndarray) -> None:
        """Raise thresholds using partial scores, which are lower bounds as no entry is negative."""
        lower_bounds = np.hstack([self._scores[query_ids], partial_scores])
        kth_best = (
            np.partition(lower_bounds, -self._k, axis=1)[:, -self._k] / TOLERANCE_FACTOR
        )
        self._bars[query_ids] = np.maximum(
            self._bars[query_ids], kth_best.astype(np.int64)
        )

    def _exact_scores(
        self, query_ids: np.ndarray, vectors: np.ndarray, bucket: Bucket
    ) -> np.ndarray:
        cumulative_probes = self._queries.sizes[query_ids].cumsum()
        splits = np.flatnonzero(np.diff(cumulative_probes // _PROBE_BATCH_SIZE)) + 1
        scores = []
        for query_batch, vector_batch in zip(
            np.split(query_ids, splits), np.split(vectors, splits)
        ):
            queries = self._queries.take(query_batch)
            values = bucket.coordinates.values(
                queries.terms, vector_batch.repeat(queries.sizes)
            )
            scores.append(np.diff(lengths_to_bounds(values)[queries.bounds]))
        return np.concatenate(scores)

    def _keep_best(
        self,
        query_ids: np.ndarray,
        rows: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        meets_threshold = scores >= self._bars[query_ids][rows]
        rows = np.append(
            np.arange(len(query_ids)).repeat(self._k), rows[meets_threshold]
        )
        ids = np.append(self._ids[query_ids], ids[meets_threshold])
        scores = np.append(self._scores[query_ids], scores[meets_threshold])
        row_starts = lengths_to_bounds(np.bincount(rows))[:-1, None]
        top_k = np.lexsort((ids, -scores, rows))[row_starts + np.arange(self._k)]
        self._scores[query_ids], self._ids[query_ids] = scores[top_k], ids[top_k]
        self._bars[query_ids] = np.maximum(
            self._bars[query_ids], self._scores[query_ids, -1]
        )
