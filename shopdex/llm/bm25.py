"""Term frequency counting and BM25 weighting."""

from dataclasses import dataclass

import numpy as np

from shopdex.llm.text import lengths_to_bounds, bounds_to_group_ids

_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
_TERM_ID_BITS = 40


def factorize_terms(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of 63-bit term hashes, and each input's index into them."""
    # np.sort is several times faster than np.argsort, so pack the indices into the low bits.
    index_mask = (1 << len(terms).bit_length()) - 1
    order = np.sort(terms & ~index_mask | np.arange(len(terms))) & index_mask
    deltas = np.diff(terms.take(order))
    if (deltas < 0).any():
        order = order.take(np.argsort(terms.take(order), kind="stable"))
        deltas = np.diff(terms.take(order))
    is_first = np.ones(len(terms), bool)
    term_ids = np.empty(len(terms), np.int64)
    is_first[1:] = deltas > 0
    term_ids[order] = is_first.cumsum() - 1
    return terms.take(order.compress(is_first)), term_ids


@dataclass(frozen=True)
class Bags:
    """Bag-of-words representation: each document's distinct terms and their frequencies."""

    terms: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, bounds: np.ndarray) -> "Bags":
        """Build bags from a flat array of word hashes and each document's offsets into it."""
        vocabulary, term_ids = factorize_terms((hashes >> 1).view(np.int64))
        keys = np.sort(bounds_to_group_ids(bounds) << _TERM_ID_BITS | term_ids)
        run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        terms = vocabulary[keys[run_starts] & (1 << _TERM_ID_BITS) - 1]
        return cls(
            terms,
            np.diff(run_starts, append=len(keys)),
            run_starts.searchsorted(bounds),
        )

    @classmethod
    def concatenate(cls, parts: list["Bags"]) -> "Bags":
        terms, counts, sizes = zip(
            *[(p.terms, p.counts, np.diff(p.bounds)) for p in parts]
        )
        return cls(
            np.concatenate(terms),
            np.concatenate(counts),
            lengths_to_bounds(np.concatenate(sizes)),
        )


@dataclass(frozen=True)
class CorpusStatistics:
    """Total document and word counts for the corpus."""

    documents: int
    words: int

    def impacts(
        self, doc_freqs: np.ndarray, term_freqs: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Return each term's contribution to its document's BM25 score, in thousandths.

        ``doc_freqs`` counts the documents containing each term, ``term_freqs`` counts its
        occurrences in the scored document, and ``doc_lengths`` is measured in words.
        """
        idf = np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_lengths = doc_lengths * (self.documents / max(self.words, 1))
        length_norm = _SATURATION * (
            1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * relative_lengths
        )
        return np.rint(
            1000 * idf * term_freqs * (_SATURATION + 1) / (term_freqs + length_norm)
        )
