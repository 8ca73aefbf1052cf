"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from shopdex.llm.text import Spans, lengths_to_bounds


class Tile(NamedTuple):
    item_start: int
    document_start: int
    length: int


class _TokenSequence:
    """A sequence of token hashes, with a mask marking the tokens already covered by tiles."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.taken = np.zeros(len(values), bool)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and rolling hash of every window of ``length`` unmarked tokens."""
        marked_prefix_sums = lengths_to_bounds(self.taken)
        starts = np.flatnonzero(
            marked_prefix_sums[length:] == marked_prefix_sums[:-length]
        )
        return starts, Spans(
            starts, starts + length, lengths_to_bounds([len(starts)])
        ).hashes(self.values)


def greedy_tiles(item: np.ndarray, document: np.ndarray, min_length: int) -> list[Tile]:
    """Repeatedly tile the longest match of unmarked tokens until none reaches ``min_length``.

    Tiles never overlap in either sequence and may appear in any order. Ties on length are broken
    by the earliest position in the item, then the earliest position in the document.
    """
    sequences = (_TokenSequence(item), _TokenSequence(document))
    tiles = []
    length = min(len(item), len(document))
    while (
        length := _longest_match_length(*sequences, min_length, length)
    ) >= min_length:
        tiles += _mark_matches(*sequences, length)
        length = min(length - 1, int(np.sum(~sequences[0].taken)))
    return tiles


def _longest_match_length(
    item: _TokenSequence, document: _TokenSequence, min_length: int, max_length: int
) -> int:
    """Binary search for the longest match length in range, or ``min_length - 1`` if none exists."""

    def has_no_match(length: int) -> bool:
        return not np.isin(
            item.free_windows(length)[1], document.free_windows(length)[1]
        ).any()

    return (
        min_length
        - 1
        + bisect_left(range(min_length, max_length + 1), True, key=has_no_match)
    )


def _mark_matches(
    item: _TokenSequence, document: _TokenSequence, length: int
) -> list[Tile]:
    (item_starts, item_hashes), (doc_starts, doc_hashes) = item.free_windows(
        length
    ), document.free_windows(length)
    has_match = np.isin(item_hashes, doc_hashes)
    tiles = []
    for item_start, window_hash in zip(
        item_starts[has_match].tolist(), item_hashes[has_match]
    ):
        item_window = slice(item_start, item_start + length)
        if item.taken[item_window].any():
            continue
        for doc_start in doc_starts[doc_hashes == window_hash]:
            doc_window = slice(doc_start, doc_start + length)
            is_unmarked = not document.taken[doc_window].any()
            if is_unmarked and np.array_equal(
                item.values[item_window], document.values[doc_window]
            ):
                item.taken[item_window] = document.taken[doc_window] = True
                tiles.append(Tile(item_start, int(doc_start), length))
                break
    return tiles
