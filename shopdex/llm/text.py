"""Vectorized tokenization and hashing of text batches backed by NumPy arrays."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target batch size, small enough for the working arrays to stay in the CPU cache.
TEXT_BATCH_BYTES = 1 << 18

_HASH_BASE = 0x9E3779B97F4A7C15
_RANGE_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Spans:
    """Sorted index ranges into an array. Text ``i`` has spans ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each span belongs to."""
        return bounds_to_group_ids(self.bounds)

    def hashes(self, values: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit Karp-Rabin hash of the values in each span."""
        hashes = np.empty(len(self), np.uint64)
        for batch_start in range(0, len(self), _RANGE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _RANGE_BATCH_SIZE)
            offset = self.starts[batch_start]
            starts = self.starts[batch] - offset
            ends = self.ends[batch] - offset
            size = int(ends[-1])
            powers, inverses = _hash_powers(size.bit_length())
            prefix_sums = np.empty(size + 1, np.uint64)
            prefix_sums[0], prefix_sums[1:] = 0, values[offset : offset + size]
            prefix_sums *= powers[: size + 1]
            prefix_sums.cumsum(out=prefix_sums)
            span_sums = prefix_sums.take(ends) - prefix_sums.take(starts)
            lengths = (ends - starts).view(np.uint64)
            hashes[batch] = mix64(span_sums * inverses.take(starts) + lengths)
        return hashes

    def numbered(self, values: np.ndarray) -> pa.DictionaryArray:
        """Dictionary-encode the bytes of each span, so that identical spans share an index."""
        offsets = (
            np.append(np.column_stack([self.starts, self.ends]), len(values))
            * values.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return spans_and_gaps.take(
            np.arange(0, len(spans_and_gaps), 2)
        ).dictionary_encode()


class TextBatch:
    """A batch of texts stored as one code point array, with a newline after each text."""

    def __init__(self, strings: Sequence[str]):
        self.strings = strings
        self.joined = "\n".join([*strings, ""])
        self.points = to_code_points(self.joined)
        self.bounds = lengths_to_bounds([len(string) + 1 for string in strings])

    def __len__(self) -> int:
        return len(self.strings)

    @cached_property
    def letters(self) -> np.ndarray:
        """Lowercased code points, with 0 for anything other than letters, marks and digits."""
        return _letter_table().take(self.points)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of true values in ``mask``, which must be false at newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return Spans(starts, ends, starts.searchsorted(self.bounds))

    def words(self, joiners: str = "") -> Spans:
        """Return alphanumeric word spans, merging those separated by one ``joiners`` character."""
        is_word_char = self.letters != 0
        if joiners:
            gaps = 1 + np.flatnonzero(
                is_word_char[:-2] & ~is_word_char[1:-1] & is_word_char[2:]
            )
            is_word_char[gaps] = np.isin(self.points[gaps], to_code_points(joiners))
        return self.runs(is_word_char)

    def spaced_words(self) -> Spans:
        """Return the spans of tokens delimited by ASCII whitespace."""
        points = self.points
        return self.runs(
            (points != ord(" ")) & ((points < ord("\t")) | (points > ord("\r")))
        )

    def line_ends(self) -> np.ndarray:
        return np.flatnonzero(self.points == ord("\n"))


def iter_text_batches(
    column: pa.Array, size: int = TEXT_BATCH_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Yield consecutive batches of about ``size`` bytes, never splitting a text across batches."""
    byte_lengths = pc.binary_length(column).fill_null(0).to_numpy() + 1
    batch_starts = np.flatnonzero(
        np.diff(lengths_to_bounds(byte_lengths)[:-1] // size, prepend=-1)
    )
    for start, end in pairwise([*batch_starts.tolist(), len(column)]):
        yield slice(start, end), TextBatch(to_strings(column[start:end]))


def to_strings(column: pa.Array) -> list[str]:
    """Decode a column, mapping nulls to empty strings and invalid UTF-8 to U+FFFD."""
    encoded = column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [(value or b"").decode(errors="replace") for value in encoded]


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def ngrams(bounds: np.ndarray, size: int, keep_short: bool = False) -> Spans:
    """Return the spans of all n-grams of ``size`` items within each group defined by ``bounds``.

    With ``keep_short``, a non-empty group shorter than ``size`` yields one span covering the group.
    """
    lengths = np.diff(bounds)
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, int(keep_short)))
    starts = concat_ranges(bounds[:-1], counts)
    return Spans(
        starts,
        starts + np.minimum(lengths, size).repeat(counts),
        lengths_to_bounds(counts),
    )


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert group lengths to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each item, given the group offsets."""
    return np.arange(len(bounds) - 1).repeat(np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    indices = (starts + lengths - lengths.cumsum(dtype=np.int64)).repeat(lengths)
    indices += np.arange(len(indices))
    return indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@cache
def _hash_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``2 ** bits`` powers of the hash base and its inverse, modulo 2 ** 64."""
    factors = np.array(
        [[_HASH_BASE], [pow(_HASH_BASE, -1, 1 << 64)]], np.uint64
    ).repeat(1 << bits, axis=1)
    factors[:, 0] = 1
    powers, inverses = factors.cumprod(axis=1, out=factors)
    return powers, inverses


@cache
def _letter_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table = np.where(np.strings.isalnum(code_points.view("U1")), code_points, 0)
    # Cased letters and combining marks are in the first two Unicode planes.
    for char in map(chr, range(0x20000)):
        if unicodedata.category(char) in ("Lu", "Lt", "Mn", "Mc"):
            table[ord(char)] = ord(char.lower()[0])
    return table
