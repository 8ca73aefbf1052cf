"""A fixed-size cache of token ids per word, with batched lookups and inserts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Process words in batches small enough for their arrays to fit in the CPU cache.
WORD_BATCH_SIZE = 1 << 14

# A key is the word's bytes padded with 0xFF, which never occurs in valid UTF-8.
_KEY_BYTES = 16
_KEY_PADDING_MASKS = np.triu(
    np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)
).view(np.uint64)
_ENTRY_DTYPE = np.dtype(
    [("head", "u8"), ("tail", "u8"), ("start", "i8"), ("count", "i8")]
)


class WordCache:
    """A direct-mapped cache from recently added words to their token id ranges in ``ids``.

    Each word hashes to one slot and evicts any previous entry. The slot stores the full key, so a
    collision can cause a miss but never a false hit. Words longer than 16 bytes are not cached.
    Words must be passed as Arrow ``large_string`` arrays without nulls.
    """

    def __init__(self, slot_bits: int = 19, max_ids: int = 1 << 22):
        self._shift = 64 - slot_bits
        self._max_ids = max_ids
        self._entries = np.zeros(1 << slot_bits, _ENTRY_DTYPE)
        self.ids = self._room = np.empty(0, np.uint32)

    def find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and count of each word's ids. A cache miss has count 0.

        The cache is cleared first if it holds more than ``max_ids`` ids.
        """
        if len(self.ids) > self._max_ids:
            self._entries["count"], self.ids = 0, self._room[:0]
        starts, counts = np.empty((2, len(words)), np.int64)
        for batch, keys, is_cacheable in _iter_key_batches(words):
            entries = self._entries.take(self._slots(keys))
            is_hit = (
                is_cacheable
                & (entries["head"] == keys[:, 0])
                & (entries["tail"] == keys[:, 1])
            )
            starts[batch], counts[batch] = entries["start"], entries["count"] * is_hit
        return starts, counts

    def add(
        self, words: pa.Array, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> int:
        """Append ``ids``, cache each word's range within them, and return their base offset."""
        base_offset = len(self.ids)
        end = len(self.ids) + len(ids)
        if end > len(self._room):
            self._room = np.empty(end + min(end, self._max_ids // 4), np.uint32)
            self._room[:base_offset] = self.ids
        self._room[base_offset:end], self.ids = ids, self._room[:end]
        # View entries as raw bytes so they are copied whole rather than field by field.
        slots = self._entries.view(f"V{_ENTRY_DTYPE.itemsize}")
        for batch, keys, is_cacheable in _iter_key_batches(words):
            entries = np.column_stack(
                [keys.view(np.int64), base_offset + starts[batch], counts[batch]]
            )
            slots.put(
                self._slots(keys)[is_cacheable],
                entries.view(slots.dtype).compress(is_cacheable),
            )
        return base_offset

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[:, 0] * 0x9E3779B97F4A7C15 + keys[:, 1] * 0xBF58476D1CE4E5B9
        return (hashes >> self._shift).view(np.int64)


def _iter_key_batches(
    words: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each batch's slice of ``words``, its keys, and a mask of words that fit in a key."""
    if not len(words):
        return
    _, offsets, buffer = words.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(words) + 1, 8 * words.offset)
    data = np.pad(np.frombuffer(buffer, np.uint8, offsets[-1]), (0, _KEY_BYTES))
    windows = np.ndarray(offsets[-1] + 1, f"V{_KEY_BYTES}", data, strides=1)
    for start in range(0, len(words), WORD_BATCH_SIZE):
        bounds = offsets[start : start + WORD_BATCH_SIZE + 1]
        keys = windows[bounds[:-1]].view(np.uint64).reshape(-1, 2)
        lengths = np.diff(bounds)
        keys |= _KEY_PADDING_MASKS.take(lengths, axis=0, mode="clip")
        yield slice(start, start + WORD_BATCH_SIZE), keys, lengths <= _KEY_BYTES
