"""Tokenize batches of texts with a ``tokenizers`` vocabulary file."""

import json
import os
from collections.abc import Sequence
from functools import cache
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from shopdex.llm.text import lengths_to_bounds, concat_ranges
from shopdex.llm.word_memory import WORD_BATCH_SIZE, WordCache

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenizer pattern for plain words. They contain no whitespace runs, so
# that rule is omitted: its lookahead would force a much slower, backtracking regex engine.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
)
# A space or newline, then a short word in scripts that split the same in every Unicode version.
_PLAIN_WORD_PATTERN = r"^[ \n][!-~\x{a1}-\x{52f}\x{2010}-\x{2027}]{1,64}$"
# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_SPACE_LEAD_BYTE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_ASCII_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


def tokenizer_path(path: str | None = None) -> str:
    """Return ``path`` if given, otherwise the default tokenizer file in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Produces the same token ids as ``tokenizers`` with ``add_special_tokens=False``.

    For plain byte-level BPE it is several times faster: merges never cross the start of a word, so
    ids are cached per word and only cache misses are encoded, using ``tiktoken`` with the same
    vocabulary.

    With ``specials_as_text``, special token strings are encoded as ordinary text.
    """

    def __init__(self, path: str, specials_as_text: bool):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.tokenizer.encode_special_tokens = specials_as_text
        config = json.loads(self.tokenizer.to_str())
        self.added_tokens = [token["content"] for token in config["added_tokens"]]
        self._ranks = _to_tiktoken_encoding(config)
        self._memory = WordCache()

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the bounds of each text within it."""
        if self._ranks is None:
            ids, counts = self._encode_each(texts)
            return ids, lengths_to_bounds(counts)
        words, word_bounds = self._words(texts)
        starts, counts = self._recall_or_encode(words)
        split_points = range(WORD_BATCH_SIZE, len(words), WORD_BATCH_SIZE)
        batches = zip(np.split(starts, split_points), np.split(counts, split_points))
        id_batches = [self._memory.ids.take(concat_ranges(*batch)) for batch in batches]
        return np.concatenate(id_batches), lengths_to_bounds(counts)[word_bounds]

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _encode_each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, np.fromiter(map(len, encodings), np.int64)

    def _words(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, returning the words and the bounds of each text among them.

        Texts are split before each space or newline that starts a word. Trailing punctuation is
        split off too, so a word has the same cache key anywhere in a sentence. A text containing an
        added token is not split, since such tokens change the pre-tokenization.
        """
        text_array = pa.array(texts, pa.large_string())
        _, offsets, buffer = text_array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        data = np.frombuffer(buffer, np.uint8, offsets[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary[spaces] = ~_IS_SPACE_LEAD_BYTE.take(data.take(spaces + 1))
        word_ends = spaces[spaces.searchsorted(2) :] - 1
        punct_positions = word_ends[_IS_PUNCTUATION.take(data.take(word_ends))]
        is_boundary[punct_positions] = _IS_ASCII_LETTER.take(
            data.take(punct_positions - 1)
        )
        for i, text in enumerate(texts):
            if any(token in text for token in self.added_tokens):
                is_boundary[offsets[i] : offsets[i + 1]] = False
        # Trailing whitespace never starts a word, regardless of how the next text begins.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            text_array.type,
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), buffer],
        )
        return words, word_offsets.searchsorted(offsets)

    def _recall_or_encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache offset and token count, encoding and caching any misses."""
        starts, counts = self._memory.find(words)
        misses = np.flatnonzero(counts == 0)
        new_words = words.take(misses).dictionary_encode()
        ids, new_starts, new_counts = self._encode_words(new_words.dictionary)
        base_offset = self._memory.add(
            new_words.dictionary, ids, new_starts, new_counts
        )
        indices = new_words.indices.to_numpy()
        starts[misses], counts[misses] = (
            base_offset + new_starts[indices],
            new_counts[indices],
        )
        return starts, counts

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, and each word's start offset and token count."""
        encoding, token_byte_lengths = self._ranks
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for token in self.added_tokens:
            is_plain &= ~pc.match_substring(words, token).to_numpy(zero_copy_only=False)
        plain_words = words.filter(is_plain)
        byte_bounds = lengths_to_bounds(pc.binary_length(plain_words))
        ids = encoding.encode_to_numpy(
            bytes(plain_words.buffers()[2])[: byte_bounds[-1]].decode()
        )
        token_bounds = lengths_to_bounds(token_byte_lengths[ids]).searchsorted(
            byte_bounds
        )
        fallback_ids, fallback_counts = self._encode_each(
            words.filter(~is_plain).to_pylist()
        )

        starts, counts = np.empty((2, len(words)), np.int64)
        starts[is_plain], counts[is_plain] = token_bounds[:-1], np.diff(token_bounds)
        starts[~is_plain], counts[~is_plain] = (
            len(ids) + lengths_to_bounds(fallback_counts)[:-1],
            fallback_counts,
        )
        return np.append(ids, fallback_ids), starts, counts


@cache
def load_encoder(path: str, specials_as_text: bool = False) -> Encoder:
    """Load an encoder, cached per process. The file must exist at ``path`` on every node."""
    return Encoder(path, specials_as_text)


def _to_tiktoken_encoding(config: dict) -> tuple[tiktoken.Encoding, np.ndarray] | None:
    """Convert a tokenizer config to a ``tiktoken`` encoding and each token's length in bytes.

    Returns ``None`` unless the tokenizer is plain byte-level BPE whose ids are its merge ranks.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
        or any(
            model[key]
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    ):
        return None
    # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(0x100) if byte not in printable]
    byte_decoder = {byte: byte for byte in printable} | dict(
        enumerate(non_printable, 0x100)
    )

    tokens = [*map(chr, byte_decoder), *map("".join, model["merges"])]
    if [model["vocab"].get(token) for token in tokens] != list(range(len(tokens))):
        return None
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for rank, token in enumerate(tokens)
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding, np.array([len(token) for token in tokens])
