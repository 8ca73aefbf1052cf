"""Tests for the batch encoder, using the tokenizers library as the reference."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopdex.llm.tokens import load_encoder, tokenizer_path
from shopdex.llm.word_memory import WordCache
from tests.llm.support import sql_rows

FRAGMENTS = [
    *" \n\t\r\u00a0\u2003\u3000\x85\x1c'.é1😀漢",
    "  ",
    "'s",
    "The",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


def assert_same_ids(encoder, texts):
    ids, offsets = encoder.encode(texts)
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        e.ids for e in expected
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXTS), st.booleans())
def test_arbitrary_texts_match_reference(texts, specials_as_text):
    assert_same_ids(load_encoder(tokenizer_path(), specials_as_text), texts)


def test_trailing_whitespace_and_standalone_special_token():
    assert_same_ids(load_encoder(tokenizer_path()), ["a\n\n", "The", " <|endoftext|>"])


def test_punctuation_after_words_and_at_text_boundaries():
    texts = [
        "a",
        ". b",
        "it's. Then, no!\n\nYes?  so;\t x.. y 1. é, z:",
        " a.",
        " b",
        "a. ",
    ]
    assert_same_ids(load_encoder(tokenizer_path()), texts)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.sampled_from([1, 7, 15, 16]), st.text("a\0é", max_size=2))
        )
    )
)
def test_cache_never_returns_wrong_ids_under_eviction(batches):
    cache = WordCache(slot_bits=2, max_ids=8)
    id_by_word = {}
    for batch in batches:
        words = ["a" * length + suffix for length, suffix in batch]
        ids = np.array(
            [id_by_word.setdefault(word, len(id_by_word)) for word in words], np.uint32
        )
        column = pa.array(["skipped", *words], pa.large_string())[1:]
        starts, counts = cache.find(column)
        assert cache.ids[starts[counts > 0]].tolist() == ids[counts > 0].tolist()
        cache.add(column, ids, np.arange(len(ids)), np.ones(len(ids), np.int64))


def test_cache_stores_words_up_to_sixteen_bytes():
    cache = WordCache()
    words = pa.array(["a", "b" * 16, "b" * 17], pa.large_string())
    cache.add(
        words, np.arange(6, dtype=np.uint32), np.array([0, 1, 3]), np.array([1, 2, 3])
    )
    assert cache.find(words)[1].tolist() == [1, 2, 0]


def test_cache_inserts_rarely_reallocate_id_buffer():
    cache, reallocations = WordCache(), 0
    for token_id in range(200):
        previous_ids = cache.ids
        word = pa.array([str(token_id)], pa.large_string())
        cache.add(word, np.array([token_id], np.uint32), np.array([0]), np.array([1]))
        reallocations += not np.shares_memory(previous_ids, cache.ids)
    assert cache.ids.tolist() == list(range(200)) and reallocations < 10


def test_low_code_points_and_long_runs_match_reference():
    texts = [f"a {c}a {c}1 {c}! 1{c}{c} '{c}\n{c}'s" for c in map(chr, range(0x2100))]
    assert_same_ids(
        load_encoder(tokenizer_path()), [*texts, " " * 200_000, "x " + "ab" * 100_000]
    )


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_sample_documents_match_reference(tiny_dir, file):
    encoder = load_encoder(os.path.join(os.path.dirname(tokenizer_path()), file))
    assert_same_ids(
        encoder, [text for (text,) in sql_rows(tiny_dir, "SELECT text FROM documents")]
    )
