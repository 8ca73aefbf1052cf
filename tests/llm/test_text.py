"""Tests for the vectorized helpers, compared with plain Python results."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shopdex.llm.optimize import minimize
from shopdex.llm.text import TextBatch, ngrams, iter_text_batches
from tests.llm.support import words


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbé1 \n-😀", max_size=20), max_size=5))
def test_word_hashes_match_iff_words_are_equal_ignoring_case(strings):
    batch = TextBatch(strings)
    spans = batch.words()
    actual = [batch.joined[start:end] for start, end in zip(spans.starts, spans.ends)]
    expected = [
        "".join(c if c.isalnum() else " " for c in text).split() for text in strings
    ]
    assert actual == [word for text_words in expected for word in text_words]
    assert np.diff(spans.bounds).tolist() == list(map(len, expected))
    lowercased = [word.lower() for word in actual]
    hashes = spans.hashes(batch.letters).tolist()
    assert len(set(lowercased)) == len(set(hashes)) == len(set(zip(lowercased, hashes)))


def test_word_hashes_are_position_independent():
    batch = TextBatch([" ".join(words(7, seed=1) * 10_000)])
    hashes = batch.words().hashes(batch.letters)
    assert (hashes.reshape(-1, 7) == hashes[:7]).all()


def test_ngrams_do_not_cross_group_boundaries():
    spans = ngrams(np.array([0, 4, 4, 6]), 3, keep_short=True)
    assert list(zip(spans.starts, spans.ends)) == [(0, 3), (1, 4), (4, 6)]
    assert ngrams(np.array([0, 4, 4, 6]), 3).bounds.tolist() == [0, 2, 2, 2]


def test_batches_keep_texts_whole_and_replace_invalid_utf8():
    # The last value is deliberately invalid UTF-8.
    column = pa.array([b"ab", None, b"x" * 50, b"", b"a\xffb"]).view(pa.string())
    batches = list(iter_text_batches(column, size=10))
    assert [row_slice for row_slice, _ in batches] == [slice(0, 3), slice(3, 5)]
    assert [s for _, batch in batches for s in batch.strings] == [
        "ab",
        "",
        "x" * 50,
        "",
        "a\ufffdb",
    ]


def test_minimize_solves_ill_conditioned_quadratic():
    scales = np.array([1.0, 30.0, 900.0])
    target = np.array([3.0, -2.0, 0.5])
    solution = minimize(
        lambda x: (scales @ (x - target) ** 2, 2 * scales * (x - target)), np.zeros(3)
    )
    assert np.allclose(solution, target, atol=1e-3)
