"""Test periodic run detection against a brute-force search over all periods and offsets."""

import random
import re
from hashlib import sha256
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopdex.llm import queries
from shopdex.llm.periodic_runs import RunFinder, collapse_runs, find_periodic_runs
from shopdex.llm.text import TextBatch
from tests.llm.support import (
    DOCS_SCHEMA,
    keeps_clashing_columns,
    random_text,
    sql_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples


def split(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force_runs(words, min_words=6, min_repeats=4):
    """Return (start, length, period) for each run, keeping the smallest period per span."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = word_ids[period:] == word_ids[:-period]
        start = 0
        if matches.sum() < (min_repeats - 1) * period:
            continue
        for is_match, group in groupby(matches.tolist()):
            count = len(list(group))
            if is_match and count + period >= max(min_words, min_repeats * period):
                period_by_span.setdefault((start, count + period), period)
            start += count
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def remove_repeated_words(words, runs):
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return [word for n, word in enumerate(words) if n not in dropped]


def summary(doc_id, words):
    runs = brute_force_runs(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    texts = "".join("%d,%d,%d\n" % run for run in runs), " ".join(
        remove_repeated_words(words, runs)
    )
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *[sha256(text.encode()).hexdigest() for text in texts],
    )


def find_runs(symbols, finder=RunFinder()):
    return list(zip(*finder.runs(np.array(symbols, np.int64)).tolist()))


def test_all_short_binary_sequences_match_brute_force():
    for length in range(12):
        for symbols in product((0, 1), repeat=length):
            assert find_runs(symbols) == brute_force_runs(symbols)


def generate_nested_repeats(rng, depth):
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 3))
    unit = generate_nested_repeats(rng, depth - 1) + generate_nested_repeats(
        rng, rng.randrange(depth)
    )
    return (unit * 7)[: rng.randint(1, 6 * len(unit))]


@pytest.mark.parametrize(("min_words", "min_repeats"), [(6, 4), (1, 4), (20, 5)])
def test_nested_repeats_match_brute_force(min_words, min_repeats):
    rng, periods = random.Random(1), set()
    for _ in range(300):
        symbols = generate_nested_repeats(rng, 3)
        expected = brute_force_runs(symbols, min_words, min_repeats)
        assert find_runs(symbols, RunFinder(min_words, min_repeats)) == expected
        periods |= {period for *_, period in expected}
    assert len(periods) > 30 and max(periods) > 64


@pytest.mark.parametrize("period", [2, 3, 4, 5, 31, 32, 33, 1025])
def test_run_requires_four_full_periods(period):
    symbols = list(range(period)) * 4
    assert find_runs(symbols) == [(0, 4 * period, period)] and not find_runs(
        symbols[:-1]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a a a ", "a\n ", "a\t", "A ", "é😀 ", "a\xa0"]))
    )
)
def test_texts_in_a_batch_are_processed_independently(fragments):
    texts = list(map("".join, fragments))
    for text, result in zip(
        texts, RunFinder().assess(TextBatch(texts)).to_pylist(), strict=True
    ):
        words = split(text)
        runs = brute_force_runs(words)
        remaining_words = remove_repeated_words(words, brute_force_runs(words))
        assert [
            (run["start"], run["length"], run["period"]) for run in result["runs"]
        ] == runs
        assert split(result["collapsed"] or text) == remaining_words
        assert (result["n_words"], result["n_dropped"]) == (
            len(words),
            len(words) - len(remaining_words),
        )
        for run in result["runs"]:
            run_words = split(text[run["char_start"] : run["char_end"]])
            assert run_words == words[run["start"] :][: run["length"]]


def test_sample_documents(spark, tiny_dir):
    rows = sql_rows(tiny_dir, "SELECT doc_id, text FROM documents")
    expected = [summary(doc_id, split(text)) for doc_id, text in rows]
    assert_same_rows(collect_tuples(queries.document_runs(spark, tiny_dir)), expected)


def test_edge_cases(spark):
    unit = random_text(30_001, seed=1)
    collapsed = {
        None: None,
        "": "",
        " \n": " \n",
        "Go:\n ha ha ha ha ha\tha  end\n": "Go:\n ha  end\n",
        "ha ha ha ha ha Ha": "ha ha ha ha ha Ha",
        " ".join([unit] * 5): unit,
        "x " * 200_000: "x ",
    }
    rows = [*enumerate(collapsed), *enumerate(collapsed), (None, "no id")]
    docs = with_conflicting_columns(table(spark, DOCS_SCHEMA, rows))
    actual = collect_dicts(
        collapse_runs(docs.selectExpr("*", "1 AS runs", "2 AS found"))
    )
    expected = [(doc_id, collapsed.get(text, text)) for doc_id, text in rows]
    assert_same_rows([(row["doc_id"], row["text"]) for row in actual], expected)
    assert all(keeps_clashing_columns(row) and row["found"] == 2 for row in actual)
    long_runs_df = docs.where("doc_id = 5").select(F.inline(find_periodic_runs("text")))
    assert (
        collect_tuples(long_runs_df) == [(0, 150_005, 30_001, 0, 5 * len(unit) + 4)] * 2
    )
    assert collapse_runs(docs.limit(0)).isEmpty()


def test_summary_reports_first_run_when_lengths_tie(spark):
    rows = [(1, "a b " * 4 + "c " * 8), (2, None), (3, "\tone\r\n two ")]
    expected = [summary(doc_id, split(text)) for doc_id, text in rows]
    assert_same_rows(
        collect_tuples(queries.summarize_runs(table(spark, DOCS_SCHEMA, rows))),
        expected,
    )
    assert expected[0][1:6] == (2, 0, 8, 2, 4000)


def test_rejects_min_repeats_below_four():
    with pytest.raises(ValueError, match="at least 4"):
        RunFinder(min_repeats=3)
