"""Test benchmark decontamination against a brute-force greedy string tiling reference."""

import random
import re

import numpy as np
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from shopdex.llm import queries
from shopdex.llm.decontamination import drop_contaminated, mark_contamination
from shopdex.llm.tiling import greedy_tiles
from tests.llm.support import (
    DOCS_SCHEMA,
    NO_BROADCAST_SETTINGS,
    keeps_clashing_columns,
    random_text,
    sql_rows,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import collect_dicts, settings, collect_tuples

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_tiles(item, document, min_length):
    item, document, tiles = list(item), list(document), []

    def match_length(i, j):
        pairs = enumerate(zip([*item[i:], None], [*document[j:], None]))
        return next(n for n, (a, b) in pairs if a is None or a != b)

    while item and document:
        matches = (
            (i, j, match_length(i, j))
            for i in range(len(item))
            for j in range(len(document))
        )
        i, j, size = max(matches, key=lambda match: match[2])
        if size < min_length:
            break
        tiles.append((i, j, size))
        item[i : i + size] = document[j : j + size] = [None] * size
    return tiles


@hypothesis_settings(deadline=None, database=None, max_examples=200)
@given(*[st.lists(st.integers(1, 3), max_size=25)] * 2, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, document, min_length):
    actual = greedy_tiles(
        np.array(item, np.uint64), np.array(document, np.uint64), min_length
    )
    assert actual == brute_force_tiles(item, document, min_length)


def test_finds_all_pairs_when_all_seeds_are_frequent(spark):
    rng = random.Random(1)
    items, docs = (
        [
            (n, " ".join(rng.choices("abc", k=rng.randint(3, max_words))))
            for n in range(count)
        ]
        for count, max_words in ((12, 24), (40, 30))
    )
    expected = {}
    for doc_id, text in docs:
        matches = []
        for item_id, item in items:
            size = len(item.split())
            covered = sum(
                n for *_, n in brute_force_tiles(item.split(), text.split(), 4)
            )
            if covered >= min(size, max(8, size / 2)):
                matches.append((covered / size, -item_id))
        coverage, item_id = max(matches, default=(0.0, None))
        expected[doc_id] = (len(matches), item_id and -item_id, coverage)
    with settings(spark, NO_BROADCAST_SETTINGS):
        marked = collect_dicts(
            mark_contamination(
                table(spark, DOCS_SCHEMA, docs), table(spark, ITEMS_SCHEMA, items)
            )
        )
    assert {
        r["doc_id"]: (r["n_items"], r["item_id"], r["coverage"]) for r in marked
    } == expected
    assert 5 < sum(row["contaminated"] for row in marked) < 35


def test_reordered_passages_and_edge_cases(spark):
    item = words(30, seed=1)
    first, second, third = (" ".join(item[n : n + 10]) for n in (0, 10, 20))
    comma_separated = first.replace(" ", ", ")
    reordered = f"😀 {third.upper()}! {random_text(9, 2)} {comma_separated}\n{random_text(3, 3)} {second}"
    docs = [
        (1, reordered),
        (1, reordered),
        (None, f"{random_text(200_000, 4)} {first} {second}"),
        (3, f"{first} {first} {first}"),
        (4, " ".join(reversed(item))),
        (5, None),
        (6, ""),
        (7, "yes"),
    ]
    items = [(9, " ".join(item))] * 2 + [
        (8, " ".join(item)),
        (1, None),
        (None, ""),
        (2, "yes"),
    ]
    docs = with_conflicting_columns(table(spark, DOCS_SCHEMA, docs))
    items = table(spark, ITEMS_SCHEMA, items)
    marked = collect_dicts(mark_contamination(docs, items))
    assert len(marked) == 8 and all(map(keeps_clashing_columns, marked))
    contaminated = {row["doc_id"]: row for row in marked if row["contaminated"]}
    assert {
        k: (r["n_items"], r["item_id"], r["coverage"]) for k, r in contaminated.items()
    } == {
        1: (2, 8, 1.0),
        None: (2, 8, 2 / 3),
    }
    for tile in contaminated[1]["tiles"]:
        tile_words = re.findall(
            "[a-z]+", reordered[tile["start"] : tile["end"]].lower()
        )
        assert tile_words == item[tile["item_word"] :][: tile["words"]]
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert sorted(row["doc_id"] for row in collect_dicts(clean_df)) == [3, 4, 5, 6, 7]


def test_empty_tables(spark):
    rows = [(1, random_text(20, seed=1))]
    assert (
        collect_tuples(
            drop_contaminated(
                table(spark, DOCS_SCHEMA, rows), table(spark, ITEMS_SCHEMA, [])
            )
        )
        == rows
    )
    assert mark_contamination(
        table(spark, DOCS_SCHEMA, []), table(spark, ITEMS_SCHEMA, rows)
    ).isEmpty()


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, sample_dir
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text)
        for (text,) in sql_rows(sample_dir, "SELECT text FROM benchmark")
    ]
    docs = sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    expected_ids = {
        n for n, text in docs if any(map(normalize(text).__contains__, items))
    }
    marked = collect_dicts(queries.benchmark_contamination(spark, sample_dir))
    assert (
        {row["doc_id"] for row in marked if row["contaminated"]}
        == expected_ids
        != set()
    )
