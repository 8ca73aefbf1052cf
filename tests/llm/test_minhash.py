"""Test MinHash near-duplicate detection against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from shopdex.llm import queries
from shopdex.llm.components import star_components
from shopdex.llm.minhash import MinHash, drop_near_duplicates, cluster_near_duplicates
from shopdex.llm.text import TextBatch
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
from tests.support import assert_same_rows, collect_dicts, settings, collect_tuples


def reference_shingles(text):
    tokens = re.findall(rb"\S+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def reference_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_clusters(rows):
    shingles = {doc_id: reference_shingles(text) for doc_id, text in rows}
    pairs = combinations(shingles.items(), 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if x and 100 * len(x & y) >= 75 * len(x | y)
    ]
    return [
        (a, len(shingles[a]), b, a == b, 1)
        for a, b in reference_components(shingles, edges).items()
    ]


def apply_random_edits(original, num_edits, rng):
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = rng.choice(["the", "of", str(rng.random())])
    return " ".join(edited[: len(edited) - rng.choice([0, 0, 0, 9, 20])])


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = sql_rows(sample_dir, queries.NEAR_DUPLICATES_SQL)
    assert_same_rows(
        collect_tuples(queries.near_duplicates(spark, sample_dir)), expected
    )
    assert sum(not is_kept for *_, is_kept in expected) > 50


@pytest.mark.parametrize("block_size", [3, 24, 256])
def test_skewed_buckets_match_brute_force_for_any_block_size(spark, block_size):
    rng = random.Random(5)
    original = words(90, seed=1)
    footer = random_text(40, seed=2)
    variants = [
        apply_random_edits(original, rng.randint(1, 5), rng) for _ in range(140)
    ]
    boilerplate = [
        f"{random_text(rng.randint(5, 14), seed=100 + n)} {footer}" for n in range(50)
    ]
    sliding_windows = [
        " ".join(words(400, seed=3)[8 * n : 8 * n + 80]) for n in range(30)
    ]
    texts = variants + boilerplate + sliding_windows + [variants[0]] * 40
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    with settings(spark, NO_BROADCAST_SETTINGS):
        actual_df = cluster_near_duplicates(
            table(spark, DOCS_SCHEMA, rows), block_size=block_size
        )
    assert_same_rows(collect_tuples(actual_df), brute_force_clusters(rows))


def test_edge_cases_and_similarity_threshold_boundary(spark):
    long_doc = words(200_000, seed=1)
    base = words(44, seed=2)
    texts = [
        *(None, None, "", " \t\n\x0b\x0c\r"),
        *("One two", "oNE\ttwo\n", "one\u00a0two", "two one", "É", "é", "a", "a\0"),
        *("x x x x x", "x x x x x x x", "x x x x"),
        *(" ".join(base), " ".join(base[:34]), " ".join(base[11:])),
        *(
            " ".join(long_doc),
            " ".join(long_doc[:170_000]),
            " ".join(long_doc[:100_000] + words(100_000, 3)),
        ),
    ]
    rows = list(enumerate(texts))
    actual = collect_tuples(
        cluster_near_duplicates(
            with_conflicting_columns(table(spark, DOCS_SCHEMA, rows))
        )
    )
    assert_same_rows(actual, brute_force_clusters(rows))
    assert sorted(doc_id for doc_id, _, _, is_kept, _ in actual if not is_kept) == [
        5,
        13,
        16,
        19,
    ]


def test_deduplication_keeps_one_row_per_cluster_and_rows_with_null_ids(spark):
    text_a = random_text(30, seed=1)
    text_b = random_text(30, seed=2)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (3, text_b),
        (None, text_b),
        (None, text_b),
        (4, None),
    ]
    deduplicated = collect_dicts(
        drop_near_duplicates(with_conflicting_columns(table(spark, DOCS_SCHEMA, rows)))
    )
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in deduplicated], rows[1:2] + rows[3:]
    )
    assert all(map(keeps_clashing_columns, deduplicated))


def test_empty_table(spark):
    assert drop_near_duplicates(table(spark, DOCS_SCHEMA, [])).isEmpty()


def test_signature_agreement_matches_binomial_mean_and_std():
    minhash, agreement = MinHash(), []
    for seed in range(300):
        base = words(44, seed)
        shingles = minhash.shingle_sets(
            TextBatch([" ".join(base), " ".join(base[:34])])
        )
        agreement.append(np.equal(*minhash.signatures(shingles)).mean())
    assert np.mean(agreement) == pytest.approx(0.75, abs=0.006)
    assert np.std(agreement) == pytest.approx((0.75 * 0.25 / 240) ** 0.5, rel=0.15)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = (
        list(zip(path, path[1:])) + [(999, n) for n in range(300, 400)] + [(1000, 1000)]
    )
    edges += [(rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(160)]
    component_ids = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    actual_df = star_components(
        table(spark, "a long, b long", [*edges, *edges[:9], (7, None)])
    )
    assert_same_rows(
        collect_tuples(actual_df), [(a, b) for a, b in component_ids.items() if a != b]
    )


def test_polynomial_hash_collisions_do_not_share_shingles():
    # The Thue-Morse word and its complement collide under a polynomial hash.
    pair = [
        "".join(letters[n.bit_count() % 2] for n in range(2048))
        for letters in ("ab", "ba")
    ]
    assert not MinHash().are_linked(*MinHash().shingle_sets(TextBatch(pair)))
