"""Tests for top-k search, using brute-force scoring of all pairs as the reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopdex.llm import queries, top_k
from shopdex.llm.cover_tree import CoverTree, DualTreeSearch
from shopdex.llm.top_k import quantize_embedding, top_inner_products
from tests.llm.support import sql_rows, table, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(query_rows, data_rows, k):
    expected = []
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in data_rows
            if n != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return expected


def make_clustered_vectors(count, seed):
    centres = np.random.default_rng(0).integers(-100, 100, (30, 8))
    rng = np.random.default_rng(seed)
    return centres[rng.integers(30, size=count)] + rng.integers(-2, 3, (count, 8))


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(
        collect_tuples(result_df), sql_rows(sample_dir, queries.NEAREST_EMBEDDINGS_SQL)
    )


def test_cover_tree_nesting_covering_and_separation_invariants():
    points = make_clustered_vectors(1500, seed=1)
    tree = CoverTree(points, leaf_size=8)
    for node, (centre, radius) in enumerate(zip(tree.centres, tree.radii)):
        node_points = points[tree.members(np.array([node]))]
        children = tree.children(np.array([node]))
        assert np.linalg.norm(node_points - centre, axis=1).max() == pytest.approx(
            radius
        )
        if len(children):
            centres = tree.centres[children]
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert (centres[0] == centre).all() and len(tree.members(children)) == len(
                node_points
            )
            assert distances[distances > 0].min() >= tree.radii[children].max() - 1e-9


@pytest.mark.parametrize("kind", [np.float64, np.int64])
def test_pruning_skips_most_pairs_and_keeps_results_exact(kind):
    data = make_clustered_vectors(40_000, seed=1).astype(kind)
    query_vectors = make_clustered_vectors(600, seed=2).astype(kind)
    search = DualTreeSearch(
        CoverTree(query_vectors, 8),
        CoverTree(data, 32),
        5,
        np.full(len(query_vectors), -1),
    )
    for query, neighbours in zip(query_vectors[::5], search.found[::5]):
        assert (np.argsort(-data @ query, kind="stable")[:5] == neighbours).all()
    assert search.scored_pairs < 0.2 * len(data) * len(query_vectors)


def test_ties_and_heavily_duplicated_vector_across_blocks(spark):
    vectors = (
        np.random.default_rng(1).integers(-1, 2, (900, 3)).tolist() + [[1, 1, 1]] * 450
    )
    rows = list(zip(np.random.default_rng(2).permutation(1350).tolist(), vectors))
    query_df = table(spark, VECTORS_SCHEMA, rows[::3])
    data_df = table(spark, VECTORS_SCHEMA, rows)
    result_df = top_inner_products(query_df, data_df, k=4, block_size=400)
    assert_same_rows(collect_tuples(result_df), brute_force_top_k(rows[::3], rows, 4))


def test_edge_case_vectors(spark):
    valid_rows = [(-1, [3, 4]), (2, [1]), (3, []), (4, [0, 0, 0])]
    valid_rows += [(5, [2**31 + 1, 1]), (6, [2**31 + 3])]
    invalid_rows = [
        (None, [9, 9]),
        (7, None),
        (8, [9, None]),
        (9, [2**40]),
        (2, [1]),
        (2, [5]),
    ]
    df = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, valid_rows + invalid_rows)
    )
    assert_same_rows(
        collect_tuples(top_inner_products(df, df, k=9)),
        brute_force_top_k(valid_rows, valid_rows, 9),
    )
    single_row_df = df.where("vec_id = 3")
    empty_df = df.limit(0)
    for query_df, data_df in [
        (single_row_df, single_row_df),
        (empty_df, df),
        (df, empty_df),
    ]:
        assert top_inner_products(query_df, data_df, k=2).isEmpty()


def test_searches_raw_and_quantized_float_embeddings(spark):
    vectors = [
        [0.5, -0.001],
        [1.0, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [None, 1.0],
        None,
    ]
    df = table(spark, "vec_id long, embedding array<double>", list(enumerate(vectors)))
    assert collect_tuples(top_inner_products(df.where("vec_id = 0"), df, k=3)) == [
        (0, 1, 1, 0.499)
    ]
    quantized_df = df.withColumn(
        "embedding", quantize_embedding(F.col("embedding"), 256)
    )
    assert collect_tuples(
        top_inner_products(quantized_df.where("vec_id = 0"), quantized_df, 3)
    ) == [(0, 1, 1, 127 * 256)]


def test_prunes_most_partitions_on_clustered_data(spark, monkeypatch):
    rng = np.random.default_rng(5)
    search_calls = []
    original_search = top_k._search
    centres = rng.normal(scale=100, size=(24, 32))
    vectors = (
        centres[np.arange(32_768) % 24] + rng.normal(size=(32_768, 32)) * 5
    ).astype(int)

    def search_spy(query_df, partitions, *args):
        search_calls.append((query_df.count(), partitions.sizes.count()))
        return original_search(query_df, partitions, *args)

    monkeypatch.setattr(top_k, "_search", search_spy)
    data_df = table(
        spark, "vec_id long, embedding array<long>", list(enumerate(vectors))
    )
    result = top_inner_products(data_df.where("vec_id < 200"), data_df, k=5).toArrow()
    scores = vectors[:200] @ vectors.T
    np.fill_diagonal(scores, scores.min() - 1)
    expected = np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    sorted_result = result.sort_by([("query_id", "ascending"), ("rank", "ascending")])
    assert sorted_result["vec_id"].to_pylist() == expected
    assert sum(count for count, _ in search_calls) < 0.1 * 200 * search_calls[0][1]
