"""Test BM25 top-k search against brute-force scoring of every item-document pair."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopdex.llm import queries
from shopdex.llm.norm_buckets import Bucket, BucketSearch, TermSets
from shopdex.llm.ranked_search import Bm25, rank_documents
from shopdex.llm.text import lengths_to_bounds
from tests.llm.support import (
    DOCS_SCHEMA,
    random_text,
    sql_rows,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_tuples

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_rankings(docs, items, k, k1_tenths=20, b=50):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    doc_term_freqs = [
        (n, Counter(tokenize(text)))
        for n, text in docs
        if n is not None and tokenize(text)
    ]
    num_docs = len(doc_term_freqs)
    total_terms = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(tokenize(text) if item_id is not None else ())

    def score(query_terms, tf):
        length_norm = k1_tenths * (100 - b + b * tf.total() * num_docs // total_terms)
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + length_norm))
            for term in query_terms & tf.keys()
        )

    for item_id, query_terms in terms_by_item.items():
        top_k = sorted(
            (-score(query_terms, tf), doc_id) for doc_id, tf in doc_term_freqs
        )[:k]
        yield from (
            (item_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_k, 1)
            if neg_score
        )


def search_and_verify(vectors, query_mask, k):
    """Search dense rows in descending norm order and assert the top k match the full matrix product."""
    norms = np.linalg.norm(vectors, axis=1)
    term_sets = TermSets(
        np.nonzero(query_mask)[1], lengths_to_bounds(query_mask.sum(axis=1))
    )
    search = BucketSearch(term_sets, np.ones(len(query_mask), np.int64), k)
    for ids in np.array_split(np.argsort(-norms)[: np.count_nonzero(norms)], 20):
        rows = vectors[ids]
        csr_arrays = (
            np.nonzero(rows)[1],
            rows[rows > 0],
            lengths_to_bounds((rows > 0).sum(axis=1)),
        )
        search.visit(Bucket(ids, norms[ids], *csr_arrays))
    scores = query_mask @ vectors.T
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    expected = [
        (n, i, scores[n, i])
        for n, doc_ids in enumerate(top_k)
        for i in doc_ids
        if scores[n, i]
    ]
    assert list(zip(*search.results())) == expected
    return search.pairs


@pytest.mark.parametrize(("greatest", "k"), [(1, 7), (3, 1), (10**10, 20), (5, 900)])
def test_bucket_search_returns_exact_top_k_including_ties(greatest, k):
    rng = np.random.default_rng(k)
    zipf_weights = 1 / np.arange(1, 61)
    vectors = rng.integers(1, greatest + 1, (800, 60)) * (
        rng.random((800, 60)) < 0.8 * zipf_weights
    )
    search_and_verify(vectors, rng.random((300, 60)) < 2 * zipf_weights, k)


def test_norm_and_coordinate_bounds_prune_most_candidates():
    rng = np.random.default_rng(1)
    scales = rng.lognormal(10, 1.2, (4000, 1))
    vectors = (scales * rng.random((4000, 40)) * (rng.random((4000, 40)) < 0.3)).astype(
        np.int64
    )
    pair_counts = search_and_verify(vectors, rng.random((50, 40)) < 0.3, k=5)
    assert pair_counts["in_reach"] < 0.2 * pair_counts["offered"]
    assert pair_counts["rescored"] < 0.1 * pair_counts["in_reach"]


def test_sample_benchmark_matches_reference_sql(spark, sample_dir):
    expected = sql_rows(sample_dir, queries.BENCHMARK_RANKINGS_SQL)
    actual_df = queries.benchmark_rankings(spark, sample_dir)
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(collect_tuples(actual_df), expected)
    assert len(expected) > 1000


def test_multiple_item_blocks_with_custom_bm25_params_and_duplicate_documents(spark):
    rng = random.Random(1)
    vocabulary = words(300, seed=1)

    def generate_text(max_words):
        zipf_weights = [1 / (n + 1) for n in range(300)]
        return " ".join(
            rng.choices(vocabulary, zipf_weights, k=rng.randint(1, max_words))
        )

    duplicate_text = generate_text(30)
    docs = [
        (n, generate_text(80) if n % 3 else duplicate_text)
        for n in rng.sample(range(-1500, 1500), 3000)
    ]
    items = [(n, generate_text(12)) for n in range(30)] + [(-5, duplicate_text)]
    tables = table(spark, DOCS_SCHEMA, docs), table(spark, ITEMS_SCHEMA, items)
    actual_df = rank_documents(*tables, k=9, bm25=Bm25(12, 75), block_bytes=3000)
    assert_same_rows(
        collect_tuples(actual_df), brute_force_rankings(docs, items, 9, 12, 75)
    )


def test_edge_cases(spark):
    long_text = random_text(200_000, seed=1)
    texts = [
        None,
        "",
        "?!",
        "Fern_MOSS\0fern",
        "É é\xa0x 😀",
        f"{long_text} last9",
        "same",
        "same",
    ]
    docs = [*enumerate(texts), (7, "same"), (None, "fern")]
    items = [
        *enumerate(
            [None, "", "FERN fern", "É", "é", "last9", long_text, "same", "none9"]
        )
    ]
    items += [(7, "same 😀"), (None, "fern")]
    tables = [
        with_conflicting_columns(table(spark, *args))
        for args in ((DOCS_SCHEMA, docs), (ITEMS_SCHEMA, items))
    ]
    tables = [
        df.selectExpr("*", "1 AS terms", "2 AS score", "3 AS block") for df in tables
    ]
    expected = list(brute_force_rankings(docs, items, 3))
    assert {item_id for item_id, *_ in expected} == {2, 3, 5, 6, 7}
    assert_same_rows(collect_tuples(rank_documents(*tables, k=3)), expected)


def test_empty_tables_and_zero_idf_term_return_no_results(spark):
    docs = table(spark, DOCS_SCHEMA, [(n, "fern") for n in range(600)])
    items = table(spark, ITEMS_SCHEMA, [(1, "fern")])
    for tables in ((docs, items), (docs.limit(0), items), (docs, items.limit(0))):
        assert rank_documents(*tables, k=3).isEmpty()
