"""Test token block partitioning and BM25 term factorization for sequence packing."""

import math
import random
import zlib
from collections import Counter, defaultdict, namedtuple

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopdex.llm import queries
from shopdex.llm.bm25 import factorize_terms
from shopdex.llm.token_blocks import BLOCKS_PER_TASK, TokenBlocks
from shopdex.llm.tokens import tokenizer_path
from shopdex.sources.workspace import materialize
from tests.llm.support import DOCS_SCHEMA, random_text, table, words
from tests.support import settings, collect_tuples

Hit = namedtuple("Hit", "seed score copies")


def token_ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def group_contiguous_pieces(pieces, key, offset_col):
    """Group pieces by key in offset order, asserting that each group is contiguous from 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        group = groups[piece[key]]
        assert piece[offset_col] == (
            group[-1][offset_col] + group[-1]["length"] if group else 0
        )
        group.append(piece)
    return groups


def unpack_token_ids(rows):
    return np.frombuffer(b"".join(row["ids"] for row in rows), "<u4").tolist()


def encoded(spark, texts, block_chars=2000):
    """Encode texts as token blocks, using one partition so that positions follow input order."""
    docs = table(spark, DOCS_SCHEMA, list(enumerate(texts))).coalesce(1)
    return TokenBlocks.encode(docs, tokenizer_path(), 1, block_chars)


def test_partition_count_scales_with_corpus_size(spark):
    blocks = encoded(spark, [random_text(20, n) for n in range(600)], block_chars=500)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        partition_ids_df = (
            blocks.by_block(blocks.table).count().select(F.spark_partition_id())
        )
        blocks_per_partition = Counter(collect_tuples(partition_ids_df))
    assert len(blocks_per_partition) == math.ceil(blocks.count / BLOCKS_PER_TASK) > 3
    assert max(blocks_per_partition.values()) < 1.5 * BLOCKS_PER_TASK


@pytest.mark.parametrize("size", [0, 1, 5000])
@pytest.mark.parametrize("bits", [4, 20, 63])
def test_factorize_terms_matches_numpy_unique_even_if_only_low_bits_differ(size, bits):
    rng = np.random.default_rng(bits)
    terms = rng.choice(rng.integers(1 << bits, size=900), size)
    for actual, expected in zip(
        factorize_terms(terms), np.unique(terms, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()
