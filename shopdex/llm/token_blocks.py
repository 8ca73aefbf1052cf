"""Tokenize a corpus once, without a shuffle, and store it in compressed blocks of a few megabytes.

Every token has a global position, ``place``: its block id in the high bits and its offset within
the block in the low bits. Planning uses only positions and lengths, so the token ids are shuffled
just once, when they are split into pieces.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, Observation
from pyspark.sql import functions as F

from shopdex.llm.bm25 import Bags, CorpusStatistics, factorize_terms
from shopdex.llm.frames import (
    arrow_schema,
    freeze_modules,
    limit_arrow_batch_size,
    to_list_array,
    use_system_memory_pool,
)
from shopdex.llm.text import TEXT_BATCH_BYTES, lengths_to_bounds, iter_text_batches
from shopdex.llm.tokens import load_encoder
from shopdex.sources.workspace import scratch_path

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long"
)
# ``terms`` holds a block's sorted distinct terms, and ``steps`` each document's delta-encoded
# indices into them. ``ranks`` indexes ``alphabet``, the token ids by descending frequency.
# Both encodings keep the values small so that they compress well.
_BLOCK_SCHEMA = (
    "block long, words long, doc_ids array<long>, terms binary, holders binary, "
    "steps binary, counts binary, sizes binary, lengths binary, alphabet binary, ranks binary"
)

POSITION_BITS = 29
_BLOCKS_PER_PARTITION = 1 << 11
# Approximate maximum number of blocks per task, which keeps task retries cheap.
BLOCKS_PER_TASK = 32
# Added to each document's text length, so the block size also limits the number of documents.
_DOC_OVERHEAD_CHARS = 256
# By default, Parquet buffers 100 of these large rows before it checks the page size.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
    "compression": "uncompressed",
}


class _TokenBatch(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray
    bags: Bags


@dataclass(frozen=True)
class TokenBlocks:
    """A ``table`` of ``count`` token blocks. ``term_count`` sums their distinct term counts."""

    table: DataFrame
    count: int
    term_count: int
    corpus: CorpusStatistics

    @classmethod
    def encode(
        cls, docs: DataFrame, tokenizer: str, eos_id: int, block_chars: int
    ) -> Self:
        spark = docs.sparkSession
        observation = Observation()
        limit_arrow_batch_size(spark)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            use_system_memory_pool()
            freeze_modules()
            first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_PARTITION
            blocks = _group_batches_by_block(batches, tokenizer, eos_id, block_chars)
            for block_index, token_batches in enumerate(blocks):
                if block_index == _BLOCKS_PER_PARTITION:
                    raise ValueError(
                        "a partition has too many blocks; repartition the documents"
                    )
                yield _build_block(first_block_id + block_index, token_batches)

        texts_df = docs.select(F.col("doc_id").cast("long"), "text")
        path = scratch_path(spark)
        texts_df.mapInArrow(encode_partition, _BLOCK_SCHEMA).observe(
            observation,
            F.count("*").alias("blocks"),
            F.sum(F.expr("length(terms) DIV 8")).alias("terms"),
            F.sum(F.size("doc_ids")).alias("documents"),
            F.sum("words").alias("words"),
        ).write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(path)
        metrics = {name: value or 0 for name, value in observation.get.items()}
        corpus_stats = CorpusStatistics(metrics["documents"], metrics["words"])
        blocks_df = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
        return cls(blocks_df, metrics["blocks"], metrics["terms"], corpus_stats)

    def by_block(self, df: DataFrame, num_lanes: int = 1) -> GroupedData:
        """Repartition and group by ``block``, and also by ``lane`` if there are multiple lanes.

        The number of partitions scales with the number of groups.
        """
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        keys = ["block", "lane"] if num_lanes > 1 else ["block"]
        num_groups = self.count * num_lanes
        num_partitions = max(
            min(shuffle_partitions, 2 * num_groups),
            math.ceil(num_groups / BLOCKS_PER_TASK),
        )
        return df.repartition(num_partitions, *keys).groupBy(*keys)

    def cut(self, plan_df: DataFrame) -> DataFrame:
        """Split the blocks into pieces according to a plan.

        The plan gives each piece's ``place``, ``length``, ``sequence_id`` and ``offset``. Every
        token must belong to exactly one piece, and no piece may span two documents.
        """
        tokens_df = self.table.select(
            "block", "doc_ids", "lengths", "alphabet", "ranks"
        )
        keyed_plan_df = plan_df.withColumn(
            "block", F.shiftright("place", POSITION_BITS)
        )
        schema = arrow_schema(PIECE_SCHEMA)

        def split_block(block: pa.Table, block_plan: pa.Table) -> pa.Table:
            return pa.table(
                _split_into_pieces(block, block_plan.sort_by("place")), schema=schema
            )

        cogrouped = self.by_block(tokens_df).cogroup(self.by_block(keyed_plan_df))
        return cogrouped.applyInArrow(split_block, PIECE_SCHEMA)


def compress_uint32(values: np.ndarray) -> bytes:
    """Compress uint32 values by byte plane, since the high-order planes are mostly zero."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return len(values).to_bytes(8) + pa.compress(
        planes.copy().ravel(), "zstd", asbytes=True
    )


def decompress_uint32(compressed: pa.Scalar) -> np.ndarray:
    data = compressed.as_buffer()
    planes = pa.decompress(data[8:], 4 * int.from_bytes(data[:8]), "zstd")
    low_plane, *high_planes = np.frombuffer(planes, np.uint8).reshape(4, -1)
    values = low_plane.astype("<u4")
    for byte_index, plane in enumerate(high_planes, start=1):
        if plane.max(initial=0):
            values.view(np.uint8)[byte_index::4] = plane
    return values


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per slice of ``values`` given by ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(bounds * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    array: pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a binary array. This is the inverse of ``to_binary_array``."""
    values = np.frombuffer(b"".join(array.to_numpy()), dtype)
    return (
        values,
        lengths_to_bounds(pc.binary_length(array).to_numpy()) // values.itemsize,
    )


def _group_batches_by_block(
    batches: Iterator[pa.RecordBatch], tokenizer: str, eos_id: int, block_chars: int
) -> Iterator[list[_TokenBatch]]:
    token_batches, buffered_chars = [], 0
    for batch in batches:
        for rows, texts in iter_text_batches(
            batch["text"], min(block_chars, TEXT_BATCH_BYTES)
        ):
            (ids, bounds), words = (
                load_encoder(tokenizer).encode(texts.strings),
                texts.words(),
            )
            ids_with_eos = np.insert(ids, bounds[1:], eos_id)
            bags = Bags.of(words.hashes(texts.letters), words.bounds)
            token_batches.append(
                _TokenBatch(
                    batch["doc_id"][rows], np.diff(bounds) + 1, ids_with_eos, bags
                )
            )
            buffered_chars += len(texts.joined) + _DOC_OVERHEAD_CHARS * len(texts)
            if buffered_chars >= block_chars:
                yield token_batches
                token_batches, buffered_chars = [], 0
    if token_batches:
        yield token_batches


def _build_block(block_id: int, token_batches: list[_TokenBatch]) -> pa.RecordBatch:
    doc_ids, lengths, ids, bags = zip(*token_batches)
    doc_ids = pa.concat_arrays(doc_ids)
    bags = Bags.concatenate(bags)
    terms, term_indices = factorize_terms(bags.terms)
    ids = np.concatenate(ids)
    token_counts = np.bincount(ids)
    ids_by_frequency = np.argsort(-token_counts, kind="stable")
    int_columns = {
        "holders": np.bincount(term_indices),
        "steps": np.diff(term_indices, prepend=0),
        "counts": bags.counts,
        "sizes": np.diff(bags.bounds),
        "lengths": np.concatenate(lengths),
        "alphabet": ids_by_frequency[: np.count_nonzero(token_counts)],
        "ranks": np.argsort(ids_by_frequency).astype(np.uint32).take(ids),
    }
    return pa.record_batch(
        {
            "block": [block_id],
            "words": [int(bags.counts.sum())],
            "doc_ids": to_list_array(doc_ids, lengths_to_bounds([len(doc_ids)])),
            "terms": [terms.tobytes()],
            **{name: [compress_uint32(values)] for name, values in int_columns.items()},
        }
    )


def _split_into_pieces(block: pa.Table, plan: pa.Table) -> dict:
    doc_lengths = decompress_uint32(block["lengths"][0]).astype(np.int64)
    piece_bounds = lengths_to_bounds(plan["length"].to_numpy())
    doc_bounds = lengths_to_bounds(doc_lengths)
    doc_indices = doc_bounds.searchsorted(piece_bounds[:-1], "right") - 1
    return {
        "doc_id": pc.list_flatten(block["doc_ids"]).take(doc_indices),
        "start": piece_bounds[:-1] - doc_bounds[doc_indices],
        "ids": to_binary_array(
            decompress_uint32(block["alphabet"][0]).take(
                decompress_uint32(block["ranks"][0])
            ),
            piece_bounds,
        ),
        "doc_tokens": doc_lengths[doc_indices],
        **{name: plan[name] for name in ("length", "sequence_id", "offset")},
    }
