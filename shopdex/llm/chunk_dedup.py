"""Deduplicate passages using content-defined chunking.

A rolling gear hash is computed over the text, and a chunk ends at each strict local minimum
(Bjørner et al., "Content-dependent chunking for differential compression, the local maximum
approach", 2010). A boundary depends only on the surrounding characters, so a passage produces the
same chunks at any position, and an insertion only affects the adjacent chunks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.llm.frames import arrow_schema, join_packed, flat_map_texts, unpack_row
from shopdex.llm.text import Spans, TextBatch, mix64, iter_text_batches
from shopdex.operators.keyed import skew_aware_join

# A character is shifted out of a 16-bit gear hash after 16 steps.
_GEAR_WINDOW = 16
_GEAR_TABLE = mix64(np.arange(1, 1 + (1 << 16), dtype=np.uint64)).astype(np.uint16)

_REWRITE_SCHEMA = "text string, removed array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking and passage removal.

    Chunks are longer than ``radius``, except at the ends of a text, and average twice that length.
    Only runs of duplicate chunks with at least ``least_chars`` characters are removed, which
    preserves common phrases. The defaults detect passages of about 40 words or more.
    """

    radius: int = 16
    least_chars: int = 100

    def chunks(self, texts: TextBatch) -> Spans:
        """Split each text into chunks, independently of the other texts in the batch."""
        hashes = gear_hashes(texts.points)
        radius = self.radius
        window_min = _sliding_minimum(hashes, self.radius)
        neighbor_min = np.minimum(window_min[: -radius - 1], window_min[radius + 1 :])
        cut_points = radius + np.flatnonzero(
            hashes[radius : radius + len(neighbor_min)] < neighbor_min
        )
        text_ids = texts.bounds.searchsorted(cut_points, "right") - 1
        starts, ends = texts.bounds[:-1], texts.bounds[1:] - 1
        is_interior = (cut_points - radius - _GEAR_WINDOW >= starts[text_ids]) & (
            cut_points + radius < ends[text_ids]
        )
        cut_points, is_nonempty = cut_points[is_interior] + 1, starts < ends
        starts, ends = (
            np.sort(np.append(cut_points, offsets[is_nonempty]))
            for offsets in (starts, ends)
        )
        return Spans(starts, ends, starts.searchsorted(texts.bounds))


def gear_hashes(code_points: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[character]`` at each position by recursive doubling."""
    hashes = _GEAR_TABLE.take(code_points.astype(np.uint16))
    width = 1
    while width < _GEAR_WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each window of ``window_size`` consecutive values."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def remove_repeated_passages(
    docs: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    within_documents: bool = False,
) -> DataFrame:
    """Remove passages from ``text`` whose chunks appear in a document with a lower ``doc_id``.

    With ``within_documents``, chunks seen earlier in the same text also count as duplicates. Words
    are not split, and chunks that straddle a passage boundary are kept. Adds ``removed``, the
    removed code point ranges in the original text (end exclusive), and ``removed_chars``.

    All rows are kept, and null or empty texts are unchanged. Rows that share an id are not
    deduplicated against each other, and rows with a null id are not compared with other rows. Input
    columns are preserved unless an added column has the same name.

    Texts of any length are processed in full, and empty input produces empty output.
    """
    doc_id = F.col("doc_id").cast("long")
    chunks = _compute_chunk_digests(docs.select(doc_id, "text").dropna(), config)
    doc_id_ranges = chunks.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_digests = doc_id_ranges.where("first < last").drop("last")
    duplicate_chunks = skew_aware_join(
        chunks, shared_digests, ["digest"], "inner"
    ).where("first < doc_id")
    duplicates_by_doc = duplicate_chunks.groupBy("doc_id").agg(
        F.collect_set("digest").alias("repeats")
    )

    rewritten = _remove_duplicate_chunks(
        F.col("row.text"), F.col("repeats"), config, within_documents
    )
    zero = F.lit(0).cast("long")
    return unpack_row(
        join_packed(docs, doc_id, duplicates_by_doc).withColumn("new", rewritten),
        text=F.coalesce("new.text", "row.text"),
        removed=F.col("new.removed"),
        removed_chars=F.aggregate(
            "new.removed", zero, lambda acc, span: acc + span.end - span.start
        ),
    )


def _compute_chunk_digests(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    def hash_chunks(batch: pa.RecordBatch, texts: TextBatch) -> list:
        chunks = config.chunks(texts)
        return [
            batch["doc_id"].take(chunks.owners),
            chunks.hashes(texts.points).view(np.int64),
        ]

    return flat_map_texts(docs, hash_chunks, "doc_id long, digest long")


def _remove_duplicate_chunks(
    text: Column, duplicates: Column, config: ChunkingConfig, within_documents: bool
) -> Column:
    """Return a struct of the deduplicated text (null if unchanged) and the removed spans."""
    result_type = pa.struct(arrow_schema(_REWRITE_SCHEMA))

    def rewrite_batch(texts: TextBatch, digest_lists: pa.ListArray) -> Iterator[tuple]:
        chunks = config.chunks(texts)
        digests = chunks.hashes(texts.points).view(np.int64)
        for i, (doc_text, duplicate_digests) in enumerate(
            zip(texts.strings, digest_lists)
        ):
            doc_slice = slice(*chunks.bounds[i : i + 2])
            doc_offset = texts.bounds[i]
            is_duplicate = np.full(doc_slice.stop - doc_slice.start, within_documents)
            if within_documents:
                is_duplicate[np.unique(digests[doc_slice], return_index=True)[1]] = (
                    False
                )
            if duplicate_digests.is_valid:
                is_duplicate |= np.isin(
                    digests[doc_slice], duplicate_digests.values.to_numpy()
                )
            chunk_offsets = np.append(
                chunks.starts[doc_slice] - doc_offset, len(doc_text)
            )
            runs = chunk_offsets[
                np.diff(is_duplicate, prepend=False, append=False)
            ].reshape(-1, 2)
            long_runs = runs[runs[:, 1] - runs[:, 0] >= config.least_chars].tolist()
            spans = [
                _snap_to_word_boundaries(doc_text, *run, reach=2 * config.radius)
                for run in long_runs
            ]
            yield (_remove_spans(doc_text, spans) if spans else None), spans

    def rewrite(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text_column, digest_lists in batches:
            for row_slice, texts in iter_text_batches(text_column):
                yield pa.array(
                    list(rewrite_batch(texts, digest_lists[row_slice])), result_type
                )

    return F.arrow_udf(rewrite, _REWRITE_SCHEMA).asNondeterministic()(text, duplicates)


def _snap_to_word_boundaries(
    text: str, start: int, end: int, reach: int
) -> tuple[int, int]:
    """Move each end of a span inward to a word boundary, if one is within ``reach`` characters."""

    def is_word_boundary(pos: int) -> bool:
        return pos in (0, len(text)) or text[pos - 1].isspace()

    start = next(filter(is_word_boundary, range(start, min(start + reach, end))), start)
    return start, next(
        filter(is_word_boundary, range(end, max(end - reach, start), -1)), end
    )


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    starts, ends = zip(*spans)
    return "".join(
        text[start:end] for start, end in zip((0, *ends), (*starts, len(text)))
    )
