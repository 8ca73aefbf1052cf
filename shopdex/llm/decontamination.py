"""Detect benchmark contamination in documents using greedy string tiling.

A seed is a word n-gram of the minimum tile length, so every tile consists of seeds shared by the
document and the benchmark item. The corpus is scanned for benchmark seeds, and only the hits are
shuffled. Each item's rarer seeds generate candidate document-item pairs; all seeds shared by a
pair then determine which spans of the document can be tiled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.llm.frames import (
    arrow_schema,
    join_packed,
    to_list_array,
    flat_map_texts,
    materialize_for_join,
    materialize_with_cleanup,
    unpack_row,
)
from shopdex.llm.text import TextBatch, ngrams
from shopdex.llm.tiling import greedy_tiles
from shopdex.operators.keyed import skew_aware_join
from shopdex.sources.workspace import materialize, materialize_measured

# Maximum number of 64-bit cells in the seed Bloom filter (32 MB). A more saturated filter passes
# more false positives to the join, but never produces false negatives.
_MAX_FILTER_CELLS = 1 << 22

_TILES_SCHEMA = "array<struct<start: long, end: long, item_word: int, words: int>>"


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for deciding that a document contains a benchmark item.

    Tiles of at least ``tile_words`` words must cover ``percent`` of the item's words, and at least
    ``least_words`` words. An item with fewer words must be fully covered; an item shorter than a
    tile never matches. Words are runs of letters and digits, compared case-insensitively.
    """

    tile_words: int = 4
    percent: int = 50
    least_words: int = 8

    def words_needed(self, word_counts: np.ndarray) -> np.ndarray:
        words_for_percent = -(-word_counts * self.percent // 100)
        return np.minimum(
            word_counts, np.maximum(words_for_percent, max(self.least_words, 1))
        )


def mark_contamination(
    docs: DataFrame, items: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Annotate each row with the benchmark items (``item_id``, ``text``) found in its ``text``.

    Adds ``contaminated``, ``n_items`` and, for the item with the highest coverage (ties broken by
    lowest id), ``item_id``, ``coverage`` and ``tiles``. Each tile holds its code point offsets in
    the document (end exclusive) and its first word index and word count in the item. Clean rows
    have coverage 0.

    Null and empty texts on either side never match. Rows with duplicate texts are evaluated once
    and all retained; duplicate items count once. Input columns are preserved unless an added
    column has the same name.

    Texts are never truncated, and an empty input produces an empty output.
    """
    matches = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_best_matches(docs, items, config)
    )
    joined = join_packed(
        docs,
        _text_digest(),
        materialize_for_join(matches, extra_bytes=48 * F.size("tiles")),
    )
    return unpack_row(
        joined,
        contaminated=F.isnotnull("n_items"),
        n_items=F.coalesce("n_items", F.lit(0)),
        item_id=F.col("item_id"),
        coverage=F.coalesce("coverage", F.lit(0.0)),
        tiles=F.coalesce("tiles", F.array().cast(_TILES_SCHEMA)),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the rows that ``mark_contamination`` considers clean, with only the input columns."""
    matches = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_best_matches(docs, items, config).select("doc")
    )
    return unpack_row(
        join_packed(docs, _text_digest(), materialize_for_join(matches), "anti")
    )


def _text_digest() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig
) -> DataFrame:
    items, metrics = materialize_measured(
        _extract_item_seeds(benchmark, config), seeds=F.sum(F.size("seeds"))
    )
    seeds = items.select(
        "item", "needed", F.posexplode("seeds").alias("item_word", "entry")
    )
    seeds = seeds.select("item", "needed", "item_word", "entry.*")
    hits = materialize(
        _find_seed_hits(docs, _build_bloom_filter(seeds, metrics["seeds"] or 0), config)
    )

    rare_seeds = _select_rare_seeds(seeds, hits, config)
    pairs = (
        skew_aware_join(hits, rare_seeds, ["seed"], "inner")
        .select("doc", "item")
        .distinct()
    )
    seed_positions = seeds.groupBy("item", "seed").agg(
        F.min("item_word").alias("item_word")
    )
    shared_seeds = skew_aware_join(
        skew_aware_join(pairs, seed_positions, ["item"], "inner"),
        hits,
        ["doc", "seed"],
        "inner",
    )
    shared_seeds = shared_seeds.groupBy("doc", "item").agg(
        F.sort_array(
            F.collect_set(F.struct("word", "item_word", "start", "end"))
        ).alias("shared")
    )
    matches = _filter_by_tile_coverage(
        skew_aware_join(shared_seeds, items.drop("seeds"), ["item"], "inner"), config
    )

    sort_key = F.struct(-F.col("coverage"), "item_id", "tiles")
    best_match = F.min_by(F.struct("item_id", "coverage", "tiles"), sort_key)
    matches_by_doc = matches.groupBy("doc").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    return matches_by_doc.select("doc", "n_items", "best.*")


def _bloom_masks(seeds: np.ndarray) -> np.ndarray:
    """Return the bitmask each seed sets in its Bloom filter cell. Its low bits select the cell."""
    one = np.uint64(1)
    return one << (seeds >> 58) | one << (seeds >> 52 & 63) | one << (seeds >> 46 & 63)


def _extract_item_seeds(benchmark: DataFrame, config: TilingConfig) -> DataFrame:
    """Return each distinct item with its word hashes, seeds and required number of covered words."""

    def extract_seeds(batch: pa.RecordBatch, texts: TextBatch) -> list:
        words = texts.words()
        word_hashes = words.hashes(texts.letters)
        word_ngrams = ngrams(words.bounds, config.tile_words)
        seeds = word_ngrams.hashes(word_hashes)
        fields = [seeds.view(np.int64), _bloom_masks(seeds).view(np.int64)]
        return [
            batch["item"],
            batch["item_id"],
            config.words_needed(np.diff(words.bounds)),
            to_list_array(word_hashes.view(np.int64), words.bounds),
            to_list_array(
                pa.StructArray.from_arrays(fields, ["seed", "bits"]), word_ngrams.bounds
            ),
        ]

    distinct_items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    return flat_map_texts(
        distinct_items.withColumn("item", F.xxhash64("item_id", "text")),
        extract_seeds,
        "item long, item_id long, needed int, words array<long>, "
        "seeds array<struct<seed: long, bits: long>>",
    )


def _build_bloom_filter(seeds: DataFrame, seed_count: int) -> np.ndarray:
    cells = np.zeros(min(4 << seed_count.bit_length(), _MAX_FILTER_CELLS), np.uint64)
    cell_index = F.col("seed").bitwiseAND(len(cells) - 1).alias("cell")
    cell_masks = seeds.groupBy(cell_index).agg(F.bit_or("bits").alias("bits")).toArrow()
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy().view(np.uint64)
    return cells


def _find_seed_hits(
    docs: DataFrame, bloom_filter: np.ndarray, config: TilingConfig
) -> DataFrame:
    """Return document seeds that pass the Bloom filter, with word index and code point offsets."""

    def scan_batch(batch: pa.RecordBatch, texts: TextBatch) -> list:
        words = texts.words()
        word_ngrams = ngrams(words.bounds, config.tile_words)
        seeds = word_ngrams.hashes(words.hashes(texts.letters))
        masks = _bloom_masks(seeds)
        hits = np.flatnonzero(
            bloom_filter[seeds.view(np.int64) & (len(bloom_filter) - 1)] & masks
            == masks
        )
        doc_indices = word_ngrams.owners[hits]
        start_words = word_ngrams.starts[hits]
        end_words = word_ngrams.ends[hits]
        return [
            batch["doc"].take(doc_indices),
            seeds[hits].view(np.int64),
            start_words - words.bounds[doc_indices],
            words.starts[start_words] - texts.bounds[doc_indices],
            words.ends[end_words - 1] - texts.bounds[doc_indices],
        ]

    schema_ddl = "doc binary, seed long, word long, start long, end long"
    return flat_map_texts(
        docs.select(_text_digest().alias("doc"), "text"), scan_batch, schema_ddl
    )


def _select_rare_seeds(
    seeds: DataFrame, hits: DataFrame, config: TilingConfig
) -> DataFrame:
    """Select seeds for each item such that any matching document contains at least one of them.

    The item's most frequent seeds in the corpus are dropped as long as together they cover too few
    words to match, so a phrase common to many items and documents generates no candidate pairs.
    """
    seed_counts = skew_aware_join(seeds, hits.groupBy("seed").count(), ["seed"]).fillna(
        {"count": 0}
    )
    word_positions = F.sequence(
        "item_word", F.col("item_word") + (config.tile_words - 1)
    )
    by_word = seed_counts.withColumn("word", F.explode(word_positions)).groupBy(
        "item", "needed", "word"
    )
    max_counts = by_word.agg(F.max("count").alias("count"))
    counts_desc = F.sort_array(F.collect_list("count"), asc=False)
    thresholds = max_counts.groupBy("item").agg(
        F.element_at(counts_desc, F.max("needed")).alias("most")
    )
    rare_seeds = skew_aware_join(seed_counts, thresholds, ["item"]).where(
        "count BETWEEN 1 AND most"
    )
    return rare_seeds.select("seed", "item").distinct()


def _filter_by_tile_coverage(pairs: DataFrame, config: TilingConfig) -> DataFrame:
    """Tile each candidate pair and keep those that meet the item's coverage threshold."""
    schema_ddl = f"doc binary, item_id long, coverage double, tiles {_TILES_SCHEMA}"
    schema = arrow_schema(schema_ddl)

    def iter_matches(batch: pa.RecordBatch) -> Iterator[dict]:
        rows = batch.select(["doc", "item_id", "needed"]).to_pylist()
        for row, words, shared_seeds in zip(rows, batch["words"], batch["shared"]):
            item_hashes = words.values.to_numpy().view(np.uint64)
            tiles = _tile_pair(item_hashes, shared_seeds.values, config.tile_words)
            covered_words = sum(length for *_, length in tiles)
            if covered_words >= row["needed"]:
                yield {
                    **row,
                    "coverage": covered_words / len(item_hashes),
                    "tiles": tiles,
                }

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(list(iter_matches(batch)), schema)

    return pairs.mapInArrow(tile_batches, schema_ddl)


def _tile_pair(
    item_hashes: np.ndarray, shared_seeds: pa.StructArray, seed_length: int
) -> list[tuple]:
    """Reconstruct the document spans covered by shared seeds and tile the item against them."""
    doc_words, item_words, starts, ends = (
        field.to_numpy() for field in shared_seeds.flatten()
    )
    # Collapse each gap between spans into a single sentinel token that never matches.
    positions = np.minimum(
        np.diff(doc_words, prepend=doc_words[0]), seed_length + 1
    ).cumsum()
    doc_hashes = np.zeros(positions[-1] + seed_length, np.uint64)
    doc_hashes[positions[:, None] + np.arange(seed_length)] = item_hashes[
        item_words[:, None] + np.arange(seed_length)
    ]
    tiles = []
    for item_start, doc_start, length in greedy_tiles(
        item_hashes, doc_hashes, seed_length
    ):
        first_seed, last_seed = positions.searchsorted(
            [doc_start, doc_start + length - seed_length]
        )
        tiles.append((starts[first_seed], ends[last_seed], item_start, length))
    return sorted(tiles)
