"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

1. A single scan computes each document's shingle set digest and LSH band keys.
2. Documents with identical sets are linked directly; only the lowest id goes on to LSH bucketing.
3. Buckets with the same leader (lowest id) form a group. Each task takes one block of a group,
   filters pairs by signature, verifies them on the full sets, and emits only spanning edges.
4. A group that was split into blocks and still has several components may be missing cross-block
   edges. Its documents are rebucketed by their rarest shingles (prefix filtering, which is exact).
5. Alternating large-star and small-star steps compute connected components from the edges.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.llm.components import star_components
from shopdex.llm.frames import (
    join_packed,
    to_list_array,
    flat_map_texts,
    materialize_for_join,
    materialize_with_cleanup,
)
from shopdex.llm.text import TextBatch, mix64, ngrams, iter_text_batches
from shopdex.operators.keyed import skew_aware_join
from shopdex.sources.workspace import (
    materialize,
    materialize_counted,
    materialize_measured,
)

# A document uses one block slot per this many shingles, which bounds memory usage per block.
_SHINGLES_PER_SLOT = 8192
# About this many documents per block are replicated to a second block, to connect similar blocks.
_EXTRA_BLOCKS_PER_DOC = 8
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate similarity threshold and LSH parameters for candidate generation.

    With the defaults, the false negative rate is about 3e-6 for a pair exactly at the threshold
    and 5e-9 at 80 percent similarity. Pairs below the threshold are never linked.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 5
    seed: int = 1

    def shingle_sets(self, texts: TextBatch) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than one
        shingle yields a single shingle containing all its words.
        """
        code_points = texts.points
        words = texts.spaced_words()
        is_upper = (code_points >= ord("A")) & (code_points <= ord("Z"))
        # Use xxHash because a polynomial hash is vulnerable to crafted collisions on long words.
        encoded = words.numbered(code_points + is_upper * np.uint32(32))
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        shingles = ngrams(words.bounds, self.shingle_words, keep_short=True)
        hashes = shingles.hashes(word_hashes[encoded.indices.to_numpy()])
        return [
            _deduplicate_sorted(hashes[start:end])
            for start, end in pairwise(shingles.bounds)
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum under every hash ``(a * x + b) mod 2 ** 32``, with odd a."""
        multipliers, offsets = self._functions
        signatures = np.full((len(sets), len(multipliers)), 0xFFFFFFFF, np.uint32)
        for signature, shingles in zip(signatures, sets):
            keys = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                hashed = keys[start : start + _SHINGLE_BATCH_SIZE] * multipliers
                hashed += offsets
                np.minimum(signature, hashed.min(axis=0), out=signature)
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = mix64(keys + signatures[:, row :: self.band_rows])
        return keys

    @property
    def least_agreement(self) -> float:
        """Minimum number of signature matches: five standard deviations below the threshold."""
        n_hashes = self.bands * self.band_rows
        threshold = self.percent / 100
        return n_hashes * threshold - 5 * math.sqrt(
            n_hashes * threshold * (1 - threshold)
        )

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    @cached_property
    def _functions(self) -> tuple[np.ndarray, np.ndarray]:
        seeds = np.arange(1, self.bands * self.band_rows + 1, dtype=np.uint64)
        seeds = mix64(seeds + (self.seed << 32))
        return seeds.astype(np.uint32) | 1, (seeds >> 32).astype(np.uint32)


def cluster_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 128
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    Two documents are linked if the Jaccard similarity of their shingle sets meets the threshold.
    ``component_id`` is the lowest id in the connected component, and that document is kept.
    ``block_size`` bounds the number of documents compared per task; it does not affect the result.

    Texts that are null or have no words are never linked. Rows sharing an id are one document,
    with the edges of all their texts and the largest shingle count. Rows with a null id are never
    compared; they collapse into one kept row with a null component. Other columns are ignored.

    Texts are never truncated, and empty input gives empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def build_clusters() -> DataFrame:
        sketches = materialize(_compute_sketches(texts, minhash))
        components = _find_components(texts, sketches, minhash, block_size)
        doc_stats = sketches.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows")
        )
        return _with_component_id(doc_stats, components).selectExpr(
            "doc_id",
            "n_shingles",
            "component AS component_id",
            "component <=> doc_id AS kept",
            "n_rows",
        )

    return materialize_with_cleanup(docs.sparkSession, build_clusters)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Drop near duplicates, preserving all columns. A repeated id keeps the text sorting first."""
    clusters = cluster_near_duplicates(docs, minhash).where("doc_id IS NOT NULL")
    doc_id = F.col("doc_id").cast("long")
    affected_ids = materialize_for_join(
        clusters.where("NOT kept OR n_rows > 1").select("doc_id")
    )
    deduplicated = join_packed(docs, doc_id, affected_ids, "anti").select("row")
    repeated_ids = clusters.where("kept AND n_rows > 1").select("doc_id")
    if not repeated_ids.isEmpty():
        grouped = join_packed(
            docs, doc_id, materialize_for_join(repeated_ids), "semi"
        ).groupBy("doc_id")
        sort_key = F.struct("row.text", F.col("row").cast("string"))
        deduplicated = deduplicated.union(
            grouped.agg(F.min_by("row", sort_key).alias("row")).select("row")
        )
    return deduplicated.select("row.*")


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _compute_shingle_sets(block: pa.Table, minhash: MinHash) -> list[np.ndarray]:
    return [
        shingles
        for _, batch in iter_text_batches(block["text"])
        for shingles in minhash.shingle_sets(batch)
    ]


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch, text_batch: TextBatch) -> list:
        sets = minhash.shingle_sets(text_batch)
        keys = minhash.band_keys(minhash.signatures(sets)).view(np.int64)
        buckets = to_list_array(keys.ravel(), np.arange(len(sets) + 1) * minhash.bands)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return [batch["doc_id"], list(map(len, sets)), digests, buckets]

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return flat_map_texts(texts, sketch_batch, schema)


def _find_components(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.ceil(F.max("n_shingles") / _SHINGLES_PER_SLOT).alias("places"),
        F.any_value("buckets").alias("buckets"),
    )
    buckets = representatives.select(
        "doc_id", "places", F.explode("buckets").alias("bucket")
    )
    members = materialize(_merge_buckets_by_leader(buckets, differing="doc_id"))
    block_counts, metrics = materialize_measured(
        members.groupBy("leader").agg(
            F.ceil(F.sum("places") / block_size).alias("blocks")
        ),
        split=F.count_if(F.col("blocks") > 1),
    )
    candidate_ids = materialize_for_join(members.select("doc_id").distinct())
    candidates = materialize(
        skew_aware_join(texts, candidate_ids, ["doc_id"], "semi").distinct()
    )

    members = skew_aware_join(members, block_counts, ["leader"])
    edges = materialize(
        _verify_candidates(_assign_blocks(members, block_size), candidates, minhash)
    )
    exact_edges = _merge_buckets_by_leader(
        valid_sketches.selectExpr("doc_id", "digest AS bucket"), differing="doc_id"
    )
    components = star_components(edges.union(exact_edges))
    if not metrics["split"]:
        return components

    labelled = _with_component_id(members.where("blocks > 1"), components)
    mixed_groups = _find_bucket_leaders(
        labelled.withColumnRenamed("leader", "bucket"), differing="component"
    )
    unresolved = skew_aware_join(
        labelled, mixed_groups.selectExpr("bucket AS leader"), ["leader"], "semi"
    )
    block = F.xxhash64("leader", _block_number(draw=0))
    unresolved = unresolved.groupBy("doc_id", "places", "component").agg(
        F.min(block).alias("block")
    )
    unresolved = materialize(
        skew_aware_join(unresolved, candidates, ["doc_id"], "inner")
    )
    buckets = _prefix_filter_buckets(unresolved, minhash)
    tiles = _tiles(
        materialize(_merge_buckets_by_leader(buckets, differing="component")),
        block_size,
    )
    edges, n_edges = materialize_counted(_verify_candidates(tiles, candidates, minhash))
    return star_components(components.union(edges)) if n_edges else components


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = skew_aware_join(df, components.toDF("doc_id", "component"), ["doc_id"])
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


def _find_bucket_leaders(buckets: DataFrame, differing: str) -> DataFrame:
    """Return the lowest ``doc_id`` of each bucket with multiple values in column ``differing``."""
    summary = buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"),
        (F.min(differing) != F.max(differing)).alias("is_mixed"),
    )
    return summary.where("is_mixed").drop("is_mixed")


def _merge_buckets_by_leader(buckets: DataFrame, differing: str) -> DataFrame:
    """Merge buckets that share a leader, to avoid comparing similar documents once per band."""
    with_leader = skew_aware_join(
        buckets, _find_bucket_leaders(buckets, differing), ["bucket"], "inner"
    )
    return with_leader.drop("bucket").distinct()


def _block_number(draw: int) -> Column:
    return F.pmod(F.xxhash64("leader", "doc_id", F.lit(draw)), "blocks")


def _assign_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each group's documents into blocks, with one ``task`` per block."""
    primary = _block_number(draw=0)
    secondary = _block_number(draw=1)
    sample_key = F.pmod(F.xxhash64("doc_id", "leader"), F.lit(block_size))
    is_replicated = (sample_key < _EXTRA_BLOCKS_PER_DOC) & (primary != secondary)
    block_ids = F.when(is_replicated, F.array(primary, secondary)).otherwise(
        F.array(primary)
    )
    assignments = members.select(
        "leader", "doc_id", F.explode(block_ids).alias("block")
    )
    return assignments.selectExpr(
        "xxhash64(leader, block) AS task", "doc_id", "doc_id AS component"
    )


def _prefix_filter_buckets(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Bucket each document by every shingle that could be the rarest one shared with a match.

    A shingle qualifies only if it and the more frequent ones can meet the similarity threshold,
    even against the smallest set containing it. Shared boilerplate thus generates no candidates.

    Counts are pre-aggregated by ``block``, so each shingle is shuffled only once per block.
    """

    def count_shingles(block: pa.Table) -> pa.Table:
        sets = sorted(_compute_shingle_sets(block, minhash), key=len)
        sizes = np.array(list(map(len, sets)))
        shingles = np.concatenate(sets).view(np.int64)
        distinct, first_indices, doc_freqs = np.unique(
            shingles, return_index=True, return_counts=True
        )
        columns = [distinct, doc_freqs, sizes.repeat(sizes)[first_indices]]
        names = ["block", "bucket", "holders", "least_size"]
        return pa.table([pa.repeat(block["block"][0], len(distinct)), *columns], names)

    def select_prefixes(block: pa.Table, shared: pa.Table) -> pa.Table:
        shared = shared.sort_by([("holders", "descending"), ("bucket", "ascending")])
        shingles_by_freq = pd.Index(shared["bucket"].to_numpy().view(np.uint64))
        min_sizes = shared["least_size"].to_numpy()
        prefixes = []
        for shingles in _compute_shingle_sets(block, minhash):
            ranks = shingles_by_freq.get_indexer(shingles)
            ranks = np.sort(ranks[ranks >= 0])
            overlaps = np.arange(1, len(ranks) + 1)
            unions = len(shingles) + np.maximum(min_sizes[ranks] - overlaps, 0)
            prefixes.append(ranks[100 * overlaps >= minhash.percent * unions])
        row_indices = np.arange(len(block)).repeat(list(map(len, prefixes)))
        members = block.select(["doc_id", "places", "component"]).take(row_indices)
        return members.append_column(
            "bucket", shared["bucket"].take(np.concatenate(prefixes))
        )

    blocks = docs.groupBy("block")
    counts = blocks.applyInArrow(
        count_shingles, "block long, bucket long, holders long, least_size long"
    )
    counts = materialize(counts)
    totals = counts.groupBy("bucket").agg(
        F.sum("holders").alias("holders"), F.min("least_size").alias("least_size")
    )
    shared = skew_aware_join(
        counts.select("block", "bucket"), totals, ["bucket"]
    ).where("holders > 1")
    schema = "doc_id long, places long, component long, bucket long"
    return materialize(
        blocks.cogroup(shared.groupBy("block")).applyInArrow(select_prefixes, schema)
    )


def _tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Create a ``task`` per pair of blocks in a group, unless both are in its largest component."""
    component_sizes = members.groupBy("leader", "component").agg(
        F.sum("places").alias("places")
    )
    groups = component_sizes.groupBy("leader").agg(
        F.max_by("component", F.struct("places", "component")).alias("core"),
        F.ceil((F.sum("places") - F.max("places")) / block_size).alias("outer_blocks"),
        F.ceil(F.max("places") / block_size).alias("core_blocks"),
    )
    in_core = F.col("component") == F.col("core")
    outer_blocks = F.col("outer_blocks")
    doc_hash = F.xxhash64("leader", "doc_id")
    block = F.when(in_core, outer_blocks + F.pmod(doc_hash, "core_blocks"))
    n_partners = F.when(in_core, outer_blocks).otherwise(
        outer_blocks + F.col("core_blocks")
    )
    assignments = skew_aware_join(members, groups, ["leader"]).select(
        *members.columns,
        block.otherwise(F.pmod(doc_hash, outer_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
    )
    return assignments.where("block != partner").selectExpr(
        "xxhash64(leader, least(block, partner), greatest(block, partner)) AS task",
        "doc_id",
        "component",
    )


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Within each task, emit an edge from each component to the lowest one connected to it."""

    def find_edges(block: pa.Table) -> pa.Table:
        old_labels = block["component"].to_numpy()
        new_labels = _merge_similar_sets(
            old_labels, _compute_shingle_sets(block, minhash), minhash
        )
        changed = old_labels != new_labels
        return pa.table({"node": old_labels[changed], "component": new_labels[changed]})

    tasks = skew_aware_join(assignments, texts, ["doc_id"], "inner").groupBy("task")
    return tasks.applyInArrow(find_edges, "node long, component long")


def _merge_similar_sets(
    labels: np.ndarray, sets: list[np.ndarray], minhash: MinHash
) -> np.ndarray:
    """Merge similar sets under their lowest label, skipping pairs that already share a label."""
    labels = labels.copy()
    signatures = minhash.signatures(sets)
    for i in range(1, len(sets)):
        candidates = np.flatnonzero(labels[:i] != labels[i])
        match_counts = (signatures[candidates] == signatures[i]).sum(axis=1)
        top_indices = np.argsort(-match_counts)[
            : np.sum(match_counts >= minhash.least_agreement)
        ]
        for j in candidates[top_indices]:
            if labels[j] != labels[i] and minhash.are_linked(sets[i], sets[j]):
                low, high = sorted((labels[i], labels[j]))
                labels[labels == high] = low
    return labels
