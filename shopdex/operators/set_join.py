"""Exact set similarity and set containment joins on tokenized text.

Both joins use prefix filtering (Chaudhuri et al., ICDE 2006): with tokens sorted by ascending
frequency, two matching sets must share a token in their prefixes. The blocking key is the first
token that two sets share. Bitmasks of the sets (Sandes et al., "Bitmap Filter", 2020) prune nearly
all false positives before the texts are joined back.

The containment join splits an oversized block by the next token. The similarity join does not: a
similar set may lack any of several next tokens, so each split would multiply its rows. Instead, it
shuffles one narrow row per prefix token and compares the masks within each block in memory.

The filters operate on hashes, so collisions can only add candidates. Every candidate is then
verified against its actual tokens.

Both inputs must have a ``text`` column, which may contain duplicates.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shopdex.functions.arrays import long_array_literal
from shopdex.operators.blocking import MAX_BLOCK_SIZE, generate_candidate_pairs
from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.operators.keyed import skew_aware_join
from shopdex.sources.workspace import materialize, materialize_measured

# Takes a column name and returns the array of distinct tokens in that column.
Tokenizer = Callable[[str], Column]

# Number of hash slots for token counts. Bounds the frequency table regardless of vocabulary size.
_COUNTER_SLOTS = 1 << 15
# Blocks with more sets than this are split into tiles that are compared in separate tasks.
SETS_PER_TILE = 1 << 17
_LEFT_BATCH_SIZE = 64
# Added to a bound before flooring it, so that floating-point error cannot drop a valid pair.
_EPSILON = 1e-6


def jaccard_similarity_join(
    left: DataFrame,
    right: DataFrame,
    tokenizer: Tokenizer,
    threshold: float,
    crowd: int = SETS_PER_TILE,
) -> DataFrame:
    """Return non-identical ``left_text``/``right_text`` pairs with Jaccard ``similarity`` >= ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    token_sets = _build_sorted_token_sets(
        left, right, tokenizer, lambda mask, bit: mask.bitwiseXOR(bit)
    )

    def flip_bit(mask: Column, token: Column) -> Column:
        return mask.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(token))
        )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _generate_candidate_pairs(pa.Table.from_batches(batches), threshold)

    max_missing = F.floor(F.col("size") * (denominator - numerator) / denominator).cast(
        "int"
    )
    prefix = F.posexplode(F.slice("tokens", 1, max_missing + 1)).alias("place", "token")
    masked = with_columns_evaluated_once(
        token_sets, spare_mask=F.aggregate("tokens", F.lit(0).cast("long"), flip_bit)
    )
    entries = masked.select(
        "id", "size", "mask", "spare_mask", "in_left", "in_right", prefix
    )
    candidates = _group_into_tiles(entries, crowd).applyInArrow(
        find_candidates, "left_id long, right_id long"
    )
    text_pairs = _join_texts(candidates.distinct(), *_split_sides(token_sets)).where(
        "NOT left_text <=> right_text"
    )
    total_size = F.col("left_size") + F.col("right_size")
    overlap = F.col("shared")
    return (
        _with_overlap(text_pairs, tokenizer)
        .where(overlap * denominator >= (total_size - overlap) * numerator)
        .select(
            "left_text",
            "right_text",
            (overlap / (total_size - overlap)).alias("similarity"),
        )
    )


def set_containment_join(
    left: DataFrame, right: DataFrame, tokenizer: Tokenizer, crowd: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return ``left_text``/``right_text`` pairs whose left tokens are a non-empty subset of the right."""
    left, right = _split_sides(
        _build_sorted_token_sets(
            left, right, tokenizer, lambda mask, bit: mask.bitwiseOR(bit)
        )
    )

    def split_blocks(
        left: DataFrame, right: DataFrame, level: int
    ) -> tuple[DataFrame, DataFrame]:
        left = _explode_next_token(left, "left", F.lit(level))
        right = _explode_next_token(right, "right", F.size("right_tokens") - 1)
        return left.withColumn("splittable", F.col("left_size") > level + 1), right

    initial_block = F.lit(0).cast("long")
    candidates = generate_candidate_pairs(
        left.withColumn("block", initial_block),
        right.withColumn("block", initial_block),
        split_blocks,
        plausible=F.col("left_mask").bitwiseAND(F.col("right_mask"))
        == F.col("left_mask"),
        crowd=crowd,
    )
    scored_pairs = _with_overlap(_join_texts(candidates, left, right), tokenizer)
    return scored_pairs.where("shared <=> left_size").select("left_text", "right_text")


def _build_sorted_token_sets(
    left: DataFrame,
    right: DataFrame,
    tokenizer: Tokenizer,
    bitwise_op: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the distinct texts of both sides with frequency-sorted token hashes, size and bitmask."""
    texts = materialize(
        left.select("text", F.lit(True).alias("is_left"))
        .unionByName(right.select("text", F.lit(False).alias("is_left")))
        .groupBy("text")
        .agg(
            F.bool_or("is_left").alias("in_left"),
            F.bool_or(~F.col("is_left")).alias("in_right"),
        )
        .withColumn(
            "tokens", F.transform(tokenizer("text"), lambda token: F.hash(token))
        )
    )
    ranks = _slot_ranks(texts)

    def to_sort_key(token: Column) -> Column:
        return F.shiftleft(ranks[F.pmod(token, _COUNTER_SLOTS)], 32) + token

    def add_bit(mask: Column, token: Column) -> Column:
        return bitwise_op(
            mask, F.call_function("shiftleft", F.lit(1).cast("long"), token)
        )

    set_cols = {
        "id": F.xxhash64("text"),
        "tokens": F.sort_array(F.transform("tokens", to_sort_key)),
        "size": F.size("tokens").cast("long"),
        "mask": F.aggregate("tokens", F.lit(0).cast("long"), add_bit),
    }
    return materialize(texts.where("size(tokens) > 0").withColumns(set_cols))


def _split_sides(token_sets: DataFrame) -> list[DataFrame]:
    """Split the token sets into left and right DataFrames, prefixing column names with the side."""
    columns = ("id", "text", "tokens", "size", "mask")
    return [
        token_sets.where(f"in_{side}").select(
            *[F.col(name).alias(f"{side}_{name}") for name in columns],
            F.lit(-1).alias("place"),
        )
        for side in ("left", "right")
    ]


def _slot_ranks(texts: DataFrame) -> Column:
    """Return an array literal with each hash slot's dense rank by ascending token count."""
    tokens = texts.select(F.explode("tokens").alias("token"))
    count_by_slot = dict(
        tokens.groupBy(F.pmod("token", _COUNTER_SLOTS)).count().collect()
    )
    counts = [count_by_slot.get(slot, 0) for slot in range(_COUNTER_SLOTS)]
    rank_by_count = {count: rank for rank, count in enumerate(sorted(set(counts)))}
    return long_array_literal(rank_by_count[count] for count in counts)


def _group_into_tiles(entries: DataFrame, crowd: int) -> GroupedData:
    """Build bounded-size groups in which any left and right entry of a token share a ``block``.

    Entries of a skewed token are hashed into buckets, and each pair of buckets forms a block.
    """
    token_counts, metrics = materialize_measured(
        entries.groupBy("token").count(), total=F.sum("count")
    )
    skewed_tokens = token_counts.where(F.col("count") > crowd)
    num_buckets = F.ceil(F.coalesce("count", F.lit(1)) / crowd)
    step = F.col("step")
    bucket = F.pmod("id", num_buckets)
    left_bucket, right_bucket = (
        F.pmod(bucket + F.greatest(n, F.lit(0)), num_buckets) for n in (-step, step)
    )
    tile_cols = {
        "block": F.hash("token", left_bucket, right_bucket),
        "in_left": F.col("in_left") & (step >= 0),
        "in_right": F.col("in_right") & (step <= 0),
    }
    shuffle_partitions = int(
        entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_groups = max(
        4 * shuffle_partitions, math.ceil((metrics["total"] or 0) / SETS_PER_TILE)
    )
    return (
        skew_aware_join(entries, materialize(skewed_tokens), ["token"])
        .withColumn("step", F.explode(F.sequence(1 - num_buckets, num_buckets - 1)))
        .withColumns(tile_cols)
        .where("in_left OR in_right")
        .drop("token", "count", "step")
        .withColumn("group", F.pmod("block", num_groups))
        .groupBy("group")
    )


def _generate_candidate_pairs(
    entries: pa.Table, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each block's candidate pairs, assuming the block's token is the first one they share."""
    columns = ("block", "id", "size", "mask", "place", "in_left", "in_right")
    blocks, ids, sizes, masks, positions, in_left, in_right = (
        entries[n].to_numpy() for n in columns
    )
    masks = masks.view(np.uint64)
    sorted_idx = np.lexsort((sizes, positions, blocks))
    secondary_masks = entries["spare_mask"].to_numpy().view(np.uint64)
    # Positional filter: the largest set that the tokens from this position onward can still match.
    max_match_size = (
        np.floor((sizes - positions) * (1 + threshold) / threshold + _EPSILON) - sizes
    )
    distance_budget = sizes * (1 - threshold) / (1 + threshold) + _EPSILON
    for block_idx in np.split(
        sorted_idx, 1 + np.flatnonzero(np.diff(blocks[sorted_idx]))
    ):
        left_idx = block_idx[in_left[block_idx]]
        right_idx = block_idx[in_right[block_idx]]
        right_sizes = sizes[right_idx]
        right_max_match = max_match_size[right_idx]
        for start in range(0, len(left_idx), _LEFT_BATCH_SIZE):
            batch = left_idx[start : start + _LEFT_BATCH_SIZE]
            candidates = right_idx[
                (right_sizes <= max_match_size[batch].max())
                & (right_max_match >= sizes[batch].min())
            ]
            if not len(candidates):
                continue
            hamming = np.bitwise_count(masks[batch, None] ^ masks[candidates]).ravel()
            max_distance = int(
                distance_budget[batch].max() + distance_budget[candidates].max()
            )
            pair_idx = np.flatnonzero(hamming <= min(max_distance, 64))
            left = batch[pair_idx // len(candidates)]
            right = candidates[pair_idx % len(candidates)]
            min_distance = np.bitwise_count(
                secondary_masks[left] ^ secondary_masks[right]
            ).clip(hamming[pair_idx])
            is_candidate = (left != right) & (
                min_distance <= distance_budget[left] + distance_budget[right]
            )
            is_candidate &= (sizes[left] <= max_match_size[right]) & (
                sizes[right] <= max_match_size[left]
            )
            if is_candidate.any():
                yield pa.record_batch(
                    {
                        "left_id": ids[left[is_candidate]],
                        "right_id": ids[right[is_candidate]],
                    }
                )


def _explode_next_token(
    token_sets: DataFrame, side: str, max_position: Column
) -> DataFrame:
    """Emit one row per token after ``place`` through ``max_position``, hashing it into the block key."""
    return (
        token_sets.where(F.col("place") < max_position)
        .withColumn("place", F.explode(F.sequence(F.col("place") + 1, max_position)))
        .withColumn("block", F.xxhash64("block", F.get(f"{side}_tokens", "place")))
    )


def _join_texts(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    for side, token_sets in (("left", left), ("right", right)):
        text_lookup = token_sets.select(f"{side}_id", f"{side}_text", f"{side}_size")
        pairs = skew_aware_join(pairs, text_lookup, [f"{side}_id"])
    return pairs


def _with_overlap(pairs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    shared_tokens = F.array_intersect(tokenizer("left_text"), tokenizer("right_text"))
    return with_columns_evaluated_once(pairs, shared=F.size(shared_tokens).cast("long"))
