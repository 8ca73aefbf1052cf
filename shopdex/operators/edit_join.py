"""An exact edit-distance self-join over multiple text columns.

Blocking uses the pigeonhole filter of Li et al., "Pass-Join" (VLDB 2012): if a string is split into
``max_edits + 1`` segments, at least one appears unchanged near its original position in any match.
Each segment defines a block. Removing the shared segment from both strings preserves their
distance, so oversized blocks can be split recursively. Splits cycle through the columns, so a hot
value in one column, such as a chain's name or an address shared by many shops, cannot keep a block
oversized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.operators.blocking import MAX_BLOCK_SIZE, generate_candidate_pairs
from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.operators.keyed import skew_aware_join
from shopdex.sources.workspace import materialize


def edit_distance_self_join(
    df: DataFrame,
    id_col: str,
    exact_cols: Sequence[str],
    text_cols: Sequence[str],
    max_edits: int,
    max_block_size: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Find row pairs equal on ``exact_cols`` and within ``max_edits`` on each of ``text_cols``.

    Only non-null text values match. Returns ``left_id`` < ``right_id`` and a ``<text>_distance``
    for each text column.
    """
    masks = {f"{text_col}_mask": _char_parity_mask(text_col) for text_col in text_cols}
    df = materialize(
        df.select(
            F.col(id_col).alias("id"), F.struct(*exact_cols).alias("same"), *text_cols
        ).withColumns(masks)
    )
    left, right = (
        df.toDF(*[f"{side}_{c}" for c in df.columns]) for side in ("left", "right")
    )

    def split_blocks(
        left: DataFrame, right: DataFrame, level: int
    ) -> tuple[DataFrame, DataFrame]:
        text_col = text_cols[level % len(text_cols)]
        max_length = F.array_max(
            F.array(*[F.length(f"left_{text_col}") for text_col in text_cols])
        )
        segments = _explode_segments(left, f"left_{text_col}", max_edits, probing=False)
        probes = _explode_segments(right, f"right_{text_col}", max_edits, probing=True)
        return segments.withColumn("splittable", max_length > max_edits), probes

    prefilter = F.col("left_id") < F.col("right_id")
    for mask in masks:
        hamming_distance = F.bit_count(
            F.col(f"left_{mask}").bitwiseXOR(F.col(f"right_{mask}"))
        )
        prefilter &= hamming_distance <= 2 * max_edits

    pairs = generate_candidate_pairs(
        left.withColumn("block", F.xxhash64("left_same")).drop("left_same"),
        right.withColumn("block", F.xxhash64("right_same")).drop("right_same"),
        split_blocks,
        prefilter,
        max_block_size,
    )
    pairs_with_text = skew_aware_join(
        skew_aware_join(pairs, left, ["left_id"]), right, ["right_id"]
    )
    distances = {
        f"{text_col}_distance": F.levenshtein(
            f"left_{text_col}", f"right_{text_col}", max_edits
        )
        for text_col in text_cols
    }
    # levenshtein returns -1 when the distance exceeds the threshold.
    return (
        with_columns_evaluated_once(
            pairs_with_text.where("left_same <=> right_same"), **distances
        )
        .where(F.array_min(F.array(*distances)) >= 0)
        .select("left_id", "right_id", *distances)
    )


def _char_parity_mask(text_col: str) -> Column:
    """Build a bitmask of the characters with odd counts. One edit flips at most two bits."""
    return F.aggregate(
        F.array_remove(F.split(text_col, ""), ""),
        F.lit(0).cast("long"),
        lambda mask, char: mask.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(char))
        ),
    )


def _explode_segments(
    df: DataFrame, text_col: str, max_edits: int, probing: bool
) -> DataFrame:
    """Emit one row per segment, hashing the segment into ``block`` and removing it from the text.

    A string's segments have equal width. The last is positioned from the end of the string and the
    others from the start. With ``probing``, emit every width and shift that a matching string's
    segment could have.
    """
    length = F.length(text_col)
    width = F.col("_width")
    tolerance = max_edits if probing else 0
    min_width, max_width = (
        (F.greatest(length + delta, F.lit(0)) / (max_edits + 1)).cast("int")
        for delta in (-tolerance, tolerance)
    )
    offsets = [
        (slot, width * slot + shift)
        for slot in range(max_edits)
        for shift in (range(-slot, slot + 1) if probing else [0])
    ]
    offsets.append((max_edits, length - width))
    positions = [
        F.struct(F.lit(slot).alias("_slot"), start.alias("_offset"))
        for slot, start in offsets
    ]
    slot, offset = F.col("_slot"), F.col("_offset")
    return (
        df.withColumn("_width", F.explode(F.sequence(min_width, max_width)))
        .select("*", F.inline(F.array(*positions)))
        .where(offset.between(0, length - width) & ((width > 0) | (slot == 0)))
        .withColumns(
            {
                "block": F.xxhash64(
                    "block", slot, width, F.substr(text_col, offset + 1, width)
                ),
                text_col: F.concat(
                    F.left(text_col, offset), F.substr(text_col, offset + width + 1)
                ),
            }
        )
        .drop("_width", "_slot", "_offset")
    )
