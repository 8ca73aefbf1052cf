"""Candidate pair generation for similarity joins, splitting oversized blocks before joining."""

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.operators.keyed import skew_aware_join
from shopdex.sources.workspace import materialize, materialize_counted

MAX_BLOCK_SIZE = 1024

BlockSplitter = Callable[[DataFrame, DataFrame, int], tuple[DataFrame, DataFrame]]


def generate_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    splitter: BlockSplitter,
    plausible: Column,
    crowd: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Return distinct (``left_id``, ``right_id``) pairs sharing a ``block`` and passing ``plausible``.

    ``splitter`` receives both sides and a zero-based level. It must explode each row into one row
    per sub-block, such that true matches that shared a block still share one, and set
    ``splittable`` to indicate whether a left row can be split further.

    Blocks with at most ``crowd`` splittable rows are joined, and larger ones are split again. This
    loses no matches and bounds the number of comparisons per right row in each block.
    """
    final_left_dfs, final_right_dfs = [], []
    for level in count():
        left, right = splitter(left, right, level)
        oversized, num_oversized = materialize_counted(
            left.groupBy("block")
            .agg(
                F.count_if("splittable").alias("_size"),
                F.bool_and("splittable").alias("_all_go"),
            )
            .where(F.col("_size") > crowd)
        )
        if not num_oversized:
            break
        flagged_left, flagged_right = (
            skew_aware_join(side, oversized, ["block"]) for side in (left, right)
        )
        needs_split = F.isnotnull("_size") & F.col("splittable")
        final_left_dfs.append(flagged_left.where(~needs_split).select(*left.columns))
        final_right_dfs.append(
            flagged_right.where("_all_go IS NOT TRUE").select(*right.columns)
        )
        left = materialize(flagged_left.where(needs_split).select(*left.columns))
        right = materialize(skew_aware_join(right, oversized, ["block"], "semi"))

    # Size estimates ignore the splitter's fan-out, so force a sort-merge join to avoid a broadcast.
    return (
        reduce(DataFrame.unionByName, final_left_dfs, left)
        .hint("merge")
        .join(reduce(DataFrame.unionByName, final_right_dfs, right), "block")
        .where(plausible)
        .select("left_id", "right_id")
        .distinct()
    )
