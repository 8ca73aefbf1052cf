"""A join on "this text contains that needle" whose cost is linear in the size of a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.operators.keyed import skew_aware_join
from shopdex.sources.workspace import materialize_measured


def substring_join(
    texts: DataFrame, needles: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Pair each row's ``text`` with every ``needle`` of its group that it contains.

    Needles must be non-empty and distinct within a group. A pair comes out once for each
    occurrence, or more often.

    No text meets a needle that it does not contain. Each place in a text is looked up by its
    first few characters, which gives the lengths of the needles that start that way. The
    substrings of those lengths are then matched by equality.
    """
    length = F.length("needle")
    needles, seen = materialize_measured(
        needles,
        shortest=F.min(length),
        longest=F.max(length),
        spaced=F.bool_or(F.col("needle").contains(" ")),
    )
    shortest, longest = (
        F.lit(seen[extreme] or 1) for extreme in ("shortest", "longest")
    )
    heads = needles.groupBy(F.left("needle", shortest).alias("_head"), *group)
    lengths = heads.agg(F.collect_set(length).alias("_lengths"))

    pieces = F.array("text") if seen["spaced"] else F.split("text", " ")
    last_start = F.length("_piece") - shortest + 1
    tails = (
        texts.withColumn("_piece", F.explode(pieces))
        .where(last_start >= 1)
        .withColumn("_start", F.explode(F.sequence(F.lit(1), last_start)))
        .withColumn("_tail", F.substr("_piece", "_start", longest))
        .withColumn("_head", F.left("_tail", shortest))
    )
    # Size estimates know nothing of the fan-out above. In a left join the tails are never the side
    # that is broadcast.
    cuts = (
        skew_aware_join(tails, lengths, ["_head", *group])
        .withColumn("_length", F.explode(F.coalesce("_lengths", F.array())))
        .select(*texts.columns, F.left("_tail", "_length").alias("needle"))
    )
    return skew_aware_join(cuts, needles, ["needle", *group], "inner")
