"""Truth discovery: infer the true values from conflicting claims, and each source's reliability.

An item has one true value per field. A source that covers the item includes that value in its
claims with a source-specific probability, and its other claims are drawn at random from many false
values (after Dong, Berti-Équille and Srivastava, VLDB 2009). Agreement is therefore evidence, and a
source that claims several values gives less weight to each. The probabilities are estimated with
expectation maximisation (EM).

Values claimed by the same set of sources are equally likely, so each item is aggregated to one
claim group per source set, however many values it has. EM then iterates over the distinct patterns
of claim groups.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.sources.workspace import materialize

# Maps each field to its per-source reliabilities, in source order.
Reliabilities = Mapping[str, Sequence[float]]

# Assumed number of possible values per item. Sets the chance that sources agree on a false value.
NUM_POSSIBLE_VALUES = 100
# Prior reliability of a source, and the weight of that prior as a pseudo-count of items.
PRIOR_RELIABILITY, PRIOR_ITEMS = 0.8, 2

_MOST_ROUNDS, _TOLERANCE = 30, 2e-3


class Claims:
    """Claims given as rows of ``item``, ``field``, ``value`` and ``source`` (one of ``sources``).

    Duplicate rows count once, and rows containing a null are dropped.
    """

    def __init__(self, rows: DataFrame, sources: Sequence[str]):
        self.sources = list(sources)
        source_bit = F.coalesce(
            *[F.when(F.col("source") == s, 1 << i) for i, s in enumerate(sources)]
        )
        claim_group = F.struct("backers", "count", "value")
        grouped_claims = (
            rows.select("item", "field", "value", source_bit.alias("bit"))
            .dropna()
            .groupBy("item", "field", "value")
            .agg(F.bit_or("bit").alias("backers"))
            .groupBy("item", "field", "backers")
            .agg(F.count("*").alias("count"), F.min("value").alias("value"))
            .groupBy("item", "field")
            .agg(F.sort_array(F.collect_list(claim_group)).alias("offers"))
        )
        array_exprs = (
            "offers.backers",
            "offers.count AS counts",
            "offers.value AS values",
        )
        self._items = materialize(
            grouped_claims.selectExpr("item", "field", *array_exprs)
        )

    def reliabilities(self) -> Reliabilities:
        """Estimate source reliabilities from multi-source items; the others are uninformative."""
        items_by_pattern = self._items.where(_source_count() > 1).groupBy(
            "field", "backers", "counts"
        )
        patterns = materialize(items_by_pattern.agg(F.count("*").alias("items")))

        def estimate_reliability(source_index: int) -> Column:
            mass = F.zip_with(
                "beliefs", "counts", lambda posterior, count: posterior * count
            )
            expected_correct = F.sum(
                F.col("items") * _sum_for_source(source_index, mass)
            )
            items_covered = F.sum(
                F.when(F.col("sizes")[source_index] > 0, F.col("items")).otherwise(0)
            )
            return F.round(
                (expected_correct + PRIOR_ITEMS * PRIOR_RELIABILITY)
                / (items_covered + PRIOR_ITEMS),
                6,
            )

        estimates, current = (
            F.array(*map(estimate_reliability, range(len(self.sources)))),
            {},
        )
        for _ in range(_MOST_ROUNDS):
            previous = current
            current = dict(
                self._believed(patterns, current)
                .groupBy("field")
                .agg(estimates)
                .collect()
            )
            deltas = (math.dist(current[field], previous[field]) for field in previous)
            if len(previous) == len(current) and all(
                delta < _TOLERANCE for delta in deltas
            ):
                break
        return current

    def settled(self, reliabilities: Reliabilities) -> DataFrame:
        """Return the most likely ``value`` and its ``confidence`` for each item and field.

        ``candidates`` counts the distinct values and ``sources`` the sources that claim any.
        ``voted`` is the value claimed by the most sources. For both ``value`` and ``voted``, ties
        go to the smallest value.
        """

        def top_value(scores: Column) -> Column:
            ranked = F.zip_with(
                scores, "values", lambda s, v: F.struct(-s, v.alias("value"))
            )
            return F.array_min(ranked)["value"]

        return self._believed(self._items, reliabilities).select(
            "item",
            "field",
            top_value(F.col("beliefs")).alias("value"),
            F.array_max("beliefs").alias("confidence"),
            _array_sum(F.col("counts")).cast("long").alias("candidates"),
            _source_count().alias("sources"),
            top_value(F.transform("backers", F.bit_count)).alias("voted"),
        )

    def _believed(self, items: DataFrame, reliabilities: Reliabilities) -> DataFrame:
        """Add per-source claim counts as ``sizes``, and each group's per-value posterior as ``beliefs``."""
        source_indices = range(len(self.sources))
        field_cases = [
            F.when(F.col("field") == f, F.lit(list(values)))
            for f, values in reliabilities.items()
        ]
        df = with_columns_evaluated_once(
            items,
            trust=F.coalesce(
                *field_cases, F.lit([PRIOR_RELIABILITY] * len(source_indices))
            ),
            sizes=F.array(
                *[_sum_for_source(i, F.col("counts")) for i in source_indices]
            ),
        )
        # Likelihood ratio of a source's claims when they include the true value versus when they don't.
        ratio = f"greatest(try_divide({NUM_POSSIBLE_VALUES} * t / greatest(1 - t, 1e-6), n), 1d)"
        df = with_columns_evaluated_once(
            df, ratios=F.expr(f"zip_with(trust, sizes, (t, n) -> {ratio})")
        )
        product = " * ".join(
            f"if(bit_get(b, {i}) = 1, ratios[{i}], 1d)" for i in source_indices
        )
        df = with_columns_evaluated_once(
            df, odds=F.expr(f"transform(backers, b -> {product})")
        )
        claimed_mass = _array_sum(
            F.zip_with("odds", "counts", lambda odds, count: odds * count)
        )
        unclaimed_mass = F.greatest(
            NUM_POSSIBLE_VALUES - _array_sum(F.col("counts")), F.lit(0)
        )
        df = with_columns_evaluated_once(df, total=claimed_mass + unclaimed_mass)
        return with_columns_evaluated_once(
            df, beliefs=F.expr("transform(odds, o -> o / total)")
        )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _sum_for_source(source_index: int, values: Column) -> Column:
    return _array_sum(
        F.zip_with(
            "backers", values, lambda mask, x: F.bit_get(mask, F.lit(source_index)) * x
        )
    )


def _source_count() -> Column:
    return F.bit_count(
        F.aggregate("backers", F.lit(0), lambda acc, mask: acc.bitwiseOR(mask))
    )
