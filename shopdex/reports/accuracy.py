"""Accuracy metrics for harvested listings, measured against the curated listings."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.functions.text import strip
from shopdex.listings.cleaning import IDENTITY_COLUMNS, clean_listing_with_key
from shopdex.operators.keyed import skew_aware_join
from shopdex.sources.workspace import materialize

# Bit positions in a shop's source bitmask: curated, curated as medicinal, then one per harvest.
_SHEET, _MEDICINAL, _FIRST_HARVEST = range(3)


def compare_harvests(
    harvests: Mapping[str, DataFrame],
    curated: DataFrame,
    medicinal_only: Collection[str],
) -> DataFrame:
    """Return one row per harvest, counting the curated shops it found, misnamed or missed."""
    is_medicinal = F.upper(strip("shop_type")) == "M"
    curated_mask = F.when(is_medicinal, 1 << _SHEET | 1 << _MEDICINAL).otherwise(
        1 << _SHEET
    )
    job_bits = list(enumerate(harvests, _FIRST_HARVEST))
    harvest_dfs = [
        _select_complete_shops(harvests[job], F.lit(1 << bit)) for bit, job in job_bits
    ]
    shops = materialize(
        reduce(
            DataFrame.union, harvest_dfs, _select_complete_shops(curated, curated_mask)
        )
        .groupBy("match_key")
        .agg(F.min("address").alias("address"), F.bit_or("listers").alias("listers"))
    )
    is_curated = _is_bit_set("listers", _SHEET)
    addresses = shops.groupBy("address").agg(
        F.bool_or(is_curated).alias("is_known_address"),
        F.bit_or(F.when(is_curated, 0).otherwise(F.col("listers"))).alias("misnamers"),
    )

    def build_metrics(bit: int, job: str) -> Column:
        is_expected = _is_bit_set(
            "listers", _MEDICINAL if job in medicinal_only else _SHEET
        )
        is_harvested = _is_bit_set("listers", bit)
        has_other_name = _is_bit_set("misnamers", bit)
        conditions = {
            "checked": is_expected,
            "found": is_expected & is_harvested,
            "misnamed": is_expected & ~is_harvested & has_other_name,
            "missed": is_expected & ~is_harvested & ~has_other_name,
            "harvested": is_harvested,
            "unchecked": is_harvested & ~F.col("is_known_address"),
        }
        counts = [
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        return F.struct(F.lit(job).alias("job"), *counts)

    return (
        skew_aware_join(shops, addresses, ["address"])
        .agg(F.array(*[build_metrics(bit, job) for bit, job in job_bits]).alias("jobs"))
        .select(F.inline_outer("jobs"))
        .withColumn("found_rate", F.try_divide("found", "checked"))
    )


def _select_complete_shops(df: DataFrame, source_mask: Column) -> DataFrame:
    address = F.struct(F.lower("street").alias("street"), F.lower("city").alias("city"))
    complete = clean_listing_with_key(df, IDENTITY_COLUMNS).dropna(
        subset=IDENTITY_COLUMNS
    )
    return complete.select(
        "match_key", address.alias("address"), source_mask.alias("listers")
    )


def _is_bit_set(mask_column: str, bit: int) -> Column:
    return F.bit_get(mask_column, F.lit(bit)) == 1
