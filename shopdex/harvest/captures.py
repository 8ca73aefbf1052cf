"""Categorize captures (visits to a finder) and select the latest ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopdex.functions.text import contains_any
from shopdex.operators.keyed import last_per_key, skew_aware_join
from shopdex.sources.tables import LISTING_COLUMNS

# Keywords that identify the shop category in the caption of a filter switch.
MEDICINAL_KEYWORDS = ("medicinal", "medical", "alternative treatment", "atc")
ADULT_USE_KEYWORDS = ("adult-use", "adult use", "recreational")


def with_category(captures: DataFrame) -> DataFrame:
    """Add the ``medicinal_on`` and ``adult_use_on`` flags and the derived ``category``."""

    def is_switch_pressed(keywords: tuple[str, ...]) -> Column:
        any_pressed = F.exists(
            "switches",
            lambda switch: switch.pressed
            & contains_any(F.lower(switch.caption), keywords),
        )
        return F.coalesce(any_pressed, F.lit(False))

    medicinal = F.col("medicinal_on")
    adult_use = F.col("adult_use_on")
    category = (
        F.when(medicinal & adult_use, "both")
        .when(medicinal, "medicinal")
        .when(adult_use, "adult_use")
        .otherwise("default")
    )
    flags = {
        "medicinal_on": is_switch_pressed(MEDICINAL_KEYWORDS),
        "adult_use_on": is_switch_pressed(ADULT_USE_KEYWORDS),
    }
    return captures.withColumns(flags).withColumn("category", category)


def filter_by_category(captures: DataFrame, *categories: str) -> DataFrame:
    return with_category(captures).where(F.col("category").isin(*categories))


def get_latest_captures(captures: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest capture per finder URL and any ``extra_keys``."""
    order_by = ["captured_at", "capture_id"]
    return last_per_key(
        captures.select("url", *extra_keys, *order_by), ["url", *extra_keys], order_by
    )


def filter_by_captures(df: DataFrame, captures: DataFrame) -> DataFrame:
    """Keep the rows whose ``capture_id`` appears in ``captures``."""
    return skew_aware_join(df, captures.select("capture_id"), ["capture_id"], "semi")


def filter_captures_with_rows(captures: DataFrame, df: DataFrame) -> DataFrame:
    """Keep the captures that have at least one row in ``df``."""
    return captures.join(df.select("capture_id").distinct(), "capture_id", "semi")


def to_listing(records: DataFrame, captures: DataFrame) -> DataFrame:
    """Convert harvested records of known captures to the listing schema.

    ``phone`` is set to null and ``source`` to the finder URL.
    """
    sources = captures.select("capture_id", F.col("url").alias("source"))
    listing = skew_aware_join(records, sources, ["capture_id"], "inner")
    provenance_columns = [
        c for c in records.columns if c not in (*LISTING_COLUMNS, "reason")
    ]
    return listing.withColumn("phone", F.lit(None).cast("string")).select(
        *provenance_columns,
        *LISTING_COLUMNS,
        *[c for c in records.columns if c == "reason"]
    )


def typed_listing(harvested: DataFrame, captures: DataFrame) -> DataFrame:
    """Return each finder's latest recreational (R) and medicinal (M) harvest.

    Shops that appear in both are flagged with ``in_both``.
    """
    shop_type = F.when(F.col("category") == "medicinal", "M").otherwise("R")
    eligible_captures = filter_by_category(
        captures, "medicinal", "adult_use", "default"
    )
    latest_captures = get_latest_captures(
        filter_captures_with_rows(eligible_captures, harvested).withColumn(
            "shop_type", shop_type
        ),
        "shop_type",
    )
    records = skew_aware_join(
        harvested,
        latest_captures.select("capture_id", "shop_type"),
        ["capture_id"],
        "inner",
    )
    # Each harvest is already deduplicated by shop, so a window partition holds one or two rows.
    shop_window = Window.partitionBy(
        *map(F.lower, ("name", "street", "city")), "source"
    )
    return records.withColumn("in_both", F.count("*").over(shop_window) > 1)
