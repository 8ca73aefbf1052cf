"""City-level metrics. Window functions run only on rows aggregated by platform or month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopdex.functions.dates import utc_month
from shopdex.functions.text import strip
from shopdex.listings.cleaning import city_key, clean_listing_with_key
from shopdex.operators.keyed import top_n_per_key

TOTAL_LABEL = "ALL"
UNDETECTED_LABEL = "undetected"
SAMPLE_SIZE_PER_CITY = 5


def coverage(shops: DataFrame, curated: DataFrame) -> DataFrame:
    """Compute website and phone coverage by city and shop type, by city, and overall."""
    type_code = F.upper(strip("shop_type"))
    shop_types = (
        clean_listing_with_key(
            curated.where(type_code.isin("R", "M")), ["name", "street", "city"]
        )
        .groupBy("match_key")
        .agg(
            F.concat_ws(
                "", *[F.when(F.bool_or(type_code == t), t) for t in "RM"]
            ).alias("shop_type")
        )
    )
    shops_with_type = shops.join(shop_types, "match_key", "left").select(
        city_key().alias("city"),
        F.coalesce("shop_type", F.lit("unknown")).alias("shop_type"),
        "website",
        "phone",
    )
    counts = shops_with_type.rollup("city", "shop_type").agg(
        F.count("*").alias("shops"),
        F.count("website").alias("with_website"),
        F.count("phone").alias("with_phone"),
    )
    rates = {
        f"{c}_rate": F.col(f"with_{c}") / F.col("shops") for c in ("website", "phone")
    }
    return counts.where("shops > 0").fillna(TOTAL_LABEL).withColumns(rates)


def platform_shares(shops: DataFrame) -> DataFrame:
    """Compute each ``platform``'s share of shops and its rank, per city and overall."""
    platform = F.coalesce("platform", F.lit(UNDETECTED_LABEL)).alias("platform")
    counts = (
        shops.select(
            F.explode(F.array(city_key(), F.lit(TOTAL_LABEL))).alias("city"), platform
        )
        .groupBy("city", "platform")
        .agg(F.count("*").alias("shops"))
    )
    city_window = Window.partitionBy("city")
    is_detected = F.col("platform") != UNDETECTED_LABEL
    rank = F.rank().over(city_window.orderBy(is_detected.desc(), F.desc("shops")))
    return counts.withColumns(
        {
            "shop_share": F.col("shops") / F.sum("shops").over(city_window),
            "platform_rank": F.when(is_detected, rank),
        }
    )


def monthly_growth(lifetimes: DataFrame) -> DataFrame:
    """Count shops added and removed by city and month, with a running total of listed shops."""
    events = lifetimes.unpivot("city", ["first_seen", "left_at"], "event", "moment")
    monthly = (
        events.where("moment IS NOT NULL")
        .groupBy("city", utc_month("moment").alias("month_start"))
        .agg(
            F.count_if(F.col("event") == "first_seen").alias("entered"),
            F.count_if(F.col("event") == "left_at").alias("departed"),
        )
    )
    cumulative_window = Window.partitionBy("city").orderBy("month_start")
    return monthly.withColumn(
        "listed", F.sum(F.expr("entered - departed")).over(cumulative_window)
    )


def sample_by_city(
    shops: DataFrame, size: int = SAMPLE_SIZE_PER_CITY, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``size`` shops per city, with a sampling ``weight``.

    Shops are ordered by a hash of their ID and the seed, so the sample is independent of row order.
    """
    keyed = shops.withColumn("city_key", city_key())
    sort_key = F.xxhash64(F.lit(seed), "listing_id")
    sampled = top_n_per_key(
        keyed, ["city_key"], [sort_key, "listing_id"], size, "draw"
    ).drop("draw")
    totals = keyed.groupBy("city_key").agg(F.count("*").alias("city_shops"))
    weight = F.col("city_shops") / F.least("city_shops", F.lit(size))
    return sampled.join(totals, "city_key").withColumn("weight", weight)
