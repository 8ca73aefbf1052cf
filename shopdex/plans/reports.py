"""Jobs that summarise the directory by city."""

from pyspark.sql import DataFrame, SparkSession

from shopdex.crawl.platforms import detect_platforms, platform_pages
from shopdex.listings.cleaning import distinct_shops
from shopdex.listings.history import compute_shop_lifetimes
from shopdex.reports import regions
from shopdex.sources.runs import Run
from shopdex.sources.tables import LISTING_COLUMNS, Tables
from shopdex.sources.workspace import materialize


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report website and phone coverage by city and shop type.

    City subtotals use ``ALL`` as the type; the grand total uses it as both type and city.
    """
    tables = Tables(spark, data_dir)
    shops = distinct_shops(tables["listings"], ["city", "website", "phone"])
    return regions.coverage(shops, tables["curated_listings"])


def platform_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank menu platforms by their share of shops, per city and overall (``ALL``).

    Shops without a known platform count towards the total as ``undetected``.
    """
    tables = Tables(spark, data_dir)
    columns = ["city", "website"]
    shops = materialize(distinct_shops(tables["listings"], columns).select(*columns))
    pages = platform_pages(shops, tables.spread("site_fetches"), tables.rules)
    return regions.platform_shares(detect_platforms(shops, pages, tables.rules))


def regional_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shops added to and removed from the directory, by city and month.

    A shop counts as removed only if no later run lists it. ``listed`` is the running total.
    """
    return regions.monthly_growth(
        compute_shop_lifetimes(Tables(spark, data_dir)["saved_listings"])
    )


def review_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = regions.SAMPLE_SIZE_PER_CITY,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``size`` shops per city and write them to CSV for manual review.

    The sample is deterministic for a given ``seed``. ``weight`` scales results to the whole city.
    """
    tables = Tables(spark, data_dir)
    shops = distinct_shops(tables["listings"]).select("listing_id", *LISTING_COLUMNS)
    with Run("review_sample", tables, out_dir, size=size, seed=seed) as run:
        sample = run.table("sample", lambda: regions.sample_by_city(shops, size, seed))
        run.csv(
            "sample_csv",
            sample,
            [*shops.columns, "weight"],
            order=["city_key", "listing_id"],
        )
    return sample.selectExpr("listing_id", "city_key AS city", "city_shops", "weight")
