"""Tables maintained by plain streaming aggregations, backed by Spark's state store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.crawl.responses import FETCH_ORDER, parse_responses
from shopdex.listings.cleaning import is_complete, clean_listing_with_key
from shopdex.listings.history import clean_saved
from shopdex.operators.keyed import first_per_key
from shopdex.sources.workspace import materialize
from shopdex.streaming.arrivals import store_aggregate


def maintain_responses(fetches_df: DataFrame, folder: str) -> DataFrame:
    """Maintain each page's latest fetch, latest successful fetch and first fetch time."""
    pages_df = (
        parse_responses(fetches_df)
        .groupBy(F.xxhash64("page_key"), "page_key")
        .agg(
            F.max(F.struct(*FETCH_ORDER, "status")).alias("last"),
            F.max(F.when(F.col("ok"), F.struct(*FETCH_ORDER))).alias("last_ok"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
        .selectExpr(
            "page_key",
            "last.fetch_id",
            "last.fetched_at",
            "last.status",
            "last_ok.fetch_id AS last_ok_fetch_id",
            "last_ok.fetched_at AS last_ok_at",
            "first_fetched_at",
        )
    )
    return store_aggregate(pages_df, folder, ["page_key"])


def maintain_first_sightings(
    saved_df: DataFrame, curated_df: DataFrame, folder: str
) -> DataFrame:
    """Maintain each shop's earliest saved row and whether the shop is in the curated listings."""
    complete_df = clean_saved(saved_df).where(is_complete())
    detail_columns = ["name", "street", "city", "source"]
    earliest_df = first_per_key(
        complete_df.select("match_key", "saved_at", "row_id", *detail_columns),
        ["match_key"],
        ["saved_at", "row_id"],
    )
    curated_keys_df = materialize(
        clean_listing_with_key(curated_df, detail_columns[:3])
        .select("match_key")
        .distinct()
    )
    shops_df = earliest_df.join(
        curated_keys_df.withColumn("checked", F.lit(True)), "match_key", "left"
    ).select(
        "match_key",
        F.col("saved_at").alias("first_seen"),
        *detail_columns,
        F.isnotnull("checked").alias("is_curated"),
    )
    return store_aggregate(shops_df, folder, ["match_key"])
