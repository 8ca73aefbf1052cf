"""Entity resolution jobs that link listings of the same shop or operator."""

from pyspark.sql import DataFrame, SparkSession

from shopdex.listings import identity, matching
from shopdex.listings.cleaning import IDENTITY_COLUMNS, distinct_shops
from shopdex.sources.tables import Tables


def near_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of shops in the same city whose names and streets are each within two edits.

    Returns one row per pair, with both edit distances. All pairs are found regardless of city size.
    """
    shops = distinct_shops(Tables(spark, data_dir)["listings"], IDENTITY_COLUMNS)
    return matching.near_duplicates(shops)


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates transitively, assigning one ``shop_id`` per cluster.

    Returns one row per complete listing, with the first website and phone found in its cluster.
    """
    return matching.cluster_duplicates(Tables(spark, data_dir)["listings"])


def operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings that are likely operated by the same company.

    Listings are linked transitively by a shared phone, brand domain, or name and street. Returns
    one row per listing.
    """
    tables = Tables(spark, data_dir)
    return matching.group_by_operator(tables["listings"], tables.rules)


def approx_curated_matches(
    spark: SparkSession, data_dir: str, threshold: float = matching.MIN_KEY_SIMILARITY
) -> DataFrame:
    """Fuzzy-match listings to curated rows, excluding exact matches.

    Returns one row per pair whose match keys have a trigram similarity of at least ``threshold``.
    All such pairs are found.
    """
    tables = Tables(spark, data_dir)
    return matching.find_similar_to_curated(
        tables["listings"], tables["curated_listings"], threshold
    )


def match_shops_at_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match listings one-to-one to curated shops by address, to repair names at shared addresses.

    Returns one row per listing with a street and a city. Identical names are matched first, and the
    rest are assigned to minimize the total edit distance.
    """
    tables = Tables(spark, data_dir)
    return identity.match_curated_by_address(
        tables["listings"], tables["curated_listings"]
    )
