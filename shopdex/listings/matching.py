"""Fuzzy matching and clustering of duplicate or related listings whose match keys differ."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.functions.phones import standard_phone
from shopdex.functions.text import trigrams
from shopdex.listings.cleaning import (
    CONTACT_COLUMNS,
    IDENTITY_COLUMNS,
    clean_listing,
    is_complete,
    clean_listing_with_key,
)
from shopdex.listings.websites import brand_domain
from shopdex.operators.edit_join import edit_distance_self_join
from shopdex.operators.graphs import connected_components
from shopdex.operators.keyed import first_per_key, skew_aware_join
from shopdex.operators.set_join import jaccard_similarity_join
from shopdex.sources.host_rules import HostRules
from shopdex.sources.workspace import materialize

MAX_EDIT_DISTANCE = 2
MIN_KEY_SIMILARITY = 0.8

# Dummy value entered in forms when a phone number is required but unknown.
PLACEHOLDER_PHONE = "(000) 000-0000"


def near_duplicates(
    shops: DataFrame, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Find same-city shop pairs whose names and streets are each within ``max_distance`` edits."""
    normalized = shops.select(
        "listing_id", *[F.lower(c).alias(c) for c in IDENTITY_COLUMNS]
    ).dropna()
    # Street goes first because it is more selective: shops in a chain share a name.
    pairs = edit_distance_self_join(
        normalized, "listing_id", ["city"], ["street", "name"], max_distance
    )
    return pairs.select("left_id", "right_id", "name_distance", "street_distance")


def cluster_duplicates(
    listings: DataFrame, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Assign exact and near duplicates one ``shop_id`` and their cluster's first non-null contacts.

    Exact duplicates are collapsed into one row first, so they add no candidate pairs.
    """
    rows = clean_listing_with_key(listings).where(is_complete())
    value_columns = (*IDENTITY_COLUMNS, *CONTACT_COLUMNS)
    first_contacts = {
        c: F.min(F.when(F.isnotnull(c), F.struct("listing_id", c)))
        for c in CONTACT_COLUMNS
    }
    shops = materialize(
        first_per_key(
            rows.select("listing_id", "match_key", *value_columns),
            ["match_key"],
            ["listing_id"],
            copies=F.count("*"),
            **{f"first_{c}": agg_expr for c, agg_expr in first_contacts.items()},
        )
    )
    edges = near_duplicates(shops, max_distance).selectExpr(
        "left_id AS a", "right_id AS b"
    )
    shops = materialize(_with_component_id(shops.drop(*value_columns), edges))
    clusters = shops.groupBy("component").agg(
        F.min("listing_id").alias("shop_id"),
        F.sum("copies").alias("cluster_size"),
        *[F.min(f"first_{c}")[c].alias(c) for c in CONTACT_COLUMNS],
    )
    clusters_by_key = skew_aware_join(
        shops.select("match_key", "component"), clusters, ["component"]
    )
    members = skew_aware_join(
        rows.select("listing_id", "match_key"), clusters_by_key, ["match_key"]
    )
    return members.drop("match_key", "component")


def group_by_operator(listings: DataFrame, rules: HostRules) -> DataFrame:
    """Transitively group listings that share a phone, a brand domain, or a name and street."""
    phone = F.nullif(standard_phone("phone"), F.lit(PLACEHOLDER_PHONE))
    link_keys = {
        "phone": (phone, F.lit("")),
        "domain": (brand_domain(rules), F.lit("")),
        "identity": (F.lower("name"), F.lower("street")),
    }
    key_structs = [
        F.struct(
            F.lit(kind).alias("kind"), value.alias("value"), detail.alias("detail")
        )
        for kind, (value, detail) in link_keys.items()
    ]
    cleaned = clean_listing(listings, ["name", "street", "website", "phone"])
    listing_keys = materialize(
        cleaned.select("listing_id", F.inline(F.array(*key_structs))).dropna()
    )
    # Link each listing to the lowest id with the same key: one edge per listing, not all pairs.
    key_columns = ["value", "detail", "kind"]
    hubs = (
        listing_keys.groupBy(*key_columns)
        .agg(F.min("listing_id").alias("b"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    edges = skew_aware_join(listing_keys, hubs, key_columns, "inner").selectExpr(
        "listing_id AS a", "b"
    )
    members = materialize(_with_component_id(listings.select("listing_id"), edges))
    groups = members.groupBy("component").agg(
        F.min("listing_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_aware_join(members, groups, ["component"]).drop("component")


def _with_component_id(df: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).withColumnRenamed("node", "listing_id")
    joined = df.join(components, "listing_id", "left")
    return joined.withColumn("component", F.coalesce("component", "listing_id"))


def find_similar_to_curated(
    listings: DataFrame, curated: DataFrame, threshold: float = MIN_KEY_SIMILARITY
) -> DataFrame:
    """Pair listing and curated rows whose keys differ but have high trigram Jaccard similarity."""

    def select_match_keys(df: DataFrame, id_col: str) -> DataFrame:
        named_rows = clean_listing_with_key(df).where("name IS NOT NULL")
        return named_rows.select(id_col, F.col("match_key").alias("text"))

    left = select_match_keys(listings, "listing_id")
    right = select_match_keys(curated, "curated_id")
    return (
        jaccard_similarity_join(
            left.select("text"), right.select("text"), trigrams, threshold
        )
        .join(left.withColumnRenamed("text", "left_text"), "left_text")
        .join(right.withColumnRenamed("text", "right_text"), "right_text")
        .select("listing_id", "curated_id", "similarity")
    )
