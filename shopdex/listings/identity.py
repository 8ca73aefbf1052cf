"""Entity resolution for shops that share an address or have been renamed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.listings.cleaning import match_key
from shopdex.listings.history import RUN_KEY, SHOP_KEY, clean_saved, get_next_runs
from shopdex.listings.merging import ADDRESS_KEY, with_address_key
from shopdex.operators.graphs import connected_components
from shopdex.operators.keyed import first_per_key, last_per_key, skew_aware_join
from shopdex.operators.name_pairs import min_cost_name_pairs
from shopdex.sources.workspace import materialize


def match_curated_by_address(listing: DataFrame, curated: DataFrame) -> DataFrame:
    """Match each listing that has an address to a curated shop at that address, by name.

    A null name is treated as empty. ``curated_id``, ``curated_name`` and the edit ``distance`` are
    null for listings left unmatched because the address has too few curated shops.
    """
    listed_shops = with_address_key(listing).dropna(subset=ADDRESS_KEY)
    listed_shops = listed_shops.select(
        "listing_id", *ADDRESS_KEY, F.expr("nvl(lower(name), '') AS name")
    )
    curated_shops = with_address_key(curated).selectExpr(
        *ADDRESS_KEY, "lower(name) AS name", "curated_id", "name AS curated_name"
    )
    join_keys = [*ADDRESS_KEY, "name"]
    curated_shops = materialize(
        first_per_key(curated_shops.dropna(), join_keys, ["curated_id"])
    )
    pairs = min_cost_name_pairs(listed_shops, curated_shops, ADDRESS_KEY)
    curated_pairs = pairs.join(
        curated_shops.withColumnRenamed("name", "partner"), [*ADDRESS_KEY, "partner"]
    )
    matched = skew_aware_join(listed_shops, curated_pairs, join_keys)
    return matched.select("listing_id", "curated_id", "curated_name", "distance")


def sightings(snapshots: DataFrame) -> DataFrame:
    """Return the last row of each named shop per run, with its first row's id as ``first_row_id``."""
    named_rows = clean_saved(snapshots).where("name IS NOT NULL")
    rows = named_rows.select(*RUN_KEY, "match_key", "row_id", "name", "street", "city")
    return last_per_key(
        rows, [*RUN_KEY, "match_key"], ["row_id"], first_row_id=F.min("row_id")
    )


def renames(observations: DataFrame) -> DataFrame:
    """Detect renames by pairing the names removed from an address in a run with those added there."""
    with_address = observations.dropna(subset=["street", "city"]).withColumns(
        {column: F.lower(column) for column in ("name", "street", "city")}
    )
    group_keys = [*RUN_KEY, "street", "city"]
    with_next_run = skew_aware_join(
        with_address, get_next_runs(observations).dropna(), RUN_KEY, "inner"
    )
    previous_run = with_next_run.withColumn("saved_at", F.col("next_at"))
    return (
        min_cost_name_pairs(previous_run, with_address, group_keys)
        .where("distance > 0")
        .select(
            *group_keys,
            F.col("name").alias("old_name"),
            F.col("partner").alias("new_name"),
            "distance",
            match_key("name").alias("old_key"),
            match_key("partner").alias("new_key"),
        )
    )


def identities(observations: DataFrame, rename_pairs: DataFrame) -> DataFrame:
    """Map each source's match keys to a shop: a connected component of the rename graph."""
    shop_keys = materialize(
        observations.groupBy(*SHOP_KEY).agg(
            F.min("first_row_id").alias("node"),
            F.max(F.struct("saved_at", "row_id", "name")).alias("last"),
        )
    )
    edges = rename_pairs
    for key_column, node_column in (("old_key", "a"), ("new_key", "b")):
        nodes = shop_keys.select(*SHOP_KEY, "node").toDF(
            "source", key_column, node_column
        )
        edges = edges.join(nodes, ["source", key_column])
    edges = materialize(edges.select("a", "b"))

    members = (
        shop_keys.join(connected_components(edges), "node", "left")
        .join(edges.groupBy(F.col("a").alias("node")).count(), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    shops = members.groupBy("component").agg(
        F.min("node").alias("shop_id"),
        F.max("last")["name"].alias("current_name"),
        F.zeroifnull(F.sum("count")).alias("renames"),
    )
    return skew_aware_join(
        members.select(*SHOP_KEY, "component"), shops, ["component"]
    ).drop("component")
