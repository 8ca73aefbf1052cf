"""Enrich listings from other sources: contacts, previous output and the curated sheet."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.listings.cleaning import (
    CONTACT_COLUMNS,
    clean_listing,
    is_button_label,
    is_complete,
    clean_listing_with_key,
    standardize,
)
from shopdex.operators.keyed import last_per_key, skew_aware_join
from shopdex.sources.tables import LISTING_COLUMNS

ADDRESS_KEY = ("street_key", "city_key")

# Minimum fraction of a city's addresses that must share a zip code for it to be imputed.
MIN_ZIP_AGREEMENT = 0.9


def fill_missing_contacts(listing: DataFrame, contacts: DataFrame) -> DataFrame:
    """Fill missing websites and phones from ``contacts``, which must be unique by ``match_key``.

    Existing values are never overwritten. ``website_filled`` and ``phone_filled`` flag the filled
    values. Rows that already have both bypass the join, so ``listing`` is read twice.
    """
    contact_lookup = contacts.dropna(how="all", subset=CONTACT_COLUMNS).select(
        "match_key", F.struct(*CONTACT_COLUMNS).alias("contact")
    )
    rows = clean_listing_with_key(listing)
    is_missing_contact = F.isnull("website") | F.isnull("phone")
    joined = skew_aware_join(
        rows.where(is_missing_contact), contact_lookup, ["match_key"]
    )
    combined = joined.unionByName(
        rows.where(~is_missing_contact), allowMissingColumns=True
    )
    values = {c: F.coalesce(c, f"contact.{c}") for c in CONTACT_COLUMNS}
    flags = {
        f"{c}_filled": F.isnull(c) & F.isnotnull(f"contact.{c}")
        for c in CONTACT_COLUMNS
    }
    return combined.withColumns({**values, **flags}).drop("match_key", "contact")


def carry_over_websites(listing: DataFrame, saved: DataFrame | None) -> DataFrame:
    """Reuse each shop's website from its latest saved row to avoid searching for it again.

    If a saved row exists (``matched``), its website overrides the listing's even when blank, so an
    incorrect website stays removed. ``website_fill_only`` only fills nulls and never overrides.
    """
    if saved is None:
        defaults = {"matched": F.lit(False), "website_fill_only": F.col("website")}
        return clean_listing(listing).withColumns(defaults)
    latest_saved = last_per_key(
        clean_listing_with_key(saved, ["name", "street", "city", "website"]).select(
            "match_key", "saved_at", "row_id", F.struct("website").alias("saved")
        ),
        ["match_key"],
        ["saved_at", "row_id"],
    )
    is_matched = F.isnotnull("saved")
    return (
        skew_aware_join(
            clean_listing_with_key(listing),
            latest_saved.select("match_key", "saved"),
            ["match_key"],
        )
        .withColumns(
            {
                "matched": is_matched,
                "website": F.when(is_matched, F.col("saved.website")).otherwise(
                    F.col("website")
                ),
                "website_fill_only": F.coalesce("website", "saved.website"),
            }
        )
        .drop("match_key", "saved")
    )


def with_address_key(listing: DataFrame) -> DataFrame:
    """Clean the listing and add the ``ADDRESS_KEY`` columns. Several shops may share an address."""
    return clean_listing(listing).withColumns(
        {"street_key": F.lower("street"), "city_key": F.lower("city")}
    )


def repair_names(listing: DataFrame, curated: DataFrame) -> DataFrame:
    """Replace missing names and button labels with the address's curated name, if it is unique.

    Adds ``old_name`` and an ``outcome``: kept, repaired, ambiguous or unknown.
    """
    curated_names = (
        with_address_key(curated)
        .dropna(subset=["name", *ADDRESS_KEY])
        .groupBy(*ADDRESS_KEY)
        .agg(
            F.min_by("name", "curated_id").alias("checked_name"),
            (F.min(F.lower("name")) == F.max(F.lower("name"))).alias("unanimous"),
        )
    )
    outcome = (
        F.when(~is_button_label("name"), "kept")
        .when(F.col("unanimous"), "repaired")
        .when(~F.col("unanimous"), "ambiguous")
        .otherwise("unknown")
    )
    name = F.when(outcome == "repaired", F.col("checked_name")).otherwise(F.col("name"))
    return (
        skew_aware_join(with_address_key(listing), curated_names, ADDRESS_KEY)
        .withColumns({"old_name": F.col("name"), "name": name, "outcome": outcome})
        .drop(*ADDRESS_KEY, "checked_name", "unanimous")
    )


def fill_zips(
    listing: DataFrame, min_agreement: float = MIN_ZIP_AGREEMENT
) -> DataFrame:
    """Standardize zip codes and impute missing ones from the city's dominant zip code.

    Each address counts once per zip code, so duplicate listings cannot bias the result. Adds
    ``zip_filled``.
    """
    rows = standardize(with_address_key(listing))
    address_zips = rows.where("zip_ok").select(*ADDRESS_KEY, "zip").dropna().distinct()
    dominant_zips = (
        address_zips.groupBy("city_key", "zip")
        .agg(F.count("*").alias("votes"))
        .groupBy("city_key")
        .agg(
            F.max(F.struct("votes", "zip")).alias("usual"),
            F.sum("votes").alias("votes"),
        )
        .where(
            (F.col("usual.votes") > 1)
            & (F.col("usual.votes") / F.col("votes") >= min_agreement)
        )
    )
    zip_columns = {
        "zip": F.coalesce("zip", "usual.zip"),
        "zip_filled": F.isnull("zip") & F.isnotnull("usual"),
    }
    imputed = skew_aware_join(rows, dominant_zips, ["city_key"]).withColumns(
        zip_columns
    )
    return imputed.select(*listing.columns, "zip_filled")


def merge_sources(
    curated: DataFrame,
    feed_rows: DataFrame,
    listings: DataFrame,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Build one standardized record per shop from each column's highest-priority non-null value."""
    columns = [column for column in LISTING_COLUMNS if column != "source"]
    sources = {
        "in_curated": (curated, "curated_id", F.lit(0)),
        "in_feed": (feed_rows, "pull_id", F.col("record_no")),
        "in_listings": (listings, "listing_id", F.lit(0)),
    }
    ranked = [
        clean_listing_with_key(df, columns).select(
            "match_key",
            *columns,
            F.struct(
                F.lit(priority).alias("source"),
                F.col(id_col).alias("major"),
                tiebreaker.alias("minor"),
            ).alias("rank"),
        )
        for priority, (df, id_col, tiebreaker) in enumerate(sources.values())
    ]
    merged = (
        reduce(DataFrame.unionByName, ranked)
        .where(is_complete())
        .groupBy("match_key")
        .agg(
            *[
                F.min_by(c, F.when(F.isnotnull(c), F.col("rank"))).alias(c)
                for c in columns
            ],
            *[
                F.bool_or(F.col("rank.source") == i).alias(flag)
                for i, flag in enumerate(sources)
            ],
        )
    )
    return standardize(merged, state).select("match_key", *columns, *sources)
