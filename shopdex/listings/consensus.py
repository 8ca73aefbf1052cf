"""Collect each source's website and phone claims per shop, and evaluate the consensus values."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.functions import urls
from shopdex.functions.phones import standard_phone
from shopdex.listings.cleaning import (
    CONTACT_COLUMNS,
    IDENTITY_COLUMNS,
    clean_listing_with_key,
)
from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.sources.host_rules import HostRules

_CONSENSUS_COLUMNS = (*IDENTITY_COLUMNS, *CONTACT_COLUMNS)


def contact_claims(listings: Mapping[str, DataFrame], rules: HostRules) -> DataFrame:
    """Return the distinct contact claims of each source's listing, with the match key as ``item``.

    Websites are normalized to their domain and phones to the standard format. Banned domains are dropped.
    """
    source_dfs = [
        clean_listing_with_key(listing, _CONSENSUS_COLUMNS)
        .dropna(subset=IDENTITY_COLUMNS)
        .select(
            F.col("match_key").alias("item"),
            F.lit(source).alias("source"),
            *CONTACT_COLUMNS
        )
        for source, listing in listings.items()
    ]
    domain = urls.domain("website")
    contacts = with_columns_evaluated_once(
        reduce(DataFrame.union, source_dfs),
        website=F.when(
            domain.contains(".") & ~rules.match(domain, "search_ban"), domain
        ),
        phone=standard_phone("phone"),
    )
    return (
        contacts.unpivot(["item", "source"], CONTACT_COLUMNS, "field", "value")
        .dropna()
        .distinct()
    )


def website_accuracy(
    consensus: DataFrame, claims: DataFrame, curated: DataFrame
) -> dict:
    """Compute the accuracy of the consensus and of a plurality vote against curated domains.

    Only shops with conflicting claims that include a curated domain are evaluated.
    """
    labels = clean_listing_with_key(curated, _CONSENSUS_COLUMNS).select(
        F.col("match_key").alias("item"), urls.domain("website").alias("right")
    )
    claimed_domains = claims.where("field = 'website'").selectExpr(
        "item", "value AS right"
    )
    conflicts = consensus.where("field = 'website' AND candidates > 1")
    cases = (
        conflicts.join(labels.intersect(claimed_domains), "item")
        .groupBy("item")
        .agg(
            F.some(F.col("value") == F.col("right")).cast("int").alias("consensus"),
            F.some(F.col("voted") == F.col("right")).cast("int").alias("vote"),
        )
    )
    accuracies = [F.avg(name).alias(name) for name in ("consensus", "vote")]
    return cases.agg(F.count("*").alias("cases"), *accuracies).first().asDict()
