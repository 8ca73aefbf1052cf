"""Classify listing websites by host and domain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.functions import urls
from shopdex.functions.text import literal_pattern
from shopdex.listings.cleaning import clean_listing
from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.sources.host_rules import HostRules

# Maps each rule list to a host class. The first match wins; unmatched hosts are brands.
HOST_CLASSES = {"directory": "directory", "social": "social", "search_ban": "banned"}


def with_website(listing: DataFrame) -> DataFrame:
    """Clean the ``website`` column and keep the rows where it is not null."""
    return clean_listing(listing, ["website"]).where("website IS NOT NULL")


def filter_missing_website(listing: DataFrame) -> DataFrame:
    return clean_listing(listing, ["website"]).where("website IS NULL")


def brand_domain(rules: HostRules) -> Column:
    """Return the domain of a cleaned ``website`` if it could be the shop's own, otherwise null."""
    domain = urls.domain("website")
    return F.when(
        domain.contains(".") & ~rules.match(urls.host("website"), "search_ban"), domain
    )


def classify_hosts(listing: DataFrame, rules: HostRules) -> DataFrame:
    """Classify each host by both substring matching and whole-label matching.

    A mismatch between the two classes indicates a false positive from a short rule fragment.
    """
    hosts = with_website(listing).groupBy(urls.host("website").alias("host"))
    substring_cases = [
        F.when(rules.match("host", name), label) for name, label in HOST_CLASSES.items()
    ]
    strict_cases = [
        F.when(_matches_host_labels(rules.fragments(name)), label)
        for name, label in HOST_CLASSES.items()
    ]
    return hosts.agg(F.count("*").alias("listing_count")).withColumns(
        {
            "host_class": F.coalesce(*substring_cases, F.lit("brand")),
            "strict_class": F.coalesce(*strict_cases, F.lit("brand")),
        }
    )


def _matches_host_labels(fragments: list[str]) -> Column:
    """Match ``host`` against fragments and their subdomains; a trailing dot means prefix match."""
    patterns = [
        (
            f"^{literal_pattern(text)}"
            if text.endswith(".")
            else rf"(?:^|\.){literal_pattern(text)}\z"
        )
        for text in fragments
    ]
    return F.col("host").rlike("|".join(patterns)) if patterns else F.lit(False)


def find_chain_domains(listing: DataFrame, rules: HostRules) -> DataFrame:
    """Return brand domains shared by two or more addresses, with their most frequent shop name."""
    cleaned = clean_listing(listing, ["name", "street", "city", "website"])
    shops = (
        with_columns_evaluated_once(cleaned, domain=brand_domain(rules))
        .dropna(subset=["domain", "street", "city"])
        .groupBy("domain", *[F.lower(c).alias(c) for c in ("name", "street", "city")])
        .agg(F.count("*").alias("rows"))
    )
    domain_stats = shops.groupBy("domain").agg(
        F.sum("rows").alias("listing_count"),
        F.count_distinct("street", "city").alias("addresses"),
        F.count_distinct("city").alias("cities"),
    )
    frequency_order = F.when(F.isnotnull("name"), F.struct(-F.col("rows"), "name"))
    common_names = (
        shops.groupBy("domain", "name")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("domain")
        .agg(F.min_by("name", frequency_order).alias("common_name"))
    )
    return domain_stats.where("addresses >= 2").join(common_names, "domain")
