"""Screen hosts against a rules table of any size, rather than rules inlined as configuration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.functions import urls
from shopdex.functions.text import strip
from shopdex.listings.websites import with_website
from shopdex.operators.fragment_join import find_contained_fragments
from shopdex.operators.keyed import skew_aware_join
from shopdex.search.candidates import is_link
from shopdex.sources.workspace import materialize

CLAIMED_LIST_NAME = "claimed"


def count_hits_by_host(hits: DataFrame) -> DataFrame:
    """Count the distinct ``hits`` for each ``host`` linked from search results."""
    host = urls.host(strip("href")).alias("host")
    links = hits.where(is_link()).select("search_id", "layout", "pos", host).distinct()
    return links.groupBy("host").agg(F.count("*").alias("hits"))


def build_claimed_domain_rules(curated: DataFrame) -> DataFrame:
    """Build a rule for each curated website's domain, which no other shop should be assigned."""
    domain = urls.domain("website").alias("fragment")
    rules = with_website(curated).select(
        F.lit(CLAIMED_LIST_NAME).alias("list_name"), domain
    )
    return rules.where(F.col("fragment").contains("."))


def match_host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every distinct rule (``list_name``, ``fragment``) found in its ``host``.

    A match is ``strict`` if it aligns with DNS label boundaries: the host equals the fragment, is
    a subdomain of it, or starts with a fragment that ends in a dot.
    """
    hosts = materialize(hosts)
    rules = materialize(rules.select("list_name", "fragment").distinct())
    pairs = find_contained_fragments(hosts.selectExpr("host AS text"), rules).toDF(
        "host", "fragment"
    )
    host, fragment = F.col("host"), F.col("fragment")
    is_in_domain = F.concat(F.lit("."), host).endswith(F.concat(F.lit("."), fragment))
    is_strict = F.when(fragment.endswith("."), host.startswith(fragment)).otherwise(
        is_in_domain
    )
    joined = skew_aware_join(pairs, rules, ["fragment"])
    matches = materialize(
        joined.select("host", "list_name", "fragment", is_strict.alias("strict"))
    )
    return skew_aware_join(hosts, matches, ["host"], "inner")


def exclude_matching_hosts(
    df: DataFrame, rules: DataFrame, strict: bool = False
) -> DataFrame:
    """Drop rows whose ``host`` matches a rule. With ``strict``, only whole-label matches count."""
    matches = match_host_rules(df.select("host").distinct(), rules)
    banned = matches.where("strict") if strict else matches
    return skew_aware_join(df, banned.select("host").distinct(), ["host"], "anti")
