"""Detect which platform hosts a shop's online menu."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.crawl.responses import get_site_responses, with_site_page
from shopdex.crawl.sites import get_distinct_websites
from shopdex.functions import markup, urls
from shopdex.listings.cleaning import clean_listing
from shopdex.listings.websites import with_website
from shopdex.operators.keyed import skew_aware_join
from shopdex.sources.host_rules import HostRules


def _first_matching_rule(hosts: Column, rules: HostRules) -> Column:
    """Return the ``rule_id`` and ``platform`` of the highest-priority rule matching any host."""

    def match_host(host: Column) -> Column:
        matches = [
            F.when(
                host.contains(rule.fragment),
                F.struct(
                    F.lit(rule.rule_id).cast("long").alias("rule_id"),
                    F.lit(rule.platform).cast("string").alias("platform"),
                ),
            )
            for rule in rules.of("platform")
        ]
        return F.coalesce(
            *matches, F.lit(None).cast("struct<rule_id: bigint, platform: string>")
        )

    return F.array_min(F.transform(hosts, match_host))


def platform_columns(rules: HostRules) -> dict[str, Column]:
    """Build ``platform_rule``: the rule for the platform that a page links to, embeds or loads."""
    return {
        "platform_rule": _first_matching_rule(
            markup.extract_linked_hosts("html"), rules
        )
    }


def platform_pages(
    listing: DataFrame,
    fetches: DataFrame,
    rules: HostRules,
    newest: DataFrame | None = None,
) -> DataFrame:
    """Return the responses required by ``detect_platforms``."""
    websites = with_website(listing.select("website"))
    return get_site_responses(fetches, websites, newest, **platform_columns(rules))


def detect_platforms(
    listing: DataFrame, responses: DataFrame, rules: HostRules
) -> DataFrame:
    """Add ``platform`` and ``evidence``, matching the website's host first and then its page."""
    pages = responses.select("page_key", "ok", "platform_rule")
    website_pages = with_site_page(get_distinct_websites(listing), pages).withColumn(
        "own_rule", _first_matching_rule(F.array(urls.host("website")), rules)
    )
    evidence = F.when(F.isnotnull("own_rule"), "website").when(
        F.isnotnull("page.platform_rule"), "page"
    )
    platforms = website_pages.select(
        "website",
        F.coalesce("own_rule", "page.platform_rule")["platform"].alias("platform"),
        evidence.alias("evidence"),
    )
    return skew_aware_join(clean_listing(listing), platforms, ["website"])
