"""Verify that a website is live and mentions the shop's name before using it or its phone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.crawl import audit, sites
from shopdex.crawl.responses import phone_columns
from shopdex.functions import markup, urls
from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.functions.text import strip
from shopdex.operators.keyed import first_per_key, skew_aware_join
from shopdex.operators.selection import transform_selected
from shopdex.search.websites import with_search_results
from shopdex.sources.host_rules import HostRules
from shopdex.sources.workspace import materialize

# Report metrics, each mapped to the SQL predicate for the verified listing rows it counts.
OUTCOME_CONDITIONS = {
    "websites_kept": "found_by = 'listed'",
    "websites_replaced": "found_by != 'listed' AND old_website IS NOT NULL",
    "websites_added": "found_by IS NOT NULL AND old_website IS NULL",
    "websites_dropped": "found_by IS NULL AND old_website IS NOT NULL",
    "phones_filled": "phone_filled",
}


def build_website_candidates(
    listing: DataFrame,
    search_results: DataFrame,
    domain_suffixes: Sequence[str],
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Return each candidate ``website`` for the named rows of a cleaned listing, ranked by ``turn``.

    The ``listed`` website ranks first, then ``search`` results, then a ``guess`` per domain suffix.
    """

    def tag_with_source(source: str, websites: Column) -> Column:
        non_null_websites = F.array_compact(
            F.coalesce(websites.cast("array<string>"), F.array())
        )
        found_by = F.lit(source).alias("found_by")
        return F.transform(
            non_null_websites,
            lambda website: F.struct(found_by, website.alias("website")),
        )

    named_rows = listing.where("name IS NOT NULL").select(
        "listing_id", "name", "city", "website"
    )
    non_empty_results = materialize(
        search_results.select("query_key", "urls").where("size(urls) > 0")
    )
    ordered_candidates = F.concat(
        tag_with_source("listed", F.array("website")),
        tag_with_source(
            "search", F.coalesce("first_result.urls", "second_result.urls")
        ),
        tag_with_source(
            "guess",
            F.array(*sites.build_guessed_urls(sites.name_slug(), domain_suffixes)),
        ),
    )
    return (
        with_search_results(named_rows, non_empty_results, state)
        .select(
            "listing_id",
            "name",
            F.posexplode(ordered_candidates).alias("turn", "offer"),
        )
        .select("listing_id", "name", "turn", "offer.*")
    )


def select_first_verified(
    candidates: DataFrame, responses: DataFrame, fetches: DataFrame, rules: HostRules
) -> DataFrame:
    """Select each listing's first candidate that is live, not parked or banned, and names the shop.

    ``responses`` must include the ``parking_columns``. Text is extracted only from pages that pass
    the other checks.
    """
    classified = audit.classify_websites(
        candidates.select("website").distinct(), responses
    )
    reachable = classified.where("status IN ('live', 'moved')").select(
        "website", "fetch_id", urls.canonical(strip("final_url")).alias("final_site")
    )
    allowed = materialize(
        reachable.where(~rules.match(urls.host("final_site"), "search_ban"))
    )
    text = F.lower(markup.visible_text(F.ifnull("html", F.lit("")))).alias("text")
    page_texts = transform_selected(
        fetches,
        allowed.select("fetch_id"),
        lambda df: df.select("fetch_id", text).distinct(),
    )
    joined = skew_aware_join(
        skew_aware_join(candidates, allowed, ["website"], "inner"),
        page_texts,
        ["fetch_id"],
        "inner",
    )
    verified = joined.where(F.col("text").contains(F.lower("name"))).drop(
        "name", "text"
    )
    return first_per_key(verified, ["listing_id"], ["turn"])


def apply_verified_websites(
    listing: DataFrame, verified: DataFrame, fetches: DataFrame, rules: HostRules
) -> DataFrame:
    """Apply ``select_first_verified`` websites to a cleaned listing and fill in missing phones."""
    brand_sites = sites.get_brand_sites(verified, rules)
    responses = sites.get_crawl_responses(brand_sites, fetches, **phone_columns())
    phones = sites.crawl_sites(brand_sites, responses.where("ok")).selectExpr(
        "site", "phone AS shown"
    )
    verified_with_phones = skew_aware_join(
        verified.withColumn("site", urls.canonical("website")), phones, ["site"]
    )
    updated_columns = {
        "website": F.col("final_site"),
        "old_website": F.col("website"),
        "phone": F.coalesce("phone", "shown"),
        "phone_filled": F.isnull("phone") & F.isnotnull("shown"),
    }
    return (
        listing.join(verified_with_phones.drop("website"), "listing_id", "left")
        .withColumns(updated_columns)
        .select(*listing.columns, "old_website", "found_by", "fetch_id", "phone_filled")
    )
