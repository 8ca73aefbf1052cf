"""Find discrepancies between the listing and the crawled sites for manual review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.crawl.responses import final_url, with_pages
from shopdex.crawl.sites import (
    get_brand_sites,
    crawl_sites,
    get_distinct_websites,
    get_crawl_responses,
)
from shopdex.functions import addresses, arrays, markup, phones, urls
from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.functions.text import strip
from shopdex.listings.cleaning import clean_listing
from shopdex.listings.merging import ADDRESS_KEY, with_address_key
from shopdex.listings.websites import with_website
from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.operators.keyed import first_per_key, skew_aware_join
from shopdex.sources.host_rules import HostRules

# An identical page served on this many domains indicates a domain broker rather than a shop.
MIN_PARKED_DOMAINS = 5

# Matches brokers' for-sale notices after the domain name has been masked with the word "domain".
_DOMAIN_FOR_SALE_PATTERN = r"domain(?: name)?(?: |<[^<>]*>)+(?:(?:is|may be) )?(?:for sale|parked)|buy this domain"


def phone_conflicts(
    listing: DataFrame, fetches: DataFrame, rules: HostRules
) -> DataFrame:
    """Return listed phone numbers missing from the page where the crawl found the site's number."""
    listed_phones = with_columns_evaluated_once(
        clean_listing(listing, ["website", "phone"]),
        site=urls.canonical("website"),
        listed_phone=phones.standard_phone("phone"),
    ).dropna(subset=["site", "listed_phone"])

    phone_numbers = F.array_union(
        markup.extract_tel_phones("html"), markup.extract_text_phones("html")
    )
    sites = get_brand_sites(listed_phones, rules)
    pages = get_crawl_responses(sites, fetches, phones=phone_numbers).withColumn(
        "phone", F.get("phones", 0)
    )
    site_phones = crawl_sites(sites, pages.where("ok")).selectExpr(
        "site", "phone AS site_phone", "fetch_id", "walk.find.phones"
    )
    return (
        skew_aware_join(listed_phones, site_phones, ["site"], "inner")
        .where(~F.array_contains("phones", F.col("listed_phone")))
        .select("listing_id", "listed_phone", "site_phone", "fetch_id")
    )


def _mask_own_domain() -> Column:
    """Lowercase the response body and replace the requested and final domains with "domain"."""
    body = F.lower("html")
    for url in (strip("url"), strip(final_url())):
        body = F.replace(body, urls.domain(url), F.lit("domain"))
    return body


def offers_domain() -> Column:
    """Return whether a fetched page says that its domain is for sale or parked."""
    return _mask_own_domain().rlike(_DOMAIN_FOR_SALE_PATTERN)


def parking_columns() -> dict[str, Column]:
    """Build ``offers_domain`` and ``body``, a hash of the masked page if it contains "for sale"."""
    body_hash = F.when(F.lower("html").contains("for sale"), F.md5(_mask_own_domain()))
    return {"offers_domain": offers_domain(), "body": body_hash}


def find_parking_pages(
    responses: DataFrame, min_domains: int = MIN_PARKED_DOMAINS
) -> DataFrame:
    """Return ``body`` hashes served by at least ``min_domains`` domains, counted after redirects."""
    return (
        responses.where("body IS NOT NULL")
        .groupBy("body")
        .agg(F.count_distinct(urls.domain(strip("final_url"))).alias("domains"))
        .where(F.col("domains") >= min_domains)
    )


def get_website_status(listing: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each listing that has a website, with the website's ``status`` and ``final_url``."""
    classified = classify_websites(get_distinct_websites(listing), responses).drop(
        "fetch_id"
    )
    return skew_aware_join(
        with_website(listing.select("listing_id", "website")), classified, ["website"]
    )


def classify_websites(websites: DataFrame, responses: DataFrame) -> DataFrame:
    """Classify each distinct ``website``. ``responses`` must include the ``parking_columns``.

    The ``status`` is ``unfetched``, ``down``, ``parked``, ``moved`` to another domain, or ``live``.
    """
    page_keys = map(urls.page_key, (urls.canonical("website"), urls.origin("website")))
    pages = responses.select(
        "page_key", "ok", "fetch_id", "final_url", "offers_domain", "body"
    )
    website_pages = with_pages(websites, pages, *page_keys).withColumn(
        "page", arrays.find_first("pages", lambda page: page["ok"])
    )
    status = (
        F.when(F.size("pages") == 0, "unfetched")
        .when(F.isnull("page"), "down")
        .when(F.col("page.offers_domain") | F.isnotnull("domains"), "parked")
        .when(urls.domain(strip("page.final_url")) != urls.domain("website"), "moved")
        .otherwise("live")
    )
    return skew_aware_join(
        website_pages.select("*", "page.body"), find_parking_pages(responses), ["body"]
    ).select("website", status.alias("status"), "page.final_url", "page.fetch_id")


def address_columns(state: str = DEFAULT_STATE) -> dict[str, Column]:
    """Build ``addresses``: the street addresses in a page's text, starting at the house number.

    Sites often wrap an address after the street, so a line containing only a city and state is
    concatenated with the previous line.
    """

    def extract_from_lines(lines: Column) -> Column:
        def extract_from_line(line: Column, index: Column) -> Column:
            concatenated = F.concat(
                F.rtrim(F.get(lines, index - 1), F.lit(",")), F.lit(", "), line
            )
            full_line = F.when(
                addresses.is_city_line(line, state), concatenated
            ).otherwise(line)
            return F.when(
                line.contains(state), addresses.extract_addresses(full_line, state)
            )

        return F.flatten(F.array_compact(F.transform(lines, extract_from_line)))

    page_addresses = F.flatten(
        F.transform(F.array(markup.extract_text_lines("html")), extract_from_lines)
    )
    return {"addresses": F.when(F.col("html").contains(state), page_addresses)}


def find_unlisted_branches(
    listing: DataFrame,
    responses: DataFrame,
    rules: HostRules,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Return addresses on a brand's own site that match no listing. Requires ``address_columns``."""
    landing_url = strip("final_url")
    is_own_site = ~rules.match(urls.host(landing_url), "search_ban")
    address_lines = responses.where(F.isnotnull("addresses") & is_own_site).select(
        "page_key",
        urls.domain(landing_url).alias("domain"),
        F.explode("addresses").alias("line"),
    )
    parsed = _with_building_key(
        with_columns_evaluated_once(
            address_lines, **addresses.parse_address("line", state)
        )
    )
    branches = first_per_key(
        parsed.dropna(subset=ADDRESS_KEY),
        [*ADDRESS_KEY, "domain"],
        ["page_key", "line"],
    )
    listed_keys = _with_building_key(listing).select(*ADDRESS_KEY).distinct()
    unlisted = skew_aware_join(branches, listed_keys, ADDRESS_KEY, "anti")
    return unlisted.select("domain", *addresses.ADDRESS_COLUMNS, "page_key")


def _with_building_key(df: DataFrame) -> DataFrame:
    return with_address_key(df).withColumn(
        "street_key", addresses.building_key("street_key")
    )
