"""Crawl shop websites for phone numbers, implemented as joins against the latest responses.

Each distinct website is crawled once, regardless of how many listings share it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.crawl.responses import (
    phone_and_brand_link_columns,
    latest_responses,
    newest_fetches,
    phone_columns,
    get_responses_for_urls,
    with_page,
    with_pages,
)
from shopdex.functions import arrays, urls
from shopdex.functions.text import strip
from shopdex.listings.cleaning import clean_listing
from shopdex.listings.websites import with_website
from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.operators.keyed import skew_aware_join
from shopdex.sources.host_rules import HostRules
from shopdex.sources.workspace import materialize

# Paths of pages likely to list a phone number, in priority order. Each path must be a single
# segment.
CONTACT_PATHS = (
    "/contact",
    "/contact-us",
    "/contactus",
    "/locations",
    "/location",
    "/store",
    "/stores",
    "/about",
    "/about-us",
)
HOME_VISIT_PATHS = tuple(
    path for path in CONTACT_PATHS if not path.startswith("/store")
)

# Suffixes appended to a shop's name to guess its domain. The reserved variants use the example
# domains, so a guess can never point to a real third-party site.
PUBLIC_DOMAIN_SUFFIXES = (".com", ".org", ".net")
RESERVED_DOMAIN_SUFFIXES = (".example.com", ".example.org", ".example.net")
MIN_SLUG_LENGTH = 4


def is_directory(website: str, rules: HostRules) -> Column:
    return rules.match(urls.host(website), "directory")


def get_distinct_websites(listing: DataFrame) -> DataFrame:
    return with_website(listing.select("website")).distinct()


def get_brand_sites(listing: DataFrame, rules: HostRules) -> DataFrame:
    """Return the distinct canonical websites, excluding directory pages, as a ``site`` column."""
    brand_websites = with_website(listing.select("website")).where(
        ~is_directory("website", rules)
    )
    return brand_websites.select(urls.canonical("website").alias("site")).distinct()


def build_crawl_urls(site: Column, paths: Sequence[str] = CONTACT_PATHS) -> Column:
    """Build the candidate URLs for a crawl: the canonical site, its origin and contact pages."""
    return F.array_prepend(_append_paths_to_origin(site, ["", *paths]), site)


def _append_paths_to_origin(site: Column, paths: Sequence[str]) -> Column:
    origins = F.array_repeat(urls.origin(site), len(paths))
    return F.zip_with(
        origins, F.lit(list(paths)), lambda origin, path: F.concat(origin, path)
    )


def get_crawl_responses(
    sites: DataFrame,
    fetches: DataFrame,
    newest: DataFrame | None = None,
    **derived_columns: Column
) -> DataFrame:
    """Return the responses needed by ``crawl_sites``."""
    crawl_urls = sites.select(F.explode(build_crawl_urls(F.col("site"))))
    return get_responses_for_urls(fetches, crawl_urls, newest, **derived_columns)


def followed_pages(
    listing: DataFrame,
    fetches: DataFrame,
    rules: HostRules,
    numeric_references: bool = False,
    newest: DataFrame | None = None,
) -> DataFrame:
    """Return the directory page and brand site responses needed by ``resolve_websites``."""
    websites = with_website(listing.select("website"))
    is_directory_page = is_directory("website", rules)
    derived_columns = phone_and_brand_link_columns(rules, numeric_references)
    newest = newest_fetches(fetches) if newest is None else newest
    directory_pages = get_responses_for_urls(
        fetches, websites.where(is_directory_page), newest, **derived_columns
    )
    directory_pages = materialize(directory_pages)
    brand_links = directory_pages.where("phone IS NULL").select("brand_link").dropna()
    brand_sites = (
        websites.where(~is_directory_page)
        .union(brand_links)
        .select(urls.canonical("website"))
    )
    brand_pages = get_crawl_responses(
        brand_sites.toDF("site"), fetches, newest, **phone_columns(numeric_references)
    )
    return directory_pages.unionByName(brand_pages, allowMissingColumns=True)


def home_visit_pages(listing: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the responses needed by ``crawl_home_pages``."""
    home_urls = urls.origin("website"), urls.canonical("website")
    home_pages = with_page(
        get_distinct_websites(listing), latest_responses(fetches), *home_urls
    ).dropna()
    contact_urls = _append_paths_to_origin(strip("page.final_url"), HOME_VISIT_PATHS)
    crawl_urls = F.array_prepend(contact_urls, F.get(F.array(*home_urls), "page.turn"))
    return get_responses_for_urls(
        fetches, home_pages.select(F.explode(crawl_urls)), **phone_columns()
    )


def _parse_contact_page(paths: Sequence[str]) -> Column:
    """Return ``path_no`` and the parent URL (as ``page_key``) for a page ending in one of ``paths``.

    Keying contact pages by parent URL avoids cross joining every site with the list of paths. The
    parent URL ends in a slash, so it cannot collide with a real page key.
    """
    last_segment = F.substring_index("page_key", "/", -1)
    path_no = F.array_position(
        F.lit([path.lstrip("/") for path in paths]), last_segment
    ).cast("int")
    parent_url = F.left("page_key", F.length("page_key") - F.length(last_segment))
    return F.when(
        path_no > 0, F.struct(path_no.alias("path_no"), parent_url.alias("page_key"))
    )


def _root_url(site: Column) -> Column:
    return F.concat(urls.origin(site), F.lit("/"))


def crawl_sites(
    sites: DataFrame, responses: DataFrame, paths: Sequence[str] = CONTACT_PATHS
) -> DataFrame:
    """Find a phone number on each canonical ``site`` (or else its origin), then its contact pages.

    Adds ``reached``, ``final_site``, ``phone``, ``found_at`` and the source page's ``fetch_id``.
    The ``walk`` struct holds the crawl details: all fetched ``home_pages``, ordered by ``turn``;
    all ``contact_pages``, ordered by ``path_no``; and ``find``, the page containing the number.
    """
    exact_key = F.struct(F.lit(0).alias("path_no"), "page_key")
    keyed_responses = responses.select(
        F.inline(F.array_compact(F.array(exact_key, _parse_contact_page(paths)))),
        *[column for column in responses.columns if column != "page_key"],
    )
    site = F.col("site")
    join_keys = urls.page_key(site), urls.page_key(urls.origin(site)), _root_url(site)
    sites_with_pages = with_columns_evaluated_once(
        with_pages(sites, keyed_responses, *join_keys),
        home_pages=F.filter("pages", lambda page: page["path_no"] == 0),
        contact_pages=F.filter("pages", lambda page: page["path_no"] > 0),
    )

    home_page = arrays.find_first("home_pages", lambda page: page["ok"])
    candidate_pages = F.when(
        home_page.isNotNull(), F.concat(F.array(home_page), "contact_pages")
    )
    phone_page = arrays.find_first(
        candidate_pages, lambda page: page["phone"].isNotNull()
    )
    return with_columns_evaluated_once(
        sites_with_pages, home=home_page, find=phone_page
    ).select(
        *sites.columns,
        F.isnotnull("home").alias("reached"),
        F.coalesce(urls.canonical(strip("home.final_url")), site).alias("final_site"),
        "find.phone",
        F.get(F.lit(["home", *paths]), "find.path_no").alias("found_at"),
        "find.fetch_id",
        F.struct("home_pages", "contact_pages", "find").alias("walk"),
    )


def resolve_websites(
    websites: DataFrame,
    responses: DataFrame,
    rules: HostRules,
    paths: Sequence[str] = CONTACT_PATHS,
) -> DataFrame:
    """Resolve each ``website`` to its ``final_site`` and ``phone``.

    Brand sites are crawled directly. For a directory page, its own phone number is used if present;
    otherwise the ``brand_site`` it links to is crawled. ``outcome`` records which case applied.
    ``responses`` must include the ``phone_and_brand_link_columns``.
    """
    directory_pages = responses.where(
        F.col("ok") & rules.match(F.lower("page_key"), "directory")
    )
    joined = skew_aware_join(
        websites.withColumn("page_key", urls.page_key("website")),
        directory_pages.select("page_key", "ok", "phone", "brand_link"),
        ["page_key"],
    )
    outcome = F.col("outcome")
    brand_site = F.when(outcome == "hopped", urls.canonical("brand_link"))
    classified = joined.withColumn(
        "outcome",
        F.when(~is_directory("website", rules), "brand")
        .when(F.isnull("ok"), "unreachable")
        .when(F.isnotnull("phone"), "directory_phone")
        .when(F.isnull("brand_link"), "no_brand")
        .otherwise("hopped"),
    ).select(
        "website",
        "outcome",
        F.when(outcome == "directory_phone", F.col("phone")).alias("directory_phone"),
        F.when(outcome == "brand", urls.canonical("website"))
        .otherwise(brand_site)
        .alias("site"),
    )
    return crawl_sites(
        classified, responses.where("ok").drop("brand_link"), paths
    ).select(
        "website",
        "outcome",
        F.when(outcome == "hopped", F.col("site")).alias("brand_site"),
        F.coalesce("final_site", "website").alias("final_site"),
        F.coalesce("phone", "directory_phone").alias("phone"),
    )


def crawl_home_pages(
    websites: DataFrame, responses: DataFrame, paths: Sequence[str] = HOME_VISIT_PATHS
) -> DataFrame:
    """Return ``final_site`` and ``phone`` for each reachable ``website``, starting at its origin.

    Unlike ``crawl_sites``, this looks up contact pages on the home page's redirect target.
    """
    home_pages = (
        with_page(
            websites, responses, urls.origin("website"), urls.canonical("website")
        )
        .where("page IS NOT NULL")
        .selectExpr("website", "page.final_url AS final_site", "page.phone")
    )
    contact_phones = (
        responses.where("phone IS NOT NULL")
        .select("phone", _parse_contact_page(paths).alias("contact"))
        .where("contact IS NOT NULL")
        .groupBy(F.col("contact.page_key").alias("folder"))
        .agg(F.min_by("phone", "contact.path_no").alias("contact_phone"))
    )
    keyed_home_pages = home_pages.withColumn("folder", _root_url(strip("final_site")))
    return skew_aware_join(keyed_home_pages, contact_phones, ["folder"]).select(
        "website", "final_site", F.coalesce("phone", "contact_phone").alias("phone")
    )


def apply_crawl_results(listing: DataFrame, crawl_results: DataFrame) -> DataFrame:
    """Update each website to its ``final_site`` and fill missing phones, keeping existing ones.

    Adds ``website_changed`` and ``phone_filled``.
    """
    updates = crawl_results.select(
        "website", F.struct("final_site", "phone").alias("found")
    )
    website = F.coalesce("found.final_site", "website")
    return (
        skew_aware_join(clean_listing(listing), updates, ["website"])
        .withColumns(
            {
                "website": website,
                "phone": F.coalesce("phone", "found.phone"),
                "website_changed": ~website.eqNullSafe(F.col("website")),
                "phone_filled": F.isnull("phone") & F.isnotnull("found.phone"),
            }
        )
        .drop("found")
    )


def enrich_phones(
    listing: DataFrame, responses: DataFrame, rules: HostRules
) -> DataFrame:
    """Enrich the listing with the results of ``resolve_websites``."""
    return apply_crawl_results(
        listing, resolve_websites(get_distinct_websites(listing), responses, rules)
    )


def enrich_from_home_pages(listing: DataFrame, responses: DataFrame) -> DataFrame:
    """Enrich the listing with the results of ``crawl_home_pages``."""
    return apply_crawl_results(
        listing, crawl_home_pages(get_distinct_websites(listing), responses)
    )


def name_slug() -> Column:
    """Return the alphanumeric slug of a cleaned ``name``; null if too short to guess a domain."""
    slug = F.regexp_replace(F.lower("name"), "[^a-z0-9]+", "")
    return F.when(F.length(slug) >= MIN_SLUG_LENGTH, slug)


def build_guessed_urls(slug: Column, endings: Sequence[str]) -> list[Column]:
    return [F.concat(F.lit("https://"), slug, F.lit(suffix)) for suffix in endings]


def guess_domains(
    listing: DataFrame, responses: DataFrame, endings: Sequence[str]
) -> DataFrame:
    """Fill missing websites with the first reachable domain guessed from the shop's name.

    Adds ``slug`` and ``guess``, both null for rows that already had a website.
    """
    listing_with_slug = with_columns_evaluated_once(
        clean_listing(listing), slug=F.when(F.isnull("website"), name_slug())
    )
    candidate_urls = build_guessed_urls(F.col("slug"), endings)
    slugs = listing_with_slug.select("slug").dropna().distinct()
    guesses = with_page(
        slugs, responses.select("page_key", "ok"), *candidate_urls
    ).select("slug", F.get(F.array(*candidate_urls), "page.turn").alias("guess"))
    return skew_aware_join(listing_with_slug, guesses, ["slug"]).withColumn(
        "website", F.coalesce("website", "guess")
    )


def enrich_from_guessed_domains(
    guessed_listing: DataFrame, responses: DataFrame
) -> DataFrame:
    """Run ``enrich_from_home_pages`` on ``guess_domains`` output, marking guesses as changed."""
    is_changed = F.col("website_changed") | F.isnotnull("guess")
    return enrich_from_home_pages(guessed_listing, responses).withColumn(
        "website_changed", is_changed
    )
