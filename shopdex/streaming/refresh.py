"""Incrementally refresh tables by rerunning batch transforms on only the affected rows."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.crawl import sites
from shopdex.crawl.responses import phone_and_brand_link_columns, latest_responses
from shopdex.functions import urls
from shopdex.listings.cleaning import clean_listing
from shopdex.search.candidates import (
    SEARCH_COLUMNS,
    key_hits_by_query,
    get_latest_top_hits,
    with_candidates,
)
from shopdex.sources.host_rules import HostRules
from shopdex.sources.keyed_table import KeyedTable
from shopdex.sources.workspace import materialize
from shopdex.streaming.arrivals import process_available_batches, store_changes


def maintain_search_picks(hits: DataFrame, rules: HostRules, job_dir: str) -> DataFrame:
    """Maintain each query's latest search and best website, storing its top hits as state."""
    keyed_hits = key_hits_by_query(hits)

    def select_websites(hits_df: DataFrame) -> DataFrame:
        return with_candidates(get_latest_top_hits(hits_df), rules).selectExpr(
            *SEARCH_COLUMNS, "hits", "size(urls) AS candidates", "best AS website"
        )

    table = KeyedTable(
        hits.sparkSession,
        f"{job_dir}/table",
        ["query_key"],
        select_websites(keyed_hits).schema,
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        stored_hits = table.read(matching=batch_df).select(
            *SEARCH_COLUMNS, F.inline("hits")
        )
        table.upsert(
            load_id, lambda: select_websites(stored_hits.unionByName(batch_df))
        )

    process_available_batches(keyed_hits, job_dir, process_batch)
    return table.read().select("query_key", "search_id", "candidates", "website")


def maintain_enriched_listing(
    fetches: DataFrame, listing: DataFrame, rules: HostRules, job_dir: str
) -> DataFrame:
    """Update and return the phone-enriched listing, given all fetches so far.

    The state store holds the latest response for each URL. When responses change, only the
    listings whose crawl can reach them are recomputed. Enrichment is always applied to the
    original listing, so a newer fetch can replace or retract a phone that was filled earlier.
    """
    spark = fetches.sparkSession
    responses = latest_responses(
        fetches, **phone_and_brand_link_columns(rules)
    ).withColumns(
        {
            "area": _crawl_area_key("page_key", rules),
            "linked_area": _crawl_area_key("brand_link", rules),
        }
    )
    listing_with_area = clean_listing(listing).withColumn(
        "area", _crawl_area_key("website", rules)
    )
    create_area_table = partial(KeyedTable, spark, bucket_by=["area"])
    link_key = ["area", "linking_area"]
    pages_table = create_area_table(
        f"{job_dir}/responses", ["area", "page_key"], responses.schema
    )
    links_table = create_area_table(
        f"{job_dir}/links", link_key, _get_area_links(responses).schema
    )
    original_table = create_area_table(
        f"{job_dir}/original", ["listing_id"], listing_with_area.schema
    )
    original_table.upsert("start", lambda: listing_with_area.dropna(subset="area"))

    # Enrichment canonicalizes each brand's website even when no pages have been fetched.
    initial_listing = sites.enrich_phones(listing, pages_table.read().limit(0), rules)
    enriched_table = KeyedTable(
        spark, f"{job_dir}/table", ["listing_id"], initial_listing.schema
    )
    enriched_table.upsert("start", lambda: initial_listing)

    def enrich_affected_listings(changed_pages: DataFrame) -> DataFrame:
        """Enrich the listings in crawl areas with changed pages and in areas linking to them."""
        linking_areas = links_table.read(matching=changed_pages).select("linking_area")
        affected_areas = materialize(
            changed_pages.select("area").union(linking_areas).distinct()
        )
        linked_areas = (
            pages_table.read(matching=affected_areas).select("linked_area").dropna()
        )
        required_pages = materialize(
            pages_table.read(matching=materialize(affected_areas.union(linked_areas)))
        )
        affected_listings = original_table.read(matching=affected_areas).drop("area")
        return sites.enrich_phones(
            affected_listings, required_pages.drop("area", "linked_area"), rules
        )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        changed_pages = store_changes(pages_table, batch_df, load_id)
        links_table.upsert(load_id, lambda: _get_area_links(changed_pages).distinct())
        enriched_table.upsert(load_id, lambda: enrich_affected_listings(changed_pages))

    process_available_batches(responses, job_dir, process_batch)
    return enriched_table.read()


def _get_area_links(pages: DataFrame) -> DataFrame:
    """Return the links between crawl areas. A stale link only causes redundant recomputation."""
    return pages.selectExpr("linked_area AS area", "area AS linking_area").dropna()


def _crawl_area_key(url_col: str, rules: HostRules) -> Column:
    """Hash a URL to its crawl scope: a single directory page, or a brand's entire host."""
    brand_host = urls.host(urls.page_key(urls.origin(url_col)))
    directory_page = F.when(sites.is_directory(url_col, rules), urls.page_key(url_col))
    return F.when(
        F.isnotnull(url_col), F.xxhash64(F.coalesce(directory_page, brand_host))
    )
