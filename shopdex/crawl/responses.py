"""Look up the latest response for each URL in the fetch log.

Response bodies account for most of the log's size. Jobs extract what they need as derived columns
at scan time, so that those columns are shuffled instead of the bodies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.functions import arrays, markup, urls
from shopdex.functions.text import strip_to_null
from shopdex.operators.keyed import last_per_key, skew_aware_join
from shopdex.operators.selection import transform_selected
from shopdex.sources.host_rules import HostRules
from shopdex.sources.workspace import materialize

FETCH_ORDER = ("fetched_at", "fetch_id")
FIRST_ERROR_STATUS = 400

_METADATA_COLUMNS = ("page_key", "fetched_at", "status")


def is_successful() -> Column:
    return F.coalesce(F.col("status") < FIRST_ERROR_STATUS, F.lit(False))


def final_url() -> Column:
    """Return the URL after redirects, falling back to the requested URL."""
    return F.coalesce(strip_to_null("final_url"), "url")


def parse_responses(fetches: DataFrame, **derived_cols: Column) -> DataFrame:
    """Key fetches by ``page_key`` and replace the body with ``derived_cols`` (null on failure)."""
    return fetches.select(
        urls.page_key("url").alias("page_key"),
        "fetch_id",
        "fetched_at",
        "status",
        is_successful().alias("ok"),
        final_url().alias("final_url"),
        *[
            F.when(is_successful(), column).alias(name)
            for name, column in derived_cols.items()
        ],
    )


def latest_responses(fetches: DataFrame, **derived_cols: Column) -> DataFrame:
    """Return each page's latest parsed response. A later failure supersedes an earlier success."""
    return last_per_key(
        parse_responses(fetches, **derived_cols), ["page_key"], FETCH_ORDER
    )


def newest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest ``fetch_id`` per ``page_key``, materialized for reuse across lookups."""
    page_key = urls.page_key("url").alias("page_key")
    latest_fetch_id = F.max_by("fetch_id", F.struct(*FETCH_ORDER)).alias("fetch_id")
    fetches_by_page = fetches.select(page_key, *FETCH_ORDER).groupBy(
        F.xxhash64("page_key"), "page_key"
    )
    return materialize(
        fetches_by_page.agg(latest_fetch_id).select("page_key", "fetch_id")
    )


def get_responses_for_urls(
    fetches: DataFrame,
    addresses: DataFrame,
    newest: DataFrame | None = None,
    **derived_cols: Column
) -> DataFrame:
    """Return ``latest_responses`` for a single-column DataFrame of URLs, parsing only those bodies.

    For repeated lookups, pass the ``newest_fetches`` result as ``newest`` to aggregate the log once.
    """
    if newest is None:
        fetch_ids = _newest_of(fetches, addresses)
    else:
        page_keys = addresses.toDF("url").select(urls.page_key("url").alias("page_key"))
        fetch_ids = skew_aware_join(page_keys, newest, ["page_key"]).select("fetch_id")
    return transform_selected(
        fetches, fetch_ids, lambda selected: latest_responses(selected, **derived_cols)
    )


def _newest_of(fetches: DataFrame, addresses: DataFrame) -> DataFrame:
    # Union the URLs into the log as rows with a null id, so one aggregation also does the lookup.
    combined = fetches.select("url", *FETCH_ORDER).unionByName(
        addresses.toDF("url"), True
    )
    latest_per_page = combined.groupBy(
        F.xxhash64(urls.page_key("url")), urls.page_key("url")
    ).agg(
        F.max_by("fetch_id", F.struct(*FETCH_ORDER)).alias("fetch_id"),
        F.bool_or(F.isnull("fetch_id")).alias("is_wanted"),
    )
    return latest_per_page.where("is_wanted").select("fetch_id").dropna()


def get_site_responses(
    fetches: DataFrame,
    websites: DataFrame,
    newest: DataFrame | None = None,
    **derived_cols: Column
) -> DataFrame:
    """Return the responses required by ``with_site_page``."""
    candidate_urls = F.explode(
        F.array(urls.canonical("website"), urls.origin("website"))
    )
    return get_responses_for_urls(
        fetches, websites.select(candidate_urls), newest, **derived_cols
    )


def phone_columns(numeric_references: bool = False) -> dict[str, Column]:
    first_phone = (
        markup.first_decoded_phone if numeric_references else markup.first_phone
    )
    return {"phone": first_phone("html")}


def text_columns() -> dict[str, Column]:
    """Build the page's ``text``. Decoding and cleanup are deferred, as few pages end up used."""
    return {"text": markup.strip_markup("html")}


def phone_and_brand_link_columns(
    rules: HostRules, numeric_references: bool = False
) -> dict[str, Column]:
    """Build ``phone`` and, for directory pages, the ``brand_link`` to the shop's own site."""

    def is_brand_link(href: Column) -> Column:
        return urls.is_http(href) & ~rules.match(
            urls.host(href), "directory", "crawl_ban"
        )

    decode = (
        markup.decode_all_references if numeric_references else markup.decode_entities
    )
    brand_link = arrays.find_first(markup.links("html", decode), is_brand_link)
    is_directory_page = rules.match(F.lower("url"), "directory")
    return {
        **phone_columns(numeric_references),
        "brand_link": F.when(is_directory_page, brand_link),
    }


def with_pages(rows: DataFrame, responses: DataFrame, *page_keys: Column) -> DataFrame:
    """Add ``pages``, the array of responses matching any of ``page_keys``. Rows must be distinct.

    The array is sorted by ``turn``, the zero-based position of the matching key. All keys are
    looked up in a single join, so the responses are scanned only once.
    """
    candidates = rows.select(
        "*", F.posexplode(F.array(*page_keys)).alias("turn", "page_key")
    )
    response_struct = F.struct(
        *[column for column in responses.columns if column not in _METADATA_COLUMNS]
    )
    joined = skew_aware_join(
        candidates,
        responses.select("page_key", response_struct.alias("response")),
        ["page_key"],
    )
    page = F.when(F.isnotnull("response"), F.struct("turn", "response.*"))
    return (
        joined.where("response IS NOT NULL OR turn = 0")
        .groupBy(*rows.columns)
        .agg(F.sort_array(F.collect_list(page)).alias("pages"))
    )


def with_page(rows: DataFrame, responses: DataFrame, *addresses: Column) -> DataFrame:
    """Add ``page``, the first successful response in ``addresses`` order. Rows must be distinct."""
    rows_with_pages = with_pages(
        rows, responses.where("ok"), *map(urls.page_key, addresses)
    )
    return rows_with_pages.select(*rows.columns, F.get("pages", 0).alias("page"))


def with_site_page(websites: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the ``page`` for each ``website``'s canonical URL, falling back to its origin."""
    return with_page(
        websites, responses, urls.canonical("website"), urls.origin("website")
    )
