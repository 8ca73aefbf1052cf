"""Extract shops from pages without recognisable cards by treating each address line as a shop."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.functions import addresses, arrays, urls
from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.harvest.captures import (
    to_listing,
    filter_captures_with_rows,
    filter_by_captures,
    get_latest_captures,
)
from shopdex.harvest.frames import (
    ELEMENT_KEY,
    FRAME_KEY,
    is_allowed_link,
    clean_elements,
)
from shopdex.harvest.surroundings import (
    ExtractionResult,
    ExtractionConfig,
    match_address_websites,
    parse_chunks,
)
from shopdex.listings.cleaning import is_complete
from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.operators.keyed import first_per_key, skew_aware_join
from shopdex.operators.substrings import substring_join
from shopdex.sources.host_rules import HostRules
from shopdex.sources.workspace import materialize

# Lines containing this keyword are treated as page headings rather than shop names.
HEADING_KEYWORD = "dispensary"


class ContextWindow(NamedTuple):
    """The number of lines around an address to search for its domain, and the link ban list."""

    before: int
    after: int
    ban_list: str


EMBEDDED_LIST_WINDOW = ContextWindow(before=3, after=3, ban_list="frame_ban")
MAP_PAGE_WINDOW = ContextWindow(before=4, after=5, ban_list="line_ban")


def extract_line_records(
    elements: DataFrame,
    rules: HostRules,
    context_window: ContextWindow = EMBEDDED_LIST_WINDOW,
    state: str = DEFAULT_STATE,
) -> ExtractionResult:
    """Extract a record for each address line, with the nearest preceding name and a website.

    The website is the frame's first link whose domain appears in the address's context window.
    """
    config = ExtractionConfig(
        is_address=addresses.is_address_line(F.col("line"), state),
        is_name=_is_name_candidate(),
        is_link=is_allowed_link(F.col("href"), rules, context_window.ban_list),
        link_text=urls.display_domain("href"),
        before=context_window.before,
        after=context_window.after,
        name_may_be_far=True,
    )
    result = match_address_websites(
        parse_chunks(elements, config), _match_website_in_array, _match_website_by_join
    )
    address_parts = addresses.parse_address("line", state)
    records = with_columns_evaluated_once(result.addresses, **address_parts).select(
        *ELEMENT_KEY, "name", *address_parts, "website"
    )
    return ExtractionResult(records, result.link_counts)


def _is_name_candidate() -> Column:
    return (F.length("line") > 2) & ~F.lower("line").contains(HEADING_KEYWORD)


def _match_website_in_array(links: str) -> Column:
    def is_mentioned(link: Column) -> Column:
        return F.contains("text", link["text"]) & (link["text"] != "")

    return arrays.find_first(links, is_mentioned)["href"]


def _match_website_by_join(found: DataFrame, links: DataFrame) -> DataFrame:
    domains = (
        links.where("text != ''")
        .groupBy(*FRAME_KEY, F.col("text").alias("needle"))
        .agg(F.min(F.struct("pos", "href")).alias("link"))
    )
    matches = substring_join(found.select(*ELEMENT_KEY, "text"), domains, FRAME_KEY)
    return matches.groupBy(*ELEMENT_KEY).agg(F.min("link")["href"].alias("website"))


def frame_shops(
    elements: DataFrame,
    rules: HostRules,
    context_window: ContextWindow = EMBEDDED_LIST_WINDOW,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Extract line records from ``elements`` and deduplicate them within each frame."""
    return deduplicate_frame_shops(
        extract_line_records(elements, rules, context_window, state).addresses
    )


def deduplicate_frame_shops(records: DataFrame) -> DataFrame:
    """Keep the first complete line record per frame, name and street (case-insensitive)."""
    complete_records = records.where(is_complete())
    return first_per_key(
        complete_records, [*FRAME_KEY, F.lower("name"), F.lower("street")], ["pos"]
    )


def find_frames_with_shops(
    elements: DataFrame, state: str = DEFAULT_STATE
) -> DataFrame:
    """Find the frames for which ``frame_shops`` returns rows, at a fraction of its cost.

    A name can precede its address by any distance, so it is enough to check that one appears
    before the last usable address.
    """
    address_parts = addresses.parse_address("line", state)
    is_usable = addresses.is_address_line(F.col("line"), state) & F.isnotnull(
        F.coalesce(address_parts["street"], address_parts["city"])
    )
    return (
        with_columns_evaluated_once(
            clean_elements(elements), is_name=_is_name_candidate(), is_usable=is_usable
        )
        .groupBy(*FRAME_KEY)
        .agg(
            F.min(F.when(F.col("is_name"), F.col("pos"))).alias("first_name"),
            F.max(F.when(F.col("is_usable"), F.col("pos"))).alias("last_address"),
        )
        .where("first_name < last_address")
        .select(*FRAME_KEY)
    )


def count_frame_records(shops: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Count the ``records`` and ``external_links`` in each frame."""
    return (
        link_counts.unionByName(shops.select(*ELEMENT_KEY), allowMissingColumns=True)
        .groupBy(*FRAME_KEY)
        .agg(
            F.count("pos").alias("records"), F.sum("link_count").alias("external_links")
        )
    )


def build_best_frame_listing(shops: DataFrame, captures: DataFrame) -> DataFrame:
    """Build a listing from each capture's frame with the most ``frame_shops`` rows.

    Ties are broken by the highest ``frame_no``.
    """
    best_frames = (
        shops.groupBy(*FRAME_KEY)
        .agg(F.count("*").alias("shops"))
        .groupBy("capture_id")
        .agg(F.max_by("frame_no", F.struct("shops", "frame_no")).alias("frame_no"))
    )
    return to_listing(skew_aware_join(shops, best_frames, FRAME_KEY, "semi"), captures)


def build_current_listing(
    elements: DataFrame,
    captures: DataFrame,
    rules: HostRules,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Build a listing from the best embedded frame of each finder's latest capture with shops.

    All captures are checked for shops in one pass, without shuffling or joining their elements.
    The full extraction then runs only on the selected captures.
    """
    embedded_elements = elements.where("frame_no >= 1")
    captures_with_shops = filter_captures_with_rows(
        captures, find_frames_with_shops(embedded_elements, state)
    )
    latest_captures = materialize(get_latest_captures(captures_with_shops))
    shops = frame_shops(
        filter_by_captures(embedded_elements, latest_captures), rules, state=state
    )
    return build_best_frame_listing(materialize(shops), latest_captures)
