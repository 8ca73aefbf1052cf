"""Strict shop extraction: only lines that consist entirely of an address are treated as shops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.functions import addresses, arrays
from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.functions.text import extract_long_words
from shopdex.harvest.captures import to_listing
from shopdex.harvest.frames import ELEMENT_KEY, FRAME_KEY, is_external_link
from shopdex.harvest.surroundings import (
    ExtractionConfig,
    match_address_websites,
    parse_chunks,
)
from shopdex.operators.keyed import first_per_key, skew_aware_join
from shopdex.operators.substrings import substring_join
from shopdex.sources.host_rules import HostRules

# Number of lines before an address to search for the shop name.
NAME_LOOKBACK_LINES = 3

# A top-level page with at least this many shops is treated as the full list. With fewer, the list
# is assumed to be in an embedded frame.
FULL_TOP_PAGE_THRESHOLD = 10


def extract_strict_records(
    elements: DataFrame, rules: HostRules, state: str = DEFAULT_STATE
) -> DataFrame:
    """Extract a record for each line that consists entirely of an address.

    The name is the nearest non-address line within the lookback. The website is the frame's first
    link that contains a long word from the name, falling back to the frame's first link.
    """
    is_address = addresses.is_strict_address(F.col("line"), state)
    config = ExtractionConfig(
        is_address=is_address,
        is_name=~is_address,
        is_link=is_external_link(F.col("href"), rules),
        link_text=F.lower("href"),
        before=NAME_LOOKBACK_LINES,
        after=0,
        name_may_be_far=False,
    )
    result = match_address_websites(
        parse_chunks(elements, config), _match_website_in_array, _match_website_by_join
    )
    address_parts = addresses.parse_strict_address("line", state)
    return result.addresses.withColumns(address_parts).select(
        *ELEMENT_KEY, "name", *address_parts, "website"
    )


def _name_words() -> Column:
    return F.transform(extract_long_words("name"), F.lower)


def _match_website_in_array(links: str) -> Column:
    def find_first_link_containing(word: Column) -> Column:
        return arrays.find_first(links, lambda link: link["text"].contains(word))

    name_match = F.array_min(F.transform(_name_words(), find_first_link_containing))
    return F.coalesce(name_match, F.get(links, 0))["href"]


def _match_website_by_join(found: DataFrame, links: DataFrame) -> DataFrame:
    links = links.select(*FRAME_KEY, "text", F.struct("pos", "href").alias("link"))
    words = found.select(*ELEMENT_KEY, F.explode_outer(_name_words()).alias("needle"))
    word_key = ["needle", *FRAME_KEY]
    matches = substring_join(
        links, words.select(*word_key).dropna().distinct(), FRAME_KEY
    )
    word_links = matches.groupBy(*word_key).agg(F.min("link").alias("by_word"))
    fallback_links = links.groupBy(*FRAME_KEY).agg(F.min("link").alias("by_default"))
    return (
        skew_aware_join(
            skew_aware_join(words, word_links, word_key), fallback_links, FRAME_KEY
        )
        .groupBy(*ELEMENT_KEY)
        .agg(F.coalesce(F.min("by_word"), F.min("by_default"))["href"].alias("website"))
    )


def full_top_pages(records: DataFrame) -> DataFrame:
    """Return captures whose top-level page has enough distinct strict records to be the full list."""
    return (
        records.where("frame_no = 0")
        .select("capture_id", F.lower("name"), F.lower("street"))
        .distinct()
        .groupBy("capture_id")
        .agg(F.count("*").alias("top_shops"))
        .where(F.col("top_shops") >= FULL_TOP_PAGE_THRESHOLD)
    )


def exclude_redundant_frames(df: DataFrame, full_pages: DataFrame) -> DataFrame:
    """Drop rows from the embedded frames of captures returned by ``full_top_pages``."""
    joined = skew_aware_join(df, full_pages, ["capture_id"])
    return joined.where("frame_no = 0 OR top_shops IS NULL").drop("top_shops")


def build_strict_listing(
    records: DataFrame, full_pages: DataFrame, captures: DataFrame
) -> DataFrame:
    """Build a listing from the first named record per capture, name and street.

    Redundant embedded frames are excluded before deduplication.
    """
    shops = first_per_key(
        exclude_redundant_frames(records.where("name IS NOT NULL"), full_pages),
        ["capture_id", F.lower("name"), F.lower("street")],
        ["frame_no", "pos"],
    )
    return to_listing(shops, captures)
