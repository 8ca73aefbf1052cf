"""Extract lines and links from frames. A frame is a capture's top-level page or an embedded page.

The data is skewed: one frame, the statewide list, can hold a large share of all elements. Neither
this module nor the harvests built on it collect a whole frame in one task. Operations that depend
on page order run on chunks.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.functions import addresses
from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.functions.text import replace_nbsp, strip, strip_to_null
from shopdex.listings.cleaning import is_button_label
from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.operators.ordered import add_row_number_by_position, with_chunks
from shopdex.sources.host_rules import HostRules
from shopdex.sources.workspace import materialize, materialize_measured

FRAME_KEY = ("capture_id", "frame_no")
CHUNK_KEY = (*FRAME_KEY, "chunk")
ELEMENT_KEY = (*FRAME_KEY, "pos")

# The control that marks the end of every shop card.
MARKER_TAGS = ("a", "button")
MARKER_TEXT = "Get Directions"

# Lines at or above this frequency are page boilerplate rather than shop data.
MIN_FREQUENT_LINE_SHARE = 0.0015


def clean_elements(elements: DataFrame) -> DataFrame:
    """Strip whitespace from ``line`` and ``href`` and convert empty values to null."""
    line = strip_to_null(replace_nbsp("line"))
    return elements.withColumns({"line": line, "href": strip_to_null("href")})


def is_marker() -> Column:
    return F.col("tag").isin(*MARKER_TAGS) & F.col("line").contains(MARKER_TEXT)


def is_allowed_link(href: Column, rules: HostRules, ban_list: str) -> Column:
    """Check that a link is absolute and contains no banned substring (case-insensitive)."""
    return href.startswith("http") & ~rules.match(F.lower(href), ban_list)


def is_external_link(href: Column, rules: HostRules) -> Column:
    """Like ``is_allowed_link`` with the ``line_ban`` list, but case-sensitive."""
    return href.startswith("http") & ~rules.match(href, "line_ban")


def build_frame_chunks(elements: DataFrame, **extra_fields: Column) -> DataFrame:
    """Return one row per frame chunk, with its deduplicated ``elements`` in page order.

    Each element is a struct of ``pos``, the cleaned ``line`` and ``extra_fields``, which may
    reference the columns of ``clean_elements``. Most frames fit in one chunk; long ones span many.
    """
    element = F.struct(
        "pos", "line", *[column.alias(name) for name, column in extra_fields.items()]
    )
    return (
        clean_elements(with_chunks(elements, FRAME_KEY, "pos", "chunk"))
        .select(*CHUNK_KEY, element.alias("element"))
        .groupBy(*CHUNK_KEY)
        .agg(F.sort_array(F.collect_set("element")).alias("elements"))
    )


def address_lines(elements: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Return address-like lines, parsed both by regex and by a simpler comma split."""
    lines = clean_elements(elements.where(F.col("line").contains(state)))
    flagged = with_columns_evaluated_once(
        lines, is_address=addresses.is_address_line(F.col("line"), state)
    )
    address_parts = {
        **addresses.parse_address("line", state),
        "split_street": addresses.split_street("line"),
        "split_city": addresses.split_city("line"),
    }
    return (
        flagged.where("is_address")
        .select(*ELEMENT_KEY, "line")
        .distinct()
        .withColumns(address_parts)
    )


def external_links(elements: DataFrame, rules: HostRules) -> DataFrame:
    """Return each frame's distinct external links, numbered in page order, with occurrence counts."""
    link_elements = elements.where(F.col("href").contains("http"))
    links = materialize(
        with_columns_evaluated_once(link_elements, href=strip("href"))
        .where(is_external_link(F.col("href"), rules))
        .groupBy(*FRAME_KEY, "href")
        .agg(
            F.min("pos").alias("first_pos"),
            F.count_distinct("pos").alias("occurrences"),
        )
    )
    numbered = add_row_number_by_position(links, FRAME_KEY, "first_pos", "link_no")
    return numbered.select(*FRAME_KEY, "link_no", "href", "first_pos", "occurrences")


def compute_frame_counts(
    elements: DataFrame, rules: HostRules, state: str = DEFAULT_STATE
) -> DataFrame:
    """Count the elements, lines, addresses, cards and links in each frame."""
    href = F.col("href")
    is_address = addresses.is_address_line(F.col("line"), state)
    is_parsed = addresses.parse_address("line", state)["state"].isNotNull()
    flagged = clean_elements(elements).select(
        *ELEMENT_KEY,
        F.isnotnull("line").alias("is_line"),
        F.when(is_address, is_parsed).alias("address_parsed"),
        is_marker().alias("is_marker"),
        F.when(is_external_link(href, rules), href).alias("link"),
    )
    deduplicated = flagged.groupBy(*flagged.columns).agg(F.count("*").alias("copies"))
    return deduplicated.groupBy(*FRAME_KEY).agg(
        F.sum("copies").alias("raw_rows"),
        F.count("*").alias("elements"),
        F.count_if("is_line").alias("line_count"),
        F.count("address_parsed").alias("address_count"),
        F.count_if("address_parsed").alias("parsed_count"),
        F.count_if("is_marker").alias("card_count"),
        F.count_distinct("link").alias("link_count"),
    )


def find_frequent_lines(
    elements: DataFrame, min_share: float = MIN_FREQUENT_LINE_SHARE
) -> DataFrame:
    """Return lowercased lines that make up at least ``min_share`` of all lines, with exact counts."""
    lines = (
        clean_elements(elements)
        .select(*ELEMENT_KEY, F.lower("line").alias("line"))
        .distinct()
    )
    counts, metrics = materialize_measured(
        lines.groupBy("line").agg(F.count("line").alias("occurrences")),
        total=F.sum("occurrences"),
    )
    total = metrics["total"] or 0
    return counts.where(
        F.col("occurrences") >= max(1, math.ceil(total * min_share))
    ).withColumns(
        {"total_lines": F.lit(total).cast("long"), "is_button": is_button_label("line")}
    )
