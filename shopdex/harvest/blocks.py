"""Extract shop cards from saved HTML. A card is the innermost block around a directions control."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopdex.functions import addresses, arrays, markup
from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.functions.markup import tag_name_pattern
from shopdex.functions.text import first_match
from shopdex.harvest.contacts import first_allowed_link
from shopdex.harvest.frames import MARKER_TAGS, MARKER_TEXT
from shopdex.listings.cleaning import is_button_label
from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.sources.host_rules import HostRules

# Block tags that increase the nesting depth. A list item needs no closing tag, so it is handled
# separately: it starts a new block at the depth of its parent list.
NESTING_TAGS = ("div", "article", "section", "ul", "ol")

_NESTING = tag_name_pattern(*NESTING_TAGS)
_ITEM = tag_name_pattern("li")
_CONTROL_NAME = tag_name_pattern(*MARKER_TAGS)
_BLOCK_BOUNDARY_PATTERN = f"(?:/?{_NESTING}|{_ITEM})"
_CONTROL_PATTERN = (
    f"<{_CONTROL_NAME}(?:[^<]+|<(?!/?{_CONTROL_NAME}))*+</{_CONTROL_NAME}[^>]*>?"
)
_SEGMENT_PATTERN = f"(?:<{_BLOCK_BOUNDARY_PATTERN})?(?:[^<]+|{_CONTROL_PATTERN}|<(?!{_BLOCK_BOUNDARY_PATTERN}))*+"

# Matches an address without a state: a street containing a number, a comma and a city.
_STREET_AND_CITY_PATTERN = r"^(?=[^,]*[0-9])(.*[^, ]) ?, ?(\p{L}[^,0-9]*)\z"


def extract_card_blocks(pages: DataFrame, page_key: Sequence[str]) -> DataFrame:
    """Return each card's ``html`` and ``block_no``. ``page_key`` lists the page's key columns.

    Each page is split into segments at block boundaries. A running sum gives each segment's depth,
    and the segment belongs to the last block opened at that depth. A control outside any block
    uses the whole page as its card. No group or window partition is larger than one page.
    """
    candidate_pages = pages.where(F.col("html").contains(MARKER_TEXT.split()[-1]))
    segment_array = F.regexp_extract_all(
        markup.strip_hidden_elements("html"), F.lit(_SEGMENT_PATTERN), 0
    )
    segments = (
        candidate_pages.select(*page_key, "html")
        .distinct()
        .select(*page_key, F.posexplode(segment_array).alias("piece_no", "piece"))
    )

    segment = F.col("piece")
    segment_no = F.col("piece_no")
    depth_delta = F.when(segment.rlike(f"^<{_NESTING}"), 1).when(
        segment.rlike(f"^</{_NESTING}"), -1
    )
    block_start = F.when(segment.rlike(f"^<(?:{_NESTING}|{_ITEM})"), segment_no + 1)
    page_window = Window.partitionBy(*page_key).orderBy(segment_no)
    depth_window = Window.partitionBy(*page_key, "depth").orderBy(segment_no)
    block_segments = (
        segments.withColumn("depth", F.sum(depth_delta.otherwise(0)).over(page_window))
        .withColumn("block_no", F.zeroifnull(F.max(block_start).over(depth_window)))
        .withColumn(
            "last_no",
            F.max(segment_no + 1).over(Window.partitionBy(*page_key, "block_no")),
        )
    )

    controls = F.regexp_extract_all(segment, F.lit(_CONTROL_PATTERN), 0)
    has_marker = F.exists(
        controls, lambda html: markup.visible_text(html).contains(MARKER_TEXT)
    )
    first_no = F.greatest("block_no", F.lit(1))
    card_html = F.array_join(
        F.slice("pieces", first_no, F.col("last_no") - first_no + 1), ""
    )
    return (
        block_segments.groupBy(*page_key)
        .agg(
            F.sort_array(F.collect_list(F.struct(segment_no, segment)))["piece"].alias(
                "pieces"
            ),
            F.collect_set(F.when(has_marker, F.struct("block_no", "last_no"))).alias(
                "cards"
            ),
        )
        .select(*page_key, "pieces", F.inline("cards"))
        .select(*page_key, "block_no", card_html.alias("html"))
    )


def parse_card_blocks(
    blocks: DataFrame, rules: HostRules, state: str = DEFAULT_STATE
) -> DataFrame:
    """Parse the name, address, website and phone of each card from its ``html``."""
    lines = markup.extract_text_lines("html", [*markup.LINE_BREAK_TAGS, *MARKER_TAGS])
    cards = with_columns_evaluated_once(
        blocks, lines=F.filter(lines, lambda line: ~is_button_label(line))
    )
    address = F.coalesce(
        arrays.find_first("lines", lambda line: addresses.is_address_line(line, state)),
        F.get(
            F.filter(
                "lines", lambda line, i: (i > 0) & line.rlike(_STREET_AND_CITY_PATTERN)
            ),
            0,
        ),
    )
    address_parts = addresses.parse_address("address", state)
    for group, column in enumerate(("street", "city"), start=1):
        address_parts[column] = F.coalesce(
            address_parts[column],
            first_match("address", _STREET_AND_CITY_PATTERN, group),
        )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(cards, address=address),
        name=F.nullif(F.get("lines", 0), "address"),
        **address_parts,
        website=first_allowed_link("html", rules, "panel_ban"),
        phone=markup.first_phone("html"),
    ).drop("html", "lines", "address")
