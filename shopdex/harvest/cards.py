"""Extract shop cards by splitting a frame's elements after each directions control (marker)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopdex.functions import addresses, arrays, phones
from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.harvest.captures import to_listing
from shopdex.harvest.frames import (
    CHUNK_KEY,
    FRAME_KEY,
    build_frame_chunks,
    is_marker,
    is_allowed_link,
)
from shopdex.listings.cleaning import deduplicate_complete_records, is_button_label
from shopdex.operators.keyed import first_non_null, last_non_null
from shopdex.operators.ordered import with_chunks, with_following_min
from shopdex.sources.host_rules import HostRules
from shopdex.sources.workspace import materialize

CARD_KEY = (*FRAME_KEY, "marker_pos")

# Case-insensitive deduplication key within a capture. The first card by CARD_ORDER is kept.
SHOP_COLUMNS = ("name", "street", "city")
CARD_ORDER = ("frame_no", "marker_pos")


def extract_cards(
    elements: DataFrame, rules: HostRules, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return one row per card with its extracted fields.

    The fields are the first ``name``, ``address_line`` and ``website``; the ``first_line``,
    ``second_line`` and ``line_count``; and ``phone``, which comes from the card's last ``tel:``
    link, falling back to the first phone number in its text.
    """
    return assemble_cards(
        split_card_segments(build_card_chunks(elements, rules, state))
    )


def build_card_chunks(
    elements: DataFrame, rules: HostRules, state: str = DEFAULT_STATE
) -> DataFrame:
    """Build frame chunks with each element annotated with its possible roles in a card."""
    href = F.col("href")
    return build_frame_chunks(
        elements,
        is_marker=is_marker(),
        is_name=~is_button_label("line"),
        is_address=addresses.is_address_line(F.col("line"), state),
        website=F.when(is_allowed_link(href, rules, "card_ban"), href),
        tel=F.when(F.lower(href).startswith("tel:"), href),
    )


def split_card_segments(chunks: DataFrame) -> DataFrame:
    """Split ``build_card_chunks`` output after each marker and extract card fields per segment."""

    def first_flagged_value(value_field: str, flag_field: str) -> Column:
        return F.get(
            f"piece.{value_field}",
            F.array_position(f"piece.{flag_field}", True).cast("int") - 1,
        )

    segments = arrays.cut_after("elements", lambda element: element["is_marker"])
    return (
        chunks.select(*CHUNK_KEY, F.posexplode(segments).alias("piece_no", "piece"))
        .withColumn("lines", F.array_compact("piece.line"))
        .select(
            *CHUNK_KEY,
            "piece_no",
            first_flagged_value("pos", "is_marker").alias("marker_pos"),
            first_flagged_value("line", "is_name").alias("name"),
            first_flagged_value("line", "is_address").alias("address_line"),
            F.get(F.array_compact("piece.website"), 0).alias("website"),
            F.try_element_at(F.array_compact("piece.tel"), F.lit(-1)).alias("tel"),
            F.get("lines", 0).alias("first_line"),
            F.get("lines", 1).alias("second_line"),
            F.size("lines").cast("long").alias("line_count"),
            F.when(F.size("lines") > 0, F.array_join("lines", " ")).alias("text"),
        )
    )


def is_complete_card() -> Column:
    """Check whether a segment is guaranteed to be a complete card.

    Only the first and last segments of a chunk can be incomplete.
    """
    return (F.col("piece_no") > 0) & F.isnotnull("marker_pos")


def close_by_frame(ends: DataFrame) -> DataFrame:
    """Backfill ``marker_pos`` on chunk-boundary segments from the frame's next marker, if any."""
    reverse_window = Window.partitionBy(*FRAME_KEY).orderBy(
        F.desc("chunk"), F.desc("piece_no")
    )
    return ends.withColumn("marker_pos", F.min("marker_pos").over(reverse_window))


def close_by_stretch(ends: DataFrame) -> DataFrame:
    """Backfill like ``close_by_frame`` when a frame has too many boundary segments for one task.

    This is needed for very small chunks. Chunks are grouped into ranges (``stretch``), and only
    the first marker of each range is compared across the frame.
    """
    ranged_segments = with_chunks(materialize(ends), FRAME_KEY, "chunk", "stretch")
    with_next_marker = with_following_min(
        ranged_segments,
        FRAME_KEY,
        "stretch",
        ["chunk", "piece_no"],
        later=F.col("marker_pos"),
    )
    return with_next_marker.withColumn(
        "marker_pos", F.least("marker_pos", "later")
    ).select(ends.columns)


def assemble_cards(
    segments: DataFrame,
    backfill_markers: Callable[[DataFrame], DataFrame] = close_by_frame,
) -> DataFrame:
    """Assemble cards from the output of ``split_card_segments``."""
    complete_cards = segments.where(is_complete_card()).drop("chunk", "piece_no")
    cards = complete_cards.unionByName(
        _merge_boundary_segments(backfill_markers(segments.where(~is_complete_card())))
    )
    phone = F.coalesce(
        phones.extract_dial_string("tel"), phones.extract_first_raw_phone("text")
    )
    return cards.withColumn("phone", phone).drop("tel", "text")


def _merge_boundary_segments(segments: DataFrame) -> DataFrame:
    """Merge chunk-boundary segments that share a closing marker into one card.

    A frame with missing markers becomes one very large card, so the full text is not concatenated.
    Each segment contributes only the few characters that could be part of the card's first phone
    number.
    """
    preceding_window = (
        Window.partitionBy(*CARD_KEY)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_before = F.zeroifnull(F.sum("line_count").over(preceding_window))
    phones_before = F.count(phones.extract_first_raw_phone("text")).over(
        preceding_window
    )
    card_level_columns = {
        "second_line": F.when(lines_before == 1, F.col("first_line")).when(
            lines_before == 0, F.col("second_line")
        ),
        "text": F.when(phones_before == 0, F.struct("chunk", "text")),
    }
    first_value_columns = (
        "name",
        "address_line",
        "website",
        "first_line",
        "second_line",
    )
    return (
        segments.withColumn("text", phones.phone_digest("text"))
        .where("marker_pos IS NOT NULL")
        .withColumns(card_level_columns)
        .groupBy(*CARD_KEY)
        .agg(
            *[first_non_null(column, "chunk") for column in first_value_columns],
            last_non_null("tel", "chunk"),
            F.sum("line_count").alias("line_count"),
            F.array_join(F.sort_array(F.collect_list("text"))["text"], " ").alias(
                "text"
            ),
        )
    )


def extract_card_fields(cards: DataFrame) -> DataFrame:
    """Select each card's ``name``, ``address`` and ``website``.

    In a card with at least two lines, a missing name falls back to the first line and a missing
    address to the second.
    """
    return cards.select(
        *CARD_KEY,
        F.coalesce("name", F.when(F.col("line_count") >= 2, F.col("first_line"))).alias(
            "name"
        ),
        F.coalesce("address_line", "second_line").alias("address"),
        "website",
    )


def parse_card_records(cards: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Extract the card fields and replace ``address`` with its parsed components."""
    return (
        extract_card_fields(cards)
        .withColumns(addresses.parse_address("address", state))
        .drop("address")
    )


def build_card_listing(
    cards: DataFrame, captures: DataFrame, state: str = DEFAULT_STATE
) -> DataFrame:
    """Build a listing from the first card per capture and shop. Incomplete cards get a ``reason``."""
    deduplicated = deduplicate_complete_records(
        parse_card_records(cards, state), ["capture_id"], SHOP_COLUMNS, CARD_ORDER
    )
    return to_listing(deduplicated, captures)
