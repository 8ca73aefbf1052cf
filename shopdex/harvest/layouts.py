"""Extract cards from frames of any layout, using the most reliable split method for each frame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.harvest.captures import to_listing
from shopdex.harvest.cards import SHOP_COLUMNS, extract_card_fields, extract_cards
from shopdex.harvest.frames import FRAME_KEY
from shopdex.harvest.repeats import annotate_elements, extract_repeating_cards
from shopdex.listings.cleaning import deduplicate_complete_records
from shopdex.operators.keyed import skew_aware_join
from shopdex.sources.host_rules import HostRules
from shopdex.sources.workspace import materialize

# Methods for splitting a frame into cards. The more reliable method sorts first.
SPLIT_METHODS = BY_MARKER, BY_REPEATS = "marker", "repeats"


def extract_cards_any_layout(
    elements: DataFrame, rules: HostRules, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return each card's ``pos``, ``name``, ``address``, ``website`` and split method (``cut_by``).

    Frames with directions controls are split at those controls, and ``pos`` is the control's
    position. Only the remaining frames are searched for a repeating structure; for those, ``pos``
    is the card's start position. A card that starts with its address has a null name.
    """
    marker_cards = materialize(
        extract_card_fields(extract_cards(elements, rules, state))
    )
    unmarked_elements = skew_aware_join(
        elements, marker_cards.select(*FRAME_KEY).distinct(), FRAME_KEY, "anti"
    )
    repeating_cards = extract_repeating_cards(
        annotate_elements(materialize(unmarked_elements), rules, state)
    )

    def to_common_schema(
        cards: DataFrame, pos_column: str, address_column: str, split_method: str
    ) -> DataFrame:
        return cards.select(
            *FRAME_KEY,
            F.col(pos_column).alias("pos"),
            F.lit(split_method).alias("cut_by"),
            F.nullif("name", address_column).alias("name"),
            F.col(address_column).alias("address"),
            "website",
        )

    marker_records = to_common_schema(marker_cards, "marker_pos", "address", BY_MARKER)
    return marker_records.union(
        to_common_schema(repeating_cards, "first_pos", "address_line", BY_REPEATS)
    )


def build_highest_confidence_listing(
    records: DataFrame, captures: DataFrame
) -> DataFrame:
    """Build a listing with one card per capture and shop. Incomplete cards get a ``reason``.

    Duplicates are resolved by the most reliable split method, then by page order.
    """
    deduplicated = deduplicate_complete_records(
        records, ["capture_id"], SHOP_COLUMNS, ["cut_by", "frame_no", "pos"]
    )
    return to_listing(deduplicated, captures)
