"""Detect shop cards from a frame's repeating structure when no control marks where they end.

A list of cards is a repeating sequence whose units vary in length, since most fields are optional.
When filtered to its addresses and one other tag, however, the frame alternates almost exactly if
that tag occurs once per card: tag, address, tag, address. The tag that alternates best is chosen
as the frame's opener, the tag that starts each card.

Detection uses only tag equality and position order. Every step is either a window within a chunk
or an aggregation, so a long frame is distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.functions import addresses
from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.harvest.frames import (
    CHUNK_KEY,
    ELEMENT_KEY,
    FRAME_KEY,
    is_marker,
    is_allowed_link,
    clean_elements,
)
from shopdex.listings.cleaning import is_button_label
from shopdex.operators.keyed import first_non_null, skew_aware_join
from shopdex.operators.ordered import with_chunks, with_preceding_max
from shopdex.sources.host_rules import HostRules
from shopdex.sources.workspace import materialize

# Smoothing weight: a tag's score across all frames counts as this many elements of the current
# frame. This prior resolves frames with too few cards to show a repeating pattern.
_PRIOR_ELEMENTS = 4
# A tag with an alternation score below this is assumed to have other uses within a card too.
_DEDICATED_SCORE = 0.75


def annotate_elements(
    elements: DataFrame, rules: HostRules, state: str = DEFAULT_STATE
) -> DataFrame:
    """Add each element's ``chunk`` and possible card roles, then deduplicate and materialize."""
    line, href = F.col("line"), F.col("href")
    is_address = addresses.is_address_line(line, state)
    # A footer may contain a state and a room number, but has neither a street nor a house number.
    has_street = (
        line.rlike("^[0-9]")
        | addresses.parse_address("line", state)["street"].isNotNull()
    )
    annotated = clean_elements(with_chunks(elements, FRAME_KEY, "pos", "chunk")).select(
        *CHUNK_KEY,
        "pos",
        "tag",
        is_marker().eqNullSafe(True).alias("is_marker"),
        F.when(is_address, has_street).otherwise(False).alias("is_anchor"),
        line.isNull().alias("is_blank"),
        F.when(~is_button_label(line), line).alias("name"),
        F.when(is_address, line).alias("address_line"),
        F.when(is_allowed_link(href, rules, "card_ban"), href).alias("website"),
    )
    return materialize(annotated.distinct())


def extract_repeating_cards(annotated: DataFrame) -> DataFrame:
    """Return each card's ``first_pos``, ``last_pos``, ``name``, ``address_line`` and ``website``.

    A card extends to the start of the next one, and elements before the first card are dropped. A
    frame without an address has no cards.
    """
    card_starts = _starts(_assign_periods(annotated)).withColumn("start", F.col("pos"))
    with_starts = materialize(annotated.join(card_starts, list(ELEMENT_KEY), "left"))
    return (
        with_preceding_max(
            with_starts, FRAME_KEY, "chunk", ["pos"], earlier=F.col("start")
        )
        .groupBy(*FRAME_KEY, F.coalesce("start", "earlier").alias("first_pos"))
        .agg(
            F.max("pos").alias("last_pos"),
            *[
                first_non_null(column, "pos")
                for column in ("name", "address_line", "website")
            ],
        )
        .where("first_pos IS NOT NULL")
    )


def _assign_periods(annotated: DataFrame) -> DataFrame:
    """Add ``period`` (the preceding address's position) and ``opens_at`` (a candidate card start).

    A website link without text is treated as a logo and grouped with the element after it.
    """
    is_logo = F.col("is_blank") & F.isnotnull("website")
    with_periods = with_preceding_max(
        annotated.select(
            *CHUNK_KEY, "pos", "tag", "is_anchor", is_logo.alias("is_logo")
        ),
        FRAME_KEY,
        "chunk",
        ["pos"],
        period=F.when(F.col("is_anchor"), F.col("pos")),
        previous=F.struct("pos", "is_logo"),
    )
    opens_at = F.expr("if(previous.is_logo, previous.pos, pos)").alias("opens_at")
    return materialize(
        with_periods.select(*ELEMENT_KEY, "tag", "is_anchor", "period", opens_at)
    )


def _detect_card_openers(periods: DataFrame) -> DataFrame:
    """Return each frame's ``opener`` tag and its ``score``.

    The score is the smoothed fraction of the tag's occurrences and the addresses that alternate.
    """
    anchor_stats = (
        periods.where("is_anchor")
        .groupBy(*FRAME_KEY)
        .agg(F.count("*").alias("anchors"), F.max("pos").alias("last_anchor"))
    )
    tag_counts = (
        periods.where("NOT is_anchor")
        .groupBy(*FRAME_KEY, "tag", "period")
        .agg(F.count("*").alias("uses"), F.max("pos").alias("pos"))
    )
    pos_before_anchor = F.when(F.col("pos") < F.col("last_anchor"), F.col("pos"))
    tag_stats = materialize(
        skew_aware_join(tag_counts, anchor_stats, FRAME_KEY, "inner")
        .groupBy(*FRAME_KEY, "tag")
        .agg(
            (2 * F.count(pos_before_anchor)).alias("alternating"),
            (F.sum("uses") + F.max("anchors")).alias("elements"),
            F.max(pos_before_anchor).alias("nearest"),
        )
    )
    priors = tag_stats.groupBy("tag").agg(
        (F.sum("alternating") / F.sum("elements")).alias("prior")
    )
    score = F.expr(
        f"(alternating + {_PRIOR_ELEMENTS} * prior) / (elements + {_PRIOR_ELEMENTS})"
    )
    best_opener = F.max(
        F.struct(score.alias("score"), "nearest", F.col("tag").alias("opener"))
    )
    candidates = skew_aware_join(tag_stats.where("alternating > 0"), priors, ["tag"])
    return (
        candidates.groupBy(*FRAME_KEY)
        .agg(best_opener.alias("best"))
        .select(*FRAME_KEY, "best.opener", "best.score")
    )


def _starts(periods: DataFrame) -> DataFrame:
    """Return card start positions: the last opener in each address's period, or else the address.

    If the opener tag is used only to start cards, each of its other occurrences starts a card
    without an address.
    """
    with_openers = skew_aware_join(periods, _detect_card_openers(periods), FRAME_KEY)
    candidates = materialize(with_openers.where("is_anchor OR tag = opener"))
    start_pos = F.coalesce(
        F.max(F.when(~F.col("is_anchor"), F.col("opens_at"))), F.max("opens_at")
    )
    address_starts = (
        candidates.groupBy(*FRAME_KEY, "period")
        .agg(start_pos.alias("pos"), F.some("is_anchor").alias("has_address"))
        .where("has_address")
    )
    opener_starts = candidates.where(f"NOT is_anchor AND score >= {_DEDICATED_SCORE}")
    return (
        address_starts.select(*ELEMENT_KEY)
        .union(opener_starts.select(*FRAME_KEY, "opens_at"))
        .distinct()
    )


def compute_marker_agreement(
    cards: DataFrame, annotated: DataFrame
) -> dict[str, float | None]:
    """Compute the precision and recall of detected card starts, using markers as ground truth.

    Only frames that contain markers are evaluated.
    """
    position = F.col("pos")
    is_card_end = F.col("is_marker")
    marker_flags = annotated.select(*CHUNK_KEY, "pos", "is_marker")
    expected_cards = (
        with_preceding_max(
            marker_flags,
            FRAME_KEY,
            "chunk",
            ["pos"],
            after=F.when(is_card_end, position),
        )
        .groupBy(*FRAME_KEY, "after")
        .agg(
            F.min(F.when(~is_card_end, position)).alias("first_pos"),
            F.some(is_card_end).alias("is_true"),
        )
        .where("is_true AND first_pos IS NOT NULL")
    )
    marked_frames = annotated.where(is_card_end).select(*FRAME_KEY).distinct()
    detected_cards = skew_aware_join(
        cards, marked_frames, FRAME_KEY, "semi"
    ).withColumn("is_found", F.lit(True))
    true_positives = F.count_if(F.col("is_true") & F.col("is_found"))
    metrics = expected_cards.join(
        detected_cards, [*FRAME_KEY, "first_pos"], "full"
    ).agg(
        F.count("is_true").alias("marked_cards"),
        F.try_divide(true_positives, F.count("is_true")).alias("recall"),
        F.try_divide(true_positives, F.count("is_found")).alias("precision"),
    )
    return metrics.first().asDict()
