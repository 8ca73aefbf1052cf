"""Extract websites and phone numbers from finder cards and their detail panels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.functions import addresses, arrays, markup
from shopdex.functions.text import clean, contains_any
from shopdex.harvest.cards import CARD_KEY
from shopdex.harvest.frames import is_allowed_link
from shopdex.listings.cleaning import match_key
from shopdex.operators.keyed import (
    first_non_null,
    last_per_key,
    skew_aware_join,
    top_n_per_key,
)
from shopdex.sources.host_rules import HostRules

# Keywords that distinguish a shop's detail panel from other containers on the page.
PANEL_KEYWORDS = ("Directions", "Website")

# The clicked shop's panel is among the first containers; later ones are page boilerplate.
PANELS_PER_CARD = 20

HAS_CONTACT_CONDITION = "website IS NOT NULL OR phone IS NOT NULL"

_OBSERVED_COLUMNS = ("name", "street", "city", "website", "phone")


def first_allowed_link(html: str, rules: HostRules, ban_list: str) -> Column:
    links = markup.links(html)
    return arrays.find_first(links, lambda href: is_allowed_link(href, rules, ban_list))


def card_contacts(
    cards: DataFrame,
    captures: DataFrame,
    value_columns: Sequence[str] = _OBSERVED_COLUMNS,
) -> DataFrame:
    """Return the website and phone from the latest card for each shop.

    Spark cannot prune the columns of a row selected by an aggregation, so callers that need only
    some columns should list them in ``value_columns``.
    """
    return _get_latest_per_shop(
        _with_street_and_city(cards.dropna(subset=["name", "address_line"])),
        captures,
        value_columns,
    )


def panel_contacts(panels: DataFrame, rules: HostRules) -> DataFrame:
    """Return the first website and first phone found in each clicked card's panels."""
    is_shop_panel = contains_any("html", PANEL_KEYWORDS)
    # Parse the HTML before the shuffle so that only the extracted values are shuffled.
    contacts = panels.select(
        *CARD_KEY,
        "panel_no",
        F.when(is_shop_panel, first_allowed_link("html", rules, "panel_ban")).alias(
            "website"
        ),
        F.when(is_shop_panel, markup.first_phone("html")).alias("phone"),
    ).distinct()
    aggregations = []
    for column in ("website", "phone"):
        source_panel_no = F.when(F.isnotnull(column), F.col("panel_no"))
        aggregations += [
            first_non_null(column, "panel_no"),
            F.min(source_panel_no).alias(f"{column}_panel"),
        ]
    top_panels = top_n_per_key(
        contacts, CARD_KEY, ["panel_no"], PANELS_PER_CARD, "place"
    )
    return top_panels.groupBy(*CARD_KEY).agg(*aggregations)


def with_panel_contacts(
    cards: DataFrame, panels: DataFrame, rules: HostRules
) -> DataFrame:
    """Return every card with its ``website`` and ``phone`` replaced by those from its panels."""
    contacts = (
        panel_contacts(panels, rules)
        .where(HAS_CONTACT_CONDITION)
        .select(*CARD_KEY, "website", "phone")
    )
    return cards.select(*CARD_KEY, "name", "address_line").join(
        contacts, list(CARD_KEY), "left"
    )


def get_latest_clicked_contacts(cards: DataFrame, captures: DataFrame) -> DataFrame:
    """Return each shop's contacts from the latest click that yielded a website or phone.

    ``cards`` is the output of ``with_panel_contacts``.
    """
    clicked_cards = _with_street_and_city(cards.where(HAS_CONTACT_CONDITION))
    return _get_latest_per_shop(
        clicked_cards.dropna(how="all", subset=["name", "street"]), captures
    )


def _with_street_and_city(cards: DataFrame) -> DataFrame:
    address_column = "address_line"
    return cards.withColumns(
        {
            "street": addresses.split_street(address_column),
            "city": addresses.split_city(address_column),
        }
    )


def _get_latest_per_shop(
    cards: DataFrame,
    captures: DataFrame,
    value_columns: Sequence[str] = _OBSERVED_COLUMNS,
) -> DataFrame:
    order_by = ["captured_at", *CARD_KEY]
    shop_key = match_key(clean("name"), clean("street"), clean("city"))
    timestamped = skew_aware_join(
        cards, captures.select("capture_id", "captured_at"), ["capture_id"], "inner"
    )
    latest = last_per_key(
        timestamped.select(shop_key.alias("match_key"), *value_columns, *order_by),
        ["match_key"],
        order_by,
    )
    return latest.select("match_key", *value_columns, "capture_id")
