"""Jobs that harvest listings and contacts from captured finder pages."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.harvest import (
    blocks,
    captures,
    cards,
    contacts,
    frames,
    lines,
    repeats,
    strict,
)
from shopdex.harvest.inputs import FINDER_TABLES, detail_panels, finder_elements
from shopdex.harvest.layouts import (
    SPLIT_METHODS,
    extract_cards_any_layout,
    build_highest_confidence_listing,
)
from shopdex.learning import address_split
from shopdex.listings.cleaning import (
    INCOMPLETE_REASONS,
    filter_valid_rows,
    deduplicate_complete_records,
)
from shopdex.reports.accuracy import compare_harvests
from shopdex.sources.runs import Run, value_count_conditions
from shopdex.sources.tables import LISTING_COLUMNS, Tables
from shopdex.sources.workspace import materialize


def address_lines(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Extract and parse the addresses on finder pages.

    One row per line that looks like an address in ``state``. The address parts are null if parsing
    fails, which exposes the formats that the harvest jobs miss.
    """
    return frames.address_lines(Tables(spark, data_dir)["finder_elements"], state)


def external_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links on finder pages that are candidate shop websites.

    One row per frame and distinct link, numbered in page order. Social and government hosts are
    excluded.
    """
    tables = Tables(spark, data_dir)
    return frames.external_links(tables["finder_elements"], tables.rules)


def capture_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each capture as medicinal, adult-use, both or default.

    The category is derived from the labels of the filter toggles that were pressed.
    """
    categorised = captures.with_category(Tables(spark, data_dir)["finder_captures"])
    return categorised.select("capture_id", "medicinal_on", "adult_use_on", "category")


def finder_cards(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Split finder pages into shop cards, without validating them.

    One row per directions control, with the name, address line and website extracted from the
    elements that precede it.
    """
    tables = Tables(spark, data_dir)
    shop_cards = cards.extract_cards(finder_elements(tables), tables.rules, state)
    return shop_cards.select(
        *cards.CARD_KEY, "line_count", "name", "address_line", "website"
    )


def markerless_cards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Split finder pages of any layout into shop cards, using only their repeating structure.

    One row per card. Directions controls are filtered out before splitting. In frames that have
    them, they serve as ground truth for the recall and precision in the report.
    """
    tables = Tables(spark, data_dir)
    tables.require("finder_elements", "host_rules")
    with Run("markerless_cards", tables, out_dir, state=state) as run:
        elements = repeats.annotate_elements(
            finder_elements(tables), tables.rules, state
        )
        shop_cards = run.table(
            "cards",
            lambda: repeats.extract_repeating_cards(elements.where("NOT is_marker")),
        )
        run.report(**repeats.compute_marker_agreement(shop_cards, elements))
    return shop_cards


def line_records(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return the records that the line-based harvests extract, before validation.

    One row per address line, with the nearest preceding name and the frame's first link whose
    domain appears in nearby text.
    """
    tables = Tables(spark, data_dir)
    return lines.extract_line_records(
        finder_elements(tables), tables.rules, state=state
    ).addresses


def card_contacts(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return the website and phone from each shop's most recently captured card.

    One row per match key. The phone keeps the format used on the card.
    """
    tables = Tables(spark, data_dir)
    shop_cards = cards.extract_cards(finder_elements(tables), tables.rules, state)
    return contacts.card_contacts(shop_cards, tables["finder_captures"])


def panel_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a website and a phone from the detail panels of each clicked card.

    One row per clicked card, with the number of the panel that each value came from.
    """
    tables = Tables(spark, data_dir)
    return contacts.panel_contacts(detail_panels(tables), tables.rules)


def harvest_counts(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Count each frame's elements, lines, addresses, cards and links.

    Many addresses with few cards, or few parseable addresses, indicate a layout change.
    """
    tables = Tables(spark, data_dir)
    return frames.compute_frame_counts(tables["finder_elements"], tables.rules, state)


def frequent_finder_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines that occur frequently across finder pages.

    These are UI labels and badges. Those not yet flagged as ``is_button`` can still be mistaken for
    a shop name.
    """
    return frames.find_frequent_lines(Tables(spark, data_dir)["finder_elements"])


def harvest_cards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Build listings from the shop cards of every capture.

    One row per capture and shop, taken from its first card. Cards missing a name or location are
    quarantined with a rejection reason.
    """
    tables = _load_finder_tables(spark, data_dir)
    shop_cards = cards.extract_cards(finder_elements(tables), tables.rules, state)
    with Run("harvest_cards", tables, out_dir, state=state) as run:
        return _publish_cards(
            run, cards.build_card_listing(shop_cards, tables["finder_captures"], state)
        )


def harvest_any_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Build listings from every frame, even without directions controls or well-formed addresses.

    One row per capture and shop. ``cut_by`` records whether the card was delimited by a ``marker``
    or by repeating structure (``repeats``). ``split_by`` records whether the address was parsed by
    the fixed ``pattern`` or by a ``model`` trained on the curated listings. Cards missing a name or
    location are quarantined.
    """
    tables = _load_finder_tables(spark, data_dir)
    tables.require("curated_listings")

    def parse_cards() -> DataFrame:
        model = address_split.train(
            address_split.build_address_labels(tables["curated_listings"])
        )
        shop_cards = extract_cards_any_layout(
            finder_elements(tables), tables.rules, state
        )
        return address_split.with_address_parts(shop_cards, model, state)

    metrics = value_count_conditions("cut_by", SPLIT_METHODS) | value_count_conditions(
        "split_by", address_split.SPLIT_BY
    )
    with Run("harvest_any_layout", tables, out_dir, state=state) as run:
        parsed_cards = run.table("cards", parse_cards, metrics)
        return _publish_cards(
            run,
            build_highest_confidence_listing(parsed_cards, tables["finder_captures"]),
        )


def harvest_medicinal_cards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Build the current medicinal listings.

    Equivalent to ``harvest_cards`` on each finder's latest medicinal-only capture. If that capture
    is empty, there is no fallback to an older one.
    """
    tables = _load_finder_tables(spark, data_dir)
    medicinal_captures = captures.filter_by_category(
        tables["finder_captures"], "medicinal"
    )
    with Run("harvest_medicinal_cards", tables, out_dir, state=state) as run:
        latest_captures = run.table(
            "captures", lambda: captures.get_latest_captures(medicinal_captures)
        )
        elements = captures.filter_by_captures(
            tables["finder_elements"], latest_captures
        )
        shop_cards = cards.extract_cards(elements, tables.rules, state)
        return _publish_cards(
            run, cards.build_card_listing(shop_cards, latest_captures, state)
        )


def typed_listing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Combine each finder's current recreational and medicinal shops into one listing table.

    ``shop_type`` is R or M. A shop of both types has two rows, flagged with ``in_both``.
    """
    tables = _load_finder_tables(spark, data_dir)
    finder_captures = tables["finder_captures"]
    shop_cards = cards.extract_cards(finder_elements(tables), tables.rules, state)
    flagged_listings = cards.build_card_listing(shop_cards, finder_captures, state)
    with Run("typed_listing", tables, out_dir, state=state) as run:
        valid_listings = run.sift("cards", lambda: flagged_listings, INCOMPLETE_REASONS)
        metrics = value_count_conditions("shop_type", ["R", "M"])
        listings = run.table(
            "listing",
            lambda: captures.typed_listing(valid_listings, finder_captures),
            metrics,
        )
        run.csv("listing_csv", listings, [*LISTING_COLUMNS, "shop_type"])
    return listings


def harvest_best_frame(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Build listings from pages whose shop list is in one of several embedded frames.

    Records are extracted from the address lines of every frame, and the frame with the most shops
    is selected for each capture. The ``frames`` stage stores the record counts for all frames.
    """
    tables = _load_finder_tables(spark, data_dir)
    embedded_elements = finder_elements(tables).where("frame_no >= 1")
    rules = tables.rules
    get_line_records = cache(
        lambda: lines.extract_line_records(embedded_elements, rules, state=state)
    )
    with Run("harvest_best_frame", tables, out_dir, state=state) as run:
        shops = run.table(
            "frame_shops",
            lambda: lines.deduplicate_frame_shops(get_line_records().addresses),
        )
        run.table(
            "frames",
            lambda: lines.count_frame_records(shops, get_line_records().link_counts),
        )
        return _publish(
            run,
            lambda: lines.build_best_frame_listing(shops, tables["finder_captures"]),
        )


def harvest_medicinal_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Build listings from the address lines of map pages that show medicinal shops.

    One row per capture, name and street. Only the top-level page is read.
    """
    tables = _load_finder_tables(spark, data_dir)
    with Run("harvest_medicinal_lines", tables, out_dir, state=state) as run:
        return _publish(run, lambda: _build_medicinal_listing(tables, state))


def harvest_strict_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Harvest strictly formatted addresses from the top-level page, and its frames if it has few.

    The elements of the frames that were used are deduplicated and stored as ``frame_snapshots``.
    """
    tables = _load_finder_tables(spark, data_dir)
    elements = finder_elements(tables)
    finder_captures = tables["finder_captures"]
    with Run("harvest_strict_lines", tables, out_dir, state=state) as run:
        records = run.table(
            "records",
            lambda: strict.extract_strict_records(elements, tables.rules, state),
        )
        full_top_pages = run.table(
            "full_top_pages", lambda: strict.full_top_pages(records)
        )
        used_elements = strict.exclude_redundant_frames(
            captures.filter_by_captures(elements, finder_captures), full_top_pages
        )
        run.table("frame_snapshots", used_elements.distinct)
        return _publish(
            run,
            lambda: strict.build_strict_listing(
                records, full_top_pages, finder_captures
            ),
        )


def cards_from_raw_html(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Build listings from raw HTML, for pages that a browser has not parsed into elements.

    A card is the nearest block enclosing a directions control. One row per capture and shop.
    """
    tables = Tables(spark, data_dir)
    panel_key = [*cards.CARD_KEY, "panel_no"]
    card_blocks = blocks.extract_card_blocks(detail_panels(tables), panel_key)
    records = blocks.parse_card_blocks(card_blocks, tables.rules, state)
    order_by = [*panel_key[1:], "block_no"]
    return filter_valid_rows(
        deduplicate_complete_records(
            records, ["capture_id"], ["name", "street", "city"], order_by
        )
    )


def harvest_accuracy(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Evaluate the accuracy of the five harvest jobs against the curated listings.

    One row per job. A curated shop is ``found``, ``misnamed`` if the job returned an unknown name
    at its address instead, or ``missed``. The medicinal jobs are evaluated only on medicinal shops.
    ``unchecked`` shops were harvested at addresses that are not in the curated listings.
    """
    tables = _load_finder_tables(spark, data_dir)
    elements = finder_elements(tables)
    finder_captures = tables["finder_captures"]
    rules = tables.rules
    shop_cards = cards.extract_cards(elements, rules, state)
    card_listings = materialize(
        filter_valid_rows(cards.build_card_listing(shop_cards, finder_captures, state))
    )
    frame_shops = materialize(
        lines.frame_shops(elements.where("frame_no >= 1"), rules, state=state)
    )
    records = materialize(strict.extract_strict_records(elements, rules, state))
    full_top_pages = strict.full_top_pages(records)
    latest_medicinal_captures = captures.get_latest_captures(
        captures.filter_by_category(finder_captures, "medicinal")
    )
    medicinal_outputs = {
        "harvest_medicinal_cards": captures.filter_by_captures(
            card_listings, latest_medicinal_captures
        ),
        "harvest_medicinal_lines": _build_medicinal_listing(tables, state),
    }
    general_outputs = {
        "harvest_cards": card_listings,
        "harvest_best_frame": lines.build_best_frame_listing(
            frame_shops, finder_captures
        ),
        "harvest_strict_lines": strict.build_strict_listing(
            records, full_top_pages, finder_captures
        ),
    }
    return compare_harvests(
        general_outputs | medicinal_outputs,
        tables["curated_listings"],
        medicinal_outputs,
    )


def _build_medicinal_listing(tables: Tables, state: str) -> DataFrame:
    medicinal_captures = captures.filter_by_category(
        tables["finder_captures"], "medicinal", "both"
    )
    top_pages = captures.filter_by_captures(
        finder_elements(tables).where("frame_no = 0"), medicinal_captures
    )
    shops = lines.frame_shops(top_pages, tables.rules, lines.MAP_PAGE_WINDOW, state)
    return captures.to_listing(shops.drop("frame_no"), medicinal_captures)


def _load_finder_tables(spark: SparkSession, data_dir: str) -> Tables:
    tables = Tables(spark, data_dir)
    tables.require(*FINDER_TABLES)
    return tables


def _publish(run: Run, build_listings: Callable[[], DataFrame]) -> DataFrame:
    listings = run.table(
        "listing", build_listings, {"with_website": "website IS NOT NULL"}
    )
    run.csv("listing_csv", listings)
    return listings


def _publish_cards(run: Run, flagged_listings: DataFrame) -> DataFrame:
    listings = run.sift("listing", lambda: flagged_listings, INCOMPLETE_REASONS)
    run.csv("listing_csv", listings)
    return listings
