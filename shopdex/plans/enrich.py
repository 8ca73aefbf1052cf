"""Jobs that enrich listings with websites, phones and menu platforms.

Expensive intermediate tables are checkpointed as stages before the listings are updated, so an
interrupted run resumes from them when restarted with the same ``out_dir``.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopdex.crawl import platforms, sites
from shopdex.crawl.responses import latest_responses
from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.harvest import cards, contacts
from shopdex.harvest.inputs import FINDER_TABLES, detail_panels, finder_elements
from shopdex.listings.cleaning import CONTACT_COLUMNS
from shopdex.listings.merging import carry_over_websites, fill_missing_contacts
from shopdex.listings.websites import filter_missing_website
from shopdex.reports import ledger, progress
from shopdex.search.candidates import query_results
from shopdex.search.websites import fill_from_search
from shopdex.sources.files import Location
from shopdex.sources.runs import Run
from shopdex.sources.sheets import Sheet
from shopdex.sources.tables import LISTING_COLUMNS, Tables

CHECKPOINTS_PER_RUN = 3


def fill_from_cards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Fill missing websites and phones from finder cards.

    Shops are matched on name, street and city; existing values are never overwritten. Returns every
    listing with ``website_filled`` and ``phone_filled``.
    """
    tables = Tables(spark, data_dir)
    tables.require("listings", *FINDER_TABLES)
    with Run("fill_from_cards", tables, out_dir, state=state) as run:
        shop_cards = _extract_cards(tables, state)
        shop_contacts = contacts.card_contacts(
            shop_cards, tables["finder_captures"], CONTACT_COLUMNS
        )
        return _publish(
            run,
            fill_missing_contacts(tables["listings"], shop_contacts),
            progress.BLANKS_FILLED_METRICS,
        )


def fill_from_panels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Fill missing websites and phones from the detail panels opened by clicking finder cards.

    Like ``fill_from_cards``, for finders that show contact details in a side panel. The report
    counts all cards; the ``cards`` stage stores only those whose panels contain contact details.
    """
    tables = Tables(spark, data_dir)
    tables.require("listings", "detail_panels", *FINDER_TABLES)
    with Run("fill_from_panels", tables, out_dir, state=state) as run:
        clicked_cards = run.table(
            "cards",
            lambda: _with_panel_contacts(tables, _extract_cards(tables, state)),
            keep=contacts.HAS_CONTACT_CONDITION,
        )
        shop_contacts = contacts.get_latest_clicked_contacts(
            clicked_cards, tables["finder_captures"]
        )
        return _publish(
            run,
            fill_missing_contacts(tables["listings"], shop_contacts),
            progress.BLANKS_FILLED_METRICS,
        )


def find_websites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Fill missing websites from logged search results.

    If the ``saved_listings`` table exists, its websites are carried over first. Returns every
    listing with ``found_by``, the source of its website.
    """
    tables = Tables(spark, data_dir)
    tables.require("listings", "search_hits", "host_rules")
    prefilled = carry_over_websites(tables["listings"], tables.get("saved_listings"))
    with Run("find_websites", tables, out_dir, state=state) as run:
        return _publish(
            run, _search(run, tables, prefilled, state), progress.WEBSITES_ADDED_METRICS
        )


def enrich_sheet(
    spark: SparkSession,
    data_dir: str,
    sheet: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Enrich a manually edited CSV sheet with websites and phones, and write the result.

    ``sheet`` is a file or a directory of files of any size. Row order is preserved, and columns
    outside the listing schema keep their header and exact text. Numeric character references in
    pages are decoded. Returns the contents of the output files, with extra columns as ``extra_<n>``.
    """
    tables = Tables(spark, data_dir)
    input_sheet = Sheet.at(spark, sheet)
    tables.require("search_hits", "site_fetches", "host_rules")
    sheet_fingerprint = [sheet, Location(spark, sheet).fingerprint()]

    def fill_websites() -> DataFrame:
        return _search(
            run, tables, carry_over_websites(input_sheet.read(), None), state
        )

    with Run(
        "enrich_sheet", tables, out_dir, sheet=sheet_fingerprint, state=state
    ) as run:
        with_websites = run.table(
            "websites", fill_websites, progress.WEBSITES_ADDED_METRICS
        )
        pages = _build_followed_pages(
            run, tables, with_websites, numeric_references=True
        )
        fill_phones = partial(sites.enrich_phones, with_websites, pages, tables.rules)
        enriched = run.table("phones", fill_phones, progress.SITE_VISIT_METRICS)
        sheet_stage = run.stage("sheet", partial(input_sheet.write, enriched))
    return Sheet.at(spark, sheet_stage["path"]).read()


def enrich_from_sites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    guess: bool = False,
    endings: Sequence[str] = sites.PUBLIC_DOMAIN_SUFFIXES,
) -> DataFrame:
    """Crawl each site from its home page to record redirects and fill missing phones.

    If ``guess`` is set, candidate domains for listings without a website are built from the shop
    name and each domain suffix in ``endings``.
    """
    tables = Tables(spark, data_dir)
    tables.require("listings", "site_fetches")
    listings = tables["listings"]
    with Run(
        "enrich_from_sites", tables, out_dir, guess=guess, endings=list(endings)
    ) as run:
        if guess:
            enriched = _enrich_with_guessed_websites(
                run, tables, listings, endings
            ).drop("slug", "guess")
        else:
            enriched = sites.enrich_from_home_pages(
                listings, _build_home_pages(run, tables, listings)
            )
        return _publish(
            run, enriched, progress.SITE_VISIT_METRICS, order=["listing_id"]
        )


def guess_websites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    endings: Sequence[str] = sites.RESERVED_DOMAIN_SUFFIXES,
) -> DataFrame:
    """Preview the domain guessing of ``enrich_from_sites`` for listings without a website.

    One row per such listing, with the ``slug`` derived from its name and the ``guess`` that
    responded. For real domains, pass ``sites.PUBLIC_DOMAIN_SUFFIXES``.
    """
    tables = Tables(spark, data_dir)
    tables.require("listings", "site_fetches")
    without_website = filter_missing_website(tables["listings"])
    with Run("guess_websites", tables, out_dir, endings=list(endings)) as run:
        guessed = run.table(
            "guesses",
            lambda: _enrich_with_guessed_websites(
                run, tables, without_website, endings
            ),
            {"websites_guessed": "guess IS NOT NULL", "phones_filled": "phone_filled"},
        )
    return guessed.select("listing_id", "slug", "guess", "website", "phone")


def enrich_phones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fill missing phones from shop websites, and resolve each website to its final URL.

    Links to directory sites are resolved to the brand's own site. Returns every listing with
    ``website_changed`` and ``phone_filled``.
    """
    tables = Tables(spark, data_dir)
    tables.require("listings", "site_fetches", "host_rules")
    with Run("enrich_phones", tables, out_dir) as run:
        pages = _build_followed_pages(run, tables, tables["listings"])
        enriched = sites.enrich_phones(tables["listings"], pages, tables.rules)
        return _publish(run, enriched, progress.SITE_VISIT_METRICS)


def detect_menu_platforms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect the platform that hosts each shop's online menu and publish it with the listings.

    ``evidence`` is the website's own host, falling back to a host that its page links to, embeds in
    a frame or loads a script from.
    """
    tables = Tables(spark, data_dir)
    tables.require("listings", "site_fetches", "host_rules")
    with Run("detect_menu_platforms", tables, out_dir) as run:
        inputs = tables["listings"], tables.spread("site_fetches"), tables.rules
        pages = run.table("responses", partial(platforms.platform_pages, *inputs))
        detected = platforms.detect_platforms(tables["listings"], pages, tables.rules)
        columns = [*LISTING_COLUMNS, "platform"]
        listings = _publish(run, detected, progress.PLATFORMS_DETECTED_METRICS, columns)
    return listings.select("listing_id", "website", "platform", "evidence")


def enrich_checkpoints(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    saves: int = CHECKPOINTS_PER_RUN,
) -> DataFrame:
    """Run the phone enrichment in resumable batches, and return its progress ledger.

    Batches are processed in order across at most ``saves`` checkpoints. Each checkpoint writes its
    enriched ``rows`` and its ``ledger`` entries in a single stage, so the two stay consistent.
    """
    tables = Tables(spark, data_dir)
    tables.require("listings", "site_fetches", "host_rules")
    listings, rules = tables["listings"], tables.rules
    websites = sites.get_distinct_websites(listings)
    with Run("enrich_checkpoints", tables, out_dir, saves=saves) as run:
        pages = _build_followed_pages(run, tables, listings)
        crawl_results = run.table(
            "findings", lambda: sites.resolve_websites(websites, pages, rules)
        )
        batched = run.table("batches", lambda: ledger.with_batch_number(listings))

        ledger_paths, rows_updated = [], 0
        for batch_range in ledger.batch_ranges(run.counts("batches")["rows"], saves):
            rows = batched.where(
                F.col("batch_no").between(batch_range[0], batch_range[-1])
            )
            enriched = sites.apply_crawl_results(rows, crawl_results)
            save_checkpoint = partial(
                ledger.save_batches, enriched, batch_range, rows_updated
            )
            checkpoint = run.stage(f"from_batch_{batch_range[0]}", save_checkpoint)
            rows_updated = checkpoint["changed_so_far"]
            ledger_paths.append(f"{checkpoint['path']}/ledger")
        run.report(rows_updated=rows_updated)
    return spark.read.schema(ledger.LEDGER_SCHEMA).parquet(*ledger_paths)


def enrich_run_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Run the five enrichments independently on the same listings to compare their effectiveness.

    One row per enrichment, summarizing what it changed and what is still missing. The rows are also
    added to the run report.
    """
    tables = Tables(spark, data_dir)
    tables.require(
        "listings", "detail_panels", "search_hits", "site_fetches", *FINDER_TABLES
    )
    listings = progress.with_baseline(tables["listings"])
    prefilled = carry_over_websites(listings, tables.get("saved_listings"))
    with Run("enrich_run_summary", tables, out_dir, state=state) as run:
        home_pages = _build_home_pages(run, tables, listings)
        pages = _build_followed_pages(run, tables, listings)
        shop_cards = run.table("cards", lambda: _extract_cards(tables, state))
        card_contacts = contacts.card_contacts(shop_cards, tables["finder_captures"])
        clicked_cards = _with_panel_contacts(tables, shop_cards)
        panel_contacts = contacts.get_latest_clicked_contacts(
            clicked_cards, tables["finder_captures"]
        )
        outputs = {
            "fill_from_cards": fill_missing_contacts(listings, card_contacts),
            "fill_from_panels": fill_missing_contacts(listings, panel_contacts),
            "find_websites": _search(run, tables, prefilled, state),
            "enrich_from_sites": sites.enrich_from_home_pages(listings, home_pages),
            "enrich_phones": sites.enrich_phones(listings, pages, tables.rules),
        }
        summary = run.table("summary", lambda: progress.compare_jobs(outputs))
        run.report(jobs=[row.asDict() for row in summary.take(len(outputs))])
    return summary


def _extract_cards(tables: Tables, state: str) -> DataFrame:
    shop_cards = cards.extract_cards(finder_elements(tables), tables.rules, state)
    return shop_cards.select(*cards.CARD_KEY, "name", "address_line", *CONTACT_COLUMNS)


def _with_panel_contacts(tables: Tables, shop_cards: DataFrame) -> DataFrame:
    return contacts.with_panel_contacts(shop_cards, detail_panels(tables), tables.rules)


def _search(run: Run, tables: Tables, listings: DataFrame, state: str) -> DataFrame:
    results = run.table(
        "search_picks",
        lambda: query_results(tables["search_hits"], tables.rules).select(
            "query_key", "best"
        ),
    )
    return fill_from_search(listings, results, state)


def _build_followed_pages(
    run: Run, tables: Tables, listings: DataFrame, numeric_references: bool = False
) -> DataFrame:
    inputs = listings, tables.spread("site_fetches"), tables.rules, numeric_references
    return run.table("responses", partial(sites.followed_pages, *inputs))


def _build_home_pages(run: Run, tables: Tables, listings: DataFrame) -> DataFrame:
    fetches = tables.spread("site_fetches")
    return run.table(
        "home_responses", partial(sites.home_visit_pages, listings, fetches)
    )


def _enrich_with_guessed_websites(
    run: Run, tables: Tables, listings: DataFrame, endings: Sequence[str]
) -> DataFrame:
    responses = latest_responses(tables["site_fetches"])
    guessed = run.table(
        "domains", partial(sites.guess_domains, listings, responses, endings)
    )
    return sites.enrich_from_guessed_domains(
        guessed, _build_home_pages(run, tables, guessed)
    )


def _publish(
    run: Run,
    enriched: DataFrame,
    counts: Mapping[str, str],
    columns: Sequence[str] = LISTING_COLUMNS,
    order: Sequence[str] = (),
) -> DataFrame:
    listings = run.table("listing", lambda: enriched, counts)
    run.csv("listing_csv", listings, columns, order)
    return listings
