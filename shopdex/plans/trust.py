"""Jobs that reconcile and verify websites and phone numbers before publishing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopdex.crawl import audit, sites, verification
from shopdex.crawl.responses import latest_responses
from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.harvest.cards import extract_cards
from shopdex.harvest.contacts import card_contacts
from shopdex.harvest.inputs import FINDER_TABLES, finder_elements
from shopdex.learning.truth import Claims
from shopdex.listings import consensus, importing
from shopdex.listings.cleaning import IDENTITY_COLUMNS, filter_valid_rows, clean_listing
from shopdex.search.candidates import query_results
from shopdex.search.websites import with_search_results
from shopdex.sources.runs import Run
from shopdex.sources.tables import Tables
from shopdex.sources.workspace import materialize

CLAIM_SOURCES = (
    "listings",
    "saved_listings",
    "open_data_listing",
    "card_contacts",
    "search",
)


def consensus_contacts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Resolve conflicting websites and phones, weighting each source by its agreement with others.

    Returns one row per shop and field. The report includes each source's reliability, estimated
    from the claims alone, and the accuracy on curated websites compared with an unweighted vote.
    """
    tables = Tables(spark, data_dir)
    tables.require(
        "listings", "saved_listings", "feed_pulls", "search_hits", *FINDER_TABLES
    )
    curated = tables["curated_listings"]

    def build_claims() -> DataFrame:
        listings = dict(zip(CLAIM_SOURCES, _load_source_listings(tables, state)))
        return consensus.contact_claims(listings, tables.rules)

    with Run("consensus_contacts", tables, out_dir, state=state) as run:
        claims_df = run.table("claims", build_claims)
        claims = Claims(claims_df, CLAIM_SOURCES)
        reliabilities = claims.reliabilities()
        metrics = {"contested": "candidates > 1"}
        resolved = run.table("contacts", lambda: claims.settled(reliabilities), metrics)
        run.report(
            reliability={
                field: dict(zip(CLAIM_SOURCES, scores))
                for field, scores in reliabilities.items()
            },
            website_accuracy=consensus.website_accuracy(resolved, claims_df, curated),
        )
    return resolved.withColumnRenamed("item", "match_key").drop("voted")


def verify_websites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    guess: bool = False,
    endings: Sequence[str] = sites.PUBLIC_DOMAIN_SUFFIXES,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Publish listings with only verified websites and the phone numbers found on them.

    A website is verified if its live page mentions the shop's name. Candidates are tried in order:
    the listed website, search results and, if ``guess`` is set, the name with each domain suffix in
    ``endings``. Returns every listing with its ``old_website``, the source of the new one
    (``found_by``), and the ``fetch_id`` of the page that verified it.
    """
    tables, endings = Tables(spark, data_dir), list(endings) if guess else []
    listing = clean_listing(tables["listings"])
    fetches = tables["site_fetches"]
    results = query_results(tables["search_hits"], tables.rules)

    def verify_candidates() -> DataFrame:
        candidates = materialize(
            verification.build_website_candidates(listing, results, endings, state)
        )
        responses = materialize(latest_responses(fetches, **audit.parking_columns()))
        return verification.select_first_verified(
            candidates, responses, fetches, tables.rules
        )

    def build_listing() -> DataFrame:
        return verification.apply_verified_websites(
            listing, verified, fetches, tables.rules
        )

    with Run("verify_websites", tables, out_dir, endings=endings, state=state) as run:
        verified = run.table("verified", verify_candidates)
        published = run.table("listing", build_listing, verification.OUTCOME_CONDITIONS)
        run.csv("listing_csv", published, order=["listing_id"])
    return published.drop("phone_filled")


def verified_directory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``verify_websites`` with domain guessing enabled, using the reserved example domains."""
    return verify_websites(
        spark, data_dir, out_dir, guess=True, endings=sites.RESERVED_DOMAIN_SUFFIXES
    )


def _load_source_listings(tables: Tables, state: str) -> list[DataFrame]:
    """Return one listing DataFrame per source, in ``CLAIM_SOURCES`` order."""
    records = importing.filter_feed_records(
        importing.parse_pulls(tables.spread("feed_pulls"), state)
    )
    cards = extract_cards(finder_elements(tables), tables.rules, state)
    best_urls = (
        query_results(tables["search_hits"], tables.rules)
        .select("query_key", "best")
        .dropna()
    )
    shops = clean_listing(tables["listings"]).select(*IDENTITY_COLUMNS)
    shop_results = with_search_results(shops, materialize(best_urls), state)
    return [
        tables["listings"],
        tables["saved_listings"],
        materialize(filter_valid_rows(importing.build_feed_listing(records))),
        materialize(card_contacts(cards, tables["finder_captures"])),
        shop_results.withColumn(
            "website", F.coalesce("first_result.best", "second_result.best")
        ),
    ]
