"""Jobs that clean, validate and merge listings."""

from pyspark.sql import DataFrame, SparkSession

from shopdex.functions import urls
from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.listings import cleaning, importing, merging, websites
from shopdex.sources.runs import Run
from shopdex.sources.tables import Tables


def listings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim all values, normalize blank placeholders to null, and add ``match_key``.

    Returns one row per listing. All other jobs use listings in this form.
    """
    return cleaning.clean_listing_with_key(Tables(spark, data_dir)["listings"])


def listings_validate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Validate listings and write valid and rejected rows separately.

    Returns each listing's rejection ``reason``, if any. ``is_strict`` also requires a street.
    """
    tables = Tables(spark, data_dir)
    validated = cleaning.with_rejection_reason(
        cleaning.clean_listing(tables["listings"]), state
    )
    with Run("listings_validate", tables, out_dir, state=state) as run:
        run.sift("listings", lambda: validated, cleaning.INVALID_REASONS)
    return run.stored("listings").selectExpr(
        "listing_id",
        "reason",
        "reason IS NULL AS is_valid",
        "reason IS NULL AND street IS NOT NULL AS is_strict",
    )


def listings_standardize(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Format phone numbers as ``(ddd) ddd-dddd`` and zip codes as five digits.

    Values that cannot be formatted are left unchanged, with ``phone_ok`` or ``zip_ok`` false.
    """
    listing = cleaning.clean_listing(
        Tables(spark, data_dir)["listings"], ["state", "zip", "phone"]
    )
    standardized = cleaning.standardize(listing, state)
    return standardized.select(
        "listing_id", "state", "zip", "zip_ok", "phone", "phone_ok"
    )


def listings_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings, keeping the entire first row for each shop.

    Rows without a name or a location are dropped. ``copies`` is the shop's input row count.
    """
    return cleaning.distinct_shops(Tables(spark, data_dir)["listings"]).drop(
        "match_key"
    )


def canonical_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each listed website to the URL forms used to compare pages and sites.

    Returns one row per listing with a website; see ``shopdex.functions.urls`` for the forms.
    """
    return websites.with_website(Tables(spark, data_dir)["listings"]).select(
        "listing_id",
        urls.canonical("website").alias("canonical"),
        urls.canonical_with_slash("website").alias("canonical_slash"),
        urls.origin("website").alias("origin"),
        urls.host("website").alias("host"),
        urls.domain("website").alias("domain"),
    )


def website_host_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify listed hosts as directories, social sites, banned hosts or brands.

    Returns one row per host. A mismatch between ``host_class`` and ``strict_class`` indicates a
    false positive from a rule's fragment.
    """
    tables = Tables(spark, data_dir)
    return websites.classify_hosts(tables["listings"], tables.rules)


def chain_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains: brand domains that are listed for two or more addresses.

    Returns one row per domain, with its counts and most frequent name.
    """
    tables = Tables(spark, data_dir)
    return websites.find_chain_domains(tables["listings"], tables.rules)


def resume_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which websites a search run would carry over from previous output.

    Returns one row per listing. ``website`` takes the latest saved value even if it is blank;
    ``website_fill_only`` uses it only when the listing has no website.
    """
    tables = Tables(spark, data_dir)
    resumed = merging.carry_over_websites(tables["listings"], tables["saved_listings"])
    return resumed.select("listing_id", "matched", "website", "website_fill_only")


def repair_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace names that are missing or are button labels with names from the curated listings.

    A name is replaced only if the address has exactly one curated name; see ``outcome``.
    """
    tables = Tables(spark, data_dir)
    repaired = merging.repair_names(tables["listings"], tables["curated_listings"])
    return repaired.select("listing_id", "old_name", "name", "outcome")


def fill_missing_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing zip codes from other addresses in the same city.

    Returns one row per listing. Cities with multiple zip codes are skipped.
    """
    filled = merging.fill_zips(Tables(spark, data_dir)["listings"])
    return filled.select("listing_id", "zip", "zip_filled")


def merged_directory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Merge all sources into one record per shop and write the result.

    Each value comes from the highest-priority source that has it: the curated listings, then each
    feed's latest pull, then the harvested listings.
    """
    tables = Tables(spark, data_dir)
    tables.require("curated_listings", "feed_pulls", "listings")

    def build_directory() -> DataFrame:
        feeds = importing.get_current_feed_rows(tables["feed_pulls"], state)
        return merging.merge_sources(
            tables["curated_listings"], feeds, tables["listings"], state
        )

    with Run("merged_directory", tables, out_dir, state=state) as run:
        source_metrics = {
            flag: flag for flag in ("in_curated", "in_feed", "in_listings")
        }
        return run.table("directory", build_directory, source_metrics)
