"""Jobs that ingest open-data feeds, listing files and raw fetches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopdex.crawl.monitoring import summarize_archive
from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.listings import importing
from shopdex.listings.cleaning import INCOMPLETE_REASONS, clean_listing
from shopdex.sources import sheets
from shopdex.sources.archive import append_to_archive, read_archive
from shopdex.sources.files import Location
from shopdex.sources.runs import Run, value_count_conditions, job_folder
from shopdex.sources.tables import LISTING_COLUMNS, Tables
from shopdex.sources.web_archive import read_web_archive, write_web_archive

# Consumers of the open-data file expect the phone before the website.
FEED_CSV_COLUMNS = (
    "name",
    "street",
    "city",
    "state",
    "zip",
    "phone",
    "website",
    "source",
)

_COUNTS_PER_REASON = value_count_conditions("reason", importing.UNREADABLE_REASONS)


def feed_records(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Map the records of all open-data pulls to the listing schema.

    Field names vary by feed, so each column takes the first alias that has a value. Falls back to a
    pull's CSV payload if its JSON is missing or malformed.
    """
    parsed_pulls = importing.parse_pulls(
        Tables(spark, data_dir).spread("feed_pulls"), state
    )
    return importing.filter_feed_records(parsed_pulls).drop("feed")


def open_data_listing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Build validated, deduplicated listings from each pull of an open-data feed.

    Pulls that failed or reached the portal's limit are written to ``problem_pulls``.
    """
    tables = Tables(spark, data_dir)
    pulls = tables.spread("feed_pulls")
    with Run("open_data_listing", tables, out_dir, state=state) as run:
        record_metrics = {"raw_records": "record_no IS NOT NULL"}
        parsed_pulls = run.table(
            "pulls", lambda: importing.parse_pulls(pulls, state), record_metrics
        )
        problem_metrics = value_count_conditions("problem", ["failed", "at_limit"])
        run.table(
            "problem_pulls",
            lambda: importing.find_problem_pulls(parsed_pulls),
            problem_metrics,
        )
        records = importing.filter_feed_records(parsed_pulls)
        listings = run.sift(
            "listing", lambda: importing.build_feed_listing(records), INCOMPLETE_REASONS
        )
        run.csv("listing_csv", listings, FEED_CSV_COLUMNS)
    return listings


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that were added to or removed from a feed since its previous pull.

    A known field disappearing as an unknown one appears usually means that an alias is missing.
    """
    return importing.detect_schema_drift(Tables(spark, data_dir).spread("feed_pulls"))


def listing_files_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the submitted CSV files into one listing table.

    Each file is parsed using its own header, and all values remain strings. Empty and truncated
    files are recorded in ``unreadable_files``.
    """
    tables = Tables(spark, data_dir)
    files = tables.spread("listing_files")
    with Run("listing_files_import", tables, out_dir) as run:
        run.table(
            "unreadable_files",
            lambda: importing.unreadable_files(files),
            _COUNTS_PER_REASON,
        )
        return run.table("records", lambda: importing.parse_csv_listings(files))


def listings_from_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a ``listings`` table from the CSV files at ``data_dir``, preserving row order.

    Files may be of any size. Blank and truncated files are recorded in ``unreadable_files``.
    """
    paths = sheets.list_csv_paths(spark, data_dir)
    fingerprint = Location(spark, data_dir).fingerprint()
    with Run(
        "listings_from_csv", Tables(spark, data_dir), out_dir, files=fingerprint
    ) as run:
        find_unreadable = partial(sheets.unreadable_files, spark, paths)
        unreadable = run.table("unreadable_files", find_unreadable, _COUNTS_PER_REASON)

        def read_listings() -> DataFrame:
            readable_paths = sorted(
                set(paths) - {row.file_name for row in unreadable.collect()}
            )
            rows = clean_listing(sheets.Sheet.of(spark, readable_paths).read())
            return rows.selectExpr("row_no AS listing_id", *LISTING_COLUMNS)

        return run.table("listings", read_listings)


def fetch_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the fetch log to an archive partitioned by day.

    This allows pages to be reparsed without refetching them. Returns a summary of the archive with
    one row per day.
    """
    archive_dir = job_folder(spark, "fetch_archive", out_dir)
    append_to_archive(Tables(spark, data_dir)["site_fetches"], archive_dir)
    return summarize_archive(read_archive(spark, archive_dir))


def web_archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the fetch log as standard WARC files for other crawlers, then read it back.

    One row per distinct fetch, including failed ones, with all values preserved.
    """
    tables = Tables(spark, data_dir)
    fetches = tables["site_fetches"]
    with Run("web_archive_round_trip", tables, out_dir) as run:
        archive = run.stage("archive", partial(write_web_archive, fetches))
    return read_web_archive(spark, archive["path"])
