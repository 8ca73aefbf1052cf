"""Streaming jobs that incrementally update an output table as files arrive in an input folder.

Each call processes the files added since the last call with the same ``out_dir`` and returns the
output table. The other input tables must remain static; if one changes, reprocess with a new
``out_dir``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shopdex.functions.addresses import DEFAULT_STATE
from shopdex.sources.runs import job_folder
from shopdex.sources.tables import Tables
from shopdex.streaming import aggregates, refresh
from shopdex.streaming.arrivals import read_table_stream
from shopdex.streaming.bursts import maintain_bursts
from shopdex.streaming.card_listing import maintain_card_listing
from shopdex.streaming.health import maintain_fetch_health


def stream_latest_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest response and the last successful response for each URL."""
    tables = Tables(spark, data_dir)
    folder = job_folder(spark, "stream_latest_responses", out_dir)
    return aggregates.maintain_responses(
        read_table_stream(tables, "site_fetches", folder), folder
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delay_hours: float = 72,
) -> DataFrame:
    """Track how often fetches fail or are blocked, by host and day.

    Fetch IDs are evicted from state after a watermark delay of ``delay_hours``. Late rows are
    deduplicated against the stored IDs, so each fetch is counted exactly once.
    """
    tables = Tables(spark, data_dir)
    folder = job_folder(spark, "stream_fetch_health", out_dir)
    fetches = read_table_stream(tables, "site_fetches", folder)
    return maintain_fetch_health(fetches, folder, timedelta(hours=delay_hours))


def stream_block_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_hours: float = 24,
    delay_hours: float = 72,
) -> DataFrame:
    """Sessionize each host's blocked fetches (HTTP 403 or 429) into bursts.

    Returns one row per burst. A burst ends after ``gap_hours`` without a blocked fetch, and its
    state is evicted ``delay_hours`` later. Late rows are stored in the ``late`` table and still
    counted. The gap must not change between runs with the same ``out_dir``.
    """
    tables = Tables(spark, data_dir)
    folder = job_folder(spark, "stream_block_bursts", out_dir)
    gap = timedelta(hours=gap_hours)
    delay = timedelta(hours=delay_hours)
    return maintain_bursts(
        read_table_stream(tables, "site_fetches", folder), folder, gap, delay
    )


def stream_new_shops(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record when each shop first appeared in the saved listings and whether it is curated."""
    tables = Tables(spark, data_dir)
    folder = job_folder(spark, "stream_new_shops", out_dir)
    saved_listings = read_table_stream(tables, "saved_listings", folder)
    return aggregates.maintain_first_sightings(
        saved_listings, tables["curated_listings"], folder
    )


def stream_search_picks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the best website for each query as search results arrive."""
    tables = Tables(spark, data_dir)
    folder = job_folder(spark, "stream_search_picks", out_dir)
    hits = read_table_stream(tables, "search_hits", folder)
    return refresh.maintain_search_picks(hits, tables.rules, folder)


def stream_card_harvest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Extract shop cards incrementally as the elements of a long, lazy-loaded list arrive."""
    tables = Tables(spark, data_dir)
    folder = job_folder(spark, "stream_card_harvest", out_dir)
    elements = read_table_stream(tables, "finder_elements", folder)
    captures = tables["finder_captures"]
    return maintain_card_listing(elements, captures, tables.rules, folder, state)


def stream_phone_fill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the enriched listings as fetched pages arrive."""
    tables = Tables(spark, data_dir)
    folder = job_folder(spark, "stream_phone_fill", out_dir)
    fetches = read_table_stream(tables, "site_fetches", folder)
    return refresh.maintain_enriched_listing(
        fetches, tables["listings"], tables.rules, folder
    )
