"""Detect bursts of blocked fetches using session windows, with a watermark to evict state.

The state store holds a few aggregates per open burst. Bursts closed by the watermark are written to
the ``finished`` table, and ``FetchIngestor`` stores the fetches that arrived too late for them.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.crawl.bursts import (
    BURST_COLUMNS,
    filter_blocked_fetches,
    burst_aggregates,
    find_bursts,
)
from shopdex.operators.keyed import skew_aware_join
from shopdex.sources.keyed_table import KeyedTable
from shopdex.streaming.intake import FetchIngestor, format_interval


def maintain_bursts(
    fetches_df: DataFrame, folder: str, gap: timedelta, watermark_delay: timedelta
) -> DataFrame:
    """Return all bursts so far, including open ones, exactly as if no fetch had arrived late.

    ``watermark_delay`` is how far a row may lag the latest fetch and still enter a session window.
    It trades state size against the size of the ``late`` table and never affects the result.
    """
    events_df = fetches_df.select("fetch_id", "host", "fetched_at", "status")
    blocked_df = filter_blocked_fetches(
        events_df.withWatermark("fetched_at", format_interval(watermark_delay))
    )
    # Using only the ingestor's keys would make Spark reuse its shuffle, blocking watermark propagation.
    deduped_df = blocked_df.dropDuplicates(["fetch_id", "fetched_at", "host"])
    sessions = deduped_df.groupBy(
        "host", F.session_window("fetched_at", format_interval(gap))
    )
    closed_df = sessions.agg(*burst_aggregates()).select(*BURST_COLUMNS)

    spark = fetches_df.sparkSession
    ingestor = FetchIngestor(blocked_df, folder)
    finished_table = KeyedTable(
        spark, f"{folder}/finished", ["first_fetch_id"], closed_df.schema
    )
    ingestor.process(
        lambda load, batch_df: finished_table.upsert(load, lambda: batch_df),
        closed=closed_df,
    )

    bursts_df = finished_table.read()
    host_cutoffs_df = bursts_df.groupBy("host").agg(
        F.max("ended_at").alias("closed_through")
    )
    open_fetches_df = skew_aware_join(
        ingestor.timely.read(), host_cutoffs_df, ["host"]
    ).where("closed_through IS NULL OR fetched_at > closed_through")
    pending_df = ingestor.late.read().union(open_fetches_df.drop("closed_through"))
    return find_bursts(pending_df, gap, known=bursts_df)
