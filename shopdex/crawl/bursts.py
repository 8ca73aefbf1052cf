"""Sessionize each host's blocked fetches into bursts separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopdex.functions.text import strip
from shopdex.operators.columns import with_columns_evaluated_once

FORBIDDEN, RATE_LIMITED = 403, 429
BURST_COLUMNS = (
    "host",
    "first_fetch_id",
    "started_at",
    "ended_at",
    "blocked",
    "rate_limited",
)


def filter_blocked_fetches(fetches: DataFrame) -> DataFrame:
    """Keep HTTP 403 and 429 fetches. In a stream, the other rows still advance the watermark."""
    flagged = with_columns_evaluated_once(
        fetches, is_blocked=F.col("status").isin(FORBIDDEN, RATE_LIMITED)
    )
    host = F.lower(strip("host")).alias("host")
    return flagged.where("is_blocked").select("fetch_id", host, "fetched_at", "status")


def burst_aggregates() -> list[Column]:
    """Return the aggregates that summarize a group of deduplicated blocked fetches as a burst."""
    return [
        F.min(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("first_fetch_id"),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.count("*").alias("blocked"),
        F.count_if(F.col("status") == RATE_LIMITED).alias("rate_limited"),
    ]


def find_bursts(
    blocked_fetches: DataFrame, gap: timedelta, known: DataFrame | None = None
) -> DataFrame:
    """Group deduplicated blocked fetches into bursts, extending or merging any ``known`` bursts.

    Fetches in the same ``gap``-sized time bucket always share a burst, so they are pre-aggregated.
    This limits skew: even for a hot host, the window sees only one row per bucket and known burst.
    """
    gap_micros = gap // timedelta(microseconds=1)
    if gap_micros < 1:
        raise ValueError(f"the gap must be positive, not {gap}")
    epoch_micros = F.unix_micros("fetched_at")
    buckets = blocked_fetches.groupBy(
        "host", epoch_micros - F.pmod(epoch_micros, F.lit(gap_micros))
    ).agg(*burst_aggregates())
    partial_bursts = buckets.select(*BURST_COLUMNS)
    if known is not None:
        partial_bursts = partial_bursts.unionByName(known)

    host_window = Window.partitionBy("host").orderBy("started_at", "first_fetch_id")
    previous_max_end = F.max("ended_at").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("started_at") - F.unix_micros(previous_max_end)
    return (
        partial_bursts.withColumn("is_new", idle_micros > gap_micros)
        .withColumn("burst", F.count_if("is_new").over(host_window))
        .groupBy("host", "burst")
        .agg(
            F.min_by("first_fetch_id", F.struct("started_at", "first_fetch_id")),
            F.min("started_at"),
            F.max("ended_at"),
            F.sum("blocked"),
            F.sum("rate_limited"),
        )
        .drop("burst")
        .toDF(*BURST_COLUMNS)
    )
