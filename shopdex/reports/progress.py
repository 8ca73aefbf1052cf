"""Metrics for enrichment jobs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.listings.cleaning import clean_listing

# Metrics by enrichment type. Each maps a metric name to the SQL predicate for the rows to count.
BLANKS_FILLED_METRICS = {
    "websites_filled": "website_filled",
    "phones_filled": "phone_filled",
}
WEBSITES_ADDED_METRICS = {
    "websites_added": "found_by IN ('first_query', 'second_query')"
}
PLATFORMS_DETECTED_METRICS = {"platforms_detected": "platform IS NOT NULL"}
SITE_VISIT_METRICS = {
    "websites_updated": "website_changed",
    "phones_filled": "phone_filled",
    "rows_updated": "website_changed OR phone_filled",
}


def with_baseline(listing: DataFrame) -> DataFrame:
    """Snapshot the cleaned website and phone in a ``before`` struct, which enrichments preserve."""
    cleaned = clean_listing(listing, ["website", "phone"])
    return cleaned.withColumn("before", F.struct("website", "phone"))


def compare_jobs(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of counts per job. Each output needs ``before`` from ``with_baseline``."""
    website_changed = F.expr("NOT website <=> before.website")
    phone_filled = F.isnull("before.phone") & F.isnotnull("phone")
    counts = [
        F.count("*").alias("row_count"),
        F.count_if(website_changed).alias("websites_changed"),
        F.count_if(phone_filled).alias("phones_filled"),
        F.count_if(website_changed | phone_filled).alias("rows_changed"),
        F.count_if(F.isnull("website")).alias("websites_missing"),
        F.count_if(F.isnull("phone")).alias("phones_missing"),
    ]
    summaries = [
        output.agg(F.lit(job).alias("job"), *counts) for job, output in outputs.items()
    ]
    return reduce(DataFrame.unionByName, summaries)
