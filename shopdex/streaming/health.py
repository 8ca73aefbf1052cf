"""Daily fetch counts by outcome, updated incrementally with each batch's new fetches."""

from datetime import timedelta

from pyspark.sql import DataFrame

from shopdex.crawl.monitoring import (
    HEALTH_INPUT_COLUMNS,
    HEALTH_KEYS,
    merge_daily_health,
    compute_daily_health,
)
from shopdex.sources.keyed_table import KeyedTable
from shopdex.sources.workspace import materialize
from shopdex.streaming.intake import FetchIngestor, format_interval


def maintain_fetch_health(
    fetches: DataFrame, job_dir: str, watermark_delay: timedelta
) -> DataFrame:
    """Update and return the ``compute_daily_health`` counts, with late rows but no duplicates.

    The state store holds the ids within ``watermark_delay`` of the latest fetch. The delay never
    affects the result.
    """
    watermarked_df = fetches.select(*HEALTH_INPUT_COLUMNS).withWatermark(
        "fetched_at", format_interval(watermark_delay)
    )
    spark = fetches.sparkSession
    ingestor = FetchIngestor(watermarked_df, job_dir)
    health_table = KeyedTable(
        spark, f"{job_dir}/table", HEALTH_KEYS, compute_daily_health(fetches).schema
    )

    def compute_updated_counts(load_id: str) -> DataFrame:
        batch_counts = materialize(
            compute_daily_health(ingestor.first_seen_in(load_id))
        )
        return merge_daily_health(
            batch_counts.union(health_table.read(matching=batch_counts))
        )

    ingestor.process(
        lambda load_id: health_table.upsert(
            load_id, lambda: compute_updated_counts(load_id)
        )
    )
    return health_table.read()
