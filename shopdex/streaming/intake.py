"""Exactly-once ingestion of a fetch stream, with state bounded by a watermark.

The state store keeps only the ids that are newer than the watermark. Spark alone would drop late
rows, so two stored tables, which apply each batch at most once, complete the deduplication:

- ``timely``: fetches that arrived ahead of the watermark.
- ``late``: fetches that first arrived behind it.

Only rows dropped by the streaming deduplication are looked up in these tables. A batch with no
duplicates or late rows reads neither, however large the log has grown.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.sources.keyed_table import KeyedTable
from shopdex.sources.workspace import materialize
from shopdex.streaming.arrivals import process_available_batches


class FetchIngestor:
    """Deduplicate a fetch stream watermarked on ``fetched_at`` and store it under ``job_dir``."""

    def __init__(self, arrived: DataFrame, job_dir: str):
        spark = arrived.sparkSession
        self._arrived, self._folder = arrived, job_dir
        self.timely = KeyedTable(
            spark, f"{job_dir}/timely", ["fetch_id"], arrived.schema
        )
        self.late = KeyedTable(spark, f"{job_dir}/late", ["fetch_id"], arrived.schema)

    def process(
        self, callback: Callable[..., object], **derived_streams: DataFrame
    ) -> None:
        """Store each unprocessed batch, then invoke ``callback`` with its load id.

        ``derived_streams`` are additional streams built from the same fetches. ``callback``
        receives the rows that the batch appends to each, under the same keyword.
        """

        def process_batch(batch_df: DataFrame, load_id: str) -> None:
            materialized_df = materialize(batch_df)

            def select_stream(name: str) -> DataFrame:
                return materialized_df.where(F.isnotnull(name)).select(f"{name}.*")

            dropped_df = select_stream("arrived").join(
                select_stream("counted"), "fetch_id", "anti"
            )
            self.timely.upsert(load_id, lambda: select_stream("counted"))
            self.late.upsert(load_id, lambda: self._never_seen(dropped_df))
            callback(load_id, **{name: select_stream(name) for name in derived_streams})

        deduplicated_df = self._arrived.dropDuplicates(["fetch_id", "fetched_at"])
        multiplexed_df = _multiplex_streams(
            arrived=self._arrived, counted=deduplicated_df, **derived_streams
        )
        process_available_batches(
            multiplexed_df, self._folder, process_batch, mode="append"
        )

    def first_seen_in(self, load_id: str) -> DataFrame:
        """Return the deduplicated fetches of a stored batch that no earlier batch contained."""
        return self.timely.read_load(load_id).union(self.late.read_load(load_id))

    def _never_seen(self, fetches: DataFrame) -> DataFrame:
        candidates_df = materialize(fetches.dropDuplicates(["fetch_id"]))
        existing_df = self.timely.read(matching=candidates_df).union(
            self.late.read(matching=candidates_df)
        )
        return candidates_df.join(existing_df, "fetch_id", "anti")


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for watermarks and windows."""
    return f"{duration // timedelta(microseconds=1)} microseconds"


def _multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union the streams, one struct column each, so that they share batches and a watermark."""
    struct_dfs = [
        df.select(F.struct(*df.columns).alias(name)) for name, df in streams.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), struct_dfs)
