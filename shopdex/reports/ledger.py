"""Split listings into numbered batches and track enrichment progress in a ledger."""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shopdex.operators.ordered import add_global_row_number, running_total
from shopdex.reports.progress import SITE_VISIT_METRICS

BATCH_SIZE = 25

LEDGER_SCHEMA = (
    "batch_no bigint, first_listing_id bigint, last_listing_id bigint, changed bigint, "
    "rows_done bigint, changed_so_far bigint"
)

# Maximum number of partitions used to compute the running total over a range of batches.
_NUM_PARTS = 4096


def with_batch_number(listing: DataFrame) -> DataFrame:
    """Add a consecutive, 1-based ``batch_no``, ordered by ``listing_id``."""
    numbered = add_global_row_number(listing, ["listing_id"], "row_no")
    return numbered.withColumn("batch_no", F.ceil(F.col("row_no") / BATCH_SIZE))


def batch_ranges(rows: int, steps: int) -> list[range]:
    """Split the batch numbers for a row count of ``rows`` into at most ``steps`` ranges."""
    num_batches = max(1, math.ceil(rows / BATCH_SIZE))
    range_size = math.ceil(num_batches / steps)
    return [
        range(start, start + range_size)
        for start in range(1, num_batches + 1, range_size)
    ]


def save_batches(
    rows: DataFrame, batches: range, changed_before: int, folder: str
) -> dict:
    """Write the enriched ``rows`` and ``ledger`` for ``batches``; return ``changed_so_far``."""
    observation = Observation()
    changed_count = F.count_if(F.expr(SITE_VISIT_METRICS["rows_updated"])).alias(
        "changed"
    )
    rows.observe(observation, changed_count).write.parquet(f"{folder}/rows")

    stored = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
    ledger = stored.groupBy("batch_no").agg(
        F.min("listing_id").alias("first_listing_id"),
        F.max("listing_id").alias("last_listing_id"),
        changed_count,
        F.max("row_no").alias("rows_done"),
    )
    partition_id = (
        (F.col("batch_no") - batches[0]) / math.ceil(len(batches) / _NUM_PARTS)
    ).cast("int")
    cumulative_count = changed_before + running_total(
        ledger, ["batch_no"], partition_id, F.col("changed")
    )
    ledger.withColumn("changed_so_far", cumulative_count).write.parquet(
        f"{folder}/ledger"
    )
    return {"changed_so_far": changed_before + observation.get["changed"]}
