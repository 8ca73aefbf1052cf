"""Distributed page fetching with per-host rate limiting."""

import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from datetime import UTC, datetime
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopdex.crawl.monitoring import TIMEOUT_SECONDS
from shopdex.operators.ordered import add_global_row_number
from shopdex.sources.tables import SCHEMAS
from shopdex.sources.web import FetchResult, http_get

REQUEST_DELAY_SECONDS = 1.0
SLOTS_PER_WAVE = 1000
REQUESTS_PER_TASK = 10

# Response bodies are buffered in memory until their batch is yielded.
_PAGES_PER_BATCH = 200

FetchFunction = Callable[[str, float], FetchResult]


def assign_fetch_waves(
    queue: DataFrame, last_fetch_id: int, pages_per_host: int = SLOTS_PER_WAVE
) -> DataFrame:
    """Assign each page a ``fetch_id`` and a ``wave`` of at most ``pages_per_host`` pages per host.

    A host's pages must be fetched sequentially. Waves prevent a host with a long queue from
    creating a single long-running task whose progress would be lost if its executor failed.
    """
    return add_global_row_number(
        queue, ["host_slot", "page_key"], "fetch_id"
    ).withColumns(
        {
            "fetch_id": F.col("fetch_id") + last_fetch_id,
            "wave": F.floor((F.col("host_slot") - 1) / pages_per_host),
        }
    )


def fetch_pages(
    wave: DataFrame,
    get: FetchFunction = http_get,
    timeout: float = TIMEOUT_SECONDS,
    pause: float = REQUEST_DELAY_SECONDS,
) -> DataFrame:
    """Fetch every page in a wave and return rows for the fetch log.

    Pages are partitioned by host, and each host gets one request at a time, followed by a pause.
    Each task processes its hosts round-robin, several concurrently, to minimize idle time.
    Every evaluation resends the requests: materialize the result before using it, and keep
    speculative execution disabled.
    """
    schema = StructType.fromDDL(SCHEMAS["site_fetches"])
    arrow_schema = to_arrow_schema(schema)

    def fetch_page(request: dict, host_lock: AbstractContextManager) -> dict:
        with host_lock:
            fetched_at = datetime.now(UTC)
            start_time = time.monotonic()
            response = dict(
                zip(("status", "final_url", "html"), get(request["url"], timeout))
            )
            elapsed_ms = int(1000 * (time.monotonic() - start_time))
            time.sleep(pause)
        return {
            **request,
            **response,
            "fetched_at": fetched_at,
            "elapsed_ms": elapsed_ms,
        }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_requests = (
            request for batch in batches for request in batch.to_pylist()
        )
        with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
            for requests in batched(pending_requests, _PAGES_PER_BATCH):
                host_locks = {request["host"]: threading.Lock() for request in requests}
                rows = pool.map(
                    fetch_page, requests, [host_locks[r["host"]] for r in requests]
                )
                yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    num_partitions = wave.sparkSession.sparkContext.defaultParallelism
    return (
        wave.repartition(num_partitions, "host")
        .sortWithinPartitions("host_slot", "host")
        .selectExpr("fetch_id", "page_key AS url", "host")
        .mapInArrow(fetch_partition, schema)
    )
