"""Read a landed table as a file stream and process the available micro-batches."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from shopdex.sources.files import Location
from shopdex.sources.keyed_table import KeyedTable, bucket_count
from shopdex.sources.tables import SCHEMAS, Tables
from shopdex.sources.workspace import scratch_scope

BATCH_BYTES_SETTING = "spark.shopdex.batchBytes"
DELIVERIES_SETTING = "spark.shopdex.deliveries"

_DEFAULT_BATCH_BYTES = 8 << 30
_DEFAULT_DELIVERIES = 3
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STREAM_START_LOCK = Lock()


def read_table_stream(tables: Tables, name: str, folder: str) -> DataFrame:
    """Read a table as a stream, in micro-batches of at most ``spark.shopdex.batchBytes``.

    A folder is streamed in place. A single file cannot be, so it is staged once as
    ``spark.shopdex.deliveries`` files under the job's ``folder`` and read one file per batch.
    """
    spark, table = tables.spark, tables[name]
    source = Location(spark, tables.path(name))
    reader = spark.readStream.schema(SCHEMAS[name])
    if source.is_file():
        source = _stage_input_files(table, Location(spark, folder))
        reader.option("maxFilesPerTrigger", 1)
    else:
        reader.option(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)),
        )
    # By default, Spark ignores files that are more than a week older than the newest file.
    return (
        reader.option("maxFileAge", "36500d")
        .parquet(source.path)
        .select(*table.columns)
    )


def _stage_input_files(table: DataFrame, folder: Location) -> Location:
    completed_dirs = folder.names("deliveries-*", holding="_done")
    if completed_dirs:
        return folder / completed_dirs[0]
    staging_dir = folder / f"deliveries-{uuid.uuid4().hex}"
    num_files = int(folder.spark.conf.get(DELIVERIES_SETTING, str(_DEFAULT_DELIVERIES)))
    table.repartition(num_files).write.parquet(staging_dir.path)
    (staging_dir / "_done").write_text("")
    return staging_dir


def process_available_batches(
    stream_df: DataFrame,
    folder: str,
    batch_handler: Callable[[DataFrame, str], object],
    mode: str = "update",
) -> None:
    """Call ``batch_handler`` with each unprocessed micro-batch and its load name, then return.

    Progress is checkpointed under ``folder``. After a restart, the unfinished batch is replayed
    with the same load name, which lets a ``KeyedTable`` store it exactly once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            batch_handler(batch_df, f"batch{batch_id}")

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    writer.option("checkpointLocation", f"{folder}/checkpoint")
    with _state_store_defaults(stream_df.sparkSession):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Default to a RocksDB state store with one partition per bucket, unless already configured.

    Without a watermark, state grows with the number of keys and must stay off the heap. Session
    windows are also merged before the shuffle, so a hot key does not send all its rows to one task.
    """
    defaults = {
        "spark.sql.shuffle.partitions": bucket_count(spark),
        f"{_STATE_STORE_PREFIX}.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": True,
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True,
    }
    with _STREAM_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def store_changes(table: KeyedTable, changed: DataFrame, load: str) -> DataFrame:
    """Upsert the aggregate rows updated by a micro-batch and return them as stored."""
    if not table.upsert(load, lambda: changed):
        # The batch was stored before a restart, but the state only advances if it is consumed.
        changed.write.format("noop").mode("append").save()
    return table.read_load(load)


def store_aggregate(
    aggregate_df: DataFrame, folder: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation into a keyed table and return the table's contents."""
    table = KeyedTable(
        aggregate_df.sparkSession, f"{folder}/table", keys, aggregate_df.schema
    )
    process_available_batches(aggregate_df, folder, partial(store_changes, table))
    return table.read()
