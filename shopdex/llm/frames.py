"""Helpers for applying batch functions to text columns and joining the results to the input."""

import gc
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from shopdex.functions import ColumnOrName
from shopdex.llm.text import TEXT_BATCH_BYTES, TextBatch, iter_text_batches
from shopdex.operators.keyed import skew_aware_join
from shopdex.sources.workspace import materialize_measured, scratch_path, scratch_scope

MAX_BROADCAST_BYTES_KEY = "spark.shopdex.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_FIELD_BYTES = 16

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 4 << 20
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per group of values delimited by ``bounds``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each batch has several copies in off-heap memory, which Spark cannot spill.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, _DEFAULT_BATCH_BYTES)


def use_system_memory_pool() -> None:
    """Switch a worker's Arrow to the system allocator so that it shares freed memory with NumPy."""
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


@cache
def freeze_modules() -> None:
    """Exclude a worker's imported modules from garbage collection, once per process.

    A reused worker runs a full collection after every task, and traversing its modules' objects
    takes about as long as a short task.
    """
    gc.collect()
    gc.freeze()


def apply_text_udf(
    batch_fn: Callable[[TextBatch], Sequence],
    result_type: str,
    text: ColumnOrName,
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> Column:
    """Apply ``batch_fn`` to a text column as an Arrow UDF. No other columns are sent to Python."""
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        use_system_memory_pool()
        for array in arrays:
            for _, texts in iter_text_batches(array, batch_bytes):
                yield pa.array(batch_fn(texts), arrow_type)

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(text)


def flat_map_texts(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch, TextBatch], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Map each row to zero or more rows. ``batch_fn`` returns the output columns for each batch."""
    limit_arrow_batch_size(rows.sparkSession)
    schema = arrow_schema(schema_ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use_system_memory_pool()
        for batch in batches:
            for row_slice, texts in iter_text_batches(batch["text"]):
                yield pa.record_batch(
                    list(batch_fn(batch[row_slice], texts)), schema=schema
                )

    return rows.mapInArrow(apply, schema_ddl)


def materialize_for_join(df: DataFrame, extra_bytes: Column | None = None) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if its estimated size is small enough.

    The estimate assumes a small fixed width per field; ``extra_bytes`` adds the size of each row's
    strings and arrays.
    """
    row_bytes = F.lit(_FIELD_BYTES * len(df.columns))
    if extra_bytes is not None:
        row_bytes += extra_bytes
    materialized, metrics = materialize_measured(df, size=F.sum(row_bytes))
    threshold = int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    return (
        F.broadcast(materialized)
        if (metrics["size"] or 0) <= threshold
        else materialized
    )


def join_packed(
    rows: DataFrame, key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``results``, whose first column is the join key.

    The input columns are packed into a ``row`` struct to avoid column name collisions.
    """
    key_name = results.columns[0]
    return skew_aware_join(
        rows.select(F.struct("*").alias("row"), key.alias(key_name)),
        results,
        [key_name],
        how,
    )


def unpack_row(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_columns``, replacing any with the same name."""
    row = F.col("row")
    for name, column in new_columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        result = build()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each job's shuffle files when it ends. Intended for jobs that materialize their output.

    Otherwise the files remain until the driver next runs garbage collection.
    """
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def bounded_sample(rows: DataFrame, size: int, *key_columns: str) -> DataFrame:
    """Sample at most ``size`` rows by hash, so the result is independent of partitioning."""
    return rows.orderBy(F.xxhash64(*key_columns), *key_columns).limit(size)
