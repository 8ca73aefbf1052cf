"""Row numbers, running totals and lag values over ordered groups of any size.

A plain window function processes a whole group in one task. Here each group is split into chunks
of consecutive rows: the window runs within each chunk, and only one or two rows per chunk are
combined across the group.

A ``chunk`` is an expression that is non-decreasing in the sort order, such as a timestamp
truncated to the hour.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shopdex.functions import ColumnOrName
from shopdex.functions.arrays import long_array_literal
from shopdex.operators.keyed import skew_aware_join
from shopdex.sources.workspace import materialize

POSITION_BITS = 13

# A group is sparse if it has more than SPARSE_RUNS runs (fixed-width position ranges) that average
# fewer than SPARSE_RUN_ROWS rows each.
SPARSE_RUNS = 1024
SPARSE_RUN_ROWS = 128


def position_chunk(position: ColumnOrName) -> Column:
    """Bucket an increasing integer position, which may have gaps, into runs of 8192 values."""
    return F.shiftright(position, POSITION_BITS)


def with_chunks(
    rows: DataFrame, group_cols: Sequence[str], position_col: str, output_col: str
) -> DataFrame:
    """Add a chunk ID based on an increasing integer position, avoiding tiny chunks caused by gaps.

    The ID is the ``position_chunk``, except in sparse groups, where adjacent runs are merged by
    rank until they hold 8192 rows. Sparse groups are detected eagerly, using only the key columns.
    Runs are never merged for streaming input, because a row's chunk must not change as more rows
    arrive.
    """
    chunked = rows.withColumn(output_col, position_chunk(position_col))
    if rows.isStreaming or _is_below_sparse_threshold(rows, position_col):
        return chunked
    run_counts = chunked.groupBy(*group_cols, output_col).count()
    group_stats = run_counts.groupBy(*group_cols).agg(
        F.count("*").alias("runs"), F.avg("count").alias("fill")
    )
    sparse_groups = group_stats.where(
        f"runs > {SPARSE_RUNS} AND fill < {SPARSE_RUN_ROWS}"
    ).select(*group_cols)
    if sparse_groups.isEmpty():
        return chunked

    sparse_runs = _range_partition(
        skew_aware_join(run_counts, sparse_groups, group_cols, "semi"),
        [*group_cols, output_col],
    )
    range_window = Window.partitionBy(*group_cols, "_chunk").orderBy(output_col)
    rank = F.sum("count").over(range_window) - F.col("count")
    merged_chunk = F.shiftleft(F.col("_chunk").cast("long"), 32) + position_chunk(rank)
    chunk_mapping = materialize(
        sparse_runs.select(*group_cols, output_col, merged_chunk.alias("_merged"))
    )
    joined = skew_aware_join(chunked, chunk_mapping, [*group_cols, output_col])
    return joined.withColumn(output_col, F.coalesce("_merged", output_col)).drop(
        "_merged"
    )


def _is_below_sparse_threshold(rows: DataFrame, position_col: str) -> bool:
    """Check whether all positions are too low for any group to be sparse, allowing one run for nulls.

    Parquet row group statistics can answer this without reading any rows.
    """
    upper_bound = (SPARSE_RUNS - 1) << POSITION_BITS
    return rows.where(
        (F.col(position_col) < 0) | (F.col(position_col) >= upper_bound)
    ).isEmpty()


def add_row_number_by_position(
    rows: DataFrame, group_cols: Sequence[str], position_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, ordered by an integer position. Scans ``rows`` three times."""
    return _add_row_number_by_chunk(
        with_chunks(rows, group_cols, position_col, "_chunk"),
        group_cols,
        [position_col],
        output_col,
    )


def add_row_number_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, ordered by arbitrary ``order`` columns."""
    return _add_row_number_by_chunk(
        _range_partition(rows, [*group_cols, *order]), group_cols, order, output_col
    )


def add_global_row_number(
    rows: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number across all rows, ordered by arbitrary ``order`` columns."""
    chunked = _range_partition(rows, order)
    row_number = running_total(chunked, order, F.col("_chunk"), F.lit(1))
    return chunked.withColumn(output_col, row_number).drop("_chunk")


def running_total(
    rows: DataFrame, order: Sequence[str], chunk: Column, amount: Column
) -> Column:
    """Return an expression for the cumulative sum of ``amount``, including the current row.

    Per-chunk sums are eagerly collected to the driver, so chunk IDs must start at 0 and be bounded
    in number, like shuffle partition IDs.
    """
    chunk_sums = dict(rows.groupBy(chunk).agg(F.sum(amount)).collect())
    offsets = accumulate(
        (chunk_sums.get(chunk_id, 0) for chunk_id in range(max(chunk_sums, default=0))),
        initial=0,
    )
    cumulative_window = (
        Window.partitionBy(chunk)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.get(long_array_literal(offsets), chunk) + F.sum(amount).over(
        cumulative_window
    )


def _range_partition(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``_chunk``.

    The result is materialized because range boundaries are sampled and would differ between reads.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("_chunk", F.spark_partition_id())
    )


def _add_row_number_by_chunk(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    chunk_keys = [*group_cols, "_chunk"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_chunk")
    )
    offsets = (
        rows.groupBy(*chunk_keys)
        .count()
        .select(*chunk_keys, (cumulative_count - F.col("count")).alias("_before"))
    )
    row_number = F.col("_before") + F.row_number().over(
        Window.partitionBy(*chunk_keys).orderBy(*order)
    )
    numbered = rows.join(offsets, chunk_keys, "left").select(
        *rows.columns, row_number.alias(output_col)
    )
    return numbered.drop("_chunk")


def with_previous_value(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    value: Column,
) -> DataFrame:
    """Add a ``previous`` column with the lag of ``value`` per group, null for the first row."""
    chunk_window = Window.partitionBy("_chunk", *group_cols).orderBy(*order)
    is_first, is_last = (
        offset_fn(F.lit(1)).over(chunk_window).isNull() for offset_fn in (F.lag, F.lead)
    )
    within_chunk_cols = {
        "previous": F.lag(value).over(chunk_window),
        "_is_first": is_first,
        # Move boundary rows to a shared null chunk, where the first row of each chunk follows the
        # last row of the previous one.
        "_chunk": F.when(~is_first & ~is_last, F.col("_chunk")),
    }
    cross_chunk_lag = F.when(
        F.col("_is_first"), F.lag(value).over(chunk_window)
    ).otherwise(F.col("previous"))
    return (
        rows.withColumn("_chunk", chunk)
        .withColumns(within_chunk_cols)
        .withColumn("previous", cross_chunk_lag)
        .drop("_chunk", "_is_first")
    )


def with_preceding_max(
    rows: DataFrame,
    group_cols: Sequence[str],
    chunk: str,
    order: Sequence[str],
    **values: Column,
) -> DataFrame:
    """Add the maximum of each value over the group's preceding rows. Scans ``rows`` twice."""
    return _carried(rows, group_cols, chunk, order, values, (F.asc, F.max, F.greatest))


def with_following_min(
    rows: DataFrame,
    group_cols: Sequence[str],
    chunk: str,
    order: Sequence[str],
    **values: Column,
) -> DataFrame:
    """Like ``with_preceding_max``, but add the minimum over the group's following rows."""
    return _carried(rows, group_cols, chunk, order, values, (F.desc, F.min, F.least))


def _carried(
    rows: DataFrame,
    group_cols: Sequence[str],
    chunk: str,
    order: Sequence[str],
    values: dict[str, Column],
    functions: tuple[Callable[..., Column], ...],
) -> DataFrame:
    (sort_fn, agg_fn, combine_fn), chunk_keys = functions, [*group_cols, chunk]

    def preceding_window(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(*map(sort_fn, order_cols))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    chunk_aggs = rows.groupBy(*chunk_keys).agg(
        *[agg_fn(value).alias(n) for n, value in values.items()]
    )
    prior_chunk_aggs = F.struct(
        *[
            agg_fn(n).over(preceding_window(group_cols, [chunk])).alias(n)
            for n in values
        ]
    )
    joined = rows.join(
        chunk_aggs.select(*chunk_keys, prior_chunk_aggs.alias("_carried")),
        chunk_keys,
        "left",
    )
    local_aggs = {
        name: agg_fn(value).over(preceding_window(chunk_keys, order))
        for name, value in values.items()
    }
    result_cols = [
        combine_fn(local_agg, f"_carried.{name}").alias(name)
        for name, local_agg in local_aggs.items()
    ]
    return joined.select(*rows.columns, *result_cols)
