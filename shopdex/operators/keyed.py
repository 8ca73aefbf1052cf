"""Per-key deduplication, top-N selection and skew-aware joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopdex.functions import ColumnOrName


def first_per_key(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``, plus any named aggregates.

    Keys may be expressions, and nulls compare equal. This is an aggregation, so each task shuffles
    only one row per key regardless of skew.
    """
    return _select_row_per_key(F.min_by, rows, keys, order, aggregates)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Like ``first_per_key``, but return the last row for each key."""
    return _select_row_per_key(F.max_by, rows, keys, order, aggregates)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    columns = rows.columns
    key_cols = {key for key in keys if isinstance(key, str)}
    value_cols = [column for column in columns if column not in key_cols]
    # Aggregates over strings are sort-based. URLs and names share long prefixes, so sorting by
    # a hash first avoids most full string comparisons.
    aggregated = rows.groupBy(F.xxhash64(*keys), *keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row"),
        *[agg_expr.alias(name) for name, agg_expr in aggregates.items()],
    )
    return aggregated.select(
        *[c if c in key_cols else f"_row.{c}" for c in columns], *aggregates
    )


def first_non_null(value_col: str, order: str) -> Column:
    """Aggregate ``value_col`` to its first non-null value by ``order``, keeping the column name."""
    return F.min_by(value_col, F.when(F.isnotnull(value_col), F.col(order))).alias(
        value_col
    )


def last_non_null(value_col: str, order: str) -> Column:
    """Like ``first_non_null``, but return the last non-null value."""
    return F.max_by(value_col, F.when(F.isnotnull(value_col), F.col(order))).alias(
        value_col
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows
    per key.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= n
    )


def skew_aware_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a hot key across tasks, but only if both sides come
    directly from a shuffle. A lookup table just aggregated on the same keys would skip its shuffle,
    so a hash of the keys is added to the join condition. A small lookup table is still broadcast.

    Rows with a null key never match, and are salted so they do not all land in one partition.
    """
    salt = F.hash(*keys)
    lookup_df = lookup_df.withColumn("_salt", salt)
    if how == "left":
        salt = F.when(F.isnull(keys[0]), F.spark_partition_id()).otherwise(salt)
    joined = rows.withColumn("_salt", salt).join(lookup_df, ["_salt", *keys], how)
    left_cols = rows.columns
    return joined.select(
        *left_cols, *[c for c in joined.columns[1:] if c not in left_cols]
    )
