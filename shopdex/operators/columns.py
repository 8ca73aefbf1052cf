"""Helpers for controlling when expensive column expressions are evaluated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Use this for expensive expressions referenced by downstream filters, joins or lambdas. Spark
    inlines an expression into the filters and lambdas that use it, re-evaluating it for each row or
    array element. It does not inline through a generator, so a single-row generator serves as an
    optimization barrier.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select(*passthrough_cols, F.inline(F.array(values)))
