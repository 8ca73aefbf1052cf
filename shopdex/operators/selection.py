"""Filter a large table by ID without shuffling it."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.operators.ordered import add_global_row_number
from shopdex.sources.workspace import materialize, materialize_counted

# Maximum number of bitmap cells (64 IDs each) per broadcast.
MAX_CELLS = 2_000_000


def transform_selected(
    df: DataFrame,
    ids: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Apply ``transform`` to the rows matching ``ids``, without shuffling them first.

    The IDs are broadcast as a bitmap. An oversized bitmap is split into ID ranges, each with its
    own scan that can skip files outside the range. The transform must therefore not combine rows
    with different IDs.
    """
    (id_col,) = ids.columns
    cell_index = F.shiftright(id_col, 6)
    bit_mask = F.expr(f"shiftleft(1L, int({id_col} & 63))")
    bitmap = ids.groupBy(cell_index.alias("_cell")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    cells, cell_count = materialize_counted(bitmap)
    cells = cells.dropna()

    def filter_and_transform(batch_df: DataFrame, batch_cells: DataFrame) -> DataFrame:
        is_bit_set = (cell_index == F.col("_cell")) & (
            bit_mask.bitwiseAND(F.col("_bits")) != 0
        )
        return transform(batch_df.join(F.broadcast(batch_cells), is_bit_set, "semi"))

    if cell_count <= max_cells:
        return filter_and_transform(df, cells)
    cell_ranges = add_global_row_number(cells, ["_cell"], "place").groupBy(
        F.ceil(F.col("place") / max_cells)
    )
    results = []
    for _, first_cell, last_cell in cell_ranges.agg(
        F.min("_cell"), F.max("_cell")
    ).collect():
        range_df = df.where(F.col(id_col).between(64 * first_cell, 64 * last_cell + 63))
        result = filter_and_transform(
            range_df, cells.where(F.col("_cell").between(first_cell, last_cell))
        )
        results.append(materialize(result))
    return reduce(DataFrame.union, results)
