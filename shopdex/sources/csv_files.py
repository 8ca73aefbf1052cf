"""Read and write spreadsheet-compatible CSV files that round-trip losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopdex.operators.ordered import add_global_row_number

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so cap the number of rows per file.
ROWS_PER_FILE = 2_000_000


def write_csv(
    df: DataFrame, path: str, columns: Sequence[str], order: Sequence[str] = ()
) -> None:
    """Write CSV files to a new directory. With ``order``, rows are sorted in file name order."""
    ordered = df.orderBy(*order) if order else df
    writer = ordered.select(*columns).write.options(**CSV_OPTIONS)
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_csv_in_order(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``write_csv`` output, adding a global ``row_no`` that follows file name order."""
    schema = ", ".join(f"{column} string" for column in columns)
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False
    )
    # Each file is read sequentially by one task, so IDs increase with the position in the file.
    records = reader.csv(path).select(
        "*",
        F.col("_metadata.file_name"),
        F.monotonically_increasing_id().alias("place"),
    )
    return add_global_row_number(records, ["file_name", "place"], "row_no").select(
        "row_no", *columns
    )
