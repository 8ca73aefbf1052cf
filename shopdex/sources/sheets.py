"""Read and write hand-edited CSV sheets of any size and with arbitrary columns."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shopdex.functions.text import null_if_empty
from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.operators.keyed import skew_aware_join
from shopdex.operators.ordered import add_global_row_number
from shopdex.sources.csv_files import ROWS_PER_FILE
from shopdex.sources.files import Location
from shopdex.sources.tables import LISTING_COLUMNS
from shopdex.sources.workspace import materialize

_INITIAL_READ_BYTES = 1 << 16

# A double quote opens a quoted value only at the start of a field. Anywhere else it is a literal.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
# Matches a field and its leading comma. Group 1 is the quoted part, group 2 the unquoted remainder.
_FIELD_PATTERN = rf',(?:"({_QUOTED_CONTENT_PATTERN})"?)?([^,\r\n]*+)'


@dataclass(frozen=True)
class Sheet:
    """A set of CSV files ordered by name, each with its own header.

    ``headings`` maps each column name to its header text. Listing columns keep their standard
    names and are appended if no file contains them. All other columns, whose header text may be
    empty or duplicated, are named ``extra_<n>``.
    """

    spark: SparkSession
    headings: dict[str, str]
    files: dict[tuple[tuple[str, ...], str], list[str]]

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Sheet":
        return cls.of(spark, list_csv_paths(spark, path))

    @classmethod
    def of(cls, spark: SparkSession, paths: Sequence[str]) -> "Sheet":
        """Read the headers and group the files by their columns and line separator."""
        column_names = {(name, 1): name for name in LISTING_COLUMNS}
        headings, files = {}, {}
        for path in paths:
            header, line_sep = _read_header(Location(spark, path))
            columns, occurrences = [], Counter()
            for heading in header:
                occurrences[key := heading.strip().lower()] += 1
                extra_name = f"extra_{len(column_names) - len(LISTING_COLUMNS) + 1}"
                columns.append(
                    column_names.setdefault((key, occurrences[key]), extra_name)
                )
                headings.setdefault(columns[-1], heading)
            if columns:
                files.setdefault((tuple(columns), line_sep), []).append(path)
        return cls(
            spark,
            headings | {c: c for c in LISTING_COLUMNS if c not in headings},
            files,
        )

    def read(self) -> DataFrame:
        """Read all records as strings, with a 1-based ``row_no``. Empty fields become null.

        Outside quotes, LF, CRLF and CR all terminate a record and may be mixed in one file. Large
        files are split across tasks, even if they contain multiline values.
        """
        sort_columns = ["file", "place"]
        schema = f"file string, place long, {_string_schema(self.headings)}"
        dfs = [self.spark.createDataFrame([], schema).limit(0)]
        for (columns, line_sep), paths in self.files.items():
            parsed_df = with_columns_evaluated_once(
                _records(self.spark, paths, line_sep), fields=_fields("text")
            )
            field_exprs = [
                f"get(fields, {index}) AS {name}" for index, name in enumerate(columns)
            ]
            dfs.append(parsed_df.selectExpr(*sort_columns, *field_exprs))
        combined_df = materialize(
            reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
        )
        headers_df = combined_df.groupBy("file").agg(F.min("place").alias("header"))
        records_df = skew_aware_join(combined_df, headers_df, ["file"], "inner").where(
            "place > header"
        )
        return add_global_row_number(records_df, sort_columns, "row_no").select(
            "row_no", *self.headings
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write rows with the schema of ``read`` to a new folder, in order, with the sheet's header.

        Spark's CSV writer rejects duplicate column names, so the lines are built manually. An empty
        placeholder row 0 ensures that a file with the header is written even if there are no rows.
        """
        line = F.array_join(
            F.array(*[_quote_field(F.col(name)) for name in self.headings]), ",", ""
        )
        header = F.concat_ws(
            ",", *[_quote_field(F.lit(heading)) for heading in self.headings.values()]
        )
        lines_df = df.select("row_no", line.alias("line")).union(
            self.spark.sql("SELECT 0, NULL")
        )
        is_first_in_file = (
            F.monotonically_increasing_id() % (1 << 33) % ROWS_PER_FILE == 0
        )
        output_df = lines_df.orderBy("row_no").select(
            F.concat_ws("\n", F.when(is_first_in_file, header), "line")
        )
        output_df.write.text(path)
        folder = Location(self.spark, path)
        for name in folder.names("part-*.txt"):
            (folder / name).rename(f"{name.removesuffix('.txt')}.csv")


def list_csv_paths(spark: SparkSession, path: str) -> list[str]:
    """List the file at ``path``, or the CSV files under it sorted by name if it is a folder."""
    location = Location(spark, path)
    csv_paths = [
        file
        for file in location.files()
        if location.is_file() or file.lower().endswith(".csv")
    ]
    if not csv_paths:
        raise FileNotFoundError(f"missing input: no CSV file at {path}")
    return csv_paths


def unreadable_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``file_name`` and ``reason`` for files that are blank or have an unclosed quote."""
    # The path is a URI, where "+" is a literal, so escape it before URL-decoding.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    lines_df = spark.read.text(list(paths)).select(
        file_name.alias("file_name"), "value"
    )
    all_files_df = spark.range(1).select(F.explode(F.lit(list(paths))), F.lit(""))
    reason = F.when(~F.bool_or(F.col("value").rlike(r"[^\x{feff}]")), "no_body").when(
        F.sum(F.regexp_count("value", F.lit('"'))) % 2 == 1, "open_quote"
    )
    return (
        lines_df.union(all_files_df)
        .groupBy("file_name")
        .agg(reason.alias("reason"))
        .dropna()
    )


def _read_header(file: Location) -> tuple[list[str], str]:
    """Return a file's first record, of any length, and the line separator to split the file on."""
    read_size = _INITIAL_READ_BYTES
    field_regex = re.compile(_FIELD_PATTERN)
    while True:
        prefix = file.read_start(read_size)
        text = "," + prefix.decode("utf-8-sig", "replace").lstrip("\r\n")
        headings, end = [], 0
        while len(text) > 1 and (match := field_regex.match(text, end)):
            headings.append((match[1] or "").replace('""', '"') + match[2])
            end = match.end()
        if len(text) >= end + 2 or len(prefix) < read_size:
            return headings, "\n" if "\n" in text[end : end + 2] else "\r"
        read_size *= 4


def _fields(record_col: str) -> Column:
    text = F.concat(F.lit(","), record_col)
    quoted_parts, unquoted_parts = (
        F.regexp_extract_all(text, F.lit(_FIELD_PATTERN), group) for group in (1, 2)
    )

    def build_field(quoted: Column, unquoted: Column) -> Column:
        return null_if_empty(
            F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), unquoted)
        )

    return F.zip_with(quoted_parts, unquoted_parts, build_field)


def _records(spark: SparkSession, paths: list[str], line_sep: str) -> DataFrame:
    """Return ``file``, increasing ``place`` and ``text`` for each non-empty record, headers included.

    Quote state is computed for both possible initial states of each file block: outside and inside
    a quoted value. A pass over one summary row per block then resolves the actual initial state
    and the number of records that end before the block.
    """
    block_keys = ["file", "block"]
    # The reader splits on only one separator, so split again. Lines keep their trailing line breaks.
    split_lines = F.regexp_extract_all(
        F.concat("value", F.lit(line_sep)), F.lit(r"[^\r\n]*+[\r\n]++"), 0
    )
    raw_df = spark.read.text(paths, lineSep=line_sep).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        "value",
    )
    lines_df = raw_df.withColumn("value", F.explode(split_lines)).select(
        *block_keys,
        F.monotonically_increasing_id().alias("line"),
        "value",
        F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN).cast("int").alias("if_closed"),
        F.concat(F.lit('"'), "value")
        .rlike(_UNCLOSED_QUOTE_PATTERN)
        .cast("int")
        .alias("if_open"),
    )
    block_window = Window.partitionBy(*block_keys).orderBy("line")
    file_window = Window.partitionBy("file").orderBy("block")
    line_states_df = _propagate_quote_state(lines_df, block_window)
    state_columns = ("if_closed", "if_open")
    blocks_df = line_states_df.groupBy(*block_keys).agg(
        *[F.max_by(state, "line").alias(state) for state in state_columns],
        *[F.sum(1 - F.col(state)).alias(f"ends_{state}") for state in state_columns],
    )
    record_count = F.expr("if(begins_open, ends_if_open, ends_if_closed)")
    block_offsets_df = (
        _propagate_quote_state(blocks_df, file_window)
        .withColumn("begins_open", F.lag("if_closed", 1, 0).over(file_window) == 1)
        .select(
            *block_keys,
            "begins_open",
            (F.sum(record_count).over(file_window) - record_count).alias("before"),
        )
    )
    is_record_end = F.expr("1 - if(begins_open, if_open, if_closed)")
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line", "value")))
    text = F.rtrim(F.array_join(sorted_lines["value"], ""), F.lit("\r\n"))
    return (
        line_states_df.join(block_offsets_df, block_keys)
        .withColumn(
            "place",
            F.col("before") + F.sum(is_record_end).over(block_window) - is_record_end,
        )
        .groupBy("file", "place")
        .agg(text.alias("text"))
        .where("text != ''")
    )


def _propagate_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Make ``if_closed`` and ``if_open`` cumulative over all text segments through the current one.

    Each flag is 1 if the segment ends inside a quoted value, given that it starts outside one
    (``if_closed``) or inside one (``if_open``). When the flags are equal, the state is independent
    of earlier segments. Otherwise the segment either preserves or toggles the state.
    """
    if_closed = F.col("if_closed")
    if_open = F.col("if_open")
    flip_count = F.sum((if_closed > if_open).cast("int")).over(window)
    with_flips_df = segments_df.withColumn("flips", flip_count)
    base_state = F.last(
        F.when(if_closed == if_open, if_closed + F.col("flips")), True
    ).over(window)
    end_states = [
        (F.coalesce(base_state, F.lit(state)) + F.col("flips")) % 2 for state in (0, 1)
    ]
    return with_flips_df.withColumns(
        dict(zip(("if_closed", "if_open"), end_states))
    ).drop("flips")


def _string_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{column} string" for column in columns)


def _quote_field(text: Column) -> Column:
    escaped = F.replace(text, F.lit('"'), F.lit('""'))
    return F.when(
        text.rlike('[",\r\n]'), F.concat(F.lit('"'), escaped, F.lit('"'))
    ).otherwise(text)
