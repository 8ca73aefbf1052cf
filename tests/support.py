"""Test helpers for writing input tables and comparing results."""

import csv
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from typing import NoReturn

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopdex.plans.sql import statement
from shopdex.sources.tables import SCHEMAS

Rows = Sequence[Mapping]


def day(offset_days: float) -> datetime:
    """Return the UTC timestamp ``offset_days`` days after 2025-01-01."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=offset_days)


def numbered(id_column: str, columns: str, rows: Iterable[tuple]) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated ``columns``, adding a zero-based ID."""
    return [
        {id_column: index, **dict(zip(columns.split(), row))}
        for index, row in enumerate(rows)
    ]


class SimulatedCrash(Exception):
    """Raised to simulate a failure partway through a job."""


def stop(*_: object, **__: object) -> NoReturn:
    raise SimulatedCrash


def fail_on_nth_call(n: int, func: Callable) -> Callable:
    """Wrap ``func`` so that its ``n``-th call (1-based) raises ``SimulatedCrash``."""
    call_counter = count(1)
    return lambda *args, **kwargs: (stop if next(call_counter) == n else func)(
        *args, **kwargs
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def sum_stage_metric(
    spark: SparkSession, metric: str, action: Callable[[], object]
) -> int:
    """Run ``action`` and sum a metric, such as ``inputRecords``, over the stages it triggers."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        getattr(jvm_sc.statusStore().lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
    )


def read_csv_rows(directory: str) -> tuple[list[str], list[tuple]]:
    """Return the CSV files' shared header and records in file order, with empty fields as None."""
    headers, records = set(), []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file)
        headers.add(tuple(header))
        records += [tuple(field or None for field in record) for record in data_rows]
    (header,) = headers
    return list(header), records


def arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named input table's schema; missing columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def write_tables(data_dir: Path, files: int = 1, **tables: Rows) -> str:
    """Write each input table as ``files`` Parquet files; tables not provided are empty."""
    for table_name in SCHEMAS:
        for file_index in range(files):
            add_file(
                data_dir, table_name, tables.get(table_name, [])[file_index::files]
            )
    return str(data_dir)


def add_file(data_dir: Path | str, table_name: str, rows: Rows) -> None:
    """Append rows to a table's directory as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table_name} AS FROM '{files}'")
        return pa.table(conn.sql(sql))


def run_job_sql(data_dir: str, job_name: str) -> list[dict]:
    """Run a job's reference SQL in DuckDB and return the rows as dicts."""
    return run_sql(data_dir, statement(job_name)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(df)]


def count_state_rows(spark: SparkSession, job_dir: Path) -> int:
    """Count the state store rows across all operators in a streaming job's checkpoint."""
    checkpoint = str(job_dir / "checkpoint")
    operators_df = (
        spark.read.format("state-metadata").load(checkpoint).select("operatorId")
    )
    reader = spark.read.format("statestore")
    return sum(
        reader.load(checkpoint, operatorId=op_id).count()
        for (op_id,) in collect_tuples(operators_df)
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order but counting duplicates."""
    actual_counts = Counter(actual)
    expected_counts = Counter(expected)
    surplus, missing = (
        sorted(rows, key=repr)[:4]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not surplus and not missing, f"\nsurplus: {surplus}\nmissing: {missing}"


def assert_matches_job_sql(result_df: DataFrame, data_dir: str, job_name: str) -> int:
    """Assert that the schema and rows match the job's reference SQL, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, statement(job_name))
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(
        *([tuple(row.values()) for row in t.to_pylist()] for t in (actual, expected))
    )
    return len(actual)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
