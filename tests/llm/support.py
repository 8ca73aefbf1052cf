"""Synthetic text and small tables for testing the corpus operators."""

import random
from collections.abc import Sequence
from string import ascii_lowercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopdex.llm.frames import MAX_BROADCAST_BYTES_KEY, arrow_schema

DOCS_SCHEMA = "doc_id long, text string"

# Disable broadcasts so that every join shuffles, as it would on a large corpus.
NO_BROADCAST_SETTINGS = {
    MAX_BROADCAST_BYTES_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "_salt",
    "digest",
    "doc",
    "first",
    "shard",
    "part",
    "new",
    "repeats",
    "a.b",
)


def table(spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]) -> DataFrame:
    schema = arrow_schema(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def keeps_clashing_columns(row: dict) -> bool:
    return all(row[name] == name for name in CONFLICTING_COLUMNS)


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8))) for _ in range(count)
    ]


def random_text(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in (
            "documents",
            "embeddings",
            "pages",
            "benchmark",
            "labels",
            "conversations",
        ):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).fetchall()
