"""Load tables into a relational database over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from shopdex.sources.workspace import is_local_mode, materialize_counted

URL_SETTING = "spark.shopdex.jdbc.url"
MAX_LOAD_ATTEMPTS = 3

_JDBC_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """A transactional database with a JDBC driver, such as PostgreSQL.

    ``properties`` are the JDBC connection properties, including the user and password.
    ``connections`` limits how many tasks may access the database concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by ``spark.shopdex.jdbc.url``.

        If unset, a local-mode session falls back to an in-memory instance of Spark's bundled
        Derby database. It is meant for experimentation and is not visible to other processes.
        """
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url)
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.field", "java.lang.System.err"
        )
        return cls(spark, "jdbc:derby:memory:shopdex;create=true", connections=4)

    def replace_rows(self, table: str, df: DataFrame) -> None:
        """Replace the table's contents in one transaction, creating the table if needed.

        Tasks write to a staging table, so clients never see a partial load. A task retried after
        committing writes duplicate rows; a row count check detects this and retries the load.
        """
        df, expected_count = materialize_counted(df.repartition(self.connections))
        columns = ", ".join(f'"{column}"' for column in df.columns)
        self._writer(df.limit(0), table).mode("ignore").save()
        for _ in range(MAX_LOAD_ATTEMPTS):
            with self._staged(df, table) as staging_table:
                if (
                    self._select_one(f"COUNT(*) AS loaded FROM {staging_table}")[0]
                    == expected_count
                ):
                    self._execute(
                        f"DELETE FROM {table}",
                        f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
                    )
                    return
        raise RuntimeError(
            f"{MAX_LOAD_ATTEMPTS} loads of {table} did not give {expected_count} rows"
        )

    def read(self, table: str, partition_column: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on the integer ``partition_column``."""
        lower_bound, upper_bound = self._select_one(
            f'MIN("{partition_column}") AS low, MAX("{partition_column}") AS high FROM {table}'
        )
        return self._reader().load(
            dbtable=table,
            partitionColumn=partition_column,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=self.connections,
            fetchsize=_JDBC_BATCH_SIZE,
        )

    @contextmanager
    def _staged(self, df: DataFrame, table: str) -> Iterator[str]:
        """Write ``df`` to a new staging table, yield its name and drop it on exit."""
        staging_table = f"{table}_load_{uuid.uuid4().hex[:12]}"
        self._writer(df.limit(0), staging_table).save()
        try:
            self._writer(df, staging_table).mode("append").save()
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(url=self.url, **self.properties)

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        return df.write.format("jdbc").options(
            url=self.url,
            dbtable=table,
            numPartitions=self.connections,
            batchsize=_JDBC_BATCH_SIZE,
            **self.properties,
        )

    def _select_one(self, select_body: str) -> tuple:
        return self._reader().load(query=f"SELECT {select_body}").first()

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()
