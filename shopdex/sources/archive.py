"""Archive of raw fetches, stored as Parquet and partitioned by UTC date."""

import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopdex.functions.dates import utc_date
from shopdex.sources.files import Location
from shopdex.sources.tables import SCHEMAS

FETCHES_PER_FILE = 20_000


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{SCHEMAS['site_fetches']}, fetch_date date").parquet(
        folder
    )


def get_unarchived_fetches(fetches: DataFrame, archive: DataFrame | None) -> DataFrame:
    """Return deduplicated fetches missing from the archive, partitioned by date and output file.

    Duplicates of a fetch and its archived ID are co-located in the same partition, so the bodies
    are shuffled only once.
    """
    dated = fetches.withColumn("fetch_date", utc_date("fetched_at"))
    files_per_date = dict(
        dated.groupBy("fetch_date")
        .agg(F.ceil(F.count("*") / FETCHES_PER_FILE))
        .collect()
    )
    combined = dated.withColumn("is_new", F.lit(True))
    if archive is not None:
        archived = archive.where(F.col("fetch_date").isin(*files_per_date))
        archived = archived.selectExpr("fetch_id", "fetch_date", "false AS is_new")
        combined = combined.unionByName(archived, allowMissingColumns=True)

    file_count_cases = [
        F.when(F.col("fetch_date") == day, count)
        for day, count in files_per_date.items()
        if count > 1
    ]
    file_index = F.pmod(F.xxhash64("fetch_id"), F.coalesce(*file_count_cases, F.lit(1)))
    dedup_window = Window.partitionBy("fetch_date", "file", "fetch_id").orderBy(
        "is_new"
    )
    return (
        combined.withColumn("file", file_index)
        .repartition("fetch_date", "file")
        .withColumn("copy", F.row_number().over(dedup_window))
        .where("copy = 1 AND is_new")
        .select(*dated.columns)
    )


def append_to_archive(fetches: DataFrame, folder: str) -> None:
    """Append only the fetches missing from the archive, which makes the load idempotent."""
    spark = fetches.sparkSession
    archive = read_archive(spark, folder) if Location(spark, folder).exists() else None
    # A unique attempt ID keeps this load from committing files left by an interrupted one.
    writer = get_unarchived_fetches(fetches, archive).write.partitionBy("fetch_date")
    writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
    writer.mode("append").parquet(folder)
