"""Materialize intermediate tables in the cluster's shared folder, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopdex.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopdex-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when its ``scratch_scope`` or the application ends."""
    return f"{_current_scope.get() or _scratch_root(spark, shared_folder(spark))}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created in the block on exit. They must not be read afterwards."""
    with Location(spark, scratch_path(spark)).temporary_folder() as folder:
        token = _current_scope.set(folder)
        try:
            yield
        finally:
            _current_scope.reset(token)


@cache
def _scratch_root(spark: SparkSession, shared: str) -> str:
    root = Location(spark, shared) / f"scratch-{uuid.uuid4().hex}"
    root.make_folder_until_exit()
    return root.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to the shared folder and read them back.

    This truncates the lineage, lets several consumers share one computation, and gives the
    optimizer the table's actual size instead of an estimate.
    """
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize rows and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *[m.alias(name) for name, m in metrics.items()])
    )
    return materialized_df, observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_measured(rows, count=F.count("*"))
    return materialized_df, metrics["count"]
