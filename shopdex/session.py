"""SparkSession factory and the default configuration for all jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    # Every AQE update renders the whole plan for listeners, which is slow in the verbose modes.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterations and micro-batches repeat their plans, but exceed the default 100 cached classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "shopdex", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Cluster size and ``spark.checkpoint.dir`` come from the launcher."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SPARK_SETTINGS, **(settings or {})}).getOrCreate()
