"""Crawl monitoring: page outages, phone number changes, host health and response times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopdex.crawl.responses import FETCH_ORDER, parse_responses, is_successful
from shopdex.functions import markup, urls
from shopdex.functions.dates import utc_date, utc_hour, utc_week
from shopdex.functions.text import strip
from shopdex.operators.columns import with_columns_evaluated_once
from shopdex.operators.ordered import with_previous_value

TIMEOUT_SECONDS = 12

# HTTP status codes that indicate a host is blocking the crawler.
BLOCKED_STATUSES = (403, 429)

HEALTH_INPUT_COLUMNS = ("fetch_id", "host", "fetched_at", "status", "elapsed_ms")
HEALTH_KEYS = ("host", "fetch_date")

# The relative rank error of the approximate percentiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def find_outages(fetches: DataFrame) -> DataFrame:
    """Return one row per run of consecutive failures of a page, with its recovery time, if any.

    Runs are first computed per hour to spread a frequently fetched page across many tasks. Only
    the runs at the start and end of each hour then need to be merged.
    """
    ok = F.col("ok")
    failure = F.when(~ok, F.struct(*FETCH_ORDER, "status"))
    attempts = parse_responses(fetches).drop("final_url").distinct()
    hourly_intervals = _merge_failure_intervals(
        attempts.select(
            "page_key",
            utc_hour("fetched_at").alias("hour"),
            F.struct(*FETCH_ORDER).alias("moment"),
            failure.alias("first"),
            failure.alias("last"),
            (~ok).cast("long").alias("failures"),
            F.when(ok, F.col("fetched_at")).alias("recovered_at"),
        )
    )
    is_within_hour = F.col("was_up") & F.isnotnull("recovered_at")
    merged_intervals = _merge_failure_intervals(
        hourly_intervals.withColumn("hour", F.when(is_within_hour, F.col("hour")))
    )
    return merged_intervals.where("failures > 0").selectExpr(
        "page_key",
        "first.fetch_id AS first_fetch_id",
        "first.fetched_at AS started_at",
        "failures",
        "last.status AS last_status",
        "recovered_at",
        "was_up OR hour IS NOT NULL AS was_up",
    )


def _merge_failure_intervals(intervals: DataFrame) -> DataFrame:
    """Merge consecutive intervals up to the next recovery, within each page and ``hour``."""
    partition_cols = ["page_hash", "hour", "page_key"]
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("moment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("page_hash", F.xxhash64("page_key"))
        .withColumn("recoveries", F.count("recovered_at").over(preceding_window))
        .groupBy(*partition_cols, "recoveries")
        .agg(
            F.min("moment").alias("moment"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("failures").alias("failures"),
            F.max("recovered_at").alias("recovered_at"),
        )
        .withColumn("was_up", F.col("recoveries") > 0)
    )


def find_phone_changes(fetches: DataFrame) -> DataFrame:
    """Return successful fetches whose phone number differs from the last one seen on that page."""
    parsed = with_columns_evaluated_once(
        fetches.where(is_successful()), phone=markup.first_phone("html")
    )
    observations = (
        parsed.where("phone IS NOT NULL")
        .select(urls.page_key("url").alias("page_key"), *FETCH_ORDER, "phone")
        .distinct()
    )
    observation = F.struct("fetched_at", "phone")
    lagged = with_previous_value(
        observations, ["page_key"], FETCH_ORDER, utc_hour("fetched_at"), observation
    )
    return lagged.where("previous.phone != phone").selectExpr(
        "fetch_id",
        "page_key",
        "previous.fetched_at AS previous_at",
        "fetched_at AS changed_at",
        "previous.phone AS old_phone",
        "phone AS new_phone",
    )


def compute_daily_health(fetches: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming fetches and count them by outcome per host and UTC day."""
    status = F.col("status")
    is_blocked = status.isin(*BLOCKED_STATUSES)
    return (
        fetches.select(*HEALTH_INPUT_COLUMNS)
        .dropDuplicates(["fetch_id"])
        .groupBy(
            F.lower(strip("host")).alias("host"),
            utc_date("fetched_at").alias("fetch_date"),
        )
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(is_successful()).alias("ok_fetches"),
            F.count_if(is_blocked).alias("blocked"),
            F.count_if(~is_successful() & ~is_blocked).alias("other_errors"),
            F.count_if(status.isNull()).alias("no_answer"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
    )


def merge_daily_health(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial ``compute_daily_health`` results, which must cover disjoint sets of fetches."""
    max_elapsed_col = "max_elapsed_ms"
    count_cols = [
        column
        for column in partial_aggregates.columns
        if column not in (*HEALTH_KEYS, max_elapsed_col)
    ]
    return partial_aggregates.groupBy(*HEALTH_KEYS).agg(
        *[F.sum(column).alias(column) for column in count_cols],
        F.max(max_elapsed_col).alias(max_elapsed_col),
    )


def compute_response_time_stats(fetches: DataFrame) -> DataFrame:
    """Compute weekly response time percentiles and timeout counts for each outcome."""
    timed_fetches = fetches.where("elapsed_ms IS NOT NULL")
    outcome = (
        F.when(F.isnull("status"), "no_answer")
        .when(is_successful(), "ok")
        .otherwise("error")
    )
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        "elapsed_ms", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        timed_fetches.select("fetch_id", "fetched_at", "status", "elapsed_ms")
        .distinct()
        .groupBy(utc_week("fetched_at").alias("week_start"), outcome.alias("outcome"))
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(F.col("elapsed_ms") >= TIMEOUT_SECONDS * 1000).alias(
                "timed_out"
            ),
            *[
                quantiles[index].alias(f"p{p}_ms")
                for index, p in enumerate(percentiles)
            ],
        )
    )


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Count fetches, distinct URLs, successful fetches and HTML bytes per day in the archive."""
    return archive.groupBy("fetch_date").agg(
        F.count("*").alias("fetches"),
        F.count_distinct("url").alias("urls"),
        F.count_if(is_successful()).alias("ok_fetches"),
        F.sum(F.coalesce(F.octet_length("html"), F.lit(0))).alias("html_bytes"),
    )
