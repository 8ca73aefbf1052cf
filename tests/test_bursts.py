"""Tests for detecting bursts of blocked fetches with an advancing watermark and late data."""

from datetime import timedelta

from pyspark.sql import functions as F

from shopdex.crawl.bursts import find_bursts
from shopdex.plans.streams import stream_block_bursts
from tests.support import (
    add_file,
    assert_matches_job_sql,
    day,
    settings,
    count_state_rows,
    collect_tuples,
    write_tables,
)


def test_evicts_state_and_merges_bursts_bridged_by_late_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    job_dir = tmp_path / "out" / "stream_block_bursts"

    def process_batch(*fetches):
        rows = [
            {
                "fetch_id": fetch_id,
                "url": "u",
                "host": host,
                "fetched_at": day(offset_days),
                "status": status,
            }
            for fetch_id, host, offset_days, status in fetches
        ]
        add_file(data_dir, "site_fetches", rows)
        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            bursts_df = stream_block_bursts(
                spark, data_dir, str(job_dir.parent), delay_hours=240
            )
        assert_matches_job_sql(bursts_df, data_dir, "stream_block_bursts")
        return sorted(
            collect_tuples(
                bursts_df.where("host = 'fern'").select("first_fetch_id", "blocked")
            )
        )

    def read_distinct_values(table, column):
        df = spark.read.option("recursiveFileLookup", True).parquet(
            str(job_dir / table)
        )
        return {value for (value,) in collect_tuples(df.select(column))}

    other_host_fetches = [(100 + n, f"host{n}", 1, 429) for n in range(40)]
    initial_fetches = [
        (1, "fern", 1, 403),
        (2, " Fern", 2, 429),
        (2, " Fern", 2, 429),
        (3, "fern", 4, 403),
    ]
    assert process_batch(*initial_fetches, *other_host_fetches) == [(1, 2), (3, 1)]
    assert count_state_rows(spark, job_dir) > 80

    assert process_batch((4, "moss", 30, 200)) == [(1, 2), (3, 1)]
    assert (
        count_state_rows(spark, job_dir) == 0
        and len(read_distinct_values("finished", "first_fetch_id")) == 42
    )

    assert process_batch(
        (5, "fern", 3, 403), initial_fetches[0], (6, "fern", 29, 403)
    ) == [(1, 4), (6, 1)]
    assert read_distinct_values("late", "fetch_id") == {5}


def test_aggregates_skewed_host_and_splits_bursts_one_microsecond_past_gap(spark):
    hour_micros = 3_600_000_000
    fetched_at = F.timestamp_micros(
        F.expr(f"if(id = 0, -{hour_micros + 1}, (id - 1) * 1000000)")
    )
    blocked_df = spark.range(200_000).select(
        F.col("id").alias("fetch_id"),
        F.lit("hot").alias("host"),
        fetched_at.alias("fetched_at"),
        F.lit(403).alias("status"),
    )
    bursts_df = find_bursts(blocked_df, timedelta(hours=1))
    assert sorted(collect_tuples(bursts_df.select("first_fetch_id", "blocked"))) == [
        (0, 1),
        (1, 199_999),
    ]
