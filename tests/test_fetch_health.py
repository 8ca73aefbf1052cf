"""Tests for streaming daily fetch counts with an advancing watermark and late-arriving rows."""

from shopdex.plans.streams import stream_fetch_health
from tests.support import (
    add_file,
    assert_matches_job_sql,
    day,
    settings,
    count_state_rows,
    write_tables,
)


def test_expired_ids_are_evicted_from_state_and_late_rows_count_once(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    stream_dir = tmp_path / "out" / "stream_fetch_health"

    def ingest_and_count_state_rows(*fetches):
        rows = [
            {"fetch_id": n, "url": "u", "host": "fern", "fetched_at": day(day_offset)}
            | {"status": status, "elapsed_ms": n if status else None}
            for n, day_offset, status in fetches
        ]
        add_file(data_dir, "site_fetches", rows)
        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            health_df = stream_fetch_health(spark, data_dir, str(stream_dir.parent))
        assert_matches_job_sql(health_df, data_dir, "stream_fetch_health")
        return count_state_rows(spark, stream_dir)

    early = [(n, 1 + n / 20, (200, 403, 500, None)[n % 4]) for n in range(40)]
    newest = (40, 30, 200)
    late = (41, 1, 429)
    pre_epoch = (42, -30_000, None)
    assert ingest_and_count_state_rows(*early, early[0], newest, pre_epoch) == 1
    assert (
        ingest_and_count_state_rows(
            *early, newest, late, late, pre_epoch, (43, 29, 200)
        )
        == 2
    )
