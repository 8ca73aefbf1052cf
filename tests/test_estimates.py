"""Tests that approximate aggregates and samples stay within their stated error bounds."""

import math
from collections import defaultdict

import pytest

from shopdex.plans import crawl, reports, search
from shopdex.sources.runs import read_latest_report
from shopdex.sources.tables import Tables
from tests.support import (
    read_csv_rows,
    day,
    collect_dicts,
    numbered,
    run_sql,
    run_job_sql,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write one host and one week with cardinality high enough that the sketches approximate."""
    base_hit = {"searched_at": day(1), "layout": "new", "pos": 1}
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        files=3,
        search_hits=[
            {
                **base_hit,
                "search_id": n,
                "query_text": f"shop {n // 2}",
                "href": f"http://a.example/{n}",
            }
            for n in range(90_000)
        ],
        site_fetches=[
            {
                "fetch_id": n,
                "fetched_at": day(1),
                "elapsed_ms": n * n % 99_991,
            }
            for n in range(90_000)
        ],
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_host_reach_ignores_trailing_whitespace_in_urls(spark, tmp_path):
    links = [
        ("q", day(1), f"https://a.example{suffix}") for suffix in ("", " ", "\xa0")
    ]
    hits = numbered("search_id", "query_text searched_at href", links)
    reach = collect_dicts(
        search.approx_host_reach(spark, write_tables(tmp_path, search_hits=hits))
    )
    actual = sorted((row["host"], row["period"]) for row in reach)
    assert actual == [("a.example", "2025-01"), ("a.example", "ALL")]


def test_host_reach(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        r"""
        SELECT
            lower(href).regexp_replace('[\s\pZ]+$', '')
                .regexp_extract('^(?:https?://)?([^/?#]*)', 1) AS host,
            coalesce(strftime(searched_at, '%Y-%m'), 'ALL') AS period,
            count(DISTINCT lower(regexp_replace(query_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')))
                AS queries,
            count(DISTINCT href) AS urls
        FROM search_hits
        WHERE href LIKE 'http%'
        GROUP BY host, ROLLUP (strftime(searched_at, '%Y-%m'))
        ORDER BY host, period
        """,
    )
    estimates = collect_dicts(
        search.approx_host_reach(spark, data_dir).orderBy("host", "period")
    )
    for estimate, expected in zip(estimates, exact_counts.to_pylist(), strict=True):
        assert (estimate["host"], estimate["period"]) == (
            expected["host"],
            expected["period"],
        )
        for metric in ("queries", "urls"):
            assert estimate[metric] == pytest.approx(expected[metric], rel=0.05)


def test_response_time_percentiles(spark, data_dir):
    groups = run_sql(
        data_dir,
        """
        SELECT
            date_trunc('week', fetched_at)::DATE AS week_start,
            CASE WHEN status < 400 THEN 'ok' WHEN status >= 400 THEN 'error' ELSE 'no_answer' END,
            list(elapsed_ms ORDER BY elapsed_ms)
        FROM (SELECT DISTINCT * FROM site_fetches WHERE elapsed_ms IS NOT NULL)
        GROUP BY ALL
        ORDER BY ALL
        """,
    )
    estimates = sorted(collect_tuples(crawl.approx_fetch_quantiles(spark, data_dir)))
    for estimate, group in zip(estimates, groups.to_pylist(), strict=True):
        week, outcome, latencies = group.values()
        assert estimate[:4] == (
            week,
            outcome,
            len(latencies),
            sum(latency >= 12_000 for latency in latencies),
        )
        for quantile, value in zip((0.5, 0.95, 0.99), estimate[4:]):
            min_rank = max(1, math.floor((quantile - 0.005) * len(latencies)))
            assert (
                value
                in latencies[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(latencies))
                ]
            )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_review_sample_is_uniform_deterministic_and_written_to_csv(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    ids_by_city = defaultdict(list)
    for listing in sorted(
        run_job_sql(data_dir, "listings_dedupe"), key=lambda row: row["listing_id"]
    ):
        ids_by_city[(listing["city"] or "").lower()].append(listing["listing_id"])

    sample = sorted(
        collect_tuples(reports.review_sample(spark, data_dir, str(tmp_path)))
    )
    for city, ids in ids_by_city.items():
        sample_size = min(5, len(ids))
        assert [row[2:] for row in sample if row[1] == city] == [
            (len(ids), len(ids) / sample_size)
        ] * sample_size
    relative_ranks = [
        (ids_by_city[city].index(listing_id) + 0.5) / size
        for listing_id, city, size, _ in sample
        if size > 5
    ]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.2 / math.sqrt(
        len(relative_ranks)
    )

    csv_path = read_latest_report(spark, str(tmp_path), "review_sample")["stages"][
        "sample_csv"
    ]["path"]
    assert sorted(int(record[0]) for record in read_csv_rows(csv_path)[1]) == [
        row[0] for row in sample
    ]

    reversed_listings = collect_dicts(Tables(spark, data_dir)["listings"])[::-1]
    reordered_dir = write_tables(
        tmp_path / "reordered", files=2, listings=reversed_listings
    )
    assert sorted(collect_tuples(reports.review_sample(spark, reordered_dir))) == sample
