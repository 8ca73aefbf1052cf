"""Tests that every job with a reference SQL query returns exactly that query's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from shopdex.cli import jobs
from shopdex.plans.sql import list_sql_jobs
from tests.support import assert_matches_job_sql


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(spark, request):
    """Run the selected jobs concurrently, since jobs on small tables mostly wait for the scheduler."""
    data_dir = request.getfixturevalue(request.param)
    jobs_by_name = jobs()

    def compare_with_sql(name):
        row_count = assert_matches_job_sql(
            jobs_by_name[name](spark, data_dir), data_dir, name
        )
        assert (
            row_count > 0 or request.param == "empty_dir"
        ), "the tables give this job nothing to do"

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    job_names = sorted({item.callspec.params["name"] for item in selected_tests})
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(inheritable_thread_target(spark)(compare_with_sql), name)
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    [
        "consensus_contacts",
        "harvest_any_layout",
        "learned_address_split",
        "link_hubs",
        "markerless_cards",
        "match_shops_at_address",
        "shop_lineage",
        "verify_websites",
        "web_archive_round_trip",
    ],
)
def test_job_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert not jobs()[name](spark, empty_dir).collect()
