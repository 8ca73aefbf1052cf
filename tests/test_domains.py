"""Tests for HITS scores on the link graph and shared-hosting detection. All hosts are synthetic."""

import numpy as np
from pyspark.sql import functions as F

from shopdex.crawl.domains import domain_links, group_hosts_by_site
from shopdex.operators.hubs import compute_hits_scores
from shopdex.plans.crawl import link_hubs
from shopdex.sources.runs import read_latest_report
from shopdex.sources.tables import TABLE_SETTING_PREFIX, Tables
from shopdex.sources.workspace import materialize_measured
from tests.support import assert_matches_job_sql, settings, collect_tuples


def test_hits_scores_match_dense_power_iteration(spark):
    adjacency = np.random.default_rng(1).random((30, 30)) < 0.08
    adjacency[0, 1:] = True
    edges_df = spark.createDataFrame(
        np.argwhere(adjacency).tolist() * 2, "source long, target long"
    )
    hubs = np.ones(30)
    for _ in range(6):
        authorities = adjacency.T @ hubs / (adjacency.T @ hubs).max()
        hubs = adjacency @ authorities / (adjacency @ authorities).max()
    expected = np.column_stack(
        [range(30), adjacency.sum(1), adjacency.sum(0), hubs, authorities]
    )
    actual = sorted(collect_tuples(compute_hits_scores(edges_df, rounds=6)))
    assert np.allclose(actual, expected, rtol=1e-12, atol=0)


def test_hits_iterations_do_not_broadcast_edges_or_scores(spark, monkeypatch):
    def materialize_spy(df, **metrics):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize_measured(df, **metrics)

    plans = []
    monkeypatch.setattr("shopdex.operators.hubs.materialize_measured", materialize_spy)
    compute_hits_scores(
        spark.range(40).selectExpr("id % 7 AS source", "id AS target"), rounds=2
    )
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_domain_links_match_reference_sql(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    links_df = domain_links(tables["site_fetches"], tables.rules).distinct()
    assert assert_matches_job_sql(links_df, sample_dir, "domain_links") > 0


def test_directories_removed_from_host_rules_rank_as_top_unlisted_hubs(
    spark, sample_dir, tmp_path
):
    tables = Tables(spark, sample_dir)
    out_dir = str(tmp_path / "out")
    held_out = tables.rules.fragments("directory")
    tables["host_rules"].where(~F.col("fragment").isin(held_out)).write.parquet(
        f"{tmp_path}/rules"
    )
    with settings(spark, {f"{TABLE_SETTING_PREFIX}host_rules": f"{tmp_path}/rules"}):
        link_hubs(spark, sample_dir, out_dir)
    top_hubs = read_latest_report(spark, out_dir, "link_hubs")["figures"][
        "unlisted_hubs"
    ]
    assert {hub["domain"] for hub in top_hubs[: len(held_out)]} == set(held_out)


def test_host_grouping_separates_tenants_and_merges_subdomains(spark):
    expected = {
        **{
            f"shop{n}.host.example": ("host.example", f"shop{n}.host.example", 1)
            for n in (1, 2)
        },
        "a.menus.shop3.host.example": ("host.example", "shop3.host.example", 2),
        "www.shop3.host.example": ("host.example", "shop3.host.example", 2),
        "host.example": ("example", "host.example", 1),
        **{
            f"{prefix}fern.example": ("example", "fern.example", 3)
            for prefix in ("", "www.", "menu.")
        },
    }
    invalid_hosts = [
        None,
        "",
        "fern",
        "a..example",
        ".example",
        "a.example.",
        "a.example:80",
        "192.0.2.1",
    ]
    hosts_df = spark.createDataFrame(
        zip([*expected, *expected, *invalid_hosts, "a b.example"]), "host string"
    )
    assert {
        row[0]: row[1:]
        for row in collect_tuples(group_hosts_by_site(hosts_df, branches=3))
    } == expected
