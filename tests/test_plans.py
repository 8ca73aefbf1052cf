"""Tests for physical plan properties that determine whether a job scales to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from shopdex.cli import jobs
from shopdex.crawl import responses, sites
from shopdex.harvest import cards, lines
from shopdex.harvest.frames import build_frame_chunks
from shopdex.harvest.surroundings import ExtractionConfig, parse_chunks
from shopdex.listings.merging import carry_over_websites
from shopdex.operators.keyed import skew_aware_join
from shopdex.plans import build
from shopdex.search.websites import fill_from_search
from shopdex.sources import archive
from shopdex.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    day,
    numbered,
    settings,
    sum_stage_metric,
    stop,
    fail_on_nth_call,
    collect_tuples,
    write_tables,
)

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(capsys):
    def get_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_plan


@pytest.mark.parametrize("hot_key", [7, None])
def test_skew_aware_join_splits_hot_key_across_tasks(spark, hot_key):
    key = (
        F.when(F.col("id") % 3 == 0, F.lit(hot_key))
        .otherwise(F.col("id") % 5000)
        .alias("key")
    )
    skewed_df = spark.range(0, 300_000, numPartitions=16).select(
        key, F.md5(F.hex("id")).alias("text")
    )
    counts_df = skewed_df.groupBy("key").count()
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        joined_df = skew_aware_join(skewed_df, counts_df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        task_counts = (
            joined_df.toArrow().group_by("task").aggregate([("text", "count")])
        )
    assert max(task_counts["text_count"].to_pylist()) < 30_000


def test_long_frame_is_split_into_bounded_chunks(spark):
    elements_df = spark.range(100_000).selectExpr(
        "1 AS capture_id",
        "0 AS frame_no",
        "greatest(id, 33333) AS pos",
        "'x' AS line",
        "'' AS href",
    )
    sizes = [
        row[0]
        for row in build_frame_chunks(elements_df).select(F.size("elements")).collect()
    ]
    assert sum(sizes) == 100_000 - 33_333 and max(sizes) == 8192


@pytest.mark.parametrize(
    "pos", ["id * 10000", "-id * 10000", "if(id < 9000, id - 5, id * id * 999)"]
)
def test_sparse_frame_is_split_by_rank_into_few_bounded_chunks(spark, pos):
    elements_df = spark.range(100_000).selectExpr(
        "1 AS capture_id", "0 AS frame_no", f"{pos} AS pos", "'x' AS line", "'' AS href"
    )
    chunk_table = (
        build_frame_chunks(elements_df).select("chunk", "elements.pos").toArrow()
    )
    chunks = chunk_table.sort_by("chunk")["pos"].to_pylist()
    positions = [position for chunk in chunks for position in chunk]
    assert len(positions) == 100_000 and positions == sorted(positions)
    assert len(chunks) < 25 and max(map(len, chunks)) < 2 * 8192


def test_streamed_sparse_frame_resolves_closing_markers_across_many_tasks(spark):
    chunk_ends_df = spark.range(100_000).selectExpr(
        "1 AS capture_id",
        "0 AS frame_no",
        "id * 100000 AS chunk",
        "0 AS piece_no",
        "if(id % 7 = 6 AND id NOT BETWEEN 30000 AND 69999, id, NULL) AS marker_pos",
    )
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        result = (
            cards.close_by_stretch(chunk_ends_df)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    assert max(result["task"].value_counts().field("counts").to_pylist()) < 20_000
    expected_markers = [
        70_006 if 29_995 <= n < 70_000 else n + 6 - n % 7 for n in range(99_995)
    ]
    assert (
        result.sort_by("chunk")["marker_pos"].to_pylist()
        == expected_markers + [None] * 5
    )


def test_current_listing_scans_elements_at_most_twice(spark, tmp_path):
    visits = [
        ("kept", 1),
        ("kept", 2),
        ("broken", 1),
        ("broken", 2),
        ("broken", 3),
        ("empty", 1),
    ]
    shops = [
        (0, 1, "Old"),
        (1, 1, "Fern"),
        (2, 1, "Older"),
        (3, 1, "Moss"),
        (4, 0, "Top page"),
    ]
    address = "12 Elm St, Dell, NJ"
    shop_lines = [
        (*frame, line) for *frame, name in shops for line in (name, None, " ", address)
    ]
    padding = [(4, 1, None)] * 2000
    elements = numbered("pos", "capture_id frame_no line", shop_lines + padding) * 2
    captures = numbered(
        "capture_id", "url captured_at", [(url, day(n)) for url, n in visits]
    )
    data_dir = write_tables(
        tmp_path, files=2, finder_captures=captures, finder_elements=elements
    )
    tables, actual = Tables(spark, data_dir), []

    def collect_listing():
        inputs = tables["finder_elements"], tables["finder_captures"], tables.rules
        actual.extend(
            collect_tuples(
                lines.build_current_listing(*inputs).select("source", "name")
            )
        )

    rows_read = sum_stage_metric(spark, "inputRecords", collect_listing)
    assert_same_rows(actual, [("kept", "Fern"), ("broken", "Moss")])
    assert len(elements) <= rows_read < 2.5 * len(elements)


def test_build_aggregates_fetch_log_once(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(
        build, "newest_fetches", fail_on_nth_call(2, responses.newest_fetches)
    )
    monkeypatch.setattr(sites, "newest_fetches", stop)
    monkeypatch.setattr(responses, "_newest_of", stop)
    assert not build.directory_build(spark, tiny_dir).isEmpty()


@pytest.mark.parametrize("harvest", ["cards", "lines"])
def test_harvests_scan_and_shuffle_elements_once(spark, awkward_dir, plan_of, harvest):
    if harvest == "cards":
        result_df = jobs()["finder_cards"](spark, awkward_dir)
    else:
        always_true = F.lit(True)
        config = ExtractionConfig(
            always_true,
            always_true,
            always_true,
            F.col("href"),
            before=1,
            after=1,
            name_may_be_far=True,
        )
        result_df = parse_chunks(Tables(spark, awkward_dir)["finder_elements"], config)
    result_df.toArrow()
    plan = plan_of(result_df)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


@pytest.mark.parametrize(
    "job",
    [
        "site_crawl",
        "page_phones",
        "page_phone_changes",
        "phone_conflicts",
        "embedded_frames",
    ],
)
@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_page_bodies_are_parsed_in_the_jvm_and_never_shuffled(
    spark, request, plan_of, job, tables
):
    plan = plan_of(jobs()[job](spark, request.getfixturevalue(tables)), "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert exchange_inputs and not any(
        "html#" in columns for columns in exchange_inputs
    )
    assert len(re.findall("ReadSchema: .*html", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_rows_that_bypass_search_do_not_add_a_scan(spark, awkward_dir, plan_of):
    tables = Tables(spark, awkward_dir)
    best_hits_df = spark.sql("SELECT 'x' AS query_key, 'y' AS best")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = carry_over_websites(tables["listings"], tables["saved_listings"])
        result_df = fill_from_search(merged_df, best_hits_df)
        assert len(result_df.toArrow()) == tables["listings"].count()
        assert plan_of(result_df).count("FileScan") == 2


def test_archiving_shuffles_bodies_once(
    spark, sample_dir, plan_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "FETCHES_PER_FILE", 30)
    fetches_df = Tables(spark, sample_dir)["site_fetches"]
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        unarchived_df = archive.get_unarchived_fetches(
            fetches_df, archive.read_archive(spark, str(tmp_path))
        )
        assert plan_of(unarchived_df).count("Exchange") == 1
    assert unarchived_df.count() == fetches_df.select("fetch_id").distinct().count()


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        ("latest_responses", "html"),
        ("site_outages", "html"),
        ("canonical_urls", "name"),
        ("repair_names", "phone"),
        ("coverage_rollup", "zip"),
        ("search_candidates", "title"),
        ("address_lines", "href"),
    ],
)
def test_jobs_prune_unused_columns(spark, awkward_dir, plan_of, job, unread):
    schemas = re.findall(
        "ReadSchema: .*", plan_of(jobs()[job](spark, awkward_dir), "formatted")
    )
    assert schemas and not any(f"{unread}:" in schema for schema in schemas)
