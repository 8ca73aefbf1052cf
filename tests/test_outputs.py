"""Tests for job outputs, run reports and recovery after a crash."""

import re
from collections import Counter
from pathlib import Path

import pytest

from shopdex.cli import jobs
from shopdex.crawl import responses, sites
from shopdex.harvest import lines
from shopdex.listings import history as listing_history
from shopdex.plans import build, enrich, harvest, history, ingest, listings, search
from shopdex.reports import ledger
from shopdex.sources import runs
from shopdex.sources.keyed_table import KeyedTable
from shopdex.sources.runs import read_latest_report, read_latest_table
from shopdex.sources.tables import LISTING_COLUMNS, Tables
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    SimulatedCrash,
    add_file,
    assert_matches_job_sql,
    assert_same_rows,
    read_csv_rows,
    day,
    collect_dicts,
    numbered,
    run_job_sql,
    stop,
    fail_on_nth_call,
    collect_tuples,
    write_tables,
)

CSV_COLUMNS = {
    "harvest_cards": LISTING_COLUMNS,
    "harvest_medicinal_cards": LISTING_COLUMNS,
    "harvest_best_frame": LISTING_COLUMNS,
    "harvest_medicinal_lines": LISTING_COLUMNS,
    "harvest_strict_lines": LISTING_COLUMNS,
    "typed_listing": (*LISTING_COLUMNS, "shop_type"),
    "open_data_listing": (
        "name",
        "street",
        "city",
        "state",
        "zip",
        "phone",
        "website",
        "source",
    ),
    "fill_from_cards": LISTING_COLUMNS,
    "fill_from_panels": LISTING_COLUMNS,
    "find_websites": LISTING_COLUMNS,
    "enrich_phones": LISTING_COLUMNS,
}


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.mark.parametrize("job", CSV_COLUMNS)
def test_published_csv_matches_returned_listing(spark, tiny_dir, out_dir, job):
    listing = jobs()[job](spark, tiny_dir, out_dir)
    report = read_latest_report(spark, out_dir, job)
    header, records = read_csv_rows(report["stages"]["listing_csv"]["path"])
    assert header == list(CSV_COLUMNS[job])
    assert_same_rows(records, collect_tuples(listing.select(*header)))
    counts = report["figures"]["listing"]
    assert counts.get("kept", counts["rows"]) == len(records) > 0


@pytest.mark.parametrize("job", [*CSV_COLUMNS, "enrich_from_sites", "directory_build"])
def test_job_with_missing_input_fails_before_writing(spark, tmp_path, out_dir, job):
    with pytest.raises(FileNotFoundError, match="missing input"):
        jobs()[job](spark, str(tmp_path), out_dir)
    assert not Path(out_dir).exists()


def test_site_enrichment_preserves_input_order_and_reports_changes(
    spark, awkward_dir, out_dir
):
    enrich.enrich_from_sites(spark, awkward_dir, out_dir)
    expected = sorted(
        run_job_sql(awkward_dir, "enrich_from_sites"), key=lambda row: row["listing_id"]
    )
    report = read_latest_report(spark, out_dir, "enrich_from_sites")
    _, records = read_csv_rows(report["stages"]["listing_csv"]["path"])
    assert records == [
        tuple(row[column] for column in LISTING_COLUMNS) for row in expected
    ]
    counts = report["figures"]["listing"]
    assert counts["websites_updated"] == sum(row["website_changed"] for row in expected)
    assert counts["phones_filled"] == sum(row["phone_filled"] for row in expected)


def test_domains_are_guessed_only_when_enabled(spark, tmp_path):
    fetch = {
        "fetch_id": 1,
        "url": "https://fern.test",
        "fetched_at": day(1),
        "status": 200,
    }
    shop = {"listing_id": 1, "name": "Fern!"}
    data_dir = write_tables(tmp_path, listings=[shop], site_fetches=[fetch])
    for guess, website in ((False, None), (True, "https://fern.test")):
        enriched = enrich.enrich_from_sites(
            spark, data_dir, guess=guess, endings=[".x", ".test"]
        )
        assert collect_tuples(enriched.select("website", "website_changed")) == [
            (website, guess)
        ]


def test_rejected_listings_are_quarantined_and_counted(spark, awkward_dir, out_dir):
    listings.listings_validate(spark, awkward_dir, out_dir)
    reasons = Counter(
        row["reason"] or "kept" for row in run_job_sql(awkward_dir, "listings_validate")
    )
    report = read_latest_report(spark, out_dir, "listings_validate")
    assert report["figures"]["listings"] == {"rows": reasons.total(), **reasons}
    quarantine = spark.read.parquet(
        f"{report['stages']['listings']['path']}/verdict=rejected"
    )
    assert (
        quarantine.where("reason IS NOT NULL").count()
        == reasons.total() - reasons["kept"]
    )


def test_failed_and_oversized_pulls_are_reported_without_truncation(
    spark, tmp_path, out_dir
):
    long_feed = (
        "name,city\n"
        + "".join(f"Shop {n},Dell\n" for n in range(5001))
        + ",Dell\nFern,\n"
    )
    pull = {"feed": "portal", "pulled_at": day(1), "json_status": 403}
    pulls = [
        {**pull, "pull_id": 1, "csv_status": 500},
        {**pull, "pull_id": 2, "csv_status": 200, "csv_body": long_feed},
        {**pull, "pull_id": 3, "json_status": 200, "json_body": "[]"},
    ]
    ingest.open_data_listing(spark, write_tables(tmp_path, feed_pulls=pulls), out_dir)
    assert_same_rows(
        collect_tuples(
            read_latest_table(spark, out_dir, "open_data_listing", "problem_pulls")
        ),
        [
            (1, "portal", 403, 500, 0, "failed"),
            (2, "portal", 403, 200, 5003, "at_limit"),
        ],
    )
    metrics = read_latest_report(spark, out_dir, "open_data_listing")["figures"]
    assert metrics["pulls"]["raw_records"] == 5003
    assert metrics["listing"] == {
        "rows": 5003,
        "kept": 5001,
        "no_name": 1,
        "no_place": 1,
    }


def test_csv_ingestion_loads_valid_files_and_quarantines_malformed_ones(
    spark, tmp_path, out_dir
):
    files = {
        "a.csv": "Zip,name\n07304,Fern\n,Moss",
        "b.CSV": "name\nPine",
        "c.csv": 'name\n"cut',
    }
    (tmp_path / "in").mkdir()
    for name, body in files.items():
        (tmp_path / "in" / name).write_text(body)
    listing = ingest.listings_from_csv(spark, str(tmp_path / "in"), out_dir)
    expected = [(1, "Fern", "07304"), (2, "Moss", None), (3, "Pine", None)]
    assert_same_rows(
        collect_tuples(listing.select("listing_id", "name", "zip")), expected
    )
    (quarantined,) = collect_dicts(
        read_latest_table(spark, out_dir, "listings_from_csv", "unreadable_files")
    )
    assert (
        quarantined["file_name"].endswith("c.csv")
        and quarantined["reason"] == "open_quote"
    )


@pytest.mark.parametrize("clicks", [0, 1])
def test_all_cards_are_counted_and_only_clicked_ones_stored(
    spark, tmp_path, out_dir, clicks
):
    frame = {"capture_id": 1, "frame_no": 0}
    texts = ["Fern", "Get Directions"] * 3
    panel = {
        **frame,
        "marker_pos": 1,
        "panel_no": 0,
        "html": "<a href=http://a.example>Website",
    }
    data_dir = write_tables(
        tmp_path,
        finder_elements=[
            {**frame, "pos": n, "tag": "a", "line": t} for n, t in enumerate(texts)
        ],
        detail_panels=[panel] * clicks,
    )
    enrich.fill_from_panels(spark, data_dir, out_dir)
    assert read_latest_report(spark, out_dir, "fill_from_panels")["figures"][
        "cards"
    ] == {"rows": 3}
    assert (
        read_latest_table(spark, out_dir, "fill_from_panels", "cards").count() == clicks
    )


def test_harvest_jobs_write_frame_stats_and_snapshots(spark, tmp_path, out_dir):
    def make_frame(capture_id, frame_no, num_shops):
        texts = [
            text
            for n in range(num_shops)
            for text in (f"Shop {n}", f"1{n} Elm St, Dell, NJ")
        ]
        base_element = {
            "capture_id": capture_id,
            "frame_no": frame_no,
            "tag": "a",
            "href": "http://a.example",
        }
        return [
            {**base_element, "pos": pos, "line": line} for pos, line in enumerate(texts)
        ]

    elements = (
        make_frame(1, 0, 10)
        + make_frame(1, 1, 2)
        + make_frame(2, 0, 9)
        + make_frame(2, 1, 1)
        + make_frame(3, 0, 1)
    )
    elements.append({"capture_id": 1, "frame_no": 2, "pos": 0, "tag": "p"})
    captures = [
        {"capture_id": n, "url": "finder", "captured_at": day(n)} for n in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path, finder_elements=elements * 2, finder_captures=captures
    )

    harvest.harvest_best_frame(spark, data_dir, out_dir)
    frame_stats = read_latest_table(spark, out_dir, "harvest_best_frame", "frames")
    assert_same_rows(
        collect_tuples(frame_stats), [(1, 1, 2, 4), (1, 2, 0, 0), (2, 1, 1, 2)]
    )

    harvest.harvest_strict_lines(spark, data_dir, out_dir)
    snapshots = read_latest_table(
        spark, out_dir, "harvest_strict_lines", "frame_snapshots"
    )
    rows_per_frame = Counter(collect_tuples(snapshots.select("capture_id", "frame_no")))
    assert rows_per_frame == {(1, 0): 20, (2, 0): 18, (2, 1): 2}


def test_search_jobs_write_queries_and_report_verdict_counts(
    spark, awkward_dir, out_dir
):
    worklist = collect_dicts(search.search_worklist(spark, awkward_dir, out_dir))
    written = collect_tuples(
        read_latest_table(spark, out_dir, "search_worklist", "next_queries")
    )
    assert_same_rows(
        written, {(row["next_query"],) for row in worklist if row["next_query"]}
    )

    verdicts = Counter(
        row["verdict"]
        for row in collect_dicts(search.search_accuracy(spark, awkward_dir, out_dir))
    )
    counts = read_latest_report(spark, out_dir, "search_accuracy")["figures"][
        "verdicts"
    ]
    assert Counter(counts) == verdicts + Counter(rows=verdicts.total())


def test_find_websites_runs_without_previous_output(spark, tiny_dir, tmp_path):
    for name in ("listings", "search_hits", "host_rules"):
        (tmp_path / f"{name}.parquet").symlink_to(Path(tiny_dir) / f"{name}.parquet")
    sources = {
        row["found_by"]
        for row in collect_dicts(enrich.find_websites(spark, str(tmp_path)))
    }
    assert "saved" not in sources and "first_query" in sources


@pytest.mark.parametrize("job", ["find_websites", "enrich_phones"])
def test_enrichment_resumes_from_checkpoint_after_crash(
    spark, tiny_dir, out_dir, monkeypatch, job
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(runs, "write_csv", stop)
        jobs()[job](spark, tiny_dir, out_dir)
    monkeypatch.setattr(responses, "latest_responses", stop)
    monkeypatch.setattr(enrich, "query_results", stop)
    assert_matches_job_sql(jobs()[job](spark, tiny_dir, out_dir), tiny_dir, job)


def test_batches_are_committed_atomically_and_not_reprocessed(
    spark, sample_dir, out_dir, monkeypatch
):
    def read_committed_ids():
        commit_markers = Path(out_dir).glob("*/*/from_batch_*/_stage.json")
        committed_df = spark.read.parquet(
            *[str(marker.parent / "rows") for marker in commit_markers]
        )
        return sorted(row["listing_id"] for row in collect_dicts(committed_df))

    all_ids = sorted(
        row["listing_id"] for row in run_job_sql(sample_dir, "listings_clean")
    )
    # Crash the second checkpoint after it writes its rows but before it writes its ledger.
    running_total = ledger.running_total
    monkeypatch.setattr(ledger, "running_total", fail_on_nth_call(2, running_total))
    with pytest.raises(SimulatedCrash):
        enrich.enrich_checkpoints(spark, sample_dir, out_dir)
    committed_ids = read_committed_ids()
    assert (
        committed_ids == all_ids[: len(committed_ids)] != all_ids
        and len(committed_ids) % 25 == 0
    )

    monkeypatch.setattr(
        ledger,
        "running_total",
        fail_on_nth_call(enrich.CHECKPOINTS_PER_RUN, running_total),
    )
    resumed = enrich.enrich_checkpoints(spark, sample_dir, out_dir)
    assert_matches_job_sql(resumed, sample_dir, "enrich_checkpoints")
    assert read_committed_ids() == all_ids


def test_directory_can_be_built_one_stage_at_a_time(
    spark, tiny_dir, out_dir, monkeypatch
):
    with pytest.raises(FileNotFoundError, match="needs the output of stage websites"):
        build.directory_build(spark, tiny_dir, out_dir, only="phones")
    build.directory_build(spark, tiny_dir, out_dir, only="harvest")
    monkeypatch.setattr(lines, "frame_shops", stop)
    build.directory_build(spark, tiny_dir, out_dir, only="websites")
    build.directory_build(spark, tiny_dir, out_dir, only="phones")
    monkeypatch.setattr(sites, "enrich_phones", stop)
    directory = build.directory_build(spark, tiny_dir, out_dir)
    assert_matches_job_sql(directory, tiny_dir, "directory_build")

    report = read_latest_report(spark, out_dir, "directory_build")
    csv_path = report["stages"]["publish"]["csv"]
    assert re.search(r"directory_\d{8}T\d{6}Z$", csv_path)
    header, records = read_csv_rows(csv_path)
    assert_same_rows(records, collect_tuples(directory.select(*header)))
    assert {report["figures"][stage]["rows"] for stage in build.STAGES[:-1]} == {
        len(records)
    }

    # After the build completes, a stage can still be rerun without rerunning its upstream stages.
    build.directory_build(spark, tiny_dir, out_dir, only="platforms")
    build.directory_build(spark, tiny_dir, out_dir, only="publish")
    rerun_stages = read_latest_report(spark, out_dir, "directory_build")["stages"]
    assert [
        rerun_stages[s]["path"] == report["stages"][s]["path"] for s in build.STAGES
    ].count(True) == 3
    assert_same_rows(read_csv_rows(rerun_stages["publish"]["csv"])[1], records)


def test_crashed_run_restarts_from_scratch_when_input_grows(
    spark, tmp_path, out_dir, monkeypatch
):
    data_dir = write_tables(tmp_path, listings=[{"listing_id": 1}])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(runs, "write_csv", stop)
        enrich.enrich_phones(spark, data_dir, out_dir)
    add_file(data_dir, "listings", [{"listing_id": 2}])
    assert enrich.enrich_phones(spark, data_dir, out_dir).count() == 2


def test_scheduled_runs_reuse_previous_output(spark, tmp_path, out_dir, monkeypatch):
    captured_shops = [(0, "Fern"), (0, "Moss"), (1, "Fern"), (1, "Pine")]
    elements = [
        (n, 1, "p", line)
        for n, name in captured_shops
        for line in (name, "12 Elm St, Dell, NY")
    ]
    hits = [
        (
            f"{name} Dell New York cannabis",
            day(search_day),
            "new",
            1,
            f"https://{site}.example",
        )
        for name, search_day, site in [
            ("Fern", 1, "fern"),
            ("Fern", 120, "rival"),
            ("Pine", 120, "pine"),
        ]
    ]
    data_dir = write_tables(
        tmp_path,
        finder_captures=numbered(
            "capture_id", "url captured_at", [("f", day(1)), ("f", day(120))]
        ),
        finder_elements=numbered("pos", "capture_id frame_no tag line", elements),
        search_hits=numbered(
            "search_id", "query_text searched_at layout pos href", hits
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(listing_history, "merge_runs", stop)
        build.scheduled_directory_runs(spark, data_dir, out_dir, state="NY")
    stored = build.scheduled_directory_runs(spark, data_dir, out_dir, state="NY")
    assert collect_tuples(
        stored.orderBy("saved_at", "pos").select("name", "website", "found_by")
    ) == [
        ("Fern", "https://fern.example", "second_query"),
        ("Moss", None, None),
        ("Fern", "https://fern.example", "saved"),
        ("Pine", "https://pine.example", "second_query"),
    ]
    run_dir = f"{out_dir}/directory_run"
    changes = collect_dicts(read_latest_table(spark, run_dir, "builds", "changes"))
    change_kinds = {row["match_key"][:4]: row["change_kind"] for row in changes}
    assert change_kinds == {"moss": "removed", "pine": "added"}
    template_df = Tables(spark, data_dir)["saved_listings"]
    shops = listing_history.get_directory_table(
        template_df, f"{run_dir}/directory"
    ).read()
    expected = [("Fern", True), ("Moss", False), ("Pine", True)]
    assert_same_rows(collect_tuples(shops.select("place.name", "active")), expected)


def test_new_run_reports_added_websites_without_recounting(
    spark, tmp_path, out_dir, monkeypatch
):
    # The shops are synthetic. One line is null, and every element and hit is duplicated.
    captured_lines = (
        "Fern",
        "12 Elm St, Dell, NY",
        None,
        "Moss",
        "14 Elm St, Dell, NY",
    )
    elements = [(0, 1, "p", line) for line in captured_lines]
    hits = [("Fern Dell New York cannabis", day(1), "new", 1, "https://fern.example")]
    data_dir = write_tables(
        tmp_path,
        finder_captures=numbered("capture_id", "url captured_at", [("f", day(1))]),
        finder_elements=numbered("pos", "capture_id frame_no tag line", elements) * 2,
        search_hits=numbered(
            "search_id", "query_text searched_at layout pos href", hits
        )
        * 2,
    )

    def run_and_get_websites_added():
        build.directory_run(spark, data_dir, "2025-04-01", out_dir, state="NY")
        report = read_latest_report(spark, f"{out_dir}/directory_run", "builds")
        return report["figures"]["websites_added"]

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "read_load", lambda table, _: table.read().limit(0))
        assert run_and_get_websites_added() == 1
    assert run_and_get_websites_added() == 1


def test_stored_runs_are_read_back_without_a_shuffle(spark, tmp_path, out_dir):
    elements = [(0, 1, "p", line) for line in ("Fern", "12 Elm St, Dell, NJ")]
    data_dir = write_tables(
        tmp_path,
        finder_captures=numbered("capture_id", "url captured_at", [("f", day(1))]),
        finder_elements=numbered("pos", "capture_id frame_no tag line", elements),
    )
    stored = build.scheduled_directory_runs(spark, data_dir, out_dir)
    assert [row["name"] for row in collect_dicts(stored)] == ["Fern", "Fern"]
    assert "Exchange" not in stored._jdf.queryExecution().executedPlan().toString()


def test_upsert_handles_late_data_replays_and_crashes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def upsert(batch_name, rows):
        data_dir = write_tables(tmp_path / batch_name, saved_listings=rows)
        return history.daily_refresh_upsert(
            spark, data_dir, str(tmp_path / "out"), loads=2
        )

    saved_rows = generate_edge_case_tables(seed=1)["saved_listings"]
    before_crash = collect_tuples(
        upsert("recent", [row for row in saved_rows if row["saved_at"] > day(70)])
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(listing_history, "changed_states", stop)
        upsert("stopped", saved_rows)
    assert_same_rows(collect_tuples(upsert("nothing", [])), before_crash)
    assert_matches_job_sql(
        upsert("all", saved_rows), awkward_dir, "daily_refresh_upsert"
    )


def test_upsert_merges_rows_arriving_between_crash_and_restart(
    spark, tmp_path, monkeypatch
):
    def make_row(row_id, name):
        return {
            "row_id": row_id,
            "saved_at": day(row_id % 10),
            "source": "finder",
            "name": name,
        }

    data_dir = write_tables(
        tmp_path, saved_listings=[make_row(1, "Fern"), make_row(9, "Moss")]
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_on_second_call = fail_on_nth_call(2, listing_history.changed_states)
        patch.setattr(listing_history, "changed_states", fail_on_second_call)
        history.daily_refresh_upsert(spark, data_dir, str(tmp_path / "out"), loads=2)
    add_file(data_dir, "saved_listings", [make_row(11, "Late")])
    directory = history.daily_refresh_upsert(
        spark, data_dir, str(tmp_path / "out"), loads=2
    )
    assert_matches_job_sql(directory, data_dir, "daily_refresh_upsert")
