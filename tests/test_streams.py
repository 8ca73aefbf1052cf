"""Tests for streaming jobs with restarts and late-arriving data."""

import pytest

from shopdex.cli import jobs
from shopdex.plans import streams
from tests.awkward_tables import host_rules
from tests.support import add_file, day, stop, collect_tuples, write_tables

STREAMED_TABLES = {
    "stream_latest_responses": "site_fetches",
    "stream_fetch_health": "site_fetches",
    "stream_block_bursts": "site_fetches",
    "stream_phone_fill": "site_fetches",
    "stream_new_shops": "saved_listings",
    "stream_search_picks": "search_hits",
    "stream_card_harvest": "finder_elements",
}


def test_late_elements_update_split_and_retract_cards(spark, tmp_path):
    capture = {"capture_id": 1, "url": "finder", "captured_at": day(1)}
    data_dir = write_tables(tmp_path, finder_captures=[capture])

    def process_batch(lines_by_pos):
        base_element = {"capture_id": 1, "frame_no": 0, "tag": "a"}
        add_file(
            data_dir,
            "finder_elements",
            [
                {**base_element, "pos": pos, "line": lines_by_pos[pos]}
                for pos in lines_by_pos
            ],
        )
        listing_df = streams.stream_card_harvest(spark, data_dir, str(tmp_path / "out"))
        return collect_tuples(listing_df.select("marker_pos", "name"))

    assert process_batch(
        {5: "Moss", 7: "12 Elm St, Dell, NJ", 90_000: "Get Directions"}
    ) == [(90_000, "Moss")]
    assert process_batch({1: "Fern", 8: "Get Directions"}) == [(8, "Fern")]


def test_late_element_in_long_list_rewrites_only_affected_card_and_shops(
    spark, tmp_path
):
    capture = {"capture_id": 1, "url": "finder", "captured_at": day(1)}
    base_element = {"capture_id": 1, "frame_no": 0, "tag": "a"}
    elements = [
        {**base_element, "pos": 1000 * card_index + 10 * (line_index + 1), "line": line}
        for card_index in range(300)
        for line_index, line in enumerate(
            [f"Shop {card_index % 200}", "12 Elm St, Dell, NJ", "Get Directions"]
        )
    ]
    data_dir = write_tables(
        tmp_path, finder_captures=[capture], finder_elements=elements
    )
    out_dir = tmp_path / "out"

    def run_stream():
        listing_df = streams.stream_card_harvest(spark, data_dir, str(out_dir))
        return dict(collect_tuples(listing_df.select("name", "marker_pos")))

    def count_written_rows(table):
        (load_dir,) = out_dir.glob(f"stream_card_harvest/{table}/*-load-batch1")
        return spark.read.parquet(str(load_dir)).count()

    initial_listing = run_stream()
    assert initial_listing == {
        f"Shop {card_index}": 1000 * card_index + 30 for card_index in range(200)
    }
    add_file(
        data_dir, "finder_elements", [{**base_element, "pos": 7005, "line": "Fern"}]
    )
    assert run_stream() == initial_listing | {"Fern": 7030, "Shop 7": 207_030}
    assert [
        count_written_rows(table) for table in ("ends", "cards", "rivals", "listing")
    ] == [1, 1, 2, 2]


def test_newer_fetch_of_linked_site_updates_or_retracts_phone(spark, tmp_path):
    shop = {"listing_id": 1, "website": "https://guide.example/fern"}
    data_dir = write_tables(tmp_path, listings=[shop], host_rules=host_rules())

    def process_batch(*fetches):
        rows = [
            {
                "fetch_id": n,
                "url": url,
                "fetched_at": day(n),
                "status": status,
                "html": html,
            }
            for n, url, status, html in fetches
        ]
        add_file(data_dir, "site_fetches", rows)
        return (
            streams.stream_phone_fill(spark, data_dir, str(tmp_path / "out"))
            .first()
            .phone
        )

    home_url = "https://fern.example"
    contact_url = "https://fern.example/contact"
    assert (
        process_batch(
            (1, shop["website"], 200, f"<a href={home_url}>"), (2, home_url, 200, "")
        )
        is None
    )
    assert process_batch((5, contact_url, 200, "201-055-0100")) == "(201) 055-0100"
    assert (
        process_batch((4, contact_url, 200, "201-055-0199"), (6, home_url, 503, ""))
        is None
    )


def test_website_without_fetches_is_still_canonicalized(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, listings=[{"listing_id": 1, "website": "fern.example?x"}]
    )
    result_df = streams.stream_phone_fill(spark, data_dir).select(
        "website", "website_changed"
    )
    assert collect_tuples(result_df) == [("https://fern.example", True)]
