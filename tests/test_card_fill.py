"""Tests for filling missing listing fields from finder cards. All shops are fictional."""

import random

from shopdex.plans.enrich import fill_from_cards
from tests.support import (
    assert_matches_job_sql,
    day,
    collect_dicts,
    numbered,
    settings,
    sum_stage_metric,
    write_tables,
)

LISTING_FIELDS = "name street city website phone source"
PHONE = "(555) 555-0100"


def make_finder_tables(*captures):
    """Build the finder input tables from captures, each a list of ``(name, phone)`` cards."""
    elements = [
        (capture_id, 0, "a", line)
        for capture_id, cards in enumerate(captures)
        for name, phone in cards
        for line in (name, "12 Elm St, Dell, NJ", phone, "Get Directions")
    ]
    capture_rows = [("finder", day(index)) for index in range(len(captures))]
    return {
        "finder_captures": numbered("capture_id", "url captured_at", capture_rows),
        "finder_elements": numbered("pos", "capture_id frame_no tag line", elements)
        * 2,
    }


def test_preserves_edge_case_rows_and_uses_latest_card_even_without_contact(
    spark, tmp_path
):
    contacts = [(None, None), (" nan ", "1"), ("a.example", ""), ("a.example", "1")]
    rows = [
        (name, "12 Elm St", "Dell", *contact, None)
        for name in ("Fern", " FERN ", "Moss", None)
        for contact in contacts
    ]
    finder_tables = make_finder_tables(
        [("Fern", None), ("Moss", PHONE)], [("Fern", PHONE), ("Moss", None)]
    )
    listings = numbered("listing_id", LISTING_FIELDS, [*rows, (None,) * 6]) * 2
    data_dir = write_tables(tmp_path, files=3, listings=listings, **finder_tables)
    filled_df = fill_from_cards(spark, data_dir)
    assert assert_matches_job_sql(filled_df, data_dir, "fill_from_cards") == len(
        listings
    )
    filled_phones = [
        (row["name"], row["phone"])
        for row in collect_dicts(filled_df)
        if row["phone_filled"]
    ]
    assert sorted(filled_phones) == [("FERN", PHONE)] * 4 + [("Fern", PHONE)] * 4


def test_join_does_not_shuffle_complete_rows_or_card_names(spark, tmp_path):
    rng = random.Random(1)
    names = [
        "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=5000)) for _ in range(100)
    ]
    rows = [(name, "12 Elm St", "Dell", "a.example", "1", None) for name in names]
    listings = numbered(
        "listing_id", LISTING_FIELDS, [*rows, ("Fern", None, None, None, None, None)]
    )
    finder_tables = make_finder_tables([(name, None) for name in names])
    data_dir = write_tables(tmp_path, listings=listings, **finder_tables)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = sum_stage_metric(
            spark, "shuffleWriteBytes", lambda: fill_from_cards(spark, data_dir)
        )
    # Each name is shuffled as an element, in the card-to-capture-time join, and in the join key.
    assert 100 * 5000 < shuffle_bytes < 3.5 * 100 * 5000
