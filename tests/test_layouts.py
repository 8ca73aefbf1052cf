"""Tests for layout-agnostic extraction from frames. All shops and addresses are synthetic."""

from shopdex.plans.harvest import harvest_any_layout
from tests.support import (
    day,
    collect_dicts,
    numbered,
    run_job_sql,
    collect_tuples,
    write_tables,
)


def shop(row):
    return tuple((row[column] or "").lower() for column in ("name", "street", "city"))


def test_retains_marker_card_shops_and_adds_new_shops_with_high_precision(
    spark, sample_dir
):
    curated_keys = set(map(shop, run_job_sql(sample_dir, "clean_curated")))
    curated_addresses = {key[1:] for key in curated_keys}
    results = run_job_sql(sample_dir, "harvest_cards"), collect_dicts(
        harvest_any_layout(spark, sample_dir)
    )
    baseline, actual = (
        {
            (row["capture_id"], shop(row))
            for row in rows
            if shop(row)[1:] in curated_addresses
        }
        for rows in results
    )
    assert not [key for _, key in baseline - actual if key in curated_keys]
    added_is_correct = [key in curated_keys for _, key in actual - baseline]
    assert sum(added_is_correct) >= 0.8 * len(added_is_correct) > 0


def test_uses_most_reliable_parsing_strategy_per_frame_and_address(spark, tmp_path):
    elm = "1 Elm St, Dell, NJ 07001"
    oak = "2 Oak St, Dell, NJ"
    ash = "3 Ash St, Montréal, NJ 07003"
    marker = ("a", "Get Directions")
    frames = [
        [
            ("h1", "Shops"),
            ("dt", "FERN"),
            ("dd", elm),
            ("dt", "Moss"),
            ("dd", oak),
            ("dt", "Reed"),
            ("dd", ash),
            ("dt", "Rush"),
            ("dd", "Opening soon"),
        ],
        [
            ("h3", "Fern"),
            ("p", elm),
            marker,
            ("h3", "Sedge"),
            ("p", "4 Fir St Glen Rock NJ 07004"),
            marker,
            ("p", oak),
            marker,
            ("p", None),
            marker,
        ],
    ]
    elements = [
        {"capture_id": 1, "frame_no": frame_no, "pos": pos, "tag": tag, "line": line}
        for frame_no, frame in enumerate(frames)
        for pos, (tag, line) in enumerate(frame)
    ]
    street_names = "Yew Bay Fig Box Gum Larch Pine Birch".split()
    curated_addresses = [
        (f"9 {street_name} St", city)
        for street_name in street_names
        for city in ("Dell", "Glen Rock")
    ]
    data_dir = write_tables(
        tmp_path,
        finder_captures=[{"capture_id": 1, "url": "finder", "captured_at": day(1)}],
        finder_elements=elements * 2,
        curated_listings=numbered("curated_id", "street city", curated_addresses),
    )
    columns = "name street city state zip cut_by split_by".split()
    assert sorted(
        collect_tuples(harvest_any_layout(spark, data_dir).select(columns))
    ) == [
        ("Fern", "1 Elm St", "Dell", "NJ", "07001", "marker", "pattern"),
        ("Moss", "2 Oak St", "Dell", "NJ", None, "repeats", "pattern"),
        ("Reed", "3 Ash St", "Montréal", "NJ", "07003", "repeats", "model"),
        ("Sedge", "4 Fir St", "Glen Rock", "NJ", "07004", "marker", "model"),
    ]
