"""Tests for card extraction based on repeating page structure. All test data is fictional."""

from pyspark.sql import functions as F

from shopdex.harvest import repeats
from shopdex.harvest.frames import FRAME_KEY, is_marker, clean_elements
from shopdex.plans.harvest import markerless_cards
from shopdex.sources.host_rules import HostRules
from shopdex.sources.runs import read_latest_report
from shopdex.sources.tables import Tables
from tests.support import (
    arrow_table,
    assert_same_rows,
    collect_dicts,
    run_sql,
    run_job_sql,
    collect_tuples,
)

TRUE_STARTS_SQL = """
WITH flagged AS (
    SELECT DISTINCT capture_id, frame_no, pos,
        tag IN ('a', 'button') AND contains(replace(line, chr(160), ' '), 'Get Directions') AS ends
    FROM finder_elements
),
closed AS (
    SELECT *, min(pos) FILTER (ends) OVER from_the_end AS card
    FROM flagged
    WINDOW from_the_end AS (PARTITION BY capture_id, frame_no ORDER BY pos DESC)
)
SELECT capture_id, frame_no, min(pos) AS first_pos
FROM closed WHERE card > pos GROUP BY capture_id, frame_no, card
"""


def test_sample_cards_match_markers_regardless_of_tag_names_and_position_gaps(
    spark, sample_dir, tmp_path
):
    cards_df = markerless_cards(spark, sample_dir, str(tmp_path))
    true_starts = {
        tuple(row.values()) for row in run_sql(sample_dir, TRUE_STARTS_SQL).to_pylist()
    }
    marked_frames = {start[:2] for start in true_starts}
    predicted_starts = {
        card[:3] for card in collect_tuples(cards_df) if card[:2] in marked_frames
    }
    metrics = read_latest_report(spark, str(tmp_path), "markerless_cards")["figures"]
    assert (
        metrics["recall"]
        == len(predicted_starts & true_starts) / len(true_starts)
        >= 0.9
    )
    assert (
        metrics["precision"]
        == len(predicted_starts & true_starts) / len(predicted_starts)
        >= 0.9
    )

    card_addresses = set(collect_tuples(cards_df.select(*FRAME_KEY, "address_line")))
    address_lines = [
        (row["capture_id"], row["frame_no"], row["line"])
        for row in run_job_sql(sample_dir, "address_lines")
        if row["street"] and (row["capture_id"], row["frame_no"]) not in marked_frames
    ]
    assert (
        sum(line in card_addresses for line in address_lines)
        >= 0.85 * len(address_lines)
        > 0
    )

    tables = Tables(spark, sample_dir)
    non_marker_df = clean_elements(tables["finder_elements"]).where(
        ~is_marker().eqNullSafe(True)
    )
    obfuscated_df = non_marker_df.withColumns(
        {"tag": F.md5("tag"), "pos": F.col("pos") * 997}
    )
    elements_df = repeats.annotate_elements(obfuscated_df, tables.rules)
    expected_df = cards_df.withColumns(
        {name: F.col(name) * 997 for name in ("first_pos", "last_pos")}
    )
    assert_same_rows(
        collect_tuples(repeats.extract_repeating_cards(elements_df)),
        collect_tuples(expected_df),
    )


def test_extracts_cards_from_varied_layouts_and_multi_chunk_frame(spark):
    elm = "1 Elm St, Dell, NJ"
    oak = "2 Oak St, Dell, NJ"
    site = "https://moss.example"
    long_frame_cards = [
        (("h4", f"Shop {n}"), ("p", elm), *[("p", "Open")] * (n % 4))
        for n in range(6000)
    ]
    frames = [
        [
            ("h1", "Shops"),
            ("dt", "Fern"),
            ("i", "21+"),
            ("dd", elm),
            ("a", None),
            ("dt", "Moss"),
            ("dd", oak),
            ("dt", "Reed"),
            ("dd", "Opening soon"),
        ],
        [("div", line) for line in ("Shops", "Fern", elm, "Open late", "Moss", oak)],
        [
            ("h4", "Fern"),
            ("p", elm),
            ("p", oak),
            ("p", "Licensing Office NJ, Room 10400"),
        ],
        [("h4", "No shops here"), ("p", "Try again")],
        [element for card in long_frame_cards for element in card],
    ]
    rows = [
        {"capture_id": 1, "frame_no": frame_no, "pos": pos, "tag": tag, "line": line}
        | {"href": site if line is None else None}
        for frame_no, frame in enumerate(frames)
        for pos, (tag, line) in enumerate(frame)
    ]
    input_df = spark.createDataFrame(arrow_table("finder_elements", rows + rows[:20]))
    elements_df = repeats.annotate_elements(input_df, HostRules([]))
    assert elements_df.where("frame_no = 4").select("chunk").distinct().count() == 3
    cards = collect_dicts(
        repeats.extract_repeating_cards(elements_df)
        .orderBy(*FRAME_KEY, "first_pos")
        .drop("capture_id")
    )
    assert [tuple(card.values()) for card in cards[:7]] == [
        (0, 1, 3, "Fern", elm, None),
        (0, 4, 6, "Moss", oak, site),
        (0, 7, 8, "Reed", None, None),
        (1, 1, 3, "Fern", elm, None),
        (1, 4, 5, "Moss", oak, None),
        (2, 0, 1, "Fern", elm, None),
        (2, 2, 3, oak, oak, None),
    ]
    assert [card["name"] for card in cards[7:]] == [f"Shop {n}" for n in range(6000)]
