"""Tests for the model that splits addresses into street and city. All addresses are fictional."""

import re
from collections import defaultdict

import pytest

from shopdex.plans.learned import learned_address_split
from shopdex.sources.runs import read_latest_report
from tests.support import (
    assert_same_rows,
    collect_dicts,
    numbered,
    run_job_sql,
    collect_tuples,
    write_tables,
)


def words(text):
    return tuple(re.findall(r"[^\s,]+", (text or "").lower()))


def split(spark, base_dir, curated_rows, lines, **options):
    common_fields = {"capture_id": 1, "frame_no": 0, "tag": "p"}
    elements = [common_fields | row for row in numbered("pos", "line", zip(lines))]
    data_dir = write_tables(
        base_dir,
        curated_listings=numbered("curated_id", "street city", curated_rows),
        finder_elements=elements * 2,
    )
    return collect_tuples(
        learned_address_split(spark, data_dir, **options).select(
            "street", "city", "zip"
        )
    )


@pytest.mark.parametrize("tables", ["tiny_dir", "sample_dir"])
def test_held_out_accuracy_meets_or_exceeds_regex_baseline(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    labels = defaultdict(set)
    for row in run_job_sql(data_dir, "clean_curated"):
        if row["street"] and row["city"]:
            labels[words(row["street"]) + words(row["city"])].add(words(row["street"]))
    is_correct = [
        words(row["street"]) in labels[key]
        for row in collect_dicts(learned_address_split(spark, data_dir, str(tmp_path)))
        if (key := words(row["street"]) + words(row["city"])) in labels
    ]
    accuracy = read_latest_report(spark, str(tmp_path), "learned_address_split")[
        "figures"
    ]["accuracy"]
    assert (
        accuracy["model"]
        == sum(is_correct) / len(is_correct)
        >= max(0.98, accuracy["pattern"])
    )
    assert (
        accuracy["model_without_commas"] >= 0.9
        and accuracy["pattern_without_commas"] == 0
    )


def test_splits_lines_rejected_by_regex(spark, tmp_path):
    streets = [
        f"{name} {suffix}"
        for name in ("Elm", "Oak", "Ash", "Fir")
        for suffix in ("St", "Rd")
    ]
    curated_rows = [
        (f"{n} {street}{suite}", city)
        for n, street in enumerate(streets)
        for suite, city in [("", "Port Elan"), (", Suite 4", "Dell"), ("", "Fern Park")]
    ]
    expected = {
        "9 Yew St Port Élan NY 10001-2222": ("9 Yew St", "Port Élan", "10001"),
        "9\xa0Yew Rd, Suite 12 Dell NY": ("9 Yew Rd, Suite 12", "Dell", None),
        " 9 NY  Rd ,, Fern  Park,NY,1234": ("9 NY  Rd", "Fern  Park", None),
        "9 Dell NY 123456": ("9", "Dell", "12345"),
    }
    invalid_lines = [
        "9 NY 10001",
        "Yew St Dell NY",
        "9 Yew St Dell NYC",
        "9 Yew St Dell ny",
        "",
        None,
    ]
    actual = split(
        spark, tmp_path, curated_rows, [*expected, *invalid_lines], state="NY"
    )
    assert_same_rows(actual, expected.values())


def test_own_label_does_not_leak_into_prediction(spark, tmp_path):
    actual = split(spark, tmp_path, [("7", "Elm St Dell")] * 50, ["7 Elm St Dell NJ"])
    assert actual == [("7 Elm St", "Dell", None)]
