"""End-to-end tests for CSV sheet enrichment. All test data is fictional."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from shopdex.functions.markup import decode_all_references, decode_like_a_browser
from shopdex.plans.enrich import enrich_sheet
from shopdex.sources.runs import read_latest_report
from shopdex.sources.sheets import Sheet
from tests.support import (
    read_csv_rows,
    day,
    numbered,
    settings,
    collect_tuples,
    write_tables,
)

ADDED_COLUMNS = ["street", "city", "state", "website", "phone", "source"]


def test_enrichment_preserves_row_order_and_original_columns(spark, tmp_path):
    files = {
        "a+ 1.csv": '﻿Name,zip,,note,note\r\n Fern ,7304, x ,"a,""b""",c\\d\r\n,,,,\r\n',
        "b.csv": 'note,name,row_no\n"two\r\nlines\n",nan,9\n,Moss,\n,Moss,\n',
    }
    sheet_dir = tmp_path / "sheet"
    out_dir = str(tmp_path / "out")
    sheet_dir.mkdir()
    for name, text in files.items():
        (sheet_dir / name).write_bytes(text.encode())
    hit = ("Fern NY dispensary", day(1), "new", 1, "https://fern.example")
    page = ("https://fern.example", day(1), 200, "&#60;b&#62; 201&#45;055&#x2d;0100")
    data_dir = write_tables(
        tmp_path,
        search_hits=numbered(
            "search_id", "query_text searched_at layout pos href", [hit]
        ),
        site_fetches=numbered("fetch_id", "url fetched_at status html", [page]),
    )

    enriched_df = enrich_sheet(spark, data_dir, str(sheet_dir), out_dir, state="NY")
    report = read_latest_report(spark, out_dir, "enrich_sheet")
    header, records = read_csv_rows(report["stages"]["sheet"]["path"])
    assert header == ["Name", "zip", "", "note", "note", "row_no", *ADDED_COLUMNS]
    assert records == [
        (
            "Fern",
            "7304",
            " x ",
            'a,"b"',
            "c\\d",
            *[None] * 4,
            page[0],
            "(201) 055-0100",
            None,
        ),
        (None,) * 12,
        (None, None, None, "two\r\nlines\n", None, "9", *[None] * 6),
        *[("Moss", *[None] * 11)] * 2,
    ]
    assert collect_tuples(enriched_df.orderBy("row_no")) == [
        (n, *row) for n, row in enumerate(records, 1)
    ]
    metrics = report["figures"]
    assert (
        metrics["websites"]["websites_added"] == metrics["phones"]["phones_filled"] == 1
    )
    assert {
        file.name: file.read_bytes().decode() for file in sheet_dir.iterdir()
    } == files


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_single_file_with_multiline_values_is_read_in_parallel(spark, tmp_path, ending):
    values = ["a\nb", '"\n\n",\r\n', "long\n" * 400, "x,y\\", '""', "\n", " é "]
    cells = [('"' + value.replace('"', '""') + '"', value) for value in values]
    cells += [('5" pipe', '5" pipe'), ("", None), ('""', None), (" x ", " x ")]
    pairs = [(left, right) for left in cells for right in cells]
    lines = [f"{left[0]},{n},{right[0]}" for n, (left, right) in enumerate(pairs, 1)]
    sheet_path = tmp_path / "sheet.csv"
    sheet_path.write_bytes(
        ending.join(["\ufeff", '"a\nb",name,c', *lines, "", "short"]).encode()
    )
    sc, job_group = spark.sparkContext, str(tmp_path)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        sheet_df = Sheet.at(spark, str(sheet_path)).read()
        sc.setLocalProperty("spark.jobGroup.id", None)
    expected = [
        (n, left[1], str(n), right[1]) for n, (left, right) in enumerate(pairs, 1)
    ]
    actual = collect_tuples(
        sheet_df.select("row_no", "extra_1", "name", "extra_2").orderBy("row_no")
    )
    assert actual == [*expected, (len(pairs) + 1, "short", None, None)]
    tracker = sc.statusTracker()
    scan_stage_id = min(
        tracker.getJobInfo(min(tracker.getJobIdsForGroup(job_group))).stageIds
    )
    assert tracker.getStageInfo(scan_stage_id).numTasks > 20


def test_mixed_line_endings_are_parsed_like_csv_module(spark, tmp_path):
    rng = random.Random(4)
    endings = ["\n", "\r\n", "\r"]
    expected = []
    tokens = [*endings, ",", ",", '"', '""', "a", "é", " ", "\\"]
    for file_index in range(40):
        header = rng.choice(['"my\nnote",name,c', 'name,"my\nnote",c']) + rng.choice(
            endings
        )
        body = "".join(rng.choices(tokens, k=rng.randint(0, 200)))
        # The last two lines terminate any quoted field left open by the random body.
        text = f'{header}{body}x"\nz{rng.choice(["", *endings])}'
        (tmp_path / f"{file_index:02}.csv").write_bytes(text.encode())
        for record in csv.DictReader(io.StringIO(text, newline="")):
            expected.append(
                tuple(record[name] or None for name in ("name", "my\nnote", "c"))
            )
    sheet_df = Sheet.at(spark, str(tmp_path)).read().orderBy("row_no")
    assert collect_tuples(sheet_df.select("name", "extra_1", "extra_2")) == expected


def test_long_header_is_not_truncated(spark, tmp_path):
    long_heading = "a very\r\nlong heading " * 20_000
    (tmp_path / "sheet.csv").write_bytes(
        f'"{long_heading}",website\rx,fern.example\r'.encode()
    )
    sheet = Sheet.at(spark, str(tmp_path))
    assert sheet.headings["extra_1"] == long_heading
    assert collect_tuples(sheet.read().select("extra_1", "website")) == [
        ("x", "fern.example")
    ]


def test_missing_sheet_raises_and_empty_sheet_preserves_header(
    spark, empty_dir, tmp_path
):
    sheet_path = tmp_path / "sheet.csv"
    with pytest.raises(FileNotFoundError, match="missing input"):
        enrich_sheet(spark, empty_dir, str(sheet_path))
    sheet_path.write_text("name,zip,type\n")
    enriched_df = enrich_sheet(spark, empty_dir, str(sheet_path))
    assert (
        enriched_df.columns == ["row_no", "name", "zip", "extra_1", *ADDED_COLUMNS]
        and enriched_df.isEmpty()
    )


def test_html_entities_are_decoded_once_and_only_if_valid(spark):
    text = "&#65;&#x1F600;&#0000066;&amp;#65;&#38;lt; &#0;&#xD800;&#1114112;&#65 &eacute;&lt;&"
    decoded = spark.range(1).select(decode_all_references(F.lit(text))).first()[0]
    assert decoded == "A😀B&#65;&lt; &#0;&#xD800;&#1114112;&#65 &eacute;<&"


def test_decodes_named_html_entities(spark):
    text = F.lit("Caf&eacute; &Eacute;&frac12;&amp;eacute; &#233; &nosuch; R&D")
    assert spark.range(1).select(decode_like_a_browser(text)).first()[0] == (
        "Café É½&eacute; é &nosuch; R&D"
    )
