"""Tests for WARC file I/O. All pages are fictional, and some files are deliberately corrupted."""

import gzip
import io
import random
from email.parser import BytesParser
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from shopdex.plans.ingest import web_archive_round_trip
from shopdex.sources import warc
from shopdex.sources.tables import Tables
from shopdex.sources.web_archive import read_web_archive, write_web_archive
from tests.support import (
    arrow_table,
    assert_same_rows,
    day,
    numbered,
    settings,
    sum_stage_metric,
    collect_tuples,
    write_tables,
)

FETCH_COLUMNS = "url host fetched_at status final_url elapsed_ms html"
FAKE_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)
EDGE_CASE_FETCHES = numbered(
    "fetch_id",
    FETCH_COLUMNS,
    [
        (
            "https://a.example/é x\r\n%",
            " A.example\n",
            day(1.0000001),
            200,
            "",
            0,
            FAKE_WARC_HEADER,
        ),
        ("", "", day(-30_000), None, None, None, None),
        ("a.example", "a", day(2), None, " x ", -1, "no status, but a body"),
        ("https://a.example", "a", day(2), 204, None, 5, ""),
        ("https://a.example", "a", day(2), 999, None, 5, None),
        ("https://a.example", "a", day(3), 200, None, 5, "﻿😀\0\r\n\r" * 300_000),
    ],
)


def make_third_party_record(warc_type, block, record_id=0):
    header = (
        f"WARC/1.0\r\nwarc-type: {warc_type}\r\nWARC-Record-ID: <urn:example:{record_id}>\r\n"
        "WARC-Date: 2025-01-02T00:00:00Z\r\nWARC-Target-URI:\r\n <http://B.example/x>\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def read_in_splits(data, split_size):
    file = io.BytesIO(data)
    byte_ranges = pairwise(range(0, len(data) + split_size, split_size))
    return [
        record.block
        for byte_range in byte_ranges
        for record in warc.read_records_in_range(file, *byte_range)
    ]


def test_round_trip_preserves_edge_case_fetches(spark, tmp_path):
    data_dir = write_tables(tmp_path, files=2, site_fetches=EDGE_CASE_FETCHES * 2)
    expected = [
        tuple(row.values())
        for row in arrow_table("site_fetches", EDGE_CASE_FETCHES).to_pylist()
    ]
    assert_same_rows(collect_tuples(web_archive_round_trip(spark, data_dir)), expected)


@pytest.mark.parametrize(
    "fetch", EDGE_CASE_FETCHES, ids=lambda fetch: str(fetch["fetch_id"])
)
def test_records_conform_to_warc_spec(fetch):
    header, _, body = gzip.decompress(warc.encode_gzip_record(fetch)).partition(
        b"\r\n\r\n"
    )
    version, _, raw_fields = header.partition(b"\r\n")
    fields = BytesParser().parsebytes(raw_fields)
    assert version == b"WARC/1.1" and header.isascii() and not fields.defects
    assert fields["WARC-Type"] == (
        "metadata" if fetch["status"] is None else "response"
    )
    assert fields["WARC-Record-ID"].startswith("<urn:uuid:") and fields[
        "WARC-Date"
    ].endswith("Z")
    assert " " not in fields["WARC-Target-URI"] and not fields[
        "WARC-Target-URI"
    ].endswith("%")
    assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    assert body[:-4].endswith((fetch["html"] or "").encode())
    assert fetch["status"] is None or body.startswith(b"HTTP/1.1 %d " % fetch["status"])


@pytest.mark.parametrize("size", [997, 20_000, 70_000])
def test_splits_read_each_record_exactly_once_even_with_nested_archives(size):
    rng = random.Random(size)

    def build_archive(blocks):
        return b"".join(
            gzip.compress(make_third_party_record("resource", block), 0)
            for block in blocks
        )

    blocks = [rng.randbytes(rng.randint(0, 3000)) for _ in range(60)]
    blocks[20], blocks[-1] = build_archive(blocks), build_archive(blocks[:2])
    data = build_archive(blocks)
    assert read_in_splits(data, size) == blocks
    for corrupt_data in (data[:-3], data[:40_000] + data[40_010:]):
        with pytest.raises(warc.CorruptArchiveError):
            read_in_splits(corrupt_data, size)


def test_bodies_are_shuffled_once_into_time_ordered_files(spark, tmp_path):
    rng = random.Random(1)
    archive_dir = str(tmp_path / "archive")
    days = rng.sample(range(200), 200)
    rows = [
        ("u", "host", day(n), 200, None, 1, rng.randbytes(2500).hex()) for n in days
    ]
    fetch_log = numbered("fetch_id", FETCH_COLUMNS, rows)
    fetches_df = Tables(
        spark, write_tables(tmp_path, 3, site_fetches=fetch_log + fetch_log[:20])
    )["site_fetches"]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        shuffle_bytes = sum_stage_metric(
            spark,
            "shuffleWriteBytes",
            lambda: write_web_archive(fetches_df, archive_dir),
        )
    assert 200 * 2500 < shuffle_bytes < 1.5 * 200 * 5000
    timestamps = [
        t
        for file in sorted(tmp_path.glob("*/*.warc.gz"))
        for t in file.name.split("-")[1:3]
    ]
    assert len(timestamps) > 2 and timestamps == sorted(timestamps)
    assert_same_rows(
        collect_tuples(read_web_archive(spark, archive_dir)),
        set(collect_tuples(fetches_df)),
    )


@pytest.mark.parametrize(
    ("fetch_id", "days"), [(7, [1, 2]), (None, [1, 2]), (None, [1, 1]), (7, [1] * 2000)]
)
def test_duplicate_fetch_id_is_written_once_without_skew(
    spark, tmp_path, fetch_id, days
):
    fetch_log = [
        {"fetch_id": fetch_id, "url": "u", "host": "h", "fetched_at": day(n)}
        for n in days
    ]
    fetches_df = Tables(spark, write_tables(tmp_path, 2, site_fetches=fetch_log))[
        "site_fetches"
    ]
    archive_dir = str(tmp_path / "archive")
    shuffle_records = sum_stage_metric(
        spark, "shuffleWriteRecords", lambda: write_web_archive(fetches_df, archive_dir)
    )
    assert shuffle_records < 20
    assert collect_tuples(read_web_archive(spark, archive_dir).select("fetch_id")) == [
        (fetch_id,)
    ]


def test_single_file_is_read_in_parallel(spark, sample_dir, tmp_path):
    fetches_df = Tables(spark, sample_dir)["site_fetches"]
    write_web_archive(fetches_df, str(tmp_path / "parts"))
    merged_file = tmp_path / "whole.warc.gz"
    merged_file.write_bytes(
        b"".join(part.read_bytes() for part in (tmp_path / "parts").iterdir())
    )
    archive_df = read_web_archive(
        spark, merged_file.as_uri(), piece_bytes=merged_file.stat().st_size // 12
    )
    rows = collect_tuples(archive_df.withColumn("task", F.spark_partition_id()))
    assert len({row[-1] for row in rows}) >= 12
    assert_same_rows([row[:-1] for row in rows], set(collect_tuples(fetches_df)))


def test_filter_pushdown_prunes_files_and_returns_matching_rows(spark, tmp_path):
    rows = [("u", f"host{n % 3}", day(n), 200, None, 1, "page") for n in range(12)]
    fetches = arrow_table("site_fetches", numbered("fetch_id", FETCH_COLUMNS, rows))
    write_web_archive(spark.createDataFrame(fetches), str(tmp_path), file_bytes=1000)
    (tmp_path / ".left-by-a-lost-task.open").write_bytes(
        next(tmp_path.iterdir()).read_bytes()
    )

    unfiltered_df = read_web_archive(spark, str(tmp_path))
    assert (
        unfiltered_df.where("host = 'host1'").count() == 4
        and unfiltered_df.count() == 12
    )
    first_file, *_, last_file = sorted(tmp_path.glob("*.warc.gz"))
    for out_of_range_file in (first_file, last_file):
        out_of_range_file.write_bytes(b"damaged, and never opened")
    filtered_df = read_web_archive(
        spark, str(tmp_path), ["host1", "host2"], since=day(4), before=day(8)
    )
    assert sorted(collect_tuples(filtered_df.select("fetch_id"))) == [(4,), (5,), (7,)]


def test_reads_responses_from_third_party_crawler(spark, tmp_path):
    compressed = gzip.compress("Café".encode("latin-1"))
    response = (
        b"HTTP/1.0 200 OK\r\nContent-Type: text/html; charset=ISO-8859-1\r\n"
        b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    ) + b"5\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    records = [
        ("warcinfo", b"software: other"),
        ("request", b"GET /x"),
        ("response", response),
    ]
    (tmp_path / "other.warc").write_bytes(
        b"".join(make_third_party_record(*record) for record in records)
    )
    actual = collect_tuples(read_web_archive(spark, str(tmp_path)).drop("fetch_id"))
    assert actual == [
        ("http://B.example/x", "b.example", day(1), 200, None, None, "Café")
    ]
