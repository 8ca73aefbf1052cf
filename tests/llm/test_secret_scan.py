"""Tests for secret detection in plain text and nested encodings. All credentials are fake."""

import base64
import bz2
import gzip
import io
import json
import lzma
import random
import re
import zipfile
import zlib
from hashlib import sha256
from urllib.parse import quote, quote_plus, unquote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from shopdex.llm import queries
from shopdex.llm.decoders import DecodedSegment
from shopdex.llm.secret_scan import (
    SecretScanner,
    summarize_leaked_secrets,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    random_text,
    sql_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples

SECRET_VALUE = "made-up.Value_77"
SECRET_ASSIGNMENT = f'password = "{SECRET_VALUE}"'
FINGERPRINT = sha256(SECRET_VALUE.encode()).hexdigest()
ACCESS_ID = "AKIA" + "MADEUP00" * 2

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
REFERENCE_RULES = {
    "assign": (
        rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}

FRAGMENTS = (
    "TOKEN",
    "to\u212aen",
    "Api_Key",
    "passwd=",
    "abc",
    "0f" * 6,
    ACCESS_ID,
    "%41",
)

scan = SecretScanner().scan


def reference_spans(text):
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def make_base64_encoder(compress=bytes):
    return lambda text: base64.b64encode(compress(text.encode())).decode()


def zipped(*members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for index, data in enumerate(members):
            archive.writestr(
                zipfile.ZipInfo(f"conf/{index}.env"), data, zipfile.ZIP_DEFLATED
            )
    return buffer.getvalue()


ENCODERS = {
    "url": lambda text: quote(text, safe=""),
    "form": quote_plus,
    "json": json.dumps,
    "escapes": lambda text: "".join(f"\\u{ord(c):04x}" for c in text),
    "html": lambda text: "".join(
        f"&#{ord(c)};" if n % 3 else c for n, c in enumerate(text)
    ),
    "base64": make_base64_encoder(),
    "url safe": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "mime": lambda text: base64.encodebytes(f"{' ' * 50}{text}".encode()).decode(),
    "utf16": lambda text: base64.b64encode(text.encode("utf-16")).decode(),
    "gzip": make_base64_encoder(lambda data: gzip.compress(data, mtime=0)),
    "zlib": make_base64_encoder(zlib.compress),
    "deflate": make_base64_encoder(lambda data: zlib.compress(data, wbits=-15)),
    "bzip2": make_base64_encoder(bz2.compress),
    "xz": make_base64_encoder(lambda data: lzma.compress(data, preset=0)),
    "zstandard": make_base64_encoder(zstandard.compress),
    "zip": make_base64_encoder(zipped),
    "zlib in a url": lambda text: quote(zlib.compress(text.encode())),
}


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([*"=: \"'é😀\n", *FRAGMENTS])).map("".join))
def test_plaintext_findings_match_reference_patterns(text):
    assert [
        finding[:3] for finding in scan(text) if not finding.encodings
    ] == reference_spans(text)


def test_sample_documents_match_reference_spans(spark, sample_dir):
    texts = dict(sql_rows(sample_dir, "SELECT doc_id, text FROM documents"))
    rows = collect_dicts(queries.secret_spans(spark, sample_dir))
    for row in rows:
        spans = reference_spans(texts[row["doc_id"]])
        serialized = ",".join("%s:%d:%d" % span for span in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialized,
            sha256(serialized.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == serialized.count(kind) for kind in REFERENCE_RULES
        )
    assert len(rows) == len(texts) and any(row["n_assign"] for row in rows)


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_detects_secret_in_nested_encodings(depth):
    rng = random.Random(depth)
    for _ in range(150):
        encodings, payload = (
            rng.choices(list(ENCODERS), k=depth),
            f"user = jo; {SECRET_ASSIGNMENT}; retries = 3",
        )
        for name in encodings:
            payload = ENCODERS[name](payload)
        findings = [
            f for f in scan(f"é😀 see {payload} ñ") if f.fingerprint == FINGERPRINT
        ]
        assert findings and all(f.encodings for f in findings), encodings
        assert all(
            7 <= f.start <= f.value_start < f.end <= 7 + len(payload) for f in findings
        )


def test_spans_map_to_exact_offsets_in_encoded_text():
    text = (
        f"é😀 https://shop.example/?next={quote(quote(f'a b {SECRET_ASSIGNMENT} c'))}"
    )
    (finding,) = scan(text)
    assert unquote(unquote(text[finding.start : finding.end])) == SECRET_ASSIGNMENT[:-1]
    assert (text[finding.value_start : finding.end], finding.encodings) == (
        SECRET_VALUE,
        ["url", "url"],
    )

    text = (
        "ñ " + base64.encodebytes(f"{'.' * 45}{ACCESS_ID}X{'.' * 90}".encode()).decode()
    )
    (finding,) = scan(text)
    assert (
        base64.b64decode(text[finding.start : finding.end]).decode() == f"{ACCESS_ID}X"
    )
    assert "\n" in text[finding.start : finding.end]


@pytest.mark.parametrize("path", ["a/", "ab/", "abc/", "abcd/"])
def test_detects_base64_appended_to_url_path(path):
    (finding,) = scan(
        f"https://shop.example/{path}{ENCODERS['gzip'](SECRET_ASSIGNMENT)}"
    )
    assert (finding.fingerprint, finding.encodings) == (
        FINGERPRINT,
        ["base64", "compressed"],
    )


def test_reports_each_occurrence_exactly_once():
    assert [
        finding.encodings for finding in scan(f"{SECRET_ASSIGNMENT} 100%25 \\n &amp;")
    ] == [[]]
    assert len(scan(" ".join([ENCODERS["base64"](SECRET_ASSIGNMENT)] * 2))) == 2


def test_decoding_has_no_fixed_depth_limit():
    payload = SECRET_ASSIGNMENT
    for _ in range(200):
        payload = quote(payload)
    assert [f.encodings for f in scan(payload) if f.kind == "assign"] == [["url"] * 200]


def test_cyclic_decoder_terminates():
    def reverse_bytes(data, max_bytes):
        yield DecodedSegment(
            data[::-1], lambda start, end: (len(data) - end, len(data) - start)
        )

    (finding,) = SecretScanner(decoders={"mirror": reverse_bytes}).scan(
        f"{ACCESS_ID[::-1]} end"
    )
    assert (*finding[:3], finding.encodings) == ("access", 0, 20, ["mirror"])


def test_detects_secret_in_truncated_gzip_stream():
    compressed = gzip.compress(
        f"{SECRET_ASSIGNMENT} {random_text(2000, seed=1)}".encode()
    )
    (finding,) = scan(base64.b64encode(compressed[:900]).decode())
    assert finding.fingerprint == FINGERPRINT


def test_decompression_bomb_is_reported_as_unread_and_masked():
    bomb = ENCODERS["bzip2"](" " * 3_000_000 + SECRET_ASSIGNMENT).rstrip("=")
    limited_scanner = SecretScanner(spare_bytes=1 << 20)
    assert [finding[:3] for finding in limited_scanner.scan(f"{ACCESS_ID} {bomb}")] == [
        ("access", 0, 20),
        ("unread", 21, 21 + len(bomb)),
    ]
    assert limited_scanner.mask(f"a {bomb} b", "#") == "a # b"
    assert [finding.fingerprint for finding in scan(bomb)] == [FINGERPRINT]


@pytest.mark.parametrize(
    "pack", [zipped, lambda *members: b"".join(map(zstandard.compress, members))]
)
def test_archive_members_are_scanned_with_separate_spans(pack):
    members = [
        f"{random_text(300, seed=1)} {text}".encode()
        for text in (SECRET_ASSIGNMENT, "", ACCESS_ID)
    ]
    first, second = scan(base64.b64encode(pack(*members)).decode())
    assert (first.fingerprint, second.kind) == (
        FINGERPRINT,
        "access",
    ) and first.end < second.start
    assert first.encodings == second.encodings == ["base64", "compressed"]


@pytest.mark.parametrize("pack", [zipped, zstandard.compress])
def test_handles_oversized_corrupt_and_truncated_archives(pack):
    limited_scanner = SecretScanner(spare_bytes=1 << 20)
    rng = random.Random(1)
    bomb = make_base64_encoder(pack)(" " * 30_000_000)
    assert "unread" in [finding.kind for finding in limited_scanner.scan(bomb)]
    archive = pack(f"{random_text(60, seed=1)} {SECRET_ASSIGNMENT}".encode())
    for offset in range(len(archive)):
        for corrupted in (
            archive[:offset],
            archive[:offset] + rng.randbytes(1) + archive[offset + 1 :],
        ):
            text = base64.b64encode(corrupted).decode()
            assert all(
                0 <= finding.start < finding.end <= len(text)
                for finding in limited_scanner.scan(text)
            )


def test_random_bytes_and_malformed_escapes_yield_no_findings():
    noise = base64.b64encode(random.Random(1).randbytes(200_000)).decode()
    assert not scan(f"{noise} %zz %ff \\ud800 \\UFFFFFFFF &#9999999; \\ \0")


def test_edge_case_rows(spark, tmp_path):
    long_text = random_text(300_000, seed=1)
    redacted_by_text = {
        None: None,
        "": "",
        f"token={'0f' * 12} {ACCESS_ID}": "token=[SECRET] [SECRET]",
        f"{long_text} {SECRET_ASSIGNMENT}": f'{long_text} password = "[SECRET]"',
        quote(SECRET_ASSIGNMENT): "password%20%3D%20%22[SECRET]%22",
    }
    rows = [*enumerate(redacted_by_text), (4, quote(SECRET_ASSIGNMENT)), (None, "")]
    docs_df = with_conflicting_columns(table(spark, DOCS_SCHEMA, rows)).selectExpr(
        "*", "1 AS kind"
    )
    actual = collect_tuples(docs_df.select("doc_id", redact_secrets("text")))
    assert_same_rows(
        actual, [(doc_id, redacted_by_text[text]) for doc_id, text in rows]
    )
    assert (FINGERPRINT, "assign", 3, 2, 3) in collect_tuples(
        summarize_leaked_secrets(docs_df)
    )
    assert docs_df.limit(0).select(find_secrets("text")).isEmpty()

    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spans_df = queries.secret_spans(spark, str(tmp_path)).where("doc_id IN (0, 4)")
    no_plaintext_findings = (0, 0, 0, sha256().hexdigest())
    encoded_row = (4, *no_plaintext_findings, "encoded_assign:0:36", 1)
    assert_same_rows(
        collect_tuples(spans_df),
        [(0, *no_plaintext_findings, "", 0), encoded_row, encoded_row],
    )
