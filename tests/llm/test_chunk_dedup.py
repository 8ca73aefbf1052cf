"""Tests for content-defined chunking and chunk-based passage deduplication."""

from itertools import accumulate, groupby, pairwise

import numpy as np
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from shopdex.llm import queries
from shopdex.llm.chunk_dedup import (
    ChunkingConfig,
    gear_hashes,
    remove_repeated_passages,
)
from shopdex.llm.text import TextBatch, to_code_points
from tests.llm.support import (
    DOCS_SCHEMA,
    NO_BROADCAST_SETTINGS,
    keeps_clashing_columns,
    random_text,
    sql_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, settings


def split_into_chunks(*texts, radius=16):
    batch = TextBatch(texts)
    chunks = ChunkingConfig(radius).chunks(batch)
    return [batch.joined[start:end] for start, end in zip(chunks.starts, chunks.ends)]


def test_gear_hashes_match_rolling_hash_reference():
    code_points = to_code_points(random_text(40, seed=1) + "😀é")
    gear_values = [
        int(gear_hashes(np.array([code_point]))[0]) for code_point in code_points
    ]
    expected = accumulate(gear_values, lambda acc, gear: ((acc << 1) + gear) & 0xFFFF)
    assert gear_hashes(code_points).tolist() == list(expected)


@hypothesis_settings(deadline=None, database=None)
@given(
    st.lists(st.text("abcé😀 \n", max_size=90), min_size=1, max_size=4),
    st.integers(1, 16),
)
def test_chunking_is_lossless_and_independent_of_batching(texts, radius):
    unbatched_chunks = [
        chunk for text in texts for chunk in split_into_chunks(text, radius=radius)
    ]
    assert split_into_chunks(*texts, radius=radius) == unbatched_chunks
    assert "".join(unbatched_chunks) == "".join(texts)


def test_insertion_changes_only_adjacent_chunks():
    text = random_text(2000, seed=1)
    before = split_into_chunks(text)
    after = split_into_chunks(f"{text[:5000]}inserted{text[5000:]}")
    assert len(set(before) - set(after)) <= 3
    assert 28 < len(text) / len(before) < 38 and min(map(len, before[1:-1])) > 16


def test_removes_duplicate_passages_from_all_but_first_document(spark):
    passages = [random_text(51, seed) for seed in range(60)]
    phrase = random_text(8, seed=999)
    rows = [
        (
            n,
            f"{random_text(20 + n, 1000 + n)} {passages[n % 60]} {random_text(30, 2000 + n)} {phrase}",
        )
        for n in range(180)
    ]
    with settings(spark, NO_BROADCAST_SETTINGS):
        actual = collect_dicts(
            remove_repeated_passages(table(spark, DOCS_SCHEMA, rows))
        )
    for row in actual:
        doc_id, text = rows[row["doc_id"]]
        if doc_id < 60:
            assert (row["text"], row["removed"], row["removed_chars"]) == (text, [], 0)
            continue
        ((start, end),) = [span.values() for span in row["removed"]]
        assert f" {text[start:end]}" in f" {passages[doc_id % 60]} "
        assert (row["text"], row["removed_chars"]) == (
            text[:start] + text[end:],
            end - start,
        )


def test_handles_edge_cases(spark):
    text = random_text(60, seed=1)
    long_text = random_text(200_000, seed=2)
    doubled_text = random_text(80, seed=3) * 2
    unchanged_rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, None),
        (3, ""),
        (4, long_text),
        (5, doubled_text),
    ]
    unchanged_rows += [(6, "short"), (7, "short"), (8, "a" * 5000)]
    duplicate_rows = [(10, text), (11, long_text), (12, "a" * 5000)]
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, unchanged_rows + duplicate_rows)
    )
    actual = collect_dicts(remove_repeated_passages(docs_df))
    assert_same_rows(
        [(r["doc_id"], r["text"]) for r in actual],
        unchanged_rows + [(n, "") for n, _ in duplicate_rows],
    )
    assert all(map(keeps_clashing_columns, actual))
    (row,) = collect_dicts(
        remove_repeated_passages(docs_df.where("doc_id = 5"), within_documents=True)
    )
    assert 0.3 * len(doubled_text) < row["removed_chars"] <= 0.5 * len(doubled_text)
    assert remove_repeated_passages(table(spark, DOCS_SCHEMA, [])).isEmpty()


def test_removes_only_text_seen_in_earlier_documents(spark, tiny_dir):
    texts = dict(sql_rows(tiny_dir, "SELECT doc_id, text FROM documents"))
    actual = collect_dicts(
        remove_repeated_passages(queries.read_table(spark, tiny_dir, "documents"))
    )
    assert len(actual) == len(texts) and any(row["removed"] for row in actual)
    seen = set()
    for row in sorted(actual, key=lambda row: row["doc_id"]):
        chunks = split_into_chunks(texts[row["doc_id"]])
        is_duplicate = [chunk in seen for chunk in chunks for _ in chunk]
        assert all(
            all(is_duplicate[span["start"] : span["end"]]) for span in row["removed"]
        )
        seen.update(chunks)


def test_query_removes_only_previously_seen_text(spark, tiny_dir):
    texts = dict(sql_rows(tiny_dir, "SELECT doc_id, text FROM documents"))
    actual = collect_dicts(queries.deduplicated_passages(spark, tiny_dir))
    assert len(actual) == len(texts) and any(row["removed"] for row in actual)
    seen = set()
    for row in sorted(actual, key=lambda row: row["doc_id"]):
        is_duplicate = []
        for chunk in split_into_chunks(texts[row["doc_id"]]):
            is_duplicate += [chunk in seen] * len(chunk)
            seen.add(chunk)
        assert all(
            all(is_duplicate[span["start"] : span["end"]]) for span in row["removed"]
        )


def test_query_removes_duplicate_passage_within_document(spark, tmp_path):
    passage = random_text(60, seed=1)
    phrase = random_text(8, seed=2)
    prefix = f"{random_text(30, seed=3)} {passage} {random_text(30, seed=4)}"
    clean_text = f"{phrase} {random_text(200, seed=5)} {phrase}"
    rows = [(1, f"{prefix} {passage} {random_text(30, seed=6)}"), (2, clean_text)]
    table(spark, DOCS_SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))
    deduplicated_row, unchanged_row = collect_dicts(
        queries.deduplicated_passages(spark, str(tmp_path)).orderBy("doc_id")
    )
    assert (
        deduplicated_row["text"].startswith(prefix)
        and deduplicated_row["removed_chars"] > len(passage) / 2
    )
    assert (unchanged_row["text"], unchanged_row["removed"]) == (clean_text, [])


def reference_chunks(text, radius=16):
    """Split after each character whose rolling hash is the strict minimum within ``radius``."""
    gear_table = {char: int(gear_hashes(to_code_points(char))[0]) for char in set(text)}
    hashes = list(
        accumulate(
            map(gear_table.get, text), lambda acc, gear: (2 * acc + gear) % 2**16
        )
    )
    cut_points = [
        i + 1
        for i in range(radius + 16, len(text) - radius)
        if hashes[i] < min(hashes[i - radius : i] + hashes[i + 1 : i + radius + 1])
    ]
    return [text[start:end] for start, end in pairwise([0, *cut_points, len(text)])]


def test_query_removes_exactly_the_long_runs_of_duplicate_chunks(spark, tiny_dir):
    actual = {
        row["doc_id"]: row
        for row in collect_dicts(queries.deduplicated_passages(spark, tiny_dir))
    }
    seen = set()
    for doc_id, text in sql_rows(
        tiny_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        is_duplicate, expected = [], []
        for chunk in reference_chunks(text):
            is_duplicate += [chunk in seen] * len(chunk)
            seen.add(chunk)
        word_boundaries = {
            0,
            len(text),
            *(i + 1 for i, char in enumerate(text) if char.isspace()),
        }
        run_boundaries = accumulate(
            (len(list(run)) for _, run in groupby(is_duplicate)), initial=0
        )
        for start, end in pairwise(run_boundaries):
            if is_duplicate[start] and end - start >= 100:
                span_start = min(
                    word_boundaries.intersection(range(start, start + 32)),
                    default=start,
                )
                span_end = max(
                    word_boundaries.intersection(range(end - 31, end + 1)), default=end
                )
                expected.append({"start": span_start, "end": span_end})
        assert actual[doc_id]["removed"] == expected
