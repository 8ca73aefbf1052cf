"""Test the corpus pipeline end to end. The insult and email address are synthetic test data."""

from collections import defaultdict

import numpy as np

import corpus_pipeline
from shopdex.llm.queries import read_table
from shopdex.llm.tokens import load_encoder, tokenizer_path
from shopdex.sources.workspace import materialize
from tests.llm.support import random_text, sql_rows, table, with_conflicting_columns
from tests.support import assert_same_rows, collect_dicts, collect_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tiny_dir):
    ((item,),) = sql_rows(tiny_dir, "SELECT min(text) FROM benchmark")
    shared_prefix = random_text(100, seed=1)
    texts = {
        1: f"{shared_prefix} you stupid idiot",
        2: f"{shared_prefix} ends well",
        3: f"{shared_prefix} ends badly",
        4: f"{random_text(50, seed=2)} {item}",
        5: "write to jo@shop.example",
        6: None,
        7: "",
        8: random_text(60_000, seed=3),
        None: "no id",
    }
    rows = [(doc_id, text, None, "web", None) for doc_id, text in texts.items()]
    docs = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows + rows[4:5]))
    columns, ids = docs.columns, [*texts, 5]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, [[1], [3, 5], [4], []]):
        docs = materialize(stage(spark, docs, tiny_dir))
        for doc_id in dropped_ids:
            ids.remove(doc_id)
        assert docs.columns == columns
        assert_same_rows(collect_tuples(docs.select("doc_id")), zip(ids))
    assert collect_tuples(docs.where("doc_id = 5").select("n_chars")) == [(16,)]

    encoder = load_encoder(tokenizer_path())
    pieces = corpus_pipeline.pack(spark, docs, tiny_dir)
    ids = defaultdict(bytes)
    for piece in collect_dicts(pieces.orderBy("start")):
        ids[piece["doc_id"]] += piece["ids"]
    decoded = {
        key: encoder.decode(np.frombuffer(token_bytes, "<u4")[:-1])
        for key, token_bytes in ids.items()
    }
    assert decoded == {
        2: texts[2],
        5: "write to [EMAIL]",
        6: "",
        7: "",
        8: texts[8],
        None: "no id",
    }


def test_packs_most_sample_documents(spark, tiny_dir):
    total = read_table(spark, tiny_dir, "documents").count()
    assert (
        0.6 * total
        < corpus_pipeline.run(spark, tiny_dir).where("start = 0").count()
        < total
    )


def test_empty_tables(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, tiny_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
