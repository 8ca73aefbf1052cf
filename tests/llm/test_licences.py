"""Test licence detection. All notices and copyright holders are fictional."""

import re
from itertools import pairwise

import numpy as np

from shopdex.llm import queries
from shopdex.llm.licence_examples import generate_labelled_paragraphs
from shopdex.llm.licences import default_model, scan_licences, train_licence_model
from shopdex.llm.text import TextBatch, mix64
from tests.llm.support import (
    keeps_clashing_columns,
    random_text,
    sql_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples

SAMPLE_NOTICES = {
    "All rights reserved.": "proprietary",
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
}


def test_model_is_accurate_and_calibrated_on_held_out_paragraphs():
    model, (texts, families) = default_model(), zip(
        *generate_labelled_paragraphs(80, seed=99)
    )
    probabilities = model.probabilities(texts)
    is_correct = np.array(model.families)[probabilities.argmax(axis=1)] == families
    assert is_correct.mean() > 0.96
    assert abs(probabilities.max(axis=1).mean() - is_correct.mean()) < 0.02
    assert (
        abs(probabilities[:, 0].mean() - families.count("unknown") / len(families))
        < 0.02
    )


def test_unseen_notices_and_edge_cases(spark):
    wrapped_notice = (
        "# Copyright 2019 Example.\n# All rights reserved.\n\n# Redistribution and use in source"
        "\n# and binary forms, with or without modification,\n# are permitted provided that the\n"
        "# following conditions are met:"
    )
    long_text = f"😀 {random_text(100_000, 1)}.\nOur code is distributed under the Apache Licence 2.0\n\nBye"
    expected = [
        (
            "The library is made available under the terms of the MIT licence.",
            "mit",
            "permissive",
        ),
        ("These photos are licensed under CC BY-SA 3.0", "cc-by-sa", "copyleft"),
        (
            "Licensed under the GNU Lesser General Public License v2.1.",
            "lgpl",
            "copyleft",
        ),
        (
            "Released under the MIT License.\r\nLicensed under CC BY-NC.",
            "cc-by-nc",
            "restricted",
        ),
        ("(c) 2021 Example Ltd. ALL RIGHTS RESERVED", "proprietary", "restricted"),
        (wrapped_notice, "bsd", "permissive"),
        (long_text, "apache", "permissive"),
    ]
    unknown = [
        None,
        None,
        "",
        "...",
        "This work is licensed under the Fernwood Community License.",
    ]
    unknown += ["He teaches at MIT and runs an Apache server for the general public."]
    expected += [(text, "unknown", "unknown") for text in unknown]
    docs = table(spark, "text string, licence long", [(row[0], 1) for row in expected])
    actual = collect_dicts(scan_licences(with_conflicting_columns(docs)))
    assert_same_rows(
        [(row["text"], row["licence"], row["terms"]) for row in actual], expected
    )
    assert all(map(keeps_clashing_columns, actual))
    (notice,) = [
        notice
        for row in actual
        if row["text"] == long_text
        for notice in row["notices"]
    ]
    assert long_text[notice["start"] : notice["end"]] == long_text.splitlines()[1]
    assert scan_licences(docs.limit(0)).isEmpty()


def test_learns_new_licence_family_from_labelled_table(spark):
    notice = "shared under the Fernwood terms"
    rows = [(f"{random_text(3, n)} {notice}", "fernwood") for n in range(30)]
    rows += [(random_text(8, n), None) for n in range(60)] + [
        (None, "fernwood"),
        ("", "unknown"),
    ]
    labelled_df = table(spark, "text string, family string", rows)
    model = train_licence_model(labelled_df, {"fernwood": [notice]})
    docs = table(spark, "text string", [(f"All of it is {notice}.",)])
    scanned_df = scan_licences(docs, model)
    assert collect_tuples(scanned_df.select("licence", "terms")) == [
        ("fernwood", "unknown")
    ]
    untrained_model = train_licence_model(labelled_df.limit(0), {"fernwood": [notice]})
    assert collect_tuples(scan_licences(docs, untrained_model).select("licence")) == [
        ("unknown",)
    ]


def test_sample_documents(spark, sample_dir):
    expected = [
        (
            doc_id,
            next((f for line, f in SAMPLE_NOTICES.items() if line in text), "unknown"),
        )
        for doc_id, text in sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    ]
    actual_df = queries.document_licences(spark, sample_dir).select("doc_id", "licence")
    assert_same_rows(collect_tuples(actual_df), expected)


def test_negations_and_spdx_tags_are_not_misclassified_as_permissive(spark):
    mit = "Released under the MIT License.\n\n"
    tag = "SPDX-License-Identifier: "
    expected = {
        "This project is not licensed under the MIT License. All rights reserved.": "restricted",
        "The logo isn't covered by the Apache License, Version 2.0.": "unknown",
        "These scans are not in the public domain.": "unknown",
        f"{tag}GPL-2.0-only": "copyleft",
        f"// {tag}GPL-3.0": "copyleft",
        f"/* {tag}LGPL-2.1+ */": "copyleft",
        f"# {tag}BSD-2-Clause": "permissive",
        f"{mit}{tag}GPL-2.0-only": "copyleft",
        f"{mit}Some parts: GNU GPL": "unknown",
    }
    scanned_df = scan_licences(table(spark, "text string", list(zip(expected))))
    assert dict(collect_tuples(scanned_df.select("text", "terms"))) == expected


def test_probabilities_match_unigram_and_bigram_reference():
    model, (paragraphs, _) = default_model(), zip(
        *generate_labelled_paragraphs(5, seed=7)
    )
    weights = dict(zip(model.vocabulary.tolist(), model.weights))
    for paragraph, actual in zip(paragraphs, model.probabilities(paragraphs)):
        word_batch = TextBatch(re.findall(r"[^\W_]+", paragraph))
        if not {"not", "no", "never"} & set(word_batch.strings):
            hashes = word_batch.words().hashes(word_batch.letters)[:, None]
            ngrams = {
                int(ngram[0])
                for ngram in [*hashes, *(mix64(a) + b for a, b in pairwise(hashes))]
            }
            exp_logits = np.exp(
                model.biases + sum(weights.get(ngram, 0) for ngram in ngrams)
            )
            assert np.allclose(actual, exp_logits / exp_logits.sum())
