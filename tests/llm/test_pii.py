"""Test PII detection and redaction. All names, numbers, addresses and keys are fictional."""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopdex.llm import queries
from shopdex.llm.crf import PackedSequences, Crf, negative_log_likelihood
from shopdex.llm.pii import (
    SPANS_SCHEMA,
    default_tagger,
    personal_data,
    redact_pii,
    train_tagger,
)
from shopdex.llm.pii_examples import generate_labelled_examples
from shopdex.llm.pii_patterns import find_pattern_spans
from shopdex.llm.text import TextBatch
from tests.llm.support import (
    DOCS_SCHEMA,
    random_text,
    sql_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.-+ (a1é",
    "a@b.c",
    "1.2",
    "256",
    "0001",
    "4111111111111111",
    "0000000",
    "+1 201",
]


def reference_spans(text):
    def is_valid(kind, match):
        digits = [int(c) for c in reversed(match) if c in "0123456789"]
        luhn = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    return sorted(
        [(k, *m.span()) for k, m in matches if is_valid(k, m[0])], key=lambda s: s[1]
    )


@settings(deadline=None, database=None, max_examples=600)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_long_character_runs_are_scanned_in_linear_time():
    assert not find_pattern_spans(
        "a" * 10**6 + "@ " + "1" * 10**6 + ".1.1.1 +1" + " " * 10**6
    )


@pytest.mark.parametrize("stickiness", [0, 3, 1000])
@pytest.mark.parametrize("piece_tokens", [1, 2, 7, 64])
def test_chunked_decoding_matches_full_sequence_decoding(piece_tokens, stickiness):
    rng = np.random.default_rng(2)
    bounds = np.array([0, 0, 1, 8, 8, 72, 500])
    # Integer weights cause many ties, and high self-transition scores propagate a label across many chunks.
    weights, transitions = np.split(
        rng.integers(-2, 3, size=(24, 4)).astype(np.float32), [20]
    )
    model = Crf(weights, transitions + stickiness * np.eye(4, dtype=np.float32))
    features = rng.integers(20, size=(2, 500))
    expected = model.decode(features, bounds, piece_tokens=500)
    assert np.array_equal(model.decode(features, bounds, piece_tokens), expected)
    assert not len(model.decode(features[:, :0], bounds[:2], piece_tokens))


def test_decoding_long_sequence_takes_few_forward_steps(monkeypatch):
    rng = np.random.default_rng(3)
    calls = []
    original_forward = Crf._forward
    monkeypatch.setattr(
        Crf, "_forward", lambda *args: calls.append(1) or original_forward(*args)
    )
    model = Crf(*np.split(rng.normal(size=(24, 4)).astype(np.float32), [20]))
    model.decode(rng.integers(20, size=(2, 200_000)), np.array([0, 200_000]))
    assert len(calls) < 1000


def test_viterbi_likelihood_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 3, 4, 9, 12])
    parameters = rng.normal(size=(9, 3))
    features = rng.integers(6, size=(2, 12))
    labels = rng.integers(3, size=12)
    sequences = PackedSequences(bounds)
    model = Crf(*np.split(parameters, [6]))

    def score(start, path):
        emission_score = model.weights[
            features[:, start : start + len(path)], path
        ].sum()
        return emission_score + sum(model.transitions[step] for step in pairwise(path))

    def loss_and_gradient(params):
        packed_inputs = features[:, sequences.tokens], labels[sequences.tokens]
        return negative_log_likelihood(
            Crf(*np.split(params, [6])), *packed_inputs, sequences
        )

    expected_labels, expected_loss = [], 0
    for start, end in pairwise(bounds):
        path_scores = {
            path: score(start, path) for path in product(range(3), repeat=end - start)
        }
        expected_labels += max(path_scores, key=path_scores.get)
        expected_loss += (
            np.logaddexp.reduce(list(path_scores.values()))
            - path_scores[tuple(labels[start:end])]
        )
    assert model.decode(features, bounds).tolist() == expected_labels
    actual_loss, gradient = loss_and_gradient(parameters)
    assert actual_loss == pytest.approx(expected_loss)
    perturbation = 1e-6 * rng.normal(size=parameters.shape)
    loss_delta = loss_and_gradient(parameters + perturbation)[0] - actual_loss
    assert loss_delta == pytest.approx(np.vdot(gradient, perturbation), rel=1e-3)


def test_precision_and_recall_on_held_out_examples():
    examples = generate_labelled_examples(600, seed=99)
    tagged = default_tagger().tag(TextBatch([text for text, _ in examples]))
    predicted, expected = (
        {(n, span) for n, spans in enumerate(span_lists) for span in spans}
        for span_lists in (tagged, [spans for _, spans in examples])
    )
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))


def test_redaction_of_unseen_sentences_and_edge_cases(spark):
    long_text = random_text(40_000, seed=1)
    redactions = {
        "Yesterday Dr. Quillon phoned from (201) 555-0142.": (
            "Yesterday Dr. [NAME] phoned from [TELEPHONE]."
        ),
        "😀 Mail jo@shop.example or jo at shop dot com": "😀 Mail [EMAIL] or [MAILBOX]",
        "Sarah Miller moved to 48 Alder Road last year.": "[NAME] moved to [ADDRESS] last year.",
        "paid with 4111 1111 1111 1111 from 192.0.2.7": "paid with [CARD] from [IP]",
        "his number 078-05-1120 leaked": "his number [SSN] leaked",
        'set token = "9f86d081884c7d659a2feaa0c55ad015" first': 'set token = "[SECRET]" first',
        f"{long_text} +1 201 555 0142": f"{long_text} [PHONE]",
    }
    unchanged = [
        None,
        "",
        "...",
        "The General Public License, Version 3.0, dates from 2007-06-29.",
    ]
    rows = [*redactions.items(), *zip(unchanged, unchanged), (None, None)]
    docs = with_conflicting_columns(
        table(spark, "text string", [row[:1] for row in rows])
    )
    assert_same_rows(collect_tuples(docs.select("text", redact_pii("text"))), rows)
    assert collect_tuples(
        table(spark, DOCS_SCHEMA, [(None, None)]).select(personal_data("text"))
    ) == [([],)]
    assert table(spark, DOCS_SCHEMA, []).select(personal_data("text")).isEmpty()


def test_learns_new_entity_type_from_labelled_table(spark):
    lines = [
        f"{random_text(n % 3, n)} badge ZX-{n}00 {random_text(n % 4, -n)}"
        for n in range(10, 40)
    ]
    rows = [(line, [("badge", *re.search(r"ZX-\d+", line).span())]) for line in lines]
    rows += [(None, None), ("", None), ("plain words", [None, (None, 0, 5)])]
    labelled_df = table(spark, f"text string, spans {SPANS_SCHEMA}", rows)
    batch = TextBatch(["my badge ZX-7731 broke"])
    assert train_tagger(labelled_df).tag(batch) == [[("badge", 9, 16)]]
    assert train_tagger(labelled_df.limit(0)).tag(batch) == [[]]


def test_sample_documents(spark, sample_dir):
    texts = dict(sql_rows(sample_dir, "SELECT doc_id, text FROM documents"))
    actual = collect_dicts(queries.personal_data_spans(spark, sample_dir))
    assert len(actual) == len(texts)
    for row in actual:
        text, spans = texts[row["doc_id"]], row["spans"].split(",")
        base_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [span for span in spans if span in base_spans] == base_spans
        assert all(
            row[f"n_{kind}"] == ",".join(base_spans).count(kind) for kind in PATTERNS
        )
        for secret in re.finditer(r'(?i)(?<=token = ")\w{40}(?=")', text):
            assert f"secret:{secret.start()}:{secret.end()}" in spans
        assert re.search("[0-9@]", text) or not row["spans"]


def test_detects_unseen_names_and_ignores_other_capitalized_words():
    # These names are fictional.
    name_by_template = {
        "I spoke with {} yesterday": "Richard Hoffman",
        "Please contact {}": "Oluwaseun Adeyemi",
        "The parcel was left for {} this morning.": "Ingrid Solberg",
        "Our new nurse, {}, starts soon.": "Tomasz Wieczorek",
        "{} has signed the lease.": "Marguerite Okonkwo-Bell",
    }
    negatives = [
        "We stayed in San Remo.",
        "Read the Privacy Policy first.",
        "On Monday it rained.",
    ]
    texts = [
        template.format(name) for template, name in name_by_template.items()
    ] + negatives
    actual = [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in zip(texts, default_tagger().tag(TextBatch(texts)))
    ]
    assert actual == [[("name", name)] for name in name_by_template.values()] + [
        []
    ] * len(negatives)
