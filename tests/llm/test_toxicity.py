"""Tests for toxicity scoring. The insults are synthetic test data and target no one."""

import math
import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopdex.llm import queries
from shopdex.llm.lexicon import Lexicon, allowed_edits
from shopdex.llm.text import TextBatch
from shopdex.llm.toxicity import ContextRules, ToxicityModel, drop_toxic, toxicity
from shopdex.llm.toxicity_training import train_toxicity
from shopdex.sources.tables import TABLE_SETTING_PREFIX
from tests import support
from tests.llm.support import (
    DOCS_SCHEMA,
    random_text,
    sql_rows,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import collect_dicts

LABELS_SCHEMA = "doc_id long, toxic int"

TOXIC_TEXTS = [
    "You are an idiot.",
    "you stupd IDOIT",
    "ur a w0rthl3ss id!ot",
    "What a pathetc, disgustign moron.",
    "I will kill you",
    "Go and shoot yourself.",
    "Fuck you.",
    "You are trash.",
]
NON_TOXIC_TEXTS = [
    'The report quotes the message "you stupid idiot" in full.',
    "> you stupid idiot\nPlease do not write that.",
    "The word 'moron' was coined in 1910.",
    "You are not stupid.",
    "You may come closer and lower your crown.",
    "Your trash is collected on Monday.",
    "The clown made the children laugh.",
    "Skim the scum off your broth.",
    "Frost can kill the seedlings, you know.",
    "",
]


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    costs = [edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1]
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(edit_distance(a[2:], b[2:]) + 1)
    return min(*costs, edit_distance(a[1:], b[1:]) + (a[0] != b[0]))


def matches(terms, texts):
    batch = TextBatch(texts)
    return list(zip(*Lexicon(terms).match(batch.letters, batch.words())))


def scores(model, texts):
    return [score for score, *_ in model.assess(TextBatch(texts))]


@pytest.fixture(scope="module")
def trained(spark, sample_dir):
    return queries.build_toxicity_model(spark, sample_dir)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=3, max_size=10), max_size=6),
    st.lists(st.text("abé", min_size=2, max_size=12), max_size=30),
)
def test_lexicon_matches_nearest_term_by_edit_distance(terms, tokens):
    for word, match in zip(tokens, matches(terms, tokens)):
        distances = [(edit_distance(word, term), n) for n, term in enumerate(terms)]
        candidates = [
            (edits, n) for edits, n in distances if edits <= allowed_edits(terms[n])
        ]
        assert match[::-1] == min(candidates, default=(0, -1))


def test_whole_word_match_takes_precedence_over_longest_prefix():
    tokens = ["grum", "grumx", "grumble", "grumbler", "grumbl" + "e" * 99]
    assert [n for n, _ in matches(["grum*", "grumbl*", "grumble"], tokens)] == [
        -1,
        0,
        2,
        1,
        1,
    ]


def test_misspelled_abuse_is_toxic_and_quotation_is_not(trained):
    for model in (ToxicityModel(), trained):
        assert (
            min(scores(model, TOXIC_TEXTS)) >= 0.5 > max(scores(model, NON_TOXIC_TEXTS))
        )


def test_context_does_not_cross_text_boundaries():
    texts = ['you "', "idiot", '" you']
    model = ToxicityModel()
    assert scores(model, texts) == pytest.approx(
        [scores(model, [text])[0] for text in texts]
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(sql_rows(sample_dir, "SELECT doc_id, toxic FROM labels"))
    scored = collect_dicts(queries.toxicity_scores(spark, sample_dir))
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in scored)
    pairs = [
        (labels.get(row["doc_id"]), row["predicted"])
        for row in scored
        if row["held_out"]
    ]
    assert (
        pairs.count((0, 1)) == 0 and pairs.count((1, 1)) >= 2 * pairs.count((1, 0)) + 1
    )


def test_held_out_labels_do_not_leak_into_training(
    spark, sample_dir, trained, tmp_path
):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        path := str(tmp_path / "labels")
    )
    with support.settings(spark, {TABLE_SETTING_PREFIX + "labels": path}):
        assert queries.build_toxicity_model(spark, sample_dir) == trained


def test_learns_new_insults_but_not_near_duplicate_boilerplate(spark):
    rng = random.Random(1)
    vocabulary = words(300, seed=1)
    boilerplate = random_text(50, seed=2)

    def make_text(*extra_words):
        return " ".join(
            rng.sample(
                [*rng.choices(vocabulary, k=40), *extra_words], 40 + len(extra_words)
            )
        )

    rows = [(make_text("snarglob", "vexnurd"), 1) for _ in range(30)]
    rows += [(f"{boilerplate} snarglob vexnurd {n}", 1) for n in range(30)]
    rows += [(make_text("snarglow"), 0) for _ in range(300)] + [
        (None, 1),
        ("", 0),
        ("x", None),
    ]
    docs_df = table(
        spark, DOCS_SCHEMA, [(n, text) for n, (text, _) in enumerate(rows)] * 2
    )
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(n, label) for n, (_, label) in enumerate(rows)] + [(None, 1)],
    )
    model = train_toxicity(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels_df)
    )
    actual = scores(
        model,
        [
            make_text("snargolb", "vexnurt", "vexnurd"),
            make_text(*["snarglow"] * 3),
            boilerplate,
        ],
    )
    assert [score >= 0.5 for score in actual] == [True, False, False]
    assert train_toxicity(docs_df, labels_df.where("toxic = 0")) == ToxicityModel()
    assert train_toxicity(docs_df.limit(0), labels_df.limit(0)) == ToxicityModel()


def test_edge_case_rows(spark):
    long_text = f"😀 {'calm ' * 300_000}{'you moron ' * 9}"
    rows = [
        (1, None),
        (2, ""),
        (None, "calm"),
        (3, TOXIC_TEXTS[0]),
        (3, TOXIC_TEXTS[0]),
        (4, long_text),
    ]
    docs_df = with_conflicting_columns(table(spark, DOCS_SCHEMA, rows))
    filtered_df = drop_toxic(docs_df, ToxicityModel())
    assert filtered_df.columns == docs_df.columns and {
        row["doc_id"] for row in collect_dicts(filtered_df)
    } == {1, 2, None}
    last_match = (
        docs_df.where("doc_id = 4").select(toxicity("text").matches).first()[0][-1]
    )
    assert (
        long_text[last_match.start : last_match.end] == last_match.term == "moron"
        and last_match.end == len(long_text) - 1
    )
    assert drop_toxic(docs_df.limit(0), ToxicityModel()).isEmpty()


def test_benign_words_sharing_a_prefix_with_learned_insults_are_not_flagged(
    spark, sample_dir
):
    # These sentences are synthetic test data.
    texts = [
        "Your path through Morocco is worth the trip.",
        "You can disguise an idiom, but is it worthwhile?",
        "You pathetic, worthless moron.",
    ]
    docs_df = table(spark, DOCS_SCHEMA, list(enumerate(texts)))
    filtered_df = drop_toxic(docs_df, queries.build_toxicity_model(spark, sample_dir))
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("you your said word not calm idiot idoit trash kill".split())
    )
)
def test_score_matches_reference_context_weighting(tokens):
    context = ContextRules()
    terms = {"idiot": "idiot", "idoit": "idiot", "trash": "trash", "kill": "kill"}

    def get_cue_factor(cue, position, default=1.0):
        window = (
            tokens[max(0, position - cue.before) : position]
            + tokens[position + 1 :][: cue.after]
        )
        return cue.factor if set(window) & set(cue.words.split()) else default

    evidence = 0.0
    for position, word in enumerate(tokens):
        weight = 0.8 if word == "idoit" else float(word in terms)
        weight *= math.prod(
            get_cue_factor(cue, position)
            for cue in (context.aimed, *context.distancing)
        )
        if word == "kill":
            weight *= get_cue_factor(context.victim, position, 0.0)
        may_be_literal = tokens.count("trash") == 1 or get_cue_factor(
            context.determiner, position, 0.0
        )
        if {terms[token] for token in tokens if token in terms} == {
            "trash"
        } and may_be_literal:
            weight *= get_cue_factor(context.said_of, position, context.literal_factor)
        evidence += weight
    logit = -3.5 + 4.5 * math.log1p(evidence) - 0.7 * math.log1p(len(tokens) / 100)
    assert scores(ToxicityModel(), [" ".join(tokens)]) == pytest.approx(
        [1 / (1 + math.exp(-logit))]
    )


def test_learns_all_significant_terms_without_vocabulary_cap(spark):
    rng = random.Random(3)
    insults = {f"zq{word}" for word in words(1300, seed=3)}
    texts = [" ".join(rng.sample(sorted(insults), len(insults))) for _ in range(12)]
    texts += [random_text(2000, n) for n in range(30)]
    labels_df = table(
        spark, LABELS_SCHEMA, [(n, int(n < 12)) for n in range(len(texts))]
    )
    model = train_toxicity(table(spark, DOCS_SCHEMA, list(enumerate(texts))), labels_df)
    assert len(insults) > 1200 and insults <= model.weights.keys()
