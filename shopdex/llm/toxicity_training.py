"""Train a toxicity lexicon, in any language, from texts labelled toxic or clean."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.llm.frames import bounded_sample, flat_map_texts, apply_text_udf
from shopdex.llm.lexicon import STEM_WILDCARD, load_lexicon
from shopdex.llm.optimize import minimize
from shopdex.llm.text import Spans, TextBatch, mix64
from shopdex.llm.toxicity import (
    EDIT_WEIGHTS,
    ToxicityModel,
    features,
    is_quoted,
    toxicity,
    split_words,
)
from shopdex.sources.workspace import materialize, materialize_measured, scratch_scope

_STEM_LENGTHS = range(4, 9)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    initial_model: ToxicityModel = ToxicityModel(),
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train ``initial_model`` on a hash-based sample of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). All words and stems significantly associated
    with toxic texts are added to the lexicon. Each term is then weighted by the labels of the texts
    it matches, and the score is calibrated with logistic regression.

    Null ids, labels and texts are ignored, a document with conflicting labels is treated as toxic,
    and identical examples are deduplicated. Returns ``initial_model`` if either class has no words.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = F.broadcast(bounded_sample(deduped_labels, max_examples, "doc_id"))
    labelled_docs = (
        docs.select("doc_id", "text").dropna().join(sampled_labels, "doc_id")
    )
    with scratch_scope(docs.sparkSession):
        examples = materialize(labelled_docs.select("text", "toxic").distinct())
        vocabulary, metrics = materialize_measured(
            _count_words(examples),
            size=F.count("*"),
            toxic=F.sum("toxic"),
            clean=F.sum("clean"),
        )
        if not metrics["toxic"] or not metrics["clean"]:
            return initial_model
        base_rate = metrics["toxic"] / (metrics["toxic"] + metrics["clean"])
        learned_terms = _select_significant_terms(
            vocabulary, base_rate, metrics["size"]
        )
        priors = initial_model.weights | {
            t: EDIT_WEIGHTS for t in learned_terms if t not in initial_model.weights
        }
        model = _fit_term_weights(
            replace(initial_model, weights=priors), vocabulary, base_rate
        )
        return _calibrate_model(model, examples)


def _count_words(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts that contain each ``word`` outside of quotes.

    Texts in which the word's first occurrence has the same neighbouring words are counted once,
    since they are likely near-duplicates.
    """

    def extract_first_occurrences(batch: pa.RecordBatch, texts: TextBatch) -> list:
        words = split_words(texts)
        hashes = words.hashes(texts.letters)
        word_indices = np.flatnonzero(~is_quoted(texts, words, np.arange(len(words))))
        word_indices = word_indices[
            np.unique(
                hashes[word_indices] + words.owners[word_indices].view(np.uint64),
                return_index=True,
            )[1]
        ]
        text_indices = words.owners[word_indices]
        prev_hashes = hashes[np.maximum(word_indices - 1, words.bounds[text_indices])]
        next_hashes = hashes[
            np.minimum(word_indices + 1, words.bounds[text_indices + 1] - 1)
        ]
        lowercased = (
            np.where(texts.letters, texts.letters, texts.points)
            .tobytes()
            .decode("utf-32-le")
        )
        word_strings = [
            lowercased[a:b]
            for a, b in zip(
                words.starts[word_indices].tolist(), words.ends[word_indices].tolist()
            )
        ]
        return [
            word_strings,
            (mix64(prev_hashes) + next_hashes).astype(np.int32),
            batch["toxic"].take(text_indices),
        ]

    occurrences = flat_map_texts(
        examples,
        extract_first_occurrences,
        "word string, neighbours int, toxic boolean",
    ).distinct()
    is_toxic = F.col("toxic")
    return occurrences.groupBy("word").agg(
        F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean")
    )


def _count_terms(vocabulary: DataFrame) -> DataFrame:
    """Count occurrences of each word, and of each stem with multiple continuations in toxic texts.

    Any other stem would overgeneralize: "pathetic" is no evidence that "path" is toxic.
    """
    word = F.col("word")

    def build_stem(length: int) -> Column:
        term = F.concat(F.substring(word, 1, length), F.lit(STEM_WILDCARD)).alias(
            "term"
        )
        branch = (
            word if length == _STEM_LENGTHS[-1] else F.substring(word, 1, length + 1)
        )
        return F.when(F.length(word) >= length, F.struct(term, branch.alias("branch")))

    count_exprs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    toxic_branch = F.when(F.col("toxic") > 0, F.col("branch"))
    alphabetic_words = vocabulary.where(word.rlike(r"^[\p{L}\p{M}]{3,40}$"))
    stem_counts = (
        alphabetic_words.select(
            "*", F.inline(F.array_compact(F.array(*map(build_stem, _STEM_LENGTHS))))
        )
        .groupBy("term")
        .agg(*count_exprs, (F.min(toxic_branch) != F.max(toxic_branch)).alias("forks"))
    )
    word_counts = alphabetic_words.withColumnRenamed("word", "term")
    return word_counts.unionByName(stem_counts.where("forks").drop("forks"))


def _select_significant_terms(
    vocabulary: DataFrame, base_rate: float, vocab_size: int
) -> list[str]:
    """Return words and stems with a significantly high toxic rate, corrected for multiple tests."""
    term_counts = _count_terms(vocabulary)
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_rate = toxic / (toxic + clean)
    # Log-likelihood ratio against the base rate; exp(-llr) is an upper bound on the p-value.
    llr = toxic * F.log(toxic_rate / base_rate) + F.coalesce(
        clean * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    significant_terms = term_counts.where(
        (toxic_rate > _neutral_toxic_rate(base_rate)) & (llr > math.log(vocab_size))
    )
    return [row.term for row in significant_terms.orderBy(llr.desc(), "term").collect()]


def _neutral_toxic_rate(base_rate: float) -> float:
    """Return the toxic rate at which half of a word's occurrences are explained by chance."""
    return (1 + base_rate) / 2


def _fit_term_weights(
    model: ToxicityModel, vocabulary: DataFrame, base_rate: float
) -> ToxicityModel:
    """Allowlist matched words that are common in clean texts, and fit term weights on the rest."""
    terms = tuple(model.weights)

    def match_lexicon(texts: TextBatch) -> list[tuple]:
        full_spans = Spans(
            texts.bounds[:-1], texts.bounds[1:] - 1, np.arange(len(texts) + 1)
        )
        return list(zip(*load_lexicon(terms).match(texts.letters, full_spans)))

    matched_df = vocabulary.withColumn(
        "match", apply_text_udf(match_lexicon, "term int, edits int", "word")
    )
    matched_df = materialize(matched_df.where("match.term >= 0"))
    is_benign = F.expr("clean > greatest(toxic, 1)")
    benign_words = [row.word for row in matched_df.where(is_benign).collect()]
    remaining_df = matched_df.where(~is_benign)

    weights = {term: list(edit_weights) for term, edit_weights in model.weights.items()}
    neutral_rate = _neutral_toxic_rate(base_rate)
    for (term_id, edits), toxic, clean in (
        remaining_df.groupBy("match").sum("toxic", "clean").collect()
    ):
        # Smooth the estimate by treating the prior weight as one extra observation.
        observed = (toxic - neutral_rate * (toxic + clean)) / (1 - neutral_rate)
        term_weights = weights[terms[term_id]]
        term_weights[edits] = max(
            0.0, (term_weights[edits] + observed) / (1 + toxic + clean)
        )
    return replace(
        model,
        weights={term: tuple(edit_weights) for term, edit_weights in weights.items()},
        everyday=tuple(sorted({*model.everyday, *benign_words})),
    )


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the logistic coefficients with a unit Gaussian prior centred on their current values."""
    scored_df = examples.select("toxic", toxicity("text", model).alias("found"))
    table = scored_df.select("toxic", "found.evidence", "found.n_words").toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    is_toxic, evidence, word_counts = (column.to_numpy() for column in table.columns)
    feature_matrix = features(evidence, word_counts)
    prior_mean = np.array(model.coefficients)

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = feature_matrix @ coefficients
        delta = coefficients - prior_mean
        residuals = np.exp(-np.logaddexp(0, -logits)) - is_toxic
        loss = np.sum(np.logaddexp(0, logits) - is_toxic * logits)
        return loss + delta @ delta / 2, residuals @ feature_matrix + delta

    return replace(model, coefficients=tuple(minimize(objective, prior_mean).tolist()))
