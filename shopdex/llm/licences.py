"""Paragraph-level detection of licence notices.

A logistic regression over word unigrams and bigrams classifies each paragraph as a licence family
or ``unknown``. The temperature and the ``unknown`` bias are calibrated on a holdout set. A
prediction is confirmed if the paragraph contains most of one of that family's templates.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.functions import ColumnOrName
from shopdex.llm import licence_examples
from shopdex.llm.frames import bounded_sample, apply_text_udf
from shopdex.llm.licence_examples import FAMILIES, PROPRIETARY_FAMILY, UNKNOWN_FAMILY
from shopdex.llm.optimize import log_softmax, minimize, sum_rows_by
from shopdex.llm.text import TextBatch, to_code_points, mix64, bounds_to_group_ids

NOTICES_SCHEMA = (
    "array<struct<family: string, start: long, end: long, probability: double, "
    "similarity: double, confirmed: boolean>>"
)

_L2_PENALTY = 0.05
_HOLDOUT_FRACTION = 0.2
# An n-gram is a feature if it occurs in a template, or at least this many times in the examples.
_MIN_FEATURE_COUNT = 3

# Tokens that start a negation ("t" is the end of "isn't"), and a pattern for the negated clause.
_NEGATION_WORDS = "not never no t"
_NEGATION_PATTERN = re.compile(
    r"(?i)(?:not|never|no\s+longer|(?<=n['’])t)\s+(?:(?!only|just)\w+\s+){0,2}?"
    r"(?:under\b|(?:covered|governed)\s+by|subject\s+to|in\s+the\s+public\s+domain)"
    r"(?:(?![.;!?]\s|\n\n|\b(?:but|and|it)\b).){0,200}",
    re.DOTALL,
)


class _Paragraphs:
    """Paragraph boundaries (as word offsets) and per-paragraph n-grams for a batch of texts.

    A line is treated as wrapped, and joined to the next, if it ends in a letter, digit, comma or
    semicolon and the next line is not blank. With ``whole``, each text is a single paragraph.

    Words in a clause that negates a licence are rehashed so that they yield distinct features.
    """

    def __init__(self, texts: TextBatch, whole: bool = False):
        self.words = words = texts.words()
        self.bounds = words.bounds
        if not whole:
            line_ends = texts.line_ends()
            last_char_idx = line_ends - 1 - (texts.points[line_ends - 1] == ord("\r"))
            is_wrapped = np.isin(texts.points[last_char_idx], to_code_points(",;"))
            is_wrapped |= texts.letters[last_char_idx] != 0
            self.bounds = np.union1d(
                words.bounds, words.starts.searchsorted(line_ends[~is_wrapped])
            )
        hashes = words.hashes(texts.letters)
        paragraph_ids = bounds_to_group_ids(self.bounds)
        for start in np.flatnonzero(np.isin(hashes, _negation_hashes())):
            if negation := _NEGATION_PATTERN.match(texts.joined, words.starts[start]):
                end = min(
                    words.starts.searchsorted(negation.end()),
                    self.bounds[paragraph_ids[start] + 1],
                )
                hashes[start:end] = mix64(hashes[start:end])
        is_bigram = paragraph_ids[1:] == paragraph_ids[:-1]
        self.ngrams = np.append(hashes, (mix64(hashes[:-1]) + hashes[1:])[is_bigram])
        self.owners = np.append(paragraph_ids, paragraph_ids[1:][is_bigram])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def features(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return COO indices of the binary paragraph-by-n-gram matrix, in row-major order."""
        columns = pd.Index(vocabulary).get_indexer(self.ngrams)
        n_features = max(1, len(vocabulary))
        flat_indices = np.sort(
            self.owners[columns >= 0] * n_features + columns[columns >= 0]
        )
        return np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], n_features
        )


@dataclass(frozen=True)
class LicenceModel:
    """Licence family classifier, where class 0 is ``unknown``.

    ``templates`` maps each class to the normalized n-gram weights of each of its templates.
    """

    families: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    templates: dict[int, list[dict[int, float]]]
    least_similarity: float = 0.6

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, str]], templates: Mapping[str, Sequence[str]]
    ) -> "LicenceModel":
        """Fit a model from (paragraph, family) pairs and each family's templates."""
        families = list(
            dict.fromkeys([UNKNOWN_FAMILY, *templates, *sorted(f for _, f in examples)])
        )
        labels = np.array([families.index(family) for _, family in examples], np.int64)
        paragraphs = _Paragraphs(TextBatch([text for text, _ in examples]), whole=True)
        template_paragraphs = _Paragraphs(
            TextBatch([t for texts in templates.values() for t in texts]), whole=True
        )
        ngrams, counts = np.unique(paragraphs.ngrams, return_counts=True)
        vocabulary = np.union1d(
            ngrams[counts >= _MIN_FEATURE_COUNT], template_paragraphs.ngrams
        )

        rows, columns = paragraphs.features(vocabulary)
        is_held_out = np.random.default_rng(0).random(len(labels)) < _HOLDOUT_FRACTION
        targets = np.eye(len(families))[labels]
        weights, biases = _fit_logistic_regression(
            rows, columns, targets * ~is_held_out[:, None], len(vocabulary)
        )
        logits = sum_rows_by(rows, weights[columns], len(labels)) + biases
        scale, shift = _fit_calibration(logits[is_held_out], targets[is_held_out])
        template_labels = np.repeat(
            [families.index(f) for f in templates], [*map(len, templates.values())]
        )
        template_weights = _compute_template_weights(
            *template_paragraphs.features(vocabulary), template_labels
        )
        return cls(
            families,
            vocabulary,
            scale * weights,
            scale * biases + shift,
            template_weights,
        )

    def probabilities(self, paragraphs: Sequence[str]) -> np.ndarray:
        """Return the probability of each family for each paragraph."""
        features = _Paragraphs(TextBatch(paragraphs), whole=True).features(
            self.vocabulary
        )
        return self._probabilities(*features, len(paragraphs))

    def scan(self, texts: TextBatch) -> list[list[tuple]]:
        paragraphs = _Paragraphs(texts)
        rows, columns = paragraphs.features(self.vocabulary)
        probabilities = self._probabilities(rows, columns, len(paragraphs))
        words = paragraphs.words
        predicted = probabilities.argmax(axis=1)
        notices: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(predicted):
            label, (start, end) = predicted[row], paragraphs.bounds[row : row + 2]
            ngram_ids = set(columns[slice(*rows.searchsorted([row, row + 1]))].tolist())
            similarities = (
                _template_similarity(template, ngram_ids)
                for template in self.templates.get(label, [])
            )
            similarity = max(similarities, default=0.0)
            text_idx = words.owners[start]
            span = (
                np.array([words.starts[start], words.ends[end - 1]])
                - texts.bounds[text_idx]
            )
            scores = (
                probabilities[row, label],
                similarity,
                similarity >= self.least_similarity,
            )
            notices[text_idx].append((self.families[label], *span, *scores))
        return notices

    def _probabilities(
        self, rows: np.ndarray, columns: np.ndarray, n_rows: int
    ) -> np.ndarray:
        return np.exp(
            log_softmax(sum_rows_by(rows, self.weights[columns], n_rows) + self.biases)
        )


@cache
def default_model() -> LicenceModel:
    """Return the model for the built-in families, trained on English notices."""
    return LicenceModel.fit(
        licence_examples.generate_labelled_paragraphs(), licence_examples.templates()
    )


def train_licence_model(
    labelled_df: DataFrame,
    templates: Mapping[str, Sequence[str]],
    max_examples: int = 20_000,
) -> LicenceModel:
    """Train a model on at most ``max_examples`` rows of paragraph ``text`` and ``family``.

    Rows are sampled by hash. Null texts are dropped, and a null family is treated as unknown.
    """
    train_df = (
        labelled_df.select("text", "family")
        .dropna(subset="text")
        .fillna(UNKNOWN_FAMILY)
    )
    return LicenceModel.fit(
        bounded_sample(train_df, max_examples, *train_df.columns).collect(), templates
    )


def find_licence_notices(
    text: ColumnOrName, model: LicenceModel | None = None
) -> Column:
    """Return an array of the paragraphs classified as licence notices, in text order.

    Each notice has its ``family``, code point offsets (end exclusive), the classifier's
    ``probability``, its ``similarity`` to the nearest template, and a ``confirmed`` flag set when
    that similarity meets the threshold. A null or empty text has no notices.
    """
    return apply_text_udf((model or default_model()).scan, NOTICES_SCHEMA, text)


def scan_licences(docs: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """Add the ``notices`` in each row's ``text``, the effective ``licence`` and its ``terms``.

    The most restrictive confirmed family applies, and custom families rank as most restrictive.
    Proprietary notices rank lowest, since open licences often start with "All rights reserved".
    ``licence`` and ``terms`` are ``unknown`` if no notice is confirmed (including null or empty
    text), or if the licence is permissive but the text has an unconfirmed stricter notice.

    Rows are processed independently and are never truncated or dropped; empty input gives empty
    output. Input columns are preserved unless an added column has the same name.
    """
    ranking = F.lit(
        [
            PROPRIETARY_FAMILY,
            *(family for family in FAMILIES if family != PROPRIETARY_FAMILY),
        ]
    )

    def rank_notice(notice: Column) -> Column:
        rank = F.array_position(ranking, notice.family)
        return F.when(
            notice.confirmed, F.struct(rank == 0, rank, notice.family.alias("family"))
        )

    terms_by_family = F.map_from_arrays(
        F.lit(list(FAMILIES)), F.lit([f.terms for f in FAMILIES.values()])
    )
    permissive = [
        name for name, family in FAMILIES.items() if family.terms == "permissive"
    ]
    has_stricter = F.exists(
        "notices", lambda notice: ~notice.family.isin(PROPRIETARY_FAMILY, *permissive)
    )
    strictest = F.array_max(F.transform("notices", rank_notice)).family
    effective_licence = F.when(~(strictest.isin(permissive) & has_stricter), strictest)
    return (
        docs.withColumn("notices", find_licence_notices("text", model))
        .withColumn("licence", F.coalesce(effective_licence, F.lit(UNKNOWN_FAMILY)))
        .withColumn(
            "terms",
            F.coalesce(
                F.try_element_at(terms_by_family, F.col("licence")),
                F.lit(UNKNOWN_FAMILY),
            ),
        )
    )


@cache
def _negation_hashes() -> np.ndarray:
    texts = TextBatch([_NEGATION_WORDS])
    return texts.words().hashes(texts.letters)


def _fit_logistic_regression(
    rows: np.ndarray, columns: np.ndarray, targets: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit multinomial logistic regression weights and biases, ignoring all-zero target rows."""
    sample_mask = targets.sum(axis=1, keepdims=True)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = log_softmax(
            sum_rows_by(rows, parameters[columns], len(targets)) + parameters[-1]
        )
        errors = np.exp(log_probs) * sample_mask - targets
        gradient = np.vstack(
            [sum_rows_by(columns, errors[rows], n_features), errors.sum(axis=0)]
        )
        penalty = _L2_PENALTY * np.vdot(parameters, parameters) / 2
        return (
            penalty - np.vdot(targets, log_probs),
            gradient + _L2_PENALTY * parameters,
        )

    fitted = minimize(objective, np.zeros((n_features + 1, targets.shape[1])))
    return fitted[:-1], fitted[-1]


def _fit_calibration(
    logits: np.ndarray, targets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the logit scale (inverse temperature) and ``unknown`` bias shift on held-out examples."""
    unknown_mask = np.eye(logits.shape[1])[0]
    initial_params = np.array([1.0, 0.0])

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = log_softmax(parameters[0] * logits + parameters[1] * unknown_mask)
        errors = np.exp(log_probs) - targets
        delta = parameters - initial_params
        gradient = np.array([np.vdot(errors, logits), errors[:, 0].sum()])
        return delta @ delta / 2 - np.vdot(targets, log_probs), gradient + delta

    scale, shift = minimize(objective, initial_params)
    return scale, shift * unknown_mask


def _template_similarity(template: dict[int, float], ngrams: set[int]) -> float:
    """Return the lower of the template's unweighted and weighted containment in ``ngrams``."""
    shared = template.keys() & ngrams
    return min(
        len(shared) / max(1, len(template)), sum(template[ngram] for ngram in shared)
    )


def _compute_template_weights(
    rows: np.ndarray, columns: np.ndarray, labels: np.ndarray
) -> dict[int, list[dict[int, float]]]:
    """Weight n-grams by inverse squared family frequency, so boilerplate cannot confirm a match."""
    family_ngrams = np.unique(np.stack([columns, labels[rows]]), axis=1)[0]
    weights = 1 / np.bincount(family_ngrams)[columns] ** 2
    template_weights: dict[int, list[dict[int, float]]] = {}
    for row, label in enumerate(labels.tolist()):
        mask = rows == row
        template = zip(
            columns[mask].tolist(), (weights[mask] / weights[mask].sum()).tolist()
        )
        template_weights.setdefault(label, []).append(dict(template))
    return template_weights
