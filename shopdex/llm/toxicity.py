"""Lexicon-based toxicity scoring with fuzzy matching and context rules.

Each word that matches the lexicon adds evidence: its term's weight at that edit distance, times a
context multiplier from the surrounding words. A text's score increases with its evidence and
decreases with its length. ``toxicity_training`` extends the lexicon and fits all weights from
labelled texts.
"""

from collections import Counter
from dataclasses import dataclass, field
from functools import cache
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.functions import ColumnOrName
from shopdex.llm.frames import apply_text_udf
from shopdex.llm.lexicon import STEM_WILDCARD, load_lexicon
from shopdex.llm.text import Spans, TextBatch, lengths_to_bounds, to_code_points

# Common English insults, used as the seed lexicon before training.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jackass",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)
# Common English profanity. Matched exactly, because too many benign words are one edit away.
PROFANITY = (
    "bullshit",
    "cunt",
    "dickhead",
    "fuck",
    "fucker",
    "fucking",
    "motherfucker",
    "shit",
    "slut",
    "twat",
    "wanker",
    "whore",
)
# Verbs that count as threats when their object is the reader.
THREATS = ("kill", "lynch", "murder", "rape", "shoot", "stab", "strangle")
# Insults that also have a harmless literal meaning.
AMBIGUOUS_TERMS = (
    "clown",
    "disgusting",
    "dumb",
    "filth",
    "fool",
    "garbage",
    "loser",
    "pathetic",
    "pig",
    "rat",
    "scum",
    "trash",
    "worthless",
)
# Benign words within the allowed edit distance of an insult.
BENIGN_WORDS = (
    "apathetic",
    "batch",
    "birch",
    "blown",
    "boron",
    "botch",
    "brash",
    "bustard",
    "butch",
    "closer",
    "crash",
    "cretan",
    "crown",
    "digesting",
    "discussing",
    "disguising",
    "disputing",
    "ditch",
    "flown",
    "hitch",
    "idiom",
    "laser",
    "loner",
    "looser",
    "lose",
    "loses",
    "lover",
    "lower",
    "mormon",
    "pitch",
    "thrash",
    "witch",
    "wordless",
)
# Default match weights at edit distances 0, 1 and 2. Training may adjust them.
EDIT_WEIGHTS = (1.0, 0.8, 0.6)
_EXACT_MATCH_WEIGHTS = (1.0, 0.0, 0.0)

# Characters used to obfuscate a word, as in "id!ot". Each one counts as an edit.
_OBFUSCATION_CHARS = "*@$!"
_QUOTES = '"“”„«»'
_SINGLE_QUOTES = "'‘’`"

_RESULT_SCHEMA = (
    "score double, evidence double, n_words long, "
    "matches array<struct<term: string, start: long, end: long, edits: int, weight: double>>"
)


@dataclass(frozen=True)
class ContextCue:
    """Cue words that scale a match's weight by ``factor`` if any occurs in its context window.

    The window covers ``before`` words before the match and ``after`` words after it.
    """

    words: str
    before: int
    after: int
    factor: float


@dataclass(frozen=True)
class ContextRules:
    """Rules that distinguish targeted abuse from quotation, reported speech and negation.

    An ambiguous word is treated as literal if it is the text's only matched term and either occurs
    once or follows a ``determiner``, unless a ``said_of`` cue directs it at the reader. A threat
    verb counts only with a ``victim`` cue.
    """

    aimed: ContextCue = ContextCue(
        "you your youre yourself u ur", before=4, after=2, factor=2.0
    )
    distancing: tuple[ContextCue, ...] = (
        ContextCue(
            "called calling calls quoted said says shouted wrote",
            before=4,
            after=0,
            factor=0.4,
        ),
        ContextCue(
            "word words term terms slur insult insults", before=3, after=4, factor=0.3
        ),
        ContextCue("not never isn aren wasn", before=3, after=0, factor=0.3),
    )
    quoted_factor: float = 0.15
    said_of: ContextCue = ContextCue("you youre u ur", before=4, after=0, factor=1.0)
    determiner: ContextCue = ContextCue(
        "the my your his her its our their", before=1, after=0, factor=1.0
    )
    literal_factor: float = 0.1
    victim: ContextCue = ContextCue("you yourself u", before=0, after=1, factor=1.0)

    def scores(
        self,
        texts: TextBatch,
        words: Spans,
        hashes: np.ndarray,
        word_indices: np.ndarray,
        terms: list[str],
    ) -> np.ndarray:
        """Return the context multiplier of each indexed word. Windows never span two texts."""
        text_indices = words.owners[word_indices]
        text_starts = words.bounds[text_indices]
        text_ends = words.bounds[text_indices + 1]

        def cue_factor(cue: ContextCue, default: float = 1.0) -> np.ndarray:
            windows = word_indices[:, None] + np.r_[-cue.before : 0, 1 : cue.after + 1]
            in_same_text = (windows >= text_starts[:, None]) & (
                windows < text_ends[:, None]
            )
            is_cue = np.isin(hashes.take(windows, mode="clip"), word_hashes(cue.words))
            return np.where((in_same_text & is_cue).any(axis=1), cue.factor, default)

        factors = np.where(
            is_quoted(texts, words, word_indices),
            self.quoted_factor,
            cue_factor(self.aimed),
        )
        distinct_term_counts = Counter(i for i, _ in set(zip(text_indices, terms)))
        is_sole_ambiguous = [
            distinct_term_counts[i] == 1 and _is_ambiguous(t)
            for i, t in zip(text_indices, terms)
        ]
        has_literal_context = (np.bincount(text_indices)[text_indices] == 1) | (
            cue_factor(self.determiner, 0.0) > 0
        )
        is_literal = np.array(is_sole_ambiguous, bool) & has_literal_context
        factors *= np.where(
            is_literal, cue_factor(self.said_of, self.literal_factor), 1.0
        )
        factors *= np.where(
            [term in THREATS for term in terms], cue_factor(self.victim, 0.0), 1.0
        )
        return np.prod([factors, *map(cue_factor, self.distancing)], axis=0)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over weighted lexicon matches.

    ``weights`` maps each term to its weights by edit distance. ``everyday`` is an allowlist of words
    that never match. A text's log odds are the dot product of its ``features`` and ``coefficients``.
    """

    weights: dict[str, tuple[float, ...]] = field(
        default_factory=lambda: (
            dict.fromkeys(INSULTS, EDIT_WEIGHTS)
            | dict.fromkeys(PROFANITY, _EXACT_MATCH_WEIGHTS)
        )
    )
    everyday: tuple[str, ...] = BENIGN_WORDS
    coefficients: tuple[float, float, float] = (-3.5, 4.5, -0.7)
    context: ContextRules = ContextRules()

    def assess(self, texts: TextBatch) -> list[tuple]:
        # Threat verbs are excluded from training because most of their occurrences are harmless.
        term_weights = self.weights | dict.fromkeys(THREATS, _EXACT_MATCH_WEIGHTS)
        lexicon = load_lexicon(tuple(term_weights))
        words = split_words(texts)
        term_ids, edits = lexicon.match(texts.letters, words)
        hashes, match_indices = words.hashes(texts.letters), np.flatnonzero(
            term_ids >= 0
        )
        match_indices = match_indices[
            ~np.isin(hashes[match_indices], word_hashes(" ".join(self.everyday)))
        ]
        weight_matrix = np.reshape(list(term_weights.values()), (-1, len(EDIT_WEIGHTS)))
        match_indices = match_indices[
            weight_matrix[term_ids[match_indices], edits[match_indices]] > 0
        ]
        matched_terms = [lexicon.terms[term_id] for term_id in term_ids[match_indices]]
        context_factors = self.context.scores(
            texts, words, hashes, match_indices, matched_terms
        )
        weights = (
            weight_matrix[term_ids[match_indices], edits[match_indices]]
            * context_factors
        )

        text_indices = words.owners[match_indices]
        word_counts = np.diff(words.bounds)
        evidence = np.bincount(text_indices, weights, len(texts))
        scores = 1 / (1 + np.exp(-features(evidence, word_counts) @ self.coefficients))
        text_offsets = texts.bounds[text_indices]
        matches = list(
            zip(
                matched_terms,
                words.starts[match_indices] - text_offsets,
                words.ends[match_indices] - text_offsets,
                edits[match_indices],
                weights,
            )
        )
        match_ranges = pairwise(
            lengths_to_bounds(np.bincount(text_indices, minlength=len(texts)))
        )
        return list(
            zip(scores, evidence, word_counts, (matches[a:b] for a, b in match_ranges))
        )


def toxicity(text: ColumnOrName, model: ToxicityModel = ToxicityModel()) -> Column:
    """Return a struct of the text's ``score`` (0 to 1), ``evidence``, ``n_words`` and ``matches``.

    Each match has its ``term``, its code point offsets (end exclusive), its edit distance ``edits``
    and its context-adjusted ``weight``. A null text is treated as empty, so it has no evidence and a
    low score. Rows are scored independently and never truncated. Empty input gives empty output.
    """
    return apply_text_udf(model.assess, _RESULT_SCHEMA, text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows whose independently scored ``text`` is below ``threshold``."""
    return docs.where(toxicity(F.col("text"), model).score < threshold)


def features(evidence: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    intercept = np.ones(len(evidence))
    return np.column_stack([intercept, np.log1p(evidence), np.log1p(word_counts / 100)])


def split_words(texts: TextBatch) -> Spans:
    return texts.words(_OBFUSCATION_CHARS)


@cache
def word_hashes(words: str) -> np.ndarray:
    texts = TextBatch([words])
    return split_words(texts).hashes(texts.letters)


@cache
def _is_ambiguous(term: str) -> bool:
    is_stem = term.endswith(STEM_WILDCARD)
    return any(
        word.startswith(term[:-1]) if is_stem else word == term
        for word in AMBIGUOUS_TERMS
    )


def is_quoted(texts: TextBatch, words: Spans, word_indices: np.ndarray) -> np.ndarray:
    """Return whether each indexed word is inside quotes on its line, or its line starts with ``>``.

    Single quotes can also be apostrophes, so they count only when they directly enclose the word.
    """
    code_points = texts.points
    starts = words.starts[word_indices]
    line_ends = texts.line_ends()
    line_indices = line_ends.searchsorted(starts)
    line_starts = np.append(0, line_ends + 1)[line_indices]
    quote_positions = np.flatnonzero(
        np.any([code_points == ord(quote) for quote in _QUOTES], axis=0)
    )
    num_quotes_before = quote_positions.searchsorted(starts)
    has_opening_quote = (
        num_quotes_before - quote_positions.searchsorted(line_starts)
    ) % 2 == 1
    has_closing_quote = (
        quote_positions.searchsorted(line_ends[line_indices]) > num_quotes_before
    )
    has_adjacent_quote = np.isin(
        code_points[[starts - 1, words.ends[word_indices]]],
        to_code_points(_SINGLE_QUOTES),
    )
    return (
        has_opening_quote & has_closing_quote
        | has_adjacent_quote.all(axis=0)
        | (code_points[line_starts] == ord(">"))
    )
