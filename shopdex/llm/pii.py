"""Detect and redact personally identifiable information (PII).

Regular expressions detect PII that can be validated. A conditional random field (CRF) over word
shapes adds PII that depends on context or has many formats: names, street addresses, national phone
numbers, obfuscated email addresses, account numbers, social security numbers and secrets. Each line
is tagged as one sequence.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.functions import ColumnOrName
from shopdex.llm.crf import Crf, train_crf
from shopdex.llm.frames import bounded_sample, apply_text_udf
from shopdex.llm.pii_examples import WORD_CLASSES, Example, generate_labelled_examples
from shopdex.llm.pii_patterns import Span, find_pattern_spans
from shopdex.llm.text import Spans, TextBatch, to_code_points, bounds_to_group_ids

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

# Punctuation that does not split a token when it appears inside one.
_TOKEN_JOINERS = "@._-+/'"
# A token's features are the attributes of the tokens at these relative offsets.
_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
# Lengths and digit counts are binned into buckets with these lower bounds.
_LENGTH_BUCKETS = np.searchsorted(
    [1, 2, 3, 4, 5, 6, 9, 10, 12, 14, 20], np.arange(21), "right"
)
# Rarer training values are treated as unknown, so that weights are learned for unknown values too.
_MIN_FEATURE_COUNT = 3
_UNKNOWN, _BEYOND_LINE, _KNOWN_FROM = 0, 1, 2
# Viterbi takes one step per token of a batch's longest line, so larger batches need fewer overall.
_TEXT_BATCH_BYTES = 1 << 19


@cache
def _word_class_lookup() -> tuple[pd.Index, np.ndarray]:
    """Return the ``WORD_CLASSES`` word hashes and their class ids, followed by a fallback id."""
    texts = TextBatch([" ".join(members) for members in WORD_CLASSES.values()])
    words = texts.words(_TOKEN_JOINERS)
    return pd.Index(words.hashes(texts.letters)), np.append(words.owners, len(texts))


class _Tokens:
    """A tokenized text batch, with line boundaries and per-token attribute values."""

    def __init__(self, texts: TextBatch):
        self.spans = spans = texts.words(_TOKEN_JOINERS)
        self.lines = np.unique(
            np.append(0, spans.starts.searchsorted(texts.line_ends()))
        )
        code_points, letters = texts.points, texts.letters
        is_digit = (code_points >= ord("0")) & (code_points <= ord("9"))
        char_classes = np.where(
            letters, (letters == code_points) * np.uint32(32) + ord("A"), code_points
        )
        char_classes[is_digit] = ord("0")

        # Word shapes collapse runs of one character class: "Aa" for a name, "0-0-0" for a date.
        is_run_start = np.diff(char_classes, prepend=np.uint32(0)) != 0
        run_ids = np.cumsum(is_run_start)
        runs = Spans(run_ids[spans.starts] - 1, run_ids[spans.ends] - 1, spans.bounds)
        shape = runs.hashes(char_classes[is_run_start]).view(np.int64)
        digits = np.add.reduceat(is_digit, spans.starts, dtype=np.int64)
        length, digits, shape_length = (
            _LENGTH_BUCKETS.take(size, mode="clip")
            for size in (spans.ends - spans.starts, digits, runs.ends - runs.starts)
        )
        prev_char, next_char = (
            code_points[idx].astype(np.int64) for idx in (spans.starts - 1, spans.ends)
        )
        word_hashes, (known_hashes, word_classes) = (
            spans.hashes(letters),
            _word_class_lookup(),
        )
        class_ids = word_classes[known_hashes.get_indexer(word_hashes)]
        # Capitalization is more informative after a word, comma or title than at a sentence start.
        lookback_idx = (spans.starts - 2) % len(code_points)
        is_mid_sentence = (letters[lookback_idx] != 0) | (
            code_points[lookback_idx] == ord(",")
        )
        is_mid_sentence |= np.roll(class_ids, 1) == list(WORD_CLASSES).index("Title")
        is_capitalized = (char_classes[spans.starts] == ord("A")) & (shape_length == 2)
        shape += (
            digits
            + (class_ids << 8)
            + ((is_capitalized & is_mid_sentence & (prev_char == ord(" "))) << 16)
        )
        # The shape is uninformative for a word that repeats the previous one on the same line.
        is_repeat = (word_hashes == np.roll(word_hashes, 1)) & (digits == 0)
        is_repeat[self.lines[:-1]] = False
        self.attributes = [
            word_hashes.view(np.int64),
            np.where(is_repeat, 0, shape),
            np.where(digits, length << 16 | digits << 8, np.minimum(length, 2) << 16)
            | shape_length,
            prev_char << 32 | next_char,
        ]

    def features(self, vocabularies: Sequence[np.ndarray]) -> np.ndarray:
        """Return each token's row index in the weight matrix, for each attribute and offset."""
        n_tokens = len(self.spans)
        padding = max(_CONTEXT_OFFSETS)
        # Pad between lines so that neighbours outside a token's line map to _BEYOND_LINE.
        positions = np.arange(n_tokens) + padding * (
            bounds_to_group_ids(self.lines) + 1
        )
        rows, row_offset = [], 0
        for values, vocabulary in zip(self.attributes, vocabularies):
            padded = np.full(
                n_tokens + padding * len(self.lines), _BEYOND_LINE, np.int32
            )
            vocab_ids = pd.Index(vocabulary).get_indexer(values)
            padded[positions] = np.where(
                vocab_ids < 0, _UNKNOWN, vocab_ids + _KNOWN_FROM
            )
            for offset in _CONTEXT_OFFSETS:
                rows.append(padded.take(positions + offset) + row_offset)
                row_offset += _KNOWN_FROM + len(vocabulary)
        return np.stack(rows)


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger for PII spans, using BIO labels.

    Label 0 is outside any span, ``2k + 1`` begins a span of kind ``k`` and ``2k + 2`` continues it.
    """

    kinds: list[str]
    vocabularies: list[np.ndarray]
    crf: Crf

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> "Tagger":
        kinds = sorted({span.kind for _, spans in examples for span in spans})
        texts = TextBatch([text for text, _ in examples])
        tokens = _Tokens(texts)
        labels = np.zeros(len(tokens.spans), np.int64)
        for offset, (text, spans) in zip(texts.bounds, examples):
            for kind, start, end in spans:
                first_token = tokens.spans.ends.searchsorted(
                    offset + max(start, 0), "right"
                )
                span_labels = labels[
                    first_token : tokens.spans.starts.searchsorted(
                        offset + min(end, len(text))
                    )
                ]
                span_labels[:] = 2 * kinds.index(kind) + 2
                span_labels[:1] -= 1
        value_counts = [
            np.unique(values, return_counts=True) for values in tokens.attributes
        ]
        vocabularies = [
            values[counts >= _MIN_FEATURE_COUNT] for values, counts in value_counts
        ]
        n_features = len(_CONTEXT_OFFSETS) * sum(
            _KNOWN_FROM + len(vocab) for vocab in vocabularies
        )
        shape = n_features, 1 + 2 * len(kinds)
        crf = train_crf(tokens.features(vocabularies), labels, tokens.lines, shape)
        for inside_label in range(2, shape[1], 2):
            crf.transitions[
                np.r_[: inside_label - 1, inside_label + 1 : shape[1]], inside_label
            ] = -np.inf
        return cls(kinds, vocabularies, crf)

    def tag(self, texts: TextBatch) -> list[list[Span]]:
        """Return the predicted spans for each text, in order."""
        tokens = _Tokens(texts)
        labels = self.crf.decode(tokens.features(self.vocabularies), tokens.lines)
        kind_ids = (labels - 1) // 2
        is_continuation = (labels % 2 == 0) & (kind_ids == np.roll(kind_ids, 1))
        is_continuation[tokens.lines[:-1]] = False
        first_idx = np.flatnonzero(~is_continuation)
        last_idx = np.append(first_idx, len(labels))[1:] - 1
        is_span = labels[first_idx] > 0

        first_idx = first_idx[is_span]
        last_idx = last_idx[is_span]
        text_ids = tokens.spans.owners[first_idx]
        starts = tokens.spans.starts[first_idx]
        # Include a number's leading plus sign or parenthesis in its span.
        has_prefix = np.isin(texts.points[starts - 1], to_code_points("+("))
        starts = starts - (
            has_prefix & (texts.points[starts] <= ord("9")) & (first_idx < last_idx)
        )
        offsets = (
            np.stack([starts, tokens.spans.ends[last_idx]], axis=1)
            - texts.bounds[text_ids, None]
        )
        spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
        for text_id, kind_id, (start, end) in zip(
            text_ids, kind_ids[first_idx], offsets.tolist()
        ):
            spans_by_text[text_id].append(Span(self.kinds[kind_id], start, end))
        return spans_by_text

    def find(self, texts: TextBatch) -> list[list[Span]]:
        """Return each text's regex matches, plus any predicted spans they do not fully cover."""
        spans_by_text = []
        for text, predicted in zip(texts.strings, self.tag(texts)):
            spans = find_pattern_spans(text)
            if predicted:
                is_covered = np.zeros(len(text), bool)
                for _, start, end in spans:
                    is_covered[start:end] = True
                spans += [
                    span
                    for span in predicted
                    if not is_covered[span.start : span.end].all()
                ]
            spans_by_text.append(sorted(spans, key=lambda span: span.start))
        return spans_by_text


@cache
def default_tagger() -> Tagger:
    """Return the tagger trained on the built-in English examples."""
    return Tagger.fit(generate_labelled_examples())


def train_tagger(labelled_df: DataFrame, max_examples: int = 5_000) -> Tagger:
    """Train on at most ``max_examples`` rows of short ``text`` and its ``spans``, sampled by hash.

    Null texts and incomplete spans are ignored. A null ``spans`` array is treated as empty.
    """
    sample_df = bounded_sample(
        labelled_df.where("text IS NOT NULL"), max_examples, "text", "spans"
    )
    examples = []
    for text, raw_spans in sample_df.select("text", "spans").collect():
        spans = [
            Span(span.kind, span.start, span.end) for span in raw_spans or [] if span
        ]
        examples.append((text, [span for span in spans if None not in span]))
    return Tagger.fit(examples)


def personal_data(text: ColumnOrName, tagger: Tagger | None = None) -> Column:
    """Return the text's PII spans as an array of ``kind``, ``start`` and ``end`` structs.

    Offsets are in code points, with ``end`` exclusive. Spans are sorted by start, with regex
    matches first on ties. Spans of different kinds may overlap. Null or empty texts have no spans.
    Rows are processed independently and without truncation, and empty input gives empty output.
    """
    return apply_text_udf(
        (tagger or default_tagger()).find, SPANS_SCHEMA, text, _TEXT_BATCH_BYTES
    )


def redact_pii(text: ColumnOrName, tagger: Tagger | None = None) -> Column:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Nulls are preserved.
    """
    tagger = tagger or default_tagger()

    def redact_batch(texts: TextBatch) -> list[str | None]:
        texts_with_spans = zip(texts.strings, tagger.find(texts))
        return [
            _replace(string, spans) if spans else None
            for string, spans in texts_with_spans
        ]

    return F.coalesce(
        apply_text_udf(redact_batch, "string", text, _TEXT_BATCH_BYTES), text
    )


def _replace(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
