"""Apply a chat template to training conversations at the token level.

Each text is tokenized separately and placed between reserved token ids, so no token spans two turns
and no text can be encoded as a marker. The loss mask is computed from prefix sums of the segment
lengths, never by searching the formatted text.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdex.llm.frames import arrow_schema, to_list_array, materialize_for_join
from shopdex.llm.text import lengths_to_bounds
from shopdex.llm.tokens import load_encoder, tokenizer_path
from shopdex.operators.keyed import skew_aware_join
from shopdex.operators.ordered import add_row_number_per_group

FORMATTED_SCHEMA = (
    "conv_id long, part long, parts long, ids array<int>, loss_mask array<boolean>"
)

Turn = tuple[str, str]

_CONVERSATION_BATCH_SIZE = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Control tokens, assigned reserved ids after the tokenizer's vocabulary in ``markers`` order.

    A turn whose role is not in ``roles`` is wrapped in the first and last ``other_role`` markers,
    with the middle one separating the role name from the text. The loss mask covers the texts of
    ``trained_roles`` and, with ``train_on_close``, their closing markers, so a model learns to stop.
    """

    start: str = "<s>"
    roles: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYSTEM]", "[/SYSTEM]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_close: bool = True

    def __post_init__(self) -> None:
        first_chars = {marker[:1] for marker in self.markers}
        suffixes = [m[1:] for m in self.markers]
        if (
            not all(suffixes)
            or "\\" in first_chars
            or any(set(suffix) & {*first_chars, "\\"} for suffix in suffixes)
        ):
            raise ValueError(
                "a marker must start with a bracket or the like that none has inside"
            )

    @property
    def markers(self) -> list[str]:
        role_markers = [marker for pair in self.roles.values() for marker in pair]
        return list(dict.fromkeys([self.start, *role_markers, *self.other_role]))


class ChatCodec:
    """Encode conversations as token ids and loss masks, and decode them again.

    A control token inside a text is escaped with a backslash after its first character; one that is
    already escaped gets another. Escaping is reversible and the formatted text is safe to re-encode.
    """

    def __init__(self, template: ChatTemplate, tokenizer: str):
        self._template = template
        self._encoder = load_encoder(tokenizer, specials_as_text=True)
        self._first_reserved = self._encoder.tokenizer.get_vocab_size()
        self._markers = dict(enumerate(template.markers, self._first_reserved))
        self._ids = {
            marker: np.array([token_id], np.uint32)
            for token_id, marker in self._markers.items()
        }
        control_tokens = [*template.markers, *self._encoder.added_tokens]
        head_pattern = "|".join(
            rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in control_tokens
        )
        self._head = re.compile(head_pattern)
        self._escaped_head = re.compile(rf"({head_pattern})\\")

    def escape(self, text: str) -> str:
        return self._head.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped_head.sub(r"\1", text)

    def assemble(
        self,
        conversations: Sequence[Sequence[Turn]],
        parts: Sequence[int] | None = None,
    ) -> tuple[pa.Array, pa.Array]:
        """Return token ids and loss masks. For split conversations, ``parts`` gives part indices."""
        segment_lists = list(
            map(list, map(self._segments, conversations, parts or repeat(0)))
        )
        segments, is_trained = zip(
            *[segment for segment_list in segment_lists for segment in segment_list]
        )
        # Texts are escaped, so none of them equals a marker.
        ids, bounds = self._encoder.encode(
            [text for text in segments if text not in self._ids]
        )
        encoded = iter(np.split(ids, bounds[1:-1]))
        segment_tokens = [
            self._ids[text] if text in self._ids else next(encoded) for text in segments
        ]

        offsets = lengths_to_bounds(list(map(len, segment_tokens)))
        trained_indices = np.flatnonzero(is_trained)
        span_starts, span_ends = (
            np.bincount(offsets[trained_indices + n], minlength=offsets[-1] + 1)
            for n in (0, 1)
        )
        mask = np.cumsum(span_starts - span_ends)[:-1] > 0
        row_offsets = offsets[lengths_to_bounds(list(map(len, segment_lists)))]
        return to_list_array(
            np.concatenate(segment_tokens).view(np.int32), row_offsets
        ), to_list_array(mask, row_offsets)

    def render(self, ids: np.ndarray) -> str:
        """Decode token ids to formatted text, replacing reserved ids with their markers."""
        marker_positions = np.flatnonzero(ids >= self._first_reserved).tolist()
        return "".join(
            self._markers[ids[start]] + self._encoder.decode(ids[start + 1 : end])
            for start, end in pairwise([*marker_positions, len(ids)])
        )

    def parse(self, formatted: str) -> list[Turn]:
        """Parse formatted text into ``(role, text)`` turns."""
        role_by_marker = {
            opening: role for role, (opening, _) in self._template.roles.items()
        }
        role_marker, text_marker, _ = self._template.other_role
        segments = re.split(f"({'|'.join(map(re.escape, self._ids))})", formatted)[1:]
        turns = []
        for marker, text in batched(segments, 2):
            if marker == role_marker:
                role_by_marker[text_marker] = self.unescape(text)
            elif marker in role_by_marker:
                turns.append((role_by_marker[marker], self.unescape(text)))
        return turns

    def trained_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Return the unescaped text covered by the loss mask."""
        token_types = mask * (1 + (ids >= self._first_reserved))
        run_bounds = np.flatnonzero(np.diff(token_types, prepend=0, append=0))
        runs = [ids[start:end] for start, end in pairwise(run_bounds) if mask[start]]
        return "".join(
            self.render(run) or self.unescape(self._encoder.decode(run)) for run in runs
        )

    def _segments(self, turns: Sequence[Turn], part: int) -> Iterator[tuple[str, bool]]:
        """Yield markers and escaped texts in order, each with its loss mask flag."""
        template = self._template
        if part == 0:
            yield template.start, False
        for role, text in turns:
            if role in template.roles:
                opening, closing = template.roles[role]
            else:
                role_marker, opening, closing = template.other_role
                yield from [(role_marker, False), (self.escape(role), False)]
            is_trained = role in template.trained_roles
            yield opening, False
            yield self.escape(text), is_trained
            yield closing, is_trained and template.train_on_close


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer: str | None = None,
    max_turns: int = 1024,
    max_bytes: int = 4 << 20,
) -> DataFrame:
    """Encode each ``conv_id``'s ``turn``, ``role``, ``text`` rows as ``ids`` and ``loss_mask``.

    Each conversation yields one row (``part`` = 0, ``parts`` = 1) unless it exceeds ``max_turns`` or
    ``max_bytes``. In that case it is split at turn boundaries and the parts are formatted in
    parallel. Concatenating the parts gives exactly the same output as the unsplit conversation.

    A null role or text is treated as empty. Null turns sort last, ties are broken by role and text,
    and duplicate rows are kept. Rows with a null id form one conversation. Long texts are not
    truncated. Other columns are ignored, and empty input produces empty output.
    """
    path = tokenizer_path(tokenizer)
    schema = arrow_schema(FORMATTED_SCHEMA)
    rows = turns.select(
        # Wrap the id in a struct to make joins on it null-safe.
        F.struct(F.col("conv_id").cast("long").alias("id")).alias("conversation"),
        F.isnull("turn").alias("is_unplaced"),
        "turn",
        *[
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        ],
    )
    order = rows.columns[1:]
    parts = _assign_parts(rows, order, max_turns, max_bytes)
    grouped = parts.groupBy("conversation.id", "part", "parts")
    conversations = grouped.agg(
        F.sort_array(F.collect_list(F.struct(*order))).alias("turns")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChatCodec(template, path)
        for batch in batches:
            for start in range(0, len(batch), _CONVERSATION_BATCH_SIZE):
                *keys, turns_column = batch.slice(
                    start, _CONVERSATION_BATCH_SIZE
                ).columns
                turn_lists = [
                    [(turn["role"], turn["text"]) for turn in conv]
                    for conv in turns_column.to_pylist()
                ]
                formatted = codec.assemble(turn_lists, parts=keys[1].to_pylist())
                yield pa.record_batch([*keys, *formatted], schema=schema)

    return conversations.mapInArrow(encode_batches, FORMATTED_SCHEMA)


def _assign_parts(
    rows: DataFrame, order: list[str], max_turns: int, max_bytes: int
) -> DataFrame:
    """Add ``part`` and ``parts``. Row numbers are only computed for oversized conversations."""
    text_bytes = F.octet_length("text")
    turns_within_budget = F.greatest(F.floor(max_bytes / F.max(text_bytes)), F.lit(1))
    turns_per_part = F.least(
        F.when(F.sum(text_bytes) > max_bytes, turns_within_budget), F.lit(max_turns)
    )
    size_aggs = turns_per_part.alias("per_part"), F.ceil(
        F.count("*") / turns_per_part
    ).alias("parts")
    oversized = materialize_for_join(
        rows.groupBy("conversation").agg(*size_aggs).where("parts > 1")
    )
    join_key = ["conversation"]
    single_part = skew_aware_join(rows, oversized, join_key, "anti").selectExpr(
        "*", "0L AS part", "1L AS parts"
    )
    if oversized.isEmpty():
        return single_part
    multi_part = add_row_number_per_group(
        skew_aware_join(rows, oversized, join_key, "inner"), join_key, order, "part"
    )
    multi_part = multi_part.withColumn("part", F.expr("(part - 1) DIV per_part"))
    return single_part.unionByName(multi_part.drop("per_part"))
