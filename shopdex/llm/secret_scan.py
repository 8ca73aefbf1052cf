"""Detect credentials in text, including those inside nested encodings.

The scan is a breadth-first search starting from the original text. Each layer is matched against
the rules and passed to every decoder, and decoded layers are queued until no new ones appear.
Layers are deduplicated by source span and content hash, which breaks cycles and merges decoding
paths that differ only in order. Findings are mapped back to offsets in the original text.

Scanning is map-side. Only findings are shuffled, and they never include the secret value.
"""

import hashlib
import re
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdex.functions import ColumnOrName
from shopdex.llm.decoders import DECODERS, Decoder, SpanLocator
from shopdex.llm.frames import apply_text_udf
from shopdex.llm.text import TextBatch

# Kind reported for an encoded span that exceeded the decoding budget and may still contain secrets.
UNSCANNED_KIND = "unread"

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, value_start: long, "
    "encodings: array<string>, fingerprint: string>>"
)
# Budget overhead per nesting level, covering the cost of mapping a layer's spans back to the text.
_BYTES_PER_LEVEL = 64


class Rule(NamedTuple):
    """A detection rule. ``pattern`` must end in a ``value`` group of ``least`` or more bytes."""

    kind: str
    pattern: bytes
    least: int


# Assignments to credential-like names, access key IDs, and long hexadecimal keys.
RULES = (
    Rule(
        "assign",
        rb"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
        rb"(?P<value>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    Rule("access", rb"(?P<value>AKIA[A-Z0-9]+)", 20),
    Rule("hex", rb"(?P<value>[0-9a-f]{24,})", 24),
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    encodings: list[str]
    fingerprint: str | None


@dataclass(frozen=True)
class _Route:
    """The decoding path to a layer. It stores no content, so layers can be freed once scanned."""

    outer: "_Route | None" = None
    encoding: str = ""
    locate: SpanLocator | None = None
    depth: int = 0

    def steps(self) -> Iterator["_Route"]:
        step = self
        while step.outer:
            yield step
            step = step.outer

    def in_text(self, start: int, end: int) -> tuple[int, int]:
        for step in self.steps():
            start, end = step.locate(start, end)
        return start, end

    def encodings(self) -> list[str]:
        return [step.encoding for step in self.steps()][::-1]


@dataclass(frozen=True)
class SecretScanner:
    """A secret scanner with configurable detection rules and decoders.

    To guard against decompression bombs, each text has a decoding budget of ``spare_bytes`` plus
    ``expansion`` times its size. Spans that exceed the budget are reported with kind ``unread``.
    """

    rules: tuple[Rule, ...] = RULES
    decoders: Mapping[str, Decoder] = field(default_factory=DECODERS.copy)
    spare_bytes: int = 64 << 20
    expansion: int = 32

    def scan(self, text: str) -> list[Finding]:
        """Return findings ordered by start, then by rule.

        Findings are deduplicated by kind and span, keeping the shortest decoding path.
        """
        data, unique_findings = text.encode(), {}
        for finding in self._findings(data):
            unique_findings.setdefault(finding[:3], finding)
        kinds = [rule.kind for rule in self.rules] + [UNSCANNED_KIND]
        ordered = sorted(
            unique_findings.values(),
            key=lambda f: (f.start, kinds.index(f.kind), f.end),
        )
        return (
            _to_code_point_offsets(ordered, data)
            if ordered and len(data) > len(text)
            else ordered
        )

    def mask(self, text: str, placeholder: str) -> str:
        parts, cursor = [], 0
        for start, end in sorted((f.value_start, f.end) for f in self.scan(text)):
            if start > cursor or not parts:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def _findings(self, text: bytes) -> Iterator[Finding]:
        budget = self.spare_bytes + self.expansion * len(text)
        queue, seen = deque([(text, _Route())]), set()
        while queue:
            data, route = queue.popleft()
            yield from self._matches(data, route)
            for encoding, decode in self.decoders.items():
                for decoded, locate in decode(data, budget):
                    child_route = _Route(route, encoding, locate, route.depth + 1)
                    start, end = child_route.in_text(0, len(decoded))
                    if (
                        layer_key := (start, end, hashlib.sha256(decoded).digest())
                    ) in seen:
                        continue
                    seen.add(layer_key)
                    cost = len(decoded) + _BYTES_PER_LEVEL * child_route.depth
                    if cost <= budget:
                        queue.append((decoded, child_route))
                    else:
                        yield Finding(
                            UNSCANNED_KIND,
                            start,
                            end,
                            start,
                            child_route.encodings(),
                            None,
                        )
                    budget = max(0, budget - cost)

    def _matches(self, data: bytes, route: _Route) -> Iterator[Finding]:
        for rule in self.rules:
            for match in re.finditer(rule.pattern, data):
                if len(match["value"]) >= rule.least:
                    value_start, _ = route.in_text(*match.span("value"))
                    fingerprint = hashlib.sha256(match["value"]).hexdigest()
                    span = route.in_text(*match.span())
                    yield Finding(
                        rule.kind, *span, value_start, route.encodings(), fingerprint
                    )


def find_secrets(
    text: ColumnOrName, scanner: SecretScanner = SecretScanner()
) -> Column:
    """Return an array of the secrets found in the text, ordered by start and then by rule.

    Each finding has a ``kind``, code point offsets ``start`` and ``end`` (exclusive), and a
    ``value_start`` that skips any key name. ``encodings`` lists the enclosing encodings, outermost
    first, and is empty for plaintext secrets. ``fingerprint`` is the SHA-256 of the decoded value.

    Null text yields an empty array, and long texts are not truncated. Rows are scanned
    independently, so duplicates get identical results, other columns are ignored, and empty input
    gives empty output.
    """
    return apply_text_udf(
        lambda batch: list(map(scanner.scan, batch.strings)), _FINDINGS_SCHEMA, text
    )


def redact_secrets(
    text: ColumnOrName,
    scanner: SecretScanner = SecretScanner(),
    placeholder: str = "[SECRET]",
) -> Column:
    """Replace each contiguous span of secret values with one placeholder. Nulls are preserved."""

    def redact_batch(batch: TextBatch) -> list[str]:
        return [scanner.mask(string, placeholder) for string in batch.strings]

    return F.when(F.isnotnull(text), apply_text_udf(redact_batch, "string", text))


def summarize_leaked_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """List the secrets to revoke, one row per ``fingerprint`` and ``kind`` regardless of encoding.

    Each row has the number of ``mentions``, how many were ``encoded``, and the ``first_doc_id``.
    """
    findings_df = docs.select("doc_id", F.inline(find_secrets("text", scanner)))
    return (
        findings_df.dropna(subset="fingerprint")
        .groupBy("fingerprint", "kind")
        .agg(
            F.count("*").alias("mentions"),
            F.count_if(F.size("encodings") > 0).alias("encoded"),
            F.min("doc_id").alias("first_doc_id"),
        )
    )


def _to_code_point_offsets(findings: list[Finding], data: bytes) -> list[Finding]:
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 0b10)
    byte_offsets = np.array([finding[1:4] for finding in findings])
    char_offsets = (
        byte_offsets - continuation_offsets.searchsorted(byte_offsets)
    ).tolist()
    return [
        Finding(finding.kind, *offsets, *finding[4:])
        for finding, offsets in zip(findings, char_offsets)
    ]
