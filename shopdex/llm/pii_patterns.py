"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers.

For each kind, the leftmost non-overlapping matches are found and those that fail validation are
dropped. All scans run in linear time, even on very long runs of letters or digits.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the matches of all kinds, sorted by start and then in ``PATTERN_KINDS`` order."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in digits):
        detectors = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in detectors:
            spans += [
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            ]
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by matching the domain, then scanning backwards for the local part."""
    last_end = scan_end = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        scan_start = max(last_end, scan_end)
        scan_end = domain.start()
        start = scan_start + len(text[scan_start:scan_end].rstrip(_LOCAL_PART_CHARS))
        if start < domain.start():
            last_end = domain.end()
            yield Span("email", start, last_end)


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Check that the match has 14 to 19 digits and a valid Luhn checksum."""
    reversed_digits = _extract_digits(match)[::-1]
    weighted = (int(digit) << i % 2 for i, digit in enumerate(reversed_digits))
    return (
        14 <= len(reversed_digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15
