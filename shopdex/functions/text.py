"""String helpers for whitespace normalization, missing values and tokenization."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopdex.functions import ColumnOrName

# Unicode whitespace. Spark's ``trim`` and Java's ``\s`` both miss the non-breaking space.
SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"

# Placeholders that spreadsheet and DataFrame exports write for missing values.
NULL_STRINGS = ("nan", "none")

_STRIP_PATTERN = rf"(?s)^{SPACE}*+(.*{NOT_SPACE})"
_CLEAN_PATTERN = (
    rf"(?s)^{SPACE}*+(?!(?i:{'|'.join(NULL_STRINGS)}){SPACE}*+\z)(.*{NOT_SPACE})"
)


def first_match(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Return a group of the first match, or null. Unlike ``regexp_substr``, evaluates ``text`` once."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_extract(text, _STRIP_PATTERN, 1)


def strip_to_null(text: ColumnOrName) -> Column:
    """Like ``strip``, but return null if the result is empty."""
    return first_match(text, _STRIP_PATTERN)


def clean(text: ColumnOrName) -> Column:
    """Strip whitespace and convert empty strings and ``NULL_STRINGS`` placeholders to null."""
    return first_match(text, _CLEAN_PATTERN)


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Avoids ``nullif``, which evaluates ``text`` twice in filters."""
    return F.get(F.array_remove(F.array(text), ""), 0)


def replace_nbsp(text: ColumnOrName) -> Column:
    """Replace non-breaking spaces with regular spaces."""
    return F.replace(text, F.lit("\xa0"), F.lit(" "))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    irregular_whitespace = rf"{SPACE}(?:{SPACE}++|(?<! ))"
    return F.trim(F.regexp_replace(text, irregular_whitespace, " "))


def contains_any(text: ColumnOrName, substrings: Sequence[str]) -> Column:
    """Check whether the text contains any of the literal substrings; null for null input."""
    if "" in substrings:
        return F.contains(text, F.lit(""))
    if not substrings:
        return F.rlike(text, F.lit("^(?!)"))
    # The lookahead rejects most positions before the alternatives are tried one by one.
    prefix_indices = range(min(2, *map(len, substrings)))
    char_sets = (
        "".join(sorted({substring[i] for substring in substrings}))
        for i in prefix_indices
    )
    prefix_pattern = "".join(f"[{literal_pattern(chars)}]" for chars in char_sets)
    return F.rlike(
        text,
        F.lit(f"(?={prefix_pattern})(?:{'|'.join(map(literal_pattern, substrings))})"),
    )


def literal_pattern(text: str) -> str:
    """Escape literal text for use in a Java regex, inside or outside a character class."""
    return "".join(c if c.isalnum() else rf"\x{{{ord(c):x}}}" for c in text)


def ascii_class_excluding(excluded: str) -> str:
    """Build a character class of all printable ASCII characters except ``excluded``.

    Java matches an explicit character class about four times as fast as a negated one, so
    patterns that scan whole pages try this first and fall back to the general pattern.
    """
    allowed_chars = (c for c in map(chr, range(0x20, 0x7F)) if c not in excluded)
    return f"[{re.escape(''.join(allowed_chars))}]"


def words(text: ColumnOrName) -> Column:
    """Tokenize text into distinct lowercase runs of letters and decimal digits."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    )


def extract_long_words(text: ColumnOrName) -> Column:
    """Extract whitespace-delimited words long enough for name matching (four or more characters)."""
    return F.regexp_extract_all(text, F.lit(f"{NOT_SPACE}{{4,}}"), 0)


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct character trigrams (substrings of three code points)."""

    def build_trigrams(chars: Column) -> Column:
        return F.transform(
            chars,
            lambda _, index: F.concat(
                *[F.get(chars, index + offset) for offset in range(3)]
            ),
        )

    all_trigrams = F.flatten(F.transform(F.array(F.split(text, "")), build_trigrams))
    return F.array_distinct(F.array_compact(all_trigrams))
