"""Extract and normalize North American phone numbers."""

from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopdex.functions import ColumnOrName
from shopdex.functions.text import SPACE, ascii_class_excluding, first_match

# Characters that can start a phone number, and the separators allowed between its digit groups.
START_CHARS = f"+({digits}"
SEPARATOR_PATTERN = rf"[{SPACE}\-.)]"


def phone_pattern(separator: str = SEPARATOR_PATTERN) -> str:
    """Build a phone regex for free text: optional country code, area code, exchange and line."""
    separators = f"(?:{separator})*+"
    return rf"(?:\+?1{separators})?\(?[0-9]{{3}}{separators}[0-9]{{3}}{separators}[0-9]{{4}}"


PHONE_PATTERN = phone_pattern()

# Skipping runs of text is several times faster than attempting a match at every character.
_SKIP_TO_PHONE_PATTERN = (
    f"(?:{ascii_class_excluding(START_CHARS)}+|[^ -~]+|(?!{PHONE_PATTERN}).)*+"
)


def standard_phone(text: ColumnOrName) -> Column:
    """Format as ``(ddd) ddd-dddd``; null unless there are ten digits after an optional leading 1."""
    number = first_match(F.regexp_replace(text, "[^0-9]+", ""), "^1?(.{10})$")
    return F.regexp_replace(number, "^(...)(...)", "($1) $2-")


def extract_raw_phones(text: ColumnOrName) -> Column:
    """Extract all phone numbers in order of appearance, keeping their original formatting."""
    matches = F.regexp_extract_all(
        text, F.lit(f"{_SKIP_TO_PHONE_PATTERN}({PHONE_PATTERN})?"), 1
    )
    return F.array_remove(matches, "")


def extract_first_raw_phone(text: ColumnOrName) -> Column:
    return first_match(text, f"^{_SKIP_TO_PHONE_PATTERN}({PHONE_PATTERN})")


def extract_dial_string(tel_link: ColumnOrName) -> Column:
    """Extract the digits and plus signs from a ``tel:`` link, or null if it has none."""
    return first_match(F.regexp_replace(tel_link, "[^0-9+]+", ""), "^(.+)")


def phone_digest(text: ColumnOrName) -> Column:
    """Shorten one chunk of a longer text without changing the full text's first phone number.

    Everything after the chunk's first phone number is dropped. Of the rest, only the leading and
    trailing runs of phone characters can affect the match.
    """
    through_first_phone = F.regexp_extract(
        text, f"^{_SKIP_TO_PHONE_PATTERN}(?:{PHONE_PATTERN})?", 0
    )
    non_phone_char = f"(?![{START_CHARS}]|{SEPARATOR_PATTERN})."
    return F.regexp_replace(
        through_first_phone, f"(?s){non_phone_char}.*{non_phone_char}", "x"
    )
