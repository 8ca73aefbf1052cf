"""Extract text, lines, links and phone numbers from raw HTML.

Markup is scanned left to right without building a DOM, so malformed pages cost no more than
well-formed ones. An unclosed comment, script, style or tag extends to the end of the page.

Repeated groups use possessive quantifiers (``*+``). Otherwise Java's regex engine keeps a stack
frame per repetition, which would overflow the stack on long pages.
"""

import json
import sys
from collections.abc import Callable, Sequence
from html.entities import html5
from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopdex.functions import ColumnOrName, phones
from shopdex.functions.text import (
    SPACE,
    ascii_class_excluding,
    first_match,
    collapse_whitespace,
    strip_to_null,
)

EntityDecoder = Callable[[Column], Column]

# HTML entities decoded by default. The ampersand must come last to avoid double decoding.
ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": "\xa0",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}
_HEX_ENTITY_PATTERN = r"^&#[xX]0*(\p{XDigit}{1,6});"

# Tags treated as line breaks, whether opening or closing.
LINE_BREAK_TAGS = (
    "address article br div footer h1 h2 h3 h4 h5 h6 header li main nav ol p section table "
    "title tr ul"
).split()


def tag_name_pattern(*names: str) -> str:
    """Build a case-insensitive regex matching any of ``names`` as a complete tag name."""
    return rf"(?i:{'|'.join(names)})(?=[{SPACE}/>]|\z)"


def _raw_element_pattern(name: str) -> str:
    return f"{tag_name_pattern(name)}(?:[^<]+|<(?!/{tag_name_pattern(name)}))*+(?:<[^>]*>?)?"


def _fast_skip_pattern(initials: str = "", stops: str = "") -> str:
    """Build a fast-path regex that skips an ordinary tag and the plain text after it.

    Scripts, styles, tags starting with one of ``initials`` and characters in ``stops`` are left for
    other patterns to match.
    """
    letters = "".join(c for c in ascii_letters if c.lower() not in f"s{initials}")
    return f"<[/{letters}]{ascii_class_excluding('>')}*>{ascii_class_excluding(f'<{stops}')}*"


# These patterns match the text following an opening "<".
_COMMENT_PATTERN = "!--(?:[^-]+|-(?!->))*+(?:-->)?"
_HIDDEN_PATTERN = f"(?=[!sS])(?:{_COMMENT_PATTERN}|{_raw_element_pattern('script')}|{_raw_element_pattern('style')})"
_TAG_PATTERN = "[A-Za-z/!][^>]*>?"

_MARKUP_PATTERN = f"<(?>{_HIDDEN_PATTERN}|{_TAG_PATTERN})"

# Markup counts as whitespace, so it is allowed wherever a phone number allows a separator.
_PHONE_PATTERN = phones.phone_pattern(
    f"{phones.SEPARATOR_PATTERN}|&nbsp;|{_MARKUP_PATTERN}"
)
_NON_PHONE_PATTERN = f"{_fast_skip_pattern(stops=phones.START_CHARS)}|{_MARKUP_PATTERN}|[^<{phones.START_CHARS}]+|(?!{_PHONE_PATTERN})."
_NEXT_PHONE_PATTERN = f"(?:{_NON_PHONE_PATTERN})*+({_PHONE_PATTERN})?"


def decode_entities(text: Column) -> Column:
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def decode_all_references(
    text: Column, by_name: EntityDecoder = decode_entities
) -> Column:
    """Decode valid numeric character references and, using ``by_name``, entities in one pass."""

    def decode_segment(segment: Column) -> Column:
        decimal = first_match(segment, "^&#0*([0-9]{1,7});").cast("long")
        code_point = F.coalesce(
            decimal,
            F.conv(first_match(segment, _HEX_ENTITY_PATTERN), 16, 10).cast("long"),
        )
        is_valid = code_point.between(1, sys.maxunicode) & ~code_point.between(
            0xD800, 0xDFFF
        )
        utf32 = F.unhex(
            F.concat(
                F.lit("0000FEFF"), F.lpad(F.hex(F.when(is_valid, code_point)), 8, "0")
            )
        )
        decoded = F.concat(
            F.decode(utf32, "UTF-32"), F.regexp_replace(segment, "^[^;]*;", "")
        )
        return F.coalesce(decoded, by_name(segment))

    return F.array_join(F.transform(F.split(text, "(?=&)"), decode_segment), "")


def decode_like_a_browser(text: Column) -> Column:
    """Apply ``decode_all_references`` with all HTML5 named entities, such as ``&eacute;``."""
    entities = {name: value for name, value in html5.items() if name.endswith(";")}
    entity_map = F.from_json(F.lit(json.dumps(entities)), "map<string, string>")

    def decode_named_entity(segment: Column) -> Column:
        character = F.try_element_at(
            entity_map, first_match(segment, r"^&(\p{Alnum}++;)")
        )
        return F.coalesce(
            F.concat(character, F.regexp_replace(segment, "^[^;]*;", "")), segment
        )

    return decode_all_references(text, decode_named_entity)


def strip_hidden_elements(html: ColumnOrName) -> Column:
    """Replace each comment, script and style element with an empty tag, ``<!>``."""
    visible_pattern = f"(?:[^<]+|<(?!{_HIDDEN_PATTERN})(?:{_TAG_PATTERN})?)*+"
    return F.regexp_replace(html, rf"\G({visible_pattern})<{_HIDDEN_PATTERN}", "$1<!>")


def strip_markup(html: ColumnOrName) -> Column:
    """Replace each run of markup with a space, leaving entities and whitespace unchanged."""
    return F.regexp_replace(html, f"{_MARKUP_PATTERN}(?:{_MARKUP_PATTERN})*+", " ")


def visible_text(html: ColumnOrName, decode: EntityDecoder = decode_entities) -> Column:
    """Return the page's visible text, including the title, as a single line."""
    return collapse_whitespace(decode(strip_markup(html)))


def extract_text_lines(
    html: ColumnOrName, line_tags: Sequence[str] = LINE_BREAK_TAGS
) -> Column:
    """Extract a page's non-empty text lines, treating source newlines as ordinary whitespace."""
    single_line_html = F.replace(html, F.lit("\n"), F.lit(" "))
    line_break = f"</?{tag_name_pattern(*line_tags)}[^>]*>?"
    line_pattern = (
        f"((?:[^<]+|(?!{line_break})(?:{_MARKUP_PATTERN}|<))*+)(?:{line_break})*+"
    )
    multiline_html = F.array_join(
        F.regexp_extract_all(single_line_html, F.lit(line_pattern), 1), "\n"
    )
    text = decode_entities(F.regexp_replace(multiline_html, _MARKUP_PATTERN, ""))
    inline_space = rf"{SPACE}(?<!\n)"
    normalized = F.regexp_replace(
        text, f"{inline_space}(?:(?:{inline_space})++|(?<! ))", " "
    )
    return F.regexp_extract_all(normalized, F.lit(r"[^ \n](?:[^\n]*[^ \n])?"), 0)


def extract_attribute_values(
    html: ColumnOrName,
    tag: str,
    attribute: str,
    decode: EntityDecoder = decode_entities,
) -> Column:
    """Extract the decoded, trimmed, non-empty ``attribute`` values of each ``tag``, in order."""
    equals = f"{SPACE}*+={SPACE}*+"
    other_attribute = (
        rf"(?!(?i:{attribute})(?:[{SPACE}/=>]|\z))[^{SPACE}/>][^{SPACE}/=>]*+"
        f"""(?:{equals}(?:"[^">]*"?|'[^'>]*'?|[^{SPACE}>]*))?"""
    )
    # Lookbehinds let a single group capture double-quoted, single-quoted and unquoted values.
    value = f"""["']?+((?<=")[^">]*(?=")|(?<=')[^'>]*(?=')|(?<!["'])[^{SPACE}>]+)"""
    target_attribute = (
        f"(?:[{SPACE}/]+|{other_attribute})*+(?i:{attribute}){equals}{value}"
    )
    skip_to_tag = f"(?:{_fast_skip_pattern(initials=tag[0])}|[^<]+|(?!<{tag_name_pattern(tag)})(?:{_MARKUP_PATTERN}|<))*+"
    pattern = (
        f"{skip_to_tag}(?:<{tag_name_pattern(tag)}(?:{target_attribute})?[^>]*>?)?"
    )
    raw_values = F.array_remove(F.regexp_extract_all(html, F.lit(pattern), 1), "")
    return F.array_compact(
        F.transform(raw_values, lambda text: strip_to_null(decode(text)))
    )


def links(html: ColumnOrName, decode: EntityDecoder = decode_entities) -> Column:
    """Extract the unresolved ``href`` of each ``a`` tag in document order, keeping duplicates."""
    return extract_attribute_values(html, "a", "href", decode)


def extract_tel_phones(html: ColumnOrName) -> Column:
    """Extract normalized phone numbers from a page's ``tel:`` links, in document order."""
    tel_links = F.filter(links(html), lambda href: href.startswith("tel:"))
    numbers = F.array_compact(F.transform(tel_links, phones.standard_phone))
    return F.when(F.contains(html, F.lit("tel:")), numbers).otherwise(F.array())


def extract_text_phones(html: ColumnOrName) -> Column:
    """Extract normalized phone numbers from a page's visible text, in document order."""
    raw_phones = F.regexp_extract_all(html, F.lit(_NEXT_PHONE_PATTERN), 1)
    return F.transform(F.array_remove(raw_phones, ""), _normalize_html_phone)


def first_phone(html: ColumnOrName) -> Column:
    """Return a page's first ``tel:`` phone number, falling back to the first one in its text."""
    text_phone = _normalize_html_phone(F.regexp_extract(html, _NEXT_PHONE_PATTERN, 1))
    return F.coalesce(F.get(extract_tel_phones(html), 0), text_phone)


def first_decoded_phone(html: ColumnOrName) -> Column:
    """Like ``first_phone``, but decode numeric references, as in ``201&#45;055&#45;0100``."""
    tel_links = F.filter(
        links(html, decode_all_references), lambda href: href.startswith("tel:")
    )
    text_phone = phones.extract_first_raw_phone(
        decode_all_references(strip_markup(html))
    )
    numbers = F.transform(F.array_append(tel_links, text_phone), phones.standard_phone)
    first_number = F.get(F.array_compact(numbers), 0)
    return F.when(F.contains(html, F.lit("&#")), first_number).otherwise(
        first_phone(html)
    )


def _normalize_html_phone(written: Column) -> Column:
    return phones.standard_phone(strip_markup(written))


def extract_linked_hosts(html: ColumnOrName) -> Column:
    """Extract the hosts of all absolute URLs outside comments, including frames and scripts."""
    without_comments = F.lower(F.regexp_replace(html, f"<{_COMMENT_PATTERN}", ""))
    return F.regexp_extract_all(
        without_comments, F.lit(rf"""https?://([^/?#"'<>{SPACE}]+)"""), 1
    )
