"""Parse and normalize URLs. Inputs must have no leading or trailing whitespace.

URLs are neither decoded nor validated, since listings contain many partial or malformed ones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopdex.functions import ColumnOrName

ORIGIN_PATTERN = "^https?://(?>[^/?#]*)"
_OPTIONAL_SCHEME_PATTERN = "^(?:https?://)?+"
_THROUGH_LAST_SLASH_PATTERN = "(?>[^?#]*/)"


def _ensure_scheme(url: ColumnOrName) -> Column:
    """Lowercase a leading HTTP(S) scheme, or prepend ``https://`` if there is none."""
    normalized_http = F.regexp_replace(url, "^(?i:http://)", "http://")
    return F.regexp_replace(normalized_http, "^(?!https?://)(?i:https://)?", "https://")


def origin(url: ColumnOrName) -> Column:
    """Return the scheme and authority, preserving the authority's case."""
    return F.regexp_extract(_ensure_scheme(url), ORIGIN_PATTERN, 0)


def canonical_with_slash(url: ColumnOrName) -> Column:
    """Return the origin and path, without ``;parameters``, query or fragment."""
    return F.regexp_extract(
        _ensure_scheme(url),
        f"{ORIGIN_PATTERN}(?:{_THROUGH_LAST_SLASH_PATTERN}[^?#;]*)?",
        0,
    )


def canonical(url: ColumnOrName) -> Column:
    """Like ``canonical_with_slash``, but drop one trailing slash unless the path is just ``/``."""
    path_pattern = f"(?:{_THROUGH_LAST_SLASH_PATTERN}[^?#;]+|[^?#]+(?=/)|/)?"
    return F.regexp_extract(_ensure_scheme(url), ORIGIN_PATTERN + path_pattern, 0)


def host(url: ColumnOrName) -> Column:
    """Return the lowercased authority, including any user info and port."""
    return F.regexp_extract(F.lower(url), f"{_OPTIONAL_SCHEME_PATTERN}([^/?#]*)", 1)


def domain(url: ColumnOrName) -> Column:
    """Return the host without a leading ``www.``."""
    return F.regexp_extract(
        F.lower(url), rf"{_OPTIONAL_SCHEME_PATTERN}(?:www\.)?([^/?#]*)", 1
    )


def display_domain(link: ColumnOrName) -> Column:
    """Return a link's display form: lowercase, no scheme or ``www.``, up to the first slash."""
    return F.regexp_extract(F.lower(link), r"^(?:https?://(?:www\.)?)?([^/]*)", 1)


def page_key(url: ColumnOrName) -> Column:
    """Return the key identifying a page in the fetch log: the URL without trailing slashes."""
    return F.rtrim(url, F.lit("/"))


def is_http(link: ColumnOrName) -> Column:
    return F.rlike(link, F.lit("^https?://"))


def resolve(link: Column, base_url: Column) -> Column:
    """Resolve a link against ``base_url`` to an absolute URL; null for non-HTTP(S) schemes."""

    def prepend_base(pattern: str) -> Column:
        return F.concat(F.regexp_extract(_ensure_scheme(base_url), pattern, 0), link)

    base_dir = F.regexp_extract(
        _ensure_scheme(base_url), f"{ORIGIN_PATTERN}(?:[^?#]*(?=/))?", 0
    )
    absolute_url = (
        F.when(link.rlike("^(?i)https?://"), _ensure_scheme(link))
        .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(link.startswith("//"), prepend_base("^https?:"))
        .when(link.startswith("/"), prepend_base(ORIGIN_PATTERN))
        .when(link.startswith("?"), prepend_base("^[^?#]*"))
        .when(link.startswith("#"), prepend_base("^[^#]*"))
        .otherwise(F.concat(base_dir, F.lit("/"), link))
    )
    # Each iteration removes the path's first dot segment; ".." also removes the preceding segment.
    regular_segment = r"/(?!\.\.?(?:[/?#]|\z))[^/?#]*+"
    dot_segment_pattern = rf"({ORIGIN_PATTERN}(?:{regular_segment})*?)(?:/\.|(?:{regular_segment})?/\.\.)(?:/|(?=[?#]|\z))"
    leading_dots = F.regexp_extract_all(link, F.lit(r"(?<![^/])\."), 0)
    return F.aggregate(
        leading_dots,
        absolute_url,
        lambda url, _: F.regexp_replace(url, dot_segment_pattern, "$1/"),
    )
