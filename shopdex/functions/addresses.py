"""Parse and normalize single-line street addresses for a given US state."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopdex.functions import ColumnOrName
from shopdex.functions.text import (
    SPACE,
    first_match,
    literal_pattern,
    null_if_empty,
    strip_to_null,
)

DEFAULT_STATE = "NJ"
ADDRESS_COLUMNS = ("street", "city", "state", "zip")

# State names by postal abbreviation.
STATE_NAMES = {
    "AL": "Alabama",
    "AK": "Alaska",
    "AZ": "Arizona",
    "AR": "Arkansas",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DE": "Delaware",
    "DC": "District of Columbia",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "IA": "Iowa",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "ME": "Maine",
    "MD": "Maryland",
    "MA": "Massachusetts",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MS": "Mississippi",
    "MO": "Missouri",
    "MT": "Montana",
    "NE": "Nebraska",
    "NV": "Nevada",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NY": "New York",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VT": "Vermont",
    "VA": "Virginia",
    "WA": "Washington",
    "WV": "West Virginia",
    "WI": "Wisconsin",
    "WY": "Wyoming",
}

# Postal abbreviations for street suffixes and directionals.
STREET_ABBREVIATIONS = {
    "avenue": "ave",
    "boulevard": "blvd",
    "court": "ct",
    "drive": "dr",
    "highway": "hwy",
    "lane": "ln",
    "parkway": "pkwy",
    "place": "pl",
    "road": "rd",
    "route": "rt",
    "street": "st",
    "turnpike": "tpke",
    "north": "n",
    "east": "e",
    "south": "s",
    "west": "w",
}

_UNIT_PATTERN = r"(?i:(?:suite|ste|unit|apt|floor|bldg)\b\.?|#) ?[\w-]+"
_WORD_CHARS = r"\p{L}\p{N}_"
_STANDALONE_ZIP_PATTERN = f"(?<![{_WORD_CHARS}])[0-9]{{5}}(?![{_WORD_CHARS}])"


def _address_pattern(state: str) -> str:
    """Build a regex for ``street, city, ST [zip]`` that allows trailing text, such as a country."""
    return (
        rf"^([^\n]+?){SPACE}*+,{SPACE}*([A-Za-z'.\-{SPACE}]++),"
        f"{SPACE}*+({literal_pattern(state)}){SPACE}*+([0-9]{{5}})?"
    )


def _strict_pattern(state: str) -> str:
    """Build a full-line address regex; the street needs a non-leading digit and no commas."""
    street_char = rf"[{_WORD_CHARS}.\-#&' ]"
    return (
        rf"^((?>{street_char}+?[0-9]){street_char}*+),{SPACE}*([A-Za-z.\- &'()]++),"
        rf"{SPACE}*+({literal_pattern(state)}){SPACE}*+([0-9]{{5}})?\z"
    )


def is_address_line(line: Column, state: str = DEFAULT_STATE) -> Column:
    """Check whether a line has the state code after a comma, or along with a comma and a zip."""
    has_comma_and_zip = line.contains(",") & line.rlike(_STANDALONE_ZIP_PATTERN)
    return line.contains(state) & (line.contains(f", {state}") | has_comma_and_zip)


def is_strict_address(line: Column, state: str = DEFAULT_STATE) -> Column:
    return line.contains(state) & line.rlike(_strict_pattern(state))


def parse_address(line: ColumnOrName, state: str = DEFAULT_STATE) -> dict[str, Column]:
    """Parse a line into street, city, state and zip; all null if it is not an address."""
    parts = _extract_address_groups(line, _address_pattern(state))
    return {
        name: null_if_empty(F.btrim(part, F.lit(" ,"))) for name, part in parts.items()
    }


def parse_strict_address(
    line: ColumnOrName, state: str = DEFAULT_STATE
) -> dict[str, Column]:
    """Parse a line that satisfies ``is_strict_address`` into its untrimmed components."""
    parts = _extract_address_groups(line, _strict_pattern(state))
    return {name: null_if_empty(part) for name, part in parts.items()}


def _extract_address_groups(line: ColumnOrName, pattern: str) -> dict[str, Column]:
    return {
        name: F.regexp_extract(line, pattern, group)
        for group, name in enumerate(ADDRESS_COLUMNS, start=1)
    }


def is_city_line(line: Column, state: str = DEFAULT_STATE) -> Column:
    """Check whether a whitespace-normalized line contains only ``city, ST zip``."""
    return line.rlike(rf"^{_city_pattern(state)}(?:-[0-9]{{4}})?\z")


def extract_addresses(line: Column, state: str = DEFAULT_STATE) -> Column:
    """Extract all addresses from a whitespace-normalized line, each starting at its house number.

    In the middle of a line, the street name must be capitalized to distinguish the house number
    from other numbers.
    """
    house_number = r"(?<![\w.:/#-])[0-9]{1,6}(?:[A-Za-z]|-[0-9]{1,3})?"
    inline_street = rf"{house_number}(?: (?:[\p{{Lu}}0-9#][^ ,]*|of|the)){{1,7}}"
    leading_street = rf"^{house_number}(?: \p{{L}}[^ ,]*){{1,7}}"
    pattern = f"(?:{inline_street}|{leading_street})(?:,? {_UNIT_PATTERN})? ?, ?{_city_pattern(state)}"
    return F.regexp_extract_all(line, F.lit(pattern), 0)


def _city_pattern(state: str) -> str:
    return rf"[A-Za-z'. -]+, ?{literal_pattern(state)}\b(?: ?[0-9]{{5}})?"


def building_key(street: ColumnOrName) -> Column:
    """Normalize a street address to a building-level key: lowercase, abbreviated, unit removed."""
    key = F.regexp_replace(F.lower(street), rf"(?<![{_WORD_CHARS}]){_UNIT_PATTERN}", "")
    for word, abbreviation in STREET_ABBREVIATIONS.items():
        key = F.regexp_replace(key, rf"\b{word}\b", abbreviation)
    return F.trim(F.regexp_replace(key, f"[^{_WORD_CHARS}]+", " "))


def split_street(line: ColumnOrName) -> Column:
    """Return the first comma-separated part of a line."""
    return _comma_separated_part(line, 1)


def split_city(line: ColumnOrName) -> Column:
    """Return the second-to-last comma-separated part of a line."""
    return _comma_separated_part(line, -2)


def _comma_separated_part(line: ColumnOrName, position: int) -> Column:
    return strip_to_null(F.try_element_at(F.split(line, ","), F.lit(position)))


def normalize_zip(zip_code: ColumnOrName) -> Column:
    """Return a five-digit zip, undoing numeric casts (``7304.0`` to ``07304``); null if invalid."""
    return F.lpad(first_match(zip_code, r"^([0-9]{4,5})(?:\.0)?\z"), 5, "0")
