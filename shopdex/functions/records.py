"""Parse records from CSV and JSON documents stored in a column.

Spark's file readers expect one schema per path, but each of these documents has its own schema. A
record is therefore represented as two arrays, field names and values, and ``field`` looks up a
value by name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopdex.functions import ColumnOrName

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+[^,\n]*+'
_CSV_RECORD_PATTERN = (
    rf"(?:\A\ufeff)?+(?:\r?\n|\r\z)*+({_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+)"
)

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_LITERAL_PATTERN = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false)(?!\s*+:)"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def has_unclosed_quote(body: ColumnOrName) -> Column:
    """Check whether CSV text has an odd number of double quotes, indicating a truncated file."""
    quote_count = F.octet_length(body) - F.octet_length(F.replace(body, F.lit('"')))
    return quote_count.bitwiseAND(1) == 1


def split_csv_records(body: ColumnOrName) -> Column:
    """Split CSV text into records, header first, skipping empty lines; null if it is truncated."""
    records = F.array_remove(
        F.regexp_extract_all(body, F.lit(_CSV_RECORD_PATTERN), 1), ""
    )
    return F.when(~has_unclosed_quote(body), records)


def csv_values(record: Column) -> Column:
    """Split a CSV record into unquoted fields. The last field may end in a carriage return."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CSV_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(text: Column) -> Column:
    quoted_pattern = rf'(?s)^"({_QUOTED_TEXT_PATTERN})"?(.*)'
    unescaped = F.replace(
        F.regexp_extract(text, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    unquoted = F.concat(unescaped, F.regexp_extract(text, quoted_pattern, 2))
    return F.when(text.startswith('"'), unquoted).otherwise(text)


def parse_json_records(body: ColumnOrName) -> Column:
    """Split a JSON array of objects into records for ``parse_json_fields``; null for other input.

    Before parsing, every string, number and boolean is rewritten as a string prefixed with ``=``.
    This preserves the exact formatting of numbers and stops text such as ``"[closed]"`` from being
    mistaken for a nested value. The parser ignores anything after the first value, so the body is
    wrapped with a sentinel that is only reached if there is no trailing content.
    """
    tagged = F.regexp_replace(
        body, f"{_JSON_STRING_PATTERN}|{_JSON_LITERAL_PATTERN}", '"=$1$2"'
    )
    wrapped = F.concat(F.lit("["), tagged, F.lit(',["end"]]'))

    def extract_objects(parsed: Column) -> Column:
        items = F.get(parsed, 0)
        has_sentinel = F.get(parsed, 1) == F.array(F.lit("end"))
        return F.when(
            has_sentinel & F.forall(items, lambda item: item.startswith("{")), items
        )

    parsed_once = F.array(
        F.from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS)
    )
    return F.get(F.transform(parsed_once, extract_objects), 0)


def parse_json_fields(record: Column) -> Column:
    """Parse a top-level or nested object from ``parse_json_records`` into ordered map entries."""
    field_map = F.from_json(record, "map<string,string>", _STRICT_JSON_OPTIONS)
    return F.when(record.startswith("{"), F.map_entries(field_map))


def json_scalar(value: Column) -> Column:
    """Return the text of a key or value from ``parse_json_fields``; null for objects and arrays."""
    return F.when(value.startswith("="), F.substr(value, F.lit(2)))


def get_json_field(fields: str, name: str) -> Column:
    """Return the text of the last ``parse_json_fields`` entry whose key equals ``name``."""
    matches = F.filter(fields, lambda entry: json_scalar(entry["key"]) == name)
    return json_scalar(F.try_element_at(matches, F.lit(-1))["value"])


def field(
    reversed_names: ColumnOrName, values: ColumnOrName, name: Column | str
) -> Column:
    """Return the value of the last field called ``name``, given the names in reverse order."""
    position_from_end = F.nullifzero(F.array_position(reversed_names, name)).cast("int")
    return F.get(values, F.size(reversed_names) - position_from_end)
