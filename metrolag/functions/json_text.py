"""Parsers for JSON responses, which may be truncated or contain a single object where an array is expected."""

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OBJECT_SCHEMA = "map<string, string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse exactly one well-formed JSON value matching the schema, returning null for anything else.

    ``from_json`` alone returns partial values and ignores trailing text. Wrapping the input in an envelope forces it
    to parse the whole text without error to reach the envelope's last field.
    """
    envelope = F.from_json(
        F.concat(F.lit('{"documents":['), text, F.lit('],"complete":true}')),
        f"documents array<{schema}>, complete boolean, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            parsed["complete"]
            & parsed["unreadable"].isNull()
            & (F.size(parsed["documents"]) == 1)
        )
        return F.when(is_valid, parsed["documents"][0])

    return F.transform(F.array(envelope), unwrap)[0]


def _string_struct_schema(names: tuple[str, ...]) -> str:
    return f"struct<{', '.join(f'`{name}`: string' for name in names)}>"


def parse_json_fields(text: Column, *names: str) -> Column:
    """Extract the named fields of a JSON object as strings. Nested values remain JSON-encoded."""
    return F.from_json(text, _string_struct_schema(names), _STRICT_JSON_OPTIONS)


def parse_json_entries(text: Column, *names: str) -> Column:
    """Extract the named fields from each entry of a JSON array. A single object is treated as a one-element array.

    Falls back to parsing entries individually only when the array contains non-object values.
    """
    fallback = F.transform(
        F.from_json(text, "array<string>"),
        lambda entry: parse_json_fields(entry, *names),
    )
    return F.coalesce(
        F.from_json(
            text, f"array<{_string_struct_schema(names)}>", _STRICT_JSON_OPTIONS
        ),
        fallback,
        F.array(),
    )
