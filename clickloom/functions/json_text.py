"""Strict parsing and lossless serialization of JSON objects."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

# Tags content injected before parsing. It is random so producers cannot guess it, and it never
# appears in the final output.
_NUMBER_MARKER = f"m{secrets.token_hex(8)}"

# Captures the text up to the next number outside a string literal, then the number itself.
# Numbers followed by a colon are excluded because they are not valid JSON keys.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?!\s*+:)"
)


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse exactly one well-formed JSON object with the given fields, or return null.

    On its own, ``from_json`` ignores trailing content and returns partial results for malformed
    input. Wrapping the text as the first element of a two-element array detects both cases. The
    array and its sentinel element use a random key, so input cannot escape or forge the envelope.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_NUMBER_MARKER}":['),
        text,
        F.lit(f',{{"{_NUMBER_MARKER}":true}}]}}'),
    )
    envelope_schema = f"{_NUMBER_MARKER} array<struct<{fields_ddl},{_NUMBER_MARKER}:boolean>>, damaged string"

    def unwrap(envelope: Column) -> Column:
        items = envelope[_NUMBER_MARKER]
        is_valid = (
            envelope["damaged"].isNull()
            & (F.size(items) == 2)
            & F.get(items, 1)[_NUMBER_MARKER]
        )
        return F.when(is_valid, F.get(items, 0))

    return F.get(
        F.transform(
            F.array(F.from_json(wrapped, envelope_schema, _READ_OPTIONS)), unwrap
        ),
        0,
    )


def parse_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse fields of any type with ``parse_object``; read them with ``as_integer`` or ``as_text``.

    Numbers are first converted to tagged strings so they are not rounded or rejected as too long.
    """
    quoted = F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    return parse_object(quoted, ",".join(f"{name}:string" for name in field_names))


def as_integer(field: Column) -> Column:
    """Return a JSON integer that fits in 64 bits, or null otherwise (e.g. for ``"7"`` or 7.0)."""
    return F.when(
        field.startswith(_NUMBER_MARKER),
        F.replace(field, F.lit(_NUMBER_MARKER)).try_cast("bigint"),
    )


def as_text(field: Column) -> Column:
    """Return a string's value, or the JSON text of any other type with numbers kept verbatim."""
    untagged = F.regexp_replace(field, f'"?{_NUMBER_MARKER}([^"]*)"?', "$1")
    return F.when(field.contains(_NUMBER_MARKER), untagged).otherwise(field)


def to_json_object(*fields: Column | str, indented: bool = False) -> Column:
    """Serialize columns to a JSON object with explicit nulls and microsecond UTC timestamps."""
    return F.to_json(
        F.struct(*fields), {**_WRITE_OPTIONS, "pretty": str(indented).lower()}
    )
