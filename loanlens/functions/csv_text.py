"""Column expressions for parsing raw CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    decode,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    translate,
    when,
)

# Matches a field and its trailing comma. Possessive quantifiers avoid stack overflow on long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]{1,18}(?:\.[0-9]+)?\z"

# Windows-1252 differs from Latin-1 only in this range of bytes.
_WINDOWS_1252_RANGE = bytes(range(0x80, 0xA0))


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of all its fields, unquoted but otherwise unchanged.

    ``from_csv`` pads or truncates a line to fit its schema, which hides the actual field count.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def is_whole_number(text: Column) -> Column:
    """Check for an optional minus sign and up to 18 digits, which always fits in a ``bigint``."""
    return text.rlike(_INTEGER_PATTERN)


def is_decimal(text: Column) -> Column:
    """Check for an integer with an optional fractional part; spaces and exponents are rejected."""
    return text.rlike(_DECIMAL_PATTERN)


def decode_windows_1252(content: Column) -> Column:
    """Decode Windows-1252, which Spark's ``decode`` only supports with a legacy config enabled."""
    return translate(
        decode(content, "ISO-8859-1"),
        _WINDOWS_1252_RANGE.decode("latin-1"),
        _WINDOWS_1252_RANGE.decode("cp1252", errors="replace"),
    )
