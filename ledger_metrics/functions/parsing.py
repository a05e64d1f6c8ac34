"""Strict parsing of raw input strings. Malformed values become null; whitespace is not trimmed."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Validate the format before casting, because Spark's casts also accept padding, exponents,
# date-only strings and time zone names.
_AMOUNT = r"\A[+-]?[0-9]{1,15}(\.[0-9]+)?\z"
_TIMESTAMP = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

# Possessive quantifiers prevent a regex stack overflow on long fields.
_QUOTED_TEXT = r'"[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD_AND_COMMA = rf'({_QUOTED_TEXT}"|[^,]*+),'
_CSV_WITH_UNCLOSED_QUOTE = rf'\A(?:(?:{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT}\z'


def is_blank(text: Column) -> Column:
    """Check for null or empty strings, which CSV cannot distinguish. Whitespace is not blank."""
    return text.isNull() | (text == "")


def is_amount(text: Column) -> Column:
    """Check whether a string is a plain, optionally signed decimal with up to 15 integer digits."""
    return text.rlike(_AMOUNT)


def parse_amount(text: Column) -> Column:
    """Parse a monetary amount, rounding half away from zero to 2 decimal places."""
    return when(is_amount(text), text.try_cast("decimal(18,2)"))


def parse_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` with optional fractional seconds and UTC offset.

    The separator may be a space or `T`. Values without an offset are treated as UTC. Invalid dates,
    such as 30 February, return null.
    """
    has_offset = text.endswith("Z") | substring(text, -len("+hh:mm"), 1).isin("+", "-")
    text_with_offset = when(has_offset, text).otherwise(concat(text, lit("Z")))
    return when(text.rlike(_TIMESTAMP), text_with_offset.try_cast("timestamp_ltz"))


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(is_quoted, unquoted).otherwise(field)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the last field of a CSV line starts with an unclosed quote."""
    return line.rlike(_CSV_WITH_UNCLOSED_QUOTE)


def split_csv_line(line: Column) -> Column:
    """Split a CSV record into a variable-length array of unquoted fields."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_AND_COMMA), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )
