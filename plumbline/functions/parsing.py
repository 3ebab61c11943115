"""Expressions for parsing CSV and JSON text stored in a column.

Each delivered file has its own header, so `from_csv`, which needs a fixed column order, won't work.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
    try_element_at,
    when,
)

from plumbline.functions.numeric import as_column
from plumbline.functions.text import trim_to_null

# Possessive quantifiers keep very long fields from overflowing the regex engine's stack.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = f',((?: *+"{_QUOTED_TEXT}"?)?+[^,]*+)'
_QUOTED_FIELD = f'^ *+"({_QUOTED_TEXT})"?'
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_lines(text: Column | str) -> Column:
    """Strip any leading byte-order mark and split the text on LF or CRLF."""
    return split(regexp_replace(text, r"\A\ufeff", ""), r"\r?\n")


def split_csv_fields(line: Column | str) -> Column:
    """Split a CSV line into raw fields, keeping quotes and padding. See `parse_csv_value`."""
    line = as_column(line)
    quote_aware = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA))
    return when(line.contains('"'), quote_aware).otherwise(split(line, ","))


def parse_csv_value(field: Column) -> Column:
    """Unquote and trim a CSV field, returning null if it is empty."""
    unquoted = replace(regexp_replace(field, _QUOTED_FIELD, "$1"), lit('""'), lit('"'))
    return trim_to_null(when(ltrim(field).startswith('"'), unquoted).otherwise(field))


def parse_csv_header(lines: Column | str) -> Column:
    """Parse the column names from the first line."""
    return transform(split_csv_fields(get(lines, 0)), parse_csv_value)


def header_position(header: Column | str, name: str) -> Column:
    """Return the 1-based position of the first occurrence of `name`, or null if it is missing."""
    return nullif(array_position(header, name), lit(0)).cast("int")


def csv_value_at(fields: Column | str, position: Column | str) -> Column:
    """Parse the field at a 1-based position, returning null if the line has too few fields."""
    return parse_csv_value(try_element_at(fields, position))


def parse_decimal(text: Column | str) -> Column:
    """Parse a finite number in plain or scientific notation.

    Returns null for anything else, such as 'NaN', '$12.5' or '1,000'.
    """
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_iso_date(text: Column | str) -> Column:
    """Parse a YYYY-MM-DD date, returning null if it is malformed or not a valid date."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_json_object(text: Column | str, fields: str) -> Column:
    """Parse a JSON object with the DDL schema `fields`; null unless the text is one JSON value.

    `from_json` ignores anything after the first value. To detect trailing content, the text is
    also parsed as the first element of an array whose second element is a sentinel. The sentinel
    is the text's own hash, so the input cannot spoof it.
    """
    strict_options = {"allowSingleQuotes": "false"}
    sentinel = sha2(text, 224)
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    is_single_value = (
        get(from_json(wrapped, "array<string>", strict_options), 1) == sentinel
    )
    return from_json(when(is_single_value, as_column(text)), fields, strict_options)
