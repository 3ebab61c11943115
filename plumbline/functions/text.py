"""Column expressions for formatting report text.

Numbers are formatted with `format_number`, which rounds half to even on the double's exact value.
`format_string` would round half up.
"""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_number,
    lit,
    lower,
    md5,
    nullif,
    replace,
    substr,
    substring,
    trim,
    upper,
)

from plumbline.functions.numeric import as_column

NOT_AVAILABLE = "n/a"

# The start and length of each group of hex digits in a UUID.
_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def template_placeholders(template: str) -> list[str]:
    return [name for _, name, _, _ in Formatter().parse(template) if name]


def fill(template: str, **fields: Column | str) -> Column:
    """Substitute each `{name}` placeholder from `fields`, falling back to the column of that name.

    Nulls are rendered as 'n/a'.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            field = as_column(fields.get(name, name)).cast("string")
            parts.append(coalesce(field, lit(NOT_AVAILABLE)))
    return concat(*parts)


def format_money(amount: Column | str) -> Column:
    """Format an amount as whole dollars with thousands separators, e.g. '$3,355' or '$-2,435'."""
    return concat(lit("$"), format_number(amount, 0))


def format_percent(fraction: Column | str, decimals: int = 1) -> Column:
    """Format a fraction as a percentage without thousands separators, e.g. '29.1%'."""
    digits = format_number(as_column(fraction) * 100, decimals)
    return concat(replace(digits, lit(",")), lit("%"))


def sentence_case(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def normalize_symbol(symbol: Column | str) -> Column:
    return upper(trim_to_null(symbol))


def deterministic_uuid(*parts: Column | str) -> Column:
    """Hash `parts` into a UUID-formatted id that is stable across reruns."""
    digest = md5(concat_ws("\x1f", *(as_column(part).cast("string") for part in parts)))
    return concat_ws("-", *(substring(digest, *group) for group in _UUID_GROUPS))
