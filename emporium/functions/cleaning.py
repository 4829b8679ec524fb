"""Cleaning and strict type conversion of raw text columns.

The helpers return Spark SQL expression text.  A whole projection is then
handed to Spark in one ``selectExpr`` call, which keeps plan construction
cheap however many columns a table has, and every expression still runs
inside whole-stage code generation.
"""

from __future__ import annotations

# The only accepted text form of a timestamp: 'YYYY-MM-DD HH:MM:SS'.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def clean_sql(column: str) -> str:
    """Trim leading and trailing U+0020 spaces; an empty result becomes NULL.

    ``trim`` removes the space character only, so tabs and line breaks stay.
    """
    return f"nullif(trim({quote(column)}), '')"


def blank_sql(column: str) -> str:
    """True when the value is NULL, empty or only U+0020 spaces."""
    return f"(coalesce(trim({quote(column)}), '') = '')"


def converted_sql(column: str, type_name: str, label: str) -> str:
    """Clean ``column`` and convert it to ``type_name``, failing the job on a bad value.

    NULL and blank values become NULL.  Any other value that does not convert
    (bad syntax, out of range, too many integer digits for a decimal, a
    timestamp not in 'YYYY-MM-DD HH:MM:SS' form) raises an error naming the
    column and the value, whatever the session's ANSI setting.  Decimals
    round extra fraction digits half away from zero.
    """
    value = clean_sql(column)
    typed = f"try_cast({value} AS {type_name})"
    bad = f"{value} IS NOT NULL AND {typed} IS NULL"
    if type_name == "timestamp_ntz":
        bad = f"{value} IS NOT NULL AND ({typed} IS NULL OR NOT {value} RLIKE r'{TIMESTAMP_PATTERN}')"
    message = f"concat('cannot convert {label} to {type_name}: \"', {value}, '\"')"
    return f"CASE WHEN {bad} THEN raise_error({message}) ELSE {typed} END"

