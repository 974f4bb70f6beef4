"""Strict parsers for raw text. Unparseable values become null, so a malformed cell never fails a task."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

from matchup_analytics.functions.numbers import is_finite

# CSV values that are treated as null.
NULL_MARKERS = ("", "NA", "NaN")

# Validate the format explicitly, since Spark's casts also accept "1d", "Infinity" and "2024-10-08 junk".
_NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

_CSV_FIELD_PATTERN = r',((?:"[^"]*+")*+[^,]*+)'


def split_csv_line(line: Column) -> Column:
    """Split a CSV line with any number of fields on unquoted commas, preserving the quotes."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN))
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def csv_value(cell: Column) -> Column:
    """Unquote and unescape a CSV cell, returning null if it matches a null marker."""
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    null_markers = [*NULL_MARKERS, *(f'"{marker}"' for marker in NULL_MARKERS)]
    return (
        when(cell.isin(null_markers), None)
        .when(cell.startswith('"') & cell.endswith('"'), unquoted)
        .otherwise(cell)
    )


def to_number(text: Column) -> Column:
    """Parse decimal or scientific notation into a finite double."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & is_finite(number), number)


def to_date(text: Column) -> Column:
    """Parse a valid year-month-day date. Leading zeros in the month and day are optional."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))
