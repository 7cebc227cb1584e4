"""Parse exported text cells into typed values. Malformed values become null regardless of the session's ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    ltrim,
    replace,
    rtrim,
    substring_index,
    when,
)

# Spark's casts also accept "1d", "NaN" or a time without seconds, so each cast is guarded by a regex of valid formats.
_NUMBER_CHARACTERS = r"-+.0123456789eE \t\n\x0B\f\r"
# A failed cast incurs the cost of an exception, so values such as "--" are rejected before casting.
_HAS_DIGIT = r"(?=\D*+\d)"
_PLAIN_NUMBER_PATTERN = r"^[-.\d]++(?<=\d)\z"
_DATE_PREFIX_PATTERN = r"^ *(?!0000)\d{4}([-/])\d\d?\1\d\d?"
_DATE_PATTERN = _DATE_PREFIX_PATTERN + r" *\z"
_TIMESTAMP_PATTERN = _DATE_PREFIX_PATTERN + r" +\d\d?:\d\d?:\d\d? *\z"


def clean_id(cell: Column) -> Column:
    """Strip the apostrophes that stop spreadsheets from reading an id as a number. Spaces and zeros are preserved."""
    # Trim only when needed: trimming copies the string, and a right trim indexes every character first.
    apostrophe = lit("'")
    trimmed = when(cell.endswith(apostrophe), btrim(cell, apostrophe)).when(
        cell.startswith(apostrophe), ltrim(cell, apostrophe)
    )
    return trimmed.otherwise(cell)


def clean_order_id(cell: Column) -> Column:
    """Strip surrounding quotes and leading whitespace from an order id. Null becomes an empty string."""
    text = coalesce(cell, lit(""))
    has_quotes = text.contains("'") | text.contains('"')
    unquoted = when(has_quotes, btrim(btrim(text, lit("'")), lit('"'))).otherwise(text)
    return ltrim(unquoted, lit(" \t\n\v\f\r"))


def unquote_text(cell: Column) -> Column:
    """Remove the second layer of CSV quoting from a free-text cell. Null becomes an empty string."""
    return replace(btrim(coalesce(cell, lit("")), lit('"')), lit('""'), lit('"'))


def _parse_finite_number(text: Column) -> Column:
    number = text.try_cast("double")
    # Subexpression elimination evaluates the cast once, in a separate method that the JIT compiler handles well.
    return when(number - number == 0, number)


def parse_amount(cell: Column) -> Column:
    """Parse an amount such as ``'1,234.50`` or ``1.2E+3``. Null becomes 0; malformed values become null."""
    text = coalesce(cell, lit("0"))
    is_number = text.rlike(rf"^{_HAS_DIGIT}[{_NUMBER_CHARACTERS},']*+\z")
    return _parse_finite_number(
        when(text.rlike(_PLAIN_NUMBER_PATTERN), text).when(
            is_number, replace(clean_id(text), lit(","))
        )
    )


def parse_level(cell: Column) -> Column:
    """Parse a level, rounding to the nearest integer with ties away from zero."""
    is_number = cell.rlike(rf"^{_HAS_DIGIT}[{_NUMBER_CHARACTERS}]*+\z")
    return when(is_number, F.round(cell.try_cast("double")).try_cast("int"))


def parse_time(cell: Column) -> Column:
    """Parse a timestamp such as ``2026-03-04 05:06:07`` or ``2026/3/4 5:06:07``, ignoring the session time zone."""
    date_part = substring_index(ltrim(cell), " ", 1)
    time_part = substring_index(rtrim(cell), " ", -1)
    normalized = concat(replace(date_part, lit("/"), lit("-")), lit(" "), time_part)
    # Most timestamps can be cast directly, without normalization.
    castable = when(cell.contains("/") | cell.contains("  "), normalized).otherwise(
        cell
    )
    return when(cell.rlike(_TIMESTAMP_PATTERN), castable.try_cast("timestamp_ntz"))


def parse_day(cell: Column) -> Column:
    """Parse a date-only string such as ``2026/3/4`` or ``2026-03-04``."""
    return when(
        cell.rlike(_DATE_PATTERN), replace(cell, lit("/"), lit("-")).try_cast("date")
    )


def id_as_number(user_id: Column) -> Column:
    """Cast a string id to the bigint value it would have if stored as a number."""
    return when(user_id.rlike(r"^ *[+-]?\d+ *\z"), user_id.try_cast("bigint"))
