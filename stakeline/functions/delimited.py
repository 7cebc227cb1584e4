"""Parse delimited text stored in a column.

Spark's CSV reader requires paths, one delimiter and one column count per scan, and does not number records. Input files
arrive as bytes, have ragged rows and depend on record order, so they are split with two regexes instead. Both use only
possessive quantifiers, so they run in linear time and constant stack space on fields of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# "§" is the delimiter placeholder. A quote opens a quoted span only at the start of a field; elsewhere it is literal.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_RECORD_PATTERN = (
    rf'(?:(?<![^§\n])"{_QUOTED_CONTENT_PATTERN}"?|[^"\r\n]++|"|\r(?!\n))++'
)
_FIELD_PATTERN = rf'[§]((?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^§]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)^"({_QUOTED_CONTENT_PATTERN})"?(.*)'

# A quoted span as matched by the record pattern: the only place where a line break does not end a record.
QUOTED_SPAN_PATTERN = rf'"(?<![^§\n]"){_QUOTED_CONTENT_PATTERN}"?'


def _build_pattern(template: str, delimiter: Column | str) -> Column:
    return replace(lit(template), lit("§"), lit(delimiter))


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def split_records(text: Column, delimiter: Column | str = ",") -> Column:
    """Split text into an ordered array of records, skipping empty lines and preserving quoted line breaks."""
    return regexp_extract_all(text, _build_pattern(_RECORD_PATTERN, delimiter), 0)


def extract_first_record(text: Column) -> Column:
    """Return the first record of comma-separated text, or an empty string if there is none."""
    return regexp_extract(text, _RECORD_PATTERN.replace("§", ","), 0)


def _unquote(cell: Column) -> Column:
    unescaped = replace(
        regexp_extract(cell, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    return when(
        cell.startswith('"'),
        concat(unescaped, regexp_extract(cell, _QUOTED_FIELD_PATTERN, 2)),
    ).otherwise(cell)


def split_fields(record: Column, delimiter: Column | str = ",") -> Column:
    """Split a record into unquoted, untrimmed fields. Records without quotes use a plain split."""
    delimiter_col = lit(delimiter)
    parsed_fields = transform(
        regexp_extract_all(
            concat(delimiter_col, record),
            _build_pattern(_FIELD_PATTERN, delimiter_col),
            1,
        ),
        _unquote,
    )
    return when(record.contains('"'), parsed_fields).otherwise(
        split(record, concat(lit("\\"), delimiter_col))
    )


def parse_header(text: Column) -> Column:
    """Return the trimmed fields of the first record of comma-separated text, with byte-order marks removed."""
    return transform(
        split_fields(replace(extract_first_record(text), lit(BOM))), strip_space
    )


def file_name(path: Column) -> Column:
    """Return the part of a path after its last slash."""
    return substring_index(path, "/", -1)
