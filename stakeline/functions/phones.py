"""Normalize ids, phone numbers and nicknames from manually maintained lists and directory lookup results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, concat_ws, lit, lower, regexp_replace

from stakeline.functions.delimited import strip_space

# Missing-value placeholders found in manual entries and spreadsheets.
ID_PLACEHOLDERS = ("-", "None", "null", "NULL")
PHONE_PLACEHOLDERS = ("", "-", "--")

# Keywords that identify a contact list's first record as a header.
HEADER_KEYWORDS = ("id", "mobile", "phone", "用户", "手机号")


def normalize_nickname(cell: Column) -> Column:
    return strip_space(coalesce(cell, lit("")))


def normalize_phone(cell: Column) -> Column:
    """Strip surrounding whitespace, quotes and the ``.0`` that spreadsheets append to integers. Null becomes empty."""
    stripped = strip_space(btrim(btrim(normalize_nickname(cell), lit('"')), lit("'")))
    return regexp_replace(stripped, r"^(\d+)\.0\z", "$1")


def normalize_contact_id(cell: Column) -> Column:
    """Apply :func:`normalize_phone`, then replace missing-id placeholders with an empty string."""
    return regexp_replace(
        normalize_phone(cell), rf"^(?:{'|'.join(ID_PLACEHOLDERS)})\z", ""
    )


def is_masked(phone: Column) -> Column:
    return phone.contains("*")


def is_usable_phone(phone: Column) -> Column:
    """Check that a phone number is not null, a placeholder or masked. The result is never null."""
    return phone.isNotNull() & ~phone.isin(*PHONE_PLACEHOLDERS) & ~is_masked(phone)


def looks_like_header(*cells: Column) -> Column:
    return lower(concat_ws(" ", *cells)).rlike("|".join(HEADER_KEYWORDS))
