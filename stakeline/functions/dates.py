"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor


def date_literal(day: date) -> Column:
    return expr(f"DATE '{day.isoformat()}'")


def timestamp_literal(timestamp: datetime) -> Column:
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def _date_list_sql(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in dates)


def date_array(dates: Iterable[date]) -> Column:
    return expr(f"CAST(array({_date_list_sql(dates)}) AS array<date>)")


def is_in_dates(column: str, dates: Collection[date | None]) -> Column:
    """Check whether a date column is in ``dates``, where ``None`` matches null dates. The result is never null."""
    non_null_dates = sorted(day for day in dates if day is not None)
    in_predicate = (
        f"{column} IN ({_date_list_sql(non_null_dates)})" if non_null_dates else "false"
    )
    return expr(
        f"{column} IS NULL OR {in_predicate}"
        if None in dates
        else f"{column} IS NOT NULL AND {in_predicate}"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, floored to an integer."""
    return floor((end - start).cast("decimal(18,6)")).cast("bigint")
