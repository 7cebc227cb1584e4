"""Exact bitmap sets of row ids, used to compare ids without shuffling the full rows.

Each block covers 64 consecutive ids. Dense ids need one row per block; sparse ids need at most one row each.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stakeline.functions.expressions import to_aliased_columns
from stakeline.runtime import union_all

_BLOCK_INDEX = "shiftright(row_id, 6)"
_BIT_MASK = "shiftleft(1L, int(row_id & 63))"


def intersect_ids(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return a bitmap of the ``row_id`` values present in both DataFrames."""

    def build_bitmap(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(expr(_BLOCK_INDEX).alias("_block")).agg(
            expr(f"bit_or({_BIT_MASK})").alias(name)
        )

    joined = build_bitmap(left, "ours").join(build_bitmap(right, "theirs"), "_block")
    return joined.selectExpr("_block", "ours & theirs AS _members").filter(
        "_members != 0"
    )


def split_by_ids(df: DataFrame, id_bitmap: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows by looking up ``row_id`` in a bitmap from :func:`intersect_ids`."""
    joined = df.join(id_bitmap, expr(f"{_BLOCK_INDEX} = _block"), "left")
    is_member = expr(f"coalesce(_members & {_BIT_MASK}, 0) != 0")
    return joined.filter(is_member).select(*df.columns), joined.filter(
        ~is_member
    ).select(*df.columns)


def find_days_with_id_conflicts(
    incoming: DataFrame, existing: DataFrame, days: Collection[date | None]
) -> set[date | None]:
    """Return the load ``days`` on which an incoming ``row_id`` may be null, duplicated or already in ``existing``.

    False positives are possible, but false negatives are not.
    """
    incoming_bits = incoming.selectExpr(
        f"{_BLOCK_INDEX} AS block", f"{_BIT_MASK} AS offered", "1 AS copies", "dt"
    )
    combined = union_all(
        [
            incoming_bits,
            existing.selectExpr(f"{_BLOCK_INDEX} AS block", f"{_BIT_MASK} AS known"),
        ]
    )
    has_conflict = "sum(copies) > coalesce(bit_count(bit_or(offered)), 0) OR (bit_or(offered) & bit_or(known)) != 0"
    blocks = combined.groupBy("block").agg(
        *to_aliased_columns(
            {"clash": has_conflict, "first_day": "min(dt)", "last_day": "max(dt)"}
        )
    )
    # Safe to collect: the result is bounded by the number of distinct date ranges.
    date_ranges = (
        blocks.filter("clash").select("first_day", "last_day").distinct().collect()
    )
    return {
        day
        for day in days
        if any(
            day is None or (first and first <= day <= last)
            for first, last in date_ranges
        )
    }
