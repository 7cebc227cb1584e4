"""Clean and cast the raw, all-string export rows. Staging only projects and filters, so it never shuffles."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from stakeline.functions import cleaning
from stakeline.sources.layouts import BONUS, Field, Source
from stakeline.sources.tables import LINEAGE_COLUMNS

FULL_DAY_BONUS_VARIANT = "bonus_daily"

_FIELD_PARSERS = {
    "id": cleaning.clean_id,
    "order_id": cleaning.clean_order_id,
    "quoted": cleaning.unquote_text,
    "amount": cleaning.parse_amount,
    "level": cleaning.parse_level,
    "time": cleaning.parse_time,
    "day": cleaning.parse_day,
}


@cache
def _parse_column(field: Field) -> Column:
    return _FIELD_PARSERS[field.kind](col(field.name))


def parse_fields(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Replace the raw strings in the given fields with parsed, typed values."""
    return df.withColumns(
        {
            field.name: _parse_column(field)
            for field in fields
            if field.kind in _FIELD_PARSERS
        }
    )


def parse_raw_rows(
    raw_df: DataFrame, source: Source, postponed: Collection[Field] = ()
) -> DataFrame:
    """Parse all fields except ``postponed`` and derive ``biz_date``, retaining every row and its lineage columns."""
    parsed = parse_fields(
        raw_df, (field for field in source.fields if field not in postponed)
    )
    output_cols = (field.name for field in source.fields if field.kind != "day")
    return parsed.selectExpr(
        "row_id",
        *output_cols,
        f"CAST({source.day_field} AS date) AS biz_date",
        *LINEAGE_COLUMNS,
    )


def stage(
    raw_df: DataFrame, source: Source, postponed: Collection[Field] = ()
) -> DataFrame:
    """Parse raw rows and drop those without a user id. Duplicates and superseded versions are retained."""
    return parse_raw_rows(raw_df, source, postponed).filter("user_id != ''")


def select_authoritative_bonus_files(ledger: DataFrame) -> DataFrame:
    """Select the authoritative bonus file for each load date, along with the number of ``candidates``.

    Claims have no key, so overlapping exports cannot be deduplicated by row. Prefer the full-day export, then the
    latest file, then the highest row count, then the greatest file hash.
    """
    priority = f"""struct(task_variant <=> '{FULL_DAY_BONUS_VARIANT}', coalesce(created_at, inserted_at),
                       coalesce(row_count, 0), file_hash)"""
    return (
        ledger.filter(col("source_name") == BONUS.name)
        .groupBy("dt")
        .agg(
            expr(
                f"max_by(struct(file_hash, filename, task_variant, row_count), {priority}) AS chosen"
            ),
            expr("count(*) AS candidates"),
        )
        .select("dt", "chosen.*", "candidates")
    )


def stage_bonus(raw_df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stage the bonus claims from each load date's authoritative file. Identical rows count as separate claims."""
    claims = stage(raw_df, BONUS)
    # The file list has one row per day regardless of data volume, so broadcast it to avoid shuffling the claims.
    authoritative_files = broadcast(
        select_authoritative_bonus_files(ledger).select("dt", "file_hash")
    )
    return claims.join(
        authoritative_files, ["dt", "file_hash"], "left_semi"
    ).selectExpr(*claims.columns)
