"""Diff users, orders and daily profile measures between two warehouse versions.

Late corrections alter days that finance has already reported and accounts that downstream systems have already copied.
Versions share unchanged data files, so only data rewritten between them is read and compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from stakeline.functions.expressions import inline_sql, struct_sql
from stakeline.operators.profile import MEASURES, PROFILE_KEY
from stakeline.plans.mart import get_user_table
from stakeline.runtime import Materializer, materialize, union_all
from stakeline.sources.layouts import ORDER_SOURCES, USER, Source
from stakeline.sources.tables import PROFILE
from stakeline.sources.warehouse import Warehouse


def open_version(warehouse: Warehouse, version: int) -> Warehouse:
    """Open a separate view of the warehouse, pinned to a retained version."""
    view = Warehouse(warehouse.spark, warehouse.root)
    view.refresh(version)
    return view


def restated_users(
    earlier: Warehouse, later: Warehouse, keep: Materializer = materialize
) -> DataFrame:
    """Return ``user_id, change, changed_columns`` for accounts that differ, ignoring re-exports of identical values."""
    columns = [field.name for field in USER.fields if field.name != USER.record_id]
    diff = _diff_by_key(
        *get_user_table(later).rewritten_since(get_user_table(earlier), keep),
        [USER.record_id],
        columns,
    )
    changed_names_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in sorted(columns)
    )
    changed_columns_sql = (
        f"IF(change = 'changed', concat_ws(',', {changed_names_sql}), NULL)"
    )
    return diff.selectExpr(
        "user_id", "change", f"{changed_columns_sql} AS changed_columns"
    )


def restated_orders(
    earlier: Warehouse, later: Warehouse, sources: Sequence[Source] = ORDER_SOURCES
) -> DataFrame:
    """Return deposits and withdrawals whose user, business date, status or amount differs, with old and new values."""

    def diff_source(source: Source) -> DataFrame:
        amount_column = MEASURES[f"{source.name}_amt_success"].amount
        output_columns = {
            "user_id": "user_id",
            "biz_date": "biz_date",
            "status_raw": "status_raw",
            "amount": amount_column,
        }
        diff = _diff_by_key(
            *_read_changed_partitions(earlier, later, source.fact_table),
            [source.record_id],
            [*output_columns.values()],
        )
        return diff.selectExpr(
            f"'{source.name}' AS source_name",
            f"{source.record_id} AS order_id",
            "change",
            *(f"new.{column} AS {name}" for name, column in output_columns.items()),
            *(
                f"old.{column} AS {name}_before"
                for name, column in output_columns.items()
            ),
        )

    return union_all(map(diff_source, sources))


def restated_profile(earlier: Warehouse, later: Warehouse) -> DataFrame:
    """Return ``user_id, biz_date, measure, value_before, value`` per changed measure. Missing rows count as zero."""
    diff = _diff_by_key(
        *_read_changed_partitions(earlier, later, PROFILE), PROFILE_KEY, [*MEASURES]
    )

    def build_measure_struct(name: str) -> str:
        old = f"coalesce(old.{name}, 0)"
        new = f"coalesce(new.{name}, 0)"
        values = {"value_before": f"double({old})", "value": f"double({new})"}
        return struct_sql(measure=repr(name), **values, same=f"{old} = {new}")

    return (
        diff.selectExpr(*PROFILE_KEY, inline_sql(map(build_measure_struct, MEASURES)))
        .filter("NOT same")
        .drop("same")
    )


def _read_changed_partitions(
    earlier: Warehouse, later: Warehouse, table_name: str
) -> tuple[DataFrame, DataFrame]:
    """Return the old and new rows of partitions whose files differ. A table missing from ``earlier`` reads as empty."""
    changed_days = later.days_changed_since(table_name, earlier.day_marks(table_name))
    current = later.read(table_name, changed_days)
    return (
        earlier.read(table_name, changed_days)
        if earlier.has(table_name)
        else current.filter("false")
    ), current


def _diff_by_key(
    old: DataFrame, new: DataFrame, join_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return keys whose ``columns`` differ, with the values as ``old`` and ``new`` structs and the ``change`` type."""
    before = old.select(*join_keys, struct(*columns).alias("old"))
    after = new.select(*join_keys, struct(*columns).alias("new"))
    change_type_sql = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        before.join(after, list(join_keys), "full")
        .filter("NOT (old <=> new)")
        .withColumn("change", expr(change_type_sql))
    )
