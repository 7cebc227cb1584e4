"""Data quality checks on the amounts that the warehouse aggregates."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from stakeline.functions.cleaning import parse_amount
from stakeline.functions.expressions import inline_sql, struct_sql, sum_columns
from stakeline.functions.money import SUMMAND_TYPE, cast_money_sql
from stakeline.operators.gates import AMOUNT_TOLERANCE
from stakeline.operators.profile import MEASURES, get_amount_measure
from stakeline.operators.staging import stage
from stakeline.runtime import materialize, union_all
from stakeline.sources.layouts import RECHARGE, SOURCES, USER, WITHDRAW, Source

# Per order source: the lifetime total column in the user exports, and the timestamp when an order counts toward it.
_PLATFORM_TOTALS = {
    RECHARGE: ("lifetime_recharge_amt_raw", "pay_time"),
    WITHDRAW: ("lifetime_withdraw_amt_raw", "finish_time"),
}
_ACCOUNT_KEY = ["user_id", "source_name"]


def _reported_totals(raw_users: DataFrame) -> DataFrame:
    """Return the lifetime totals in user exports. Unlike in staging, missing values are skipped, not treated as 0."""
    columns = {source: column for source, (column, _) in _PLATFORM_TOTALS.items()}
    versions = stage(
        raw_users,
        USER,
        postponed=[field for field in USER.fields if field.name in columns.values()],
    )
    unpivot = inline_sql(
        struct_sql(source_name=repr(source.name), cell=column)
        for source, column in columns.items()
    )
    non_null = versions.selectExpr(
        "user_id", "ingested_at AS moment", "row_id", unpivot
    ).filter("cell IS NOT NULL")
    parsed = non_null.withColumn("total", parse_amount(col("cell"))).filter(
        "total IS NOT NULL"
    )
    return parsed.withColumn(
        "total",
        expr(cast_money_sql("total", f"'row ' || row_id || ' of {USER.raw_table}'")),
    )


def _paid_orders(facts: DataFrame, source: Source) -> DataFrame:
    paid = MEASURES[get_amount_measure(source)]
    ts_col = _PLATFORM_TOTALS[source][1]
    return facts.filter(
        f"status_raw = '{paid.status}' AND {ts_col} IS NOT NULL"
    ).selectExpr(
        "user_id",
        f"'{source.name}' AS source_name",
        f"{ts_col} AS moment",
        "1L AS orders",
        f"{paid.term} AS amount",
    )


def reconcile_platform_totals(
    raw_users: DataFrame, facts: Mapping[Source, DataFrame]
) -> DataFrame:
    """Return intervals between a user's exports where the change in the platform's total does not match the orders.

    Reported totals and orders form one timeline per user and source, so an interval's orders are a difference of
    running sums. To limit skew, the window is partitioned by day and only one row per day is carried forward, which
    spreads a high-volume user across many tasks.
    """
    events = union_all(
        [
            _reported_totals(raw_users),
            *(_paid_orders(df, source) for source, df in facts.items()),
        ]
    )
    by_timestamp = events.groupBy(*_ACCOUNT_KEY, "moment").agg(
        max_by("total", "row_id").alias("total"), *sum_columns(["orders", "amount"])
    )
    intraday_window = "OVER (PARTITION BY user_id, source_name, day ORDER BY moment)"
    sums = {
        name: f"coalesce(sum({name}) {intraday_window}, 0)"
        for name in ("orders", "amount")
    }
    snapshot_sql = (
        f"IF(total IS NULL, NULL, {struct_sql(moment='moment', total='total', **sums)})"
    )
    timeline = materialize(
        by_timestamp.withColumn("day", col("moment").cast("date"))
        .withColumn("reading", expr(snapshot_sql))
        .withColumn("earlier", expr(f"lag(reading) IGNORE NULLS {intraday_window}"))
    )

    def cumulative_sql(name: str) -> str:
        running = {
            metric: f"{name}.{metric} + {metric}_before"
            for metric in ("orders", "amount")
        }
        return f"IF({name} IS NULL, NULL, {struct_sql(moment=f'{name}.moment', total=f'{name}.total', **running)})"

    daily_window = "OVER (PARTITION BY user_id, source_name ORDER BY day)"
    offsets = (
        timeline.groupBy(*_ACCOUNT_KEY, "day")
        .agg(F.max("reading").alias("closing"), *sum_columns(["orders", "amount"]))
        .withColumns(
            {
                f"{n}_before": expr(
                    f"coalesce(sum({n}) {daily_window}, 0) - coalesce({n}, 0)"
                )
                for n in sums
            }
        )
        .withColumn(
            "opening",
            expr(f"lag({cumulative_sql('closing')}) IGNORE NULLS {daily_window}"),
        )
        .select(*_ACCOUNT_KEY, "day", "orders_before", "amount_before", "opening")
    )
    bounds = [
        f"coalesce({cumulative_sql('earlier')}, opening) AS first",
        f"{cumulative_sql('reading')} AS last",
    ]
    spans = (
        timeline.filter("reading IS NOT NULL")
        .join(offsets, [*_ACCOUNT_KEY, "day"])
        .selectExpr(*_ACCOUNT_KEY, *bounds)
    )
    return spans.selectExpr(
        *_ACCOUNT_KEY,
        "first.moment AS span_start",
        "last.moment AS span_end",
        "last.total - first.total AS platform_amount",
        "last.amount - first.amount AS fact_amount",
        "last.orders - first.orders AS order_count",
    ).filter(f"abs(platform_amount - fact_amount) > {AMOUNT_TOLERANCE:f}")


def invalid_amounts(get_staged: Callable[[Source], DataFrame]) -> DataFrame:
    """Count staged amounts that are unparseable or too large to pass amount validation, per source and column."""

    def count_invalid(source: Source) -> DataFrame:
        column_stats = (
            struct_sql(
                source_name=repr(source.name),
                column_name=repr(name),
                staged_rows="count(*)",
                unreadable=f"count(*) - count({name})",
                too_large=f"count({name}) - count(try_cast({name} AS {SUMMAND_TYPE}))",
            )
            for name, _, kind in source.fields
            if kind == "amount"
        )
        return get_staged(source).selectExpr(inline_sql(column_stats))

    return union_all(map(count_invalid, SOURCES))
