"""Data quality checks that determine whether an overview can be published.

Each check returns rows of ``(run_date, check_name, severity, observed, passed)`` and covers multiple dates in one pass.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
)

from stakeline.functions.dates import date_array, date_literal, is_in_dates
from stakeline.functions.expressions import inline_sql, struct_sql
from stakeline.functions.money import MONEY_TYPE, cast_money_sql
from stakeline.operators.export_windows import ORDER_OVERLAP_DAYS
from stakeline.operators.facts import filter_keyed_versions
from stakeline.runtime import literal_table, union_all
from stakeline.sources.layouts import Source
from stakeline.vocabulary import CHURN_STATES

ERROR = "error"
NOTICE = "notice"
AMOUNT_TOLERANCE = 0.000001
DRIFT_MIN_ORDERS = 100


def status_drift(
    staged_by_source: Mapping[Source, DataFrame],
    check_dates: Collection[date],
    min_orders: int = DRIFT_MIN_ORDERS,
) -> DataFrame:
    """Count the orders in the overlap window, and those seen with multiple statuses, per source and date.

    ``notice`` is set when there are at least ``min_orders`` orders and no status changes, which suggests that the
    overlapping exports may have stopped working.
    """
    start_date = min(check_dates) - timedelta(days=ORDER_OVERLAP_DAYS - 1)
    end_date = max(check_dates)
    versions = union_all(
        filter_keyed_versions(staged_df, source)
        .filter(
            col("biz_date").between(date_literal(start_date), date_literal(end_date))
        )
        .selectExpr(
            f"{source.record_id} AS record_id",
            f"'{source.name}' AS source_name",
            "biz_date",
            "status_raw",
        )
        for source, staged_df in staged_by_source.items()
    )
    export_dates = array(
        *(date_add("biz_date", offset) for offset in range(ORDER_OVERLAP_DAYS))
    )
    orders = (
        versions.distinct()
        .withColumn("check_date", explode(export_dates))
        .filter(is_in_dates("check_date", check_dates))
        .groupBy("record_id", "source_name", "check_date")
        .agg(expr("min(status_raw) != max(status_raw) AS changed"))
    )
    source_date_pairs = [
        (source.name, day) for source in staged_by_source for day in check_dates
    ]
    return (
        union_all(
            [
                orders,
                literal_table(
                    orders.sparkSession,
                    source_date_pairs,
                    "source_name string, check_date date",
                ),
            ]
        )
        .groupBy("source_name", "check_date")
        .agg(
            count("record_id").alias("order_count"),
            count_if("changed").alias("changed_orders"),
        )
        .withColumn(
            "notice", expr(f"order_count >= {min_orders} AND changed_orders = 0")
        )
    )


def _evaluate_checks(
    metrics_df: DataFrame, severity: str, checks: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Unpivot each run date's metrics into one row per check.

    ``checks`` maps each check name to SQL expressions for its observed value and pass condition.
    """
    result_structs = (
        struct_sql(
            check_name=repr(name),
            severity=repr(severity),
            observed=f"double({observed})",
            passed=f"coalesce({passed}, false)",
        )
        for name, (observed, passed) in checks.items()
    )
    return metrics_df.selectExpr("run_date", inline_sql(result_structs))


def _sum_per_run_date(df: DataFrame, run_dates: Collection[date]) -> DataFrame:
    """Sum every column by ``run_date``, filling in zeros for dates with no rows."""
    date_spine = literal_table(
        df.sparkSession, [(day,) for day in run_dates], "run_date date"
    )
    sum_exprs = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in df.columns
        if name != "run_date"
    )
    return union_all([df, date_spine]).groupBy("run_date").agg(*sum_exprs)


def check_overview(overview: DataFrame, run_dates: Collection[date]) -> DataFrame:
    """Check that each run date's overview is non-empty and has no null keys, future dates or unknown states."""
    valid_states = ", ".join(map(repr, CHURN_STATES))
    violations = {
        "null_keys": "user_id IS NULL OR state_4 IS NULL OR as_of_date IS NULL",
        "future_dates": "as_of_date > run_date",
        "state_domain": f"state_4 NOT IN ({valid_states})",
    }
    flagged_df = overview.selectExpr(
        "run_date",
        "1 AS size",
        *(f"int({condition}) AS {name}" for name, condition in violations.items()),
    )
    checks = {
        "overview_rows": ("size", "size > 0"),
        **{name: (name, f"{name} = 0") for name in violations},
    }
    return _evaluate_checks(_sum_per_run_date(flagged_df, run_dates), ERROR, checks)


def check_bonus_totals(
    claims: DataFrame,
    profile: DataFrame,
    run_dates: Collection[date],
    tolerance: float = AMOUNT_TOLERANCE,
) -> DataFrame:
    """Reconcile bonus claim counts and amounts between the facts and the profile for each run date."""
    fact_values = claims.selectExpr("biz_date", "1L", cast_money_sql("bonus_amt_raw"))
    negated_profile_values = profile.selectExpr(
        "biz_date", "-bonus_cnt", f"-CAST(bonus_amt AS {MONEY_TYPE})"
    )
    signed_values = fact_values.union(negated_profile_values).toDF(
        "run_date", "claims", "amount"
    )
    checks = {
        "bonus_count": ("abs(claims)", "claims = 0"),
        "bonus_amount": (
            "abs(amount)",
            f"double(abs(amount)) <= double('{tolerance}')",
        ),
    }
    return _evaluate_checks(
        _sum_per_run_date(
            signed_values.filter(is_in_dates("run_date", run_dates)), run_dates
        ),
        ERROR,
        checks,
    )


def check_login_freshness(users: DataFrame, run_dates: Collection[date]) -> DataFrame:
    """Check that the latest login across all users is no earlier than the day before each run date."""
    latest_login = users.agg(F.max("last_login_time").cast("date").alias("login_day"))
    login_ages = latest_login.withColumn(
        "run_date", explode(date_array(run_dates))
    ).withColumn("age", datediff("run_date", "login_day"))
    return _evaluate_checks(login_ages, NOTICE, {"login_age": ("age", "age <= 1")})


def check_status_drift(
    staged_by_source: Mapping[Source, DataFrame],
    run_dates: Collection[date],
    min_orders: int,
) -> DataFrame:
    return status_drift(staged_by_source, run_dates, min_orders).selectExpr(
        "check_date AS run_date",
        "concat(source_name, '_drift') AS check_name",
        f"'{NOTICE}' AS severity",
        "double(changed_orders) AS observed",
        "NOT notice AS passed",
    )
