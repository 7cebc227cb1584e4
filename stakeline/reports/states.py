"""Reports on label distributions and churn state transitions."""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from stakeline.functions.dates import date_literal
from stakeline.functions.expressions import to_select_exprs, array_sql
from stakeline.operators.features import GAPS
from stakeline.operators.labels import LABELS, with_labels
from stakeline.parameters import Parameters
from stakeline.runtime import union_all


def unpivot_labels(per_combination: DataFrame) -> DataFrame:
    """Unpivot the seven label columns into rows. The input is pre-aggregated by label combination to limit fan-out."""
    id_columns = [name for name in per_combination.columns if name not in LABELS]
    return per_combination.unpivot(
        id_columns, list(LABELS), "label_name", "label_value"
    )


def with_churn_state(df: DataFrame, parameters: Parameters) -> DataFrame:
    """Add the gap columns and ``state_4``, derived from ``as_of_date``, ``last_bet_day`` and ``last_recharge_day``."""
    return with_labels(
        df.selectExpr("*", *to_select_exprs(GAPS)), parameters, ["state_4"]
    )


def label_distribution(history: DataFrame) -> DataFrame:
    """Compute the count and share of users per day, label and value. Null is counted as a separate value."""
    combinations = history.groupBy("as_of_date", *LABELS).count()
    label_groups = unpivot_labels(combinations).groupBy(
        "as_of_date", "label_name", "label_value"
    )
    return label_groups.agg(F.sum("count").alias("user_count")).selectExpr(
        "*",
        "user_count / sum(user_count) OVER (PARTITION BY as_of_date, label_name) AS user_share",
    )


def state_changes(history: DataFrame, from_date: date, to_date: date) -> DataFrame:
    """Return users present in both snapshots whose churn state differs between the two dates."""

    def get_state_on(day: date, alias: str) -> Column:
        return expr(f"max(state_4) FILTER (WHERE as_of_date = DATE '{day}') AS {alias}")

    snapshots = history.filter(
        col("as_of_date").isin(date_literal(from_date), date_literal(to_date))
    )
    pairs = snapshots.groupBy("user_id").agg(
        get_state_on(from_date, "from_state"), get_state_on(to_date, "to_state")
    )
    return pairs.filter("from_state != to_state")


def _inactivity_intervals(
    users: DataFrame, activity: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Split each user's timeline into ``[biz_date, next_date)`` intervals with no bets or deposits after day one."""
    user_starts = users.filter("register_time IS NOT NULL").selectExpr(
        "user_id",
        f"greatest(CAST(register_time AS date), DATE '{start_date}') AS biz_date",
        "true AS starts",
    )
    activity_flags = activity.selectExpr(
        "user_id", "biz_date", "bet_cnt > 0 AS bets", "recharge_cnt_success > 0 AS pays"
    )
    user_days = (
        union_all([user_starts, activity_flags])
        .groupBy("user_id", "biz_date")
        .agg(*(F.max(flag).alias(flag) for flag in ("starts", "bets", "pays")))
        .filter(col("biz_date") <= date_literal(end_date))
    )
    user_window = "OVER (PARTITION BY user_id ORDER BY biz_date)"
    return user_days.selectExpr(
        "user_id",
        "biz_date",
        f"lead(biz_date, 1, DATE '{end_date}' + 1) {user_window} AS next_date",
        f"max(starts) {user_window} AS started",
        f"max(IF(bets, biz_date, NULL)) {user_window} AS last_bet_day",
        f"max(IF(pays, biz_date, NULL)) {user_window} AS last_recharge_day",
    ).filter("started")


def _threshold_crossing_dates(parameters: Parameters) -> Iterator[str]:
    """Yield SQL expressions for the dates on which an inactivity gap reaches a threshold."""
    gap_limits = {
        "last_bet_day": (
            parameters.stable_b_gap_threshold,
            parameters.lost_b_gap_threshold,
        ),
        "last_recharge_day": (
            parameters.stable_r_gap_threshold,
            parameters.lost_r_gap_threshold,
        ),
    }
    for date_col, limits in gap_limits.items():
        yield from (
            f"date_add({date_col}, {math.ceil(limit)})"
            for limit in limits
            if 0 < limit < date.max.toordinal()
        )


def state_spells(
    users: DataFrame,
    activity: DataFrame,
    start_date: date,
    end_date: date,
    parameters: Parameters,
) -> DataFrame:
    """Return each registered user's spells (consecutive days in one churn state) from ``start_date`` to ``end_date``.

    A state can change only on a day with activity or when a gap reaches a threshold. Only those days are labelled, so
    the cost scales with activity rather than with the length of the date range.
    """
    candidates = (
        _inactivity_intervals(users, activity, start_date, end_date)
        .selectExpr(
            "*",
            f"explode({array_sql(['biz_date', *_threshold_crossing_dates(parameters)])}) AS as_of_date",
        )
        .filter("as_of_date >= biz_date AND as_of_date < next_date")
    )
    user_window = "OVER (PARTITION BY user_id ORDER BY as_of_date)"
    changes = (
        with_churn_state(candidates, parameters)
        .selectExpr(
            "user_id",
            "as_of_date",
            "state_4",
            f"lag(state_4) {user_window} AS state_before",
        )
        .filter("NOT state_4 <=> state_before")
    )
    next_start = f"lead(as_of_date, 1, DATE '{end_date}' + 1) {user_window}"
    return changes.selectExpr(
        "user_id",
        "as_of_date AS first_day",
        f"date_sub({next_start}, 1) AS last_day",
        "state_4",
        f"bigint(datediff({next_start}, as_of_date)) AS day_count",
        f"lead(state_4) {user_window} AS next_state",
    )


def transition_matrix(spells: DataFrame) -> DataFrame:
    """Compute the daily transition matrix between churn states.

    Each spell contributes ``day_count - 1`` self-transitions and one transition to its next state, if any.
    """
    transitions = spells.selectExpr(
        "user_id",
        "state_4 AS from_state",
        "stack(2, state_4, day_count - 1, next_state, 1L) AS (to_state, moves)",
    )
    return (
        transitions.filter("to_state IS NOT NULL AND moves > 0")
        .groupBy("from_state", "to_state")
        .agg(
            F.sum("moves").alias("move_count"),
            count_distinct("user_id").alias("user_count"),
        )
        .selectExpr(
            "*",
            "move_count / sum(move_count) OVER (PARTITION BY from_state) AS move_share",
        )
    )
