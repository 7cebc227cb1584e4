"""Backtest historical labels against subsequent user activity and late-arriving corrections."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from stakeline.functions.expressions import (
    to_select_exprs,
    array_sql,
    to_aliased_columns,
    inline_sql,
    struct_sql,
    sum_columns,
)
from stakeline.operators.facts import filter_keyed_versions, get_latest_versions
from stakeline.operators.features import HAS_RETURNED
from stakeline.operators.labels import LABELS
from stakeline.parameters import Parameters
from stakeline.reports.states import unpivot_labels, with_churn_state
from stakeline.runtime import literal_table, union_all
from stakeline.sources.layouts import BET, RECHARGE
from stakeline.vocabulary import RECHARGE_PAID

# Each day's nightly run completes by this time on the following day.
NIGHTLY_RUN_DONE = time(2)

_MAX_TIMESTAMP_SQL = f"TIMESTAMP_NTZ '{datetime.max}'"
_REPLAY_COMPARISON_COLUMNS = (
    "state_4",
    "lifecycle_tag",
    "total_recharge_amount",
    "wd_rate_long",
)


def label_outcomes(labelled: DataFrame) -> DataFrame:
    """Count users who later bet or paid, per label and value. ``labelled`` must include the ``OUTCOME_METRICS``."""
    aggregations = {
        "user_count": "count(*)",
        "betting_users": "count_if(next_bets > 0)",
        "paying_users": "count_if(next_deposits > 0)",
        "recharge_amount": "sum(next_amount)",
        "returned": f"count_if({HAS_RETURNED})",
    }
    combinations = labelled.groupBy(*LABELS).agg(*to_aliased_columns(aggregations))
    totals = (
        unpivot_labels(combinations)
        .groupBy("label_name", "label_value")
        .agg(*sum_columns(aggregations))
    )
    return totals.withColumn("return_rate", expr("returned / user_count")).drop(
        "returned"
    )


def _highest_threshold_reached(gap: str, grid: range) -> str:
    """Build SQL for the highest threshold in ``grid`` that ``gap`` reaches, defaulting to the lowest threshold."""
    steps = f"greatest({gap} - {grid.start}, 0) DIV {grid.step}"
    return f"int(least({grid.start} + {steps} * {grid.step}, {grid[-1]}))"


def threshold_sweep(features: DataFrame, lost_b: range, lost_r: range) -> DataFrame:
    """Compute precision and recall for every pair of churn thresholds.

    ``features`` must include the gap columns and ``OUTCOME_METRICS``. Each user is counted once, under the strictest
    pair that flags them; cumulative sums over the grid then give the totals for every pair.
    """
    users = features.filter("b_gap IS NOT NULL AND r_gap IS NOT NULL").selectExpr(
        f"{_highest_threshold_reached('b_gap', lost_b)} AS lost_b",
        f"{_highest_threshold_reached('r_gap', lost_r)} AS lost_r",
        f"b_gap >= {lost_b.start} AND r_gap >= {lost_r.start} AS flagged",
        f"NOT {HAS_RETURNED} AS gone",
    )
    grid = literal_table(
        features.sparkSession,
        [(b, r) for b in lost_b for r in lost_r],
        "lost_b int, lost_r int",
    )
    conditions = {
        "flagged_users": "flagged",
        "flagged_gone": "flagged AND gone",
        "all_gone": "gone",
    }
    counts = to_aliased_columns(
        {name: f"count_if({condition})" for name, condition in conditions.items()}
    )
    grid_counts = union_all([users, grid]).groupBy("lost_b", "lost_r").agg(*counts)
    for partition_col, order_col in (("lost_b", "lost_r"), ("lost_r", "lost_b")):
        cumulative_window = (
            f"OVER (PARTITION BY {partition_col} ORDER BY {order_col} DESC)"
        )
        running_totals = {
            "flagged_users": f"sum(flagged_users) {cumulative_window}",
            "flagged_gone": f"sum(flagged_gone) {cumulative_window}",
            "all_gone": f"sum(all_gone) OVER (PARTITION BY {partition_col})",
        }
        grid_counts = grid_counts.selectExpr(
            "lost_b", "lost_r", *to_select_exprs(running_totals)
        )
    return grid_counts.selectExpr(
        "* EXCEPT (all_gone)",
        "try_divide(flagged_gone, flagged_users) AS precision_rate",
        "try_divide(flagged_gone, all_gone) AS recall_rate",
    )


def compare_replay_overviews(after: DataFrame, before: DataFrame) -> DataFrame:
    """Compare each user's overview labels and totals before and after a replay."""
    baseline = before.selectExpr(
        "user_id", *(f"{name} AS {name}_before" for name in _REPLAY_COMPARISON_COLUMNS)
    )
    same_labels = (
        "state_4 <=> state_4_before AND lifecycle_tag <=> lifecycle_tag_before"
    )
    compared = after.select("user_id", *_REPLAY_COMPARISON_COLUMNS).join(
        baseline, "user_id", "left"
    )
    return compared.withColumn("relabelled", ~expr(same_labels))


def _last_days_as_of(
    df: DataFrame, snapshots: Sequence[tuple[str, str]], predicate: str, alias: str
) -> DataFrame:
    """Return an array per user with the latest ``biz_date`` for each ``(as-of date, cutoff)`` snapshot.

    ``predicate`` is a SQL template that is formatted with the cutoff to select the rows visible in that snapshot.
    """
    exprs = (
        f"max(biz_date) FILTER (WHERE biz_date <= {day} AND {predicate.format(cutoff)})"
        for day, cutoff in snapshots
    )
    return df.groupBy("user_id").agg(expr(array_sql(exprs)).alias(alias))


def label_restatement(
    users: DataFrame,
    recharges: DataFrame,
    bets: DataFrame,
    dates: Sequence[date],
    parameters: Parameters,
) -> DataFrame:
    """Count users by their churn state as of each date's nightly run and as restated from current facts.

    All three inputs are staged versions, and each is read once. A snapshot pairs an as-of date with an ingestion
    cutoff (``moment``). Only for orders can the selected version change, so only they are exploded per cutoff.
    """
    run_ends = {
        day: datetime.combine(day + timedelta(days=1), NIGHTLY_RUN_DONE)
        for day in dates
    }
    snapshots = [
        (f"DATE '{day}'", cutoff)
        for day in run_ends
        for cutoff in (f"TIMESTAMP_NTZ '{run_ends[day]}'", _MAX_TIMESTAMP_SQL)
    ]
    cutoffs_sql = array_sql(sorted({cutoff for _, cutoff in snapshots}))

    loaded = recharges.selectExpr("*", f"explode({cutoffs_sql}) AS moment").filter(
        "ingested_at < moment"
    )
    paid = get_latest_versions(loaded, RECHARGE, within=["moment"]).filter(
        col("status_raw") == RECHARGE_PAID
    )
    per_user = (
        users.groupBy("user_id")
        .agg(F.min("ingested_at").alias("first_loaded"))
        .join(
            _last_days_as_of(
                filter_keyed_versions(bets, BET),
                snapshots,
                "ingested_at < {}",
                "bet_days",
            ),
            "user_id",
            "left",
        )
        .join(
            _last_days_as_of(paid, snapshots, "moment = {}", "paid_days"),
            "user_id",
            "left",
        )
    )
    snapshot_structs = (
        struct_sql(
            as_of_date=day,
            moment=cutoff,
            last_bet_day=f"bet_days[{i}]",
            last_recharge_day=f"paid_days[{i}]",
        )
        for i, (day, cutoff) in enumerate(snapshots)
    )
    user_snapshots = per_user.selectExpr(
        "user_id", "first_loaded", inline_sql(snapshot_structs)
    ).filter("first_loaded < moment")
    return (
        with_churn_state(user_snapshots, parameters)
        .groupBy("user_id", "as_of_date")
        .agg(
            expr(
                f"max(state_4) FILTER (WHERE moment < {_MAX_TIMESTAMP_SQL}) AS state_then"
            ),
            expr(
                f"max(state_4) FILTER (WHERE moment = {_MAX_TIMESTAMP_SQL}) AS state_now"
            ),
        )
        .groupBy("as_of_date", "state_then", "state_now")
        .agg(count("*").alias("user_count"))
    )
