"""Acquisition and retention reports: channel KPIs, cohort retention, activation funnel and active users."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
)

from stakeline.clock import date_range
from stakeline.functions.dates import date_literal, seconds_between
from stakeline.functions.money import exact_sum
from stakeline.operators.codes import standardise_channel
from stakeline.operators.joins import lookup, join_null_safe
from stakeline.operators.profile import aggregate_daily_activity
from stakeline.operators.ranking import compute_exact_medians, get_top_n_per_group
from stakeline.runtime import literal_table, materialize, union_all
from stakeline.vocabulary import RECHARGE_PAID, WITHDRAW_PAID

# 2^14 registers give a standard error below 1%.
SKETCH_PRECISION = 14


def channel_daily_kpis(users: DataFrame, profile: DataFrame) -> DataFrame:
    """Aggregate registrations, active users and transaction amounts per standardised channel and day.

    User IDs with no matching account have a null channel.
    """
    channels = users.select(
        "user_id",
        standardise_channel(col("channel_raw")).alias("std_channel"),
        "biz_date",
    )
    first_payment_sql = (
        "min(IF(recharge_cnt_success > 0, biz_date, NULL)) OVER (PARTITION BY user_id)"
    )
    active_days = profile.selectExpr(
        "*", f"biz_date = {first_payment_sql} AS pays_first"
    ).join(channels.drop("biz_date"), "user_id", "left")
    return (
        union_all([active_days, channels.withColumn("registers", lit(True))])
        .groupBy("std_channel", "biz_date")
        .agg(
            expr("count_if(registers) AS new_users"),
            expr("count_if(bet_cnt > 0) AS betting_users"),
            expr("count_if(recharge_cnt_success > 0) AS paying_users"),
            expr("count_if(pays_first) AS first_payers"),
            exact_sum("recharge_amt_success").alias("recharge_amount"),
            exact_sum("withdraw_amt_success").alias("withdraw_amount"),
            exact_sum("bet_amt").alias("bet_amount"),
            exact_sum("bonus_amt").alias("bonus_amount"),
            (-exact_sum("profit")).alias("house_win"),
        )
        .filter("biz_date IS NOT NULL")
    )


def cohort_retention(
    users: DataFrame, activity: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute retention and deposits by age in days for daily cohorts from ``start_date`` to ``end_date``."""
    members = users.selectExpr("user_id", "biz_date AS cohort_day").filter(
        col("cohort_day").between(date_literal(start_date), date_literal(end_date))
    )
    activity_by_age = (
        aggregate_daily_activity(activity)
        .join(members, "user_id")
        .groupBy("cohort_day", datediff("biz_date", "cohort_day").alias("age_days"))
        .agg(
            expr("count_if(bet_cnt > 0 OR recharge_cnt_success > 0) AS active"),
            F.sum("recharge_amt_success").alias("deposited"),
        )
    )
    age_spine = (
        members.groupBy("cohort_day")
        .agg(count("*").alias("cohort_users"))
        .withColumn(
            "age_days",
            explode(sequence(lit(0), datediff(date_literal(end_date), "cohort_day"))),
        )
    )
    cumulative_deposits_sql = (
        "coalesce(sum(deposited) OVER (PARTITION BY cohort_day ORDER BY age_days), 0)"
    )
    return age_spine.join(
        activity_by_age, ["cohort_day", "age_days"], "left"
    ).selectExpr(
        "cohort_day",
        "age_days",
        "cohort_users",
        "coalesce(active, 0) AS active_users",
        "coalesce(active, 0) / cohort_users AS retention_rate",
        f"double({cumulative_deposits_sql}) / cohort_users AS recharge_per_user",
    )


def _first_two_deposits(new_users: DataFrame, recharges: DataFrame) -> DataFrame:
    """Return the creation times of each user's first two successful deposits since registration.

    Only orders on the registration day need comparing with the registration time. Later days are reduced to their
    first two orders, which avoids skew from sending all of a high-volume user's orders to one task.
    """
    paid = recharges.filter(col("status_raw") == RECHARGE_PAID).select(
        "user_id", "biz_date", "created_time"
    )
    order_by = [asc("created_time")]
    same_day = lookup(
        paid,
        new_users.withColumnRenamed("register_day", "biz_date"),
        ["user_id", "biz_date"],
    )
    per_day = get_top_n_per_group(paid, ["user_id", "biz_date"], order_by, 2).join(
        new_users, "user_id"
    )
    candidates = union_all(
        [
            same_day.filter("created_time >= register_time"),
            per_day.filter("biz_date > register_day"),
        ]
    )
    return (
        get_top_n_per_group(
            candidates.select("user_id", "created_time"),
            ["user_id"],
            order_by,
            2,
            "position",
        )
        .groupBy("user_id")
        .agg(
            F.min("created_time").alias("first_deposit"),
            expr("max(created_time) FILTER (WHERE position = 2) AS second_deposit"),
        )
    )


def activation_funnel(
    users: DataFrame, recharges: DataFrame, withdrawals: DataFrame, start_date: date
) -> DataFrame:
    """Compute per-channel funnel counts and median time to first deposit for users registered since ``start_date``."""
    new_users = users.selectExpr(
        "user_id", "channel_raw", "register_time", "biz_date AS register_day"
    )
    new_users = materialize(
        new_users.filter(col("register_day") >= date_literal(start_date))
    )
    last_withdrawals = (
        withdrawals.filter(col("status_raw") == WITHDRAW_PAID)
        .groupBy("user_id")
        .agg(F.max("finish_time").alias("last_cash_out"))
    )
    user_funnel = materialize(
        new_users.join(_first_two_deposits(new_users, recharges), "user_id", "left")
        .join(last_withdrawals, "user_id", "left")
        .withColumn("wait", seconds_between(col("register_time"), col("first_deposit")))
    )
    stage_counts = user_funnel.groupBy("channel_raw").agg(
        expr("count(*) AS registered_users"),
        expr("count(first_deposit) AS first_deposit_users"),
        expr("count(second_deposit) AS repeat_deposit_users"),
        expr("count_if(last_cash_out >= second_deposit) AS withdrawing_users"),
    )
    medians = compute_exact_medians(
        user_funnel, ["channel_raw"], "wait", "median_seconds_to_deposit"
    )
    return join_null_safe(stage_counts, medians, ["channel_raw"])


def active_users(
    bet_versions: DataFrame,
    recharges: DataFrame,
    start_date: date,
    end_date: date,
    window_days: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """Estimate distinct betting or paying users in rolling windows ending each day from ``start_date`` to ``end_date``.

    Builds daily HyperLogLog sketches in a single pass; only the sketches are shuffled and merged into windows.
    """
    paid = recharges.filter(col("status_raw") == RECHARGE_PAID)
    activity = bet_versions.select("user_id", "biz_date").union(
        paid.select("user_id", "biz_date")
    )
    sketches = activity.groupBy("biz_date").agg(
        hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch")
    )
    window_sketches = sketches.withColumn(
        "window_days", explode(lit(list(window_days)))
    ).selectExpr(
        "explode(sequence(biz_date, date_add(biz_date, window_days - 1))) AS as_of_date",
        "window_days",
        "sketch",
    )
    estimates = window_sketches.groupBy("as_of_date", "window_days").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("active_users")
    )
    windows = [
        (day, days) for day in date_range(start_date, end_date) for days in window_days
    ]
    window_spine = literal_table(
        activity.sparkSession, windows, "as_of_date date, window_days int"
    )
    return window_spine.join(estimates, ["as_of_date", "window_days"], "left").fillna(0)
