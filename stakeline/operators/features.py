"""Compute recency, lifetime totals and trailing-window ratios for each user as of a date."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame

from stakeline.functions.expressions import to_select_exprs
from stakeline.operators.as_of import (
    RowExists,
    LastDay,
    MetricSpecs,
    SameDay,
    WindowSum,
    compute_metrics_for_date,
    get_users_as_of,
)
from stakeline.operators.profile import MEASURES, aggregate_daily_activity
from stakeline.parameters import Parameters

USER_ATTRIBUTES = (
    "user_name",
    "phone",
    "channel_raw",
    "vip_level",
    "distribution_level",
    "account_status_raw",
    "register_time",
    "last_login_time",
)

LAST_DAY_METRICS = {
    "last_bet_day": LastDay("bet_cnt > 0"),
    "last_recharge_day": LastDay("recharge_cnt_success > 0"),
    "last_recharge_attempt_day": LastDay("recharge_cnt_total > 0"),
    "last_withdraw_day": LastDay("withdraw_cnt_success > 0"),
}

RECENCY_METRICS = {
    "last_bet_day": LAST_DAY_METRICS["last_bet_day"],
    "last_recharge_day": LAST_DAY_METRICS["last_recharge_day"],
    "lifetime_count": WindowSum("recharge_cnt_success"),
    "lifetime_amount": WindowSum("recharge_amt_success"),
}

OUTCOME_DAYS = 14

# User activity in the two weeks after the as-of date.
OUTCOME_METRICS = {
    "next_bets": WindowSum.upcoming("bet_cnt", OUTCOME_DAYS),
    "next_deposits": WindowSum.upcoming("recharge_cnt_success", OUTCOME_DAYS),
    "next_amount": WindowSum.upcoming("recharge_amt_success", OUTCOME_DAYS),
}
HAS_RETURNED = "(next_bets > 0 OR next_deposits > 0)"

GAPS = {
    "b_gap": "bigint(datediff(as_of_date, last_bet_day))",
    "r_gap": "bigint(datediff(as_of_date, last_recharge_day))",
}

_REGISTRATION_GAP = "bigint(datediff(as_of_date, CAST(register_time AS date)))"

RECENCY_FEATURES = {
    **GAPS,
    "reg_gap": _REGISTRATION_GAP,
    "total_recharge_count": "lifetime_count",
    "total_recharge_amount": "double(lifetime_amount)",
    "avg_recharge_per_day": f"double(lifetime_amount) / greatest({_REGISTRATION_GAP} + 1, 1)",
}

REPORTED_SUMS = (
    "bet_cnt_s",
    "bet_cnt_l",
    "rech_cnt_s",
    "rech_cnt_l",
    "wd_amt_s",
    "wd_rech_amt_s",
    "wd_amt_l",
    "wd_rech_amt_l",
    "bonus_amt_l",
)

HAS_PROFILE_METRIC = {"has_profile": RowExists()}

_SAME_DAY_METRICS = {f"day_{name}": SameDay(name) for name in MEASURES}


def get_window_metric_specs(parameters: Parameters) -> dict[str, WindowSum]:
    """Return specs for the trailing sums used in the ratios, suffixed ``_s`` (short window) or ``_l`` (long window)."""
    decline_days = parameters.bet_drop_short_days, parameters.bet_drop_long_days
    withdrawal_days = parameters.wd_short_days, parameters.wd_long_days
    profit_days = parameters.p_short_days, parameters.p_long_days
    pay_friction_days = (
        parameters.pay_friction_short_days,
        parameters.pay_friction_long_days,
    )
    metric_windows = {
        "bet_amt": ("bet_amt", decline_days),
        "bet_cnt": ("bet_cnt", decline_days),
        "rech_amt": ("recharge_amt_success", decline_days),
        "rech_cnt": ("recharge_cnt_success", decline_days),
        "wd_amt": ("withdraw_amt_success", withdrawal_days),
        "wd_rech_amt": ("recharge_amt_success", withdrawal_days),
        "profit": ("profit", profit_days),
        "pay_fail_cnt": ("recharge_cnt_fail", pay_friction_days),
        "pay_total_cnt": ("recharge_cnt_total", pay_friction_days),
    }
    metric_specs = {
        f"{prefix}_{suffix}": WindowSum.trailing(measure, days)
        for prefix, (measure, window_lengths) in metric_windows.items()
        for suffix, days in zip("sl", window_lengths)
    }
    return metric_specs | {
        "bonus_amt_l": WindowSum.trailing("bonus_amt", parameters.bet_drop_long_days)
    }


def window_features_sql(
    parameters: Parameters, column_mapping: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return SQL for the ratios and profits based on :func:`get_window_metric_specs` and :data:`HAS_PROFILE_METRIC`.

    Division by zero yields null. Profits are null for users with no profile rows and 0 for inactive users.
    ``column_mapping`` gives the column for any metric that is stored under a different name.
    """

    def metric_sql(metric: str) -> str:
        return f"double({(column_mapping or {}).get(metric, metric)})"

    def ratio_sql(numerator: str, denominator: str) -> str:
        return f"try_divide({metric_sql(numerator)}, {metric_sql(denominator)})"

    def decline_ratio_sql(short_metric: str, long_metric: str) -> str:
        short_daily_avg = (
            f"try_divide({metric_sql(short_metric)}, {parameters.bet_drop_short_days}D)"
        )
        long_daily_avg = (
            f"try_divide({metric_sql(long_metric)}, {parameters.bet_drop_long_days}D)"
        )
        return f"try_divide({short_daily_avg}, {long_daily_avg})"

    return {
        "bet_drop": decline_ratio_sql("bet_amt_s", "bet_amt_l"),
        "rech_drop": decline_ratio_sql("rech_amt_s", "rech_amt_l"),
        "wd_rate_short": ratio_sql("wd_amt_s", "wd_rech_amt_s"),
        "wd_rate_long": ratio_sql("wd_amt_l", "wd_rech_amt_l"),
        "bonus_rate_rech": ratio_sql("bonus_amt_l", "rech_amt_l"),
        "bonus_rate_bet": ratio_sql("bonus_amt_l", "bet_amt_l"),
        "p_short": f"IF(has_profile, {metric_sql('profit_s')}, NULL)",
        "p_long": f"IF(has_profile, {metric_sql('profit_l')}, NULL)",
        "pay_fail_rate_short": ratio_sql("pay_fail_cnt_s", "pay_total_cnt_s"),
        "pay_fail_rate_long": ratio_sql("pay_fail_cnt_l", "pay_total_cnt_l"),
    }


def get_last_activity(users: DataFrame, activity: DataFrame, as_of: date) -> DataFrame:
    """Return each user's latest bet, deposit, deposit attempt and withdrawal dates, up to ``as_of``."""
    return get_users_as_of(users.select("user_id"), activity, [as_of], LAST_DAY_METRICS)


def compute_cumulative_recharge(daily: DataFrame, as_of: date) -> DataFrame:
    """Count and sum successful deposits up to ``as_of`` for each user who had attempted a deposit by then."""
    metric_specs = {
        "total_recharge_count": RECENCY_METRICS["lifetime_count"],
        "total_recharge_amount": RECENCY_METRICS["lifetime_amount"],
        "attempts": WindowSum("recharge_cnt_total"),
    }
    return (
        compute_metrics_for_date(daily, as_of, metric_specs)
        .filter("attempts > 0")
        .drop("attempts")
    )


def compute_window_sums(
    profile: DataFrame, as_of: date, parameters: Parameters
) -> DataFrame:
    """Compute the trailing sums for every user with a profile row. Long-inactive users are included, with zeros."""
    return compute_metrics_for_date(profile, as_of, get_window_metric_specs(parameters))


def window_metrics(
    profile: DataFrame, as_of: date, parameters: Parameters
) -> DataFrame:
    """Compute decline, withdrawal, bonus, profit and payment failure metrics for every user with a profile row."""
    sums_df = compute_metrics_for_date(
        profile, as_of, get_window_metric_specs(parameters) | HAS_PROFILE_METRIC
    )
    return sums_df.selectExpr(
        "user_id", *to_select_exprs(window_features_sql(parameters)), *REPORTED_SUMS
    )


def compute_recency_features(
    users: DataFrame,
    activity: DataFrame,
    dates: Collection[date],
    extra_specs: MetricSpecs | None = None,
) -> DataFrame:
    """Compute recency and lifetime deposits per user and date. Needs only bets and deposits, not the full profile."""
    daily = activity if len(set(dates)) == 1 else aggregate_daily_activity(activity)
    metrics_df = get_users_as_of(
        users, daily, dates, {**RECENCY_METRICS, **(extra_specs or {})}
    )
    return metrics_df.selectExpr("*", *to_select_exprs(RECENCY_FEATURES))


def get_feature_metric_specs(parameters: Parameters) -> MetricSpecs:
    """Return specs for all profile metrics required by the labels and the overview."""
    return (
        LAST_DAY_METRICS
        | RECENCY_METRICS
        | HAS_PROFILE_METRIC
        | get_window_metric_specs(parameters)
        | _SAME_DAY_METRICS
    )


def with_features(metrics_df: DataFrame, parameters: Parameters) -> DataFrame:
    """Add recency, total and ratio features. The input must have the metrics from :func:`get_feature_metric_specs`."""
    return metrics_df.selectExpr(
        "*",
        *to_select_exprs(RECENCY_FEATURES),
        *to_select_exprs(window_features_sql(parameters)),
    )
