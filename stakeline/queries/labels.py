"""Queries for user features and labels as of a given date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stakeline.functions.money import cast_decimals_to_double
from stakeline.operators import features
from stakeline.operators.overview import build_state_table, with_display_headers
from stakeline.operators.profile import compute_daily_totals
from stakeline.operators.thresholds import resolve_parameters
from stakeline.parameters import SHIPPED_PARAMETERS
from stakeline.plans.mart import Mart
from stakeline.plans.rebuild import set_thresholds
from stakeline.queries.common import AS_OF, NOW, new_warehouse, open_mart
from stakeline.sources.layouts import ORDER_SOURCES, RECHARGE
from stakeline.sources.tables import THRESHOLDS, TableFolder


def upsert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the shipped parameter values into the threshold table and return the updated table."""
    return set_thresholds(new_warehouse(spark, data_dir, [THRESHOLDS]), NOW)


def last_activity(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each user's latest bet, deposit, deposit attempt and withdrawal dates."""
    mart = open_mart(spark, data_dir)
    return features.get_last_activity(mart.users(), mart.activity(ORDER_SOURCES), as_of)


def cumulative_recharge(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the cumulative count and amount of successful deposits for each user id with a deposit attempt."""
    deposits_df = compute_daily_totals(
        open_mart(spark, data_dir).fact(RECHARGE), RECHARGE
    )
    return cast_decimals_to_double(
        features.compute_cumulative_recharge(deposits_df, as_of)
    )


def _recent_profile(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return open_mart(spark, data_dir).profile_for(
        features.get_window_metric_specs(SHIPPED_PARAMETERS), [as_of]
    )


def window_sums(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the trailing window sums used in each user's ratios, to help explain label assignments."""
    return cast_decimals_to_double(
        features.compute_window_sums(
            _recent_profile(spark, data_dir, as_of), as_of, SHIPPED_PARAMETERS
        )
    )


def window_metrics(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute decline, cash-out, bonus share, profit and payment failure metrics over trailing windows."""
    return cast_decimals_to_double(
        features.window_metrics(
            _recent_profile(spark, data_dir, as_of), as_of, SHIPPED_PARAMETERS
        )
    )


def user_features(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return days since last bet, last deposit and registration, plus lifetime and average daily deposits."""
    return (
        open_mart(spark, data_dir)
        .churn_states([as_of])
        .select("user_id", *features.RECENCY_FEATURES)
    )


def label_churn_state(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each user's churn state and a sub-state indicating whether only betting or only depositing has lapsed."""
    return (
        open_mart(spark, data_dir)
        .churn_states([as_of])
        .select("user_id", "b_gap", "r_gap", "state_4", "sub_state")
    )


def label_lifecycle(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each user's lifecycle stage, from newly registered to churned."""
    return (
        open_mart(spark, data_dir)
        .churn_states([as_of])
        .select("user_id", "lifecycle_tag")
    )


def label_behaviour(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each user's decline reason, cash-out behaviour and payment friction labels."""
    labelled_df = open_mart(spark, data_dir).labelled([as_of])
    return labelled_df.select(
        "user_id", "reason_code", "funding_type", "pay_friction_tag"
    )


def user_state(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return last activity dates, recency gaps, ratios and all seven labels using the shipped parameters."""
    return build_state_table(open_mart(spark, data_dir).labelled([as_of]))


def user_state_tuned(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute :func:`user_state` using the operator-configured parameters in the threshold table."""
    folder = TableFolder(spark, data_dir)
    return build_state_table(
        Mart(folder, resolve_parameters(folder.read(THRESHOLDS))).labelled([as_of])
    )


def overview_display(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the overview with Chinese display headers directly from the raw tables, without writing any tables."""
    return with_display_headers(open_mart(spark, data_dir).overview([as_of]))
