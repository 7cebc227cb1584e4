"""Queries for predictions, segmentation, forecasts and label rule calibration."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stakeline.models import anomalies, calibration, forecast, predictions, segments
from stakeline.operators.features import OUTCOME_DAYS
from stakeline.operators.thresholds import resolve_parameters
from stakeline.queries.common import (
    AS_OF,
    FIRST_SNAPSHOT,
    HELD_OUT_DAY,
    new_warehouse,
    open_mart,
)
from stakeline.queries.reports import state_spells
from stakeline.runtime import materialize
from stakeline.sources.layouts import USER
from stakeline.sources.tables import REVIEWS, THRESHOLDS


def _training_cutoffs(held_out: date, count: int, step: int) -> Sequence[date]:
    """Return the latest ``count`` cutoff dates, ``step`` days apart, whose outcomes are known by the holdout date."""
    return [held_out - timedelta(days=OUTCOME_DAYS + step * i) for i in range(count)]


def _run_holdout_validation(
    spark: SparkSession, data_dir: str, task: predictions.Task, held_out: date
) -> DataFrame:
    mart = open_mart(spark, data_dir)
    warehouse = new_warehouse(spark, data_dir)
    cutoffs = _training_cutoffs(held_out, count=5, step=3)
    return predictions.train_and_validate(
        warehouse, task, mart.users(), mart.profile(), cutoffs, held_out
    )


def churn_model(
    spark: SparkSession, data_dir: str, held_out: date = HELD_OUT_DAY
) -> DataFrame:
    """Return the probability of two weeks of inactivity and the actual outcome for recently active users."""
    return _run_holdout_validation(spark, data_dir, predictions.CHURN, held_out)


def first_deposit_model(
    spark: SparkSession, data_dir: str, held_out: date = HELD_OUT_DAY
) -> DataFrame:
    """Return the probability of a first deposit within two weeks and the actual outcome for non-depositors."""
    return _run_holdout_validation(spark, data_dir, predictions.FIRST_DEPOSIT, held_out)


def deposit_value_model(
    spark: SparkSession, data_dir: str, held_out: date = HELD_OUT_DAY
) -> DataFrame:
    """Return predicted and actual deposits over the next two weeks for paying users."""
    return _run_holdout_validation(spark, data_dir, predictions.DEPOSIT_VALUE, held_out)


def behaviour_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each recent player's behavioural segment alongside the rule-based churn state."""
    labelled_df = open_mart(spark, data_dir).labelled([as_of])
    players_df = materialize(
        labelled_df.filter("bet_cnt_l > 0").select(
            "user_id", "state_4", *segments.SEGMENT_FEATURES
        )
    )
    warehouse = new_warehouse(spark, data_dir)
    segments.fit_segments(warehouse, players_df)
    return segments.assign_segments(warehouse, players_df).select(
        "user_id", "segment_id", "state_4"
    )


def state_mix_forecast(
    spark: SparkSession, data_dir: str, first: date = FIRST_SNAPSHOT, last: date = AS_OF
) -> DataFrame:
    """Forecast the number of users in each churn state over the four weeks after ``last``."""
    return forecast.forecast_state_distribution(
        state_spells(spark, data_dir, first, last)
    )


def feature_quantiles_approx(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute approximate quantiles of the features that the label rules compare with thresholds."""
    return calibration.compute_feature_quantiles(
        open_mart(spark, data_dir).features([as_of])
    )


def tune_label_thresholds(
    spark: SparkSession, data_dir: str, held_out: date = HELD_OUT_DAY
) -> DataFrame:
    """Tune the sixteen label parameters and return their current and best values with predictive performance."""
    mart = open_mart(spark, data_dir)
    current_params = resolve_parameters(mart.tables.read(THRESHOLDS))
    cutoffs = _training_cutoffs(held_out, count=7, step=2)
    return calibration.tune_parameters(
        mart.users(), mart.profile(), current_params, cutoffs, held_out
    )


def unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and top contributing signal for each active account."""
    mart = open_mart(spark, data_dir)
    return anomalies.score_account_anomalies(mart.staged(USER), mart.profile())


def anomaly_review_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate anomaly scores against the risk team's reviews to help choose a flagging threshold."""
    reviews_df = open_mart(spark, data_dir).tables.read(REVIEWS)
    return anomalies.compute_review_hit_rates(
        unusual_accounts(spark, data_dir), reviews_df
    )
