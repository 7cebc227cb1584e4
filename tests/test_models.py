"""Test that models outperform simple baselines on held-out dates without data leakage."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from stakeline.models import anomalies, calibration, predictions, segments
from stakeline.operators.as_of import WindowSum
from stakeline.operators.features import OUTCOME_METRICS
from stakeline.parameters import SHIPPED_PARAMETERS, Parameters
from stakeline.plans.mart import Mart
from stakeline.queries import models, sql
from stakeline.queries.common import HELD_OUT_DAY, open_mart
from stakeline.runtime import literal_table, materialize
from tests.support import (
    bet,
    collect_by_key,
    make_bonus_claim,
    make_deposit,
    make_manifest_entry,
    create_mart,
    records,
    run_sql,
    user,
    make_withdrawal,
)

TRAINING_DAY = date(2026, 2, 28)


@pytest.fixture(scope="module")
def truth(small_data):
    recency = sql.build_statement("dated_recency", as_of_days="held_out_day")
    return pd.DataFrame(
        run_sql(
            small_data,
            f"FROM ({recency}) JOIN ({sql.build_statement('later_activity')}) USING (user_id)",
        )
    )


@pytest.fixture(scope="module")
def users_and_profile(spark, small_data):
    mart = open_mart(spark, small_data)
    return materialize(mart.users()), materialize(mart.profile())


def roc_auc(y_true, y_score):
    positive_count = y_true.sum()
    return (
        (y_score.rank()[y_true].sum() - positive_count * (positive_count + 1) / 2)
        / positive_count
        / (~y_true).sum()
    )


def log_loss(y_true, y_prob):
    return -np.log(np.where(y_true, y_prob, 1 - y_prob)).mean()


def join_scores_to_population(scores, population):
    rows = scores.toPandas().merge(
        population, on="user_id", how="outer", validate="1:1", indicator=True
    )
    assert (rows["_merge"] == "both").all()
    return rows


def test_churn_model_outperforms_recency_baseline(spark, small_data, truth):
    recency = truth.assign(gap=truth[["b_gap", "r_gap"]].min(axis=1))
    rows = join_scores_to_population(
        models.churn_model(spark, small_data), recency[recency.gap < 28]
    )
    assert (rows.churned == ~(rows.has_bet | rows.has_paid)).all()
    assert log_loss(rows.churned, rows.churn_probability) < 0.7 * log_loss(
        rows.churned, rows.churned.mean()
    )
    assert roc_auc(rows.churned, rows.churn_probability) > roc_auc(
        rows.churned, rows.gap
    )


def test_first_deposit_model_outperforms_account_age_baseline(spark, small_data, truth):
    rows = join_scores_to_population(
        models.first_deposit_model(spark, small_data),
        truth.query("total_recharge_count == 0 and reg_gap >= 0"),
    )
    assert (rows.converted == rows.has_paid).all()
    assert log_loss(rows.converted, rows.deposit_probability) < log_loss(
        rows.converted, rows.converted.mean()
    )
    assert roc_auc(rows.converted, rows.deposit_probability) > roc_auc(
        rows.converted, -rows.reg_gap
    )


def test_deposit_value_model_outperforms_mean_and_persistence_baselines(
    spark, small_data, truth
):
    past_deposits = open_mart(spark, small_data).churn_states(
        [HELD_OUT_DAY], {"past": WindowSum.trailing("recharge_amt_success", 14)}
    )
    depositors = truth.query("total_recharge_count > 0").merge(
        past_deposits.selectExpr("user_id", "double(past) AS past").toPandas()
    )
    rows = join_scores_to_population(
        models.deposit_value_model(spark, small_data), depositors
    )
    assert (rows.actual_amount == rows.paid.astype(float).clip(lower=0)).all() and (
        rows.predicted_amount >= 0
    ).all()
    log_actual = np.log1p(rows.actual_amount)
    msle = ((log_actual - np.log1p(rows.predicted_amount)) ** 2).mean()
    assert (
        msle < 0.7 * log_actual.var(ddof=0)
        and msle < ((log_actual - np.log1p(rows.past.clip(lower=0))) ** 2).mean()
    )


@pytest.mark.parametrize(
    "task",
    [predictions.FIRST_DEPOSIT, predictions.DEPOSIT_VALUE],
    ids=lambda task: task.name,
)
def test_future_data_does_not_leak_into_predictions(warehouse, users_and_profile, task):
    users, profile = users_and_profile

    def train_and_predict(input_profile):
        scores = predictions.train_and_validate(
            warehouse, task, users, input_profile, [TRAINING_DAY], HELD_OUT_DAY
        )
        return collect_by_key("user_id", scores, task.predicted_column)

    assert train_and_predict(
        profile.where(col("biz_date") <= HELD_OUT_DAY).repartition(3)
    ) == train_and_predict(profile)
    assert (
        collect_by_key("metric", warehouse.read(f"{task.name}_quality"), "value")[
            "users"
        ]
        > 0
    )


def test_rejects_training_outcomes_overlapping_held_out_period(
    warehouse, users_and_profile
):
    with pytest.raises(ValueError, match="held-out"):
        predictions.train_and_validate(
            warehouse,
            predictions.CHURN,
            *users_and_profile,
            [date(2026, 3, 1)],
            HELD_OUT_DAY,
        )


def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, small_data
):
    population_sql = f"FROM ({sql.build_statement('window_metrics')}) JOIN ({sql.build_statement('label_churn_state')}) USING (user_id)"
    rows = join_scores_to_population(
        models.behaviour_segments(spark, small_data),
        pd.DataFrame(run_sql(small_data, population_sql)).query("bet_cnt_l > 0"),
    )
    assert (rows.state_4_x == rows.state_4_y).all() and set(rows.segment_id) == set(
        range(7)
    )
    features = np.log1p(rows[list(segments.SEGMENT_FEATURES)].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    squared_distances = (
        (
            features.to_numpy()[:, None]
            - features.groupby(rows.segment_id).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert (
        squared_distances[np.arange(len(rows)), rows.segment_id].sum()
        <= 0.35 * (features.to_numpy() ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == rows.segment_id).mean() >= 0.95


@pytest.mark.parametrize(
    ("bets", "expected"), [([], [0, 0]), ([3, 3], [0, 0]), ([1, 1, 500], [0, 1])]
)
def test_assigns_segments_after_fitting_on_empty_or_small_data(
    spark, warehouse, bets, expected
):
    def make_features(counts):
        schema = ", ".join(f"{name} long" for name in segments.SEGMENT_FEATURES)
        return literal_table(spark, [(count, 0, -5, 0) for count in counts], schema)

    segments.fit_segments(warehouse, make_features(bets))
    assert [
        row.segment_id
        for row in segments.assign_segments(
            warehouse, make_features([2, 9000])
        ).collect()
    ] == expected


def mutual_information(pairs):
    joint_counts = Counter(pairs)
    x_counts = Counter(x for x, _ in pairs)
    y_counts = Counter(y for _, y in pairs)
    return sum(
        n / len(pairs) * math.log2(n * len(pairs) / x_counts[x] / y_counts[y])
        for (x, y), n in joint_counts.items()
    )


def test_tuning_scores_match_mutual_information_of_tuned_labels(
    spark, small_data, users_and_profile
):
    results = collect_by_key(
        "threshold_key",
        calibration.tune_parameters(
            *users_and_profile, SHIPPED_PARAMETERS, [TRAINING_DAY], HELD_OUT_DAY
        ),
    )
    assert (
        sum(
            row["tuned_held_out_bits"] - row["current_held_out_bits"]
            for row in results.values()
        )
        > 0
    )

    tuned_params = Parameters.from_thresholds(
        {name: row["tuned_value"] for name, row in results.items()}
    )
    mart = Mart(open_mart(spark, small_data).tables, tuned_params)
    labelled = records(
        mart.labelled(
            [TRAINING_DAY, HELD_OUT_DAY], registered_only=True, extra=OUTCOME_METRICS
        )
    )
    for row in (row for name, row in results.items() if name != "wd_short_days"):
        for day, score_column in (
            (TRAINING_DAY, "tuned_bits"),
            (HELD_OUT_DAY, "tuned_held_out_bits"),
        ):
            pairs = [
                (
                    user[row["label_name"]],
                    (user["next_bets"] > 0, user["next_deposits"] > 0),
                )
                for user in labelled
                if user["as_of_date"] == day
            ]
            assert row[score_column] == pytest.approx(mutual_information(pairs))


def test_tuning_covers_all_parameters_and_never_lowers_training_score(spark, odd_data):
    results = collect_by_key(
        "threshold_key", models.tune_label_thresholds(spark, odd_data)
    )
    assert list(results) == Parameters.names()
    assert all(row["tuned_bits"] >= row["current_bits"] for row in results.values())


def test_injected_anomalies_are_flagged_with_expected_signal(spark):
    normal_ids = [str(i) for i in range(200)]
    fraud_ring_ids = [f"ring{i}" for i in range(6)]
    mart = create_mart(
        spark,
        raw_user=[
            *(
                user(user_id, bank_card=user_id, phone="555****0100", register_ip="-")
                for user_id in [*normal_ids, "bot", "hunter"]
            ),
            *(user(user_id, bank_card="4000") for user_id in fraud_ring_ids),
        ],
        raw_bet=[
            bet(user_id, 1, "200")
            for user_id in [
                *normal_ids,
                *normal_ids[::3],
                *fraud_ring_ids,
                *["bot"] * 400,
            ]
        ],
        raw_recharge=[
            make_deposit(user_id, 1, str(100 + int(user_id))) for user_id in normal_ids
        ],
        raw_withdraw=[make_withdrawal(user_id, 1) for user_id in normal_ids[::4]],
        raw_bonus=[
            *(make_bonus_claim(user_id, 1) for user_id in normal_ids[::2]),
            make_bonus_claim("hunter", 1, "50000"),
        ],
        manifest_files=[make_manifest_entry("bonus", "bonus_daily")],
    )
    scores = anomalies.score_account_anomalies(mart.users(), mart.profile())
    assert scores.count() == 208
    assert collect_by_key("user_id", scores.where("is_flagged"), "main_signal") == {
        "bot": "bets_per_day",
        "hunter": "bonus_to_deposit",
        **dict.fromkeys(fraud_ring_ids, "shared_card_or_phone"),
    }


def test_anomaly_scores_are_finite_and_non_negative(spark, odd_data):
    scores = collect_by_key(
        "user_id", models.unusual_accounts(spark, odd_data), "anomaly_score"
    )
    assert scores and all(
        math.isfinite(score) and score >= 0 for score in scores.values()
    )
