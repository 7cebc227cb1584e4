"""Boundary tests for feature windows and labeling rules."""

from dataclasses import replace

import pytest

from stakeline import vocabulary as words
from stakeline.clock import date_range
from stakeline.operators.labels import with_labels
from stakeline.operators.overview import DISPLAY_HEADERS
from stakeline.parameters import SHIPPED_PARAMETERS, Parameters
from stakeline.plans.mart import Mart
from stakeline.queries import labels, reports, sql
from stakeline.runtime import literal_table
from stakeline.sources.tables import TableFolder
from tests.support import (
    D,
    ago,
    assert_same_rows,
    bet,
    collect_by_key,
    make_deposit,
    create_mart,
    records,
    run_sql,
    user,
)

# Label -> (input feature schema, test rows). Each row holds the feature values followed by the expected label.
BOUNDARY_CASES = {
    "state_4": (
        "b_gap int, r_gap int",
        [
            (None, None, words.NOT_ACTIVATED),
            (None, 0, words.RECHARGE_ONLY),
            (0, None, words.BET_ONLY),
            (1, 4, words.HEALTHY),
            (2, 4, words.SLOWING),
            (1, 5, words.SLOWING),
            (2, 5, words.HIGH_RISK),
            (13, 25, words.HIGH_RISK),
            (14, 24, words.HIGH_RISK),
            (14, 25, words.CHURNED),
        ],
    ),
    "sub_state": (
        "b_gap int, r_gap int",
        [
            (1, 5, words.STOPPED_RECHARGING),
            (2, 4, words.STOPPED_BETTING),
            (1, 4, None),
            (2, 5, None),
            (1, None, None),
        ],
    ),
    "lifecycle_tag": (
        "total_recharge_count int, reg_gap int, b_gap int, r_gap int, avg_recharge_per_day double",
        [
            (0, -1, None, None, 0, words.NEW_NO_RECHARGE),
            (0, 2, 0, None, 0, words.NEW_NO_RECHARGE),
            (0, 3, 0, None, 0, words.NEVER_RECHARGED),
            (0, None, 0, None, 0, words.NEVER_RECHARGED),
            (1, 9, 0, 7, 900, words.RECHARGED_ONCE),
            (1, 9, None, 6, 1, words.ACTIVE),
            (2, 99, 50, 50, 400, words.HIGH_VALUE),
            (2, 99, 7, 50, 399.9, words.ACTIVE),
            (2, 99, 8, 50, 1, words.DORMANT),
            (2, 99, None, 14, 1, words.DORMANT),
            (2, 99, 15, 15, 1, words.LOST),
        ],
    ),
    "reason_code": (
        "bet_drop double, rech_drop double",
        [
            (0.54, 0.49, words.BOTH_DECLINING),
            (0.54, None, words.BETTING_DECLINING),
            (0.55, 0.49, words.RECHARGING_DECLINING),
            (0.55, 0.5, words.STABLE),
            (None, None, words.STABLE),
        ],
    ),
    "funding_type": (
        "wd_rate_long double",
        [
            (0.75, words.CASHING_OUT),
            (0.74, words.NORMAL_CYCLE),
            (None, words.NORMAL_CYCLE),
        ],
    ),
    "pay_friction_tag": (
        "pay_fail_rate_short double, pay_fail_rate_long double",
        [
            (3 / 5, 1, words.ACUTE_FRICTION),
            (None, 3 / 5, words.PERSISTENT_FRICTION),
            (0.59, 0.59, words.NO_FRICTION),
        ],
    ),
    "profit_reason_tag": (
        "p_short double, p_long double, state_4 string, reason_code string, funding_type string",
        [
            (None, None, words.HIGH_RISK, words.STABLE, words.NORMAL_CYCLE, None),
            (
                -1,
                -1,
                words.HEALTHY,
                words.BOTH_DECLINING,
                words.NORMAL_CYCLE,
                words.LOSS_DRIVEN,
            ),
            (-1, 1, words.SLOWING, words.STABLE, words.NORMAL_CYCLE, words.LOSS_DRIVEN),
            (
                1,
                -1,
                words.HEALTHY,
                words.STABLE,
                words.CASHING_OUT,
                words.LEAVING_WITH_WINNINGS,
            ),
            (
                0,
                -1,
                words.HIGH_RISK,
                words.BOTH_DECLINING,
                words.CASHING_OUT,
                words.VOLATILE,
            ),
            (-1, 0, words.CHURNED, words.STABLE, words.NORMAL_CYCLE, words.VOLATILE),
            (
                -1,
                -1,
                words.HEALTHY,
                words.STABLE,
                words.NORMAL_CYCLE,
                words.NATURAL_DECLINE,
            ),
            (
                0,
                0,
                words.CHURNED,
                words.STABLE,
                words.NORMAL_CYCLE,
                words.NATURAL_DECLINE,
            ),
        ],
    ),
}


@pytest.mark.parametrize("label", BOUNDARY_CASES)
def test_label_boundaries(spark, label):
    feature_schema, cases = BOUNDARY_CASES[label]
    for row in with_labels(
        literal_table(spark, cases, f"{feature_schema}, expected string"),
        SHIPPED_PARAMETERS,
        [label],
    ).collect():
        assert row[label] == row.expected, row


def test_parameters_fall_back_to_defaults_and_window_lengths_round_half_to_even():
    thresholds = {
        "p_short_days": 6.5,
        "p_long_days": 7.5,
        "wd_long_days": None,
        "bet_drop_threshold": 0.1,
        "other": 1,
    }
    assert Parameters.from_thresholds(thresholds) == Parameters(
        p_short_days=6, p_long_days=8, bet_drop_threshold=0.1
    )
    assert (
        Parameters().lost_b_gap_threshold,
        SHIPPED_PARAMETERS.lost_b_gap_threshold,
    ) == (5, 14)


@pytest.mark.parametrize(
    "dates", [[D], [ago(40), D]], ids=["one date", "several dates"]
)
def test_features_respect_window_boundaries_and_distinguish_null_from_zero(
    spark, dates
):
    mart = create_mart(
        spark,
        raw_user=[
            user(name) for name in ("edges", "idle", "later", "unseen", "trying")
        ],
        raw_bet=[
            *(
                bet("edges", days_ago, "10", profit)
                for days_ago, profit in {
                    -1: "1",
                    0: "2",
                    6: "4",
                    7: "8",
                    27: "16",
                    28: "32",
                }.items()
            ),
            bet("idle", 300, profit="-5"),
            bet("later", -1, profit="-5"),
            bet("orphan", 0),
        ],
        raw_recharge=[make_deposit("trying", 0, status=words.RECHARGE_PENDING)],
    )
    rows = collect_by_key("user_id", mart.overview(dates).filter(f"as_of_date = '{D}'"))
    assert {name: row["p_short"] for name, row in rows.items()} == {
        "edges": 6,
        "idle": 0,
        "later": 0,
        "unseen": None,
        "trying": 0,
    }
    assert (
        rows["edges"]["p_long"],
        rows["edges"]["b_gap"],
        rows["edges"]["bet_drop"],
    ) == (30, 0, (10 / 5) / (40 / 28))
    assert (
        rows["idle"]["bet_drop"],
        rows["idle"]["bet_cnt"],
        rows["trying"]["bet_cnt"],
    ) == (None, None, 0)
    assert (
        rows["edges"]["total_recharge_count"],
        rows["trying"]["total_recharge_count"],
    ) == (None, 0)


def test_date_range_overview_matches_single_date_runs(spark, odd_data):
    mart = Mart(
        TableFolder(spark, odd_data),
        replace(
            SHIPPED_PARAMETERS,
            bet_drop_short_days=0,
            wd_short_days=-3,
            p_long_days=10**9,
        ),
    )
    date_range_rows = records(mart.overview(date_range(ago(30), D)))
    for day in (ago(30), ago(6)):
        assert_same_rows(
            mart.overview([day]),
            [row for row in date_range_rows if row["as_of_date"] == day],
        )


def test_overview_display_renames_columns_to_display_headers(spark, tiny_data):
    display_df = labels.overview_display(spark, tiny_data)
    assert display_df.columns == list(DISPLAY_HEADERS.values())
    assert_same_rows(
        display_df.toDF(*DISPLAY_HEADERS),
        run_sql(tiny_data, sql.build_statement("user_overview")),
    )


def test_coarser_threshold_grid_matches_full_grid_scores(spark, tiny_data):
    lost_b, lost_r = range(4, 20, 5), range(7, 40, 6)
    full_grid_rows = run_sql(tiny_data, sql.build_statement("threshold_sweep"))
    expected = [
        row
        for row in full_grid_rows
        if row["lost_b"] in lost_b and row["lost_r"] in lost_r
    ]
    assert_same_rows(
        reports.threshold_sweep(spark, tiny_data, lost_b=lost_b, lost_r=lost_r),
        expected,
    )
