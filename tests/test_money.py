"""Test precision and overflow handling of monetary sums, using Python fractions as the reference."""

import random
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException

from stakeline.functions.money import wide_sum
from stakeline.queries import facts
from stakeline.runtime import literal_table
from tests.support import bet, collect_by_key, make_deposit, create_mart, write_tables


def test_wide_sum_rounds_exact_total_to_nearest_double(spark, like_a_cluster):
    rng = random.Random(0)
    magnitudes = [
        "0.000001",
        "0.1",
        "5",
        "9e19",
        "1e20",
        "1.2345e22",
        "9e31",
        "1e33",
        "9.9e45",
    ]
    groups = [
        [
            rng.choice("+-") + magnitude
            for magnitude in rng.choices(magnitudes, k=rng.randint(1, 6))
        ]
        for _ in range(500)
    ]
    groups += [
        ["1e33", "0.1", "-1e33"],
        ["1e20", "-9e19", "-9e19"],
        ["-1e20", "0.000001"],
        ["9e19"] * 50 + ["-1e20"],
    ]
    rows = [
        (group_id, float(amount))
        for group_id, group in enumerate(groups)
        for amount in group
    ] + [(0, None), (-1, None)]
    amounts = literal_table(spark, rows, "number int, amount double").repartition(3)
    expected = {
        group_id: float(sum(map(Fraction, group)))
        for group_id, group in enumerate(groups)
    }
    assert dict(
        amounts.groupBy("number").agg(wide_sum("amount")).collect()
    ) == expected | {-1: 0}


def test_user_profile_daily_sums_amounts_exceeding_38_digits(spark, tmp_path):
    bets = [
        bet("1", 0, "1E+33"),
        bet("1", 0, "5"),
        bet("2", 0, "9e31"),
        bet("2", 0, "9e31"),
    ]
    bets += [bet("3", 0, amount) for amount in ("1E+33", "5", "-1E+33")]
    data_dir = write_tables(
        tmp_path,
        raw_bet=bets,
        raw_recharge=[make_deposit("1", 0, "1e300", status="unpaid")],
    )
    assert collect_by_key(
        "user_id", facts.user_profile_daily(spark, data_dir), "bet_amt"
    ) == {"1": 1e33, "2": 1.8e32, "3": 5}


def test_out_of_range_amount_raises_error_with_row_id(spark, tmp_path):
    with pytest.raises(
        SparkRuntimeException,
        match="amount_range: bet_amt_raw is 9.0E31 in row 17 of raw_bet",
    ):
        create_mart(
            spark, raw_bet=[bet("1", 0, "9e31", row_id=17), bet("1", 0, "9e25")]
        ).profile().collect()
    data_dir = write_tables(
        tmp_path, raw_recharge=[make_deposit("1", 0, "-1e300", row_id=18)]
    )
    with pytest.raises(
        SparkRuntimeException,
        match="amount_range: pay_amt_raw is -1.0E300 in row 18 of raw_recharge",
    ):
        facts.recharge_daily(spark, data_dir).collect()
