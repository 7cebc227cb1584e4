"""Tests for fact deduplication and daily aggregation."""

from datetime import datetime, timedelta

from stakeline import vocabulary as words
from stakeline.functions.money import cast_decimals_to_double
from stakeline.operators.profile import MEASURES
from stakeline.operators.staging import select_authoritative_bonus_files
from stakeline.sources.layouts import BET, BONUS, RECHARGE, WITHDRAW
from tests.support import (
    NOW,
    D,
    ago,
    bet,
    collect_by_key,
    make_bonus_claim,
    make_deposit,
    make_manifest_entry,
    create_mart,
    format_noon_timestamp,
    records,
    user,
    make_withdrawal,
)

LATER = NOW + timedelta(days=1)


def test_paid_order_is_superseded_by_later_failure_but_not_by_stale_duplicate(spark):
    orders = [
        make_deposit("1", 2, order_id="paid", pay_time=format_noon_timestamp(1)),
        make_deposit(
            "1", 2, order_id="'\tpaid", status=words.RECHARGE_PENDING, ingested_at=LATER
        ),
        make_deposit(
            "1",
            2,
            order_id="reversed",
            pay_time=format_noon_timestamp(1),
            status=words.RECHARGE_FAILED,
            ingested_at=LATER,
        ),
        make_deposit("1", 2, order_id="reversed", pay_time=format_noon_timestamp(1)),
        make_deposit("1", 2, order_id='""'),
        make_deposit("'", 2, order_id="nobody's"),
    ]
    statuses = collect_by_key(
        "order_id", create_mart(spark, raw_recharge=orders).fact(RECHARGE), "status_raw"
    )
    assert statuses == {"paid": words.RECHARGE_PAID, "reversed": words.RECHARGE_FAILED}


def test_user_deduplication_keeps_latest_login_across_versions(spark):
    versions = [
        user("1", 9, last_login_time=format_noon_timestamp(5), vip_level="1"),
        user("1", 2, vip_level="2"),
        user("001", None),
    ]
    users = collect_by_key("user_id", create_mart(spark, raw_user=versions).users())
    assert (users["1"]["vip_level"], users["1"]["last_login_time"]) == (
        2,
        datetime.fromisoformat(format_noon_timestamp(5)),
    )
    assert users["001"]["last_login_time"] is None


def test_bets_are_deduplicated_by_bet_id_user_and_date(spark):
    versions = [
        bet("1", 0, "10", bet_id="7"),
        bet("'1", 0, "junk", bet_id="'7", bet_date="2026/3/28"),
        bet("1", 1, "30", bet_id="7"),
        bet("2", 0, "40", bet_id="7"),
        bet("1", 0, "50", bet_id="7", bet_date="junk"),
        bet("1", 0, "60", bet_id="7", bet_date=None),
    ]
    assert {
        row["bet_amt_raw"]
        for row in records(create_mart(spark, raw_bet=versions).fact(BET))
    } == {None, 30, 40, 60}


def test_withdrawal_business_date_is_completion_date(spark):
    versions = [
        make_withdrawal(
            "1", 1, withdraw_id="done", apply_time=format_noon_timestamp(3)
        ),
        make_withdrawal(
            "1",
            None,
            withdraw_id="done",
            apply_time=format_noon_timestamp(3),
            submit_time=format_noon_timestamp(2),
            ingested_at=LATER,
        ),
        make_withdrawal(
            "1", None, withdraw_id="open", apply_time=format_noon_timestamp(3)
        ),
    ]
    business_dates = collect_by_key(
        "withdraw_id",
        create_mart(spark, raw_withdraw=versions).fact(WITHDRAW),
        "biz_date",
    )
    assert business_dates == {"done": ago(1), "open": None}


def test_bonus_files_rank_by_variant_timestamp_row_count_and_hash(spark):
    manifest_entries = [
        make_manifest_entry("bonus", "bonus_daily", "daily"),
        make_manifest_entry("bonus", "bonus_daily__late", "suffixed", created_at=LATER),
        make_manifest_entry(
            "bonus", None, "inserted later", dt=ago(1), inserted_at=LATER
        ),
        make_manifest_entry("bonus", "bonus_realtime", "older", dt=ago(1), row_count=9),
        make_manifest_entry("bonus", None, "longer", dt=ago(2), row_count=1),
        make_manifest_entry("bonus", None, "z", dt=ago(2)),
        make_manifest_entry("bonus", None, "a", dt=ago(3), row_count=0),
        make_manifest_entry("bonus", None, "b", dt=ago(3)),
        make_manifest_entry("bet", "bonus_daily", "z", dt=ago(3)),
    ]
    selected_hashes = collect_by_key(
        "dt",
        select_authoritative_bonus_files(
            create_mart(spark, manifest_files=manifest_entries).ledger()
        ),
        "file_hash",
    )
    assert selected_hashes == {
        D: "daily",
        ago(1): "inserted later",
        ago(2): "longer",
        ago(3): "b",
    }


def test_identical_bonus_claims_in_authoritative_file_are_not_deduplicated(spark):
    claims = [
        make_bonus_claim("1", 0),
        make_bonus_claim("1", 0),
        make_bonus_claim("1", 0, file_hash="slice"),
        make_bonus_claim("1", 0, dt=ago(1)),
    ]
    manifest_entries = [
        make_manifest_entry("bonus", "bonus_daily"),
        make_manifest_entry("bonus", "bonus_realtime", "slice"),
    ]
    assert (
        create_mart(spark, raw_bonus=claims, manifest_files=manifest_entries)
        .fact(BONUS)
        .count()
        == 2
    )


def test_profile_sums_exactly_and_emits_zero_measures_for_null_dates(spark):
    mart = create_mart(
        spark,
        raw_bet=[
            bet("1", 0, profit=profit) for profit in ("0.1", "0.2", "-0.3", "junk")
        ],
        raw_recharge=[
            make_deposit("1", 0, status=status)
            for status in (
                words.RECHARGE_PAID,
                words.RECHARGE_PENDING,
                words.RECHARGE_FAILED,
                None,
            )
        ],
        raw_withdraw=[make_withdrawal("1", None)],
    )
    profile_by_date = collect_by_key(
        "biz_date", cast_decimals_to_double(mart.profile())
    )
    zero_row = {"user_id": "1", **dict.fromkeys(MEASURES, 0)}
    deposit_measures = {
        "recharge_amt_success": 100,
        "recharge_cnt_success": 1,
        "recharge_cnt_fail": 1,
        "recharge_cnt_total": 4,
    }
    assert profile_by_date == {
        None: zero_row | {"biz_date": None},
        D: zero_row | deposit_measures | {"biz_date": D, "bet_cnt": 4, "bet_amt": 40},
    }
