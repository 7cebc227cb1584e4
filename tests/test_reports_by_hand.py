"""Test reports and audits on small datasets against manually calculated results."""

from datetime import datetime, time, timedelta

import pytest

from stakeline import vocabulary as words
from stakeline.models.anomalies import compute_review_hit_rates
from stakeline.queries import audits, facts, models, reports
from stakeline.runtime import literal_table
from stakeline.sources.tables import REVIEWS
from stakeline.vocabulary import (
    HEALTHY,
    HIGH_RISK,
    NOT_ACTIVATED,
    RECHARGE_ONLY,
    BET_ONLY,
    SLOWING,
)
from tests.support import (
    NOW,
    D,
    ago,
    bet,
    make_bonus_claim,
    make_deposit,
    make_manifest_entry,
    format_noon_timestamp,
    table,
    user,
    make_withdrawal,
    write_tables,
)

PENDING = words.RECHARGE_PENDING


@pytest.fixture
def report(spark, tmp_path_factory):
    """Provide a helper that runs a query on the given tables, asserts no duplicates and returns the rows as a set."""

    def run_query(query, *args, **tables):
        rows = query(
            spark, write_tables(tmp_path_factory.mktemp("tables"), **tables), *args
        ).collect()
        assert len(set(rows)) == len(rows)
        return set(rows)

    return run_query


def make_timestamp(days_ago, hour=12, seconds=0):
    return datetime.combine(ago(days_ago), time(hour)) + timedelta(seconds=seconds)


def format_time_after_noon(days_ago, seconds):
    return str(make_timestamp(days_ago, seconds=seconds))


def test_activation_funnel(report):
    users = [user(user_id, 10, channel_raw="a") for user_id in "123"] + [
        user("4", 10),
        user("early", 56, channel_raw="a"),
    ]
    deposits = [
        make_deposit("1", 10),
        make_deposit("1", 10),
        make_deposit("2", 10, created_time=format_time_after_noon(10, 61)),
        make_deposit("2", 5),
        make_deposit("3", 10, created_time=format_time_after_noon(10, -1)),
        make_deposit("4", 5, status=PENDING),
    ]
    withdrawals = [
        make_withdrawal("1", 10),
        make_withdrawal("2", 5, finish_time=format_time_after_noon(5, -1)),
    ]
    assert report(
        reports.activation_funnel,
        raw_user=users,
        raw_recharge=deposits,
        raw_withdraw=withdrawals,
    ) == {
        ("a", 3, 2, 2, 1, 30.5),
        (None, 1, 0, 0, 0, None),
    }


def test_payment_channel_health(report):
    orders = []
    for retry_after, paid_after in [(0, 10), (1800, 1831), (1801, None)]:
        timestamps = {
            "created_time": format_time_after_noon(0, retry_after),
            "pay_time": paid_after and format_time_after_noon(0, paid_after),
        }
        orders.append(
            make_deposit(
                f"u{retry_after}", 0, status=PENDING, pay_channel=f"waits {retry_after}"
            )
        )
        orders.append(make_deposit(f"u{retry_after}", 0, **timestamps))
    orders.append(make_deposit("u1800", 0, status=None, pay_channel="waits 1800"))
    assert report(reports.payment_channel_health, raw_recharge=orders) == {
        ("waits 0", D, 1, 0, 1, 1.0, 0, None),
        ("waits 1800", D, 2, 0, 1, 0.5, 2, None),
        ("waits 1801", D, 1, 0, 1, 1.0, 0, None),
        (None, D, 3, 3, 0, 0.0, 0, 20.5),
    }


def test_cohort_retention(report):
    users = [user("1", 2), user("2", 2), user("early", 56), user("late", -1)]
    deposits = [
        make_deposit("1", 2, "30"),
        make_deposit("2", 3, "999"),
        make_deposit("2", 0, "10"),
        make_deposit("2", 1, status=PENDING),
    ]
    bets = [bet("1", 2), bet("1", 0)]
    assert report(
        reports.cohort_retention, raw_user=users, raw_bet=bets, raw_recharge=deposits
    ) == {
        (ago(2), 0, 2, 1, 0.5, 15.0),
        (ago(2), 1, 2, 0, 0.0, 15.0),
        (ago(2), 2, 2, 2, 1.0, 20.0),
    }


def test_channel_daily_kpis(report):
    assert report(
        reports.channel_daily_kpis,
        raw_user=[user("1", 1, channel_raw="wheel"), user("2", 1, channel_raw="转盘")],
        raw_recharge=[
            make_deposit("1", 1, "10"),
            make_deposit("1", 0, "20"),
            make_deposit("2", 0, "5"),
        ],
        raw_bet=[bet("1", 0, "8", profit="-3"), bet("no account", 0, "1", profit="2")],
        raw_withdraw=[make_withdrawal("2", 0), make_withdrawal("2", None)],
        raw_bonus=[make_bonus_claim("1", 0)],
        manifest_files=[make_manifest_entry("bonus", "bonus_daily")],
    ) == {
        ("wheel", ago(1), 2, 0, 1, 1, 10, 0, 0, 0, 0),
        ("wheel", D, 0, 1, 2, 1, 25, 50, 8, 5, 3),
        (None, D, 0, 1, 0, 0, 0, 0, 1, 0, -2),
    }


def test_game_margin_totals(report):
    game = {"currency": "INR", "game_type": "slots", "platform_name": "p"}
    bets = [
        bet("1", 0, "100", "-25", payout_amt_raw="75", sub_game_name="s", **game),
        bet("1", 0, "junk", "5", payout_amt_raw="5", bet_date="junk", **game),
    ]
    assert report(reports.game_margin_totals, raw_bet=bets) == {
        (0, "INR", None, None, None, 2, 1, 100, 80, -20, 0.2),
        (1, "INR", "slots", None, None, 2, 1, 100, 80, -20, 0.2),
        (2, "INR", "slots", "p", None, 2, 1, 100, 80, -20, 0.2),
        (3, "INR", "slots", "p", "s", 1, 1, 100, 75, -25, 0.25),
        (3, "INR", "slots", "p", None, 1, 1, 0, 5, 5, None),
    }


# User 1 bet and deposited five days ago, then went inactive. User 2 registered yesterday and bet today.
TWO_USER_LIFECYCLES = {
    "raw_user": [user("1"), user("2", 1), user("unknown", None)],
    "raw_bet": [bet("1", 5), bet("2", 0)],
    "raw_recharge": [make_deposit("1", 5)],
}


def test_label_distribution(report):
    rows = report(reports.label_distribution, ago(2), ago(1), **TWO_USER_LIFECYCLES)
    assert {row for row in rows if row.label_name in ("state_4", "sub_state")} == {
        (ago(2), "state_4", SLOWING, 1, 1.0),
        (ago(2), "sub_state", words.STOPPED_BETTING, 1, 1.0),
        (ago(1), "state_4", SLOWING, 1, 0.5),
        (ago(1), "state_4", NOT_ACTIVATED, 1, 0.5),
        (ago(1), "sub_state", words.STOPPED_BETTING, 1, 0.5),
        (ago(1), "sub_state", None, 1, 0.5),
    }
    assert sum(row.user_count for row in rows) == 7 * 3


def test_state_changes(report):
    assert report(reports.state_changes, ago(2), D, **TWO_USER_LIFECYCLES) == {
        ("1", SLOWING, HIGH_RISK)
    }


def test_state_spells_capture_transitions_on_inactive_days(report):
    assert report(reports.state_spells, ago(6), D, **TWO_USER_LIFECYCLES) == {
        ("1", ago(6), ago(6), NOT_ACTIVATED, 1, HEALTHY),
        ("1", ago(5), ago(4), HEALTHY, 2, SLOWING),
        ("1", ago(3), ago(1), SLOWING, 3, HIGH_RISK),
        ("1", D, D, HIGH_RISK, 1, None),
        ("2", ago(1), ago(1), NOT_ACTIVATED, 1, BET_ONLY),
        ("2", D, D, BET_ONLY, 1, None),
    }


def test_state_transition_matrix(report):
    assert report(
        reports.state_transition_matrix, ago(6), D, **TWO_USER_LIFECYCLES
    ) == {
        (NOT_ACTIVATED, HEALTHY, 1, 1, 0.5),
        (NOT_ACTIVATED, BET_ONLY, 1, 1, 0.5),
        (HEALTHY, HEALTHY, 1, 1, 0.5),
        (HEALTHY, SLOWING, 1, 1, 0.5),
        (SLOWING, SLOWING, 2, 1, 2 / 3),
        (SLOWING, HIGH_RISK, 1, 1, 1 / 3),
    }


def test_state_mix_forecast(report):
    rows = report(
        models.state_mix_forecast,
        ago(1),
        D,
        raw_user=[user("1"), user("2")],
        raw_bet=[bet("1", 0)],
    )
    assert len(rows) == 203
    assert {row for row in rows if row.expected_users and row.days_ahead <= 2} == {
        *(
            (days_ahead, NOT_ACTIVATED, user_count)
            for days_ahead, user_count in enumerate([1, 0.5, 0.25])
        ),
        *(
            (days_ahead, BET_ONLY, user_count)
            for days_ahead, user_count in enumerate([1, 1.5, 1.75])
        ),
    }


def test_label_outcomes(report):
    rows = report(
        reports.label_outcomes,
        raw_user=[user("1"), user("2"), user("3"), user("4", 14), user("later", 13)],
        raw_bet=[bet("1", 14), bet("2", 13), bet("4", -1)],
        raw_recharge=[
            make_deposit("2", 0, "7"),
            make_deposit("3", 13, "junk"),
            make_deposit("4", 5, status=PENDING),
        ],
    )
    assert {row[1:] for row in rows if row.label_name == "state_4"} == {
        (BET_ONLY, 1, 0, 0, 0, 0),
        (NOT_ACTIVATED, 3, 1, 2, 7, 2 / 3),
    }


def test_label_restatement_applies_2am_ingestion_cutoff(report):
    before_cutoff, at_cutoff = (
        {"ingested_at": make_timestamp(6, hour=2, seconds=seconds)}
        for seconds in (-1, 0)
    )
    users = [
        user("1", **before_cutoff),
        user("2", **before_cutoff),
        user("3", **at_cutoff),
    ]
    deposits = [
        make_deposit("1", 7, **before_cutoff),
        make_deposit("2", 7, status=PENDING, order_id="slow", **before_cutoff),
        make_deposit("2", 7, order_id="slow", **at_cutoff),
    ]
    assert report(
        reports.label_restatement, [ago(7)], raw_user=users, raw_recharge=deposits
    ) == {
        (ago(7), RECHARGE_ONLY, RECHARGE_ONLY, 1),
        (ago(7), NOT_ACTIVATED, RECHARGE_ONLY, 1),
        (ago(7), None, NOT_ACTIVATED, 1),
    }


def test_attribute_history_for_user_present_in_every_load(report):
    def make_load_time(minutes):
        return make_timestamp(9, hour=0, seconds=60 * minutes)

    levels = [None] * 700 + ["1"] * 740 + ["2"] * 1500 + ["1"] * 2000
    versions = [
        user("1", vip_level=level, ingested_at=make_load_time(minute))
        for minute, level in enumerate(levels)
    ]
    versions += [
        user("1", 200, vip_level="9", ingested_at=make_load_time(minute))
        for minute in (800.5, 9000)
    ]
    assert report(reports.user_attribute_history, raw_user=versions) == {
        ("1", 1, None, None, None, make_load_time(0), make_load_time(700)),
        ("1", 2, 1, None, None, make_load_time(700), make_load_time(1440)),
        ("1", 3, 2, None, None, make_load_time(1440), make_load_time(2940)),
        ("1", 4, 1, None, None, make_load_time(2940), None),
    }


def test_top_users_at_risk(report):
    deposit_amounts = {
        "b": "50",
        "a": "50",
        "c": "10",
        "frozen": "999",
        "healthy": "999",
    }
    statuses = {
        user_id: words.ACCOUNT_FROZEN if user_id == "frozen" else words.ACCOUNT_NORMAL
        for user_id in deposit_amounts
    }
    phones = [
        ("a", "secure", "555*100"),
        ("a", "legacy", "5550100"),
        ("b", "secure", "5550101"),
    ]
    assert report(
        reports.top_users_at_risk,
        D,
        2,
        raw_user=[
            user(user_id, account_status_raw=status)
            for user_id, status in statuses.items()
        ],
        raw_bet=[
            bet(user_id, 0 if user_id == "healthy" else 2)
            for user_id in deposit_amounts
        ],
        raw_recharge=[
            make_deposit(user_id, 5 if user_id == "b" else 0, amount)
            for user_id, amount in deposit_amounts.items()
        ],
        contacts=[
            dict(zip(("user_id", "store_name", "mobile_number"), row)) for row in phones
        ],
    ) == {
        ("a", None, 1, SLOWING, 2, 0, 50, False),
        ("b", None, 2, HIGH_RISK, 2, 5, 50, True),
    }


def test_orphan_activity(report):
    assert report(
        reports.orphan_activity,
        raw_user=[user("'1")],
        raw_bet=[bet("1", 0), bet("01", 3), bet("01", -1)],
        raw_recharge=[make_deposit("01", 3)],
        raw_withdraw=[make_withdrawal("1 ", None)],
    ) == {("01", 2, ago(3), ago(-1), 100, 0, 20, 0), ("1 ", 0, None, None, 0, 0, 0, 0)}


def test_find_users(report):
    users = [user(user_id) for user_id in ("9", "10", "010", "x")]
    rows = report(
        reports.find_users, ["10", "missing"], 3, raw_user=users, raw_bet=[bet("10", 1)]
    )
    assert {row[:3] for row in rows} == {
        ("by_id", 1, "10"),
        *(
            ("text_order", rank, user_id)
            for rank, user_id in enumerate(["x", "9", "10"], 1)
        ),
        *(
            ("numeric_order", rank, user_id)
            for rank, user_id in enumerate(["010", "10", "9"], 1)
        ),
    }
    assert {row[3:] for row in rows if row.user_id == "10"} == {
        (BET_ONLY, None, ago(1), None)
    }


def test_late_correction_lag(report):
    orders = [
        make_deposit(
            "1", 9, status=PENDING, order_id="slow", ingested_at=make_timestamp(9)
        ),
        make_deposit("1", 9, order_id="slow", ingested_at=make_timestamp(6)),
        make_deposit("1", 9, order_id="slow", ingested_at=make_timestamp(1)),
        make_deposit("1", 9, ingested_at=make_timestamp(10)),
    ]
    withdrawals = [
        make_withdrawal("1", 0, status=None, apply_time=format_noon_timestamp(1)),
        make_withdrawal("1", 0),
    ]
    assert report(
        audits.late_correction_lag, raw_recharge=orders, raw_withdraw=withdrawals
    ) == {
        ("recharge", words.RECHARGE_PAID, -1, 1, 0.5),
        ("recharge", words.RECHARGE_PAID, 3, 1, 1.0),
        ("withdraw", None, 2, 1, 1.0),
    }


def test_lineage_audit(report):
    rows = [
        bet("1", 0, file_hash=file_hash)
        for file_hash in ("ok", "stray", "short", "twice", "uncounted")
    ]
    manifest_counts = {
        "ok": 1,
        "short": 2,
        "twice": 1,
        "lost": 3,
        "empty": 0,
        "uncounted": None,
    }
    assert report(
        audits.lineage_audit,
        raw_bet=[*rows, bet(None, 0, file_hash="twice", ingested_at=make_timestamp(0))],
        manifest_files=[
            make_manifest_entry("bet", None, file_hash, row_count=count)
            for file_hash, count in manifest_counts.items()
        ],
    ) == {
        ("bet", D, "ok", 1, 1, 1, "ok"),
        ("bet", D, "empty", 0, 0, 0, "ok"),
        ("bet", D, "uncounted", 1, 1, None, "ok"),
        ("bet", D, "stray", 1, 1, None, "no_ledger_entry"),
        ("bet", D, "twice", 2, 2, 1, "loaded_twice"),
        ("bet", D, "lost", 0, 0, 3, "no_rows"),
        ("bet", D, "short", 1, 1, 2, "count_differs"),
    }


def test_staging_loss_audit(report):
    bets = [
        bet("''", 0, bet_id=None),
        bet("1", 0, bet_id="'"),
        bet("1", 0, bet_date="junk"),
    ]
    assert report(
        audits.staging_loss_audit,
        raw_bet=[*bets, bet("1", 0, bet_id="7", dt=ago(1)), bet("1", 0, bet_id="7")],
        raw_bonus=[
            make_bonus_claim("1", 0),
            make_bonus_claim("1", 0),
            make_bonus_claim("1", 0, file_hash="other"),
            make_bonus_claim(None, 0, file_hash="other"),
        ],
        manifest_files=[make_manifest_entry("bonus", "bonus_daily")],
    ) == {
        ("bet", ago(1), 1, 0, 0, 0, 1, 0, 0),
        ("bet", D, 4, 1, 0, 1, 0, 2, 1),
        ("bonus", D, 4, 1, 1, 0, 0, 2, 0),
    }


def test_source_coverage(report):
    manifest_entries = [
        make_manifest_entry(
            "bet",
            None,
            "a",
            window_start=make_timestamp(1),
            window_end=make_timestamp(0),
        ),
        make_manifest_entry("bet", None, "b", window_end=NOW),
        make_manifest_entry("user", None, window_start=make_timestamp(3)),
        make_manifest_entry("Bet", None, dt=ago(2)),
    ]
    rows = report(audits.source_coverage, manifest_files=manifest_entries)
    assert {row[1:] for row in rows if row.dt == D} == {
        ("bet", 2, make_timestamp(1), NOW, make_timestamp(3), NOW, "ok"),
        ("user", 1, make_timestamp(3), None, make_timestamp(3), NOW, "ok"),
        ("recharge", 0, None, None, make_timestamp(3), NOW, "error"),
        ("withdraw", 0, None, None, make_timestamp(3), NOW, "error"),
        ("bonus", 0, None, None, make_timestamp(3), NOW, "notice"),
    }
    assert len(rows) == 15 and {row[2:7] for row in rows if row.dt != D} == {
        (0, None, None, None, None)
    }


def test_audit_user_ids(report):
    users = [user(user_id) for user_id in ("001", "1", "'1", "1 ", "x", "9" * 19)]
    assert report(audits.audit_user_ids, raw_user=users) == {
        ("001", 1, False, 1, 2),
        ("1", 2, False, 1, 2),
        ("1 ", 1, True, 1, 2),
        ("x", 1, True, None, 0),
        ("9" * 19, 1, False, None, 0),
    }


def test_reconcile_profile(report):
    deposits = [
        make_deposit("1", 0, "0.1"),
        make_deposit("2", 0, "0.2"),
        make_deposit("2", 0, status=PENDING),
    ]
    assert report(
        audits.reconcile_profile,
        raw_recharge=deposits,
        raw_withdraw=[make_withdrawal("1", None)],
    ) == {
        ("recharge", D, 3, 3, 0.3, 0.3, True),
        ("withdraw", None, 1, 0, 50, 0, False),
    }


def test_standardise_codes(report):
    assert report(
        facts.standardise_codes,
        raw_user=[
            user("1", channel_raw="转盘", account_status_raw=words.ACCOUNT_FROZEN),
            user("2"),
        ],
        raw_recharge=[make_deposit("1", 0, order_id="o", channel_source="Wheel")],
        raw_withdraw=[
            make_withdrawal(
                "1",
                0,
                status=words.RECHARGE_PAID,
                withdraw_id="w",
                channel_source="default",
            )
        ],
    ) == {
        ("user", "1", "转盘", "wheel", True, words.ACCOUNT_FROZEN, "failure"),
        ("user", "2", None, None, False, None, "unknown"),
        ("recharge", "o", "Wheel", "Wheel", False, words.RECHARGE_PAID, "success"),
        ("withdraw", "w", "default", "default", True, words.RECHARGE_PAID, "unknown"),
    }


def test_reconcile_platform_totals(report):
    snapshots = [
        (9, 12, "100"),
        (7, 12, "999"),
        (7, 12, "110"),
        (7, 12, "junk"),
        (6, 12, None),
        (5, 12, "160"),
    ]
    snapshots += [(5, 14, "150")]
    users = [
        user(
            "1", lifetime_recharge_amt_raw=total, ingested_at=make_timestamp(*time_args)
        )
        for *time_args, total in snapshots
    ]
    payments = {
        "1000": (9, 12),
        "10": (7, 12),
        "20": (7, 13),
        "7": (6, 12),
        "3": (5, 12),
        "1": (5, 13),
    }
    deposits = [
        make_deposit("1", 9, amount, pay_time=str(make_timestamp(*time_args)))
        for amount, time_args in payments.items()
    ]
    deposits += [
        make_deposit("1", 6),
        make_deposit("1", 6, status=PENDING, pay_time=format_noon_timestamp(6)),
    ]
    assert report(
        audits.reconcile_platform_totals, raw_user=users, raw_recharge=deposits
    ) == {
        ("1", "recharge", make_timestamp(7), make_timestamp(5), 50, 30, 3),
        ("1", "recharge", make_timestamp(5), make_timestamp(5, 14), -10, 1, 1),
    }


def test_counts_unparseable_and_out_of_range_amounts(report):
    rows = report(
        audits.unsummed_amounts,
        raw_bet=[bet("1", 0, amount) for amount in ("1E+33", "5", "N/A", None)],
    )
    assert {row for row in rows if row.unreadable or row.too_large} == {
        ("bet", "bet_amt_raw", 4, 1, 1)
    }


def test_review_hit_rates(spark):
    scores = literal_table(
        spark, zip("1234", [0.5, 0.9, 4.0, 4.9]), "user_id string, anomaly_score double"
    )
    verdicts = [
        ("1", "bot"),
        ("'3", "ring"),
        ("3", None),
        ("4", "bot"),
        ("4", "clean"),
        ("unscored", "bot"),
    ]
    reviews = table(
        spark,
        REVIEWS,
        [(n, user_id, NOW, verdict) for n, (user_id, verdict) in enumerate(verdicts)],
    )
    assert set(compute_review_hit_rates(scores, reviews).collect()) == {
        (4, 2, 2, 1, 0.5, 0.5),
        (0, 4, 3, 2, 2 / 3, 1.0),
    }
