"""Tests for catch-up runs, backtests, backfills, replays and the run ledger."""

import pytest
from pyspark.sql.functions import col, datediff, lit

from stakeline import vocabulary as words
from stakeline.operators import export_windows
from stakeline.operators.runs import get_pending_dates
from stakeline.plans import corrections, history
from stakeline.plans.archiving import archive_exports
from stakeline.plans.mart import Mart
from stakeline.plans.publish import PublicationBlockedError, check_days
from stakeline.plans.run_log import recorded_run, refresh_run_ledger
from stakeline.queries import sql
from stakeline.sources.layouts import BET, RECHARGE, USER
from stakeline.sources.tables import OVERVIEW, PROFILE, RUN_EVENTS, SNAPSHOTS
from tests.support import (
    NOW,
    D,
    ago,
    assert_same_rows,
    bet,
    collect_by_key,
    to_csv_bytes,
    make_deposit,
    make_export_file,
    create_export_files_df,
    format_noon_timestamp,
    read_rows,
    run_sql,
    table,
    user,
)


@pytest.fixture
def loaded(spark, warehouse):
    rows_by_table = {
        "raw_user": [user("1"), user("2", registered=1)],
        "raw_bet": [bet("1", 3)],
        "raw_recharge": [
            make_deposit(
                "1", 20, status=words.RECHARGE_PENDING, order_id="slow", dt=ago(20)
            )
        ],
    }
    for table_name, rows in rows_by_table.items():
        warehouse.append(table_name, table(spark, table_name, rows), "dt")
    return warehouse


def collect_bet_gaps(snapshots_df):
    return sorted(
        snapshots_df.select(
            datediff(lit(D), "as_of_date"), "user_id", "b_gap"
        ).collect()
    )


def test_catch_up_stops_at_failed_date_and_resumes_from_it(loaded, target, monkeypatch):
    assert history.catch_up(loaded, target, D) == []
    with recorded_run(loaded, [ago(3)], "daily", {}):
        pass

    def fail_checks_for_previous_day(*arguments):
        return check_days(*arguments).withColumn("passed", col("run_date") != ago(1))

    with monkeypatch.context() as patch, pytest.raises(PublicationBlockedError):
        patch.setattr(history, "check_days", fail_checks_for_previous_day)
        history.catch_up(loaded, target, D)
    assert target.read(OVERVIEW).first().as_of_date == ago(2)
    assert collect_bet_gaps(loaded.read(SNAPSHOTS)) == [(2, "1", 1)]

    assert history.catch_up(loaded, target, D) == [ago(1), D]
    assert target.read(OVERVIEW).first().as_of_date == D
    assert collect_bet_gaps(target.read(SNAPSHOTS)) == [
        (0, "1", 3),
        (0, "2", None),
        (1, "1", 2),
        (1, "2", None),
        (2, "1", 1),
    ]
    assert get_pending_dates(refresh_run_ledger(loaded), D).isEmpty()


def test_catch_up_ingests_archived_exports_not_yet_loaded(spark, loaded, target):
    with recorded_run(loaded, [ago(1)], "daily", {}):
        pass
    archive_exports(
        loaded,
        create_export_files_df(
            spark, make_export_file("bets.csv", to_csv_bytes(BET, [bet("2", 0)]))
        ),
        NOW,
    )
    assert history.catch_up(loaded, target, D) == [D]
    assert collect_by_key("user_id", target.read(OVERVIEW), "b_gap") == {"1": 3, "2": 0}


def test_overlapping_backfills_leave_one_row_per_day_and_user(loaded, monkeypatch):
    monkeypatch.setattr(history, "DAYS_PER_PASS", 2)
    history.backfill_snapshots(loaded, Mart(loaded), ago(4), ago(2))
    history.backfill_snapshots(loaded, Mart(loaded), ago(2), ago(1))
    assert collect_bet_gaps(loaded.read(SNAPSHOTS)) == [
        (1, "1", 2),
        (1, "2", None),
        (2, "1", 1),
        (3, "1", 0),
        (4, "1", None),
    ]


def test_backtest_writes_no_live_tables_and_publishes_on_request(loaded, target):
    initial_tables = loaded.table_names()
    assert history.backtest(loaded, Mart(loaded), [ago(9), ago(2)], target).count() == 4
    assert loaded.table_names() == sorted([*initial_tables, history.BACKTEST_TABLE])
    assert collect_by_key("user_id", target.read(OVERVIEW), "as_of_date") == {
        "1": ago(2),
        "2": ago(2),
    }


def test_replay_corrects_past_date_idempotently_and_writes_no_snapshot(
    spark, loaded, target
):
    late_paid_deposit = make_deposit(
        "1", 20, order_id="slow", pay_time=format_noon_timestamp(2), dt=ago(20)
    )
    out_of_window_deposit = make_deposit("1", 35, dt=ago(35))
    for _ in range(2):
        corrections.replay_rows(
            loaded,
            target,
            {
                RECHARGE: table(
                    spark,
                    RECHARGE.raw_table,
                    [late_paid_deposit, out_of_window_deposit],
                )
            },
            D,
        )
        assert loaded.read(RECHARGE.raw_table).count() == 2
    assert collect_by_key("biz_date", loaded.read(PROFILE), "recharge_cnt_success") == {
        ago(20): 1,
        ago(3): 0,
    }
    assert collect_by_key("user_id", target.read(OVERVIEW), "r_gap") == {
        "1": 20,
        "2": None,
    }
    assert not loaded.has(SNAPSHOTS)


def test_user_backfill_is_idempotent(spark, loaded):
    backfill_df = table(spark, USER.raw_table, [user("2", registered=5), user("3")])
    for _ in range(2):
        outcomes = collect_by_key(
            "user_id", corrections.backfill_users(loaded, backfill_df, D), "outcome"
        )
        assert outcomes == {"1": "untouched", "2": "kept", "3": "added"}
    assert loaded.read(USER.raw_table).count() == 4


def test_incremental_run_ledger_matches_full_recompute_with_out_of_order_batches(
    spark, warehouse, odd_data
):
    events = read_rows(odd_data, RUN_EVENTS)
    for batch_start in (750, 0, 500, 250):
        warehouse.append(
            RUN_EVENTS,
            table(
                spark,
                RUN_EVENTS,
                [e for e in events if batch_start <= e["event_id"] < batch_start + 250],
            ),
        )
        ledger_df = refresh_run_ledger(warehouse)
    assert_same_rows(ledger_df, run_sql(odd_data, sql.build_statement("run_history")))


def test_weekly_export_windows_are_included_only_on_sundays_when_enabled():
    def get_weekly_windows(day, include_weekly):
        return [
            window
            for window in export_windows.get_daily_windows(day, include_weekly)
            if "weekly" in window.task_variant
        ]

    assert [
        len(get_weekly_windows(ago(6), True)),
        len(get_weekly_windows(ago(6), False)),
        len(get_weekly_windows(D, True)),
    ] == [3, 0, 0]
