"""End-to-end tests for the daily batch job."""

from datetime import date

import pytest

from stakeline import vocabulary as words
from stakeline.functions.dates import date_literal
from stakeline.parameters import SHIPPED_THRESHOLDS, read_thresholds
from stakeline.plans import daily
from stakeline.plans.archiving import NoExportsError, archive_exports
from stakeline.plans.daily import DailyOptions, run_daily
from stakeline.plans.mart import Mart
from stakeline.plans.run_log import refresh_run_ledger
from stakeline.queries import jobs, sql
from stakeline.queries.common import LOADED_TABLES
from stakeline.sources import tables
from stakeline.sources.layouts import BET, RECHARGE, USER
from tests import plain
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
    write_tables,
)


@pytest.fixture
def files(spark):
    pending_deposit = make_deposit(
        "1", 1, status=words.RECHARGE_PENDING, order_id="late"
    )
    return create_export_files_df(
        spark,
        make_export_file(
            "users.csv",
            to_csv_bytes(USER, [user("1", phone="-"), user("2")]),
            ago(1),
            "user_reg_daily",
        ),
        make_export_file(
            "orders.csv",
            to_csv_bytes(RECHARGE, [pending_deposit]),
            ago(1),
            "recharge_window_3d",
        ),
        make_export_file(
            "orders again.csv",
            to_csv_bytes(
                RECHARGE,
                [
                    make_deposit(
                        "1", 1, order_id="late", pay_time=format_noon_timestamp(0)
                    )
                ],
            ),
        ),
        make_export_file("bets.csv", to_csv_bytes(BET, [bet("1", 0)])),
    )


def get_run_outcomes(warehouse):
    return sorted(
        (run.run_status, run.failed_step)
        for run in refresh_run_ledger(warehouse).collect()
    )


def test_published_overview_matches_reference_implementation(
    spark, small_data, tmp_path
):
    rows_by_table = {name: read_rows(small_data, name) for name in LOADED_TABLES}
    plain.load(
        [
            file
            for file in read_rows(small_data, tables.EXPORT_FILES)
            if file["dt"] == date(2026, 3, 29)
        ],
        rows_by_table,
    )
    statement = sql.build_statement(
        "user_overview", as_of_days="(SELECT DATE '2026-03-29' AS as_of_date)"
    )
    assert_same_rows(
        jobs.daily_run(spark, small_data),
        run_sql(write_tables(tmp_path, **rows_by_table), statement),
    )


def test_failed_run_publishes_nothing_and_retry_loads_no_duplicates(
    spark, warehouse, target, files, monkeypatch
):
    directory_rows = [{"entry_id": 1, "user_id": "1", "mobile_number": "5550100"}]
    warehouse.replace(
        tables.PHONE_DIRECTORY, table(spark, tables.PHONE_DIRECTORY, directory_rows)
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(daily, "rebuild_mart", lambda _: 1 / 0)
        run_daily(warehouse, target, files, ago(1), clock=lambda: NOW)
    assert target.versions() == []

    published_df = run_daily(warehouse, target, files, ago(1), clock=lambda: NOW)
    assert collect_by_key("user_id", published_df, "phone") == {"1": "-", "2": None}
    assert warehouse.read(USER.raw_table).count() == 2
    assert collect_by_key(
        "user_id", warehouse.read(tables.CONTACTS), "mobile_number"
    ) == {"1": "5550100"}
    assert (
        collect_by_key(
            "threshold_key", warehouse.read(tables.THRESHOLDS), "threshold_value"
        )
        == SHIPPED_THRESHOLDS
    )
    assert target.table_names() == [tables.OVERVIEW, tables.SNAPSHOTS]
    assert get_run_outcomes(warehouse) == [("FAILED", "rebuild"), ("SUCCESS", None)]
    run = refresh_run_ledger(warehouse).first()
    assert (str(run.window_start), str(run.window_end), run.variants_ok) == (
        f"{ago(3)} 00:00:00",
        f"{ago(1)} 23:59:59",
        2,
    )


def test_incremental_runs_match_full_rebuild(warehouse, target, files):
    options = DailyOptions(incremental=True, no_publish=True, sync_phones=False)
    run_daily(warehouse, target, files, ago(1), options)
    overview_df = run_daily(warehouse, target, files, D, options)
    assert collect_by_key("user_id", overview_df, "state_4") == {
        "1": words.HEALTHY,
        "2": words.NOT_ACTIVATED,
    }
    assert_same_rows(overview_df, Mart(warehouse).overview([D]))
    assert_same_rows(
        warehouse.read(RECHARGE.staged_table), Mart(warehouse).staged(RECHARGE)
    )
    assert target.versions() == []


def test_run_loads_only_selected_sources_from_existing_manifest(
    warehouse, files, leaves_no_scratch
):
    archive_exports(warehouse, files, NOW)
    run_daily(
        warehouse, None, None, ago(1), DailyOptions(sources=(USER,), skip_download=True)
    )
    assert collect_by_key(
        "source_name", warehouse.read(tables.LEDGER), "row_count"
    ) == {"user": 2}


def test_threshold_overrides_are_applied_and_persisted(warehouse, files, tmp_path):
    (tmp_path / "tuned.yaml").write_text(
        "thresholds:\n  # stricter\n  stable_r_gap_threshold: 1\n\n"
    )
    options = DailyOptions(
        sync_phones=False, thresholds=read_thresholds(tmp_path / "tuned.yaml")
    )
    overview_df = run_daily(
        warehouse, None, files.withColumn("dt", date_literal(D)), D, options
    )
    assert collect_by_key("user_id", overview_df, "state_4")["1"] == words.SLOWING
    stored_thresholds = collect_by_key(
        "threshold_key", warehouse.read(tables.THRESHOLDS), "threshold_value"
    )
    assert stored_thresholds == SHIPPED_THRESHOLDS | {"stable_r_gap_threshold": 1}


@pytest.mark.parametrize(
    ("day", "options"),
    [
        (ago(9), DailyOptions()),
        (ago(9), DailyOptions(skip_download=True)),
        (D, DailyOptions(require_core_sources=True)),
    ],
)
def test_missing_exports_fail_the_run(warehouse, target, files, day, options):
    with pytest.raises(NoExportsError):
        run_daily(warehouse, target, files, day, options)
    assert get_run_outcomes(warehouse) == [("FAILED", "archive")]
    assert target.versions() == []
