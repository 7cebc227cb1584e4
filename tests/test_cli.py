"""End-to-end CLI tests that simulate a new deployment with synthetic input files."""

import os
from pathlib import Path

import pytest

from stakeline import vocabulary as words
from stakeline.cli import main
from stakeline.plans.admission import SLICE_RUNS_TABLE
from stakeline.plans.rebuild import load_parameters
from stakeline.plans.run_log import refresh_run_ledger
from stakeline.queries import reports
from stakeline.sources.layouts import BET, RECHARGE, USER
from stakeline.sources.tables import CONTACTS, LEDGER, OVERVIEW, SNAPSHOTS, STATE
from stakeline.sources.warehouse import Warehouse
from tests.support import (
    D,
    ago,
    bet,
    collect_by_key,
    to_csv_bytes,
    make_deposit,
    make_manifest_entry,
    read_rows,
    user,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*arguments):
        path_options = [
            "--warehouse",
            tmp_path / "warehouse",
            "--target",
            tmp_path / "target",
        ]
        return main([str(argument) for argument in [*path_options, *arguments]])

    return run_command


def write_input_file(directory, name, content):
    (directory / name).parent.mkdir(parents=True, exist_ok=True)
    (directory / name).write_bytes(content)
    return directory


def test_end_to_end_from_bootstrap_to_replay(spark, run, tmp_path, capsys):
    assert (
        run(
            "bootstrap",
            write_input_file(
                tmp_path / "pack",
                f"dt={ago(9)}/users.csv",
                to_csv_bytes(USER, [user("1")]),
            ),
        )
        == 0
    )
    all_users_dir = write_input_file(
        tmp_path / "all", "users.csv", to_csv_bytes(USER, [user("2")])
    )
    assert run("user-backfill", all_users_dir, "--start", ago(200), "--date", D) == 0
    inbox_dir = write_input_file(
        tmp_path / "inbox", "bet_daily_1.csv", to_csv_bytes(BET, [bet("1", 0)])
    )
    assert run("daily", "--inbox", inbox_dir, "--date", D) == 0
    assert run("backfill", "--start", ago(2), "--date", ago(1)) == 0
    assert run("set-thresholds", "stable_r_gap_threshold=9") == 0
    replay_dir = write_input_file(
        tmp_path / "replay",
        f"dt={ago(8)}/orders.csv",
        to_csv_bytes(RECHARGE, [make_deposit("1", 8)]),
    )
    assert run("replay", replay_dir, "--date", D) == 0

    target = Warehouse(spark, tmp_path / "target")
    assert collect_by_key("user_id", target.read(OVERVIEW), "state_4") == {
        "1": words.HEALTHY,
        "2": words.NOT_ACTIVATED,
    }
    assert target.read(SNAPSHOTS).count() == 6
    assert run("publish", "--date", ago(1)) == 1
    assert (
        run("runs")
        == run("show", OVERVIEW, "--where", "user_id = '1'", "--display-headers")
        == 0
    )
    stdout = capsys.readouterr().out
    assert "SUCCESS" in stdout and "用户状态" in stdout and words.HEALTHY in stdout

    backfill_entry = (
        Warehouse(spark, tmp_path / "warehouse")
        .read(LEDGER)
        .filter("task_variant = 'user_reg_backfill'")
        .first()
    )
    assert (str(backfill_entry.window_start), str(backfill_entry.window_end)) == (
        f"{ago(200)} 00:00:00",
        f"{D} 23:59:59",
    )
    # Stored snapshots reflect the data before the replay, while the other reports use current data.
    for store_name in ("warehouse", "target"):
        changes = reports.state_changes(
            spark, str(tmp_path / store_name), ago(1), D
        ).collect()
        assert changes == [("1", words.NOT_ACTIVATED, words.BET_ONLY)]
    state_intervals_df = reports.state_spells(spark, str(tmp_path / "warehouse"), D, D)
    assert collect_by_key("user_id", state_intervals_df, "state_4") == {
        "1": words.HEALTHY,
        "2": words.NOT_ACTIVATED,
    }
    assert (
        run("label-distribution", "--date", D)
        == run("state-changes", ago(1), "--date", D)
        == 0
    )
    assert capsys.readouterr().out.count(words.BET_ONLY) == 2


def test_realtime_ingests_new_slice_files_from_directory(spark, run, tmp_path):
    assert (
        run(
            "realtime",
            write_input_file(
                tmp_path / "slices", "用户 1%.csv", to_csv_bytes(USER, [user("1")])
            ),
            "--once",
        )
        == 0
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert collect_by_key("user_id", warehouse.read(STATE), "state_4") == {
        "1": words.NOT_ACTIVATED
    }
    assert warehouse.read(USER.raw_table).first().source_file.startswith("用户 1%_")

    write_input_file(
        tmp_path / "slices", "made long ago.csv", to_csv_bytes(USER, [user("2")])
    )
    os.utime(tmp_path / "slices" / "made long ago.csv", (10**9, 10**9))
    thresholds_path = (
        write_input_file(tmp_path, "tuned.yaml", b"lost_b_gap_threshold: 3")
        / "tuned.yaml"
    )
    assert (
        run(
            "realtime",
            tmp_path / "slices",
            "--once",
            "--thresholds",
            thresholds_path,
            "--core-sources",
            "user",
        )
        == 0
    )
    warehouse.refresh()
    assert sorted(collect_by_key("user_id", warehouse.read(STATE))) == ["1", "2"]
    assert load_parameters(warehouse).lost_b_gap_threshold == 3


def test_replay_applies_thresholds_file_and_fails_on_out_of_range_amount(
    spark, run, tmp_path, caplog
):
    thresholds_path = (
        write_input_file(tmp_path, "tuned.yaml", b"lost_b_gap_threshold: 3")
        / "tuned.yaml"
    )
    corrupt_input_dir = write_input_file(
        tmp_path / "replay",
        "orders.csv",
        to_csv_bytes(RECHARGE, [make_deposit("1", 8, "1E+33")]),
    )
    assert (
        run("replay", corrupt_input_dir, "--date", D, "--thresholds", thresholds_path)
        == 1
    )
    assert "amount_range: pay_amt_raw is 1.0E33 in row 1 of raw_recharge" in caplog.text
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert load_parameters(warehouse).lost_b_gap_threshold == 3
    assert refresh_run_ledger(warehouse).select(
        "run_mode", "failed_step"
    ).collect() == [("replay", "republish")]
    assert Warehouse(spark, tmp_path / "target").versions() == []


def test_admit_slices_and_repair_loads_on_table_feed(spark, run, tmp_path, capsys):
    manifest_entries = [
        make_manifest_entry("bet", "bet_realtime"),
        make_manifest_entry("bet", "bet_realtime__partB", "never came", row_count=3),
    ]
    feed_dir = write_tables(
        tmp_path / "feed", raw_bet=[bet("1", 0)], **{LEDGER: manifest_entries}
    )
    assert (
        run(
            "admit-slices",
            feed_dir,
            "--once",
            "--sources",
            "bet,recharge",
            "--core-sources",
            "bet",
        )
        == 0
    )
    assert (
        Warehouse(spark, tmp_path / "warehouse")
        .read(SLICE_RUNS_TABLE)
        .filter("run_status = 'SUCCESS'")
        .first()
        .rows_loaded
        == 1
    )
    assert run("repair-loads") == run("show", "files_to_reload") == 0
    assert "never came.csv" in capsys.readouterr().out


def test_leftovers_lists_only_versions_beyond_per_store_retention_limit(
    spark, run, tmp_path, capsys
):
    def read_listed_paths(exit_code):
        assert exit_code == 0
        return {
            Path(line.removeprefix("file:"))
            for line in capsys.readouterr().out.splitlines()
        }

    paths_after_write = []
    for _ in range(20):
        Warehouse(spark, tmp_path / "target", keep_versions=18).replace(
            OVERVIEW, spark.range(1, numPartitions=1)
        )
        paths_after_write.append(
            {
                *tmp_path.glob("target/versions/*.json"),
                *tmp_path.glob("target/tables/*/*"),
            }
        )
    assert read_listed_paths(run("leftovers")) == paths_after_write[1]
    assert (
        read_listed_paths(main(["--warehouse", str(tmp_path / "target"), "leftovers"]))
        == paths_after_write[1]
    )
    assert (
        read_listed_paths(run("--keep-versions", 2, "leftovers"))
        == paths_after_write[-3]
    )


def test_missing_input_logs_error_and_records_failed_run(spark, run, tmp_path, caplog):
    assert run("daily", "--inbox", tmp_path / "nowhere") == run("backtest", D) == 1
    assert (
        "nowhere does not exist" in caplog.text and "no table fact_user" in caplog.text
    )
    assert (
        refresh_run_ledger(Warehouse(spark, tmp_path / "warehouse")).first().failed_step
        == "archive"
    )


def test_scheduled_refresh_and_maintenance_commands_on_table_feed(spark, run, tmp_path):
    feed_dir = write_tables(
        tmp_path / "feed", raw_user=[user("1", dt=ago(60)), user("1", dt=ago(50))]
    )
    assert (
        run(
            "--display-target",
            "scheduled",
            "realtime",
            feed_dir,
            "--at",
            "2026-03-29 04:05",
            "--sources",
            "user",
        )
        == 0
    )
    assert collect_by_key(
        "用户ID", Warehouse(spark, tmp_path / "target").read(OVERVIEW), "统计日期"
    ) == {"1": ago(-1)}
    for command, day, expected_row_count in [
        ("archive-raw", D, 1),
        ("restore-raw", ago(60), 2),
    ]:
        assert run(command, day, "--sources", "user") == 0
        assert (
            Warehouse(spark, tmp_path / "warehouse").read(USER.raw_table).count()
            == expected_row_count
        )
    assert run("compact") == run("leftovers") == 0


def test_contact_commands_on_adopted_tables(spark, run, tmp_path, tiny_data):
    assert run("adopt", tiny_data) == 0
    assert Warehouse(spark, tmp_path / "warehouse").read(CONTACTS).count() == len(
        read_rows(tiny_data, CONTACTS)
    )
    assert (
        run("sync-phones", "--date", D, "--dry-run")
        == run("merge-legacy-contacts")
        == 0
    )
    contacts_dir = write_input_file(tmp_path / "lists", "sub/list.txt", b"new|5550100")
    assert run("import-contacts", contacts_dir, "--no-recursive") == 1
    assert run("import-contacts", contacts_dir) == 0
    assert (
        collect_by_key(
            "user_id",
            Warehouse(spark, tmp_path / "warehouse").read(CONTACTS),
            "mobile_number",
        )["new"]
        == "5550100"
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["daily"],
        ["publish", "--sources", "bets"],
        ["set-thresholds", "unknown=1"],
        ["daily", "--thresholds", "lost"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(run, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments)
