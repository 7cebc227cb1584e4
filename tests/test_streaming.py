"""Test streaming jobs across restarts, replayed batches and late-arriving corrections."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from stakeline import vocabulary as words
from stakeline.plans.contacts import fold_contact_updates, stored_contacts
from stakeline.plans.mart import Mart
from stakeline.plans.rebuild import rebuild_source
from stakeline.plans.run_log import refresh_run_ledger
from stakeline.queries import streams
from stakeline.sources import tables as names
from stakeline.sources.layouts import BET, BONUS, RECHARGE, SOURCES, USER
from stakeline.sources.tables import (
    EXPORT_FILES,
    LEDGER,
    OVERVIEW,
    SNAPSHOTS,
    STATE,
    TableFolder,
)
from stakeline.sources.warehouse import Warehouse
from stakeline.streaming import exports, facts, phones, realtime
from stakeline.streaming.batches import REPLAY_BATCHES, replay_table, start_stream
from stakeline.streaming.realtime import (
    Schedule,
    refresh_from_exports,
    refresh_from_tables,
)
from tests import plain
from tests.support import (
    D,
    ago,
    assert_same_rows,
    bet,
    collect_by_key,
    make_bonus_claim,
    to_csv_bytes,
    make_deposit,
    make_manifest_entry,
    make_export_file,
    format_noon_timestamp,
    read_rows,
    records,
    table,
    user,
)


def test_replay_table_delivers_all_rows_in_multiple_batches(
    spark, warehouse, tiny_data
):
    stream = replay_table(TableFolder(spark, tiny_data), BET.raw_table)
    batches = []
    start_stream(
        stream,
        warehouse,
        "any",
        lambda batch_df, _: batches.append(records(batch_df)),
        None,
    ).awaitTermination()
    assert len(batches) == REPLAY_BATCHES
    assert_same_rows(sum(batches, []), read_rows(tiny_data, BET.raw_table))


def test_late_correction_updates_window_and_removes_empty_window(warehouse, landing):
    def run():
        facts.stream_payment_windows(
            warehouse, landing.stream(RECHARGE.raw_table)
        ).awaitTermination()
        return (
            warehouse.read(facts.PAYMENT_WINDOWS)
            .select("window_start", "pay_channel", "has_friction")
            .collect()
        )

    pending_deposit = make_deposit(
        "1",
        0,
        status=words.RECHARGE_PENDING,
        order_id="1",
        created_time="2026-03-08 02:59:59",
    )
    landing.add(RECHARGE.raw_table, pending_deposit)
    assert run() == [(datetime(2026, 3, 8, 2, 30), None, True)]
    landing.add(
        RECHARGE.raw_table,
        make_deposit(
            "1", 19, order_id="1", pay_time=format_noon_timestamp(0), pay_channel="gate"
        ),
    )
    assert run() == [(datetime(2026, 3, 9, 12), "gate", False)]
    landing.add(RECHARGE.raw_table, pending_deposit)
    assert run() == [(datetime(2026, 3, 9, 12), "gate", False)]


def test_written_but_unacknowledged_batch_is_counted_once(
    warehouse, landing, stop_and_restart
):
    def run():
        facts.stream_bonus_totals(
            warehouse, landing.stream(BONUS.raw_table), landing.stream(LEDGER)
        ).awaitTermination()
        return collect_by_key(
            "biz_date", warehouse.read(facts.BONUS_TOTALS), "bonus_cnt"
        )

    landing.add(
        BONUS.raw_table,
        make_bonus_claim("1", 1, file_hash="slice"),
        make_bonus_claim("1", 1, file_hash="slice"),
        make_bonus_claim("1", 0),
    )
    landing.add(LEDGER, make_manifest_entry("bonus", "bonus_realtime", "slice"))
    assert stop_and_restart(run, facts.BONUS_TOTALS) == {ago(1): 2}

    landing.add(LEDGER, make_manifest_entry("bonus", "bonus_daily"))
    assert run() == {D: 1}


def test_order_facts_resume_after_restart_and_match_batch_rebuild(
    warehouse, landing, stop_and_restart
):
    def run():
        facts.stream_facts(
            warehouse, RECHARGE, landing.stream(RECHARGE.raw_table)
        ).awaitTermination()
        return collect_by_key(
            "order_id", warehouse.read(RECHARGE.fact_table), "biz_date"
        )

    landing.add(
        RECHARGE.raw_table,
        make_deposit("1", 3, order_id="moves"),
        make_deposit("1", 3, order_id="stays"),
    )
    assert stop_and_restart(run, RECHARGE.fact_table) == {
        "moves": ago(3),
        "stays": ago(3),
    }
    landing.add(RECHARGE.raw_table, make_deposit("1", 1, order_id="moves"))
    assert run() == {"moves": ago(1), "stays": ago(3)}
    assert warehouse.read(RECHARGE.raw_table).count() == 3
    assert_same_rows(
        warehouse.read(RECHARGE.fact_table), Mart(warehouse).fact(RECHARGE)
    )


def test_bet_totals_resume_after_restart_and_handle_concurrent_commit(
    spark, warehouse, landing, stop_and_restart, monkeypatch
):
    def run():
        facts.stream_bet_totals(
            warehouse, landing.stream(BET.raw_table)
        ).awaitTermination()
        return collect_by_key("user_id", warehouse.read(facts.BET_TOTALS), "bet_amt")

    def commit_after_concurrent_write():
        monkeypatch.undo()
        rebuild_source(Warehouse(spark, warehouse.root), BET)
        Warehouse._commit(warehouse)

    landing.add(BET.raw_table, bet("1", 0), bet("1", 0))
    assert stop_and_restart(run, facts.BET_TOTALS) == {"1": 20}
    landing.add(BET.raw_table, bet("1", 0, "5"))
    monkeypatch.setattr(warehouse, "_commit", commit_after_concurrent_write)
    assert run() == {"1": 25}
    assert (
        warehouse.read(BET.raw_table).count()
        == warehouse.read(BET.staged_table).count()
        == 3
    )


def test_phone_sync_resumes_after_restart_without_writing_contacts_table(
    spark, warehouse, landing, stop_and_restart
):
    def run():
        phones.stream_phone_sync(
            warehouse, landing.stream(USER.raw_table)
        ).awaitTermination()
        return collect_by_key("user_id", stored_contacts(warehouse), "mobile_number")

    warehouse.append(
        LEDGER, table(spark, LEDGER, [make_manifest_entry("user", "user_reg_realtime")])
    )
    warehouse.append(
        names.PHONE_DIRECTORY,
        table(spark, names.PHONE_DIRECTORY, [(1, "1", "5550100", None)]),
    )
    landing.add(USER.raw_table, user("1"), user("2"))
    assert stop_and_restart(run, phones.LOOKUPS) == {"1": "5550100"}
    assert phones.net_changes(warehouse).collect() == [
        ("1", "inserted")
    ] and not warehouse.has(names.CONTACTS)
    fold_contact_updates(warehouse)
    assert collect_by_key(
        "user_id", warehouse.read(names.CONTACTS), "mobile_number"
    ) == {"1": "5550100"}


def test_export_load_resumes_after_restart(warehouse, landing, stop_and_restart):
    def run():
        exports.stream_export_load(
            warehouse, landing.stream(EXPORT_FILES)
        ).awaitTermination()
        return exports.arrival_summary(warehouse).collect()

    content = to_csv_bytes(USER, [user("1"), user("1"), user("2")])
    landing.add(
        EXPORT_FILES,
        make_export_file("a.csv", content),
        make_export_file("copy.csv", content),
    )
    assert stop_and_restart(run, exports.ARRIVALS) == [(D, "user", 2, 1, 3, 2)]


def test_refresh_resumes_syncs_phones_logs_runs_and_loads_only_selected_sources(
    spark, warehouse, landing, stop_and_restart
):
    def run():
        input_streams = {
            name: landing.stream(name)
            for name in (LEDGER, *(source.raw_table for source in SOURCES))
        }
        refresh_from_tables(
            warehouse,
            None,
            input_streams,
            Schedule(every=None, as_of=D, sources=(USER, BET)),
        )
        return collect_by_key("user_id", warehouse.read(STATE), "state_4")

    warehouse.append(
        names.PHONE_DIRECTORY,
        table(spark, names.PHONE_DIRECTORY, [(1, "1", "5550100", None)]),
    )
    landing.add(LEDGER, make_manifest_entry("user", "user_reg_realtime"))
    for source, row in {
        USER: user("1"),
        BET: bet("1", 0),
        RECHARGE: make_deposit("1", 0),
    }.items():
        landing.add(source.raw_table, row)
    assert stop_and_restart(run, BET.raw_table) == {"1": words.BET_ONLY}
    assert warehouse.read(BET.raw_table).count() == 1
    assert collect_by_key("user_id", stored_contacts(warehouse), "mobile_number") == {
        "1": "5550100"
    }
    assert collect_by_key(
        "run_status", refresh_run_ledger(warehouse), "failed_step"
    ) == {"FAILED": "load", "SUCCESS": None}


def test_refresh_runs_every_half_hour_without_new_data(warehouse, landing, monkeypatch):
    clock_times = [datetime(2026, 3, 28, 23, 12)]
    refresh_times = []

    def fake_sleep(seconds):
        if len(clock_times) == 3:
            raise KeyboardInterrupt
        clock_times.append(clock_times[-1] + timedelta(seconds=seconds))

    monkeypatch.setattr(
        realtime, "run_refresh", lambda *args: refresh_times.append(f"{args[3]:%H:%M}")
    )
    schedule = Schedule(clock=lambda: clock_times[-1], sleep=fake_sleep)
    with pytest.raises(KeyboardInterrupt):
        refresh_from_exports(warehouse, None, landing.stream(EXPORT_FILES), schedule)
    assert refresh_times == ["23:12", "23:30", "00:00"]


def test_incremental_exports_refresh_labels_and_publish_in_even_hours_or_when_forced(
    warehouse, target, landing
):
    def run(now, force=False):
        schedule = Schedule(every=None, force_publish=force, clock=lambda: now)
        refresh_from_exports(warehouse, target, landing.stream(EXPORT_FILES), schedule)
        return collect_by_key("user_id", warehouse.read(STATE), "b_gap"), len(
            target.versions()
        )

    landing.add(
        EXPORT_FILES,
        make_export_file("1.csv", to_csv_bytes(USER, [user("1"), user("2")])),
    )
    assert run(datetime(2026, 3, 28, 21, 30)) == ({"1": None, "2": None}, 0)
    landing.add(
        EXPORT_FILES, make_export_file("2.csv", to_csv_bytes(BET, [bet("1", 0)]))
    )
    assert run(datetime(2026, 3, 28, 22)) == ({"1": 0, "2": None}, 1)
    landing.add(
        EXPORT_FILES, make_export_file("3.csv", to_csv_bytes(BET, []), dt=ago(-1))
    )
    assert run(datetime(2026, 3, 29, 1), force=True) == ({"1": 1, "2": None}, 2)
    assert target.read(OVERVIEW).first().as_of_date == ago(-1)
    assert set(target.day_folders(SNAPSHOTS)) == {D, ago(-1)}
    # No new data arrives before the next midnight.
    assert run(datetime(2026, 3, 30)) == ({"1": 2, "2": None}, 3)


def test_streaming_export_load_matches_reference_implementation(spark, tiny_data):
    tables = {LEDGER: read_rows(tiny_data, LEDGER)}
    outcomes = defaultdict(list)
    user_ids = defaultdict(list)
    for load_result in plain.load(read_rows(tiny_data, EXPORT_FILES), tables):
        outcomes[load_result["dt"], load_result["source_name"]].append(
            load_result["outcome"]
        )
    for source in SOURCES:
        for row in tables[source.raw_table]:
            user_ids[row["dt"], source.name].append((row["user_id"] or "").strip("'"))
    assert set(streams.stream_export_load(spark, tiny_data).collect()) == {
        (
            *key,
            len(file_outcomes),
            file_outcomes.count("loaded"),
            len(user_ids[key]),
            len(set(user_ids[key]) - {""}),
        )
        for key, file_outcomes in outcomes.items()
    }
