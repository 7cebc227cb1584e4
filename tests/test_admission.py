"""Tests for per-run admission of half-hourly slices."""

import json
from datetime import datetime, time, timedelta
from functools import partial

from stakeline.operators.slices import build_run_report
from stakeline.parameters import read_thresholds
from stakeline.plans.admission import (
    SLICE_RUNS_TABLE,
    AdmissionPolicy,
    admit_slices,
    pending_table_name,
)
from stakeline.plans.ingest import Increment
from stakeline.plans.rebuild import load_parameters
from stakeline.plans.run_log import refresh_run_ledger
from stakeline.sources.layouts import BET, BONUS, RECHARGE
from stakeline.sources.tables import LEDGER, RUN_EVENTS
from stakeline.streaming.slices import admit_arrivals
from tests.support import D, ago, bet, collect_by_key, make_manifest_entry, table


def at(minutes):
    return datetime.combine(D, time(12)) + timedelta(minutes=minutes)


def make_slice_entry(source, minute, **columns):
    timestamps = {
        "window_start": at(minute - 30),
        "window_end": at(minute),
        "inserted_at": at(minute),
    }
    return make_manifest_entry(
        source.name,
        f"{source.name}_realtime__partA",
        f"slice {minute}",
        **timestamps | columns,
    )


def get_run_summaries(warehouse):
    rows = build_run_report(warehouse.read(SLICE_RUNS_TABLE)).collect()
    return {
        row.run_time: (row.run_status, row.missing_sources, row.rows_loaded)
        for row in rows
    }


def test_late_slice_completes_its_run_and_loads_pending_rows(spark, warehouse):
    def admit_batch(minute, entries=(), bets=()):
        increment = Increment(
            {BET: table(spark, BET.raw_table, bets)}, table(spark, LEDGER, entries)
        )
        admit_slices(
            warehouse,
            increment,
            at(minute),
            AdmissionPolicy(sources=(RECHARGE, BET, BONUS)),
        )
        return [
            sorted(collect_by_key("row_id", warehouse.read(name)))
            for name in (BET.raw_table, pending_table_name(BET))
        ]

    rows = [
        bet("1", 0, row_id=n, file_hash=file_hash)
        for n, file_hash in enumerate(["slice 2", "slice 2", "nightly"])
    ]
    assert admit_batch(5, [make_slice_entry(BET, 2)], [rows[0], rows[0], rows[2]]) == [
        [],
        [0, 2],
    ]
    assert (
        get_run_summaries(warehouse) == {at(0): ("FAILED", "bonus,recharge", 0)}
        and warehouse.read(LEDGER).isEmpty()
    )
    assert (
        refresh_run_ledger(warehouse).first().run_message
        == "no slice of recharge_realtime, bonus_realtime"
    )

    late_entries = [
        make_slice_entry(RECHARGE, 29, dt=ago(1)),
        make_manifest_entry("bet", "bet_daily", "nightly"),
    ]
    assert admit_batch(35, late_entries) == [[0], []]
    assert admit_batch(40, late_entries, rows) == [[0, 1], []]
    assert get_run_summaries(warehouse) == {
        at(0): ("SUCCESS", "bonus", 2),
        at(30): ("FAILED", "bet,bonus,recharge", 0),
    }
    assert sorted(collect_by_key("file_hash", warehouse.read(LEDGER))) == [
        "slice 2",
        "slice 29",
    ]

    summary_columns = [
        "started_at",
        "run_status",
        "window_start",
        "window_end",
        "variants_ok",
        "variants_failed",
    ]
    assert sorted(refresh_run_ledger(warehouse).select(*summary_columns).collect()) == [
        (at(0), "SUCCESS", at(-28), at(29), 2, 1),
        (at(30), "FAILED", None, None, 0, 3),
    ]
    status = json.loads(max(warehouse.read(RUN_EVENTS).collect()).status_json)
    assert (status["source_success"], status["source_fail"]) == (
        ["bet", "recharge"],
        {"bonus": "no_export"},
    )


def test_stream_resumes_after_restart_reloads_thresholds_and_records_empty_runs(
    warehouse, landing, stop_and_restart, tmp_path
):
    def run_stream(minute, gap):
        (tmp_path / "tuned.yaml").write_text(f"stable_b_gap_threshold: {gap}")
        policy = AdmissionPolicy(
            sources=(BET,), thresholds=partial(read_thresholds, tmp_path / "tuned.yaml")
        )
        streams = {name: landing.stream(name) for name in (LEDGER, BET.raw_table)}
        admit_arrivals(warehouse, streams, policy, lambda: at(minute))
        assert load_parameters(warehouse).stable_b_gap_threshold == gap
        return get_run_summaries(warehouse)

    landing.add(LEDGER, make_slice_entry(BET, 2))
    landing.add(BET.raw_table, bet("1", 0, file_hash="slice 2"))
    assert stop_and_restart(partial(run_stream, 5, gap=3), SLICE_RUNS_TABLE) == {
        at(0): ("SUCCESS", "", 1)
    }
    assert run_stream(35, gap=4) == {
        at(0): ("SUCCESS", "", 1),
        at(30): ("FAILED", "bet", 0),
    }
    assert warehouse.read(BET.raw_table).count() == warehouse.read(LEDGER).count() == 1
