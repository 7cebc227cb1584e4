"""Tests for incremental feed ingestion: late files, restarts, rewritten files, file skipping and reconciliation."""

from datetime import datetime, time

import pyarrow.parquet as pq
import pytest

from stakeline import cli
from stakeline.plans import feed as following
from stakeline.plans import feed_audit
from stakeline.plans.cold_storage import archive_raw_history
from stakeline.plans.feed import take_arrivals
from stakeline.plans.feed_audit import audit_feed, fetch_missing
from stakeline.plans.run_log import refresh_run_ledger
from stakeline.plans.schedule import run_scheduled
from stakeline.sources.layouts import BET, RECHARGE, USER
from stakeline.sources.tables import LEDGER, OVERVIEW, TableFolder
from stakeline.sources.warehouse import Warehouse
from tests.support import (
    D,
    ago,
    create_arrow_table,
    collect_by_key,
    make_deposit,
    make_manifest_entry,
    table,
    user,
)


def at(hour, minute):
    return datetime.combine(ago(-1), time(hour, minute))


class LiveFeed:
    """Test feed of Parquet table directories whose root path needs both URI and glob escaping."""

    def __init__(self, spark, root, monkeypatch):
        self.root = root / "feed 100% 数"
        self.opened = set()
        self.tables = TableFolder(spark, str(self.root))
        for table_name in (LEDGER, USER.raw_table, RECHARGE.raw_table, BET.raw_table):
            (self.root / f"{table_name}.parquet").mkdir(parents=True)

        def spy_read_files(
            folder, table_name, uris, original_read_files=TableFolder.read_files
        ):
            self.opened |= {uri.rpartition("/")[2] for uri in uris}
            return original_read_files(folder, table_name, uris)

        monkeypatch.setattr(TableFolder, "read_files", spy_read_files)

    def add(self, table_name, file_name, *rows):
        pq.write_table(
            create_arrow_table(table_name, rows),
            self.root / f"{table_name}.parquet" / file_name,
        )

    def take(self, warehouse, now, sources=(RECHARGE,)):
        """Run ingestion with a fresh Warehouse to simulate a separate process. Return the names of the files read."""
        self.opened = set()
        take_arrivals(
            Warehouse(warehouse.spark, warehouse.root), self.tables, now, sources
        )
        warehouse.refresh()
        return self.opened


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    return LiveFeed(spark, tmp_path, monkeypatch)


def make_order(order_id, ingested_at, **overrides):
    return make_deposit("1", 0, order_id=order_id, ingested_at=ingested_at, **overrides)


def get_stored_order_ids(warehouse):
    return sorted(row.order_id for row in warehouse.read(RECHARGE.raw_table).collect())


def test_late_arriving_load_is_ingested_exactly_once_after_failure(
    warehouse, feed, monkeypatch
):
    feed.add(RECHARGE.raw_table, "first", make_order("on time", at(1, 30)))
    feed.take(warehouse, at(1, 35))
    feed.add(RECHARGE.raw_table, "delayed", make_order("late", at(1, 2)))
    feed.add(
        LEDGER,
        "entries",
        make_manifest_entry("recharge", "recharge_realtime", inserted_at=at(1, 2)),
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(following, "append_increment", lambda *_: 1 / 0)
        feed.take(warehouse, at(2, 5))
    assert feed.take(warehouse, at(2, 5)) == {"delayed", "entries"}
    version = warehouse.version
    assert feed.take(warehouse, at(2, 5)) == feed.take(warehouse, at(2, 35)) == set()
    assert (get_stored_order_ids(warehouse), warehouse.read(LEDGER).count()) == (
        ["late", "on time"],
        1,
    )
    assert warehouse.version == version


def test_file_is_reread_only_when_cutoff_passes_pending_rows(warehouse, feed):
    feed.add(
        RECHARGE.raw_table,
        "night [1]",
        make_order("a", at(1, 0)),
        make_order("b", at(3, 0)),
    )
    assert feed.take(warehouse, at(2, 0)) and get_stored_order_ids(warehouse) == ["a"]
    assert not feed.take(warehouse, at(3, 0))
    assert feed.take(warehouse, at(3, 1)) and get_stored_order_ids(warehouse) == [
        "a",
        "b",
    ]
    assert not feed.take(warehouse, at(9, 0))


def test_rewritten_file_adds_only_new_rows_and_skips_archived_rows(warehouse, feed):
    versions = [make_order("a", at(1, minute), dt=ago(60)) for minute in (0, 1)]
    feed.add(RECHARGE.raw_table, "all", *versions)
    feed.take(warehouse, at(2, 0))
    archive_raw_history(warehouse, D, [RECHARGE])
    feed.add(
        RECHARGE.raw_table, "all", *versions, make_order("b", at(0, 0), dt=ago(60))
    )
    feed.take(warehouse, at(2, 30))
    assert get_stored_order_ids(warehouse) == ["a", "b"]


def test_manifest_entries_for_unselected_sources_are_deferred(warehouse, feed):
    feed.add(
        LEDGER,
        "entries",
        make_manifest_entry("recharge", None),
        make_manifest_entry("bet", None),
    )
    feed.take(warehouse, at(3, 0), [RECHARGE])
    assert list(collect_by_key("source_name", warehouse.read(LEDGER))) == ["recharge"]
    feed.take(warehouse, at(3, 0), [RECHARGE, BET])
    assert sorted(collect_by_key("source_name", warehouse.read(LEDGER))) == [
        "bet",
        "recharge",
    ]


def test_ingests_feed_partitioned_by_load_date(warehouse, feed):
    rows = [make_order("a", at(1, 0), dt=ago(1)), make_order("b", at(4, 0))]
    pq.write_to_dataset(
        create_arrow_table(RECHARGE.raw_table, rows),
        feed.tables.path(RECHARGE.raw_table),
        ["dt"],
    )
    assert (
        len(feed.take(warehouse, at(2, 0))) == len(feed.take(warehouse, at(5, 0))) == 1
    )
    assert collect_by_key("order_id", warehouse.read(RECHARGE.raw_table), "dt") == {
        "a": ago(1),
        "b": D,
    }


def test_concurrent_runs_ingest_file_exactly_once(warehouse, feed):
    feed.add(RECHARGE.raw_table, "both see it", make_order("a", at(1, 0)))
    concurrent_writers = [Warehouse(warehouse.spark, warehouse.root)]

    def ingest_with_write_conflict():
        take_arrivals(warehouse, feed.tables, at(2, 0), [RECHARGE])
        if concurrent_writers:
            feed.take(concurrent_writers.pop(), at(2, 0))

    warehouse.commit(ingest_with_write_conflict)
    assert get_stored_order_ids(warehouse) == ["a"]


def test_refresh_records_window_and_variant_counts_and_fails_without_core_source(
    warehouse, target, feed
):
    def run_refresh(now):
        run_scheduled(
            warehouse,
            target,
            feed.tables,
            "realtime",
            now,
            (USER, RECHARGE),
            core_sources=(RECHARGE,),
        )
        run = max(
            refresh_run_ledger(warehouse).collect(), key=lambda run: run.started_at
        )
        return (
            run.run_status,
            run.failed_step,
            run.window_start,
            run.window_end,
            run.variants_ok,
            run.variants_failed,
        )

    def make_slice_entry(source, variant, start, end):
        return make_manifest_entry(
            source,
            variant,
            window_start=start,
            window_end=end.replace(microsecond=5),
            inserted_at=end,
        )

    feed.add(USER.raw_table, "users", user("1", ingested_at=at(2, 0)))
    feed.add(
        LEDGER,
        "users",
        make_slice_entry("user", "user_reg_realtime", at(1, 30), at(2, 0)),
    )
    assert run_refresh(at(2, 5)) == ("FAILED", "coverage", at(1, 30), at(2, 0), 1, 2)
    assert target.versions() == []

    feed.add(RECHARGE.raw_table, "delayed", make_order("late", at(1, 2)))
    feed.add(
        LEDGER,
        "delayed",
        make_slice_entry("recharge", "recharge_realtime__partA", at(0, 30), at(1, 2)),
    )
    assert run_refresh(at(2, 35)) == ("SUCCESS", None, at(0, 30), at(1, 2), 1, 2)
    assert collect_by_key("user_id", target.read(OVERVIEW), "total_recharge_count") == {
        "1": 1
    }


def test_audit_reports_all_mismatched_rows_and_only_missing_rows_are_fetched(
    spark, warehouse, feed
):
    unchanged_row, deleted_row, duplicated_row = (
        make_order(order_id, at(1, 0)) for order_id in ("same", "gone", "twice")
    )
    original_row = make_order("shifted", at(1, 0), dt=ago(1), gain_amt_raw="100")
    feed.add(
        RECHARGE.raw_table,
        "all",
        unchanged_row,
        deleted_row,
        duplicated_row,
        original_row,
    )
    feed.take(warehouse, at(2, 0))
    warehouse.append(
        RECHARGE.raw_table, table(spark, RECHARGE.raw_table, [duplicated_row]), "dt"
    )

    missing_row = make_order("lost", at(1, 0), file_hash="lost")
    after_cutoff_row = make_order("early", at(3, 0), file_hash="early")
    column_shifted_row = original_row | {"gain_amt_raw": None, "gift_amt_raw": "100"}
    feed.add(
        RECHARGE.raw_table,
        "all",
        unchanged_row,
        unchanged_row,
        duplicated_row,
        column_shifted_row,
        missing_row,
        after_cutoff_row,
    )
    feed.add(
        LEDGER,
        "entries",
        make_manifest_entry("recharge", None, "lost"),
        make_manifest_entry("recharge", None, "early"),
    )
    audit = audit_feed(warehouse, feed.tables, at(2, 0), [RECHARGE, BET])
    expected = {
        "missing": missing_row,
        "withdrawn": deleted_row,
        "doubled": duplicated_row,
        "altered": original_row,
    }
    assert collect_by_key("finding", audit.findings, "row_id") == {
        finding: row["row_id"] for finding, row in expected.items()
    }
    assert sorted(map(tuple, audit.report().collect())) == [
        ("recharge", ago(1), 1, 0, 1, 0, 0, 0, 1, False),
        ("recharge", D, 4, 1, 4, 1, 1, 1, 0, False),
    ]

    for _ in range(2):
        fetch_missing(warehouse, feed.tables, audit, [RECHARGE, BET])
    assert get_stored_order_ids(warehouse) == [
        "gone",
        "lost",
        "same",
        "shifted",
        "twice",
        "twice",
    ]
    assert list(collect_by_key("file_hash", warehouse.read(LEDGER))) == ["lost"]


def test_audit_includes_archived_rows_and_compares_only_dates_with_checksum_mismatch(
    warehouse, feed, monkeypatch
):
    feed.add(
        RECHARGE.raw_table,
        "old",
        *(make_order("a", at(1, minute), dt=ago(60)) for minute in (0, 1)),
    )
    feed.take(warehouse, at(2, 0))
    archive_raw_history(warehouse, D, [RECHARGE])
    feed.add(RECHARGE.raw_table, "new", make_order("b", at(1, 0)))
    compared_dates = []

    def spy_findings(comparison_df, original_findings=feed_audit._findings):
        compared_dates.append({row.dt for row in comparison_df.collect()})
        return original_findings(comparison_df)

    monkeypatch.setattr(feed_audit, "_findings", spy_findings)
    for days, expected in [
        (None, {ago(60): True, D: False}),
        ([ago(60)], {ago(60): True}),
    ]:
        assert (
            collect_by_key(
                "dt",
                audit_feed(warehouse, feed.tables, at(2, 0), [RECHARGE], days).report(),
                "agrees",
            )
            == expected
        )
    assert compared_dates == [{D}, set()]


def test_reconcile_feed_command_fails_until_missing_rows_are_fetched(
    warehouse, feed, leaves_no_scratch
):
    feed.add(RECHARGE.raw_table, "never taken", make_order("a", at(1, 0)))
    command = [
        "--warehouse",
        warehouse.root,
        "reconcile-feed",
        str(feed.root),
        "--sources",
        "recharge",
    ]
    exit_codes = [
        cli.main([*command, "--at", str(at(2, 0)), *extra_args])
        for extra_args in ([], ["--fetch-missing"], [])
    ]
    assert exit_codes == [1, 0, 0]
