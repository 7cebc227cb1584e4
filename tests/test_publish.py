"""Test data quality checks, snapshots and atomic publication."""

from datetime import date

import pytest
from pyspark.sql.functions import expr

from stakeline import vocabulary as words
from stakeline.operators.overview import DISPLAY_HEADERS
from stakeline.plans import publish as publishing
from stakeline.plans.mart import StoredMart
from stakeline.plans.publish import (
    ERROR_CHECKS,
    DisplayHeaderTarget,
    QualityCheckOptions,
    PublicationBlockedError,
    run_daily_checks,
    publish,
)
from stakeline.plans.rebuild import rebuild_mart, relabel, write_snapshots
from stakeline.queries import jobs, sql
from stakeline.sources.layouts import BET, BONUS, RECHARGE
from stakeline.sources.tables import LEDGER, OVERVIEW, PROFILE, SNAPSHOTS
from stakeline.sources.warehouse import Warehouse
from tests.support import (
    D,
    ago,
    assert_same_rows,
    collect_by_key,
    make_bonus_claim,
    make_deposit,
    make_manifest_entry,
    format_noon_timestamp,
    records,
    run_sql,
    table,
    user,
)


class Rollback(Exception):
    pass


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("built"))
    rows_by_table = {
        "raw_user": [
            user("1", last_login_time=format_noon_timestamp(1)),
            user("new", registered=0),
            user("unknown", registered=None),
        ],
        "raw_recharge": [
            make_deposit("1", 2),
            make_deposit("1", 0),
            make_deposit("1", 3),
        ],
        "raw_bonus": [make_bonus_claim("1", 0, "0.1"), make_bonus_claim("1", 0, "0.2")],
        LEDGER: [make_manifest_entry("bonus", "bonus_daily")],
    }
    for name, rows in rows_by_table.items():
        warehouse.replace(name, table(spark, name, rows))
    rebuild_mart(warehouse)
    relabel(warehouse, ago(1))
    relabel(warehouse, D)
    return warehouse


@pytest.fixture
def warehouse(built):
    """Yield the prebuilt warehouse inside a transaction that is rolled back after the test."""
    with pytest.raises(Rollback), built.transaction():
        yield built
        raise Rollback


def failures(warehouse, overview=None, run_date=D, options=QualityCheckOptions()):
    checks = run_daily_checks(
        StoredMart(warehouse), overview or warehouse.read(OVERVIEW), run_date, options
    )
    return collect_by_key("check_name", checks.filter("NOT passed"), "observed")


def test_valid_tables_pass_all_checks(warehouse):
    assert failures(warehouse) == {}


def test_overview_checks_detect_invalid_data(warehouse):
    overview = warehouse.read(OVERVIEW)
    invalid_overview = overview.withColumn(
        "state_4",
        expr(f"decode(user_id, '1', 'other', 'new', NULL, '{words.HEALTHY}')"),
    )
    assert failures(warehouse, invalid_overview, ago(1)) == {
        "null_keys": 1,
        "state_domain": 1,
        "future_dates": 3,
    }
    assert failures(warehouse, overview.filter("false")) == {"overview_rows": 0}


def test_bonus_reconciliation_failure_blocks_publication(warehouse, target):
    warehouse.replace(PROFILE, warehouse.read(PROFILE).filter("bonus_cnt = 0"))
    assert failures(warehouse, options=ERROR_CHECKS) == {
        "bonus_count": 2,
        "bonus_amount": 0.3,
    }
    with pytest.raises(PublicationBlockedError, match="bonus_count"):
        publish(warehouse, target, D, QualityCheckOptions(sources=(BONUS,)))
    assert target.versions() == []
    publish(warehouse, target, D, QualityCheckOptions(sources=(BET,)))
    assert target.versions() == [1]


def test_notices_are_logged_without_blocking_publication(warehouse, target, caplog):
    assert failures(
        warehouse, options=QualityCheckOptions(sources=(RECHARGE,), drift_min_orders=2)
    ) == {"recharge_drift": 0}
    assert (
        failures(
            warehouse,
            options=QualityCheckOptions(sources=(RECHARGE,), drift_min_orders=3),
        )
        == {}
    )
    publish(warehouse, target, ago(-1))
    assert "login_age is 2.0" in caplog.text and target.versions() == [1]


def test_empty_snapshot_overwrite_clears_only_target_partition(warehouse):
    before = records(warehouse.read(SNAPSHOTS))
    assert sorted((row["as_of_date"], row["user_id"]) for row in before) == [
        (ago(1), "1"),
        (D, "1"),
        (D, "new"),
    ]
    write_snapshots(warehouse, warehouse.read(OVERVIEW).filter("false"), [D])
    assert_same_rows(
        warehouse.read(SNAPSHOTS), [row for row in before if row["as_of_date"] != D]
    )


def test_interrupted_publication_preserves_previous_version(
    spark, warehouse, target, monkeypatch
):
    publish(warehouse, target, D, ERROR_CHECKS)
    warehouse.replace(OVERVIEW, warehouse.read(OVERVIEW).filter("user_id = '1'"))
    monkeypatch.setattr(publishing, "_copy_changed_snapshots", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        publish(warehouse, target, D, ERROR_CHECKS)
    reader = Warehouse(spark, target.root)
    assert (reader.versions(), reader.read(OVERVIEW).count()) == ([1], 3)


def test_publish_copies_only_changed_partitions_and_contacts_are_opt_in(
    warehouse, target
):
    publish(warehouse, target, D, ERROR_CHECKS, include_contacts=True)
    assert target.has(publishing.PHONE_BOOK_TABLE)
    initial_paths = target.day_folders(SNAPSHOTS)

    write_snapshots(warehouse, warehouse.read(OVERVIEW).filter("user_id = '1'"), [D])
    publish(warehouse, target, D, ERROR_CHECKS)
    assert not target.has(publishing.PHONE_BOOK_TABLE)
    assert [
        day
        for day, paths in target.day_folders(SNAPSHOTS).items()
        if paths != initial_paths[day]
    ] == [D]
    assert_same_rows(target.read(SNAPSHOTS), warehouse.read(SNAPSHOTS))


def test_target_retains_display_headers_once_enabled(spark, warehouse, target):
    for destination in (target, DisplayHeaderTarget(spark, target.root), target):
        publishing.write_version(warehouse, destination, warehouse.read(OVERVIEW))
    assert target.read(OVERVIEW).columns == list(DISPLAY_HEADERS.values())
    assert spark.read.parquet(*target.read(SNAPSHOTS).inputFiles()).columns == [
        *DISPLAY_HEADERS.values(),
        "入库时间",
    ]
    assert_same_rows(
        publishing.read_snapshot_history(target, [ago(1), D]), warehouse.read(SNAPSHOTS)
    )


@pytest.fixture(scope="module")
def two_overviews(tiny_data):
    dates_sql = "(SELECT unnest([DATE '2026-03-27', DATE '2026-03-28']) AS as_of_date)"
    rows = run_sql(
        tiny_data, sql.build_statement("user_overview", as_of_days=dates_sql)
    )
    return rows, [
        row
        for row in rows
        if row["register_time"] and row["register_time"].date() <= row["as_of_date"]
    ]


def test_history_contains_one_snapshot_per_date(spark, tiny_data, two_overviews):
    history = jobs.daily_snapshot(spark, tiny_data)
    assert_same_rows(
        history.filter("loaded_at IS NOT NULL").drop("loaded_at"), two_overviews[1]
    )


def test_readers_see_last_successfully_published_version(
    spark, tiny_data, two_overviews
):
    overviews, snapshots = two_overviews
    user_count = len(overviews) // 2
    first_day_count = sum(row["as_of_date"] == date(2026, 3, 27) for row in snapshots)
    assert jobs.publish_version(spark, tiny_data).collect() == [
        (1, True, date(2026, 3, 27), user_count, first_day_count, 1),
        (2, True, date(2026, 3, 28), user_count, len(snapshots), 2),
        (3, False, date(2026, 3, 28), user_count, len(snapshots), 2),
    ]
