"""Test that diffs between warehouse versions capture all changes while scanning only rewritten files."""

import re

import pytest

from stakeline import cli
from stakeline.plans.incremental import apply_increment, fold_deltas
from stakeline.plans.ingest import Increment
from stakeline.plans.rebuild import rebuild_mart
from stakeline.plans.restatements import (
    restated_orders,
    restated_profile,
    restated_users,
    open_version,
)
from stakeline.sources.layouts import RECHARGE, USER, WITHDRAW
from stakeline.sources.warehouse import Warehouse
from stakeline.vocabulary import RECHARGE_PAID, RECHARGE_PENDING, WITHDRAW_PAID
from tests.support import (
    ago,
    assert_same_rows,
    make_deposit,
    format_noon_timestamp,
    table,
    user,
    make_withdrawal,
)

COMPARISONS = (restated_users, restated_orders, restated_profile)


def merge_and_get_version(warehouse, rows_by_source):
    raw_tables = {
        source: table(warehouse.spark, source.raw_table, rows)
        for source, rows in rows_by_source.items()
    }
    apply_increment(warehouse, Increment(raw_tables))
    return open_version(warehouse, warehouse.version)


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def versions(spark, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("restated"))
    initial_rows = {
        USER: [
            user(user_id, last_login_time=format_noon_timestamp(9), vip_level="1")
            for user_id in ("promoted", "re-exported", "idle")
        ],
        RECHARGE: [
            make_deposit("idle", 90, order_id="untouched"),
            make_deposit("idle", 40, order_id="re-exported"),
            make_deposit("promoted", 40, status=RECHARGE_PENDING, order_id="paid late"),
        ],
        WITHDRAW: [
            make_withdrawal("idle", None, status="waiting", withdraw_id="finishes")
        ],
    }
    corrections = {
        USER: [
            user("promoted", last_login_time=format_noon_timestamp(0), vip_level="2"),
            user(
                "re-exported", last_login_time=format_noon_timestamp(9), vip_level="1"
            ),
            user("new"),
        ],
        RECHARGE: [
            make_deposit("idle", 40, order_id="re-exported"),
            make_deposit("promoted", 40, order_id="paid late"),
        ],
        WITHDRAW: [
            make_withdrawal("idle", 2, withdraw_id="finishes"),
            make_withdrawal("new", None, withdraw_id="opens"),
        ],
    }
    return merge_and_get_version(warehouse, initial_rows), merge_and_get_version(
        warehouse, corrections
    )


def test_diff_lists_only_changed_rows_with_previous_values(versions):
    assert collect_sorted_rows(restated_users(*versions)) == [
        ("new", "added", None),
        ("promoted", "changed", "last_login_time,vip_level"),
    ]
    paid, pending = (
        ("promoted", ago(40), status, 100)
        for status in (RECHARGE_PAID, RECHARGE_PENDING)
    )
    assert collect_sorted_rows(restated_orders(*versions)) == [
        ("recharge", "paid late", "changed", *paid, *pending),
        (
            "withdraw",
            "finishes",
            "changed",
            "idle",
            ago(2),
            WITHDRAW_PAID,
            50,
            "idle",
            None,
            "waiting",
            50,
        ),
        (
            "withdraw",
            "opens",
            "added",
            "new",
            None,
            WITHDRAW_PAID,
            50,
            None,
            None,
            None,
            None,
        ),
    ]
    assert collect_sorted_rows(restated_profile(*versions)) == [
        ("idle", ago(2), "withdraw_amt_success", 0, 50),
        ("idle", ago(2), "withdraw_cnt_success", 0, 1),
        ("idle", ago(2), "withdraw_cnt_total", 0, 1),
        ("promoted", ago(40), "recharge_amt_success", 0, 100),
        ("promoted", ago(40), "recharge_cnt_fail", 1, 0),
        ("promoted", ago(40), "recharge_cnt_success", 0, 1),
    ]


@pytest.mark.parametrize("compare", [restated_orders, restated_profile])
def test_diff_scans_only_rewritten_partitions(versions, compare):
    scanned_dates = re.findall(
        r"biz_date=([\d-]+)/", " ".join(compare(*versions).inputFiles())
    )
    assert set(scanned_dates) == {str(ago(40)), str(ago(2))}


def test_diff_returns_all_rows_against_empty_version_and_none_against_itself(versions):
    _, current = versions
    assert [
        compare(open_version(current, 0), current).count() for compare in COMPARISONS
    ] == [4, 5, 12]
    assert all(compare(current, current).isEmpty() for compare in COMPARISONS)


def test_diff_is_unaffected_by_compaction_and_rebuild(spark, versions):
    previous, current = versions
    warehouse = Warehouse(spark, current.root)
    fold_deltas(warehouse)
    assert_same_rows(restated_users(previous, warehouse), restated_users(*versions))
    rebuild_mart(warehouse)
    for compare in COMPARISONS:
        assert_same_rows(compare(previous, warehouse), compare(*versions))


def test_cli_prints_changes_since_retained_version(versions, capsys):
    previous, _ = versions
    command = ["--warehouse", previous.root, "restatements", "users"]
    assert (
        cli.main([*command, str(previous.version), "--where", "change = 'changed'"])
        == 0
    )
    assert re.findall(r"promoted|new", capsys.readouterr().out) == ["promoted"]
    with pytest.raises(SystemExit):
        cli.main([*command, "99"])
