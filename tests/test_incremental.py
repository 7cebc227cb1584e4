"""Incremental merges match a full rebuild and read or rewrite only the affected data."""

import re
from collections import defaultdict
from datetime import timedelta

import pytest

from stakeline.parameters import SHIPPED_PARAMETERS
from stakeline.plans import corrections, incremental
from stakeline.plans.archiving import archive_files
from stakeline.plans.cold_storage import archive_raw_history
from stakeline.plans.incremental import (
    apply_increment,
    fold_deltas,
    index_orders,
    update_facts,
    update_mart,
)
from stakeline.plans.ingest import Increment, append_increment, load_items
from stakeline.plans.mart import Mart, StoredMart, get_user_table
from stakeline.plans.rebuild import rebuild_mart
from stakeline.plans.summary import (
    SETTLED_SUMMARY,
    SUMMARY,
    relabel_from_summary,
    summary_table,
)
from stakeline.runtime import materialize
from stakeline.sources.layouts import ACTIVITY_SOURCES, BET, RECHARGE, SOURCES, USER
from stakeline.sources.tables import LEDGER, OVERVIEW, PROFILE, TableFolder
from stakeline.sources.warehouse import Warehouse
from tests.support import (
    NOW,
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
    create_export_files_df,
    create_mart,
    format_noon_timestamp,
    table,
    user,
    make_withdrawal,
)

LATER = NOW + timedelta(hours=1)


def increment(spark, rows_by_table):
    raw_dfs = {
        source: table(spark, source.raw_table, rows_by_table[source.raw_table])
        for source in SOURCES
        if source.raw_table in rows_by_table
    }
    return Increment(
        raw_dfs,
        (
            table(spark, LEDGER, rows_by_table[LEDGER])
            if LEDGER in rows_by_table
            else None
        ),
    )


def test_each_increment_matches_rebuild_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    initial_batch = {
        "raw_bet": [
            bet("1", 9),
            bet("1", 5),
            bet("2", 1, bet_id="7"),
            bet("4", 0, bet_date="junk"),
        ],
        "raw_recharge": [make_deposit("3", 5, order_id="moves")],
        "raw_withdraw": [make_withdrawal("1", None, withdraw_id="finishes")],
        "raw_bonus": [
            make_bonus_claim("5", 7, file_hash="slice"),
            make_bonus_claim("6", 6, file_hash="daily"),
        ],
        LEDGER: [make_manifest_entry("bonus", "bonus_realtime", "slice")],
    }
    correction_batch = {
        "raw_recharge": [
            make_deposit("1", 4, order_id="moves", pay_time=format_noon_timestamp(0))
        ],
        "raw_withdraw": [make_withdrawal("1", 2, withdraw_id="finishes")],
        "raw_bet": [bet("2", 1, "99", bet_id="7", ingested_at=LATER)],
    }
    superseding_file_batch = {
        LEDGER: [make_manifest_entry("bonus", "bonus_daily", "daily")]
    }
    steps = [
        (initial_batch, {None, ago(9), ago(7), ago(5), ago(1)}),
        (correction_batch, {None, ago(5), ago(4), ago(2), ago(1)}),
        (superseding_file_batch, {ago(7), ago(6)}),
    ]

    accumulated_rows = defaultdict(list)
    for batch, expected_changed_days in steps:
        before = warehouse.day_folders(PROFILE)
        apply_increment(warehouse, increment(spark, batch))
        after = warehouse.day_folders(PROFILE)
        assert {
            day for day in before | after if before.get(day) != after.get(day)
        } == expected_changed_days
        for name, new_rows in batch.items():
            accumulated_rows[name] += new_rows
        assert_same_rows(
            warehouse.read(PROFILE), create_mart(spark, **accumulated_rows).profile()
        )

    apply_increment(
        warehouse,
        increment(spark, {name: rows * 2 for name, rows in initial_batch.items()}),
    )
    rebuilt_mart = create_mart(spark, **accumulated_rows)
    assert_same_rows(warehouse.read(PROFILE), rebuilt_mart.profile())
    for source in ACTIVITY_SOURCES:
        assert_same_rows(warehouse.read(source.fact_table), rebuilt_mart.fact(source))


def test_out_of_order_merge_of_edge_case_rows_matches_rebuild(
    spark, warehouse, odd_data, eight_buckets
):
    folder = TableFolder(spark, odd_data)
    num_batches = 3
    for batch in range(num_batches):
        batch_filter = f"pmod(hash(*), {num_batches}) = {batch}"
        raw_dfs = {
            source: folder.read(source.raw_table).filter(batch_filter)
            for source in SOURCES
        }
        apply_increment(
            warehouse, Increment(raw_dfs, folder.read(LEDGER).filter(batch_filter))
        )
        relabel_from_summary(warehouse, D, SHIPPED_PARAMETERS)
    for source in SOURCES:
        assert_same_rows(StoredMart(warehouse).fact(source), Mart(folder).fact(source))
    assert_same_rows(warehouse.read(PROFILE), Mart(folder).profile())
    assert_same_rows(warehouse.read(OVERVIEW), Mart(folder).overview([D]))


def test_failure_between_fact_and_profile_updates_loses_no_data(
    spark, warehouse, monkeypatch
):
    first_bet, second_bet = bet("1", 1), bet("1", 0)
    apply_increment(warehouse, increment(spark, {"raw_bet": [first_bet]}))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(incremental, "refresh_profile", lambda *_: 1 / 0)
        apply_increment(warehouse, increment(spark, {"raw_bet": [second_bet]}))
    assert warehouse.read(BET.fact_table).count() == 1

    apply_increment(warehouse, increment(spark, {"raw_bet": [second_bet]}))
    assert_same_rows(
        warehouse.read(PROFILE),
        create_mart(spark, raw_bet=[first_bet, second_bet]).profile(),
    )


def test_next_merge_includes_loaded_but_unmerged_rows(spark, warehouse):
    def archive_bet_export(user_id):
        files_df = create_export_files_df(
            spark,
            make_export_file(f"{user_id}.csv", to_csv_bytes(BET, [bet(user_id, 0)])),
        )
        return archive_files(warehouse, files_df, materialize)

    for user_id in "123":
        load_items(warehouse, archive_bet_export(user_id), NOW)
        if user_id != "2":
            update_mart(warehouse)
    assert collect_by_key("user_id", warehouse.read(PROFILE), "bet_cnt") == {
        "1": 1,
        "2": 1,
        "3": 1,
    }


def test_rebuild_does_not_lose_previously_or_concurrently_merged_rows(spark, warehouse):
    apply_increment(warehouse, increment(spark, {"raw_bet": [bet("before", 0)]}))
    with warehouse.transaction():
        rebuild_mart(warehouse)
        apply_increment(
            Warehouse(spark, warehouse.root),
            increment(spark, {"raw_bet": [bet("meanwhile", 0)]}),
        )
    assert collect_by_key("user_id", warehouse.read(PROFILE), "bet_cnt") == {
        "before": 1
    }
    update_mart(warehouse)
    assert collect_by_key("user_id", warehouse.read(PROFILE), "bet_cnt") == {
        "before": 1,
        "meanwhile": 1,
    }


class ReadTrackingWarehouse(Warehouse):
    """Warehouse that records the table and the date partition or bucket of each scan's input files."""

    def __init__(self, warehouse):
        self.opened = set()
        self.buckets = defaultdict(set)
        super().__init__(warehouse.spark, warehouse.root)

    def _scan(self, name, *selection):
        df = super()._scan(name, *selection)
        self.opened |= {
            (name, *re.findall(r"=(\d{4}-\d\d-\d\d)/", file))
            for file in df.inputFiles()
        }
        self.buckets[name].update(
            re.findall(r"bucket_of_\d+=(\d+)/", " ".join(df.inputFiles()))
        )
        return df


def test_increments_and_replays_skip_unrelated_history_and_match_rebuild(
    spark, warehouse, target
):
    history = {
        "raw_user": [
            user(name, 400, dt=ago(400)) for name in ("old", "edge", "undated", "idle")
        ],
        "raw_bet": [
            bet("old", 300, dt=ago(300)),
            bet("edge", 28, dt=ago(28)),
            bet("edge", 27, dt=ago(27)),
        ],
        "raw_recharge": [
            make_deposit("old", n, dt=ago(n), order_id=f"day {n}")
            for n in (300, 200, 28)
        ],
        "raw_withdraw": [
            make_withdrawal("old", 250, dt=ago(250)),
            make_withdrawal("undated", None, dt=ago(250)),
        ],
        "raw_bonus": [make_bonus_claim("old", 300, dt=ago(300))],
        LEDGER: [make_manifest_entry("bonus", "bonus_daily", dt=ago(300))],
    }
    apply_increment(warehouse, increment(spark, history))
    relabel_from_summary(warehouse, ago(1), SHIPPED_PARAMETERS)

    tracked = ReadTrackingWarehouse(warehouse)
    current_batch = {
        "raw_recharge": [make_deposit("old", 0)],
        "raw_bonus": [make_bonus_claim("old", 0)],
    }
    apply_increment(
        tracked,
        increment(
            spark,
            current_batch | {LEDGER: [make_manifest_entry("bonus", "bonus_daily")]},
        ),
    )
    relabel_from_summary(tracked, D, SHIPPED_PARAMETERS)
    assert {day for _, *days in tracked.opened for day in days} == {
        str(D),
        str(ago(27)),
        str(ago(28)),
    }
    assert tracked.mark("fact_user") == warehouse.mark("fact_user")
    assert_same_rows(tracked.read(OVERVIEW), Mart(tracked).overview([D]))

    tracked = ReadTrackingWarehouse(warehouse)
    failed_deposit = make_deposit(
        "old", 200, order_id="day 200", status="failed", ingested_at=LATER
    )
    corrections.replay_rows(
        tracked,
        target,
        {RECHARGE: table(spark, RECHARGE.raw_table, [failed_deposit])},
        D,
    )
    assert not {BET.raw_table, BET.fact_table} & {name for name, *_ in tracked.opened}
    relabel_from_summary(tracked, D, SHIPPED_PARAMETERS)
    assert (
        collect_by_key("user_id", tracked.read(OVERVIEW), "total_recharge_count")["old"]
        == 3
    )
    assert_same_rows(tracked.read(OVERVIEW), target.read(OVERVIEW))


def test_correction_before_longest_window_does_not_scan_settled_partitions(
    spark, warehouse
):
    history = {
        "raw_user": [user(name, 400, dt=ago(400)) for name in ("payer", "player")],
        "raw_bet": [bet("player", n, dt=ago(n)) for n in (300, 90)],
        "raw_recharge": [
            make_deposit("payer", n, dt=ago(n), order_id=f"day {n}")
            for n in (300, 200, 34)
        ],
    }
    apply_increment(warehouse, increment(spark, history))
    relabel_from_summary(warehouse, D, SHIPPED_PARAMETERS)

    tracked = ReadTrackingWarehouse(warehouse)
    failed_deposit = make_deposit(
        "payer", 34, order_id="day 34", status="failed", ingested_at=LATER
    )
    apply_increment(tracked, increment(spark, {"raw_recharge": [failed_deposit]}))
    relabel_from_summary(tracked, D, SHIPPED_PARAMETERS)
    assert {day for _, *days in tracked.opened for day in days} == {
        str(D),
        str(ago(34)),
    }
    assert collect_by_key("user_id", tracked.read(OVERVIEW), "r_gap") == {
        "payer": 200,
        "player": None,
    }
    assert_same_rows(tracked.read(OVERVIEW), Mart(tracked).overview([D]))


def test_increment_of_ten_users_writes_ten_delta_rows_and_matches_rebuild(
    spark, warehouse, eight_buckets
):
    initial_users = [
        user(str(number), last_login_time=format_noon_timestamp(9))
        for number in range(300)
    ]
    apply_increment(warehouse, increment(spark, {"raw_user": initial_users}))
    user_table = get_user_table(warehouse)
    initial_version = warehouse.mark(USER.fact_table)

    login_updates = [
        user(str(number), last_login_time=format_noon_timestamp(0))
        for number in range(7)
    ]
    stale_user = user("7", last_login_time=format_noon_timestamp(20), phone="stale")
    user_without_login = user("8", 1, phone="newer")
    apply_increment(
        warehouse,
        increment(
            spark,
            {"raw_user": [*login_updates, stale_user, user_without_login, user("new")]},
        ),
    )
    assert (
        warehouse.mark(USER.fact_table),
        warehouse.read(user_table.deltas).count(),
    ) == (initial_version, 10)
    apply_increment(
        warehouse,
        increment(
            spark,
            {
                "raw_user": [
                    user("0", last_login_time=format_noon_timestamp(5)),
                    user("new", 0),
                ]
            },
        ),
    )
    assert_same_rows(StoredMart(warehouse).users(), Mart(warehouse).users())

    fold_deltas(warehouse)
    assert not warehouse.has(user_table.deltas)
    assert_same_rows(StoredMart(warehouse).users(), Mart(warehouse).users())


@pytest.mark.parametrize("stored_without_own_logins", [False, True])
def test_login_inherited_from_older_version_does_not_affect_ranking(
    spark, warehouse, stored_without_own_logins
):
    def merge_users(*versions):
        append_increment(warehouse, increment(spark, {"raw_user": versions}))
        update_facts(warehouse, [USER])

    merge_users(
        user("borrowed", last_login_time=format_noon_timestamp(20)),
        user("borrowed", 1, phone="stays"),
        user("own", 1, last_login_time=format_noon_timestamp(20), phone="goes"),
    )
    if stored_without_own_logins:
        get_user_table(warehouse).replace(
            Mart(warehouse).users(), warehouse.read(USER.raw_table)
        )
    merge_users(
        *(
            user(name, last_login_time=format_noon_timestamp(10), phone="later")
            for name in ("borrowed", "own")
        )
    )
    assert collect_by_key("user_id", StoredMart(warehouse).users(), "phone") == {
        "borrowed": "stays",
        "own": "later",
    }
    assert_same_rows(StoredMart(warehouse).users(), Mart(warehouse).users())


def test_updating_min_and_max_order_ids_scans_at_most_two_index_buckets(
    spark, warehouse, eight_buckets
):
    orders = [
        make_deposit("1", 5 + number % 3, order_id=f"{number:03}")
        for number in range(300)
    ]
    apply_increment(warehouse, increment(spark, {"raw_recharge": orders}))
    for days_ago, expected_changed_days in [
        (3, {ago(3), ago(5), ago(7)}),
        (2, {ago(2), ago(3)}),
    ]:
        tracked = ReadTrackingWarehouse(warehouse)
        before = tracked.day_marks(RECHARGE.fact_table)
        updated_orders = [
            make_deposit("1", days_ago, order_id=n) for n in ("000", "299")
        ]
        apply_increment(tracked, increment(spark, {"raw_recharge": updated_orders}))
        assert 1 <= len(tracked.buckets[index_orders(tracked, RECHARGE).name]) <= 2
        assert (
            tracked.days_changed_since(RECHARGE.fact_table, before)
            == expected_changed_days
        )
    assert_same_rows(tracked.read(RECHARGE.fact_table), Mart(tracked).fact(RECHARGE))


def test_historical_corrections_update_only_affected_users(spark, warehouse):
    names = ["pays late", "takes back", "loses all", "gains first", "bystander"]
    history = {
        "raw_user": [user(name, 400, dt=ago(400)) for name in names],
        "raw_bet": [bet("bystander", 100, dt=ago(100))],
        "raw_recharge": [
            make_deposit(
                "pays late", 100, status="unpaid", order_id="late", dt=ago(100)
            ),
            make_deposit("loses all", 100, order_id="moves", dt=ago(100)),
            *(
                make_deposit(name, n, order_id=f"{name} {n}", dt=ago(n))
                for name in names[:2]
                for n in (300, 150)
            ),
        ],
    }
    apply_increment(warehouse, increment(spark, history))
    relabel_from_summary(warehouse, D, SHIPPED_PARAMETERS)

    def apply_corrections(*orders):
        tracked = ReadTrackingWarehouse(warehouse)
        apply_increment(tracked, increment(spark, {"raw_recharge": orders}))
        relabel_from_summary(tracked, D, SHIPPED_PARAMETERS)
        scanned_days = {day for _, *days in tracked.opened for day in days}
        assert all(
            tracked.mark(summary) == warehouse.mark(summary)
            for summary in (SUMMARY, SETTLED_SUMMARY)
        )
        assert_same_rows(tracked.read(OVERVIEW), Mart(tracked).overview([D]))
        return scanned_days, {
            row.user_id
            for row in tracked.read(summary_table(tracked, SUMMARY).deltas).collect()
        }

    assert apply_corrections(make_deposit("pays late", 100, order_id="late")) == (
        {str(D), str(ago(100))},
        {"pays late"},
    )
    failed_deposit = make_deposit(
        "takes back", 150, status="failed", order_id="takes back 150"
    )
    assert apply_corrections(
        failed_deposit, make_deposit("gains first", 100, order_id="moves")
    )[1] == set(names) - {"bystander"}


def test_advancing_summary_retains_users_with_only_an_old_bonus(spark, warehouse):
    history = {
        "raw_user": [user(name, 400) for name in ("settled", "recent")],
        "raw_bonus": [make_bonus_claim("settled", 300), make_bonus_claim("recent", 40)],
        LEDGER: [make_manifest_entry("bonus", "bonus_daily")],
    }
    apply_increment(warehouse, increment(spark, history))
    for day in (ago(1), D):
        relabel_from_summary(warehouse, day, SHIPPED_PARAMETERS)
    assert collect_by_key("user_id", warehouse.read(OVERVIEW), "p_short") == {
        "settled": 0,
        "recent": 0,
    }


def test_lookback_for_retracted_last_deposit_stops_at_previous_deposit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("stakeline.plans.summary.FIRST_LOOK_DAYS", 1)
    deposit_days = {
        "payer": (300, 130, 100),
        "once": (100,),
        "bystander": (200, 150, 140, 120, 110, 95),
    }
    history = {
        "raw_user": [user(name, 400, dt=ago(400)) for name in deposit_days],
        "raw_recharge": [
            make_deposit(name, n, order_id=f"{name} {n}", dt=ago(n))
            for name in deposit_days
            for n in deposit_days[name]
        ],
    }
    apply_increment(warehouse, increment(spark, history))
    relabel_from_summary(warehouse, D, SHIPPED_PARAMETERS)

    tracked = ReadTrackingWarehouse(warehouse)
    failed_deposits = [
        make_deposit(name, 100, order_id=f"{name} 100", status="failed")
        for name in ("payer", "once")
    ]
    apply_increment(tracked, increment(spark, {"raw_recharge": failed_deposits}))
    relabel_from_summary(tracked, D, SHIPPED_PARAMETERS)
    assert {day for _, *days in tracked.opened for day in days} == {
        str(ago(n)) for n in (0, *range(100, 160, 10))
    }
    assert collect_by_key("user_id", tracked.read(OVERVIEW), "r_gap") == {
        "payer": 130,
        "once": None,
        "bystander": 95,
    }
    assert_same_rows(tracked.read(OVERVIEW), Mart(tracked).overview([D]))


def test_merge_after_archiving_does_not_scan_old_bet_partitions(spark, warehouse):
    versions = [bet("1", 50, amount, bet_id="7", dt=ago(50)) for amount in "12"]
    apply_increment(warehouse, increment(spark, {"raw_bet": versions}))
    rebuild_mart(warehouse)
    archive_raw_history(warehouse, D, [BET])
    assert_same_rows(warehouse.read(BET.staged_table), Mart(warehouse).staged(BET))

    tracked = ReadTrackingWarehouse(warehouse)
    apply_increment(tracked, increment(spark, {"raw_bet": [bet("1", 0)]}))
    assert {day for _, *days in tracked.opened for day in days} == {str(D)}
    assert collect_by_key("biz_date", tracked.read(PROFILE), "bet_amt") == {
        ago(50): 2,
        D: 10,
    }
