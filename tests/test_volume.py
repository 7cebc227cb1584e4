"""Tests that jobs avoid unnecessary shuffles, sorts and writes of full rows."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from stakeline.operators.as_of import MAX_EXPLODED_DATES
from stakeline.operators.facts import (
    build_facts_from_raw,
    build_mergeable_users,
    build_mergeable_users_from_raw,
    with_own_login,
)
from stakeline.operators.id_sets import (
    find_days_with_id_conflicts,
    intersect_ids,
    split_by_ids,
)
from stakeline.operators.staging import stage
from stakeline.plans.incremental import update_facts
from stakeline.plans.ingest import append_delivery
from stakeline.plans.rebuild import rebuild_source
from stakeline.queries.jobs import (
    backfill_from_last_success,
    user_overview,
    weekly_replay,
)
from stakeline.queries.streams import stream_bet_totals
from stakeline.sources.layouts import BET, BONUS, USER
from stakeline.sources.tables import FEATURES, LEDGER, TableFolder
from stakeline.sources.warehouse import Warehouse
from stakeline.streaming.batches import multiplex_streams, replay_table, separated
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    bet,
    collect_by_key,
    make_bonus_claim,
    make_deposit,
    make_manifest_entry,
    create_mart,
    records,
    table,
    user,
    write_tables,
)


@pytest.fixture
def small_sorts(monkeypatch):
    """Lower the sort task size so small inputs span multiple range partitions, like large inputs."""
    monkeypatch.setattr(
        "stakeline.runtime.SORT_TASK_BYTES", (2**13, 2**13), raising=False
    )


def generate_bets(days=6, per_day=1500):
    return [
        bet(f"u{i % 50}", day, dt=ago(day))
        for day in range(days)
        for i in range(per_day)
    ]


def write_and_read_bets(spark, data_dir, rows):
    return TableFolder(spark, write_tables(data_dir, raw_bet=rows)).read(BET.raw_table)


def test_appending_new_ids_in_load_order_avoids_shuffle(
    spark, warehouse, tmp_path, written_plans
):
    rows = generate_bets()
    append_delivery(warehouse, BET, write_and_read_bets(spark, tmp_path / "feed", rows))
    (plan,) = written_plans[BET.raw_table]
    assert "Exchange" not in plan
    assert_same_rows(warehouse.read(BET.raw_table), table(spark, BET.raw_table, rows))


def test_append_deduplicates_existing_repeated_and_null_ids_and_keeps_conflict_free_days(
    spark, warehouse, like_a_cluster
):
    def create_bets_df(*id_date_pairs):
        return table(
            spark,
            BET.raw_table,
            [bet("u", 0, row_id=row_id, dt=dt) for row_id, dt in id_date_pairs],
        )

    existing_df = create_bets_df((-1, ago(1)), (1000, ago(9)))
    conflicts = [
        (-1, ago(1)),
        (2**63 - 1, ago(2)),
        (2**63 - 1, ago(3)),
        (500, None),
        (500, None),
        *[(None, ago(4))] * 2,
    ]
    incoming_df = create_bets_df(*conflicts, (1001, ago(9)), (-(2**63), ago(9)))
    conflict_days = {dt for _, dt in conflicts}
    assert (
        find_days_with_id_conflicts(incoming_df, existing_df, conflict_days | {ago(9)})
        == conflict_days
    )
    append_delivery(warehouse, BET, existing_df)
    append_delivery(warehouse, BET, incoming_df)
    expected = [
        {"row_id": row_id}
        for row_id in (None, -(2**63), -1, 500, 1000, 1001, 2**63 - 1)
    ]
    assert_same_rows(warehouse.read(BET.raw_table).select("row_id"), expected)


def test_multiplexed_tables_share_flat_schema_and_round_trip(spark):
    rows_by_table = {
        BET.raw_table: [bet("u", 1), {}],
        USER.raw_table: [user("u")],
        LEDGER: [make_manifest_entry("bet", "bet_daily")],
    }
    input_dfs = {name: table(spark, name, rows) for name, rows in rows_by_table.items()}
    batch_df = multiplex_streams(input_dfs)
    assert not any(dtype.startswith("struct") for _, dtype in batch_df.dtypes)
    assert len(batch_df.columns) < sum(len(df.columns) for df in input_dfs.values())
    with separated(batch_df, input_dfs) as demultiplexed_dfs:
        for name, df in input_dfs.items():
            assert demultiplexed_dfs[name].dtypes == df.dtypes
            assert_same_rows(demultiplexed_dfs[name], df)


def test_bet_sort_tasks_scale_with_input_size_and_run_only_after_shuffle(
    spark, tmp_path, capsys, small_sorts
):
    partition_counts = []
    for days in (2, 6):
        original_rows = [*generate_bets(days), bet("u", 0, bet_date="unreadable")]
        corrections = [
            row | {"row_id": row["row_id"] + 10**9, "bet_amt_raw": "7"}
            for row in original_rows[::100]
        ]
        facts_df = build_facts_from_raw(
            write_and_read_bets(
                spark,
                tmp_path / str(days),
                [*corrections, *original_rows, *corrections],
            ),
            BET,
        )
        facts_df.explain()
        plan = capsys.readouterr().out
        assert "Sort" not in plan.partition("Exchange")[2]
        partition_counts.append(
            int(re.search(r"rangepartitioning\(.*, (\d+)\)", plan)[1])
        )
        latest_row_ids = {
            row["bet_id"]: row["row_id"] for row in [*original_rows, *corrections]
        }
        assert sorted(row["row_id"] for row in records(facts_df)) == sorted(
            latest_row_ids.values()
        )
    assert partition_counts[1] > 2 * partition_counts[0]


@pytest.mark.parametrize("store_staged", [False, True])
def test_rebuild_shuffles_bets_once(
    spark, warehouse, tmp_path, written_plans, small_sorts, store_staged
):
    rows = generate_bets()
    append_delivery(warehouse, BET, write_and_read_bets(spark, tmp_path / "feed", rows))
    rebuild_source(warehouse, BET, store_staged)
    assert [plan.count("Exchange") for plan in written_plans[BET.fact_table]] == [1]
    assert sorted(row["row_id"] for row in records(warehouse.read(BET.fact_table))) == [
        row["row_id"] for row in rows
    ]


def test_multi_day_merge_shuffles_bets_once(
    spark, warehouse, tmp_path, written_plans, small_sorts
):
    original_rows = generate_bets()
    corrections = [
        row | {"row_id": row["row_id"] + 10**9, "bet_amt_raw": "7"}
        for row in original_rows[::2]
    ]
    for name, rows in (("first", original_rows), ("corrections", corrections)):
        append_delivery(
            warehouse, BET, write_and_read_bets(spark, tmp_path / name, rows)
        )
        update_facts(warehouse, [BET])
    assert [plan.count("Exchange") for plan in written_plans[BET.fact_table]] == [1, 1]
    amounts = sorted(
        row["bet_amt_raw"] for row in records(warehouse.read(BET.fact_table))
    )
    assert amounts == [7] * len(corrections) + [10] * (
        len(original_rows) - len(corrections)
    )


def test_bet_stream_skips_deduplication_of_new_rows_and_shuffles_facts_once(
    spark, tmp_path, written_plans, small_sorts
):
    totals_df = stream_bet_totals(
        spark,
        write_tables(tmp_path / "feed", raw_bet=generate_bets(days=12)),
        batches=2,
    )
    assert [row["bet_cnt"] for row in records(totals_df)] == [30] * 12 * 50
    assert [plan.count("Exchange") for plan in written_plans[BET.raw_table]] == [0, 0]
    assert [plan.count("Exchange") for plan in written_plans[BET.fact_table]] == [1, 1]


def test_id_set_packs_64_ids_per_row_and_splits_rows_by_membership(
    spark, like_a_cluster
):
    def create_ids_df(ids):
        return table(spark, BET.raw_table, [{"row_id": row_id} for row_id in ids])

    matched_ids = [*range(-63, 128, 2), 127, 2**63 - 1]
    unmatched_ids = [*range(-64, 128, 2), 5000, None]
    id_set_df = intersect_ids(
        create_ids_df([*matched_ids, 5001, 9000, None]),
        create_ids_df(matched_ids + unmatched_ids),
    )
    assert id_set_df.count() == 4
    matched_df, unmatched_df = split_by_ids(
        create_ids_df(matched_ids + unmatched_ids), id_set_df
    )
    assert_same_rows(matched_df, create_ids_df(matched_ids))
    assert_same_rows(unmatched_df, create_ids_df(unmatched_ids))


def test_stored_rows_are_compressed_with_zstandard(spark, warehouse, tmp_path):
    append_delivery(warehouse, BET, table(spark, BET.raw_table, [bet("u", 0)]))
    (file,) = tmp_path.rglob("part-*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize(("chosen", "in_force"), [(None, "32"), ("0", "0")])
def test_partitioned_write_uses_concurrent_writers_unless_session_overrides(
    spark, tmp_path, chosen, in_force
):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    if chosen:
        session.conf.set(conf_key, chosen)
    input_df = session.range(400, numPartitions=1).withColumn(
        "dt", expr("date_from_unix_date(int(id % 40))")
    )
    stored_df = Warehouse(session, tmp_path / "store").replace(
        "numbers", input_df, "dt", rebalance=False
    )
    assert session.conf.get(conf_key) == in_force
    assert len(stored_df.inputFiles()) == 40
    assert_same_rows(stored_df, input_df)


def test_overview_shuffles_full_bet_rows_once(
    spark, tmp_path, written_plans, small_sorts
):
    overview_df = user_overview(
        spark,
        write_tables(
            tmp_path / "given", raw_bet=generate_bets(), raw_user=[user("u1")]
        ),
    )
    assert [(row["user_id"], row["b_gap"]) for row in records(overview_df)] == [
        ("u1", 0)
    ]
    plans = written_plans[BET.staged_table] + written_plans[BET.fact_table]
    assert [plan.count("Exchange") for plan in plans] == [0, 1]


def test_replay_table_copies_all_rows_with_zstandard_compression(
    spark, tmp_path, monkeypatch
):
    rows = generate_bets(days=2, per_day=30)
    replay_dir = tmp_path / "arrivals"
    monkeypatch.setattr(
        "stakeline.streaming.batches.shared_folder", lambda *_: str(replay_dir)
    )
    replay_table(
        TableFolder(spark, write_tables(tmp_path / "feed", raw_bet=rows)),
        BET.raw_table,
        batches=3,
    )
    file_metadata = [
        pq.read_metadata(file) for file in replay_dir.glob("part-*.parquet")
    ]
    assert [
        (metadata.num_rows, metadata.row_group(0).column(0).compression)
        for metadata in file_metadata
    ] == [(20, "ZSTD")] * 3
    assert_same_rows(
        spark.read.parquet(str(replay_dir)), table(spark, BET.raw_table, rows)
    )


@pytest.mark.parametrize("registered_only", [False, True])
def test_features_for_few_dates_skip_running_totals_with_identical_results(
    spark, capsys, registered_only
):
    users = [
        user("busy"),
        user("idle"),
        user("new", registered=1),
        user("undated", registered=None),
    ]
    bets = [
        bet(user_id, day, str(day + 0.1), "-1")
        for user_id in ("busy", "unknown")
        for day in range(-1, 40)
    ]
    bets += [bet("new", 0), bet("undated", 0, bet_date="unreadable")]
    mart = create_mart(
        spark,
        raw_user=users,
        raw_bet=bets,
        raw_recharge=[make_deposit("busy", day) for day in (1, 8, 31)],
    )
    as_of_dates = [ago(day) for day in range(MAX_EXPLODED_DATES + 1)]
    few_dates_df = mart.features(as_of_dates[:3], registered_only)
    many_dates_df = mart.features(as_of_dates, registered_only)
    few_dates_df.explain()
    assert "RangeFrame" not in capsys.readouterr().out
    assert few_dates_df.dtypes == many_dates_df.dtypes
    assert_same_rows(
        few_dates_df,
        [row for row in records(many_dates_df) if row["as_of_date"] in as_of_dates[:3]],
    )


def test_backfill_aggregates_profile_once(spark, tmp_path, written_plans):
    base_event = {"run_id": "r", "event_time": NOW}
    events = [
        base_event
        | {"event_id": 1, "event_kind": "start", "dt": ago(2), "run_mode": "daily"},
        base_event | {"event_id": 2, "event_kind": "finish", "run_status": "SUCCESS"},
    ]
    input_dir = write_tables(
        tmp_path / "given",
        raw_bet=[bet("u", 3)],
        raw_user=[user("u")],
        run_events=events,
    )
    assert collect_by_key(
        "as_of_date", backfill_from_last_success(spark, input_dir), "b_gap"
    ) == {ago(1): 2, ago(0): 3}
    (plan,) = written_plans[FEATURES]
    assert "Exchange" not in plan


def test_weekly_replay_parses_user_amounts_after_deduplication(
    spark, tmp_path, written_plans
):
    versions = [
        user(
            "u", last_login_time=f"{ago(day)} 10:00:00", cash_balance_raw=f"'1,00{day}"
        )
        for day in (2, 1, 3)
    ]
    input_dir = write_tables(
        tmp_path / "given", raw_user=versions, raw_recharge=[make_deposit("u", 1)]
    )
    assert collect_by_key(
        "user_id", weekly_replay(spark, input_dir), "total_recharge_amount"
    ) == {"u": 100}
    (plan,) = written_plans[USER.fact_table]
    after_ranking, _, before_ranking = plan.partition("WindowGroupLimit")
    assert "as double" in after_ranking and "as double" not in before_ranking
    raw_df = table(spark, USER.raw_table, versions)
    assert_same_rows(
        build_mergeable_users_from_raw(raw_df),
        build_mergeable_users(with_own_login(stage(raw_df, USER))),
    )


def test_overview_writes_bonus_claims_without_shuffle(spark, tmp_path, written_plans):
    claims = [make_bonus_claim("u", day) for day in (0, 0, None, *range(1, 40))]
    manifest_entries = [make_manifest_entry("bonus", "bonus_daily")]
    input_dir = write_tables(
        tmp_path / "given",
        raw_bonus=claims,
        raw_user=[user("u")],
        manifest_files=manifest_entries,
    )
    assert collect_by_key("user_id", user_overview(spark, input_dir), "bonus_amt") == {
        "u": 10
    }
    (plan,) = written_plans[BONUS.fact_table]
    assert "Exchange" not in plan.partition("BroadcastExchange")[0]
