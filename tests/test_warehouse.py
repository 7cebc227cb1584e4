"""Tests for warehouse commits, date partition overwrites and file retention."""

import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stakeline.plans.compaction import compact
from stakeline.runtime import literal_table, materialize, scratch, shared_folder
from stakeline.sources.storage import SINGLE_WRITER, Storage, UnsafeStorageError
from stakeline.sources.tables import LEDGER
from stakeline.sources.warehouse import Warehouse
from tests.support import D, ago, make_manifest_entry, table


def create_daily_df(spark, values_by_day):
    return literal_table(spark, values_by_day.items(), "day date, value int")


def to_local_path(path):
    return Path(path.removeprefix("file:"))


def test_failed_transaction_rolls_back_all_changes(spark, warehouse):
    warehouse.replace("a", create_daily_df(spark, {D: 1}))
    with pytest.raises(ZeroDivisionError), warehouse.transaction():
        warehouse.replace("a", create_daily_df(spark, {D: 2}))
        warehouse.append("b", create_daily_df(spark, {D: 2}))
        warehouse.notes["mark"] = 1
        assert warehouse.read("a").first().value == 2
        assert Warehouse(spark, warehouse.root).read("a").first().value == 1
        raise ZeroDivisionError
    for reader in (warehouse, Warehouse(spark, warehouse.root)):
        assert (reader.table_names(), reader.notes, reader.read("a").first().value) == (
            ["a"],
            {},
            1,
        )


def test_only_first_of_two_conflicting_writers_commits(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root)
    warehouse.replace("a", create_daily_df(spark, {D: 1}))
    with pytest.raises(FileExistsError):
        concurrent_writer.replace("a", create_daily_df(spark, {D: 2}))
    concurrent_writer.refresh()
    assert concurrent_writer.read("a").first().value == 1


def test_exactly_one_concurrent_writer_creates_file(spark, tmp_path):
    writers = [Storage(spark, str(tmp_path)) for _ in range(8)]
    start_barrier = Barrier(len(writers))

    def create_file(path, writer_id):
        start_barrier.wait()
        writers[writer_id].create_text(path, str(writer_id))

    with ThreadPoolExecutor(len(writers)) as pool:
        for path in (f"versions/{version}.json" for version in range(10)):
            futures = [
                pool.submit(create_file, path, writer_id)
                for writer_id in range(len(writers))
            ]
            error_types = [type(future.exception()) for future in futures]
            assert error_types.pop(int(writers[0].read_text(path))) is type(
                None
            ) and set(error_types) == {FileExistsError}
    assert len(list((tmp_path / "versions").iterdir())) == 10


def test_concurrent_commits_get_unique_version_numbers(spark, warehouse):
    def commit_note(writer_id):
        writer = Warehouse(spark, warehouse.root)
        writer.commit(lambda: writer.notes.update({str(writer_id): True}))

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(commit_note, range(16)))
    warehouse.refresh()
    assert (warehouse.versions(), len(warehouse.notes)) == (list(range(1, 17)), 16)


def test_file_system_without_exclusive_create_requires_single_writer_mode(
    spark, tmp_path
):
    # No requests are sent to this dummy URL.
    with pytest.raises(UnsafeStorageError, match=SINGLE_WRITER):
        Storage(spark, "http://storage.invalid/warehouse").create_text(
            "versions/1.json", "{}"
        )

    session = spark.newSession()
    session.conf.set(SINGLE_WRITER, "true")
    Storage(session, "http://storage.invalid/warehouse").require_exclusive_creation()
    Storage(session, str(tmp_path)).create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        Storage(session, str(tmp_path)).create_text("1.json", "second")
    assert (tmp_path / "1.json").read_text() == "first"


def test_commit_retries_after_write_conflict(spark, warehouse):
    concurrent_writes = [
        lambda: Warehouse(spark, warehouse.root).append(
            "t", create_daily_df(spark, {D: 1}), "day"
        )
    ]

    def append_with_conflict():
        warehouse.append("t", create_daily_df(spark, {D: 2}), "day")
        if concurrent_writes:
            concurrent_writes.pop()()

    warehouse.commit(append_with_conflict)
    assert sorted(warehouse.read("t").collect()) == [(D, 1), (D, 2)]


def test_appended_since_distinguishes_appends_from_overwrites(spark, warehouse):
    warehouse.append("t", create_daily_df(spark, {D: 1}), "day")
    bookmark = warehouse.mark("t")
    assert warehouse.appended_since("t", bookmark).collect() == []
    warehouse.append("t", create_daily_df(spark, {D: 2}), "day")
    assert warehouse.appended_since("t", bookmark).collect() == [(D, 2)]
    warehouse.replace_days("t", create_daily_df(spark, {}), "day", [D])
    assert warehouse.appended_since("t", bookmark) is None


def test_partition_overwrites_match_dict_reference_model(spark, tmp_path):
    rng = random.Random(5)
    partition_dates = [None, *map(ago, range(30))]
    expected = dict.fromkeys(partition_dates[:4], -1)
    Warehouse(spark, tmp_path).replace("t", create_daily_df(spark, expected), "day")
    for step in range(11):
        warehouse = Warehouse(spark, tmp_path)
        replaced_days = [*rng.sample(partition_dates[:5], 2), partition_dates[5 + step]]
        new_values = {day: step for day in replaced_days if rng.random() < 0.7}
        warehouse.replace_days(
            "t", create_daily_df(spark, new_values), "day", replaced_days
        )
        expected = {
            day: value for day, value in expected.items() if day not in replaced_days
        } | new_values
        assert sorted(warehouse.read("t").collect(), key=str) == sorted(
            create_daily_df(spark, expected).collect(), key=str
        )
    selected_days = partition_dates[:3]
    assert dict(warehouse.read("t", selected_days).collect()) == {
        day: expected[day] for day in selected_days if day in expected
    }


def test_reading_selected_days_prunes_partitions(spark, warehouse):
    warehouse.replace("t", create_daily_df(spark, {D: 1, ago(1): 2}), "day")
    assert [
        Path(file).parent.name for file in warehouse.read("t", [D]).inputFiles()
    ] == [f"day={D}"]


def test_manifest_with_older_schema_reads_missing_columns_as_null(
    spark, warehouse, tmp_path
):
    pq.write_table(
        pa.table({"dt": [D], "source_name": ["bet"], "file_hash": ["old"]}),
        tmp_path / "old.parquet",
    )
    warehouse.attach(LEDGER, str(tmp_path / "old.parquet"))
    warehouse.append(
        LEDGER, table(spark, LEDGER, [make_manifest_entry("bet", "bet_daily", "new")])
    )
    assert dict(
        warehouse.read(LEDGER).select("file_hash", "task_variant").collect()
    ) == {
        "old": None,
        "new": "bet_daily",
    }


def test_retention_deletes_own_expired_versions_and_only_reports_those_of_other_runs(
    spark, tmp_path
):
    Warehouse(spark, tmp_path, keep_versions=2).replace(
        "t", create_daily_df(spark, {D: 1})
    )
    previous_run_files = {path for path in tmp_path.rglob("*") if path.is_file()}
    warehouse = Warehouse(spark, tmp_path, keep_versions=2)
    for value in range(2, 6):
        warehouse.replace("t", create_daily_df(spark, {D: value}))

    assert warehouse.versions() == [1, 4, 5]
    assert len(list((tmp_path / "tables" / "t").iterdir())) == 3
    assert all(path.exists() for path in previous_run_files)
    assert [to_local_path(path).parent.name for path in warehouse.leftovers()] == [
        "versions",
        "t",
    ]
    warehouse.refresh(4)
    assert warehouse.read("t").first().value == 4


def test_compaction_merges_directories_and_preserves_rows(spark, warehouse):
    warehouse.replace("tidy", create_daily_df(spark, {D: 0}))
    for day, value in [(ago(1), 0), (D, 1), (D, 1), (D, 2)]:
        warehouse.append("t", create_daily_df(spark, {day: value}), "day")
        warehouse.append("undated", create_daily_df(spark, {day: value}))
    assert compact(warehouse, max_folders=2) == ["t", "undated"]
    for name in ("t", "undated"):
        assert sorted(warehouse.read(name).collect()) == [
            (ago(1), 0),
            (D, 1),
            (D, 1),
            (D, 2),
        ]
    assert (
        len(warehouse.read("t", [D]).inputFiles())
        == warehouse.folder_count("undated")
        == 1
    )


def test_storage_never_deletes_paths_it_did_not_create(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    (tmp_path / "there").mkdir()
    for path in (storage.root, ".", "there"):
        storage.discard(path)
    assert (tmp_path / "there").exists()


def test_copied_warehouse_reads_its_own_files(spark, tmp_path):
    Warehouse(spark, tmp_path / "first").replace(
        "t", create_daily_df(spark, {D: 1}), "day"
    )
    warehouse_copy = Warehouse(
        spark, shutil.copytree(tmp_path / "first", tmp_path / "copy")
    )
    assert to_local_path(warehouse_copy.read("t").inputFiles()[0]).is_relative_to(
        tmp_path / "copy"
    )
    assert (
        warehouse_copy.read("t").collect() == [(D, 1)]
        and warehouse_copy.leftovers() == []
    )


def test_intermediate_results_use_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert to_local_path(shared_folder(spark, "any")).parent == to_local_path(
        checkpoint_dir
    )
    with scratch(spark) as materialize_temp:
        temp_file = to_local_path(materialize_temp(spark.range(1)).inputFiles()[0])
        retained_file = to_local_path(materialize(spark.range(1)).inputFiles()[0])
        assert (
            temp_file.is_relative_to(to_local_path(checkpoint_dir))
            and temp_file.exists()
        )
    assert retained_file.exists() and not temp_file.exists()


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "any")


def test_commit_with_lost_acknowledgement_is_not_retried_as_conflict(
    spark, warehouse, monkeypatch
):
    def create_twice(storage, path, text, original_create_text=Storage.create_text):
        for _ in range(2):
            original_create_text(storage, path, text)

    monkeypatch.setattr(Storage, "create_text", create_twice)
    warehouse.commit(lambda: warehouse.append("numbers", spark.range(3)))
    assert (
        warehouse.versions(),
        Warehouse(spark, warehouse.root).read("numbers").count(),
    ) == ([1], 3)
