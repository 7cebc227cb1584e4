"""Tests for the nightly job schedule on a shared warehouse and for archiving raw rows to cold storage."""

from datetime import datetime, time, timedelta

import pytest

from stakeline.plans import cold_storage
from stakeline.plans.cold_storage import (
    FactsChangedError,
    archive_raw_history,
    restore_month,
    get_row_tiers,
)
from stakeline.plans.ingest import adopt_tables
from stakeline.queries import jobs
from stakeline.sources.layouts import USER
from stakeline.sources.tables import LEDGER, TableFolder
from tests.support import (
    D,
    ago,
    assert_same_rows,
    bet,
    collect_by_key,
    make_deposit,
    make_manifest_entry,
    format_noon_timestamp,
    read_rows,
    user,
    write_tables,
)

TODAY = ago(-1)


def at(hour, minute):
    return {
        "ingested_at": datetime.combine(TODAY, time.min)
        + timedelta(hours=hour, minutes=minute)
    }


def test_each_nightly_job_continues_from_previous_state(spark, tmp_path):
    slice_metadata = {"dt": TODAY, "file_hash": "slice", "source_file": "slice.csv"}
    input_dir = write_tables(
        tmp_path,
        raw_user=[
            user("1", phone="5550100", **at(-5, 0)),
            user("2", 0, **at(1, 0)),
            user("3", -1, **slice_metadata, **at(0, 0)),
        ],
        raw_bet=[bet("1", 0, **at(-1, 0)), bet("2", 1, **at(1, 5))],
        raw_recharge=[
            make_deposit("1", 4, **at(-1, 0)),
            make_deposit("2", 0, "7", **at(2, 15)),
            make_deposit("1", 0, **at(2, 35)),
        ],
        contacts=[
            {"user_id": "9", "store_name": store} for store in ("secure", "legacy")
        ],
        phone_directory=[
            {"entry_id": n, "user_id": str(n), "mobile_number": f"555010{n}"}
            for n in (2, 3)
        ],
        **{
            LEDGER: [
                make_manifest_entry(
                    "user", "user_reg_daily", inserted_at=at(1, 0)["ingested_at"]
                ),
                make_manifest_entry(
                    "user",
                    "user_reg_realtime",
                    "slice",
                    dt=TODAY,
                    inserted_at=at(0, 0)["ingested_at"],
                ),
            ]
        },
    )
    # Run the last job twice to check idempotency.
    assert jobs.scheduled_night(
        spark, input_dir, night=[*jobs.NIGHT_SCHEDULE, jobs.NIGHT_SCHEDULE[-1]]
    ).collect() == [
        (1, TODAY, 1, 2, 0, 100, TODAY, 2),
        (2, D, 1, 3, 1, 100, D, 4),
        (3, TODAY, 1, 3, 0, 100, D, 4),
        (4, D, 1, 3, 2, 107, D, 5),
        (5, TODAY, 0, 3, 0, 107, TODAY, 5),
        (6, TODAY, 0, 3, 0, 107, TODAY, 5),
    ]


@pytest.fixture
def user_versions(spark, warehouse, tmp_path):
    old_partition = {"dt": ago(50)}
    rows = [
        user("1", row_id=1, last_login_time=format_noon_timestamp(60), **old_partition),
        user("1", row_id=2, last_login_time=format_noon_timestamp(55), **old_partition),
        user("1", 52, row_id=3, **old_partition),
        user("'", row_id=4, dt=ago(80)),
        user("2", row_id=5, dt=ago(35)),
        user("2", row_id=6, dt=ago(34)),
        user("2", row_id=7),
    ]
    input_dir = write_tables(tmp_path / "given", raw_user=rows)
    adopt_tables(warehouse, TableFolder(spark, input_dir), [USER.raw_table])
    return read_rows(input_dir, USER.raw_table)


def get_archived_row_ids(warehouse):
    return sorted(
        row_id
        for row_id, tier in collect_by_key(
            "row_id", get_row_tiers(warehouse), "tier"
        ).items()
        if tier == "archive"
    )


def test_archive_and_restore_of_old_unused_rows_are_idempotent_and_lossless(
    warehouse, user_versions
):
    archive_raw_history(warehouse, ago(34), [USER])
    version = warehouse.version
    archive_raw_history(warehouse, ago(34), [USER])
    assert (get_archived_row_ids(warehouse), warehouse.version) == ([1, 4, 5], version)

    for _ in range(2):
        restore_month(warehouse, ago(40))
        assert get_archived_row_ids(warehouse) == [4]
    restore_month(warehouse, ago(80))
    assert_same_rows(warehouse.read(USER.raw_table), user_versions)


def test_archive_aborts_if_facts_would_change(warehouse, user_versions, monkeypatch):
    monkeypatch.setattr(
        cold_storage,
        "_newest_logins",
        lambda store: store.read(USER.raw_table).limit(0),
    )
    with pytest.raises(FactsChangedError):
        archive_raw_history(warehouse, ago(34), [USER])
    assert get_archived_row_ids(warehouse) == []
