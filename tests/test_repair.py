"""Test recovery from interrupted loads."""

from datetime import timedelta
from pathlib import Path

import pytest

from stakeline.plans import repair
from stakeline.plans.cold_storage import archive_raw_history
from stakeline.plans.ingest import adopt_tables, append_delivery, append_ledger
from stakeline.plans.mart import Mart
from stakeline.plans.repair import files_to_reload, repair_loads
from stakeline.queries.common import LOADED_TABLES
from stakeline.reports.loads import lineage_audit
from stakeline.sources.layouts import BET, BONUS
from stakeline.sources.tables import LEDGER, PROFILE, TableFolder
from tests.support import (
    NOW,
    D,
    ago,
    assert_same_rows,
    bet,
    collect_by_key,
    make_bonus_claim,
    make_manifest_entry,
    read_rows,
    table,
    write_tables,
)

LATER = NOW + timedelta(minutes=10)


@pytest.fixture
def given(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path / "given",
        # The second bet load was interrupted; the second bonus claim load completed.
        raw_bet=[
            *(bet("1", 0, bet_id=str(n), row_id=n, dt=ago(50)) for n in (1, 2)),
            bet("1", 0, bet_id="1", row_id=3, dt=ago(50), ingested_at=LATER),
            bet("2", 0, row_id=4, file_hash="unrecorded", source_file="lost.csv"),
        ],
        raw_bonus=[
            make_bonus_claim("1", 0, row_id=n, ingested_at=load_time)
            for n, load_time in enumerate([NOW, NOW, LATER, LATER])
        ],
        **{
            LEDGER: [
                make_manifest_entry("bet", "bet_daily", dt=ago(50), row_count=9),
                make_manifest_entry("bonus", "bonus_daily"),
                make_manifest_entry(
                    "user", "user_reg_daily", "never came", row_count=5
                ),
                make_manifest_entry("user", "user_reg_realtime", "empty slice"),
                make_manifest_entry("other", None, "foreign", row_count=7),
            ]
        },
    )
    adopt_tables(warehouse, TableFolder(spark, data_dir), LOADED_TABLES)
    return data_dir


def test_repair_preserves_rows_resolves_audit_findings_and_is_idempotent(
    spark, warehouse, given
):
    original_files = {path: path.read_bytes() for path in Path(given).iterdir()}
    repair_loads(warehouse, NOW)
    for source, quarantined_ids in [(BET, [3]), (BONUS, [0, 1])]:
        tables = warehouse.read(source.raw_table), warehouse.read(
            source.quarantine_table
        )
        assert sorted(collect_by_key("row_id", tables[1])) == quarantined_ids
        assert_same_rows(
            tables[0].unionByName(tables[1]), read_rows(given, source.raw_table)
        )
    assert {
        row.finding
        for row in lineage_audit(Mart(warehouse).raw, warehouse.read(LEDGER)).collect()
    } == {"ok"}
    assert collect_by_key("user_id", warehouse.read(PROFILE), "bonus_cnt") == {
        "1": 2,
        "2": 0,
    }

    entries = collect_by_key(
        "file_hash", warehouse.read(LEDGER).filter("file_hash != 'a'")
    )
    assert collect_by_key("file_hash", list(entries.values()), "row_count") == {
        "unrecorded": 1,
        "empty slice": 0,
        "foreign": 7,
    }
    backfilled_values = [
        entries["unrecorded"][name]
        for name in ("filename", "inserted_at", "task_variant", "created_at")
    ]
    assert backfilled_values == ["lost.csv", NOW, None, None]

    version = warehouse.version
    repair_loads(warehouse, LATER)
    assert warehouse.version == version and original_files == {
        path: path.read_bytes() for path in Path(given).iterdir()
    }

    assert list(collect_by_key("file_hash", files_to_reload(warehouse))) == [
        "never came"
    ]
    append_ledger(
        warehouse,
        table(
            spark, LEDGER, [make_manifest_entry("user", "user_reg_daily", "never came")]
        ),
    )
    append_delivery(warehouse, BONUS, TableFolder(spark, given).read(BONUS.raw_table))
    assert (
        files_to_reload(warehouse).count(),
        warehouse.read(BONUS.raw_table).count(),
    ) == (0, 2)


def test_failed_repair_rolls_back(warehouse, given, monkeypatch):
    monkeypatch.setattr(repair, "update_mart", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        repair_loads(warehouse, NOW)
    assert (warehouse.versions(), warehouse.table_names()) == (
        [1],
        sorted(LOADED_TABLES),
    )


def test_archived_row_is_restored_when_superseding_row_is_quarantined(warehouse, given):
    archive_raw_history(warehouse, D, [BET])
    assert list(collect_by_key("row_id", warehouse.read(BET.cold_table))) == [1]
    repair_loads(warehouse, NOW)
    assert sorted(collect_by_key("row_id", warehouse.read(BET.fact_table))) == [1, 2, 4]
