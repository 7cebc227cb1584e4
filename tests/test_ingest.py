"""Tests for ingesting files into raw tables. All files built here, including malformed ones, are synthetic."""

import hashlib
import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from stakeline.plans import archiving, ingest
from stakeline.plans.bulk_import import bulk_import, table_name
from stakeline.plans.history import bootstrap
from stakeline.queries import ingest as queries
from stakeline.queries import sql
from stakeline.sources import blocks
from stakeline.sources.exports import (
    discover_exports,
    get_latest_exports,
    read_export_records,
)
from stakeline.sources.folders import (
    HiddenFilesError,
    with_export_metadata,
    read_folder,
)
from stakeline.sources.layouts import BET, BONUS, SOURCES, USER
from stakeline.sources.tables import EXPORT_FILES, LEDGER
from tests import plain
from tests.support import (
    NOW,
    D,
    ago,
    assert_same_rows,
    collect_by_key,
    make_bonus_claim,
    to_csv_bytes,
    make_export_file,
    create_export_files_df,
    read_rows,
    records,
    run_sql,
    table,
    user,
    write_tables,
)

BONUS_HEADER = ",".join(BONUS.headers)
UNDATED_BETS = (",".join(BET.headers[1:]) + '\n"7",,1\n').encode()
MALFORMED_FILES = [
    make_export_file(
        "a/ragged 100%.csv",
        f'{BONUS_HEADER},extra\r\n\r\n1\n1,2,3,4,5,6,7,8,9\n" a\r\n""b"" ","",\\,\t\n,\n'.encode(),
    ),
    make_export_file(
        "padded.csv", (" , ".join(BONUS.headers) + "\n1,2").encode("utf-8-sig")
    ),
    make_export_file("_header only.csv", BONUS_HEADER.encode()),
    make_export_file(
        "fetched.csv", UNDATED_BETS, dt=ago(24), task_variant="bet_realtime"
    ),
    make_export_file("by hand.csv", UNDATED_BETS),
    make_export_file("reordered.csv", ",".join(reversed(BONUS.headers)).encode()),
    make_export_file("cut.csv", f"{BONUS_HEADER}\n名".encode()[:-1]),
    make_export_file("upper.CSV", BONUS_HEADER.encode()),
    make_export_file("empty.csv", b""),
]


def build_expected_records(files):
    for file in files:
        source, data_rows = plain.parse_export(file)
        lineage = {
            "file_path": file["file_path"],
            "dt": file["dt"],
            "file_hash": hashlib.sha256(file["file_bytes"]).hexdigest(),
        }
        for record_no, cells in enumerate(data_rows or [], start=1):
            yield {
                **lineage,
                "record_no": record_no,
                "source_name": source.name,
                "cells": cells,
            }


def test_records_match_reference_reader(spark, small_data):
    expected = list(build_expected_records(read_rows(small_data, EXPORT_FILES)))
    assert_same_rows(queries.read_export_records(spark, small_data), expected)
    assert_same_rows(
        read_export_records(create_export_files_df(spark, *MALFORMED_FILES)),
        list(build_expected_records(MALFORMED_FILES)),
    )


def test_discovers_exports_by_header_and_filename_hint(spark):
    header = BONUS_HEADER.encode()
    files_df = create_export_files_df(
        spark,
        make_export_file("b/USER 彩金.csv", header),
        make_export_file("a.csv", header),
        make_export_file("0 older.csv", header, modified_at=datetime(2026, 1, 1)),
        make_export_file("bets.csv", b""),
        make_export_file("bonus.txt", header),
        make_export_file("unrelated.csv", b"x"),
    )
    assert set(discover_exports(files_df).collect()) == {
        ("b/USER 彩金.csv", "bonus", True, True, False),
        ("b/USER 彩金.csv", "user", False, True, False),
        ("a.csv", "bonus", True, False, True),
        ("0 older.csv", "bonus", True, False, False),
        ("bets.csv", "bet", False, True, False),
    }
    assert list(collect_by_key("file_path", get_latest_exports(files_df))) == ["a.csv"]


def test_manifest_items_describe_discovered_exports(spark, small_data):
    expected = []
    for file in read_rows(small_data, EXPORT_FILES):
        source, data_rows = plain.parse_export(file)
        if source:
            name = Path(file["file_path"]).name
            digest = hashlib.sha256(file["file_bytes"]).hexdigest()
            filename = f"{name[:-4]}_{digest[:8]}.csv"
            expected.append(
                {
                    "source_path": file["file_path"],
                    "dt": file["dt"],
                    "source_name": source.name,
                    "task_variant": file["task_variant"] or "local_discovered",
                    "original_filename": name,
                    "filename": filename,
                    "archived_path": f"raw_files/dt={file['dt']}/{source.name}/{filename}",
                    "file_hash": digest,
                    "row_count": len(data_rows),
                }
            )
    assert_same_rows(queries.archive_exports(spark, small_data), expected)
    discovered_df = queries.discover_exports(spark, small_data).filter("header_match")
    assert collect_by_key("file_path", discovered_df, "source_name") == collect_by_key(
        "source_path", expected, "source_name"
    )


def test_archived_files_match_source_and_are_never_overwritten(spark, warehouse):
    root = Path(warehouse.root.removeprefix("file:"))
    files_df = create_export_files_df(spark, *MALFORMED_FILES)
    assert archiving.read_manifests(warehouse, [D]).isEmpty()
    assert archiving.archive_exports(warehouse, files_df, NOW) == [ago(24), D]
    items = records(archiving.read_manifests(warehouse))
    contents = collect_by_key("file_path", MALFORMED_FILES, "file_bytes")
    assert all(
        (root / item["archived_path"]).read_bytes() == contents[item["source_path"]]
        for item in items
    )
    (manifest,) = root.glob(f"tables/manifests/*/load_date={D}/*.json")
    assert list(json.loads(manifest.read_text(encoding="utf-8"))) == [
        "dt",
        "generated_at",
        "items",
    ]

    original_mtimes = {
        path: path.stat().st_mtime_ns for path in root.glob("raw_files/*/*/*")
    }
    archiving.archive_exports(warehouse, files_df, NOW)
    assert {
        path: path.stat().st_mtime_ns for path in root.glob("raw_files/*/*/*")
    } == original_mtimes
    assert_same_rows(archiving.read_manifests(warehouse), items)


def test_manifest_is_single_json_document_with_one_item_per_line(
    spark, warehouse, like_a_cluster, capsys
):
    names = [f'{number:03} "a"\n.csv' for number in range(60)]
    files = [
        make_export_file(name, BONUS_HEADER.encode(), dt=ago(number % 2))
        for number, name in enumerate(names)
    ]
    archiving.archive_exports(
        warehouse, create_export_files_df(spark, *files).repartition(5), NOW
    )
    (manifest,) = Path(warehouse.root.removeprefix("file:")).glob(
        f"tables/manifests/*/load_date={D}/[!.]*"
    )
    document = json.loads(manifest.read_text(encoding="utf-8"))
    assert (document["dt"], document["generated_at"]) == (str(D), NOW.isoformat())
    assert [item["source_path"] for item in document["items"]] == names[::2]
    assert len(manifest.read_bytes().splitlines()) == len(document["items"]) + 2
    archiving._build_manifest_lines(archiving.read_manifests(warehouse), NOW).explain()
    assert "collect_list" not in capsys.readouterr().out

    archiving.archive_exports(warehouse, create_export_files_df(spark, files[0]), NOW)
    assert sorted(
        collect_by_key("source_path", archiving.read_manifests(warehouse))
    ) == [names[0], *names[1::2]]


def test_reading_in_small_blocks_matches_reading_whole_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2)
    assert_same_rows(
        read_export_records(create_export_files_df(spark, *MALFORMED_FILES)),
        list(build_expected_records(MALFORMED_FILES)),
    )
    ingest.load_days(
        warehouse,
        archiving.archive_exports(
            warehouse, create_export_files_df(spark, *MALFORMED_FILES), NOW
        ),
        NOW,
    )

    plain.load(MALFORMED_FILES, expected := {})
    for source in (BET, BONUS):
        columns = ["file_hash", *(field.name for field in source.fields)]
        loaded_rows = records(
            warehouse.read(source.raw_table).orderBy("row_id").select(*columns)
        )
        assert loaded_rows == [
            {name: row[name] for name in columns} for row in expected[source.raw_table]
        ]
    windows_df = warehouse.read(LEDGER).select(
        "task_variant", "window_start", "window_end"
    )
    assert set(windows_df.collect()) == {
        ("bet_realtime", NOW - timedelta(minutes=30), NOW),
        ("local_discovered", None, None),
    }


def test_load_rejects_modified_archived_file(spark, warehouse):
    archiving.archive_exports(
        warehouse,
        create_export_files_df(
            spark, make_export_file("a.csv", to_csv_bytes(USER, [user("1")]))
        ),
        NOW,
    )
    (archived_path,) = Path(warehouse.root.removeprefix("file:")).glob(
        "raw_files/*/*/*"
    )
    archived_path.write_bytes(to_csv_bytes(USER, [user("2")]))
    with pytest.raises(Exception, match="not the file that its manifest describes"):
        ingest.load_days(warehouse, [D], NOW)
    assert not warehouse.has(LEDGER)


def test_bootstrap_raises_when_no_exports_are_found(spark, warehouse):
    with pytest.raises(archiving.NoExportsError):
        bootstrap(
            warehouse,
            create_export_files_df(spark, make_export_file("notes.csv", b"a,b")),
            NOW,
        )


def test_load_matches_reference_loader(spark, small_data):
    tables = {
        name: read_rows(small_data, name)
        for name in (LEDGER, *(source.raw_table for source in SOURCES))
    }
    expected = plain.load(read_rows(small_data, EXPORT_FILES), tables)
    assert {row["outcome"] for row in expected} == {"known", "repeat", "loaded"}
    assert_same_rows(queries.load_raw_exports(spark, small_data), expected)


def test_load_appends_in_order_and_is_idempotent_on_restart(
    spark, warehouse, monkeypatch, like_a_cluster
):
    future_dated_row = user("old", row_id=500, ingested_at=datetime(2031, 1, 1))
    warehouse.append(
        USER.raw_table, table(spark, USER.raw_table, [future_dated_row]), "dt"
    )
    files_df = create_export_files_df(
        spark,
        make_export_file("b.csv", to_csv_bytes(USER, [user("4"), user("5")])),
        make_export_file("c copy.csv", to_csv_bytes(USER, [user("4"), user("5")])),
        make_export_file("ab.csv", to_csv_bytes(BONUS, [make_bonus_claim("1", 0)])),
        make_export_file("a.csv", to_csv_bytes(USER, [user("3")])),
        make_export_file(
            "z.csv", to_csv_bytes(USER, [user("1"), user("2")]), dt=ago(1)
        ),
    )
    days = archiving.archive_exports(warehouse, files_df, NOW)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ingest, "_append_ledger_entries", lambda *_: 1 / 0)
        ingest.load_days(warehouse, days, NOW)

    ingest.load_days(warehouse, [ago(1)], NOW)
    outcomes = collect_by_key(
        "source_path", ingest.load_days(warehouse, days, NOW).items, "outcome"
    )
    assert outcomes == {
        "z.csv": "known",
        "a.csv": "loaded",
        "ab.csv": "loaded",
        "b.csv": "loaded",
        "c copy.csv": "repeat",
    }
    assert not ingest.load_days(warehouse, days, NOW).increment.rows

    rows = records(warehouse.read(USER.raw_table).orderBy("row_id"))
    assert [row["user_id"] for row in rows] == ["old", "1", "2", "3", "4", "5"]
    load_times = [row["ingested_at"] for row in rows]
    assert (
        load_times == sorted(load_times)
        and len(set(load_times)) == 4
        and len({row["row_id"] for row in rows}) == 6
    )
    assert warehouse.read(LEDGER).count() == 4


def test_large_file_is_read_by_byte_range_in_multiple_tasks(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "_TASK_BYTES", (1, 2**16))
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2**14)
    multiline_name = 'line\r\n"break"\n' * 3
    (tmp_path / "inbox").mkdir()
    content = to_csv_bytes(
        USER,
        [
            {"user_id": number, "user_name": multiline_name}
            for number in range(1, 20_001)
        ],
    )
    (tmp_path / "inbox" / "all.csv").write_bytes(content)
    days = archiving.archive_exports(
        warehouse,
        with_export_metadata(read_folder(spark, str(tmp_path / "inbox")), D),
        NOW,
    )
    byte_ranges = archiving.read_manifests(warehouse).first().blocks
    assert (
        len(byte_ranges) > 50
        and max(block.length for block in byte_ranges) < 2**14 + 100
    )

    users_df = ingest.load_days(warehouse, days, NOW).increment.rows[USER]
    assert (
        len(users_df.inputFiles()) > 1
        and users_df.count()
        == users_df.filter("string(row_id) = user_id").count()
        == 20_000
    )
    assert users_df.select("user_name").distinct().collect() == [(multiline_name,)]


def test_bootstrap_profile_matches_reference_sql(spark, tiny_data, tmp_path):
    tables = {}
    plain.load(
        [
            file
            for file in read_rows(tiny_data, EXPORT_FILES)
            if file["file_path"].startswith("history/")
        ],
        tables,
    )
    expected = run_sql(
        write_tables(tmp_path, **tables), sql.build_statement("user_profile_daily")
    )
    assert_same_rows(queries.history_bootstrap(spark, tiny_data), expected)


def test_bulk_import_counts_match_reference_reader(spark, small_data):
    non_empty_counts = defaultdict(Counter)
    row_counts = Counter()
    for file in read_rows(small_data, EXPORT_FILES):
        root_folder, folder, *_ = file["file_path"].split("/")
        if root_folder == "history":
            header, *data_rows = plain.parse_csv_records(
                plain.decode_text(file["file_bytes"])
            )
            valid_records = [
                record for record in data_rows if len(record) == len(header)
            ]
            row_counts[folder] += len(valid_records)
            for position, name in enumerate(header):
                non_empty_counts[folder][name.strip()] += sum(
                    record[position] != "" for record in valid_records
                )
    expected = {
        (folder, name, count, row_counts[folder], len(columns))
        for folder, columns in non_empty_counts.items()
        for name, count in columns.items()
    }
    assert (
        set(
            queries.bulk_import_by_name(spark, small_data)
            .drop("inferred_type")
            .collect()
        )
        == expected
    )


def test_bulk_import_aligns_columns_by_name_and_preserves_values(spark, warehouse):
    files_df = create_export_files_df(
        spark,
        make_export_file(
            "odd */1.csv",
            b"n, id ,a.b,day,n,ID,\n1,001,1,2026-01-02,ignored,x,y\nshort\n",
        ),
        make_export_file(
            "odd */2.csv",
            b"day,a.b,n,big\n,2.5,2,12345678901234567890\n\n1,2,3,4,long\n",
        ),
        make_export_file("odd */deeper/3.csv", b"n\ntext\n"),
        make_export_file("broken/1.csv", b"\xff"),
        make_export_file("top.csv", b"n\n1\n"),
    )
    inferred_types = collect_by_key(
        "column_name", bulk_import(warehouse, files_df), "inferred_type"
    )
    assert inferred_types == {
        "n": "bigint",
        "a.b": "double",
        "day": "date",
        **dict.fromkeys(["id", "ID", "", "big"], "string"),
    }
    rows = collect_by_key("n", warehouse.read(table_name("odd *")))
    assert (rows[1]["id"], rows[1]["ID_"], rows[2]["id"], rows[2]["a.b"]) == (
        "001",
        "x",
        None,
        2.5,
    )


def test_reads_folder_as_file_rows_with_dates_and_variants(spark, tmp_path):
    names = [
        "dt=2026-03-01/bonus_daily_20260301.csv",
        "充值 100%.csv",
        "x/user_login_realtime__fallback_day_1.csv",
    ]
    for name in names:
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_bytes(b"content")
    files_df = with_export_metadata(read_folder(spark, str(tmp_path / "in box")), D)
    assert {
        row.file_path: (row.dt, row.task_variant) for row in files_df.collect()
    } == {
        names[0]: (ago(27), "bonus_daily"),
        names[1]: (D, None),
        names[2]: (D, "user_login_realtime__fallback_day"),
    }


def test_exports_hidden_from_spark_raise_error_listing_their_paths(spark, tmp_path):
    for name in ("a.csv", "_b.csv", "x/_late/c.csv", "x/_SUCCESS", ".a.csv.crc"):
        (tmp_path / "in [box]" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in [box]" / name).write_bytes(b"content")
    with pytest.raises(HiddenFilesError, match="rename _b.csv, x/_late/c.csv$"):
        read_folder(spark, str(tmp_path / "in [box]"))
