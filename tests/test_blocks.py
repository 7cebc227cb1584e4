"""Tests for splitting files into record-aligned blocks. All files, including the malformed ones, are synthetic."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest

from stakeline.plans.bulk_import import bulk_import, table_name
from stakeline.sources import blocks
from stakeline.sources.blocks import scan_file
from stakeline.sources.contact_lists import DELIMITERS, read_delimited, read_lists
from stakeline.sources.folders import read_folder
from tests import plain
from tests.support import collect_by_key, make_export_file, create_export_files_df


@pytest.mark.parametrize("block_bytes", [1, 7, 2**20])
def test_block_records_match_csv_module(monkeypatch, block_bytes):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    rng = random.Random(4)
    tokens = ['"', '""', ",", ";", "|", "\t", "\n", "\r\n", " ", "\\", "a", "值", "😀"]
    for _ in range(1500):
        text = "".join(rng.choices(tokens, k=rng.randrange(40)))
        delimiter = rng.choice(DELIMITERS)
        content = text.encode(rng.choice(["utf-8", "utf-8-sig"]))
        copied_chunks = []
        records = []
        scan = scan_file(pa.BufferReader(content), delimiter, copied_chunks.append)
        for block in scan.blocks:
            block_content = content[block["start"] :][: block["length"]]
            assert (block["records_before"], block["digest"]) == (
                len(records),
                sha256(block_content).hexdigest(),
            )
            records += plain.parse_csv_records(block_content.decode(), delimiter)
        assert records == plain.parse_csv_records(text, delimiter), repr(text)
        assert plain.parse_csv_records(scan.head or "", delimiter) == records[:1]
        assert (scan.file_hash, scan.file_size) == (
            sha256(content).hexdigest(),
            len(content),
        )
        assert (scan.records, b"".join(copied_chunks)) == (len(records), content)


def test_block_size_is_bounded_regardless_of_file_size(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1000)
    block_sizes = []
    content = b'1,"two\nlines"\n' * 5000 + b"\n" * 5000
    assert (
        scan_file(
            pa.BufferReader(content), copy=lambda block: block_sizes.append(len(block))
        ).records
        == 5000
    )
    assert max(block_sizes) < 1020


def test_only_utf8_is_decoded():
    contents = ["名".encode("utf-8-sig"), b"", "名".encode()[:2], "名".encode("gbk")]
    scans = [scan_file(pa.BufferReader(content)) for content in contents]
    assert [(scan.head, scan.records) for scan in scans[:2]] == [
        ("名", 1),
        (None, 0),
    ] and scans[2:] == [None, None]


def test_detects_most_frequent_delimiter_in_file_prefix():
    expected = {
        "": ",",
        "a;b,c": ",",
        "a|b;c": ";",
        "a\tb\tc,d": "\t",
        "x" * 4096 + "|": ",",
        "😀" * 4095 + "|": "|",
    }
    detected = {
        text: scan_file(pa.BufferReader(text.encode("utf-8-sig")), DELIMITERS).delimiter
        for text in expected
    }
    assert detected == expected


def test_contact_list_is_read_across_partitions_preserving_row_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 50)
    content = "".join(f'{n};555{n:04};"Ace;\r\n{n}"\n\n' for n in range(200)).encode(
        "utf-8-sig"
    )
    (tmp_path / "list 1%.txt").write_bytes(content)
    (tmp_path / "cut.txt").write_bytes(content + b"\xff")
    files_df = read_folder(spark, str(tmp_path))
    rows = sorted(
        read_delimited(files_df)
        .selectExpr("row_no", "cells", "spark_partition_id() AS task")
        .collect()
    )
    assert [(row.row_no, row.cells) for row in rows] == list(
        enumerate(plain.parse_delimited_records(content)[1], start=1)
    )
    assert len({row.task for row in rows}) > 1
    assert collect_by_key(
        "file_path", read_lists(files_df).filter("problem IS NOT NULL"), "problem"
    ) == {"cut.txt": "not UTF-8"}


def test_single_value_in_any_block_widens_inferred_column_type(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 100)
    valid_lines = ["1,1,2026-01-02,2026-01-02,2026-01-02 03:04:05,"] * 30
    lines = [
        "whole,fraction,day,no day,time,unfilled",
        *valid_lines,
        '2,0.5,,2026-02-30,"",',
        "x,x,x",
        *valid_lines,
    ]
    report_df = bulk_import(
        warehouse,
        create_export_files_df(
            spark, make_export_file("pack/1.csv", "\n".join(lines).encode())
        ),
    )
    assert collect_by_key("column_name", report_df, "inferred_type") == {
        "whole": "bigint",
        "fraction": "double",
        "day": "date",
        "no day": "string",
        "time": "timestamp_ntz",
        "unfilled": "string",
    }
    assert warehouse.read(table_name("pack")).selectExpr(
        "count(*)", "sum(fraction)"
    ).first() == (61, 60.5)
