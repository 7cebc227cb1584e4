"""Tests for contact imports and phone sync. All IDs, phone numbers and corrupt files are synthetic."""

import io
import zipfile
from collections import defaultdict
from datetime import timedelta

import pytest

from stakeline.operators import contacts
from stakeline.plans import contacts as jobs
from stakeline.queries import contacts as queries
from stakeline.queries.common import NOW as IMPORT_TIME
from stakeline.runtime import literal_table
from stakeline.sources.contact_lists import read_lists
from stakeline.sources.tables import CONTACT_FILES, CONTACTS, LEDGER, PHONE_DIRECTORY
from tests import plain
from tests.support import (
    NOW,
    D,
    assert_same_rows,
    collect_by_key,
    make_manifest_entry,
    read_rows,
    records,
    table,
    user,
)

LEDGER_ROWS = [
    make_manifest_entry("user", "user_login_daily"),
    make_manifest_entry("user", "user_reg_daily", "b"),
    make_manifest_entry("user", "user_login_realtime", "c"),
]
USER_ROWS = [
    user(
        f"'{user_id}", phone=phone, file_hash=file_hash, source_file=f"{file_hash}.csv"
    )
    for user_id, phone, file_hash in [
        (100, "-", "a"),
        (101, "", "a"),
        (102, "5550100", "a"),
        (104, "555****0000", "a"),
        (107, "--", "a"),
        (103, "-", "b"),
        (106, "555****8888", "b"),
        (105, "-", "c"),
    ]
]


def create_contact_files_df(spark, content_by_path):
    return table(
        spark,
        CONTACT_FILES,
        [(path, NOW, content) for path, content in content_by_path.items()],
    )


def make_workbook_bytes(xml_parts):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as workbook:
        for name, xml in xml_parts.items():
            workbook.writestr(f"xl/{name}.xml", f'<root xmlns="urn:sheet">{xml}</root>')
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (("daily",), "100 101 103 106"),
        (("daily", True), "100 101 103 104 106"),
        (("realtime",), "105"),
        (("all", False, 4), "100 101 103 105"),
        (("weekly",), ""),
    ],
)
def test_find_missing_phone_ids_respects_settings(spark, settings, expected):
    ids_df = contacts.find_missing_phone_ids(
        table(spark, "raw_user", USER_ROWS),
        table(spark, LEDGER, LEDGER_ROWS),
        D,
        *settings,
    )
    assert sorted(collect_by_key("user_id", ids_df)) == expected.split()


@pytest.mark.parametrize(("size", "used"), [(700, 700), (0, 9999)])
def test_lookup_batches_are_filled_in_lexicographic_order(
    spark, like_a_cluster, size, used
):
    ids_df = spark.range(12_000).selectExpr("string(id) AS user_id")
    batches = records(
        contacts.build_lookup_batches(ids_df, table(spark, PHONE_DIRECTORY, []), size)
    )
    expected = [
        (user_id, rank + 1, rank // used, False)
        for rank, user_id in enumerate(sorted(map(str, range(12_000))))
    ]
    assert sorted(tuple(row.values()) for row in batches) == expected


def test_phone_sync_reports_stats_and_dry_run_writes_no_contacts(
    spark, warehouse, leaves_no_scratch
):
    warehouse.append("raw_user", table(spark, "raw_user", USER_ROWS), "dt")
    warehouse.append(LEDGER, table(spark, LEDGER, LEDGER_ROWS))
    directory_rows = [
        (1, "100", "5550101", "Old"),
        (2, "100.0", "5550102", " Ace "),
        (3, "100", "--", "No"),
        (4, "101", "5*", ""),
    ]
    warehouse.append(PHONE_DIRECTORY, table(spark, PHONE_DIRECTORY, directory_rows))

    assert jobs.sync_missing_phones(
        warehouse, D, NOW, dry_run=True
    ) == jobs.PhoneSyncStats(requested=4)
    assert not warehouse.has(CONTACTS)
    for _ in range(2):
        stats = jobs.sync_missing_phones(warehouse, D, NOW)
        assert (stats.requested, stats.returned, stats.upserted, stats.skipped) == (
            4,
            1,
            1,
            3,
        )
        assert warehouse.read(CONTACTS).collect() == [
            ("100", "secure", "5550102", "Ace", contacts.DIRECTORY_SOURCE, NOW, NOW)
        ]


def test_later_files_take_precedence_and_empty_nickname_overrides_only_within_file(
    spark, warehouse, leaves_no_scratch
):
    next_day = NOW + timedelta(days=1)
    jobs.import_contact_lists(
        warehouse,
        create_contact_files_df(spark, {"first.csv": b"1,5550100,Stored"}),
        NOW,
    )
    files = {
        "a/z.csv": b"2,5550101,Kept\n3,5550102,Hidden\n3,5550103,\n",
        "a-b.txt": b"id;phone\n1;5550104\n2;5550105;\n4;--\nshort",
        "ignored.bak": b"1,5550199",
    }
    report_df = jobs.import_contact_lists(
        warehouse, create_contact_files_df(spark, files), next_day
    )
    assert sorted(contacts.phone_book(warehouse.read(CONTACTS)).collect()) == [
        ("1", "5550104", "Stored", "import_dir:a-b.txt", NOW, next_day),
        ("2", "5550105", "Kept", "import_dir:a-b.txt", next_day, next_day),
        ("3", "5550103", None, "import_dir:z.csv", next_day, next_day),
    ]
    assert sorted(report_df.collect()) == [
        ("a-b.txt", 2, 2, 2, None),
        ("a/z.csv", 3, 0, 2, None),
    ]


def test_import_raises_when_directory_has_no_supported_files(spark, warehouse):
    with pytest.raises(jobs.NoContactListsError):
        jobs.import_contact_lists(
            warehouse,
            create_contact_files_df(spark, {"a.bak": b"1,2", "sub/a.csv": b"1,2"}),
            NOW,
            recursive=False,
        )


def test_legacy_merge_removes_legacy_store_and_preserves_other_stores(
    spark, warehouse, leaves_no_scratch
):
    existing_rows = [
        {"user_id": "1", "store_name": store} for store in ("legacy", "archive")
    ]
    warehouse.replace(CONTACTS, table(spark, CONTACTS, existing_rows))
    jobs.merge_legacy_contacts(warehouse, NOW)
    assert sorted(collect_by_key("store_name", warehouse.read(CONTACTS))) == [
        "archive",
        "secure",
    ]


def test_read_lists_parses_irregular_workbooks_and_flags_unreadable_files(spark):
    sheet_xml = """
        <row r="9"><c r="B9" t="s"><v>0</v></c><c r="AA9"><v>1</v></c><c r="A9"><v>1.0E7</v></c></row>
        <row/>
        <row><c r="A2" t="inlineStr"><is><t> a&amp;b </t></is></c><c r="B2" t="s"><v>-1</v></c></row>
        <row><c r="A3" t="s"><v>1</v></c><c r="B3"/></row>"""
    shared_strings_xml = (
        "<si><r><t>55</t></r><r><t>501</t></r><rPh><t>reading aid</t></rPh></si>"
    )
    valid_workbook = make_workbook_bytes(
        {
            "worksheets/sheet2": "<row/>",
            "worksheets/sheet10": sheet_xml,
            "sharedStrings": shared_strings_xml,
        }
    )
    files = {
        "good.XLSX": valid_workbook,
        "cut.xlsx": valid_workbook[:-40],
        "no sheet.xlsx": make_workbook_bytes({"sharedStrings": shared_strings_xml}),
        "bad end.xlsx": make_workbook_bytes({"worksheets/sheet1": sheet_xml + "<row>"}),
        "old encoding.csv": "名,1".encode("gbk"),
    }
    parsed_rows = records(read_lists(create_contact_files_df(spark, files)))
    cells_by_row = {
        row["row_no"]: row["cells"] for row in parsed_rows if not row["problem"]
    }
    assert cells_by_row == {
        1: ["1.0E7", "55501"],
        2: ["", ""],
        3: [" a&b ", ""],
        4: ["", ""],
    }
    assert sorted(row["file_path"] for row in parsed_rows if row["problem"]) == sorted(
        set(files) - {"good.XLSX"}
    )


def test_contact_readers_match_reference_implementation(spark, small_data):
    expected_delimited_rows = []
    expected_workbook_rows = []
    files = read_rows(small_data, CONTACT_FILES)
    for file in files:
        path, content = file["file_path"], file["file_bytes"]
        if path.endswith(".xlsx"):
            expected_workbook_rows += [
                (path, row_no, *cells)
                for row_no, cells in enumerate(
                    plain.parse_workbook_records(content), start=1
                )
            ]
        elif not path.endswith(".bak"):
            delimiter, rows = plain.parse_delimited_records(content)
            expected_delimited_rows += [
                (path, row_no, delimiter, cells)
                for row_no, cells in enumerate(rows, start=1)
            ]
    assert sorted(
        queries.read_delimited_contacts(spark, small_data).collect()
    ) == sorted(expected_delimited_rows)
    assert sorted(
        queries.read_workbook_contacts(spark, small_data).collect()
    ) == sorted(expected_workbook_rows)
    assert_same_rows(
        queries.clean_contact_records(spark, small_data),
        list(plain.parse_contact_records(files)),
    )


def test_import_matches_sequential_per_file_upserts(spark, small_data):
    existing_rows = [
        row
        for row in read_rows(small_data, CONTACTS)
        if row.pop("store_name") == "secure"
    ]
    assert_same_rows(
        queries.contact_view(spark, small_data).toDF(*contacts.CONTACT_HEADERS),
        existing_rows,
    )

    expected_contacts = {
        row["user_id"]: row | {"outcome": "kept"} for row in existing_rows
    }
    batches = defaultdict(dict)
    for record in plain.parse_contact_records(read_rows(small_data, CONTACT_FILES)):
        if record["outcome"] == "valid":
            batches[record["file_path"]][record["user_id"]] = record
    for path, batch in batches.items():
        for user_id, record in batch.items():
            previous = expected_contacts.get(
                user_id,
                {
                    "user_id": user_id,
                    "nick_name": None,
                    "first_seen_at": IMPORT_TIME,
                    "outcome": "inserted",
                },
            )
            expected_contacts[user_id] = previous | {
                "mobile_number": record["mobile_number"],
                "nick_name": record["nick_name"] or previous["nick_name"],
                "source_name": "import_dir:" + path.rpartition("/")[2],
                "updated_at": IMPORT_TIME,
                "outcome": previous["outcome"].replace("kept", "updated"),
            }
    assert_same_rows(
        queries.import_contact_folder(spark, small_data),
        list(expected_contacts.values()),
    )
    report_df = queries.contact_import_report(spark, small_data).filter(
        "upserted_rows > 0"
    )
    assert collect_by_key("file_path", report_df, "upserted_rows") == {
        path: len(batch) for path, batch in batches.items()
    }


def test_header_detection_applies_only_to_first_record(spark):
    rows = [
        ("f", 1, ["7", "MOBILE"]),
        ("f", 2, ["idle", "5550100"]),
        ("g", 1, ["id"]),
        ("h", 1, ["NULL", "-"]),
    ]
    cleaned_df = contacts.clean_records(
        literal_table(
            spark, rows, "file_path string, row_no bigint, cells array<string>"
        )
    )
    assert [row.outcome for row in cleaned_df.collect()] == [
        "header",
        "valid",
        "short",
        "no_id",
    ]
