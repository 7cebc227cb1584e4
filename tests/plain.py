"""Pure-Python, row-by-row reference implementations of file parsing and loading, used to verify the Spark jobs."""

import csv
import hashlib
import io
import re
import zipfile
from datetime import datetime, timedelta
from xml.dom import minidom

from stakeline.sources.layouts import BET, SOURCES
from stakeline.sources.tables import LEDGER


def decode_text(content):
    try:
        return content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return ""


def parse_csv_records(text, delimiter=","):
    csv.field_size_limit(2**30)
    return [
        record
        for record in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        if record
    ]


def parse_export(file):
    """Return the file's source and its records, padded or truncated to the source's column count.

    Return ``(None, None)`` if the file matches no source.
    """
    header, *records = parse_csv_records(decode_text(file["file_bytes"])) or [[]]
    header = [name.replace("\ufeff", "").strip() for name in header]
    if (file["task_variant"] or "").startswith("bet") and header[:11] == BET.headers[
        1:
    ]:
        day = file["dt"]
        header, records = BET.headers, [
            [f"{day.year}/{day.month}/{day.day}", *record] for record in records
        ]
    for source in SOURCES:
        num_columns = len(source.fields)
        if (
            file["file_path"].endswith(".csv")
            and header[:num_columns] == source.headers
        ):
            return source, [
                [cell or None for cell in (record + [""] * num_columns)[:num_columns]]
                for record in records
            ]
    return None, None


def load(files, tables):
    """Append new exports to ``tables``, a dict of row lists, and return the load outcome of each recognised file."""
    ledger = tables.setdefault(LEDGER, [])
    outcomes = {
        (entry["dt"], entry["source_name"], entry["file_hash"]): "known"
        for entry in ledger
    }
    start_time, report = datetime(2030, 1, 1), []
    for file_index, file in enumerate(
        sorted(files, key=lambda file: (file["dt"], file["file_path"]))
    ):
        source, records = parse_export(file)
        if source is None:
            continue
        file_key = {
            "dt": file["dt"],
            "source_name": source.name,
            "file_hash": hashlib.sha256(file["file_bytes"]).hexdigest(),
        }
        outcome = outcomes.get(tuple(file_key.values()), "loaded")
        rows = tables.setdefault(source.raw_table, [])
        if outcome == "loaded":
            outcomes[tuple(file_key.values())] = "repeat"
            ledger.append(
                {
                    **file_key,
                    "task_variant": file["task_variant"],
                    "row_count": len(records),
                    "created_at": start_time,
                }
            )
            for record in records:
                cells = dict(zip((field.name for field in source.fields), record))
                rows.append(
                    {
                        **cells,
                        **file_key,
                        "row_id": 10**9 + len(rows),
                        "ingested_at": start_time + timedelta(seconds=file_index),
                    }
                )
        added_count = len(records) if outcome == "loaded" else 0
        stored_count = sum(
            row["dt"] == file_key["dt"] and row["file_hash"] == file_key["file_hash"]
            for row in rows
        )
        report.append(
            {
                "source_path": file["file_path"],
                **file_key,
                "outcome": outcome,
                "rows_added": added_count,
                "raw_rows": stored_count,
            }
        )
    return report


def parse_delimited_records(content):
    text = decode_text(content)
    delimiter = max(",\t;|", key=text[:4096].count)
    return delimiter, parse_csv_records(text, delimiter)


def parse_workbook_records(content):
    def extract_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    workbook = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name: minidom.parseString(workbook.read(name)) for name in workbook.namelist()
    }
    shared_strings = [
        extract_text(item, "t")
        for part in parts.values()
        for item in part.getElementsByTagName("si")
    ]
    rows = []
    for row in parts[
        min(name for name in parts if name.startswith("xl/worksheets/"))
    ].getElementsByTagName("row"):
        cells = {}
        for cell in row.getElementsByTagName("c"):
            value = extract_text(cell, "t") + extract_text(cell, "v")
            if cell.getAttribute("t") == "s":
                value = dict(
                    zip(map(str, range(len(shared_strings))), shared_strings)
                ).get(value, "")
            cells[re.sub(r"\d", "", cell.getAttribute("r"))] = value
        rows.append([cells.get("A", ""), cells.get("B", "")])
    return rows


def parse_contact_records(files):
    def normalize_cell(cell):
        value = cell.strip().strip('"').strip("'").strip()
        return value[:-2] if re.fullmatch(r"\d+\.0", value) else value

    for file in sorted(files, key=lambda file: file["file_path"].split("/")):
        path = file["file_path"]
        content = file["file_bytes"]
        rows = []
        if path.lower().endswith(".xlsx"):
            rows = parse_workbook_records(content)
        elif path.lower().endswith((".csv", ".txt", ".tsv")):
            _, rows = parse_delimited_records(content)
        for row_no, cells in enumerate(rows, start=1):
            user_id = None
            phone = None
            nickname = None
            outcome = "short"
            if len(cells) > 1:
                user_id = normalize_cell(cells[0])
                phone = normalize_cell(cells[1])
                nickname = [*cells, ""][2].strip()
                user_id = "" if user_id in ("-", "None", "null", "NULL") else user_id
                if row_no == 1 and re.search(
                    "id|mobile|phone|用户|手机号", f"{user_id} {phone}".lower()
                ):
                    outcome = "header"
                elif not user_id:
                    outcome = "no_id"
                else:
                    outcome = (
                        "bad_phone"
                        if phone in ("", "-", "--") or "*" in phone
                        else "valid"
                    )
            values = {
                "user_id": user_id,
                "mobile_number": phone,
                "nick_name": nickname,
                "outcome": outcome,
            }
            yield {"file_path": path, "row_no": row_no, **values}
