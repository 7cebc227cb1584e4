"""Read the first two columns of ``.xlsx`` workbooks. Spark has no ZIP reader, so each task unzips its own files."""

from __future__ import annotations

import io
import re
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

IS_WORKBOOK = "endswith(lower(file_path), '.xlsx')"

_ROW_SCHEMA = pa.schema(
    {
        "file_path": "string",
        "row_no": "int64",
        "cell_a": "string",
        "cell_b": "string",
        "problem": "string",
    }
)
_SHEET_PATTERN = re.compile(r"xl/worksheets/[^/]*\.xml")
_SHARED_STRINGS = "xl/sharedStrings.xml"
# Exceptions raised for files that are truncated, corrupt, encrypted or not workbooks.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_ROWS_PER_BATCH = 8192

# Pickle this module by value so that the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _iter_elements(
    workbook: zipfile.ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements with the given tag from an XML member, clearing each after use to free memory."""
    with workbook.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _join_text_runs(string: ElementTree.Element | None) -> str:
    runs = (
        [] if string is None else string.findall("{*}t") + string.findall("{*}r/{*}t")
    )
    return "".join(run.text or "" for run in runs)


def _cell_text(cell: ElementTree.Element | None, shared_strings: list[str]) -> str:
    if cell is None:
        return ""
    if cell.get("t") == "inlineStr":
        return _join_text_runs(cell.find("{*}is"))
    raw_value = cell.findtext("{*}v") or ""
    if cell.get("t") != "s":
        return raw_value
    return (
        shared_strings[int(raw_value)]
        if raw_value.strip().isdecimal() and int(raw_value) < len(shared_strings)
        else ""
    )


def _read_sheet_rows(content: bytes) -> Iterator[dict]:
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        members = workbook.namelist()
        sheets = [member for member in members if _SHEET_PATTERN.fullmatch(member)]
        if not sheets:
            raise LookupError("the workbook has no sheet")
        shared_strings = (
            list(map(_join_text_runs, _iter_elements(workbook, _SHARED_STRINGS, "si")))
            if _SHARED_STRINGS in members
            else []
        )
        for row_no, row in enumerate(
            _iter_elements(workbook, min(sheets), "row"), start=1
        ):
            cells = {cell.get("r", "").rstrip("0123456789"): cell for cell in row}
            yield {
                "row_no": row_no,
                **{
                    f"cell_{column.lower()}": _cell_text(
                        cells.get(column), shared_strings
                    )
                    for column in "AB"
                },
            }


def _to_record_batches(path: str, rows: Iterable[dict]) -> list[pa.RecordBatch]:
    rows_with_path = ({"file_path": path, **row} for row in rows)
    return [
        pa.RecordBatch.from_pylist(list(chunk), _ROW_SCHEMA)
        for chunk in batched(rows_with_path, _ROWS_PER_BATCH)
    ]


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Parse workbooks, buffering each sheet in Arrow to avoid partial output. A sheet has at most about 1M rows."""
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["file_bytes"]):
            try:
                sheet_batches = _to_record_batches(
                    path, _read_sheet_rows(content.as_py())
                )
            except _CORRUPT_WORKBOOK_ERRORS as error:
                sheet_batches = _to_record_batches(
                    path, [{"problem": f"{type(error).__name__}: {error}"}]
                )
            yield from sheet_batches


def read_workbooks(files_df: DataFrame) -> DataFrame:
    """Read columns A and B of each workbook's first sheet as ``(file_path, row_no, cell_a, cell_b, problem)``.

    Cells contain their raw text, or an empty string if missing. An unreadable workbook produces a single row with no
    cell data and the error in ``problem``.
    """
    return (
        files_df.where(IS_WORKBOOK)
        .select("file_path", "file_bytes")
        .mapInArrow(_parse_workbook_batches, from_arrow_schema(_ROW_SCHEMA))
    )
