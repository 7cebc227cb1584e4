"""Read delimited files of any size on the executors, in record-aligned blocks.

Fields may contain newlines, so finding record boundaries requires a sequential scan. That scan hashes the file,
validates its encoding and indexes each block's byte range and the number of preceding records. Any task can then read
any block. Spark splits the blocks into records and fields.

Spark's built-in reader loads a whole file into one value, so tasks use Arrow file systems. Each input file is a row
with its ``file_bytes`` or its ``location``.
"""

from __future__ import annotations

import re
import sys
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from stakeline.functions.delimited import QUOTED_SPAN_PATTERN

BLOCK_BYTES = 4 * 2**20
SNIFFED_CHARS = 4096

_HEAD_BYTES = 2**14

BLOCK_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "length": pa.int64(),
        "records_before": pa.int64(),
        "digest": pa.string(),
    }
)
_FILE_SCHEMA = pa.schema(
    {
        "file_hash": pa.string(),
        "file_size": pa.int64(),
        "delimiter": pa.string(),
        "head": pa.string(),
    }
)
_FILE_BLOCK_SCHEMA = pa.unify_schemas([_FILE_SCHEMA, BLOCK_SCHEMA])
_HEADER_SCHEMA = pa.schema({"head": pa.string()})
_TEXT_SCHEMA = pa.schema({"text": pa.string()})

FileMapper = Callable[[pa.RecordBatch, int], Iterable[dict]]

# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileScan(NamedTuple):
    """Result of scanning a file. ``head`` is its first record, and ``blocks`` follow ``BLOCK_SCHEMA``."""

    file_hash: str
    file_size: int
    delimiter: str
    head: str | None
    records: int
    blocks: list[dict]


def resolve_file_system(location: str) -> tuple[FileSystem, str]:
    scheme, _, path = location.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def open_input_file(files: pa.RecordBatch, row: int) -> pa.NativeFile:
    if "file_bytes" in files.schema.names:
        return pa.BufferReader(files["file_bytes"][row].as_buffer() or b"")
    file_system, path = resolve_file_system(files["location"][row].as_py())
    return file_system.open_input_file(path)


def scan_file(
    file: pa.NativeFile,
    delimiters: str = ",",
    copy: Callable[[bytes], object] | None = None,
) -> FileScan | None:
    """Scan a file in one pass, streaming its bytes to ``copy`` if given. Return ``None`` if it is not UTF-8.

    The delimiter is inferred as the most frequent of ``delimiters`` at the file's start; ties go to the first listed.
    """
    sample = file.read(len(BOM_UTF8) + 4 * SNIFFED_CHARS)
    delimiter = max(
        delimiters, key=sample.decode("utf-8-sig", "ignore")[:SNIFFED_CHARS].count
    )
    bom = _skip_bom(file)
    hasher = sha256(bom)
    size = len(bom)
    header = None
    num_records = 0
    blocks = []
    if copy:
        copy(bom)
    for content, record_ends in _split_into_blocks(file, delimiter, BLOCK_BYTES):
        try:
            content.decode()
        except UnicodeDecodeError:
            return None
        if copy:
            copy(content)
        if len(record_ends):
            header = header or content[: record_ends[0]].decode()
            blocks.append(
                dict(
                    zip(
                        BLOCK_SCHEMA.names,
                        (size, len(content), num_records, sha256(content).hexdigest()),
                    )
                )
            )
        hasher.update(content)
        size = size + len(content)
        num_records = num_records + len(record_ends)
    return FileScan(hasher.hexdigest(), size, delimiter, header, num_records, blocks)


def _skip_bom(file: pa.NativeFile) -> bytes:
    """Seek to the start of the file's text and return the skipped byte-order mark, if any."""
    file.seek(0)
    bom = BOM_UTF8 if file.read(len(BOM_UTF8)) == BOM_UTF8 else b""
    file.seek(len(bom))
    return bom


def _split_into_blocks(
    file: pa.NativeFile, delimiter: str, block_bytes: int
) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield the rest of the file in blocks that end on a line boundary, each with its record end offsets."""
    quoted_re = re.compile(QUOTED_SPAN_PATTERN.replace("§", delimiter).encode())
    remainder = b""
    size = file.size()
    # A record larger than a block is rescanned only each time the buffer doubles.
    while chunk := file.read(max(block_bytes, len(remainder))):
        data = remainder + chunk
        byte_values = np.frombuffer(data, np.uint8)
        quote_bounds = np.fromiter(
            chain.from_iterable(map(re.Match.span, quoted_re.finditer(data))), np.int64
        )
        newlines = np.flatnonzero(byte_values == ord("\n"))
        newlines = newlines[np.searchsorted(quote_bounds, newlines, "right") % 2 == 0]
        record_ends = (
            newlines[
                np.diff(newlines, prepend=-1) - 1
                > (byte_values[newlines - 1] == ord("\r"))
            ]
            + 1
        )
        block_end = int(newlines[-1]) + 1 if len(newlines) else 0
        if file.tell() >= size and block_end < len(data):
            record_ends = np.append(record_ends, len(data))
            block_end = len(data)
        if block_end:
            yield data[:block_end], record_ends
        remainder = data[block_end:]


def _append_result_columns(
    files: pa.RecordBatch, results: Iterable[tuple[int, dict]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Append results to ``files`` by row index, yielding batches with at most about one block of ``text``."""

    def build_batch() -> pa.RecordBatch:
        columns = (
            files.take(row_indices).columns
            + pa.RecordBatch.from_pylist(values, schema).columns
        )
        return pa.record_batch(columns, files.schema.names + schema.names)

    row_indices, values, size = [], [], 0
    for row, result in results:
        row_indices.append(row)
        values.append(result)
        if (size := size + len(result.get("text", ""))) >= BLOCK_BYTES:
            yield build_batch()
            row_indices, values, size = [], [], 0
    if row_indices:
        yield build_batch()


def map_files(
    files: DataFrame, mapper: FileMapper, schema: pa.Schema, without: Iterable[str] = ()
) -> DataFrame:
    """Return one row per dictionary that ``mapper(files, row)`` yields, with the file's columns not in ``without``."""
    passthrough_schema = StructType(
        [field for field in files.schema if field.name not in without]
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = (
                (row, result)
                for row in range(len(batch))
                for result in mapper(batch, row)
            )
            yield from _append_result_columns(
                batch.select(passthrough_schema.names), results, schema
            )

    return files.mapInArrow(
        map_batches, StructType([*passthrough_schema, *from_arrow_schema(schema)])
    )


def _read_header(files: pa.RecordBatch, row: int) -> Iterator[dict]:
    with open_input_file(files, row) as file:
        _skip_bom(file)
        first_records = (
            block[: ends[0]]
            for block, ends in _split_into_blocks(file, ",", _HEAD_BYTES)
            if len(ends)
        )
        yield {"head": next(first_records, b"").decode(errors="replace")}


def _scan_blocks(
    delimiters: str, with_text: bool, files: pa.RecordBatch, row: int
) -> Iterator[dict]:
    with open_input_file(files, row) as file:
        if not (scan := scan_file(file, delimiters)):
            yield {}
            return
        for block in scan.blocks:
            text = (
                {"text": file.read_at(block["length"], block["start"])}
                if with_text
                else {}
            )
            yield scan._asdict() | block | text


def _read_block_text(blocks: pa.RecordBatch, row: int) -> Iterator[dict]:
    (block,) = (
        blocks.select(["location", "file_size", *BLOCK_SCHEMA.names])
        .slice(row, 1)
        .to_pylist()
    )
    if block["digest"] is None:
        yield {}
        return
    with open_input_file(blocks, row) as file:
        content = (
            file.read_at(block["length"], block["start"])
            if file.size() == block["file_size"]
            else b""
        )
    if sha256(content).hexdigest() != block["digest"]:
        raise ValueError(
            f"{block['location']} has changed: it is not the file that its manifest describes"
        )
    yield {"text": content}


def drop_inline_bytes(files: DataFrame) -> DataFrame:
    """Drop ``file_bytes`` when a ``location`` column is available, so Spark never loads whole files."""
    return files.drop("file_bytes") if "location" in files.columns else files


def with_header_records(files: DataFrame) -> DataFrame:
    """Add each file's first comma-separated record as ``head``, reading only the start of the file."""
    return map_files(drop_inline_bytes(files), _read_header, _HEADER_SCHEMA)


def list_blocks(files: DataFrame, delimiters: str = ",") -> DataFrame:
    """Return one row per block, with ``BLOCK_SCHEMA`` fields and the file's ``file_hash, file_size, delimiter, head``.

    A file that is not UTF-8 produces one row with nulls in these columns.
    """
    return map_files(
        drop_inline_bytes(files),
        partial(_scan_blocks, delimiters, False),
        _FILE_BLOCK_SCHEMA,
        without=["file_bytes"],
    )


def read_blocks(blocks: DataFrame, num_tasks: int) -> DataFrame:
    """Repartition blocks across ``num_tasks`` and read their ``text`` from ``location``. Fail if a file has changed."""
    return map_files(blocks.repartition(num_tasks), _read_block_text, _TEXT_SCHEMA)


def text_blocks(files: DataFrame, delimiters: str = ",") -> DataFrame:
    """Return :func:`list_blocks` with each block's ``text``. Files passed as inline bytes are not repartitioned."""
    if "location" in files.columns:
        return read_blocks(
            list_blocks(files, delimiters),
            files.sparkSession.sparkContext.defaultParallelism,
        )
    schema = pa.unify_schemas([_FILE_BLOCK_SCHEMA, _TEXT_SCHEMA])
    return map_files(
        files, partial(_scan_blocks, delimiters, True), schema, without=["file_bytes"]
    )
