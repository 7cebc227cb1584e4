"""Copy export files into the archive, and read them back by byte range.

Spark cannot write raw files with custom names, so tasks use Arrow file systems. Each file is hashed, counted,
indexed and copied in a single pass; its blocks can then be read in parallel by any number of tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, inline, lit

from stakeline.sources.blocks import (
    BLOCK_SCHEMA,
    resolve_file_system,
    map_files,
    open_input_file,
    read_blocks,
    scan_file,
)

_ARCHIVED_FILE_SCHEMA = pa.schema(
    {
        "filename": pa.string(),
        "archived_path": pa.string(),
        "file_hash": pa.string(),
        "file_size": pa.int64(),
        "row_count": pa.int64(),
        "blocks": pa.list_(pa.struct(BLOCK_SCHEMA)),
    }
)

# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _archive_file(root: str, files: pa.RecordBatch, row: int) -> Iterator[dict]:
    (file_system, base), folder = (
        resolve_file_system(root),
        files["archive_folder"][row].as_py(),
    )
    # The final name depends on the hash, so write to a hidden temp file first. Concurrent attempts write the same bytes.
    temp_path = f"{base}/{folder}/.{uuid4().hex}"
    file_system.create_dir(f"{base}/{folder}")
    try:
        with open_input_file(files, row) as file, file_system.open_output_stream(
            temp_path, compression=None
        ) as output:
            scan = scan_file(file, copy=output.write)
        if not scan:
            return
        filename = f"{files['original_filename'][row].as_py().removesuffix('.csv')}_{scan.file_hash[:8]}.csv"
        archived_path = f"{folder}/{filename}"
        if (
            file_system.get_file_info(f"{base}/{archived_path}").type
            == FileType.NotFound
        ):
            file_system.move(temp_path, f"{base}/{archived_path}")
    finally:
        if file_system.get_file_info(temp_path).type != FileType.NotFound:
            file_system.delete_file(temp_path)
    yield scan._asdict() | {
        "filename": filename,
        "archived_path": archived_path,
        "row_count": scan.records - 1,
    }


def store_files(exports: DataFrame, root: str) -> DataFrame:
    """Archive and return the UTF-8 exports, adding ``filename, archived_path, file_hash, file_size, row_count, blocks``.

    Evaluating the result copies each file to its ``archive_folder`` under ``root``, unless it is already there. The
    copy is named after ``original_filename`` with a short hash suffix.
    """
    return map_files(
        exports,
        partial(_archive_file, root),
        _ARCHIVED_FILE_SCHEMA,
        without=["file_bytes", "location", "archive_folder"],
    )


def read_archived_blocks(items: DataFrame, root: str, num_tasks: int) -> DataFrame:
    """Read each archived block's ``text`` and ``records_before`` in ``num_tasks`` tasks, regardless of file count."""
    with_location = items.withColumn(
        "location", concat(lit(f"{root}/"), "archived_path")
    )
    return read_blocks(
        with_location.select("*", inline("blocks")).drop("blocks"), num_tasks
    )
