"""Identify incoming CSV exports by their header and read their columns by position.

Input files are rows of ``(file_path, dt, task_variant, modified_at)`` with their ``file_bytes`` or their ``location``.
In both cases they are decoded and parsed one block of records at a time.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    posexplode,
)

from stakeline.functions.delimited import (
    file_name,
    parse_header,
    split_fields,
    split_records,
)
from stakeline.functions.expressions import array_sql, inline_sql, struct_sql
from stakeline.runtime import materialize
from stakeline.sources.blocks import list_blocks, text_blocks, with_header_records
from stakeline.sources.layouts import BET, SOURCES, Source

MANUAL_UPLOAD_VARIANT = "local_discovered"

ITEM_COLUMNS = (
    "source_path",
    "dt",
    "source_name",
    "task_variant",
    "original_filename",
    "filename",
    "archived_path",
    "file_hash",
    "row_count",
)

# SQL expression for the archive folder of a ``dt`` and ``source_name``.
ARCHIVE_FOLDER = "'raw_files/dt=' || string(dt) || '/' || source_name"

_IS_CSV = "endswith(file_path, '.csv')"


def _header_starts_with(headers: list[str]) -> str:
    return f"slice(header, 1, {len(headers)}) = {array_sql(map(repr, headers))}"


@cache
def _parse_header() -> Column:
    return parse_header(col("head"))


def _with_source_name(files: DataFrame) -> DataFrame:
    """Keep files whose ``head`` matches a source and add ``source_name``. Fetched bet exports may lack a date column."""
    layouts = [
        (source, False, _header_starts_with(source.headers)) for source in SOURCES
    ]
    layouts.append(
        (
            BET,
            True,
            f"startswith(task_variant, '{BET.name}') AND {_header_starts_with(BET.headers[1:])}",
        )
    )
    branches = " ".join(
        f"WHEN {condition} THEN array({struct_sql(source_name=repr(source.name), lacks_date=lacks_date)})"
        for source, lacks_date, condition in layouts
    )
    # Use a generator instead of a filter: predicate pushdown would re-parse the header once per layout.
    with_header = files.withColumn("header", _parse_header())
    return with_header.selectExpr(*files.columns, f"inline(CASE {branches} END)")


def _match_exports_by_header(files: DataFrame) -> DataFrame:
    """Return ``file_path, modified_at, source_name`` for UTF-8 CSV files that start with a source's header."""
    first_blocks = list_blocks(files.filter(_IS_CSV)).filter("records_before = 0")
    return _with_source_name(first_blocks).select(
        "file_path", "modified_at", "source_name"
    )


def _latest_paths(exports: DataFrame) -> DataFrame:
    age = "TIMESTAMP_NTZ '1970-01-01' - modified_at"
    by_source = exports.groupBy("source_name")
    # Small enough to broadcast: one row per source.
    return broadcast(
        by_source.agg(
            expr(f"min_by(file_path, struct({age}, file_path)) AS newest_path")
        )
    )


def discover_exports(files: DataFrame) -> DataFrame:
    """Return one row per CSV file and source matched by header or path, flagging each source's latest export."""
    candidates = (
        struct_sql(
            source_name=repr(source.name),
            header_match=f"source_name <=> '{source.name}'",
            hint_match=f"contains(lower(file_path), '{source.name}') OR contains(file_path, '{source.hint}')",
        )
        for source in SOURCES
    )
    exports = materialize(_match_exports_by_header(files))
    classified = (
        files.filter(_IS_CSV).select("file_path").join(exports, "file_path", "left")
    )
    matches = classified.selectExpr("file_path", inline_sql(candidates)).filter(
        "header_match OR hint_match"
    )
    return matches.join(_latest_paths(exports), "source_name", "left").selectExpr(
        "file_path",
        "source_name",
        "header_match",
        "hint_match",
        "file_path <=> newest_path AS is_newest",
    )


def get_latest_exports(files: DataFrame) -> DataFrame:
    """Return each source's most recently modified export, for landing folders where older exports accumulate."""
    latest_paths = _latest_paths(_match_exports_by_header(files))
    return files.join(latest_paths, expr("file_path = newest_path"), "left_semi")


def describe_exports(files: DataFrame) -> DataFrame:
    """Return files whose header matches a source, adding the manifest columns that require no further reads."""
    return _with_source_name(with_header_records(files.filter(_IS_CSV))).withColumns(
        {
            "source_path": col("file_path"),
            "task_variant": coalesce("task_variant", lit(MANUAL_UPLOAD_VARIANT)),
            "original_filename": file_name(col("file_path")),
            "archive_folder": expr(ARCHIVE_FOLDER),
        }
    )


@cache
def _split_cells_with_date() -> Column:
    date_prefix = expr(
        "IF(lacks_date, concat_ws('/', year(dt), month(dt), day(dt)) || ',', '')"
    )
    return split_fields(concat(date_prefix, "record"))


def parse_data_records(blocks: DataFrame) -> DataFrame:
    """Parse each block's ``text`` into one row per data record, with ``record_no`` and variable-length ``cells``."""
    records = blocks.select(
        "*", posexplode(split_records(col("text"))).alias("position", "record")
    ).drop("text")
    columns = {
        "record_no": expr("records_before + position"),
        "cells": _split_cells_with_date(),
    }
    return records.withColumns(columns).filter("record_no > 0")


def cell_expressions(source: Source) -> list[str]:
    """Return SQL to select a source's columns by position. Missing and empty cells are null; extras are ignored."""
    return [
        f"nullif(get(cells, {position}), '')" for position in range(len(source.fields))
    ]


def read_export_records(files: DataFrame) -> DataFrame:
    """Read the data records of all matching exports, padding or truncating ``cells`` to the source's column count."""
    widths = {source.name: len(source.fields) for source in SOURCES}
    width_sql = (
        "CASE source_name "
        + " ".join(f"WHEN '{name}' THEN {size}" for name, size in widths.items())
        + " END"
    )
    padded_sql = f"concat(cells, array_repeat('', {max(widths.values())}))"
    cells_sql = (
        f"transform(slice({padded_sql}, 1, {width_sql}), cell -> nullif(cell, ''))"
    )
    return parse_data_records(
        _with_source_name(text_blocks(files.filter(_IS_CSV)))
    ).selectExpr(
        "file_path",
        "record_no",
        "source_name",
        "dt",
        "file_hash",
        f"{cells_sql} AS cells",
    )
