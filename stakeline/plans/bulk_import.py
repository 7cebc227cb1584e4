"""Load each folder of arbitrary CSV files into a typed table, for exploring an unfamiliar dataset."""

from __future__ import annotations

import hashlib
import logging
import re
from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, size, split, substr

from stakeline.runtime import literal_table, run_together
from stakeline.sources.loose_csv import align_by_name, infer_columns
from stakeline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REPORT_SCHEMA = """folder_name string, column_name string, inferred_type string,
             filled_rows bigint, table_rows bigint, table_columns int"""


def table_name(folder: str) -> str:
    """Return the warehouse table name for a folder, hashing folder names that are not path-safe."""
    return "bulk_" + (
        folder
        if re.fullmatch(r"[\w-]{1,60}", folder)
        else hashlib.sha256(folder.encode()).hexdigest()
    )


def bulk_import(warehouse: Warehouse, files: DataFrame, prefix: str = "") -> DataFrame:
    """Overwrite one table per folder directly under ``prefix`` and return a profile of every column written."""
    segments = split(substr("file_path", lit(len(prefix) + 1)), "/")
    path = col("file_path")
    csv_files = files.filter(
        path.startswith(prefix) & path.endswith(".csv") & (size(segments) == 2)
    )

    # Only the schemas are collected: one row per folder and column.
    schemas: dict[str, dict[str, str]] = defaultdict(dict)
    columns = infer_columns(
        csv_files.withColumn("folder_name", get(segments, 0)), "folder_name"
    ).collect()
    for column in sorted(
        columns, key=lambda column: (column.position, column.column_name)
    ):
        schemas[column.folder_name][column.column_name] = column.inferred_type
    if not schemas:
        log.warning("no folder holds a readable .csv file directly")

    def load_folder(folder: str, schema: dict[str, str]) -> list[tuple]:
        folder_files = csv_files.filter(path.startswith(f"{prefix}{folder}/"))
        table_df = warehouse.replace(
            table_name(folder), align_by_name(folder_files, schema)
        )
        renamed_df = table_df.toDF(
            *(f"column_{position}" for position in range(len(schema)))
        )
        row_count, *non_null_counts = renamed_df.agg(
            F.count("*"), *map(F.count, renamed_df.columns)
        ).first()
        return [
            (folder, name, schema[name], count, row_count, len(schema))
            for name, count in zip(schema, non_null_counts)
        ]

    with warehouse.transaction():
        reports = run_together(
            warehouse.spark,
            [
                partial(load_folder, folder, schema)
                for folder, schema in schemas.items()
            ],
        )
    return literal_table(
        warehouse.spark, [row for report in reports for row in report], _REPORT_SCHEMA
    )
