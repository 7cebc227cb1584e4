"""Read manually created phone lists from delimited text files and Excel workbooks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, posexplode_outer, when

from stakeline.functions.delimited import split_fields, split_records
from stakeline.sources.blocks import text_blocks
from stakeline.sources.workbooks import IS_WORKBOOK, read_workbooks

log = logging.getLogger(__name__)

DELIMITERS = ",\t;|"
IS_TEXT_LIST = "right(lower(file_path), 4) IN ('.csv', '.txt', '.tsv')"


def filter_supported_lists(files: DataFrame) -> DataFrame:
    return files.filter(f"{IS_TEXT_LIST} OR {IS_WORKBOOK}")


def _read_text_records(files: DataFrame) -> DataFrame:
    """Parse text lists into records. A file that cannot be decoded produces one row with a ``problem``."""
    delimiter = col("delimiter")
    records = text_blocks(files.filter(IS_TEXT_LIST), DELIMITERS).select(
        *("file_path", "records_before", delimiter),
        posexplode_outer(split_records(col("text"), delimiter)).alias(
            "position", "record"
        ),
    )
    return records.select(
        "file_path",
        expr("records_before + position + 1 AS row_no"),
        delimiter.alias("cell_delimiter"),
        split_fields(col("record"), delimiter).alias("cells"),
        when(isnull("record"), "not UTF-8").alias("problem"),
    )


def read_delimited(files: DataFrame) -> DataFrame:
    """Read text lists as ``(file_path, row_no, cell_delimiter, cells)``, inferring the delimiter from the content."""
    return filter_readable(_read_text_records(files))


def read_lists(files: DataFrame) -> DataFrame:
    """Read all lists as ``(file_path, row_no, cells, problem)``. An unreadable file yields only a ``problem`` row."""
    sheets = read_workbooks(files).selectExpr(
        "file_path", "row_no", "array(cell_a, cell_b) AS cells", "problem"
    )
    return _read_text_records(files).drop("cell_delimiter").unionByName(sheets)


def filter_readable(records: DataFrame) -> DataFrame:
    """Drop the error rows of unreadable files."""
    return records.filter("problem IS NULL").drop("problem")


def log_unreadable_files(records: DataFrame) -> None:
    """Log the path of each unreadable file. This triggers a scan, so ``records`` should be materialized."""
    for path, problem in (
        records.filter("problem IS NOT NULL")
        .select("file_path", "problem")
        .toLocalIterator()
    ):
        log.warning("unreadable phone list %s: %s", path, problem)
