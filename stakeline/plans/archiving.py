"""Store every delivered export in a content-addressed archive, and list each load date's files in a manifest."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, from_json, inline, lit, substr
from pyspark.sql.types import StructType

from stakeline.operators.export_windows import with_export_window
from stakeline.runtime import Materializer, distinct_days, literal_table, scratch
from stakeline.sources.archive import store_files
from stakeline.sources.exports import describe_exports
from stakeline.sources.layouts import SOURCES, Source, get_source_names
from stakeline.sources.warehouse import Warehouse

MANIFESTS = "manifests"

_ITEM_SCHEMA = """source_path string, dt date, source_name string, task_variant string, original_filename string,
    filename string, archived_path string, file_hash string, row_count bigint, file_size bigint, lacks_date boolean,
    window_start timestamp_ntz, window_end timestamp_ntz,
    blocks array<struct<start: bigint, length: bigint, records_before: bigint, digest: string>>"""


class NoExportsError(RuntimeError):
    """Raised when a delivery contains no loadable files."""


def archive_files(
    warehouse: Warehouse,
    files: DataFrame,
    keep: Materializer,
    sources: Sequence[Source] = SOURCES,
) -> DataFrame:
    """Copy the exports among ``files`` to ``raw_files/dt=<date>/<source>/`` and return their manifest items."""
    items = describe_exports(files).filter(
        col("source_name").isin(get_source_names(sources))
    )
    return keep(
        with_export_window(store_files(items, warehouse.root)).select(
            *StructType.fromDDL(_ITEM_SCHEMA).names
        )
    )


def _build_manifest_lines(items: DataFrame, now: datetime) -> DataFrame:
    """Build the ordered lines of each load date's manifest: a header, one line per item, and a footer."""
    window_clause = "OVER (PARTITION BY dt ORDER BY source_path)"
    header_expr = f"""printf('{{"dt":"%s","generated_at":"{now.isoformat()}","items":[', string(dt))"""
    numbered_items = items.selectExpr(
        "dt",
        "to_json(struct(*)) AS item",
        f"row_number() {window_clause} AS item_no",
        f"lead(true) {window_clause} IS NULL AS is_last",
    )
    line_expr = f"concat(IF(item_no = 1, {header_expr} || '\\n ', ','), item, IF(is_last, '\\n]}}', ''))"
    lines = numbered_items.selectExpr(
        f"{line_expr} AS value", "dt AS load_date", "item_no"
    )
    return lines.sortWithinPartitions("load_date", "item_no").drop("item_no")


def archive_exports(
    warehouse: Warehouse,
    files: DataFrame,
    now: datetime,
    sources: Sequence[Source] = SOURCES,
) -> list[date]:
    """Archive a delivery, overwrite the JSON manifest for each of its load dates, and return those dates.

    A manifest is a single document, ``{dt, generated_at, items}``, with one item per line. This lets it be written and
    read line by line, so no value ever holds more than one item.
    """
    with scratch(warehouse.spark) as keep:
        items = archive_files(warehouse, files, keep, sources)
        if not (days := sorted(distinct_days(items, "dt"))):
            raise NoExportsError(
                f"no file has the header of any of {get_source_names(sources)}"
            )
        # A task with more dates than open file writers would re-sort its lines by date only.
        lines = _build_manifest_lines(items.repartition(len(days), "dt"), now)
        warehouse.replace_documents(MANIFESTS, lines, "load_date", "manifest.json")
    return days


def read_manifests(
    warehouse: Warehouse, days: Sequence[date] | None = None
) -> DataFrame:
    """Read manifest items for the given load dates, or all. Missing manifests are skipped; malformed items raise."""
    if not warehouse.has(MANIFESTS):
        return literal_table(warehouse.spark, [], _ITEM_SCHEMA)
    item_lines = warehouse.read(MANIFESTS, days).filter("left(value, 1) IN (' ', ',')")
    item = from_json(substr("value", lit(2)), _ITEM_SCHEMA, {"mode": "FAILFAST"})
    return item_lines.select(inline(array(item)))
