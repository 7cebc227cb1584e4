"""Read CSV files with unknown, varying schemas, aligning columns by name and inferring types from all values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_repeat,
    col,
    explode,
    expr,
    lit,
    posexplode,
    size,
    transform,
    when,
    zip_with,
)

from stakeline.functions.delimited import parse_header, split_fields, split_records
from stakeline.sources.blocks import text_blocks

# Candidate types from narrowest to widest, each with a pattern for the values it can store losslessly. Values with
# leading zeros or more digits than a double preserves keep the column a string, since they are IDs, not quantities.
_TYPE_PATTERNS = {
    "bigint": r"-?(?:0|[1-9]\d{0,17})",
    "double": r"-?(?![\d.]{16})(?:0|[1-9]\d*)(?:\.\d+)?",
    "date": r"[1-9]\d{3}-\d\d-\d\d",
    "timestamp_ntz": r"[1-9]\d{3}-\d\d-\d\d \d\d:\d\d:\d\d",
}

# Per-column bitmask: one bit for each excluded type, plus one that is set if the column has any non-empty value.
_EXCLUDED_TYPE_FLAGS = {name: 1 << index for index, name in enumerate(_TYPE_PATTERNS)}
_HAS_VALUE_FLAG = 1 << len(_TYPE_PATTERNS)


def _read_blocks_with_header(files_df: DataFrame) -> DataFrame:
    return text_blocks(files_df).withColumn("header", parse_header(col("head")))


def _data_records() -> Column:
    """Return a block's records, excluding the file's header row."""
    return F.filter(
        split_records(col("text")),
        lambda _, position: col("records_before") + position > 0,
    )


def _update_type_flags(flags: Column, cell: Column) -> Column:
    """Update a column's type flags with one cell, skipping types that are already excluded."""
    updated_flags = lit(_HAS_VALUE_FLAG)
    for type_name, pattern in _TYPE_PATTERNS.items():
        is_candidate = (
            flags.bitwiseAND(_EXCLUDED_TYPE_FLAGS[type_name]) == 0
        ) & cell.rlike(rf"^{pattern}\z")
        updated_flags += when(
            is_candidate & cell.try_cast(type_name).isNotNull(), 0
        ).otherwise(_EXCLUDED_TYPE_FLAGS[type_name])
    return when(cell == "", flags).otherwise(updated_flags)


def infer_columns(files_df: DataFrame, table_key: str) -> DataFrame:
    """Return ``(table_key, column_name, position, inferred_type)`` with the narrowest type that fits every value.

    Type flags are pre-aggregated per block and column, so only the flags are merged across blocks.
    """

    def accumulate_flags(flags: Column, cells: Column) -> Column:
        return when(
            size(cells) == size(flags), zip_with(flags, cells, _update_type_flags)
        ).otherwise(flags)

    rows = transform(_data_records(), lambda record: split_fields(record))
    block_flags = aggregate(
        rows, array_repeat(lit(0), size("header")), accumulate_flags
    )
    flags_df = _read_blocks_with_header(files_df).select(
        table_key, "header", posexplode(block_flags).alias("position", "flags")
    )
    when_clauses = " ".join(
        f"WHEN bit_or(flags) & {_HAS_VALUE_FLAG | bit} = {_HAS_VALUE_FLAG} THEN '{name}'"
        for name, bit in _EXCLUDED_TYPE_FLAGS.items()
    )
    return (
        flags_df.withColumn("column_name", expr("header[position]"))
        .filter("array_position(header, column_name) = position + 1")
        .groupBy(table_key, "column_name")
        .agg(
            F.min("position").alias("position"),
            expr(f"CASE {when_clauses} ELSE 'string' END AS inferred_type"),
        )
    )


def align_by_name(files_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Combine the files' data records into one typed DataFrame, with nulls for missing columns and empty cells.

    Column names that are empty or case-insensitive duplicates get a suffix so that Parquet accepts them.
    """
    columns, used_names = [], {""}
    for index, (name, data_type) in enumerate(column_types.items()):
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(
            expr(f"CAST(nullif(get(cells, layout[{index}]), '') AS {data_type})").alias(
                name
            )
        )
    header_positions = transform(
        lit(list(column_types)),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    blocks_df = _read_blocks_with_header(files_df).select(
        header_positions.alias("layout"), size("header").alias("width"), "*"
    )
    records_df = blocks_df.select(
        "layout", "width", explode(_data_records()).alias("record")
    )
    # Drop records with the wrong field count using explode; a filter would make Spark split each record twice.
    valid_cells_expr = (
        "explode(CASE WHEN size(split) = width THEN array(split) END) AS cells"
    )
    return (
        records_df.withColumn("split", split_fields(col("record")))
        .selectExpr("layout", valid_cells_expr)
        .select(*columns)
    )
