"""Ranking, running total and median operators that stay distributed under data skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, spark_partition_id, struct

from stakeline.runtime import Materializer, materialize

MEDIAN_BLOCK_SIZE = 4096


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    count: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``count`` rows of each group, with the row number in ``rank_col`` if given.

    Spark also applies the limit before the shuffle, so each task emits at most ``count`` rows for a hot key.
    """
    row_number_col = rank_col or "_position"
    ranked = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_rows = ranked.filter(f"{row_number_col} <= {count}")
    return top_rows if rank_col else top_rows.drop(row_number_col)


def get_top_n(
    df: DataFrame, order_by: Sequence[Column], count: int, rank_col: str
) -> DataFrame:
    """Return the top ``count`` rows overall, ranked from 1. Only each partition's top rows are shuffled."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    sum_exprs: Mapping[str, str],
    keep: Materializer = materialize,
) -> DataFrame:
    """Add global running totals of SQL expressions. ``order_by`` must be unique; summing ``1`` gives a row number.

    Rows are range-partitioned, and each partition's running totals are offset by the total of the preceding partitions.
    Range boundaries are sampled, so the partitioned rows are materialized to keep them stable across task retries.
    """
    partitioned = keep(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_totals = partitioned.groupBy("_range").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items())
    )
    offsets = partition_totals.selectExpr(
        "_range",
        *(
            f"sum({name}) OVER (ORDER BY _range) - {name} AS _before_{name}"
            for name in sum_exprs
        ),
    )
    window_sql = f"OVER (PARTITION BY _range ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    # Safe to broadcast: there is only one offset row per shuffle partition.
    return partitioned.join(broadcast(offsets), "_range").selectExpr(
        *df.columns,
        *(
            f"_before_{name} + sum({expr}) {window_sql} AS {name}"
            for name, expr in sum_exprs.items()
        ),
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of an integer column per group, ignoring nulls.

    For an even count, the two middle values are averaged. Value counts are summed per block of adjacent values, and
    only the one or two blocks containing the median are sorted, so no task has to hold all of a group's values.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(struct(*keys).alias("grp"), col(value_col).alias("val"))
        .agg(F.count("*").alias("n"))
        .withColumn("block", F.expr(f"floor(val / {MEDIAN_BLOCK_SIZE})"))
    )
    median_blocks = (
        value_counts.groupBy("grp", "block")
        .agg(F.sum("n").alias("in_block"))
        .selectExpr(
            "*",
            "sum(in_block) OVER (PARTITION BY grp ORDER BY block) - in_block AS before",
            "(sum(in_block) OVER (PARTITION BY grp) + 1) DIV 2 AS low",
            "sum(in_block) OVER (PARTITION BY grp) DIV 2 + 1 AS high",
        )
        .filter("before < high AND before + in_block >= low")
    )
    median_sql = "(min(val) FILTER (WHERE reached >= low) + min(val) FILTER (WHERE reached >= high)) / 2"
    return (
        value_counts.join(median_blocks, ["grp", "block"])
        .withColumn(
            "reached",
            F.expr("before + sum(n) OVER (PARTITION BY grp, block ORDER BY val)"),
        )
        .groupBy("grp")
        .agg(F.expr(median_sql).alias(output_col))
        .select("grp.*", output_col)
    )
