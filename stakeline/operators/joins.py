"""Join helpers for null keys and skewed keys, which plain ``DataFrame.join`` does not handle well."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_set, explode, expr, pmod, xxhash64

from stakeline.runtime import fits_broadcast

NUM_SALT_BUCKETS = 1024


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    no_larger_than: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with unique join keys, handling key skew in ``rows``.

    A small table is broadcast. Otherwise the rows are salted and each table row is replicated only for the salts that
    occur with its key, which spreads a hot key across tasks with minimal replication. Salting scans ``rows`` twice.
    ``no_larger_than`` is a materialized table used as an upper bound on the size of a ``table`` not yet computed.
    """
    if fits_broadcast(no_larger_than or table):
        return rows.join(broadcast(table), list(keys), how)
    salted = rows.withColumn("_salt", pmod(xxhash64(*rows.columns), NUM_SALT_BUCKETS))
    salts_by_key = salted.groupBy(*keys).agg(collect_set("_salt").alias("_salt"))
    replicated = table.join(salts_by_key, list(keys)).withColumn(
        "_salt", explode("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` using null-safe equality, so null keys match each other."""
    renamed = right.withColumnsRenamed({key: f"_{key}" for key in keys})
    join_condition = expr(" AND ".join(f"{key} <=> _{key}" for key in keys))
    return left.join(renamed, join_condition, "left").drop(*(f"_{key}" for key in keys))
