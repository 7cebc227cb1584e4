"""Upserts into keyed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when


def outcome(key_exists: Column) -> Column:
    """Build the ``outcome`` column of a change set: ``updated`` for existing keys, otherwise ``inserted``."""
    return when(key_exists, "updated").otherwise("inserted").alias("outcome")


def upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert ``changes`` into ``target`` by ``key``. The target is not shuffled if the change set is small."""
    return target.join(changes, key, "left_anti").unionByName(
        changes.select(*target.columns)
    )


def with_outcome(merged: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Add an ``outcome`` column marking each merged row as ``inserted``, ``updated`` or ``kept`` (unchanged)."""
    return merged.join(changes.select(key, "outcome"), key, "left").fillna(
        {"outcome": "kept"}
    )
