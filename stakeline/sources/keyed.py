"""Merge-on-read tables with one row per key, supporting small lookups and upserts without a full scan or rewrite.

Rows are hash-bucketed and sorted by key. Upserts are appended to a table of deltas, which readers merge with the base
buckets. Periodic compaction applies the deltas by rewriting only the affected buckets.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    lit,
    pmod,
    substring,
    xxhash64,
)

from stakeline.operators.merge import upsert
from stakeline.operators.ranking import get_top_n_per_group
from stakeline.runtime import Materializer, estimated_bytes, materialize
from stakeline.sources.warehouse import Warehouse

BUCKET_BYTES = 64 * 2**20
MAX_BUCKETS = 4096
# Two days of half-hourly changes, so a refresh only triggers compaction in a warehouse without a nightly job.
MAX_DELTAS = 96

# The partition column name encodes the bucket count, e.g. ``bucket_of_16``, so the file layout is self-describing.
_BUCKET_COLUMN_PREFIX = "bucket_of_"
_MAX_RANGES = 64
_MAX_PREFIX = 40


def _in_ranges(key: Column, ranges: Sequence[Sequence[str]]) -> Column:
    """Test whether a key is in any of the sorted, disjoint ranges, using binary search to limit per-row comparisons."""
    if not ranges:
        return lit(False)
    in_bounds = key.between(ranges[0][0], ranges[-1][1])
    mid = len(ranges) // 2
    return (
        in_bounds & (_in_ranges(key, ranges[:mid]) | _in_ranges(key, ranges[mid:]))
        if mid
        else in_bounds
    )


@dataclass(frozen=True)
class KeyedTable:
    """The base table ``name`` and its deltas. ``key`` must be a non-null string column."""

    warehouse: Warehouse
    name: str
    key: str

    @property
    def deltas(self) -> str:
        return f"{self.name}_deltas"

    def read(self) -> DataFrame:
        return self._overlaid(None)

    def find(self, keys: DataFrame) -> DataFrame:
        """Look up the rows for a materialized DataFrame of keys, listing only the matching buckets.

        Keys with a common prefix form a range, and the ranges are pushed down to the scan. A batch of thousands of new
        IDs and a few late corrections therefore reads only the end of each bucket and one page per correction.
        """
        by_prefix = keys.groupBy(substring(self.key, 1, self._telling_prefix(keys)))
        # At most MAX_BUCKETS bucket IDs are collected per range.
        ranges = by_prefix.agg(
            collect_set(self._bucket()), F.min(self.key), F.max(self.key)
        ).collect()
        range_filter = _in_ranges(
            col(self.key), sorted(bounds for _, _, *bounds in ranges)
        )
        candidates = self._overlaid(
            {bucket for _, buckets, *_ in ranges for bucket in buckets}
        ).filter(range_filter)
        return candidates.join(keys, self.key, "left_semi").select(*candidates.columns)

    def rewritten_since(
        self, previous: KeyedTable, keep: Materializer = materialize
    ) -> tuple[DataFrame, DataFrame]:
        """Return the old and current rows for all keys that may have changed since a previous version of this table.

        Unless the table was compacted or replaced in between, only the keys in the newer deltas are included.
        """
        old_warehouse = previous.warehouse
        new_warehouse = self.warehouse
        if not old_warehouse.has(self.name):
            return self.read().filter("false"), self.read()
        if old_warehouse.mark(self.name) != new_warehouse.mark(self.name):
            return previous.read(), self.read()
        if old_warehouse.mark(self.deltas) == new_warehouse.mark(self.deltas):
            return previous.read().filter("false"), self.read().filter("false")
        if (
            new_deltas := new_warehouse.appended_since(
                self.deltas, old_warehouse.mark(self.deltas)
            )
        ) is None:
            return previous.read(), self.read()
        keys = keep(new_deltas.select(self.key))
        return previous.find(keys), self.find(keys)

    def put(self, rows: DataFrame) -> None:
        """Upsert rows by appending them as a delta, compacting once there are more than ``MAX_DELTAS``."""
        delta_count = self.warehouse.folder_count(self.deltas)
        version_columns = [
            f"{self.warehouse.version}L AS delta_version",
            f"{delta_count} AS delta_no",
        ]
        with self.warehouse.transaction():
            self.warehouse.append(self.deltas, rows.selectExpr("*", *version_columns))
            if delta_count >= MAX_DELTAS:
                self.fold()

    def replace(self, rows: DataFrame, about_as_large_as: DataFrame) -> None:
        """Overwrite the table with ``rows``, deriving the bucket count from a stored table of similar size."""
        num_buckets = min(
            max(math.ceil(estimated_bytes(about_as_large_as) / BUCKET_BYTES), 1),
            MAX_BUCKETS,
        )
        column = f"{_BUCKET_COLUMN_PREFIX}{num_buckets}"
        with self.warehouse.transaction():
            self.warehouse.replace(
                self.name, self._arranged(rows, column), column, rebalance=False
            )
            self.warehouse.drop(self.deltas)

    def fold(self) -> None:
        """Compact the deltas into the base table, rewriting only the affected buckets."""
        if self.warehouse.has(self.deltas):
            (buckets,) = (
                self.warehouse.read(self.deltas)
                .agg(collect_set(self._bucket()))
                .first()
            )
            column = self.warehouse.day_column(self.name)
            compacted = self._arranged(self._overlaid(buckets), column)
            with self.warehouse.transaction():
                self.warehouse.replace_days(
                    self.name, compacted, column, buckets, rebalance=False
                )
                self.warehouse.drop(self.deltas)

    def _telling_prefix(self, keys: DataFrame) -> int:
        """Return the longest prefix length that gives at most about ``_MAX_RANGES`` distinct key prefixes."""
        by_length = keys.select(
            col(self.key).alias("key"),
            expr(f"explode(sequence(1, {_MAX_PREFIX})) AS length"),
        )
        counts = (
            by_length.groupBy("length")
            .agg(expr("approx_count_distinct(left(key, length))"))
            .collect()
        )
        return max(
            (length for length, num_prefixes in counts if num_prefixes <= _MAX_RANGES),
            default=0,
        )

    def _overlaid(self, buckets: Collection[int] | None) -> DataFrame:
        base = self.warehouse.read(self.name, buckets).drop(
            self.warehouse.day_column(self.name)
        )
        if not self.warehouse.has(self.deltas):
            return base
        latest = get_top_n_per_group(
            self.warehouse.read(self.deltas),
            [self.key],
            [desc("delta_version"), desc("delta_no")],
        )
        return upsert(base, latest, self.key).select(*base.columns)

    def _bucket(self, column: str | None = None) -> Column:
        num_buckets = int(
            (column or self.warehouse.day_column(self.name)).removeprefix(
                _BUCKET_COLUMN_PREFIX
            )
        )
        return pmod(xxhash64(self.key), num_buckets).cast("int")

    def _arranged(self, rows: DataFrame, column: str) -> DataFrame:
        bucketed = rows.withColumn(column, self._bucket(column))
        return bucketed.hint("rebalance", column).sortWithinPartitions(column, self.key)
