"""Reconcile a warehouse against its feed and backfill missing rows.

Quality checks only test the warehouse's internal consistency, so they pass on incomplete data. This audit compares
checksums per load date, which avoids a row-level shuffle, and then diffs only the mismatched load dates row by row.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit, when

from stakeline.functions.dates import is_in_dates, timestamp_literal
from stakeline.operators.joins import join_null_safe
from stakeline.plans.ingest import (
    FILE_KEY,
    Increment,
    append_increment,
    read_known_rows,
)
from stakeline.runtime import (
    Materializer,
    distinct_days,
    materialize,
    run_together,
    union_all,
)
from stakeline.sources.layouts import Source
from stakeline.sources.tables import LEDGER, LINEAGE_COLUMNS, TableFolder
from stakeline.sources.warehouse import Warehouse

# Row-level mismatch types, evaluated in order; the first matching condition applies.
MISMATCH_CONDITIONS = {
    "missing": "stored = 0",
    "withdrawn": "due = 0",
    "doubled": "stored > 1",
    "altered": "least_digest != greatest_digest",
}

_LOAD_DATE_KEY = ["source_name", "dt"]


class FeedMismatchError(RuntimeError):
    """Raised when the raw tables do not match the feed."""


@dataclass(frozen=True)
class FeedAudit:
    """Materialized results of reconciling a warehouse against its feed.

    ``totals`` holds ``due_rows, waiting_rows, stored_rows`` per source and load date. ``findings`` holds
    ``source_name, dt, row_id, finding`` for each mismatched row.
    """

    totals: DataFrame
    findings: DataFrame

    def report(self) -> DataFrame:
        """Return the totals with a row count per mismatch type and an ``agrees`` flag, true if all counts are zero."""
        counts = {
            f"{name}_rows": count_if(col("finding") == name)
            for name in MISMATCH_CONDITIONS
        }
        counts_df = self.findings.groupBy(*_LOAD_DATE_KEY).agg(
            *(count.alias(name) for name, count in counts.items())
        )
        joined_df = join_null_safe(self.totals, counts_df, _LOAD_DATE_KEY).fillna(
            0, list(counts)
        )
        return joined_df.selectExpr("*", f"{' + '.join(counts)} = 0 AS agrees")


def audit_feed(
    warehouse: Warehouse,
    feed: TableFolder,
    now: datetime,
    sources: Sequence[Source],
    days: Collection[date] | None = None,
    keep: Materializer = materialize,
) -> FeedAudit:
    """Reconcile rows ingested before ``now``, optionally limited to the load dates in ``days``.

    A row is ``missing`` if it is only in the feed, ``withdrawn`` if it is only in the warehouse, ``doubled`` if it is
    stored more than once and ``altered`` if any column value differs. Archived and quarantined rows count as stored.
    Exact duplicates within the feed are not reported.
    """

    def reconcile_source(source: Source) -> tuple[DataFrame, DataFrame]:
        read_digests = partial(
            _union_feed_and_stored_digests, warehouse, feed, source, now
        )
        totals_df = keep(_compute_checksums(read_digests(days)))
        mismatched_days = distinct_days(
            totals_df.filter("due_rows != stored_rows OR imbalance != 0"), "dt"
        )
        return totals_df.drop("imbalance"), keep(
            _findings(read_digests(mismatched_days))
        )

    totals, findings = zip(
        *run_together(
            warehouse.spark, [partial(reconcile_source, source) for source in sources]
        )
    )
    return FeedAudit(union_all(totals), union_all(findings))


def fetch_missing(
    warehouse: Warehouse, feed: TableFolder, audit: FeedAudit, sources: Sequence[Source]
) -> None:
    """Append the rows an audit reported missing, plus their files' ledger entries, for the next merge to process.

    Raw tables are append-only, so other mismatch types require manual investigation.
    """
    missing_rows = {}
    for source in sources:
        missing_df = audit.findings.filter(
            f"source_name = '{source.name}' AND finding = 'missing'"
        )
        if days := distinct_days(missing_df, "dt"):
            feed_df = feed.read(source.raw_table).filter(is_in_dates("dt", days))
            missing_rows[source] = feed_df.join(missing_df, "row_id", "left_semi")
    if missing_rows:
        files_df = union_all(
            df.withColumn("source_name", lit(source.name))
            for source, df in missing_rows.items()
        )
        entries_df = feed.read(LEDGER).join(
            files_df.select(*FILE_KEY).distinct(), FILE_KEY, "left_semi"
        )
        warehouse.commit(
            partial(append_increment, warehouse, Increment(missing_rows, entries_df))
        )


def _hash_row(source: Source) -> Column:
    """Hash a row's values and null flags. xxhash64 skips nulls, so a value could otherwise shift columns undetected."""
    columns = ["row_id", *(field.name for field in source.fields), *LINEAGE_COLUMNS]
    return expr(
        f"xxhash64({', '.join(f'{column}, isnull({column})' for column in columns)}) AS digest"
    )


def _union_feed_and_stored_digests(
    warehouse: Warehouse,
    feed: TableFolder,
    source: Source,
    now: datetime,
    days: Collection[date] | None,
) -> DataFrame:
    """Union the digests of feed rows and due warehouse rows, with ``side`` set to due, waiting or stored."""
    is_due = isnull("ingested_at") | (col("ingested_at") < timestamp_literal(now))
    columns = [lit(source.name).alias("source_name"), "dt", "row_id", _hash_row(source)]
    feed_df = feed.read(source.raw_table).select(
        *columns, when(is_due, "due").otherwise("waiting").alias("side")
    )
    stored_df = (
        read_known_rows(warehouse, source, days)
        .filter(is_due)
        .select(*columns, lit("stored").alias("side"))
    )
    combined_df = feed_df.unionByName(stored_df)
    return combined_df if days is None else combined_df.filter(is_in_dates("dt", days))


def _compute_checksums(sides: DataFrame) -> DataFrame:
    sign = "CASE side WHEN 'due' THEN 1 WHEN 'stored' THEN -1 ELSE 0 END"
    return sides.groupBy(*_LOAD_DATE_KEY).agg(
        *(
            count_if(col("side") == side).alias(f"{side}_rows")
            for side in ("due", "waiting", "stored")
        ),
        expr(f"sum({sign} * CAST(digest AS decimal(20, 0))) AS imbalance"),
    )


def _findings(sides: DataFrame) -> DataFrame:
    by_row_id = sides.filter("side != 'waiting'").groupBy(*_LOAD_DATE_KEY, "row_id")
    stats_df = by_row_id.agg(
        *(count_if(col("side") == side).alias(side) for side in ("due", "stored")),
        F.min("digest").alias("least_digest"),
        F.max("digest").alias("greatest_digest"),
    )
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in MISMATCH_CONDITIONS.items()
    )
    return stats_df.selectExpr(
        *_LOAD_DATE_KEY, "row_id", f"CASE {cases} END AS finding"
    ).filter("finding IS NOT NULL")
