"""Archive old raw rows that no current fact depends on to monthly cold storage partitions, and restore them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import bit_xor, col, count, desc, trunc, xxhash64

from stakeline.functions.dates import date_literal
from stakeline.operators.id_sets import intersect_ids, split_by_ids
from stakeline.operators.ranking import get_top_n_per_group
from stakeline.plans.incremental import update_facts
from stakeline.plans.ingest import append_delivery
from stakeline.plans.mart import Mart
from stakeline.plans.rebuild import (
    get_recorded_fingerprints,
    is_up_to_date,
    record_input_fingerprints,
)
from stakeline.runtime import (
    Materializer,
    distinct_days,
    run_together,
    scratch,
    union_all,
)
from stakeline.sources.layouts import SOURCES, USER, Source
from stakeline.sources.warehouse import Warehouse

_MONTH_COLUMN = "month"


class FactsChangedError(RuntimeError):
    """Raised when archiving would change the derived facts. No rows are moved."""


def _compute_fact_digests(warehouse: Warehouse, source: Source) -> DataFrame:
    return Mart(warehouse).fact(source).select("row_id", xxhash64("*").alias("digest"))


def _compute_checksum(digests: DataFrame) -> Row:
    return digests.agg(count("*"), bit_xor("digest")).first()


def _newest_logins(warehouse: Warehouse) -> DataFrame:
    """Return the row that supplies each user fact's login time, which may not be the user's current version."""
    logins = Mart(warehouse).staged(USER).filter("last_login_time IS NOT NULL")
    return get_top_n_per_group(
        logins,
        ["user_id"],
        [desc(name) for name in ("last_login_time", "ingested_at", "row_id")],
    )


def _archive_source(
    warehouse: Warehouse, source: Source, cutoff: date, keep: Materializer
) -> None:
    fact_digests = keep(_compute_fact_digests(warehouse, source))
    referenced_ids = fact_digests.select("row_id")
    if source == USER:
        referenced_ids = referenced_ids.union(
            _newest_logins(warehouse).select("row_id")
        )
    old_rows = warehouse.read(source.raw_table).filter(col("dt") < date_literal(cutoff))
    # Materialize the ids so Spark knows their size and can broadcast them if they fit, avoiding a shuffle of the old rows.
    retained_ids = keep(intersect_ids(referenced_ids, old_rows))
    _, unreferenced_rows = split_by_ids(old_rows, retained_ids)
    if not (days := distinct_days(unreferenced_rows, "dt")):
        return

    def remove_archived_rows(name: str) -> None:
        live_rows, _ = split_by_ids(warehouse.read(name, days), retained_ids)
        warehouse.replace_days(name, live_rows, "dt", days)

    was_up_to_date = is_up_to_date(warehouse, source)
    cold_rows = unreferenced_rows.withColumn(_MONTH_COLUMN, trunc("dt", "month"))
    writes = [
        partial(remove_archived_rows, name)
        for name in (source.raw_table, source.staged_table)
        if warehouse.has(name)
    ]
    run_together(
        warehouse.spark,
        [
            *writes,
            partial(
                warehouse.append,
                source.cold_table,
                cold_rows,
                _MONTH_COLUMN,
                rebalance=True,
            ),
        ],
    )
    if _compute_checksum(_compute_fact_digests(warehouse, source)) != _compute_checksum(
        fact_digests
    ):
        raise FactsChangedError(f"archiving would change {source.fact_table}")
    if was_up_to_date:
        record_input_fingerprints(warehouse, source)


def archive_raw_history(
    warehouse: Warehouse, cutoff: date, sources: Sequence[Source] = SOURCES
) -> None:
    """Move rows with a load date before ``cutoff`` that no fact depends on to ``cold_raw_<source>``, with all columns.

    The facts are recomputed from the remaining rows and must be unchanged; all sources are then committed atomically.
    Stored facts are updated first and stay marked as up to date, so the next merge does not scan history. Attached files
    are never modified. Reports on superseded versions, such as attribute history, see only live rows afterwards.
    """
    warehouse.commit(
        lambda: update_facts(
            warehouse,
            [
                source
                for source in sources
                if get_recorded_fingerprints(warehouse, source)
            ],
        )
    )
    with scratch(warehouse.spark) as keep:
        archive_tasks = [
            partial(_archive_source, warehouse, source, cutoff, keep)
            for source in sources
        ]
        warehouse.commit(partial(run_together, warehouse.spark, archive_tasks))


def restore_month(
    warehouse: Warehouse, month: date, sources: Sequence[Source] = SOURCES
) -> None:
    """Move a month's archived rows back to the raw tables without creating duplicates. ``month`` can be any day in it."""
    months = [month.replace(day=1)]

    def restore_source(source: Source) -> None:
        if months[0] in warehouse.day_folders(source.cold_table):
            cold_rows = warehouse.read(source.cold_table, months)
            warehouse.replace_days(
                source.cold_table, cold_rows.limit(0), _MONTH_COLUMN, months
            )
            append_delivery(warehouse, source, cold_rows.drop(_MONTH_COLUMN))

    warehouse.commit(
        partial(
            run_together,
            warehouse.spark,
            [partial(restore_source, source) for source in sources],
        )
    )


def get_row_tiers(
    warehouse: Warehouse, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Return ``source_name, row_id, dt`` and the storage ``tier`` (``live`` or ``archive``) for every raw row."""
    return union_all(
        warehouse.read(name).selectExpr(
            f"'{source.name}' AS source_name", "row_id", "dt", f"'{tier}' AS tier"
        )
        for source in sources
        for tier, name in (("live", source.raw_table), ("archive", source.cold_table))
        if tier == "live" or warehouse.has(name)
    )
