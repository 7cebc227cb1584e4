"""Incrementally merge new raw rows into the facts and profile, rewriting only the affected business date partitions.

Rows always land in the raw tables first, and each fact table tracks how much of its raw table has been processed.
Merges are idempotent and order-independent, so the result matches a full rebuild, and a rebuild loses no data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stakeline.functions.dates import is_in_dates
from stakeline.operators.facts import (
    OWN_LOGIN,
    merge_order_versions,
    build_current_facts,
    build_facts_from_raw,
    filter_keyed_versions,
    is_ranked_by_day,
    build_mergeable_users,
    with_own_login,
)
from stakeline.operators.profile import (
    get_totals_from_profile,
    combine_daily_totals,
    compute_daily_totals,
)
from stakeline.operators.staging import stage, stage_bonus
from stakeline.plans.ingest import Increment, append_increment
from stakeline.plans.mart import get_user_table
from stakeline.plans.rebuild import (
    get_recorded_fingerprints,
    is_up_to_date,
    record_input_fingerprints,
    rebuild_profile,
    rebuild_source,
)
from stakeline.plans.summary import (
    SETTLED_SUMMARY,
    SUMMARY,
    repairing_summaries,
    summary_table,
)
from stakeline.runtime import distinct_days, run_together, scratch
from stakeline.sources.keyed import KeyedTable
from stakeline.sources.layouts import (
    ACTIVITY_SOURCES,
    BET,
    BONUS,
    ORDER_SOURCES,
    SOURCES,
    USER,
    Source,
)
from stakeline.sources.tables import LEDGER, PROFILE
from stakeline.sources.warehouse import Warehouse

AffectedDays = set[date | None]


def _merge_users(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Upsert users, looking up and writing only those with a new version."""
    user_table = get_user_table(warehouse)
    with scratch(warehouse.spark) as materializer:
        incoming_df = materializer(
            build_mergeable_users(with_own_login(stage(raw_df, USER)))
        )
        user_table.put(
            build_mergeable_users(incoming_df.unionByName(user_table.find(incoming_df)))
        )


def _merge_bets(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Upsert bets. The business date is part of the key, so all versions of a bet are in the same partition."""
    incoming_df = filter_keyed_versions(stage(raw_df, BET), BET)
    days = distinct_days(incoming_df, "biz_date")
    versions_df = warehouse.read(BET.fact_table, days).unionByName(incoming_df)
    rebalance = not is_ranked_by_day(versions_df, BET)
    warehouse.replace_days(
        BET.fact_table,
        build_current_facts(versions_df, BET),
        "biz_date",
        days,
        rebalance,
    )


def _get_order_index(warehouse: Warehouse, source: Source) -> KeyedTable:
    return KeyedTable(warehouse, f"day_of_{source.fact_table}", source.record_id)


def index_orders(warehouse: Warehouse, source: Source) -> KeyedTable:
    """Return the index from order id to business date. Merges maintain it; any other fact write triggers a rebuild."""
    index = _get_order_index(warehouse, source)
    if warehouse.notes.get(index.name) != warehouse.mark(source.fact_table):
        order_dates_df = warehouse.read(source.fact_table).select(index.key, "biz_date")
        with warehouse.transaction():
            index.replace(order_dates_df, about_as_large_as=order_dates_df)
            warehouse.notes[index.name] = warehouse.mark(source.fact_table)
    return index


def _merge_orders(warehouse: Warehouse, source: Source, raw_df: DataFrame) -> None:
    """Upsert orders. An update can change the business date, so look up the old one in the matching index buckets."""
    fact_table = source.fact_table
    index = index_orders(warehouse, source)
    with scratch(warehouse.spark) as materializer:
        # Materialize the incoming versions so Spark knows their size and can broadcast them if they are small.
        incoming_df = materializer(build_facts_from_raw(raw_df, source))
        days = distinct_days(
            incoming_df.select(index.key, "biz_date").union(index.find(incoming_df)),
            "biz_date",
        )
        latest_df, unchanged_df = merge_order_versions(
            warehouse.read(fact_table, days), incoming_df, source
        )
        writes = [
            partial(
                warehouse.replace_days,
                fact_table,
                latest_df.unionByName(unchanged_df),
                "biz_date",
                days,
            ),
            partial(index.put, latest_df.select(index.key, "biz_date")),
        ]
        run_together(warehouse.spark, writes)
    warehouse.notes[index.name] = warehouse.mark(fact_table)


def fold_deltas(warehouse: Warehouse) -> None:
    """Compact the deltas written by merges into the user table, order indexes and summary tables."""
    tables = [
        get_user_table(warehouse),
        *(_get_order_index(warehouse, source) for source in ORDER_SOURCES),
        *(summary_table(warehouse, summary) for summary in (SUMMARY, SETTLED_SUMMARY)),
    ]
    with warehouse.transaction():
        run_together(warehouse.spark, [table.fold for table in tables])


def _merge_bonus(
    warehouse: Warehouse, raw_df: DataFrame, ledger_entries_df: DataFrame
) -> None:
    """Recompute bonus claims for load dates with new rows or ledger entries, removing claims from superseded files."""
    bonus_entries_df = ledger_entries_df.filter(col("source_name") == BONUS.name)
    if load_dates := distinct_days(
        raw_df.select("dt").union(bonus_entries_df.select("dt")), "dt"
    ):
        candidates_df = warehouse.read(BONUS.raw_table, load_dates)
        days = distinct_days(stage(candidates_df, BONUS), "biz_date")
        unaffected_df = warehouse.read(BONUS.fact_table, days).filter(
            ~is_in_dates("dt", load_dates)
        )
        claims_df = stage_bonus(
            candidates_df, warehouse.read(LEDGER).filter(is_in_dates("dt", load_dates))
        )
        warehouse.replace_days(
            BONUS.fact_table, claims_df.unionByName(unaffected_df), "biz_date", days
        )


def _merge(
    warehouse: Warehouse, source: Source, new_rows: Mapping[str, DataFrame]
) -> None:
    raw_df = new_rows[source.raw_table]
    if source == USER:
        _merge_users(warehouse, raw_df)
    elif source == BET:
        _merge_bets(warehouse, raw_df)
    elif source == BONUS:
        _merge_bonus(warehouse, raw_df, new_rows[LEDGER])
    else:
        _merge_orders(warehouse, source, raw_df)
    if warehouse.has(source.staged_table):
        warehouse.append(source.staged_table, stage(raw_df, source), "dt")
    record_input_fingerprints(warehouse, source)


def _is_mergeable(warehouse: Warehouse, source: Source) -> bool:
    """Return False for user facts stored without ``OWN_LOGIN``, which cannot be ranked and need a one-time rebuild."""
    return (
        source != USER or OWN_LOGIN in warehouse.read(USER.fact_table, days=[]).columns
    )


def _update_source(warehouse: Warehouse, source: Source) -> AffectedDays:
    """Merge rows appended to a source's base tables. Rebuild on the first run or after any non-append change."""
    if is_up_to_date(warehouse, source):
        return set()
    partition_fingerprints = warehouse.day_marks(source.fact_table)
    input_fingerprints = get_recorded_fingerprints(warehouse, source) or {}
    new_rows = {
        name: warehouse.appended_since(name, fingerprint)
        for name, fingerprint in input_fingerprints.items()
    }
    if (
        new_rows
        and all(df is not None for df in new_rows.values())
        and _is_mergeable(warehouse, source)
    ):
        _merge(warehouse, source, new_rows)
    else:
        rebuild_source(
            warehouse, source, store_staged=warehouse.has(source.staged_table)
        )
        if source in ORDER_SOURCES:
            index_orders(warehouse, source)
    return warehouse.days_changed_since(source.fact_table, partition_fingerprints)


def refresh_profile(
    warehouse: Warehouse, affected_days: Mapping[Source, AffectedDays]
) -> None:
    """Overwrite the affected profile partitions and update the summaries for the affected users.

    On days where only other sources changed, a source's totals are reused from the profile. For example, correcting
    old deposits does not require rescanning the bets for those days.
    """
    if days := set().union(*affected_days.values()):
        # The null-date row is all zeros and cannot be attributed to a source, so it is never reused.
        reusable = {
            source: days - affected_days.get(source, set()) - {None}
            for source in ACTIVITY_SOURCES
        }
        totals = [
            compute_daily_totals(
                warehouse.read(source.fact_table, days - reusable[source]), source
            )
            for source in reusable
        ]
        if any(reusable.values()):
            totals.append(
                get_totals_from_profile(
                    warehouse.read(PROFILE, set().union(*reusable.values())), reusable
                )
            )
        with repairing_summaries(warehouse, days):
            warehouse.replace_days(
                PROFILE, combine_daily_totals(totals), "biz_date", days
            )


def update_facts(warehouse: Warehouse, sources: Sequence[Source]) -> None:
    """Update the facts for ``sources``, and the profile if it exists, from the raw tables.

    Both are committed atomically, so an interruption leaves them unchanged. Sources with no new data are not read.
    """
    with warehouse.transaction():
        updates = [partial(_update_source, warehouse, source) for source in sources]
        affected_days = dict(zip(sources, run_together(warehouse.spark, updates)))
        if warehouse.has(PROFILE):
            refresh_profile(warehouse, affected_days)


def update_mart(warehouse: Warehouse) -> None:
    """Update all fact tables and the profile from the raw tables, building any that are missing."""
    with warehouse.transaction():
        update_facts(warehouse, SOURCES)
        if not warehouse.has(PROFILE):
            rebuild_profile(warehouse)


def apply_increment(warehouse: Warehouse, increment: Increment) -> None:
    """Append an increment and update the facts and profile in a single transaction."""
    with warehouse.transaction():
        append_increment(warehouse, increment)
        update_mart(warehouse)
