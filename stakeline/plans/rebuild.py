"""Rebuild a warehouse's derived tables from its raw tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from stakeline.operators.facts import (
    build_current_facts,
    is_ranked_by_day,
    build_mergeable_users,
    build_mergeable_users_from_raw,
    with_own_login,
)
from stakeline.operators.labels import with_labels
from stakeline.operators.merge import upsert, with_outcome
from stakeline.operators.overview import (
    STATE_COLUMNS,
    build_overview_table,
    build_snapshot,
)
from stakeline.operators.profile import build_daily_profile
from stakeline.operators.thresholds import resolve_parameters, compute_threshold_changes
from stakeline.parameters import SHIPPED_PARAMETERS, SHIPPED_THRESHOLDS, Parameters
from stakeline.plans.mart import Mart, StoredMart, get_user_table
from stakeline.runtime import run_together
from stakeline.sources.layouts import ACTIVITY_SOURCES, BONUS, SOURCES, USER, Source
from stakeline.sources.tables import (
    FEATURES,
    LEDGER,
    OVERVIEW,
    PROFILE,
    SNAPSHOTS,
    STATE,
    THRESHOLDS,
)
from stakeline.sources.warehouse import Warehouse


def _inputs_metadata_key(source: Source) -> str:
    return f"inputs_of_{source.fact_table}"


def _current_input_fingerprints(warehouse: Warehouse, source: Source) -> dict[str, str]:
    input_tables = [source.raw_table, LEDGER] if source == BONUS else [source.raw_table]
    return {name: warehouse.mark(name) for name in input_tables}


def get_recorded_fingerprints(
    warehouse: Warehouse, source: Source
) -> dict[str, str] | None:
    """Return the input table fingerprints from the last update of a source's facts, or ``None`` if never built."""
    return warehouse.notes.get(_inputs_metadata_key(source))


def is_up_to_date(warehouse: Warehouse, source: Source) -> bool:
    return get_recorded_fingerprints(warehouse, source) == _current_input_fingerprints(
        warehouse, source
    )


def record_input_fingerprints(warehouse: Warehouse, source: Source) -> None:
    warehouse.notes[_inputs_metadata_key(source)] = _current_input_fingerprints(
        warehouse, source
    )


def rebuild_source(
    warehouse: Warehouse, source: Source, store_staged: bool = True
) -> None:
    """Rebuild a source's staged and fact tables. For bonus claims the two are identical, so only facts are stored."""
    with warehouse.transaction():
        staged = Mart(warehouse).staged(source)
        if store_staged and source != BONUS:
            staged = warehouse.replace(
                source.staged_table, staged, "dt", rebalance=False
            )
        if source == USER:
            raw = warehouse.read(USER.raw_table)
            users = (
                build_mergeable_users(with_own_login(staged))
                if store_staged
                else build_mergeable_users_from_raw(raw)
            )
            get_user_table(warehouse).replace(users, raw)
        else:
            facts = (
                build_current_facts(staged, source)
                if store_staged
                else Mart(warehouse).fact(source)
            )
            # A bonus export covers its load date, so claims need no rebalance before writing, like all staged rows.
            is_clustered_by_day = source == BONUS or is_ranked_by_day(staged, source)
            warehouse.replace(
                source.fact_table, facts, "biz_date", rebalance=not is_clustered_by_day
            )
        record_input_fingerprints(warehouse, source)


def rebuild_profile(warehouse: Warehouse) -> None:
    warehouse.replace(
        PROFILE,
        build_daily_profile(StoredMart(warehouse).facts(ACTIVITY_SOURCES)),
        "biz_date",
    )


def rebuild_mart(warehouse: Warehouse) -> None:
    """Rebuild all staged and fact tables and the daily profile.

    A rebuild may overlap several half-hourly merges, so on conflict it overwrites their results instead of retrying.
    Their rows remain in the raw tables and are picked up by the next merge.
    """
    derived_names = [
        name
        for source in SOURCES
        for name in (
            source.staged_table,
            source.fact_table,
            _inputs_metadata_key(source),
        )
    ]
    with warehouse.transaction(
        overruling=[*derived_names, get_user_table(warehouse).deltas, PROFILE]
    ):
        run_together(
            warehouse.spark,
            [partial(rebuild_source, warehouse, source) for source in SOURCES],
        )
        rebuild_profile(warehouse)


def write_snapshots(
    warehouse: Warehouse, overview: DataFrame, days: Collection[date]
) -> None:
    """Overwrite the snapshot partitions for ``days``, even with no rows. Other days keep their rows and load times."""
    warehouse.replace_days(SNAPSHOTS, build_snapshot(overview), "as_of_date", days)


def write_overview(warehouse: Warehouse, overview: DataFrame) -> None:
    """Overwrite the overview and the state table, which is a projection of it with no data files of its own."""
    with warehouse.transaction():
        warehouse.replace(OVERVIEW, overview)
        warehouse.project(STATE, OVERVIEW, STATE_COLUMNS)


def relabel(
    warehouse: Warehouse,
    as_of: date,
    parameters: Parameters = SHIPPED_PARAMETERS,
    snapshot: bool = True,
    features: DataFrame | None = None,
) -> None:
    """Rebuild features, state and overview, and optionally the day's snapshot, from the stored users and profile.

    All users are relabelled, since inactivity gaps grow even without new rows. Pass ``features`` to reuse the day's
    features if they were just computed from those tables.
    """
    with warehouse.transaction():
        features = warehouse.replace(
            FEATURES, features or StoredMart(warehouse, parameters).features([as_of])
        )
        overview = build_overview_table(with_labels(features, parameters))
        write_tasks = [partial(write_overview, warehouse, overview)]
        if snapshot:
            write_tasks.append(partial(write_snapshots, warehouse, overview, [as_of]))
        run_together(warehouse.spark, write_tasks)


def set_thresholds(
    warehouse: Warehouse,
    now: datetime,
    values: Mapping[str, float] = SHIPPED_THRESHOLDS,
) -> DataFrame:
    """Upsert label parameters and return the full threshold table with each row's ``outcome``."""
    existing = warehouse.read(THRESHOLDS)
    changes = compute_threshold_changes(existing, values, now)
    merged = warehouse.replace(THRESHOLDS, upsert(existing, changes, "threshold_key"))
    return with_outcome(merged, changes, "threshold_key")


def load_parameters(warehouse: Warehouse) -> Parameters:
    """Load parameters from the threshold table, falling back to the defaults if it does not exist yet."""
    return (
        resolve_parameters(warehouse.read(THRESHOLDS))
        if warehouse.has(THRESHOLDS)
        else SHIPPED_PARAMETERS
    )


def get_current_mart(warehouse: Warehouse) -> Mart:
    """Return a mart with the stored parameters, backed by the stored facts if up to date, else by the raw tables."""
    is_built = warehouse.has(PROFILE) and all(
        is_up_to_date(warehouse, source) for source in SOURCES
    )
    return (StoredMart if is_built else Mart)(warehouse, load_parameters(warehouse))
