"""Nightly job that loads a day's CSV exports, then builds, validates and publishes the overview."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stakeline.clock import Clock, business_now
from stakeline.functions.dates import date_literal
from stakeline.parameters import SHIPPED_THRESHOLDS, Parameters
from stakeline.plans.archiving import NoExportsError, archive_exports, read_manifests
from stakeline.plans.contacts import sync_missing_phones
from stakeline.plans.deliveries import get_delivery_status, require_sources
from stakeline.plans.incremental import fold_deltas, index_orders, update_mart
from stakeline.plans.ingest import load_items
from stakeline.plans.mart import StoredMart
from stakeline.plans.publish import (
    ALL_CHECKS,
    QualityCheckOptions,
    enforce_gates,
    write_version,
)
from stakeline.plans.rebuild import rebuild_mart, relabel, set_thresholds
from stakeline.plans.run_log import RunProgress, recorded_run
from stakeline.plans.summary import SUMMARY, summarise_history
from stakeline.reports.loads import load_summary
from stakeline.runtime import run_together, scratch
from stakeline.sources.exports import get_latest_exports
from stakeline.sources.layouts import (
    CORE_SOURCES,
    ORDER_SOURCES,
    SOURCES,
    Source,
    get_source_names,
)
from stakeline.sources.tables import OVERVIEW, PROFILE
from stakeline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyOptions:
    """Options for a nightly run.

    - ``sources`` limits what is archived, loaded and checked.
    - ``skip_download`` uses the day's existing manifest and disables the login freshness and status drift checks.
    - ``newest_only`` loads only the most recently modified file of each source.
    - ``incremental`` merges the new rows into the stored facts instead of rebuilding all history.
    - ``require_core_sources`` fails the run if a selected source other than bonus has no exports.
    - ``thresholds`` overrides the default label parameters by key, in this run and in the threshold table.
    """

    sources: tuple[Source, ...] = SOURCES
    skip_download: bool = False
    newest_only: bool = False
    no_publish: bool = False
    incremental: bool = False
    require_core_sources: bool = False
    sync_phones: bool = True
    publish_contacts: bool = False
    checks: QualityCheckOptions = ALL_CHECKS
    thresholds: Mapping[str, float] = field(default_factory=dict)

    def gates(self) -> QualityCheckOptions:
        checks = replace(self.checks, sources=self.sources)
        return (
            replace(checks, login_freshness=False, status_drift=False)
            if self.skip_download
            else checks
        )

    def describe(self) -> dict:
        flags = {
            name: value for name, value in vars(self).items() if isinstance(value, bool)
        }
        return {
            "sources": get_source_names(self.sources),
            "thresholds": dict(self.thresholds),
            **flags,
        }


def _prepare_delivery(
    warehouse: Warehouse,
    files: DataFrame | None,
    dt: date,
    options: DailyOptions,
    now: datetime,
    run: RunProgress,
) -> DataFrame:
    """Archive the day's files unless ``skip_download`` is set, and return the manifest items to load."""
    if not options.skip_download:
        delivery = files.filter(col("dt") == date_literal(dt))
        archive_exports(
            warehouse,
            get_latest_exports(delivery) if options.newest_only else delivery,
            now,
            options.sources,
        )
    items = read_manifests(warehouse, [dt]).filter(
        col("source_name").isin(get_source_names(options.sources))
    )
    run.details = get_delivery_status(items, options.sources)
    if not run.details["source_success"]:
        raise NoExportsError(
            f"the manifest of {dt} lists no export of {get_source_names(options.sources)}"
        )
    require_sources(run.details, CORE_SOURCES if options.require_core_sources else ())
    return items


def _record_run_summary(warehouse: Warehouse, dt: date, run: RunProgress) -> None:
    summary = load_summary(
        warehouse.read(OVERVIEW), StoredMart(warehouse).staged, dt
    ).first()
    run.message = " ".join(
        f"{name}={value}" for name, value in summary.asDict().items()
    )


def _prepare_refreshes(
    warehouse: Warehouse, today: date, parameters: Parameters
) -> None:
    """Refresh the order indexes and history summary so the first half-hourly run after a rebuild avoids a full scan."""
    index_tasks = [partial(index_orders, warehouse, source) for source in ORDER_SOURCES]
    run_together(
        warehouse.spark,
        [*index_tasks, partial(summarise_history, warehouse, today, parameters)],
    )


def run_nightly_steps(
    warehouse: Warehouse,
    target: Warehouse | None,
    load: Callable[[], object],
    dt: date,
    now: datetime,
    options: DailyOptions,
    run: RunProgress,
) -> None:
    """Call ``load`` to append to the raw tables, run the remaining nightly steps, and publish if ``target`` is set."""
    thresholds = SHIPPED_THRESHOLDS | dict(options.thresholds)
    parameters = Parameters.from_thresholds(thresholds)
    run.commit(
        warehouse,
        load=load,
        thresholds=partial(set_thresholds, warehouse, now, thresholds),
    )
    # Commit the rebuild separately so that a conflict between another step and a refresh cannot force it to retry.
    rebuild = (
        update_mart if options.incremental and warehouse.has(PROFILE) else rebuild_mart
    )
    run.commit(warehouse, rebuild=partial(rebuild, warehouse))
    run.commit(
        warehouse,
        fold_deltas=partial(fold_deltas, warehouse) if rebuild is update_mart else None,
    )
    prepare_refreshes = partial(
        _prepare_refreshes, warehouse, dt + timedelta(days=1), parameters
    )
    run.commit(
        warehouse,
        label=partial(relabel, warehouse, dt, parameters),
        sync_phones=(
            partial(sync_missing_phones, warehouse, dt, now)
            if options.sync_phones
            else None
        ),
        prepare_refreshes=prepare_refreshes if warehouse.has(SUMMARY) else None,
    )
    # From here on, reads are pinned to the version this job just wrote, regardless of concurrent commits.
    audit_tasks = [
        run.step("summarise")(partial(_record_run_summary, warehouse, dt, run))
    ]
    if target is not None:
        audit_tasks.append(
            run.step("check")(partial(enforce_gates, warehouse, dt, options.gates()))
        )
    run_together(warehouse.spark, audit_tasks)
    if target is not None:
        with run.step("publish"):
            write_version(
                warehouse, target, warehouse.read(OVERVIEW), options.publish_contacts
            )


def run_daily(
    warehouse: Warehouse,
    target: Warehouse | None,
    files: DataFrame | None,
    dt: date,
    options: DailyOptions = DailyOptions(),
    clock: Clock = business_now,
) -> DataFrame:
    """Load the ``files`` for ``dt``, label every user as of that day and publish to ``target``.

    Returns the published overview, or the stored one if publishing is disabled. Each stage commits separately and is
    idempotent, so an interrupted job can be rerun. A failure, such as a day with no exports, is logged with its step
    and re-raised.
    """
    target = None if options.no_publish else target
    now = clock()
    with recorded_run(
        warehouse, [dt], "daily", options.describe(), clock
    ) as run, scratch(warehouse.spark) as keep:
        with run.step("archive"):
            items = _prepare_delivery(warehouse, files, dt, options, now, run)
        run_nightly_steps(
            warehouse,
            target,
            partial(load_items, warehouse, items, now, keep),
            dt,
            now,
            options,
            run,
        )
        overview = (target or warehouse).read(OVERVIEW)
    log.info("nightly run done: %s", run.message)
    return overview
