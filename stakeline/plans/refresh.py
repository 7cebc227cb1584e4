"""Half-hourly refresh job: ingest new data, label all users as of today, and publish every other hour."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from stakeline.clock import make_offset_clock
from stakeline.operators.export_windows import get_slice_variants
from stakeline.plans.contacts import sync_missing_phones
from stakeline.plans.deliveries import (
    MissingSourcesError,
    get_delivery_status,
    require_sources,
)
from stakeline.plans.incremental import update_mart
from stakeline.plans.publish import (
    QualityCheckOptions,
    PublicationBlockedError,
    enforce_gates,
    write_version,
)
from stakeline.plans.rebuild import set_thresholds, load_parameters
from stakeline.plans.run_log import recorded_run
from stakeline.plans.summary import relabel_from_summary
from stakeline.sources.layouts import SOURCES, USER, Source, get_source_names
from stakeline.sources.tables import OVERVIEW, PHONE_DIRECTORY
from stakeline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True, kw_only=True)
class RefreshOptions:
    """Options for a refresh run.

    - ``sources`` limits which sources are ingested and checked.
    - ``core_sources`` fail the run if they deliver no data. Any data received is stored for the next full run to merge.
    - ``thresholds`` returns label parameters to upsert. It is called on every run, so it can read a user-edited file.
    - ``as_of`` overrides the label date, which defaults to the current date.
    """

    sources: tuple[Source, ...] = SOURCES
    core_sources: tuple[Source, ...] = ()
    thresholds: Callable[[], Mapping[str, float]] | None = None
    force_publish: bool = False
    sync_phones: bool = True
    as_of: date | None = None


def run_refresh(
    warehouse: Warehouse,
    target: Warehouse | None,
    load: Callable[[], DataFrame] | None,
    now: datetime,
    options: RefreshOptions = RefreshOptions(),
) -> None:
    """Run one refresh and record it in the run log. If ``load`` is ``None``, refresh without ingesting new data.

    ``load`` appends new data to the raw tables and returns its manifest items or ledger entries, whose window, sources
    and variants are recorded with the run. A missing core source or a failed quality gate marks the run as failed
    without raising: readers keep the previous version, and later slices may resolve the problem.
    """
    as_of = options.as_of or now.date()
    should_publish = target is not None and (options.force_publish or now.hour % 2 == 0)
    should_sync_phones = (
        options.sync_phones
        and USER in options.sources
        and warehouse.has(PHONE_DIRECTORY)
    )
    config = {
        "sources": get_source_names(options.sources),
        "core_sources": get_source_names(options.core_sources),
        "publish": should_publish,
        "sync_phones": should_sync_phones,
    }

    def load_sources() -> None:
        run.details = get_delivery_status(
            load() if load else None,
            options.sources,
            get_slice_variants(options.sources),
        )

    try:
        with recorded_run(
            warehouse, [as_of], "realtime", config, make_offset_clock(now)
        ) as run:
            update_thresholds = (
                (lambda: set_thresholds(warehouse, now, options.thresholds()))
                if options.thresholds
                else None
            )
            run.commit(warehouse, load=load_sources, thresholds=update_thresholds)
            with run.step("coverage"):
                require_sources(run.details, options.core_sources)
            run.commit(
                warehouse,
                merge=lambda: update_mart(warehouse),
                sync_phones=(
                    (lambda: sync_missing_phones(warehouse, as_of, now, "realtime"))
                    if should_sync_phones
                    else None
                ),
            )
            run.commit(
                warehouse,
                label=lambda: relabel_from_summary(
                    warehouse, as_of, load_parameters(warehouse)
                ),
            )
            if should_publish:
                with run.step("check"):
                    check_options = QualityCheckOptions(
                        options.sources, login_freshness=False, status_drift=False
                    )
                    enforce_gates(warehouse, as_of, check_options)
                with run.step("publish"):
                    write_version(warehouse, target, warehouse.read(OVERVIEW))
    except (MissingSourcesError, PublicationBlockedError) as error:
        log.error("not published: %s", error)
