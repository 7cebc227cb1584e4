"""Single entry point for the scheduled jobs of a warehouse that ingests from external raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from functools import partial

from stakeline.clock import make_offset_clock
from stakeline.parameters import SHIPPED_THRESHOLDS
from stakeline.plans.corrections import republish
from stakeline.plans.daily import DailyOptions, run_nightly_steps
from stakeline.plans.deliveries import get_delivery_status
from stakeline.plans.feed import take_arrivals
from stakeline.plans.rebuild import set_thresholds
from stakeline.plans.refresh import RefreshOptions, run_refresh
from stakeline.plans.run_log import RunProgress, recorded_run
from stakeline.sources.layouts import SOURCES, Source, get_source_names
from stakeline.sources.tables import TableFolder
from stakeline.sources.warehouse import Warehouse

MODES = ("realtime", "daily", "replay")


def as_of_date(mode: str, now: datetime) -> date:
    return now.date() if mode == "realtime" else now.date() - timedelta(days=1)


def run_scheduled(
    warehouse: Warehouse,
    target: Warehouse,
    feed: TableFolder,
    mode: str,
    now: datetime,
    sources: tuple[Source, ...] = SOURCES,
    force_publish: bool = False,
    thresholds: Mapping[str, float] = SHIPPED_THRESHOLDS,
    core_sources: tuple[Source, ...] = (),
) -> None:
    """Ingest ``feed`` data from before ``now``, then run and log one job, even if there is no new data.

    ``realtime`` labels as of today and publishes in even hours or when forced, unless one of the ``core_sources``
    delivered no data. ``daily`` rebuilds and labels as of yesterday, and ``replay`` relabels yesterday without a
    snapshot or a phone sync; both either publish or raise :class:`PublicationBlockedError`. Runs may overlap or be
    repeated.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode}; choose from {MODES}")
    as_of = as_of_date(mode, now)
    ingest_feed = partial(take_arrivals, warehouse, feed, now, sources)

    def load_sources(run: RunProgress) -> None:
        run.details = get_delivery_status(ingest_feed(), sources)

    if mode == "realtime":
        refresh_options = RefreshOptions(
            sources=sources,
            core_sources=core_sources,
            thresholds=lambda: thresholds,
            force_publish=force_publish,
        )
        run_refresh(warehouse, target, ingest_feed, now, refresh_options)
    elif mode == "daily":
        daily_options = DailyOptions(sources=sources, thresholds=thresholds)
        with recorded_run(
            warehouse, [as_of], mode, daily_options.describe(), make_offset_clock(now)
        ) as run:
            run_nightly_steps(
                warehouse,
                target,
                partial(load_sources, run),
                as_of,
                now,
                daily_options,
                run,
            )
    else:
        with recorded_run(
            warehouse,
            [as_of],
            mode,
            {"sources": get_source_names(sources)},
            make_offset_clock(now),
        ) as run:
            update_thresholds = partial(set_thresholds, warehouse, now, thresholds)
            run.commit(
                warehouse, load=partial(load_sources, run), thresholds=update_thresholds
            )
            with run.step("republish"):
                republish(warehouse, target, as_of)
