"""Write-audit-publish: readers of the target see the previous version until a new one passes the quality checks."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from stakeline.functions.dates import date_literal
from stakeline.operators import gates
from stakeline.operators.contacts import contact_view, phone_book
from stakeline.operators.overview import (
    DISPLAY_HEADERS,
    with_display_headers,
    with_plain_headers,
)
from stakeline.plans.contacts import stored_contacts
from stakeline.plans.mart import Mart, StoredMart
from stakeline.runtime import run_together, union_all
from stakeline.sources.layouts import BONUS, ORDER_SOURCES, SOURCES, USER, Source
from stakeline.sources.tables import OVERVIEW, SNAPSHOTS
from stakeline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PHONE_BOOK_TABLE = "phone_book"

_SNAPSHOT_ORIGINS_KEY = "snapshot_origins"
_DISPLAY_HEADERS_KEY = "display_headers"


class PublicationBlockedError(RuntimeError):
    """Raised when an error-severity check fails; nothing is published."""


class DisplayHeaderTarget(Warehouse):
    """A target whose tables use Chinese display headers. The setting persists for any job that later publishes to it."""


@dataclass(frozen=True)
class QualityCheckOptions:
    """Data quality check settings. The login, bonus and drift checks apply only to the selected ``sources``."""

    sources: tuple[Source, ...] = SOURCES
    login_freshness: bool = True
    status_drift: bool = True
    drift_min_orders: int = gates.DRIFT_MIN_ORDERS
    amount_tolerance: float = gates.AMOUNT_TOLERANCE


ALL_CHECKS = QualityCheckOptions()
# For runs without new daily exports, where stale logins and unchanged statuses are expected.
ERROR_CHECKS = QualityCheckOptions(login_freshness=False, status_drift=False)


def check_days(
    mart: Mart,
    overview_df: DataFrame,
    run_dates: Collection[date],
    options: QualityCheckOptions,
) -> DataFrame:
    """Return the results of the enabled checks for each run date. ``overview_df`` must have a ``run_date`` column."""

    def iter_enabled_checks() -> Iterator[DataFrame]:
        yield gates.check_overview(overview_df, run_dates)
        if BONUS in options.sources:
            yield gates.check_bonus_totals(
                mart.fact(BONUS), mart.profile(), run_dates, options.amount_tolerance
            )
        if options.login_freshness and USER in options.sources:
            yield gates.check_login_freshness(mart.users(), run_dates)
        drift_sources = [
            source
            for source in ORDER_SOURCES
            if options.status_drift and source in options.sources
        ]
        if drift_sources:
            staged_by_source = {source: mart.staged(source) for source in drift_sources}
            yield gates.check_status_drift(
                staged_by_source, run_dates, options.drift_min_orders
            )

    return union_all(iter_enabled_checks())


def run_daily_checks(
    mart: Mart,
    overview_df: DataFrame,
    run_date: date,
    options: QualityCheckOptions = ALL_CHECKS,
) -> DataFrame:
    return check_days(
        mart,
        overview_df.withColumn("run_date", date_literal(run_date)),
        [run_date],
        options,
    )


def enforce_checks(checks: Iterable[Row]) -> None:
    """Raise :class:`PublicationBlockedError` if any error-severity check failed; log other failures as warnings."""
    errors = []
    for check in checks:
        if check.passed:
            continue
        message = f"{check.check_name} is {check.observed} for {check.run_date}"
        if check.severity == gates.ERROR:
            errors.append(message)
        else:
            log.warning("notice: %s", message)
    if errors:
        raise PublicationBlockedError("; ".join(errors))


def enforce_gates(
    warehouse: Warehouse, run_date: date, options: QualityCheckOptions = ALL_CHECKS
) -> None:
    """Run the quality checks on the warehouse's stored tables and pass the results to :func:`enforce_checks`."""
    enforce_checks(
        run_daily_checks(
            StoredMart(warehouse), warehouse.read(OVERVIEW), run_date, options
        ).collect()
    )


def read_snapshot_history(warehouse: Warehouse, days: Collection[date]) -> DataFrame:
    """Read the stored or published snapshots for ``days``, using the internal column names."""
    return with_plain_headers(
        warehouse.read(SNAPSHOTS, days).drop(DISPLAY_HEADERS["as_of_date"])
    )


def _copy_changed_snapshots(warehouse: Warehouse, target: Warehouse) -> None:
    """Copy the snapshot partitions changed since the last publish; the rest are shared with earlier versions."""
    changed_days = warehouse.days_changed_since(
        SNAPSHOTS, target.notes.get(_SNAPSHOT_ORIGINS_KEY, {})
    )
    if changed_days or not target.has(SNAPSHOTS):
        df = warehouse.read(SNAPSHOTS, changed_days)
        if target.notes.get(_DISPLAY_HEADERS_KEY):
            # Partition directories keep the internal column name; the data files contain only the display columns.
            df = with_display_headers(df).withColumn(
                "as_of_date", col(DISPLAY_HEADERS["as_of_date"])
            )
        target.replace_days(SNAPSHOTS, df, "as_of_date", changed_days)
    target.notes[_SNAPSHOT_ORIGINS_KEY] = warehouse.day_marks(SNAPSHOTS)


def write_version(
    warehouse: Warehouse,
    target: Warehouse,
    overview_df: DataFrame,
    include_contacts: bool = False,
) -> None:
    """Commit a validated overview and the snapshot history as the target's next version.

    Phone numbers are PII and are published only if ``include_contacts`` is set.
    """

    def write_overview(df: DataFrame) -> None:
        if target.replace(OVERVIEW, df).isEmpty():
            raise PublicationBlockedError("the written overview is empty")

    def write_tables() -> None:
        if isinstance(target, DisplayHeaderTarget) and not target.notes.get(
            _DISPLAY_HEADERS_KEY
        ):
            target.notes.update({_DISPLAY_HEADERS_KEY: True, _SNAPSHOT_ORIGINS_KEY: {}})
            target.drop(SNAPSHOTS)
        use_display_headers = target.notes.get(_DISPLAY_HEADERS_KEY)
        writes = [
            partial(
                write_overview,
                (
                    with_display_headers(overview_df)
                    if use_display_headers
                    else overview_df
                ),
            )
        ]
        if warehouse.has(SNAPSHOTS):
            writes.append(partial(_copy_changed_snapshots, warehouse, target))
        if include_contacts:
            contacts_df = (contact_view if use_display_headers else phone_book)(
                stored_contacts(warehouse)
            )
            writes.append(partial(target.replace, PHONE_BOOK_TABLE, contacts_df))
        else:
            target.drop(PHONE_BOOK_TABLE)
        run_together(target.spark, writes)

    target.commit(write_tables)
    log.info("published version %d to %s", target.version, target.root)


def publish(
    warehouse: Warehouse,
    target: Warehouse,
    run_date: date,
    options: QualityCheckOptions = ALL_CHECKS,
    include_contacts: bool = False,
) -> None:
    """Validate and publish the stored tables for ``run_date``. On failure, raise and leave the target unchanged."""
    enforce_gates(warehouse, run_date, options)
    write_version(warehouse, target, warehouse.read(OVERVIEW), include_contacts)
