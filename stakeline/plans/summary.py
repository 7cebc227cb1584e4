"""Label users from a per-user history summary plus the last few weeks of the profile, regardless of history length.

For days before the longest window, labels need only each user's last activity dates and lifetime deposits. The summary
stores these and advances incrementally, one profile day at a time.

When a merge corrects a summarised day, only the affected users are updated, usually by applying a delta to their row.
If a user's last bet, deposit or withdrawal is invalidated, the previous one is backfilled using a second summary of
older, settled days. If the invalidated day is itself settled, the profile is scanned backwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stakeline.functions.dates import date_literal
from stakeline.functions.expressions import to_select_exprs, to_aliased_columns
from stakeline.operators.as_of import (
    LastDay,
    MetricSpecs,
    WindowSum,
    compute_metrics_for_date,
)
from stakeline.operators.features import (
    LAST_DAY_METRICS,
    RECENCY_METRICS,
    get_window_metric_specs,
)
from stakeline.operators.profile import PROFILE_KEY
from stakeline.parameters import Parameters
from stakeline.plans.mart import StoredMart
from stakeline.plans.rebuild import write_overview, write_snapshots
from stakeline.runtime import Materializer, scratch, union_all
from stakeline.sources.keyed import KeyedTable
from stakeline.sources.layouts import USER
from stakeline.sources.tables import OVERVIEW, PROFILE
from stakeline.sources.warehouse import Warehouse

SUMMARY = "user_history_summary"
SETTLED_SUMMARY = "user_settled_summary"
# How far the settled summary lags the main one; well beyond the replay window.
SETTLING_DAYS = 62
# Number of profile days read in the first step of a backward scan. Each further step reads four times as many.
FIRST_LOOK_DAYS = 16

_LAST_DAY_METRICS = LAST_DAY_METRICS | {"last_active_day": LastDay("true")}
_TOTAL_METRICS = {
    name: spec for name, spec in RECENCY_METRICS.items() if isinstance(spec, WindowSum)
}
_LATEST_INVALIDATED_DAY = (
    f"greatest({', '.join(f'lost_{name}' for name in _LAST_DAY_METRICS)})"
)

# Unpivot a summary row into five profile rows that yield the same last dates and lifetime deposits as the originals.
_UNPIVOT_TO_PROFILE_SQL = """stack(5,
    last_active_day,           NULL, NULL,           NULL,            NULL, NULL,
    last_bet_day,              1L,   NULL,           NULL,            NULL, NULL,
    last_recharge_day,         NULL, lifetime_count, lifetime_amount, NULL, NULL,
    last_recharge_attempt_day, NULL, NULL,           NULL,            1L,   NULL,
    last_withdraw_day,         NULL, NULL,           NULL,            NULL, 1L
) AS (biz_date, bet_cnt, recharge_cnt_success, recharge_amt_success, recharge_cnt_total, withdraw_cnt_success)"""


def summary_table(warehouse: Warehouse, summary_name: str) -> KeyedTable:
    return KeyedTable(warehouse, summary_name, "user_id")


def _profile_fingerprint(warehouse: Warehouse, cutoff: date) -> dict[str, str]:
    """Return a fingerprint of the profile partitions before ``cutoff``."""
    partitions = sorted(
        (day, paths)
        for day, paths in warehouse.day_folders(PROFILE).items()
        if day and day < cutoff
    )
    return {
        "before": cutoff.isoformat(),
        "content": hashlib.sha256(repr(partitions).encode()).hexdigest(),
    }


def _get_summary_cutoff(warehouse: Warehouse, summary_name: str) -> date | None:
    """Return the exclusive cutoff date of a stored summary, or ``None`` if the summary is missing or stale."""
    if not (fingerprint := warehouse.notes.get(summary_name)):
        return None
    cutoff = date.fromisoformat(fingerprint["before"])
    return cutoff if fingerprint == _profile_fingerprint(warehouse, cutoff) else None


def _can_extend(warehouse: Warehouse, summary_name: str, cutoff: date) -> bool:
    stored_cutoff = _get_summary_cutoff(warehouse, summary_name)
    return stored_cutoff is not None and stored_cutoff <= cutoff


def _read_compacted_profile(
    warehouse: Warehouse, summary_name: str, days: Collection[date | None]
) -> DataFrame:
    """Read the profile for ``days``, substituting the summary for the days it covers. The summary must be up to date."""
    cutoff = _get_summary_cutoff(warehouse, summary_name)
    recent_profile = warehouse.read(
        PROFILE, [day for day in days if day is None or day >= cutoff]
    )
    # Users whose facts were all removed by corrections still have a row, with a null last_active_day.
    active_users = (
        summary_table(warehouse, summary_name)
        .read()
        .filter("last_active_day IS NOT NULL")
    )
    return union_all(
        [recent_profile, active_users.selectExpr("user_id", _UNPIVOT_TO_PROFILE_SQL)]
    )


def _read_profile_before(warehouse: Warehouse, cutoff: date, start: str) -> DataFrame:
    """Read the profile before ``cutoff``, compacted with the summary named by ``start`` when possible."""
    days = [day for day in warehouse.day_folders(PROFILE) if day and day < cutoff]
    if _can_extend(warehouse, start, cutoff):
        return _read_compacted_profile(warehouse, start, days)
    return warehouse.read(PROFILE, days)


def _refresh_summary(
    warehouse: Warehouse, summary_name: str, cutoff: date, start: str
) -> None:
    if _get_summary_cutoff(warehouse, summary_name) != cutoff:
        metrics = compute_metrics_for_date(
            _read_profile_before(warehouse, cutoff, start),
            cutoff,
            _LAST_DAY_METRICS | _TOTAL_METRICS,
        )
        summary_table(warehouse, summary_name).replace(
            metrics, warehouse.read(USER.fact_table)
        )
        warehouse.notes[summary_name] = _profile_fingerprint(warehouse, cutoff)


def _subtract_days(day: date, days: int) -> date:
    return date.fromordinal(max(day.toordinal() - days, 1))


def summarise_history(
    warehouse: Warehouse, as_of: date, parameters: Parameters
) -> None:
    """Update the summary to cover all days before the longest window ending on ``as_of``."""
    window_start_offset = min(
        0, *(spec.first for spec in get_window_metric_specs(parameters).values())
    )
    cutoff = _subtract_days(as_of, -window_start_offset)
    with warehouse.transaction():
        settled_cutoff = _get_summary_cutoff(warehouse, SETTLED_SUMMARY)
        if (
            settled_cutoff is None
            or not _subtract_days(cutoff, 2 * SETTLING_DAYS) <= settled_cutoff <= cutoff
        ):
            _refresh_summary(
                warehouse,
                SETTLED_SUMMARY,
                _subtract_days(cutoff, SETTLING_DAYS),
                start=SETTLED_SUMMARY,
            )
        _refresh_summary(
            warehouse,
            SUMMARY,
            cutoff,
            SUMMARY if _can_extend(warehouse, SUMMARY, cutoff) else SETTLED_SUMMARY,
        )


def _diff_profiles(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the summary metric deltas between two profile versions, for each user and day that differs.

    Totals hold the net change. Last-day metrics hold 1 if the day now qualifies and -1 if it no longer does.
    """
    metric_exprs = {
        name: f"int({spec.condition})" for name, spec in _LAST_DAY_METRICS.items()
    }
    metric_exprs |= {name: spec.measure for name, spec in _TOTAL_METRICS.items()}
    signed_metrics = union_all(
        df.selectExpr(
            *PROFILE_KEY,
            *(f"{sign}{expr} AS {name}" for name, expr in metric_exprs.items()),
        )
        for sign, df in (("-", old), ("+", new))
    )
    deltas = signed_metrics.groupBy(*PROFILE_KEY).agg(
        *to_aliased_columns({name: f"sum({name})" for name in metric_exprs})
    )
    return deltas.filter(" OR ".join(f"{name} != 0" for name in metric_exprs))


def _repair_summary(
    warehouse: Warehouse,
    summary_name: str,
    cutoff: date,
    changes: DataFrame,
    keep: Materializer,
) -> None:
    table = summary_table(warehouse, summary_name)
    user_deltas = changes.groupBy("user_id").agg(
        *to_aliased_columns(
            {
                f"gained_{name}": f"max(biz_date) FILTER (WHERE {name} > 0)"
                for name in _LAST_DAY_METRICS
            }
        ),
        *to_aliased_columns(
            {
                f"lost_{name}": f"max(biz_date) FILTER (WHERE {name} < 0)"
                for name in _LAST_DAY_METRICS
            }
        ),
        *to_aliased_columns(
            {f"gained_{name}": f"sum({name})" for name in _TOTAL_METRICS}
        ),
    )
    last_day_exprs = {
        name: f"greatest({name}, gained_{name})" for name in _LAST_DAY_METRICS
    }
    invalidated_exprs = {
        f"lost_{name}": f"IF(lost_{name} = {expr}, lost_{name}, NULL)"
        for name, expr in last_day_exprs.items()
    }
    metric_exprs = {
        name: f"nullif({expr}, lost_{name})" for name, expr in last_day_exprs.items()
    }
    metric_exprs |= {
        name: f"coalesce({name}, 0) + gained_{name}" for name in _TOTAL_METRICS
    }
    # Users with no remaining deposits have no earlier deposit date to backfill.
    invalidated_exprs["lost_last_recharge_day"] = (
        f"IF({metric_exprs['lifetime_count']} > 0, {invalidated_exprs['lost_last_recharge_day']}, NULL)"
    )
    joined = user_deltas.join(table.find(changes), "user_id", "left")
    updated = keep(
        joined.selectExpr("user_id", *to_select_exprs(metric_exprs | invalidated_exprs))
    )
    table.put(
        _backfill_last_days(warehouse, updated, cutoff, keep).drop(*invalidated_exprs)
    )


def _iter_lookback_windows(
    warehouse: Warehouse, cutoff: date, invalidated_day: date
) -> Iterator[DataFrame]:
    """Yield all history at once if the settled summary can compact it, else growing windows back from ``invalidated_day``."""
    if _can_extend(warehouse, SETTLED_SUMMARY, cutoff):
        yield _read_profile_before(warehouse, cutoff, SETTLED_SUMMARY)
        return
    days = sorted(
        day for day in warehouse.day_folders(PROFILE) if day and day < invalidated_day
    )
    window_size = FIRST_LOOK_DAYS
    while days:
        yield warehouse.read(PROFILE, days[-window_size:])
        days = days[:-window_size]
        window_size = 4 * window_size


def _backfill_last_days(
    warehouse: Warehouse, users: DataFrame, cutoff: date, keep: Materializer
) -> DataFrame:
    """Backfill each last-day metric flagged by ``lost_<name>`` with the user's latest qualifying day, if any."""
    if not (
        invalidated_day := users.agg(F.expr(f"max({_LATEST_INVALIDATED_DAY})")).first()[
            0
        ]
    ):
        return users
    lookback_specs = {f"found_{name}": spec for name, spec in _LAST_DAY_METRICS.items()}
    backfill_exprs = {
        name: f"IF(lost_{name} IS NULL, {name}, found_{name})"
        for name in _LAST_DAY_METRICS
    }
    unresolved_exprs = {
        f"lost_{name}": f"IF(found_{name} IS NULL, lost_{name}, NULL)"
        for name in _LAST_DAY_METRICS
    }
    is_resolved = F.expr(f"{_LATEST_INVALIDATED_DAY} IS NULL")
    resolved_batches = []
    for profile_window in _iter_lookback_windows(warehouse, cutoff, invalidated_day):
        resolved_batches.append(users.filter(is_resolved))
        unresolved_users = users.filter(~is_resolved)
        last_days = compute_metrics_for_date(
            profile_window.join(unresolved_users, "user_id", "left_semi"),
            cutoff,
            lookback_specs,
        )
        joined = unresolved_users.join(last_days, "user_id", "left")
        users = keep(
            joined.selectExpr(
                "user_id",
                *to_select_exprs(backfill_exprs),
                *_TOTAL_METRICS,
                *to_select_exprs(unresolved_exprs),
            )
        )
        if users.filter(~is_resolved).isEmpty():
            break
    return union_all([*resolved_batches, users])


@contextmanager
def repairing_summaries(
    warehouse: Warehouse, days: Collection[date | None]
) -> Iterator[None]:
    """Keep the summaries consistent when the block rewrites ``days`` of the profile, updating only affected users."""
    cutoffs = {
        summary_name: _get_summary_cutoff(warehouse, summary_name) or date.min
        for summary_name in (SETTLED_SUMMARY, SUMMARY)
    }
    if not (
        covered_days := [day for day in days if day and day < max(cutoffs.values())]
    ):
        yield
        return
    with warehouse.transaction(), scratch(warehouse.spark) as keep:
        old_profile = warehouse.read(PROFILE, covered_days)
        yield
        changes = keep(
            _diff_profiles(old_profile, warehouse.read(PROFILE, covered_days))
        )
        first_changed_day = changes.agg(F.min("biz_date")).first()[0] or date.max
        for summary_name, cutoff in cutoffs.items():
            if first_changed_day < cutoff:
                _repair_summary(
                    warehouse,
                    summary_name,
                    cutoff,
                    changes.filter(col("biz_date") < date_literal(cutoff)),
                    keep,
                )
            if min(covered_days) < cutoff:
                warehouse.notes[summary_name] = _profile_fingerprint(warehouse, cutoff)


class _SummarisedMart(StoredMart):
    def profile_for(
        self, metric_specs: MetricSpecs, dates: Collection[date]
    ) -> DataFrame:
        return _read_compacted_profile(
            self.tables, SUMMARY, list(self.tables.day_folders(PROFILE))
        )


def relabel_from_summary(
    warehouse: Warehouse, as_of: date, parameters: Parameters
) -> None:
    """Overwrite state, overview and the day's snapshot. The feature table remains as of the last full relabelling."""
    with warehouse.transaction():
        summarise_history(warehouse, as_of, parameters)
        write_overview(
            warehouse, _SummarisedMart(warehouse, parameters).overview([as_of])
        )
        write_snapshots(warehouse, warehouse.read(OVERVIEW), [as_of])
