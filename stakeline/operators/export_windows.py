"""Define export time windows and select the records in each.

Nightly exports use a lookback window to capture late status changes; replays and half-hourly slices use narrower
windows.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    expr,
    lit,
    substring_index,
    when,
)

from stakeline.functions.dates import timestamp_literal
from stakeline.functions.expressions import array_sql, struct_sql
from stakeline.operators.codes import map_code
from stakeline.runtime import union_all
from stakeline.sources.layouts import BET, BONUS, RECHARGE, USER, WITHDRAW, Source

ORDER_OVERLAP_DAYS = 3
WEEKLY_ORDER_DAYS = 30
WEEKLY_USER_DAYS = 3650
SLICE_MINUTES = 30
_SUNDAY = 6

# Feed name -> (source, time column that the export window filters on).
_FEEDS = {
    "user_reg": (USER, "register_time"),
    "user_login": (USER, "last_login_time"),
    "recharge": (RECHARGE, "created_time"),
    "withdraw": (WITHDRAW, "apply_time"),
    "bet": (BET, "biz_date"),
    "bonus": (BONUS, "claim_time"),
}
_ORDER_FEEDS = ("recharge", "withdraw")

# Exports that cover whole days, as (task variant, feed, window length in days).
_NIGHTLY_EXPORTS = [
    *((f"{feed}_daily", feed, 1) for feed in _FEEDS if feed not in _ORDER_FEEDS),
    *(
        (f"{feed}_window_{ORDER_OVERLAP_DAYS}d", feed, ORDER_OVERLAP_DAYS)
        for feed in _ORDER_FEEDS
    ),
]
_WEEKLY_EXPORTS = [
    *((f"{feed}_full_weekly", feed, WEEKLY_ORDER_DAYS) for feed in _ORDER_FEEDS),
    ("user_full_weekly", "user_reg", WEEKLY_USER_DAYS),
]
_REPLAY_EXPORTS = [
    (f"{feed}_daily", feed, 1) for feed in _FEEDS if feed != "user_login"
]


class ExportWindow(NamedTuple):
    """An export of a feed's records from ``start`` to ``end``, inclusive."""

    run_mode: str
    task_variant: str
    feed: str
    start: datetime
    end: datetime

    @property
    def source(self) -> Source:
        return _FEEDS[self.feed][0]

    @property
    def condition(self) -> str:
        """SQL predicate for records in the window. Bets have only a date, so they match if it overlaps the window."""
        time_column = _FEEDS[self.feed][1]
        if self.source == BET:
            return f"{time_column} BETWEEN DATE '{self.start.date()}' AND DATE '{self.end.date()}'"
        return f"{time_column} BETWEEN TIMESTAMP_NTZ '{self.start}' AND TIMESTAMP_NTZ '{self.end}'"


def _get_trailing_window_bounds(
    end_date: date, num_days: int
) -> tuple[datetime, datetime]:
    return datetime.combine(
        end_date - timedelta(days=num_days - 1), time.min
    ), datetime.combine(end_date, time(23, 59, 59))


def get_daily_windows(day: date, weekly_full: bool = False) -> list[ExportWindow]:
    """Return the nightly export windows. ``weekly_full`` adds long lookbacks on Sundays for very late changes."""
    export_specs = (
        _NIGHTLY_EXPORTS + _WEEKLY_EXPORTS
        if weekly_full and day.weekday() == _SUNDAY
        else _NIGHTLY_EXPORTS
    )
    return [
        ExportWindow("daily", variant, feed, *_get_trailing_window_bounds(day, days))
        for variant, feed, days in export_specs
    ]


def get_replay_windows(day: date) -> list[ExportWindow]:
    """Return the export windows for one day of a replay.

    No lookback is needed because adjacent days are replayed too. Historical logins cannot be exported.
    """
    return [
        ExportWindow("replay", variant, feed, *_get_trailing_window_bounds(day, days))
        for variant, feed, days in _REPLAY_EXPORTS
    ]


def get_realtime_windows(
    now: datetime, minutes: int = SLICE_MINUTES
) -> list[ExportWindow]:
    """Return one realtime export window per feed, ending at ``now``."""
    start = now - timedelta(minutes=minutes)
    return [
        ExportWindow("realtime", f"{feed}_realtime", feed, start, now)
        for feed in _FEEDS
    ]


def get_slice_variants(sources: Collection[Source]) -> list[str]:
    """Return the task variants of the half-hourly slices for the given sources."""
    return [
        f"{feed}_realtime" for feed, (source, _) in _FEEDS.items() if source in sources
    ]


def get_backfill_windows(start_date: date, end_date: date) -> list[ExportWindow]:
    """Return the backfill window for users who registered in the inclusive date range."""
    return [
        ExportWindow(
            "backfill",
            "user_reg_backfill",
            "user_reg",
            *_get_trailing_window_bounds(end_date, (end_date - start_date).days + 1),
        )
    ]


def infer_export_window(variant: Column, dt: Column) -> dict[str, Column]:
    """Infer ``window_start`` and ``window_end`` from the task variant. Both are null unless it covers whole days."""
    days_by_variant = {
        name: days
        for name, _, days in _NIGHTLY_EXPORTS + _WEEKLY_EXPORTS + _REPLAY_EXPORTS
    }
    days = map_code(substring_index(variant, "__", 1), days_by_variant)
    end_of_day = date_add(dt, 1).cast("timestamp_ntz") - expr("INTERVAL 1 SECOND")
    return {
        "window_start": date_sub(dt, days - 1).cast("timestamp_ntz"),
        "window_end": when(days > 0, end_of_day),
    }


def with_export_window(files: DataFrame) -> DataFrame:
    """Fill in missing ``window_start`` and ``window_end`` values for delivered files.

    A slice covers the half hour up to the file's modification time. A backfill's range cannot be inferred and must
    come from the export request.
    """
    variant = col("task_variant")
    modified_at = col("modified_at")
    is_slice = substring_index(variant, "__", 1).endswith("_realtime")
    slice_bounds = {
        "window_start": modified_at - expr(f"INTERVAL {SLICE_MINUTES} MINUTES"),
        "window_end": modified_at,
    }
    inferred_bounds = {
        name: when(is_slice, slice_bounds[name]).otherwise(full_day_bound)
        for name, full_day_bound in infer_export_window(variant, col("dt")).items()
    }
    return files.withColumns(
        {
            name: coalesce(name, bound) if name in files.columns else bound
            for name, bound in inferred_bounds.items()
        }
    )


def tag_with_export_request(files: DataFrame, window: ExportWindow) -> DataFrame:
    """Tag delivered files with the task variant and window bounds of their export request."""
    bounds = {
        "window_start": timestamp_literal(window.start),
        "window_end": timestamp_literal(window.end),
    }
    return files.withColumns({"task_variant": lit(window.task_variant), **bounds})


def extract_windows(
    facts: Mapping[Source, DataFrame], windows: Sequence[ExportWindow]
) -> DataFrame:
    """Return one row per window and matching record, scanning each source once."""

    def window_tag_sql(window: ExportWindow) -> str:
        export_struct = struct_sql(
            run_mode=repr(window.run_mode),
            task_variant=repr(window.task_variant),
            window_start=f"TIMESTAMP_NTZ '{window.start}'",
            window_end=f"TIMESTAMP_NTZ '{window.end}'",
        )
        return f"CASE WHEN {window.condition} THEN {export_struct} END"

    def extract_source(source: Source) -> DataFrame:
        source_windows = [window for window in windows if window.source == source]
        matched_df = facts[source].filter(
            " OR ".join(window.condition for window in source_windows)
        )
        return matched_df.selectExpr(
            "row_id",
            "user_id",
            f"explode({array_sql(map(window_tag_sql, source_windows))}) AS export",
        )

    tagged_df = union_all(
        map(extract_source, dict.fromkeys(window.source for window in windows))
    )
    return tagged_df.filter("export IS NOT NULL").select(
        "export.run_mode",
        "export.task_variant",
        "row_id",
        "user_id",
        "export.window_start",
        "export.window_end",
    )
