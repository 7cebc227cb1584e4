"""Compute point-in-time metrics from each user's daily rows for one or more as-of dates."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, explode, expr, lit

from stakeline.functions.dates import date_array, date_literal
from stakeline.functions.expressions import to_select_exprs, to_aliased_columns

# The maximum number of days between any two dates, so longer windows can safely be capped at this length.
_ALL_TIME_DAYS = (date.max - date.min).days
_USER_WINDOW_SPEC = "PARTITION BY user_id ORDER BY day_no"

# Up to this many dates, exploding daily rows by date and aggregating is cheaper than computing running totals.
MAX_EXPLODED_DATES = 4

IS_REGISTERED = "CAST(register_time AS date) <= as_of_date"


def _cumulative_window_sql(offset: int) -> str:
    frame_end = (
        f"{abs(offset)} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"
        if offset
        else "CURRENT ROW"
    )
    return (
        f"OVER ({_USER_WINDOW_SPEC} RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
    )


@dataclass(frozen=True)
class WindowSum:
    """The sum of a measure over days ``first`` through ``last``, where the as-of date is day 0. Never null."""

    measure: str
    first: int = -_ALL_TIME_DAYS
    last: int = 0

    @classmethod
    def trailing(cls, measure: str, days: int) -> WindowSum:
        """Create a sum over the ``days`` days ending on the as-of date. The window is empty if ``days`` is below 1."""
        return cls(measure, 1 - max(0, min(days, _ALL_TIME_DAYS)))

    @classmethod
    def upcoming(cls, measure: str, days: int) -> WindowSum:
        """Create a sum over the ``days`` days after the as-of date."""
        return cls(measure, 1, days)

    def as_aggregate(self) -> str:
        return f"coalesce(sum({self.measure}) FILTER (WHERE day_no BETWEEN {self.first} AND {self.last}), 0)"

    def as_window(self) -> str:
        # Subtracting running totals costs the same for any window length, and decimal arithmetic keeps it exact.
        running_total = (
            f"coalesce(sum({self.measure}) {_cumulative_window_sql(self.last)}, 0)"
        )
        if self.first == -_ALL_TIME_DAYS:
            return running_total
        return f"{running_total} - coalesce(sum({self.measure}) {_cumulative_window_sql(self.first - 1)}, 0)"


@dataclass(frozen=True)
class LastDay:
    """The latest date on or before the as-of date whose row matches a SQL condition."""

    condition: str

    def as_aggregate(self) -> str:
        return f"max(biz_date) FILTER (WHERE day_no <= 0 AND ({self.condition}))"

    def as_window(self) -> str:
        return f"max(CASE WHEN {self.condition} THEN biz_date END) {_cumulative_window_sql(0)}"


@dataclass(frozen=True)
class SameDay:
    """The value of a measure on the as-of date, or null if the user has no row for that date."""

    measure: str

    def as_aggregate(self) -> str:
        return f"sum({self.measure}) FILTER (WHERE day_no = 0)"

    def as_window(self) -> str:
        return f"max({self.measure}) OVER ({_USER_WINDOW_SPEC} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"


@dataclass(frozen=True)
class RowExists:
    """True if the user has any daily row, even one whose date is null or after the as-of date; otherwise null."""

    def as_aggregate(self) -> str:
        return "max(true)"

    def as_window(self) -> str:
        unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        return f"max(CASE WHEN as_of_date IS NULL THEN true END) OVER ({_USER_WINDOW_SPEC} {unbounded_frame})"


MetricSpecs = Mapping[str, WindowSum | LastDay | SameDay | RowExists]


def in_aggregation_range(
    metric_specs: MetricSpecs, measures: Collection[str], dates: Collection[date]
) -> Column:
    """Return a ``biz_date`` range predicate covering every day over which the metrics sum ``measures``."""
    sum_specs = [
        spec
        for spec in metric_specs.values()
        if isinstance(spec, WindowSum) and spec.measure in measures
    ]
    start_offset = min([0, *(spec.first for spec in sum_specs)])
    end_offset = (
        max([0, *(spec.last for spec in sum_specs)]) + (max(dates) - min(dates)).days
    )
    midpoint = (start_offset + end_offset) // 2
    # Use a single comparison: Spark pushes the predicate down to the raw text and parses the date once per comparison.
    distance = F.abs(datediff("biz_date", date_literal(min(dates))) - midpoint)
    return coalesce(distance <= end_offset - midpoint, lit(False))


def _build_aggregates(metric_specs: MetricSpecs) -> list[Column]:
    return to_aliased_columns(
        {name: spec.as_aggregate() for name, spec in metric_specs.items()}
    )


def compute_metrics_for_date(
    daily: DataFrame, as_of: date, metric_specs: MetricSpecs
) -> DataFrame:
    """Compute the metrics for every user in ``daily`` as of one date, in a single aggregation."""
    offsets_df = daily.withColumn("day_no", datediff("biz_date", date_literal(as_of)))
    return offsets_df.groupBy("user_id").agg(*_build_aggregates(metric_specs))


def _compute_metrics_for_dates(
    daily: DataFrame, dates: Collection[date], metric_specs: MetricSpecs
) -> DataFrame:
    """Like :func:`compute_metrics_for_date`, for a few dates. Rows are exploded only after the single shuffle."""
    exploded_df = daily.repartition("user_id").withColumn(
        "as_of_date", explode(date_array(dates))
    )
    offsets_df = exploded_df.withColumn("day_no", datediff("biz_date", "as_of_date"))
    return offsets_df.groupBy("user_id", "as_of_date").agg(
        *_build_aggregates(metric_specs)
    )


def _compute_windowed_metrics(
    as_of_keys: DataFrame, daily: DataFrame, metric_specs: MetricSpecs
) -> DataFrame:
    """Compute the metrics for each ``(user_id, as_of_date)`` using running totals over the user's timeline.

    Cost is linear in the number of keys plus daily rows, and each user's partition has at most two rows per date.
    """
    timeline = daily.selectExpr("*", "unix_date(biz_date) AS day_no").unionByName(
        as_of_keys.selectExpr("*", "unix_date(as_of_date) AS day_no"),
        allowMissingColumns=True,
    )
    window_exprs = to_select_exprs(
        {name: spec.as_window() for name, spec in metric_specs.items()}
    )
    return timeline.selectExpr("user_id", "as_of_date", *window_exprs).filter(
        "as_of_date IS NOT NULL"
    )


def get_users_as_of(
    users: DataFrame,
    daily: DataFrame,
    dates: Collection[date],
    metric_specs: MetricSpecs,
    registered_only: bool = False,
) -> DataFrame:
    """Return one row per user and ``as_of_date`` with the user's columns and metrics.

    For multiple dates, ``daily`` must have one row per user and day. ``registered_only`` excludes dates before a
    user's registration, and users whose registration time is null.
    """
    as_of_dates = sorted(set(dates))
    user_filter = IS_REGISTERED if registered_only else "true"
    metric_exprs = {
        name: f"coalesce({name}, 0)" if isinstance(spec, WindowSum) else name
        for name, spec in metric_specs.items()
    }
    if len(as_of_dates) == 1:
        user_dates = users.withColumn(
            "as_of_date", date_literal(as_of_dates[0])
        ).filter(user_filter)
        joined_df = user_dates.join(
            compute_metrics_for_date(daily, as_of_dates[0], metric_specs).hint("merge"),
            "user_id",
            "left",
        )
        return joined_df.selectExpr(*user_dates.columns, *to_select_exprs(metric_exprs))
    user_dates = users.withColumn(
        "as_of_date", explode(date_array(as_of_dates))
    ).filter(user_filter)
    if len(as_of_dates) <= MAX_EXPLODED_DATES:
        metrics_df = _compute_metrics_for_dates(
            daily, as_of_dates, metric_specs
        ).withColumnsRenamed({"user_id": "_user", "as_of_date": "_date"})
        # Using the date as a second equi-join key would make Spark shuffle the metrics again.
        join_condition = expr("user_id = _user AND datediff(as_of_date, _date) = 0")
        joined_df = user_dates.join(metrics_df.hint("merge"), join_condition, "left")
        return joined_df.selectExpr(
            "user_id",
            *user_dates.drop("user_id").columns,
            *to_select_exprs(metric_exprs),
        )
    as_of_keys = user_dates.select("user_id", "as_of_date")
    # The metrics are already partitioned and sorted by user, so the sort-merge join does not reshuffle them.
    return users.join(
        _compute_windowed_metrics(as_of_keys, daily, metric_specs).hint("merge"),
        "user_id",
    )
