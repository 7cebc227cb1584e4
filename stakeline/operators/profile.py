"""Aggregate facts to one row per user and business day. Days without activity have no row."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stakeline import vocabulary as words
from stakeline.functions.dates import is_in_dates
from stakeline.functions.expressions import to_select_exprs, to_aliased_columns
from stakeline.functions.money import cast_money_sql, wide_sum
from stakeline.runtime import union_all
from stakeline.sources.layouts import BET, BONUS, RECHARGE, WITHDRAW, Source

PROFILE_KEY = ("user_id", "biz_date")


class Measure(NamedTuple):
    """The sum of an ``amount`` column, or a row count if none is given, optionally filtered by ``status``."""

    source: Source
    amount: str | None = None
    status: str | None = None

    @property
    def term(self) -> str:
        """SQL expression for one fact's contribution to the measure. Nulls are ignored when summed."""
        value = cast_money_sql(self.amount, self.origin) if self.amount else "1L"
        return f"CASE WHEN {self.applies} THEN {value} END" if self.status else value

    @property
    def applies(self) -> str:
        """SQL predicate matching facts with the measure's status."""
        return f"status_raw = '{self.status}'" if self.status else "true"

    @property
    def origin(self) -> str:
        """SQL expression for a string identifying a fact's raw source row."""
        return f"'row ' || row_id || ' of {self.source.raw_table}'"


# Deposits with a pending payment count as failed. Those the platform marks as failed count only towards the total.
MEASURES = {
    "recharge_amt_success": Measure(RECHARGE, "pay_amt_raw", words.RECHARGE_PAID),
    "recharge_cnt_success": Measure(RECHARGE, status=words.RECHARGE_PAID),
    "recharge_cnt_total": Measure(RECHARGE),
    "recharge_cnt_fail": Measure(RECHARGE, status=words.RECHARGE_PENDING),
    "withdraw_amt_success": Measure(WITHDRAW, "withdraw_amt_raw", words.WITHDRAW_PAID),
    "withdraw_cnt_success": Measure(WITHDRAW, status=words.WITHDRAW_PAID),
    "withdraw_cnt_total": Measure(WITHDRAW),
    "withdraw_cnt_fail": Measure(WITHDRAW, status=words.WITHDRAW_FAILED),
    "withdraw_cnt_reject": Measure(WITHDRAW, status=words.WITHDRAW_REJECTED),
    "bet_cnt": Measure(BET),
    "bet_amt": Measure(BET, "bet_amt_raw"),
    "payout": Measure(BET, "payout_amt_raw"),
    "profit": Measure(BET, "profit_amt_raw"),
    "bonus_cnt": Measure(BONUS),
    "bonus_amt": Measure(BONUS, "bonus_amt_raw"),
}


def get_source_measures(source: Source) -> list[str]:
    return [name for name, measure in MEASURES.items() if measure.source == source]


def get_count_measure(source: Source) -> str:
    """Return the name of the measure that counts all of a source's facts."""
    return next(
        name for name, measure in MEASURES.items() if measure == Measure(source)
    )


def get_amount_measure(source: Source) -> str:
    """Return the name of a source's primary amount measure."""
    return next(name for name in get_source_measures(source) if MEASURES[name].amount)


def select_measure_columns(facts: DataFrame, source: Source) -> DataFrame:
    """Select only the fact columns needed to compute the source's measures."""
    measures = [MEASURES[name] for name in get_source_measures(source)]
    status_cols = ["status_raw"] if any(measure.status for measure in measures) else []
    return facts.select(
        "row_id",
        *PROFILE_KEY,
        *status_cols,
        *(measure.amount for measure in measures if measure.amount),
    )


def _sum_or_zero(expr: str, name: str) -> Column:
    return F.expr(f"coalesce(sum({expr}), 0) AS {name}")


def compute_daily_totals(facts: DataFrame, source: Source) -> DataFrame:
    """Aggregate a source's measures per user and business day. Facts with a null date are grouped separately."""
    return facts.groupBy(*PROFILE_KEY).agg(
        *(
            _sum_or_zero(MEASURES[name].term, name)
            for name in get_source_measures(source)
        )
    )


def compute_display_daily_totals(facts: DataFrame, source: Source) -> DataFrame:
    """Like :func:`compute_daily_totals`, but with amounts as doubles from ``wide_sum``. Not for further aggregation."""

    def aggregate_measure(name: str) -> Column:
        measure = MEASURES[name]
        if measure.amount:
            return wide_sum(measure.amount, measure.applies, measure.origin).alias(name)
        return _sum_or_zero(measure.term, name)

    return facts.groupBy(*PROFILE_KEY).agg(
        *map(aggregate_measure, get_source_measures(source))
    )


def get_totals_from_profile(
    profile: DataFrame, days_by_source: Mapping[Source, Collection[date]]
) -> DataFrame:
    """Reuse a profile's totals for the given sources and non-null dates in place of :func:`compute_daily_totals`."""
    flags = {
        f"has_{source.name}": is_in_dates("biz_date", days)
        & F.expr(f"{get_count_measure(source)} > 0")
        for source, days in days_by_source.items()
    }
    measures = (
        f"IF(has_{source.name}, {name}, NULL) AS {name}"
        for source in days_by_source
        for name in get_source_measures(source)
    )
    return (
        profile.withColumns(flags)
        .filter(" OR ".join(flags))
        .selectExpr(*PROFILE_KEY, *measures)
    )


def combine_daily_totals(totals: Iterable[DataFrame]) -> DataFrame:
    """Combine the four sources' daily totals into one row per user and day, filling missing measures with 0.

    Facts with a null date, such as incomplete withdrawals, produce a row for the user but contribute to no measure.
    """
    # Most measures in a row belong to other sources and are null; the filter skips decimal arithmetic for them.
    sum_template = (
        "coalesce(sum({0}) FILTER (WHERE {0} IS NOT NULL AND biz_date IS NOT NULL), 0)"
    )
    return (
        union_all(totals)
        .groupBy(*PROFILE_KEY)
        .agg(
            *to_aliased_columns({name: sum_template.format(name) for name in MEASURES})
        )
    )


def build_daily_profile(facts: Mapping[Source, DataFrame]) -> DataFrame:
    """Compute all fifteen measures per user and business day, with amounts as exact decimals."""
    return combine_daily_totals(
        compute_daily_totals(df, source) for source, df in facts.items()
    )


def build_display_daily_profile(facts: Mapping[Source, DataFrame]) -> DataFrame:
    """Like :func:`build_daily_profile`, but using :func:`compute_display_daily_totals`.

    Each measure comes from a single source, so doubles are never added together.
    """
    return combine_daily_totals(
        compute_display_daily_totals(df, source) for source, df in facts.items()
    )


def get_bet_days(bet_versions: DataFrame) -> DataFrame:
    """Return one row per user and betting day. Unlike in :func:`compute_daily_totals`, ``bet_cnt`` is only a flag.

    User and day are part of a bet's key, so all versions of a bet share them and no deduplication is needed.
    """
    return bet_versions.groupBy(*PROFILE_KEY).agg(
        lit(1).cast("bigint").alias("bet_cnt")
    )


def get_activity_days(facts: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct user and business day pairs across all facts, including null dates."""
    return union_all(df.select(*PROFILE_KEY) for df in facts).distinct()


def activity(bet_versions: DataFrame, orders: Mapping[Source, DataFrame]) -> DataFrame:
    """Union :func:`get_bet_days` with unaggregated per-order measures as a cheaper alternative to the profile."""
    activity_dfs = [get_bet_days(bet_versions)]
    for source, facts in orders.items():
        measure_exprs = {
            name: MEASURES[name].term for name in get_source_measures(source)
        }
        activity_dfs.append(
            facts.selectExpr(*PROFILE_KEY, *to_select_exprs(measure_exprs))
        )
    return union_all(activity_dfs)


def aggregate_daily_activity(activity_df: DataFrame) -> DataFrame:
    """Sum :func:`activity` per user and non-null date, which caps each user's row count at the number of days."""
    measures = [name for name in activity_df.columns if name in MEASURES]
    totals = activity_df.groupBy(*PROFILE_KEY).agg(
        *(_sum_or_zero(name, name) for name in measures)
    )
    return totals.filter("biz_date IS NOT NULL")
