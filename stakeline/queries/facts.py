"""Queries for staging tables, fact tables, the daily profile and restatements caused by a merge."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from stakeline.functions.money import cast_decimals_to_double
from stakeline.operators import codes, profile, staging
from stakeline.operators.facts import get_latest_logins
from stakeline.plans import restatements
from stakeline.plans.feed import take_arrivals
from stakeline.plans.incremental import update_facts, update_mart
from stakeline.plans.rebuild import rebuild_profile
from stakeline.queries.common import AS_OF, MIDNIGHT, TODAY, new_warehouse, open_mart
from stakeline.sources.layouts import (
    ACTIVITY_SOURCES,
    BET,
    BONUS,
    ORDER_SOURCES,
    RECHARGE,
    USER,
    WITHDRAW,
    Source,
)
from stakeline.sources.tables import PROFILE, TableFolder
from stakeline.sources.warehouse import Warehouse


def stage_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exported versions of each user account, cleaned and typed."""
    return open_mart(spark, data_dir).staged(USER)


def stage_recharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exported versions of each deposit order, cleaned and typed."""
    return open_mart(spark, data_dir).staged(RECHARGE)


def stage_bet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exported versions of each bet, cleaned and typed."""
    return open_mart(spark, data_dir).staged(BET)


def stage_withdraw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exported versions of each withdrawal, cleaned and typed."""
    return open_mart(spark, data_dir).staged(WITHDRAW)


def authoritative_bonus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the authoritative bonus file for each load date."""
    return staging.select_authoritative_bonus_files(open_mart(spark, data_dir).ledger())


def stage_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed claims from the authoritative bonus files. These also serve as the bonus facts."""
    return open_mart(spark, data_dir).staged(BONUS)


def latest_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest login across all exports."""
    return get_latest_logins(open_mart(spark, data_dir).staged(USER))


def fact_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each user, with the latest login across all exports."""
    return open_mart(spark, data_dir).fact(USER)


def fact_recharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each deposit order."""
    return open_mart(spark, data_dir).fact(RECHARGE)


def fact_bet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded version of each bet."""
    return open_mart(spark, data_dir).fact(BET)


def fact_withdraw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each withdrawal."""
    return open_mart(spark, data_dir).fact(WITHDRAW)


def standardise_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account, deposit and withdrawal to its standard channel and status class."""
    return codes.standardise_codes(
        open_mart(spark, data_dir).facts(codes.STATUS_CLASSES)
    )


def activity_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (user, business day) pairs with a deposit, withdrawal, bet or bonus."""
    mart = open_mart(spark, data_dir)
    return profile.get_activity_days(
        [mart.bet_versions(), *map(mart.fact, (RECHARGE, WITHDRAW, BONUS))]
    )


def _daily_totals(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    return profile.compute_display_daily_totals(
        open_mart(spark, data_dir).fact(source), source
    )


def recharge_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deposits per user and day: amount paid and successful, pending and total order counts."""
    return _daily_totals(spark, data_dir, RECHARGE)


def withdraw_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate withdrawals per user and day by status. Incomplete withdrawals are grouped under a null date."""
    return _daily_totals(spark, data_dir, WITHDRAW)


def bet_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bet counts, stakes, payouts and player profit per user and day."""
    return _daily_totals(spark, data_dir, BET)


def bonus_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bonus claim counts and amounts per user and day."""
    return _daily_totals(spark, data_dir, BONUS)


def user_profile_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily profile with all fifteen measures per user and business day."""
    return profile.build_display_daily_profile(
        open_mart(spark, data_dir).facts(ACTIVITY_SOURCES)
    )


def incremental_profile_refresh(
    spark: SparkSession,
    data_dir: str,
    increments_from: Sequence[date] = (date(2026, 3, 27), AS_OF, TODAY),
) -> DataFrame:
    """Merge the backlog, then one increment per start date in ``increments_from``, and return the stored profile."""
    feed = TableFolder(spark, data_dir)
    warehouse = new_warehouse(spark, data_dir)
    for cutoff in [
        *(datetime.combine(day, time.min) for day in increments_from),
        datetime.max,
    ]:
        take_arrivals(warehouse, feed, cutoff, ACTIVITY_SOURCES)
        update_mart(warehouse)
    return cast_decimals_to_double(warehouse.read(PROFILE))


def _build_before_and_after_merge(
    spark: SparkSession,
    data_dir: str,
    since: datetime,
    sources: Sequence[Source],
    with_profile: bool = False,
) -> tuple[Warehouse, Warehouse]:
    """Return the warehouse versions before and after merging the rows loaded at or after ``since``."""
    feed = TableFolder(spark, data_dir)
    warehouse = new_warehouse(spark, data_dir)
    take_arrivals(warehouse, feed, since, sources)
    update_facts(warehouse, sources)
    if with_profile:
        rebuild_profile(warehouse)
    warehouse_before = restatements.open_version(warehouse, warehouse.version)
    take_arrivals(warehouse, feed, datetime.max, sources)
    update_facts(warehouse, sources)
    return warehouse_before, warehouse


def restated_users(
    spark: SparkSession, data_dir: str, since: datetime = MIDNIGHT
) -> DataFrame:
    """Return the accounts inserted or updated by loads at or after ``since``, with the changed columns."""
    return restatements.restated_users(
        *_build_before_and_after_merge(spark, data_dir, since, [USER])
    )


def restated_orders(
    spark: SparkSession, data_dir: str, since: datetime = MIDNIGHT
) -> DataFrame:
    """Return the old and new values of deposits and withdrawals upserted by loads at or after ``since``."""
    return restatements.restated_orders(
        *_build_before_and_after_merge(spark, data_dir, since, ORDER_SOURCES)
    )


def restated_profile(
    spark: SparkSession, data_dir: str, since: datetime = MIDNIGHT
) -> DataFrame:
    """Return the old and new values of each daily profile measure changed by loads at or after ``since``."""
    return restatements.restated_profile(
        *_build_before_and_after_merge(
            spark, data_dir, since, ACTIVITY_SOURCES, with_profile=True
        )
    )
