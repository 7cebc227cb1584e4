"""Reports on labels, users, channels, payments and games."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stakeline.clock import date_range
from stakeline.functions.money import cast_decimals_to_double
from stakeline.operators.as_of import IS_REGISTERED
from stakeline.operators.contacts import phone_book
from stakeline.operators.features import (
    OUTCOME_METRICS,
    compute_cumulative_recharge,
    compute_recency_features,
)
from stakeline.operators.joins import lookup
from stakeline.operators.labels import with_labels
from stakeline.operators.profile import compute_daily_totals
from stakeline.plans.contacts import stored_contacts
from stakeline.plans.publish import read_snapshot_history
from stakeline.queries.common import (
    AS_OF,
    FIRST_LOAD,
    FIRST_SNAPSHOT,
    HELD_OUT_DAY,
    open_mart,
)
from stakeline.reports import (
    games,
    growth,
    hindsight,
    networks,
    payments,
    states,
    users,
)
from stakeline.runtime import materialize, union_all
from stakeline.sources.layouts import BET, BONUS, RECHARGE, USER, WITHDRAW
from stakeline.sources.tables import SNAPSHOTS
from stakeline.sources.warehouse import Warehouse

WEEK_BEFORE = AS_OF - timedelta(weeks=1)
RESTATED_DATES = tuple(AS_OF - timedelta(weeks=weeks) for weeks in (3, 2, 1))


def _read_stored_snapshots(
    spark: SparkSession, data_dir: str, days: Sequence[date]
) -> DataFrame | None:
    """Read the snapshots for ``days`` from a warehouse or published target, or return None if it has no history."""
    warehouse = Warehouse(spark, data_dir)
    return read_snapshot_history(warehouse, days) if warehouse.has(SNAPSHOTS) else None


def label_distribution(
    spark: SparkSession, data_dir: str, first: date = FIRST_SNAPSHOT, last: date = AS_OF
) -> DataFrame:
    """Compute the daily count and share of registered users per label value over a date range."""
    days = date_range(first, last)
    snapshots_df = _read_stored_snapshots(spark, data_dir, days)
    return states.label_distribution(
        snapshots_df or open_mart(spark, data_dir).labelled(days, registered_only=True)
    )


def state_changes(
    spark: SparkSession, data_dir: str, earlier: date = WEEK_BEFORE, later: date = AS_OF
) -> DataFrame:
    """Return the users whose churn state differs between two dates."""
    snapshots_df = _read_stored_snapshots(spark, data_dir, [earlier, later])
    history_df = snapshots_df or open_mart(spark, data_dir).churn_states(
        [earlier, later]
    ).filter(IS_REGISTERED)
    return states.state_changes(history_df, earlier, later)


def state_spells(
    spark: SparkSession, data_dir: str, first: date = FIRST_SNAPSHOT, last: date = AS_OF
) -> DataFrame:
    """Return each user's intervals of consecutive days in the same churn state."""
    mart = open_mart(spark, data_dir)
    return states.state_spells(
        mart.users(), mart.activity(), first, last, mart.parameters
    )


def state_transition_matrix(
    spark: SparkSession, data_dir: str, first: date = FIRST_SNAPSHOT, last: date = AS_OF
) -> DataFrame:
    """Compute the day-to-day churn state transition matrix, including self-transitions."""
    return states.transition_matrix(state_spells(spark, data_dir, first, last))


def label_restatement(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = RESTATED_DATES
) -> DataFrame:
    """Compare point-in-time churn states with those recomputed from the current, corrected facts."""
    mart = open_mart(spark, data_dir)
    return hindsight.label_restatement(
        *map(mart.staged, (USER, RECHARGE, BET)), dates, mart.parameters
    )


def label_outcomes(
    spark: SparkSession, data_dir: str, as_of: date = HELD_OUT_DAY
) -> DataFrame:
    """Summarise user outcomes per label value over the two weeks after ``as_of``."""
    labelled_df = open_mart(spark, data_dir).labelled(
        [as_of], registered_only=True, extra=OUTCOME_METRICS
    )
    return cast_decimals_to_double(hindsight.label_outcomes(labelled_df))


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: date = HELD_OUT_DAY,
    lost_b: range = range(2, 31),
    lost_r: range = range(5, 41),
) -> DataFrame:
    """Evaluate how well each pair of churn thresholds predicts two weeks of inactivity."""
    features_df = open_mart(spark, data_dir).churn_states([as_of], OUTCOME_METRICS)
    return hindsight.threshold_sweep(features_df, lost_b, lost_r)


def find_users(
    spark: SparkSession,
    data_dir: str,
    ids: Sequence[str] = ("7000001", "07000001", "12345"),
    count: int = 10,
    as_of: date = AS_OF,
) -> DataFrame:
    """Spot-check the labels for the given user ids and for the highest ids in lexicographic and numeric order."""
    mart = open_mart(spark, data_dir)
    users_df = mart.users().select("user_id", "register_time")
    selections = {
        "by_id": users.users_by_id(users_df, ids),
        "text_order": users.top_users_by_id(users_df, count),
        "numeric_order": users.top_users_by_id(users_df, count, numeric=True),
    }
    selected_df = materialize(
        union_all(
            df.withColumn("list_name", lit(name)) for name, df in selections.items()
        )
    )
    activity_df = lookup(
        mart.activity(), selected_df.select("user_id"), ["user_id"], "left_semi"
    )
    features_df = compute_recency_features(selected_df, activity_df, [as_of])
    return with_labels(features_df, mart.parameters, ("state_4", "sub_state")).select(
        "list_name",
        "list_rank",
        "user_id",
        "state_4",
        "sub_state",
        "last_bet_day",
        "last_recharge_day",
    )


def top_users_at_risk(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, per_channel: int = 20
) -> DataFrame:
    """Build a call list of each channel's top depositors with declining activity or at risk of churn."""
    mart = open_mart(spark, data_dir)
    return users.top_users_at_risk(
        mart.churn_states([as_of]),
        phone_book(stored_contacts(mart.tables)),
        per_channel,
    )


def orphan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user ids with transactions but no matching account record."""
    mart = open_mart(spark, data_dir)
    return cast_decimals_to_double(users.orphan_activity(mart.profile(), mart.users()))


def user_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each user's VIP level, channel and account status."""
    return users.attribute_history(open_mart(spark, data_dir).staged(USER))


def channel_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate registrations, active users and transaction amounts per acquisition channel and day."""
    mart = open_mart(spark, data_dir)
    return cast_decimals_to_double(
        growth.channel_daily_kpis(mart.users(), mart.profile())
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, first: date = FIRST_LOAD, last: date = AS_OF
) -> DataFrame:
    """Compute daily activity and deposits for each registration date cohort."""
    mart = open_mart(spark, data_dir)
    return growth.cohort_retention(mart.users(), mart.activity(), first, last)


def activation_funnel(
    spark: SparkSession, data_dir: str, since: date = FIRST_LOAD
) -> DataFrame:
    """Count the new users per channel who make a first deposit, a repeat deposit and a withdrawal."""
    mart = open_mart(spark, data_dir)
    return growth.activation_funnel(
        mart.users(), mart.fact(RECHARGE), mart.fact(WITHDRAW), since
    )


def active_users_approx(
    spark: SparkSession, data_dir: str, first: date = FIRST_LOAD, last: date = AS_OF
) -> DataFrame:
    """Estimate daily, weekly and four-week active user counts for each day."""
    mart = open_mart(spark, data_dir)
    return growth.active_users(mart.bet_versions(), mart.fact(RECHARGE), first, last)


def payment_channel_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successful and pending orders, successful retries and payment latency per payment channel and day."""
    return payments.payment_channel_health(open_mart(spark, data_dir).fact(RECHARGE))


def withdrawal_backlog(
    spark: SparkSession, data_dir: str, first: date = FIRST_LOAD, last: date = AS_OF
) -> DataFrame:
    """Compute the end-of-day amount and age of withdrawals pending review or payout, per channel."""
    return cast_decimals_to_double(
        payments.withdrawal_backlog(
            open_mart(spark, data_dir).fact(WITHDRAW), first, last
        )
    )


def game_margin_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stakes, payouts, player counts and house margin per game, with subtotals."""
    return cast_decimals_to_double(
        games.game_margin_totals(open_mart(spark, data_dir).fact(BET))
    )


def heavy_bettors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts with at least 1% of a week's exported bet rows."""
    return games.heavy_bettors(open_mart(spark, data_dir).staged(BET))


def referral_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's root referrer and depth, with cycles flagged."""
    return networks.referral_roots(open_mart(spark, data_dir).users())


def referral_downline_value(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate users and deposits across all levels of each referrer's downline."""
    mart = open_mart(spark, data_dir)
    deposits_df = compute_cumulative_recharge(
        compute_daily_totals(mart.fact(RECHARGE), RECHARGE), as_of
    )
    return networks.referral_downlines(mart.users(), deposits_df)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share bank cards or phones and report the bonuses each group claimed."""
    mart = open_mart(spark, data_dir)
    return networks.linked_accounts(mart.staged(USER), mart.fact(BONUS))
