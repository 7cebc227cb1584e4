"""User-level reports: lookups, call lists, orphan activity and attribute history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, expr

from stakeline.functions.cleaning import id_as_number
from stakeline.functions.money import exact_sum
from stakeline.functions.phones import is_usable_phone
from stakeline.operators.facts import get_latest_versions, get_version_ordering
from stakeline.operators.labels import AT_RISK
from stakeline.operators.ranking import get_top_n, get_top_n_per_group
from stakeline.runtime import materialize
from stakeline.sources.layouts import USER
from stakeline.vocabulary import ACCOUNT_NORMAL

TRACKED_ATTRIBUTES = ("vip_level", "channel_raw", "account_status_raw")


def users_by_id(users: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Return the users that exactly match ``ids``, with a ``list_rank`` in ID order."""
    return get_top_n(
        users.filter(col("user_id").isin(list(ids))),
        [asc("user_id")],
        len(ids),
        "list_rank",
    )


def top_users_by_id(users: DataFrame, limit: int, numeric: bool = False) -> DataFrame:
    """Return the users with the highest IDs, compared as strings or as numbers, with a ``list_rank``."""
    numeric_order = [id_as_number(col("user_id")).desc_nulls_last(), asc("user_id")]
    return get_top_n(
        users, numeric_order if numeric else [desc("user_id")], limit, "list_rank"
    )


def top_users_at_risk(
    states: DataFrame, phone_book: DataFrame, per_channel: int = 20
) -> DataFrame:
    """Return each channel's top depositors who are slowing or high-risk, flagging those with a usable phone number."""
    at_risk = states.filter(f"account_status_raw = '{ACCOUNT_NORMAL}' AND {AT_RISK}")
    value_order = [desc("total_recharge_amount"), asc("user_id")]
    top_users = get_top_n_per_group(
        at_risk, ["channel_raw"], value_order, per_channel, "value_rank"
    )
    reachable = phone_book.filter(is_usable_phone(col("mobile_number"))).selectExpr(
        "user_id", "true AS has_phone"
    )
    return (
        top_users.select(
            "user_id",
            "channel_raw",
            "value_rank",
            "state_4",
            "b_gap",
            "r_gap",
            "total_recharge_amount",
        )
        .join(reachable, "user_id", "left")
        .fillna({"has_phone": False})
    )


def orphan_activity(profile: DataFrame, users: DataFrame) -> DataFrame:
    """Summarize activity for user IDs that have transactions but no account row, and so are never labeled."""
    amount_columns = (
        "recharge_amt_success",
        "withdraw_amt_success",
        "bet_amt",
        "bonus_amt",
    )
    totals = profile.groupBy("user_id").agg(
        count("biz_date").alias("active_days"),
        F.min("biz_date").alias("first_day"),
        F.max("biz_date").alias("last_day"),
        *(exact_sum(name).alias(name) for name in amount_columns),
    )
    # Avoid an anti-join: Spark would push it below the aggregation and the union, scanning users once per source.
    accounts = users.selectExpr("user_id", "true AS known")
    return (
        totals.join(accounts, "user_id", "left").filter("known IS NULL").drop("known")
    )


def attribute_history(
    staged_users: DataFrame, attributes: Sequence[str] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Build an SCD Type 2 history of user attributes, with validity periods based on ingestion time.

    A user may appear in every file, so this avoids sorting the full timeline. Changes are detected within each load
    day, starting from the latest version of the preceding days, and only the changed rows are then sorted.
    """
    user_day_key = ["user_id", "load_day"]
    version = f"struct({', '.join(get_version_ordering(USER))}, struct({', '.join(attributes)}) AS attributes) AS version"
    loads = get_latest_versions(staged_users, USER, within=["ingested_at"])
    loads = materialize(
        loads.selectExpr(
            "user_id", "CAST(ingested_at AS date) AS load_day", "ingested_at", version
        )
    )
    prior_days_window = "OVER (PARTITION BY user_id ORDER BY load_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    daily_latest = loads.groupBy(*user_day_key).agg(F.max("version").alias("winner"))
    opening_versions = daily_latest.selectExpr(
        *user_day_key, f"max(winner) {prior_days_window} AS opening"
    )

    intraday_window = "OVER (PARTITION BY user_id, load_day ORDER BY ingested_at)"
    changes = (
        loads.join(opening_versions, user_day_key)
        .withColumn(
            "known",
            expr(f"greatest(opening, max(version) {intraday_window}).attributes"),
        )
        .withColumn(
            "before",
            expr(f"coalesce(lag(known) {intraday_window}, opening.attributes)"),
        )
        .filter("NOT known <=> before")
    )
    user_window = "OVER (PARTITION BY user_id ORDER BY ingested_at)"
    return changes.selectExpr(
        "user_id",
        f"row_number() {user_window} AS period_no",
        "known.*",
        "ingested_at AS valid_from",
        f"lead(ingested_at) {user_window} AS valid_to",
    )
