"""Graph reports on referral trees and linked accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull

from stakeline.functions.money import exact_sum
from stakeline.operators.graphs import connected_components, find_roots, sum_descendants
from stakeline.operators.joins import lookup
from stakeline.runtime import materialize, scratch

LINK_COLUMNS = ("bank_card", "phone")


def referral_roots(users: DataFrame) -> DataFrame:
    """Return each user's root referrer and depth in the referral tree. A user whose referrer is unknown is a root."""
    roots = find_roots(users.selectExpr("user_id AS node", "parent_user_id AS parent"))
    return roots.toDF("user_id", "root_user_id", "chain_depth").withColumn(
        "in_loop", isnull("root_user_id")
    )


def referral_downlines(users: DataFrame, deposit_totals: DataFrame) -> DataFrame:
    """Aggregate users, payers and deposits in each referrer's downline from per-user lifetime deposit totals."""
    nodes = users.join(deposit_totals, "user_id", "left").selectExpr(
        "user_id AS node",
        "parent_user_id AS parent",
        "IF(total_recharge_count > 0, 1L, 0L) AS payers",
        "coalesce(total_recharge_amount, 0) AS amount",
    )
    return (
        sum_descendants(nodes, ["payers", "amount"])
        .filter("descendants > 0")
        .selectExpr(
            "node AS user_id",
            "children AS direct_invitees",
            "descendants AS downline_users",
            "levels AS downline_levels",
            "payers AS downline_payers",
            "double(amount) AS downline_recharge_amount",
        )
    )


def account_identifiers(
    user_versions: DataFrame, columns: Sequence[str] = LINK_COLUMNS
) -> DataFrame:
    """Return distinct ``(user_id, kind, detail)`` rows across account versions. Only all-digit values are valid."""
    stack_args = ", ".join(
        f"""'{column}', btrim({column}, " '")""" for column in columns
    )
    identifiers = user_versions.selectExpr(
        "user_id", f"stack({len(columns)}, {stack_args}) AS (kind, detail)"
    )
    return identifiers.filter(r"detail RLIKE r'^\d+\z'").distinct()


def linked_accounts(user_versions: DataFrame, claims: DataFrame) -> DataFrame:
    """Group accounts linked directly or transitively by a shared card or phone, and total each group's bonuses.

    Accounts that share an identifier are each linked to one hub account, so the edge count grows linearly rather than
    quadratically with the number of accounts.
    """
    with scratch(user_versions.sparkSession) as materialize_temp:
        identifiers = materialize_temp(account_identifiers(user_versions))
        hubs = identifiers.groupBy("kind", "detail").agg(
            F.min("user_id").alias("hub"), count("*").alias("holders")
        )
        shared_identifiers = materialize_temp(hubs.filter("holders > 1"))
        edges = lookup(identifiers, shared_identifiers, ["kind", "detail"]).selectExpr(
            "user_id AS a", "hub AS b"
        )
        members = connected_components(edges).withColumnRenamed("node", "user_id")

    bonuses = claims.groupBy("user_id").agg(exact_sum("bonus_amt_raw").alias("bonus"))
    groups = (
        members.join(bonuses, "user_id", "left")
        .groupBy("component")
        .agg(
            F.min("user_id").alias("group_id"),
            count("*").alias("group_size"),
            exact_sum("bonus").cast("double").alias("group_bonus_amount"),
        )
    )
    return lookup(members, materialize(groups), ["component"]).drop("component")
