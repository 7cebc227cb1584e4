"""Reports on game margins, high-volume bettors and bonus costs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    expr,
    grouping_id,
)

from stakeline.functions.money import exact_sum

GAME_LEVELS = ("currency", "game_type", "platform_name", "sub_game_name")

_GAME_AMOUNTS = {
    "bet_amount": "bet_amt_raw",
    "payout_amount": "payout_amt_raw",
    "player_profit": "profit_amt_raw",
}


def game_margin_totals(bets: DataFrame) -> DataFrame:
    """Aggregate bets, players, amounts and house margin per game, with subtotals rolled up to currency.

    Bets are pre-aggregated by game and player before being expanded into the four grouping sets.
    """
    per_player = bets.groupBy(*GAME_LEVELS, "user_id").agg(
        count("*").alias("bet_count"),
        *(exact_sum(amount).alias(name) for name, amount in _GAME_AMOUNTS.items()),
    )
    grouping_sets = [GAME_LEVELS[: depth + 1] for depth in range(len(GAME_LEVELS))]
    totals = per_player.groupingSets(grouping_sets, *GAME_LEVELS).agg(
        (len(GAME_LEVELS) - 1 - bit_count(grouping_id())).alias("detail_level"),
        F.sum("bet_count").alias("bet_count"),
        count_distinct("user_id").alias("player_count"),
        *(F.sum(name).alias(name) for name in _GAME_AMOUNTS),
    )
    return totals.selectExpr(
        *("detail_level", *GAME_LEVELS, "bet_count", "player_count", *_GAME_AMOUNTS),
        "try_divide(double(-player_profit), double(bet_amount)) AS house_margin",
    )


def heavy_bettors(bet_versions: DataFrame, share: float = 0.01) -> DataFrame:
    """Return users with at least ``share`` of a week's exported bet rows. Users below ``share / 2`` are never included.

    Uses a weekly frequent-items sketch instead of exact per-user counts. Tracking ``100 / share`` users keeps the error
    below ``share / 20``, and the cutoff is midway between the inclusion and exclusion bounds.
    """
    weekly_top_k = (
        bet_versions.groupBy(
            expr("date_sub(biz_date, weekday(biz_date)) AS week_start")
        )
        .agg(
            expr(
                f"approx_top_k(user_id, {math.ceil(2 / share)}, {math.ceil(100 / share)}) AS leaders"
            ),
            expr("count(biz_date) AS week_rows"),
        )
        .filter("week_rows > 0")
    )
    top_users = weekly_top_k.selectExpr(
        "week_start", "inline(leaders) AS (user_id, estimated_rows)", "week_rows"
    )
    return top_users.filter(col("estimated_rows") >= 0.75 * share * col("week_rows"))


def bonus_totals(claims: DataFrame) -> DataFrame:
    """Aggregate claim count, total amount and distinct claimants per business day and bonus type."""
    return claims.groupBy("biz_date", "bonus_type").agg(
        count("*").alias("bonus_cnt"),
        exact_sum("bonus_amt_raw").alias("bonus_amt"),
        count_distinct("user_id").alias("user_count"),
    )
