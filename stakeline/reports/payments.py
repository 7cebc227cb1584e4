"""Reports on deposit and withdrawal friction by payment channel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, when, window

from stakeline.functions.dates import seconds_between
from stakeline.functions.expressions import to_aliased_columns, sum_columns
from stakeline.functions.money import exact_sum
from stakeline.operators.export_windows import ORDER_OVERLAP_DAYS
from stakeline.operators.joins import join_null_safe
from stakeline.operators.ranking import compute_exact_medians
from stakeline.parameters import SHIPPED_PARAMETERS
from stakeline.runtime import materialize
from stakeline.vocabulary import (
    RECHARGE_PAID,
    RECHARGE_PENDING,
    WITHDRAW_FAILED,
    WITHDRAW_PAID,
    WITHDRAW_REJECTED,
)

RETRY_SECONDS = 1800
WINDOW = "30 minutes"

_IS_PAID = f"status_raw <=> '{RECHARGE_PAID}'"
_COUNTS = {
    "order_count": "count(*)",
    "success_count": f"count_if({_IS_PAID})",
    "pending_count": f"count_if(status_raw = '{RECHARGE_PENDING}')",
}
_PENDING_RATE = "pending_count / order_count AS pending_rate"


def payment_channel_health(
    recharges: DataFrame, retry_seconds: int = RETRY_SECONDS
) -> DataFrame:
    """Report order outcomes, unpaid orders recovered by a retry, and median time to pay per channel and day.

    Orders are grouped into time buckets of ``retry_seconds``, so only the last success in the same bucket and the first
    in the next need checking. This avoids a pairwise self-join and spreads a high-volume user's orders across buckets.
    """
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    orders = materialize(
        recharges.filter("biz_date IS NOT NULL").select(
            *("user_id", "pay_channel", "biz_date", "status_raw"),
            seconds_between(epoch, col("created_time")).alias("second"),
            when(
                expr(_IS_PAID), seconds_between(col("created_time"), col("pay_time"))
            ).alias("pay_seconds"),
        )
    )
    bucket = f"floor(second / {retry_seconds})"
    successes = (
        orders.filter(_IS_PAID)
        .selectExpr(
            "user_id",
            f"stack(2, {bucket}, second, NULL, {bucket} - 1, NULL, second) AS (slot, here, in_next)",
        )
        .groupBy("user_id", "slot")
        .agg(F.max("here").alias("last_here"), F.min("in_next").alias("first_in_next"))
    )
    counts_by_second = orders.groupBy(
        "user_id", "pay_channel", "biz_date", "second"
    ).agg(*to_aliased_columns(_COUNTS))
    is_recovered = f"last_here > second OR first_in_next - second <= {retry_seconds}"
    group_keys = ["pay_channel", "biz_date"]
    daily_stats = (
        counts_by_second.selectExpr("*", f"{bucket} AS slot")
        .join(successes, ["user_id", "slot"], "left")
        .groupBy(*group_keys)
        .agg(
            *sum_columns(_COUNTS),
            expr(
                f"sum(IF({is_recovered}, order_count - success_count, 0)) AS rescued_count"
            ),
        )
        .selectExpr(*group_keys, *_COUNTS, _PENDING_RATE, "rescued_count")
    )
    return join_null_safe(
        daily_stats,
        compute_exact_medians(orders, group_keys, "pay_seconds", "median_pay_seconds"),
        group_keys,
    )


def payment_windows(
    recharges: DataFrame,
    friction_rate: float = SHIPPED_PARAMETERS.pay_friction_fail_rate_threshold,
) -> DataFrame:
    """Compute each channel's order counts and pending rate in 30-minute tumbling windows of creation time."""
    windows = recharges.groupBy(
        "biz_date", window("created_time", WINDOW), "pay_channel"
    ).agg(*to_aliased_columns(_COUNTS))
    rates = windows.selectExpr(
        "biz_date",
        "window.start AS window_start",
        "pay_channel",
        *_COUNTS,
        _PENDING_RATE,
    )
    return rates.withColumn("has_friction", col("pending_rate") >= friction_rate)


def withdrawal_backlog(
    withdrawals: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Report the count, amount and age of withdrawals still open at the end of each day, per queue and channel.

    A withdrawal is in the ``review`` queue until it is submitted to a channel, then in ``payout``. One with a final
    status but no finish time is treated as never open. ``beyond_window_count`` counts those too old to be updated by
    the nightly export. Withdrawals are pre-aggregated by user, channel and dates, then exploded per open day.
    """
    is_final = (
        f"status_raw IN ('{WITHDRAW_PAID}', '{WITHDRAW_FAILED}', '{WITHDRAW_REJECTED}')"
    )
    eligible = withdrawals.filter(
        f"apply_time IS NOT NULL AND (finish_time IS NOT NULL OR ({is_final}) IS NOT TRUE)"
    )
    date_exprs = {
        "applied_on": "date(apply_time)",
        "submitted_on": "date(submit_time)",
        "first_day": f"greatest(date(apply_time), DATE '{start_date}')",
        "last_day": f"least(date(finish_time) - 1, DATE '{end_date}')",
    }
    daily_backlog = (
        eligible.select(
            "user_id",
            "pay_channel",
            "withdraw_amt_raw",
            *to_aliased_columns(date_exprs),
        )
        .filter("first_day <= last_day")
        .groupBy("user_id", "pay_channel", *date_exprs)
        .agg(count("*").alias("records"), exact_sum("withdraw_amt_raw").alias("amount"))
        .withColumn("as_of_date", expr("explode(sequence(first_day, last_day))"))
        .withColumn("age", expr("bigint(datediff(as_of_date, applied_on))"))
    )
    queue = expr("IF(submitted_on <= as_of_date, 'payout', 'review') AS queue_name")
    return daily_backlog.groupBy("as_of_date", queue, "pay_channel").agg(
        F.sum("records").alias("open_count"),
        count_distinct("user_id").alias("user_count"),
        F.sum("amount").alias("open_amount"),
        F.max("age").alias("oldest_days"),
        expr(
            f"sum(IF(age >= {ORDER_OVERLAP_DAYS}, records, 0)) AS beyond_window_count"
        ),
    )
