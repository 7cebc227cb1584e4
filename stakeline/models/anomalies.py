"""Score accounts for anomalies in bonuses, withdrawals, betting and shared identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, max_by

from stakeline.functions.cleaning import clean_id
from stakeline.functions.expressions import (
    to_select_exprs,
    to_aliased_columns,
    struct_sql,
)
from stakeline.functions.money import exact_sum
from stakeline.operators.joins import lookup
from stakeline.reports.networks import account_identifiers
from stakeline.runtime import Materializer, materialize, scratch
from stakeline.vocabulary import REVIEW_ABUSES, REVIEW_CLEAN

ANOMALY_THRESHOLD = 4.0

_AMOUNTS = {
    "deposited": "recharge_amt_success",
    "withdrawn": "withdraw_amt_success",
    "staked": "bet_amt",
    "bonuses": "bonus_amt",
}

# Higher signal values are more suspicious. Additive smoothing keeps ratios of small amounts close to one.
_SMOOTHING_AMOUNT = 100
SIGNALS = {
    "bonus_to_deposit": f"ln((bonuses + {_SMOOTHING_AMOUNT}) / (deposited + {_SMOOTHING_AMOUNT}))",
    "cash_out_to_deposit": f"ln((withdrawn + {_SMOOTHING_AMOUNT}) / (deposited + {_SMOOTHING_AMOUNT}))",
    "cash_out_to_stake": f"ln((withdrawn + {_SMOOTHING_AMOUNT}) / (staked + {_SMOOTHING_AMOUNT}))",
    "bets_per_day": "log1p(bets / active_days)",
    "claims_per_day": "log1p(claims / active_days)",
    "shared_card_or_phone": "log1p(sharing_detail)",
    "shared_address": "log1p(sharing_address)",
}

# The z-score of the normal distribution's 95th percentile, and a minimum spread for signals that are mostly zero.
_NORMAL_P95 = 1.645
_MIN_SPREAD = 0.25


def _count_linked_accounts(user_versions: DataFrame, keep: Materializer) -> DataFrame:
    """Return each user's maximum number of other accounts sharing a card or phone, and sharing an IP address."""
    ip_addresses = user_versions.selectExpr(
        "user_id", "'address' AS kind", "trim(register_ip) AS detail"
    )
    identifiers = keep(
        account_identifiers(user_versions).union(
            ip_addresses.filter("detail NOT IN ('', '-', '--')").distinct()
        )
    )
    shared_counts = keep(
        identifiers.groupBy("kind", "detail")
        .agg(expr("count(*) - 1 AS others"))
        .filter("others > 0")
    )
    return (
        lookup(identifiers, shared_counts, ["kind", "detail"])
        .groupBy("user_id")
        .agg(
            expr("max(others) FILTER (WHERE kind != 'address') AS sharing_detail"),
            expr("max(others) FILTER (WHERE kind = 'address') AS sharing_address"),
        )
    )


def score_account_anomalies(
    user_versions: DataFrame, profile: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the totals, ``anomaly_score`` and ``main_signal`` of every account with dated activity.

    Each signal is converted to a robust z-score using its median and upper spread. Unlike means, quantiles are not
    skewed by the outliers being detected. The score is the L2 norm of the positive z-scores, so several mild anomalies
    add up. A high score warrants manual review but is not proof of abuse.
    """
    amounts = [
        greatest(exact_sum(column), lit(0)).cast("double").alias(name)
        for name, column in _AMOUNTS.items()
    ]
    totals = (
        profile.groupBy("user_id")
        .agg(
            count("biz_date").alias("active_days"),
            F.sum("bet_cnt").alias("bets"),
            F.sum("bonus_cnt").alias("claims"),
            *amounts,
        )
        .filter("active_days > 0")
    )
    with scratch(profile.sparkSession) as keep:
        registered = totals.join(user_versions.select("user_id").distinct(), "user_id")
        accounts = materialize(
            registered.join(
                _count_linked_accounts(user_versions, keep), "user_id", "left"
            ).fillna(0)
        )

    quantiles = accounts.selectExpr(
        *(
            f"percentile_approx({signal}, array(0.5, 0.95))"
            for signal in SIGNALS.values()
        )
    )
    z_scores = {}
    for (name, signal), signal_quantiles in zip(SIGNALS.items(), quantiles.first()):
        median, p95 = signal_quantiles or (0.0, 0.0)
        z_scores[name] = (
            f"greatest(({signal} - ({median}D)) / {max((p95 - median) / _NORMAL_P95, _MIN_SPREAD)}D, 0)"
        )
    score = f"sqrt({' + '.join(f'{name} * {name}' for name in SIGNALS)})"
    signal_structs = ", ".join(
        struct_sql(excess=name, name=repr(name)) for name in SIGNALS
    )
    return accounts.selectExpr("*", *to_select_exprs(z_scores)).selectExpr(
        "user_id",
        f"{score} AS anomaly_score",
        f"{score} >= {threshold}D AS is_flagged",
        f"IF({score} > 0, greatest({signal_structs}).name, NULL) AS main_signal",
        *accounts.columns[1:],
    )


def compute_review_hit_rates(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Summarise the risk team's review outcomes for the accounts at or above each integer ``min_score``.

    Only an account's latest decided review is used. ``hit_rate`` is the fraction of reviewed accounts at or above the
    score that are abusers, and ``recall`` is the fraction of all scored abusers at or above it. Reviews are mostly
    prompted by tips rather than sampled at random, so unreviewed accounts with the same score are less likely abusers.
    """
    decided_reviews = reviews.filter(col("verdict").isin(REVIEW_CLEAN, *REVIEW_ABUSES))
    verdicts = decided_reviews.groupBy(clean_id(col("user_id")).alias("user_id")).agg(
        (max_by("verdict", "review_id") != REVIEW_CLEAN).alias("is_abuser")
    )
    count_exprs = {
        "accounts": "count(*)",
        "reviewed": "count(is_abuser)",
        "abusers": "count_if(is_abuser)",
    }
    buckets = scores.join(verdicts, "user_id", "left").groupBy(
        expr("int(anomaly_score) AS min_score")
    )
    # An unpartitioned window is safe because there are at most a few dozen score buckets.
    cumulative_counts = buckets.agg(*to_aliased_columns(count_exprs)).selectExpr(
        "min_score",
        *(
            f"sum({name}) OVER (ORDER BY min_score DESC) AS {name}"
            for name in count_exprs
        ),
    )
    return cumulative_counts.selectExpr(
        "*",
        "try_divide(abusers, reviewed) AS hit_rate",
        "try_divide(abusers, max(abusers) OVER ()) AS recall",
    )
