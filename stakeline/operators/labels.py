"""The seven rule-based labels.

Each label is an ordered list of conditions on the features. The first matching condition determines the value, and a
comparison with a null feature never matches. Names in braces are fields of :class:`~stakeline.parameters.Parameters`.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict

from pyspark.sql import DataFrame

from stakeline import vocabulary as words
from stakeline.functions.expressions import to_select_exprs
from stakeline.parameters import Parameters

_OTHERWISE = "true"
_IS_PLAYING = "b_gap < {stable_b_gap_threshold}"
_IS_PAYING = "r_gap < {stable_r_gap_threshold}"
_IS_BETTING_DECLINING = "bet_drop < {bet_drop_threshold}"
_IS_RECHARGE_DECLINING = "rech_drop < {rech_drop_threshold}"

AT_RISK = f"state_4 IN ('{words.SLOWING}', '{words.HIGH_RISK}')"

RULES: dict[str, list[tuple[str, str | None]]] = {
    "state_4": [
        ("b_gap IS NULL AND r_gap IS NULL", words.NOT_ACTIVATED),
        ("b_gap IS NULL", words.RECHARGE_ONLY),
        ("r_gap IS NULL", words.BET_ONLY),
        (f"{_IS_PLAYING} AND {_IS_PAYING}", words.HEALTHY),
        (
            "b_gap >= {lost_b_gap_threshold} AND r_gap >= {lost_r_gap_threshold}",
            words.CHURNED,
        ),
        (f"NOT {_IS_PLAYING} AND NOT {_IS_PAYING}", words.HIGH_RISK),
        (_OTHERWISE, words.SLOWING),
    ],
    "lifecycle_tag": [
        ("total_recharge_count = 0 AND reg_gap < 3", words.NEW_NO_RECHARGE),
        ("total_recharge_count = 0", words.NEVER_RECHARGED),
        ("total_recharge_count = 1 AND r_gap >= 7", words.RECHARGED_ONCE),
        ("avg_recharge_per_day >= 400", words.HIGH_VALUE),
        ("least(b_gap, r_gap) <= 7", words.ACTIVE),
        ("least(b_gap, r_gap) < 15", words.DORMANT),
        (_OTHERWISE, words.LOST),
    ],
    "sub_state": [
        (f"{_IS_PLAYING} AND NOT {_IS_PAYING}", words.STOPPED_RECHARGING),
        (f"{_IS_PAYING} AND NOT {_IS_PLAYING}", words.STOPPED_BETTING),
    ],
    "reason_code": [
        (f"{_IS_BETTING_DECLINING} AND {_IS_RECHARGE_DECLINING}", words.BOTH_DECLINING),
        (_IS_BETTING_DECLINING, words.BETTING_DECLINING),
        (_IS_RECHARGE_DECLINING, words.RECHARGING_DECLINING),
        (_OTHERWISE, words.STABLE),
    ],
    "funding_type": [
        ("wd_rate_long >= {wd_rate_long_threshold}", words.CASHING_OUT),
        (_OTHERWISE, words.NORMAL_CYCLE),
    ],
    "pay_friction_tag": [
        (
            "pay_fail_rate_short >= {pay_friction_fail_rate_threshold}",
            words.ACUTE_FRICTION,
        ),
        (
            "pay_fail_rate_long >= {pay_friction_fail_rate_threshold}",
            words.PERSISTENT_FRICTION,
        ),
        (_OTHERWISE, words.NO_FRICTION),
    ],
    # Must come last because it depends on state_4, reason_code and funding_type.
    "profit_reason_tag": [
        ("p_short IS NULL", None),
        (
            f"p_short < 0 AND (reason_code != '{words.STABLE}' OR {AT_RISK})",
            words.LOSS_DRIVEN,
        ),
        (
            f"p_short > 0 AND funding_type = '{words.CASHING_OUT}'",
            words.LEAVING_WITH_WINNINGS,
        ),
        ("(p_short < 0) != (p_long < 0)", words.VOLATILE),
        (_OTHERWISE, words.NATURAL_DECLINE),
    ],
}

LABELS = tuple(RULES)


def label_sql(label: str, parameters: Parameters | None) -> str:
    """Build the SQL CASE expression for a label. If ``parameters`` is None, read them from same-named columns."""
    if parameters is None:
        parameter_exprs = {name: name for name in Parameters.names()}
    else:
        parameter_exprs = {
            name: f"double('{value}')" for name, value in asdict(parameters).items()
        }
    branches = (
        f"WHEN {condition.format(**parameter_exprs)} THEN {'NULL' if value is None else repr(value)}"
        for condition, value in RULES[label]
    )
    return f"CASE {' '.join(branches)} END"


def with_labels(
    features: DataFrame, parameters: Parameters, labels: Iterable[str] = LABELS
) -> DataFrame:
    """Add the given labels as columns. A rule may reference earlier labels."""
    return features.selectExpr(
        "*", *to_select_exprs({label: label_sql(label, parameters) for label in labels})
    )
