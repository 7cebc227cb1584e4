"""Calibrate the label rules: compute feature quantiles and grid search for the most predictive parameters."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial
from itertools import chain, product, starmap
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, posexplode

from stakeline.functions.expressions import (
    to_select_exprs,
    array_sql,
    to_aliased_columns,
    inline_sql,
    struct_sql,
)
from stakeline.operators.as_of import WindowSum, get_users_as_of
from stakeline.operators.features import (
    GAPS,
    OUTCOME_METRICS,
    HAS_PROFILE_METRIC,
    RECENCY_METRICS,
    window_features_sql,
    get_window_metric_specs,
)
from stakeline.operators.labels import label_sql, with_labels
from stakeline.parameters import Parameters
from stakeline.runtime import literal_table, run_together, scratch

THRESHOLDED_FEATURES = (
    "b_gap",
    "r_gap",
    "avg_recharge_per_day",
    "bet_drop",
    "rech_drop",
    "wd_rate_long",
    "pay_fail_rate_long",
)
PERCENTILES = (10, 25, 50, 75, 90, 99)

# Candidate values for each parameter, in addition to its current value.
PARAM_GRID = {
    "stable_b_gap_threshold": (1, 2, 3, 4, 6),
    "stable_r_gap_threshold": (3, 5, 7, 10, 14),
    "lost_b_gap_threshold": (5, 7, 10, 14, 21),
    "lost_r_gap_threshold": (7, 10, 14, 18, 25),
    "bet_drop_short_days": (2, 3, 5, 7),
    "bet_drop_long_days": (14, 21, 28),
    "bet_drop_threshold": (0.1, 0.25, 0.4, 0.55, 0.7, 0.9),
    "rech_drop_threshold": (0.1, 0.25, 0.4, 0.5, 0.7, 0.9),
    "wd_short_days": (3, 5, 7),
    "wd_long_days": (14, 21, 28),
    "wd_rate_long_threshold": (0.25, 0.5, 0.75, 1.0, 1.25),
    "p_short_days": (3, 5, 7),
    "p_long_days": (14, 21, 28),
    "pay_friction_fail_rate_threshold": (0.2, 0.3, 0.4, 0.5, 0.6, 0.8),
    "pay_friction_short_days": (1, 2, 3),
    "pay_friction_long_days": (3, 5, 7, 14),
}

# The first parameter in each pair must be less than the second for the labels to be meaningful.
_ORDERED_PARAM_PAIRS = (
    ("stable_b_gap_threshold", "lost_b_gap_threshold"),
    ("stable_r_gap_threshold", "lost_r_gap_threshold"),
    *(
        (f"{prefix}_short_days", f"{prefix}_long_days")
        for prefix in ("bet_drop", "wd", "p", "pay_friction")
    ),
)

ParamGrid = Mapping[str, Sequence[float]]


def compute_feature_quantiles(
    features: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate quantiles (0.1% rank error) using one mergeable sketch per thresholded feature."""
    fractions = array_sql(f"{percentile / 100}D" for percentile in percentiles)
    summaries = array_sql(
        struct_sql(
            feature_name=repr(name),
            value_count=f"count({name})",
            quantiles=f"percentile_approx(double({name}), {fractions}, 2000)",
        )
        for name in THRESHOLDED_FEATURES
    )
    return (
        features.agg(expr(f"{summaries} AS summaries"))
        .selectExpr("inline(summaries)")
        .select(
            "*", posexplode(lit(list(percentiles))).alias("position", "percent_point")
        )
        .selectExpr(
            "feature_name",
            "percent_point",
            "value_count",
            "quantiles[position] AS quantile_value",
        )
    )


class _TuningResult(NamedTuple):
    threshold_key: str
    current_value: float
    tuned_value: float
    label_name: str
    candidates: int
    current_bits: float | None
    tuned_bits: float | None
    current_held_out_bits: float | None
    tuned_held_out_bits: float | None


_TUNING_RESULT_SCHEMA = """threshold_key string, current_value double, tuned_value double, label_name string, candidates int,
    current_bits double, tuned_bits double, current_held_out_bits double, tuned_held_out_bits double"""


@dataclass(frozen=True)
class _SearchSpec:
    """The tunable parameters of one label: window lengths and the thresholds applied to each input feature."""

    label: str
    windows: tuple[str, ...]
    inputs: Mapping[str, tuple[str, ...]]
    other_labels: tuple[str, ...] = ()
    stand_ins: Mapping[str, str] = field(default_factory=dict)

    @property
    def thresholds(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(chain(*self.inputs.values())))


_FAIL_RATE_THRESHOLDS = ("pay_friction_fail_rate_threshold",)
_WITHDRAWAL_RATE_THRESHOLDS = {"wd_rate_long": ("wd_rate_long_threshold",)}

# Labels share no parameters, so each gets an independent exhaustive search. The second stage depends on the first.
_SEARCH_STAGES = (
    (
        _SearchSpec(
            "state_4",
            (),
            {
                "b_gap": ("stable_b_gap_threshold", "lost_b_gap_threshold"),
                "r_gap": ("stable_r_gap_threshold", "lost_r_gap_threshold"),
            },
        ),
        _SearchSpec(
            "reason_code",
            ("bet_drop_short_days", "bet_drop_long_days"),
            {
                "bet_drop": ("bet_drop_threshold",),
                "rech_drop": ("rech_drop_threshold",),
            },
        ),
        _SearchSpec("funding_type", ("wd_long_days",), _WITHDRAWAL_RATE_THRESHOLDS),
        _SearchSpec(
            "pay_friction_tag",
            ("pay_friction_short_days", "pay_friction_long_days"),
            {
                "pay_fail_rate_short": _FAIL_RATE_THRESHOLDS,
                "pay_fail_rate_long": _FAIL_RATE_THRESHOLDS,
            },
        ),
    ),
    (
        _SearchSpec(
            "profit_reason_tag",
            ("p_short_days", "p_long_days"),
            {"p_short": (), "p_long": ()},
            other_labels=("state_4", "reason_code", "funding_type"),
        ),
        # No label uses the short-window withdrawal rate, so tune its window by substituting it for the long-window one.
        _SearchSpec(
            "funding_type",
            ("wd_short_days",),
            _WITHDRAWAL_RATE_THRESHOLDS,
            stand_ins={"wd_rate_long": "wd_rate_short"},
        ),
    ),
)


def _expand_grid(names: Sequence[str], grid: ParamGrid) -> list[dict[str, float]]:
    return [
        dict(zip(names, values)) for values in product(*(grid[name] for name in names))
    ]


def _is_ordered(values: Mapping[str, float]) -> bool:
    return all(
        values[low] < values[high]
        for low, high in _ORDERED_PARAM_PAIRS
        if low in values and high in values
    )


def _sum_column_name(window_sum: WindowSum) -> str:
    return f"{window_sum.measure}_{1 - window_sum.first}d"


def _iter_candidate_sums(
    parameters: Parameters, grid: ParamGrid
) -> Iterator[WindowSum]:
    for name in filter(lambda name: name.endswith("_days"), grid):
        for days in grid[name]:
            yield from get_window_metric_specs(
                replace(parameters, **{name: days})
            ).values()


def _feature_sql(parameters: Parameters) -> dict[str, str]:
    sum_columns = {
        name: _sum_column_name(window_sum)
        for name, window_sum in get_window_metric_specs(parameters).items()
    }
    return GAPS | window_features_sql(parameters, sum_columns)


def _bucketize_sql(value: str, splits: Collection[float]) -> str:
    """Build SQL that rounds ``value`` down to the nearest split, preserving its ``>=`` comparison with every split."""
    if not splits:
        return f"sign({value})"
    when_clauses = " ".join(
        f"WHEN {value} >= {split}D THEN {split}D"
        for split in sorted(splits, reverse=True)
    )
    return f"CASE {when_clauses} WHEN {value} IS NOT NULL THEN double('-inf') END"


def _compute_mutual_information(counts: DataFrame) -> DataFrame:
    """Compute the mutual information of ``value`` and ``outcome`` in bits, per candidate and search/held-out split."""
    group_keys = "windows, thresholds, held_out"
    probabilities = counts.selectExpr(
        "*",
        f"users / sum(users) OVER (PARTITION BY {group_keys}) AS joint",
        f"users / sum(users) OVER (PARTITION BY {group_keys}, value) AS given_value",
        f"sum(users) OVER (PARTITION BY {group_keys}, outcome) / sum(users) OVER (PARTITION BY {group_keys}) AS overall",
    )
    return probabilities.groupBy(*group_keys.split(", ")).agg(
        expr("sum(joint * log2(given_value / overall)) AS bits")
    )


def _count_label_outcomes(
    examples: DataFrame, search: _SearchSpec, parameters: Parameters, grid: ParamGrid
) -> DataFrame:
    """Count ``users`` by label ``value`` and outcome for each pair of ``windows`` and ``thresholds`` grid indices.

    Users are pre-aggregated by window combination and bucketized input. Thresholds are then evaluated on those counts,
    so the number of rows is bounded by the grid.
    """

    def inputs_sql(index: int, lengths: Mapping[str, float]) -> str:
        features = _feature_sql(replace(parameters, **lengths))
        return struct_sql(
            windows=index,
            **{
                name: features[search.stand_ins.get(name, name)]
                for name in search.inputs
            },
        )

    def thresholds_sql(index: int, values: Mapping[str, float]) -> str:
        return struct_sql(
            thresholds=index, **{name: f"{value}D" for name, value in values.items()}
        )

    if search.other_labels:
        with_features = examples.selectExpr(
            "*", *to_select_exprs(_feature_sql(parameters))
        )
        examples = with_labels(with_features, parameters, search.other_labels)
    group_keys = ["held_out", "outcome", *search.other_labels]
    bucket_exprs = {
        name: _bucketize_sql(
            name, {split for threshold in thresholds for split in grid[threshold]}
        )
        for name, thresholds in search.inputs.items()
    }
    return (
        examples.selectExpr(
            *group_keys,
            inline_sql(
                starmap(inputs_sql, enumerate(_expand_grid(search.windows, grid)))
            ),
        )
        .groupBy(*group_keys, "windows", *to_aliased_columns(bucket_exprs))
        .count()
        .selectExpr(
            "*",
            inline_sql(
                starmap(
                    thresholds_sql, enumerate(_expand_grid(search.thresholds, grid))
                )
            ),
        )
        .groupBy(
            "windows",
            "thresholds",
            "held_out",
            "outcome",
            expr(label_sql(search.label, None)).alias("value"),
        )
        .agg(F.sum("count").alias("users"))
    )


def _run_search(
    examples: DataFrame, search: _SearchSpec, parameters: Parameters, grid: ParamGrid
) -> list[_TuningResult]:
    """Grid search one label's parameters, collecting only the scores to the driver. Ties favour the current values."""
    scores = _compute_mutual_information(
        _count_label_outcomes(examples, search, parameters, grid)
    ).collect()
    search_scores = {
        (row.windows, row.thresholds): row.bits for row in scores if not row.held_out
    }
    held_out_scores = {
        (row.windows, row.thresholds): row.bits for row in scores if row.held_out
    }
    candidates = {
        (window_idx, threshold_idx): lengths | values
        for window_idx, lengths in enumerate(_expand_grid(search.windows, grid))
        for threshold_idx, values in enumerate(_expand_grid(search.thresholds, grid))
    }
    current_key = next(
        key
        for key, values in candidates.items()
        if replace(parameters, **values) == parameters
    )
    valid_keys = [
        current_key,
        *(key for key, values in candidates.items() if _is_ordered(values)),
    ]
    best_key = max(valid_keys, key=lambda key: round(search_scores.get(key, 0), 9))
    bits = (
        search_scores.get(current_key),
        search_scores.get(best_key),
        held_out_scores.get(current_key),
        held_out_scores.get(best_key),
    )
    return [
        _TuningResult(
            name,
            float(getattr(parameters, name)),
            float(value),
            search.label,
            len(candidates),
            *bits,
        )
        for name, value in candidates[best_key].items()
    ]


def _build_tuning_examples(
    users: DataFrame,
    profile: DataFrame,
    window_sums: Iterable[WindowSum],
    dates: Collection[date],
    held_out: date,
) -> DataFrame:
    """Build one row per registered user and date, with all candidate window sums and a four-class outcome."""
    sums = {_sum_column_name(window_sum): window_sum for window_sum in window_sums}
    metrics = RECENCY_METRICS | HAS_PROFILE_METRIC | OUTCOME_METRICS | sums
    accounts = users.select("user_id", "register_time")
    return get_users_as_of(
        accounts, profile, [*dates, held_out], metrics, registered_only=True
    ).selectExpr(
        *("as_of_date", "last_bet_day", "last_recharge_day", "has_profile"),
        *(f"double({name}) AS {name}" for name in sums),
        f"as_of_date = DATE '{held_out}' AS held_out",
        "int(next_bets > 0) + 2 * int(next_deposits > 0) AS outcome",
    )


def tune_parameters(
    users: DataFrame,
    profile: DataFrame,
    current: Parameters,
    dates: Collection[date],
    held_out: date,
    grid: ParamGrid = PARAM_GRID,
) -> DataFrame:
    """Grid search for the parameters whose labels on ``dates`` best predict bets and deposits in the next two weeks.

    Each label is scored by its mutual information with that outcome, in bits. Returns one row per parameter, with the
    current and tuned scores on the search dates and the ``held_out`` date. The tuned values are not applied.
    """
    spark = users.sparkSession
    grid = {
        name: sorted({getattr(current, name), *grid.get(name, ())})
        for name in Parameters.names()
    }
    tuned, results = current, {}
    with scratch(spark) as keep:
        examples = keep(
            _build_tuning_examples(
                users, profile, _iter_candidate_sums(current, grid), dates, held_out
            )
        )
        for stage in _SEARCH_STAGES:
            searches = [
                partial(_run_search, examples, search, tuned, grid) for search in stage
            ]
            for result in chain.from_iterable(run_together(spark, searches)):
                results.setdefault(result.threshold_key, result)
            tuned_values = {
                name: result.tuned_value for name, result in results.items()
            }
            tuned = Parameters.from_thresholds(asdict(current) | tuned_values)
            grid |= {name: [getattr(tuned, name)] for name in tuned_values}
    return literal_table(
        spark, [results[name] for name in Parameters.names()], _TUNING_RESULT_SCHEMA
    )
