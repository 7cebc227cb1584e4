"""Forecast the churn state distribution with a Markov chain fitted to observed daily transitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    element_at,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    transform,
    zip_with,
)

from stakeline.functions.expressions import array_sql, to_aliased_columns
from stakeline.vocabulary import CHURN_STATES


def _state_array_sql(element_sql: Callable[[str], str]) -> str:
    """Build a SQL array by calling ``element_sql`` with each churn state as a SQL literal."""
    return array_sql(element_sql(repr(state)) for state in CHURN_STATES)


def _transition_count_sql(state: str) -> str:
    return f"sum(IF(state_4 = {state}, day_count - 1, 0) + int(next_state <=> {state}))"


def _user_count_sql(state: str) -> str:
    return f"coalesce(sum(users) FILTER (WHERE state_4 = {state}), 0)"


def _transition_probabilities_sql(state: str) -> str:
    probabilities = "transform(moves, count -> try_divide(count, all_moves))"
    identity_row = _state_array_sql(lambda to_state: f"double({to_state} = {state})")
    return f"coalesce(first({probabilities}) FILTER (WHERE state_4 = {state} AND all_moves > 0), {identity_row})"


def _apply_transition_matrix(user_counts: Column) -> Column:
    """Multiply the per-state user counts by the transition matrix in the ``shares`` column."""
    flows = zip_with(
        user_counts,
        "shares",
        lambda count, row: transform(row, lambda prob: count * prob),
    )
    zeros = array_repeat(lit(0.0), len(CHURN_STATES))
    return aggregate(
        flows,
        zeros,
        lambda acc, row: zip_with(acc, row, lambda left, right: left + right),
    )


def forecast_state_distribution(spells: DataFrame, days: int = 28) -> DataFrame:
    """Forecast users per state from the last day of ``spells`` up to ``days`` days ahead, excluding new users.

    One aggregation yields the current distribution and transition counts; the chain then runs on a single 7 x 7
    matrix. A state with no observed transitions, including self-transitions, is treated as absorbing.
    """
    state_counts = spells.groupBy("state_4").agg(
        expr("double(count_if(next_state IS NULL)) AS users"),
        expr(f"{_state_array_sql(_transition_count_sql)} AS moves"),
        expr("sum(day_count) - count_if(next_state IS NULL) AS all_moves"),
    )
    markov_chain = state_counts.agg(
        *to_aliased_columns(
            {
                "today": _state_array_sql(_user_count_sql),
                "shares": _state_array_sql(_transition_probabilities_sql),
            }
        )
    )
    distributions = aggregate(
        array_repeat(lit(1), days),
        array("today"),
        lambda acc, _: array_append(acc, _apply_transition_matrix(element_at(acc, -1))),
    )
    daily_forecast = markov_chain.select(
        posexplode(distributions).alias("days_ahead", "mix")
    )
    return daily_forecast.select(
        "days_ahead",
        explode(map_from_arrays(lit(list(CHURN_STATES)), "mix")).alias(
            "state_4", "expected_users"
        ),
    )
