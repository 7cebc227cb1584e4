"""Predict user behaviour over the next two weeks with models trained on point-in-time features.

Inputs are limited to facts dated up to the cut-off, the registration time and the referrer. Login times, levels, account
status and the platform's own totals hold only current values and would leak future data into historical examples.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta
from uuid import uuid4

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, expr

from stakeline.functions.dates import date_literal
from stakeline.functions.expressions import to_select_exprs
from stakeline.operators.as_of import WindowSum, get_users_as_of
from stakeline.operators.features import (
    LAST_DAY_METRICS,
    OUTCOME_DAYS,
    OUTCOME_METRICS,
    RECENCY_FEATURES,
    RECENCY_METRICS,
    HAS_RETURNED,
)
from stakeline.runtime import literal_table, scratch
from stakeline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXAMPLES_PER_TASK = 250_000
MIN_TRAINING_TASKS = 8
SEED = 7
REGULARISATION = 0.01

_HALF_LIVES = (1, 4, 16)
_WINDOWS = (3, 7, 14)
_MEASURES = (
    "active",
    "bet_cnt",
    "bet_amt",
    "recharge_cnt_success",
    "recharge_cnt_total",
    "recharge_amt_success",
)
_TOTALS = {
    **{
        f"{measure}_{days}d": WindowSum.trailing(measure, days)
        for measure in _MEASURES
        for days in _WINDOWS
    },
    **{
        f"{measure}_14d": WindowSum.trailing(measure, 14)
        for measure in ("withdraw_amt_success", "bonus_cnt")
    },
}


def _log1p_sql(value: str) -> str:
    return f"log1p(greatest(double({value}), 0))"


def _feature_array_sql() -> str:
    """Build SQL for the feature array.

    Gaps are encoded as recency scores that decay exponentially from 1 (today) to 0 (never), so gaps longer than any
    seen in training need no extrapolation. Totals are log-transformed.
    """
    gaps = "b_gap, r_gap, least(b_gap, r_gap), reg_gap, datediff(as_of_date, last_recharge_attempt_day)"
    recencies = (
        f"transform(array({gaps}), gap -> coalesce(pow(0.5D, abs(gap) / {days}), 0))"
        for days in _HALF_LIVES
    )
    totals = ", ".join(
        [*_TOTALS, "try_divide(total_recharge_amount, total_recharge_count)"]
    )
    is_referred = "double(coalesce(parent_user_id NOT IN ('', '0'), false))"
    return f"concat({', '.join(recencies)}, transform(array({totals}), total -> {_log1p_sql('total')}), array({is_referred}))"


@dataclass(frozen=True)
class PropensityTask:
    """Predict the probability of a binary ``outcome`` for a ``population`` using logistic regression."""

    name: str
    population: str
    outcome: str
    actual_column: str
    predicted_column: str

    @property
    def label(self) -> str:
        return f"double({self.outcome})"

    def fit(self, examples: DataFrame) -> Model:
        return LogisticRegression(
            family="binomial", regParam=REGULARISATION, tol=0.001
        ).fit(examples)

    def predict(self, path: str, examples: DataFrame) -> DataFrame:
        scored = LogisticRegressionModel.load(path).transform(examples)
        return scored.withColumn(
            self.predicted_column, F.round(vector_to_array(col("probability"))[1], 6)
        )

    def quality(self, scores: DataFrame) -> dict[str, float | None]:
        labels_and_scores = scores.selectExpr(
            f"double({self.actual_column}) AS label",
            f"{self.predicted_column} AS score",
        )
        losses = labels_and_scores.selectExpr(
            "count(*) AS users",
            "-avg(ln(greatest(IF(label = 1, score, 1 - score), 1e-6))) AS log_loss",
            "-coalesce(avg(label) * ln(avg(label)) + avg(1 - label) * ln(avg(1 - label)), 0) AS constant_log_loss",
        )
        roc_auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            labels_and_scores
        )
        return {**losses.first().asDict(), "roc_area": roc_auc}


@dataclass(frozen=True)
class RegressionTask:
    """Predict a monetary amount for a ``population`` using a random forest, on a log scale as amounts are skewed."""

    name: str
    population: str
    outcome: str
    actual_column: str
    predicted_column: str

    @property
    def label(self) -> str:
        return _log1p_sql(self.outcome)

    def fit(self, examples: DataFrame) -> Model:
        return RandomForestRegressor(
            numTrees=24, maxDepth=6, minInstancesPerNode=12, seed=SEED
        ).fit(examples)

    def predict(self, path: str, examples: DataFrame) -> DataFrame:
        scored = RandomForestRegressionModel.load(path).transform(examples)
        return scored.withColumn(self.predicted_column, F.round(expm1("prediction"), 2))

    def quality(self, scores: DataFrame) -> dict[str, float | None]:
        actual = _log1p_sql(self.actual_column)
        predicted = _log1p_sql(self.predicted_column)
        errors = scores.selectExpr(
            "count(*) AS users",
            f"avg(pow({actual} - {predicted}, 2)) AS squared_log_error",
            f"var_pop({actual}) AS constant_squared_log_error",
        )
        return errors.first().asDict()


Task = PropensityTask | RegressionTask

CHURN = PropensityTask(
    "churn",
    "least(b_gap, r_gap) < 28",
    f"NOT {HAS_RETURNED}",
    "churned",
    "churn_probability",
)
FIRST_DEPOSIT = PropensityTask(
    "first_deposit",
    "total_recharge_count = 0 AND reg_gap >= 0",
    "next_deposits > 0",
    "converted",
    "deposit_probability",
)
DEPOSIT_VALUE = RegressionTask(
    "deposit_value",
    "total_recharge_count > 0",
    "double(greatest(next_amount, 0))",
    "actual_amount",
    "predicted_amount",
)


def build_examples(
    task: Task, users: DataFrame, profile: DataFrame, cutoffs: Collection[date]
) -> DataFrame:
    """Return the task's population at each cut-off, with point-in-time ``features`` and the outcome as ``label``."""
    daily_activity = profile.withColumn(
        "active", expr("int(bet_cnt > 0 OR recharge_cnt_success > 0)")
    )
    metrics = {**LAST_DAY_METRICS, **RECENCY_METRICS, **_TOTALS, **OUTCOME_METRICS}
    snapshots = get_users_as_of(
        users.select("user_id", "register_time", "parent_user_id"),
        daily_activity,
        cutoffs,
        metrics,
    )
    return (
        snapshots.selectExpr("*", *to_select_exprs(RECENCY_FEATURES))
        .filter(task.population)
        .select(
            "user_id",
            "as_of_date",
            array_to_vector(expr(_feature_array_sql())).alias("features"),
            expr(f"{task.outcome} AS {task.actual_column}"),
            expr(f"{task.label} AS label"),
        )
    )


def train(warehouse: Warehouse, task: Task, examples: DataFrame) -> str:
    """Fit a model, save it to a new directory and return the path."""
    if not (count := examples.count()):
        raise ValueError(
            f"nobody is in the population of {task.name} at the training cut-offs"
        )
    # Partition and sort based only on the data so that seeded sampling, and therefore the model, is reproducible.
    num_partitions = max(MIN_TRAINING_TASKS, count // EXAMPLES_PER_TASK)
    partitioned = examples.repartition(num_partitions, "user_id").sortWithinPartitions(
        "user_id", "as_of_date"
    )
    path = f"{warehouse.root}/models/{task.name}/{uuid4().hex}"
    task.fit(partitioned).save(path)
    return path


def score(task: Task, model_path: str, examples: DataFrame) -> DataFrame:
    """Return a saved model's predictions for :func:`build_examples` rows, with the outcomes observed so far."""
    return task.predict(model_path, examples).select(
        "user_id", task.actual_column, task.predicted_column
    )


def train_and_validate(
    warehouse: Warehouse,
    task: Task,
    users: DataFrame,
    profile: DataFrame,
    cutoffs: Collection[date],
    held_out: date,
) -> DataFrame:
    """Train on ``cutoffs`` and return the saved model's predictions for the ``held_out`` date.

    The tables ``<task>_scores`` and ``<task>_quality`` and the note ``<task>_model`` are committed in one transaction.
    """
    if max(cutoffs) + timedelta(days=OUTCOME_DAYS) > held_out:
        raise ValueError("training outcomes must end by the held-out day")
    is_held_out = col("as_of_date") == date_literal(held_out)
    with scratch(warehouse.spark) as keep, warehouse.transaction():
        examples = keep(build_examples(task, users, profile, [*cutoffs, held_out]))
        path = warehouse.notes[f"{task.name}_model"] = train(
            warehouse, task, examples.filter(~is_held_out)
        )
        scores = warehouse.replace(
            f"{task.name}_scores", score(task, path, examples.filter(is_held_out))
        )
        metrics = task.quality(scores)
        metric_rows = [
            (held_out, name, None if value is None else float(value))
            for name, value in metrics.items()
        ]
        report = literal_table(
            warehouse.spark, metric_rows, "as_of_date date, metric string, value double"
        )
        warehouse.replace(f"{task.name}_quality", report)
    log.info("%s model on %s: %s", task.name, held_out, metrics)
    return scores
