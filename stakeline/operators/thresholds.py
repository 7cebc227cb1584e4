"""Read and update the threshold table, which the operations team uses to tune the labels."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stakeline.operators.merge import outcome
from stakeline.parameters import Parameters
from stakeline.runtime import literal_table
from stakeline.sources.tables import SCHEMAS, THRESHOLDS


def compute_threshold_changes(
    thresholds: DataFrame, values: Mapping[str, float], now: datetime
) -> DataFrame:
    """Return the threshold rows to upsert for ``values``, each with its ``outcome``."""
    rows = [(key, float(value), now) for key, value in values.items()]
    incoming = literal_table(thresholds.sparkSession, rows, SCHEMAS[THRESHOLDS])
    existing_keys = thresholds.select("threshold_key", lit(True).alias("was_stored"))
    return incoming.join(existing_keys, "threshold_key", "left").select(
        *incoming.columns, outcome(col("was_stored"))
    )


def resolve_parameters(thresholds: DataFrame) -> Parameters:
    """Resolve the sixteen parameters from the threshold table, using defaults for missing keys."""
    overrides = thresholds.filter(col("threshold_key").isin(Parameters.names())).select(
        "threshold_key", "threshold_value"
    )
    return Parameters.from_thresholds(dict(overrides.collect()))
