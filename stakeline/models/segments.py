"""Cluster recent players by their betting, deposit, withdrawal and bonus activity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from stakeline.functions.expressions import array_sql, struct_sql
from stakeline.runtime import literal_table, run_together
from stakeline.sources.warehouse import Warehouse

SCALING_TABLE = "segment_scaling"
CENTROIDS_TABLE = "segment_centres"
SEGMENT_FEATURES = ("bet_cnt_l", "wd_rech_amt_l", "wd_amt_l", "bonus_amt_l")
SEED = 7


def _log1p_sql(name: str) -> str:
    return f"log1p(greatest(double({name}), 0))"


def _scaled_features_sql(scaling_stats: Sequence[Row]) -> list[str]:
    """Return SQL for the log-transformed, standardised features. Zero-variance features are set to 0."""
    stats = {row.input: row for row in scaling_stats}
    return [
        (
            f"({_log1p_sql(name)} - {stats[name].mean}D) / {stats[name].deviation}D"
            if stats[name].deviation
            else "0D"
        )
        for name in SEGMENT_FEATURES
    ]


def fit_segments(
    warehouse: Warehouse, players: DataFrame, num_segments: int = 7
) -> None:
    """Fit k-means and save the centroids and scaling statistics. Segments are numbered from least to most active."""
    stats_sql = array_sql(
        struct_sql(
            input=repr(name),
            mean=f"avg({_log1p_sql(name)})",
            deviation=f"stddev_pop({_log1p_sql(name)})",
        )
        for name in SEGMENT_FEATURES
    )
    stats_df = players.agg(expr(f"{stats_sql} AS inputs")).selectExpr("inline(inputs)")
    scaling_stats = stats_df.collect()
    centroids = [[0.0] * len(SEGMENT_FEATURES)]
    if any(row.deviation for row in scaling_stats):
        features_df = players.select(
            array_to_vector(expr(array_sql(_scaled_features_sql(scaling_stats)))).alias(
                "features"
            )
        )
        # The default block solver fails when there are fewer distinct points than segments.
        model = KMeans(
            k=num_segments, maxIter=40, tol=0.005, seed=SEED, solver="row"
        ).fit(features_df)
        centroids = sorted(
            (centroid.tolist() for centroid in model.clusterCenters()), key=sum
        )
    spark = warehouse.spark
    tables = {
        SCALING_TABLE: literal_table(spark, scaling_stats, stats_df.schema),
        CENTROIDS_TABLE: literal_table(
            spark, enumerate(centroids), "segment_id int, centre array<double>"
        ),
    }
    with warehouse.transaction():
        run_together(
            spark, [partial(warehouse.replace, name, df) for name, df in tables.items()]
        )


def assign_segments(warehouse: Warehouse, players: DataFrame) -> DataFrame:
    """Add the ``segment_id`` of the nearest stored centroid, including for players not in the training data."""
    scaled_features = _scaled_features_sql(warehouse.read(SCALING_TABLE).collect())

    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({feature} - ({value}D), 2)"
            for feature, value in zip(scaled_features, centroid)
        )

    centroids = warehouse.read(CENTROIDS_TABLE).collect()
    distances_sql = array_sql(
        struct_sql(distance=squared_distance_sql(row.centre), id=row.segment_id)
        for row in centroids
    )
    return players.selectExpr("*", f"array_min({distances_sql}).id AS segment_id")
