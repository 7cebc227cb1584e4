"""Integer k-means clustering of embeddings, using lookup tables for distances.

After quantization, each dimension has few distinct values. In each iteration a task therefore computes the squared
difference between each value and each centroid only once, and a vector's distances are the sum of one table row per
dimension. All sums use integer arithmetic, so the result does not depend on how the rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, concat, expr, lit, sha2

from stakeline.runtime import literal_table, materialize, scratch

MAX_TABLE_CELLS = 1 << 22

_LONG_MAX = 2**63 - 1
# Number of distances accumulated at a time, sized to fit in the CPU cache regardless of the number of clusters.
_DISTANCE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class ClusteringResult:
    """The ``centroids`` (one row per cluster) and materialized ``assignments`` (``vec_id, cluster, distance``)."""

    centroids: np.ndarray
    assignments: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    num_clusters: int,
    num_iterations: int,
    scale: int = 64,
    seed: int = 1,
) -> ClusteringResult:
    """Run k-means on ``vec_id, embedding`` rows, quantizing each component ``x`` to ``floor(scale * x)``.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, with null ids last and
    duplicate ids ordered by vector. Each iteration assigns every vector to the nearest centroid by squared distance
    (lowest index on ties) and updates each non-empty cluster's centroid to the floor of its mean. A final pass assigns
    the vectors to the resulting centroids.

    Embeddings that are null, have the wrong length, or contain a null or non-finite component are dropped. Duplicate
    rows are all counted. With fewer vectors than ``num_clusters``, there are as many clusters as vectors; empty input
    returns an empty result. Components are clamped to the 64-bit range, and distances that overflow it are null.

    Vectors are never shuffled: in each iteration a task emits one partial sum per cluster and dimension.
    """
    with scratch(vectors.sparkSession) as materialize_temp:
        points = materialize_temp(_quantize_vectors(vectors, dimensions, scale))
        sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
        initial_rows = points.orderBy(sample_key.asc_nulls_last(), "point").take(
            num_clusters
        )
        centroids = np.array([row.point for row in initial_rows], np.int64).reshape(
            -1, dimensions
        )
        for _ in range(num_iterations):
            centroids = _update_centroids(points, centroids)
        return _build_clustering_result(points, centroids)


def assign_vectors(
    vectors: DataFrame, centroids: np.ndarray, scale: int = 64
) -> ClusteringResult:
    """Assign vectors to existing centroids, using the same rules as :func:`cluster_vectors`."""
    if not len(centroids):
        raise ValueError("there are no clusters to assign vectors to")
    return _build_clustering_result(
        _quantize_vectors(vectors, centroids.shape[1], scale), centroids
    )


def with_cluster_metrics(clustering: ClusteringResult) -> DataFrame:
    """Add ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` (of the comma-joined centroid) to the assignments.

    Inertia is the sum of squared distances, per cluster or overall; it is null if it does not fit in 64 bits.
    """
    exact_sum = expr(
        "IF(count(distance) = count(*), sum(CAST(distance AS decimal(38, 0))), NULL)"
    )
    # Only one row per cluster is collected and broadcast.
    inertias = dict(clustering.assignments.groupBy("cluster").agg(exact_sum).collect())
    total = None if None in inertias.values() else sum(map(int, inertias.values()))
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    metrics = literal_table(
        clustering.assignments.sparkSession,
        [
            (
                cluster,
                _to_long_or_none(inertia),
                _to_long_or_none(total),
                digests[cluster],
            )
            for cluster, inertia in inertias.items()
        ],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    joined = clustering.assignments.join(broadcast(metrics), "cluster")
    return joined.select(*clustering.assignments.columns, *metrics.columns[1:])


class DistanceLookupTables:
    """Per-dimension caches of the squared differences between observed values and one iteration's centroids.

    Rows are added lazily. The tables are cleared when they exceed ``max_cells``, which does not affect results.
    """

    def __init__(self, centroids: np.ndarray, max_cells: int = MAX_TABLE_CELLS):
        self._centroids = centroids
        self._max_cells = max_cells
        self._clear(np.int64)

    @property
    def cells(self) -> int:
        return sum(table.size for table in self._tables)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid (lowest index on ties) and the squared distance to it."""
        chunk_size = max(_DISTANCE_BATCH_SIZE // len(self._centroids), 1)
        labels = []
        min_distances = []
        for start in range(0, len(points), chunk_size):
            distances = self._distances(points[start : start + chunk_size])
            labels.append(distances.argmin(axis=1))
            min_distances.append(distances.min(axis=1))
        return np.concatenate(labels), np.concatenate(min_distances)

    def _distances(self, points: np.ndarray) -> np.ndarray:
        """Compute squared distances to all centroids, falling back to Python integers if int64 could overflow."""
        bounds = [
            int(bound)
            for values in (points, self._centroids)
            for bound in (values.min(), values.max())
        ]
        dtype = (
            np.int64
            if points.shape[1] * (max(bounds) - min(bounds)) ** 2 <= _LONG_MAX
            else object
        )
        if dtype is not self._exact or self.cells > self._max_cells:
            self._clear(dtype)
        distances = np.zeros((len(points), len(self._centroids)), dtype)
        for dimension, components in enumerate(points.T.copy()):
            row_indices = self._rows(dimension, components)
            distances += self._tables[dimension].take(row_indices, axis=0)
        return distances

    def _rows(self, dimension: int, components: np.ndarray) -> np.ndarray:
        """Return each component's row index in the dimension's table, first adding rows for uncached values."""
        cached = self._values[dimension]
        if (row_indices := pc.index_in(components, pa.array(cached))).null_count:
            missing = np.setdiff1d(components, cached)
            coordinates = self._centroids[:, dimension]
            squared_diffs = (
                np.subtract.outer(
                    missing.astype(self._exact), coordinates.astype(self._exact)
                )
                ** 2
            )
            self._values[dimension] = np.concatenate([cached, missing])
            self._tables[dimension] = np.concatenate(
                [self._tables[dimension], squared_diffs]
            )
            return self._rows(dimension, components)
        return row_indices.to_numpy()

    def _clear(self, dtype: type) -> None:
        self._exact = dtype
        self._values = [np.empty(0, np.int64) for _ in self._centroids.T]
        self._tables = [
            np.empty((0, len(coordinates)), dtype) for coordinates in self._centroids.T
        ]


def _build_clustering_result(
    points: DataFrame, centroids: np.ndarray
) -> ClusteringResult:
    assignments = points.mapInArrow(
        partial(_assign_batches, centroids), "vec_id long, cluster int, distance long"
    )
    return ClusteringResult(centroids, materialize(assignments))


def _quantize_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    is_finite = "x IS NOT NULL AND abs(double(x)) < double('Infinity')"
    valid = vectors.select("vec_id", "embedding").filter(
        f"size(embedding) = {dimensions} AND forall(embedding, x -> {is_finite})"
    )
    return valid.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) point",
    )


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    schema = "cluster long, dimension long, total decimal(38, 0), members long"
    sums = points.select("point").mapInArrow(
        partial(_compute_partial_sums, centroids), schema
    )
    updated = centroids.copy()
    for cluster, dimension, total, count in (
        sums.groupBy("cluster", "dimension").sum("total", "members").collect()
    ):
        updated[cluster, dimension] = int(total) // count
    return updated


def _to_point_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["point"].flatten().to_numpy().reshape(len(batch), -1)


def _compute_partial_sums(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(centroids.shape, object)
    counts = np.zeros(len(centroids), np.int64)
    tables = DistanceLookupTables(centroids)
    for points in map(_to_point_matrix, filter(len, batches)):
        labels, _ = tables.nearest(points)
        counts += np.bincount(labels, minlength=len(centroids))
        # Sum the high and low 32 bits separately so that per-batch sums cannot overflow.
        for half, weight in ((points >> 32, 1 << 32), (points & 0xFFFFFFFF, 1)):
            sums = np.zeros(centroids.shape, np.int64)
            np.add.at(sums, labels, half)
            totals += sums.astype(object) * weight
    cluster, dimension = np.nonzero(np.broadcast_to(counts[:, None], totals.shape))
    total = pa.array(totals[cluster, dimension].tolist(), pa.decimal128(38))
    yield pa.record_batch(
        {
            "cluster": cluster,
            "dimension": dimension,
            "total": total,
            "members": counts[cluster],
        }
    )


def _assign_batches(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tables = DistanceLookupTables(centroids)
    for batch in filter(len, batches):
        labels, min_distances = tables.nearest(_to_point_matrix(batch))
        distance = pa.array(
            np.minimum(min_distances, _LONG_MAX).astype(np.int64),
            mask=min_distances > _LONG_MAX,
        )
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "cluster": labels.astype(np.int32),
                "distance": distance,
            }
        )


def _to_long_or_none(value: int | None) -> int | None:
    return int(value) if value is not None and value <= _LONG_MAX else None
