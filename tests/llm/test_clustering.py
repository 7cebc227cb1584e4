"""Test k-means clustering against a pure Python reference implementation."""

import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from stakeline.llm.clustering import (
    DistanceLookupTables,
    assign_vectors,
    cluster_vectors,
    with_cluster_metrics,
)
from stakeline.llm.queries import embedding_clusters
from tests.llm.corpora import collect_multiset
from tests.support import read_rows


def compute_reference_clusters(rows, dimensions, n_clusters, n_iterations):
    points = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled_points = sorted(
        points,
        key=lambda row: (
            row[0] is None,
            sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        ),
    )
    centroids = [point for _, point in shuffled_points[:n_clusters]]

    def find_nearest_centroid(point):
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, centroid)), n)
            for n, centroid in enumerate(centroids)
        )

    def null_on_overflow(value):
        return value if value < 2**63 else None

    for _ in range(n_iterations):
        labels = [find_nearest_centroid(point)[1] for _, point in points]
        for n in set(labels):
            members = [
                point for (_, point), cluster in zip(points, labels) if cluster == n
            ]
            centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    assignments = [(vec_id, *find_nearest_centroid(point)) for vec_id, point in points]
    inertia = Counter()
    for _, distance, n in assignments:
        inertia[n] += distance
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    return Counter(
        (
            vec_id,
            n,
            null_on_overflow(distance),
            null_on_overflow(inertia[n]),
            null_on_overflow(inertia.total()),
            digests[n],
        )
        for vec_id, distance, n in assignments
    )


def run_clustering(spark, rows, *clustering_args):
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).coalesce(3)
    conflicting_columns_df = vectors_df.selectExpr(
        "*",
        "'extra' AS point",
        "'extra' AS x",
        "'extra' AS cluster",
        "'extra' AS distance",
    )
    return collect_multiset(
        with_cluster_metrics(cluster_vectors(conflicting_columns_df, *clustering_args))
    )


def test_sample_embedding_clusters_match_reference(spark, small_data):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(small_data, "embeddings")
    ]
    assert collect_multiset(
        embedding_clusters(spark, small_data)
    ) == compute_reference_clusters(rows, 64, 16, 3)


def test_handles_invalid_vectors_ties_and_duplicates_across_batches(
    spark, small_batches
):
    rng = random.Random(1)
    rows = [
        (n, [rng.choice([-1, -0.01, -0.0, 0.01, 0.5]) for _ in range(3)])
        for n in range(-5, 60)
    ]
    rows += [
        rows[0],
        rows[0],
        (3, [1.0, 1.0, 1.0]),
        (None, [0.2, 0.2, 0.2]),
        (None, [0.1, 0.2, 0.2]),
    ]
    rows += [(70, None), (71, []), (72, [1.0, 2.0]), (73, [1.0] * 4)]
    rows += [
        (80 + n, [0.0, invalid, 0.0])
        for n, invalid in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    rows = [
        (vec_id, vector and [x if x is None else float(x) for x in vector])
        for vec_id, vector in rows
    ]
    assert run_clustering(spark, rows, 3, 16, 3) == compute_reference_clusters(
        rows, 3, 16, 3
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None)],
        [(n, [0.5, 0.5]) for n in range(5)],
        [(n, [float(n), (-1.0) ** n * 1e17]) for n in range(9)],
        [(n, [float(n), n * 1e12]) for n in range(9)],
    ],
    ids=[
        "no rows",
        "no usable row",
        "empty clusters",
        "huge components",
        "huge distances",
    ],
)
def test_edge_case_inputs_match_reference(spark, rows):
    assert run_clustering(spark, rows, 2, 3, 2) == compute_reference_clusters(
        rows, 2, 3, 2
    )


def test_lookup_tables_cache_each_distinct_value_once_across_batches():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-9, 9, (16, 4))
    batches = rng.integers(-300, 300, (6, 100, 4))
    tables = DistanceLookupTables(centroids)
    for points in batches:
        tables.nearest(points)
    assert tables.cells == 16 * sum(
        len(set(values)) for values in np.concatenate(batches).T
    )


@pytest.mark.parametrize("clusters", [1, 16, 3000])
def test_lookup_tables_stay_bounded_and_exact_across_value_ranges(clusters):
    rng = np.random.default_rng(clusters)
    centroids = rng.integers(-5, 5, (clusters, 3))
    tables = DistanceLookupTables(centroids, max_cells=100 * clusters)
    for bound in (5, 10**6, 10**6, 10**6, 2**62, 2**62, 5):
        points = rng.integers(-bound, bound, (50, 3))
        expected_distances = (
            ((points.astype(object)[:, None] - centroids.astype(object)) ** 2)
            .sum(axis=2)
            .tolist()
        )
        assert list(zip(*tables.nearest(points))) == [
            (row.index(min(row)), min(row)) for row in expected_distances
        ]
        assert tables.cells <= (100 + points.size) * clusters


def test_assigns_new_vectors_to_nearest_existing_centroid(spark):
    rows = [
        (1, [0.0, 0.0]),
        (2, [1.0, 0.5]),
        (3, [0.5, 0.5]),
        (4, [1.0]),
        (None, [-0.01, 0.0]),
        (6, None),
    ]
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    centroids = np.array([[64, 64], [0, 0]])
    expected = [(1, 1, 0), (2, 0, 1024), (3, 0, 2048), (None, 1, 1)]
    assert collect_multiset(
        assign_vectors(vectors_df, centroids).assignments
    ) == Counter(expected)
    with pytest.raises(ValueError, match="no clusters"):
        assign_vectors(vectors_df, centroids[:0])
