"""Graph operators for inviter hierarchies and connected components, using O(log n) joins for a longest path of n.

Each iteration processes only unresolved nodes and is materialized to shared storage, which truncates the lineage and
tolerates executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, pairwise

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stakeline.functions.expressions import (
    to_select_exprs,
    to_aliased_columns,
    struct_sql,
    sum_columns,
)
from stakeline.operators.joins import lookup
from stakeline.runtime import Materializer, materialize, scratch, union_all


def _materialize_and_count(
    keep: Materializer, df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    materialized = keep(
        df.observe(observation, expr(f"count_if({condition}) AS matching"))
    )
    return materialized, observation.get["matching"]


def _nullify_dangling_parents(nodes: DataFrame) -> DataFrame:
    """Set ``parent`` to null where it does not reference an existing node."""
    valid_parents = nodes.selectExpr("node AS parent", "node AS known_parent")
    return (
        lookup(nodes, valid_parents, ["parent"], "left")
        .drop("parent")
        .withColumnRenamed("known_parent", "parent")
    )


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return ``(node, root, depth)`` for a ``(node, parent)`` forest. Root and depth are null in or below a cycle.

    Uses pointer jumping: each unresolved node follows its current ancestor's pointer, doubling the distance covered.
    If an iteration resolves no nodes, the remaining ones cannot reach a root and the loop stops.
    """
    with scratch(nodes.sparkSession) as materializer:
        initial = _nullify_dangling_parents(materializer(nodes)).selectExpr(
            "node",
            "coalesce(parent, node) AS top",
            "int(parent IS NOT NULL) AS depth",
            "parent IS NULL AS rooted",
        )
        current, unresolved_count = _materialize_and_count(
            materializer, initial, "NOT rooted"
        )
        resolved, previous_count = [], None
        while unresolved_count not in (0, previous_count):
            ancestors = union_all([*resolved, current]).toDF(
                "top", "next_top", "further", "next_rooted"
            )
            updated = lookup(
                current.filter("NOT rooted"), ancestors, ["top"]
            ).selectExpr(
                "node",
                "next_top AS top",
                "depth + further AS depth",
                "next_rooted AS rooted",
            )
            resolved.append(current.filter("rooted"))
            previous_count = unresolved_count
            current, unresolved_count = _materialize_and_count(
                materializer, updated, "NOT rooted"
            )
        output_exprs = {
            "root": "IF(rooted, top, NULL)",
            "depth": "IF(rooted, depth, NULL)",
        }
        return materialize(
            union_all([*resolved, current]).selectExpr(
                "node", *to_select_exprs(output_exprs)
            )
        )


def sum_descendants(nodes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return ``(node, levels, children, descendants, *value_cols)``, summed over each node's descendants.

    The input is a ``(node, parent, *value_cols)`` forest; nodes in or below a cycle are excluded. In each iteration, a
    node propagates the totals of the top ``n`` levels of its subtree to its ``n``-th ancestor, whose totals then cover
    ``2n`` levels. This avoids computing the transitive closure.
    """
    total_cols = ["descendants", *value_cols]
    has_ancestor = "ancestor IS NOT NULL"
    agg_exprs = [
        *to_aliased_columns({"levels": "max(levels)"}),
        *sum_columns(["children", *total_cols]),
    ]
    with scratch(nodes.sparkSession) as materializer:
        node_values = materializer(nodes.selectExpr("*", "1L AS descendants"))
        initial = _nullify_dangling_parents(node_values).selectExpr(
            "node", "parent AS ancestor", "0 levels", "0L children", *total_cols
        )
        current, unresolved_count = _materialize_and_count(
            materializer, initial, has_ancestor
        )
        previous_states, previous_count, distance = [], None, 1
        while unresolved_count not in (0, previous_count):
            unresolved = current.filter(has_ancestor)
            propagated = unresolved.selectExpr(
                "ancestor AS node",
                f"levels + {distance} AS levels",
                f"{int(distance == 1)}L AS children",
                *total_cols,
            )
            pointers = unresolved.select("node", "ancestor")
            next_pointers = lookup(
                pointers, pointers.toDF("ancestor", "higher"), ["ancestor"]
            )
            combined = union_all(
                [
                    unresolved.drop("ancestor"),
                    propagated,
                    next_pointers.selectExpr("node", "higher AS ancestor"),
                ]
            )
            merged = combined.groupBy("node").agg(
                F.max("ancestor").alias("ancestor"), *agg_exprs
            )
            previous_states.append(current)
            previous_count, distance = unresolved_count, 2 * distance
            current, unresolved_count = _materialize_and_count(
                materializer, merged, has_ancestor
            )

        resolved = union_all([*previous_states, current]).filter(f"NOT {has_ancestor}")
        negated_values = node_values.selectExpr(
            "node", *to_select_exprs({name: f"-{name}" for name in total_cols})
        )
        return materialize(
            union_all([resolved, negated_values])
            .groupBy("node")
            .agg(*agg_exprs)
            .filter("levels IS NOT NULL")
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node with an ``(a, b)`` edge to another. The label is a member node's id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with the
    smallest hash, which shrinks any graph, including chains and stars, by a constant factor per iteration.
    """
    with scratch(edges.sparkSession) as materializer:
        edges, mappings = materializer(edges.filter("a != b")), []
        for iteration in count():
            neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
            priorities = [
                struct_sql(draw=f"xxhash64({endpoint}, {iteration})", id=endpoint)
                for endpoint in ("node", "neighbour")
            ]
            mapping = materializer(
                neighbours.groupBy("node").agg(
                    expr(f"min(least({', '.join(priorities)})).id AS component")
                )
            )
            mappings.append(mapping)
            for endpoint in ("a", "b"):
                edges = lookup(
                    edges, mapping.toDF(endpoint, f"into_{endpoint}"), [endpoint]
                )
            endpoint_exprs = {
                "a": "least(into_a, into_b)",
                "b": "greatest(into_a, into_b)",
            }
            contracted = (
                edges.filter("into_a != into_b")
                .selectExpr(*to_select_exprs(endpoint_exprs))
                .distinct()
            )
            edges, edge_count = _materialize_and_count(materializer, contracted)
            if not edge_count:
                break

        labels = mappings[-1]
        for next_mapping, mapping in pairwise(reversed(mappings)):
            joined = lookup(
                mapping,
                labels.toDF("component", "final"),
                ["component"],
                "left",
                no_larger_than=next_mapping,
            )
            labels = joined.selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        return materialize(labels)
