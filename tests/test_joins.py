"""Lookups return the same rows as a regular join and distribute hot keys across tasks."""

import pytest
from pyspark.sql.functions import spark_partition_id

from stakeline.operators.joins import lookup
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark):
    return spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(-50, 400).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_regular_join(rows, table, like_a_cluster, how):
    assert_same_rows(lookup(rows, table, ["key"], how), rows.join(table, "key", how))


def test_hot_and_null_keys_are_distributed_across_all_partitions(
    rows, table, like_a_cluster
):
    partition_counts = (
        lookup(rows, table, ["key"], "left")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_counts) == 8
        and max(count for _, count in partition_counts) < 1.3 * 9000 / 8
    )


def test_broadcasts_only_tables_within_size_threshold(spark, rows, table, capsys):
    lookup(rows, table, ["key"]).explain()
    assert "_salt" not in capsys.readouterr().out
    lookup(rows, spark.range(10**9).withColumnRenamed("id", "key"), ["key"]).explain()
    assert "_salt" in capsys.readouterr().out
