"""Check keyed tables against a reference dict and verify which files they read and rewrite."""

import random

import pytest

from stakeline.runtime import literal_table
from stakeline.sources import keyed
from stakeline.sources.keyed import KeyedTable
from stakeline.sources.warehouse import Warehouse


def create_key_value_df(spark, values):
    return literal_table(
        spark, [(value, key) for key, value in values.items()], "value int, key string"
    )


def content(df):
    rows = df.collect()
    assert df.columns == ["value", "key"] and len(rows) == len(
        {row.key for row in rows}
    )
    return {row.key: row.value for row in rows}


@pytest.fixture
def table(spark, warehouse, eight_buckets):
    df = create_key_value_df(spark, {str(number): 0 for number in range(100)})
    table = KeyedTable(warehouse, "t", "key")
    table.replace(df, df)
    return table


def test_upserts_and_compaction_match_dict_semantics(
    spark, warehouse, table, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_DELTAS", 2)
    rng, expected = random.Random(0), content(table.read())
    for step in range(1, 6):
        updates = {str(number): step for number in [7, *rng.sample(range(120), 4)]}
        table.put(create_key_value_df(spark, updates))
        expected |= updates
        assert content(table.read()) == expected
        assert warehouse.folder_count(table.deltas) == step % 3
    lookup_keys = dict.fromkeys([*updates, "0", "unknown"])
    assert content(table.find(create_key_value_df(spark, lookup_keys))) == {
        key: expected[key] for key in lookup_keys if key in expected
    }
    assert content(table.find(create_key_value_df(spark, {}))) == {}


def test_lookup_scans_and_compaction_rewrites_only_matching_buckets(
    spark, warehouse, table
):
    single_key_df = create_key_value_df(spark, {"42": 1})
    before = warehouse.day_folders(table.name)
    assert (len(before), len(table.find(single_key_df).inputFiles())) == (8, 1)
    table.put(single_key_df)
    assert warehouse.day_folders(table.name) == before
    table.fold()
    assert (
        sum(
            folders != before[bucket]
            for bucket, folders in warehouse.day_folders(table.name).items()
        )
        == 1
    )
    assert content(table.find(single_key_df)) == {"42": 1} and not warehouse.has(
        table.deltas
    )


def test_lookup_finds_variable_length_and_unicode_keys(spark, warehouse, eight_buckets):
    rng = random.Random(0)
    alphabet = "01'\\ é数\uffff😀"
    keys = sorted(
        {
            prefix + "".join(rng.choices(alphabet, k=n % 6))
            for n in range(900)
            for prefix in ("", "x" * 50)
        }
    )
    values = {key: number for number, key in enumerate(keys)}
    table = KeyedTable(warehouse, "t", "key")
    table.replace(
        create_key_value_df(spark, values), create_key_value_df(spark, values)
    )
    for lookup_keys in (keys[:1], rng.sample(keys, 60), rng.sample(keys, 500)):
        assert content(
            table.find(create_key_value_df(spark, dict.fromkeys(lookup_keys)))
        ) == {key: values[key] for key in lookup_keys}


def test_lookup_of_late_corrections_and_new_keys_skips_intermediate_ranges(
    spark, warehouse
):
    df = spark.range(1_000_000).selectExpr(
        "int(id) AS value", "concat('R', lpad(id, 7, '0')) AS key"
    )
    table_name = "large"
    KeyedTable(warehouse, table_name, "key").replace(df, df)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    batch = {
        f"R{number:07}": number for number in (3, 500_000, *range(998_000, 1_003_000))
    }
    result_df = KeyedTable(Warehouse(session, warehouse.root), table_name, "key").find(
        create_key_value_df(session, batch)
    )
    assert content(result_df) == {
        key: number for key, number in batch.items() if number < 1_000_000
    }
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 2002 <= scan.metrics().apply("numOutputRows").value() <= 80_000


def test_lookup_of_min_and_max_keys_scans_small_fraction_of_single_bucket(
    spark, warehouse
):
    df = spark.range(400_000).selectExpr("int(id) AS value", "lpad(id, 6, '0') AS key")
    table_name = "large"
    KeyedTable(warehouse, table_name, "key").replace(df, df)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    boundary_entries = {"000000": 0, "399999": 399_999}
    result_df = KeyedTable(Warehouse(session, warehouse.root), table_name, "key").find(
        create_key_value_df(session, boundary_entries)
    )
    assert (
        content(result_df) == boundary_entries
        and len(warehouse.day_folders(table_name)) == 1
    )
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 2 <= scan.metrics().apply("numOutputRows").value() <= 40_000
