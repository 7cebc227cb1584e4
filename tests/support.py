"""Test data builders and assertion helpers. All IDs, phone numbers and card numbers in the tests are synthetic."""

import csv
import io
import math
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from stakeline.plans.mart import Mart
from stakeline.runtime import literal_table
from stakeline.sources.tables import EXPORT_FILES, SCHEMAS
from stakeline.vocabulary import RECHARGE_PAID, WITHDRAW_PAID

D = date(2026, 3, 28)
NOW = datetime(2026, 3, 29, 2)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_row_ids = count(1)


def ago(days):
    return D - timedelta(days=days)


def format_noon_timestamp(days_ago):
    return f"{ago(days_ago)} 12:00:00"


def raw(**cells):
    """Build a raw row with an increasing ``row_id``, so it follows all previously built rows in load order."""
    return {
        "row_id": next(_row_ids),
        "dt": D,
        "source_file": "a.csv",
        "file_hash": "a",
        "ingested_at": NOW,
        **cells,
    }


def user(user_id, registered=100, **cells):
    return raw(
        **{
            "user_id": user_id,
            "register_time": (
                None if registered is None else format_noon_timestamp(registered)
            ),
            **cells,
        }
    )


def bet(user_id, days_ago, amount="10", profit="0", **cells):
    defaults = {"bet_date": str(ago(days_ago)), "bet_id": f"b{next(_row_ids)}"}
    return raw(
        user_id=user_id, bet_amt_raw=amount, profit_amt_raw=profit, **defaults | cells
    )


def make_deposit(user_id, days_ago, amount="100", status=RECHARGE_PAID, **cells):
    defaults = {
        "created_time": format_noon_timestamp(days_ago),
        "order_id": f"o{next(_row_ids)}",
    }
    return raw(
        user_id=user_id, pay_amt_raw=amount, status_raw=status, **defaults | cells
    )


def make_withdrawal(user_id, days_ago, amount="50", status=WITHDRAW_PAID, **cells):
    defaults = {
        "finish_time": None if days_ago is None else format_noon_timestamp(days_ago),
        "withdraw_id": f"w{next(_row_ids)}",
    }
    return raw(
        user_id=user_id, withdraw_amt_raw=amount, status_raw=status, **defaults | cells
    )


def make_bonus_claim(user_id, days_ago, amount="5", **cells):
    return raw(
        user_id=user_id,
        bonus_amt_raw=amount,
        claim_time=None if days_ago is None else format_noon_timestamp(days_ago),
        **cells,
    )


def make_manifest_entry(source_name, task_variant, file_hash="a", **columns):
    file_metadata = {
        "filename": f"{file_hash}.csv",
        "archived_path": f"raw_files/{file_hash}.csv",
        "file_hash": file_hash,
    }
    return {
        "dt": D,
        "source_name": source_name,
        "task_variant": task_variant,
        "inserted_at": NOW,
        **file_metadata,
        **columns,
    }


def to_csv_bytes(source, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [
            source.headers,
            *([row.get(field.name) for field in source.fields] for row in rows),
        ]
    )
    return buffer.getvalue().encode("utf-8-sig")


def make_export_file(path, content, dt=D, task_variant=None, modified_at=NOW):
    return {
        "file_path": path,
        "dt": dt,
        "task_variant": task_variant,
        "modified_at": modified_at,
        "file_bytes": content,
    }


def table(spark, name, rows):
    return literal_table(spark, rows, SCHEMAS[name])


def create_export_files_df(spark, *rows):
    return table(spark, EXPORT_FILES, rows)


class InMemoryTables:
    """Base tables backed by in-memory row lists. Unspecified tables are empty."""

    def __init__(self, spark, **rows):
        self.spark, self._rows = spark, rows

    def read(self, name):
        return table(self.spark, name, self._rows.get(name, []))


def create_mart(spark, **rows):
    return Mart(InMemoryTables(spark, **rows))


def create_arrow_table(name, rows):
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in map(str.split, SCHEMAS[name].split(","))
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


class LandingZone:
    """A landing zone for streaming input, with one Parquet directory per table."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, Path(root)

    def add(self, name, *rows):
        table(self.spark, name, rows).coalesce(1).write.mode("append").parquet(
            str(self.root / name)
        )

    def stream(self, name):
        (self.root / name).mkdir(parents=True, exist_ok=True)
        return self.spark.readStream.schema(SCHEMAS[name]).parquet(
            str(self.root / name)
        )


def write_tables(folder, **rows):
    """Write one Parquet file per table to ``folder``. Unspecified tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, rows.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def read_rows(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.read_parquet(str(path)).create_view(name)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def records(df):
    return df if isinstance(df, list) else df.toArrow().to_pylist()


def collect_by_key(key, df, column=None):
    """Collect the rows, or the values of ``column``, into a dict indexed by ``key``, which must be unique."""
    rows = records(df)
    by_key = {row[key]: row[column] if column else row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def assert_same_rows(actual, expected):
    """Assert that the rows match, including duplicates, in any order and within floating-point tolerance."""

    def sort_key(row):
        exact_values = [
            repr(value)
            for _, value in sorted(row.items())
            if not isinstance(value, float)
        ]
        return exact_values, [
            value for _, value in sorted(row.items()) if isinstance(value, float)
        ]

    def values_match(left, right):
        both_doubles = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
            if both_doubles
            else left == right
        )

    actual = sorted(records(actual), key=sort_key)
    expected = sorted(records(expected), key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert {
            name: (
                expected_row[name] if values_match(value, expected_row[name]) else value
            )
            for name, value in actual_row.items()
        } == expected_row
