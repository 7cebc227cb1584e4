import os
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from stakeline.runtime import build_session, shared_folder
from stakeline.sources.storage import Storage
from stakeline.sources.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables
from tests.support import LandingZone


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # The optimising JIT compiler would cost more than it saves on inputs this small.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # DST starts in this zone on 2026-03-08, within the test data, exposing any session time zone dependence.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("stakeline-tests", "local[*]", **settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def tiny_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "ware house")


@pytest.fixture
def target(spark, tmp_path):
    return Warehouse(spark, tmp_path / "published")


@pytest.fixture
def leaves_no_scratch(spark, monkeypatch):
    """Give the test its own scratch directory in shared storage and fail if any files are left behind."""
    scratch_storage = Storage(spark, shared_folder(spark, "test"))
    monkeypatch.setattr("stakeline.runtime._shared_storage", lambda _: scratch_storage)
    yield
    assert scratch_storage.exists() and scratch_storage.names(".") == []


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs execute like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def eight_buckets(monkeypatch):
    """Force small keyed tables into multiple buckets to simulate large tables."""
    monkeypatch.setattr("stakeline.sources.keyed.BUCKET_BYTES", 1)
    monkeypatch.setattr("stakeline.sources.keyed.MAX_BUCKETS", 8)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame written to the warehouse, grouped by table."""
    plans = defaultdict(list)
    original_save = DataFrameWriter.save

    def capture_plan_and_save(writer, path, *args, **options):
        plans[Path(path).parent.name].append(
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_save(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", capture_plan_and_save)
    return plans


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def stop_and_restart(warehouse, monkeypatch):
    """Crash a stream after it commits a table but before it checkpoints the batch, then restart it."""

    def run_with_restart(run_stream, table_name):
        def commit_and_crash():
            Warehouse._commit(warehouse)
            if warehouse.has(table_name):
                patch.undo()
                raise ZeroDivisionError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(warehouse, "_commit", commit_and_crash)
            run_stream()
        assert warehouse.has(table_name)
        return run_stream()

    return run_with_restart
