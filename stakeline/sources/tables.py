"""Names and schemas of the base tables, and a reader for a folder of them.

Base tables are always read with the explicit schemas defined here. This skips schema inference, and columns added
after a table was written are read as null.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from stakeline.runtime import literal_table
from stakeline.sources.layouts import SOURCES, Source
from stakeline.sources.storage import Storage, escape_glob

LEDGER = "manifest_files"
EXPORT_FILES = "export_files"
CONTACTS = "contacts"
CONTACT_FILES = "contact_files"
PHONE_DIRECTORY = "phone_directory"
RUN_EVENTS = "run_events"
RUN_LEDGER = "run_history"
THRESHOLDS = "thresholds"
REVIEWS = "account_reviews"

PROFILE = "user_profile_daily"
FEATURES = "user_features"
STATE = "user_state"
OVERVIEW = "user_overview"
SNAPSHOTS = "user_overview_daily"

# By default, a file stream ignores files over a week older than the newest one, even if they were just moved in.
UNLIMITED_FILE_AGE = "36500d"

LINEAGE_COLUMNS = ("dt", "source_file", "file_hash", "ingested_at")


def _raw_schema(source: Source) -> str:
    fields_ddl = ", ".join(f"{field.name} string" for field in source.fields)
    return f"row_id bigint, {fields_ddl}, dt date, source_file string, file_hash string, ingested_at timestamp_ntz"


SCHEMAS = {
    **{source.raw_table: _raw_schema(source) for source in SOURCES},
    LEDGER: """
        dt date, source_name string, task_variant string, window_start timestamp_ntz, window_end timestamp_ntz,
        filename string, original_filename string, file_hash string, row_count bigint, source_path string,
        archived_path string, created_at timestamp_ntz, inserted_at timestamp_ntz""",
    EXPORT_FILES: "file_path string, dt date, task_variant string, modified_at timestamp_ntz, file_bytes binary",
    CONTACTS: """
        user_id string, store_name string, mobile_number string, nick_name string, source_name string,
        first_seen_at timestamp_ntz, updated_at timestamp_ntz""",
    CONTACT_FILES: "file_path string, modified_at timestamp_ntz, file_bytes binary",
    PHONE_DIRECTORY: "entry_id bigint, user_id string, mobile_number string, nick_name string",
    RUN_EVENTS: """
        event_id bigint, run_id string, event_kind string, event_time timestamp_ntz, dt date, run_mode string,
        run_status string, failed_step string, run_message string, status_json string, config_json string""",
    RUN_LEDGER: """
        run_id string, dt date, run_mode string, started_at timestamp_ntz, ended_at timestamp_ntz, run_status string,
        failed_step string, run_message string, config_json string, window_start timestamp_ntz,
        window_end timestamp_ntz, variants_ok int, variants_failed int""",
    THRESHOLDS: "threshold_key string, threshold_value double, updated_at timestamp_ntz",
    REVIEWS: "review_id bigint, user_id string, reviewed_at timestamp_ntz, verdict string",
}


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return literal_table(spark, [], SCHEMAS[name])


class TableReader(Protocol):
    """Interface for reading tables by name."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame: ...

    def has(self, name: str) -> bool: ...


@dataclass(frozen=True)
class TableFolder:
    """A read-only folder that stores each base table as a ``<name>.parquet`` file or subfolder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream. Spark can stream a single file only through a glob pattern."""
        path = self.path(name if self._is_folder(name) else f"{{{name}}}")
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .option("maxFileAge", UNLIMITED_FILE_AGE)
            .parquet(path)
        )

    def files(self, name: str) -> DataFrame:
        """List a table's current files as ``(file_uri, file_size, modified_micros)`` without opening them."""
        return self.spark.read.load(
            self.path(name), "binaryFile", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS file_uri",
            "length AS file_size",
            "unix_micros(modificationTime) AS modified_micros",
        )

    def read_files(self, name: str, uris: Iterable[str]) -> DataFrame:
        """Read a subset of a table's :meth:`files`, adding each row's ``file_uri``."""
        partition_options = (
            {"basePath": self.path(name)} if self._is_folder(name) else {}
        )
        reader = self.spark.read.schema(SCHEMAS[name]).options(**partition_options)
        df = reader.parquet(*(escape_glob(unquote(uri)) for uri in uris))
        return df.selectExpr("*", "_metadata.file_path AS file_uri")

    def has(self, name: str) -> bool:
        return self._storage.exists(f"{name}.parquet")

    def _is_folder(self, name: str) -> bool:
        return self._storage.is_folder(f"{name}.parquet")

    @cached_property
    def _storage(self) -> Storage:
        return Storage(self.spark, self.folder)
