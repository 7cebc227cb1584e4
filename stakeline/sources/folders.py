"""Load a folder as a DataFrame with one row per file, the input format of every file reader in this package."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    expr,
    lit,
    regexp_extract,
    regexp_substr,
    substr,
)

from stakeline.clock import BUSINESS_ZONE
from stakeline.functions.dates import date_literal
from stakeline.functions.delimited import file_name
from stakeline.runtime import literal_table
from stakeline.sources.layouts import SOURCES, get_source_names
from stakeline.sources.storage import Storage
from stakeline.sources.tables import UNLIMITED_FILE_AGE

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_VARIANT_PATTERN = (
    rf"^(?:user_reg|user_login|{'|'.join(get_source_names(SOURCES))})_(?:daily|realtime|backfill|window_\d+d|full_weekly)"
    r"(?:__[A-Za-z]+(?:_[A-Za-z]+)*)?"
)

_SUPPORTED_EXTENSIONS = (".csv", ".tsv", ".txt", ".xlsx")


class HiddenFilesError(RuntimeError):
    """Raised when an input folder contains files that Spark would skip as hidden."""


def _check_no_hidden_files(storage: Storage) -> None:
    if hidden := sorted(
        {
            path
            for path in storage.hidden_files()
            if path.lower().endswith(_SUPPORTED_EXTENSIONS)
        }
    ):
        raise HiddenFilesError(
            f"no name in {storage.root} may start with _ or a dot; rename {', '.join(hidden)}"
        )


def _as_file_rows(listing: DataFrame, root: str) -> DataFrame:
    modified_utc = expr(
        "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
    )
    return listing.select(
        substr("path", lit(len(root) + 2)).alias("file_path"),
        convert_timezone(lit("UTC"), lit(BUSINESS_ZONE.key), modified_utc).alias(
            "modified_at"
        ),
        col("path").alias("location"),
        col("content").alias("file_bytes"),
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_path, modified_at, location, file_bytes)`` for the non-empty files under a folder.

    Paths are relative to the folder, and a missing folder gives an empty DataFrame. Spark skips names that start with
    ``_`` or ``.``, so exports and phone lists with such names raise a :class:`HiddenFilesError` listing them.
    """
    storage = Storage(spark, folder)
    if not storage.exists():
        log.warning("%s does not exist", storage.root)
        return _as_file_rows(
            literal_table(spark, [], _BINARY_FILE_SCHEMA), storage.root
        )
    _check_no_hidden_files(storage)
    return _as_file_rows(
        spark.read.load(storage.root, "binaryFile", recursiveFileLookup=True),
        storage.root,
    )


def watch_folder(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the files that arrive in a folder, with the same schema as :func:`read_folder`.

    Files must appear atomically, e.g. by rename. Hidden files raise at startup; later ones are skipped as incomplete.
    """
    storage = Storage(spark, folder)
    _check_no_hidden_files(storage)
    options = {
        "recursiveFileLookup": "true",
        "maxFileAge": UNLIMITED_FILE_AGE,
        **options,
    }
    return _as_file_rows(
        spark.readStream.load(
            storage.root, "binaryFile", _BINARY_FILE_SCHEMA, **options
        ),
        storage.root,
    )


def _parse_partition_date(path: Column) -> Column:
    return regexp_extract(path, r"(?:^|/)dt=(\d{4}-\d\d-\d\d)/", 1).try_cast("date")


def with_export_metadata(files: DataFrame, dt: date | None = None) -> DataFrame:
    """Add the load date (``dt``) and export variant (``task_variant``) that the loader requires.

    The date comes from a ``dt=YYYY-MM-DD`` folder in the path, falling back to ``dt``, then the modification date. The
    variant is the prefix of a name such as ``bet_daily_20260329.csv``; other files are treated as manual uploads.
    """
    fallback = date_literal(dt) if dt else col("modified_at").cast("date")
    return files.withColumns(
        {
            "dt": coalesce(_parse_partition_date(col("file_path")), fallback),
            "task_variant": regexp_substr(
                file_name(col("file_path")), lit(_VARIANT_PATTERN)
            ),
        }
    )
