"""Queries for contact list imports, phone directory lookups and the phone book."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stakeline.operators import contacts
from stakeline.plans import contacts as jobs
from stakeline.queries.common import AS_OF, NOW, new_warehouse, open_mart
from stakeline.runtime import materialize
from stakeline.sources.contact_lists import (
    read_delimited,
    read_lists,
    filter_readable,
    log_unreadable_files,
)
from stakeline.sources.layouts import USER
from stakeline.sources.tables import (
    CONTACT_FILES,
    CONTACTS,
    LEDGER,
    PHONE_DIRECTORY,
    TableFolder,
)
from stakeline.sources.workbooks import read_workbooks


def _read_contact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read(CONTACT_FILES)


def read_delimited_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delimited contact lists, using each file's own delimiter."""
    return read_delimited(_read_contact_files(spark, data_dir))


def read_workbook_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first two columns of each workbook's first sheet, logging unreadable workbooks by name."""
    records_df = materialize(read_workbooks(_read_contact_files(spark, data_dir)))
    log_unreadable_files(records_df)
    return filter_readable(records_df)


def clean_contact_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each contact record's id, phone and nickname, and add the reason it is imported or skipped."""
    return contacts.clean_records(
        filter_readable(read_lists(_read_contact_files(spark, data_dir)))
    )


def missing_phone_ids(
    spark: SparkSession, data_dir: str, dt: date = AS_OF
) -> DataFrame:
    """Find users missing a phone in the ``dt`` exports, per lookup mode, including and excluding masked phones."""
    mart = open_mart(spark, data_dir)
    return contacts.find_missing_phone_ids_by_setting(mart.raw(USER), mart.ledger(), dt)


def lookup_batches(
    spark: SparkSession, data_dir: str, size: int = contacts.MAX_LOOKUP_BATCH
) -> DataFrame:
    """Split all ids ever exported without a phone into ordered lookup batches and flag directory matches."""
    folder = TableFolder(spark, data_dir)
    ids_df = contacts.find_missing_phone_ids(
        folder.read(USER.raw_table),
        folder.read(LEDGER),
        None,
        "all",
        include_masked=True,
    )
    return contacts.build_lookup_batches(ids_df, folder.read(PHONE_DIRECTORY), size)


def sync_missing_phones(
    spark: SparkSession, data_dir: str, dt: date = AS_OF
) -> DataFrame:
    """Look up the phones missing from the ``dt`` exports and return the updated phone book."""
    warehouse = new_warehouse(
        spark, data_dir, [USER.raw_table, LEDGER, PHONE_DIRECTORY, CONTACTS]
    )
    jobs.sync_missing_phones(warehouse, dt, NOW)
    return jobs.read_phone_book_with_outcomes(warehouse)


def import_contact_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all contact lists and return the updated phone book."""
    warehouse = new_warehouse(spark, data_dir, [CONTACTS])
    jobs.import_contact_lists(warehouse, _read_contact_files(spark, data_dir), NOW)
    return jobs.read_phone_book_with_outcomes(warehouse)


def contact_import_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all contact lists and return each file's valid, skipped and upserted row counts, or its read error."""
    return jobs.import_contact_lists(
        new_warehouse(spark, data_dir, [CONTACTS]),
        _read_contact_files(spark, data_dir),
        NOW,
    )


def merge_legacy_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the legacy contact store into the phone book and return the result."""
    warehouse = new_warehouse(spark, data_dir, [CONTACTS])
    jobs.merge_legacy_contacts(warehouse, NOW)
    return jobs.read_phone_book_with_outcomes(warehouse)


def contact_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live phone book with Chinese display headers."""
    return contacts.contact_view(TableFolder(spark, data_dir).read(CONTACTS))
