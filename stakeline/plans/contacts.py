"""Jobs that populate the phone book. Each commits atomically and leaves no phone numbers in scratch space.

Half-hourly lookups only append to a small updates table. :func:`stored_contacts` merges it with the phone book on read,
and every other job compacts it into the phone book.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from stakeline.operators import contacts
from stakeline.operators.contacts import LEGACY_STORE, LIVE_STORE, phone_book
from stakeline.operators.merge import upsert, with_outcome
from stakeline.operators.ranking import get_top_n_per_group
from stakeline.runtime import Materializer, run_together, scratch
from stakeline.sources.contact_lists import (
    read_lists,
    filter_readable,
    filter_supported_lists,
    log_unreadable_files,
)
from stakeline.sources.layouts import USER
from stakeline.sources.tables import CONTACTS, LEDGER, PHONE_DIRECTORY, TableReader
from stakeline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

IMPORT_REPORT_TABLE = "contact_import_report"
UPDATES_TABLE = "contact_updates"
# The user ids written by the last job, and whether each was inserted or updated.
OUTCOMES_TABLE = "contact_outcomes"


class NoContactListsError(RuntimeError):
    """Raised when a folder contains no contact list in a supported format."""


@dataclass(frozen=True)
class PhoneSyncStats:
    """Counts of the user ids that a sync requested, found a usable phone number for, upserted and skipped."""

    requested: int
    returned: int = 0
    upserted: int = 0
    skipped: int = 0


def _apply_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
    live_contacts = upsert(phone_book(existing), changes, "user_id").withColumn(
        "store_name", lit(LIVE_STORE)
    )
    return existing.filter(col("store_name") != LIVE_STORE).unionByName(live_contacts)


def stored_contacts(tables: TableReader) -> DataFrame:
    """Read the contact table with any pending updates applied."""
    if not tables.has(UPDATES_TABLE):
        return tables.read(CONTACTS)
    return _apply_changes(
        tables.read(CONTACTS),
        get_top_n_per_group(tables.read(UPDATES_TABLE), ["user_id"], [desc("version")]),
    )


def _overwrite_contacts(warehouse: Warehouse, rows: DataFrame) -> None:
    with warehouse.transaction():
        warehouse.replace(CONTACTS, rows)
        warehouse.drop(UPDATES_TABLE)


def fold_contact_updates(warehouse: Warehouse) -> None:
    if warehouse.has(UPDATES_TABLE):
        _overwrite_contacts(warehouse, stored_contacts(warehouse))


def _save_changes(
    warehouse: Warehouse, existing: DataFrame, changes: DataFrame
) -> None:
    write_outcomes = partial(
        warehouse.replace, OUTCOMES_TABLE, changes.select("user_id", "outcome")
    )
    with warehouse.transaction():
        run_together(
            warehouse.spark,
            [
                partial(
                    _overwrite_contacts, warehouse, _apply_changes(existing, changes)
                ),
                write_outcomes,
            ],
        )


def read_phone_book_with_outcomes(
    warehouse: Warehouse, changes: DataFrame | None = None
) -> DataFrame:
    """Read the phone book with each row's upsert ``outcome`` from ``changes``, which defaults to the last job's."""
    return with_outcome(
        phone_book(stored_contacts(warehouse)),
        changes or warehouse.read(OUTCOMES_TABLE),
        "user_id",
    )


def look_up_phones(
    warehouse: Warehouse,
    user_ids: DataFrame,
    now: datetime,
    keep: Materializer,
    as_update: bool,
) -> DataFrame:
    """Upsert directory entries for ``user_ids``, or append them as updates if ``as_update``; return the changed rows."""
    matched_entries = contacts.get_latest_directory_entries(
        warehouse.read(PHONE_DIRECTORY)
    ).join(user_ids, "user_id", "left_semi")
    existing = stored_contacts(warehouse)
    changes = keep(
        contacts.compute_contact_changes(
            phone_book(existing).join(user_ids, "user_id", "left_semi"),
            matched_entries,
            now,
        )
    )
    if not as_update:
        _save_changes(warehouse, existing, changes)
    elif not changes.isEmpty():
        warehouse.append(
            UPDATES_TABLE, changes.withColumn("version", lit(warehouse.version))
        )
    return changes


def sync_missing_phones(
    warehouse: Warehouse,
    dt: date,
    now: datetime,
    mode: str = "daily",
    include_masked: bool = False,
    limit: int = 0,
    dry_run: bool = False,
) -> PhoneSyncStats:
    """Look up users with no usable phone number in a load date's exports, even if they are already in the phone book."""

    def run_sync(keep: Materializer) -> PhoneSyncStats:
        raw_users = warehouse.read(USER.raw_table, [dt])
        ledger = warehouse.read(LEDGER)
        user_ids = contacts.find_missing_phone_ids(
            raw_users, ledger, dt, mode, include_masked, limit
        )
        if dry_run:
            return PhoneSyncStats(requested=user_ids.count())
        user_ids = keep(user_ids)
        changes = look_up_phones(
            warehouse, user_ids, now, keep, as_update=mode == "realtime"
        )
        requested, returned = run_together(
            warehouse.spark, [user_ids.count, changes.count]
        )
        return PhoneSyncStats(requested, returned, returned, requested - returned)

    with scratch(warehouse.spark) as keep:
        stats = warehouse.commit(partial(run_sync, keep))
    counts = stats.requested, stats.returned, stats.upserted, stats.skipped
    log.info(
        "phone sync for %s: %d requested, %d returned, %d upserted, %d skipped",
        dt,
        *counts,
    )
    return stats


def _build_import_report(
    contact_files: DataFrame, records: DataFrame, cleaned_records: DataFrame
) -> DataFrame:
    counts = cleaned_records.groupBy("file_path").agg(
        expr("count_if(outcome = 'valid') AS valid_rows"),
        expr("count_if(outcome NOT IN ('valid', 'header')) AS skipped_rows"),
        expr("count(DISTINCT IF(outcome = 'valid', user_id, NULL)) AS upserted_rows"),
    )
    read_errors = records.filter("problem IS NOT NULL").select("file_path", "problem")
    return (
        contact_files.select("file_path")
        .join(counts, "file_path", "left")
        .fillna(0)
        .join(read_errors, "file_path", "left")
    )


def import_contact_lists(
    warehouse: Warehouse, files: DataFrame, now: datetime, recursive: bool = True
) -> DataFrame:
    """Import text and Excel contact lists, then store and return a per-file report. Later paths take precedence.

    Paths are relative to the imported folder. Subfolders are skipped unless ``recursive`` is set.
    """
    contact_files = filter_supported_lists(
        files if recursive else files.filter("NOT contains(file_path, '/')")
    )
    if contact_files.isEmpty():
        raise NoContactListsError("no .csv, .txt, .tsv or .xlsx file to import")

    def merge_contacts() -> None:
        existing = stored_contacts(warehouse)
        changes = contacts.compute_contact_changes(
            phone_book(existing),
            contacts.deduplicate_imported_contacts(cleaned_records),
            now,
        )
        _save_changes(warehouse, existing, keep(changes))

    with scratch(warehouse.spark) as keep:
        records = keep(read_lists(contact_files))
        cleaned_records = contacts.clean_records(filter_readable(records))
        write_report = partial(
            warehouse.replace,
            IMPORT_REPORT_TABLE,
            _build_import_report(contact_files, records, cleaned_records),
        )
        warehouse.commit(
            partial(run_together, warehouse.spark, [merge_contacts, write_report])
        )
    log_unreadable_files(warehouse.read(IMPORT_REPORT_TABLE))
    return warehouse.read(IMPORT_REPORT_TABLE)


def merge_legacy_contacts(warehouse: Warehouse, now: datetime) -> None:
    """Merge the legacy store into the live store and remove all legacy rows."""

    def merge_contacts(keep: Materializer) -> None:
        existing = stored_contacts(warehouse)
        changes = keep(
            contacts.compute_legacy_changes(
                phone_book(existing), phone_book(existing, LEGACY_STORE), now
            )
        )
        _save_changes(
            warehouse, existing.filter(col("store_name") != LEGACY_STORE), changes
        )

    with scratch(warehouse.spark) as keep:
        warehouse.commit(partial(merge_contacts, keep))
