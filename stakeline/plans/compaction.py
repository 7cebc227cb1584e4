"""Compact the many small folders created by half-hourly appends."""

from __future__ import annotations

from functools import partial

from stakeline.plans.contacts import fold_contact_updates
from stakeline.plans.incremental import fold_deltas
from stakeline.plans.rebuild import is_up_to_date, record_input_fingerprints
from stakeline.sources.layouts import SOURCES
from stakeline.sources.warehouse import Warehouse

MAX_FOLDERS = 8


def _compact_table(warehouse: Warehouse, name: str, max_folders: int) -> bool:
    up_to_date_sources = [
        source for source in SOURCES if is_up_to_date(warehouse, source)
    ]
    partition_column = warehouse.day_column(name)
    if fragmented_days := [
        day
        for day, folders in warehouse.day_folders(name).items()
        if len(folders) > max_folders
    ]:
        df = warehouse.read(name, fragmented_days).hint("rebalance", partition_column)
        warehouse.replace_days(name, df, partition_column, fragmented_days)
    elif partition_column is None and warehouse.folder_count(name) > max_folders:
        # Unpartitioned tables are filtered on their first column, so sorting by it lets a scan skip most files.
        df = warehouse.read(name)
        warehouse.replace(name, df.orderBy(df.columns[0]))
    else:
        return False
    # Compaction does not change the data, so facts that were up to date still are.
    for source in up_to_date_sources:
        record_input_fingerprints(warehouse, source)
    return True


def compact(warehouse: Warehouse, max_folders: int = MAX_FOLDERS) -> list[str]:
    """Rewrite each date partition or unpartitioned table with over ``max_folders`` folders; return the table names."""
    warehouse.commit(partial(fold_contact_updates, warehouse))
    warehouse.commit(partial(fold_deltas, warehouse))
    table_names = warehouse.table_names()
    return [
        name
        for name in table_names
        if warehouse.commit(partial(_compact_table, warehouse, name, max_folders))
    ]
