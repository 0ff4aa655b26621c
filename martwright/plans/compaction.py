"""Compact the small folders written by daily runs and streams into one folder per month."""

from __future__ import annotations

from collections import Counter

from martwright.functions.dates import get_days_in_months, get_distinct_months
from martwright.storage.runs import DEFAULT_POLICY, LeasePolicy, exclusive_run
from martwright.storage.warehouse import Transaction, Warehouse
from martwright.tables import Table

MAX_FOLDERS = 16


def run_compaction(
    warehouse: Warehouse,
    max_folders: int = MAX_FOLDERS,
    policy: LeasePolicy = DEFAULT_POLICY,
) -> dict[str, int]:
    """Compact every month or unpartitioned table that spans more than `max_folders` folders. The data is unchanged.

    Returns the number of rows rewritten, by table name. Pause streams first, since only one of two concurrent writes
    to a table can commit.
    """
    with exclusive_run(warehouse, "compaction", policy=policy) as run:
        for table in warehouse.snapshot().tables():
            with run.transaction() as transaction:
                rewritten_count = _compact(transaction, table, max_folders)
            if rewritten_count:
                run.counts[table.name] = rewritten_count
    return run.counts


def _compact(transaction: Transaction, table: Table, max_folders: int) -> int:
    folders = transaction.folders(table)
    if len(folders) <= max_folders:
        return 0
    if not table.period:
        return transaction.overwrite(table, transaction.read(table).hint("rebalance"))
    folders_per_month = Counter(
        month
        for folder in folders
        for month in get_distinct_months(folder.periods or ())
    )
    days = get_days_in_months(
        month for month, count in folders_per_month.items() if count > max_folders
    )
    return (
        transaction.replace(table, transaction.read(table, days), days) if days else 0
    )
