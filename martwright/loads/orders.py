"""Full reload of the raw client and order tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from martwright.errors import MissingInputError
from martwright.operators.constraints import count_and_check_unique, find_orphan_keys
from martwright.operators.joins import lookup_join
from martwright.session import gather_counts, materialize
from martwright.sources.jdbc import Database
from martwright.storage.warehouse import Warehouse
from martwright.tables import RAW_CLIENTS, RAW_ORDERS, REJ_ORDERS, Table

log = logging.getLogger(__name__)


def split_by_known_client(
    orders: DataFrame, clients: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split orders into those with a known or null client and orphans. Raises MissingInputError if `clients` is empty.

    Orphan keys are computed first. They are usually few enough to broadcast, which avoids shuffling the orders.
    """
    if clients.isEmpty():
        raise MissingInputError("there are no clients to load")
    orphan_keys = materialize(
        find_orphan_keys(orders, "client_id", clients).select("client_id")
    )
    return (
        lookup_join(
            orders, orphan_keys, ["client_id"], spread_by=["id"], how="left_anti"
        ),
        lookup_join(
            orders, orphan_keys, ["client_id"], spread_by=["id"], how="left_semi"
        ),
    )


def reload_raw_tables(
    warehouse: Warehouse, clients: DataFrame, orders: DataFrame
) -> dict[str, int]:
    """Atomically overwrite both raw tables, writing orders with unknown clients to the reject table.

    Returns the written row counts by table name. The load fails if there are no clients or an id is duplicated.
    """
    accepted, rejected = split_by_known_client(orders, clients)

    def load_table(table: Table, df: DataFrame) -> dict[str, int]:
        transaction.overwrite(table, df)
        return {table.name: count_and_check_unique(transaction.read(table), table)}

    with warehouse.transaction() as transaction:
        transaction.create(RAW_CLIENTS, RAW_ORDERS)
        counts = gather_counts(
            warehouse.spark,
            lambda: load_table(RAW_CLIENTS, clients),
            lambda: load_table(RAW_ORDERS, accepted),
            lambda: {REJ_ORDERS.name: transaction.overwrite(REJ_ORDERS, rejected)},
        )
    log.info("raw tables reloaded: %s", counts)
    return counts


def reload_order_database(
    database: Database, clients: DataFrame, orders: DataFrame
) -> dict[str, int]:
    """Reload the raw tables in a relational database. See `reload_raw_tables`."""
    accepted, rejected = split_by_known_client(orders, clients)
    database.create(RAW_CLIENTS, RAW_ORDERS, REJ_ORDERS)
    return database.replace(
        {RAW_CLIENTS: clients, RAW_ORDERS: accepted, REJ_ORDERS: rejected}
    )
