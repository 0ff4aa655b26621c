"""Tests for table publishing and run locking."""

import shutil
import threading
import time
from datetime import date
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.errors import (
    ConcurrentChange,
    ConstraintViolationError,
    MissingTableError,
)
from martwright.plans.compaction import run_compaction
from martwright.session import CHECKPOINT_SETTING, run_concurrently, materialize
from martwright.sources.catalog import create_working_copy
from martwright.storage.snapshot import Folder, group_scan_paths
from martwright.storage.warehouse import Warehouse
from martwright.tables import DDS_CLIENTS, Table
from tests.support.building import make_client, make_df
from tests.support.comparing import collect_sorted_rows

SALES_TABLE = Table(
    "test_sales", {"day": "date", "amount": "int"}, key=("day",), period="day"
)
OTHER_TABLE = Table("test_other", SALES_TABLE.columns)
JAN_1 = date(2026, 1, 1)
JAN_2 = date(2026, 1, 2)
FEB_1 = date(2026, 2, 1)
STORED_ROWS = [(JAN_1, 1), (JAN_2, 2), (FEB_1, 3)]
DAY_SETS_STRATEGY = st.frozensets(st.dates(JAN_1, date(2026, 1, 8)), min_size=1)


@pytest.fixture
def sales(spark):
    return lambda *rows: make_df(spark, SALES_TABLE, rows)


@pytest.fixture
def filled(warehouse, sales):
    warehouse.publish(SALES_TABLE, sales(*STORED_ROWS))
    return warehouse


def test_created_table_is_empty_with_declared_schema(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read(SALES_TABLE)
    with warehouse.transaction() as transaction:
        transaction.create(SALES_TABLE)
    assert warehouse.read(SALES_TABLE).dtypes == list(SALES_TABLE.columns.items())
    assert warehouse.read(SALES_TABLE).isEmpty()


def test_replace_overwrites_or_clears_only_target_days(filled, sales):
    files_before = set(filled.read(SALES_TABLE, [JAN_2]).inputFiles())
    with filled.transaction() as transaction:
        assert transaction.replace(SALES_TABLE, sales((JAN_1, 9)), [JAN_1, FEB_1]) == 1
    assert collect_sorted_rows(filled.read(SALES_TABLE)) == [(JAN_1, 9), (JAN_2, 2)]
    assert collect_sorted_rows(filled.read(SALES_TABLE, [JAN_2])) == [(JAN_2, 2)]
    assert set(filled.read(SALES_TABLE, [JAN_2]).inputFiles()) == files_before


def test_reloading_one_day_per_month_adds_only_one_scan(warehouse, sales):
    first_days, second_days = (
        [date(2026, month, day) for month in range(1, 7)] for day in (1, 2)
    )
    warehouse.publish(
        SALES_TABLE, sales(*((day, 1) for day in first_days + second_days))
    )
    for amount, days in ((2, first_days), (3, first_days[:2])):
        with warehouse.transaction() as transaction:
            transaction.replace(
                SALES_TABLE, sales(*((day, amount) for day in days)), days
            )
    expected = (
        dict.fromkeys(second_days, 1)
        | dict.fromkeys(first_days, 2)
        | dict.fromkeys(first_days[:2], 3)
    )
    assert collect_sorted_rows(warehouse.read(SALES_TABLE)) == sorted(expected.items())
    assert len(group_scan_paths(transaction.folders(SALES_TABLE))) == 2


@settings(database=None, deadline=None)
@given(
    st.booleans(), st.lists(st.tuples(st.booleans(), DAY_SETS_STRATEGY), max_size=12)
)
def test_grouped_scans_read_exactly_the_current_days_of_each_folder(
    has_attached_folder, writes
):
    folders = [Folder("attached")] if has_attached_folder else []
    for i, (is_replace, days) in enumerate(writes):
        retained_folders = (
            filter(None, (folder.without(days) for folder in folders))
            if is_replace
            else folders
        )
        folders = [*retained_folders, Folder(str(i), days)]
    path_exclusions = [
        (path, excluded_days)
        for paths, excluded_days in group_scan_paths(folders)
        for path in paths
    ]
    assert len(path_exclusions) == len(folders)
    for folder in folders:
        excluded_days = dict(path_exclusions)[folder.path]
        assert folder.replaced <= excluded_days and not folder.may_hold(excluded_days)


def test_single_day_read_prunes_other_month_partitions(filled):
    assert all(
        "month=2026-02-01" in path
        for path in filled.read(SALES_TABLE, [FEB_1]).inputFiles()
    )


def test_extreme_dates_round_trip(warehouse, sales):
    days = [date.min, date(1582, 10, 10), date.max]
    warehouse.publish(SALES_TABLE, sales(*((day, 1) for day in days)))
    assert [
        collect_sorted_rows(warehouse.read(SALES_TABLE, [day])) for day in days
    ] == [[(day, 1)] for day in days]


@pytest.mark.parametrize("stray", [(JAN_2, 9), (None, 9)])
def test_failed_transaction_rolls_back_all_tables(filled, sales, stray):
    with pytest.raises(ConstraintViolationError), filled.transaction() as transaction:
        transaction.overwrite(OTHER_TABLE, sales((JAN_1, 9)))
        transaction.replace(SALES_TABLE, sales(stray), [JAN_1])
    assert collect_sorted_rows(filled.read(SALES_TABLE)) == STORED_ROWS
    assert not filled.snapshot().has(OTHER_TABLE)
    assert len(filled.unused_folders()) == 1


def test_readers_have_snapshot_isolation(filled, sales):
    with filled.transaction() as transaction:
        transaction.overwrite(SALES_TABLE, sales((JAN_1, 9)))
        assert collect_sorted_rows(transaction.read(SALES_TABLE)) == [(JAN_1, 9)]
        snapshot_df = filled.read(SALES_TABLE)
    assert collect_sorted_rows(snapshot_df) == STORED_ROWS
    assert collect_sorted_rows(
        Warehouse(filled.spark, filled.root).read(SALES_TABLE)
    ) == [(JAN_1, 9)]


def test_write_conflict_fails_second_commit(filled, sales):
    with pytest.raises(ConcurrentChange), filled.transaction() as stale_transaction:
        stale_transaction.append(SALES_TABLE, sales((JAN_1, 8)))
        filled.publish(SALES_TABLE, sales((JAN_1, 9)))
    assert collect_sorted_rows(filled.read(SALES_TABLE)) == [(JAN_1, 9)]


def test_concurrent_writes_to_different_manifest_entries_all_commit(spark, warehouse):
    def write_notes(writer_id: int) -> None:
        writer_warehouse = Warehouse(spark, warehouse.root)
        for i in range(4):
            with writer_warehouse.transaction() as transaction:
                transaction.set_note(f"{writer_id}/{i}", True)

    run_concurrently(
        spark, *(partial(write_notes, writer_id) for writer_id in range(4))
    )
    assert len(warehouse.manifest.latest()) == 16


def test_missing_columns_are_filled_with_defaults_and_write_time(spark, warehouse):
    df = make_df(spark, DDS_CLIENTS, [make_client("a")]).drop("is_active", "updated_at")
    with warehouse.transaction() as transaction:
        transaction.overwrite(DDS_CLIENTS, df.select(*reversed(df.columns)))
    assert collect_sorted_rows(warehouse.read(DDS_CLIENTS)) == [
        (*make_client("a")[:-1], transaction.write_time)
    ]
    with pytest.raises(ConstraintViolationError, match="no column name"):
        warehouse.publish(DDS_CLIENTS, df.drop("name"))


def test_working_copy_does_not_modify_source(filled, sales):
    working_copy = create_working_copy(filled.snapshot(), SALES_TABLE)
    with working_copy.transaction() as transaction:
        transaction.replace(SALES_TABLE, sales(), [JAN_1])
    assert collect_sorted_rows(working_copy.read(SALES_TABLE)) == STORED_ROWS[1:]
    assert collect_sorted_rows(filled.read(SALES_TABLE)) == STORED_ROWS


def test_copied_warehouse_uses_its_own_files(spark, filled, tmp_path):
    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "copy"))
    )
    assert collect_sorted_rows(warehouse_copy.read(SALES_TABLE)) == STORED_ROWS
    assert all(
        "/copy/" in path for path in warehouse_copy.read(SALES_TABLE).inputFiles()
    )
    assert warehouse_copy.unused_folders() == []


def test_compaction_merges_fragmented_months_and_preserves_rows_and_columns(
    spark, filled, sales
):
    extended_table = SALES_TABLE.extended(note="string")
    with filled.transaction() as transaction:
        transaction.replace(
            extended_table,
            make_df(spark, extended_table, [(JAN_1, 9, "late")]),
            [JAN_1],
        )
        for table in (SALES_TABLE, OTHER_TABLE, OTHER_TABLE, OTHER_TABLE):
            transaction.append(table, sales((JAN_2, 7)))
    snapshot_before = filled.snapshot()
    assert run_compaction(filled, max_folders=2) == {"test_sales": 3, "test_other": 3}
    assert [
        len(filled.snapshot().folders(table)) for table in (SALES_TABLE, OTHER_TABLE)
    ] == [2, 1]
    assert collect_sorted_rows(filled.read(extended_table)) == collect_sorted_rows(
        snapshot_before.read(extended_table)
    )


def test_materialize_writes_to_checkpoint_directory(spark):
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialize(spark.range(9)).inputFiles()
    )
