"""The tables that jobs maintain: the warehouse, the master table, days, and consumer groups."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import (
    NOON,
    make_export_df,
    create_df,
    make_message,
    make_payment,
    rows_of,
)
from txmetrics import files
from txmetrics.batch.warehouse import Warehouse
from txmetrics.serving.master import MasterPayments
from txmetrics.sinks.day_table import DayPartitionedTable
from txmetrics.sinks.folders import OutputFolder
from txmetrics.sources.tables import SCHEMAS
from txmetrics.sources.topic import from_folder
from txmetrics.streaming import compaction, groups


def inject_commit_failure(monkeypatch, path_fragment: str) -> None:
    """Fail any commit whose target path contains `path_fragment`."""
    original_rename = files.rename

    def rename_or_fail(spark, source, target):
        if path_fragment in target:
            raise OSError("made-up stop")
        original_rename(spark, source, target)

    monkeypatch.setattr(files, "rename", rename_or_fail)


def test_incremental_load_preserves_transaction_numbers_and_surrogate_keys(
    spark, tmp_path, monkeypatch
):
    first_load = dict(
        a=[
            make_payment(customer="Zoe", latitude="0"),
            make_payment(amount="x"),
            make_payment(),
        ]
    )
    repeat_customer_row = make_payment(customer=" zoe", latitude="-0.0", account="7")
    second_load = dict(b=[make_payment(customer="Bob"), repeat_customer_row])
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.deliver(make_export_df(spark, **first_load), "1")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        inject_commit_failure(patch, "transactions")
        warehouse.deliver(make_export_df(spark, **second_load), "2")
    for _ in range(2):
        warehouse.deliver(make_export_df(spark, **first_load, **second_load), "2")

    warehouse.check_references()
    columns = "transaction_no", "customer", "customer_key", "account_key", "place_key"
    assert rows_of(warehouse.joined().select(*columns)) == [
        (1, "ZOE", 2, 2, 1),
        (2, "ANN", 1, 1, 2),
        (3, "BOB", 3, 3, 2),
        (4, "ZOE", 2, 4, 1),
    ]
    OutputFolder(spark, f"{tmp_path}/places", "delivery").append(
        warehouse.table("places"), "again"
    )
    with pytest.raises(ValueError, match="exactly one row in: places"):
        warehouse.check_references()


@pytest.mark.parametrize("files_first", [True, False])
def test_master_table_fills_missing_text_fields_regardless_of_load_order(
    spark, topic, work, files_first
):
    export_df = make_export_df(
        spark,
        b=[make_payment(customer="Late", card="Amex", city=None, description=" ")],
        a=[
            make_payment(
                customer="null", card=None, city=" ", description=None, amount="1e1"
            )
        ],
    )
    topic.send((make_message(city="", description="Cinema"), 0, 1), "short")
    topic.send(
        (make_message(city="", description="Rent"), 0, 0),
        make_message(amount="-0.0", customer=""),
    )
    table = MasterPayments(spark, work)
    rate_limited_source = from_folder(spark, topic.path, files_per_batch=1)
    steps = [
        lambda: table.load(export_df, "week"),
        lambda: table.follow(rate_limited_source),
    ]
    for step in (steps if files_first else steps[::-1]) * 2:
        step()
    assert rows_of(table.read()) == [
        (NOON, 11, 0.0, None, "VISA", "MADRID", "CINEMA", "OCIO", 0, 1),
        (NOON, 11, 10.0, "NULL", "AMEX", None, "RENT", "ARRENDAMIENTO", 2, 2),
    ]


@pytest.mark.parametrize("snapshot_every", [1, 2, 32])
def test_master_table_handles_null_and_duplicate_source_positions(
    spark, work, snapshot_every
):
    sparse_payment = make_payment(
        amount="-0.0", customer=None, card="", city=" ", description=None
    )
    loads = [
        [
            ("a", 1, *make_payment(customer="Zoe", card="Amex")),
            ("a", 1, *make_payment()),
            ("a", 2, *sparse_payment),
        ],
        [],
        [
            (
                "a",
                None,
                *make_payment(
                    customer=None, card=None, city="Vigo", description="Fuel"
                ),
            )
        ]
        * 2,
        [
            (None, 9, *make_payment(customer="", card="", city="", description="Rent")),
            ("a", 2, *sparse_payment),
        ],
    ]
    table = MasterPayments(spark, work)
    table._table.snapshot_every = snapshot_every
    for label, rows in enumerate(loads):
        table.load(create_df(spark, rows, SCHEMAS["card_export"]), str(label))
    assert rows_of(MasterPayments(spark, work).read()) == [
        (NOON, 11, 0.0, None, None, None, None, "NNN", 2, 0),
        (NOON, 11, 10.0, "ANN", "AMEX", "VIGO", "RENT", "ARRENDAMIENTO", 5, 0),
    ]


def make_transactions_on_days(spark, day_by_id: dict[int, int]):
    rows = [
        (transaction_id, datetime(2009, 1, day, 23))
        for transaction_id, day in day_by_id.items()
    ]
    return create_df(spark, rows, "transaction_id bigint, ts timestamp")


def list_data_folders(root: Path) -> list[str]:
    return sorted(
        str(path.parent.relative_to(root))
        for path in root.glob("[dl]*/[mv]*/**/part-*")
    )


def test_compaction_rewrites_affected_partitions_and_expires_stale_files(
    spark, tmp_path, monkeypatch
):
    table = DayPartitionedTable(spark, str(tmp_path), rows_per_file=3)
    table.append(make_transactions_on_days(spark, {1: 1, 2: 2, 3: 2}), 0)
    table.compact()
    table.append(make_transactions_on_days(spark, {4: 2, 5: 3}), 1)
    expected_rows = rows_of(table.read())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        inject_commit_failure(patch, "version=")
        table.compact()
    assert rows_of(table.read()) == expected_rows

    table.compact()
    table.expire(versions_kept=2)
    assert rows_of(table.read(version=0)) == expected_rows[:3]
    for _ in range(2):
        table.append(make_transactions_on_days(spark, {4: 2, 5: 3}), 1)
        table.compact()
        table.expire(versions_kept=1)
        assert rows_of(table.read()) == expected_rows
    assert list_data_folders(tmp_path) == [
        "days/version=0/tx_day=2009-01-01",
        "days/version=1/tx_day=2009-01-02",
        "days/version=1/tx_day=2009-01-03",
    ]


def test_compaction_splits_large_partition_and_retains_files_from_earlier_runs(
    spark, tmp_path
):
    DayPartitionedTable(spark, str(tmp_path)).append(
        make_transactions_on_days(spark, dict.fromkeys(range(10), 1)), 0
    )
    table = DayPartitionedTable(spark, str(tmp_path), rows_per_file=4)
    table.compact()
    table.expire(versions_kept=1)
    row_counts = [
        count
        for _, count in rows_of(table.read().groupBy("_metadata.file_path").count())
    ]
    assert sum(row_counts) == 10 and max(row_counts) <= 4
    assert "landed/micro_batch=0" in list_data_folders(tmp_path)


def test_late_payment_is_added_to_already_compacted_partition(spark, topic, work):
    for account, day in ((1, "1/10/09"), (2, "1/10/09"), (2, "1/1/95")):
        topic.send(
            make_message(account=account, transaction_date=f"{day} 0:00"), "short"
        )
        report_df = compaction.land_compactly(from_folder(spark, topic.path), work)
    assert rows_of(report_df) == [
        (date(2009, 1, 10), 2, 2, NOON, 20.0, 1),
        (date(2095, 1, 1), 1, 1, NOON, 10.0, 1),
    ]


def test_consumer_groups_keep_independent_progress_and_starting_offsets(
    spark, topic, work
):
    def consume_and_summarise(group):
        groups.ingest_for_group(from_folder(spark, topic.path), group, work)
        return rows_of(groups.summarise_consumption(spark, group, work))

    topic.send(make_message(), (make_message(), 0, 1), None)
    assert consume_and_summarise(groups.ConsumerGroup("replay", {0: 1})) == [
        ("replay", 0, 2, 2, 1, 0, 0.0)
    ]
    topic.send(make_message(), (make_message(), 0, 1))
    restarted_group = groups.ConsumerGroup("replay", {0: 9, 1: 0})
    assert consume_and_summarise(restarted_group) == [("replay", 0, 2, 3, 2, 1, 10.0)]
    assert consume_and_summarise(groups.ConsumerGroup()) == [
        ("transacciones", 0, 0, 3, 3, 2, 20.0),
        ("transacciones", 1, 1, 4, 2, 2, 20.0),
    ]


def test_consumer_group_name_rejects_path_traversal():
    with pytest.raises(ValueError, match="consumer group"):
        groups.ConsumerGroup("../other")
