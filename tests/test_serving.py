"""Tests for merging the batch and speed layers, and for the account register."""

from datetime import date, datetime

from tests.support import (
    NOON,
    make_export_df,
    create_df,
    make_ledger_transactions,
    make_message,
    make_payment,
    rows_of,
)
from txmetrics.serving import accounts, layers
from txmetrics.sources import export, messages
from txmetrics.sources.topic import RECORD_SCHEMA

HOLDER_SCHEMA = "account bigint, customer string, opened_at timestamp"


def make_export_transactions(spark, *payments):
    return export.transactions(make_export_df(spark, week=payments))


def make_stream_transactions(spark, *payloads):
    rows = [(0, offset, NOON, payload) for offset, payload in enumerate(payloads)]
    return messages.transactions(create_df(spark, rows, RECORD_SCHEMA))


def test_payment_in_both_layers_is_counted_once(spark):
    overlap = [dict(transaction_date="1/10/09 11:59", amount="1"), dict(amount="2")]
    batch_df = make_export_transactions(
        spark, *(make_payment(customer=None, **fields) for fields in overlap)
    )
    speed_df = make_stream_transactions(
        spark,
        *(make_message(customer=" ", **fields) for fields in overlap),
        make_message()
    )
    assert rows_of(layers.customer_spend(batch_df, speed_df, cutoff=NOON)) == [
        ("ANN", 0.0, 10.0, 10.0, 1),
        ("NULL", 1.0, 2.0, 3.0, 2),
    ]


def test_reconciliation_matches_equal_payments_one_to_one(spark):
    batch_df = make_export_transactions(
        spark, *[make_payment()] * 3, make_payment(amount="0")
    )
    speed_df = make_stream_transactions(
        spark,
        make_message(
            transaction_date="01/10/2009 12:00", amount="1.0E1", customer="Other"
        ),
        make_message(amount="-0.0"),
        make_message(account=12),
        make_message(transaction_date="1/11/09 0:00"),
    )
    assert rows_of(layers.reconcile(batch_df, speed_df)) == [
        (date(2009, 1, 10), 2, 2, 1, 10.0),
        (date(2009, 1, 11), 0, 0, 1, -10.0),
    ]


def test_merge_ledger_is_idempotent(spark, tmp_path):
    opened_at = datetime(2001, 1, 1)
    holders = [
        (11, "ANN", None),
        (11, "ANN", NOON),
        (11, "ANN", opened_at),
        (12, "BOB", None),
        (13, "", NOON),
    ]
    entries = [dict(transaction_id=1)] * 2 + [
        {},
        dict(customer="cid"),
        dict(customer=None),
    ]
    register = accounts.AccountRegister(spark, str(tmp_path))
    register.add_holders(create_df(spark, holders, HOLDER_SCHEMA))

    for _ in range(2):
        register.merge_ledger(make_ledger_transactions(spark, *entries))
        assert rows_of(register.read()) == [
            (11, "ANN", "active", opened_at, 2, NOON),
            (11, "CID", "new", None, 1, NOON),
            (12, "BOB", "dormant", None, 0, None),
        ]
    register.merge_ledger(
        make_ledger_transactions(spark, *entries, dict(customer="Bob", account=12))
    )
    assert rows_of(register.read())[-1] == (12, "BOB", "active", None, 1, NOON)


def test_customer_with_multiple_accounts_is_not_double_counted(spark):
    holders_df = create_df(
        spark, [(1, "ANN", None), (2, "ANN", None), (3, "", None)], HOLDER_SCHEMA
    )
    tx_df = make_export_transactions(
        spark,
        make_payment(),
        make_payment(amount="501"),
        make_payment(customer=" "),
        make_payment(customer="Bob"),
    )
    assert rows_of(accounts.compute_registered_customer_spend(tx_df, holders_df)) == [
        ("ANN", 2, 1, 511.0)
    ]
