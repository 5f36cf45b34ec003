"""Serving layer queries over the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txmetrics import scratch
from txmetrics.serving import accounts, layers
from txmetrics.sources import export, ledger, messages, register
from txmetrics.sources.tables import read_table


def _read_both_layers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    records = read_table(spark, data_dir, "topic_records")
    return export.read_transactions(spark, data_dir), messages.transactions(records)


def serving_customer_spend(
    spark: SparkSession, data_dir: str, cutoff: datetime = layers.DEFAULT_CUTOFF
) -> DataFrame:
    """Sum spend per customer, using the export files before `cutoff` and the topic from then on."""
    return layers.customer_spend(*_read_both_layers(spark, data_dir), cutoff)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments between the export files and the topic by day."""
    return layers.reconcile(*_read_both_layers(spark, data_dir))


def account_register_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the register and upsert the ledger into it, marking pairs new, active or dormant."""
    table = accounts.AccountRegister(
        spark, output or scratch.create_scratch_folder(spark, "register")
    )
    table.add_holders(register.read_holders(spark, data_dir))
    table.merge_ledger(
        ledger.read_transactions(spark, data_dir, "account", "customer", "ts")
    )
    return table.read()


def registered_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the exported payments of customers in the account register."""
    transactions = export.read_transactions(spark, data_dir)
    return accounts.compute_registered_customer_spend(
        transactions, register.read_holders(spark, data_dir)
    )
