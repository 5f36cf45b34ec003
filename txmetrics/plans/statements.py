"""Monthly account statements with a running balance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.functions import money, times
from txmetrics.operators.lookup import join_lookup
from txmetrics.operators.ordering import with_running_totals

_STATEMENT_KEYS = ["account", "tx_month"]


def build_statement_lines(payments: DataFrame) -> DataFrame:
    """Build one monthly statement line per payment, with running, opening and closing balances.

    Balances are carried forward using only monthly aggregates, and lines are numbered with a
    range-partitioned sort, so no single task has to hold all rows of a large account.
    """
    month = times.truncate_to_month(F.col("ts")).alias("tx_month")
    columns = "transaction_id", "account", month, "ts", "amount"
    staged = scratch.store(payments.select(*columns), "payments")
    prior_months_window = (
        Window.partitionBy("account")
        .orderBy("tx_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    statements = (
        staged.groupBy(*_STATEMENT_KEYS)
        .agg(money.sum_cents().alias("turnover"))
        .withColumn(
            "opening",
            F.coalesce(F.sum("turnover").over(prior_months_window), F.lit(0.0)),
        )
    )
    measures = {"statement_line": F.lit(1), "so_far": money.amount_in_cents()}
    lines = with_running_totals(
        staged, _STATEMENT_KEYS, ["ts", "transaction_id"], measures
    )
    return join_lookup(lines, statements, _STATEMENT_KEYS).select(
        "transaction_id",
        *_STATEMENT_KEYS,
        "statement_line",
        "ts",
        "amount",
        money.from_cents(F.col("opening") + F.col("so_far")).alias("balance"),
        money.from_cents("opening").alias("opening_balance"),
        money.from_cents(F.col("opening") + F.col("turnover")).alias("closing_balance"),
    )
