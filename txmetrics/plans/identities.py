"""Customer entity resolution, where the name is the only available customer key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.functions import money, text
from txmetrics.operators.components import with_component
from txmetrics.operators.lookup import join_lookup
from txmetrics.operators.similar_names import link_similar_names


def _with_group_aggregates(
    customers: DataFrame, edges: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Add aggregates over each customer's connected component without buffering it in a window."""
    members = scratch.checkpoint(with_component(customers, "customer", edges))
    groups = members.groupBy("component").agg(*agg_exprs)
    return join_lookup(members, groups, ["component"]).drop("component")


def group_by_shared_accounts(holders: DataFrame, transactions: DataFrame) -> DataFrame:
    """Group named customers transitively by shared accounts, adding each group's size and spend.

    Each customer on an account is linked only to the account's first customer by name, so the
    number of edges is linear in the number of holders.
    """
    payments = transactions.select("account", "customer", "amount")
    account_customers = scratch.checkpoint(
        payments.unionByName(
            holders.select("account", "customer"), allowMissingColumns=True
        )
        .filter(text.all_non_empty("customer"))
        .groupBy("account", "customer")
        .agg(money.sum_cents(where=money.is_finite()).alias("cents"))
    )
    shared_accounts = (
        account_customers.groupBy("account")
        .agg(F.min("customer").alias("a"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = join_lookup(account_customers, shared_accounts, ["account"]).select(
        "a", F.col("customer").alias("b")
    )
    return _with_group_aggregates(
        account_customers.groupBy("customer").agg(F.sum("cents").alias("cents")),
        edges,
        F.min("customer").alias("group_name"),
        F.count("*").alias("group_size"),
        money.from_cents(F.sum("cents")).alias("group_total"),
    ).drop("cents")


def find_canonical_spellings(transactions: DataFrame, max_edits: int = 2) -> DataFrame:
    """Map each customer name to its most frequent spelling.

    Two names match if they were used with the same account and their edit distance is at most
    `max_edits`. Matches are transitive.
    """
    name_counts = scratch.checkpoint(
        transactions.filter(text.all_non_empty("customer"))
        .groupBy("account", "customer")
        .count()
    )
    names = name_counts.select(
        F.col("account").alias("scope"), F.col("customer").alias("name")
    )
    return _with_group_aggregates(
        name_counts.groupBy("customer").agg(F.sum("count").alias("transactions")),
        link_similar_names(names, max_edits),
        F.min(F.struct(-F.col("transactions"), "customer"))["customer"].alias(
            "main_name"
        ),
        F.count("*").alias("spellings"),
    )
