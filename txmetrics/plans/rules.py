"""Category rule coverage, fuzzy matching and recategorisation with user-defined rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics.functions import money, text
from txmetrics.functions.categories import STANDARD_RULES, UNCATEGORISED
from txmetrics.operators.lookup import prepare_lookup


def compute_rule_coverage(payments: DataFrame) -> DataFrame:
    """Compute transaction count, distinct customers and spend per description and category."""
    return payments.groupBy("description", "category").agg(
        F.count("*").alias("transactions"),
        F.count_distinct("customer").alias("customers"),
        money.total().alias("total"),
    )


def find_fuzzy_rule_matches(
    payments: DataFrame, rules: Mapping[str, str] = STANDARD_RULES, max_edits: int = 2
) -> DataFrame:
    """Find the nearest rule within `max_edits` for each description with no exact match.

    Edit distances are computed once per distinct description, not once per payment.
    """

    def build_suggestion(rule: str, category: str) -> Column:
        return F.struct(
            text.bounded_edit_distance(
                F.col("description"), F.lit(rule), max_edits
            ).alias("edits"),
            F.lit(rule).alias("nearest_rule"),
            F.lit(category).alias("suggested_category"),
        )

    suggestions = F.array(
        *(build_suggestion(rule, category) for rule, category in rules.items())
    )
    nearest = F.array_min(F.filter(suggestions, lambda x: x["edits"].isNotNull()))
    lengths = [len(rule) for rule in rules]
    return (
        payments.filter(~F.col("description").isin(*rules))
        .filter(
            F.length("description").between(
                min(lengths) - max_edits, max(lengths) + max_edits
            )
        )
        .groupBy("description")
        .agg(F.count("*").alias("transactions"))
        .select("*", F.inline(F.array_compact(F.array(nearest))))
        .select(
            "description", "nearest_rule", "edits", "suggested_category", "transactions"
        )
    )


def recategorise(transactions: DataFrame, rules: DataFrame) -> DataFrame:
    """Set `category` and `rule_id` from a rule table, resolving conflicts by lowest `rule_id`."""
    deduplicated_rules = (
        rules.withColumns(
            {name: text.normalise(name) for name in ("description", "category")}
        )
        .filter(text.all_non_empty("description", "category"))
        .groupBy("description")
        .agg(
            F.min_by("category", "rule_id").alias("new_category"),
            F.min("rule_id").alias("rule_id"),
        )
    )
    return (
        transactions.join(prepare_lookup(deduplicated_rules), "description", "left")
        .withColumn("category", F.coalesce("new_category", F.lit(UNCATEGORISED)))
        .select(*transactions.columns, "rule_id")
    )
