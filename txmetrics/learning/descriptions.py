"""Category classification of free-text and misspelt descriptions, trained on staff labels."""

import math
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.functions import times
from txmetrics.functions.categories import CATEGORIES, UNCATEGORISED
from txmetrics.operators.lookup import join_lookup

DEFAULT_TRAINING_CUTOFF = datetime(2009, 1, 1, tzinfo=UTC)

CHAR_NGRAM_SIZE = 4

# A word yields about this many terms, which naive Bayes treats as independent evidence. Dividing
# the log odds by this number calibrates the confidence to roughly match prediction accuracy.
TERMS_PER_WORD = 6.0


def get_latest_labels(
    reviews: DataFrame, cutoff: datetime = DEFAULT_TRAINING_CUTOFF
) -> DataFrame:
    """Return each transaction's latest `label` before `cutoff`; ties go to the highest review ID."""
    return (
        reviews.filter(F.col("category").isin(*CATEGORIES))
        .filter(F.col("reviewed_at") < times.to_utc(cutoff))
        .groupBy("transaction_id")
        .agg(F.max_by("category", F.struct("reviewed_at", "review_id")).alias("label"))
    )


def predict_categories(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a `predicted_category` and its `confidence` for every uncategorised transaction.

    The model is naive Bayes, trained on and applied to distinct descriptions only. It is stored as
    a table with one row per term in the labelled data, with no minimum frequency.
    """
    descriptions = transactions.select("transaction_id", "description", "category")
    descriptions = scratch.store(
        descriptions.fillna("", "description").withColumn(
            "digest", F.sha2("description", 256)
        ),
        "descriptions",
    )
    examples = (
        descriptions.join(labels, "transaction_id")
        .groupBy("description", "label")
        .count()
    )
    uncategorised = descriptions.filter(F.col("category") == UNCATEGORISED)
    distinct_descriptions = uncategorised.select("digest", "description").distinct()
    predictions = _classify(distinct_descriptions, scratch.checkpoint(examples))
    return join_lookup(uncategorised, predictions, ["digest"]).select(
        "transaction_id", "predicted_category", "confidence"
    )


def _explode_terms() -> Column:
    """Explode `description` into words, numbers and character n-grams (for typo tolerance).

    A description with no letters or digits, including the empty string, becomes a single term.
    """
    padded = F.concat(F.lit(" "), "description", F.lit(" "))
    cleaned = F.regexp_replace(padded, r"[^\p{L}\p{N}]+", " ")
    words = F.regexp_extract_all("description", F.lit(r"(\p{L}+|\p{N}+)"))
    ngrams = F.regexp_extract_all(cleaned, F.lit(f"(?=(.{{{CHAR_NGRAM_SIZE}}}))"))
    terms = F.when(cleaned == " ", F.array("description")).otherwise(
        F.array_union(words, ngrams)
    )
    return F.explode(terms).alias("term")


def _classify(descriptions: DataFrame, examples: DataFrame) -> DataFrame:
    priors = dict(sorted(examples.groupBy("label").sum("count").collect()))
    if not priors:
        return descriptions.select("digest").withColumns(
            {
                "predicted_category": F.lit(UNCATEGORISED),
                "confidence": F.lit(1 / len(CATEGORIES)),
            }
        )

    term_counts = scratch.checkpoint(
        examples.select(_explode_terms(), "label", "count")
        .groupBy("term")
        .agg(
            *(
                F.sum((F.col("label") == x).cast("int") * F.col("count")).alias(x)
                for x in priors
            )
        )
    )
    n_terms, *totals = term_counts.agg(F.count("*"), *map(F.sum, priors)).first()
    log_probs = term_counts.withColumns(
        {
            x: F.log((F.col(x) + 1) / (total + n_terms))
            for x, total in zip(priors, totals)
        }
    )
    log_scores = (
        F.coalesce(F.sum(x), F.lit(0.0)) + math.log(count)
        for x, count in priors.items()
    )
    scored = (
        join_lookup(
            descriptions.select("digest", _explode_terms()), log_probs, ["term"], "left"
        )
        .groupBy("digest")
        .agg(F.array(*log_scores).alias("evidence"))
    )
    max_score = F.array_max("evidence")
    top_position = F.array_position("evidence", max_score).cast("int")
    softmax_denominator = F.aggregate(
        "evidence",
        F.lit(0.0),
        lambda acc, x: acc + F.exp((x - max_score) / TERMS_PER_WORD),
    )
    return scored.select(
        "digest",
        F.element_at(F.lit(list(priors)), top_position).alias("predicted_category"),
        F.round(1 / softmax_denominator, 6).alias("confidence"),
    )
