"""Propensity model for a customer making a high-value payment in a target month.

A logistic regression is trained to predict the month before the target from all earlier history,
and is then applied to all history before the target month.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.functions import text, times
from txmetrics.settings import DEFAULT_SETTINGS, MetricSettings

DEFAULT_MONTH = date(2009, 2, 1)


def score_customers(
    payments: DataFrame,
    month: date = DEFAULT_MONTH,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the `score` and `actual` outcome in `month` for each customer seen before it."""
    age = F.months_between(
        F.lit(month.replace(day=1)), times.truncate_to_month(F.col("ts"))
    ).cast("int")
    customers = scratch.checkpoint(
        payments.filter(text.all_non_empty("customer"))
        .groupBy("customer", age.alias("age"))
        .agg(
            F.count("*").alias("payments"),
            F.count_if(settings.is_high_value()).alias("high"),
            F.greatest(F.max("amount"), F.lit(0.0)).alias("largest"),
        )
        .groupBy("customer")
        .agg(
            _build_features_and_label(age=1).alias("past"),
            _build_features_and_label(age=0).alias("coming"),
        )
    )
    examples = customers.select("past.*").filter("has_history")
    scored = customers.select("customer", "coming.*").filter("has_history")

    label_counts = dict(examples.groupBy("actual").count().collect())
    if len(label_counts) == 2:
        estimator = LogisticRegression(regParam=0.01, tol=1e-4)
        model = estimator.fit(
            examples.withColumn("label", F.col("actual").cast("double"))
        )
        scored = model.transform(scored)
        score = vector_to_array(F.col("probability"))[1]
    else:
        # With fewer than two classes there is nothing to fit; fall back to the smoothed base rate.
        score = F.lit(
            (label_counts.get(True, 0) + 1) / (sum(label_counts.values()) + 2)
        )
    return scored.select("customer", F.round(score, 6).alias("score"), "actual")


def _build_features_and_label(age: int) -> Column:
    """Build the label for `age` months before the target month, and features from prior history."""
    has_high_value = F.col("high") > 0
    months_before = F.col("age") - age

    def mask_to_history(value: Column) -> Column:
        return F.when(months_before > 0, value).otherwise(0)

    features = F.array(
        F.log1p(F.sum(mask_to_history(F.col("payments")))),
        F.log1p(F.sum(mask_to_history(F.col("high")))),
        F.log1p(F.sum(mask_to_history(F.col("high") / months_before))),
        F.sum(mask_to_history(has_high_value.cast("double"))),
        F.log1p(F.max(mask_to_history(F.col("largest")))),
    )
    return F.struct(
        F.bool_or(months_before > 0).alias("has_history"),
        array_to_vector(features).alias("features"),
        F.bool_or((months_before == 0) & has_high_value).alias("actual"),
    )
