"""Anomaly scoring of each payment against the same customer's other payments.

A customer profile is a fixed number of sums, so training is one aggregation and scoring is one
join, regardless of payment count. Scoring is leave-one-out: a payment's contribution is subtracted
from the profile so that it cannot mask its own anomaly. Profiles are smoothed with a global prior
to handle customers with little history.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.functions import geo, text, times
from txmetrics.functions.categories import CATEGORIES
from txmetrics.operators.lookup import join_lookup

SCORE_COMPONENTS = ("amount", "hour", "place", "category")

TIME_OF_DAY_BUCKETS = 8
# Weight of the global prior, as a pseudo-count of the customer's own payments.
PRIOR_PAYMENTS = 2.0
# Even for very regular customers, a few percent in amount or a trip across town is not anomalous.
MIN_LOG_AMOUNT_VARIANCE = 0.01
MIN_RANGE_KM = 25.0


def score_payments(payments: DataFrame) -> DataFrame:
    """Return each payment's four component scores, their sum `anomaly_score`, and `main_reason`.

    Scores are surprisals (negative log likelihoods): non-negative, and +1 means e times less likely.
    """
    features = scratch.store(_extract_features(payments), "payments")
    profile_aggs = _build_profile_aggs()
    profiles = (
        features.filter(text.all_non_empty("customer"))
        .groupBy("customer")
        .agg(*profile_aggs)
    )
    global_profile = features.agg(*profile_aggs).first()
    surprisals = (
        _amount_surprisal(global_profile),
        _categorical_surprisal("by_part", "part", global_profile),
        _location_surprisal(),
        _categorical_surprisal("by_kind", "kind", global_profile),
    )
    score_cols = [f"{component}_surprise" for component in SCORE_COMPONENTS]
    scored = join_lookup(features, profiles, ["customer"], "left").select(
        "transaction_id",
        "customer",
        *(
            _round_to_four_decimals(expr).alias(name)
            for expr, name in zip(surprisals, score_cols)
        ),
    )
    top_position = F.array_position(F.array(*score_cols), F.greatest(*score_cols)).cast(
        "int"
    )
    return scored.select(
        "transaction_id",
        "customer",
        _round_to_four_decimals(sum(map(F.col, score_cols))).alias("anomaly_score"),
        F.element_at(F.lit(list(SCORE_COMPONENTS)), top_position).alias("main_reason"),
        *score_cols,
    )


def _round_to_four_decimals(value: Column) -> Column:
    """Round to four decimals without the per-value decimal conversion of `F.round(value, 4)`."""
    return F.rint(value * 1e4) / 1e4


def _extract_features(payments: DataFrame) -> DataFrame:
    """Extract the category index, time-of-day bucket, log amount and Cartesian position."""
    category_index = F.array_position(F.lit(list(CATEGORIES)), F.col("category")) - 1
    position = F.array(*geo.to_cartesian_km(geo.point_from_columns()))
    return payments.select(
        "transaction_id",
        "customer",
        category_index.cast("int").alias("kind"),
        (times.second_of_day(F.col("ts")) * TIME_OF_DAY_BUCKETS / 86_400)
        .cast("int")
        .alias("part"),
        F.log1p(F.abs("amount")).alias("size"),
        F.when(geo.is_valid_point(geo.point_from_columns()), position).alias(
            "position"
        ),
    )


def _build_profile_aggs() -> list[Column]:
    """Build the aggregate expressions that profile a group of payments."""

    def sum_by_bucket(bucket_col: str, n_buckets: int, value: Column) -> Column:
        masked_values = (
            F.when(F.col(bucket_col) == bucket, value) for bucket in range(n_buckets)
        )
        return F.array(*(F.coalesce(F.sum(expr), F.lit(0.0)) for expr in masked_values))

    log_amount = F.col("size")
    n_categories = len(CATEGORIES)
    return [
        F.count("*").alias("payments"),
        sum_by_bucket("part", TIME_OF_DAY_BUCKETS, F.lit(1.0)).alias("by_part"),
        sum_by_bucket("kind", n_categories, F.lit(1.0)).alias("by_kind"),
        sum_by_bucket("kind", n_categories, log_amount).alias("sizes"),
        sum_by_bucket("kind", n_categories, log_amount * log_amount).alias(
            "squared_sizes"
        ),
        F.count("position").alias("located"),
        F.array(*(F.sum(F.col("position")[axis]) for axis in range(3))).alias(
            "positions"
        ),
    ]


def _leave_one_out(total: Column, contribution: Column | float) -> Column:
    """Subtract this payment's contribution from its customer's total; 0 if it has no customer."""
    return F.coalesce(total - contribution, F.lit(0.0))


def _categorical_surprisal(
    counts_col: str, bucket_col: str, global_profile: Row
) -> Column:
    """Score a categorical value by its smoothed frequency in the customer's other payments."""
    prior = F.lit(global_profile[counts_col])[F.col(bucket_col)] / max(
        global_profile["payments"], 1
    )
    smoothed_count = (
        _leave_one_out(F.col(counts_col)[F.col(bucket_col)], 1) + PRIOR_PAYMENTS * prior
    )
    return F.log(
        (_leave_one_out(F.col("payments"), 1) + PRIOR_PAYMENTS) / smoothed_count
    )


def _amount_surprisal(global_profile: Row) -> Column:
    """Score the log amount's deviation from the customer's mean in the same category."""
    category = F.col("kind")
    log_amount = F.col("size")

    def smoothed_mean(sums_col: str, value: Column) -> Column:
        prior = (
            F.lit(global_profile[sums_col])[category]
            / F.lit(global_profile["by_kind"])[category]
        )
        weight = _leave_one_out(F.col("by_kind")[category], 1) + PRIOR_PAYMENTS
        return (
            _leave_one_out(F.col(sums_col)[category], value) + PRIOR_PAYMENTS * prior
        ) / weight

    mean = smoothed_mean("sizes", log_amount)
    variance = (
        smoothed_mean("squared_sizes", log_amount * log_amount)
        - mean**2
        + MIN_LOG_AMOUNT_VARIANCE
    )
    return _student_t_surprisal((log_amount - mean) ** 2 / variance)


def _location_surprisal() -> Column:
    """Score the distance from the centroid of the customer's other payments, scaled by spread."""
    position = [F.col("position")[axis] for axis in range(3)]
    n_others = F.col("located") - 1
    centroid = [
        F.try_divide(F.col("positions")[axis] - position[axis], n_others)
        for axis in range(3)
    ]
    squared_distance = sum(
        (coord - mean) ** 2 for coord, mean in zip(position, centroid)
    )
    # The variance of points on a sphere is the squared radius minus their centroid's squared norm.
    variance = (
        geo.EARTH_RADIUS_KM**2 - sum(mean**2 for mean in centroid) + MIN_RANGE_KM**2
    )
    return F.coalesce(_student_t_surprisal(squared_distance / variance), F.lit(0.0))


def _student_t_surprisal(squared_z_score: Column) -> Column:
    """Compute surprisal under Student's t (two degrees of freedom), so no component dominates."""
    return 1.5 * F.log1p(squared_z_score / 2)
