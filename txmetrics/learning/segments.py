"""Customer segmentation using k-means on transaction category shares."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.concurrency import run_concurrently
from txmetrics.functions import categories, text

SHARE_CATEGORIES = {
    "leisure_share": categories.LEISURE,
    "insurance_share": categories.INSURANCE,
    "rental_share": categories.RENTAL,
    "other_share": categories.UNCATEGORISED,
}

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)

# The training grid has under a million points, regardless of the number of customers.
GRID_DECIMALS = 2
GRID_PARTITIONS = 4


def compute_category_shares(
    transactions: DataFrame, min_transactions: int = 5
) -> DataFrame:
    """Compute the fraction of each named customer's transactions in each category."""
    shares = (
        (F.count_if(F.col("category") == category) / F.count("*")).alias(name)
        for name, category in SHARE_CATEGORIES.items()
    )
    return (
        transactions.filter(text.all_non_empty("customer"))
        .groupBy("customer")
        .agg(F.count("*").alias("transactions"), *shares)
        .filter(F.col("transactions") >= min_transactions)
        .drop("transactions")
    )


def assign_segments(shares: DataFrame, n_segments: int = 4) -> DataFrame:
    """Add each customer's `segment`, numbered from 0 by ascending leisure share.

    All customers contribute to training as weights on a fine grid of shares, so the cost of each
    k-means iteration is bounded by the grid size rather than the number of customers.
    """
    shares = scratch.checkpoint(shares)
    features = array_to_vector(F.array(*SHARE_CATEGORIES))
    grid = scratch.checkpoint(
        shares.groupBy(
            *(F.round(name, GRID_DECIMALS).alias(name) for name in SHARE_CATEGORIES)
        )
        .count()
        .repartition(GRID_PARTITIONS, *SHARE_CATEGORIES)
        .sortWithinPartitions(*SHARE_CATEGORIES)
        .select(features.alias("features"), "count")
    )
    if grid.count() < 2:
        return shares.withColumn("segment", F.lit(0))
    estimators = [
        KMeans(k=n_segments, seed=seed, weightCol="count", tol=1e-3) for seed in SEEDS
    ]
    models = run_concurrently(
        shares.sparkSession, [partial(kmeans.fit, grid) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = best_model.transform(shares.withColumn("features", features))
    return predictions.select(
        *shares.columns, segment_ids[F.col("prediction")].alias("segment")
    )
