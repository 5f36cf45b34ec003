"""Sinks where a later micro-batch may republish a five-second batch to include late data.

Each revision contains the whole batch and is numbered by its micro-batch ID, so a batch's current
result is its rows with the highest revision.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.operators.lookup import join_lookup
from txmetrics.sinks.folders import MetricFolders

REVISION = "revision"


def filter_latest_revision(df: DataFrame) -> DataFrame:
    """Return the rows with the highest `revision` for each `batch_start`."""
    latest_revisions = df.groupBy("batch_start").agg(F.max(REVISION).alias(REVISION))
    return join_lookup(df, latest_revisions, ["batch_start", REVISION], "left_semi")


class BatchTables(MetricFolders):
    """One Parquet table per speed metric, partitioned by revision."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, REVISION)

    def read(self, metric: str) -> DataFrame:
        """Read the latest revision of every batch of a metric."""
        folder = self.folder(metric)
        labels = folder.labels()
        if len(labels) <= 1:
            return folder.read(*labels)
        revisions_df = folder.read_labelled().withColumn(
            REVISION, F.col(REVISION).cast("bigint")
        )
        return filter_latest_revision(revisions_df).drop(REVISION)
