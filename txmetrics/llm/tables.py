"""Readers for the corpus Parquet tables, which are stored in a single data directory.

The tables are documents (doc_id, text, lang, source, n_chars), labels (doc_id, quality, toxic),
embeddings (vec_id, embedding) and pages (page_id, url, html). Each may have additional columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the one-third holdout split, whose labels must not be trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read `doc_id` and `label_column` (as `label`), excluding null labels and the holdout split."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_column).alias("label")
    )
    return labels.filter(~is_held_out() & F.col("label").isNotNull())
