"""Data quality metrics for each export file, for reporting back to the originating branch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics.functions import text
from txmetrics.schema import RAW_FIELDS
from txmetrics.sources import export, payments


def compute_file_quality(df: DataFrame) -> DataFrame:
    """Count headers, malformed rows, and valid, duplicate and incomplete payments per file.

    `repeated` counts duplicates on all eleven fields within a file, excluding the first
    occurrence. Incomplete payments have no customer or no city. Rows are compared by hash to
    avoid shuffling the raw text.
    """
    row_hash = F.unhex(F.sha2(F.to_json(F.array(*RAW_FIELDS)), 256))
    flags_df = payments.with_fault(df).select(
        "source_file",
        payments.is_valid().alias("is_valid"),
        F.expr(export.HEADER_SQL).alias("is_header"),
        text.is_blank("customer").alias("no_customer"),
        text.is_blank("city").alias("no_city"),
        row_hash.alias("digest"),
    )
    is_valid = F.col("is_valid")
    is_header = F.col("is_header")
    row_count = F.col("count")

    def sum_if(condition: Column, value: Column = row_count) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    return (
        flags_df.groupBy(*flags_df.columns)
        .count()
        .groupBy("source_file")
        .agg(
            sum_if(is_header).alias("headers"),
            sum_if(~is_valid & ~is_header).alias("malformed"),
            sum_if(is_valid).alias("payments"),
            sum_if(is_valid, row_count - 1).alias("repeated"),
            sum_if(is_valid & F.col("no_customer")).alias("without_customer"),
            sum_if(is_valid & F.col("no_city")).alias("without_city"),
        )
    )
