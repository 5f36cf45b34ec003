"""Account holder register: the customers authorised to use each account."""

from pyspark.sql import DataFrame, SparkSession

from txmetrics.functions import text
from txmetrics.sources.tables import read_table


def read_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `account_holders` and normalise names. May contain duplicate pairs and missing names."""
    holders_df = read_table(spark, data_dir, "account_holders")
    return holders_df.withColumn("customer", text.normalise("customer"))
