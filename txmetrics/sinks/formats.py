"""Output file format resolution."""

from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# Spark 4 contains the Avro format, but only the separate Avro module registers its short name.
_AVRO_PROVIDERS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


@cache
def _is_installed(spark: SparkSession, provider: str) -> bool:
    try:
        spark.read.format(provider).schema("probe int").load([])
    except (PySparkException, Py4JJavaError):
        return False
    return True


def resolve_format(spark: SparkSession, name: str | None = None) -> str:
    """Return the Spark data source for a format. Defaults to Avro if available, else Parquet."""
    if name not in (None, "avro"):
        return name
    for provider in _AVRO_PROVIDERS:
        if _is_installed(spark, provider):
            return provider
    if name == "avro":
        raise ValueError("this Spark installation cannot write Avro")
    return "parquet"
