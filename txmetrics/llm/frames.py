"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.operators.lookup import join_lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitise_text(column: str = "text") -> Column:
    """Cast to string, converting null to empty and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pack_input_columns(df: DataFrame, *working_columns: Column | str) -> DataFrame:
    """Select `working_columns`, packing the input columns into a struct to avoid name clashes."""
    return df.select(F.struct("*").alias("aside"), *working_columns)


def restore_input_columns(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Undo `pack_input_columns` and add `results`, replacing input columns of the same name."""
    inputs = {name: F.col("aside")[name] for name in df.schema["aside"].dataType.names}
    columns = {
        name.lower() if name.lower() in results else name: inputs[name]
        for name in inputs
    }
    return df.select(
        *(column.alias(name) for name, column in (columns | results).items())
    )


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Deduplicate rows by non-null id, keeping the one with the lowest `content_column` hash.

    Only the ids and the duplicate rows are shuffled.
    """
    keyed = pack_input_columns(
        df, F.col(id_column).alias("id"), F.xxhash64(content_column).alias("hash")
    )
    counts = keyed.filter(F.col("id").isNotNull()).groupBy("id").count()
    duplicate_ids = scratch.checkpoint(counts.filter(F.col("count") > 1))
    if duplicate_ids.isEmpty():
        return df
    marked = join_lookup(keyed, duplicate_ids, ["id"], "left")
    is_unique = F.col("count").isNull()
    deduplicated = (
        marked.filter(~is_unique)
        .groupBy("id")
        .agg(F.min_by("aside", "hash").alias("aside"))
    )
    return (
        marked.filter(is_unique).select("aside.*").union(deduplicated.select("aside.*"))
    )


def mark_exact_duplicates(
    df: DataFrame, fingerprint_columns: Sequence[str]
) -> DataFrame:
    """Add each fingerprint's smallest `id` as `original` and its row count as `copies`."""
    groups = df.groupBy(*fingerprint_columns).agg(
        F.min("id").alias("original"), F.count("*").alias("copies")
    )
    return join_lookup(
        df, groups.filter(F.col("copies") > 1), fingerprint_columns, "left"
    ).withColumns(
        {
            "original": F.coalesce("original", "id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )


def seeded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Deterministically sample up to `max_rows` rows by taking the lowest seeded key hashes."""
    return df.orderBy(F.xxhash64(F.lit(seed), key)).limit(max_rows)


def with_exclusive_prefix_sum(
    df: DataFrame, key: str, order_by: Sequence[str], amount: Column, output_column: str
) -> DataFrame:
    """Add the sum of `amount` over the preceding rows with the same key, tolerating key skew.

    The first `order_by` column must be a 64-bit hash. Its leading bits split each key into shards
    that are summed in parallel, so only the shard totals are gathered in one partition. `df` is
    read more than once.
    """
    shard_bits = get_shuffle_partitions(df).bit_length() + 1
    sharded = df.withColumn("_lane", F.shiftright(order_by[0], 64 - shard_bits))
    shard_totals = sharded.groupBy(key, "_lane").agg(F.sum(amount).alias("_total"))
    running_total = F.sum("_total").over(Window.partitionBy(key).orderBy("_lane"))
    shard_offsets = shard_totals.select(
        key, "_lane", (running_total - F.col("_total")).alias("_before")
    )
    shard_window = (
        Window.partitionBy(key, "_lane")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("_before") + F.sum(amount).over(shard_window) - amount
    return join_lookup(sharded, shard_offsets, [key, "_lane"]).select(
        *df.columns, prefix_sum.alias(output_column)
    )
