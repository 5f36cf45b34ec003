"""Allow or block URLs against a rule list of any size, using only built-in Spark functions.

As in Safe Browsing, each URL is expanded into the host-suffix and path-prefix expressions that a
rule could match. These are prefiltered on the first four bytes of each rule's SHA-256, which stay
small enough to broadcast long after the full rules are too large. Only the few remaining
candidates are joined on the full digest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.llm.frames import restore_input_columns, pack_input_columns
from txmetrics.operators.lookup import join_lookup

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Convert a short list of (verdict, host, path) tuples to a DataFrame for `apply_url_rules`."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_array = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(typed_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Parse each row's `url` and add `host`, `path`, the best matching `rule` and its `verdict`.

    `rules` has the columns verdict, host and path. A rule matches its host and all subdomains if
    its path is a prefix of the URL's. Precedence is by longest rule, then longest host, then
    `block` over `allow`. If no rule matches, `rule` is null and the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path. Rules missing a host or verdict
    are ignored, and a null rule path matches every path. Duplicate rows are preserved, empty input
    gives empty output, and existing columns with any of the four output names are overwritten.
    """
    digests = scratch.checkpoint(_deduplicate_rules(rules))
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed_df = pack_input_columns(
        pages,
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    expressions = parsed_df.select(
        "host",
        "path",
        F.explode(_expression_digests(_collect_rule_lengths(digests))).alias("digest"),
    ).withColumn("prefix", _short_prefix())
    prefixes = digests.select(_short_prefix().alias("prefix")).distinct()
    candidates = join_lookup(expressions, prefixes, ["prefix"], "left_semi")
    best_matches = (
        join_lookup(candidates, digests.select("digest", "match"), ["digest"])
        .groupBy("host", "path")
        .agg(F.max("match").alias("match"))
    )
    return restore_input_columns(
        join_lookup(parsed_df, best_matches, ["host", "path"], "left"),
        {
            "host": F.col("host"),
            "path": F.col("path"),
            "rule": F.col("match.rule"),
            "verdict": F.coalesce("match.verdict", F.lit(default)),
        },
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _digest(host: Column, path: Column) -> Column:
    """Hash the host and path. The `#` separator is unambiguous because no URL host contains it."""
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _short_prefix() -> Column:
    return F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("bigint")


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one row per host and path. The fields of `match` are ordered by precedence."""
    host, path = F.col("host"), F.col("path")
    rule = F.concat(host, path)
    match = F.struct(F.length(rule), F.length(host), rule.alias("rule"), "verdict")
    return (
        rules.filter((host != "") & F.col("verdict").isNotNull())
        .groupBy(
            _ascii_lower(host).alias("host"), F.coalesce(path, F.lit("")).alias("path")
        )
        .agg(F.max("verdict").alias("verdict"))
        .select(
            "host", "path", _digest(host, path).alias("digest"), match.alias("match")
        )
    )


def _collect_rule_lengths(rules: DataFrame) -> Row:
    """Collect the rules' host label counts and path lengths; no other expression can match."""
    is_directory = F.col("path").endswith("/")
    return rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))).alias("labels"),
        F.collect_set(F.when(is_directory, F.length("path"))).alias("folder_lengths"),
        F.collect_set(F.when(~is_directory, F.length("path"))).alias("other_lengths"),
    ).first()


def _expression_digests(rule_lengths: Row) -> Column:
    host, path = F.col("host"), F.col("path")
    label_counts, dir_lengths, other_lengths = (
        F.lit(sorted(x)).cast("array<int>") for x in rule_lengths
    )
    suffixes = F.array_distinct(
        F.transform(
            label_counts,
            lambda n: F.call_function("substring_index", host, F.lit("."), -n),
        )
    )
    prefix_lengths = F.array_union(
        F.filter(dir_lengths, lambda n: F.substring(path, n, 1) == "/"),
        F.filter(other_lengths, lambda n: n <= F.length(path)),
    )

    def hash_path_prefixes(suffix: Column) -> Column:
        return F.transform(prefix_lengths, lambda n: _digest(suffix, F.left(path, n)))

    return F.flatten(F.transform(suffixes, hash_path_prefixes))
