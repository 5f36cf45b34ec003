"""Fuzzy name matching by edit distance, using blocking to avoid an all-pairs comparison.

A name split into `max_edits + 1` segments keeps at least one intact under `max_edits` edits, so
only names that share a segment can match (Li, Deng, Wang and Feng, "Pass-Join", 2011). Names of
equal length with the same segment at the same position are the *members* of a block. Names that
are up to `max_edits` characters longer, or have that segment at a slightly shifted position, are
also assigned to the block, and every entry in a block is compared with its members.

An oversized block, such as that of a common first name, is split recursively by removing the shared
segment and blocking on the rest of each name. The few names whose blocks remain oversized fall back
to a more expensive method that is also exact but generates no candidate pairs.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.operators.lookup import prepare_lookup

MAX_BLOCK_SIZE = 40

# Each split can multiply a name's entries by the segment count, so going deeper is not worthwhile.
MAX_SPLIT_DEPTH = 3


def link_similar_names(
    names: DataFrame, max_edits: int, crowded_block: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) connecting names in the same scope within edit distance `max_edits`.

    `names` contains distinct (`scope`, `name`) pairs. Every edge joins two matching names, and any
    two matching names in a scope are connected either directly or transitively.
    """
    pending_df = _block_by_length(names, max_edits)
    edge_dfs = []
    for _ in range(MAX_SPLIT_DEPTH):
        entries = _split_blocks(pending_df, max_edits)
        sizes = entries.filter("is_member").groupBy("block").count()
        oversized = prepare_lookup(
            sizes.filter(F.col("count") > crowded_block).select("block")
        )
        edge_dfs.append(
            _link_within_blocks(
                entries.join(oversized, "block", "left_anti"), max_edits
            )
        )
        if oversized.isEmpty():
            break
        pending_df = scratch.checkpoint(
            entries.join(oversized, "block", "left_semi").distinct()
        )
    else:
        edge_dfs.append(
            _link_by_pattern(pending_df.select("scope", "name").distinct(), max_edits)
        )
    return reduce(DataFrame.unionByName, edge_dfs)


def _block_by_length(names: DataFrame, max_edits: int) -> DataFrame:
    """Assign each name to the blocks for its own length and lengths up to `max_edits` shorter."""
    length_diffs = F.sequence(F.lit(0), F.least(F.length("name"), F.lit(max_edits)))
    return names.withColumn("surplus", F.explode(length_diffs)).withColumns(
        {
            "block": F.xxhash64("scope", F.length("name") - F.col("surplus")),
            "rest": F.col("name"),
            "is_member": F.col("surplus") == 0,
        }
    )


def _split_blocks(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to a sub-block for every segment its `rest` could share with a member.

    There is always an intact segment with no more edits before it than segments before it, and
    likewise after it, which bounds the shifts that need to be checked.
    """
    rest, length_diff, segment, shift = map(
        F.col, ("rest", "surplus", "piece", "shift")
    )
    n_after = max_edits - segment
    shifts = F.sequence(
        F.greatest(-segment, length_diff - n_after),
        F.least(segment, length_diff + n_after),
    )
    member_length = F.length(rest) - length_diff
    start = (member_length * segment / (max_edits + 1)).cast("int")
    width = (member_length * (segment + 1) / (max_edits + 1)).cast("int") - start
    offset = start + shift
    return (
        entries.withColumn("piece", F.explode(F.lit(list(range(max_edits + 1)))))
        .withColumn("shift", F.explode(shifts))
        .filter(offset.between(0, F.length(rest) - width))
        .select(
            "scope",
            "name",
            "surplus",
            F.xxhash64("block", segment, rest.substr(offset + 1, width)).alias("block"),
            F.overlay(rest, F.lit(""), offset + 1, width).alias("rest"),
            (F.col("is_member") & (shift == 0)).alias("is_member"),
        )
    )


def _link_within_blocks(entries: DataFrame, max_edits: int) -> DataFrame:
    """Link each entry to the members of its block within Levenshtein distance `max_edits`."""
    join_keys = ["block", "scope"]
    a = F.col("a")
    b = F.col("b")
    members = entries.filter("is_member").select(*join_keys, F.col("name").alias("a"))
    return (
        members.join(
            entries.select(*join_keys, F.col("name").alias("b")).hint("merge"),
            join_keys,
        )
        .filter((F.length(a) < F.length(b)) | (a < b))
        .filter(F.levenshtein(a, b, max_edits) >= 0)
        .select(a, b)
    )


def _link_by_pattern(names: DataFrame, max_edits: int) -> DataFrame:
    """Link names by patterns with `max_edits` wildcards, each matching zero or one character.

    Two names are within `max_edits` if and only if they share a pattern. All names with the same
    pattern therefore match each other, so linking each to the minimum is enough. The number of
    names per pattern is bounded by the possible wildcard substitutions, regardless of scope size.
    """
    # Repartition first, because each name explodes into hundreds of patterns.
    n_partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    patterns = scratch.checkpoint(
        names.repartition(n_partitions, "scope", "name")
    ).withColumns({"rest": F.col("name"), "gap_0": F.lit(0)})
    gap_cols = [f"gap_{i}" for i in range(max_edits + 1)]
    rest = F.col("rest")
    for prev_gap_col, gap_col in zip(gap_cols, gap_cols[1:]):
        patterns = (
            patterns.withColumn(
                gap_col, F.explode(F.sequence(prev_gap_col, F.length(rest)))
            )
            .withColumn("width", F.explode(F.lit([0, 1])))
            .withColumn(
                "rest", F.overlay(rest, F.lit(""), F.col(gap_col) + 1, F.col("width"))
            )
        )
    pattern_window = Window.partitionBy(
        F.xxhash64(rest, *gap_cols), "scope", rest, *gap_cols[1:]
    )
    edges = patterns.select(
        F.min("name").over(pattern_window).alias("a"), F.col("name").alias("b")
    )
    return edges.filter(F.col("a") != F.col("b"))
