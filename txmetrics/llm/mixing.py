"""Mix sources according to target weights, using only built-in Spark functions.

The mix is a sequence of fixed-size word blocks, grouped into shards. Blocks are apportioned to
sources with the Sainte-Laguë highest-quotient method, so each shard has integer quotas and every
prefix of the shards is as close to the targets as the block size allows.

Each source's documents are shuffled with a seed and concatenated into a circular buffer. Blocks are
read consecutively from a seeded starting block, so no word repeats until all others have been used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.llm.frames import (
    restore_input_columns,
    pack_input_columns,
    sanitise_text,
    with_exclusive_prefix_sum,
    extract_words,
)
from txmetrics.operators.lookup import join_lookup
from txmetrics.operators.ordering import with_rank

# Composite key that identifies a document even when ids are null or duplicated.
_DOCUMENT_KEYS = ["doc_id", "source", "text_hash"]


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: target `volume` times the corpus size, using no word over `max_repeats` times."""

    volume: float = 1.0
    max_repeats: int = 3
    block_words: int = 16
    blocks_per_shard: int = 1 << 20
    seed: int = 0


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Eagerly compute doc_id, source, text_hash and `size` (the word count, 0 for null text)."""
    size = F.size(extract_words(sanitise_text())).cast("bigint").alias("size")
    return scratch.store(
        documents.select("doc_id", "source", _text_hash(), size), "sizes"
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in `pattern` round-robin to sources sorted by code point, nulls last."""
    ranked = with_rank(
        sizes.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    )
    weight_index = ((F.col("rank") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source", F.lit([float(x) for x in pattern])[weight_index].alias("weight")
    )


def plan_mix(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Assign word spans to shards for each row returned by `compute_document_sizes`.

    `weights` has the columns source and weight. Adds source_size, target (per source), taken
    (words sampled, including repeats) and spans, an array of (shard, first_word, n_words). Each
    source's sampled word count is within about one block of its target.

    A null source is treated as a regular source. Sources without a positive weight and documents
    without words are not sampled. Duplicate rows count as separate documents, ids may be null,
    and the plan does not depend on how the input is partitioned.
    """
    targets = scratch.checkpoint(compute_source_targets(sizes, weights, config))
    n_sources, total_words = targets.agg(
        F.count_if(F.col("target") > 0), F.sum("target")
    ).first()
    sources = targets.withColumn("share", F.col("target") / (total_words or 1))
    n_blocks = round(round(total_words or 0) / config.block_words)
    quotas = compute_shard_quotas(sources, n_sources, n_blocks, config.blocks_per_shard)

    sort_hash = F.xxhash64(F.lit(config.seed), *_DOCUMENT_KEYS)
    hashed = sizes.select(*_DOCUMENT_KEYS, "size", sort_hash.alias("luck"))
    with_offsets = with_exclusive_prefix_sum(
        hashed, "source", ["luck", "doc_id"], F.col("size"), "start"
    )
    with_targets = join_lookup(with_offsets, sources, ["source"])
    columns = [*_DOCUMENT_KEYS, "size", "source_size", "target"]

    is_eligible = (F.col("size") > 0) & (F.col("target") > 0)
    candidates = _explode_epochs_and_shards(
        with_targets.filter(is_eligible), n_sources, config
    )
    planned = (
        join_lookup(candidates, quotas, ["source", "shard"], "left")
        .groupBy(*columns, "start")
        .agg(F.sort_array(F.collect_list(_quota_overlap(config))).alias("spans"))
        .drop("start")
        .union(with_targets.filter(~is_eligible).select(*columns, F.array()))
    )
    sampled_words = F.aggregate(
        "spans", F.lit(0).cast("bigint"), lambda acc, span: acc + span.n_words
    )
    return planned.select(*columns, sampled_words.alias("taken"), "spans")


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return source, source_size and `target`, the source's weighted share of the word budget.

    Each target is capped at `max_repeats` times the source's size, and the excess is redistributed.
    """
    weight = F.col("weight")
    cap = config.max_repeats * F.col("source_size")
    positive_weights = (
        weights.filter(weight > 0).groupBy("source").agg(F.max(weight).alias("weight"))
    )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = scratch.checkpoint(
        join_lookup(source_sizes, positive_weights, ["source"], "left").withColumn(
            "weight", F.coalesce(weight.cast("double"), F.lit(0.0))
        )
    )
    # Water-filling: the level (words per unit weight) only rises, until no more sources hit their cap.
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (config.volume * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level * (1 + 1e-12):
            target = F.least(weight * level, cap.cast("double"))
            return sources.select("source", "source_size", target.alias("target"))
        level = next_level


def compute_shard_quotas(
    sources: DataFrame, n_sources: int, n_blocks: int, blocks_per_shard: int
) -> DataFrame:
    """Return the block `quota` per `shard` and `source`, and its sum over earlier shards (`before`).

    `n_sources` is the number of sources with a positive `share`; the shares sum to 1. The next
    block goes to the source with the highest quotient share / (2k + 1), where k is its current
    block count, with ties broken by source order. Of the first h blocks, a source therefore gets
    share * (h +- n_sources / 2), rounded. Only the few quotients within those bounds are ranked,
    which avoids generating a row per block.
    """
    cumulative_blocks = F.least(
        (F.col("shard") + 1) * blocks_per_shard, F.lit(n_blocks)
    )
    lower_bound, upper_bound = (
        F.greatest(
            F.floor(F.col("share") * (cumulative_blocks + margin) + 0.5), F.lit(0)
        )
        for margin in (
            -_apportionment_error_bound(n_sources),
            _apportionment_error_bound(n_sources),
        )
    )
    last_shard = F.lit(max(n_blocks - 1, 0) // blocks_per_shard).cast("bigint")
    candidates = (
        sources.filter(F.col("share") > 0)
        .select(
            "source",
            "share",
            F.explode(F.sequence(F.lit(0), last_shard)).alias("shard"),
        )
        .repartition("shard")
        .withColumn("sure", lower_bound)
        .withColumn("held", F.explode(F.sequence("sure", upper_bound)))
    )
    shard_window = Window.partitionBy("shard")
    source_window = Window.partitionBy("source").orderBy("shard")
    quotient = F.col("share") / (2 * F.col("held") + 1)
    rank = F.row_number().over(
        shard_window.orderBy(quotient.desc(), F.asc_nulls_last("source"))
    )
    remaining_blocks = cumulative_blocks - F.sum(
        F.when(F.col("held") == F.col("sure"), F.col("sure"))
    ).over(shard_window)
    return (
        candidates.withColumn("won", rank <= remaining_blocks)
        .groupBy("shard", "source")
        .agg((F.min("sure") + F.count_if("won")).alias("held"))
        .withColumn("before", F.lag("held", 1, 0).over(source_window))
        .select(
            "shard",
            "source",
            "before",
            (F.col("held") - F.col("before")).alias("quota"),
        )
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document as often as the plan samples it, rounded to the nearest integer.

    Texts are never split and the input columns are preserved. Rows with the same id, source and
    text get the same repeat count. Documents with a repeat count of zero are dropped.
    """
    repeat_count = F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int")
    repeats = (
        plan.groupBy(*_DOCUMENT_KEYS)
        .agg(repeat_count.alias("times"))
        .filter("times > 0")
    )
    sampled = join_lookup(
        pack_input_columns(documents, "doc_id", "source", _text_hash()),
        repeats,
        _DOCUMENT_KEYS,
    )
    return restore_input_columns(
        sampled.select("aside", F.explode(F.sequence(F.lit(1), "times"))), {}
    )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _apportionment_error_bound(n_sources: int) -> float:
    """Return a conservative bound on a block's distance from its exactly proportional position."""
    return n_sources / 2 + 2


def _explode_epochs_and_shards(
    documents: DataFrame, n_sources: int, config: MixConfig
) -> DataFrame:
    """Explode each document into one row per candidate epoch (`lap`) and candidate shard.

    `begin` is the number of words already read from the source when the epoch reaches the document.
    """
    source_size = F.col("source_size")
    block_words = config.block_words
    first_block = F.pmod(
        F.xxhash64(F.lit(config.seed), "source"), F.ceil(source_size / block_words)
    )
    relative_offset = F.pmod(F.col("start") - first_block * block_words, source_size)
    # A document that straddles the start of the first block begins in the previous epoch.
    first_epoch = F.when(relative_offset + F.col("size") > source_size, -1).otherwise(0)
    max_words = (
        F.col("target")
        + (F.col("share") * _apportionment_error_bound(n_sources) + 1) * block_words
    )
    last_epoch = F.least(
        F.floor(max_words / source_size), F.lit(config.max_repeats - 1)
    )

    def estimate_shard(word_offset: Column, margin: float) -> Column:
        block_position = (F.floor(word_offset / block_words) + 0.5) / F.col(
            "share"
        ) + margin
        return F.greatest(F.floor(block_position / config.blocks_per_shard), F.lit(0))

    begin = F.least("begin", max_words)
    end = F.least(F.col("begin") + F.col("size"), max_words)
    shards = F.sequence(
        estimate_shard(begin, -_apportionment_error_bound(n_sources)),
        estimate_shard(end, _apportionment_error_bound(n_sources)),
    )
    return (
        documents.withColumn("lap", F.explode(F.sequence(first_epoch, last_epoch)))
        .withColumn("begin", relative_offset + F.col("lap") * source_size)
        .withColumn("shard", F.explode(shards))
    )


def _quota_overlap(config: MixConfig) -> Column:
    """Return the span of a document that overlaps a shard's quota in one epoch, or null if none."""
    overlap_start = F.greatest("begin", F.col("before") * config.block_words)
    overlap_end = F.least(
        F.col("begin") + F.col("size"),
        (F.col("before") + F.col("quota")) * config.block_words,
        config.max_repeats * F.col("source_size"),
    )
    first_word = overlap_start - F.col("begin")
    span = F.struct(
        "shard",
        first_word.alias("first_word"),
        (overlap_end - overlap_start).alias("n_words"),
    )
    return F.when((F.col("quota") > 0) & (overlap_end > overlap_start), span)
