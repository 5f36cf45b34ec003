"""Quality rules with adaptive thresholds per language and source, using only Spark built-ins.

Texts are scanned once and reduced to counts. Each ratio of counts is summarised per group in a
DDSketch (Masson, Rim and Lee, 2019): a histogram with logarithmic buckets that estimates
quantiles within 1% relative error. Sketches merge by summing bucket counts, so they do not depend
on partitioning, and sketches from separate crawls can be stored and merged later. A document
fails if a ratio is an outlier relative to the quartiles and spread estimated for its group.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.llm.frames import WORD_PATTERN, sanitise_text, extract_words
from txmetrics.operators.lookup import join_lookup

GROUP_KEYS = ("lang", "source")
TAIL_QUANTILE = 0.95
RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Ratios are clamped to this minimum before bucketing because log(0) is undefined.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Signal:
    """A quality metric defined as the ratio of two counts.

    `slack` is a tolerance subtracted from the numerator before checking the upper threshold.
    A `sparse` signal is zero in most, but not all, good texts, so its interquartile range (IQR)
    is often zero. Its spread is at least the distance from Q3 to the tail quantile.
    """

    name: str
    numerator: str
    denominator: str
    slack: int
    fails_low: bool = False
    sparse: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text with no words."""
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0, fails_low=True),
    # Not sparse: the tail quantile would fall among the low-quality texts this rule should reject.
    Signal("symbols", "n_symbols", "n_words", 3),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 1, sparse=True),
    Signal("repeated_words", "n_repeat_words", "n_words", 6, sparse=True),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the two fixed rules and the adaptive thresholds.

    `spreads` is the IQR multiplier that sets how far the thresholds lie beyond the quartiles.
    Groups with fewer than `min_documents` documents fall back to language-level thresholds.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spreads: float = 3.0
    min_documents: int = 30
    signals: Sequence[Signal] = SIGNALS


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply the quality rules to every row of `documents` (doc_id, text, lang, source).

    Returns the columns of `measure` plus base_failed (a fixed rule failed), outliers (the names
    of out-of-range signals) and kept. A value equal to a threshold passes. Texts that fail the
    fixed repetition rule are still evaluated, but are excluded when computing the thresholds.

    Null text has no words and fails the fixed rules. A null language or source forms its own
    group. Duplicate rows are counted and evaluated separately, and other columns are ignored.
    """
    counts = scratch.store(measure(documents), "counts")
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    sketches = scratch.checkpoint(
        build_quantile_sketches(counts.filter(~is_repetitive), rules.signals)
    )
    limits = compute_adaptive_limits(sketches, rules)

    def flag_outlier(signal: Signal) -> Column:
        bounds = F.col("limits")[signal.name]
        is_too_low = (signal.value() < bounds["low"]) & signal.fails_low
        adjusted_ratio = F.try_divide(
            F.col(signal.numerator) - signal.slack, signal.denominator
        )
        return F.when(is_too_low | (adjusted_ratio > bounds["high"]), signal.name)

    return (
        join_lookup(counts, limits, GROUP_KEYS, "left")
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn(
            "outliers", F.array_compact(F.array(*map(flag_outlier, rules.signals)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
        .drop("limits")
    )


def measure(documents: DataFrame) -> DataFrame:
    """Return each document's ID, group keys and the following counts over its full text.

    - n_words: words
    - word_chars: code points in words
    - n_symbols: occurrences of the characters `#*$%&|<>`
    - n_lines: lines containing a word
    - n_dup_lines: lines containing a word that duplicate an earlier line
    - n_repeat_words: words covered by a trigram that occurs more than once
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = (
        documents.select("doc_id", *GROUP_KEYS, sanitise_text().alias("text"))
        .withColumn("words", extract_words(text))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("entries", _sorted_trigrams(words))
        .withColumn(
            "windows", F.transform("entries", lambda x: F.substring_index(x, " ", 3))
        )
        .withColumn(
            "starts", _repeated_trigram_positions(F.col("entries"), F.col("windows"))
        )
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_covered_words(F.col("starts")),
    }
    return tokenized.select(
        "doc_id",
        *GROUP_KEYS,
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def build_quantile_sketches(
    counts: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Build one DDSketch per group and signal, as rows of `bucket` and its `documents` count."""
    values = F.create_map(
        *(x for signal in signals for x in (F.lit(signal.name), signal.value()))
    )
    bucket = F.ceil(
        F.log(F.greatest("value", F.lit(_EPSILON))) / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        counts.select(*GROUP_KEYS, F.explode(values).alias("signal", "value"))
        .dropna(subset="value")
        .groupBy(*GROUP_KEYS, "signal", bucket.alias("bucket"))
        .agg(F.count("*").alias("documents"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by `keys` and signal, summing their bucket counts."""
    return sketches.groupBy(*keys, "signal", "bucket").agg(
        F.sum("documents").alias("documents")
    )


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the `documents` count and an array of estimated `quantiles` per key and signal."""
    window = Window.partitionBy(*keys, "signal")
    cdf = F.sum("documents").over(window.orderBy("bucket")) / F.sum("documents").over(
        window
    )
    bucket_value = (
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    quantiles = (
        F.min(F.when(F.col("reached") >= p, bucket_value)) for p in probabilities
    )
    return (
        merge(sketches, keys)
        .withColumn("reached", cdf)
        .groupBy(*keys, "signal")
        .agg(
            F.sum("documents").alias("documents"),
            F.array(*quantiles).alias("quantiles"),
        )
    )


def compute_adaptive_limits(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute a `limits` map from signal to low and high thresholds per language and source."""
    q1, q3, tail = (F.col("quantiles")[i] for i in range(3))
    is_sparse = F.col("signal").isin(
        [signal.name for signal in rules.signals if signal.sparse]
    )
    # Use the largest IQR within the sketch's error, since quartiles in the same bucket may differ.
    iqr = q3 * (1 + RELATIVE_ERROR) - q1 * (1 - RELATIVE_ERROR)
    margin = rules.spreads * F.greatest(iqr, F.when(is_sparse, tail - q3))
    bounds = F.struct((q1 - margin).alias("low"), (q3 + margin).alias("high"))

    def compute_limits_by(keys: Sequence[str]) -> DataFrame:
        return (
            estimate_quantiles(sketches, keys, (0.25, 0.75, TAIL_QUANTILE))
            .groupBy(*keys)
            .agg(
                F.max("documents").alias("documents"),
                F.map_from_entries(F.collect_list(F.struct("signal", bounds))).alias(
                    "limits"
                ),
            )
        )

    language_limits = compute_limits_by(["lang"]).select(
        "lang", F.col("limits").alias("fallback")
    )
    group_limits = F.when(F.col("documents") >= rules.min_documents, F.col("limits"))
    return join_lookup(compute_limits_by(GROUP_KEYS), language_limits, ["lang"]).select(
        *GROUP_KEYS, F.coalesce(group_limits, "fallback").alias("limits")
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams suffixed with their positions, sorted so duplicates are adjacent."""
    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.sort_array(
        F.transform(
            first_words,
            lambda word, i: F.concat_ws(" ", word, words[i + 1], words[i + 2], i),
        )
    )


def _repeated_trigram_positions(entries: Column, trigrams: Column) -> Column:
    """Return ascending positions of repeated trigrams, found by comparing sorted neighbours."""
    repeated = F.filter(
        entries,
        lambda _, i: (trigrams[i] == F.get(trigrams, i - 1))
        | (trigrams[i] == F.get(trigrams, i + 1)),
    )
    return F.sort_array(
        F.transform(repeated, lambda x: F.substring_index(x, " ", -1).cast("int"))
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the trigrams at `starts`, counting overlaps only once."""
    increments = F.transform(
        starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(3))
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
