"""A quality classifier based on supervised subword embeddings (Joulin et al., "Bag of tricks").

Words, character n-grams and word bigrams are hashed into a learned embedding table. A word vector
is the mean of the word's own and its n-grams' embeddings. A document vector is the mean over its
words and bigrams, and a softmax layer maps it to two class probabilities.

Each task runs stochastic gradient descent on a shard of the labelled sample from the same
initialisation, and Spark averages the parameters (Zinkevich et al., "Parallelized stochastic
gradient descent"). Only the final, fixed-size model is collected to the driver.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.llm.arrays import (
    TokenisedTexts,
    iter_chunks,
    limit_arrow_batch_size,
    splitmix64,
    concat_ranges,
    split_words,
    lengths_to_offsets,
    hash_subwords,
    hash_words,
)
from txmetrics.llm.frames import (
    restore_input_columns,
    seeded_sample,
    pack_input_columns,
    sanitise_text,
)

BUCKET_BITS = 17
NGRAM_SIZES = range(1, 5)
# All repeated-word bigrams share one bucket, so repetition is detected even for unseen words.
REPEATED_WORD_BUCKET = 1 << BUCKET_BITS
N_BUCKETS = REPEATED_WORD_BUCKET + 1


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `max_examples` caps the number of labelled documents sampled."""

    max_examples: int = 12_000
    examples_per_task: int = 1_000
    steps_per_task: int = 8_000
    dimensions: int = 8
    learning_rate: float = 0.5
    seed: int = 0


class _Features(NamedTuple):
    """Embedding indices for each distinct word's subwords and for the bigram ending at each word."""

    words: TokenisedTexts
    subwords: np.ndarray
    per_word: np.ndarray
    pairs: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Hash bucket embeddings and class weight vectors. A text without words has the zero vector."""

    embeddings: np.ndarray
    classes: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text.

        Averaging is linear, so embeddings are projected onto the class weights before averaging.
        """
        margins = (self.embeddings @ (self.classes[1] - self.classes[0])).astype(
            np.float64
        )
        words, subwords, subword_counts, bigrams = _extract_features(texts)
        word_margins = (
            np.add.reduceat(margins[subwords], lengths_to_offsets(subword_counts))
            / subword_counts
        )
        margin_sums = np.bincount(
            words.text_of, word_margins[words.codes] + margins[bigrams], len(texts)
        )
        return 0.5 + 0.5 * np.tanh(margin_sums / np.maximum(words.per_text, 1) / 2)


def fit(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the `documents` (doc_id, text) that have `labels` (doc_id, label 0 or 1).

    Null ids and other label values are ignored. Rows are deduplicated by id, and conflicting labels
    resolve to the lower one. With no training examples, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = seeded_sample(
        valid_labels, "doc_id", config.max_examples, config.seed
    )
    sample = scratch.checkpoint(sampled_labels)
    n_tasks = max(math.ceil(sample.count() / config.examples_per_task), 1)
    examples = (
        documents.select("doc_id", sanitise_text().alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(n_tasks)))
        .repartition(4 * n_tasks, "shard")
        .groupBy("shard", "doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    vector_columns = [f"x{dim}" for dim in range(config.dimensions)]

    def train_shard(shard: pa.Table) -> pa.Table:
        model = fit_sgd(shard.sort_by("doc_id"), config)
        vectors = np.vstack([model.embeddings, model.classes])
        nonzero_rows = np.flatnonzero(vectors.any(axis=1))
        weights = np.full(len(nonzero_rows), len(shard))
        return pa.table(
            [nonzero_rows, weights, *vectors[nonzero_rows].T],
            ["row", "weight", *vector_columns],
        )

    schema = "row bigint, weight bigint, " + ", ".join(
        f"{name} float" for name in vector_columns
    )
    weighted_sums = (
        examples.groupBy("shard")
        .applyInArrow(train_shard, schema)
        .groupBy("row")
        .agg(
            F.sum("weight").alias("weight"),
            *(
                F.sum(F.col(name) * F.col("weight")).alias(name)
                for name in vector_columns
            ),
        )
        .toArrow()
    )
    vectors = np.zeros((N_BUCKETS + 2, config.dimensions), dtype=np.float32)
    vectors[weighted_sums["row"].to_numpy()] = np.column_stack(
        [weighted_sums[name].to_numpy() for name in vector_columns]
    )
    vectors /= weighted_sums["weight"].to_numpy().max(initial=1)
    return QualityModel(vectors[:N_BUCKETS], vectors[N_BUCKETS:])


def with_score(
    documents: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace `output_col` with the probability that the full `text` belongs to class 1.

    Null and empty texts score exactly 0.5. Every row is scored, including duplicates.
    """

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})], "text")
        return pa.array(
            np.concatenate([[], *(model.probabilities(c["text"]) for c in chunks)])
        )

    return limit_arrow_batch_size(documents).withColumn(
        output_col, predict_quality(sanitise_text())
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score at least `threshold`, with only their input columns."""
    scored = with_score(pack_input_columns(documents, "text"), model)
    return restore_input_columns(scored.filter(F.col("score") >= threshold), {})


def fit_sgd(examples: pa.Table, config: TrainingConfig) -> QualityModel:
    """Train on a table of `text` and `label` using per-example SGD with linear learning rate decay."""
    bags = [
        bag
        for chunk in iter_chunks(examples.to_batches(), "text", 1 << 17)
        for bag in _build_feature_bags(chunk)
    ]
    labels = examples["label"].to_numpy()
    rng = np.random.default_rng(config.seed)
    class_vectors = rng.standard_normal((2, config.dimensions), dtype=np.float32)
    embeddings = np.zeros((N_BUCKETS, config.dimensions), dtype=np.float32)
    epochs = math.ceil(config.steps_per_task / len(bags))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    learning_rates = np.linspace(
        config.learning_rate, 0, len(order), endpoint=False, dtype=np.float32
    )
    for example_index, learning_rate in zip(order, learning_rates):
        buckets, feature_weights = bags[example_index]
        feature_vectors = embeddings.take(buckets, axis=0)
        document_vector = feature_weights @ feature_vectors
        logits = class_vectors @ document_vector
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[example_index]] -= 1
        embeddings[buckets] = feature_vectors - np.outer(
            feature_weights, learning_rate * error @ class_vectors
        )
        class_vectors -= np.outer(learning_rate * error, document_vector)
    return QualityModel(embeddings, class_vectors)


def _extract_features(texts: pa.Array) -> _Features:
    words = split_words(texts)
    hashes = hash_words(words.vocabulary)[words.codes]
    previous_hashes = np.roll(hashes, 1)
    previous_hashes[np.diff(words.text_of, prepend=-1) > 0] = 0
    bigrams = (
        splitmix64(splitmix64(previous_hashes) ^ hashes) >> np.uint64(64 - BUCKET_BITS)
    ).astype(np.int64)
    bigrams[previous_hashes == hashes] = REPEATED_WORD_BUCKET
    return _Features(
        words, *hash_subwords(words.vocabulary, NGRAM_SIZES, BUCKET_BITS), bigrams
    )


def _build_feature_bags(chunk: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct hash buckets and their weights in its document vector."""
    words, subwords, subword_counts, bigrams = _extract_features(chunk["text"])
    text_word_keys, counts = np.unique(
        words.text_of << 32 | words.codes, return_counts=True
    )
    text_ids = text_word_keys >> 32
    word_ids = text_word_keys & 0xFFFFFFFF
    sizes = subword_counts[word_ids]
    feature_text_ids = np.concatenate([np.repeat(text_ids, sizes), words.text_of])
    buckets = np.concatenate(
        [
            subwords[
                concat_ranges(lengths_to_offsets(subword_counts)[word_ids], sizes)
            ],
            bigrams,
        ]
    )
    weights = np.concatenate([np.repeat(counts / sizes, sizes), np.ones(len(bigrams))])

    text_bucket_keys, inverse_indices = np.unique(
        feature_text_ids << 32 | buckets, return_inverse=True
    )
    feature_weights = (
        np.bincount(inverse_indices, weights) / words.per_text[text_bucket_keys >> 32]
    ).astype(np.float32)
    split_indices = np.searchsorted(text_bucket_keys >> 32, np.arange(1, len(chunk)))
    return list(
        zip(
            np.split(text_bucket_keys & 0xFFFFFFFF, split_indices),
            np.split(feature_weights, split_indices),
        )
    )
