"""Toxicity scoring with positive-unlabelled (PU) learning.

Unlabelled text is a mixture containing a fraction `prior` of toxic documents, so the negative-class
risk can be estimated as the risk on the mixture minus `prior` times that on the labelled positives.
A flexible model can overfit and drive this estimate below zero, which training corrects by gradient
ascent (Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator").

The first pass over the corpus performs feature selection on four million hash buckets of words and
character n-grams, keeping those strongly overrepresented in the positives. The second pass extracts
these features from every document. Each task fits a logistic regression to the positives and its
own shard of the corpus, so all unlabelled data is used, and the parameters are averaged.

Documents are split into overlapping windows that cover every word, and every feature occurrence is
counted. Window scores are max-pooled in both training and inference, so a long document cannot
dilute a toxic passage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.llm.arrays import (
    iter_chunks,
    limit_arrow_batch_size,
    concat_ranges,
    split_words,
    lengths_to_offsets,
    hash_subwords,
)
from txmetrics.llm.frames import deduplicate_by_id, seeded_sample, sanitise_text

BUCKET_BITS = 22
NGRAM_SIZES = range(4, 8)
WINDOW_WORDS = 256
# Term frequency at which strength reaches 0.5: a base count plus a fraction of the window size.
HALF_STRENGTH_WORDS = 0.75
HALF_STRENGTH_SHARE = 0.009
# Feature selection thresholds: minimum log-likelihood ratio and minimum estimated precision.
MIN_EVIDENCE, MIN_PRECISION = 1.2, 0.5


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    `max_confirmed` caps the sample of labelled positives. Unlabelled data is never sampled. Every
    selected feature gets a weight, so model size is bounded only by the number of hash buckets.
    """

    max_confirmed: int = 4_000
    unlabelled_per_task: int = 20_000
    steps: int = 400
    learning_rate: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    seed: int = 0


class TermMatrix(NamedTuple):
    """Sparse matrix of saturated term frequencies (`strength`, below 1) by text and window."""

    text: np.ndarray
    term: np.ndarray
    strength: np.ndarray
    window: np.ndarray | int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hash buckets (`cues`), their weights, and the bias (log-odds with no features)."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def fit_and_score(
    documents: DataFrame,
    positives: DataFrame,
    prior: float,
    config: Training = Training(),
) -> tuple[DataFrame, ToxicityModel]:
    """Train on and score `documents` (doc_id, text), given the known toxic `positives` (doc_id).

    `prior` is the assumed fraction of toxic documents. Returns doc_id and `score` (the maximum
    toxicity probability over its windows) for every row, and the model for `score_documents`.

    Null and empty texts score the same as any text with no features. Rows with a null id are scored
    but excluded from training, duplicate rows count once in training, and other columns are
    ignored. If there are no positives or no selected features, every document scores `prior`.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    doc_ids = documents.select("doc_id").distinct()
    matched_ids = (
        positives.select("doc_id").distinct().join(doc_ids, "doc_id", "left_semi")
    )
    sampled_ids = seeded_sample(
        matched_ids, "doc_id", config.max_confirmed, config.seed
    )
    positive_ids = scratch.checkpoint(sampled_ids)

    features = _select_features(documents, positive_ids, prior, config)
    feature_df = scratch.store(_build_feature_table(documents, features), "cues")
    model = _fit(feature_df, positive_ids, features, prior, config)
    return _compute_scores(feature_df, model), model


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and `score` for each document using a previously trained model."""
    return _compute_scores(_build_feature_table(documents, model.cues), model)


def minimise_risk(
    terms: TermMatrix,
    n_features: int,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    config: Training,
) -> np.ndarray:
    """Minimise the non-negative logistic risk with Adam and return the weights, then the bias.

    Weights are clipped at zero so that adding other words cannot cancel out toxic features.
    `terms` must be sorted by text and window. A document's gradient is split evenly among the
    windows tied for its maximum score.
    """
    window_idx, doc_idx = _index_windows(terms)
    pos_weight = prior * is_positive / is_positive.sum()
    neg_weight = is_unlabelled / is_unlabelled.sum() - pos_weight
    parameters = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    weights = parameters[:-1]
    moment1 = np.zeros_like(parameters)
    moment2 = np.zeros_like(parameters)
    for step in range(1, config.steps + 1):
        window_scores = np.bincount(window_idx, weights[terms.term] * terms.strength)
        doc_scores = _max_window_scores(window_scores, doc_idx, len(is_positive))
        is_max = window_scores == doc_scores[doc_idx]
        pool_grad = is_max / np.bincount(doc_idx, is_max)[doc_idx]
        logits = doc_scores + parameters[-1]
        probs = 0.5 + 0.5 * np.tanh(logits / 2)
        if neg_weight @ np.logaddexp(0, logits) >= 0:
            logit_grad = pos_weight * (probs - 1) + neg_weight * probs
        else:
            logit_grad = -neg_weight * probs
        penalty_grad = (config.l1 + config.l2 * weights) / is_unlabelled.sum()
        weight_grad = np.bincount(
            terms.term,
            (logit_grad[doc_idx] * pool_grad)[window_idx] * terms.strength,
            n_features,
        )
        gradient = np.append(weight_grad + penalty_grad, logit_grad.sum())

        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.01 * (gradient**2 - moment2)
        update = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
        )
        parameters -= config.learning_rate * (1 - step / (config.steps + 1)) * update
        np.maximum(weights, 0, out=weights)
    return parameters


def _index_windows(terms: TermMatrix) -> tuple[np.ndarray, np.ndarray]:
    """Return the global window index of each entry and the document index of each window."""
    is_first = (
        np.diff(terms.text.astype(np.int64) << 32 | terms.window, prepend=-1) != 0
    )
    return np.cumsum(is_first) - 1, terms.text[is_first]


def _max_window_scores(
    window_scores: np.ndarray, doc_idx: np.ndarray, n_docs: int
) -> np.ndarray:
    """Return each document's maximum window score, or zero if it has no features."""
    doc_scores = np.zeros(n_docs)
    np.maximum.at(doc_scores, doc_idx, window_scores)
    return doc_scores


def _extract_terms(
    texts: pa.Array, stride: int, features: np.ndarray | None = None
) -> TermMatrix:
    """Extract the hashed terms of each sliding window.

    Terms are identified by hash bucket. If the sorted `features` array is given, only those terms
    are kept, identified by their index in it. Windows start `stride` words apart, and the last is
    aligned to the end of the text. The result is sorted by term, text and window.
    """
    words = split_words(texts)
    normalised = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), "!\"#$%&'()*,.:;<>?[]_{|}¡¿«»“”‘’…"
    )
    encoded = normalised.dictionary_encode()
    buckets, n_terms = hash_subwords(encoded.dictionary, NGRAM_SIZES, BUCKET_BITS)
    if features is not None:
        is_selected = np.isin(buckets, features, kind="table")
        n_terms = np.add.reduceat(
            is_selected, lengths_to_offsets(n_terms), dtype=np.int64
        )
        buckets = np.searchsorted(features, buckets[is_selected])

    last_start = np.maximum(words.per_text - WINDOW_WORDS, 0)
    n_windows = -(-last_start // stride) + 1
    doc_idx = np.repeat(np.arange(len(texts)), n_windows)
    window_num = concat_ranges(np.zeros_like(n_windows), n_windows)
    starts = lengths_to_offsets(words.per_text)[doc_idx] + np.minimum(
        window_num * stride, last_start[doc_idx]
    )
    sizes = np.minimum(words.per_text, WINDOW_WORDS)[doc_idx]

    word_ids = encoded.indices.to_numpy()[words.codes[concat_ranges(starts, sizes)]]
    packed_keys = (
        buckets[
            concat_ranges(lengths_to_offsets(n_terms)[word_ids], n_terms[word_ids])
        ].astype(np.int64)
        << 32
    )
    packed_keys |= np.repeat(
        np.repeat(np.arange(len(doc_idx)), sizes), n_terms[word_ids]
    )
    unique_keys, counts = np.unique(packed_keys, return_counts=True)
    window_idx = unique_keys & 0xFFFFFFFF
    half_saturation = HALF_STRENGTH_WORDS + HALF_STRENGTH_SHARE * sizes
    return TermMatrix(
        doc_idx[window_idx],
        unique_keys >> 32,
        counts / (counts + half_saturation[window_idx]),
        window_num[window_idx],
    )


def _max_pool_terms(texts: pa.Array) -> TermMatrix:
    """Return one entry per text and term, with the term's maximum strength across windows."""
    terms = _extract_terms(texts, stride=WINDOW_WORDS)
    starts = np.flatnonzero(np.diff(terms.term << 32 | terms.text, prepend=-1))
    return TermMatrix(
        terms.text[starts],
        terms.term[starts],
        np.maximum.reduceat(terms.strength, starts),
    )


def _term_matrix_from_lists(
    terms: pa.Array, strengths: pa.Array, windows: pa.Array
) -> TermMatrix:
    """Build a `TermMatrix` from the list columns of the feature table."""
    values = (
        pc.list_flatten(column).to_numpy() for column in (terms, strengths, windows)
    )
    return TermMatrix(pc.list_parent_indices(terms).to_numpy(), *values)


def _select_features(
    documents: DataFrame, positive_ids: DataFrame, prior: float, config: Training
) -> np.ndarray:
    """Return the sorted buckets overrepresented in positives relative to the entire corpus."""
    texts = (
        limit_arrow_batch_size(documents)
        .select("doc_id", "text")
        .dropna(subset="doc_id")
    )
    examples = (
        deduplicate_by_id(texts, "doc_id", "text")
        .join(
            F.broadcast(positive_ids.withColumn("known", F.lit(True))), "doc_id", "left"
        )
        .select(
            sanitise_text().alias("text"), F.col("known").isNotNull().alias("confirmed")
        )
    )
    n_positive, n_total = examples.agg(F.count_if("confirmed"), F.count("*")).first()
    if not n_positive:
        return np.empty(0, dtype=np.int64)
    return _find_overrepresented_buckets(examples, n_positive / n_total, prior)


def _find_overrepresented_buckets(
    examples: DataFrame, pos_ratio: float, prior: float
) -> np.ndarray:
    """Return the buckets whose share of occurrences in positives far exceeds `pos_ratio`."""

    def aggregate_bucket_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pos_doc_freq, pos_tf, total_tf = stats = np.zeros(
            (3, 1 << BUCKET_BITS), dtype=np.int64
        )
        for chunk in iter_chunks(batches, "text", 1 << 18):
            terms = _max_pool_terms(chunk["text"])
            is_positive = chunk["confirmed"].to_numpy(zero_copy_only=False)[terms.text]
            # Use fixed-point thousandths so the totals do not depend on summation order.
            strength = np.rint(terms.strength * 1000).astype(np.int64)
            np.add.at(total_tf, terms.term, strength)
            np.add.at(pos_tf, terms.term[is_positive], strength[is_positive])
            np.add.at(pos_doc_freq, terms.term[is_positive], 1)
        buckets = np.flatnonzero(stats.any(axis=0))
        totals = pa.table(
            [buckets, *stats[:, buckets]], ["bucket", "texts", "toxic", "mixed"]
        )
        yield from totals.to_batches(max_chunksize=1 << 17)

    stats_df = (
        examples.mapInArrow(
            aggregate_bucket_stats,
            "bucket bigint, texts bigint, toxic bigint, mixed bigint",
        )
        .groupBy("bucket")
        .agg(*(F.sum(name).alias(name) for name in ("texts", "toxic", "mixed")))
    )
    pos_tf, total_tf = (
        F.greatest(name, F.lit(1)) / 1000 for name in ("toxic", "mixed")
    )
    expected = (pos_tf + total_tf) / (1 + pos_ratio)
    llr = pos_tf * F.log(pos_tf / (expected * pos_ratio)) + total_tf * F.log(
        total_tf / expected
    )
    precision = prior * pos_tf / (total_tf * pos_ratio)
    is_selected = (
        (F.col("texts") > 1) & (llr > MIN_EVIDENCE) & (precision > MIN_PRECISION)
    )
    return np.sort(
        stats_df.filter(is_selected).select("bucket").toArrow()["bucket"].to_numpy()
    )


def _build_feature_table(documents: DataFrame, features: np.ndarray) -> DataFrame:
    """Return each row's doc_id and sparse feature arrays: `terms`, `strengths` and `windows`."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            terms = _extract_terms(chunk["text"], WINDOW_WORDS // 2, features)
            order = np.lexsort((terms.window, terms.text))
            offsets = np.searchsorted(terms.text[order], np.arange(len(chunk) + 1))
            values = {
                "terms": terms.term[order].astype(np.int32),
                "strengths": terms.strength[order].astype(np.float32),
                "windows": terms.window[order].astype(np.int32),
            }
            list_cols = {
                name: pa.ListArray.from_arrays(offsets, x) for name, x in values.items()
            }
            yield pa.record_batch({"doc_id": chunk["doc_id"], **list_cols})

    texts = limit_arrow_batch_size(documents).select(
        "doc_id", sanitise_text().alias("text")
    )
    feature_ddl = "terms array<int>, strengths array<float>, windows array<int>"
    return texts.mapInArrow(
        extract_features, f"{texts.drop('text').schema.toDDL()}, {feature_ddl}"
    )


def _fit(
    feature_df: DataFrame,
    positive_ids: DataFrame,
    features: np.ndarray,
    prior: float,
    config: Training,
) -> ToxicityModel:
    if not len(features):
        return ToxicityModel(features, np.empty(0), math.log(prior / (1 - prior)))
    examples = feature_df.dropna(subset="doc_id").distinct()
    positive_df = examples.join(
        F.broadcast(positive_ids), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    positives = positive_df.toArrow().sort_by("doc_id")

    def train_shard(shard: pa.Table) -> pa.Table:
        unlabelled = (
            shard.drop_columns("shard").cast(positives.schema).sort_by("doc_id")
        )
        dataset = pa.concat_tables([positives, unlabelled]).combine_chunks()
        terms = _term_matrix_from_lists(
            dataset["terms"], dataset["strengths"], dataset["windows"]
        )
        is_positive = np.arange(len(dataset)) < len(positives)
        parameters = minimise_risk(
            terms, len(features), is_positive, ~is_positive, prior, config
        )
        return pa.table({"parameter": np.arange(len(parameters)), "value": parameters})

    n_shards = math.ceil(feature_df.count() / config.unlabelled_per_task)
    averaged_df = (
        examples.withColumn(
            "shard", F.pmod(F.xxhash64(*examples.columns), F.lit(n_shards))
        )
        .repartition(4 * n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "parameter bigint, value double")
        .groupBy("parameter")
        .agg(F.round(F.avg("value"), 9).alias("value"))
    )
    parameters = averaged_df.toArrow().sort_by("parameter")["value"].to_numpy()
    return ToxicityModel(features, parameters[:-1], float(parameters[-1]))


def _compute_scores(feature_df: DataFrame, model: ToxicityModel) -> DataFrame:
    @F.arrow_udf("double")
    def max_window_score(
        terms: pa.Array, strengths: pa.Array, windows: pa.Array
    ) -> pa.Array:
        matrix = _term_matrix_from_lists(terms, strengths, windows)
        window_idx, doc_idx = _index_windows(matrix)
        window_scores = np.bincount(
            window_idx, model.weights[matrix.term] * matrix.strength
        )
        return pa.array(_max_window_scores(window_scores, doc_idx, len(terms)))

    logit = max_window_score("terms", "strengths", "windows") + model.bias
    return feature_df.select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))
