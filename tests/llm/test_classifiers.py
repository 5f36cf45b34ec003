"""Tests for the quality and toxicity classifiers: held-out accuracy, leakage and edge cases."""

import random
import zlib
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df, rows_of
from txmetrics.llm import arrays, quality_classifier, queries, tables, toxicity

LABEL_SCHEMA = "doc_id bigint, label int"
FAST_TRAINING_CONFIG = quality_classifier.TrainingConfig(
    examples_per_task=40, steps_per_task=1500
)


def held_out_predictions(
    predictions_df, data_dir: str, label_column: str, threshold: float
) -> dict[int, float]:
    """Return the positive prediction rate on held-out documents for each true label."""
    labels = dict(
        rows_of(
            pq.read_table(
                f"{data_dir}/labels.parquet", columns=["doc_id", label_column]
            )
        )
    )
    rows = rows_of(predictions_df)
    assert len(rows) == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    for doc_id, is_held_out, score, predicted in rows:
        assert is_held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    return {
        label: fmean(row[3] for row in rows if row[1] and labels.get(row[0]) == label)
        for label in (0, 1)
    }


def test_quality_accuracy_on_held_out_documents(spark, data_dir):
    positive_rates = held_out_predictions(
        queries.quality_scores(spark, data_dir), data_dir, "quality", 0.5
    )
    assert positive_rates[1] >= 0.98 and positive_rates[0] <= 0.1


def test_toxicity_accuracy_on_held_out_documents(spark, data_dir):
    positive_rates = held_out_predictions(
        queries.toxicity_scores(spark, data_dir), data_dir, "toxic", 0.7
    )
    assert positive_rates[1] >= 0.75 and positive_rates[0] <= 0.02


def test_training_labels_exclude_held_out_documents(spark, data_dir):
    ids = rows_of(
        tables.read_training_labels(spark, data_dir, "toxic").select("doc_id")
    )
    assert {zlib.crc32(str(doc_id).encode()) % 3 for (doc_id,) in ids} == {0, 2}


def test_words_share_hash_buckets_only_for_common_subwords():
    buckets, counts = arrays.hash_subwords(
        pa.array(["stém", "stéms", "", "😀"]), range(3, 5), 30
    )
    assert list(counts) == [8, 10, 1, 2]
    assert len(set(buckets[:8]) & set(buckets[8:18])) == len(
        [" st", "sté", "tém", " sté", "stém"]
    )


def test_quality_classifier_scores_full_text_and_handles_edge_cases(spark):
    def make_repetitive_text(seed):
        return " ".join(
            word for word in generate_text(seed, 10).split() for _ in range(8)
        )

    train_df = make_documents_df(
        spark,
        [generate_text(n) if n % 2 else make_repetitive_text(n) for n in range(80)]
        + EDGE_CASE_TEXTS,
    )
    labels = [
        *((n, n % 2) for n in range(83)),
        (1, 1),
        (None, 1),
        (3, None),
        (5, 7),
        (999, 0),
    ]
    labels = create_df(spark, labels, LABEL_SCHEMA)
    model = quality_classifier.fit(
        train_df.union(train_df), labels, FAST_TRAINING_CONFIG
    )

    text_with_noisy_suffix = generate_text(100, 2000) + " zzz" * 30_000
    test_df = make_documents_df(
        spark,
        [
            generate_text(101),
            make_repetitive_text(102),
            text_with_noisy_suffix,
            *EDGE_CASE_TEXTS,
        ],
    )
    test_df = add_conflicting_columns(test_df, "score", "label")
    scores = dict(
        rows_of(quality_classifier.with_score(test_df, model).select("doc_id", "score"))
    )
    assert scores[0] > 0.9 and max(scores[1], scores[2]) < 0.1
    assert scores[3] == scores[4] == scores[5] == 0.5
    filtered_df = quality_classifier.filter_by_quality(
        test_df.union(test_df).filter("doc_id < 3"), model
    )
    assert rows_of(filtered_df) == rows_of(test_df.filter("doc_id = 0")) * 2


def test_projection_scoring_matches_embedding_averaging():
    examples = pa.table({"text": [generate_text(1), "a a a b", ""], "label": [1, 0, 1]})
    model = quality_classifier.fit_sgd(
        examples, quality_classifier.TrainingConfig(steps_per_task=30)
    )
    bags = quality_classifier._build_feature_bags(examples.to_batches()[0])
    exp_logits = np.exp(
        [
            model.classes @ (weights @ model.embeddings[indices])
            for indices, weights in bags
        ]
    )
    actual = model.probabilities(examples["text"].chunk(0))
    assert actual == pytest.approx(exp_logits[:, 1] / exp_logits.sum(axis=1), abs=1e-5)


def test_detects_unlabelled_toxic_documents(spark):
    rng = random.Random(0)
    # Append synthetic insults with a common stem to the end of every fifth document.
    texts = [
        generate_text(n)
        + "".join(f" zorgh{x}" for x in rng.sample("aeiouy", 3 * (n % 5 == 0)))
        for n in range(400)
    ]
    df = add_conflicting_columns(
        make_documents_df(spark, texts + EDGE_CASE_TEXTS), "score", "confirmed"
    )
    positives_df = create_df(
        spark, [(None,), (0,), *((n,) for n in range(0, 400, 15))], "doc_id bigint"
    )
    two_shard_config = toxicity.Training(unlabelled_per_task=500)
    scored_df, model = toxicity.fit_and_score(
        df.union(df), positives_df, 0.2, two_shard_config
    )

    scores = dict(rows_of(toxicity.score_documents(df, model)))
    assert rows_of(scored_df) == sorted([*scores.items()] * 2)
    assert [n for n, score in scores.items() if score >= 0.7] == list(range(0, 400, 5))
    assert scores[400] == scores[401] < 0.2


def test_feature_selection_excludes_words_equally_common_in_unlabelled_documents(spark):
    # Synthetic words: the first appears only in labelled positives, the second in every text.
    df = make_documents_df(spark, ["zorgh plimb"] * 20 + ["plimb"] * 180)
    positives_df = create_df(spark, [(n,) for n in range(20)], "doc_id bigint")
    _, model = toxicity.fit_and_score(df.repartition(3), positives_df, 0.1)
    expected_buckets, _ = arrays.hash_subwords(
        pa.array(["zorgh"]), toxicity.NGRAM_SIZES, toxicity.BUCKET_BITS
    )
    assert list(model.cues) == sorted(expected_buckets)


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    rng = random.Random(0)
    # Synthetic insults made of random letters, each appearing in four labelled positives.
    insults = ["".join(rng.choices("cfghjqvwxyz", k=8)) for _ in range(200)]
    df = make_documents_df(spark, insults * 4 + ["plimb"] * 3200)
    positives_df = create_df(spark, [(n,) for n in range(800)], "doc_id bigint")
    _, model = toxicity.fit_and_score(df, positives_df, 0.2)
    expected_buckets, _ = arrays.hash_subwords(
        pa.array(insults), toxicity.NGRAM_SIZES, toxicity.BUCKET_BITS
    )
    assert list(model.cues) == sorted(set(expected_buckets))
    scores = rows_of(
        toxicity.score_documents(
            make_documents_df(spark, [*insults, generate_text(9000)]), model
        )
    )
    assert [n for n, score in scores if score >= 0.7] == list(range(200))


def make_toxic_text(seed: int, n_words: int) -> str:
    """Generate text in which every 60th word is a synthetic insult."""
    words = generate_text(seed, n_words).split()
    words[::60] = random.Random(seed).choices(
        ["zorgh", "quyx", "wvejj"], k=len(words[::60])
    )
    return " ".join(words)


def test_toxicity_score_is_not_diluted_in_long_texts(spark):
    df = make_documents_df(
        spark,
        [
            generate_text(n, 300) if n % 5 else make_toxic_text(n, 300)
            for n in range(400)
        ],
    )
    positives_df = create_df(spark, [(n,) for n in range(0, 400, 10)], "doc_id bigint")
    _, model = toxicity.fit_and_score(df, positives_df, 0.2)

    passage, toxic, clean = make_toxic_text(500, 300), [], []
    for n_words in (20_000, 200_000):
        filler = generate_text(501, n_words)
        toxic += [
            make_toxic_text(502, n_words),
            f"{passage} {filler}",
            f"{filler} {passage}",
        ]
        toxic.append(f"{filler} {passage} {filler}")
        clean.append(filler)
    scores = [
        x
        for _, x in rows_of(
            toxicity.score_documents(make_documents_df(spark, toxic + clean), model)
        )
    ]
    assert min(scores[: len(toxic)]) >= 0.7 and max(scores[len(toxic) :]) < 0.3


def test_toxicity_score_increases_with_term_frequency(spark):
    # Synthetic words: "zorgh" is an insult and "plimb" is harmless.
    df = make_documents_df(spark, ["zorgh plimb"] * 20 + ["plimb"] * 180)
    positives_df = create_df(spark, [(n,) for n in range(20)], "doc_id bigint")
    _, model = toxicity.fit_and_score(df, positives_df, 0.1)
    test_df = make_documents_df(
        spark, ["zorgh " * n + "plimb " * (100 - n) for n in (1, 2, 5)]
    )
    score_1x, score_2x, score_5x = (
        score for _, score in rows_of(toxicity.score_documents(test_df, model))
    )
    assert score_1x < score_2x < score_5x


def test_estimated_risk_on_clean_text_is_non_negative():
    """Each labelled positive has a unique feature, which an uncorrected estimator would overfit."""
    is_positive = np.arange(100) < 10
    terms = toxicity.TermMatrix(np.arange(10), np.arange(10), np.ones(10))
    config = toxicity.Training(l1=0, l2=0)
    params = toxicity.minimise_risk(terms, 10, is_positive, ~is_positive, 0.3, config)
    weights, bias = params[:-1], params[-1]
    assert np.logaddexp(0, bias) - 0.3 * np.logaddexp(0, weights + bias).mean() > -0.01


def test_empty_training_data_yields_constant_scores(spark):
    df = make_documents_df(spark, [generate_text(1), None])
    empty_labels_df = create_df(spark, [], LABEL_SCHEMA)
    model = quality_classifier.fit(df.limit(0), empty_labels_df)
    assert (
        rows_of(quality_classifier.with_score(df, model).select("score"))
        == [(0.5,)] * 2
    )
    assert quality_classifier.with_score(df.limit(0), model).isEmpty()

    scored_df, model = toxicity.fit_and_score(df.limit(0), empty_labels_df, prior=0.1)
    assert rows_of(toxicity.score_documents(df, model)) == [
        (n, pytest.approx(0.1)) for n in (0, 1)
    ]
    assert scored_df.isEmpty()
