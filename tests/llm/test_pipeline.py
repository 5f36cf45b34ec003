"""End-to-end tests for the pipeline, using synthetic documents that exercise all five stages."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import create_df, rows_of

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}

# A synthetic email address.
EMAIL_ADDRESS = "kim.lee@mail.example.org"


def write_tables(spark, data_dir, documents, labels) -> str:
    for name, rows in (("documents", documents), ("labels", labels)):
        create_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    texts = {
        n: generate_text(n) if n % 4 else generate_text(n).upper().replace(" ", "!! ")
        for n in range(240)
    }
    texts |= {
        300: generate_text(1),
        301: generate_text(2) + " ba",
        302: f"{generate_text(302)} {EMAIL_ADDRESS}",
    }
    texts |= {303: None, 304: "", 305: generate_text(305, 2500)}
    sources = {n: "a" if n >= 300 else (None, "a", "b")[n % 3] for n in texts}
    documents = [
        (n, text, "en", sources[n], text and len(text) or 0)
        for n, text in texts.items()
    ]
    labels = [(n, min(n % 4, 1), 0) for n in range(120)]
    data_dir = write_tables(spark, tmp_path, documents, labels)
    output_dir = str(tmp_path / "out")

    pieces = rows_of(
        corpus_pipeline.run(spark, data_dir, output_dir).select("doc_id", "piece")
    )
    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs
    )
    filtered, deduplicated, pseudonymised, mixed = map(rows_of, stage_dfs)

    assert [row[0] for row in filtered] == [n for n in texts if n % 4 or n >= 300]
    assert deduplicated == [row for row in filtered if row[0] not in (300, 301)]
    ((doc_id, text, _, _, n_chars),) = set(pseudonymised) - set(deduplicated)
    assert (doc_id, EMAIL_ADDRESS in text, n_chars, len(pseudonymised)) == (
        302,
        False,
        len(text),
        len(deduplicated),
    )

    assert set(mixed) <= set(pseudonymised)
    word_counts = Counter()
    for _, text, _, source, _ in mixed:
        word_counts[source] += len(split_words(text))
    proportions = [
        word_counts[source] / word_counts.total() for source in ("a", "b", None)
    ]
    assert proportions == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.04)
    assert [doc_id for doc_id, piece in pieces if piece == 0] == [
        row[0] for row in mixed
    ]
    assert (305, 1) in pieces

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        rows_of(
            corpus_pipeline.run(spark, data_dir, output_dir).select("doc_id", "piece")
        )
        == pieces
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()


def test_stages_handle_nulls_duplicates_and_conflicting_columns(spark, tmp_path):
    rows = [
        *((n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS))
    ] * 2
    rows += [
        (None, f"{generate_text(1, 200)} {EMAIL_ADDRESS}", None, None, None),
        (None,) * 5,
    ]
    conflicting_columns = "score", "kept", "entities", "size", "rank"
    docs = add_conflicting_columns(
        create_df(spark, rows, SCHEMAS["documents"]), *conflicting_columns
    )
    input_columns = docs.columns
    data_dir = write_tables(spark, tmp_path, [], [(0, None, None)])
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        assert rows_of(docs.select(*conflicting_columns).distinct()) == [
            ("mine",) * len(conflicting_columns)
        ]
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    assert docs.filter("doc_id IS NULL AND sequence_id >= 0").count() == 1
