"""Five-stage pipeline that turns raw documents into packed training sequences.

Usage: spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage writes its output as Parquet, which the next stage reads. When an output folder is
given, an interrupted run resumes after its last completed stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.llm import (
    mixing,
    packing,
    pii,
    quality_classifier,
    text_dedup,
    tokenizing,
)
from txmetrics.llm.frames import restore_input_columns, pack_input_columns
from txmetrics.llm.queries import SEQUENCE_LENGTH, SOURCE_WEIGHTS, TOKENIZER
from txmetrics.llm.tables import read_table, read_training_labels
from txmetrics.session import build_session
from txmetrics.sinks.commits import get_committer


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and filter out low-quality ones.

    Documents with null or empty text are kept. If there are no labels, all documents are kept.
    """
    model = quality_classifier.fit(docs, read_training_labels(spark, sf_dir, "quality"))
    return quality_classifier.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingle similarity >= 0.8).

    Exact duplicate rows are reduced to one. Rows with no words or a null id are always kept.
    """
    similarity_config = text_dedup.SimilarityConfig(shingle_words=5, threshold=0.8)
    return text_dedup.drop_near_duplicates(docs, similarity_config)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute `n_chars` for the modified texts.

    No rows are dropped. Null and empty texts pass through unchanged.
    """
    pseudonymised_df = pii.replace_personal_data(
        pack_input_columns(docs, "text", "n_chars")
    )
    n_chars = F.when(F.size("entities") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return restore_input_columns(
        pseudonymised_df, {"text": F.col("text"), "n_chars": n_chars}
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source, including null, matches its weight.

    Upsampled copies keep their `doc_id`. Documents with no words are dropped.
    """
    sizes = mixing.compute_document_sizes(docs)
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    return mixing.apply_mix(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence.

    Duplicate rows are packed separately. A null or empty text yields only the end-of-text token.
    Use `packing.assemble_sequences` to concatenate the pieces.
    """
    pieces_df = tokenizing.tokenize_and_split(
        docs, tokenizing.tokenizer_path(TOKENIZER), SEQUENCE_LENGTH
    )
    return packing.pack(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_LENGTH
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage is written under `output`, which defaults to a temporary folder in shared storage.
    A stage is committed under its name only once it is complete, and is skipped on later runs.
    """
    committer = get_committer(
        spark, output or scratch.create_scratch_folder(spark, "pipeline")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if committer.find(name) is None:
            attempt_path = committer.new_attempt()
            stage(spark, docs, sf_dir).write.parquet(attempt_path)
            committer.commit(attempt_path, name)
        docs = spark.read.parquet(committer.find(name))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder that holds the documents and labels tables"
    )
    parser.add_argument("output", help="the folder that receives one table per stage")
    args = parser.parse_args()
    pieces_df = run(build_session("corpus-pipeline"), args.data, args.output)
    n_sequences, n_tokens = pieces_df.agg(
        F.max("sequence_id") + 1, F.sum("length")
    ).first()
    print(f"{n_tokens or 0} tokens in {n_sequences or 0} sequences")


if __name__ == "__main__":
    main()
