"""Queries that run each corpus operator on its full input table with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.llm import (
    embedding_dedup,
    html_text,
    mixing,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    text_dedup,
    tokenizing,
    toxicity,
    url_filter,
)
from txmetrics.llm.tables import is_held_out, read_table, read_training_labels

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(
        pages, url_filter.build_rule_table(spark, URL_RULES)
    ).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using positive-unlabelled (PU) learning.

    Non-toxic labels are used only to estimate the class prior.
    """
    documents = read_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir, "toxic")
    is_toxic = F.col("label") == 1
    n_toxic, n_labelled = labels.agg(F.count_if(is_toxic), F.count("*")).first()
    prior = (n_toxic + 1) / (n_labelled + 2)
    scores, _ = toxicity.fit_and_score(documents, labels.filter(is_toxic), prior)
    return _select_predictions(scores, threshold=0.7)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a subword-embedding classifier."""
    documents = read_table(spark, data_dir, "documents")
    model = quality_classifier.fit(
        documents, read_training_labels(spark, data_dir, "quality")
    )
    return _select_predictions(
        quality_classifier.with_score(documents, model), threshold=0.5
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at cosine similarity >= 0.95 and mark the first per cluster as kept."""
    return embedding_dedup.link_near_duplicates(
        read_table(spark, data_dir, "embeddings"), 0.95
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against adaptive quality thresholds for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = quality_rules.evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "outliers")


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with keyed surrogate values."""
    pseudonymised = pii.replace_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return pseudonymised.withColumn("n_entities", F.size("entities").cast("bigint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample per document, cycling source weights through 5, 2 and 1."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "spans"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at word-trigram Jaccard >= 0.85 and mark the first per cluster as kept."""
    config = text_dedup.SimilarityConfig(shingle_words=3, threshold=0.85)
    return text_dedup.group_near_duplicates(
        read_table(spark, data_dir, "documents"), config
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences, returning positions and token ID CRC-32s."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer_file = tokenizing.tokenizer_path(TOKENIZER)
    pieces = tokenizing.tokenize_and_split(documents, tokenizer_file, SEQUENCE_LENGTH)
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, scripts and markup."""
    pages = html_text.with_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def _select_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
