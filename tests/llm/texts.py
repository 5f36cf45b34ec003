"""Synthetic documents for tests."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, rows_of

_SYLLABLES = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiou"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "a\u00a0b\u2003c İß😀\0",
    "y" * 70_000,
]


def generate_text(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_document_texts(data_dir: str) -> dict[int, str]:
    return dict(
        rows_of(
            pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    )


def make_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts), "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names conflict with an operator's internal or output columns."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in ("aside", "a.b", *names))
    )
