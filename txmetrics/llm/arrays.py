"""Vectorised tokenisation and hashing helpers for NumPy code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that chunks of very short texts also stay small.
ROW_BYTES = 1 << 10


class TokenisedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in order: word `i` is `vocabulary[codes[i]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    text_of: np.ndarray
    per_text: np.ndarray


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few megabytes and return `df` unchanged.

    Three off-heap copies of a batch exist during transfer to Python, and Spark's default size is
    suited to narrow rows. A limit already set on the session is preserved.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    return df


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `chunk_bytes` of `column` each."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // chunk_bytes)) + 1
        )
        for start, end in pairwise([0, *boundaries, len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> TokenisedTexts:
    """Tokenise on ASCII whitespace. A null text yields no words."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_indices = np.repeat(
        np.arange(len(texts)), tokens.value_lengths().fill_null(0).to_numpy()
    )
    is_word = codes != encoded.dictionary.index("").as_py()
    text_indices = text_indices[is_word]
    word_counts = np.bincount(text_indices, minlength=len(texts))
    return TokenisedTexts(encoded.dictionary, codes[is_word], text_indices, word_counts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one index array."""
    return np.repeat(starts - lengths_to_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash per word by summing the hashes of its (character, position) pairs."""
    code_points, lengths = _to_code_points(vocabulary)
    return _hash_code_points(code_points, lengths)


def hash_subwords(
    vocabulary: pa.Array, ngram_sizes: range, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word, and its character n-grams of the given sizes, into 2**bucket_bits buckets.

    N-grams include word boundary markers. Returns the flattened buckets in word order and the
    number of buckets per word.
    """
    code_points, lengths = _to_code_points(vocabulary)
    starts = lengths_to_offsets(lengths)
    remaining_chars = np.repeat(starts + lengths, lengths) - np.arange(len(code_points))
    shift = np.uint64(64 - bucket_bits)
    buckets = np.zeros((len(code_points), len(ngram_sizes) + 1), dtype=np.int32)
    mask = np.zeros(buckets.shape, dtype=bool)
    buckets[starts, -1], mask[starts, -1] = (
        _hash_code_points(code_points, lengths) >> shift,
        True,
    )

    buckets_per_word = np.ones(len(lengths), dtype=np.int64)
    ngram_hashes = np.zeros(len(code_points), dtype=np.uint64)
    for size in range(1, ngram_sizes.stop):
        ngram_hashes = splitmix64(ngram_hashes ^ np.roll(code_points, 1 - size))
        if size in ngram_sizes:
            column = ngram_sizes.index(size)
            buckets[:, column], mask[:, column] = (
                ngram_hashes >> shift,
                remaining_chars >= size,
            )
            buckets_per_word += np.maximum(lengths - size + 1, 0)
    return buckets[mask], buckets_per_word


def _to_code_points(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides; return all code points and the padded lengths."""
    word_list = pa.ListArray.from_arrays(
        [0, len(vocabulary)], vocabulary.cast(pa.string())
    )
    padded = (
        f" {pc.binary_join(word_list, '  ')[0].as_py()} " if len(vocabulary) else ""
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), dtype="<u4").astype(
        np.uint64
    )
    return code_points, pc.utf8_length(vocabulary).to_numpy().astype(np.int64) + 2


def _hash_code_points(code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    positions = concat_ranges(np.zeros_like(lengths), lengths).astype(np.uint64)
    return np.add.reduceat(
        splitmix64(code_points | positions << np.uint64(32)),
        lengths_to_offsets(lengths),
    )
