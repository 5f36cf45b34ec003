"""Tokenize documents and split long token sequences into pieces."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from txmetrics.llm.arrays import (
    TokenisedTexts,
    iter_chunks,
    limit_arrow_batch_size,
    concat_ranges,
    split_words,
    lengths_to_offsets,
)
from txmetrics.llm.frames import sanitise_text

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
CHUNK_BYTES = 8 << 20
WORD_CACHE_SIZE = 1_000_000
WORDS_PER_CALL = 200

# Synthetic text used to check that a tokenizer encodes each word independently.
_PROBE_TEXT = "It's ONE test,\n\ttwo  Tests... (x2) école; " + " ".join(
    f"a{x}s" for x in punctuation
)


def tokenizer_path(name: str) -> str:
    """Return the path of `name` in the directory set by the TOKENIZER_DIR environment variable."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], name))


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize `documents` (doc_id, text), append `end_id` and split every `max_length` tokens.

    Returns doc_id, piece (zero-based), start (token offset in the document), length and ids
    (little-endian uint32 values). Null or empty text yields one piece containing only `end_id`.
    Duplicate rows are tokenized separately, doc_id may be null, and other columns are ignored.
    `tokenizer_file` uses the `tokenizers` library format and is only needed on the driver.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = documents.select("doc_id", sanitise_text().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary"
    return limit_arrow_batch_size(texts).mapInArrow(
        partial(_tokenize_batches, definition, max_length, end_id), schema
    )


class Encoder:
    """Tokenizer wrapper that caches token IDs per word when words are encoded independently.

    Most words in a corpus are repeats, so caching yields the same IDs with less tokenizer work.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        self._word_ends = np.array(
            [i for token, i in vocabulary.items() if token.endswith(suffix)]
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._detachable = "".join(
            set(punctuation).difference(*(x.content for x in added_tokens))
        )
        probe = pa.array(
            [_PROBE_TEXT, *(f"a{x.content}b {x.content.upper()}" for x in added_tokens)]
        )
        self.word_by_word = bool(suffix) and self._by_word(probe).equals(
            self._directly(probe)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text without adding special tokens."""
        return self._by_word(texts) if self.word_by_word else self._directly(texts)

    def _directly(self, texts: pa.Array) -> pa.ListArray:
        # Encode one text per call to limit memory: the library stores much more per token than its ID.
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            (encode([x])[0].ids for x in texts.to_pylist()), pa.list_(pa.uint32())
        )

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts.cast(pa.string()))
        parts = split_words(_separate_punctuation(words.vocabulary, self._detachable))
        vocabulary = parts.vocabulary
        normalised = pc.if_else(
            pc.utf8_is_alpha(vocabulary), pc.ascii_lower(vocabulary), vocabulary
        )
        return _assemble_token_ids(
            words, _assemble_token_ids(parts, self._recall(normalised))
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > WORD_CACHE_SIZE:
            self._forget()
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = encoded.dictionary
        self._ids = pa.concat_arrays([self._ids, self._learn(self._words[n_cached:])])
        return self._ids.take(encoded.indices[n_cached:])

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _learn(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words, batching alphabetic ones and splitting at end-of-word tokens."""
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_words = words.filter(is_alpha)
        word_batches = pa.ListArray.from_arrays(
            [*range(0, len(alpha_words), WORDS_PER_CALL), len(alpha_words)], alpha_words
        )
        alpha_ids = self._directly(pc.binary_join(word_batches, " ")).flatten()
        end_offsets = np.flatnonzero(np.isin(alpha_ids.to_numpy(), self._word_ends)) + 1
        if len(end_offsets) != len(alpha_words):
            return self._directly(words)
        non_alpha_ids = self._directly(words.filter(~is_alpha))
        all_ids = pa.concat_arrays(
            [
                pa.ListArray.from_arrays(np.append(0, end_offsets), alpha_ids),
                non_alpha_ids,
            ]
        )
        return all_ids.take(np.argsort(np.argsort(~is_alpha, kind="stable")))


def _separate_punctuation(words: pa.StringArray, punct_chars: str) -> pa.StringArray:
    """Insert a space between an ASCII letter and a following character from `punct_chars`."""
    offsets = np.append(0, np.cumsum(pc.binary_length(words).to_numpy()))
    data = np.frombuffer(words.buffers()[2], dtype=np.uint8, count=offsets[-1])
    is_letter, is_punct = (
        np.isin(np.arange(256), list(x.encode())) for x in (ascii_letters, punct_chars)
    )
    split_positions = np.flatnonzero(is_letter[data[:-1]] & is_punct[data[1:]]) + 1
    offsets = (offsets + np.searchsorted(split_positions, offsets)).astype(np.int32)
    spaced_data = np.insert(data, split_positions, ord(" "))
    return pa.StringArray.from_buffers(
        len(words), pa.py_buffer(offsets), pa.py_buffer(spaced_data)
    )


def _assemble_token_ids(
    words: TokenisedTexts, vocabulary_token_ids: pa.ListArray
) -> pa.ListArray:
    """Concatenate per-word token IDs into one list per text."""
    word_token_ids = vocabulary_token_ids.take(words.codes)
    offsets = word_token_ids.offsets.take(np.append(0, np.cumsum(words.per_text)))
    return pa.ListArray.from_arrays(offsets, word_token_ids.values)


def _tokenize_batches(
    definition: str, max_length: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
        encoder = encoder or Encoder(definition)
        encoded = encoder.encode(chunk["text"])
        token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
        token_ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(token_counts), end_id
        ).astype("<u4")
        n_pieces = token_counts // max_length + 1
        doc_indices = np.repeat(np.arange(len(chunk)), n_pieces)
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        piece_lengths = np.minimum(
            token_counts[doc_indices] + 1 - piece_indices * max_length, max_length
        )
        byte_offsets = (
            np.append(lengths_to_offsets(piece_lengths), len(token_ids))
            * token_ids.itemsize
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_length,
                "length": piece_lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(piece_indices), buffers),
            }
        )
