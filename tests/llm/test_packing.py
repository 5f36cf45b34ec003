"""Tests for tokenizing and packing: parity with reference implementations and round trips."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_document_texts,
    add_conflicting_columns,
)
from tests.support import create_df, rows_of
from txmetrics.llm import packing, queries, tokenizing

FRAGMENTS = [
    *"aBs'.,!1 \n\t\x1c\xa0é\u0301Σİß漢😀\0",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizing.tokenizer_path(queries.TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return tokenizing.Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def best_fit(lengths, capacity: int) -> list[int]:
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            i for i, used in enumerate(sequence_lengths) if used + length <= capacity
        ]
        if candidates:
            sequence_lengths[
                max(candidates, key=sequence_lengths.__getitem__)
            ] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def get_sequence_lengths(placements) -> list[int]:
    """Return sorted sequence lengths, asserting (sequence, offset, length) spans are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


def test_query_packs_every_token_once_and_matches_best_fit(spark, data_dir, ids_of):
    expected = []
    for doc_id, text in read_document_texts(data_dir).items():
        token_ids = np.array([*ids_of(text), 0], dtype="<u4")
        for piece, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    actual = rows_of(queries.packed_pieces(spark, data_dir))
    assert [row[:5] for row in actual] == expected
    assert get_sequence_lengths((*row[5:], row[3]) for row in actual) == best_fit(
        (x[3] for x in expected), 2048
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=150))
def test_plan_matches_best_fit_decreasing(lengths):
    placements = []
    ranks = []
    plan = packing.plan_slots(Counter(lengths), 20)
    for (
        length,
        first_rank,
        end_rank,
        first_sequence,
        pieces_per_sequence,
        offset,
    ) in plan:
        for i in range(end_rank - first_rank):
            placements.append(
                (
                    first_sequence + i // pieces_per_sequence,
                    offset + i % pieces_per_sequence * length,
                    length,
                )
            )
            ranks.append((length, first_rank + i))
    assert get_sequence_lengths(placements) == best_fit(lengths, 20)
    assert sorted(ranks) == sorted(
        (x, n) for x in set(lengths) for n in range(lengths.count(x))
    )


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(packing.plan_slots({n: 10**12 // n for n in range(1, 2049)}, 2048))
        < 10 * 2048
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.word_by_word
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        ids_of(text) for text in texts
    ]


def test_whitespace_sensitive_tokenizer_encodes_full_text():
    path = tokenizing.tokenizer_path("byte_bpe_50k.json")
    encoder = tokenizing.Encoder(Path(path).read_text(encoding="utf-8"))
    expected = (
        Tokenizer.from_file(path).encode("A  b,\nc", add_special_tokens=False).ids
    )
    assert encoder.encode(pa.array(["A  b,\nc"])).to_pylist() == [expected]


def test_document_tokens_round_trip_through_packed_sequences(
    spark, as_if_large, tokenizer_file, ids_of
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(n, n % 40) for n in range(200)),
    ]
    pieces_df = tokenizing.tokenize_and_split(
        make_documents_df(spark, texts), tokenizer_file, 64
    )
    packed_df = packing.pack(pieces_df, 64)
    sequences = {
        row[0]: np.frombuffer(row[1], "<u4")
        for row in rows_of(packing.assemble_sequences(packed_df))
    }
    tokens_by_doc = defaultdict(list)
    placements_df = packed_df.select(
        "doc_id", "piece", "sequence_id", "offset", "length"
    )
    for doc_id, _, sequence_id, offset, length in rows_of(placements_df):
        tokens_by_doc[doc_id] += sequences[sequence_id][
            offset : offset + length
        ].tolist()
    assert tokens_by_doc == {n: [*ids_of(text), 0] for n, text in enumerate(texts)}
    assert max(map(len, sequences.values())) == 64


def test_duplicate_rows_get_distinct_slots_and_invalid_lengths_get_none(spark):
    rows = [*[(None, 0, 4)] * 3, (1, 0, None), (2, 0, 0), (3, 0, 11)]
    pieces_df = create_df(spark, rows, "doc_id bigint, piece int, length int")
    pieces_df = add_conflicting_columns(pieces_df, "row", "offset")
    assert rows_of(
        packing.pack(pieces_df, 10).select("sequence_id", "offset", "row")
    ) == [
        (*placement, "mine")
        for placement in (*[(None, None)] * 3, (0, 0), (0, 4), (1, 0))
    ]


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert packing.pack(
        tokenizing.tokenize_and_split(make_documents_df(spark, []), tokenizer_file)
    ).isEmpty()
