"""Near-duplicate document detection using the Jaccard similarity of word shingle sets.

Identical sets are deduplicated first. Locality-sensitive hashing (LSH) then selects candidates
whose SetSketch registers match in a full band. A joint likelihood estimate over all registers
ranks the candidates and prunes unlikely ones, and every edge is verified against the full sets of
64-bit shingle hashes. Documents already in the same component are not compared again.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.llm import meetings, setsketch
from txmetrics.llm.arrays import (
    iter_chunks,
    limit_arrow_batch_size,
    splitmix64,
    split_words,
    lengths_to_offsets,
    hash_words,
)
from txmetrics.llm.frames import (
    restore_input_columns,
    deduplicate_by_id,
    pack_input_columns,
    sanitise_text,
    mark_exact_duplicates,
)
from txmetrics.llm.meetings import iter_comparison_groups
from txmetrics.operators.lookup import join_lookup

# Prune candidates whose estimate is more than this many standard errors below the threshold.
ERROR_MARGIN_FACTOR = 5
EDGE_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. `miss_rate` is the false negative rate at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )


class _SketchedDocuments(NamedTuple):
    ids: np.ndarray
    circles: np.ndarray
    sets: np.ndarray
    sizes: np.ndarray
    registers: np.ndarray


def group_near_duplicates(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_weight: int = meetings.BLOCK_WEIGHT,
) -> DataFrame:
    """Group `documents` (doc_id, text) into connected components of near-duplicates.

    Returns doc_id, n_shingles, component_id (the smallest ID in the component) and kept (whether
    doc_id equals component_id). Words are split on ASCII whitespace with A-Z lowercased, and a
    text shorter than the shingle size yields a single shingle.

    Texts that are null or have no words have no shingles and never match. Rows are deduplicated
    by ID. A row with a null ID never matches, has a null component and is kept. Other columns are
    ignored. Each task holds about `block_weight` documents, or `block_weight` * 1000 shingles.
    """
    deduplicated = deduplicate_by_id(
        documents.select("doc_id", "text"), "doc_id", "text"
    )
    return _assign_components(deduplicated, likeness, block_weight)


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `group_near_duplicates` keeps, preserving the input columns."""
    deduplicated = deduplicate_by_id(documents, "doc_id", "text")
    duplicate_ids = (
        _assign_components(deduplicated, likeness, meetings.BLOCK_WEIGHT)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    retained_rows = join_lookup(
        pack_input_columns(deduplicated, "doc_id"),
        duplicate_ids,
        ["doc_id"],
        "left_anti",
    )
    return restore_input_columns(retained_rows, {})


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes for each text."""
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_words(words.vocabulary)[words.codes]
    starts = lengths_to_offsets(words.per_text)
    remaining_words = (starts + words.per_text)[words.text_of] - np.arange(len(hashes))
    shingles = hashes
    for offset in range(1, shingle_words):
        shingles = splitmix64(shingles) ^ np.roll(hashes, -offset) * (
            remaining_words > offset
        )
    counts = np.maximum(words.per_text - shingle_words + 1, words.per_text > 0)

    def sort_unique(values: np.ndarray) -> np.ndarray:
        values.sort()
        return np.append(values[:1], values[1:][values[1:] != values[:-1]])

    return [
        sort_unique(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


def _assign_components(
    documents: DataFrame, likeness: SimilarityConfig, block_weight: int
) -> DataFrame:
    texts = limit_arrow_batch_size(documents).select(
        F.col("doc_id").cast("bigint").alias("id"), sanitise_text().alias("text")
    )
    schema = "id bigint, n_shingles bigint, fingerprint string, bands array<bigint>"
    sketches = scratch.store(
        texts.mapInArrow(partial(_sketch_batches, likeness), schema), "sketches"
    )
    is_comparable = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    marked_sketches = mark_exact_duplicates(
        sketches.filter(is_comparable), ["fingerprint"]
    )
    shared_buckets = meetings.find_shared_buckets(
        marked_sketches.filter(F.col("id") == F.col("original")).select(
            "id",
            F.ceil(F.col("n_shingles") / 1000).alias("weight"),
            F.explode("bands").alias("bucket"),
        )
    )
    candidates = join_lookup(
        texts, shared_buckets.select("id").distinct(), ["id"], "left_semi"
    )
    edges = _find_duplicate_edges(
        shared_buckets, scratch.store(candidates, "candidates"), likeness, block_weight
    )

    components = meetings.find_connected_clusters(edges).select(
        F.col("id").alias("original"), "circle"
    )
    with_components = join_lookup(marked_sketches, components, ["original"], "left")
    return (
        with_components.select("id", "n_shingles", F.coalesce("circle", "original"))
        .union(sketches.filter(~is_comparable).select("id", "n_shingles", "id"))
        .toDF("doc_id", "n_shingles", "component_id")
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _find_duplicate_edges(
    shared_buckets: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Find enough verified edges to give the same components as comparing all pairs per bucket."""

    def compare_groups(assignments: DataFrame) -> DataFrame:
        return meetings.run_comparisons(
            assignments,
            texts,
            partial(_compare_batches, likeness),
            "a bigint, b bigint",
        )

    if meetings.find_largest_hot_buckets(shared_buckets).isEmpty():
        return compare_groups(
            meetings.assign_exhaustive_groups(shared_buckets, None, block_weight)
        )
    hot_bucket_edges = compare_groups(
        meetings.assign_hot_bucket_groups(shared_buckets, block_weight)
    )
    components = meetings.find_connected_clusters(hot_bucket_edges)
    return hot_bucket_edges.union(
        compare_groups(
            meetings.assign_exhaustive_groups(shared_buckets, components, block_weight)
        )
    )


def _sketch_chunk(
    chunk: pa.RecordBatch, likeness: SimilarityConfig
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    shingle_sets = build_shingle_sets(chunk["text"], likeness.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets], dtype=np.int64)
    return shingle_sets, sizes, setsketch.sketch(np.concatenate(shingle_sets), sizes)


def _sketch_batches(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    band_width = setsketch.choose_band_width(likeness.threshold, likeness.miss_rate)
    for chunk in iter_chunks(batches, "text"):
        shingle_sets, sizes, registers = _sketch_chunk(chunk, likeness)
        band_keys = setsketch.hash_bands(registers, band_width)
        offsets = np.arange(len(band_keys) + 1) * band_keys.shape[1]
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "n_shingles": sizes,
                "fingerprint": [
                    xxhash.xxh3_128_hexdigest(shingles) for shingles in shingle_sets
                ],
                "bands": pa.ListArray.from_arrays(offsets, band_keys.ravel()),
            }
        )


def _make_chunk_reader(
    likeness: SimilarityConfig, chunk: pa.RecordBatch
) -> Callable[[slice], _SketchedDocuments]:
    shingle_sets, sizes, registers = _sketch_chunk(chunk, likeness)
    ids = chunk["id"].to_numpy()
    components = chunk["circle"].to_numpy()
    columns = (
        ids,
        components,
        np.fromiter(shingle_sets, dtype=object, count=len(shingle_sets)),
        sizes,
        registers,
    )
    return lambda row_slice: _SketchedDocuments(
        *(column[row_slice] for column in columns)
    )


def _compare_batches(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each document to every build-side component containing a near-duplicate."""

    def to_record_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(pairs, dtype=np.int64).reshape(-1, 2).T), ["a", "b"]
        )

    threshold = Fraction(likeness.threshold).limit_denominator(1_000_000)
    edges = []
    for build_block, probe_blocks in iter_comparison_groups(
        iter_chunks(batches, "text"), partial(_make_chunk_reader, likeness)
    ):
        components = build_block.circles.copy()
        for probe_block in chain([build_block], probe_blocks):
            for row, doc_id in enumerate(probe_block.ids):
                n_build_rows = row if probe_block is build_block else len(components)
                component = (
                    components[row]
                    if probe_block is build_block
                    else probe_block.circles[row]
                )
                unconnected_indices = np.flatnonzero(
                    components[:n_build_rows] != component
                )
                candidates = _select_candidates(
                    probe_block,
                    row,
                    build_block,
                    unconnected_indices,
                    likeness.threshold,
                )
                # Verify the top candidate alone first: it usually matches, so its component is skipped.
                batch_size = 1
                while len(candidates):
                    to_verify = candidates[:batch_size]
                    candidates = candidates[batch_size:]
                    for match_index in to_verify[
                        _verify_candidates(
                            probe_block.sets[row], build_block, to_verify, threshold
                        )
                    ]:
                        if components[match_index] != component:
                            edges.append((doc_id, build_block.ids[match_index]))
                            components[components == components[match_index]] = (
                                component
                            )
                    candidates = candidates[components[candidates] != component]
                    batch_size = batch_size * 8
            if len(edges) >= EDGE_BATCH_SIZE:
                yield to_record_batch(edges)
                edges = []
    yield to_record_batch(edges)


def _select_candidates(
    probe_block: _SketchedDocuments,
    row: int,
    build_block: _SketchedDocuments,
    indices: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Filter build-side `indices` by estimated Jaccard similarity, returning the highest first."""
    if not len(indices):
        return indices
    estimates = setsketch.estimate_jaccard(
        probe_block.registers[row],
        probe_block.sizes[row],
        build_block.registers[indices],
        build_block.sizes[indices],
    )
    variance = threshold * (1 - threshold) * setsketch.NUM_REGISTERS + 1
    is_candidate = (
        estimates
        >= threshold
        - ERROR_MARGIN_FACTOR * math.sqrt(variance) / setsketch.NUM_REGISTERS
    )
    return indices[is_candidate][np.argsort(-estimates[is_candidate], kind="stable")]


def _verify_candidates(
    shingles: np.ndarray,
    build_block: _SketchedDocuments,
    indices: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a mask of the candidates whose exact Jaccard similarity meets the threshold."""
    candidate_shingles = np.concatenate(build_block.sets[indices])
    sizes = build_block.sizes[indices]
    is_shared = (
        shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
        == candidate_shingles
    )
    n_shared = np.add.reduceat(is_shared, lengths_to_offsets(sizes), dtype=np.int64)
    return (
        n_shared * threshold.denominator
        >= (len(shingles) + sizes - n_shared) * threshold.numerator
    )
