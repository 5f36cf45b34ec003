"""Near-duplicate vector detection using p-stable LSH (Datar et al., 2004) and cosine similarity.

For unit vectors, a cosine similarity of at least t equals a Euclidean distance of at most
sqrt(2 - 2t). Each hash table quantises several random Gaussian projections into equal-width
intervals, and vectors that match on all of them share a bucket. Vectors that share a bucket in
any table are candidates, which are then verified by exact cosine similarity.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.llm import collisions, meetings
from txmetrics.llm.arrays import splitmix64, concat_ranges, lengths_to_offsets
from txmetrics.llm.frames import (
    deduplicate_by_id,
    get_shuffle_partitions,
    mark_exact_duplicates,
)
from txmetrics.llm.meetings import iter_comparison_groups
from txmetrics.operators.lookup import join_lookup

# A bucket width of four times the search radius separates near and far pairs almost optimally.
BUCKET_WIDTH_IN_RADII = 4
# An extra table costs a few bytes per vector, whereas a false positive shuffles a whole vector.
TABLES_PER_FALSE_POSITIVE = 64
MAX_ROWS_PER_BATCH = 1000
MAX_CELLS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class LshParams:
    """Parameters for `count` hash tables, each with `projections` quantised to a given `width`."""

    count: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def planned(cls, n_vectors: int, threshold: float, recall: float, seed: int = 0):
        """Choose enough projections to make false positives rare and enough tables for `recall`."""
        radius = math.sqrt(max(2 - 2 * threshold, 1e-6))
        width = BUCKET_WIDTH_IN_RADII * radius
        random_collision_prob = _collision_probability(width / math.sqrt(2))
        inverse_fp_rate = TABLES_PER_FALSE_POSITIVE * max(n_vectors, 1)
        projections = math.ceil(
            math.log(inverse_fp_rate) / -math.log(random_collision_prob)
        )
        recall_per_table = _collision_probability(BUCKET_WIDTH_IN_RADII) ** projections
        count = math.ceil(math.log1p(-recall) / math.log1p(-recall_per_table))
        return cls(count, projections, width, seed)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket key per row and table. Each dimensionality has its own tables."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        total_projections = self.count * self.projections
        directions = (
            rng.standard_normal((unit_vectors.shape[1], total_projections)) / self.width
        )
        shifts = rng.random(total_projections)
        multipliers = rng.integers(1 << 63, size=(self.count, self.projections)) | 1
        sums = []
        for chunk in np.array_split(
            unit_vectors,
            len(unit_vectors) * total_projections // MAX_CELLS_PER_BATCH + 1,
        ):
            cells = np.floor(chunk @ directions + shifts).astype(np.int64)
            sums.append(
                np.einsum(
                    "rtp,tp->rt", cells.reshape(-1, *multipliers.shape), multipliers
                )
            )
        return splitmix64(
            (np.concatenate(sums) + np.arange(self.count)).view(np.uint64)
        ).view(np.int64)


class _VectorBlock(NamedTuple):
    ids: np.ndarray
    circles: np.ndarray
    copies: np.ndarray
    units: np.ndarray


def link_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    seed: int = 0,
    block_rows: int = meetings.BLOCK_WEIGHT,
) -> DataFrame:
    """Group (vec_id, embedding) rows into components linked by cosine similarity >= `threshold`.

    Returns vec_id, n_links (the number of directly linked vectors), component_id (the smallest id
    in the connected component) and kept (whether vec_id equals component_id). Pairs below the
    threshold are never linked. A pair exactly at the threshold is found with probability `recall`,
    and more similar pairs with higher probability.

    Vectors that are null, empty, zero or contain a null or non-finite value are never linked, nor
    are vectors of different dimensions. Rows are deduplicated by id. A row with a null id has no
    links or component and is kept. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    df = embeddings.select(F.col("vec_id").cast("bigint").alias("id"), "embedding")
    df = deduplicate_by_id(df, "id", "embedding")
    is_valid = F.col("id").isNotNull() & _is_finite_nonzero(F.col("embedding"))
    fingerprint = {f"hash{i}": F.xxhash64(F.lit(i), "embedding") for i in (0, 1)}
    valid_rows = mark_exact_duplicates(
        df.filter(is_valid).withColumns(fingerprint), list(fingerprint)
    )
    valid_rows = scratch.store(valid_rows.drop(*fingerprint), "vectors")
    vectors = valid_rows.filter(F.col("id") == F.col("original")).select(
        "id", "copies", "embedding"
    )

    shared_buckets = _find_candidate_buckets(vectors, threshold, recall, seed)
    clusters = (
        None
        if meetings.find_largest_hot_buckets(shared_buckets).isEmpty()
        else _cluster_around_leaders(shared_buckets, vectors, threshold)
    )
    assignments = meetings.assign_exhaustive_groups(
        shared_buckets, clusters, block_rows
    )
    links = meetings.run_comparisons(
        assignments,
        vectors,
        partial(_compare_vectors, threshold),
        "a bigint, b bigint, n_links bigint",
    )
    if clusters is not None:
        links = links.union(clusters.select("id", "circle", "n_links"))

    components = (
        links.groupBy(F.col("a").alias("id"))
        .agg(F.sum("n_links").alias("n_links"))
        .join(meetings.find_connected_clusters(links), "id")
        .select(F.col("id").alias("original"), "n_links", "circle")
    )
    labelled = join_lookup(
        valid_rows.drop("embedding"), components, ["original"], "left"
    ).select(
        F.col("id").alias("vec_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("circle", "original").alias("component_id"),
    )
    result = labelled.union(df.filter(~is_valid).select("id", F.lit(0), "id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _find_candidate_buckets(
    vectors: DataFrame, threshold: float, recall: float, seed: int
) -> DataFrame:
    n_vectors = vectors.count()
    tables = LshParams.planned(n_vectors, threshold, recall, seed)
    n_shards = collisions.compute_num_shards(
        n_vectors * tables.count, get_shuffle_partitions(vectors)
    )
    packed_keys = vectors.mapInArrow(
        partial(_hash_vectors, tables, n_shards), collisions.PACKET_SCHEMA
    )
    members = scratch.store(collisions.find_collisions(packed_keys), "collisions")
    return meetings.find_shared_buckets(members.withColumn("weight", F.lit(1)))


def _collision_probability(width_over_distance: float) -> float:
    """Return the probability that one projection maps two points to the same interval."""
    ratio = width_over_distance
    boundary_term = math.sqrt(2 / math.pi) / ratio * -math.expm1(-(ratio**2) / 2)
    return math.erf(ratio / math.sqrt(2)) - boundary_term


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector is non-zero and contains only finite, non-null values.

    Spark sorts NaN above infinity, so the minimum and maximum reveal any non-finite value.
    """
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return F.coalesce((max_abs > 0) & (max_abs < math.inf) & has_no_nulls, F.lit(False))


def _cluster_around_leaders(
    shared_buckets: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Cluster the vectors within half the threshold angle of their hot bucket's leader.

    By the triangle inequality, every pair in a cluster meets the threshold, so these links are
    counted without pairwise comparison.
    """

    def dot(left: str, right: str) -> Column:
        products = F.zip_with(
            left, right, lambda x, y: x.cast("double") * y.cast("double")
        )
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    members = meetings.find_largest_hot_buckets(shared_buckets).select("id", "leader")
    centres = vectors.select(
        F.col("id").alias("leader"), F.col("embedding").alias("centre")
    )
    centres = centres.join(members.select("leader").distinct(), "leader", "left_semi")
    norm_product = F.sqrt(dot("embedding", "embedding")) * F.sqrt(
        dot("centre", "centre")
    )
    cosine = F.try_divide(dot("embedding", "centre"), norm_product)
    cluster_members = scratch.checkpoint(
        join_lookup(vectors.join(members, "id"), centres, ["leader"])
        .filter(F.nanvl(cosine, F.lit(0.0)) > math.sqrt((1 + threshold) / 2) + 1e-9)
        .select("id", "copies", "leader")
    )
    clusters = cluster_members.groupBy("leader").agg(
        F.min("id").alias("circle"),
        F.count("*").alias("circle_size"),
        F.sum("copies").alias("all"),
    )
    return join_lookup(cluster_members, clusters, ["leader"]).select(
        "id", "circle", "circle_size", (F.col("all") - F.col("copies")).alias("n_links")
    )


def _normalise_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised vectors as a flat float64 array, along with their dimensions."""
    dims = vectors.value_lengths().to_numpy().astype(np.int64)
    values = vectors.flatten().to_numpy().astype(np.float64)
    values /= np.repeat(
        np.maximum.reduceat(np.abs(values), lengths_to_offsets(dims)), dims
    )
    values /= np.repeat(
        np.sqrt(np.add.reduceat(values**2, lengths_to_offsets(dims))), dims
    )
    return values, dims


def _slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int = MAX_ROWS_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def _hash_vectors(
    tables: LshParams, lanes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(
        batches, math.ceil(collisions.MAX_KEYS_PER_SHARD / tables.count)
    ):
        values, dims = _normalise_vectors(batch["embedding"])
        for dim in np.unique(dims):
            mask = dims == dim
            unit_vectors = values[
                concat_ranges(lengths_to_offsets(dims)[mask], dims[mask])
            ].reshape(-1, dim)
            ids = batch["id"].to_numpy()[mask]
            yield collisions.pack_bucket_keys(
                ids, tables.buckets(unit_vectors), lanes, family=dim
            )


def _make_block_reader(batch: pa.RecordBatch) -> Callable[[slice], _VectorBlock]:
    values, dims = _normalise_vectors(batch["embedding"])
    offsets = np.append(lengths_to_offsets(dims), len(values))
    ids, cluster_ids, copies = (
        batch[name].to_numpy() for name in ("id", "circle", "copies")
    )

    def read_block(rows: slice) -> _VectorBlock:
        unit_vectors = values[offsets[rows.start] : offsets[rows.stop]].reshape(
            -1, dims[rows.start]
        )
        return _VectorBlock(ids[rows], cluster_ids[rows], copies[rows], unit_vectors)

    return read_block


def _compare_vectors(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of edges (a, b, n_links), where n_links adds to the direct link count of a.

    Links are counted within the task, and only enough edges to span each component are emitted.
    """

    def to_record_batch(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
        return pa.record_batch(list(columns), ["a", "b", "n_links"])

    edges = []
    for build, probe_blocks in iter_comparison_groups(
        _slice_batches(batches), _make_block_reader
    ):
        component_ids, link_counts = build.ids.copy(), np.zeros(
            len(build.ids), dtype=np.int64
        )
        for block in chain([build], probe_blocks):
            matches = block.units @ build.units.T >= threshold
            matches &= block.circles[:, None] != build.circles
            if block is build:
                matches &= build.ids[:, None] > build.ids
            for row in np.flatnonzero(matches.any(axis=1)):
                root, *other_roots = np.unique(component_ids[matches[row]])
                edges.append((block.ids[row], root, build.copies[matches[row]].sum()))
                link_counts[matches[row]] += block.copies[row]
                for other_root in other_roots:
                    edges.append((block.ids[row], other_root, 0))
                    component_ids[component_ids == other_root] = root
            if len(edges) >= MAX_ROWS_PER_BATCH:
                yield to_record_batch(edges)
                edges = []
        edges += [
            (build.ids[i], build.ids[i], link_counts[i])
            for i in np.flatnonzero(link_counts)
        ]
    yield to_record_batch(edges)
