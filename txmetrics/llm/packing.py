"""Pack token pieces into fixed-size sequences using best-fit decreasing bin packing.

Pieces of equal length are interchangeable, so packing is planned on a length histogram (Krell et
al., "Efficient sequence packing without cross-contamination", 2021). The sizes of the histogram and
the plan are bounded by the sequence length, regardless of corpus size. Each piece is then assigned
to a planned slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.llm.frames import (
    restore_input_columns,
    pack_input_columns,
    with_exclusive_prefix_sum,
)
from txmetrics.operators.lookup import prepare_lookup


class SlotAllocation(NamedTuple):
    """Slots for pieces of a given `length` with ranks in [`first_rank`, `end_rank`).

    The pieces fill consecutive sequences, `per_sequence` in each, contiguously from `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """A run of consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Apply best-fit decreasing to a length histogram, allocating a run of sequences at a time."""
    slots, open_runs, n_sequences = [], [], 0
    for length, total in sorted(histogram.items(), reverse=True):
        allocated = 0
        while allocated < total:
            remaining = total - allocated
            best_fit_index = bisect_left(open_runs, (length,))
            if best_fit_index < len(open_runs):
                free_space, first_sequence, run_size = open_runs.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = n_sequences
                run_size = max(remaining // (capacity // length), 1)
                n_sequences += run_size
            # The best-fit sequence remains the best fit as long as another piece fits in it.
            per_sequence = min(free_space // length, remaining)
            n_used = min(run_size, remaining // per_sequence)
            slots.append(
                SlotAllocation(
                    length,
                    allocated,
                    allocated + n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            allocated += n_used * per_sequence
            used_run = _SequenceRun(
                free_space - per_sequence * length, first_sequence, n_used
            )
            unused_run = _SequenceRun(
                free_space, first_sequence + n_used, run_size - n_used
            )
            for run in used_run, unused_run:
                if run.room and run.count:
                    insort(open_runs, run)
    return slots


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` to every row of `pieces` (doc_id, piece, length, ...).

    Sequences are numbered from 0, and their pieces are contiguous from offset 0. Pieces of equal
    length are ranked by a hash of doc_id and piece, so results are reproducible. Duplicate rows
    and rows with null ids each get a slot. Existing `sequence_id` and `offset` columns are
    overwritten, and other columns pass through. Both new columns are null for a piece whose
    length is null or outside [1, `capacity`].
    """
    length = F.col("length")
    indexed_pieces = scratch.store(
        pack_input_columns(
            pieces,
            length.cast("bigint").alias("length"),
            F.xxhash64("doc_id", "piece").alias("luck"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "pieces",
    )
    valid_pieces = indexed_pieces.select("row", "length", "luck").filter(
        length.between(1, capacity)
    )
    histogram = dict(valid_pieces.groupBy("length").count().collect())
    slot_array = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotAllocation._fields)
    )
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(slot_array.T), list(SlotAllocation._fields))
    )

    rank = F.col("rank")
    slot_index = rank - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    assignments = (
        with_exclusive_prefix_sum(
            valid_pieces, "length", ["luck", "row"], F.lit(1), "rank"
        )
        .join(F.broadcast(slots), "length")
        .filter((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
        .select(
            "row",
            (F.col("first_sequence") + F.floor(slot_index / per_sequence)).alias(
                "sequence_id"
            ),
            (F.col("first_offset") + slot_index % per_sequence * length).alias(
                "offset"
            ),
        )
    )
    packed = indexed_pieces.join(prepare_lookup(assignments), "row", "left")
    return restore_input_columns(
        packed, {name: F.col(name) for name in ("sequence_id", "offset")}
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_and_split` output into `ids`, `doc_ids` and `offsets` per sequence."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = (
        packed.dropna(subset="sequence_id").groupBy("sequence_id").agg(sorted_pieces)
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
