"""Group records into five-second arrival-time slots, independent of micro-batch boundaries.

Each micro-batch is first written to a journal. Its rows are then combined with earlier rows from
the same slots, and the metrics for those slots are republished. No watermark is used, so late
records are never dropped, and files or partitions may arrive in any order.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.functions import times
from txmetrics.operators.lookup import join_lookup
from txmetrics.sinks.folders import OutputFolder
from txmetrics.streaming.runner import BATCH_INTERVAL


class _JournalEntry(NamedTuple):
    """Micro-batch metadata encoded in a partition label. Slots are in epoch seconds."""

    number: int
    rows: int
    first_slot: int
    last_slot: int

    @property
    def label(self) -> str:
        return "_".join(map(str, self))


class AffectedSlots(NamedTuple):
    """The slots affected by a micro-batch.

    `new` holds the batch's rows, `whole_slots` holds all rows in the affected slots, and
    `most_rows` is an upper bound on the row count of `whole_slots`.
    """

    new: DataFrame
    whole_slots: DataFrame
    most_rows: int


def arrival_slot_start() -> Column:
    """Return the start of a record's five-second arrival slot, in epoch seconds."""
    return F.unix_seconds(
        times.floor_to_window(F.col("arrived_at"), BATCH_INTERVAL)
    ).alias("slot")


class SlotJournal:
    """A journal of all micro-batches, persisted to shared storage rather than executor memory.

    Each partition's label records its slot range, so reads can prune non-overlapping partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._parts = OutputFolder(spark, path, "entry")
        entries = (
            _JournalEntry(*map(int, label.split("_"))) for label in self._parts.labels()
        )
        self._entries = {entry.number: entry for entry in entries}

    def add(self, batch_df: DataFrame, batch_id: int) -> AffectedSlots:
        """Append a micro-batch to the journal and return the affected slots.

        `batch_df` must have a `slot` column. Idempotent: a replayed batch gives the same result.
        """
        if batch_id not in self._entries:
            self._entries[batch_id] = self._store(batch_df, batch_id)
        entry = self._entries[batch_id]
        new_df = self._parts.read(entry.label)
        overlapping = [
            other
            for other in self._entries.values()
            if other.number < batch_id
            and max(other.first_slot, entry.first_slot)
            <= min(other.last_slot, entry.last_slot)
        ]
        if not overlapping:
            return AffectedSlots(new_df, new_df, entry.rows)

        prior_df = self._parts.read(*(other.label for other in overlapping))
        prior_df = prior_df.filter(
            F.col("slot").between(entry.first_slot, entry.last_slot)
        )
        # An in-order stream needs no semi join: only the first slot can have earlier rows.
        if any(other.last_slot > entry.first_slot for other in overlapping):
            prior_df = join_lookup(
                prior_df, new_df.select("slot").distinct(), ["slot"], "left_semi"
            )
        max_rows = entry.rows + sum(other.rows for other in overlapping)
        return AffectedSlots(
            new_df, new_df.union(scratch.checkpoint(prior_df)), max_rows
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> _JournalEntry:
        staging_path = self._parts.stage(batch_df)
        staged_df = batch_df.sparkSession.read.schema(batch_df.schema).parquet(
            staging_path
        )
        count, first, last = staged_df.agg(
            F.count("*"), F.min("slot"), F.max("slot")
        ).first()
        entry = (
            _JournalEntry(batch_id, count, first, last)
            if count
            else _JournalEntry(batch_id, 0, 0, -1)
        )
        self._parts.commit(staging_path, entry.label)
        return entry
