"""Cluster words into classes to maximize the training likelihood of a class bigram model.

The exchange algorithm (Kneser and Ney, 1993) moves each word to the class that increases the
likelihood most. As in Uszkoreit and Brants (2008), a subset of the words is evaluated in parallel,
each in the task that aggregates its contexts, and class counts are recomputed between rounds.

The assignment is a table with one row of classes per shard. Only the class counts are collected to
the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.contexts import AFTER, ITSELF, SIDES, BlockLayout
from wardcast.llm.packing import (
    PACKED_SCHEMA,
    to_record_batches,
    partition_by_key,
    pack,
    read_groups,
    run_starts,
    iter_runs,
    unpack,
)
from wardcast.sources.workspace import coalesce_partitions, materialize, temporary

# Moving all words at once makes the assignment oscillate, so only a third move per round.
_ROUNDS_PER_SWEEP = 3
# Tens of megabytes at one byte per class id. Larger assignments use a shuffle join.
_MAX_BROADCAST_UNITS = 1 << 25
_UNITS_PER_STEP = 256
# Sentinel key that distinguishes a task's partial class bigram counts from the block rows.
_BIGRAMS_KEY = -1


def cluster_units(
    contexts: DataFrame, layout: BlockLayout, class_count: int, sweeps: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the ``class`` of each ``unit`` in ``count_contexts``, and the class bigram counts.

    Class 0 is reserved for unit 0, the end-of-text marker. The result is the best assignment from
    any round. It depends only on the counts, not on their partitioning.
    """
    exchange = _ExchangeStep(layout, class_count)
    round_count = sweeps * _ROUNDS_PER_SWEEP
    assignment = exchange.assign(contexts.limit(0))
    best = None
    for round_idx in range(round_count + 1):
        with temporary(
            exchange.profiles(contexts, assignment, round_idx), "profiles"
        ) as profiles:
            bigrams = exchange.class_bigrams(profiles)
            if best is None or log_likelihood(bigrams) > log_likelihood(best[1]):
                best = assignment, bigrams
            if round_idx < round_count:
                assignment = exchange.assign(exchange.choices(profiles, bigrams))
    return exchange.by_unit(best[0]), best[1]


def log_likelihood(bigrams: np.ndarray) -> float:
    """Compute the class-dependent part of the training log-likelihood."""
    marginals = np.r_[bigrams.sum(axis=0), bigrams.sum(axis=1)]
    return _n_log_n(bigrams).sum() - _n_log_n(marginals).sum()


def exchange_gains(
    bigrams: np.ndarray,
    current_class: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Compute the change in ``log_likelihood`` from moving a unit to each class.

    ``after`` and ``before`` count the unit's neighbours by class, and ``self_counts`` is how often
    it follows itself. With one row per unit for several units, each is evaluated independently.
    """
    shape = after.shape
    self_counts = np.reshape(self_counts, (-1, 1))
    current_class, (after, before) = np.atleast_1d(current_class), np.atleast_2d(
        after, before
    )
    is_current = np.arange(len(bigrams)) == current_class[:, None]
    unit_totals = after.sum(axis=1, keepdims=True)
    after = after - is_current * self_counts
    before = before - is_current * self_counts
    # Removing a unit changes only the row and column of its current class.
    row = bigrams[current_class] - after - is_current * (before + self_counts)
    column = bigrams.T[current_class] - before - is_current * (after + self_counts)
    diagonal = np.where(is_current, row, bigrams.diagonal())
    gains = (
        _side_gains(bigrams, is_current, after, row, column)
        + _side_gains(bigrams.T, is_current, before, column, row)
        + _n_log_n_delta(diagonal + after, before + self_counts)
        - _n_log_n_delta(diagonal, before)
        - 2
        * _n_log_n_delta(bigrams.sum(axis=1) - is_current * unit_totals, unit_totals)
    )
    return (gains - gains[is_current][:, None]).reshape(shape)


@dataclass(frozen=True)
class _ExchangeStep:
    layout: BlockLayout
    class_count: int

    def assign(self, choices: DataFrame) -> DataFrame:
        """Materialize each shard's classes. Units not in ``choices`` are assigned round-robin."""

        def merge_choices(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, bytes]]:
            for shard, parts in read_groups(batches):
                units = self.layout.units_of_shard(shard)
                classes = np.where(
                    units > 0, 1 + (units - 1) % (self.class_count - 1), 0
                )
                for offsets, chosen_classes in parts:
                    classes[offsets] = chosen_classes
                yield shard, pack(classes)

        empty_payload = pack(np.zeros(0), np.zeros(0))
        shards = choices.sparkSession.range(self.layout.shards, numPartitions=1)
        rows = choices.union(shards.selectExpr("id", f"X'{empty_payload.hex()}'"))
        assignment = partition_by_key(rows).mapInArrow(
            lambda batches: to_record_batches(merge_choices(batches)), PACKED_SCHEMA
        )
        return materialize(assignment, "classes")

    def by_unit(self, assignment: DataFrame) -> DataFrame:
        def explode_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, ((classes,),) in read_groups(batches):
                yield pa.record_batch(
                    {"unit": self.layout.units_of_shard(shard), "class": classes}
                )

        return assignment.mapInArrow(explode_shards, "unit long, class long")

    def profiles(
        self, contexts: DataFrame, assignment: DataFrame, round_idx: int
    ) -> DataFrame:
        """Return one row per block, plus one ``_BIGRAMS_KEY`` row per task.

        A block row packs the offsets and classes of its observed units, which of those can move in
        this round, and the movable units' neighbour counts by side and class.
        """
        width = self.class_count

        def build_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, bytes]]:
            bigrams = np.zeros(width * width)
            for block, side_counts in self._read_blocks(batches):
                offsets, classes = np.nonzero(side_counts[:, ITSELF] > 0)
                flat_indices = classes[:, None] * width + np.arange(width)
                bigrams += np.bincount(
                    flat_indices.ravel(),
                    side_counts[offsets, AFTER].ravel(),
                    len(bigrams),
                )
                movable = np.flatnonzero(
                    _can_move(self.layout.units_of_block(block)[offsets], round_idx)
                )
                counts = side_counts[offsets[movable]].ravel()
                nonzero = np.flatnonzero(counts > 0)
                index_deltas = np.diff(nonzero, prepend=0)
                yield block, pack(
                    offsets, classes, movable, index_deltas, counts[nonzero]
                )
            yield _BIGRAMS_KEY, pack(bigrams)

        partials = self._parts_by_block(contexts, assignment, round_idx)
        return partials.mapInArrow(
            lambda batches: to_record_batches(build_profiles(batches)), PACKED_SCHEMA
        )

    def class_bigrams(self, profiles: DataFrame) -> np.ndarray:
        """Collect the bigram matrix, where entry (i, j) counts class i followed by class j."""
        counts = np.zeros(self.class_count**2)
        for packed in coalesce_partitions(
            profiles.filter(F.col("key") == _BIGRAMS_KEY)
        ).toArrow()["packed"]:
            counts += unpack(packed)[0]
        return counts.reshape(self.class_count, self.class_count)

    def choices(self, profiles: DataFrame, bigrams: np.ndarray) -> DataFrame:
        """Choose each observed unit's class, reassigning movable units if likelihood improves."""
        tolerance = 1e-13 * _n_log_n(bigrams.sum())

        def choose_classes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, bytes]]:
            for block, (
                (offsets, classes, movable, index_deltas, counts),
            ) in read_groups(batches):
                side_counts = np.zeros((len(movable), SIDES, self.class_count))
                side_counts.put(np.cumsum(index_deltas), counts)
                for start in range(0, len(movable), _UNITS_PER_STEP):
                    chunk = slice(start, start + _UNITS_PER_STEP)
                    indices, (after, before, _, self_counts) = movable[
                        chunk
                    ], side_counts[chunk].swapaxes(0, 1)
                    gains = exchange_gains(
                        bigrams, classes[indices], after, before, self_counts.sum(1)
                    )
                    is_better = gains[:, 1:].max(axis=1) > tolerance
                    classes[indices[is_better]] = 1 + gains[is_better, 1:].argmax(
                        axis=1
                    )
                units = self.layout.units_of_block(block)[offsets]
                shards, offsets = np.divmod(units, self.layout.shard_units)
                for shard, run in iter_runs(shards):
                    yield shard, pack(offsets[run], classes[run])

        blocks = coalesce_partitions(profiles.filter(F.col("key") != _BIGRAMS_KEY))
        return blocks.mapInArrow(
            lambda batches: to_record_batches(choose_classes(batches)), PACKED_SCHEMA
        )

    def _parts_by_block(
        self, contexts: DataFrame, assignment: DataFrame, round_idx: int
    ) -> DataFrame:
        """Compute partial neighbour counts by unit, side and class, partitioned by block.

        Units that cannot move in this round keep only the sides needed for the class counts.
        """
        width = self.class_count
        block_slots = self.layout.block_units * SIDES

        def count_neighbours(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                for packed, packed_classes in zip(batch["packed"], batch["classes"]):
                    (slot_deltas, sizes, offsets, counts), (classes,) = unpack(
                        packed
                    ), unpack(packed_classes)
                    slots = np.cumsum(slot_deltas)
                    bounds = np.r_[0, np.cumsum(sizes)]
                    is_needed = _can_move(self.layout.units_of_slots(slots), round_idx)
                    is_needed |= np.isin(slots % SIDES, (AFTER, ITSELF))
                    for block, run in iter_runs(slots // block_slots):
                        span = slice(bounds[run.start], bounds[run.stop])
                        size = len(slots[run])
                        row_starts = np.repeat(np.arange(size) * width, sizes[run])
                        sums = np.bincount(
                            row_starts + classes[offsets[span]],
                            counts[span],
                            size * width,
                        )
                        nonzero = np.flatnonzero(
                            (sums.reshape(size, -1) > 0) & is_needed[run, None]
                        )
                        shifts = (
                            slots[run] - block * block_slots - np.arange(size)
                        ) * width
                        flat_indices = nonzero + shifts[nonzero // width]
                        yield block, pack(
                            np.diff(flat_indices, prepend=0), sums[nonzero]
                        )

        can_broadcast = self.layout.unit_count <= _MAX_BROADCAST_UNITS
        classes = assignment.withColumnRenamed("packed", "classes")
        joined = coalesce_partitions(contexts).join(
            classes.hint("broadcast" if can_broadcast else "merge"), "key"
        )
        return partition_by_key(
            joined.mapInArrow(
                lambda batches: to_record_batches(count_neighbours(batches)),
                PACKED_SCHEMA,
            )
        )

    def _read_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each block with its counts summed by unit, side and class."""
        for block, partials in read_groups(batches):
            totals = np.zeros(
                self.layout.block_units * SIDES * self.class_count, np.int64
            )
            for index_deltas, counts in partials:
                np.add.at(totals, np.cumsum(index_deltas), counts)
            yield block, totals.reshape(-1, SIDES, self.class_count)


def _can_move(units: np.ndarray, round_idx: int) -> np.ndarray:
    """Return a mask of the units that can move in this round. The end-of-text unit never moves."""
    return (((units * 0x9E3779B1 >> 16) - round_idx) % _ROUNDS_PER_SWEEP == 0) & (
        units > 0
    )


def _side_gains(
    bigrams: np.ndarray,
    is_current: np.ndarray,
    added: np.ndarray,
    row: np.ndarray,
    column: np.ndarray,
) -> np.ndarray:
    """Compute the n log n gain in each class's row from each unit's ``added`` counts."""
    units, neighbours = np.nonzero((added > 0) & ~is_current)
    # Most counts are small, so deduplicating (count, class) pairs leaves few logarithms to compute.
    pair_keys = added[units, neighbours].astype(np.int64) * len(bigrams) + neighbours
    pair_keys, inverse = np.unique(pair_keys, return_inverse=True)
    terms = _n_log_n_delta(
        bigrams.T[pair_keys % len(bigrams)], pair_keys[:, None] // len(bigrams)
    )
    gains = _n_log_n_delta(column, added[is_current][:, None])
    starts = run_starts(units)
    gains[units[starts]] += np.add.reduceat(terms[inverse], starts)
    gains[is_current] = _n_log_n_delta(row, added).sum(axis=1)
    return gains


def _n_log_n_delta(counts: np.ndarray, added: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + added) - _n_log_n(counts)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
