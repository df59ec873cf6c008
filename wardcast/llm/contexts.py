"""Compute exact neighbour co-occurrence counts for every unit as a distributed table.

Counts are keyed by the neighbour's shard (a range of units), so each row needs the class
assignments of only one shard. After aggregation by class, they are shuffled to the block of the
unit they describe. Shards and blocks are bounded in size; their number grows with the vocabulary.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.packing import (
    PACKED_SCHEMA,
    to_record_batches,
    partition_by_key,
    pack,
    read_groups,
    run_starts,
    iter_runs,
)
from wardcast.llm.vocabulary import Vocabulary, read_tokens, tokenize
from wardcast.sources.workspace import coalesce_partitions, temporary

SIDES = 4
AFTER, BEFORE, ITSELF, DOUBLED = range(SIDES)
"""Each unit is also stored as its own neighbour, to provide its class and self-transition count."""

_BLOCK_UNITS = 1 << 13
_MIN_BLOCKS = 64
_TOKENS_PER_PARTIAL_COUNT = 1 << 20
_TOKENS_PER_GROUP = 1 << 20
_PARTS_PER_MERGE = 256
_SLOTS_PER_ROW = 1 << 15


@dataclass(frozen=True)
class BlockLayout:
    """Round-robin mapping of units to ``blocks``. Slots are (unit, side) pairs in block order."""

    unit_count: int
    shard_units: int

    @property
    def shards(self) -> int:
        return -(-self.unit_count // self.shard_units)

    @property
    def blocks(self) -> int:
        return max(_MIN_BLOCKS, _num_partitions(self.unit_count, _BLOCK_UNITS))

    @property
    def block_units(self) -> int:
        return -(-self.unit_count // self.blocks)

    def first_slots(self, units: np.ndarray) -> np.ndarray:
        offsets, blocks = np.divmod(units, self.blocks)
        return (blocks * self.block_units + offsets) * SIDES

    def units_of_slots(self, slots: np.ndarray) -> np.ndarray:
        blocks, offsets = np.divmod(slots // SIDES, self.block_units)
        return blocks + offsets * self.blocks

    def units_of_block(self, block: int) -> np.ndarray:
        return block + np.arange(self.block_units) * self.blocks

    def units_of_shard(self, shard: int) -> np.ndarray:
        start = shard * self.shard_units
        return np.arange(start, min(start + self.shard_units, self.unit_count))


@contextmanager
def count_contexts(
    docs: DataFrame, vocabulary: Vocabulary, layout: BlockLayout
) -> Iterator[DataFrame]:
    """Count every unit's neighbours across all texts, with the neighbour's shard as the ``key``.

    Each row packs delta-encoded slots, the number of distinct neighbours per slot, their offsets in
    the shard, and their counts. The DataFrame is only valid inside the ``with`` block.
    """
    num_groups = _num_partitions_by_shard(vocabulary, layout)
    group_offsets = np.cumsum(num_groups) - num_groups
    lexicon_size = len(vocabulary.lexicon.value)
    first_suffix_unit = vocabulary.first_ending

    def count_neighbours(units: np.ndarray) -> Iterator[tuple[int, bytes]]:
        shards, offsets = np.divmod(units, layout.shard_units)
        slots = layout.first_slots(units)
        next_units = np.roll(units, -1)
        sides = {AFTER: (1, ...), BEFORE: (-1, ...), ITSELF: (0, ...)}
        sides[DOUBLED] = 0, units == next_units
        groups, keys = [], []
        for side, (shift, mask) in sides.items():
            group = group_offsets[shards] + (
                np.roll(units, shift) & (num_groups[shards] - 1)
            )
            groups.append(group[mask].astype(np.min_scalar_type(num_groups.sum())))
            keys.append(
                ((np.roll(slots, shift) + side) * layout.shard_units + offsets)[mask]
            )
        groups = np.concatenate(groups)
        keys = np.concatenate(keys)
        order = np.argsort(groups, kind="stable")
        for group, run in iter_runs(groups[order]):
            unique_keys, counts = np.unique(keys[order[run]], return_counts=True)
            yield group, pack(np.diff(unique_keys, prepend=0), counts)

    def count_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, bytes]]:
        buffer = []
        suffix_units = np.arange(first_suffix_unit, layout.unit_count)
        for tokens in read_tokens(batches):
            if (
                buffer
                and sum(map(len, buffer)) + len(tokens.codes)
                > _TOKENS_PER_PARTIAL_COUNT
            ):
                yield from count_neighbours(np.concatenate(buffer))
                buffer = []
            buffer.append(tokens.look_up("unit", np.arange(lexicon_size), suffix_units))
        if buffer:
            yield from count_neighbours(np.concatenate(buffer))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        for group, partial_counts in read_groups(batches):
            shard = np.searchsorted(group_offsets, group, "right") - 1
            keys, counts = _merge_partial_counts(partial_counts)
            slots, offsets = np.divmod(keys, layout.shard_units)
            starts = np.r_[run_starts(slots), len(slots)]
            for chunk_start in range(0, len(starts) - 1, _SLOTS_PER_ROW):
                bounds = starts[chunk_start : chunk_start + _SLOTS_PER_ROW + 1]
                deltas = np.diff(slots[bounds[:-1]], prepend=0)
                chunk = slice(bounds[0], bounds[-1])
                yield shard, pack(
                    deltas, np.diff(bounds), offsets[chunk], counts[chunk]
                )

    rare = vocabulary.words.filter(F.col("unit") >= lexicon_size).select(
        "token", "unit"
    )
    with ExitStack() as stack:
        with tokenize(docs.select("text"), vocabulary, rare) as tokens:
            partial = tokens.mapInArrow(
                lambda batches: to_record_batches(count_partition(batches)),
                PACKED_SCHEMA,
            )
            merged = partition_by_key(partial).mapInArrow(
                lambda batches: to_record_batches(merge_counts(batches)), PACKED_SCHEMA
            )
            contexts = stack.enter_context(temporary(merged, "contexts"))
        yield contexts


def _num_partitions_by_shard(vocabulary: Vocabulary, layout: BlockLayout) -> np.ndarray:
    """Return the number of groups per shard; each group's contexts are aggregated separately."""
    shard = F.expr(f"unit div {layout.shard_units}")
    shard_totals = coalesce_partitions(
        vocabulary.words.groupBy(shard).agg(F.sum("n"))
    ).toArrow()
    token_counts = np.bincount(
        shard_totals[0].to_numpy(), shard_totals[1].to_numpy(), layout.shards
    )
    suffix_token_count = vocabulary.scarce.agg(F.zeroifnull(F.sum("n"))).first()[0]
    token_counts[vocabulary.first_ending // layout.shard_units :] += suffix_token_count
    return np.array(
        [_num_partitions(int(count), _TOKENS_PER_GROUP) for count in token_counts]
    )


def _num_partitions(total: int, target_size: int) -> int:
    """Return a power-of-two partition count large enough for ``target_size`` items per partition.

    Powers of two divide each other, so each group overlaps few blocks.
    """
    return 1 << (total // target_size).bit_length()


def _merge_partial_counts(
    partials: Iterator[list[np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys = counts = np.zeros(0, np.int64)
    while batch := list(islice(partials, _PARTS_PER_MERGE)):
        keys = np.concatenate([keys, *[np.cumsum(deltas) for deltas, _ in batch]])
        counts = np.concatenate([counts, *[n for _, n in batch]])
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys[order])
        keys = keys[order[starts]]
        counts = np.add.reduceat(counts[order], starts)
    return keys, counts
