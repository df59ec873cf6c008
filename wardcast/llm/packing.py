"""Serialize count arrays to compressed bytes, which Spark copies in bulk instead of per element."""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from wardcast.sources.workspace import coalesce_partitions

PACKED_SCHEMA = "key long, packed binary"

_BATCH_BYTES = 1 << 20

PACKED_CONF = {
    # Spark's default batch and row group sizes assume small rows. With packed rows they would hold
    # a task's entire input, which the reader, the writer and the Python worker each copy.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * _BATCH_BYTES),
    "parquet.block.size": str(4 * _BATCH_BYTES),
    "parquet.page.size.row.check.min": "4",
    "parquet.page.size.row.check.max": "64",
    # Every step materializes its result, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
"""Session config that bounds memory and disk usage for jobs over packed rows."""


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize and compress non-negative integer arrays, each downcast to its smallest dtype."""
    downcast = [a.astype(np.min_scalar_type(int(a.max(initial=0)))) for a in arrays]
    header = np.array(
        [len(downcast), *[n for a in downcast for n in (a.itemsize, len(a))]], np.int64
    )
    return zstandard.compress(b"".join(a.tobytes() for a in (header, *downcast)), 1)


def unpack(packed: pa.Scalar) -> list[np.ndarray]:
    """Deserialize the output of ``pack`` into int64 arrays."""
    data = zstandard.decompress(packed.as_buffer())
    count = int(np.frombuffer(data, np.int64, 1)[0])
    arrays, offset = [], 8 + 16 * count
    for itemsize, length in (
        np.frombuffer(data, np.int64, 2 * count, 8).reshape(-1, 2).tolist()
    ):
        arrays.append(
            np.frombuffer(data, f"u{itemsize}", length, offset).astype(np.int64)
        )
        offset += itemsize * length
    return arrays


def to_record_batches(rows: Iterator[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
    """Buffer ``(key, bytes)`` pairs into record batches that match ``PACKED_SCHEMA``."""
    buffer, buffered_bytes = [], 0
    for key, packed in rows:
        buffer.append({"key": int(key), "packed": packed})
        buffered_bytes += len(packed)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def partition_by_key(df: DataFrame) -> DataFrame:
    """Repartition and sort ``PACKED_SCHEMA`` rows by key, as ``read_groups`` requires."""
    return coalesce_partitions(df.repartition("key")).sortWithinPartitions("key")


def read_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[list[np.ndarray]]]]:
    """Yield each key with the arrays of its rows, unpacked lazily one row at a time."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["key"].to_pylist(), batch["packed"])
    )
    for key, group in groupby(rows, key=lambda row: row[0]):
        yield key, (unpack(packed) for _, packed in group)


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(np.r_[len(keys) > 0, keys[1:] != keys[:-1]])


def iter_runs(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(key, slice)`` for each run of equal keys."""
    for start, end in pairwise([*run_starts(keys).tolist(), len(keys)]):
        yield int(keys[start]), slice(start, end)
