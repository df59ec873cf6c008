"""Helpers for processing Arrow text batches in size-bounded chunks within Spark tasks."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

# This slice size keeps intermediate arrays within a few megabytes.
SLICE_BYTES = 1 << 20

Model = TypeVar("Model")


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a size-bounded model along with its class, which Spark would pickle by name."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices, each at most ``slice_bytes`` excluding its last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // slice_bytes, prepend=-1)
    )
    yield from (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )
    # Workers are reused and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns from ``func``, typed by ``output_ddl`` (e.g. "n long")."""
    schema = StructType(
        [*df.drop("text").schema, *StructType.fromDDL(output_ddl)]
    ).toNullable()

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], slice_bytes):
                passthrough = batch[row_slice].drop_columns("text").columns
                yield pa.record_batch(
                    [*passthrough, *func(batch["text"][row_slice])], schema.names
                )

    return df.mapInArrow(process_batches, schema)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning the flattened words and the word count per text."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), pc.list_value_length(words).fill_null(0).to_numpy().astype(
        np.int64
    )


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    """Return a 64-bit hash per word, hashing each distinct word only once."""
    distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    return hashes[words.indices.to_numpy()]


def last_bytes(words: pa.Array, num_bytes: int) -> np.ndarray:
    """Return each word's trailing bytes in reverse order, one row per position, zero-padded."""
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        words.offset : words.offset + len(words) + 1
    ]
    indices = bounds[1:] - np.arange(1, num_bytes + 1, dtype=np.int32)[:, None]
    padded = np.append(np.frombuffer(data or b"", np.uint8), np.uint8(0))
    return padded[np.where(indices >= bounds[:-1], indices, -1)]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )
