"""Sum NumPy arrays across a DataFrame: the distributed aggregation step of every model fit.

Each task keeps one partial sum per key, and a shuffle by key merges them. The amount of data
collected to the driver therefore depends on the model size, not on the number of rows or tasks.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

KeyedArrays = Iterable[tuple[int, np.ndarray]]

# Totals are serialized as binary, which Spark copies in bulk rather than element by element.
_TOTALS_SCHEMA = "key long, total binary"


def sum_by_key(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], KeyedArrays],
    finalize_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> dict[int, np.ndarray]:
    """Apply ``batch_fn`` to each batch and return the flattened sum of its arrays for each key.

    ``finalize_fn`` runs on each final sum on the executors, to reduce its size before collection.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _serialize_totals(
            sum_keyed_arrays(pair for batch in batches for pair in batch_fn(batch))
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = sum_keyed_arrays(
            pair for batch in batches for pair in _deserialize_totals(batch)
        )
        yield _serialize_totals(
            {key: finalize_fn(total) for key, total in totals.items()}
        )

    sums = (
        df.mapInArrow(compute_partial_sums, _TOTALS_SCHEMA)
        .repartition("key")
        .mapInArrow(merge_partial_sums, _TOTALS_SCHEMA)
    )
    return {key: np.frombuffer(total) for key, total in sums.collect()}


def sum_over_rows(
    df: DataFrame,
    values: Column,
    batch_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Compute a matrix that is a sum over rows, such as a Gram matrix.

    ``batch_fn`` receives each batch as a matrix with one row per array in ``values``, and must
    return a matrix of the given ``shape``.
    """
    arrays = df.select(values.cast("array<double>").alias("values"))
    matrix_rows = sum_by_key(
        arrays, lambda batch: enumerate(batch_fn(as_matrix(batch["values"])))
    )
    return np.array([matrix_rows.get(i, np.zeros(shape[1])) for i in range(shape[0])])


def as_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays without nulls to a matrix with one row per array."""
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def sum_keyed_arrays(pairs: KeyedArrays) -> dict[int, np.ndarray]:
    """Sum the arrays for each key, in input order."""
    totals: dict[int, np.ndarray] = {}
    for key, values in pairs:
        totals[key] = totals[key] + values if key in totals else values
    return totals


def _serialize_totals(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
    serialized = [np.asarray(total, np.float64).tobytes() for total in totals.values()]
    return pa.record_batch(
        {
            "key": pa.array(list(totals), pa.int64()),
            "total": pa.array(serialized, pa.binary()),
        }
    )


def _deserialize_totals(batch: pa.RecordBatch) -> KeyedArrays:
    totals = (np.frombuffer(total.as_buffer()) for total in batch["total"])
    return zip(batch["key"].to_pylist(), totals)
