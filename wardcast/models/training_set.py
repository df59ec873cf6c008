"""Partition and checkpoint training data so fits are fast, reproducible and survive executor loss."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.sources.workspace import checkpoint

VECTOR_COL = "_vector"

# Below the minimum, task overhead dominates; above the maximum, the blocks that MLlib caches
# grow too large.
_MIN_ROWS_PER_TASK = 2_000
_MAX_ROWS_PER_TASK = 250_000
_COPIES_PER_CHUNK = 1_000
# Partitions only grow beyond the minimum size once this partition count is reached.
_TARGET_PARTITIONS = 64


def to_single_precision(features: Column | str = "features") -> Column:
    """Cast an array of doubles to an array of floats.

    Deviations vary in their low-order bits between runs, depending on summation order.
    Dropping those bits prevents a tree from splitting between two copies of the same value.
    """
    return (F.col(features) if isinstance(features, str) else features).cast(
        "array<float>"
    )


def to_vector(features: Column | str = "features") -> Column:
    """Convert an array to an MLlib vector, rounded to single precision."""
    return array_to_vector(to_single_precision(features)).alias(VECTOR_COL)


def prepare_training_set(examples: DataFrame) -> DataFrame:
    """Convert materialized examples to checkpointed ``label`` and vector columns for MLlib."""
    size = _require_nonempty_count(examples)
    training_df = examples.select("label", to_single_precision())
    partitioned_df = arrange_by_content(training_df, choose_partition_count(size))
    return checkpoint(partitioned_df.select("label", to_vector()))


def training_vectors(examples: DataFrame) -> DataFrame:
    """Select the ``label`` and vector columns without a shuffle or checkpoint.

    Intended for estimators that only sum over rows.
    """
    _require_nonempty_count(examples)
    return examples.select("label", to_vector())


def arrange_by_content(df: DataFrame, num_partitions: int) -> DataFrame:
    """Partition and sort rows by content hash, and derive a pseudorandom 64-bit ``draw`` from it.

    This makes a seeded fit reproducible regardless of input partitioning. Duplicate rows each get
    their own draw and are shuffled in chunks, which spreads them across partitions to avoid skew.
    """
    distinct_df = df.groupBy(df.columns).agg(F.count("*").alias("copies"))
    return (
        distinct_df.selectExpr(
            "*", f"explode(sequence(0, copies - 1, {_COPIES_PER_CHUNK})) AS skip"
        )
        .withColumn("place", F.xxhash64(*df.columns, "skip"))
        .repartition(num_partitions, "place")
        .sortWithinPartitions("place")
        .selectExpr(
            "*",
            f"explode(sequence(1, least(copies - skip, {_COPIES_PER_CHUNK}))) AS copy",
        )
        .select(*df.columns, F.xxhash64("place", "copy").alias("draw"))
    )


def choose_partition_count(
    size: int, min_rows: int = _MIN_ROWS_PER_TASK, max_rows: int = _MAX_ROWS_PER_TASK
) -> int:
    """Choose a partition count for ``size`` rows that will be scanned repeatedly.

    MLlib generates random numbers per partition, so the count must not depend on cluster size.
    """
    return max(1, min(_TARGET_PARTITIONS, math.ceil(size / min_rows)), size // max_rows)


def _require_nonempty_count(examples: DataFrame) -> int:
    if not (size := examples.count()):
        raise ValueError("there are no labelled rows to fit a model on")
    return size
