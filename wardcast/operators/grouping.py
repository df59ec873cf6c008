"""Aggregate a large table by high-cardinality keys while keeping partition sizes bounded."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000

# A key is hot if it is sampled this many times, which corresponds to about ROWS_PER_TASK / 2 rows.
_HOT_KEY_MIN_OCCURRENCES = 20


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    aggregate_partitioned: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute ``aggregate(df)``, where ``aggregate`` must process each key independently.

    Spark partially aggregates before a shuffle. When a key's few rows are spread across a large
    table, this only turns each row into a wide aggregation buffer, and a task holds buffers for its
    entire input. These rows are therefore repartitioned by key first, with the partition count
    scaled to the row count. Hot keys and tables of at most ``ROWS_PER_TASK`` rows still use
    map-side aggregation. ``aggregate_partitioned`` is an optional faster equivalent for the
    repartitioned rows, and may assume that each key is in a single partition.

    Triggers an eager count. The sampling used to detect hot keys does not affect the result.
    """
    if df.isStreaming or (row_count := df.count()) <= ROWS_PER_TASK:
        return aggregate(df)
    key_hash = F.xxhash64(*keys)
    sample = df.select(key_hash.alias("key")).sample(
        2 * _HOT_KEY_MIN_OCCURRENCES / ROWS_PER_TASK, 0
    )
    hot_key_counts = (
        sample.groupBy("key").count().filter(F.col("count") >= _HOT_KEY_MIN_OCCURRENCES)
    )
    hot_hashes = [row.key for row in hot_key_counts.collect()]

    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = cores * math.ceil(row_count / (cores * ROWS_PER_TASK))
    result = (aggregate_partitioned or aggregate)(
        df.filter(~key_hash.isin(hot_hashes)).repartition(num_partitions, *keys)
    )
    return (
        result.unionByName(aggregate(df.filter(key_hash.isin(hot_hashes))))
        if hot_hashes
        else result
    )
