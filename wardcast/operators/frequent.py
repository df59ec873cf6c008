"""Find frequent values (heavy hitters), filtering out most rare values before the shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.encoding import name_at

# With this many buckets per possible frequent value, at most 1% of rare values pass the filter.
_BUCKETS_PER_FREQUENT_VALUE = 100


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return non-null values found in at least ``min_share`` of rows, as strings with exact counts.

    The first pass counts rows per hash bucket. A value can be frequent only if its bucket is, and a
    column has at most ``1 / min_share`` frequent buckets. These are broadcast, and the second pass
    counts only the values that hash to them.
    """
    if not 1e-5 <= min_share <= 1:
        raise ValueError(f"min_share must be between 0.00001 and 1, not {min_share}")
    string_values = F.array(*[F.col(column).cast("string") for column in columns])
    bucket = F.pmod(F.hash("value"), math.ceil(_BUCKETS_PER_FREQUENT_VALUE / min_share))
    unpivoted = df.select(
        F.posexplode(string_values).alias("position", "value")
    ).withColumn("bucket", bucket)

    share = F.col("count") / F.col("all_rows")
    buckets = unpivoted.groupBy("position", "bucket").count()
    buckets = buckets.withColumn(
        "all_rows", F.sum("count").over(Window.partitionBy("position"))
    )
    frequent_buckets = F.broadcast(buckets.filter(share >= min_share).drop("count"))
    candidates = unpivoted.filter(F.col("value").isNotNull()).join(
        frequent_buckets, ["position", "bucket"]
    )
    counts = candidates.groupBy("position", "value", "all_rows").count()
    return counts.filter(share >= min_share).select(
        name_at(columns, F.col("position")).alias("column_name"),
        "value",
        F.col("count").alias("row_count"),
        share.alias("share"),
    )
