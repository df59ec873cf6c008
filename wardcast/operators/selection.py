"""Select the latest row, top N rows or mode per key, reducing each partition before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, comparing ``version_cols`` in order."""
    value_cols = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("_row")
    )
    return latest.select(*keys, "_row.*")


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows for each key, with a 1-based row number in ``rank_col``.

    Spark applies the limit before the shuffle for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def get_mode_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the most frequent non-null value of ``column`` and the total ``row_count`` per key.

    Ties go to the smallest value. Counting by key and value first keeps the work distributed,
    whereas ``mode`` would buffer all values of a hot key in one task.
    """
    counts = df.groupBy(*keys, column).agg(F.count("*").alias("_rows"))
    sort_key = F.when(F.col(column).isNotNull(), F.struct(-F.col("_rows"), column))
    return counts.groupBy(*keys).agg(
        F.min(sort_key)[column].alias(column), F.sum("_rows").alias("row_count")
    )
