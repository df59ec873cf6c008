"""Compute pairwise statistics for a fixed set of columns or items.

Rows are never exploded into pairs. Each partition is reduced to a few square matrices by matrix
multiplication and Spark merges them, so shuffle size scales with partition count, not row count.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.aggregates import clamp
from wardcast.functions.encoding import feature_array, name_at

# Correlations below this magnitude are floating-point noise, and are reported as 0.
NEGLIGIBLE_CORRELATION = 1e-9


def compute_pairwise_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over rows where both are non-null.

    ``feature_a`` sorts before ``feature_b``. The correlation is null if either feature is constant
    over those rows.
    """
    names = sorted(features)
    # An all-null row affects no statistic, but ensures every pair has a result for empty input.
    null_row_df = df.sparkSession.range(0, 1, 1, 1).select(
        F.array_repeat(F.lit(None).cast("double"), len(names))
    )
    moments = _compute_partition_moments(
        df.select(feature_array(names).alias("x")).union(null_row_df), len(names)
    )

    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")
    offsets = {
        f"offset_{side}": F.col(f"mean_{side}")
        - F.try_divide(
            F.sum(n * F.col(f"mean_{side}")).over(pair_window),
            F.sum(n).over(pair_window),
        )
        for side in "ab"
    }
    merged = (
        moments.withColumns(offsets)
        .groupBy("a", "b")
        .agg(
            F.sum(n).alias("row_count"),
            F.expr("sum(products + n * offset_a * offset_b) AS products"),
            F.expr("sum(squares_a + n * offset_a * offset_a) AS squares_a"),
            F.expr("sum(squares_b + n * offset_b * offset_b) AS squares_b"),
            F.expr(
                "min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS both_vary"
            ),
        )
    )
    raw_corr = clamp(
        F.expr("try_divide(products, sqrt(abs(squares_a * squares_b)))"), -1.0, 1.0
    )
    corr = F.when(F.abs(raw_corr) < NEGLIGIBLE_CORRELATION, 0.0).otherwise(raw_corr)
    return merged.select(
        name_at(names, F.col("a")).alias("feature_a"),
        name_at(names, F.col("b")).alias("feature_b"),
        "row_count",
        F.when(F.col("both_vary"), corr).alias("correlation"),
    )


def _compute_partition_moments(vectors: DataFrame, num_features: int) -> DataFrame:
    """Compute count, means, centred sums of products and min/max per partition and feature pair.

    Rows with the same null pattern form a dense block. Features tend to be null together, so there
    are few blocks. Each is centred on its own mean and merged using Chan, Golub and LeVeque (1979),
    which is numerically stable even for large values.
    """

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Entry [i, j] describes column i over the rows where column j is also non-null.
        n, mean, sum_squares, sum_products = np.zeros((4, num_features, num_features))
        mins = np.full((num_features, num_features), np.inf)
        maxs = np.full((num_features, num_features), -np.inf)
        for batch in batches:
            x = (
                batch["x"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, num_features)
            )
            null_masks = np.packbits(np.isnan(x), axis=1)
            patterns, pattern_ids = np.unique(
                null_masks.view(f"V{null_masks.shape[1]}"), return_inverse=True
            )
            for pattern_id in range(len(patterns)):
                block = x[pattern_ids.ravel() == pattern_id]
                both_valid = np.outer(~np.isnan(block[0]), ~np.isnan(block[0]))
                block = np.nan_to_num(block)
                centred = block - block.mean(axis=0)
                gram = centred.T @ centred
                delta = block.mean(axis=0)[:, None] - mean
                weight = both_valid * len(block) / (n + len(block))
                sum_products += both_valid * gram + n * weight * delta * delta.T
                sum_squares += (
                    both_valid * np.diag(gram)[:, None] + n * weight * delta**2
                )
                mean += weight * delta
                n += both_valid * len(block)
                np.minimum(mins, block.min(axis=0)[:, None], out=mins, where=both_valid)
                np.maximum(maxs, block.max(axis=0)[:, None], out=maxs, where=both_valid)

        a, b = np.triu_indices(num_features, 1)
        result = {
            "a": a,
            "b": b,
            "n": n[a, b].astype(np.int64),
            "products": sum_products[a, b],
        }
        for name, matrix in {
            "mean": mean,
            "squares": sum_squares,
            "low": mins,
            "high": maxs,
        }.items():
            result |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
        yield pa.record_batch(result)

    return vectors.mapInArrow(
        accumulate_moments,
        "a long, b long, n long, products double, mean_a double, mean_b double, squares_a double, "
        "squares_b double, low_a double, low_b double, high_a double, high_b double",
    )


def compute_cooccurrence(
    baskets: DataFrame,
    bitmask_col: str,
    items: Sequence[str],
    weight_cols: Sequence[str],
) -> DataFrame:
    """For each co-occurring item pair, sum the integer weights of the baskets that contain both.

    Bit ``i`` of ``bitmask_col`` is set if the basket contains ``items[i]``, and ``item_a`` precedes
    ``item_b`` in ``items``. ``lift`` is the ratio of the first weight's sum to its expected value
    if the items were independent.
    """
    if len(items) > 64:
        raise ValueError("a basket's bits can stand for at most 64 items")
    num_items = len(items)
    sum_cols = [*weight_cols, "_with_a", "_with_b", "_with_any"]

    def accumulate_cooccurrence(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(weight_cols), num_items, num_items))
        nonempty_weight = 0
        for batch in batches:
            indicators = (
                (batch[bitmask_col].to_numpy()[:, None] >> np.arange(num_items)) & 1
            ).astype(float)
            for total, weight_col in zip(totals, weight_cols):
                total += indicators.T @ (
                    indicators * batch[weight_col].to_numpy()[:, None]
                )
            nonempty_weight += (
                batch[weight_cols[0]].to_numpy()[indicators.any(axis=1)].sum()
            )
        a, b = np.triu_indices(num_items, 1)
        columns = [
            *totals[:, a, b],
            totals[0, a, a],
            totals[0, b, b],
            np.full(len(a), nonempty_weight),
        ]
        yield pa.record_batch(
            [a, b, *np.array(columns, np.int64)], names=["a", "b", *sum_cols]
        )

    partial_sums = baskets.select(bitmask_col, *weight_cols).mapInArrow(
        accumulate_cooccurrence,
        ", ".join(f"{name} long" for name in ["a", "b", *sum_cols]),
    )
    pairs = partial_sums.groupBy("a", "b").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    pair_weight = F.col(weight_cols[0])
    return pairs.filter(pair_weight > 0).select(
        name_at(items, F.col("a")).alias("item_a"),
        name_at(items, F.col("b")).alias("item_b"),
        *weight_cols,
        (pair_weight / F.col("_with_a") * F.col("_with_any") / F.col("_with_b")).alias(
            "lift"
        ),
    )
