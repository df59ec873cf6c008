"""Boosted decision stumps with exact split finding: every feature value is a candidate threshold.

There is no sampling or binning, so training is deterministic and needs no seed.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardcast.functions.encoding import fast_round
from wardcast.functions.literals import literal_array
from wardcast.models.training_set import choose_partition_count
from wardcast.operators.ordering import with_running_totals
from wardcast.sources.workspace import checkpoint, materialize

# Gains within this relative tolerance of the best gain count as ties.
TIE_TOLERANCE = 1e-9
_MAX_SPLIT_CANDIDATES = 256


class Stump(NamedTuple):
    """A single split: predicts ``left_value`` if feature <= threshold, else ``right_value``."""

    feature: str
    threshold: float
    left_rows: int
    left_value: float
    right_value: float
    rmse: float


def boost_stumps(
    examples: DataFrame,
    features: Sequence[str],
    count: int = 20,
    learning_rate: float = 0.5,
    min_leaf_rows: int = 50,
) -> list[Stump]:
    """Fit stumps sequentially to the residuals, starting from the mean label.

    Features are rounded to six decimals. Each stump takes one pass and records the RMSE after it is
    applied. Returns an empty list if no split has at least ``min_leaf_rows`` rows on both sides.
    """
    df = materialize(examples.select("label", "features"), "examples")
    num_rows, mean, mse = df.agg(
        F.count("*"), F.avg("label"), F.var_pop("label")
    ).first()
    if num_rows < 2 * max(min_leaf_rows, 1):
        return []
    df = df.repartition(choose_partition_count(num_rows))
    df = df.withColumn(
        "features", F.transform("features", lambda value: fast_round(value))
    )
    modes = _compute_feature_modes(df)
    df = checkpoint(
        df.select((F.col("label") - mean).alias("residual"), _non_mode_values(modes))
    )
    stumps: list[Stump] = []
    while len(stumps) < count:
        residual = F.col("residual") - _score(stumps, features, modes)
        split = _find_best_split(
            df.withColumn("residual", residual), modes, num_rows, min_leaf_rows
        )
        if split is None:
            break
        left = learning_rate * split.left_sum / split.left_rows
        right = learning_rate * -split.left_sum / (num_rows - split.left_rows)
        mse -= learning_rate * (2 - learning_rate) * split.gain
        feature = features[split.position]
        rmse = math.sqrt(max(mse, 0.0))
        stumps.append(Stump(feature, split.value, split.left_rows, left, right, rmse))
    return stumps


def _compute_feature_modes(df: DataFrame) -> Column:
    """Return an array literal of each feature's most frequent value."""
    values = df.select(F.posexplode("features").alias("position", "value"))
    counts = values.groupBy("position", "value").count()
    modes = counts.groupBy("position").agg(F.max_by("value", "count")).collect()
    return literal_array([value for _, value in sorted(modes)])


def _non_mode_values(modes: Column) -> Column:
    """Build a sparse map of feature index to value, omitting the modes, which cover most values."""
    values = F.map_from_arrays(F.sequence(F.lit(0), F.size("features") - 1), "features")
    return F.map_filter(values, lambda idx, value: value != modes[idx]).alias("others")


def _score(stumps: Sequence[Stump], features: Sequence[str], modes: Column) -> Column:
    """Sum the stump outputs. Stumps are passed as data so every pass can reuse compiled code."""
    if not stumps:
        return F.lit(0.0)
    stump_array = F.array(
        [
            literal_array(
                [features.index(s.feature), s.threshold, s.left_value, s.right_value]
            )
            for s in stumps
        ]
    )

    def add_stump_output(acc: Column, stump: Column) -> Column:
        feature_idx = stump[0].cast("int")
        goes_left = (
            F.coalesce(F.col("others")[feature_idx], modes[feature_idx]) <= stump[1]
        )
        return acc + F.when(goes_left, stump[2]).otherwise(stump[3])

    return F.aggregate(stump_array, F.lit(0.0), add_stump_output)


def _find_best_split(
    df: DataFrame, modes: Column, num_rows: int, min_leaf_rows: int
) -> Row | None:
    """Find the split that reduces MSE most, breaking ties by lowest feature index, then value.

    Residuals always sum to 0, so a split's left sum determines its right sum. Likewise, the row
    count and residual sum for a feature's mode can be derived from its non-mode values.
    """
    non_mode_df = df.select(F.explode("others").alias("position", "value"), "residual")
    mode_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(modes), F.lit(None)
    )
    histogram = (
        non_mode_df.union(mode_df)
        .groupBy("position", "value")
        .agg(
            F.count("residual").alias("rows"),
            F.zeroifnull(F.sum("residual")).alias("residual"),
        )
    )
    includes_mode = (F.col("value") >= modes[F.col("position")]).cast("int")
    splits = with_running_totals(
        histogram, "position", "value", ["rows", "residual"]
    ).select(
        "position",
        "value",
        (
            F.col("rows_to_here") + includes_mode * (num_rows - F.col("rows_in_all"))
        ).alias("left_rows"),
        (F.col("residual_to_here") - includes_mode * F.col("residual_in_all")).alias(
            "left_sum"
        ),
    )
    left_rows = F.col("left_rows")
    left_sum = F.col("left_sum")
    valid_splits = splits.filter(
        left_rows.between(min_leaf_rows, num_rows - max(min_leaf_rows, 1))
    )
    scored = valid_splits.withColumn(
        "gain", left_sum * left_sum / left_rows / (num_rows - left_rows)
    )

    candidates = scored.orderBy(F.desc("gain")).take(_MAX_SPLIT_CANDIDATES)
    if not candidates:
        return None
    min_gain = candidates[0].gain * (1 - TIE_TOLERANCE)
    tied = [split for split in candidates if split.gain >= min_gain]
    if len(tied) == _MAX_SPLIT_CANDIDATES:
        return (
            scored.filter(F.col("gain") >= min_gain)
            .orderBy("position", "value")
            .first()
        )
    return min(tied, key=lambda split: (split.position, split.value))
