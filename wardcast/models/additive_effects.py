"""Ridge regression on categorical factors, one of which may have millions of levels.

The high-cardinality factor's equations are mutually independent, so it is eliminated on the
executors. This leaves a sparse system for the other factors (the controls), which is solved by
preconditioned conjugate gradients with one pass over the materialized terms per iteration. Only the
control effects are collected to the driver.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.models.sums import KeyedArrays, sum_by_key
from wardcast.operators.ordering import with_global_row_number
from wardcast.sources.workspace import materialize

_RESIDUAL_TOLERANCE = 1e-12


def compute_adjusted_means(
    df: DataFrame,
    factor: str,
    controls: Sequence[str],
    count: str,
    total: str,
    penalty: float,
) -> DataFrame:
    """Return the count, ``raw_mean`` and ``adjusted_mean`` for each level of ``factor``.

    Each row represents ``count`` observations that sum to ``total``. They are modelled as the
    overall mean plus one effect per level of the factor and of each control; null is its own level.
    The effects jointly minimise the squared errors plus ``penalty`` times the squared effects. The
    adjusted mean is the overall mean plus the level's effect.
    """
    if penalty <= 0 or not controls:
        raise ValueError("there must be a positive penalty and at least one control")
    # Each control level gets a non-null key that is unique across the controls.
    keys = [
        F.concat_ws(":", F.lit(str(i)), F.col(c).cast("string"))
        for i, c in enumerate(controls)
    ]
    cells = df.groupBy(
        F.struct(factor).alias("level"), F.array(*keys).alias("controls")
    ).agg(F.sum(count).alias("n"), F.sum(total).alias("total"))
    cells = materialize(cells, "cells")
    mean = cells.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    cells = cells.withColumn("excess", F.col("total") - F.col("n") * mean)

    key_index = with_global_row_number(
        cells.selectExpr("explode(controls) AS key").distinct(), ["key"], "at"
    )
    terms = materialize(_build_system_terms(cells, key_index, penalty), "terms")
    control_effects = _solve(terms, key_index.count(), penalty)

    @F.arrow_udf("double")
    def sum_control_effects(indices: pa.Array, values: pa.Array) -> pa.Array:
        products = (
            control_effects[indices.flatten().to_numpy()] * values.flatten().to_numpy()
        )
        return pa.array(
            np.bincount(pc.list_parent_indices(indices), products, len(indices))
        )

    effect = (F.col("excess") - sum_control_effects("at", "mix")) / (
        F.col("n") + penalty
    )
    return terms.filter("level IS NOT NULL").select(
        "level.*",
        F.col("n").alias(count),
        (F.col("excess") / F.col("n") + mean).alias("raw_mean"),
        (effect + mean).alias("adjusted_mean"),
    )


def _build_system_terms(
    cells: DataFrame, key_index: DataFrame, penalty: float
) -> DataFrame:
    """Build sparse vectors (indices ``at``, values ``mix``) with two coefficients each.

    The system matrix is the sum of ``weight`` times each vector's outer product, and the right-hand
    side is the sum of ``pull`` times each vector. Each combination of controls adds its
    observations; each level of the factor subtracts the part absorbed by its own effect.
    """
    # Each cell is exploded once per control, so only its first copy counts towards the totals.
    entries = cells.selectExpr("*", "posexplode(controls) AS (control, key)").join(
        key_index, "key"
    )
    is_first_control = F.col("control") == 0

    def build_vectors(group_col: str) -> DataFrame:
        return (
            entries.groupBy(group_col, "control", "at")
            .agg(F.sum("n").alias("n"), F.sum("excess").alias("excess"))
            .groupBy(group_col)
            .agg(
                F.expr("collect_list(struct(at - 1 AS at, double(n) AS n)) AS entries"),
                F.sum(F.when(is_first_control, F.col("n"))).alias("n"),
                F.sum(F.when(is_first_control, F.col("excess"))).alias("excess"),
            )
        )

    combinations = build_vectors("controls").selectExpr(
        "entries.at",
        "array_repeat(1d, size(entries)) AS mix",
        "n AS weight",
        "excess AS pull",
    )
    level_weight = -1 / (F.col("n") + penalty)
    levels = build_vectors("level").selectExpr(
        "level", "n", "excess", "entries.at", "entries.n AS mix"
    )
    levels = levels.withColumns(
        {"weight": level_weight, "pull": level_weight * F.col("excess")}
    )
    return levels.unionByName(combinations, allowMissingColumns=True)


def _solve(terms: DataFrame, num_effects: int, penalty: float) -> np.ndarray:
    def sum_terms(entry_fn: Callable[..., np.ndarray], factor: str) -> np.ndarray:
        """Apply ``entry_fn`` to the entries, scale by the ``factor`` column and sum by index."""

        def sum_batch(batch: pa.RecordBatch) -> KeyedArrays:
            rows = pc.list_parent_indices(batch["at"]).to_numpy()
            cols, values = (batch[name].flatten().to_numpy() for name in ("at", "mix"))
            coefficients = batch[factor].to_numpy()[rows]
            yield 0, np.bincount(
                cols, coefficients * entry_fn(rows, cols, values), num_effects
            )

        return sum_by_key(terms.select("at", "mix", factor), sum_batch).get(
            0, np.zeros(num_effects)
        )

    def matvec(x: np.ndarray) -> np.ndarray:
        product = sum_terms(
            lambda rows, cols, values: values
            * np.bincount(rows, values * x[cols])[rows],
            "weight",
        )
        return product + penalty * x

    diagonal = sum_terms(lambda rows, cols, values: values * values, "weight") + penalty
    residual = sum_terms(lambda rows, cols, values: values, "pull")
    solution = np.zeros(num_effects)
    direction = residual / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > _RESIDUAL_TOLERANCE**2 * initial_norm_sq:
        direction_product = matvec(direction)
        step = norm_sq / (direction @ direction_product)
        solution = solution + step * direction
        residual = residual - step * direction_product
        norm_sq, prev_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return solution
