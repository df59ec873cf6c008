"""Feature attribution for boosted models: per-row contributions and partial dependence."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.models.boosting import BoostedModel
from wardcast.models.sums import KeyedArrays, as_matrix, sum_by_key
from wardcast.models.training_set import to_single_precision


class PartialDependenceInterval(NamedTuple):
    """A feature value interval, its row count, and the mean prediction if every row fell in it."""

    feature: str
    above: float | None
    up_to: float | None
    row_count: int
    mean_prediction: float


def with_contributions(model: BoostedModel, df: DataFrame) -> DataFrame:
    """Add a constant ``baseline`` and a ``contributions`` array aligned with ``features``.

    Along a row's decision path, each split changes the expected output from the node's mean to its
    child's mean. The difference is attributed to the split's feature. The contributions and the
    baseline sum exactly to the prediction.
    """
    splits, (_, means) = model.trees.splits, model.trees.node_statistics()

    @F.arrow_udf("array<double>")
    def compute_contributions(features: pa.Array) -> pa.Array:
        x = as_matrix(features)
        contribs = np.zeros(x.shape)
        row_indices = np.arange(len(x))
        for tree, mean in enumerate(means):
            for node, child in pairwise(splits.path(x, tree)):
                contribs[row_indices, splits.feature[tree][node]] += (
                    mean[child] - mean[node]
                )
        return pa.ListArray.from_arrays(
            np.arange(0, x.size + 1, x.shape[1]), contribs.ravel()
        )

    baseline = F.lit(model.mean_label + float(means[:, 0].sum()))
    return df.withColumns(
        {
            "baseline": baseline,
            "contributions": compute_contributions(to_single_precision()),
        }
    )


def compute_partial_dependence(
    model: BoostedModel, df: DataFrame, features: Sequence[str]
) -> list[PartialDependenceInterval]:
    """Compute the model's partial dependence on each given feature in one pass over the data.

    The split thresholds divide a feature's range into intervals on which the model is constant.
    Each interval gets the mean prediction with the feature set to that interval for every row.
    """
    trees, splits = model.trees, model.trees.splits
    upper_edges = {
        feature_idx: np.union1d(
            splits.threshold[splits.feature == feature_idx], [np.inf]
        )
        for feature_idx in map(model.features.index, features)
    }

    def compute_interval_sums(batch: pa.RecordBatch) -> KeyedArrays:
        feature_matrix = np.asfortranarray(as_matrix(batch["features"]))
        for feature_idx, edges in upper_edges.items():
            x = feature_matrix.copy(order="F")
            sums = np.zeros((2, len(edges)))
            sums[0] = np.bincount(
                np.searchsorted(edges, x[:, feature_idx]), minlength=len(edges)
            )
            for tree, (feature, threshold) in enumerate(zip(*splits)):
                # A tree's output only changes at its own thresholds.
                tree_edges = np.union1d(threshold[feature == feature_idx], [np.inf])
                outputs = []
                for edge in tree_edges:
                    x[:, feature_idx] = edge
                    outputs.append(trees.output(x, tree).sum())
                sums[1] += np.take(outputs, np.searchsorted(tree_edges, edges))
            yield feature_idx, sums

    results = []
    for feature_idx, sums in sum_by_key(
        df.select(to_single_precision()), compute_interval_sums
    ).items():
        counts, outputs = sums.reshape(2, -1)
        means = model.mean_label + outputs / counts.sum()
        intervals = pairwise([None, *upper_edges[feature_idx][:-1].tolist(), None])
        for bounds, count, mean in zip(intervals, counts, means):
            results.append(
                PartialDependenceInterval(
                    model.features[feature_idx], *bounds, int(count), float(mean)
                )
            )
    return results
