"""Tests for stochastic models: holdout accuracy, data leakage and reproducibility."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_dataframe
from wardcast.functions.sampling import assign_fold, is_held_out
from wardcast.models.clustering import assign_segments
from wardcast.models.training_set import prepare_training_set
from wardcast.plans.features.labels import MATRIX_KEYS
from wardcast.plans.modelling import alternatives, queries


def to_pandas(df):
    return df.toArrow().to_pandas()


def rmse(labels, predictions):
    return math.sqrt(np.mean((labels - predictions) ** 2))


def overwrite_labels(df, condition):
    return df.withColumn("label", F.when(condition, 9.0).otherwise(F.col("label")))


def test_duplicate_rows_are_preserved_and_balanced_across_partitions(spark):
    df = spark.range(40_500).selectExpr(
        "1d AS label", "array(double(id < 40000)) AS features"
    )
    partition_counts_df = (
        prepare_training_set(df).groupBy(F.spark_partition_id()).count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 40_500
    assert max(sizes) < 2.5 * 40_500 / min(8, spark.sparkContext.defaultParallelism)


def test_splits_hold_out_20_percent_of_each_subset(spark, ample_dir):
    rows_pdf = to_pandas(queries.holdout_split(spark, ample_dir)).drop_duplicates()
    members_pdf = to_pandas(queries.member_holdout_split(spark, ample_dir))
    assert (
        not rows_pdf.duplicated(list(MATRIX_KEYS)).any()
        and not members_pdf.memberid.duplicated().any()
    )
    subsets = [
        rows_pdf,
        rows_pdf[rows_pdf.year_mm == "Y1"],
        rows_pdf[rows_pdf.year_mm == "Y2"],
        rows_pdf[rows_pdf.memberid_mm < rows_pdf.memberid_mm.median()],
        members_pdf,
        members_pdf[members_pdf.memberid < members_pdf.memberid.median()],
    ]
    assert all(
        abs(pdf.is_test.sum() - len(pdf) / 5) <= 2 * len(pdf) ** 0.5 for pdf in subsets
    )
    assert (rows_pdf.groupby("memberid_mm").is_test.nunique() == 2).any()
    assert (
        members_pdf.row_count.sum() == queries.holdout_split(spark, ample_dir).count()
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (queries.admission_classifier, "admitted is_test probability test_auc"),
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_dir, query, columns):
    result_df = query(spark, empty_dir)
    type_overrides = {"is_test": "boolean", "admitted": "boolean", "fold": "int"}
    expected_dtypes = [
        (name, type_overrides.get(name, "double")) for name in columns.split()
    ]
    assert result_df.dtypes == [
        ("memberid_mm", "bigint"),
        ("year_mm", "string"),
        *expected_dtypes,
    ]
    assert result_df.isEmpty()


def test_classifier_exceeds_auc_threshold_and_is_calibrated(examples):
    predictions_pdf = to_pandas(alternatives.classify_admissions(examples))
    test_pdf = predictions_pdf[predictions_pdf.is_test]
    positive_scores, negative_scores = (
        test_pdf.probability[test_pdf.admitted == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert np.allclose(predictions_pdf.test_auc, auc) and auc > 0.65
    assert predictions_pdf.probability.mean() == pytest.approx(
        predictions_pdf.admitted.mean(), abs=0.02
    )


def test_auc_is_null_without_positive_labels(examples):
    result_df = alternatives.classify_admissions(
        examples.withColumn("label", F.lit(0.0))
    )
    assert_same_rows(
        result_df.select("probability", "test_auc").distinct(), [(0.0, None)]
    )


def test_segments_are_compact_and_numbered_by_size(matrix):
    segments_pdf = to_pandas(alternatives.assign_care_segments(matrix))
    points = segments_pdf.filter(like="x_")
    sizes = segments_pdf.segment.value_counts().sort_index()
    assert list(sizes.index) == list(range(1, 9)) and sizes.is_monotonic_decreasing
    centroids = points.groupby(segments_pdf.segment).mean().to_numpy()
    distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(segments_pdf)), segments_pdf.segment - 1
    ]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
    assert (
        assigned_distances.sum()
        <= 0.5 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("values", [[], [3.0], [1.0, 5.0, 5.0]])
def test_fewer_points_than_segments(spark, values):
    result_df = assign_segments(
        make_dataframe(spark, "x double", [(x,) for x in values]), ["x"], 8
    )
    assert_same_rows(result_df, [(x, 2 if x == 1 else 1) for x in values])
