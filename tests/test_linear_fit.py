"""A linear fit only aggregates its input, so it needs no repartitioning or checkpointing."""

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from wardcast.models import training_set
from wardcast.plans.modelling.alternatives import _fit_mllib


def test_linear_fit_does_not_shuffle_or_checkpoint(spark, monkeypatch):
    monkeypatch.delattr(training_set, "arrange_by_content")
    monkeypatch.delattr(training_set, "checkpoint")
    df = spark.range(50).selectExpr("2d * id + 1 AS label", "array(id) AS features")
    predict = _fit_mllib(LinearRegression(), df, F.col("features"))
    labels, _, predictions = zip(*predict(df, "output").collect())
    assert predictions == pytest.approx(labels)
    with pytest.raises(ValueError, match="no labelled rows"):
        _fit_mllib(LinearRegression(), df.limit(0), F.col("features"))
