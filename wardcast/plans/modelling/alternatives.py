"""Alternative models on the same features: admission risk, ensemble, expected days and segments."""

import math
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import LinearRegression, RandomForestRegressor, Regressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.codes import MAX_HOSPITAL_DAYS
from wardcast.functions.aggregates import clamp
from wardcast.functions.encoding import dot, feature_array, log1p_counts
from wardcast.functions.sampling import DEFAULT_SEED
from wardcast.models.boosting import BoostingSettings
from wardcast.models.clustering import assign_segments
from wardcast.models.poisson import fit_poisson
from wardcast.models.training_set import (
    VECTOR_COL,
    prepare_training_set,
    to_single_precision,
    to_vector,
    training_vectors,
)
from wardcast.plans.features.labels import DAYS_COL, MATRIX_KEYS, is_labelled
from wardcast.plans.features.layout import MODEL_FEATURES
from wardcast.plans.modelling.training import (
    SHORT_MODEL,
    fit_model,
    with_null_outputs,
    with_holdout,
)
from wardcast.session import map_concurrently
from wardcast.sources.workspace import materialize

# Adds a fitted model's predictions to a DataFrame under the given column name.
Predictor = Callable[[DataFrame, str], DataFrame]

POISSON_PENALTY = 0.005

# Clustering coordinate -> the feature that is log-transformed to produce it.
SEGMENT_COORDINATES = {
    "x_claims": "no_claims",
    "x_providers": "no_providers",
    "x_stays": "los_tot_known",
    "x_comorbidity": "charlsonindexi_max",
    "x_drug_months": "drugcount_months",
    "x_lab_months": "labcount_months",
}


def classify_admissions(examples: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Predict each row's admission probability with logistic regression on log-scaled features.

    ``test_auc`` is the exact ROC AUC on the holdout set, or null unless it contains both classes.
    """
    df = with_holdout(examples, seed).withColumns(
        {
            "label": (F.col("label") > 0).cast("double"),
            "features": log1p_counts(F.col("features")),
        }
    )
    output_cols = [
        *MATRIX_KEYS,
        F.col("label").cast("boolean").alias("admitted"),
        "is_test",
    ]
    if df.isEmpty():
        return with_null_outputs(df.select(output_cols), "probability", "test_auc")
    model = LogisticRegression(
        featuresCol=VECTOR_COL,
        family="binomial",
        regParam=0.02,
        elasticNetParam=0.25,
        tol=1e-4,
    ).fit(prepare_training_set(df.filter("NOT is_test")))
    # Avoid ``transform``: it would serialise the training summary and its session into the tasks.
    log_odds = (
        dot(to_single_precision(), model.coefficients.toArray()) + model.intercept
    )
    scored = df.select(*output_cols, (1 / (1 + F.exp(-log_odds))).alias("probability"))
    scored = materialize(scored, "predictions")

    test_df = scored.filter("is_test").selectExpr(
        "probability", "double(admitted) AS label"
    )
    auc = None
    if test_df.select("label").distinct().count() == 2:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", numBins=0
        )
        auc = evaluator.evaluate(test_df)
    return scored.withColumn("test_auc", F.lit(auc).cast("double"))


def blend_models(
    examples: DataFrame, settings: BoostingSettings = SHORT_MODEL
) -> DataFrame:
    """Return log-scale elastic net, random forest and boosted tree predictions, and their mean.

    The linear model uses log-scaled features because it cannot handle the missing-value sentinel
    or outlier counts from catch-all accounts. Predictions are clamped to the label's range.
    """
    df = with_holdout(examples, settings.seed)
    train_df = df.filter("NOT is_test")
    linear = LinearRegression(regParam=0.02, elasticNetParam=0.25)
    forest = RandomForestRegressor(
        numTrees=50, maxDepth=6, minInstancesPerNode=20, seed=settings.seed
    )
    trainers: dict[str, Callable[[], Predictor]] = {
        "linear_prediction": lambda: _fit_mllib(
            linear, train_df, log1p_counts(F.col("features"))
        ),
        "forest_prediction": lambda: _fit_mllib(forest, train_df, F.col("features")),
        "boosted_prediction": lambda: fit_model(train_df, settings).predict,
    }
    if df.isEmpty():
        return with_null_outputs(df.drop("features"), *trainers, "blend_prediction")
    predictors = map_concurrently(df.sparkSession, lambda fit: fit(), trainers.values())
    for name, predict in zip(trainers, predictors):
        clamped = clamp(F.col(name), 0.0, math.log1p(MAX_HOSPITAL_DAYS))
        df = predict(df, name).withColumn(name, clamped)
    blend = sum(F.col(name) for name in trainers) / len(trainers)
    return df.select(
        *MATRIX_KEYS, "label", "is_test", *trainers, blend.alias("blend_prediction")
    )


def predict_expected_days(
    matrix: DataFrame, penalty: float = POISSON_PENALTY
) -> DataFrame:
    """Predict expected hospital days per matrix row with Poisson regression on log-scaled features.

    Unlike a model of log days, it is unbiased in days: on labelled rows, the mean prediction equals
    the mean label. All predictions are null if no labelled row has any hospital days.
    """
    examples = matrix.select(
        *MATRIX_KEYS,
        DAYS_COL,
        F.when(is_labelled(), F.col(DAYS_COL).cast("double")).alias("label"),
        log1p_counts(feature_array(MODEL_FEATURES)).alias("features"),
    )
    examples = materialize(examples, "examples")
    model = fit_poisson(
        examples.filter(F.col("label").isNotNull()), len(MODEL_FEATURES), penalty
    )
    prediction = (
        model.expected(F.col("features")) if model else F.lit(None).cast("double")
    )
    return examples.select(*MATRIX_KEYS, DAYS_COL, prediction.alias("expected_days"))


def assign_care_segments(
    matrix: DataFrame, num_segments: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster the matrix rows on six log-scaled healthcare utilisation features."""
    points = matrix.select(
        *MATRIX_KEYS,
        *[
            F.log1p(F.zeroifnull(feature)).alias(x)
            for x, feature in SEGMENT_COORDINATES.items()
        ],
    )
    return assign_segments(points, list(SEGMENT_COORDINATES), num_segments, seed)


def _fit_mllib(
    regressor: Regressor, examples: DataFrame, features: Column
) -> Predictor:
    # Only estimators that use random sampling are sensitive to partitioning and row order.
    prepare = prepare_training_set if regressor.hasParam("seed") else training_vectors
    train_df = prepare(examples.withColumn("features", features))
    model = regressor.setFeaturesCol(VECTOR_COL).fit(train_df)

    def predict(df: DataFrame, output_col: str) -> DataFrame:
        vectors = df.select("*", to_vector(features))
        return model.transform(vectors, {model.predictionCol: output_col}).drop(
            VECTOR_COL
        )

    return predict
