"""Fit the boosted model of log hospital days, evaluate it on a holdout set and score targets."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.functions.aggregates import rmse
from wardcast.functions.sampling import DEFAULT_SEED, is_held_out
from wardcast.models.binning import bin_examples
from wardcast.models.boosting import BoostedModel, BoostingSettings
from wardcast.plans.features.labels import MATRIX_KEYS, days_from_log
from wardcast.plans.features.layout import MODEL_FEATURES
from wardcast.plans.features.matrix import build_labelled_examples, build_model_rows
from wardcast.plans.ingest.export import run_feature_job
from wardcast.plans.ingest.extracts import USUAL_LAYOUT, CsvLayout
from wardcast.sources.parquet import stage
from wardcast.sources.workspace import materialize

FULL_MODEL = BoostingSettings()
# 100 trees capture 95% of the signal in the initial residuals, and the error has plateaued by then.
SHORT_MODEL = BoostingSettings(trees=100)

# Written alongside each prediction so that consumers can sanity-check it.
_COMORBIDITY_COL = "charlsonindexi_max"


@dataclass(frozen=True)
class Evaluation:
    """A fitted model (None for empty input) and all rows with ``is_test`` and ``prediction``."""

    model: BoostedModel | None
    predictions: DataFrame


def with_holdout(examples: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Flag a random 20% of member-years as ``is_test`` and materialize the result."""
    split_df = examples.withColumn("is_test", is_held_out(MATRIX_KEYS, seed=seed))
    return materialize(split_df, "examples")


def with_null_outputs(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add null model output columns, preserving the schema when there is no training data."""
    return df.withColumns({name: F.lit(None).cast("double") for name in output_cols})


def holdout_rmse(prediction: Column) -> Column:
    """Return an aggregate expression for the RMSE of ``prediction`` on the holdout set."""
    return rmse(F.when(F.col("is_test"), F.col("label")), prediction)


def fit_model(
    examples: DataFrame, settings: BoostingSettings = FULL_MODEL
) -> BoostedModel:
    """Fit a model on all ``examples``, which should be materialized. IDs and years are ignored."""
    return BoostedModel.fit(
        bin_examples(examples, MODEL_FEATURES, settings.max_bins), settings
    )


def fit_and_predict(
    examples: DataFrame, settings: BoostingSettings = FULL_MODEL
) -> Evaluation:
    """Hold out 20% of the examples, fit on the rest and score both sets."""
    split_df = with_holdout(examples, settings.seed)
    if split_df.isEmpty():
        return Evaluation(
            None, with_null_outputs(split_df.drop("features"), "prediction")
        )
    model = fit_model(split_df.filter("NOT is_test"), settings)
    return Evaluation(
        model, materialize(model.predict(split_df).drop("features"), "predictions")
    )


def run_end_to_end(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: BoostingSettings = FULL_MODEL,
    single_csv: bool = False,
    layout: CsvLayout = USUAL_LAYOUT,
) -> DataFrame:
    """Build and export the training matrix from seven CSV extracts, then fit and evaluate a model.

    Returns one row with the counts at each step, the model's holdout RMSE and the RMSE of a mean
    baseline. A rerun overwrites all previous output and uses the same holdout set.
    """
    job_result = run_feature_job(spark, input_dir, output_dir, single_csv, layout)
    return evaluate_matrix(job_result.export.rows, settings).select(
        F.lit(job_result.matrix_rows).cast("bigint").alias("matrix_rows"),
        F.lit(job_result.training_rows).cast("bigint").alias("exported_rows"),
        "*",
    )


def evaluate_matrix(
    matrix: DataFrame,
    settings: BoostingSettings = FULL_MODEL,
    model_path: str | None = None,
) -> DataFrame:
    """Fit a model and return one row with its holdout RMSE and that of a mean baseline.

    The model is saved if ``model_path`` is given. If the matrix has no labelled rows, no model is
    fitted and both RMSE values are null.
    """
    evaluation = fit_and_predict(build_labelled_examples(matrix), settings)
    model = evaluation.model
    if model and model_path:
        model.save(matrix.sparkSession, model_path)
    return evaluation.predictions.agg(
        F.count("*").alias("labelled_rows"),
        F.lit(len(MODEL_FEATURES)).alias("feature_count"),
        F.count_if("is_test").alias("test_rows"),
        holdout_rmse(F.col("prediction")).alias("rmse"),
        holdout_rmse(F.lit(model.mean_label if model else None)).alias("mean_rmse"),
    )


def score_targets(model: BoostedModel, df: DataFrame) -> DataFrame:
    """Score the target-year rows, adding ``log_prediction`` and ``predicted_days``.

    Expects ``df`` to come from ``build_model_rows``.
    """
    if model.features != MODEL_FEATURES:
        raise ValueError(
            "the model was fitted on other features than those of the matrix"
        )
    scored = model.predict(df.filter("trainset = 0"), "log_prediction")
    return scored.withColumn("predicted_days", days_from_log(F.col("log_prediction")))


def train_and_score(
    matrix: DataFrame, output_dir: str, settings: BoostingSettings = FULL_MODEL
) -> DataFrame:
    """Fit on all labelled rows, save the model, then reload it and write target predictions."""
    spark = matrix.sparkSession
    model_path = f"{output_dir}/model"
    examples = materialize(build_model_rows(matrix, _COMORBIDITY_COL), "examples")
    fit_model(examples.filter("label IS NOT NULL"), settings).save(spark, model_path)
    return _write_predictions(examples, model_path, output_dir)


def score_with_saved_model(
    matrix: DataFrame, model_path: str, output_dir: str
) -> DataFrame:
    """Score the target rows with a previously saved model and write the predictions."""
    return _write_predictions(
        build_model_rows(matrix, _COMORBIDITY_COL), model_path, output_dir
    )


def _write_predictions(df: DataFrame, model_path: str, output_dir: str) -> DataFrame:
    scored = score_targets(BoostedModel.load(df.sparkSession, model_path), df)
    predictions = scored.select(
        "memberid_mm", _COMORBIDITY_COL, "log_prediction", "predicted_days"
    )
    return stage(predictions, f"{output_dir}/predictions")
