"""Train/test split, model and evaluation queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.codes import TRAINING_YEARS
from wardcast.functions.sampling import DEFAULT_SEED, is_held_out
from wardcast.models.stumps import boost_stumps
from wardcast.operators.ordering import with_global_row_number
from wardcast.plans.features.labels import (
    DAYS_COL,
    MATRIX_KEY_NAMES,
    MATRIX_KEYS,
    build_spine,
)
from wardcast.plans.features.layout import MODEL_FEATURES
from wardcast.plans.features.matrix import (
    build_matrix,
    build_matrix_spine,
    build_model_rows,
)
from wardcast.plans.features.queries import model_inputs
from wardcast.plans.modelling import alternatives, baselines, diagnostics, training
from wardcast.plans.modelling.training import FULL_MODEL, SHORT_MODEL
from wardcast.schemas import MEMBER_COL
from wardcast.session import create_report_df
from wardcast.sources.parquet import ParquetTables
from wardcast.sources.workspace import materialize, scratch_path


def ordered_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the training rows globally, ordered by year, member, truncation flag and days."""
    spine = build_matrix_spine(ParquetTables(spark, data_dir), TRAINING_YEARS).drop(
        "trainset"
    )
    sort_cols = [
        F.asc_nulls_last(name)
        for name in ("year_mm", "memberid_mm", "claimstruncated", DAYS_COL)
    ]
    return with_global_row_number(spine, sort_cols, "row_position")


def holdout_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag a reproducible random 20% of the training member-years as the test set."""
    spine = build_spine(ParquetTables(spark, data_dir), TRAINING_YEARS)
    is_test = is_held_out(MATRIX_KEYS, seed=seed).alias("is_test")
    return spine.withColumnsRenamed(MATRIX_KEY_NAMES).select(*MATRIX_KEYS, is_test)


def member_holdout_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag 20% of the members as the test set, so no member is in both train and test."""
    spine = build_spine(ParquetTables(spark, data_dir), TRAINING_YEARS)
    members = spine.groupBy(MEMBER_COL).agg(F.count("*").alias("row_count"))
    return members.withColumn("is_test", is_held_out([MEMBER_COL], seed=seed))


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-scale RMSE of three naive baselines."""
    return baselines.evaluate_baselines(ParquetTables(spark, data_dir))


def boosted_stump_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 20 decision stumps as an interpretable, deterministic scorecard for log days."""
    stumps = boost_stumps(model_inputs(spark, data_dir), MODEL_FEATURES)
    return create_report_df(
        spark,
        [(round_no, *stump) for round_no, stump in enumerate(stumps, start=1)],
        "round_no int, feature string, threshold double, left_rows bigint, left_value double, "
        "right_value double, rmse double",
    )


def admission_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each labelled row's next-year admission probability and report the holdout AUC."""
    return alternatives.classify_admissions(model_inputs(spark, data_dir))


def poisson_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict expected hospital days per member-year with a regularized Poisson model."""
    return alternatives.predict_expected_days(
        build_matrix(ParquetTables(spark, data_dir))
    )


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster member-years into eight segments by care utilization."""
    return alternatives.assign_care_segments(
        build_matrix(ParquetTables(spark, data_dir))
    )
