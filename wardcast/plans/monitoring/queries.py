"""Feature monitoring queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.operators import distributions
from wardcast.operators.pairwise import compute_pairwise_correlations
from wardcast.plans.features.labels import is_labelled, log_days
from wardcast.plans.features.layout import MODEL_FEATURES
from wardcast.plans.features.matrix import build_matrix, build_training_matrix
from wardcast.sources.parquet import ParquetTables


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature by year: missing values, mean, standard deviation and range."""
    matrix = build_matrix(ParquetTables(spark, data_dir))
    return distributions.profile_columns(matrix, MODEL_FEATURES, by=["year_mm"])


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each feature with next year's log hospital days, for feature screening."""
    labelled = build_training_matrix(ParquetTables(spark, data_dir)).filter(
        is_labelled()
    )
    return distributions.correlate_with(labelled, MODEL_FEATURES, log_days())


def feature_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations on the training rows to identify redundant features."""
    return compute_pairwise_correlations(
        build_training_matrix(ParquetTables(spark, data_dir)), MODEL_FEATURES
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index between training and scoring years."""
    matrix = build_matrix(ParquetTables(spark, data_dir))
    drift = distributions.compute_population_stability(
        matrix, MODEL_FEATURES, F.col("trainset") == 1
    )
    return drift.withColumnsRenamed(
        {
            "baseline_null_share": "training_null_share",
            "other_null_share": "scoring_null_share",
        }
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's decile cut points on the training rows, for binning and monitoring."""
    matrix = build_training_matrix(ParquetTables(spark, data_dir))
    return distributions.compute_quantile_cuts(matrix, MODEL_FEATURES)
