"""Feature queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.plans.features import claims, labels, layout, matrix, members
from wardcast.plans.features.monthly_counts import DRUGS, LABS
from wardcast.sources.parquet import ParquetTables


def clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each claim's pay delay, month, comorbidity score and length of stay into numbers."""
    return claims.decode_claims(ParquetTables(spark, data_dir)["claims"])


def claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 115 features per member-year: row, distinct and category counts, and statistics."""
    features = claims.summarize_claims(ParquetTables(spark, data_dir)["claims"])
    return layout.nest_claim_features(features)


def provider_year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim features per provider-year, counting distinct members instead of providers."""
    features = claims.summarize_providers(ParquetTables(spark, data_dir)["claims"])
    return layout.nest_provider_features(features)


def member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each member's age band and sex into 13 indicator columns."""
    return members.encode_members(ParquetTables(spark, data_dir)["members"])


def drug_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the max, min and mean monthly prescription count per member-year."""
    return DRUGS.summarize(ParquetTables(spark, data_dir)[DRUGS.table])


def lab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the max, min and mean monthly lab test count per member-year."""
    return LABS.summarize(ParquetTables(spark, data_dir)[LABS.table])


def label_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three outcome tables, tagging each row with the claim year used to predict it."""
    spine = labels.build_spine(ParquetTables(spark, data_dir))
    return spine.withColumnsRenamed(labels.MATRIX_KEY_NAMES)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed member-year with its outcome and its member, claim, drug and lab features."""
    return layout.nest_matrix(matrix.build_matrix(ParquetTables(spark, data_dir)))


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled rows with a log-scale label and 139 features, using -9999 where missing."""
    return matrix.build_labelled_examples(
        matrix.build_training_matrix(ParquetTables(spark, data_dir))
    )
