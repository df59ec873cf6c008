"""Data quality queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.plans.features.matrix import count_matrix_rows
from wardcast.plans.quality import (
    keys,
    labels,
    quarantine,
    repeats,
    unreadable,
    vocabulary,
)
from wardcast.sources.parquet import ParquetTables
from wardcast.sources.workspace import scratch_path


def claims_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid claims separately, and return the invalid ones with their errors."""
    tables = ParquetTables(spark, data_dir)
    path = f"{output_dir or scratch_path(spark, 'quarantine')}/validated_claims"
    quarantined, _ = quarantine.quarantine_claims(
        tables["claims"], tables["members"], path
    )
    return quarantined


def unreadable_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values that the feature build parses as null or cannot map to a category."""
    return unreadable.find_unparseable_values(ParquetTables(spark, data_dir))


def input_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and unknown member IDs per input; these drop or fan out matrix rows."""
    return keys.audit_keys(ParquetTables(spark, data_dir))


def vendor_repeat_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate claims and affected members per vendor."""
    return repeats.count_duplicates_by_vendor(ParquetTables(spark, data_dir)["claims"])


def matrix_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped rows and spine members without features, per feature block and year."""
    return keys.compute_join_coverage(ParquetTables(spark, data_dir))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categories observed in claims by frequency, with their feature slots if any."""
    return vocabulary.rank_observed_categories(ParquetTables(spark, data_dir)["claims"])


def matrix_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected total and training row counts of the feature matrix."""
    return count_matrix_rows(ParquetTables(spark, data_dir))


def label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation and range of hospital days in the training rows."""
    return labels.profile_days(ParquetTables(spark, data_dir))
