"""Care utilization and hospital outcome queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.plans.outcomes import providers, rates, utilization
from wardcast.sources.parquet import ParquetTables


def condition_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate next year's admissions and hospital days by condition."""
    return rates.compute_rates_by_condition(ParquetTables(spark, data_dir))


def condition_pair_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate next year's outcomes by pair of conditions that co-occur in a member-year."""
    return rates.compute_rates_by_condition_pair(ParquetTables(spark, data_dir))


def pcp_panel_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate next year's outcomes for each primary care physician's member panel."""
    return rates.compute_rates_by_physician(ParquetTables(spark, data_dir))


def demographic_outcome_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate next year's outcomes by age band, sex and year, with all subtotals."""
    return rates.compute_rates_by_demographics(ParquetTables(spark, data_dir))


def hospital_days_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year transitions in hospital days, including members in only one year."""
    return rates.transitions(ParquetTables(spark, data_dir))


def member_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims, prescriptions and lab tests for each month of each member-year."""
    return utilization.build_monthly_panel(ParquetTables(spark, data_dir))


def two_year_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spine with prior-year utilization features and lagged hospital days."""
    return utilization.build_history_features(ParquetTables(spark, data_dir))


def top_utilizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 100 members by claim count: high utilizers and catch-all accounts."""
    return utilization.find_top_utilizers(ParquetTables(spark, data_dir)["claims"])


def provider_billing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers into practices by shared billing vendors."""
    return providers.assign_billing_groups(ParquetTables(spark, data_dir)["claims"])


def member_practice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct practices and providers per member-year."""
    return providers.count_practices(ParquetTables(spark, data_dir)["claims"])


def care_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each member-year's claims are across providers."""
    return providers.compute_care_continuity(ParquetTables(spark, data_dir)["claims"])


def pcp_adjusted_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare physicians by their members' risk-adjusted hospital use in the following year."""
    return providers.compute_adjusted_physician_means(ParquetTables(spark, data_dir))
