"""Entry points for approximate claim statistics over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.operators.frequent import find_frequent_values
from wardcast.plans.estimates import sketches
from wardcast.schemas import MEMBER_COL
from wardcast.sources.parquet import ParquetTables, stage
from wardcast.sources.workspace import scratch_path

ID_COLUMNS = (MEMBER_COL, "providerid", "vendor", "pcp")


def approx_claim_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct providers, vendors and physicians per member-year in a single shuffle."""
    return sketches.estimate_distinct_ids(ParquetTables(spark, data_dir)["claims"])


def approx_member_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each provider's distinct members per year and overall from staged yearly sketches."""
    path = f"{output_dir or scratch_path(spark, 'reach')}/reach_sketches"
    yearly_sketches = sketches.build_yearly_reach_sketches(
        ParquetTables(spark, data_dir)["claims"]
    )
    return sketches.estimate_reach(stage(yearly_sketches, path))


def approx_pay_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile pay delay per vendor and year."""
    return sketches.estimate_delay_quantiles(ParquetTables(spark, data_dir)["claims"])


def approx_heavy_claim_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the members, providers, vendors and physicians with at least ``min_share`` of claims."""
    heavy_hitters = find_frequent_values(
        ParquetTables(spark, data_dir)["claims"], ID_COLUMNS, min_share
    )
    return heavy_hitters.selectExpr(
        "column_name", "value AS id_value", "row_count AS claim_estimate"
    )
