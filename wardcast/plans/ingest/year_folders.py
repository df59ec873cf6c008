"""Store claims in one folder per year, so years can be selected with a glob pattern."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.codes import YEARS
from wardcast.schemas import MEMBER_COL, YEAR_COL
from wardcast.session import map_concurrently
from wardcast.sources.parquet import read_parquet, write_parquet


def write_claims_by_year(claims: DataFrame, output_dir: str) -> None:
    """Write ``claims_Y1`` and so on, plus ``other_claims`` for null or unknown years."""
    year = F.col(YEAR_COL)
    folder_filters = {f"claims_{label}": year == label for label in YEARS}
    folder_filters["other_claims"] = year.isNull() | ~year.isin(*YEARS)
    map_concurrently(
        claims.sparkSession,
        lambda folder: write_parquet(
            claims.filter(folder_filters[folder]), f"{output_dir}/{folder}"
        ),
        folder_filters,
    )


def summarize_folders(spark: SparkSession, pattern: str) -> DataFrame:
    """Count claims and distinct members per folder matching a glob pattern, in a single scan."""
    folder_and_file = F.substring_index("_metadata.file_path", "/", -2)
    folder = F.substring_index(folder_and_file, "/", 1).alias("folder")
    return (
        read_parquet(spark, pattern)
        .groupBy(folder)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(MEMBER_COL).alias("member_count"),
        )
    )
