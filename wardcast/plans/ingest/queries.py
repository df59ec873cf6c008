"""Staging and export jobs over a directory of Parquet tables.

If no output location is given, jobs write to a new directory under ``spark.checkpoint.dir``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from wardcast.plans.features import layout
from wardcast.plans.features.claims import summarize_claims
from wardcast.plans.features.matrix import build_training_matrix
from wardcast.plans.ingest import deliveries, views, year_folders
from wardcast.sources.catalog import save_table
from wardcast.sources.parquet import ParquetTables
from wardcast.sources.workspace import scratch_path


def stage_claim_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each delivered claim file using its own header and stage it as typed Parquet."""
    output_dir = output_dir or scratch_path(spark, "delivery")
    lines = ParquetTables(spark, data_dir)["claim_csv_lines"]
    return deliveries.stage_delivery(lines, f"{output_dir}/delivered_claims")


def csv_line_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines of the delivered claim files with their location and reason."""
    output_dir = output_dir or scratch_path(spark, "delivery")
    lines = ParquetTables(spark, data_dir)["claim_csv_lines"]
    return deliveries.quarantine_invalid_lines(lines, f"{output_dir}/rejected_lines")


def parquet_glob_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write claims to one folder per year, then count rows and members using a glob pattern."""
    output_dir = output_dir or scratch_path(spark, "years")
    year_folders.write_claims_by_year(
        ParquetTables(spark, data_dir)["claims"], output_dir
    )
    return year_folders.summarize_folders(spark, f"{output_dir}/claims_*")


def sql_over_views(
    spark: SparkSession, data_dir: str, statement: str = views.CLAIMS_BY_AGE_AND_YEAR
) -> DataFrame:
    """Run SQL against the input and derived tables. Defaults to claims by age and year."""
    return views.run_sql(spark, ParquetTables(spark, data_dir), statement)


def claim_features_table(
    spark: SparkSession, data_dir: str, name: str | None = None, replace: bool = False
) -> DataFrame:
    """Save the flat claim features as a catalog table and read them back by name.

    Fails if the table already exists, unless ``replace`` is set. If ``name`` is omitted, a unique
    name is generated and the data is written outside the warehouse directory.
    """
    path = None
    if name is None:
        name = f"claim_features_{uuid.uuid4().hex}"
        path = scratch_path(spark, "table")
    features = summarize_claims(ParquetTables(spark, data_dir)["claims"])
    return layout.nest_claim_features(save_table(features, name, path, replace))
