"""Build the stored matrix in resumable stages, and rebuild individual year partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardcast.plans.features.layout import MATRIX_COLUMNS
from wardcast.plans.features.matrix import BLOCKS, assemble_matrix, build_matrix
from wardcast.session import map_concurrently
from wardcast.sources.completion import is_complete, mark_complete, reuse_or_build
from wardcast.sources.parquet import Tables, read_parquet, write_parquet


def build_blocks(
    spark: SparkSession,
    tables: Tables,
    build_dir: str,
    stages: Sequence[str] = tuple(BLOCKS),
) -> dict[str, DataFrame]:
    """Return the stored output of each given stage, building any that are not yet complete."""

    def run_stage(name: str) -> DataFrame:
        return reuse_or_build(spark, build_dir, name, lambda: BLOCKS[name](tables))

    return dict(zip(stages, map_concurrently(spark, run_stage, stages)))


def build_resumably(spark: SparkSession, tables: Tables, build_dir: str) -> DataFrame:
    """Build and store the flat matrix, reusing completed stages after an interruption.

    A build directory is tied to one set of inputs: use a new directory when the inputs change.
    """

    def assemble() -> DataFrame:
        return assemble_matrix(**build_blocks(spark, tables, build_dir))

    return reuse_or_build(spark, build_dir, "feature_matrix", assemble)


def write_matrix_by_year(spark: SparkSession, tables: Tables, path: str) -> None:
    """Write the flat matrix partitioned by claim year, unless the output is already complete."""
    if not is_complete(spark, path):
        write_parquet(build_matrix(tables), path, partition_by=["year_mm"])
        mark_complete(spark, path)


def rebuild_year(tables: Tables, path: str, year: str) -> DataFrame:
    """Recompute one year's partition from ``tables`` and return the full stored matrix.

    The partition is overwritten only after all new rows are written. Other years are unaffected.
    """
    year_matrix = build_matrix(tables, [year])
    writer = year_matrix.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, partitionBy="year_mm")
    return read_parquet(year_matrix.sparkSession, path, year_matrix.schema).selectExpr(
        *MATRIX_COLUMNS
    )
