"""Completion markers for Parquet folders, allowing interrupted jobs to resume.

Output is valid only once its marker file, written after the data, exists. Spark's own ``_SUCCESS``
marker is not used because deployments can disable it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardcast.sources import filesystem
from wardcast.sources.parquet import read_parquet, stage

COMPLETION_MARKER = "_COMPLETE"


def write_with_marker(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite any previous output, write the completion marker and read the data back."""
    staged_df = stage(df, folder)
    mark_complete(df.sparkSession, folder)
    return staged_df


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the marker indicating that all of a folder's data has been written."""
    filesystem.create(spark, f"{folder}/{COMPLETION_MARKER}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a completion marker."""
    return filesystem.exists(spark, f"{folder}/{COMPLETION_MARKER}")


def list_complete_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the complete folders directly under ``parent``."""
    return [
        marker.split("/")[-2]
        for marker in filesystem.glob(spark, f"{parent}/*/{COMPLETION_MARKER}")
    ]


def reuse_or_build(
    spark: SparkSession, parent: str, name: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Return a stage's stored output, building it only if no previous run completed it."""
    if is_complete(spark, f"{parent}/{name}"):
        return read_parquet(spark, f"{parent}/{name}")
    return write_with_marker(build_fn(), f"{parent}/{name}")
