"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

What is stored there survives the loss of any executor. Returned DataFrames may read from it, so
only ``temporary`` tables are deleted: the deployment expires an application's folder after it ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardcast.sources import filesystem
from wardcast.sources.parquet import stage

_PARTITIONS_PER_TASK = 32


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="wardcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a path in the shared folder that is unique across calls and applications."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/wardcast-{app_id}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute a DataFrame once by writing it to a scratch path and reading it back.

    This truncates the lineage, enables downstream column pruning, and gives Spark accurate size
    statistics, so that it broadcasts the result in a join only if it is actually small.
    """
    return stage(rows, scratch_path(rows.sparkSession, purpose))


def materialize_coalesced(rows: DataFrame, purpose: str) -> DataFrame:
    """Apply ``coalesce_partitions`` and materialize. For results far smaller than the inputs."""
    return materialize(coalesce_partitions(rows), purpose)


@contextmanager
def temporary(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame within a ``with`` block and delete its scratch folder on exit."""
    folder = scratch_path(rows.sparkSession, purpose)
    try:
        yield stage(rows, folder)
    finally:
        filesystem.delete(rows.sparkSession, folder)


def coalesce_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce to fewer partitions, targeting at least one per core.

    Shuffle partitions are sized for the largest table. For IDs and counts derived from it, the
    overhead of a file or Python call per partition would far exceed the cost of the data itself.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_cores = spark.sparkContext.defaultParallelism
    return rows.coalesce(max(num_cores, shuffle_partitions // _PARTITIONS_PER_TASK))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage, preserving partitioning and row order within each partition."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()
