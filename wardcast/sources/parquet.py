"""Read, write and stage Parquet datasets."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardcast import schemas
from wardcast.sources.filesystem import require_replaceable

Tables = Mapping[str, DataFrame]
"""Input tables by name. Jobs accept a plain dict as well as ``ParquetTables``."""


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file, folder or glob pattern. Passing ``schema`` skips schema inference."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet, overwriting previous output. Fails if the folder contains non-Spark files."""
    require_replaceable(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)


def stage(rows: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that the source is parsed only once.

    Set ``partitions`` to repartition before writing, which helps with non-splittable sources.
    """
    write_parquet(rows if partitions is None else rows.repartition(partitions), path)
    return read_parquet(rows.sparkSession, path, rows.schema)


class ParquetTables(Mapping[str, DataFrame]):
    """Lazily loaded mapping of the input tables stored as ``NAME.parquet`` in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return read_parquet(
            self._spark, f"{self._folder}/{name}.parquet", schemas.TABLES[name]
        )

    def __iter__(self) -> Iterator[str]:
        return iter(schemas.TABLES)

    def __len__(self) -> int:
        return len(schemas.TABLES)
