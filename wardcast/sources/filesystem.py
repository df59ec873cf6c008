"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Matches part files, marker and checksum files, and partition folders.
_SPARK_OUTPUT = re.compile(r"part-|[_.]|\w+=")
_COPY_BUFFER_BYTES = 1 << 20


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted URIs that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def list_part_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted URIs of a folder's part files. The path is not treated as a glob."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    files = [status.getPath() for status in file_system.listStatus(path)]
    return sorted(
        file.toString() for file in files if file.getName().startswith("part-")
    )


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if overwriting the path would delete anything but Spark output."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    for status in file_system.listStatus(path) if file_system.exists(path) else []:
        if not _SPARK_OUTPUT.match(name := status.getPath().getName()):
            raise FileExistsError(f"writing to {folder} would delete {name}")


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or folder exists at the URI."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    return file_system.exists(path)


def create(spark: SparkSession, uri: str, content: bytes = b"") -> None:
    """Write a small file, overwriting it if it exists."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    with closing(file_system.create(path, True)) as stream:
        stream.write(bytearray(content))


def can_concatenate(spark: SparkSession, uri: str) -> bool:
    """Return whether the file system supports native concatenation."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    return file_system.hasPathCapability(path, "fs.capability.paths.concat")


def concatenate(spark: SparkSession, target: str, part_uris: Sequence[str]) -> None:
    """Concatenate part files written by this run into ``target``, then delete them.

    Falls back to a buffered copy if the file system does not support native concatenation.
    """
    create(spark, target)
    file_system, path = _resolve_hadoop_path(spark, target)
    sources = [_resolve_hadoop_path(spark, uri)[1] for uri in part_uris]
    if not can_concatenate(spark, target):
        copy_bytes = spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
        with closing(file_system.create(path, True)) as output_stream:
            for source in sources:
                with closing(file_system.open(source)) as input_stream:
                    copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES, False)
    # HDFS concat rejects empty source files, and some other file systems do not delete the sources.
    elif non_empty_sources := [
        source for source in sources if file_system.getFileStatus(source).getLen()
    ]:
        path_class = spark._jvm.org.apache.hadoop.fs.Path
        path_array = spark.sparkContext._gateway.new_array(
            path_class, len(non_empty_sources)
        )
        path_array[:] = non_empty_sources
        file_system.concat(path, path_array)
    for source in sources:
        file_system.delete(source, False)


def delete(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder written by this run."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file."""
    file_system, path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def _resolve_hadoop_path(
    spark: SparkSession, uri: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URI. PySpark has no public API for this."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
