"""Register catalog views and tables for analyst queries and downstream jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def publish_views(views: Mapping[str, DataFrame]) -> None:
    """Create or replace a temporary view for each DataFrame."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def save_table(
    df: DataFrame, name: str, path: str | None = None, replace: bool = False
) -> DataFrame:
    """Save a DataFrame as a Parquet catalog table and read it back by name.

    If the table exists, the call fails without modifying it unless ``replace`` is set. If ``path``
    is omitted, the files are written to the catalog's warehouse directory.
    """
    writer = df.write.format("parquet").mode(
        "overwrite" if replace else "errorifexists"
    )
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)
