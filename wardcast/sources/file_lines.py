"""Read batches of CSV files whose headers may differ from file to file.

Spark's CSV reader applies one header to all files. This module instead loads numbered lines
(``file_name``, 1-based ``line_no``, ``line_text``) and joins each line to its file's header.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardcast.functions.parsing import (
    csv_field_value,
    split_csv_line,
    strip_carriage_return,
)
from wardcast.sources.workspace import materialize

_BYTE_ORDER_MARK = "﻿"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under a path as numbered lines, using each URI as ``file_name``.

    Large files are read in parallel blocks. Line numbers are derived from per-block line counts,
    so the lines themselves never need to be sorted.
    """
    block_keys = ["file_name", "_block"]
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line_text"),
    )
    lines_df = materialize(lines_df, "lines")
    block_stats_df = lines_df.groupBy(*block_keys).agg(
        F.count("*").alias("_lines"), F.max("_id").alias("_last_id")
    )
    last_line_no = F.sum("_lines").over(
        Window.partitionBy("file_name").orderBy("_block")
    )
    offsets_df = block_stats_df.select(
        *block_keys, (last_line_no - F.col("_last_id")).alias("_shift")
    )
    return lines_df.join(materialize(offsets_df, "blocks"), block_keys).select(
        "file_name", (F.col("_id") + F.col("_shift")).alias("line_no"), "line_text"
    )


def bind_to_headers(
    lines_df: DataFrame,
    columns: Sequence[str],
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse the requested columns from each data line as strings and add validation metadata.

    Each column maps to the first header field matching its name or one of its ``aliases``, ignoring
    case, and is null if missing from the file or line. ``header_width`` is the header's field count
    (null if the file has no line 1), ``width`` is the line's, and ``is_empty`` flags blank lines.
    """
    line_text = strip_carriage_return(F.col("line_text"))
    headers_df = materialize(
        _header_positions(lines_df, columns, aliases or {}), "headers"
    )
    data_lines_df = lines_df.filter(F.col("line_no") > 1).join(
        headers_df, "file_name", "left"
    )
    return data_lines_df.withColumn("_fields", split_csv_line(line_text)).select(
        *lines_df.columns,
        "header_width",
        F.size("_fields").alias("width"),
        F.col("line_text").isin("", "\r").alias("is_empty"),
        *[
            csv_field_value(F.try_element_at("_fields", f"_{column}_position")).alias(
                column
            )
            for column in columns
        ],
    )


def _header_positions(
    lines_df: DataFrame, columns: Sequence[str], aliases: Mapping[str, str]
) -> DataFrame:
    """Return each file's header field count and the 1-based position of each column."""
    header = F.regexp_replace(
        strip_carriage_return(F.col("line_text")), f"^{_BYTE_ORDER_MARK}", ""
    )
    header_names = F.transform(
        split_csv_line(header), lambda field: F.lower(csv_field_value(field))
    )
    position_cols = []
    for column in columns:
        accepted_names = [
            column,
            *(alias for alias, target in aliases.items() if target == column),
        ]
        match_positions = F.array_remove(
            F.array(*[F.array_position("_names", name) for name in accepted_names]), 0
        )
        position_cols.append(
            F.array_min(match_positions).cast("int").alias(f"_{column}_position")
        )
    headers_df = lines_df.filter(F.col("line_no") == 1).select(
        "file_name", header_names.alias("_names")
    )
    return headers_df.select(
        "file_name", F.size("_names").alias("header_width"), *position_cols
    )
