"""Lookup tables that map condition and procedure codes to descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import codes, schemas
from wardcast.sources.csv_files import read_csv
from wardcast.sources.parquet import Tables

# Lookup table -> (vocabulary, name of the description column added to claims).
CODE_LISTS = {
    "condition_groups": (codes.CONDITIONS, "condition_description"),
    "procedure_groups": (codes.PROCEDURES, "procedure_description"),
}


def read_code_list(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a lookup table from CSV. Descriptions may contain commas, quotes and line breaks."""
    return read_csv(spark, path, schemas.LOOKUPS[table], multiline=True)


def describe_claims(claims: DataFrame, code_lists: Tables) -> DataFrame:
    """Return each claim's keys, codes and code descriptions (null for unmatched codes).

    Spark auto-broadcasts the lookup tables based on file size, so the claims are not shuffled.
    """
    columns = list(schemas.MEMBER_YEAR)
    for table, (vocabulary, output_col) in CODE_LISTS.items():
        descriptions = code_lists[table].select(
            vocabulary.column, F.col("description").alias(output_col)
        )
        claims = claims.join(descriptions, vocabulary.column, "left")
        columns += [vocabulary.column, output_col]
    return claims.select(columns)
