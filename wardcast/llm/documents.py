"""Look up documents by a compact join key, so that operators can avoid shuffling the text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.sources.parquet import read_parquet
from wardcast.sources.workspace import materialize_coalesced

# With a few numeric columns per row, the broadcast hash table takes tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table stored at ``{folder}/{name}.parquet``."""
    return read_parquet(spark, f"{folder}/{name}.parquet")


def document_key(docs: DataFrame) -> Column:
    """Build a composite key of id and text hash to distinguish rows with duplicate or null ids."""
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash")
    )


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize fixed-width rows for a join with a larger table."""
    return broadcast_if_small(materialize_coalesced(df, "lookup"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark stored rows for broadcast if they number at most ``MAX_BROADCAST_ROWS``.

    Beyond that a join shuffles both sides afresh, which lets adaptive execution split a hot key.
    """
    return df.hint("broadcast" if df.count() <= MAX_BROADCAST_ROWS else "merge")


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop documents whose ``key`` appears in ``exclusions``, preserving all columns."""
    keys = materialize_lookup_table(exclusions.select("key").distinct())
    return docs.join(keys, document_key(docs) == keys["key"], "left_anti")


def deduplicate_documents(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Keep one row per key, given the ``key`` of every row. Only duplicate rows are aggregated."""
    duplicate_keys = materialize_lookup_table(
        row_keys.groupBy("key").count().filter("count > 1").select("key")
    )
    if duplicate_keys.isEmpty():
        return docs
    is_duplicate = document_key(docs) == duplicate_keys["key"]
    deduplicated = (
        docs.join(duplicate_keys, is_duplicate, "left_semi")
        .select(document_key(docs).alias("key"), F.struct("*").alias("row"))
        .groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return docs.join(duplicate_keys, is_duplicate, "left_anti").union(
        deduplicated.select("row.*")
    )
