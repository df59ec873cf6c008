"""Incremental jobs over a directory of Parquet tables.

If no output location is given, jobs write to a new directory under ``spark.checkpoint.dir``.
"""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession

from wardcast.codes import TARGET_YEAR
from wardcast.plans.features import layout
from wardcast.plans.features.claims import summarize_claims
from wardcast.plans.maintenance import feed, late_claims, stored_matrix
from wardcast.schemas import MEMBER_YEAR
from wardcast.sources.parquet import ParquetTables
from wardcast.sources.workspace import materialize, scratch_path


def claim_feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored table in monthly batches and return the active claims."""
    store = feed.ClaimStore(
        spark, f"{output_dir or scratch_path(spark, 'feed')}/feed_claims"
    )
    feed.merge_by_month(store, ParquetTables(spark, data_dir)["claim_feed"])
    return store.current()


def matrix_year_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: str = TARGET_YEAR,
) -> DataFrame:
    """Backfill one year of the matrix with late claims, writing the full matrix first if needed."""
    tables = ParquetTables(spark, data_dir)
    path = f"{output_dir or scratch_path(spark, 'backfill')}/feature_matrix"
    stored_matrix.write_matrix_by_year(spark, tables, path)
    feed_claims = materialize(feed.get_current_claims(tables["claim_feed"]), "late")
    claims = feed.union_late_claims(tables["claims"], feed_claims)
    updated_tables = ChainMap({"claims": claims}, tables)
    return layout.nest_matrix(stored_matrix.rebuild_year(updated_tables, path, year))


def late_claims_feature_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each claim feature changed by the feed's late claims."""
    tables = ParquetTables(spark, data_dir)
    return late_claims.diff_features(tables["claims"], tables["claim_feed"])
