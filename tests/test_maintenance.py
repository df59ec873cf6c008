"""Persisted tables stay correct after reruns, out-of-order batches and failures."""

from collections import ChainMap

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_message, run_sql, table
from wardcast.plans.features.claims import summarize_claims
from wardcast.plans.features.layout import nest_matrix
from wardcast.plans.features.matrix import BLOCKS
from wardcast.plans.maintenance import feed, queries, stored_matrix
from wardcast.plans.sql_definitions import load_duckdb_sql
from wardcast.schemas import MEMBER_YEAR
from wardcast.sources.parquet import ParquetTables


def list_data_files(directory):
    return set(directory.glob("*.parquet"))


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 1, 0, 0)])
def test_claim_store_merge_is_idempotent_and_order_independent(spark, tmp_path, order):
    batches = [
        [
            make_message(1, 10),
            make_message(2, 20),
            make_message(3, 30),
            make_message(9, 40),
        ],
        [
            make_message(4, 10, 2, pcp=None),
            make_message(5, 20, 2, voided=True),
            make_message(6, 30, 2, voided=True),
        ],
        [
            make_message(7, 30, 3, pcp="back"),
            make_message(8, 40, pcp="earlier message"),
        ],
    ]
    store = feed.ClaimStore(spark, str(tmp_path))
    for index in order:
        store.merge(table(spark, "claim_feed", batches[index]))
    assert_same_rows(
        store.current().select("claim_id", "revision", "message_id", "pcp"),
        [(10, 2, 4, None), (30, 3, 7, "back"), (40, 1, 9, "d1")],
    )


def test_backfill_overwrites_only_its_year_partition(spark, odd_dir, tmp_path):
    queries.matrix_year_backfill(spark, odd_dir, str(tmp_path))
    matrix_dir = tmp_path / "feature_matrix"
    before = {
        year: list_data_files(matrix_dir / f"year_mm={year}")
        for year in ("Y1", "Y2", "Y3")
    }
    stored_df = queries.matrix_year_backfill(spark, odd_dir, str(tmp_path))
    unchanged = [
        y
        for y, files in before.items()
        if files == list_data_files(matrix_dir / f"year_mm={y}")
    ]
    assert unchanged == ["Y1", "Y2"]
    assert_same_rows(
        stored_df, run_sql(odd_dir, load_duckdb_sql("matrix_year_backfill"))
    )


def test_failed_build_resumes_from_completed_stages(spark, odd_dir, tmp_path):
    tables = ParquetTables(spark, odd_dir)
    failing_df = tables["drug_counts"].filter(
        F.assert_true(F.col("memberid").isNotNull()).isNull()
    )
    with pytest.raises(PySparkException, match="is not true"):
        stored_matrix.build_resumably(
            spark, ChainMap({"drug_counts": failing_df}, tables), str(tmp_path)
        )
    # Simulate a killed process: data files exist, but there is no completion marker.
    partial_df = BLOCKS["drug_summary"](tables).limit(3)
    partial_df.write.mode("append").parquet(str(tmp_path / "drug_summary"))
    completed_files = list_data_files(tmp_path / "claim_features")

    retry_tables = {"drug_counts": tables["drug_counts"]}
    stored_df = stored_matrix.build_resumably(spark, retry_tables, str(tmp_path))
    assert (
        completed_files
        and list_data_files(tmp_path / "claim_features") == completed_files
    )
    assert_same_rows(
        nest_matrix(stored_df), run_sql(odd_dir, load_duckdb_sql("feature_matrix"))
    )
    assert (
        stored_matrix.build_resumably(spark, {}, str(tmp_path)).count()
        == stored_df.count()
    )
