"""Test that inputs above the per-task row limit give the same results with bounded task sizes."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, run_sql
from wardcast.operators import grouping
from wardcast.plans.features import queries as features
from wardcast.plans.ingest import queries as ingest
from wardcast.plans.maintenance import queries as maintenance
from wardcast.plans.monitoring import queries as monitoring
from wardcast.plans.outcomes import queries as outcomes
from wardcast.plans.quality import queries as quality
from wardcast.plans.sql_definitions import load_duckdb_sql

QUERIES = [
    monitoring.feature_profile,
    quality.vendor_repeat_billing,
    ingest.claim_features_table,
    features.model_inputs,
    quality.category_vocabulary,
    features.feature_matrix,
    outcomes.member_month_panel,
    maintenance.matrix_year_backfill,
    features.provider_year_features,
]


@pytest.mark.parametrize("size", [20_000, 100_000])
def test_task_size_is_bounded_and_hot_keys_are_aggregated_map_side(
    spark, monkeypatch, size
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 2_000)
    df = spark.range(size).selectExpr("if(id % 4 = 0, nullif(id % 8, 0), id) AS key")

    def count_by_key(subset_df):
        return (
            subset_df.groupBy("key").count().withColumn("task", F.spark_partition_id())
        )

    counts_df = grouping.aggregate_by_key(df, ["key"], count_by_key)
    assert_same_rows(
        counts_df.filter("count > 1").drop("task"), [(None, size // 8), (4, size // 8)]
    )
    task_sizes = [
        row[1]
        for row in counts_df.filter("count = 1").groupBy("task").count().collect()
    ]
    assert max(task_sizes) <= 2_000 and sum(task_sizes) == size * 3 // 4
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning.*\n\W*(\w+)", get_physical_plan(counts_df)
    )
    assert shuffle_inputs == ["Project", "HashAggregate"]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql_when_repartitioned_by_key(
    spark, odd_dir, monkeypatch, query
):
    df_class = type(spark.range(0))
    repartition_calls = []
    repartition = df_class.repartition
    monkeypatch.setattr(
        df_class,
        "repartition",
        lambda *args: repartition_calls.append(args) or repartition(*args),
    )
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 60)
    assert_same_rows(
        query(spark, odd_dir), run_sql(odd_dir, load_duckdb_sql(query.__name__))
    )
    assert repartition_calls
