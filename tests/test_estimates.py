"""Test the error bounds of approximate aggregations against exact results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_records
from wardcast.plans.estimates import queries, sketches
from wardcast.plans.features.claims import decode_claims
from wardcast.plans.features.layout import MODEL_FEATURES
from wardcast.plans.monitoring.queries import approx_feature_bins
from wardcast.sources.parquet import ParquetTables


@pytest.fixture(scope="module")
def crowd(spark):
    """Return claims for one provider whose member cardinality far exceeds the sketch capacity."""
    return spark.range(0, 150_000, 1, 4).selectExpr(
        "id DIV 2 AS memberid",
        "'lab' AS providerid",
        "concat('Y', id % 3 + 1) AS claim_year",
    )


def assert_is_quantile(estimate, values, probability, rank_error):
    values = np.asarray(values)
    assert np.isclose(values, estimate, rtol=1e-12, atol=0).any()
    assert np.mean(values <= estimate + 1e-6) >= probability - rank_error
    assert np.mean(values < estimate - 1e-6) <= probability + rank_error


def test_small_distinct_counts_are_exact(spark, odd_dir):
    claims_df = ParquetTables(spark, odd_dir)["claims"].replace(" ", "")
    exact_df = claims_df.groupBy("memberid", "claim_year").agg(
        F.count("*"),
        *[F.count_distinct(column) for column in ("providerid", "vendor", "pcp")],
    )
    assert_same_rows(sketches.estimate_distinct_ids(claims_df), exact_df.collect())


def test_reach_deduplicates_members_across_years(spark, odd_dir, tmp_path):
    claims_df = ParquetTables(spark, odd_dir)["claims"].dropna(
        subset=["providerid", "memberid"]
    )
    periods_df = claims_df.where("claim_year IN ('Y1', 'Y2', 'Y3')").withColumn(
        "period", F.explode(F.array("claim_year", F.lit("all")))
    )
    exact_df = periods_df.groupBy("providerid", "period").agg(
        F.count("*"), F.count_distinct("memberid")
    )
    assert_same_rows(
        queries.approx_member_reach(spark, odd_dir, str(tmp_path)), exact_df.collect()
    )
    sketches_df = spark.read.parquet(f"{tmp_path}/reach_sketches")
    assert_same_rows(sketches.estimate_reach(sketches_df), exact_df.collect())


def test_large_estimates_are_accurate_and_invariant_to_duplicates_and_partitioning(
    crowd,
):
    def estimate_by_period(claims_df):
        reach_df = sketches.estimate_reach(
            sketches.build_yearly_reach_sketches(claims_df)
        )
        return dict(reach_df.select("period", "member_estimate").collect())

    estimates = estimate_by_period(crowd)
    assert estimates == pytest.approx(
        {"Y1": 50_000, "Y2": 50_000, "Y3": 50_000, "all": 75_000}, rel=0.04
    )
    assert estimate_by_period(crowd.union(crowd).repartition(7)) == estimates
    assert estimate_by_period(crowd.coalesce(1)) == estimates


@pytest.mark.parametrize("tables", ["odd_dir", "ample_dir"])
def test_pay_delay_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    delays = {}
    for row in collect_records(decode_claims(ParquetTables(spark, data_dir)["claims"])):
        if row["paydelayi"] is not None:
            delays.setdefault((row["vendor"], row["claim_year"]), []).append(
                row["paydelayi"]
            )
    result = queries.approx_pay_delay_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.delay_count for row in result} == {
        k: len(v) for k, v in delays.items()
    }
    for row in result:
        for name, probability in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert_is_quantile(row[name], delays[row[:2]], probability, 0.01)


def test_heavy_hitters_have_at_least_half_a_percent_of_claims(
    spark, ample_dir, empty_dir
):
    claims = collect_records(ParquetTables(spark, ample_dir)["claims"])
    counts = Counter(
        (column, row[column]) for row in claims for column in queries.ID_COLUMNS
    )
    expected = [
        (column, str(value), row_count)
        for (column, value), row_count in counts.items()
        if value is not None and row_count * 200 >= len(claims)
    ]
    assert_same_rows(queries.approx_heavy_claim_keys(spark, ample_dir), expected)
    assert queries.approx_heavy_claim_keys(spark, empty_dir).isEmpty()


def test_feature_bins_are_deciles_of_the_training_rows(spark, ample_dir, matrix):
    train_pdf = matrix.where("trainset = 1").toArrow().to_pandas()
    cuts = approx_feature_bins(spark, ample_dir).collect()
    assert {cut[:2] for cut in cuts} == {
        (f, k) for f in MODEL_FEATURES for k in range(1, 10)
    }
    for cut in cuts:
        values = train_pdf[cut.feature].dropna()
        assert cut.value_count == len(values)
        assert_is_quantile(cut.cut_value, values, cut.cut_no / 10, 1e-9)
