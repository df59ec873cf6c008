"""Test incremental summary updates and the key filter that selects the rows to update."""

from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_same_rows, table
from wardcast.operators.membership import filter_by_keys, bloom_filter_by_keys
from wardcast.operators.summaries import summarize
from wardcast.operators.summary_updates import (
    counted_values,
    extend_summary,
    extensible_summary,
)
from wardcast.plans.features.claims import MEMBER_SPECS, decode_claims
from wardcast.schemas import MEMBER_YEAR
from wardcast.sources.workspace import materialize


def test_incremental_summary_matches_full_recompute(spark):
    claims = generate_edge_case_tables()["claims"]
    existing_df = decode_claims(table(spark, "claims", claims[150:]))
    new_df = decode_claims(table(spark, "claims", claims[:150]))
    state_dfs = [
        materialize(summarizer(existing_df, MEMBER_YEAR, MEMBER_SPECS), "summary")
        for summarizer in (extensible_summary, counted_values)
    ]
    new_counts_df = (
        new_df.groupBy(*MEMBER_YEAR).count().withColumnRenamed("count", "added")
    )
    recomputed_df = summarize(existing_df.union(new_df), MEMBER_YEAR, MEMBER_SPECS)
    assert_same_rows(
        extend_summary(*state_dfs, new_df, MEMBER_YEAR, MEMBER_SPECS),
        new_counts_df.join(recomputed_df, list(MEMBER_YEAR)),
    )


def test_key_filters_keep_all_matches_with_few_false_positives(spark):
    df = spark.range(300_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 3 = 0")
    assert filter_by_keys(df, keys_df).count() == 100_000
    assert 100_000 <= bloom_filter_by_keys(df, keys_df).count() < 100_100
