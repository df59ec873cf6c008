"""Check the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, settings_changed
from wardcast.operators.membership import filter_by_keys
from wardcast.plans.features import queries
from wardcast.plans.features.matrix import build_matrix, build_matrix_spine
from wardcast.plans.maintenance.late_claims import diff_features
from wardcast.plans.outcomes.queries import member_month_panel, top_utilizers
from wardcast.plans.quality.quarantine import with_validation_errors
from wardcast.sources.file_lines import bind_to_headers
from wardcast.sources.parquet import ParquetTables, stage

# Simulate large tables: disable auto-broadcast and lower the skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.files.minPartitionNum": 8,
}


@pytest.fixture
def flooded(spark, small_dir, tmp_path):
    """Yield a factory that returns the sample tables with one table skewed by a hot key."""

    def make_skewed_tables(name, key_column="memberid", hot_key=10_000_000_000):
        tables = dict(ParquetTables(spark, small_dir))
        copy_index = F.explode(
            F.sequence(F.lit(0), F.lit(60_000 // tables[name].count()))
        )
        hot_df = (
            tables[name]
            .withColumns({key_column: F.lit(hot_key), "copy": copy_index})
            .drop("copy")
        )
        return {
            **tables,
            name: stage(tables[name].union(hot_df), str(tmp_path), partitions=8),
        }

    with settings_changed(spark, LARGE_SCALE_CONF):
        yield make_skewed_tables


def count_skew_joins(df):
    df.toArrow()
    return get_physical_plan(df).count("skew=true")


def test_hot_key_in_outcomes_triggers_both_skew_joins(flooded):
    assert count_skew_joins(build_matrix(flooded("hospital_days_y2"))) == 2


def test_hot_key_in_members_triggers_skew_join(flooded):
    assert count_skew_joins(build_matrix_spine(flooded("members"))) == 1


def test_hot_key_in_claim_validation_triggers_skew_join(flooded):
    tables = flooded("claims")
    assert (
        count_skew_joins(with_validation_errors(tables["claims"], tables["members"]))
        == 1
    )


def test_large_file_triggers_skew_join_with_headers(flooded):
    lines_df = flooded("claim_csv_lines", "file_name", "huge.csv")["claim_csv_lines"]
    filtered_df = lines_df.filter("file_name <> 'huge.csv' OR line_no > 1")
    assert count_skew_joins(bind_to_headers(filtered_df, ["memberid"])) == 1


def test_hot_key_in_late_claim_lookup_triggers_skew_join(flooded):
    feed_df = flooded("claim_feed")["claim_feed"]
    assert (
        count_skew_joins(filter_by_keys(feed_df, feed_df.select("memberid").distinct()))
        == 1
    )


def test_late_claim_diff_preaggregates_extract_before_shuffle(flooded):
    tables = flooded("claims")
    plan = get_physical_plan(diff_features(tables["claims"], tables["claim_feed"]))
    assert set(re.findall(r"(\w+Join) .*LeftSemi", plan)) == {"BroadcastHashJoin"}
    assert not re.search(
        r"Exchange hashpartitioning.*\n\W*(Filter|FileScan|Union)", plan
    )


def test_claims_are_preaggregated_before_every_shuffle_and_never_collected(
    spark, small_dir
):
    plan = get_physical_plan(queries.claim_features(spark, small_dir))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n\W*(\w+)", plan)
    assert shuffle_inputs == ["HashAggregate"] * 3
    assert not re.search("Expand|collect_|Broadcast|Python", plan)


def test_training_scans_push_down_year_filter_and_prune_columns(spark, small_dir):
    with settings_changed(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(queries.model_inputs(spark, small_dir))
    scans = re.findall(r"FileScan.*/(?:claims|drug_counts|lab_counts)\.parquet.*", plan)
    assert scans and all(
        "In(claim_year, [Y1,Y2]), IsNotNull(memberid)" in scan for scan in scans
    )
    assert "struct<memberid:bigint,claim_year:string,drugcount:string>" in plan
    assert "target_members" not in plan


def test_matrix_projection_prunes_unused_claim_columns(spark, small_dir):
    projected_df = build_matrix(ParquetTables(spark, small_dir)).select(
        "no_claims", "dsfs_max", "ps1"
    )
    with settings_changed(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        schemas = re.findall(
            r"/claims\.parquet.*ReadSchema: (.*)", get_physical_plan(projected_df)
        )
    assert schemas == [
        "struct<memberid:bigint,claim_year:string,placesvc:string,dsfs:string>"
    ]


def test_top_utilizers_applies_window_limit_before_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit.*Partial", get_physical_plan(top_utilizers(spark, small_dir))
    )


def test_member_month_panel_shuffles_once(spark, small_dir):
    assert (
        get_physical_plan(member_month_panel(spark, small_dir)).count("Exchange") == 1
    )


def test_claims_are_not_shuffled_when_members_exceed_broadcast_threshold(
    spark, small_dir
):
    tables = ParquetTables(spark, small_dir)
    extra_ids_df = spark.range(200_000).selectExpr("xxhash64(id) AS memberid")
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        validated_df = with_validation_errors(
            tables["claims"], tables["members"].select("memberid").union(extra_ids_df)
        )
        assert "Exchange hashpartitioning" not in get_physical_plan(validated_df)
