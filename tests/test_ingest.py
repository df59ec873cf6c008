"""Tests for the CSV ingestion and export jobs."""

import csv

import pytest
from tests.support import assert_same_rows, make_claim, run_sql, table
from wardcast.cli import main
from wardcast.plans.features.layout import nest_matrix
from wardcast.plans.ingest import lookups, queries
from wardcast.plans.quality.quarantine import quarantine_claims
from wardcast.plans.sql_definitions import load_duckdb_sql
from wardcast.sources.parquet import ParquetTables


def test_code_lookups_add_descriptions_and_preserve_row_count(spark, tmp_path):
    csv_contents = {
        "condition_groups": 'PrimaryConditionGroup,Description\r\nAMI,"Heart, ""acute""\né"\r\n',
        "procedure_groups": 'Description,ProcedureGroup\r\nVisit,EM\r\n"",SO\r\n',
    }
    code_lists = {}
    for name, content in csv_contents.items():
        (tmp_path / name).write_bytes(content.encode())
        code_lists[name] = lookups.read_code_list(spark, name, str(tmp_path / name))
    claims = [
        make_claim(),
        make_claim(),
        make_claim(memberid=None, primaryconditiongroup="ami", proceduregroup="SO"),
    ]
    enriched_row = (1, "Y1", "AMI", 'Heart, "acute"\né', "EM", "Visit")
    assert_same_rows(
        lookups.describe_claims(table(spark, "claims", claims), code_lists),
        [enriched_row, enriched_row, (None, "Y1", "ami", None, "SO", None)],
    )


def test_union_of_quarantined_and_valid_claims_equals_input(spark, odd_dir, tmp_path):
    tables = ParquetTables(spark, odd_dir)
    quarantined_df, valid_df = quarantine_claims(
        tables["claims"], tables["members"], str(tmp_path / "out")
    )
    assert not valid_df.isEmpty()
    assert_same_rows(quarantined_df.drop("faults").union(valid_df), tables["claims"])


def test_ad_hoc_sql_can_query_decoded_claims(spark, odd_dir):
    statement = "SELECT DISTINCT paydelayi FROM claims WHERE paydelay = '162+'"
    assert_same_rows(queries.sql_over_views(spark, odd_dir, statement), [(162,)])


class TestCommandLine:
    def test_query_writes_result(self, spark, odd_dir, tmp_path):
        main(["query", "drug_summary", odd_dir, "--output", str(tmp_path)])
        result_df = spark.read.parquet(f"{tmp_path}/drug_summary")
        assert_same_rows(result_df, run_sql(odd_dir, load_duckdb_sql("drug_summary")))

    def test_query_passes_output_dir_to_job(self, spark, odd_dir, tmp_path):
        main(["query", "csv_line_rejects", odd_dir, "--output", str(tmp_path)])
        subdirs = ("csv_line_rejects", "csv_line_rejects_files/rejected_lines")
        assert_same_rows(
            *(spark.read.parquet(f"{tmp_path}/{subdir}") for subdir in subdirs)
        )

    def test_sql_can_query_derived_tables(self, spark, odd_dir, tmp_path):
        statement = """SELECT memberid, drugcount_max, trainset
                       FROM {} JOIN {} USING (memberid, claim_year)"""
        views = ("Drug_Summary", "label_spine")
        main(["sql", statement.format(*views), odd_dir, "--output", str(tmp_path)])
        spine_sql = f"({load_duckdb_sql('label_spine')}) AS spine(memberid, claim_year)"
        expected = run_sql(
            odd_dir, statement.format(f"({load_duckdb_sql('drug_summary')})", spine_sql)
        )
        assert_same_rows(spark.read.parquet(f"{tmp_path}/answer"), expected)

    def test_delivery_parses_each_file_with_its_own_header(
        self, spark, tmp_path, capsys
    ):
        (tmp_path / "in").mkdir()
        (tmp_path / "in" / "a.csv").write_text("MemberID,Year\n1,Y1\n\n")
        (tmp_path / "in" / "b.csv").write_text('year,memberid\n"Y,2",2')
        main(["delivery", str(tmp_path / "in"), str(tmp_path)])
        assert capsys.readouterr().out == "2 claims staged, 1 faulty lines\n"
        staged_df = spark.read.parquet(f"{tmp_path}/delivered_claims")
        assert_same_rows(
            staged_df.select("memberid", "claim_year"), [(1, "Y1"), (2, "Y,2")]
        )

    def test_help_lists_the_queries(self, capsys):
        with pytest.raises(SystemExit):
            main(["query", "--help"])
        assert "feature_matrix\n    Every listed member-year" in capsys.readouterr().out
