"""Tests for the LLM queries on sample and empty tables."""

import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, get_physical_plan
from wardcast.llm import queries
from wardcast.llm.__main__ import QUERIES, main
from wardcast.llm.documents import read_table

TABLES = ("documents", "labels", "benchmark", "pages", "conversations")
SQL = {
    path.stem: path.read_text() for path in Path(queries.__file__).parent.glob("*.sql")
}


@pytest.fixture(scope="module")
def no_rows_dir(small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_rows")
    for name in TABLES:
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql_on_shared_columns(spark, small_dir, name):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
        expected = conn.sql(SQL[name]).to_arrow_table()
    assert_same_rows(
        QUERIES[name](spark, small_dir).select(expected.column_names), expected
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_no_rows(spark, no_rows_dir, name):
    assert QUERIES[name](spark, no_rows_dir).collect() == []


def test_quality_scores_predict_holdout_labels_without_leakage(
    spark, small_dir, tmp_path
):
    scores_df = queries.quality_scores(spark, small_dir)
    labelled_df = read_table(spark, small_dir, "labels").join(scores_df, "doc_id")
    assert (
        labelled_df.filter("held_out")
        .selectExpr("avg(int(quality = predicted))")
        .first()[0]
        >= 0.9
    )
    flipped_df = labelled_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores_df)


@pytest.mark.parametrize(
    "query", [queries.personal_data_spans, queries.quality_verdicts]
)
def test_text_queries_avoid_document_shuffles_and_python_udfs(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert not re.search("Python|Arrow", plan)
    assert set(re.findall(r"Exchange.*\n\W*(\w+)", plan)) <= {"HashAggregate"}
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["page_texts", small_dir, f"{tmp_path}/out"])
    texts_df = spark.read.parquet(f"{tmp_path}/out")
    assert texts_df.count() == read_table(spark, small_dir, "pages").count()
    assert texts_df.filter("text = '' OR text LIKE '%</%'").isEmpty()
