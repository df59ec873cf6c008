"""Integration tests for the corpus pipeline. The texts and email address are synthetic."""

import corpus_pipeline
from tests.llm.corpus import (
    generate_low_quality_text,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import make_dataframe
from wardcast.sources.workspace import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def write_tables(spark, data_dir, docs, labels, benchmark_items):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_dataframe(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_dataframe(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    texts = {
        n: generate_low_quality_text(n) if n % 5 == 0 else generate_prose(n)
        for n in range(100, 300)
    }
    texts[300] = generate_prose(101) + " again"
    texts[301] = f"{generate_prose(301)} {generate_prose(999, 20)}"
    texts[302] = f"{generate_prose(302)} someone@example.org"
    test_docs = make_dataframe(
        spark, DOCUMENTS_SCHEMA, [(n, text, "planted") for n, text in texts.items()]
    )
    docs = (
        make_edge_case_documents(spark)
        .unionByName(test_docs, allowMissingColumns=True)
        .coalesce(2)
    )
    labels = [(n, int(n % 5 > 0)) for n in range(100, 200)]
    data_dir = write_tables(
        spark, tmp_path, docs, labels, [(1, generate_prose(999, 20))]
    )

    dropped_by_stage = [set(range(100, 300, 5)), {300}, {301}, set()]
    columns, remaining_ids = docs.columns, set(texts)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, dropped_by_stage
    ):
        docs = materialize(stage(spark, docs, data_dir), name)
        remaining_ids -= dropped_ids
        assert docs.columns == columns
        assert {
            row.doc_id for row in docs.filter("source = 'planted'").collect()
        } == remaining_ids

    passages = (
        corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, data_dir)
        .filter("source = 'planted'")
        .collect()
    )
    words = {word for row in passages for word in row.text.split()}
    assert {row.doc_id for row in passages} == remaining_ids
    assert "[EMAIL]" in words and "someone@example.org" not in words


def test_empty_input_returns_empty_mix(spark, tmp_path):
    data_dir = write_tables(
        spark, tmp_path, make_dataframe(spark, DOCUMENTS_SCHEMA, []), [], []
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
