"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns. Empty input
produces empty output. See the operators in ``wardcast.llm`` for null and duplicate row handling.
"""

from pyspark.sql import DataFrame, SparkSession

from wardcast.llm.decontamination import drop_contaminated
from wardcast.llm.documents import read_table
from wardcast.llm.near_duplicates import drop_near_duplicates
from wardcast.llm.personal_data import redact_documents
from wardcast.llm.queries import fit_quality_classifier, build_training_mix
from wardcast.sources.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    return fit_quality_classifier(
        docs, read_table(spark, sf_dir, "labels")
    ).keep_accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest ID per group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``, without dropping any documents."""
    return redact_documents(docs)


def mix_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the passages packed into the training shards' blocks, in training order."""
    return build_training_mix(docs).passages()


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
