"""Queries that run the operators on a directory of tables, each stored as ``NAME.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm import web_archives
from wardcast.llm.chat_format import format_conversations
from wardcast.llm.class_language_model import ClassLanguageModel
from wardcast.llm.decontamination import flag_contamination
from wardcast.llm.documents import materialize_lookup_table, read_table
from wardcast.llm.expressions import in_fold
from wardcast.llm.html_text import extract_text
from wardcast.llm.mixing import Mix, MixSettings, mix_sources
from wardcast.llm.near_duplicates import group_near_duplicates
from wardcast.llm.personal_data import RECOGNIZERS, find_spans
from wardcast.llm.quality_classifier import MIN_SCORE, QualityClassifier
from wardcast.llm.quality_rules import LikelihoodRatio, evaluate_documents
from wardcast.llm.reply_trees import thread_turns
from wardcast.sources.workspace import scratch_path


def formatted_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the chat template to each conversation and return it with its loss mask spans."""
    return format_conversations(
        thread_turns(read_table(spark, sf_dir, "conversations"))
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document by a vote of its labelled neighbours and predict whether it passes."""
    docs = read_table(spark, sf_dir, "documents")
    classifier = fit_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    scores = docs.select(
        "doc_id",
        _label_is_held_out().alias("held_out"),
        classifier.score(F.col("text")).alias("score"),
    )
    return scores.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, ordered by kind and then by start.

    Also returns counts and a SHA-256 digest of the spans for the kinds that are always reported.
    """
    docs = read_table(spark, sf_dir, "documents")
    base_kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.always]

    def filter_spans(kind: str) -> Column:
        return F.filter("found", lambda span: span["kind"] == kind)

    def format_spans(kinds: list[str]) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return docs.select("doc_id", find_spans(F.col("text")).alias("found")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(base_kinds), 256).alias("base_sha256"),
        format_spans([recognizer.kind for recognizer in RECOGNIZERS]).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    docs = read_table(spark, sf_dir, "documents")
    return flag_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return group_near_duplicates(read_table(spark, sf_dir, "documents")).drop("key")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(read_table(spark, sf_dir, "documents")).usage()


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of each page."""
    return extract_text(read_table(spark, sf_dir, "pages"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages with payload deduplication and list the resulting records."""
    archive_dir = scratch_path(spark, "archives")
    web_archives.write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    records = web_archives.read_archives(spark, archive_dir, payloads=False)
    return web_archives.resolve_revisits(records).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quality metrics and filter results, using documents labelled good as trusted text."""
    docs = read_table(spark, sf_dir, "documents")
    trusted_ids = (
        read_table(spark, sf_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
        .distinct()
    )
    trusted_docs = docs.join(
        materialize_lookup_table(trusted_ids), "doc_id", "left_semi"
    )
    return evaluate_documents(docs, LikelihoodRatio.fit(docs, trusted_docs))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model trained on six of seven folds."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(F.col("doc_id"), folds=7, fold=2)
    scores = ClassLanguageModel.fit(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Fit the quality classifier, holding out a quarter of the labels to measure accuracy."""
    return QualityClassifier.fit(docs, labels.filter(~_label_is_held_out()))


def build_training_mix(docs: DataFrame) -> Mix:
    """Build a mix of 1.5x the corpus size, cycling source weights 3, 1, 2, for at most 2 epochs."""
    return mix_sources(docs, (3, 1, 2), MixSettings(volume=1.5, max_epochs=2))


def _label_is_held_out() -> Column:
    return in_fold(F.col("doc_id"), folds=4, fold=2)
