"""Tests for the k-NN classifier: accuracy on unlabelled rows and parity with a NumPy reference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_low_quality_text,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, make_dataframe
from wardcast.llm.latent_semantics import term_frequencies
from wardcast.llm.quality_classifier import QualityClassifier, KnnSettings

LABELS_SCHEMA = "doc_id long, quality int"
TEXTS = [
    generate_low_quality_text(n, 20 + n) if n % 5 == 0 else generate_prose(n, 20 + n)
    for n in range(240)
]
TRAINING_LABELS = [(n, int(n % 5 > 0)) for n in range(120)]


@pytest.fixture(scope="module")
def classifier(spark):
    return QualityClassifier.fit(
        documents(spark, TEXTS), make_dataframe(spark, LABELS_SCHEMA, TRAINING_LABELS)
    )


def score_documents(classifier, docs):
    return docs.select("doc_id", classifier.score(F.col("text")).alias("score"))


def test_drops_only_low_quality_unlabelled_documents(spark, classifier):
    accepted = classifier.keep_accepted(documents(spark, TEXTS).filter("doc_id >= 120"))
    assert_same_rows(
        accepted.select("doc_id"), [(n,) for n in range(120, 240) if n % 5]
    )


def test_scores_match_full_svd_and_brute_force_knn(spark, classifier):
    x = term_frequencies(pa.array(TEXTS))
    x *= 1 + np.log((1 + len(x)) / (1 + (x > 0).sum(axis=0)))
    vectors = x @ np.linalg.svd(x, full_matrices=False)[2][:32].T
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    for doc_id, vector in enumerate(vectors):
        cosines, labels = zip(
            *sorted((vector @ vectors[n], label) for n, label in TRAINING_LABELS)[-25:]
        )
        expected.append(
            (doc_id, float(np.average(labels, weights=np.array(cosines) ** 8)))
        )
    assert_same_rows(
        score_documents(classifier, documents(spark, TEXTS).repartition(3)), expected
    )


def test_caps_number_of_training_examples(spark):
    duplicate_id_docs = documents(spark, TEXTS).withColumn(
        "doc_id", F.col("doc_id") % 30
    )
    model = QualityClassifier.fit(
        duplicate_id_docs,
        make_dataframe(spark, LABELS_SCHEMA, TRAINING_LABELS),
        KnnSettings(20),
    )
    assert model.voters.value.vectors.shape == (20, 32)


def test_handles_edge_case_rows_and_labels(spark):
    labels = [(1, 1), (1, 1), (1, 0), (1, 1), (1, None), (None, 0), (99, 0), (6, 7)]
    docs = make_edge_case_documents(spark)
    model = QualityClassifier.fit(docs, make_dataframe(spark, LABELS_SCHEMA, labels))
    expected = [
        (doc_id, 0.75 * bool(brute_force.words(text)))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(score_documents(model, docs), expected)
    assert model.keep_accepted(docs).columns == docs.columns


def test_rejects_only_empty_texts_without_training_examples(spark):
    model = QualityClassifier.fit(
        documents(spark, []), make_dataframe(spark, LABELS_SCHEMA, [])
    )
    assert_same_rows(
        score_documents(model, documents(spark, ["word", None])), [(0, 1.0), (1, 0.0)]
    )
    assert score_documents(model, documents(spark, [])).isEmpty()
