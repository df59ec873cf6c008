"""Tests for text quality metrics and the likelihood ratio against reference implementations."""

import math
import random
from collections import Counter

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_low_quality_text,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows
from wardcast.llm.quality_rules import LikelihoodRatio, evaluate_documents

NEUTRAL_MODEL = LikelihoodRatio((0,))


def expected_row(doc_id, text):
    metrics = brute_force.compute_text_metrics(text)
    failed = metrics[0] < 20 or 100 * metrics[4] > 30 * metrics[0]
    return doc_id, *metrics, failed, not failed, 0.0


def test_metrics_match_brute_force(spark):
    rng, fragments = random.Random(0), ["a ", "b ", "a\n", "#é ", "\n", " \r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(400)]
    unique = [f"w{n}" for n in range(60)]
    texts += [" ".join(unique[:n] + unique[:9]) for n in (10, 11, 50, 51)] + [
        "a " * 8,
        "a " * 9,
    ]
    results = evaluate_documents(documents(spark, texts), NEUTRAL_MODEL)
    assert_same_rows(results, [expected_row(*row) for row in enumerate(texts)])


def test_applies_only_rules_to_edge_cases_without_trusted_text(spark):
    docs = make_edge_case_documents(spark)
    results = evaluate_documents(docs, LikelihoodRatio.fit(docs, docs.limit(0)))
    assert_same_rows(
        results, [expected_row(doc_id, text) for doc_id, text, _ in EDGE_CASE_ROWS]
    )


def test_score_is_mean_ngram_log_ratio(spark):
    def get_ngrams(text):
        words = text.split()
        return [*words, *[(word[-2:],) for word in words], *zip(words, words[1:])]

    texts = ["red fox red hen", "red hen", "buy!! now!! buy!!"]
    raw, trusted = (
        Counter(g for text in corpus for g in get_ngrams(text))
        for corpus in (texts, texts[:2])
    )
    expected = {g: trusted.total() * raw[g] / raw.total() for g in raw}
    log_ratios = {
        g: round(math.log((trusted[g] + 1) / (expected[g] + 1)), 4) for g in raw
    }
    docs = documents(spark, texts)
    model = LikelihoodRatio.fit(docs, docs.filter("doc_id < 2"), smoothing=1.0)
    means = [
        (sum(map(log_ratios.get, get_ngrams(text))) / len(get_ngrams(text)),)
        for text in texts
    ]
    assert_same_rows(evaluate_documents(docs, model).select("log_ratio"), means)


def test_rejects_low_quality_text_and_accepts_prose_outside_trusted_set(spark):
    docs = documents(
        spark,
        [
            generate_low_quality_text(n) if n % 5 == 0 else generate_prose(n)
            for n in range(600)
        ],
    )
    model = LikelihoodRatio.fit(docs, docs.filter("doc_id < 300 AND doc_id % 5 > 0"))
    results = evaluate_documents(docs.filter("doc_id >= 300"), model).select(
        "doc_id", "kept"
    )
    assert_same_rows(results, [(n, n % 5 > 0) for n in range(300, 600)])
