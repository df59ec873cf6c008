"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import assert_same_rows
from wardcast.llm.personal_data import find_spans, redact_documents

REDACTION_CASES = {
    "﻿\U0001f600 a.b@example.org, é 10.0.0.1﻿.": "﻿\U0001f600 [EMAIL], é [IP]﻿.",
    "4111 1111 1111 1111 or 4111 1111 1111 1112": "[CARD] or 4111 1111 1111 1112",
    "4111111111111111 5555555555554444": "[PAN] [PAN]",
    "Amex 3782 822463 10005": "Amex [PAN]",
    "order 378282246310005": "order 378282246310005",
    "+1 (202) 555-0100": "[PHONE]",
    "+1 10.20.30.40 x": "[PHONE] x",
    "+1 202 555 0100@example.org": "[PHONE][EMAIL]",
    "GB82 WEST 1234 5698 7654 32 or GB83WEST12345698765432": "[IBAN] or GB83WEST12345698765432",
    "SSN 078-05-1120": "SSN [SSN]",
    "serial 078-05-1120": "serial 078-05-1120",
    "NPI 1234567893, NPI 1234567890": "NPI [NPI], NPI 1234567890",
    "just 1234567893": "just 1234567893",
    "123456780 (routing)": "[ROUTING] (routing)",
    "call 202-555-0100": "call [TELEPHONE]",
    "call 202-555-0100 or 202-555-0101": "call [TELEPHONE] or [TELEPHONE]",
    "NPI 1234567890, 1234567893": "NPI 1234567890, [NPI]",
    "123456780, 123456780 (bank)": "[ROUTING], [ROUTING] (bank)",
    "figure 202-555-0100": "figure 202-555-0100",
    'API_KEY = "0123456789abcdef0123"': 'API_KEY = "[SECRET]"',
    "commit 0123456789abcdef0123, 1.2.3.256": "commit 0123456789abcdef0123, 1.2.3.256",
    "é a@b.cc " * 20_000: "é [EMAIL] " * 20_000,
}


@pytest.fixture(scope="module")
def spans(spark):
    column = find_spans(F.col("text"))
    return lambda texts: [
        row[0] for row in documents(spark, texts).select(column).collect()
    ]


def test_baseline_pii_spans_match_brute_force(spans):
    fragments = "a é @ . . - + ( ) 0 1 25 256 007 4111 1111 \U0001f600 a@b.c 1.2.3.4 +1202555".split()
    fragments += [" ", "\n", "4111111111111111"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    seen_kinds = set()
    for text, detected in zip(texts, spans(texts)):
        baseline = [
            tuple(span[:3])
            for span in detected
            if span.kind in ("email", "ip", "card", "phone")
        ]
        assert sorted(baseline) == sorted(brute_force.find_baseline_pii_spans(text))
        seen_kinds.update(span[0] for span in baseline)
    assert len(seen_kinds) == 4


def test_context_adjusts_score_without_suppressing_baseline_pii(spans):
    detected = spans(["version 1.2.3.4", "1.2.3.4", "1.2.3.4 is the server"])
    assert [span.score for (span,) in detected] == pytest.approx([0.35, 0.6, 0.95])


def test_context_window_extends_past_other_matches_to_exact_width(spans):
    phone_numbers = "202-555-0100 202-555-0101"
    emoji = "\U0001f600"
    keyword_before = [f"call{emoji * n} {phone_numbers}" for n in (22, 23)]
    keyword_after = [f"{phone_numbers} {emoji * n}call" for n in (2, 3)]
    assert [len(detected) for detected in spans(keyword_before + keyword_after)] == [
        2,
        1,
        2,
        1,
    ]


def test_long_repetitive_inputs_do_not_hang_or_overflow_stack(spans):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "+1" + "." * 200_000,
        "a@b" + ".c" * 100_000,
    ]
    assert [[span.end for span in detected] for detected in spans(texts)] == [
        [],
        [],
        [],
        [200_003],
    ]


def test_redacts_only_confirmed_pii(spark):
    docs = documents(spark, list(REDACTION_CASES)).withColumn("n_chars", F.lit(0))
    expected = [(n, text, len(text)) for n, text in enumerate(REDACTION_CASES.values())]
    assert_same_rows(redact_documents(docs), expected)


def test_edge_case_rows_pass_through_unchanged(spark):
    assert_same_rows(
        redact_documents(make_edge_case_documents(spark)),
        make_edge_case_documents(spark),
    )
