"""Small test corpora. All text is synthetic."""

import random

from tests.support import make_dataframe

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = ("key", "words", "score", "node", "size", "row", "count", "hash")

_SYLLABLES = "an be cho del en fi gor hu is jé ka lo mi nu or pa qui ro sa tü".split()
_COMMON_WORDS = "the of and to a in is it that with".split()


def generate_prose(seed, length=60):
    """Generate sentences that mix pseudowords with common English words."""
    rng, words = random.Random(seed), []
    for _ in range(length):
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.35 else pseudoword
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ",", "."], [16, 1, 2])[0])
    return " ".join(words)


def generate_low_quality_text(seed, length=60):
    """Generate prose degraded by all-caps exclamations, symbol spam or repetition."""
    words = generate_prose(seed, length).split()
    variants = [
        [f"{w.upper()}!!" for w in words],
        [f"{w}$$$" for w in words],
        words[:2] * length,
    ]
    return " ".join(variants[seed % 3])


EDGE_CASE_ROWS = [
    (1, generate_prose(1), "a"),
    (1, generate_prose(1), "a"),
    (1, generate_prose(2), "b"),
    (None, generate_prose(3), None),
    (2, None, "a"),
    (3, "", "b"),
    (4, " \t\n\x0b\x0c\r", None),
    (5, "É é \U0001f600 \x00 \x1c İ", ""),
    (-(2**63), "one", "a"),
    (2**63 - 1, generate_prose(4, 30_000), "b"),
    (6, "x" * 300_000, "a"),
]


def documents(spark, texts):
    """Create a DataFrame from an ID-to-text dict, or from a sequence with IDs starting at 0."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_dataframe(spark, "doc_id long, text string", rows)


def make_edge_case_documents(spark):
    """Create documents with nulls, empty/long texts, duplicate rows/IDs and conflicting columns."""
    df = make_dataframe(
        spark, "doc_id long, text string, source string", EDGE_CASE_ROWS
    )
    return df.selectExpr("*", *[f"'extra' AS {name}" for name in CONFLICTING_COLUMNS])
