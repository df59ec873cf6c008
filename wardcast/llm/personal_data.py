"""Detect and redact personal data (PII).

A regex finds candidate spans, a validator checks them, and context words raise or lower each span's
score. Everything is a single column expression, so there is no shuffle and no Python UDF.
"""

import codecs
import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm import checksums
from wardcast.llm.checksums import Validator, make_digit_validator
from wardcast.llm.expressions import let, null_to_empty, exclusive_scan

MIN_SCORE = 0.5

_CHARS_BEFORE = 40
_CHARS_AFTER = 20
_CONTEXT_BOOST = 0.35
_CONTEXT_PENALTY = 0.25
# Keywords suggesting that a nearby number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = "build invoice isbn order part serial sku tracking version"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    ``context`` lists space-separated keywords that boost a match's score. If ``always`` is set,
    valid matches are reported regardless of score, even when nested in another span.
    """

    kind: str
    pattern: str
    score: float
    context: str
    validator: Validator | None = None
    always: bool = False


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflow on long runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "contact email mail mailto",
        always=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.6,
        "address client host ip server",
        checksums.has_byte_parts,
        always=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.8,
        "card credit debit mastercard payment visa",
        make_digit_validator(16, 19, checksums.passes_luhn),
        always=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        "call cell fax mobile phone tel telephone",
        make_digit_validator(8, 15),
        always=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        0.8,
        "account bank iban transfer",
        checksums.passes_mod_97,
    ),
    # Primary account number: covers cards with 14 or 15 digits, or adjacent to other numbers.
    Recognizer(
        "pan",
        r"\b[0-9]{4}([\x20-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})\b",
        0.6,
        "amex card credit debit diners mastercard payment visa",
        make_digit_validator(14, 16, checksums.passes_luhn),
    ),
    Recognizer(
        "ssn",
        r"\b(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b",
        0.5,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "npi",
        r"\b[12][0-9]{9}\b",
        0.3,
        "npi physician prescriber provider",
        checksums.is_provider_number,
    ),
    Recognizer(
        "routing", r"\b[0-9]{9}\b", 0.3, "aba bank routing", checksums.is_routing_number
    ),
    # A North American number without its country code.
    Recognizer(
        "telephone",
        r"(?:\([0-9]{3}\)\x20?|\b[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}\b",
        0.4,
        "call cell fax mobile phone tel telephone",
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[\w+/-]{20,}+",
        0.2,
        "apikey bearer key passwd password secret token",
        lambda text: text.rlike("[0-9]") & text.rlike("[A-Za-z]"),
    ),
)


def find_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return PII spans (``kind``, ``start``, ``end``, ``score``), sorted by start, longest first.

    Offsets are zero-based code point indices, and the end is exclusive. Each recognizer yields its
    leftmost non-overlapping matches; one that fails validation is dropped without retrying a
    shorter match. Except for ``always`` kinds, a span must reach ``min_score`` and must not be
    nested in another. Null or empty texts, and texts without any digit or ``@``, have no spans.
    """

    def drop_nested_spans(spans: Column) -> Column:
        nullable_spans = F.zip_with(
            spans,
            _max_preceding_end(spans),
            lambda span, prev_end: F.when(
                span["always"] | (span["end"] > prev_end),
                F.struct(
                    *[
                        span[name].alias(name)
                        for name in ("kind", "start", "end", "score")
                    ]
                ),
            ),
        )
        return F.filter(nullable_spans, lambda span: span.isNotNull())

    def detect(full_text: Column) -> Column:
        candidates = let(
            F.encode(full_text, "UTF-32"),
            lambda utf32: _find_candidate_spans(full_text, utf32, recognizers),
        )
        accepted = F.filter(
            candidates, lambda span: span["always"] | (span["score"] >= min_score)
        )
        return let(F.sort_array(accepted), drop_nested_spans)

    return let(
        null_to_empty(text),
        lambda t: F.when(t.rlike("[0-9@]"), detect(t)).otherwise(F.array()),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span from ``find_spans`` with a placeholder for its kind, such as ``[EMAIL]``.

    Nested spans get no placeholder of their own. Null text stays null.
    """

    def replace_spans(matches: Column, utf32: Column) -> Column:
        def build_segment(span: Column, prev_end: Column) -> Column:
            gap = _substring_utf32(utf32, prev_end, F.greatest(prev_end, span["start"]))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["end"] > prev_end, F.concat(gap, placeholder))

        suffix = _substring_utf32(utf32, F.array_max(matches["end"]), F.length(text))
        return F.concat(
            F.array_join(
                F.zip_with(matches, _max_preceding_end(matches), build_segment), ""
            ),
            suffix,
        )

    return let(
        spans,
        lambda matches: F.when(
            F.size(matches) > 0,
            let(F.encode(text, "UTF-32"), lambda utf32: replace_spans(matches, utf32)),
        ).otherwise(text),
    )


def redact_documents(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Redact ``text`` and recompute ``n_chars`` if present, preserving all rows and columns."""
    text = F.col("text")
    redacted = docs.withColumn(
        "text", redact(text, find_spans(text, min_score=min_score))
    )
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length(text).cast("long"))


def _substring_utf32(utf32: Column, start: Column, end: Column) -> Column:
    """Decode code points ``[start, end)`` of UTF-32 text, truncating at the end of the text."""
    # Fixed-width code points allow random access; the decoder strips the prepended BOM.
    byte_slice = F.substr(utf32, start * 4 + 1, (end - start) * 4)
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")


def _find_candidate_spans(
    text: Column, utf32: Column, recognizers: Sequence[Recognizer]
) -> Column:
    """Return all valid matches with their scores, as structs that sort in output order.

    The recognizers are embedded as data that one expression iterates over, to keep the plan small.
    """
    specs = [
        {
            **vars(r),
            "context": _build_keyword_pattern(r.context),
            "validator": None,
            "rank": rank,
        }
        for rank, r in enumerate(recognizers)
    ]
    fields = "kind string, pattern string, score double, context string, always boolean, rank int"

    def is_valid(match: Column, rank: Column) -> Column:
        validators = {i: r.validator for i, r in enumerate(recognizers) if r.validator}
        return F.coalesce(
            *[F.when(rank == i, validate(match)) for i, validate in validators.items()],
            F.lit(True),
        )

    def build_spans(recognizer: Column, matches: Column, gaps: Column) -> Column:
        def build_span(gap_start: Column, i: Column) -> Column:
            start = gap_start + F.length(gaps[i])
            length = F.length(matches[i])
            candidate = F.struct(
                start.alias("start"),
                (-length).alias("shortness"),
                *[recognizer[name].alias(name) for name in ("rank", "kind", "always")],
                (start + length).alias("end"),
                _score_match(recognizer, utf32, start, start + length).alias("score"),
            )
            return F.when(is_valid(matches[i], recognizer["rank"]), candidate)

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            exclusive_scan(segment_lengths, lambda a, b: a + b), build_span
        )

    def apply_recognizer(recognizer: Column) -> Column:
        return let(
            F.regexp_extract_all(text, recognizer["pattern"], 0),
            lambda matches: F.when(
                F.size(matches) > 0,
                let(
                    F.split(text, recognizer["pattern"]),
                    lambda gaps: build_spans(recognizer, matches, gaps),
                ),
            ).otherwise(F.array()),
        )

    spec_array = F.from_json(F.lit(json.dumps(specs)), f"array<struct<{fields}>>")
    return F.filter(
        F.flatten(F.transform(spec_array, apply_recognizer)),
        lambda span: span.isNotNull(),
    )


def _score_match(
    recognizer: Column, utf32: Column, start: Column, end: Column
) -> Column:
    left_context = _substring_utf32(
        utf32, F.greatest(start - _CHARS_BEFORE, F.lit(0)), start
    )
    context = F.concat_ws(
        " ", left_context, _substring_utf32(utf32, end, end + _CHARS_AFTER)
    )
    score = recognizer["score"]
    return (
        F.when(
            F.rlike(context, recognizer["context"]),
            F.least(score + _CONTEXT_BOOST, F.lit(1)),
        )
        .when(
            context.rlike(_build_keyword_pattern(_NEGATIVE_CONTEXT_WORDS)),
            F.greatest(score - _CONTEXT_PENALTY, F.lit(0)),
        )
        .otherwise(score)
    )


def _build_keyword_pattern(keywords: str) -> str:
    alternation = "|".join(map(re.escape, keywords.split())) or "(?!)"
    return rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})"


def _max_preceding_end(spans: Column) -> Column:
    """Return, for each span, the maximum end offset of all preceding spans."""
    return exclusive_scan(spans["end"], lambda a, b: F.greatest(a, b))
