"""Filter documents using heuristic rules and their similarity to trusted text.

Similarity is the log-likelihood ratio between two multinomials over hashed n-grams, one fitted on
trusted text and one on the raw corpus (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023). It is normalized by the n-gram count and compared with a fixed
threshold, so the result does not depend on document length or random sampling.

The n-gram features are word unigrams, word bigrams and two-character word suffixes. Suffixes
provide a signal for words that are too rare to have reliable counts of their own.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.llm.expressions import WORD_PATTERN, let, null_to_empty, extract_words

SYMBOLS = "[#*$%&|<>]"

# Log ratios are stored as fixed-point integers, so their sums do not depend on summation order.
_STEPS_PER_NAT = 10_000


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    A word counts as repeated if it is in a window of ``repeat_window`` words that occurs at least
    twice in the text. ``min_log_ratio`` is in nats per n-gram. Ordinary text scores about 0,
    because it is equally likely in the raw and trusted corpora.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.25


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log ratio of trusted to raw probability for each hash bucket."""

    log_ratios: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        raw: DataFrame,
        trusted: DataFrame,
        num_buckets: int = 1 << 14,
        smoothing: float = 10.0,
    ) -> "LikelihoodRatio":
        """Fit on all n-grams in the ``text`` of both tables, pre-aggregated by bucket in each task.

        Each bucket's trusted count is divided by the count expected from its raw frequency, after
        ``smoothing`` is added to both. If either corpus has no words, every ratio is 1.
        """
        counts = (
            _bucket_counts(raw, num_buckets, "raw")
            .unionByName(
                _bucket_counts(trusted, num_buckets, "trusted"),
                allowMissingColumns=True,
            )
            .groupBy("bucket")
            .agg(
                *[
                    F.zeroifnull(F.sum(corpus)).alias(corpus)
                    for corpus in ("raw", "trusted")
                ]
            )
        )
        raw_total, trusted_total = (
            F.sum(c).over(Window.partitionBy()) for c in ("raw", "trusted")
        )
        expected = F.try_divide("raw", raw_total) * trusted_total
        ratio = (F.col("trusted") + smoothing) / (expected + smoothing)
        scaled_log_ratio = F.zeroifnull(F.round(F.log(ratio) * _STEPS_PER_NAT)).cast(
            "long"
        )
        log_ratio_by_bucket = dict(counts.select("bucket", scaled_log_ratio).collect())
        return cls(
            tuple(log_ratio_by_bucket.get(bucket, 0) for bucket in range(num_buckets))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``words`` with ``log_ratio``, the mean over their n-grams (0 if there are none).

        Exploding the words enables code generation, which is several times faster than scoring
        within the array. Partial aggregation means only one narrow row per document is shuffled.
        """
        # A single JSON string, parsed once, is far cheaper to pass to Spark than many literals.
        lookup = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<long>")
        total = F.sum(
            sum(
                F.zeroifnull(lookup[bucket])
                for bucket in _feature_buckets(len(self.log_ratios))
            )
        )
        num_copies = F.count_if(F.zeroifnull("at") == 0)
        num_ngrams = F.greatest(F.count("word") * 3 - num_copies, F.lit(1))
        passthrough_cols = df.drop("words").columns
        return (
            _explode_words(df.withColumn("content", F.xxhash64("words")))
            .groupBy(*passthrough_cols, "content")
            .agg(
                (total / num_ngrams / _STEPS_PER_NAT).alias("log_ratio"),
                num_copies.alias("copies"),
            )
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(*passthrough_cols, "log_ratio")
        )


def evaluate_documents(
    docs: DataFrame,
    model: LikelihoodRatio,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and filter results for each row in one pass, without shuffling text.

    Returns ``doc_id``; ``n_words``; ``word_chars`` (code points in those words); ``n_symbols``;
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line); ``n_repeat_words``;
    ``base_failed`` (too short or repetitive); ``kept`` (passes both base rules and the log ratio
    threshold); and ``log_ratio``. Null or empty text has all-zero metrics and fails as too short.
    """
    words = F.col("words")
    lines = F.filter(
        F.split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(null_to_empty("text"), F.lit(SYMBOLS)),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": count_repeated_words(words, thresholds.repeat_window),
    }
    metrics_df = docs.select(
        "doc_id", "text", extract_words("text").alias("words")
    ).select(
        "doc_id",
        *[value.cast("long").alias(name) for name, value in metrics.items()],
        words,
    )
    base_failed = (F.col("n_words") < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * F.col("n_words")
    )
    passes_filter = ~base_failed & (F.col("log_ratio") >= thresholds.min_log_ratio)
    return model.score(metrics_df).select(
        "doc_id",
        *metrics,
        base_failed.alias("base_failed"),
        passes_filter.alias("kept"),
        "log_ratio",
    )


def count_repeated_words(words: Column, window_size: int) -> Column:
    """Count the words covered by any repeated window, including its first occurrence.

    Windows are compared by 64-bit hash. Hashes are sorted only for texts that contain a duplicate.
    """

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def starts_if_equal(window: Column, next_window: Column) -> Column:
            pair_starts = F.array(window["at"], next_window["at"])
            return F.when(window["hash"] == next_window["hash"], pair_starts)

        pairs = F.zip_with(
            sorted_windows,
            F.slice(sorted_windows, 2, F.size(sorted_windows)),
            starts_if_equal,
        )
        return F.sort_array(F.flatten(F.filter(pairs, lambda pair: pair.isNotNull())))

    def count_from_hashes(hashes: Column) -> Column:
        windows = F.transform(
            hashes, lambda h, pos: F.struct(h.alias("hash"), pos.alias("at"))
        )
        starts = let(F.sort_array(windows), find_repeat_starts)
        return F.when(
            _count_duplicates(hashes) > 0, let(starts, count_covered_words)
        ).otherwise(0)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda pos, i: F.least(pos - F.get(starts, i - 1), F.lit(window_size)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return F.when(
        F.size(words) > window_size,
        let(_window_hashes(words, window_size), count_from_hashes),
    ).otherwise(0)


def _window_hashes(words: Column, window_size: int) -> Column:
    """Hash each sliding window recursively from its two halves. Size 1 returns the words as is."""
    if window_size == 1:
        return words
    offset = window_size // 2
    num_windows = F.size(words) - window_size + 1
    return let(
        _window_hashes(words, window_size - offset),
        lambda half_hashes: F.zip_with(
            F.slice(half_hashes, 1, num_windows),
            F.slice(half_hashes, 1 + offset, num_windows),
            lambda left, right: F.xxhash64(left, right),
        ),
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _explode_words(df: DataFrame) -> DataFrame:
    """Explode ``words`` into ``word`` and its index ``at``, both null if there are no words."""
    return df.select("*", F.posexplode_outer("words").alias("at", "word"))


def _feature_buckets(num_buckets: int) -> list[Column]:
    """Return the hash buckets of an exploded word, its suffix and the bigram ending with it."""
    pos, word = F.col("at"), F.col("word")
    ngrams = [
        (pos >= 0, [word]),
        (pos >= 0, [F.substring(word, -2, 2), F.lit(" ")]),
        (pos >= 1, [F.get("words", pos - 1), word]),
    ]
    return [
        F.when(exists, F.pmod(F.hash(*ngram), F.lit(num_buckets)))
        for exists, ngram in ngrams
    ]


def _bucket_counts(docs: DataFrame, num_buckets: int, count_col: str) -> DataFrame:
    words = _explode_words(docs.select(extract_words("text").alias("words")))
    ngrams = words.select(
        F.explode(F.array(_feature_buckets(num_buckets))).alias("bucket")
    )
    return (
        ngrams.filter("bucket IS NOT NULL")
        .groupBy("bucket")
        .agg(F.count("*").alias(count_col))
    )
