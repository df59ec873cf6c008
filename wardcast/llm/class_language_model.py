"""Score texts with a class-based bigram model (Brown et al., 1992).

A token's probability is P(class | previous class) * P(token | class). Transition probabilities are
interpolated with the class priors (Witten-Bell smoothing). Within a class, absolute discounting is
applied to known words, and the reserved probability mass is shared among unknown words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardcast.llm.batches import broadcast
from wardcast.llm.contexts import BlockLayout, count_contexts
from wardcast.llm.exchange_clustering import cluster_units
from wardcast.llm.packing import PACKED_CONF
from wardcast.llm.vocabulary import Vocabulary, read_tokens, tokenize
from wardcast.session import using_settings
from wardcast.sources.workspace import coalesce_partitions, materialize_coalesced

DISCOUNT = 0.75
UNKNOWN_PER_KNOWN = 4
"""Each class is assumed to have this many unknown words per known word, plus one. This makes an
unknown word less likely than one seen once, so gibberish cannot score well."""


@dataclass(frozen=True)
class ClassModelSettings:
    """Training settings. Each of the ``sweeps`` evaluates every unit against all ``classes``.

    Every word seen at least ``min_count`` times is clustered on its own contexts, with no limit on
    vocabulary size. Rarer words are clustered in ``ending_units`` suffix buckets, which also
    determine the class of unseen words. Every word keeps its exact count. ``broadcast_words``
    limits how many words are broadcast rather than joined, and ``shard_units`` how many class
    assignments are stored per row. Neither affects the scores.
    """

    classes: int = 64
    sweeps: int = 4
    min_count: int = 2
    ending_units: int = 2048
    broadcast_words: int = 200_000
    shard_units: int = 1 << 18

    def __post_init__(self) -> None:
        if self.classes < 2 or self.ending_units < 1:
            raise ValueError("there must be two classes and an ending unit")
        if min(self.min_count, self.broadcast_words, self.shard_units) < 1:
            raise ValueError(
                "min_count, broadcast_words and shard_units must be positive"
            )


@dataclass(frozen=True, eq=False)
class ClassLanguageModel:
    """A fitted model: ``words`` with their ``class``, and per-class ``bigrams`` and ``types``.

    ``common`` is a broadcast copy of the counts and classes for the vocabulary's lexicon.
    """

    vocabulary: Vocabulary
    words: DataFrame
    common: Broadcast[tuple[np.ndarray, np.ndarray]]
    ending_classes: np.ndarray
    bigrams: np.ndarray
    types: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: ClassModelSettings = ClassModelSettings()
    ) -> "ClassLanguageModel":
        """Fit on each full ``text`` in two passes. With empty input, every token is unknown."""
        with using_settings(docs.sparkSession, PACKED_CONF):
            return cls._learn(docs, settings)

    @classmethod
    def _learn(
        cls, docs: DataFrame, settings: ClassModelSettings
    ) -> "ClassLanguageModel":
        vocabulary = Vocabulary.count(
            docs, settings.min_count, settings.ending_units, settings.broadcast_words
        )
        layout = BlockLayout(vocabulary.unit_count, settings.shard_units)
        with count_contexts(docs, vocabulary, layout) as contexts:
            classes, bigrams = cluster_units(
                contexts, layout, settings.classes, settings.sweeps
            )

        words = materialize_coalesced(
            vocabulary.words.join(classes.hint("merge"), "unit"), "words"
        )
        top_words = words.filter(F.col("unit") <= settings.broadcast_words).drop(
            "token"
        )
        suffixes = classes.filter(F.col("unit") >= vocabulary.first_ending)
        top_words, suffixes = (
            df.toArrow().sort_by("unit") for df in (top_words, suffixes)
        )
        eos_count = int(bigrams[0].sum())
        suffix_classes = suffixes["class"].to_numpy()
        common = (
            np.r_[eos_count, top_words["n"].to_numpy()],
            np.r_[0, top_words["class"].to_numpy()],
        )

        class_sizes = coalesce_partitions(words.groupBy("class").count()).toArrow()
        type_counts = np.bincount(
            suffix_classes, vocabulary.ending_types(), settings.classes
        )
        type_counts[class_sizes["class"].to_numpy()] += class_sizes["count"].to_numpy()
        type_counts[0] = eos_count > 0
        common = broadcast(docs.sparkSession, common)
        return cls(vocabulary, words, common, suffix_classes, bigrams, type_counts)

    def transitions(self) -> np.ndarray:
        """Return the smoothed transition matrix, where ``[i, j]`` is P(class j | class i)."""
        row_totals = self.bigrams.sum(axis=1, keepdims=True)
        priors = (row_totals.T + 1) / (row_totals + 1).sum()
        num_successors = np.maximum(
            np.count_nonzero(self.bigrams, axis=1, keepdims=True), 1
        )
        return (self.bigrams + num_successors * priors) / (row_totals + num_successors)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each document. Null or empty text has only the end-of-sequence (EOS) token.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens``
        (total training tokens), ``base_score`` (log10 probability under an add-one unigram model),
        ``score`` (log10 probability under this model) and the per-token ``perplexity`` derived
        from ``score``.
        """
        train_tokens = int(self.bigrams.sum())
        log_normalizer = float(np.log10(train_tokens + self.types.sum() + 1))
        return self._sum_terms(docs.select("doc_id", "text")).select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.col("base") - F.col("n_tokens") * log_normalizer).alias("base_score"),
            "score",
            F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
        )

    def _sum_terms(self, docs: DataFrame) -> DataFrame:
        common = self.common
        suffix_classes = self.ending_classes
        # EOS is the only token in its class, so its emission probability is 1.
        class_totals = np.r_[1, self.bigrams.sum(axis=0)[1:] + 1]
        scaled_transitions = self.transitions() / class_totals
        unknown_weights = (DISCOUNT * self.types + 1) / (
            UNKNOWN_PER_KNOWN * self.types + 1
        )
        totals_schema = StructType.fromDDL(
            "n_tokens long, n_known long, base double, score double"
        )
        schema = StructType([docs.schema["doc_id"], *totals_schema]).toNullable()

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            common_counts, common_classes = common.value
            for tokens in read_tokens(batches):
                counts = tokens.look_up(
                    "n", common_counts, np.zeros_like(suffix_classes)
                )
                classes = tokens.look_up("class", common_classes, suffix_classes)
                weights = np.where(
                    counts > 0, counts - DISCOUNT, unknown_weights[classes]
                )
                weights[tokens.codes == 0] = 1
                probs = scaled_transitions[np.roll(classes, 1), classes] * weights
                terms = np.sign(counts), np.log10(counts + 1), np.log10(probs)
                doc_offsets = np.cumsum(tokens.lengths) - tokens.lengths
                totals = [np.add.reduceat(term, doc_offsets) for term in terms]
                yield pa.record_batch(
                    [*tokens.carried, tokens.lengths, *totals], schema.names
                )

        rare = self.words.filter(
            F.col("unit") >= len(self.vocabulary.lexicon.value)
        ).drop("unit")
        rare = rare.unionByName(self.vocabulary.scarce, allowMissingColumns=True)
        with (
            using_settings(docs.sparkSession, PACKED_CONF),
            tokenize(docs, self.vocabulary, rare) as tokens,
        ):
            return materialize_coalesced(
                tokens.mapInArrow(score_batches, schema), "scores"
            )
