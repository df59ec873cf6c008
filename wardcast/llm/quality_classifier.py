"""Score document quality with a weighted k-nearest-neighbour (k-NN) vote over labelled examples."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.batches import to_list_array, broadcast, map_texts, slice_by_bytes
from wardcast.llm.latent_semantics import LatentSpace

MIN_SCORE = 0.7

# The similarity matrix for this many documents and 8,192 examples takes 8 MB.
_BLOCK_ROWS = 128
# Cosines within this tolerance tie, so rounding error never decides between equidistant examples.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KnnSettings:
    """k-NN settings: k is ``neighbours``, and votes are weighted by ``cosine ** sharpness``.

    ``max_examples`` caps the number of labelled rows, and therefore the broadcast size. Larger
    training sets are sampled by a hash of the id.
    """

    max_examples: int = 8192
    dimensions: int = 32
    neighbours: int = 25
    sharpness: float = 8.0

    def __post_init__(self) -> None:
        if (
            min(self.max_examples, self.dimensions, self.neighbours, self.sharpness)
            <= 0
        ):
            raise ValueError("all settings must be positive")


@dataclass(frozen=True, eq=False)
class KnnIndex:
    """Labelled unit vectors and the latent space they are embedded in."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    settings: KnnSettings

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the weighted mean label of each vector's neighbours, by exact cosine search."""
        if not len(self.labels):
            return np.ones(len(vectors))
        cosines = vectors @ self.vectors.T
        k = min(self.settings.neighbours, len(self.labels))
        kth_cosine = np.partition(cosines, -k, axis=1)[:, [-k]]
        rows, neighbours = np.nonzero(
            cosines > np.maximum(kth_cosine - _TIE_TOLERANCE, 0)
        )
        weights = cosines[rows, neighbours] ** self.settings.sharpness
        total_weight = np.bincount(rows, weights, len(vectors))
        weighted_sum = np.bincount(
            rows, weights * self.labels[neighbours], len(vectors)
        )
        default_scores = np.full(len(vectors), self.labels.mean())
        return np.divide(
            weighted_sum, total_weight, out=default_scores, where=total_weight > 0
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score texts block by block. A text without words scores 0."""
        scores = [np.empty(0)]
        for chunk in slice_by_bytes(texts):
            vectors = self.space.embed(texts[chunk])
            for block in np.split(
                vectors, range(_BLOCK_ROWS, len(vectors), _BLOCK_ROWS)
            ):
                scores.append(self.vote(block) * block.any(axis=1))
        return np.concatenate(scores)


@dataclass(frozen=True)
class QualityClassifier:
    """k-NN classifier over a broadcast index of latent semantic vectors.

    Scores range from 0 to 1. A null text, or one without words, scores 0. All examples tied with
    the k-th neighbour also vote. A text with no similar example falls back to the mean label. If
    the index is empty, every text with words scores 1.
    """

    voters: Broadcast[KnnIndex]

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, settings: KnnSettings = KnnSettings()
    ) -> "QualityClassifier":
        """Fit the latent space on all texts and index the labelled examples.

        ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Other values, and labels without a
        matching document, are ignored. Multiple labels for one id are averaged. Duplicate documents
        yield a single example.
        """
        space = LatentSpace.fit(docs, settings.dimensions)
        dim = space.projection.shape[1]

        def embed(texts: pa.Array) -> list[pa.Array]:
            return [to_list_array(space.embed(texts).ravel(), np.full(len(texts), dim))]

        texts = _labelled_texts(docs, labels, settings.max_examples)
        examples = (
            map_texts(texts, embed, "vector array<double>")
            .dropDuplicates(["rank"])
            .orderBy("rank")
            .limit(settings.max_examples)
            .toArrow()
        )
        vectors = (
            examples["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
        )
        index = KnnIndex(space, vectors, examples["label"].to_numpy(), settings)
        return cls(broadcast(docs.sparkSession, index))

    def score(self, text: Column) -> Column:
        """Score each full text without a shuffle."""
        broadcast_index = self.voters

        @F.arrow_udf("double")
        def neighbour_vote(texts: pa.Array) -> pa.Array:
            return pa.array(broadcast_index.value.score(texts))

        return neighbour_vote(text)

    def keep_accepted(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to rows that score at least ``min_score``, preserving all columns."""
        return docs.filter(self.score(F.col("text")) >= min_score)


def _labelled_texts(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.select(
        F.xxhash64("doc_id", "text").alias("rank"), "label", "text"
    )
