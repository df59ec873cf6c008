"""Latent semantic analysis: embed texts using the top singular vectors of the corpus.

Each word contributes three terms: its hash bucket, its shape, and the distance to its previous
occurrence. The last two capture stylistic similarity regardless of language or topic.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardcast.llm.batches import hash_words, last_bytes, slice_by_bytes, split_words
from wardcast.models.sums import KeyedArrays, sum_by_key

_WORD_TERMS = 496
_SHAPE_TERMS = 256
_RECURRENCE_TERMS = 16
TERMS = _WORD_TERMS + _SHAPE_TERMS + _RECURRENCE_TERMS

# Frequencies are quantized to multiples of 1 / _STEPS so that their sums are exact in any order.
_STEPS = 256

# Byte classes: 0 for letters, 1 for digits, 2 for prose punctuation, 3 for other symbols.
_BYTE_CLASSES = np.zeros(256, np.int64)
_BYTE_CLASSES[list(string.digits.encode())] = 1
_BYTE_CLASSES[list(string.punctuation.encode())] = 3
_BYTE_CLASSES[list(b".,;:!?'\")")] = 2


@dataclass(frozen=True, eq=False)
class LatentSpace:
    """A projection matrix with one row per term, weighted by inverse document frequency."""

    projection: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int) -> "LatentSpace":
        """Compute the top singular vectors of the corpus TF-IDF matrix in a single pass.

        Tasks accumulate the Gram matrix of term frequencies, so only a ``TERMS`` x ``TERMS`` matrix
        is decomposed.
        """

        def compute_partial_sums(batch: pa.RecordBatch) -> KeyedArrays:
            gram_matrix = np.zeros((TERMS, TERMS))
            doc_frequencies = np.zeros(TERMS)
            for chunk in slice_by_bytes(batch["text"]):
                frequencies = term_frequencies(batch["text"][chunk])
                gram_matrix += frequencies.T @ frequencies
                doc_frequencies += np.count_nonzero(frequencies, axis=0)
            yield -1, np.r_[batch.num_rows, doc_frequencies]
            for term, row in enumerate(gram_matrix):
                yield term, row[: term + 1]

        totals = sum_by_key(docs.select("text"), compute_partial_sums)
        counts = totals.pop(-1, np.zeros(TERMS + 1))
        idf = 1 + np.log((1 + counts[0]) / (1 + counts[1:]))
        lower_triangle = np.zeros((TERMS, TERMS))
        for term, row in totals.items():
            lower_triangle[term, : term + 1] = row
        _, eigenvectors = np.linalg.eigh(lower_triangle * np.outer(idf, idf))
        return cls(idf[:, None] * eigenvectors[:, -dimensions:])

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return one L2-normalized vector per text, or a zero vector for a text without words."""
        vectors = term_frequencies(texts) @ self.projection
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return vectors / np.where(norms > 0, norms, 1)


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return sqrt(term count / word count) per text and term, scaled by ``_STEPS`` and rounded."""
    words, word_counts = split_words(texts)
    words = words.dictionary_encode()
    hashes = hash_words(words)
    text_indices = np.repeat(np.arange(len(texts)), word_counts)
    features = (
        (hashes % _WORD_TERMS).astype(np.int64),
        _WORD_TERMS + _word_shape_features(words.dictionary)[words.indices.to_numpy()],
        _WORD_TERMS
        + _SHAPE_TERMS
        + _recurrence_features(words.indices.to_numpy(), text_indices),
    )
    term_counts = sum(
        np.bincount(text_indices * TERMS + f, minlength=len(texts) * TERMS)
        for f in features
    )
    return np.rint(
        _STEPS
        * np.sqrt(term_counts.reshape(-1, TERMS) / np.maximum(word_counts, 1)[:, None])
    )


def _word_shape_features(words: pa.Array) -> np.ndarray:
    """Encode each word's case, length and last two bytes (four classes each) as one shape id."""
    case_checks = (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
    case = np.select(
        [check(words).to_numpy(zero_copy_only=False) for check in case_checks],
        [0, 1, 2],
        3,
    )
    length_bucket = np.searchsorted([3, 7, 20], pc.utf8_length(words).to_numpy())
    last, second_last = _BYTE_CLASSES[last_bytes(words, 2)]
    return np.ravel_multi_index((case, length_bucket, last, second_last), (4, 4, 4, 4))


def _recurrence_features(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Bucket each word by the bit length of the distance to its previous occurrence in the text.

    First occurrences get bucket 0. Words that continue a repeated phrase share the last bucket,
    regardless of the distance.
    """
    sorted_keys = np.sort(word_ids.astype(np.int64) << 32 | np.arange(len(word_ids)))
    positions = sorted_keys & 0xFFFFFFFF
    is_repeat = (np.diff(sorted_keys >> 32) == 0) & (
        np.diff(text_indices[positions]) == 0
    )
    distances = np.zeros(len(word_ids), np.float32)
    distances[positions[1:]] = np.diff(positions) * is_repeat
    in_phrase = (distances > 0) & (distances == np.roll(distances, 1))
    bit_lengths = np.minimum(np.frexp(distances)[1], _RECURRENCE_TERMS - 2)
    return np.where(in_phrase, _RECURRENCE_TERMS - 1, bit_lengths)
