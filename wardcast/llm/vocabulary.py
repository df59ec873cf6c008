"""Compute exact token counts for a corpus and map tokens to the units used for clustering.

A text is tokenized into its ASCII-lowercased words followed by ``END_TOKEN``. The counts table can
be of any size. The most frequent tokens are also broadcast, so only rare tokens require a join.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from wardcast.llm.batches import (
    to_list_array,
    last_bytes,
    map_texts,
    slice_by_bytes,
    split_words,
)
from wardcast.llm.packing import pack, unpack
from wardcast.operators.ordering import with_global_row_number
from wardcast.sources.workspace import (
    coalesce_partitions,
    materialize_coalesced,
    temporary,
)

END_TOKEN = ""
"""The end-of-text token. It cannot collide with any word."""

# Each slice builds a hash table of words and needs this much text to amortize the cost.
SLICE_BYTES = 1 << 21


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """All tokens of a corpus with their counts ``n``.

    Unit 0 is ``END_TOKEN``. The ``words`` meeting the minimum count each get a ``unit``, numbered
    from 1 by descending count. Other words, ``scarce`` or unseen, are hashed by suffix into
    ``ending_units`` shared units starting at ``first_ending``. ``lexicon`` holds the broadcast
    tokens of the lowest-numbered units.
    """

    words: DataFrame
    scarce: DataFrame
    lexicon: Broadcast[pa.Array]
    first_ending: int
    ending_units: int

    @classmethod
    def count(
        cls,
        docs: DataFrame,
        min_count: int,
        num_suffix_buckets: int,
        max_broadcast_words: int,
    ) -> "Vocabulary":
        """Build the vocabulary from each document's full ``text``, breaking count ties by token."""
        counts = count_words(docs)
        ranked = with_global_row_number(
            counts.filter(F.col("n") >= min_count), [F.desc("n"), "token"], "unit"
        )
        words = materialize_coalesced(ranked, "words")
        top_words = (
            words.filter(F.col("unit") <= max_broadcast_words).toArrow().sort_by("unit")
        )
        tokens = pa.concat_arrays(
            [pa.array([END_TOKEN]), *top_words["token"].cast(pa.string()).chunks]
        )
        lexicon = docs.sparkSession.sparkContext.broadcast(tokens)
        infrequent_words = counts.filter(F.col("n") < min_count)
        return cls(
            words, infrequent_words, lexicon, words.count() + 1, num_suffix_buckets
        )

    @property
    def unit_count(self) -> int:
        return self.first_ending + self.ending_units

    def ending_types(self) -> np.ndarray:
        """Count the distinct ``scarce`` words in each suffix bucket."""
        num_buckets = self.ending_units
        words = self.scarce.select(F.col("token").alias("text"))
        suffix_buckets = map_texts(
            words, lambda batch: [pa.array(endings(batch, num_buckets))], "ending long"
        )
        type_counts = coalesce_partitions(
            suffix_buckets.groupBy("ending").count()
        ).toArrow()
        return np.bincount(
            type_counts["ending"].to_numpy(),
            type_counts["count"].to_numpy(),
            num_buckets,
        )


class TokenBatch(NamedTuple):
    """The concatenated tokens of a batch of texts, with passthrough columns in ``carried``.

    ``codes`` index into the lexicon followed by the batch's distinct rare words. ``endings`` holds
    each rare word's suffix bucket, and ``found`` holds the joined table's matches with their index.
    """

    lengths: np.ndarray
    codes: np.ndarray
    endings: np.ndarray
    found: pa.StructArray
    carried: list[pa.Array]

    def look_up(
        self, column: str, lexicon_values: np.ndarray, suffix_values: np.ndarray
    ) -> np.ndarray:
        """Look up each token in the lexicon, falling back to the joined table, then its suffix."""
        rare_values = suffix_values[self.endings]
        is_valid = self.found.field(column).is_valid()
        matches = self.found.filter(is_valid)
        rare_values[matches.field("place").to_numpy()] = matches.field(
            column
        ).to_numpy()
        return np.r_[lexicon_values, rare_values][self.codes]


def endings(words: pa.Array, num_buckets: int) -> np.ndarray:
    """Hash the last three bytes of each word into one of ``num_buckets`` suffix buckets."""
    suffix_hashes = np.array([1, 257, 66_049]) @ last_bytes(words.cast(pa.string()), 3)
    return (suffix_hashes * 0x9E3779B1 >> 16) % num_buckets


def count_words(docs: DataFrame) -> DataFrame:
    """Return a materialized table of distinct words (``token``) and their counts (``n``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], 2 * SLICE_BYTES):
                words, _ = split_words(pc.ascii_lower(batch["text"][row_slice]))
                yield pa.record_batch(pc.value_counts(words).flatten(), ["token", "n"])

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "token string, n long"
    )
    return materialize_coalesced(
        partial_counts.groupBy("token").agg(F.sum("n").alias("n")), "tokens"
    )


@contextmanager
def tokenize(
    docs: DataFrame, vocabulary: Vocabulary, table: DataFrame
) -> Iterator[DataFrame]:
    """Encode each slice of whole texts as one row and join rare words to ``table`` on ``token``.

    Null text is treated as empty and yields only ``END_TOKEN``. The DataFrame is valid only inside
    the ``with`` block.
    """
    lexicon = vocabulary.lexicon
    num_suffix_buckets = vocabulary.ending_units
    passthrough_fields = [
        StructField(f.name, ArrayType(f.dataType)) for f in docs.drop("text").schema
    ]
    schema = StructType(
        [*passthrough_fields, *StructType.fromDDL("packed binary, rare array<string>")]
    )

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, counts = split_words(pc.ascii_lower(batch["text"]))
        codes = pc.index_in(words, lexicon.value).fill_null(-1).to_numpy().copy()
        rare_words = words.filter(codes < 0).dictionary_encode()
        codes[codes < 0] = len(lexicon.value) + rare_words.indices.to_numpy()
        codes = np.insert(codes, np.cumsum(counts), 0)
        packed = pack(
            counts + 1, codes, endings(rare_words.dictionary, num_suffix_buckets)
        )
        columns = [*batch.drop_columns("text").columns, rare_words.dictionary]
        *passthrough_cols, rare_col = (
            to_list_array(column, [len(column)]) for column in columns
        )
        return pa.record_batch(
            [*passthrough_cols, pa.array([packed]), rare_col], schema.names
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                encode_batch(batch[row_slice])
                for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES)
            )

    encoded = docs.mapInArrow(encode_partition, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )
    with temporary(encoded, "codes") as encoded:
        rare_words = encoded.select("row", F.posexplode("rare").alias("place", "token"))
        matches_agg = F.collect_list(
            F.struct("place", *table.drop("token").columns)
        ).alias("found")
        matches = rare_words.join(table, "token").groupBy("row").agg(matches_agg)
        joined = (
            encoded.drop("rare").join(matches.hint("merge"), "row", "left").drop("row")
        )
        yield coalesce_partitions(
            joined.withColumn("found", F.coalesce("found", F.array()))
        )


def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenBatch]:
    """Unpack each row produced by ``tokenize`` into a ``TokenBatch``."""
    for batch in batches:
        passthrough_cols = batch.drop_columns(["packed", "found"]).columns
        for packed, matches, *passthrough in zip(
            batch["packed"], batch["found"], *passthrough_cols
        ):
            yield TokenBatch(
                *unpack(packed),
                matches.values,
                [column.values for column in passthrough],
            )
