"""Mix sources by target weight into shards of fixed-length word blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. Every shard
samples how many blocks it takes from each source. A source's n-th draw is mapped to a block index
by a permutation seeded per source and epoch, and the blocks are joined on that index.

Planning uses only word counts; text is not shuffled until ``Mix.passages`` is evaluated.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardcast.llm.documents import document_key, deduplicate_documents
from wardcast.llm.expressions import evaluate_once, permute, extract_words
from wardcast.sources.workspace import materialize, materialize_coalesced

Weights = Mapping[str | None, float] | Sequence[float]
"""Weights by source (0 if unlisted), or assigned round-robin to the sorted sources, null last."""

# Prefix sums within a source are split into this many buckets to avoid skew from large sources.
_PREFIX_SUM_BUCKETS = 4096
_TICKETS_PER_BUCKET = 1024


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``volume`` times the corpus word count, capped at ``max_epochs``."""

    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.volume < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "volume must not be negative, and the counts must be at least 1"
            )


@dataclass(frozen=True)
class Mix:
    """A planned mix. ``origin`` wraps the source in a struct to make it a null-safe join key.

    ``layout`` holds each document's ``start`` offset and ``size``, in words, within its source.
    ``placements`` maps ``n_words`` of a document, starting at ``first_word``, to an ``offset`` in
    the block assigned to a ``slot`` of a ``shard``.
    """

    docs: DataFrame
    sources: DataFrame
    layout: DataFrame
    placements: DataFrame

    def usage(self) -> DataFrame:
        """Return word usage per input row.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source``.
        """
        join_keys = ["origin", "start", "size"]
        words_used = self.placements.groupBy(join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        return (
            self.layout.join(words_used, join_keys, "left")
            .join(self.sources, "origin")
            .fillna({"taken": 0})
            .select(
                "key.doc_id", "size", "source_size", "target", "taken", "origin.source"
            )
        )

    def passages(self) -> DataFrame:
        """Return the mixed text, sorted by ``shard``, ``slot`` and ``offset`` within partitions.

        Each row is one document's slice of a block, with ``doc_id``, ``source``, ``first_word``,
        ``n_words`` and the words as ``text``, separated by single spaces.
        """
        sort_keys = ["shard", "slot", "offset"]
        slices = self.placements.groupBy("origin", "start", "key").agg(
            F.collect_list(F.struct(*sort_keys, "first_word", "n_words")).alias("cuts")
        )
        docs = deduplicate_documents(self.docs.select("doc_id", "text"), self.layout)
        text = F.array_join(
            F.slice("words", F.col("first_word") + 1, F.col("n_words")), " "
        )
        return (
            slices.join(docs.select(document_key(docs).alias("key"), "text"), "key")
            .select(
                "key.doc_id",
                "origin.source",
                "cuts",
                evaluate_once(extract_words("text")).alias("words"),
            )
            .select("doc_id", "source", "words", F.inline("cuts"))
            .select(
                "doc_id",
                "source",
                *sort_keys,
                "first_word",
                "n_words",
                text.alias("text"),
            )
            .repartition("shard")
            .sortWithinPartitions(*sort_keys)
        )

    def blocks(self) -> DataFrame:
        """Return one row per ``shard`` and ``slot``, with ``source``, ``doc_ids`` and ``text``."""
        parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "text")))
        return (
            self.passages()
            .groupBy("shard", "slot", "source")
            .agg(
                parts["doc_id"].alias("doc_ids"),
                F.array_join(parts["text"], " ").alias("text"),
            )
        )


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> Mix:
    """Plan a mix of documents, weighted by their ``source`` column.

    The volume is allocated by weight, and any excess over a source's ``max_epochs`` is
    redistributed to the others. Each source contributes exactly its target, rounded to a word, so
    the last block of an epoch may be partial. The result is deterministic for the same rows and
    seed, regardless of partitioning.

    Null is treated as its own source. Duplicate rows count as separate documents. A document
    without words has size 0 and appears in no block.
    """
    sizes = docs.select(
        document_key(docs).alias("key"),
        F.struct("source").alias("origin"),
        F.size(extract_words("text")).cast("long").alias("size"),
    )
    sizes = materialize(sizes, "sizes")
    sources = materialize(_allocate_volume(sizes, weights, settings), "sources")
    key_hash = F.xxhash64("key", F.lit(settings.seed))
    layout = _with_start_offsets(
        sizes, "size", F.pmod(key_hash, F.lit(_PREFIX_SUM_BUCKETS)), [key_hash, "key"]
    )
    layout = materialize_coalesced(layout, "layout")
    slots = _assign_blocks_to_slots(
        _sample_shard_counts(sources, settings), sources, settings
    )
    return Mix(
        docs,
        sources,
        layout,
        _assign_documents_to_slots(layout, slots, settings.block_words),
    )


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        names = F.array(
            *[F.struct(F.lit(name).cast("string").alias("source")) for name in weights]
        )
        position = F.array_position(names, F.col("origin")).cast("int") - 1
    else:
        source_window = Window.orderBy(F.asc_nulls_last("origin.source"))
        position = (F.row_number().over(source_window) - 1) % len(values)
    return F.zeroifnull(F.get(F.lit([float(value) for value in values]), position))


def _allocate_volume(
    sizes: DataFrame, weights: Weights, settings: MixSettings
) -> DataFrame:
    """Compute each source's ``target`` word count and ticket range (one ticket per output block).

    Uses water-filling: sources reach their epoch cap in order of size per unit weight. Capping the
    first k sources gives a rate of words per unit weight for the rest, and the final rate is the
    maximum over all k.
    """
    max_epochs = settings.max_epochs
    block_words = settings.block_words
    cap_window = Window.orderBy(
        F.try_divide("source_size", "weight").asc_nulls_last(), "origin"
    )
    volume = settings.volume * F.sum("source_size").over(Window.partitionBy())
    capped_volume = max_epochs * _exclusive_cumsum("source_size", cap_window)
    uncapped_weight = F.sum("weight").over(Window.partitionBy()) - _exclusive_cumsum(
        "weight", cap_window
    )
    rate = F.when(
        F.col("weight") > 0, F.try_divide(volume - capped_volume, uncapped_weight)
    )
    share = F.col("weight") * F.zeroifnull(F.max("rate").over(Window.partitionBy()))
    tickets_sql = (
        f"quota DIV source_size * blocks + ceil(quota % source_size / {block_words})"
    )
    return (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", _source_weight(weights))
        .withColumn("rate", rate)
        .withColumn("target", F.least(share, F.col("source_size") * float(max_epochs)))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn(
            "tickets", F.when(F.col("quota") > 0, F.expr(tickets_sql)).otherwise(0)
        )
        .withColumn(
            "first_ticket", _exclusive_cumsum("tickets", Window.orderBy("origin"))
        )
    )


def _sample_shard_counts(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Sample the number of blocks (``draws``) that each shard takes from each source.

    Every slot samples one ticket without replacement. The per-shard counts are therefore
    multinomial in the target shares, conditioned on each source's counts summing to its target.
    """
    total = sources.agg(F.zeroifnull(F.sum("tickets"))).first()[0]
    slots = sources.sparkSession.range(total).select(
        F.expr(f"id DIV {settings.shard_blocks}").alias("shard"),
        evaluate_once(permute(F.col("id"), F.lit(total), F.lit(settings.seed))).alias(
            "ticket"
        ),
    )
    ticket = F.col("ticket")
    first_ticket = F.col("first_ticket")
    last_ticket = first_ticket + F.col("tickets") - 1

    def to_bucket(ticket_id: Column) -> Column:
        return F.floor(ticket_id / _TICKETS_PER_BUCKET)

    ticket_ranges = sources.filter("tickets > 0").withColumn(
        "bucket", F.explode(F.sequence(to_bucket(first_ticket), to_bucket(last_ticket)))
    )
    in_range = (to_bucket(ticket) == F.col("bucket")) & ticket.between(
        first_ticket, last_ticket
    )
    assigned_slots = slots.join(ticket_ranges.hint("merge"), in_range)
    counts = assigned_slots.groupBy("origin", "shard").agg(F.count("*").alias("draws"))
    return materialize_coalesced(counts, "counts")


def _assign_blocks_to_slots(
    counts: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Assign each slot a source ``block`` and the ``length``, in words, to take from it."""
    block_words = settings.block_words
    seed = F.lit(settings.seed)
    # An explicit partition count stops AQE coalescing the small input to one task before explode.
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    draws = (
        _with_start_offsets(
            counts, "draws", F.expr(f"shard DIV {_PREFIX_SUM_BUCKETS}"), ["shard"]
        )
        .join(sources, "origin")
        .repartition(num_partitions, "shard")
        .withColumn("draw", F.expr("explode(sequence(start, start + draws - 1))"))
    )
    epoch = F.expr("draw DIV blocks")
    index = F.expr("draw % blocks")
    # Keep a partial final block last, so the running word count can be derived from the draw index.
    full_blocks = F.expr(f"source_size DIV {block_words}")
    permuted_index = permute(index, full_blocks, F.xxhash64("origin", epoch, seed))
    remaining_quota = (
        F.col("quota") - epoch * F.col("source_size") - index * block_words
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("origin", "draw", seed), "origin"
    )
    return draws.select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("slot"),
        "origin",
        F.when(index < full_blocks, permuted_index).otherwise(index).alias("block"),
        F.least(remaining_quota, F.lit(block_words)).alias("length"),
    )


def _assign_documents_to_slots(
    layout: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    doc_blocks = layout.filter("size > 0").withColumn(
        "block",
        F.expr(
            f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words}))"
        ),
    )
    doc_start = F.col("start")
    block_start = F.col("block") * block_words
    start = F.greatest(doc_start, block_start)
    end = F.least(doc_start + F.col("size"), block_start + F.col("length"))
    # Force a sort-merge join: Spark sizes slots by the unexploded counts and would broadcast them.
    return (
        doc_blocks.join(slots.hint("merge"), ["origin", "block"])
        .withColumns(
            {
                "offset": start - block_start,
                "first_word": start - doc_start,
                "n_words": end - start,
            }
        )
        .filter("n_words > 0")
    )


def _with_start_offsets(
    df: DataFrame, value_col: str, bucket: Column, sort_keys: Sequence[Column | str]
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum per source, ordered by bucket and then sort keys."""
    keys = ["origin", "strand"]
    bucketed = df.withColumn("strand", bucket)
    totals = bucketed.groupBy(keys).agg(F.sum(value_col).alias("total"))
    bucket_offset = _exclusive_cumsum(
        "total", Window.partitionBy("origin").orderBy("strand")
    )
    row_offset = _exclusive_cumsum(
        value_col, Window.partitionBy(keys).orderBy(*sort_keys)
    )
    joined = bucketed.join(totals.select(*keys, bucket_offset.alias("base")), keys)
    return joined.select(*df.columns, (F.col("base") + row_offset).alias("start"))


def _exclusive_cumsum(value_col: str, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
