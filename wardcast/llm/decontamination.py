"""Detect benchmark items in documents, even when numbers, names and units have been substituted.

Sliding windows over the document and item templates are joined on their hashes. The matches for one
item at one offset form an alignment, which is valid only if its slot substitutions are consistent:
each item value maps to a single document value, and distinct names remain distinct.

Windows over the raw words are joined as well. They catch copies with changed casing, which defeats
name detection, and passages with so many placeholders that the template is uninformative.

Templates are compared both word by word and with each run of the same placeholder merged into a
single slot, so that a value can be replaced by one with a different word count.

A Bloom filter built from the benchmark prunes nearly all document windows during the scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.documents import document_key, exclude_documents
from wardcast.llm.expressions import evaluate_once
from wardcast.llm.templates import NAME, PLACEHOLDERS, with_templates
from wardcast.operators.membership import bloom_filter_by_keys
from wardcast.sources.workspace import materialize_coalesced

_VIEWS = ("words", "template", "slots")


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for leak detection.

    A document leaks an item if matching windows of ``window`` words cover at least ``min_words``
    of the item's words or a ``min_share`` fraction of them. A shorter item is a single window;
    items below ``min_item_words`` are too common to indicate a leak and never match. A template
    window needs at least ``min_plain_words`` non-placeholder words. Since a number can repeat in a
    question by chance, up to ``max_conflict_share`` of an alignment's slots may be inconsistent.
    """

    window: int = 8
    min_words: int = 13
    min_share: float = 0.8
    min_item_words: int = 5
    min_plain_words: int = 3
    max_conflict_share: float = 0.1

    def __post_init__(self) -> None:
        if not 2 <= self.min_item_words <= self.window:
            raise ValueError("min_item_words must be between 2 and window")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per document and leaked benchmark item (``item_id``, ``text``).

    The output has the document ``key``, ``doc_id``, ``item_id``, ``matched_words``, their
    ``coverage`` of the item, and the number of ``changed_slots`` among them. Duplicate rows on
    either side count once, different texts with the same id are matched separately, and null texts
    never match.
    """
    item_windows = materialize_coalesced(
        _item_windows(benchmark, settings), "benchmark-windows"
    )
    widths = sorted(
        row[0] for row in item_windows.select(F.size("original")).distinct().collect()
    )
    templated_docs = with_templates(
        docs.select(document_key(docs).alias("key"), "text")
    )
    doc_windows = _document_windows(
        templated_docs, item_windows, widths or [settings.window]
    )
    doc_windows = bloom_filter_by_keys(doc_windows, item_windows.select("hash")).select(
        "key",
        "hash",
        "merged",
        "at",
        _slot_values(F.col("at"), settings.window).alias("found"),
    )
    last_position = F.col("place") + F.size(F.split("original", " ")) - 1
    match_stats = (
        _consistent_alignments(
            doc_windows.join(item_windows, ["hash", "merged"]), settings
        )
        .select("key", "item", F.inline("pairs"))
        .withColumn("place", F.explode(F.sequence("place", last_position)))
        .groupBy("key", "item", "place")
        .agg(F.min((F.col("original") != F.col("found")).cast("int")).alias("changed"))
        .groupBy("key", "item")
        .agg(
            F.count("*").alias("matched_words"), F.sum("changed").alias("changed_slots")
        )
        .withColumn("coverage", F.col("matched_words") / F.col("item.words"))
    )
    return match_stats.filter(
        (F.col("matched_words") >= settings.min_words)
        | (F.col("coverage") >= settings.min_share)
    ).select(
        "key",
        "key.doc_id",
        "item.item_id",
        "matched_words",
        "coverage",
        "changed_slots",
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the leaked item count ``n_items`` per row.

    ``item_id``, ``matched_words``, ``coverage`` and ``changed_slots`` describe the longest match,
    with ties broken by the smallest item id. Clean rows have a null item id and zero metrics.
    """
    metric_cols = ["matched_words", "coverage", "changed_slots"]
    longest_match = F.min(F.struct(-F.col("matched_words"), "item_id", *metric_cols))
    leaks = find_leaks(docs, benchmark, settings).groupBy("key")
    leaks = leaks.agg(F.count("*").alias("n_items"), longest_match.alias("longest"))
    return (
        docs.select(document_key(docs).alias("key"))
        .join(materialize_coalesced(leaks, "leaks"), "key", "left")
        .select(
            "key.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "longest.item_id",
            *[F.zeroifnull(f"longest.{name}").alias(name) for name in metric_cols],
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop rows that leak an item, preserving all columns. An empty benchmark drops nothing."""
    return exclude_documents(docs, find_leaks(docs, benchmark, settings))


def _window_hash(tokens_col: str, width: int) -> Column:
    """Compute a window's hash without allocating the slice. Nulls do not affect the hash."""
    return F.xxhash64(
        *[F.get(tokens_col, F.col("at") + offset) for offset in range(width)]
    )


def _slot_values(position: Column, width: int) -> Column:
    """Return a window's words, space-joined per slot if the window is ``merged``.

    The slots are unrolled because ``transform`` would break whole-stage code generation. All of a
    document's windows would then be buffered in memory, each with a copy of the whole document.
    """

    def slot_value(offset: int) -> Column:
        start = F.get("bounds", position + offset)
        end = F.get("bounds", position + offset + 1)
        return F.array_join(F.slice("words", start + 1, end - start), " ")

    slot_count = F.size(F.slice("bounds", position + 2, width))
    by_slot = F.slice(
        F.array([slot_value(offset) for offset in range(width)]), 1, slot_count
    )
    return F.when(F.col("merged"), by_slot).otherwise(
        F.slice("words", position + 1, width)
    )


def _item_windows(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    items = benchmark.select(
        "item_id", "text", F.xxhash64("text").alias("text_hash")
    ).distinct()
    word_count = F.size("words")
    slice_start = F.col("item_at") + 1
    is_merged = F.col("merged")
    tokens = F.when(is_merged, F.col("slots")).otherwise(F.col("template"))
    positions = F.when(is_merged, F.col("bounds")).otherwise(
        F.sequence(F.lit(0), word_count)
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.size(tokens) - settings.window, F.lit(0))
    )
    windows = (
        with_templates(items)
        .withColumn("merged", F.explode(F.lit([False, True])))
        .withColumn(
            "item_at", F.explode(F.when(word_count >= settings.min_item_words, starts))
        )
        .select(
            F.struct("item_id", "text_hash", word_count.alias("words")).alias("item"),
            "merged",
            "item_at",
            F.slice(positions, slice_start, settings.window).alias("places"),
            _slot_values(F.col("item_at"), settings.window).alias("original"),
            F.slice(tokens, slice_start, settings.window).alias("template"),
        )
    )
    plain_word_count = F.size(
        F.filter("template", lambda token: ~token.isin(*PLACEHOLDERS))
    )
    template_hash = F.when(
        plain_word_count >= settings.min_plain_words, F.xxhash64("template")
    )
    hashes = F.array_compact(
        F.array(F.when(~is_merged, F.xxhash64("original")), template_hash)
    )
    return windows.withColumn("hash", F.explode(F.array_distinct(hashes)))


def _document_windows(
    docs: DataFrame, item_windows: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return the ``hash`` and position ``at`` of each window that could match an item window.

    Every window contains a shorter anchor that starts at a multiple of the stride. Full windows are
    hashed only around anchors that also occur in the benchmark.
    """
    stride = (min(widths) + 1) // 2
    anchor_length = min(widths) - stride + 1
    item_anchors = [
        F.xxhash64(F.slice(tokens_col, offset + 1, anchor_length))
        for tokens_col in ("original", "template")
        for offset in range(stride)
    ]
    last_start = F.size("words") - anchor_length
    anchor_starts = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(stride))
    )
    views = F.posexplode(
        F.array([_window_hash(view, anchor_length) for view in _VIEWS])
    )
    anchors = bloom_filter_by_keys(
        docs.withColumn("at", F.explode(anchor_starts)).select(
            "*", views.alias("view", "anchor")
        ),
        item_windows.select(F.explode(F.array(item_anchors)).alias("anchor")),
    )
    window_starts = F.sequence(F.greatest(F.col("at") - stride + 1, F.lit(0)), "at")
    hashes = [
        F.coalesce(
            *[
                F.when(F.col("view") == i, _window_hash(v, w))
                for i, v in enumerate(_VIEWS)
            ]
        )
        for w in widths
    ]
    windows = (
        anchors.withColumn("merged", F.col("view") == _VIEWS.index("slots"))
        .filter(~F.col("merged") | (F.col("at") <= F.size("slots") - anchor_length))
        .withColumn("at", F.explode(window_starts))
    )
    return windows.withColumn("hash", F.explode(F.array(hashes)))


def _trim_boundary_slots(pair: Column) -> Column:
    """Trim words that lie outside the alignment from one element of ``pairs``.

    The first and last slots absorb any adjacent names or numbers. They are trimmed to the same
    value's substitution elsewhere, or to the original value, if that is a suffix of the first slot
    or a prefix of the last.
    """
    found = pair["found"]
    positions = F.col("pairs")["place"]

    def matches_slot(value: Column) -> Column:
        is_suffix = found.endswith(F.concat(F.lit(" "), value)) & (
            pair.place == F.array_min(positions)
        )
        is_prefix = found.startswith(F.concat(value, F.lit(" "))) & (
            pair.place == F.array_max(positions)
        )
        return (found == value) | is_suffix | is_prefix

    def intersect_words(value: Column) -> Column:
        return F.array_join(
            F.array_intersect(F.split(found, " "), F.split(value, " ")), " "
        )

    repeats = F.filter(
        "pairs", lambda p: (p.original == pair.original) & (p.place != pair.place)
    )
    substitutions = F.sort_array(repeats)["found"]
    candidates = F.concat(
        substitutions,
        F.transform(substitutions, intersect_words),
        F.array(pair.original),
    )
    trimmed = F.when(found.contains(" "), F.get(F.filter(candidates, matches_slot), 0))
    return pair.withField("found", F.coalesce(trimmed, found))


def _consistent_alignments(matches: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return the word ``pairs`` of each consistent alignment, bounded by the item's word count."""
    pairs = F.transform(
        "original",
        lambda original, i: F.struct(
            F.col("places")[i].alias("place"),
            F.col("template")[i].alias("kind"),
            original.alias("original"),
            F.get("found", i).alias("found"),
        ),
    )
    alignments = (
        matches.withColumn("pair", F.explode(pairs))
        .groupBy("key", "item", "merged", F.col("at") - F.col("item_at"))
        .agg(F.collect_set("pair").alias("pairs"))
        .withColumn("pairs", evaluate_once(F.transform("pairs", _trim_boundary_slots)))
    )

    def get_slots(*kinds: str) -> Column:
        return F.filter("pairs", lambda pair: pair["kind"].isin(*kinds))

    def count_conflicts(slots: Column, field: str) -> Column:
        mappings = F.transform(
            slots, lambda pair: F.concat_ws("=", pair.original, pair.found)
        )
        return F.size(F.array_distinct(mappings)) - F.size(
            F.array_distinct(slots[field])
        )

    all_slots = get_slots(*PLACEHOLDERS)
    conflicts = count_conflicts(all_slots, "original") + count_conflicts(
        get_slots(NAME), "found"
    )
    return alignments.filter(
        conflicts <= settings.max_conflict_share * F.size(all_slots)
    )
