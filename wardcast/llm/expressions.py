"""Column expressions shared by the text operators. All of them run inside the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_ROUNDS = 48


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``folds`` equals ``fold``; false for null."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Otherwise Spark re-evaluates an expression used in a higher-order function for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Evaluate a column once per row, preventing inlining into downstream filters or loops."""
    return F.explode(F.array(value))


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array, starting from 0.

    ``combine`` must be associative, with 0 as its identity. Appending to an array copies it, so
    the scan runs in blocks of about sqrt(n) elements.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, item: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), item))
            ),
            lambda acc: F.slice(acc, 1, F.size(acc) - 1),
        )

    def split_into_blocks(items: Column) -> Column:
        width = F.sqrt(F.size(items)).cast("int") + 1
        return F.transform(
            F.sequence(F.lit(0), width - 1),
            lambda block: F.slice(items, block * width + 1, width),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        return F.flatten(F.zip_with(blocks, scan(totals, F.lit(0)), scan))

    return let(let(values, split_into_blocks), scan_blocks)


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map an index through a pseudorandom permutation of ``range(size)`` seeded by ``key``.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). It works for any size and
    needs neither a lookup table nor a sort.
    """

    def swap_or_not(position: Column, round_idx: Column) -> Column:
        return let(
            F.pmod(F.pmod(F.xxhash64(key, round_idx), size) - position, size),
            lambda partner: F.when(
                F.xxhash64(key, round_idx, F.greatest(position, partner)) < 0, partner
            ).otherwise(position),
        )

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)
