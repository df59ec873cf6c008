"""Deterministic hash-based sampling.

Each random value is a hash of a row's keys and a seed. Unlike ``rand`` or ``randomSplit``, this
needs no shuffle and is stable across repartitioning and task retries. Rows with equal keys,
including nulls, always get the same value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 1234
_DRAW_BITS = 53


def uniform_draw(keys: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """Hash the keys to a uniformly distributed value in [0, 1)."""
    key_hash = F.xxhash64(F.lit(seed).cast("bigint"), *keys)
    return F.shiftrightunsigned(key_hash, 64 - _DRAW_BITS) / float(2**_DRAW_BITS)


def is_held_out(
    keys: Sequence[str], fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> Column:
    """Flag approximately ``fraction`` of the distinct keys as the holdout set."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")
    return uniform_draw(keys, seed) < fraction


def assign_fold(
    keys: Sequence[str], num_folds: int, seed: int = DEFAULT_SEED
) -> Column:
    """Assign each key uniformly to a fold from 1 to ``num_folds``."""
    if num_folds < 2:
        raise ValueError(f"at least two folds are needed, not {num_folds}")
    return (F.floor(uniform_draw(keys, seed) * num_folds) + 1).cast("int")
