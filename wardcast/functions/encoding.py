"""Encode categories and missing values as numeric model features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardcast.functions.literals import literal_array, sql_literal

# Far below every real feature value, so a single tree split can isolate missing values.
MISSING_SENTINEL = -9999.0


@dataclass(frozen=True)
class Vocabulary:
    """A fixed, ordered list of one column's categories. ``None`` represents the null category."""

    column: str
    prefix: str
    slots: tuple[str | None, ...]

    def __post_init__(self) -> None:
        if len(set(self.slots)) != len(self.slots):
            raise ValueError(f"the vocabulary of {self.column} lists a category twice")

    @property
    def names(self) -> tuple[str, ...]:
        """One feature name per slot: the prefix followed by the 1-based slot index."""
        return tuple(f"{self.prefix}{index}" for index in range(1, len(self.slots) + 1))

    @property
    def labels_by_name(self) -> dict[str, str]:
        """Feature name -> category, excluding the null category."""
        return {
            name: label
            for name, label in zip(self.names, self.slots)
            if label is not None
        }

    @property
    def labels(self) -> tuple[str, ...]:
        """The non-null categories."""
        return tuple(self.labels_by_name.values())

    def slot_of(self, value: Column) -> Column:
        """Return the 1-based slot index of a value, or 0 if it is out of vocabulary."""
        null_slot = self.slots.index(None) + 1 if None in self.slots else 0
        position = F.array_position(literal_array(self.slots), value).cast("int")
        return F.coalesce(position, F.lit(null_slot))


def one_hot(column: str, levels: Mapping[str, str | None]) -> list[Column]:
    """Build a named 0/1 indicator per level. ``None`` matches null; unknown values are all 0."""
    return [
        F.expr(f"int(`{column}` <=> {sql_literal(level)}) AS `{name}`")
        for name, level in levels.items()
    ]


def missing_flag(value: Column) -> Column:
    """Return 1 if the value is null, otherwise 0."""
    return value.isNull().cast("int")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    return F.nanvl(value, F.lit(None).cast("double"))


def feature_array(names: Sequence[str], fill: float | None = None) -> Column:
    """Assemble columns into an array of doubles; ``fill``, if given, replaces null and NaN."""
    elements = [f"double(`{name}`)" for name in names]
    if fill is not None:
        elements = [
            f"nanvl(coalesce({element}, {fill}d), {fill}d)" for element in elements
        ]
    return F.expr(f"array({', '.join(elements)})")


def log1p_counts(values: Column) -> Column:
    """Apply ln(1 + value) to each array element, treating null and negative elements as 0."""
    return F.transform(values, lambda value: F.log1p(F.greatest(value, F.lit(0.0))))


def name_at(names: Sequence[str], position: Column) -> Column:
    """Look up a name by 0-based position, as produced by ``posexplode``."""
    return literal_array(names)[position]


def fast_round(value: Column, decimals: int = 6) -> Column:
    """Round a double. Whole numbers skip ``round``, which uses slow decimal arithmetic."""
    return F.when(value == F.rint(value), value).otherwise(F.round(value, decimals))


def dot(values: Column, weights: Sequence[float]) -> Column:
    """Compute the dot product of an array column and constant weights."""
    return array_sum(
        F.zip_with(values, literal_array(map(float, weights)), lambda x, w: x * w)
    )


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
