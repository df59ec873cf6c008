"""Aggregate events into one wide row per key, from a list of feature specifications."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.aggregates import count_where, safe_stddev, value_range
from wardcast.functions.encoding import Vocabulary
from wardcast.operators.assembly import all_not_null, union_all
from wardcast.operators.grouping import aggregate_by_key
from wardcast.operators.task_aggregates import (
    KEY_TYPES,
    NUMBER_TYPES,
    PartitionAggregator,
)

# Marker column: set on event rows, and null on the distinct-value rows unioned in when streaming.
_EVENT_COL = "_event"

_STATISTICS = {
    "max": F.max,
    "min": F.min,
    "ave": F.avg,
    "total": F.sum,
    "range": value_range,
    "stdev": lambda value: safe_stddev(value, F.count(_EVENT_COL)),
}


@dataclass(frozen=True)
class RowCount:
    """The number of rows in the group, optionally only those where ``column`` is non-null."""

    name: str
    column: str = _EVENT_COL

    @property
    def names(self) -> tuple[str, ...]:
        return (self.name,)

    def aggregates(self) -> list[Column]:
        return [F.count(self.column).alias(self.name)]

    def task_aggregates(self, aggregator: PartitionAggregator) -> list[Column]:
        return [aggregator.count_where(f"`{self.column}` IS NOT NULL").alias(self.name)]


@dataclass(frozen=True)
class DistinctCount:
    """The exact number of distinct non-null values of a column."""

    name: str
    column: str

    @property
    def names(self) -> tuple[str, ...]:
        return (self.name,)

    def task_aggregates(self, aggregator: PartitionAggregator) -> list[Column]:
        return [
            aggregator.of(f"`_{self.name}_value`", "count_distinct").alias(self.name)
        ]


@dataclass(frozen=True)
class Statistics:
    """Statistics of a numeric column as ``PREFIX_KIND``: max, min, ave, total, range or stdev."""

    prefix: str
    column: str
    kinds: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.kinds) - set(_STATISTICS):
            raise ValueError(f"unknown statistics: {sorted(unknown)}")

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(f"{self.prefix}_{kind}" for kind in self.kinds)

    def aggregates(self) -> list[Column]:
        value = F.col(self.column)
        return [
            _STATISTICS[kind](value).alias(name)
            for kind, name in zip(self.kinds, self.names)
        ]

    def task_aggregates(self, aggregator: PartitionAggregator) -> list[Column]:
        value = f"`{self.column}`"
        is_single_row = aggregator.count_where(f"`{_EVENT_COL}` IS NOT NULL") == 1
        statistics = {
            "max": aggregator.of(value, "max"),
            "min": aggregator.of(value, "min"),
            "ave": aggregator.of(value, "mean"),
            "total": aggregator.of(value, "sum"),
            "range": aggregator.of(value, "max") - aggregator.of(value, "min"),
            "stdev": F.when(is_single_row, 0.0).otherwise(
                aggregator.of(value, "stddev")
            ),
        }
        return [
            statistics[kind].alias(name) for kind, name in zip(self.kinds, self.names)
        ]


@dataclass(frozen=True)
class MissingnessCounts:
    """Counts of rows whose value is unknown (null, flag 0), suppressed (null, flag 1) or known."""

    column: str
    suppression_flag: str
    unknown: str
    suppressed: str
    known: str

    @property
    def names(self) -> tuple[str, ...]:
        return (self.unknown, self.suppressed, self.known)

    def aggregates(self) -> list[Column]:
        is_null = F.col(self.column).isNull()
        flag = F.col(self.suppression_flag)
        return [
            count_where(is_null & (flag == 0)).alias(self.unknown),
            count_where(is_null & (flag == 1)).alias(self.suppressed),
            F.count(self.column).alias(self.known),
        ]

    def task_aggregates(self, aggregator: PartitionAggregator) -> list[Column]:
        is_null = f"`{self.column}` IS NULL"
        flag = f"`{self.suppression_flag}`"
        return [
            aggregator.count_where(f"{is_null} AND {flag} = 0").alias(self.unknown),
            aggregator.count_where(f"{is_null} AND {flag} = 1").alias(self.suppressed),
            aggregator.count_where(f"NOT {is_null}").alias(self.known),
        ]


@dataclass(frozen=True)
class CategoryCounts:
    """Row counts per vocabulary slot, or 0 if unseen. Out-of-vocabulary values are ignored."""

    vocabulary: Vocabulary

    @property
    def names(self) -> tuple[str, ...]:
        return self.vocabulary.names

    def aggregates(self) -> list[Column]:
        """Return all counts as one array, keeping the plan narrow until ``outputs`` unpacks it."""
        slot_col = _slot_column_name(self.vocabulary)
        slot_ids = range(1, len(self.names) + 1)
        counts = ", ".join(
            f"count(if(`{slot_col}` = {slot_id}, 1, NULL))" for slot_id in slot_ids
        )
        return [F.expr(f"array({counts}) AS {self._counts}")]

    def task_aggregates(self, aggregator: PartitionAggregator) -> list[Column]:
        counts = aggregator.count_slots(
            f"`{_slot_column_name(self.vocabulary)}`", len(self.names)
        )
        return [counts.alias(self._counts.strip("`"))]

    def outputs(self) -> list[str]:
        """Return SQL expressions that unpack the counts array into named columns."""
        return [
            f"{self._counts}[{index}] AS `{name}`"
            for index, name in enumerate(self.names)
        ]

    def occupied_slots(self) -> str:
        """Return SQL for the number of distinct non-null vocabulary categories in the group."""
        nonzero_count = f"size(array_remove({self._counts}, 0L))"
        if None not in self.vocabulary.slots:
            return nonzero_count
        return f"{nonzero_count} - int({self._counts}[{self.vocabulary.slots.index(None)}] > 0)"

    @property
    def _counts(self) -> str:
        return f"`_{self.vocabulary.prefix}_counts`"


FeatureSpec = RowCount | DistinctCount | Statistics | MissingnessCounts | CategoryCounts


def feature_names(specs: Sequence[FeatureSpec]) -> tuple[str, ...]:
    """Return the feature column names that ``summarize`` produces for ``specs``, in order."""
    return tuple(name for spec in specs for name in spec.names)


def summarize(
    events: DataFrame,
    keys: Sequence[str],
    specs: Sequence[FeatureSpec],
    keep_null_keys: bool = True,
) -> DataFrame:
    """Aggregate batch or streaming events into one row per key with the specified features.

    Events are grouped with ``aggregate_by_key``, so a hot key shuffles one row per input partition.
    Its distinct counts run as a separate narrow aggregation, shuffled by key *and* value: in a
    combined aggregation, Spark would copy all buffers once per distinct column, and
    ``collect_set`` would gather a hot key's values in one task. The other keys of a large table
    are shuffled once, and ``PartitionAggregator`` computes all their features, including distinct
    counts.

    Null keys are grouped like any other key, unless ``keep_null_keys`` is false.
    """
    if not keep_null_keys:
        events = events.filter(all_not_null(keys))
    categories = category_specs(specs)
    events = events.withColumns(
        {_EVENT_COL: F.lit(1), "_key": F.struct(*keys), **_slot_expressions(categories)}
    )
    distinct_specs = [spec for spec in specs if isinstance(spec, DistinctCount)]
    agg_exprs = [
        expr
        for spec in specs
        if spec not in distinct_specs
        for expr in spec.aggregates()
    ]
    key_exprs, output_exprs = [f"`{key}`" for key in keys], _output_columns(
        specs, categories
    )
    if not distinct_specs:
        summary = aggregate_by_key(
            events, keys, lambda df: df.groupBy(*keys).agg(*agg_exprs)
        )
        return summary.selectExpr(*key_exprs, *output_exprs)

    # Struct keys compare null fields as equal, so the join reuses the partitioning of the two
    # aggregations. A null-safe join on the individual columns would shuffle both again.
    group_cols, key_exprs = (
        (["_key"], ["_key.*"]) if keep_null_keys else (list(keys), key_exprs)
    )
    distinct_exprs = [
        F.expr(f"count(if(_spec = {index}, 1, NULL)) AS `{spec.name}`")
        for index, spec in enumerate(distinct_specs)
    ]

    def aggregate(df: DataFrame) -> DataFrame:
        distinct_values = _explode_distinct_count_values(
            df, group_cols, distinct_specs
        ).distinct()
        if df.isStreaming:
            # Two streaming aggregations cannot be joined, so union the deduplicated values with
            # the events and aggregate once.
            summary = (
                union_all([df, distinct_values])
                .groupBy(*group_cols)
                .agg(*agg_exprs, *distinct_exprs)
            )
        else:
            distinct_counts = distinct_values.groupBy(*group_cols).agg(*distinct_exprs)
            summary = df.groupBy(*group_cols).agg(F.count(_EVENT_COL), *agg_exprs)
            summary = summary.join(distinct_counts.hint("merge"), group_cols, "left")
        return summary.selectExpr(*key_exprs, *output_exprs)

    def aggregate_partitioned(df: DataFrame) -> DataFrame:
        if not _supports_partition_aggregation(df, keys, specs):
            return aggregate(df)
        aggregator = PartitionAggregator()
        result_cols = [
            column for spec in specs for column in spec.task_aggregates(aggregator)
        ]
        summary = aggregator.compute(df.withColumns(unpacked_slots), key_exprs).select(
            *keys, *result_cols
        )
        return summary.selectExpr(*[f"`{key}`" for key in keys], *output_exprs)

    packed_slots, unpacked_slots = _pack_slots(categories)
    events = events.withColumns(
        {**_distinct_count_columns(distinct_specs, categories), "_slots": packed_slots}
    )
    return aggregate_by_key(events, group_cols, aggregate, aggregate_partitioned)


def category_specs(specs: Sequence[FeatureSpec]) -> dict[str, CategoryCounts]:
    """Return the ``CategoryCounts`` specs, keyed by input column."""
    return {
        spec.vocabulary.column: spec
        for spec in specs
        if isinstance(spec, CategoryCounts)
    }


def get_out_of_vocabulary_values(
    events: DataFrame, keys: Sequence[str], specs: Sequence[FeatureSpec]
) -> DataFrame:
    """Return each event's out-of-vocabulary ``_value`` per distinct count, indexed by ``_spec``."""
    categories = category_specs(specs)
    distinct_specs = [spec for spec in specs if isinstance(spec, DistinctCount)]
    encoded = events.withColumns(_slot_expressions(categories)).withColumns(
        _distinct_count_columns(distinct_specs, categories)
    )
    return _explode_distinct_count_values(encoded, keys, distinct_specs)


def _supports_partition_aggregation(
    events: DataFrame, keys: Sequence[str], specs: Sequence[FeatureSpec]
) -> bool:
    def get_dtypes(columns: Sequence[str]) -> set[str]:
        return {dtype for _, dtype in events.select(*columns).dtypes}

    distinct_cols = [
        f"`_{spec.name}_value`" for spec in specs if isinstance(spec, DistinctCount)
    ]
    numeric_cols = [spec.column for spec in specs if isinstance(spec, Statistics)]
    return (
        get_dtypes([*keys, *distinct_cols]) <= KEY_TYPES
        and get_dtypes(numeric_cols) <= NUMBER_TYPES
    )


def _slot_expressions(categories: Mapping[str, CategoryCounts]) -> dict[str, Column]:
    vocabularies = [category.vocabulary for category in categories.values()]
    return {_slot_column_name(v): v.slot_of(F.col(v.column)) for v in vocabularies}


def _pack_slots(
    categories: Mapping[str, CategoryCounts],
) -> tuple[Column, dict[str, Column]]:
    """Return expressions to bit-pack as many slot IDs as fit into ``_slots`` and to unpack them.

    Packing reduces shuffle size, as every field of a row takes eight bytes however small its value.
    """
    terms, unpack_exprs, shift = ["0L"], {}, 0
    for category in categories.values():
        slot_col = _slot_column_name(category.vocabulary)
        num_bits = len(category.names).bit_length()
        if shift + num_bits < 64:
            terms.append(f"shiftleft(bigint(`{slot_col}`), {shift})")
            unpack_exprs[slot_col] = F.expr(
                f"int(shiftright(_slots, {shift}) & {2**num_bits - 1})"
            )
            shift += num_bits
    return F.expr(" | ".join(terms)), unpack_exprs


def _slot_column_name(vocabulary: Vocabulary) -> str:
    return f"_{vocabulary.prefix}_slot"


def _distinct_count_columns(
    specs: Sequence[DistinctCount], categories: Mapping[str, CategoryCounts]
) -> dict[str, Column]:
    """Build a string column per distinct count, nulling values already covered by slot counts."""
    columns = {}
    for spec in specs:
        value_sql = f"string(`{spec.column}`)"
        if category := categories.get(spec.column):
            value_sql = (
                f"if(`{_slot_column_name(category.vocabulary)}` = 0, {value_sql}, NULL)"
            )
        columns[f"_{spec.name}_value"] = F.expr(value_sql)
    return columns


def _explode_distinct_count_values(
    events: DataFrame, keys: Sequence[str], specs: Sequence[DistinctCount]
) -> DataFrame:
    """Explode each event into one row per non-null distinct-count value."""
    values_sql = ", ".join(f"`_{spec.name}_value`" for spec in specs)
    exploded = F.expr(f"posexplode(array({values_sql})) AS (_spec, _value)")
    return events.select(*keys, exploded).filter("_value IS NOT NULL")


def _output_columns(
    specs: Sequence[FeatureSpec], categories: Mapping[str, CategoryCounts]
) -> list[str]:
    """Return SQL for each feature. Distinct counts add up in- and out-of-vocabulary counts."""
    columns = []
    for spec in specs:
        if isinstance(spec, CategoryCounts):
            columns += spec.outputs()
        elif isinstance(spec, DistinctCount):
            in_vocab_count = (
                categories[spec.column].occupied_slots()
                if spec.column in categories
                else 0
            )
            columns.append(
                f"coalesce(`{spec.name}`, 0) + {in_vocab_count} AS `{spec.name}`"
            )
        else:
            columns += [f"`{name}`" for name in spec.names]
    return columns
