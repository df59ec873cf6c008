"""Run columnar Arrow aggregations on data that is already partitioned by key.

Spark evaluates every aggregate for every row. With around a hundred aggregates, mostly
per-category counts, running Arrow's group-by on each partition is several times faster.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Types for which Arrow matches Spark's arithmetic (NUMBER_TYPES) and equality (KEY_TYPES).
NUMBER_TYPES = {"tinyint", "smallint", "int"}
KEY_TYPES = {*NUMBER_TYPES, "bigint", "boolean", "date", "string"}

# Functions not listed here return their input type.
_RESULT_TYPES = {
    "sum": "bigint",
    "count_distinct": "bigint",
    "mean": "double",
    "stddev": "double",
    "list": "array<bigint>",
}


class PartitionAggregator:
    """Registers aggregates of SQL expressions and returns their columns in ``compute``'s output."""

    def __init__(self) -> None:
        self._inputs: dict[str, str] = {}
        self._functions: dict[str, tuple[str, str]] = {}
        self._slot_counts: dict[str, int] = {}

    def of(self, expr: str, function: str) -> Column:
        """Register a min, max, sum, mean, sample stddev or count_distinct of non-null values."""
        return F.col(self._note(expr, function))

    def count_where(self, condition: str) -> Column:
        """Register a count of the rows that satisfy ``condition``."""
        return self.of(f"({condition}) IS TRUE", "sum")

    def count_slots(self, slot_expr: str, num_slots: int) -> Column:
        """Register an array of row counts for slots 1 to ``num_slots``. Slot 0 is excluded."""
        name = self._note(slot_expr, "list")
        self._slot_counts[name] = num_slots
        return F.col(name)

    def compute(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute the registered aggregates, returning one row per key.

        ``df`` must be partitioned by key, and each partition must fit in memory.
        """
        input_exprs = [f"{expr} AS {name}" for expr, name in self._inputs.items()]
        df = df.selectExpr(*keys, *input_exprs)
        key_names = df.columns[: -len(input_exprs)]
        dtypes = dict(df.dtypes)
        ddl_fields = [f"`{name}` {dtypes[name]}" for name in key_names]
        for name, (column, function) in self._functions.items():
            ddl_fields.append(f"{name} {_RESULT_TYPES.get(function, dtypes[column])}")
        schema = StructType.fromDDL(", ".join(ddl_fields))
        arrow_schema = to_arrow_schema(schema)
        slot_counts = self._slot_counts
        functions = list(self._functions.values())

        def count_per_slot(slot_lists: pa.ListArray, num_slots: int) -> pa.ListArray:
            offsets = np.arange(len(slot_lists)) * (num_slots + 1)
            bin_indices = (
                offsets.repeat(slot_lists.value_lengths().to_numpy())
                + slot_lists.flatten().to_numpy()
            )
            counts = np.bincount(
                bin_indices, minlength=len(slot_lists) * (num_slots + 1)
            )
            in_vocab_counts = counts.reshape(-1, num_slots + 1)[:, 1:]
            return pa.ListArray.from_arrays(
                np.arange(len(slot_lists) + 1) * num_slots, in_vocab_counts.ravel()
            )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if not (batches := list(batches)):
                return
            options = {"stddev": pc.VarianceOptions(ddof=1)}
            aggregations = [
                (column, function, options.get(function))
                for column, function in functions
            ]
            groups = pa.Table.from_batches(batches).group_by(
                key_names, use_threads=False
            )
            for batch in groups.aggregate(aggregations).to_batches(len(batches[0])):
                columns = dict(zip(batch.schema.names, batch.columns))
                columns |= {
                    name: count_per_slot(columns[name], n)
                    for name, n in slot_counts.items()
                }
                yield pa.record_batch(columns).select(arrow_schema.names).cast(
                    arrow_schema
                )

        return df.mapInArrow(aggregate_partition, schema)

    def _note(self, expr: str, function: str) -> str:
        column = self._inputs.setdefault(expr, f"_input{len(self._inputs)}")
        self._functions[name := f"{column}_{function}"] = column, function
        return name
