"""Large tables are aggregated with a single shuffle and match Spark's built-in aggregates."""

import pytest

from tests.support import assert_same_rows, get_physical_plan
from wardcast.functions.encoding import Vocabulary
from wardcast.operators import grouping
from wardcast.operators.summaries import (
    CategoryCounts,
    DistinctCount,
    RowCount,
    Statistics,
    summarize,
)
from wardcast.plans.features.claims import summarize_claims
from wardcast.sources.parquet import ParquetTables

SPECS = [
    RowCount("rows"),
    DistinctCount("texts", "text"),
    Statistics("value", "value", ("max", "min", "ave", "total", "range", "stdev")),
]


def test_large_claims_table_is_scanned_and_shuffled_once(spark, odd_dir, monkeypatch):
    claims_df = ParquetTables(spark, odd_dir)["claims"]
    expected = summarize_claims(claims_df)
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 60)
    monkeypatch.setattr(type(claims_df), "sample", lambda df, *_: df.limit(0))
    summary_df = summarize_claims(claims_df)
    plan = get_physical_plan(summary_df)
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )
    assert summary_df.dtypes == expected.dtypes
    assert_same_rows(summary_df, expected)


@pytest.mark.parametrize("dtype", ["int", "double"])
def test_hot_null_and_rare_keys_match_builtin_aggregates(spark, monkeypatch, dtype):
    events_df = spark.range(6_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 50 > 0 THEN pmod(hash(id), 2000) END AS key",
        "nullif(repeat('x', id % 5), 'x') AS text",
        f"{dtype}(if(id % 4 = 0, NULL, pmod(hash(id, 1), 2147483647))) AS value",
    )
    expected = summarize(events_df, ["key"], SPECS)
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 1_000)
    summary_df = summarize(events_df, ["key"], SPECS)
    assert summary_df.dtypes == expected.dtypes
    assert_same_rows(summary_df, expected)


@pytest.mark.parametrize(("columns", "left_over"), [(4, 0), (11, 1)])
def test_category_indices_are_packed_into_one_shuffle_column_until_full(
    spark, monkeypatch, capsys, columns, left_over
):
    exprs = [f"string((id + {n}) % 33) AS c{n}" for n in range(columns)]
    events_df = spark.range(33).selectExpr("id", *exprs)
    categories = tuple(map(str, range(32)))
    specs = [
        CategoryCounts(Vocabulary(f"c{n}", f"c{n}_", categories))
        for n in range(columns)
    ]
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 30)
    monkeypatch.setattr(type(events_df), "sample", lambda df, *_: df.limit(0))
    summary_df = summarize(events_df, ["id"], [DistinctCount("kinds", "c0"), *specs])
    summary_df.explain("formatted")
    shuffle_input = capsys.readouterr().out.partition(") Exchange\n")[2].splitlines()[0]
    assert (shuffle_input.count("_slots#"), shuffle_input.count("_slot#")) == (
        1,
        left_over,
    )
    expected = [
        (
            row_id,
            1,
            *[
                int((row_id + n) % 33 == index)
                for n in range(columns)
                for index in range(32)
            ],
        )
        for row_id in range(33)
    ]
    assert_same_rows(summary_df, expected)
