"""Compare operators with brute-force results on data spread over multiple partitions."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_records,
    settings_changed,
)
from wardcast.functions.encoding import Vocabulary
from wardcast.operators import (
    assembly,
    distributions,
    ordering,
    pairwise,
    selection,
    summaries,
)
from wardcast.operators.components import connected_components
from wardcast.operators.frequent import find_frequent_values


@pytest.fixture(autouse=True)
def many_tasks_and_batches(spark):
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
    }
    with settings_changed(spark, conf_overrides):
        yield


def test_summarize_supports_arbitrary_keys_and_vocabulary(spark):
    sales = [
        ("a", "red", 1),
        ("a", "red", 5),
        ("a", "pink", None),
        ("a", None, 3),
        (None, None, 2),
    ]
    specs = [
        summaries.DistinctCount("colours", "colour"),
        summaries.CategoryCounts(Vocabulary("colour", "c", ("red", "blue"))),
        summaries.Statistics("size", "size", ("range", "stdev")),
        summaries.RowCount("sales"),
    ]
    events_df = make_dataframe(
        spark, "shop string, colour string, size int", sales
    ).repartition(3)
    result = summaries.summarize(events_df, ["shop"], specs)
    assert result.columns == [
        "shop",
        "colours",
        "c1",
        "c2",
        "size_range",
        "size_stdev",
        "sales",
    ]
    assert_same_rows(result, [("a", 2, 2, 0, 4, 2.0, 4), (None, 0, 0, 0, 0, 0.0, 1)])
    assert_same_rows(
        summaries.summarize(events_df, ["shop"], specs[:1], False), [("a", 2)]
    )


def test_left_join_skewed_matches_plain_left_join(spark):
    rng = random.Random(1)
    left, right = (
        make_dataframe(
            spark,
            f"a int, b string, {name} int",
            [
                (rng.choice([None, 0, 1, 2]), rng.choice([None, "", "x"]), i)
                for i in range(size)
            ],
        )
        for name, size in (("l", 40), ("r", 12))
    )
    assert_same_rows(
        assembly.left_join_skewed(left, right, ["a", "b"]),
        left.join(right, ["a", "b"], "left"),
    )


def test_global_row_numbers_are_consecutive_with_many_ties(spark):
    values = [5] * 400 + [None] * 30 + list(range(500))
    random.Random(2).shuffle(values)
    df = make_dataframe(spark, "x int", [(value,) for value in values]).repartition(5)
    expected = enumerate(sorted(values, key=lambda v: (v is None, -(v or 0))), start=1)
    assert_same_rows(
        ordering.with_global_row_number(df, [F.desc_nulls_last("x")], "position"),
        expected,
    )


def test_running_totals_accumulate_across_blocks_per_group(spark):
    rows = [
        (group, value / 4, abs(value) + group)
        for group in (1, 2)
        for value in range(-9, 10)
    ]
    histogram_df = make_dataframe(spark, "g int, v double, w long", rows)
    totals_df = ordering.with_running_totals(histogram_df, "g", "v", ["w"])

    def sum_weights(group, upper_bound):
        return sum(w for g, v, w in rows if g == group and v <= upper_bound)

    assert_same_rows(
        totals_df,
        [(g, v, w, sum_weights(g, v), sum_weights(g, 99)) for g, v, w in rows],
    )


def test_mode_ignores_nulls_and_breaks_ties_by_code_point(spark):
    rows = (
        [(1, None)] * 3
        + [(1, "b"), (1, "B")]
        + [(2, None)]
        + [(3, "z")] * 2
        + [(3, "a")]
    )
    result = selection.get_mode_per_key(
        make_dataframe(spark, "k int, v string", rows), ["k"], "v"
    )
    assert_same_rows(result, [(1, "B", 5), (2, None, 1), (3, "z", 3)])


def test_finds_frequent_values_in_high_cardinality_column(spark):
    values = [*range(3000), *[-1] * 900, *[-2] * 50, *[-3] * 49, *[None] * 1001]
    df = make_dataframe(
        spark, "n long, never string", [(value, None) for value in values]
    ).repartition(7)
    result = find_frequent_values(df, ["n", "never"], 0.01)
    assert_same_rows(result, [("n", "-1", 900, 0.18), ("n", "-2", 50, 0.01)])


@pytest.mark.parametrize("links_per_task", [250, 10_000])
def test_connected_components_of_chain_star_and_cycle(spark, links_per_task):
    ids = [
        f"{prefix}{number}"
        for prefix in ("a", "ｚ", "\U0001f600")
        for number in range(500)
    ]
    random.Random(3).shuffle(ids)
    chain = ids[:1000]
    star = ids[1000:1490]
    cycle = ids[1490:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star * 2],
        *zip(cycle, cycle[1:] + cycle[:1]),
        ("alone", "alone"),
        ("alone", None),
    ]
    edges_df = make_dataframe(spark, "a string, b string", edges)
    with settings_changed(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = connected_components(edges_df, "a", "b", links_per_task)
    components = [sorted(nodes) for nodes in (chain, star, cycle)]
    assert_same_rows(
        result, [(node, nodes[0]) for nodes in components for node in nodes[1:]]
    )


@pytest.fixture(scope="module")
def measurements():
    rng = np.random.default_rng(4)
    base = rng.normal(size=600)
    return pd.DataFrame(
        {
            "base": base,
            "far_from_zero": 1e9 + rng.integers(0, 5, 600) + (base > 0),
            "sparse": np.where(base > 1, rng.integers(0, 4, 600), np.nan),
            "constant_where_sparse": np.where(base > 1, 0.1, base),
            "absent": np.nan,
        }
    )


def make_numeric_dataframe(spark, pdf):
    rows = pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)
    return make_dataframe(
        spark, ", ".join(f"{name} double" for name in pdf), rows
    ).repartition(6)


def test_correlations_use_pairwise_complete_rows(spark, measurements):
    def compute_expected_row(a, b):
        complete = measurements[[a, b]].dropna()
        has_variance = (complete.nunique() > 1).all()
        return (
            a,
            b,
            len(complete),
            (
                float(np.corrcoef((complete - complete.min()).T)[0, 1])
                if has_variance
                else None
            ),
        )

    result = pairwise.compute_pairwise_correlations(
        make_numeric_dataframe(spark, measurements), list(measurements)
    )
    expected = [
        compute_expected_row(a, b) for a, b in combinations(sorted(measurements), 2)
    ]
    for actual_row, expected_row in zip(
        sorted(map(tuple, result.collect())), expected, strict=True
    ):
        assert actual_row == pytest.approx(expected_row, abs=1e-7)


def test_quantile_cuts_match_nearest_rank_values(spark, measurements):
    result = distributions.compute_quantile_cuts(
        make_numeric_dataframe(spark, measurements), list(measurements)
    )
    sorted_values = {name: sorted(measurements[name].dropna()) for name in measurements}
    expected = [
        (name, k, len(values), values[-(-k * len(values) // 10) - 1])
        for name, values in sorted_values.items()
        for k in range(1, 10)
        if values
    ]
    assert_same_rows(result, expected)


def test_psi_is_null_for_empty_population_and_large_after_drift(spark, measurements):
    df = make_numeric_dataframe(spark, measurements)
    single_population_df = distributions.compute_population_stability(
        df, ["absent"], F.lit(True)
    )
    assert_same_rows(single_population_df, [("absent", None, 1.0, None)])
    drift_df = distributions.compute_population_stability(
        df, ["base", "absent"], F.col("base") < 0
    )
    psi = {row["feature"]: row["stability_index"] for row in collect_records(drift_df)}
    assert psi["base"] > 5 and psi["absent"] == 0


def test_cooccurrence_matches_brute_force_pair_counts(spark):
    rng = random.Random(5)
    items = [f"item{number:02}" for number in range(60)]
    baskets = [
        (sorted(rng.sample(items, rng.randrange(5))), rng.randint(1, 9))
        for _ in range(300)
    ]
    item_counts, pair_counts = Counter(), Counter()
    for basket, weight in baskets:
        item_counts.update(dict.fromkeys(basket, weight))
        pair_counts.update(dict.fromkeys(combinations(basket, 2), weight))
    total = sum(weight for basket, weight in baskets if basket)
    rows = [
        (sum(1 << items.index(item) for item in basket), weight)
        for basket, weight in baskets
    ]
    result = pairwise.compute_cooccurrence(
        make_dataframe(spark, "bits long, w long", rows), "bits", items, ["w"]
    )
    expected = [
        (a, b, n, n * total / item_counts[a] / item_counts[b])
        for (a, b), n in pair_counts.items()
    ]
    assert_same_rows(result, expected)
