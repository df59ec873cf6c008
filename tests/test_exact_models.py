"""Test models that have a unique solution against brute-force NumPy implementations."""

from collections import Counter

import numpy as np
import pytest

from tests.support import assert_same_rows, make_dataframe, collect_records, run_sql
from wardcast.models.additive_effects import compute_adjusted_means
from wardcast.models.poisson import fit_poisson
from wardcast.models.stumps import boost_stumps
from wardcast.plans.features.layout import MODEL_FEATURES
from wardcast.plans.modelling import queries
from wardcast.plans.outcomes.queries import pcp_adjusted_effects
from wardcast.plans.sql_definitions import load_duckdb_sql

EXAMPLES_SCHEMA = "label double, features array<double>"


def brute_force_stumps(x, y, feature_names, num_stumps):
    x, residual = np.round(x, 6), y - y.mean()
    splits = [
        (name, float(threshold), column <= threshold)
        for name, column in zip(feature_names, x.T)
        for threshold in np.unique(column)
        if 50 <= (column <= threshold).sum() <= len(y) - 50
    ]
    for iteration in range(1, num_stumps + 1):
        gains = np.array(
            [
                sum(residual[mask].sum() ** 2 / mask.sum() for mask in (s[2], ~s[2]))
                for s in splits
            ]
        )
        name, threshold, left_mask = splits[
            np.argmax(gains >= gains.max() * (1 - 1e-9))
        ]
        left, right = (
            float(residual[mask].mean() / 2) for mask in (left_mask, ~left_mask)
        )
        residual = residual - np.where(left_mask, left, right)
        yield iteration, name, threshold, int(left_mask.sum()), left, right, float(
            residual.std()
        )


def test_scorecard_matches_exhaustive_split_search(spark, small_dir):
    inputs = run_sql(small_dir, load_duckdb_sql("model_inputs")).to_pydict()
    x = np.array(inputs["features"])
    y = np.array(inputs["label"])
    expected = brute_force_stumps(x, y, MODEL_FEATURES, 20)
    assert_same_rows(queries.boosted_stump_scorecard(spark, small_dir), expected)


def test_split_ties_are_broken_by_first_feature_and_lowest_threshold(spark):
    df = make_dataframe(
        spark, EXAMPLES_SCHEMA, [(0.0, [1.0, n / 3, n / 3]) for n in range(600)]
    )
    (stump,) = boost_stumps(df, ["constant", "first", "second"], count=1)
    assert stump == ("first", 16.333333, 50, 0, 0, 0)


@pytest.mark.parametrize("size", [0, 99])
def test_too_few_rows_produce_no_stumps(spark, size):
    assert (
        boost_stumps(
            make_dataframe(spark, EXAMPLES_SCHEMA, [(n, [n]) for n in range(size)]),
            ["x"],
        )
        == []
    )


@pytest.mark.parametrize("tables", ["odd_dir", "ample_dir"])
def test_poisson_predictions_match_penalised_optimum(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_records(run_sql(data_dir, load_duckdb_sql("matrix_arrays")))
    x = np.log1p(np.fmax(np.array([row["features"] for row in rows], dtype=float), 0))
    x = np.c_[np.ones(len(x)), x]
    days = np.array([row["daysinhospital"] for row in rows], dtype=float)
    is_train = days >= 0
    ridge = np.diag([0] + [0.01] * 139)
    beta = np.r_[np.log(days[is_train].mean()), np.zeros(139)]
    for _ in range(300):
        mean = np.exp(x[is_train] @ beta)
        gradient = (
            x[is_train].T @ (mean - days[is_train]) / is_train.sum() + ridge @ beta
        )
        step = np.linalg.solve(
            (x[is_train].T * mean) @ x[is_train] / is_train.sum() + ridge, gradient
        )
        beta -= step / max(1, np.abs(x[is_train] @ step).max())
    assert np.abs(gradient).max() < 1e-8

    keys = [(row["memberid_mm"], row["year_mm"], row["daysinhospital"]) for row in rows]
    expected = [
        (*key, prediction) for key, prediction in zip(keys, np.exp(x @ beta).tolist())
    ]
    assert_same_rows(queries.poisson_days_model(spark, data_dir), expected)


def test_poisson_returns_no_model_without_positive_counts(spark, empty_dir):
    assert (
        fit_poisson(
            make_dataframe(spark, EXAMPLES_SCHEMA, [(0.0, [1.0]), (0.0, [2.0])]),
            1,
            0.005,
        )
        is None
    )
    assert queries.poisson_days_model(spark, empty_dir).isEmpty()


def brute_force_effects(observations, penalty):
    """Compute adjusted means by dense ridge regression on (main level, control levels..., y) rows."""
    levels = list({level for row in observations for level in enumerate(row[:-1])})
    design = np.array(
        [[row[i] == value for i, value in levels] for row in observations], float
    )
    y = np.array([row[-1] for row in observations])
    gram = design.T @ design + penalty * np.eye(len(levels))
    effects = np.linalg.solve(gram, design.T @ (y - y.mean()))
    return [
        (
            value,
            int(column.sum()),
            float(y[column > 0].mean()),
            float(y.mean() + effect),
        )
        for (factor, value), column, effect in zip(levels, design.T, effects)
        if factor == 0
    ]


@pytest.mark.parametrize("levels", [3, 1100])
def test_effects_match_dense_ridge_solution(spark, levels):
    rng = np.random.default_rng(1)
    level_names = [None, "", *map(str, range(levels))]
    observations = [
        (
            [None, "a", "b"][main],
            level_names[n % levels],
            float(main + n % levels % 5 + rng.normal()),
        )
        for n, main in enumerate(rng.integers(0, 3, 3000))
    ]
    df = make_dataframe(spark, "main string, control string, y double", observations)
    df = df.selectExpr("*", "1 AS n")
    result_df = compute_adjusted_means(df, "main", ["control"], "n", "y", 2.0)
    assert_same_rows(result_df, brute_force_effects(observations, 2.0))


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_physician_effects_match_dense_regression(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    claims_by_member_year = {}
    for row in collect_records(run_sql(data_dir, load_duckdb_sql("clean_claims"))):
        claims_by_member_year.setdefault(
            (row["memberid"], row["claim_year"]), []
        ).append(row)

    def count_values(rows, column):
        return Counter(row[column] for row in rows if row[column] is not None)

    def get_mode(counts):
        return min(counts, key=lambda value: (-counts[value], value), default=None)

    observations = []
    for outcome in collect_records(
        run_sql(data_dir, load_duckdb_sql("known_outcomes"))
    ):
        rows = claims_by_member_year.get(
            (outcome["memberid"], outcome["claim_year"]), []
        )
        if outcome["memberid"] is not None and count_values(rows, "pcp"):
            factors = [
                get_mode(count_values(rows, name))
                for name in ("pcp", "primaryconditiongroup")
            ]
            comorbidity = max(count_values(rows, "charlsonindexi"), default=None)
            observations.append((*factors, comorbidity, np.log1p(outcome["days"])))
    assert_same_rows(
        pcp_adjusted_effects(spark, data_dir), brute_force_effects(observations, 20)
    )


def test_physician_effects_are_empty_without_outcomes(spark, empty_dir):
    assert pcp_adjusted_effects(spark, empty_dir).isEmpty()
