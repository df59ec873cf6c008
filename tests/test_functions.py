"""Test column expressions against plain Python equivalents."""

import csv
import io
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import make_dataframe, settings_changed
from wardcast.functions import aggregates, encoding, literals, parsing, sampling

X = "x"


def evaluate(spark, dtype, values, build_expr):
    df = make_dataframe(spark, f"x {dtype}", [(value,) for value in values])
    return [row[0] for row in df.select(build_expr(F.col(X))).collect()]


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_integer_is_independent_of_ansi_mode(spark, ansi):
    valid = {
        "7": 7,
        " +07\t": 7,
        "-3\n": -3,
        "\x0b1\x0c": 1,
        "32767": 32767,
        "0" * 50 + "1": 1,
    }
    invalid = [
        None,
        "",
        " ",
        "+",
        "1.0",
        "1e1",
        "1,024",
        "32768",
        "\x011",
        "1\xa0",
        "٣",
        "1 1",
    ]
    with settings_changed(spark, {"spark.sql.ansi.enabled": ansi}):
        values = evaluate(
            spark,
            "string",
            [*valid, *invalid],
            lambda x: parsing.parse_integer(x, "short"),
        )
    assert values == [*valid.values(), *[None] * len(invalid)]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123456789+- \t.", max_size=12), min_size=30, max_size=60))
def test_parse_integer_matches_python(spark, texts):
    def parse_in_python(text):
        is_valid = (
            re.fullmatch(r"[ \t]*[+-]?[0-9]+[ \t]*", text)
            and -(2**31) <= int(text) < 2**31
        )
        return int(text) if is_valid else None

    assert evaluate(spark, "string", texts, parsing.parse_integer) == [
        parse_in_python(t) for t in texts
    ]


def test_strict_parsing_rejects_malformed_text_but_allows_null(spark):
    def parse_strict(text):
        return parsing.parse_integer(text, strict=True)

    assert evaluate(spark, "string", ["1", None], parse_strict) == [1, None]
    with pytest.raises(PySparkException, match="not a valid int: 1.5"):
        evaluate(spark, "string", ["1.5"], parse_strict)


def test_parse_top_coded_requires_exact_code_and_does_not_cap_numbers(spark):
    texts = ["7+", "7 +", "10+", "14", None]
    values = evaluate(spark, "string", texts, lambda x: parsing.parse_top_coded(x, 7))
    assert values == [7, None, None, 14, None]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é', max_size=5), min_size=2, max_size=5), min_size=10
    ),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_fields_round_trip(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(rows)

    def parse_fields(line):
        return F.transform(parsing.split_csv_line(line), parsing.csv_field_value)

    parsed = evaluate(spark, "string", buffer.getvalue().splitlines(), parse_fields)
    assert parsed == [[field or None for field in row] for row in rows]


def test_split_csv_line_preserves_very_long_quoted_field(spark):
    field = '"' + 'a,""' * 100_000 + '"'
    assert evaluate(spark, "string", [f"{field},"], parsing.split_csv_line) == [
        [field, ""]
    ]


def test_vocabulary_slots(spark):
    with_null = encoding.Vocabulary(X, "s", ("a", None, "b"))
    without_null = encoding.Vocabulary(X, "s", ("a", "b"))
    values = ["a", "b", None, "A", ""]
    assert evaluate(spark, "string", values, with_null.slot_of) == [1, 3, 2, 0, 0]
    assert evaluate(spark, "string", values, without_null.slot_of) == [1, 2, 0, 0, 0]
    assert with_null.labels_by_name == {"s1": "a", "s3": "b"}
    with pytest.raises(ValueError, match="twice"):
        encoding.Vocabulary(X, "s", ("a", "a"))


def test_sentinel_replaces_null_and_nan_but_not_zero(spark):
    def fill_missing(_):
        return encoding.feature_array([X], fill=encoding.MISSING_SENTINEL)

    assert evaluate(spark, "double", [None, math.nan, 0.0], fill_missing) == [
        [-9999],
        [-9999],
        [0],
    ]
    assert evaluate(spark, "double", [math.nan, 1.0], encoding.nan_to_null) == [
        None,
        1.0,
    ]


def test_rmse_and_correlation(spark):
    df = make_dataframe(
        spark, "a double, b double, c double", [(0, 3, 1), (0, 4, 3), (9, None, None)]
    )
    a, b, c = map(F.col, "abc")
    metrics_df = df.agg(
        aggregates.rmse(a, b),
        aggregates.correlation(a, b),
        aggregates.correlation(b, c),
    )
    assert tuple(metrics_df.first()) == (
        pytest.approx(3.535534),
        None,
        pytest.approx(1),
    )


def test_sampling_is_uniform_and_depends_only_on_keys_and_seed(spark):
    size = 40_000
    df = spark.range(size)

    def get_holdout_ids(source_df, seed):
        return {
            row.id
            for row in source_df.filter(
                sampling.is_held_out(["id"], 0.2, seed)
            ).collect()
        }

    baseline_ids = get_holdout_ids(df, 1234)
    assert abs(len(baseline_ids) - size / 5) < 2 * math.sqrt(size)
    assert get_holdout_ids(df.repartition(5), 1234) == baseline_ids
    assert abs(
        len(get_holdout_ids(df, 1235) & baseline_ids) - size / 25
    ) < 2 * math.sqrt(size)
    fold_sizes = dict(df.groupBy(sampling.assign_fold(["id"], 5)).count().collect())
    assert sorted(fold_sizes) == [1, 2, 3, 4, 5]
    assert all(
        abs(count - size / 5) < 2 * math.sqrt(size) for count in fold_sizes.values()
    )


@pytest.mark.parametrize(
    "values", [["it's", "a\\b", "${x}", "", "é", None], [0.1, -1e-300, math.inf]]
)
def test_literals_round_trip_through_sql(spark, values):
    assert spark.range(1).select(literals.literal_array(values)).first()[0] == values
