"""Incrementally update stored summaries without re-reading historical events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.operators.assembly import union_all
from wardcast.operators.grouping import aggregate_by_key
from wardcast.operators.membership import filter_by_keys, bloom_filter_by_keys
from wardcast.operators.summaries import (
    DistinctCount,
    FeatureSpec,
    RowCount,
    Statistics,
    summarize,
)

_ROW_COUNT_SPEC = RowCount("_rows")


def extensible_summary(
    events: DataFrame, keys: Sequence[str], specs: Sequence[FeatureSpec]
) -> DataFrame:
    """Run ``summarize`` on non-null keys, with the counts and moments incremental updates need."""
    state_specs: list[FeatureSpec] = [_ROW_COUNT_SPEC]
    for spec in specs:
        if isinstance(spec, Statistics):
            state_specs.append(RowCount(f"{spec.prefix}_values", spec.column))
            state_specs.append(
                Statistics(spec.prefix, spec.column, ("max", "min", "ave", "stdev"))
            )
        else:
            state_specs.append(spec)
    return summarize(events, keys, state_specs, keep_null_keys=False)


def counted_values(
    events: DataFrame, keys: Sequence[str], specs: Sequence[FeatureSpec]
) -> DataFrame:
    """Return one row per key, distinct-count feature and ``value``, which avoids hot-key skew."""
    map_entries = [
        f"'{s.name}', string(`{s.column}`)"
        for s in specs
        if isinstance(s, DistinctCount)
    ]
    exploded = F.expr(f"explode(map({', '.join(map_entries)})) AS (feature, value)")
    return aggregate_by_key(
        events, keys, lambda df: df.select(*keys, exploded).dropna().distinct()
    )


def extend_summary(
    stored_summary: DataFrame,
    stored_values: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    specs: Sequence[FeatureSpec],
) -> DataFrame:
    """Return updated features for each key in ``events``, with its new event count in ``added``.

    ``stored_summary`` and ``stored_values`` are the ``extensible_summary`` and ``counted_values``
    of the historical events. Both are scanned, but only rows affected by new events are shuffled.
    """
    distinct_names = [spec.name for spec in specs if isinstance(spec, DistinctCount)]
    duplicates_by_key = filter_by_keys(
        stored_values, counted_values(events, keys, specs)
    ).groupBy(*keys)
    overcount_corrections = duplicates_by_key.agg(
        F.lit(0).alias(_ROW_COUNT_SPEC.name),
        *[(-F.count_if(F.col("feature") == n)).alias(n) for n in distinct_names],
    )
    new_summary = extensible_summary(events, keys, specs).withColumn(
        "added", F.col(_ROW_COUNT_SPEC.name)
    )
    partials = union_all(
        [
            new_summary,
            bloom_filter_by_keys(stored_summary, events.select(*keys)),
            overcount_corrections,
        ]
    )
    agg_exprs = [
        F.expr(f"{sql} AS `{name}`")
        for spec in specs
        for name, sql in _merge_expressions(spec).items()
    ]
    return (
        partials.groupBy(*keys)
        .agg(F.sum("added").alias("added"), *agg_exprs)
        .filter("added > 0")
    )


def _merge_expressions(spec: FeatureSpec) -> dict[str, str]:
    """Return the SQL expression that merges a key's partial summaries, for each feature."""
    if not isinstance(spec, Statistics):
        return {name: f"sum(`{name}`)" for name in spec.names}
    n, maximum, minimum, mean, stddev = (
        f"`{spec.prefix}_{suffix}`"
        for suffix in ("values", "max", "min", "ave", "stdev")
    )
    # For two groups, the between-group sum of squares is n1 * n2 / (n1 + n2) * (mean1 - mean2) ** 2.
    ss_between = (
        f"double(max({n})) * min({n}) / sum({n}) * pow(max({mean}) - min({mean}), 2)"
    )
    ss_within = f"zeroifnull(sum(({n} - 1) * pow({stddev}, 2)))"
    sql_by_kind = {
        "max": f"max({maximum})",
        "min": f"min({minimum})",
        "range": f"max({maximum}) - min({minimum})",
        "ave": f"try_divide(sum({n} * {mean}), sum({n}))",
        "stdev": f"""CASE WHEN sum({_ROW_COUNT_SPEC.name}) = 1 THEN 0d
                     WHEN sum({n}) > 1 THEN sqrt(({ss_within} + {ss_between}) / (sum({n}) - 1)) END""",
    }
    return {name: sql_by_kind[kind] for name, kind in zip(spec.names, spec.kinds)}
