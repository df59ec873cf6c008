"""Every query with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from tests.support import assert_same_rows, get_physical_plan, run_sql
from wardcast.plans.registry import QUERIES
from wardcast.plans.sql_definitions import load_duckdb_sql, list_sql_names

SQL_QUERY_NAMES = [name for name in QUERIES if name in list_sql_names()]


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result = QUERIES[name](spark, data_dir)
    plan = get_physical_plan(result)
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert slow_operator not in plan
    assert_same_rows(result, run_sql(data_dir, load_duckdb_sql(name)))
