"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardcast import schemas
from wardcast.session import create_report_df

VALID_CLAIM = {
    "memberid": 1,
    "providerid": "p1",
    "vendor": "v1",
    "pcp": "d1",
    "claim_year": "Y1",
    "specialty": "Internal",
    "placesvc": "Office",
    "paydelay": "10",
    "lengthofstay": None,
    "dsfs": "0- 1 month",
    "primaryconditiongroup": "AMI",
    "charlsonindex": "0",
    "proceduregroup": "EM",
    "suplos": "0",
}


def make_claim(**overrides: object) -> dict:
    """Build a valid synthetic claim and apply any column overrides."""
    return {**VALID_CLAIM, **overrides}


def make_message(
    message_id: int, claim_id: int, revision: int = 1, **overrides: object
) -> dict:
    """Build a synthetic feed message for a valid claim and apply any column overrides."""
    timestamp = datetime(2025, 1, 15)
    envelope = {"message_id": message_id, "claim_id": claim_id, "revision": revision}
    return {
        **envelope,
        "voided": False,
        "sent_at": timestamp,
        "received_at": timestamp,
        **make_claim(**overrides),
    }


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables as Parquet, empty unless rows are given, and return the directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_arrow_table(name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build the named input table in Arrow from mappings or from tuples in column order."""
    schema = schemas.TABLES[name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping | tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows), schemas.TABLES[name])


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"id long, name string"``."""
    return create_report_df(spark, rows, schema)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in schemas.TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table()


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as plain dictionaries."""
    return (data if isinstance(data, pa.Table) else data.toArrow()).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual_rows = collect_records(actual)
    if isinstance(expected, DataFrame | pa.Table):
        expected_rows = collect_records(expected)
    else:
        expected_rows = [
            dict(zip(actual.schema.names, row, strict=True)) for row in expected
        ]
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        assert _close(
            actual_row, expected_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"


@contextmanager
def settings_changed(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, or the final AQE plan after an action on ``df`` itself."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(value: object) -> str:
    if isinstance(value, dict | list):
        return ",".join(
            map(_sort_key, value.values() if isinstance(value, dict) else value)
        )
    # The arbitrary offset keeps common fractions away from rounding boundaries.
    return f"{value + 1.234e-7:.5f}" if type(value) in (int, float) else repr(value)


def _close(a: object, b: object) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return list(a) == list(b) and all(map(_close, a.values(), b.values()))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
