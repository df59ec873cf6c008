"""Render Python constants as SQL literals.

Every PySpark column method is a round trip to the JVM, and ``lit`` makes several per list element.
Expressions over hundreds of labels or columns are much faster to build as SQL strings.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Constant = str | int | float | None


def sql_literal(value: Constant) -> str:
    """Render a constant as a Spark SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, float):
        return f"double('{value}')"
    if not isinstance(value, str):
        return str(value)
    # Session settings affect how these characters are parsed in quotes, but not in hex literals.
    needs_escaping = any(char in value for char in "'\\$")
    return f"string(X'{value.encode().hex()}')" if needs_escaping else f"'{value}'"


def literal_array(values: Iterable[Constant]) -> Column:
    """Build an array column from constants."""
    return F.expr(f"array({', '.join(map(sql_literal, values))})")
