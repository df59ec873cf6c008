"""Parse numbers and CSV fields from strings. Results do not depend on Spark's ANSI mode."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardcast.functions.literals import literal_array

_INTEGER = r"^\s*[+-]?[0-9]+\s*\z"
# Possessive quantifiers keep matching linear and avoid stack overflows on fields of any length.
_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'


def parse_integer(text: Column, dtype: str = "int", strict: bool = False) -> Column:
    """Parse an optional sign and ASCII digits, ignoring surrounding whitespace.

    Invalid text or a number that overflows ``dtype`` returns null, or fails the job if ``strict``.
    """
    parsed = F.when(text.rlike(_INTEGER), text.try_cast(dtype))
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit(f"not a valid {dtype}: "), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), parse_error))


def parse_top_coded(text: Column, cap: int) -> Column:
    """Parse a top-coded integer, whose largest values are written as the cap and a plus sign."""
    return F.when(text == f"{cap}+", cap).otherwise(parse_integer(text))


def decode_buckets(label: Column, mapping: Mapping[str, int]) -> Column:
    """Map a bucket label to its numeric value, or null if the label is unknown."""
    lookup = F.map_from_arrays(literal_array(mapping), literal_array(mapping.values()))
    return F.try_element_at(lookup, label)


def strip_carriage_return(line: Column) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_csv_line(line: Column) -> Column:
    """Split a line on commas outside double quotes. Fields keep their quotes.

    Unlike ``from_csv``, this needs no schema and keeps empty trailing fields, so the length of the
    result is the line's actual field count.
    """
    quote_aware = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, ",", -1))


def csv_field_value(field: Column) -> Column:
    """Unquote a field from ``split_csv_line``, returning null if it is empty."""
    is_quoted = field.like('"%"')
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
