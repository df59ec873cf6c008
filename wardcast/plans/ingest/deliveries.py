"""Ingest deliveries of claim files with differing headers, supplied as numbered lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.functions.parsing import parse_integer
from wardcast.schemas import HEADER_ALIASES, MEMBER_COL, STAGED_CLAIMS
from wardcast.sources.csv_files import typed
from wardcast.sources.file_lines import bind_to_headers
from wardcast.sources.parquet import stage


def stage_delivery(lines: DataFrame, path: str) -> DataFrame:
    """Stage one typed claim per line, overwriting any previous output, and return the staged rows.

    Parsing is permissive: missing fields and unparseable numbers become null, and extra fields are
    ignored. Only blank lines and files without a header are skipped.
    """
    parsed = bind_to_headers(lines, STAGED_CLAIMS.names, HEADER_ALIASES)
    claim_lines = parsed.filter(F.col("header_width").isNotNull() & ~F.col("is_empty"))
    return stage(
        claim_lines.select([typed(F.col(f.name), f) for f in STAGED_CLAIMS]), path
    )


def quarantine_invalid_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write and return invalid lines with their file name, line number and first failed check."""
    width = F.col("width")
    header_width = F.col("header_width")
    suppression_flag = F.col("suplos")
    reason = (
        F.when(header_width.isNull(), "no_header")
        .when(F.col("is_empty"), "empty_line")
        .when(width < header_width, "too_few_fields")
        .when(width > header_width, "too_many_fields")
        .when(parse_integer(F.col(MEMBER_COL), "bigint").isNull(), "bad_memberid")
        .when(
            suppression_flag.isNotNull()
            & parse_integer(suppression_flag, "smallint").isNull(),
            "bad_suplos",
        )
    )
    # The explode blocks predicate pushdown, which would re-split the line for every check above.
    validated = bind_to_headers(lines, [MEMBER_COL, "suplos"]).select(
        "file_name", "line_no", F.explode(F.array(reason)).alias("reason"), "line_text"
    )
    return stage(validated.filter(F.col("reason").isNotNull()), path)
