"""Schemas and key columns of the input tables.

All extract columns except the member ID arrive as strings and are decoded later. Key constraints
are not enforced, every extract column is nullable, and duplicate rows are kept.
"""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MEMBER_COL = "memberid"
YEAR_COL = "claim_year"
MEMBER_YEAR = (MEMBER_COL, YEAR_COL)


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def _member_keyed_schema(*string_cols: str) -> StructType:
    return StructType(
        [StructField(MEMBER_COL, LongType()), *_string_fields(*string_cols)]
    )


CLAIMS = _member_keyed_schema(
    "providerid",
    "vendor",
    "pcp",
    YEAR_COL,
    "specialty",
    "placesvc",
    "paydelay",
    "lengthofstay",
    "dsfs",
    "primaryconditiongroup",
    "charlsonindex",
    "proceduregroup",
    "suplos",
)
STAGED_CLAIMS = StructType([*CLAIMS.fields[:-1], StructField("suplos", ShortType())])
MEMBERS = _member_keyed_schema("ageatfirstclaim", "sex")
DRUG_COUNTS = _member_keyed_schema(YEAR_COL, "dsfs", "drugcount")
LAB_COUNTS = _member_keyed_schema(YEAR_COL, "dsfs", "labcount")
OUTCOMES = _member_keyed_schema("claimstruncated", "daysinhospital")
CLAIM_FEED = StructType(
    [
        StructField("message_id", LongType()),
        StructField("claim_id", LongType()),
        StructField("revision", IntegerType()),
        StructField("voided", BooleanType()),
        StructField("sent_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *CLAIMS.fields,
    ]
)
FILE_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

# The seven extracts that the feature matrix is built from.
EXTRACTS = {
    "claims": CLAIMS,
    "members": MEMBERS,
    "drug_counts": DRUG_COUNTS,
    "lab_counts": LAB_COUNTS,
    "hospital_days_y2": OUTCOMES,
    "hospital_days_y3": OUTCOMES,
    "target_members": OUTCOMES,
}
LOOKUPS = {
    "condition_groups": StructType(
        _string_fields("primaryconditiongroup", "description")
    ),
    "procedure_groups": StructType(_string_fields("proceduregroup", "description")),
}
TABLES = {
    **EXTRACTS,
    **LOOKUPS,
    "claim_feed": CLAIM_FEED,
    "claim_csv_lines": FILE_LINES,
}

# Maps lowercase CSV header names to schema column names where the two differ.
HEADER_ALIASES = {"year": YEAR_COL}
