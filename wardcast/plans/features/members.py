"""Demographic indicators."""

from pyspark.sql import DataFrame

from wardcast.codes import AGE_INDICATORS, SEX_INDICATORS
from wardcast.functions.encoding import one_hot
from wardcast.schemas import MEMBER_COL

MEMBER_FEATURES = (*AGE_INDICATORS, *SEX_INDICATORS)


def encode_members(members: DataFrame) -> DataFrame:
    """One-hot encode age and sex into 13 indicator columns, without deduplicating members."""
    return members.select(
        MEMBER_COL,
        *one_hot("ageatfirstclaim", AGE_INDICATORS),
        *one_hot("sex", SEX_INDICATORS)
    )
