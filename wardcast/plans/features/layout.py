"""Feature column order, and nesting into structs and arrays for readability."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wardcast import codes
from wardcast.operators.summaries import feature_names
from wardcast.plans.features.claims import (
    CLAIM_FEATURES,
    MEMBER_FEATURE_GROUPS,
    PROVIDER_FEATURE_GROUPS,
    PROVIDER_YEAR,
)
from wardcast.plans.features.labels import DAYS_COL, MATRIX_KEYS
from wardcast.plans.features.members import MEMBER_FEATURES
from wardcast.plans.features.monthly_counts import DRUGS, LABS, MISSING_FLAGS
from wardcast.schemas import MEMBER_YEAR

_CLAIM_GROUPS = {
    name: feature_names(specs) for name, specs in MEMBER_FEATURE_GROUPS.items()
}
_PROVIDER_GROUPS = {
    name: feature_names(specs) for name, specs in PROVIDER_FEATURE_GROUPS.items()
}
_ARRAY_GROUPS = {vocabulary.prefix for vocabulary in codes.VOCABULARIES}

SPINE_COLUMNS = (*MATRIX_KEYS, "claimstruncated", DAYS_COL, "trainset")
MATRIX_GROUPS = {
    "age_sex": MEMBER_FEATURES,
    **_CLAIM_GROUPS,
    "drug_stats": feature_names(DRUGS.specs),
    "lab_stats": feature_names(LABS.specs),
    "missing_flags": tuple(MISSING_FLAGS),
}
_BLOCK_COLUMNS = tuple(name for group in MATRIX_GROUPS.values() for name in group)
MATRIX_COLUMNS = (*SPINE_COLUMNS, *_BLOCK_COLUMNS)

# Model inputs: all columns except the keys, the label and the training flag.
MODEL_FEATURES = ("claimstruncated", *_BLOCK_COLUMNS)
FEATURES_BY_EXTRACT = {
    "members": MEMBER_FEATURES,
    "claims": CLAIM_FEATURES,
    DRUGS.table: (*MATRIX_GROUPS["drug_stats"], "drugnull"),
    LABS.table: (*MATRIX_GROUPS["lab_stats"], "labnull"),
}


def nest_claim_features(features: DataFrame) -> DataFrame:
    """Nest flat member-year claim features by feature group."""
    return _nest(features, MEMBER_YEAR, _CLAIM_GROUPS)


def nest_provider_features(features: DataFrame) -> DataFrame:
    """Nest flat provider-year claim features by feature group."""
    return _nest(features, PROVIDER_YEAR, _PROVIDER_GROUPS)


def nest_matrix(matrix: DataFrame) -> DataFrame:
    """Nest the flat matrix by feature group. Unmatched blocks become structs or arrays of nulls."""
    return _nest(matrix, SPINE_COLUMNS, MATRIX_GROUPS)


def _nest(
    df: DataFrame, passthrough_cols: Sequence[str], groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    nested_exprs = [
        f"{'array' if name in _ARRAY_GROUPS else 'struct'}({', '.join(columns)}) AS {name}"
        for name, columns in groups.items()
    ]
    return df.selectExpr(*passthrough_cols, *nested_exprs)
