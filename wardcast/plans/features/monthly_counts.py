"""Prescription and lab test features. Both sources have one top-coded count per member-month."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast import codes
from wardcast.functions.encoding import missing_flag
from wardcast.functions.parsing import parse_top_coded
from wardcast.operators.summaries import FeatureSpec, RowCount, Statistics, summarize
from wardcast.schemas import MEMBER_YEAR


@dataclass(frozen=True)
class MonthlyCountSpec:
    """Source table, column and aggregations for one type of monthly count."""

    source: str
    table: str
    column: str
    cap: int

    @property
    def months_column(self) -> str:
        """Name of the feature that counts rows per member-year, even those with no valid count."""
        return f"{self.column}_months"

    @property
    def specs(self) -> tuple[FeatureSpec, ...]:
        """Feature specs for the max, min, mean and row count over the output of ``events``."""
        return (
            Statistics(self.column, f"{self.source}_value", ("max", "min", "ave")),
            RowCount(self.months_column, f"{self.source}_row"),
        )

    def value(self) -> Column:
        """Parse the count as a number to avoid lexicographic comparison."""
        return parse_top_coded(F.col(self.column), self.cap)

    def events(self, df: DataFrame) -> DataFrame:
        """Add ``SOURCE_value`` and ``SOURCE_row``, which distinguish the sources after a union."""
        return df.withColumns(
            {f"{self.source}_value": self.value(), f"{self.source}_row": F.lit(1)}
        )

    def summarize(self, df: DataFrame, keep_null_keys: bool = True) -> DataFrame:
        """Compute the four features per member-year."""
        return summarize(self.events(df), MEMBER_YEAR, self.specs, keep_null_keys)


DRUGS = MonthlyCountSpec("drug", "drug_counts", "drugcount", codes.DRUG_COUNT_CAP)
LABS = MonthlyCountSpec("lab", "lab_counts", "labcount", codes.LAB_COUNT_CAP)

# Flag column -> the feature that is null when a member-year has no parseable count.
MISSING_FLAGS = {"labnull": "labcount_max", "drugnull": "drugcount_max"}


def missing_flags() -> dict[str, Column]:
    """Return the missing-value flag expressions. Requires both drug and lab summary columns."""
    return {
        flag: missing_flag(F.col(feature)) for flag, feature in MISSING_FLAGS.items()
    }
