"""SQL access for analysts."""

import re
from collections.abc import Callable
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession

from wardcast.plans.features.claims import decode_claims
from wardcast.plans.features.matrix import BLOCKS, build_matrix
from wardcast.schemas import TABLES
from wardcast.sources.catalog import publish_views
from wardcast.sources.parquet import Tables

VIEWS: dict[str, Callable[[Tables], DataFrame]] = {
    **{name: itemgetter(name) for name in TABLES},
    "claims": lambda tables: decode_claims(tables["claims"]),
    **BLOCKS,
    "feature_matrix": build_matrix,
}

# Pre-aggregate both sides by member before the join, to avoid skew and fan-out from catch-all
# accounts or heavily duplicated members.
CLAIMS_BY_AGE_AND_YEAR = """
WITH member_years AS (
    SELECT memberid, claim_year,
           count(*) AS claims, sum(paydelayi) AS delay_total, count(paydelayi) AS delays
    FROM claims
    GROUP BY memberid, claim_year
),
listings AS (
    SELECT memberid, ageatfirstclaim, count(*) AS times
    FROM members
    GROUP BY memberid, ageatfirstclaim
)
SELECT ageatfirstclaim,
       claim_year,
       sum(claims * coalesce(times, 1)) AS claim_count,
       count(memberid) AS member_count,
       try_divide(
           sum(double(delay_total) * coalesce(times, 1)), sum(delays * coalesce(times, 1))
       ) AS paydelay_ave
FROM member_years LEFT JOIN listings USING (memberid)
GROUP BY ageatfirstclaim, claim_year
"""


def run_sql(spark: SparkSession, tables: Tables, statement: str) -> DataFrame:
    """Run SQL against ``VIEWS``: the input tables, decoded claims, the matrix and its blocks.

    Only views whose names appear in the statement are registered, so other tables need not exist.
    """
    referenced_views = VIEWS.keys() & re.findall(r"\w+", statement.lower())
    publish_views({name: VIEWS[name](tables) for name in referenced_views})
    return spark.sql(statement)
