"""Process the claim change feed: messages that submit, correct or void claims.

Messages may be duplicated or out of order. A claim's latest message is the one with the highest
revision, with ties broken by highest message ID. If that message is voided, the claim is deleted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.operators.assembly import tagged_union
from wardcast.operators.selection import get_latest_per_key
from wardcast.schemas import CLAIM_FEED, CLAIMS
from wardcast.sources.keyed_table import KeyedTable
from wardcast.sources.workspace import cached

_VERSION_COLUMNS = ("revision", "message_id")


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each claim, even if it is voided."""
    messages = feed.select("claim_id", *_VERSION_COLUMNS, "voided", *CLAIMS.names)
    return get_latest_per_key(messages, ["claim_id"], _VERSION_COLUMNS)


def get_current_claims(feed: DataFrame) -> DataFrame:
    """Return the active claims after applying all messages in the feed."""
    return _drop_voided(get_latest_messages(feed))


def union_late_claims(claims: DataFrame, late_claims: DataFrame) -> DataFrame:
    """Union raw or staged extract claims with late claims. Only late claims have a ``claim_id``."""
    extract = claims.withColumn("suplos", F.col("suplos").cast("string")).select(
        CLAIMS.names
    )
    return extract.unionByName(late_claims.select("claim_id", *CLAIMS.names), True)


class ClaimStore:
    """Persisted state of all feed claims. Merges are idempotent and order-independent.

    Voided claims are kept as tombstones, so a late-arriving older revision cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str, **retention: int) -> None:
        self._spark = spark
        self._table = KeyedTable(spark, path, ["claim_id"], **retention)

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if no batch has been written."""
        return self._table.last_batch()

    def merge(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Upsert messages newer than the stored versions. Replaying a batch ID is a no-op."""
        with cached(get_latest_messages(messages)) as updates:
            if self._table.exists():
                stored = self._table.read(matching=updates.select("claim_id"))
                versions = stored.select(
                    "claim_id", F.struct(*_VERSION_COLUMNS).alias("_stored")
                )
                is_newer = F.col("_stored").isNull() | (
                    F.struct(*_VERSION_COLUMNS) > F.col("_stored")
                )
                updates = (
                    updates.join(versions, "claim_id", "left")
                    .filter(is_newer)
                    .drop("_stored")
                )
            self._table.upsert(updates, batch_id)

    def changes(self, batch_id: int) -> DataFrame:
        """Return a batch's changelog: ``sign`` is 1 for added versions, -1 for retracted ones."""
        updates = self._table.written_by(batch_id)
        versions = [(updates, {"sign": 1})]
        if self._table.exists(as_of=batch_id - 1):
            previous = self._table.read(
                as_of=batch_id - 1, matching=updates.select("claim_id")
            )
            versions.append((previous, {"sign": -1}))
        return _drop_voided(tagged_union(versions))

    def current(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the active claims, optionally only those that match a row of ``matching``."""
        if not self._table.exists():
            return get_current_claims(self._spark.createDataFrame([], CLAIM_FEED))
        return _drop_voided(self._table.read(matching=matching))


def merge_by_month(store: ClaimStore, feed: DataFrame) -> None:
    """Merge a feed into the store in one batch per calendar month of ``received_at``."""
    received_at = F.col("received_at")
    month_start = F.trunc(received_at.cast("date"), "month")
    months = feed.select(month_start, F.add_months(month_start, 1)).distinct()
    for bounds in sorted(months.collect()):
        start, end = (F.lit(day).cast("timestamp_ntz") for day in bounds)
        store.merge(feed.filter((received_at >= start) & (received_at < end)))


def _drop_voided(messages: DataFrame) -> DataFrame:
    return messages.filter(~F.col("voided")).drop("voided")
