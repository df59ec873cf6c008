"""Streaming aggregations over the claim feed, which includes duplicates, corrections and voids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardcast.codes import COMORBIDITY_SCORES
from wardcast.functions.aggregates import count_where
from wardcast.plans.features.claims import decode_claims
from wardcast.plans.maintenance.feed import ClaimStore
from wardcast.schemas import MEMBER_YEAR
from wardcast.sources.workspace import cached
from wardcast.streaming.job import RunningSummary, StreamJob

LATE_AFTER_HOURS = 168

_SCORES = sorted(COMORBIDITY_SCORES.values())


class DailyIntakeStream(RunningSummary):
    """Counts messages, corrections, voids and late arrivals by send date and place of service.

    A message with a null ``sent_at`` falls back to its received date and is never counted as late.
    """

    keys = ("sent_day", "placesvc")

    def _summary(self) -> DataFrame:
        sent_day = F.coalesce("sent_at", "received_at").cast("date").alias("sent_day")
        late_cutoff = F.col("sent_at") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
        return (
            self._arriving("claim_feed")
            .groupBy(sent_day, "placesvc")
            .agg(
                F.count("*").alias("message_count"),
                count_where((F.col("revision") > 1) & ~F.col("voided")).alias(
                    "correction_count"
                ),
                count_where(F.col("voided")).alias("void_count"),
                count_where(F.col("received_at") > late_cutoff).alias("late_count"),
            )
        )


class CorrectedTotalsStream(StreamJob):
    """Incrementally maintains member-year totals over the feed's active claims.

    Each micro-batch is merged into a claim store, which reports the inserted and retracted claims.
    Only those changes are applied to the totals, as signed deltas. A max aggregate does not support
    retraction, so the totals track a claim count per comorbidity score instead.
    """

    def result(self) -> DataFrame:
        observed_scores = [
            F.when(F.col(f"scored_{score}") > 0, score) for score in _SCORES
        ]
        return (
            self._table("totals", MEMBER_YEAR)
            .read()
            .select(
                *MEMBER_YEAR,
                "no_claims",
                "los_tot_known",
                F.try_divide("delay_total", "delays").alias("paydelay_ave"),
                F.greatest(*observed_scores).alias("charlsonindexi_max"),
            )
        )

    def _writer(self) -> DataStreamWriter:
        claim_store = ClaimStore(
            self._spark, f"{self._output_dir}/feed_claims", **self._retention
        )
        totals_table = self._table("totals", MEMBER_YEAR)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            claim_store.merge(batch_df, batch_id)
            with cached(
                _sum_deltas(_to_signed_deltas(claim_store.changes(batch_id)))
            ) as deltas_df:
                affected_keys, totals_df = deltas_df.select(*MEMBER_YEAR), deltas_df
                if totals_table.exists():
                    totals_df = _sum_deltas(
                        deltas_df.unionByName(totals_table.read(matching=affected_keys))
                    )
                totals_table.replace(
                    affected_keys, totals_df.filter("no_claims > 0"), batch_id
                )

        return self._arriving("claim_feed").writeStream.foreachBatch(process_batch)


def _to_signed_deltas(changes_df: DataFrame) -> DataFrame:
    metrics = {
        "no_claims": F.lit(1),
        "los_tot_known": F.col("lengthofstay").isNotNull(),
        "delays": F.col("paydelayi").isNotNull(),
        "delay_total": F.zeroifnull("paydelayi"),
        **{
            f"scored_{score}": F.col("charlsonindexi").eqNullSafe(score)
            for score in _SCORES
        },
    }
    delta_cols = [
        (metric.cast("long") * F.col("sign")).alias(name)
        for name, metric in metrics.items()
    ]
    return decode_claims(changes_df).select(*MEMBER_YEAR, *delta_cols)


def _sum_deltas(deltas_df: DataFrame) -> DataFrame:
    metric_cols = deltas_df.drop(*MEMBER_YEAR).columns
    return deltas_df.groupBy(*MEMBER_YEAR).agg(
        *[F.sum(name).alias(name) for name in metric_cols]
    )
