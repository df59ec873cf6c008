"""Incrementally update predictions for target members as late claims arrive."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardcast.codes import TARGET_YEAR
from wardcast.models.boosting import BoostedModel, BoostingSettings
from wardcast.operators.assembly import join_null_safe
from wardcast.operators.membership import filter_by_keys
from wardcast.operators.summary_updates import (
    counted_values,
    extend_summary,
    extensible_summary,
)
from wardcast.plans.features.claims import CLAIM_FEATURES, MEMBER_SPECS, decode_claims
from wardcast.plans.features.matrix import (
    build_matrix,
    build_model_rows,
    with_model_features,
)
from wardcast.plans.maintenance.feed import ClaimStore
from wardcast.plans.modelling.training import SHORT_MODEL, fit_model
from wardcast.schemas import MEMBER_COL, YEAR_COL
from wardcast.sources.completion import is_complete, reuse_or_build
from wardcast.sources.parquet import Tables
from wardcast.sources.workspace import cached
from wardcast.streaming.job import StreamJob

# Each distinct feature vector (variant) of a member is scored once, however many rows share it.
_KEYS = [MEMBER_COL, "variant"]
_TARGET_YEAR_FILTER = f"{YEAR_COL} = '{TARGET_YEAR}' AND {MEMBER_COL} IS NOT NULL"


class RiskRescoringStream(StreamJob):
    """Rescores target members whose claims are inserted, updated or voided in each micro-batch.

    The first run fits the model on ``tables``, scores all target members and stores a summary of
    their claims. ``tables`` is never read again: micro-batches extend the stored summary and
    restarts load the saved model, so only claim changes can affect a score.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        tables: Tables,
        settings: BoostingSettings = SHORT_MODEL,
        max_files_per_batch: int | None = None,
        **retention: int,
    ) -> None:
        super().__init__(spark, input_dir, output_dir, max_files_per_batch, **retention)
        self._tables = tables
        self._settings = settings
        self._store = ClaimStore(spark, f"{output_dir}/feed_claims", **retention)
        self._scores = self._table("scores", _KEYS)

    def result(self) -> DataFrame:
        target_keys = self._target_rows().select(_KEYS)
        scored_df = join_null_safe(target_keys, self._scores.read(), _KEYS, "inner")
        return scored_df.drop("variant").withColumnRenamed(MEMBER_COL, "memberid_mm")

    def _writer(self) -> DataStreamWriter:
        model = self._load_or_fit_model()
        targets_df = self._stored(
            "targets",
            lambda: model.predict(self._target_rows().distinct(), "first_prediction"),
        )
        summary_df = self._stored(
            "claim_summary", lambda: self._of_extract(extensible_summary)
        )
        values_df = self._stored(
            "claim_values", lambda: self._of_extract(counted_values)
        )
        # The initial scores are written as batch 0, so streaming batch IDs are offset by one.
        null_update_cols = {"added": F.lit(None), "prediction": F.lit(None)}
        self._scores.upsert(_scores(targets_df.withColumns(null_update_cols)), batch=0)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._store.merge(batch_df, batch_id)
            affected_members = (
                self._store.changes(batch_id)
                .filter(_TARGET_YEAR_FILTER)
                .select(MEMBER_COL)
                .distinct()
            )
            with cached(affected_members), cached(
                self._late_claims(affected_members)
            ) as late_claims:
                updated_summary_df = extend_summary(
                    summary_df, values_df, late_claims, [MEMBER_COL], MEMBER_SPECS
                )
                features_df = _with_claim_features(
                    filter_by_keys(targets_df, affected_members),
                    updated_summary_df,
                    model,
                )
                self._scores.upsert(_scores(model.predict(features_df)), batch_id + 1)

        return self._arriving("claim_feed").writeStream.foreachBatch(process_batch)

    @cached_property
    def _rows(self) -> DataFrame:
        return self._stored(
            "rows", lambda: build_model_rows(build_matrix(self._tables))
        )

    def _target_rows(self) -> DataFrame:
        return self._rows.filter("trainset = 0").select(
            F.col("memberid_mm").alias(MEMBER_COL),
            F.xxhash64("features").alias("variant"),
            "features",
        )

    def _load_or_fit_model(self) -> BoostedModel:
        path = f"{self._output_dir}/model"
        if not is_complete(self._spark, path):
            fit_model(self._rows.filter("label IS NOT NULL"), self._settings).save(
                self._spark, path
            )
        return BoostedModel.load(self._spark, path)

    def _of_extract(self, summarize_fn: Callable[..., DataFrame]) -> DataFrame:
        claims = decode_claims(self._tables["claims"].filter(_TARGET_YEAR_FILTER))
        return summarize_fn(claims, [MEMBER_COL], MEMBER_SPECS)

    def _late_claims(self, members: DataFrame) -> DataFrame:
        return decode_claims(
            self._store.current(matching=members).filter(_TARGET_YEAR_FILTER)
        )

    def _stored(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        return reuse_or_build(self._spark, self._output_dir, name, build_fn)


def _with_claim_features(
    targets_df: DataFrame, summary_df: DataFrame, model: BoostedModel
) -> DataFrame:
    """Replace the claim features of each target row whose member appears in the summary."""
    claim_features_df = with_model_features(summary_df, CLAIM_FEATURES).select(
        MEMBER_COL, "added", F.col("features").alias("claim_features")
    )
    offset = model.features.index(CLAIM_FEATURES[0])
    length = len(CLAIM_FEATURES)
    updated_features = F.concat(
        F.slice("features", 1, offset),
        "claim_features",
        F.slice("features", offset + length + 1, len(model.features)),
    )
    joined_df = targets_df.join(claim_features_df, MEMBER_COL, "left")
    return joined_df.withColumn("features", F.coalesce(updated_features, "features"))


def _scores(predictions_df: DataFrame) -> DataFrame:
    added_claim_count = F.zeroifnull(F.col("added").cast("bigint"))
    final_prediction = F.when(added_claim_count > 0, F.col("prediction")).otherwise(
        F.col("first_prediction")
    )
    return predictions_df.select(
        *_KEYS,
        added_claim_count.alias("added_claims"),
        "first_prediction",
        final_prediction.alias("final_prediction"),
    )
