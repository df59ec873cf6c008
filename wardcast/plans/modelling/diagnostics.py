"""Boosted model diagnostics: feature importance, attribution, subgroup metrics and backtesting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.codes import TRAINING_YEARS
from wardcast.functions.aggregates import count_where, rmse
from wardcast.functions.encoding import array_sum, name_at
from wardcast.models.attribution import compute_partial_dependence, with_contributions
from wardcast.models.boosting import BoostedModel, BoostingSettings
from wardcast.models.training_set import to_single_precision
from wardcast.operators.assembly import union_all
from wardcast.operators.ordering import with_global_row_number
from wardcast.plans.features.members import MEMBER_FEATURES
from wardcast.plans.ingest.lookups import CODE_LISTS
from wardcast.plans.modelling.training import (
    SHORT_MODEL,
    fit_model,
    score_targets,
    with_holdout,
)
from wardcast.session import create_report_df
from wardcast.sources.parquet import Tables
from wardcast.sources.workspace import materialize


def rank_feature_importances(model: BoostedModel, code_lists: Tables) -> DataFrame:
    """Rank features by importance, adding descriptions for condition and procedure counts."""
    description_dfs = []
    for table, (vocabulary, _) in CODE_LISTS.items():
        feature = F.concat(
            F.lit(vocabulary.prefix), vocabulary.slot_of(F.col(vocabulary.column))
        )
        description_dfs.append(
            code_lists[table].select(feature.alias("feature"), "description")
        )
    descriptions = union_all(description_dfs)
    ranking = create_report_df(
        descriptions.sparkSession,
        [
            (*item, rank)
            for rank, item in enumerate(model.importances().items(), start=1)
        ],
        "feature string, importance double, importance_rank int",
    )
    return ranking.join(descriptions, "feature", "left").select(
        "feature", "description", "importance", "importance_rank"
    )


def compute_top_partial_dependence(
    model: BoostedModel, examples: DataFrame, top_n: int = 5
) -> DataFrame:
    """Compute log-scale partial dependence for the ``top_n`` most important features.

    Each interval is ``(above, up_to]``, where a null bound means unbounded. Missing values fall in
    the lowest interval.
    """
    used_features = [
        name for name, importance in model.importances().items() if importance > 0
    ]
    return create_report_df(
        examples.sparkSession,
        compute_partial_dependence(model, examples, used_features[:top_n]),
        "feature string, above double, up_to double, row_count bigint, mean_prediction double",
    )


def evaluate_by_subgroup(
    examples: DataFrame, settings: BoostingSettings = SHORT_MODEL
) -> DataFrame:
    """Evaluate holdout bias and RMSE for ``all`` members and for each age band and sex.

    A member's years are not independent, so the standard error of the RMSE is clustered by member.
    """
    split_df = with_holdout(examples, settings.seed)
    model = fit_model(split_df.filter("NOT is_test"), settings)
    subgroup_exprs = [
        f"if(features[{model.features.index(name)}] = 1, '{name}', NULL)"
        for name in MEMBER_FEATURES
    ]
    test_df = model.predict(split_df.filter("is_test")).selectExpr(
        "*",
        f"explode(array_compact(array('all', {', '.join(subgroup_exprs)}))) AS subgroup",
    )
    member_totals = test_df.groupBy("subgroup", "memberid_mm").agg(
        F.count("*").alias("n"),
        F.sum("label").alias("labels"),
        F.sum("prediction").alias("predictions"),
        F.sum((F.col("prediction") - F.col("label")) ** 2).alias("squares"),
    )
    row_count = F.sum("n")
    mse = F.sum("squares") / row_count
    # First-order (delta method) approximation of the variance of a ratio of two sums.
    linearized_variance = (
        F.var_samp("squares")
        - 2 * mse * F.covar_samp("squares", "n")
        + mse**2 * F.var_samp("n")
    )
    mse_standard_error = F.sqrt(F.count("*") * F.abs(linearized_variance)) / row_count
    return member_totals.groupBy("subgroup").agg(
        row_count.alias("test_rows"),
        (F.sum("labels") / row_count).alias("mean_label"),
        (F.sum("predictions") / row_count).alias("mean_prediction"),
        F.sqrt(mse).alias("rmse"),
        F.try_divide(mse_standard_error, 2 * F.sqrt(mse)).alias("rmse_standard_error"),
    )


def backtest_deciles(
    examples: DataFrame, settings: BoostingSettings = SHORT_MODEL
) -> DataFrame:
    """Fit on the first year, then compare predictions with labels by decile in the second."""
    # Materialize in the model's input precision so later passes don't have to cast every value.
    df = materialize(examples.withColumn("features", to_single_precision()), "examples")
    train_df, test_df = (df.filter(F.col("year_mm") == year) for year in TRAINING_YEARS)
    predictions = fit_model(train_df, settings).predict(test_df)
    # Break ties with a hash of the member ID, which is independent of the label.
    with_tiebreaker = predictions.select(
        "label", "prediction", F.xxhash64("memberid_mm").alias("draw")
    )
    ranked = with_global_row_number(with_tiebreaker, ["prediction", "draw"], "position")
    decile = F.expr(f"int((position - 1) * 10 DIV {test_df.count()}L + 1) AS decile")
    return ranked.groupBy(decile).agg(
        F.count("*").alias("row_count"),
        # Average as decimals so deciles with the same constant prediction get exactly equal means.
        F.avg(F.col("prediction").cast("decimal(28, 18)"))
        .cast("double")
        .alias("mean_prediction"),
        F.avg("label").alias("mean_label"),
        count_where(F.col("label") > 0).alias("admitted_count"),
        rmse(F.col("label"), F.col("prediction")).alias("rmse"),
    )


def explain_targets(model: BoostedModel, df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` positive and ``top_n`` negative feature contributions per target row.

    On the log scale, ``baseline``, the top contributions and ``other_contribution`` sum to the
    prediction. Missing feature values are reported as -9999.
    """
    terms = F.transform(
        "contributions",
        lambda contribution, position: F.struct(
            contribution.alias("contribution"),
            name_at(model.features, position).alias("feature"),
            F.col("features")[position].alias("value"),
        ),
    )

    def get_top_terms(sign: int) -> Column:
        matching_terms = F.filter("terms", lambda term: term["contribution"] * sign > 0)
        return F.slice(F.sort_array(matching_terms, asc=sign < 0), 1, top_n)

    explained = (
        with_contributions(model, score_targets(model, df))
        .withColumn("terms", terms)
        .withColumns({"raising": get_top_terms(1), "lowering": get_top_terms(-1)})
    )
    top_contributions = F.concat("raising.contribution", "lowering.contribution")
    return explained.select(
        "memberid_mm",
        "predicted_days",
        "log_prediction",
        "baseline",
        "raising",
        "lowering",
        (array_sum(F.col("contributions")) - array_sum(top_contributions)).alias(
            "other_contribution"
        ),
    )
