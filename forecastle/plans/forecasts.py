"""Forecasting queries on the daily recipe's step folds (unscaled, 5 folds, 30-day horizon).

All folds are scored in one job: fold rows come from one explode of the item-partitioned
panel, and every model is one grouped aggregate per (fold, item).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastle.operators import evaluate, folds, models
from forecastle.operators.items import resolve_items
from forecastle.operators.joins import bounded_broadcast
from forecastle.plans.panels import HORIZON, N_FOLDS, daily_panel_of, daily_step_folds
from forecastle.sources import tables

SEASON = 7
ALPHA = 0.5
FAMILY_REQUEST = "po-rbdx-m2"

FORECAST_COLUMNS = ["fold", "item_id", "step", "timestamp", "mean"]


def training_rows(fold_rows: DataFrame) -> DataFrame:
    return fold_rows.where(F.col("role") == "train")


def horizon_rows(fold_rows: DataFrame) -> DataFrame:
    return fold_rows.where((F.col("role") == "test") & F.col("is_horizon"))


def forecast_naive(spark: SparkSession, root: str) -> DataFrame:
    """Per fold, every series 30 days ahead repeating its last training value."""
    train = training_rows(daily_step_folds(spark, root))
    return models.forecast_naive(train, HORIZON).select(*FORECAST_COLUMNS)


def forecast_seasonal_naive(spark: SparkSession, root: str) -> DataFrame:
    """Per fold, every series 30 days ahead repeating its last weekly season."""
    train = training_rows(daily_step_folds(spark, root))
    return models.forecast_seasonal_naive(train, HORIZON, SEASON).select(*FORECAST_COLUMNS)


def forecast_ses(spark: SparkSession, root: str) -> DataFrame:
    """Per fold, simple exponential smoothing with weight 0.5."""
    train = training_rows(daily_step_folds(spark, root))
    return models.forecast_ses(train, HORIZON, ALPHA).select(*FORECAST_COLUMNS)


def forecast_theta(spark: SparkSession, root: str) -> DataFrame:
    """Per fold, the theta method with smoothing weight 0.5."""
    train = training_rows(daily_step_folds(spark, root))
    return models.forecast_theta(train, HORIZON, ALPHA).select(*FORECAST_COLUMNS)


def forecast_quantile_bands(spark: SparkSession, root: str) -> DataFrame:
    """Naive forecast with 10% to 90% Gaussian bands from its one-step residual spread."""
    train = training_rows(daily_step_folds(spark, root))
    fc = models.add_quantile_bands(models.forecast_naive(train, HORIZON))
    return fc.select(*FORECAST_COLUMNS, *models.NORMAL_QUANTILES)


def _naive_pairs(spark: SparkSession, root: str) -> DataFrame:
    fold_rows = daily_step_folds(spark, root)
    fc = models.forecast_naive(training_rows(fold_rows), HORIZON)
    actual = horizon_rows(fold_rows).select("fold", "item_id", "timestamp", "target")
    return evaluate.join_actuals(actual, fc)


def join_actuals_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Horizon actuals of every fold and item with the naive forecast beside them."""
    return _naive_pairs(spark, root).select("fold", "item_id", "timestamp", "target", "mean")


def score_mape(spark: SparkSession, root: str) -> DataFrame:
    """Negated MAPE of the naive backtest per fold."""
    return evaluate.score_mape(_naive_pairs(spark, root)).select("fold", "score", "items", "excluded")


def naive_backtest_mape_by_item(spark: SparkSession, root: str) -> DataFrame:
    """Negated MAPE of the naive backtest per fold and series."""
    return evaluate.score_by_item(_naive_pairs(spark, root)).select(
        "fold", "item_id", "score", "scored", "excluded"
    )


def naive_forecast_next_30(spark: SparkSession, root: str) -> DataFrame:
    """The next 30 daily prices of every series from its whole filled history."""
    return models.forecast_from_history(daily_panel_of(spark, root), HORIZON).select(
        "item_id", "step", "timestamp", "mean"
    )


BASELINES = ("Naive", "SeasonalNaive")


def baseline_leaderboard(fold_rows: DataFrame, names=BASELINES) -> DataFrame:
    """Per fold and model: ``score_val`` (fitted without each item's last 30 training rows and
    scored on them; items with at most 30 training rows take no part) and ``score_test``
    (fitted on the training rows and scored on the horizon). All models and both
    splits come from one aggregate."""
    keys = ("split", "fold", "item_id")
    fit, held = folds.holdout_tail(fold_rows, HORIZON, split_as="split")
    # One row per date holds the forecasts of all models, so that the join moves each actual once.
    fc = models.forecast_baselines(training_rows(fit), HORIZON, names, SEASON, keys=keys, wide=True)
    joined = evaluate.join_actuals(horizon_rows(held).select(*keys, "timestamp", "target"), fc, keys=keys)
    per_model = F.array(*[F.struct(F.lit(n).alias("model"), F.col("mean")[n].alias("mean")) for n in names])
    pairs = joined.select(*keys, "target", F.inline(per_model))
    scores = evaluate.score_mape(pairs, by=("split", "fold", "model"))
    return scores.groupBy("fold", "model").agg(
        *[F.max(F.when(F.col("split") == split, F.col("score"))).alias(f"score_{split}") for split in ("val", "test")]
    )


def naive_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Validation and test score of the two naive baselines per fold."""
    return baseline_leaderboard(daily_step_folds(spark, root))


def family_backtest_view(spark: SparkSession, root: str, request: str = FAMILY_REQUEST) -> DataFrame:
    """For the contract family of ``request``: each fold's last 30 test days per contract with
    the naive forecast beside the actual."""
    syms = tables.symbols(spark, root)
    req = spark.createDataFrame([(request,)], "request string")
    items = bounded_broadcast(resolve_items(req, syms).select("item_id").distinct())
    fold_rows = folds.step_folds(daily_panel_of(spark, root, items=items), N_FOLDS, HORIZON)
    fc = models.forecast_naive(training_rows(fold_rows), HORIZON)
    actual = horizon_rows(fold_rows).select("fold", "item_id", "timestamp", "target")
    return evaluate.join_actuals(actual, fc).select(
        "fold", F.col("item_id").alias("item"), "timestamp", "target", "mean"
    )


def forecast_band_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How well the naive forecast's Gaussian bands are calibrated: per fold and band level,
    the share of scored horizon actuals at or below the band (ideal: the level itself), and
    the share inside the 10% to 90% band (ideal: 0.8)."""
    fold_rows = daily_step_folds(spark, root)
    fc = models.add_quantile_bands(models.forecast_naive(training_rows(fold_rows), HORIZON))
    actual = horizon_rows(fold_rows).select("fold", "item_id", "timestamp", "target")
    pairs = actual.join(fc.drop("step"), ["fold", "item_id", "timestamp"]).where(
        F.col("target").isNotNull() & F.col("q10").isNotNull()
    )
    levels = F.array(*[
        F.struct(F.lit(int(q[1:])).alias("level"), (F.col("target") <= F.col(q)).cast("double").alias("below"))
        for q in models.NORMAL_QUANTILES
    ])
    inside = ((F.col("target") >= F.col("q10")) & (F.col("target") <= F.col("q90"))).cast("double")
    long = pairs.select("fold", inside.alias("inside"), F.inline(levels))
    return long.groupBy("fold", "level").agg(
        F.avg("below").alias("share_below"), F.avg("inside").alias("share_inside_10_90"), F.count(F.lit(1)).alias("rows")
    )
