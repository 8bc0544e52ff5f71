"""Joining forecasts to actuals and scoring them. Scores are negated errors: higher is better.

``MAPE`` is the mean absolute percentage error. ``MASE`` divides each item's mean absolute error by
its mean change over a week while training. ``mean_wQuantileLoss`` scores the 10% to 90% bands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastle.operators.models import NORMAL_QUANTILES

KEYS = ("fold", "item_id")
METRICS = ("MAPE", "MASE", "mean_wQuantileLoss")


def join_actuals(
    actuals: DataFrame,
    forecast: DataFrame,
    keys: Sequence[str] = KEYS,
    time_col: str = "timestamp",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Left join of actual rows to forecasts on keys and date; ``mean`` is NULL where no
    forecast exists."""
    f = forecast.select(*keys, time_col, "mean", *extra)
    return actuals.join(f, [*keys, time_col], "left")


def _scored():
    y, m = F.col("target"), F.col("mean")
    return y.isNotNull() & (y != 0) & m.isNotNull()


def score_by_item(joined: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per key: ``score`` = minus the mean absolute percentage error over scored rows (actual
    present and non-zero, forecast present), with scored and excluded row counts."""
    ape = F.abs(F.col("target") - F.col("mean")) / F.abs(F.col("target"))
    return joined.groupBy(*keys).agg(
        (-F.avg(F.when(_scored(), ape))).alias("score"),
        F.count(F.when(_scored(), F.lit(1))).alias("scored"),
        F.count(F.when(~F.coalesce(_scored(), F.lit(False)), F.lit(1))).alias("excluded"),
    )


def score_mape(joined: DataFrame, by: Sequence[str] = ("fold",), item_col: str = "item_id") -> DataFrame:
    """Per group: minus the average over items of each item's MAPE, the number of items with a
    scored row, and the excluded rows."""
    per_item = score_by_item(joined, [*by, item_col])
    return per_item.groupBy(*by).agg(
        F.avg("score").alias("score"),
        F.count(F.when(F.col("scored") > 0, F.lit(1))).alias("items"),
        F.sum("excluded").alias("excluded"),
    )


def quantile_loss(mean: Column, spread: Column) -> Column:
    """Pinball loss of Gaussian bands around ``mean``, doubled and averaged over the levels."""
    total = F.lit(0.0)
    for i, z in enumerate(NORMAL_QUANTILES.values()):
        q, miss = (i + 1) / 10, F.col("target") - (mean + z * spread)
        total = total + 2 * F.greatest(q * miss, (q - 1) * miss)
    return total / len(NORMAL_QUANTILES)


def score(joined: DataFrame, metric: str = "MAPE", by: Sequence[str] = ("fold", "model")) -> DataFrame:
    """``*by`` and ``score`` of pairs (``item_id, target, mean``, for the other metrics also
    ``scale``, the item's mean weekly change, and ``spread``, the forecast's standard deviation).

    Rows without an actual or a forecast are left out; ``score`` is NULL if none is left."""
    if metric == "MAPE":
        return score_mape(joined, by).select(*by, "score")
    error = F.abs(F.col("target") - F.col("mean"))
    if metric == "MASE":
        per_item = joined.groupBy(*by, "item_id").agg(F.avg(F.when(F.col("scale") > 0, error / F.col("scale"))).alias("_error"))
        return per_item.groupBy(*by).agg((-F.avg("_error")).alias("score"))
    if metric == "mean_wQuantileLoss":
        loss = quantile_loss(F.col("mean"), F.col("spread"))
        size = F.sum(F.when(loss.isNotNull(), F.abs("target")))
        return joined.groupBy(*by).agg((-F.try_divide(F.sum(loss), size)).alias("score"))
    raise ValueError(f"unknown metric {metric!r}; known are {', '.join(METRICS)}")
