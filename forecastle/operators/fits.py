"""Stored fits: what each candidate estimated, kept so that later forecasts need no new fit.

One row per fold, model, member and item. A single model is its own only member with weight 1;
a blend has one row for each model it is made of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastle.operators import states

COLUMNS = ["fold", "model", "member", "weight", "item_id", "origin_date", "sigma", "params"]


def fitted_parameters(forecasts: DataFrame) -> DataFrame:
    """The fits behind ``forecasts``, whose first steps carry the estimated parameters."""
    return forecasts.where(F.col("step") == 1).select(
        "fold", "model", F.col("model").alias("member"), F.lit(1.0).alias("weight"), "item_id",
        F.date_sub("timestamp", 1).alias("origin_date"), "sigma", "params",
    )


def blended_fits(fits: DataFrame, weights: dict[int, dict[str, float]], name: str) -> DataFrame:
    """The fits of a blend with the given weights per fold and member."""
    rows = [(fold, member, weight) for fold, own in weights.items() for member, weight in own.items()]
    table = fits.sparkSession.createDataFrame(rows, "fold int, member string, weight double")
    return fits.drop("weight").join(F.broadcast(table), ["fold", "member"]).withColumn("model", F.lit(name)).select(*COLUMNS)


def forecast_from_fits(fits: DataFrame, panel: DataFrame, horizon: int = 30) -> DataFrame:
    """``item_id, step, timestamp, mean`` past the newest row of every item of the daily panel.

    ``fits`` are those of one fold and model. They are applied to the whole history in
    ``panel`` without estimating anything again. ``mean`` is NULL for items without a stored
    fit or without any price.
    """
    ends = states.end_states(fits, panel)
    return states.forecast_from_states(ends, states.rows_since(panel, ends), horizon).select("item_id", "step", "timestamp", "mean")
