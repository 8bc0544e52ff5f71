"""Baseline forecasters evaluated from each fold's forecast origin.

Input ("training rows"): one row per grid date with ``keys`` (by default ``fold, item_id``),
``pos`` (consecutive grid position), ``target``, ``origin_pos`` (position of the newest
training row) and ``n_train``. Every fold's training rows are a prefix of the item's
series, so each model reduces to one grouped aggregate over those rows: no sort, and on an
item-partitioned input no shuffle either.

Forecast output: ``*keys, step, timestamp, mean``; ``timestamp`` follows the grid's calendar
('daily': next calendar days, 'business': next weekdays).
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastle.operators.series import weekday_from_index

KEYS = ("fold", "item_id")

# Standard normal quantiles at p = 0.1, 0.2, ..., 0.9, used for Gaussian forecast bands.
NORMAL_QUANTILES = {
    "q10": -1.2815515655446004,
    "q20": -0.8416212335729143,
    "q30": -0.5244005127080407,
    "q40": -0.2533471031357997,
    "q50": 0.0,
    "q60": 0.2533471031357997,
    "q70": 0.5244005127080407,
    "q80": 0.8416212335729143,
    "q90": 1.2815515655446004,
}


def grid_date(pos: Column, calendar: str) -> Column:
    """Date of a grid position: a day number ('daily') or a weekday index ('business')."""
    if calendar == "daily":
        return F.date_add(F.lit("1970-01-01").cast("date"), pos.cast("int"))
    if calendar == "business":
        return weekday_from_index(pos)
    raise ValueError(f"unknown calendar {calendar!r}")


def _steps(horizon: int) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")


def _expand(summary: DataFrame, keys: Sequence[str], horizon: int, calendar: str, mean) -> DataFrame:
    """One row per key and step 1..horizon; ``mean`` is a function of the step column."""
    out = summary.select("*", _steps(horizon))
    step = F.col("step")
    return out.select(
        *keys,
        step.cast("int").alias("step"),
        grid_date(F.col("_origin") + step, calendar).alias("timestamp"),
        mean(step).alias("mean"),
        *[c for c in out.columns if c.startswith("sigma")],
    )


def _origin(train: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    return train.groupBy(*keys).agg(
        F.max("origin_pos").alias("_origin"), F.count(F.lit(1)).alias("_T"), *aggs
    )


def _last_season(season: int) -> list[Column]:
    """The newest ``season`` training values, each by the rows it lies back from the origin.

    Plain maxima keep the aggregate's buffers small and of fixed size. With lists in them, Spark would
    sort all training rows once a task has more than a few series."""
    lag = F.col("origin_pos") - F.col("pos")
    return [F.max(F.when(lag == back, F.col("target"))).alias(f"_back{back}") for back in range(season)]


def _season_ago(step: Column, season: int) -> Column:
    """The value that lies whole seasons before ``step``."""
    back = season * (F.floor((step - 1) / season) + 1) - step  # rows back from the newest
    return F.get(F.array(*[f"_back{i}" for i in range(season)]), back.cast("int"))


def forecast_naive(
    train: DataFrame, horizon: int = 30, keys: Sequence[str] = KEYS, calendar: str = "daily"
) -> DataFrame:
    """Repeat the newest training value. Adds ``sigma``: the root mean square of one-step
    changes over the training rows (NULL with fewer than two rows)."""
    summary = _origin(
        train,
        keys,
        F.max_by("target", "pos").alias("_last"),
        F.sqrt(F.avg(F.col("step_diff") * F.col("step_diff"))).alias("sigma")
        if "step_diff" in train.columns
        else F.lit(None).cast("double").alias("sigma"),
    )
    return _expand(summary, keys, horizon, calendar, lambda s: F.col("_last"))


def forecast_seasonal_naive(
    train: DataFrame,
    horizon: int = 30,
    season: int = 7,
    keys: Sequence[str] = KEYS,
    calendar: str = "daily",
) -> DataFrame:
    """Repeat the last season: step ``s`` takes ``y[T + s - m(k+1)]`` with
    ``k = floor((s-1)/m)``; with fewer than ``m`` rows, the newest value."""
    summary = _origin(train, keys, F.max_by("target", "pos").alias("_last"), *_last_season(season))

    def mean(step: Column) -> Column:
        return F.when(F.col("_T") < season, F.col("_last")).otherwise(_season_ago(step, season))

    return _expand(summary, keys, horizon, calendar, mean)


def _ses_level(alpha: float) -> Column:
    """Simple exponential smoothing level at the origin, as a weighted sum over the rows:
    ``l[T] = (1-a)^(T-1) y[1] + sum_{t>=2} a (1-a)^(T-t) y[t]``."""
    back = (F.col("origin_pos") - F.col("pos")).cast("double")
    first = F.col("pos") == F.col("origin_pos") - F.col("n_train") + 1
    weight = F.when(first, F.pow(F.lit(1.0 - alpha), back)).otherwise(
        F.lit(alpha) * F.pow(F.lit(1.0 - alpha), back)
    )
    return F.sum(F.col("target") * weight)


def forecast_ses(
    train: DataFrame,
    horizon: int = 30,
    alpha: float = 0.5,
    keys: Sequence[str] = KEYS,
    calendar: str = "daily",
) -> DataFrame:
    """Simple exponential smoothing with a fixed weight: the level at the origin, flat."""
    summary = _origin(train, keys, _ses_level(alpha).alias("_level"))
    return _expand(summary, keys, horizon, calendar, lambda s: F.col("_level"))


def forecast_theta(
    train: DataFrame,
    horizon: int = 30,
    alpha: float = 0.5,
    keys: Sequence[str] = KEYS,
    calendar: str = "daily",
) -> DataFrame:
    """Theta method: smoothed level plus half the least-squares trend,
    ``l[T] + b/2 * (h - 1 + (1 - (1-a)^T)/a)``; ``b`` is 0 with fewer than two rows."""
    summary = _origin(
        train,
        keys,
        _ses_level(alpha).alias("_level"),
        F.coalesce(F.regr_slope("target", "pos"), F.lit(0.0)).alias("_slope"),
    )

    def mean(step: Column) -> Column:
        drift = (step - 1) + (1 - F.pow(F.lit(1.0 - alpha), F.col("_T").cast("double"))) / alpha
        return F.col("_level") + F.col("_slope") / 2 * drift

    return _expand(summary, keys, horizon, calendar, mean)


def add_quantile_bands(forecast: DataFrame, sigma_col: str = "sigma") -> DataFrame:
    """Gaussian bands ``mean + z_p * sigma * sqrt(step)`` for p = 0.1 .. 0.9."""
    sigma_h = F.col(sigma_col) * F.sqrt(F.col("step").cast("double"))
    out = forecast
    for name, z in NORMAL_QUANTILES.items():
        out = out.withColumn(name, F.col("mean") + F.lit(z) * sigma_h)
    return out


def forecast_from_history(
    panel: DataFrame, horizon: int = 30, calendar: str = "daily", time_col: str = "timestamp"
) -> DataFrame:
    """Naive forecast of the next ``horizon`` grid dates after each item's newest row."""
    summary = panel.groupBy("item_id").agg(
        F.max("pos").alias("_origin"), F.max_by("target", "pos").alias("_last")
    )
    return _expand(summary, ["item_id"], horizon, calendar, lambda s: F.col("_last"))


BASELINES = ("Naive", "SeasonalNaive", "SES", "Theta")


def _stretch_summary(
    series: DataFrame, origins: Column, from_fold: int, names: Sequence[str], season: int, alpha: float
) -> DataFrame:
    """What ``forecast_baselines`` aggregates from training rows, for folds that share their rows.

    Each row is summed up once, in the stretch of its series that ends at the next origin. A fold then
    adds up the few stretches before its own origin."""
    y, x = F.col("target"), (F.col("pos") - F.col("first_pos")).cast("double")
    aggs = [F.max_by("target", "pos").alias("_last"), *_last_season(season), _ses_level(alpha).alias("_level")]
    if "Theta" in names:
        known = F.when(y.isNotNull(), x)
        aggs += [F.count(y).alias("_n"), F.sum(known).alias("_x"), F.sum(y).alias("_y"), F.sum(x * y).alias("_xy"), F.sum(known * x).alias("_xx")]
    if changes := "step_diff" in series.columns:
        aggs += [F.sum(F.col("step_diff") * F.col("step_diff")).alias("_squares"), F.count("step_diff").alias("_changes")]
    # Rows after all origins get an end that no fold reaches.
    end = F.coalesce(F.array_min(F.filter("_origins", lambda o: o >= F.col("pos"))), F.lit(sys.maxsize))
    stretches = _origin(
        series.withColumn("_origins", origins).withColumn("origin_pos", end)
        .withColumn("n_train", F.col("origin_pos") - F.col("first_pos") + 1),
        ["item_id", "_origins", "origin_pos"], *aggs,
    )
    whole = stretches.drop("_origin").select("*", F.posexplode("_origins").alias("_i", "_origin")).where("_origin >= origin_pos")
    later = F.col("_origin") - F.col("origin_pos")
    backs = F.array(*[f"_back{i}" for i in range(season)])
    n, sx, sy, sxy, sxx = (F.sum(c) for c in ("_n", "_x", "_y", "_xy", "_xx"))
    slope = F.try_divide(n * sxy - sx * sy, n * sxx - sx * sx)
    return whole.groupBy((F.col("_i") + from_fold).alias("fold"), "item_id").agg(
        F.max("_origin").alias("_origin"),
        F.sum("_T").alias("_T"),
        F.max_by("_last", "origin_pos").alias("_last"),
        *[F.max(F.get(backs, (i - later).cast("int"))).alias(f"_back{i}") for i in range(season)],
        F.sum(F.col("_level") * F.pow(F.lit(1.0 - alpha), later.cast("double"))).alias("_level"),
        *([F.coalesce(slope, F.lit(0.0)).alias("_slope")] if "Theta" in names else []),
        (F.sqrt(F.try_divide(F.sum("_squares"), F.sum("_changes"))) if changes else F.lit(None).cast("double")).alias("_sigma"),
    )


def forecast_baselines(
    train: DataFrame,
    horizon: int = 30,
    names: Sequence[str] = BASELINES,
    season: int = 7,
    alpha: float = 0.5,
    keys: Sequence[str] = KEYS,
    calendar: str = "daily",
    origins: Column | None = None,
    from_fold: int = 1,
    wide: bool = False,
) -> DataFrame:
    """Several baselines from one grouped aggregate over the training rows.

    Same definitions as the single-model functions; output ``*keys, step, timestamp, model,
    mean, sigma, params`` (``sigma`` is the naive one-step spread, given for the naive model
    only; ``params`` holds what a model estimated, on its first step).

    With ``origins``, ``train`` holds each row of the series once, with ``first_pos``, instead of a copy
    for every fold: fold ``from_fold + i`` trains on the rows up to position ``origins[i]``.

    With ``wide``, every step has a single row, ``*keys, step, timestamp, mean``, and ``mean`` is a struct
    with one field for each model.
    """
    aggs = [F.max_by("target", "pos").alias("_last")]
    if "Naive" in names:
        sigma = (
            F.sqrt(F.avg(F.col("step_diff") * F.col("step_diff")))
            if "step_diff" in train.columns
            else F.lit(None).cast("double")
        )
        aggs.append(sigma.alias("_sigma"))
    if "SeasonalNaive" in names:
        aggs += _last_season(season)
    if "SES" in names or "Theta" in names:
        aggs.append(_ses_level(alpha).alias("_level"))
    if "Theta" in names:
        aggs.append(F.coalesce(F.regr_slope("target", "pos"), F.lit(0.0)).alias("_slope"))
    summary = _stretch_summary(train, origins, from_fold, names, season, alpha) if origins is not None else _origin(train, keys, *aggs)
    summary = summary.select("*", _steps(horizon))
    step = F.col("step")
    no_sigma = F.lit(None).cast("double")
    means = {
        "Naive": (F.col("_last"), F.col("_sigma") if "Naive" in names else no_sigma),
        "SES": (F.col("_level") if "SES" in names else None, no_sigma),
    }
    if "SeasonalNaive" in names:
        means["SeasonalNaive"] = (F.when(F.col("_T") < season, F.col("_last")).otherwise(_season_ago(step, season)), no_sigma)
    if "Theta" in names:
        drift = (step - 1) + (1 - F.pow(F.lit(1.0 - alpha), F.col("_T").cast("double"))) / alpha
        means["Theta"] = (F.col("_level") + F.col("_slope") / 2 * drift, no_sigma)
    dated = [*keys, step.cast("int").alias("step"), grid_date(F.col("_origin") + step, calendar).alias("timestamp")]
    if wide:
        return summary.select(*dated, F.struct(*[means[n][0].alias(n) for n in names]).alias("mean"))
    no_params = F.lit(None).cast("map<string,double>")
    params = {"Theta": F.when(step == 1, F.create_map(F.lit("slope"), F.col("_slope")))} if "Theta" in names else {}
    entries = F.array(
        *[
            F.struct(
                F.lit(n).alias("model"),
                means[n][0].alias("mean"),
                means[n][1].alias("sigma"),
                params.get(n, no_params).alias("params"),
            )
            for n in names
        ]
    )
    return summary.select(*dated, F.inline(entries))
