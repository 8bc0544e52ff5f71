"""Queries over prepared series: calendar grids, filled panels, scaling and backtest folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastle.operators import clean, folds, quality, series, weather
from forecastle.operators.joins import bounded_broadcast
from forecastle.sources import tables

DAILY_START = "2011-01-17"
DAILY_END = "2026-12-31"
HOLDOUT_SPLIT = "2026-11-30"
CALENDAR_END = "2026-12-01"
N_FOLDS = 5
HORIZON = 30
REACH = 20


# -- shared building blocks -------------------------------------------------------------------


def business_grid(
    spark: SparkSession,
    root: str,
    columns=("close",),
    reach: int | None = REACH,
    clip: bool = False,
    fill_from: str | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Business-day grid of all delivered symbols (canonical FX forms)."""
    bars = series.business_bars(tables.price_bars(spark, root))
    return series.business_grid(
        bars, columns=columns, reach=reach, clip_negative=clip, fill_from=fill_from, keep_empty=keep_empty
    )


def filled_business_grid(spark: SparkSession, root: str) -> DataFrame:
    """Business grid with close, open, high and low interpolated, clipped and completed."""
    return business_grid(spark, root, columns=series.BUSINESS_COLUMNS, clip=True, fill_from="close")


def daily_panel_of(
    spark: SparkSession, root: str, start: str = DAILY_START, end: str = DAILY_END, items: DataFrame | None = None
) -> DataFrame:
    """Daily recipe panel: denied symbols out, calendar-day grid, forward then backward fill.
    With ``items`` (``item_id``), only their bars leave the scan."""
    raw = tables.price_bars(spark, root)
    if items is not None:
        raw = raw.join(items.withColumnRenamed("item_id", "ric"), "ric", "left_semi")
    denied = clean.denied_symbols(tables.symbols(spark, root))
    return series.daily_panel(series.daily_bars(raw, denied, start, end))


def daily_step_folds(
    spark: SparkSession, root: str, n_folds: int = N_FOLDS, horizon: int = HORIZON
) -> DataFrame:
    """Step folds of the daily panel, unscaled."""
    return folds.step_folds(daily_panel_of(spark, root), n_folds, horizon)


# -- queries ----------------------------------------------------------------------------------


def business_day_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every series on a Monday-to-Friday calendar, exposing missing days."""
    grid = business_grid(spark, root, reach=0)
    return grid.select("item_id", "ds", F.col("close_raw").alias("close"), "observed")


def business_grid_holidays(spark: SparkSession, root: str) -> DataFrame:
    """Every series on the trading days of its own exchange: weekdays without its holidays.
    Series without a known exchange keep all weekdays."""
    exchanges = tables.symbols(spark, root).select(F.col("ric").alias("item_id"), "exchange")
    holidays = tables.exchange_holidays(spark, root).select("exchange", F.col("holiday_date").alias("ds")).distinct()
    grid = business_day_grid(spark, root).join(bounded_broadcast(exchanges), "item_id", "left")
    return grid.join(bounded_broadcast(holidays), ["exchange", "ds"], "left_anti").select(
        "item_id", "ds", "close", "observed"
    )


def interpolate_linear(spark: SparkSession, root: str, reach: int = REACH) -> DataFrame:
    """Missing business-day closes filled linearly within ``reach`` rows of an observation."""
    return business_grid(spark, root, reach=reach).select("item_id", "ds", "close")


def fill_business_bars(spark: SparkSession, root: str) -> DataFrame:
    """Business grid with all four prices filled."""
    return filled_business_grid(spark, root).select("item_id", "ds", "open", "high", "low", "close")


def gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows added by the business grid and closes missing before and after interpolation."""
    return quality.gap_report(business_grid(spark, root, keep_empty=True))


def holdout_split(spark: SparkSession, root: str, split: str = HOLDOUT_SPLIT) -> DataFrame:
    """One training part before the split date and one test part from it on."""
    grid = business_grid(spark, root, reach=0)
    return folds.holdout_split(grid, split).select("item_id", "ds", "role")


def calendar_folds(
    spark: SparkSession, root: str, end: str = CALENDAR_END, n_folds: int = N_FOLDS
) -> DataFrame:
    """Rolling 30-day calendar folds of the business grid."""
    grid = business_grid(spark, root, reach=0)
    return folds.calendar_folds(grid, end, n_folds).select("fold", "role", "item_id", "ds")


def daily_grid(spark: SparkSession, root: str) -> DataFrame:
    """Daily recipe series on all calendar days, before filling."""
    panel = daily_panel_of(spark, root)
    return panel.select("item_id", "timestamp", F.col("kept_target").alias("target"), "observed")


def daily_panel(spark: SparkSession, root: str) -> DataFrame:
    """Daily recipe panel before scaling."""
    return daily_panel_of(spark, root).select("item_id", "timestamp", "target")


def price_weather_panel(spark: SparkSession, root: str) -> DataFrame:
    """The daily panel with each day's weather, averaged over the places stored for it."""
    by_day = weather.daily_means(tables.weather_history(spark, root)).withColumnRenamed("obs_date", "timestamp")
    panel = daily_panel(spark, root).join(bounded_broadcast(by_day), "timestamp", "left")
    return panel.select(
        "item_id", "timestamp", "target", F.coalesce("places", F.lit(0)).alias("places"), *weather.MEASURES
    )


def minmax_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per-item min-max scaler of the daily panel."""
    return series.minmax_fit(daily_panel_of(spark, root), ["target"])


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Daily panel scaled per item into [0, 1]."""
    panel = daily_panel_of(spark, root)
    scaled = series.minmax_scale(panel, ["target"], suffix="_scaled", use_series_extremes=True)
    return scaled.select("item_id", "timestamp", F.col("target_scaled").alias("scaled"))


def minmax_inverse(spark: SparkSession, root: str) -> DataFrame:
    """Scaled daily panel returned to price units with the stored scaler."""
    panel = daily_panel_of(spark, root)
    scaler = series.minmax_fit(panel, ["target"])
    scaled = series.minmax_scale(panel, ["target"], suffix="_scaled", use_series_extremes=True).select(
        "item_id", "timestamp", F.col("target_scaled").alias("scaled"), F.col("target_scaled").alias("restored")
    )
    return series.minmax_inverse(scaled, scaler, ["restored"])


def step_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five step folds of 30 days: training history and test history plus horizon."""
    return daily_step_folds(spark, root).select(
        "fold", "role", "item_id", "timestamp", "target", "is_horizon"
    )


def series_extent(spark: SparkSession, root: str) -> DataFrame:
    """First date, last date, rows and horizon rows per fold, role and item."""
    return folds.series_extent(daily_step_folds(spark, root))


def tail_per_item(spark: SparkSession, root: str, n: int = HORIZON) -> DataFrame:
    """Last 30 rows of every series."""
    return folds.tail_per_item(daily_panel_of(spark, root), n).select(
        "item_id", "timestamp", "target", "position"
    )


def fold_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per symbol in the staged bars and in every fold's training and test tables."""
    stage = quality.row_counts(tables.price_bars(spark, root), ["ric"]).select(
        F.lit("stage").alias("dataset"),
        F.lit(None).cast("int").alias("fold"),
        F.col("ric").alias("item_id"),
        "rows",
    )
    parts = quality.row_counts(daily_step_folds(spark, root), ["role", "fold", "item_id"]).select(
        F.col("role").alias("dataset"), "fold", "item_id", "rows"
    )
    return stage.unionByName(parts)


def inference_history(
    spark: SparkSession, root: str, calendar_end: str = CALENDAR_END
) -> DataFrame:
    """Newest history a forecast starts from, per recipe (unscaled)."""
    business = filled_business_grid(spark, root).where(F.col("ds") < F.lit(calendar_end).cast("date"))
    business = business.select(
        F.lit("business").alias("recipe"), "item_id", "ds", F.col("close").alias("value")
    )
    daily = daily_panel_of(spark, root).select(
        F.lit("daily").alias("recipe"), "item_id", F.col("timestamp").alias("ds"), F.col("target").alias("value")
    )
    return business.unionByName(daily)


def prepare_business_folds(spark: SparkSession, root: str) -> DataFrame:
    """Business-day recipe end to end; returns the written fold tables."""
    from forecastle.plans.recipes import prepare_business
    from forecastle.session import new_work_dir

    out = prepare_business(
        tables.price_bars(spark, root), tables.symbols(spark, root), new_work_dir(spark, "prepare_business_folds")
    )
    return out.folds


def prepare_daily_folds(spark: SparkSession, root: str) -> DataFrame:
    """Daily recipe end to end; returns the written fold tables."""
    from forecastle.plans.recipes import prepare_daily
    from forecastle.session import new_work_dir

    out = prepare_daily(
        tables.price_bars(spark, root), tables.symbols(spark, root), new_work_dir(spark, "prepare_daily_folds")
    )
    return out.folds


def leak_free_daily_folds(spark: SparkSession, root: str) -> DataFrame:
    """Daily recipe whose folds are filled and scaled from each fold's own rows, so no test
    value reaches a training row; returns the written fold tables."""
    from forecastle.plans.recipes import prepare_daily
    from forecastle.session import new_work_dir

    out = prepare_daily(
        tables.price_bars(spark, root), tables.symbols(spark, root), new_work_dir(spark, "leak_free_daily_folds"),
        leak_free=True,
    )
    return out.folds


def leak_free_business_folds(spark: SparkSession, root: str) -> DataFrame:
    """Business-day recipe whose fold parts are filled and scaled from each fold's own past, so no
    test price reaches a training row; returns the written fold tables."""
    from forecastle.plans.recipes import prepare_business
    from forecastle.session import new_work_dir

    out = prepare_business(
        tables.price_bars(spark, root), tables.symbols(spark, root), new_work_dir(spark, "leak_free_business_folds"),
        leak_free=True,
    )
    return out.folds
