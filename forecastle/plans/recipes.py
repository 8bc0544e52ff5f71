"""The two preparation recipes, end to end.

``business``: canonical symbols on the allow list, weekday grid, linear interpolation,
clipping, per-item min-max scaling and rolling 30-day calendar folds.
``daily``: deny list out, calendar-day grid, forward then backward fill, per-item scaling and
step folds.

Each recipe writes three tables under its output folder, each read back before the next
step: the deduplicated ``bars`` (which also count the copies each kept bar replaced; in the daily
recipe one row with NULL keys counts the raw rows without a symbol or date), the scaled ``grid``,
and the ``folds`` partitioned by fold and role, plus a ``scaler`` table and row-count reports. Reading written tables back bounds the lineage, so a lost executor only
recomputes the current step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastle.operators import clean, folds, quality, series
from forecastle.operators.joins import bounded_broadcast
from forecastle.sources.files import write_folds

BUSINESS_START = "2014-07-02"
CALENDAR_END = "2026-12-01"
DAILY_START = "2011-01-17"
DAILY_END = "2026-12-31"


@dataclass
class PreparedFolds:
    folds: DataFrame
    scaler: DataFrame
    row_counts: DataFrame
    keys_removed: DataFrame
    out_dir: str


def _fold_counts(items: DataFrame, parts: DataFrame) -> DataFrame:
    """Rows per item in the staged bars and in every fold part."""
    stage_counts = items.select(
        F.lit("stage").alias("dataset"), F.lit(None).cast("int").alias("fold"), "item_id", F.col("copies").alias("rows")
    )
    return stage_counts.unionByName(parts.select(F.col("role").alias("dataset"), "fold", "item_id", "rows"))


def prepare_business(
    raw: DataFrame,
    symbols: DataFrame,
    out_dir: str,
    start: str = BUSINESS_START,
    end: str = CALENDAR_END,
    n_folds: int = 5,
    days: int = 30,
    reach: int = 20,
    scale: bool = True,
    leak_free: bool = False,
) -> PreparedFolds:
    """The business-day recipe. Fold columns: ``fold, role, item_id, ds, open, high, low, y``.

    By default gaps are filled and prices scaled over the whole series before folds are cut, as
    the recipe always did, so test prices reach training rows. With ``leak_free`` each fold part
    is filled from its own bars alone and scaled with the extremes of the fold's training rows;
    the scaler table then has one row per fold, item and column.
    """
    spark = raw.sparkSession
    allowed = clean.allowed_symbols(symbols)
    series.business_bars(raw, allowed, start, count_as="copies").write.mode("overwrite").parquet(
        f"{out_dir}/bars"
    )
    stage = spark.read.parquet(f"{out_dir}/bars")
    cols = list(series.BUSINESS_COLUMNS)
    names = {"open": "open", "high": "high", "low": "low", "close": "y"}
    if leak_free:
        _leak_free_grid(stage, end, n_folds, days, reach).write.mode("overwrite").parquet(f"{out_dir}/grid")
        grid = spark.read.parquet(f"{out_dir}/grid").select("item_id", F.inline("parts"), "ds", *cols)
        limits = [F.struct(F.min(c).alias("data_min"), F.max(c).alias("data_max")).alias(f"{c}_limits") for c in cols]
        per_part = quality.row_counts(grid, ["fold", "role", "item_id"], also=limits)
        per_part.write.mode("overwrite").parquet(f"{out_dir}/limits")
        per_part = spark.read.parquet(f"{out_dir}/limits")
        per_fold = per_part.where(F.col("role") == "train").drop("role", "rows")
        if scale:
            grid = grid.join(bounded_broadcast(per_fold), ["fold", "item_id"], "left")
            for c in cols:
                low, high = F.col(f"{c}_limits.data_min"), F.col(f"{c}_limits.data_max")
                grid = grid.withColumn(c, (F.col(c) - low) / series.scale_range(low, high))
        fold_rows = grid.select("fold", "role", "item_id", "ds", *[F.col(c).alias(n) for c, n in names.items()])
        limits = [F.struct(F.lit(n).alias("column"), f"{c}_limits.data_min", f"{c}_limits.data_max") for c, n in names.items()]
        scaler = per_fold.select("fold", "item_id", F.inline(F.array(*limits)))
        return _written_business(stage, fold_rows, per_part, scaler, out_dir)

    grid = series.business_grid(stage, reach=reach, clip_negative=True, fill_from="close")
    if scale:
        grid = series.minmax_scale(grid, cols, suffix="_scaled")
    else:
        for c in cols:
            grid = grid.withColumn(f"{c}_scaled", F.col(c))
    grid.write.mode("overwrite").parquet(f"{out_dir}/grid")
    grid = spark.read.parquet(f"{out_dir}/grid")

    fold_rows = folds.calendar_folds(grid, end, n_folds, days).select(
        "fold", "role", "item_id", "ds", *[F.col(f"{c}_scaled").alias(names[c]) for c in ("open", "high", "low", "close")]
    )
    scaler = series.minmax_fit(grid.select("item_id", *[F.col(c).alias(names[c]) for c in cols]), list(names.values()))
    part_rows = quality.row_counts(grid, ["item_id"], folds.calendar_parts(end, n_folds, days))
    return _written_business(stage, fold_rows, part_rows, scaler, out_dir)


def _leak_free_grid(stage: DataFrame, end: str, n_folds: int, days: int, reach: int) -> DataFrame:
    """Every fold part's own grid: ``item_id, ds``, the filled price columns and ``parts``, the folds and
    roles that share the row. Most training rows are the same in all later folds."""

    def cut(k: int) -> Column:
        return F.date_sub(F.lit(end).cast("date"), k * days)

    def name(k: int, role: str) -> Column:
        return F.struct(F.lit(k).alias("fold"), F.lit(role).alias("role"))

    parts = [
        p for k in range(1, n_folds + 1) for p in ((name(k, "train"), None, cut(k)), (name(k, "test"), cut(k), cut(k - 1)))
    ]
    grid = series.business_grid(stage, reach=reach, clip_negative=True, fill_from="close", parts=parts, share_rows=True)
    return grid.select("item_id", "parts", "ds", *series.BUSINESS_COLUMNS)


def _written_items(stage: DataFrame, out_dir: str, *also: Column) -> DataFrame:
    """One row per item of the staged bars, written for the reports: raw rows (``copies``) and ``bars`` kept."""
    per_item = stage.groupBy("item_id").agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("bars"), *also)
    per_item.write.mode("overwrite").parquet(f"{out_dir}/items")
    return stage.sparkSession.read.parquet(f"{out_dir}/items")


def _written_business(
    stage: DataFrame, fold_rows: DataFrame, part_rows: DataFrame, scaler: DataFrame, out_dir: str
) -> PreparedFolds:
    """Write the folds, the scaler and the row counts (``part_rows`` has those of the fold parts), and
    return them as read back."""
    spark = stage.sparkSession
    write_folds(fold_rows, f"{out_dir}/folds")
    written = spark.read.parquet(f"{out_dir}/folds").select(
        F.col("fold").cast("int").alias("fold"), "role", "item_id", "ds", "open", "high", "low", "y"
    )
    scaler.write.mode("overwrite").parquet(f"{out_dir}/scaler")
    items = _written_items(stage, out_dir)
    _fold_counts(items, part_rows).write.mode("overwrite").parquet(f"{out_dir}/row_counts")
    removed = items.agg(F.sum(F.col("copies") - F.col("bars")).alias("repeated_keys_removed"))
    removed.write.mode("overwrite").parquet(f"{out_dir}/keys_removed")
    return PreparedFolds(
        written,
        spark.read.parquet(f"{out_dir}/scaler"),
        spark.read.parquet(f"{out_dir}/row_counts"),
        spark.read.parquet(f"{out_dir}/keys_removed"),
        out_dir,
    )


def prepare_daily(
    raw: DataFrame,
    symbols: DataFrame,
    out_dir: str,
    start: str = DAILY_START,
    end: str = DAILY_END,
    n_folds: int = 5,
    horizon: int = 30,
    scale: bool = True,
    leak_free: bool = False,
) -> PreparedFolds:
    """The daily recipe. Fold columns: ``fold, role, item_id, timestamp, target, is_horizon``.

    By default the panel is filled and scaled over the whole series before folds are cut,
    as the recipe always did, so test values reach training rows (through the backward fill
    of leading gaps and through the scaler). With ``leak_free`` each fold part is filled from
    its own rows only and each fold is scaled with the extremes of its training rows; the
    scaler table then has one row per fold and item.
    """
    spark = raw.sparkSession
    denied = clean.denied_symbols(symbols)
    series.daily_bars(raw, denied, start, end, count_as="copies", keep_unkeyed=True).write.mode("overwrite").parquet(
        f"{out_dir}/bars"
    )
    stage = spark.read.parquet(f"{out_dir}/bars")
    keyed = F.col("item_id").isNotNull()
    panel = series.daily_panel(stage.where(keyed))
    if scale:
        panel = series.minmax_scale(panel, ["target"], suffix="_scaled", use_series_extremes=True)
    else:
        panel = panel.withColumn("target_scaled", F.col("target"))
    panel.write.mode("overwrite").parquet(f"{out_dir}/grid")
    panel = spark.read.parquet(f"{out_dir}/grid")

    if leak_free:
        fold_rows, scaler = _leak_free_folds(panel, n_folds, horizon, scale)
        scaler.write.mode("overwrite").parquet(f"{out_dir}/scaler")
    else:
        fold_rows = folds.step_folds(panel, n_folds, horizon).select(
            "fold", "role", "item_id", "timestamp", F.col("target_scaled").alias("target"), "is_horizon"
        )
    write_folds(fold_rows, f"{out_dir}/folds")
    written = spark.read.parquet(f"{out_dir}/folds").select(
        F.col("fold").cast("int").alias("fold"), "role", "item_id", "timestamp", "target", "is_horizon"
    )

    # The scaler and both reports come from one small table with a row per item. Filling adds no new
    # extremes, so those of the bars scale the panel.
    extremes = [F.min("target").cast("double").alias("data_min"), F.max("target").cast("double").alias("data_max")]
    items = _written_items(stage, out_dir, *extremes)
    if not leak_free:
        scaler = items.where(keyed).select("item_id", F.lit("target").alias("column"), "data_min", "data_max")
        scaler.write.mode("overwrite").parquet(f"{out_dir}/scaler")
    counts = _fold_counts(items.where(keyed), quality.row_counts(panel, ["item_id"], folds.step_parts(n_folds, horizon)))
    counts.write.mode("overwrite").parquet(f"{out_dir}/row_counts")
    items.agg(
        F.coalesce(F.sum(F.when(~keyed, F.col("copies"))), F.lit(0)).alias("null_keys_removed"),
        F.sum(F.when(keyed, F.col("copies") - F.col("bars"))).alias("repeated_keys_removed"),
    ).write.mode("overwrite").parquet(f"{out_dir}/keys_removed")
    return PreparedFolds(
        written,
        spark.read.parquet(f"{out_dir}/scaler"),
        spark.read.parquet(f"{out_dir}/row_counts"),
        spark.read.parquet(f"{out_dir}/keys_removed"),
        out_dir,
    )


def _leak_free_folds(panel: DataFrame, n_folds: int, horizon: int, scale: bool) -> tuple[DataFrame, DataFrame]:
    """Fold rows filled and scaled from each fold's own rows.

    A fold part is a prefix of the series. Forward fill only looks back, so the whole-series
    fill is already right inside a prefix, except for leading rows filled backward from a
    value beyond the prefix: those stay NULL. Extremes come from the fold's training rows. They are
    taken from the panel, which has each row once, so that the fold rows need no sort or shuffle.
    """
    cutoff = F.when(F.col("role") == "train", F.col("fold") * horizon).otherwise((F.col("fold") - 1) * horizon)
    target = F.when(F.col("first_value_from_end") > cutoff, F.col("target"))
    columns = ["fold", "role", "item_id", "timestamp", "target", "is_horizon"]
    if not scale:
        rows = folds.step_folds(panel, n_folds, horizon).withColumn("target", target).select(*columns)
        return rows, rows.limit(0).select("fold", "item_id", F.lit("target").alias("column"),
                                          F.lit(None).cast("double").alias("data_min"), F.lit(None).cast("double").alias("data_max"))

    def limits(k: int) -> Column:
        trained = F.col("position_from_end") > k * horizon
        value = F.when(trained & (F.col("first_value_from_end") > k * horizon), F.col("target"))
        return F.struct(
            F.lit(k).alias("fold"), F.lit("target").alias("column"), F.min(value).alias("data_min"), F.max(value).alias("data_max"),
            F.max(trained).alias("trained"),
        )

    per_item = panel.groupBy("item_id").agg(F.array(*[limits(k) for k in range(1, n_folds + 1)]).alias("_limits"))
    rows = folds.step_folds(panel.join(per_item, "item_id"), n_folds, horizon).withColumn("target", target)
    own = F.get("_limits", F.col("fold") - 1)
    low, high = own["data_min"], own["data_max"]
    scaled = rows.withColumn("target", (F.col("target") - low) / series.scale_range(low, high)).select(*columns)
    scaler = per_item.select("item_id", F.inline("_limits")).where("trained").select("fold", "item_id", "column", "data_min", "data_max")
    return scaled, scaler
