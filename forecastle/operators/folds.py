"""Backtest splits. Folds become rows (``fold``, ``role``) produced by a narrow explode, so all
folds run in one job and an item-partitioned panel stays item-partitioned.

Every fold row also carries its fold's forecast origin: ``origin_pos`` (grid position of the
newest training row) and ``n_train`` (training rows of the item in that fold). Models read
these instead of sorting each fold's training rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecastle.functions import business_day_index


def holdout_split(grid: DataFrame, split: str, time_col: str = "ds") -> DataFrame:
    """Add ``role``: 'train' before ``split``, 'test' from it on."""
    return grid.withColumn(
        "role",
        F.when(F.col(time_col) < F.lit(split).cast("date"), F.lit("train")).otherwise(F.lit("test")),
    )


def _explode_roles(df: DataFrame, parts: list[tuple[int, str, Column]], horizon: callable) -> DataFrame:
    # The number of folds is known here, so Spark compiles the whole array.
    entries = []
    for fold, role, keep in parts:
        ahead = horizon(F.lit(fold)) if role == "test" else F.lit(False)
        entries.append(F.struct(F.lit(fold).alias("fold"), F.lit(role).alias("role"), ahead.alias("is_horizon"), keep.alias("keep")))
    return df.select("*", F.inline(F.array(*entries))).where("keep").drop("keep")


def _parts(n_folds: int, train: callable, test: callable) -> list[tuple[int, str, Column]]:
    """Fold, role and the condition of the rows of every fold part."""
    return [(k, role, rows(F.lit(k))) for k in range(1, n_folds + 1) for role, rows in (("train", train), ("test", test))]


def calendar_parts(end: str, n_folds: int = 5, days: int = 30, time_col: str = "ds") -> list[tuple[int, str, Column]]:
    """Fold, role and the condition of the grid rows of every part that ``calendar_folds`` cuts."""
    ds = F.col(time_col)

    def cut(k: Column) -> Column:
        return F.date_sub(F.lit(end).cast("date"), k * days)

    return _parts(n_folds, train=lambda k: ds < cut(k), test=lambda k: (ds >= cut(k)) & (ds < cut(k - 1)))


def calendar_folds(
    grid: DataFrame, end: str, n_folds: int = 5, days: int = 30, time_col: str = "ds"
) -> DataFrame:
    """Rolling calendar folds on a business grid.

    With ``c_0 = end`` (exclusive) and ``c_k = end - days*k``, fold ``k`` (1 is newest) trains
    on ``ds < c_k`` and tests on ``c_k <= ds < c_(k-1)``. Rows at or after ``end`` are in no
    fold. Expects the grid's ``pos``, ``first_pos`` and ``last_pos`` columns.
    """
    out = _explode_roles(grid, calendar_parts(end, n_folds, days, time_col), horizon=lambda k: F.lit(True))
    cut = F.date_sub(F.lit(end).cast("date"), F.col("fold") * days)
    origin = F.least(F.col("last_pos"), business_day_index(cut) - 1)
    return out.withColumn("origin_pos", origin).withColumn(
        "n_train", F.greatest(F.col("origin_pos") - F.col("first_pos") + 1, F.lit(0))
    )


def step_parts(n_folds: int = 5, horizon: int = 30) -> list[tuple[int, str, Column]]:
    """Fold, role and the condition of the panel rows of every part that ``step_folds`` cuts."""
    r = F.col("position_from_end")
    return _parts(n_folds, train=lambda k: r > k * horizon, test=lambda k: r > (k - 1) * horizon)


def step_folds(panel: DataFrame, n_folds: int = 5, horizon: int = 30) -> DataFrame:
    """Step folds: with ``r = 1`` on an item's newest row, fold ``k`` trains on ``r > k*h`` and
    tests on ``r > (k-1)*h`` (history plus horizon); ``is_horizon`` marks ``r <= k*h``.

    Expects the daily panel's ``pos``, ``position_from_end`` and ``series_rows`` columns.
    """
    r = F.col("position_from_end")
    out = _explode_roles(panel, step_parts(n_folds, horizon), horizon=lambda k: r <= k * horizon)
    shift = F.col("fold") * horizon
    return out.withColumn("origin_pos", F.col("pos") + r - 1 - shift).withColumn(
        "n_train", F.greatest(F.col("series_rows") - shift, F.lit(0))
    )


def step_origins(n_folds: int, horizon: int, from_fold: int = 1) -> Column:
    """The grid position of the newest training row of each step fold, from ``from_fold`` on."""
    newest = F.col("pos") + F.col("position_from_end") - 1
    return F.array(*[newest - k * horizon for k in range(from_fold, n_folds + 1)])


def calendar_origins(end: str, n_folds: int, days: int, held: int) -> Column:
    """The same for calendar folds, followed by the origins of their validation splits, which
    leave out the newest ``held`` training rows. -1 stands for a split without training rows."""
    cuts = [business_day_index(F.date_sub(F.lit(end).cast("date"), k * days)) - 1 for k in range(1, n_folds + 1)]
    newest = [F.least(F.col("last_pos"), cut) for cut in cuts]
    return F.array(*[F.when(o >= F.col("first_pos"), o).otherwise(-1) for o in (*newest, *[o - held for o in newest])])


def holdout_tail(train: DataFrame, horizon: int, split_as: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Validation split inside each fold's training rows: the last ``horizon`` rows per item
    become actuals, the rest the fitting rows. Items with at most ``horizon`` training rows
    take no part. Returns ``(fit_rows, validation_actuals)``.

    With ``split_as``, ``train`` holds all fold rows, and both results hold this split ('val') beside the
    fold's own ('test'), told apart by that column, so that one pass over the rows serves both. Training
    rows to fit on keep the role 'train', and actuals are the horizon rows of the second result."""
    if split_as is not None:
        trains, inner = F.col("role") == "train", F.col("origin_pos") - horizon
        held_out = trains & (F.col("n_train") > horizon)
        whole = F.struct(F.lit("test").alias(split_as), "origin_pos", "n_train")
        shorter = F.struct(F.lit("val").alias(split_as), inner.alias("origin_pos"), (F.col("n_train") - horizon).alias("n_train"))
        splits = F.array(whole, F.when(held_out & (F.col("pos") <= inner), shorter))
        rest = [c for c in train.columns if c not in ("origin_pos", "n_train")]
        fit = train.select(*rest, F.inline(splits)).where(F.col(split_as).isNotNull())
        actual = train.withColumns({
            split_as: F.when(trains, F.lit("val")).otherwise(F.lit("test")),
            "is_horizon": F.when(trains, held_out & (F.col("pos") > inner)).otherwise(F.col("is_horizon")),
            "role": F.lit("test"),
        })
        return fit, actual
    eligible = train.where(F.col("n_train") > horizon)
    inner_origin = F.col("origin_pos") - horizon
    fit = eligible.where(F.col("pos") <= inner_origin).withColumn("origin_pos", inner_origin).withColumn(
        "n_train", F.col("n_train") - horizon
    )
    actual = eligible.where(F.col("pos") > inner_origin)
    return fit, actual


def series_extent(folds: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """First date, last date, rows and horizon rows per fold, role and item."""
    return folds.groupBy("fold", "role", "item_id").agg(
        F.min(time_col).alias("first_date"),
        F.max(time_col).alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_horizon"), F.lit(1))).alias("horizon_rows"),
    )


def tail_per_item(panel: DataFrame, n: int = 30, time_col: str = "timestamp") -> DataFrame:
    """Last ``n`` rows of every item, with ``position`` 1 on the newest."""
    if "position_from_end" in panel.columns:
        pos = F.col("position_from_end")
    else:
        pos = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col(time_col).desc()))
    return panel.withColumn("position", pos.cast("int")).where(F.col("position") <= n)
