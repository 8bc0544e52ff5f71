"""Model training, selection and forecasting jobs on the daily recipe (unscaled prices)."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecastle.functions import business_day_index
from forecastle.operators import candidates, clean, ensemble, evaluate, fits, folds, models, registry, searched
from forecastle.operators import global_model, selection, series, states
from forecastle.operators.items import resolve_items
from forecastle.operators.joins import bounded_broadcast
from forecastle.plans.panels import CALENDAR_END, HORIZON, N_FOLDS, daily_panel_of
from forecastle.plans.recipes import BUSINESS_START
from forecastle.session import new_work_dir
from forecastle.sources import tables
from forecastle.sources.files import CSV_WRITE_OPTIONS, scan_staged, union_tagged

PRESET = "fast_training"
THRESHOLD = -100.0
FOCUS_GROUP = "po-rbdx-family-forecast"
FOCUS_REQUEST = "PO-RBDX-M2"
RUN_AT = "2026-12-31 00:00:00"
APPROVED_AT = "2026-12-31 01:00:00"
RELEASE_GROUP = "kpoc3-forecast"
# A 30-day test window of the business calendar has at most 22 weekdays.
BUSINESS_HORIZON = 22
SEASON = 7
BUSINESS_SEASON = 5
BUSINESS_PRESET = "medium_quality"
FOLD_DAYS = 30


def _persisted_panel(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Daily panel written once and read back; every candidate reads this copy."""
    daily_panel_of(spark, root).write.mode("overwrite").parquet(f"{out_dir}/panel")
    return spark.read.parquet(f"{out_dir}/panel")


def _scored_rows(panel: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """The rows of the panel that test or validate one of the step folds: the newest of each item."""
    return panel.where(F.col("position_from_end") <= (n_folds + 1) * HORIZON)


def _actuals(fold_rows: DataFrame) -> DataFrame:
    return fold_rows.where((F.col("role") == "test") & F.col("is_horizon")).select(
        "fold", "item_id", "timestamp", "target"
    )


def _val_actuals(fold_rows: DataFrame) -> DataFrame:
    _, held = folds.holdout_tail(fold_rows.where(F.col("role") == "train"), HORIZON)
    return held.select("fold", "item_id", "timestamp", "target")


def forecast_ets_search(spark: SparkSession, root: str) -> DataFrame:
    """Per fold, additive exponential smoothing with searched weights, 30 days ahead."""
    return searched.forecast_ets_search(daily_panel_of(spark, root), N_FOLDS, HORIZON).select(
        "fold", "item_id", "step", "timestamp", "mean", "sigma", "alpha", "beta", "gamma"
    )


def forecast_arima(spark: SparkSession, root: str) -> DataFrame:
    """Per fold, ARIMA(1,1,1) by least squares, 30 days ahead."""
    weights = [F.col("params")[name].alias(name) for name in ("phi", "theta")]
    return searched.forecast_arima(daily_panel_of(spark, root), N_FOLDS, HORIZON).select(
        "fold", "item_id", "step", "timestamp", "mean", "sigma", *weights
    )


def forecast_arima_search(spark: SparkSession, root: str) -> DataFrame:
    """Per fold and series, the ARIMA model of the order that suits it best, 30 days ahead.

    ``p``, ``d`` and ``q`` are the order chosen, NULL where no model could be fitted.
    """

    def lags(name: str) -> Column:
        return F.size(F.filter(F.map_keys("params"), lambda key: key.startswith(name)))

    fitted = F.size("params") > 0
    order = {"p": lags("phi"), "d": F.col("params")["d"].cast("int"), "q": lags("theta")}
    return searched.forecast_arima(daily_panel_of(spark, root), N_FOLDS, HORIZON, order=None).select(
        "fold", "item_id", "step", "timestamp", "mean", "sigma", *[F.when(fitted, c).alias(name) for name, c in order.items()]
    )


def forecast_global_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Per fold, one direct regressor across all series, 30 days ahead."""
    return global_model.forecast_global(daily_panel_of(spark, root), N_FOLDS, HORIZON).drop("params")


def _ensemble(panel: DataFrame, names, out_dir: str, from_fold: int = 1, n_folds: int = N_FOLDS) -> DataFrame:
    scored = _scored_rows(panel, n_folds)
    fold_rows = candidates.history_rows(scored) if from_fold == 0 else folds.step_folds(scored, n_folds, HORIZON)
    val, test = candidates.validation_and_test(panel, names, f"{out_dir}/forecasts", HORIZON, n_folds, from_fold)
    weights = ensemble.greedy_weights(val, _val_actuals(fold_rows), names, scratch=f"{out_dir}/validation_pairs")
    return ensemble.blend(test, weights)


def weighted_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Per fold, a greedy blend of the candidates chosen on validation error."""
    out_dir = new_work_dir(spark, "weighted_ensemble")
    panel = _persisted_panel(spark, root, out_dir)
    blended = _ensemble(panel, candidates.PRESETS[PRESET], out_dir)
    return blended.select("fold", "item_id", "step", "timestamp", "mean", "weights")


def fit_candidate_models(spark: SparkSession, root: str, preset: str = PRESET) -> DataFrame:
    """Fit the preset's candidates on all items of every fold and store what they estimated."""
    out_dir = new_work_dir(spark, "fit_candidate_models")
    panel = _persisted_panel(spark, root, out_dir)
    fitted = fits.fitted_parameters(candidates.candidate_forecasts(panel, candidates.PRESETS[preset], HORIZON))
    fitted.write.partitionBy("fold", "model").parquet(f"{out_dir}/fits")
    return spark.read.parquet(f"{out_dir}/fits").select("fold", "model", "item_id", "origin_date", "sigma", "params")


def leaderboard(
    val: DataFrame, test: DataFrame, val_actuals: DataFrame, actuals: DataFrame, metric: str = "MAPE"
) -> DataFrame:
    """Per fold and model: score_val on validation rows and score_test on the horizon."""
    def scores(fc: DataFrame, act: DataFrame, name: str) -> DataFrame:
        pairs = act.join(fc.drop("step"), ["fold", "item_id", "timestamp"])
        return evaluate.score(pairs, metric).withColumnRenamed("score", name)

    return scores(val, val_actuals, "score_val").join(
        scores(test, actuals, "score_test"), ["fold", "model"], "full_outer"
    )


@dataclass
class Backtest:
    """A backtest's tables. ``forecasts`` and ``fits`` hold the candidates and their blend,
    ``newest_train`` the newest fold's training rows (``item_id, timestamp, target``)."""

    leaderboard: DataFrame
    forecasts: DataFrame
    fits: DataFrame
    actuals: DataFrame
    newest_train: DataFrame
    calendar: str


def backtest(panel: DataFrame, names, out_dir: str) -> Backtest:
    """Forecast every fold with every candidate and the blend; write forecasts and the leaderboard."""
    fold_rows = folds.step_folds(_scored_rows(panel), N_FOLDS, HORIZON)
    val, test = candidates.validation_and_test(panel, names, f"{out_dir}/forecasts", HORIZON)
    newest_train = panel.where(F.col("position_from_end") > HORIZON).select("item_id", "timestamp", "target")
    return _scored(val, test, _val_actuals(fold_rows), _actuals(fold_rows), names, out_dir, newest_train, "daily")


def _scored(
    val: DataFrame, test: DataFrame, val_act: DataFrame, act: DataFrame, names, out_dir: str, newest_train: DataFrame, calendar: str
) -> Backtest:
    """Blend the candidates, score all of them and write the leaderboard."""
    spark = val.sparkSession
    weights = ensemble.greedy_weights(val, val_act, names, scratch=f"{out_dir}/validation_pairs")
    blend_val = ensemble.blend(val, weights).withColumn("model", F.lit(candidates.ENSEMBLE))
    blend_test = ensemble.blend(test, weights).withColumn("model", F.lit(candidates.ENSEMBLE))
    cols = ["fold", "item_id", "step", "timestamp", "model", "mean"]
    forecasts = test.select(*cols).unionByName(blend_test.select(*cols))
    board = leaderboard(val.select(*cols).unionByName(blend_val.select(*cols)), forecasts, val_act, act)
    board.write.parquet(f"{out_dir}/leaderboard")
    fitted = fits.fitted_parameters(test)
    return Backtest(
        spark.read.parquet(f"{out_dir}/leaderboard"),
        forecasts,
        fitted.unionByName(fits.blended_fits(fitted, weights, candidates.ENSEMBLE)),
        act,
        newest_train,
        calendar,
    )


def beside_actuals(actuals: DataFrame, forecasts: DataFrame, board: DataFrame) -> DataFrame:
    """Every actual row with the name and the forecast of its fold's top model."""
    top = selection.rank_leaderboard(board, group=("fold",)).where(F.col("rank") == 1).select("fold", "model")
    return evaluate.join_actuals(actuals.join(F.broadcast(top), "fold", "left"), forecasts, keys=("fold", "model", "item_id"))


def champion_backtest(spark: SparkSession, root: str, request: str | None = None, preset: str = PRESET) -> DataFrame:
    """The top model's forecast of each fold beside the actual prices of its horizon.

    ``request`` names one item or a family to return; the models are chosen over all items
    either way."""
    out_dir = new_work_dir(spark, "champion_backtest")
    run = backtest(_persisted_panel(spark, root, out_dir), candidates.PRESETS[preset], out_dir)
    actuals, forecasts = run.actuals, run.forecasts
    if request is not None:
        items = requested_items(spark, root, request)
        actuals, forecasts = (df.join(items, "item_id", "left_semi") for df in (actuals, forecasts))
    return beside_actuals(actuals, forecasts, run.leaderboard).select(
        "fold", "item_id", "timestamp", "target", "model", "mean"
    )


def business_history(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The business-day recipe's unscaled grid before the last fold's end, written once.

    ``close`` is the filled close. ``target`` is what models see: gaps that interpolation leaves
    repeat the last known close, which looks back only. ``start`` is the first known position."""
    allowed = clean.allowed_symbols(tables.symbols(spark, root))
    bars = series.business_bars(tables.price_bars(spark, root), allowed, BUSINESS_START)
    grid = series.business_grid(bars, reach=20, clip_negative=True, fill_from="close")
    item = Window.partitionBy("item_id")
    known = F.last("close", ignorenulls=True).over(item.orderBy("pos"))
    first_known = F.min(F.when(F.col("close").isNotNull(), F.col("pos"))).over(item)
    grid = grid.select("item_id", "ds", "pos", "first_pos", "last_pos", "close", known.alias("target"), first_known.alias("start"))
    grid.where(F.col("ds") < F.lit(CALENDAR_END).cast("date")).write.parquet(f"{out_dir}/grid")
    return spark.read.parquet(f"{out_dir}/grid")


def business_run(grid: DataFrame, names, out_dir: str) -> Backtest:
    """Train every candidate on every calendar fold of ``business_history`` and score them."""
    known = grid.where(F.col("pos") >= F.col("start")).withColumn("first_pos", F.col("start"))
    val, test = candidates.calendar_validation_and_test(
        known.drop("close", "start"), names, f"{out_dir}/forecasts", CALENDAR_END, BUSINESS_HORIZON, N_FOLDS, FOLD_DAYS, BUSINESS_SEASON
    )
    # No fold validates or tests on older rows than the oldest one does.
    oldest = F.date_sub(F.lit(CALENDAR_END).cast("date"), N_FOLDS * FOLD_DAYS)
    validating = known.where(F.col("pos") >= F.least(F.col("last_pos") + 1, business_day_index(oldest)) - BUSINESS_HORIZON)
    train = folds.calendar_folds(validating, CALENDAR_END, N_FOLDS, FOLD_DAYS).where(F.col("role") == "train")
    _, held = folds.holdout_tail(train, BUSINESS_HORIZON)
    tested = folds.calendar_folds(grid.where(F.col("ds") >= oldest), CALENDAR_END, N_FOLDS, FOLD_DAYS).where(F.col("role") == "test")
    held, actuals = (
        rows.select("fold", "item_id", F.col("ds").alias("timestamp"), F.col("close").alias("target")) for rows in (held, tested)
    )
    newest = folds.calendar_folds(known, CALENDAR_END, 1, FOLD_DAYS).where(F.col("role") == "train")
    newest_train = newest.select("item_id", F.col("ds").alias("timestamp"), "target")
    return _scored(val, test, held, actuals, names, out_dir, newest_train, "business")


def business_backtest(spark: SparkSession, root: str, preset: str = BUSINESS_PRESET) -> DataFrame:
    """The top candidate's forecast of each calendar fold beside the actual closes of its test
    window, on the business-day recipe's unscaled rows."""
    out_dir = new_work_dir(spark, "business_backtest")
    run = business_run(business_history(spark, root, out_dir), candidates.PRESETS[preset], out_dir)
    return beside_actuals(run.actuals, run.forecasts, run.leaderboard).select(
        "fold", "item_id", F.col("timestamp").alias("ds"), F.col("target").alias("y"), "model", "mean"
    )


def business_release(spark: SparkSession, root: str, group: str = RELEASE_GROUP, preset: str = BUSINESS_PRESET) -> DataFrame:
    """Release the business-day recipe: backtest all candidates, register and approve the
    champion, and forecast every series from its stored state, with its own quantile bands.

    The forecast reaches as many weekdays ahead as the newest test window has. No rows come
    back if the champion is rejected; its registry entry is written all the same."""
    out_dir = new_work_dir(spark, "business_release")
    grid = business_history(spark, root, out_dir)
    run = business_run(grid, candidates.PRESETS[preset], out_dir)
    register_backtest(run, f"{out_dir}/grid", out_dir, f"{out_dir}/model_registry", group, 1)
    end = np.datetime64(CALENDAR_END)
    weekdays = int(np.busday_count(end - FOLD_DAYS, end))
    columns = ["item_id", "step", "ds", "model", "mean", *models.NORMAL_QUANTILES]
    if not registry.approve(spark, f"{out_dir}/model_registry", group, 1, APPROVED_AT):
        kinds = {"item_id": "string", "step": "int", "ds": "date", "model": "string"}
        return spark.createDataFrame([], ", ".join(f"{c} {kinds.get(c, 'double')}" for c in columns))
    history = grid.select("item_id", F.col("ds").alias("timestamp"), "target")
    forecast = registered_forecast(spark, f"{out_dir}/model_registry", group, weekdays, history, calendar="business")
    forecast.withColumnRenamed("timestamp", "ds").select(*columns).write.parquet(f"{out_dir}/published")
    return spark.read.parquet(f"{out_dir}/published")


def candidate_leaderboard(spark: SparkSession, root: str, presets=tuple(candidates.PRESETS)) -> DataFrame:
    """Per preset and fold: validation and test score of each of the preset's candidates and
    of its blend, ranked best first, without choosing or registering anything. Every
    candidate is forecast once for all presets; only the blends differ between presets."""
    out_dir = new_work_dir(spark, "candidate_leaderboard")
    panel = _persisted_panel(spark, root, out_dir)
    names = list(dict.fromkeys(n for p in presets for n in candidates.PRESETS[p]))
    fold_rows = folds.step_folds(_scored_rows(panel), N_FOLDS, HORIZON)
    val, test = candidates.validation_and_test(panel, names, f"{out_dir}/forecasts", HORIZON)
    val_act, act = _val_actuals(fold_rows), _actuals(fold_rows)
    cols = ["fold", "item_id", "step", "timestamp", "model", "mean"]
    member_rows = leaderboard(val, test, val_act, act)
    member_rows.write.mode("overwrite").parquet(f"{out_dir}/member_scores")
    member_rows = spark.read.parquet(f"{out_dir}/member_scores")

    boards, blends = {}, {}
    for preset in presets:
        members = tuple(sorted(candidates.PRESETS[preset]))
        if members not in blends:
            # Presets with the same members share one blend.
            tag = f"blend_{len(blends)}"
            chosen = F.col("model").isin(list(members))
            weights = ensemble.greedy_weights(
                val.where(chosen), val_act, members, scratch=f"{out_dir}/{tag}_validation_pairs"
            )
            blend_val = ensemble.blend(val.where(chosen), weights).withColumn("model", F.lit(candidates.ENSEMBLE))
            blend_test = ensemble.blend(test.where(chosen), weights).withColumn("model", F.lit(candidates.ENSEMBLE))
            leaderboard(blend_val.select(*cols), blend_test.select(*cols), val_act, act).write.mode(
                "overwrite"
            ).parquet(f"{out_dir}/{tag}_scores")
            blends[members] = spark.read.parquet(f"{out_dir}/{tag}_scores")
        boards[preset] = member_rows.where(F.col("model").isin(list(members))).unionByName(blends[members])
    board = union_tagged(boards, "preset")
    ranked = selection.rank_leaderboard(board.withColumn("fold", F.col("fold").cast("int")), group=("preset", "fold"))
    return ranked.select("preset", "fold", "model", "score_val", "score_test", "rank")


def training_spreads(panel: DataFrame, n_folds: int) -> DataFrame:
    """What each item's training rows say about the size of its changes, per step fold: ``scale``
    (mean absolute change over a week), and the root mean square change over a week and a day."""
    weekly = F.col("target") - F.lag("target", SEASON).over(Window.partitionBy("item_id").orderBy("pos"))
    train = folds.step_folds(panel.withColumn("_weekly", weekly), n_folds, HORIZON).where(F.col("role") == "train")
    return train.groupBy("fold", "item_id").agg(
        F.avg(F.abs("_weekly")).alias("scale"),
        F.sqrt(F.avg(F.col("_weekly") * F.col("_weekly"))).alias("_week"),
        F.sqrt(F.avg(F.col("step_diff") * F.col("step_diff"))).alias("_day"),
    )


def with_spread(forecasts: DataFrame, spreads: DataFrame) -> DataFrame:
    """``forecasts`` with the standard deviation of each step, ``spread``, and the item's ``scale``.

    The seasonal naive model errs by changes over a week, and more with each further week. Models
    without a residual spread of their own use the changes over a day."""
    step = F.col("step").cast("double")
    seasonal = F.when(F.col("model") == "SeasonalNaive", F.col("_week") * F.sqrt(F.floor((step - 1) / SEASON) + 1))
    spread = F.coalesce(seasonal, F.coalesce("sigma", "_day") * F.sqrt(step))
    return forecasts.join(spreads, ["fold", "item_id"], "left").select(
        "fold", "item_id", "step", "timestamp", "model", "mean", spread.alias("spread"), "scale"
    )


def metric_leaderboard(spark: SparkSession, root: str, metrics=evaluate.METRICS, preset: str = BUSINESS_PRESET) -> DataFrame:
    """Score and blend the candidates by each metric, and name the champion that each would release.

    The candidates are forecast once for all metrics. Champions are written beside the leaderboard."""
    out_dir = new_work_dir(spark, "metric_leaderboard")
    panel, names = _persisted_panel(spark, root, out_dir), candidates.PRESETS[preset]
    fold_rows = folds.step_folds(_scored_rows(panel), N_FOLDS, HORIZON)
    val, test = candidates.validation_and_test(panel, names, f"{out_dir}/forecasts", HORIZON)
    val_act, act = _val_actuals(fold_rows), _actuals(fold_rows)
    # The rows that a fold's validation forecasts were fitted on are the next older fold's training rows.
    training_spreads(panel, N_FOLDS + 1).write.parquet(f"{out_dir}/spreads")
    spreads = spark.read.parquet(f"{out_dir}/spreads")
    with_spread(test, spreads).write.parquet(f"{out_dir}/test")
    with_spread(val, spreads.withColumn("fold", F.col("fold") - 1)).write.parquet(f"{out_dir}/validation")
    val, test = (spark.read.parquet(f"{out_dir}/{split}") for split in ("validation", "test"))

    boards = {}
    for metric in metrics:
        weights = ensemble.greedy_weights(val, val_act, names, scratch=f"{out_dir}/{metric}_pairs", metric=metric)
        both = (
            df.unionByName(ensemble.blend(df, weights).withColumn("model", F.lit(candidates.ENSEMBLE)).select(df.columns))
            for df in (val, test)
        )
        leaderboard(*both, val_act, act, metric).write.parquet(f"{out_dir}/{metric}_scores")
        boards[metric] = spark.read.parquet(f"{out_dir}/{metric}_scores")
    board = union_tagged(boards, "metric").select("metric", F.col("fold").cast("int").alias("fold"), "model", "score_val", "score_test")
    runs = board.withColumnsRenamed({"metric": "train_run_id"}).withColumn("model_group", F.lit(RELEASE_GROUP))
    decisions, _ = selection.validate_runs(runs, THRESHOLD)
    decisions.withColumnRenamed("train_run_id", "metric").write.parquet(f"{out_dir}/champions")
    return board


def register_backtest(
    run: Backtest, panel_path: str, out_dir: str, registry_path: str, group: str, version: int,
    threshold: float = THRESHOLD, algorithm: str = "forecastle",
) -> DataFrame:
    """Choose and gate the run's champion, store all fits and its end state, and append one registry row.

    The fits are written where the row's ``model_uri`` points, and its ``train_data`` tag names
    the history. A rejected run gets a row too. Returns the ranked leaderboard."""
    spark = run.leaderboard.sparkSession
    runs = run.leaderboard.select(
        F.lit(version).cast("long").alias("train_run_id"), F.lit(group).alias("model_group"),
        F.col("fold").cast("int").alias("fold"), "model", "score_val", "score_test",
    )
    decisions, report = selection.validate_runs(runs, threshold)
    decisions.write.parquet(f"{out_dir}/decision")
    report.write.parquet(f"{out_dir}/model_report")
    beside_actuals(run.actuals, run.forecasts, run.leaderboard).write.parquet(f"{out_dir}/kept_backtest")
    entries = registry.registry_entries(
        spark.read.parquet(f"{out_dir}/decision"), RUN_AT, algorithm, out_dir,
        train_data=panel_path, test_data=f"{out_dir}/kept_backtest",
    )
    model_uri = registry.artifact_uri(out_dir, group, version)
    run.fits.write.partitionBy("fold", "model").parquet(model_uri)
    (decision,) = spark.read.parquet(f"{out_dir}/decision").collect()
    champion = spark.read.parquet(model_uri).where((F.col("fold") == 1) & (F.col("model") == decision.champion))
    ends = states.end_states(champion, run.newest_train, run.calendar)
    ends.withColumn("model", F.lit(decision.champion)).write.parquet(registry.states_uri(model_uri))
    entries.write.mode("append").parquet(registry_path)
    return selection.rank_leaderboard(runs)


def backtest_and_select(
    spark: SparkSession,
    root: str,
    preset: str = PRESET,
    threshold: float = THRESHOLD,
    model_group: str = "daily-panel-forecast",
    registry_path: str | None = None,
) -> DataFrame:
    """Train candidates on every fold, keep backtest forecasts and leaderboards, choose, gate
    and register a champion. The registry row goes to ``registry_path``, by default a registry
    of this run alone. Returns the ranked leaderboard."""
    out_dir = new_work_dir(spark, "backtest_and_select")
    run = backtest(_persisted_panel(spark, root, out_dir), candidates.PRESETS[preset], out_dir)
    version = int(out_dir.rstrip("/")[-12:], 16)  # from the run folder's unique suffix
    ranked = register_backtest(
        run, f"{out_dir}/panel", out_dir, registry_path or f"{out_dir}/model_registry", model_group, version, threshold,
        f"forecastle-{preset}",
    )
    return ranked.select("fold", "model", "score_val", "score_test", "rank")


def registered_forecast(
    spark: SparkSession, registry_path: str, group: str, horizon: int = HORIZON, history: DataFrame | None = None,
    items: DataFrame | None = None, calendar: str = "daily",
) -> DataFrame:
    """Forecast with the state stored by the group's latest approved entry. Nothing is fitted.

    ``history`` (``item_id, timestamp, target``) may hold newer prices than the training did, and
    of it only rows after the stored state are used; by default it is the history that the entry
    names. ``items`` limits the forecast to its ``item_id``. Returns ``item_id, issued_on, step,
    timestamp, mean``, bands, ``version`` and ``model``. Raises when nothing is approved."""
    approved = registry.approved_versions(spark.read.parquet(registry_path)).where(F.col("model_group") == group).first()
    if approved is None:
        raise ValueError(f"model group {group!r} has no approved version")
    stored = spark.read.parquet(registry.states_uri(approved.model_uri))
    history = spark.read.parquet(approved.tags["train_data"]) if history is None else history
    if items is not None:
        stored, history = (df.join(items, "item_id", "left_semi") for df in (stored, history))
    forecast = states.forecast_from_states(stored, states.rows_since(history, stored), horizon, calendar)
    return forecast.withColumns(
        {"version": F.lit(approved.version).cast("long"), "model": F.lit(approved.tags["champion_model"])}
    )


def forecast_from_registry(
    spark: SparkSession, registry_path: str, group: str, horizon: int = HORIZON, history: DataFrame | None = None,
    items: DataFrame | None = None,
) -> DataFrame:
    """``registered_forecast`` on the daily grid, without bands."""
    forecast = registered_forecast(spark, registry_path, group, horizon, history, items)
    return forecast.select("item_id", "step", "timestamp", "version", "model", "mean")


def reforecast_daily(spark: SparkSession, root: str, request: str | None = None, preset: str = BUSINESS_PRESET) -> DataFrame:
    """Forecast every series again on each of its newest 30 days, as if the days came in one by
    one after a release, and publish the newest forecast.

    The champion's fit ends 30 rows before the newest one and is stored once. Each forecast goes
    on from it with the prices up to its day. ``request`` names one item or a family to return."""
    out_dir = new_work_dir(spark, "reforecast_daily")
    panel = _persisted_panel(spark, root, out_dir)
    register_backtest(
        backtest(panel, candidates.PRESETS[preset], out_dir), f"{out_dir}/panel", out_dir, f"{out_dir}/model_registry", RELEASE_GROUP, 1
    )
    entry = spark.read.parquet(f"{out_dir}/model_registry").first()
    stored = spark.read.parquet(registry.states_uri(entry.model_uri))
    if request is not None:
        items = requested_items(spark, root, request)
        stored, panel = (df.join(items, "item_id", "left_semi") for df in (stored, panel))
    days = panel.where(F.col("position_from_end") <= HORIZON)
    states.forecast_from_states(stored, days, HORIZON, every_row=True).withColumn(
        "model", F.lit(entry.tags["champion_model"])
    ).write.parquet(f"{out_dir}/reforecasts")
    forecasts = spark.read.parquet(f"{out_dir}/reforecasts")

    newest = days.where(F.col("position_from_end") == 1).select("item_id", F.col("timestamp").alias("issued_on"))
    published = forecasts.join(newest, ["item_id", "issued_on"], "left_semi").select("item_id", "step", "timestamp", "model", "mean")
    published.write.options(**CSV_WRITE_OPTIONS).csv(f"{out_dir}/published")
    publish_dataset(spark, f"{out_dir}/published", published.schema).write.parquet(f"{out_dir}/manifest")
    return forecasts.join(panel.select("item_id", "timestamp", "target"), ["item_id", "timestamp"], "left").select(
        "item_id", "issued_on", "step", "timestamp", "target", "model", "mean"
    )


def release_and_forecast(spark: SparkSession, root: str, group: str = RELEASE_GROUP, preset: str = PRESET) -> DataFrame:
    """One whole release: backtest, store the fits, register and approve the champion, then
    forecast every series from the stored fit. No rows if the champion is rejected."""
    out_dir = new_work_dir(spark, "release_and_forecast")
    registry_path = f"{out_dir}/model_registry"
    earlier = tables.model_registry(spark, root).select(*registry.COLUMNS)
    earlier.write.parquet(registry_path)
    version = (earlier.where(F.col("model_group") == group).agg(F.max("version")).first()[0] or 0) + 1
    run = backtest(_persisted_panel(spark, root, out_dir), candidates.PRESETS[preset], out_dir)
    register_backtest(run, f"{out_dir}/panel", out_dir, registry_path, group, version)
    if registry.approve(spark, registry_path, group, version, APPROVED_AT):
        return forecast_from_registry(spark, registry_path, group)
    return spark.createDataFrame(
        [], "item_id string, step int, timestamp date, version bigint, model string, mean double"
    )


def forecast_with(panel: DataFrame, model: str, out_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Forecast past every item's newest row with one candidate (or the blend), with
    Gaussian 10% to 90% bands; models without their own residual spread use that of the
    naive forecast."""
    hist = candidates.history_rows(panel)
    names = candidates.PRESETS["medium_quality"]
    if model == candidates.ENSEMBLE:
        fc = _ensemble(panel, candidates.PRESETS[PRESET], out_dir, from_fold=0, n_folds=0).withColumn(
            "sigma", F.lit(None).cast("double")
        ).withColumn("model", F.lit(model))
    else:
        if model not in names:
            raise ValueError(f"no forecaster for champion {model!r}")
        fc = candidates.candidate_forecasts(panel, [model], horizon, n_folds=0, from_fold=0)
    naive_sigma = models.forecast_naive(hist, horizon).select(
        "item_id", "step", F.col("sigma").alias("_naive_sigma")
    )
    fc = fc.join(naive_sigma, ["item_id", "step"], "left").withColumn(
        "sigma", F.coalesce("sigma", "_naive_sigma")
    )
    return models.add_quantile_bands(fc).drop("_naive_sigma")


def requested_items(spark: SparkSession, root: str, request: str) -> DataFrame:
    """The series that a requested item or family stands for."""
    requests = spark.createDataFrame([(request,)], "request string")
    return bounded_broadcast(resolve_items(requests, tables.symbols(spark, root)).select("item_id").distinct())


def approved_forecast(
    spark: SparkSession, root: str, group: str, request: str, out_dir: str
) -> DataFrame:
    """Forecast ``request`` (an item or a family) with the group's latest approved champion;
    publish the rows as CSV under ``out_dir/forecasts``. Raises when nothing is approved.

    Fits the champion anew on the newest history; ``forecast_from_registry`` uses stored fits."""
    approved = registry.latest_approved(tables.model_registry(spark, root)).where(F.col("model_group") == group)
    chosen = approved.select("version", "champion_model").collect()
    if not chosen:
        raise ValueError(f"model group {group!r} has no approved version")
    version, champion = chosen[0]["version"], chosen[0]["champion_model"]
    model = candidates.champion_candidate(champion or "Naive")
    items = requested_items(spark, root, request)
    if model in ("DirectTabular", candidates.ENSEMBLE):
        # These learn from all series.
        fc = forecast_with(daily_panel_of(spark, root), model, out_dir).join(items, "item_id", "left_semi")
    else:
        fc = forecast_with(daily_panel_of(spark, root, items=items), model, out_dir)
    fc = fc.select(
        "item_id", "step", "timestamp", "mean", *models.NORMAL_QUANTILES,
        F.lit(champion).alias("champion"), F.lit(version).cast("long").alias("version"),
    )
    fc.write.options(**CSV_WRITE_OPTIONS).csv(f"{out_dir}/forecasts")
    return scan_staged(spark, f"{out_dir}/forecasts", fc.schema)


def forecast_approved(
    spark: SparkSession, root: str, group: str = FOCUS_GROUP, request: str = FOCUS_REQUEST
) -> DataFrame:
    """Published 30-day forecast of the focus item with its group's approved champion."""
    return approved_forecast(spark, root, group, request, new_work_dir(spark, "forecast_approved"))


def publish_dataset(spark: SparkSession, path: str, schema) -> DataFrame:
    """Manifest of the CSV result files under ``path``: rows loaded, rows dropped (malformed)
    and bytes per file, with the manifest JSON, which names the folder that holds them."""
    bad = "_malformed"
    scan = (
        spark.read.option("header", "true").option("escape", '"').option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", bad)
        .schema(schema.add(bad, "string"))
        .csv(path)
        .select("*", "_metadata.file_path", "_metadata.file_size")
    )
    data = F.struct(*[F.col(f.name) for f in schema.fields if f.name != bad])
    per_file = scan.groupBy("file_path").agg(
        F.count(F.when(F.col(bad).isNull(), data)).alias("rows_loaded"),
        F.count(F.col(bad)).alias("rows_dropped"),
        F.first("file_size").alias("bytes"),
    )
    manifest = {
        "fileLocations": [{"URIPrefixes": [path.rstrip("/") + "/"]}],
        "globalUploadSettings": {"format": "CSV", "delimiter": ","},
    }
    return per_file.withColumn("manifest", F.lit(json.dumps(manifest)))


def publish_forecast_dataset(
    spark: SparkSession, root: str, group: str = FOCUS_GROUP, request: str = FOCUS_REQUEST
) -> DataFrame:
    """Forecast with the approved champion, then list the result files for the dashboard."""
    out_dir = new_work_dir(spark, "publish_forecast_dataset")
    fc = approved_forecast(spark, root, group, request, out_dir)
    return publish_dataset(spark, f"{out_dir}/forecasts", fc.schema)
