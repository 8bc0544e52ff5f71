"""Error measures against plain sums, and the leaderboard by each of them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from builders import bar, raw_bars

from forecastle.operators import evaluate, folds, series
from forecastle.operators import models as baselines
from forecastle.operators.models import NORMAL_QUANTILES
from forecastle.plans import forecasts, models

SCHEMA = "fold int, model string, item_id string, target double, mean double, spread double, scale double"


def test_scores_match_plain_sums(spark):
    rng = np.random.default_rng(3)
    rows = [(1, "M", item, float(rng.normal(5, 3)), float(rng.normal(5, 3)), 2.0, scale) for item, scale in (("A", 2.0), ("B", 0.5)) for _ in range(9)]
    rows += [(1, "M", "flat", 4.0, 5.0, 0.0, 0.0), (1, "M", "A", None, 5.0, 1.0, 2.0), (1, "M", "A", 5.0, None, None, 2.0), (2, "M", "A", None, 1.0, 1.0, 1.0)]
    joined = spark.createDataFrame(rows, SCHEMA)

    scaled = [np.mean([abs(y - m) / s for _, _, i, y, m, _, s in rows[:18] if i == item]) for item in "AB"]
    found = {r.fold: r.score for r in evaluate.score(joined, "MASE").collect()}
    assert found == {1: pytest.approx(-np.mean(scaled)), 2: None}

    whole = rows[:19]
    losses = []
    for q, z in zip(np.arange(1, 10) / 10, NORMAL_QUANTILES.values()):
        missed = [y - (m + z * s) for _, _, _, y, m, s, _ in whole]
        losses.append(2 * sum(max(q * e, (q - 1) * e) for e in missed) / sum(abs(r[3]) for r in whole))
    found = {r.fold: r.score for r in evaluate.score(joined, "mean_wQuantileLoss").collect()}
    assert found == {1: pytest.approx(-np.mean(losses)), 2: None}
    with pytest.raises(ValueError, match="unknown metric"):
        evaluate.score(joined, "RMSE")


def test_leaderboard_lists_every_metric(spark, sf0001):
    found = models.metric_leaderboard(spark, sf0001).toPandas()
    assert set(found.metric) == set(evaluate.METRICS) and not found.duplicated(["metric", "fold", "model"]).any()
    assert (found[["score_val", "score_test"]].stack() <= 0).all() and {"Naive", "WeightedEnsemble"} <= set(found.model)
    naive = forecasts.naive_leaderboard(spark, sf0001).toPandas()
    both = naive.merge(found[found.metric == "MAPE"], on=["fold", "model"], suffixes=("", "_found"))
    assert len(both) == len(naive)
    for column in ("score_val", "score_test"):
        assert both[column].to_numpy() == pytest.approx(both[f"{column}_found"].to_numpy(), nan_ok=True)


def test_leaderboard_scores_both_splits_from_one_join(spark):
    start = dt.date(2024, 1, 1)

    def series_of(item, days, close):
        return [bar(item, (start + dt.timedelta(days=i)).isoformat(), close(i)) for i in range(days)]

    # Long, short, empty and zero series: some have no validation split and some no training rows at all.
    rows = series_of("A", 200, lambda i: 10.0 + i % 9) + series_of("B", 55, lambda i: 5.0 + i % 4) + series_of("C", 20, lambda i: 3.0)
    rows += series_of("D", 100, lambda i: None) + series_of("E", 100, lambda i: 0.0 if i % 3 else 2.0)
    fold_rows = folds.step_folds(series.daily_panel(series.daily_bars(raw_bars(spark, rows))))
    made = forecasts.baseline_leaderboard(fold_rows)
    assert made._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1

    train = forecasts.training_rows(fold_rows)
    fit, held = folds.holdout_tail(train, 30)
    want = {}
    for split, rows_to_fit, actual in (("val", fit, held), ("test", train, forecasts.horizon_rows(fold_rows))):
        for name, forecast in (("Naive", baselines.forecast_naive), ("SeasonalNaive", baselines.forecast_seasonal_naive)):
            pairs = evaluate.join_actuals(actual.select("fold", "item_id", "timestamp", "target"), forecast(rows_to_fit, 30))
            want |= {(r.fold, name, split): r.score for r in evaluate.score_mape(pairs).collect()}
    got = {(r.fold, r.model, split): r[f"score_{split}"] for r in made.collect() for split in ("val", "test")}
    assert {k[:2] for k in got} == {k[:2] for k in want}
    for key, score in got.items():
        assert score == (None if want.get(key) is None else pytest.approx(want[key])), key
