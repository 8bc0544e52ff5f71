"""Worked examples of the operators' semantics on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from builders import bar, raw_bars, symbols
from pyspark.sql import functions as F

from forecastle.functions import canonical_symbol, parse_bar_date
from forecastle.operators import clean, evaluate, folds, models, registry, selection, series, weather

D = dt.date


def test_bar_dates_parse_both_layouts_and_reject_the_rest(spark):
    texts = ["20240105", "2024-01-05", "2024-01-05 00:00:00", " 2024-01-05", "2024-02-30", "0000-00-00",
             "", "#N/A", "2024-01-05 10:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "zdate string")
    got = dict(df.select("zdate", parse_bar_date("zdate").alias("d")).collect())
    assert got["20240105"] == got["2024-01-05"] == got["2024-01-05 00:00:00"] == D(2024, 1, 5)
    for bad in [" 2024-01-05", "2024-02-30", "0000-00-00", "", "#N/A", "2024-01-05 10:00:00", None]:
        assert got[bad] is None


def test_canonical_symbols_drop_the_fx_equals_only(spark):
    rics = ["EUR=", "CHF=", "Wc1", "eur=", "EUR= ", "MYR=", "ABC="]
    df = spark.createDataFrame([(r,) for r in rics], "ric string")
    once = df.select("ric", canonical_symbol("ric").alias("s"))
    got = dict(once.collect())
    assert got == {"EUR=": "EUR", "CHF=": "CHF=", "Wc1": "Wc1", "eur=": "eur=", "EUR= ": "EUR= ", "MYR=": "MYR", "ABC=": "ABC="}
    twice = once.select("s", canonical_symbol("s").alias("t")).collect()
    assert all(r.s == r.t for r in twice)


def test_deny_list_keeps_missing_symbols(spark):
    bars = raw_bars(spark, [bar("A", "2024-01-02", 1.0), bar("B", "2024-01-02", 2.0), bar(None, "2024-01-02", 3.0)])
    syms = symbols(spark, [("A", None, False, True), ("B", None, True, False)])
    kept = clean.drop_symbols(bars, clean.denied_symbols(syms)).select("ric").collect()
    assert sorted((r.ric or "") for r in kept) == ["", "B"]


def test_first_delivery_wins(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        bar("A", "2024-01-02", 5.0, landed_at=late, extract_id=1),
        bar("A", "20240102", 7.0, landed_at=early, extract_id=2),
        bar("A", "2024-01-02", 9.0, landed_at=early, extract_id=2),
        bar("A", "2024-01-02", float("nan"), landed_at=early, extract_id=2),
        bar("A", "2024-01-03", None, landed_at=early, extract_id=1),
        bar("A", "2024-01-03", 4.0, landed_at=early, extract_id=1),
    ]
    out = {r.bar_date: r.close_px for r in clean.dedupe_first_bars(raw_bars(spark, rows)).collect()}
    assert out == {D(2024, 1, 2): 9.0, D(2024, 1, 3): 4.0}


def _business(spark, rows, reach=20):
    b = series.business_bars(raw_bars(spark, rows))
    return series.business_grid(b, reach=reach).orderBy("ds").collect()


def test_business_grid_drops_weekends_and_interpolates(spark):
    rows = [bar("A", "2024-01-05", 10.0), bar("A", "2024-01-06", 99.0), bar("A", "2024-01-10", 16.0)]
    grid = _business(spark, rows)
    assert [r.ds for r in grid] == [D(2024, 1, 5), D(2024, 1, 8), D(2024, 1, 9), D(2024, 1, 10)]
    assert [r.close for r in grid] == [10.0, 12.0, 14.0, 16.0]
    assert [r.observed for r in grid] == [True, False, False, True]


def test_interpolation_reach(spark):
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    weekdays = [d for d in days if d.weekday() < 5][:13]
    values = [None, None, None, 10.0, None, None, None, None, None, 22.0, None, None, None]
    rows = [bar("A", d.isoformat(), v) for d, v in zip(weekdays, values)]
    grid = _business(spark, rows, reach=2)
    assert [r.close for r in grid] == [None, 10, 10, 10, 12, 14, None, 18, 20, 22, 22, 22, None]


def test_clip_after_interpolation_and_fill_from_close(spark):
    rows = [bar("A", "2024-01-01", -4.0), bar("A", "2024-01-02", None), bar("A", "2024-01-03", 2.0)]
    assert [r.close for r in _business(spark, rows)] == [0.0, 0.0, 2.0]
    rows = [bar("B", "2024-01-01", 5.0), bar("B", "2024-01-02", 6.0)]
    assert [r.open for r in _business(spark, rows)] == [5.0, 6.0]


def test_daily_fill_forward_then_backward(spark):
    rows = [bar("A", f"2024-01-0{i}", v) for i, v in zip(range(1, 6), [None, 3.0, None, 5.0, None])]
    panel = series.daily_panel(series.daily_bars(raw_bars(spark, rows))).orderBy("timestamp").collect()
    assert [r.target for r in panel] == [3.0, 3.0, 3.0, 5.0, 5.0]
    assert [r.position_from_end for r in panel] == [5, 4, 3, 2, 1]


def test_daily_grid_spans_gaps(spark):
    rows = [bar("A", "2024-01-01", 1.0), bar("A", "2024-01-04", 4.0)]
    panel = series.daily_panel(series.daily_bars(raw_bars(spark, rows))).orderBy("timestamp").collect()
    assert [r.target for r in panel] == [1.0, 1.0, 1.0, 4.0]
    assert [r.observed for r in panel] == [True, False, False, True]


def test_minmax_scale_and_inverse(spark):
    rows = [bar("A", f"2024-01-0{i}", v) for i, v in zip(range(1, 4), [10.0, 15.0, 30.0])]
    rows += [bar("B", f"2024-01-0{i}", 7.0) for i in range(1, 3)]
    panel = series.daily_panel(series.daily_bars(raw_bars(spark, rows)))
    scaled = series.minmax_scale(panel, ["target"], suffix="_s", use_series_extremes=True)
    got = {(r.item_id, r.timestamp.day): r.target_s for r in scaled.collect()}
    assert [got[("A", d)] for d in (1, 2, 3)] == [0.0, 0.25, 1.0]
    assert [got[("B", d)] for d in (1, 2)] == [0.0, 0.0]
    scaler = series.minmax_fit(panel, ["target"])
    back = series.minmax_inverse(scaled.select("item_id", "timestamp", "target", "target_s"), scaler, ["target_s"])
    for r in back.collect():
        assert math.isclose(r.target_s, r.target)


def test_step_fold_sizes(spark):
    start = D(2024, 1, 1)
    rows = [bar("A", (start + dt.timedelta(days=i)).isoformat(), float(i + 1)) for i in range(100)]
    panel = series.daily_panel(series.daily_bars(raw_bars(spark, rows)))
    f = folds.step_folds(panel, 4, 30)
    counts = {(r.fold, r.role): r["count"] for r in f.groupBy("fold", "role").count().collect()}
    assert [(counts.get((k, "train"), 0), counts[(k, "test")]) for k in (1, 2, 3, 4)] == [(70, 100), (40, 70), (10, 40), (0, 10)]
    horizon = f.where(F.col("is_horizon")).groupBy("fold").count().collect()
    assert {r.fold: r["count"] for r in horizon} == {1: 30, 2: 30, 3: 30, 4: 10}


def test_calendar_fold_cutoffs(spark):
    start = D(2023, 12, 1)
    rows = [bar("A", (start + dt.timedelta(days=i)).isoformat(), 1.0) for i in range(130)]
    b = series.business_bars(raw_bars(spark, rows))
    grid = series.business_grid(b).where(F.col("ds") < D(2024, 4, 1))
    f = folds.calendar_folds(grid, "2024-04-01", 3)
    tests = f.where(F.col("role") == "test").groupBy("fold").agg(F.min("ds").alias("first"), F.count("*").alias("n"))
    got = {r.fold: (r.first, r.n) for r in tests.collect()}
    assert got[1][1] == 20 and got[2][1] == 22 and got[3][1] == 22
    assert got[1][0] >= D(2024, 3, 2) and got[2][0] >= D(2024, 2, 1) and got[3][0] >= D(2024, 1, 2)


BASE = 19723  # day number of 2024-01-01


def _train(spark, values, fold=1):
    """Training rows of one item and fold, one per day from 2024-01-01."""
    n = len(values)
    rows = [(fold, "A", D(2024, 1, 1) + dt.timedelta(days=i), float(v), BASE + i, BASE + n - 1, n)
            for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "fold int, item_id string, timestamp date, target double, pos long, origin_pos long, n_train long")


def test_seasonal_naive_repeats_last_season(spark):
    fc = models.forecast_seasonal_naive(_train(spark, [1, 2, 3, 4, 5, 6]), horizon=4, season=3)
    assert [r.mean for r in fc.orderBy("step").collect()] == [4, 5, 6, 4]
    short = models.forecast_seasonal_naive(_train(spark, [1, 2]), horizon=2, season=3)
    assert [r.mean for r in short.orderBy("step").collect()] == [2, 2]


def test_ses_level(spark):
    fc = models.forecast_ses(_train(spark, [10, 12, 14, 13]), horizon=3, alpha=0.5)
    assert [round(r.mean, 10) for r in fc.collect()] == [12.75] * 3


def test_theta_matches_direct_formula(spark):
    y = [3.0, 5.0, 4.0, 8.0, 9.0, 7.0, 12.0]
    fc = models.forecast_theta(_train(spark, y), horizon=5, alpha=0.5).orderBy("step").collect()
    level = y[0]
    for v in y[1:]:
        level = 0.5 * v + 0.5 * level
    t = list(range(1, len(y) + 1))
    tm, ym = sum(t) / len(t), sum(y) / len(y)
    b = sum((a - tm) * (c - ym) for a, c in zip(t, y)) / sum((a - tm) ** 2 for a in t)
    for r in fc:
        expect = level + b / 2 * (r.step - 1 + (1 - 0.5 ** len(y)) / 0.5)
        assert math.isclose(r.mean, expect, rel_tol=1e-12)


def test_naive_bands_are_ordered(spark):
    train = _train(spark, [10, 11, 9, 12, 10]).withColumn("step_diff", F.lit(None).cast("double"))
    diffs = [None, 1.0, -2.0, 3.0, -2.0]
    train = train.withColumn(
        "step_diff", F.element_at(F.array(*[F.lit(d).cast("double") for d in diffs]), (F.col("pos") - BASE + 1).cast("int"))
    )
    fc = models.add_quantile_bands(models.forecast_naive(train, horizon=3)).collect()
    sigma = math.sqrt((1 + 4 + 9 + 4) / 4)
    for r in fc:
        qs = [r[f"q{p}"] for p in range(10, 100, 10)]
        assert qs == sorted(qs) and r.q50 == r.mean == 10.0
        assert math.isclose(r.q90 - r.mean, 1.2815515655446004 * sigma * math.sqrt(r.step))


def test_mape_example(spark):
    rows = [(1, "A", D(2024, 1, i + 1), y, m) for i, (y, m) in enumerate([(100.0, 110.0), (200.0, 160.0), (0.0, 5.0)])]
    joined = spark.createDataFrame(rows, "fold int, item_id string, timestamp date, target double, mean double")
    r = evaluate.score_mape(joined).collect()[0]
    assert math.isclose(r.score, -0.15) and r.items == 1 and r.excluded == 1


def _board(spark, scores):
    rows = []
    for model, vals in scores.items():
        for fold, v in enumerate(vals, start=1):
            rows.append((7, "g", fold, model, v, v, 1.0, dt.datetime(2024, 1, 1)))
    return spark.createDataFrame(
        rows, "train_run_id bigint, model_group string, fold int, model string, score_val double, "
              "score_test double, fit_seconds double, written_at timestamp")


@pytest.mark.parametrize(
    "threshold, champion, status",
    [(-0.13, "steady", "PendingManualApproval"), (-0.03, "flaky", "Rejected"), (0.0, None, "Rejected")],
)
def test_champion_selection(spark, threshold, champion, status):
    board = _board(spark, {"steady": [-0.12, -0.11, -0.10], "sharp": [-0.02, -0.08, -0.05], "flaky": [-0.01, -0.13, -0.01]})
    decisions, report = selection.validate_runs(board, threshold)
    d = decisions.collect()[0]
    assert d.champion == champion and d.status == status and d.n_folds == 3
    if threshold == -0.13:
        rep = {r.model: r for r in report.collect()}
        assert rep["flaky"].folds_passed == 2
        assert math.isclose(rep["steady"].std_score, 0.008164965809277268, rel_tol=1e-9)


def test_nan_scores_never_pass(spark):
    board = _board(spark, {"bad": [float("nan")], "ok": [-0.5]})
    d = selection.gate_any_model(board, threshold=-0.13).collect()[0]
    assert d.passed is False and d.leader == "ok"


def test_latest_approved_version(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("g", 1, t, "a", "Approved", "s3://b/k1", {"champion_model": "ETS"}),
            ("g", 2, t, "a", "Approved", "s3://b/k2", {"champion_model": "Theta"}),
            ("g", 3, t, "a", "PendingManualApproval", "s3://b/k3", {}),
            ("g", 4, t, "a", "Rejected", "s3://b/k4", {}),
            ("h", 1, t, "a", "Approved", "s3://b/h1", {}),
            ("h", 1, t + dt.timedelta(days=1), "a", "Rejected", "s3://b/h1", {})]
    reg = spark.createDataFrame(rows, "model_group string, version bigint, recorded_at timestamp, algorithm string, "
                                      "status string, model_uri string, tags map<string,string>")
    got = registry.latest_approved(reg).collect()
    assert [(r.model_group, r.version, r.champion_model) for r in got] == [("g", 2, "Theta")]
    lineage = {r.version: r for r in registry.artifact_lineage(reg.where("model_group = 'g'")).collect()}
    assert lineage[1].bucket == "b" and lineage[1].object_key == "k1"


def test_backfill_windows_are_disjoint_months(spark):
    resume = spark.createDataFrame([("p", D(2024, 1, 14), D(2024, 1, 15)), ("q", D(2024, 3, 25), D(2024, 3, 26))],
                                   "place string, last_date date, next_date date")
    got = weather.backfill_windows(resume, "2024-03-20").orderBy("place", "window_no").collect()
    assert [(r.window_start, r.window_end) for r in got] == [
        (D(2024, 1, 15), D(2024, 1, 31)), (D(2024, 2, 1), D(2024, 2, 29)), (D(2024, 3, 1), D(2024, 3, 20))]


def test_to_panel_rejects_repeated_keys(spark):
    ok = spark.createDataFrame([("A", D(2024, 1, 1), 1.0), ("A", D(2024, 1, 2), 2.0)], "ric string, d date, v double")
    assert series.to_panel(ok, "ric", "d").columns == ["item_id", "timestamp", "v"]
    bad = ok.unionByName(ok.limit(1))
    with pytest.raises(ValueError, match="1 repeated keys"):
        series.to_panel(bad, "ric", "d")


def test_one_pass_baselines_equal_single_models(spark):
    train = _train(spark, [3.0, 5.0, 4.0, 8.0, 9.0, 7.0, 12.0, 11.0, 10.0])
    together = {(r.model, r.step): r.mean for r in models.forecast_baselines(train, 10, season=3).collect()}
    single = {
        "Naive": models.forecast_naive(train, 10),
        "SeasonalNaive": models.forecast_seasonal_naive(train, 10, 3),
        "SES": models.forecast_ses(train, 10),
        "Theta": models.forecast_theta(train, 10),
    }
    for name, df in single.items():
        for r in df.collect():
            assert math.isclose(together[(name, r.step)], r.mean, rel_tol=1e-12)


def test_a_fold_with_two_rows_for_one_model_counts_once(spark):
    """A model that passes every fold is released, also if one fold lists it twice."""
    board = spark.createDataFrame(
        [(1, "g", 1, "ETS", -0.1, None), (1, "g", 1, "ETS", -0.2, None), (1, "g", 2, "ETS", -0.1, None)],
        "train_run_id long, model_group string, fold int, model string, score_val double, score_test double",
    )
    decisions, report = selection.validate_runs(board)
    (row,) = decisions.collect()
    assert (row.champion, row.folds_passed, row.n_folds, row.status) == ("ETS", 2, 2, "PendingManualApproval")
    assert report.first().folds_passed == 2
