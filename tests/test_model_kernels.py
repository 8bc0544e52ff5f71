"""Searched and shared models against brute-force versions on synthetic series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forecastle.operators import kernels, models, searched, series, states


def _holt_winters(y, a, b, g, m):
    """Plain loop over one parameter set."""
    level, trend, seas, sse = y[0], 0.0, [0.0] * m, 0.0
    for t in range(1, len(y)):
        k = t % m
        e = y[t] - (level + trend + seas[k])
        sse += e * e
        level, trend = level + trend + a * e, trend + a * b * e
        seas[k] += g * e
    return level, trend, seas, sse


def test_ets_search_picks_least_error_and_forecasts_its_state():
    rng = np.random.default_rng(3)
    t = np.arange(200)
    y = 50 + 0.3 * t + 4 * np.sin(2 * np.pi * t / 7) + rng.normal(0, 0.5, 200)
    origin = 169
    fit = kernels.ets_search(y, [origin], horizon=10, season=7)[0]
    best = min(
        (_holt_winters(y[: origin + 1], a, b, g, 7)[3], a, b, g) for a, b, g in kernels.ets_grid()
    )
    assert (fit["alpha"], fit["beta"], fit["gamma"]) == best[1:]
    level, trend, seas, _ = _holt_winters(y[: origin + 1], *best[1:], 7)
    expect = [level + h * trend + seas[(origin + h) % 7] for h in range(1, 11)]
    assert np.allclose(fit["mean"], expect)
    assert fit["gamma"] > 0 and np.mean(np.abs(np.array(fit["mean"]) - y[origin + 1 : origin + 11])) < 3


def test_arima_recovers_an_ar_process_and_falls_back_when_short():
    rng = np.random.default_rng(7)
    z = np.zeros(3000)
    for i in range(1, 3000):
        z[i] = 0.6 * z[i - 1] + rng.normal()
    y = 100 + np.cumsum(z)
    fit = kernels.arima(y, horizon=5)
    assert not fit["fallback"] and abs(fit["params"]["phi"] - 0.6) < 0.1 and abs(fit["params"]["theta"]) < 0.1
    short = kernels.arima(np.array([1.0, 2.0, 3.0]), horizon=3)
    assert short["fallback"] and short["mean"] == [3.0, 3.0, 3.0]


def simulated(phi, theta, d, const=0.0, n=6000):
    """A made-up series that follows the given ARIMA model."""
    noise = np.random.default_rng(17).normal(0, 1, n)
    z = np.zeros(n)
    for t in range(3, n):
        z[t] = const + noise[t] + sum(w * z[t - 1 - j] for j, w in enumerate(phi)) + sum(w * noise[t - 1 - j] for j, w in enumerate(theta))
    for _ in range(d):
        z = np.cumsum(z)
    return z


ARIMA_MODELS = [
    ([0.5, 0.3], [], 1, 0.0),
    ([], [0.6, 0.3], 1, 0.0),
    ([0.6], [0.4], 1, 0.0),
    ([0.5], [], 2, 0.0),
    ([0.7], [0.3], 0, 6.0),
]


@pytest.mark.parametrize(("phi", "theta", "d", "const"), ARIMA_MODELS)
def test_arima_recovers_simulated_orders_and_goes_on_from_its_state(phi, theta, d, const):
    y = simulated(phi, theta, d, const)
    fit = kernels.arima(y, 12, (len(phi), d, len(theta)))
    found_phi, found_theta, found_d, found_const = kernels.arima_weights(fit["params"])
    assert found_phi == pytest.approx(phi, abs=0.06) and found_theta == pytest.approx(theta, abs=0.06)
    assert found_d == d and found_const == pytest.approx(const, rel=0.1) and fit["sigma"] == pytest.approx(1, abs=0.05)

    # Forecast by the textbook recursion, with every value and error of the series.
    z = np.diff(y, d).tolist()
    errors = []
    for t in range(len(z)):
        known = t >= max(len(phi), 1 - d)
        expected = found_const + sum(w * z[t - 1 - j] for j, w in enumerate(found_phi) if known)
        expected += sum(w * errors[t - 1 - j] for j, w in enumerate(found_theta) if t > j)
        errors.append(z[t] - expected if known else 0.0)
    for _ in range(12):
        z.append(found_const + sum(w * z[-1 - j] for j, w in enumerate(found_phi)) + sum(w * errors[-1 - j] for j, w in enumerate(found_theta)))
        errors.append(0.0)
    path = np.array(z[-12:])
    for k in range(d, 0, -1):
        path = np.diff(y, k - 1)[-1] + np.cumsum(path)
    assert fit["mean"] == pytest.approx(path.tolist())

    moving = states.candidate("ARIMA", fit["params"])
    moving.add(y.tolist())
    assert moving.ahead(np.ones(12), 1).tolist() == pytest.approx(fit["mean"])


def test_arima_search_finds_the_order_and_rejects_unstable_fits():
    assert kernels.arima_search(simulated([0.5, 0.3], [], 1), 5)["order"] == (2, 1, 0)
    assert kernels.arima_search(simulated([], [0.6, 0.3], 1), 5)["order"] == (0, 1, 2)
    assert kernels.arima_search(simulated([], [], 1), 5)["order"] == (0, 1, 0)
    growing = 1.1 ** np.arange(60)
    assert kernels.arima(growing, 3, (1, 1, 0))["fallback"]
    assert kernels.arima_search(np.array([4.0]), 2)["mean"] == [4.0, 4.0]
    assert kernels.arima_search(np.array([np.nan, 4.0]), 2)["order"] is None


@pytest.mark.parametrize("partitions", [1, 7])
def test_panel_does_not_depend_on_partition_count(spark, sf0001, partitions):
    from forecastle.plans.panels import daily_panel_of

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        rows = daily_panel_of(spark, sf0001).select("item_id", "timestamp", "target").orderBy("item_id", "timestamp").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    base = daily_panel_of(spark, sf0001).select("item_id", "timestamp", "target").orderBy("item_id", "timestamp").collect()
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert rows == base
    assert len(rows) > 0


def test_series_fitted_together_get_the_same_models_as_alone():
    noise = np.random.default_rng(5)
    series = [100 + np.cumsum(noise.normal(size=n)) for n in (1, 40, 200, 90)] + [np.full(30, np.nan), np.full(50, 3.0)]
    origins = [[len(y) - 1, max(len(y) - 31, 0)] for y in series]
    together = kernels.ets_search_all(series, origins, 10, 7)
    np.testing.assert_equal(together, [kernels.ets_search(y, own, 10, 7) for y, own in zip(series, origins)])
    np.testing.assert_equal(kernels.arima_all(series, 10), [kernels.arima(y, 10) for y in series])


def test_baselines_are_aggregated_without_sorting_the_training_rows(spark, capsys):
    rows = [(1, "A", t, float(t % 7), 20, 21) for t in range(21)] + [(1, "B", t, 5.0 + t, 2, 3) for t in range(3)]
    train = spark.createDataFrame(rows, "fold int, item_id string, pos long, target double, origin_pos long, n_train long")
    made = models.forecast_baselines(train, 9)
    made.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan and "SortAggregate" not in plan
    seasonal = made.where("model = 'SeasonalNaive'").orderBy("item_id", "step").select("mean").collect()
    assert [r["mean"] for r in seasonal] == [float(s % 7) for s in range(9)] + [7.0] * 9


def test_series_are_handed_over_without_lists_and_joined_across_batches(spark):
    panel = spark.createDataFrame([("A", 1, 2.0, 1, 1)], "item_id string, pos long, target double, position_from_end long, series_rows long")
    assert not [name for name, kind in searched._by_item(panel, 2, 30, 1).dtypes if kind.startswith("array")]
    batches = [pa.RecordBatch.from_pydict({"item_id": items}) for items in (["A", "A"], ["A", "B"], [], ["B"], ["C"])]
    assert [own["item_id"].to_pylist() for own in searched._series(iter([b for b in batches if b.num_rows]))] == [["A"] * 3, ["B"] * 2, ["C"]]


def test_baselines_of_all_folds_read_each_row_once(spark):
    rows = [("A", t, 50.0 + t % 9, 0, 99, 0.5 * (t % 3)) for t in range(100)]
    rows += [("B", t, 5.0, 90, 99, 0.0) for t in range(90, 100)] + [("C", t, None, 60, 99, None) for t in range(60, 100)]
    panel = spark.createDataFrame(rows, "item_id string, pos long, target double, first_pos long, last_pos long, step_diff double")
    # Origins are close to each other, out of order, and partly older than a series.
    ends = [95, 73, 72, 93, 70, 99]
    origins = F.array(*[F.lit(o).cast("long") for o in ends])
    made = models.forecast_baselines(panel, 9, origins=origins)
    assert "UNION" not in (plan := made._jdf.queryExecution().optimizedPlan().toString().upper())
    # Only stretches and steps multiply rows; both come after the first aggregate.
    assert "GENERATE" not in plan[plan.rindex("AGGREGATE"):]

    copies = panel.select("*", F.posexplode(origins).alias("i", "origin_pos")).where("pos <= origin_pos")
    copies = copies.withColumn("fold", F.col("i") + 1).withColumn("n_train", F.greatest(F.col("origin_pos") - F.col("first_pos") + 1, F.lit(0)))
    keys = ["fold", "item_id", "model", "step", "timestamp"]
    got, want = (df.toPandas().set_index(keys).sort_index() for df in (made, models.forecast_baselines(copies, 9)))
    assert got.index.equals(want.index) and len(got) == (6 + 3 + 6) * 4 * 9
    np.testing.assert_allclose(got[["mean", "sigma"]].astype(float), want[["mean", "sigma"]].astype(float), rtol=1e-12)
