"""Calendar-fold training, stored states that go on with newer prices, and their bands."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecastle.operators import states
from forecastle.operators.models import NORMAL_QUANTILES
from forecastle.plans import models, panels

PARAMS = {
    "Theta": {"slope": 0.1},
    "ETS": {"alpha": 0.5, "beta": 0.05, "gamma": 0.1},
    "ARIMA": {"phi": 0.4, "theta": -0.2},
    "DirectTabular": {name: 0.01 for name in "one h r1 r7 r30 h_r7 h_r30 d1 d2 d3 d4 d5 d6 o1 o2 o3 o4 o5 o6".split()},
}
WEEKDAYS = np.arange(30) % 7 + 1


@pytest.mark.parametrize("name", states.CANDIDATES)
@pytest.mark.parametrize("stops", [[], [1], [5, 6, 60], list(range(1, 80))])
def test_stopping_and_going_on_changes_no_forecast(name, stops):
    y = (50 + np.cumsum(np.random.default_rng(1).normal(0, 1, 80))).tolist()
    whole = states.candidate(name, PARAMS.get(name), 7)
    whole.add(y)
    moving = states.candidate(name, PARAMS.get(name), 7)
    for start, stop in zip([0, *stops], [*stops, len(y)]):
        moving.add(y[start:stop])
        stored = moving.state()
        moving = states.candidate(name, PARAMS.get(name), 7)
        moving.restore(stored)
    steps = np.arange(1, 31)
    assert moving.ahead(WEEKDAYS, 7).tolist() == whole.ahead(WEEKDAYS, 7).tolist()
    assert moving.spread(steps).tolist() == whole.spread(steps).tolist()


def test_a_blends_bands_are_its_members_weighted_quantiles(spark):
    start = dt.date(2024, 1, 1)
    y = (80 + np.cumsum(np.random.default_rng(2).normal(0, 2, 60))).tolist()
    history = spark.createDataFrame([("A", start + dt.timedelta(days=i), v) for i, v in enumerate(y)], "item_id string, timestamp date, target double")
    fits = spark.createDataFrame(
        [("A", "Naive", 0.25, None), ("A", "ETS", 0.75, PARAMS["ETS"])], "item_id string, member string, weight double, params map<string,double>"
    )
    ends = states.end_states(fits, history)
    found = states.forecast_from_states(ends, states.rows_since(history, ends), 10).orderBy("step").collect()
    parts = [(0.25, states.candidate("Naive", None)), (0.75, states.candidate("ETS", PARAMS["ETS"]))]
    for _, member in parts:
        member.add(y)
    for row in found:
        bands = [row[q] for q in NORMAL_QUANTILES]
        assert bands == sorted(bands) and row.q50 == pytest.approx(row.mean)
        for q, z in NORMAL_QUANTILES.items():
            steps = np.arange(1, 11)
            expected = sum(w * (m.ahead(WEEKDAYS[:10], 7) + z * m.spread(steps))[row.step - 1] for w, m in parts)
            assert row[q] == pytest.approx(expected)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_a_business_release_forecasts_every_series_with_bands(spark, request, tables):
    root = request.getfixturevalue(tables)
    found = models.business_release(spark, root).toPandas()
    grid = models.business_history(spark, root, tempfile.mkdtemp(prefix="grid-"))
    items = grid.groupBy("item_id").agg(
        F.max("ds").alias("last"), F.count(F.when((F.col("ds") < "2026-11-01") & F.col("close").isNotNull(), 1)).alias("known")
    ).toPandas()
    assert len(found) == 21 * len(items) and found.model.nunique() == 1
    merged = found.merge(items, on="item_id")
    assert (merged["mean"].notna() == (merged.known > 0)).all()
    assert all(np.busday_offset(np.datetime64(r.last), r.step) == np.datetime64(r.ds) for r in merged.itertuples())
    bands = merged.loc[merged.known > 0, list(NORMAL_QUANTILES)].to_numpy(dtype=float)
    assert (np.diff(bands, axis=1) >= -1e-9).all()


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_daily_reforecasts_cover_the_newest_days_of_every_series(spark, request, tables):
    root = request.getfixturevalue(tables)
    found = models.reforecast_daily(spark, root).toPandas()
    panel = panels.daily_panel_of(spark, root).select("item_id", "timestamp", "target", "position_from_end", "series_rows").toPandas()
    days = panel[panel.position_from_end <= 30]
    assert len(found) == 30 * len(days) == 30 * len(found.drop_duplicates(["item_id", "issued_on"]))
    merged = found.merge(days.rename(columns={"timestamp": "issued_on", "target": "price"}), on=["item_id", "issued_on"])
    assert (merged["mean"].notna() == (merged.price.notna() & (merged.series_rows > 30))).all()
    actual = found.merge(panel[["item_id", "timestamp", "target"]], on=["item_id", "timestamp"], how="left")
    assert actual.target_x.equals(actual.target_y)


def test_a_release_goes_on_with_newer_prices_and_for_one_item(spark, sf0001):
    """The forecast equals that of a history in which the newer prices were always present."""
    out = tempfile.mkdtemp(prefix="newer-")
    panels.daily_panel_of(spark, sf0001).write.parquet(f"{out}/panel")
    panel = spark.read.parquet(f"{out}/panel")
    models.register_backtest(models.backtest(panel, ["Naive", "SES", "ETS"], out), f"{out}/panel", out, f"{out}/registry", "g", 1)
    assert models.registry.approve(spark, f"{out}/registry", "g", 1, models.APPROVED_AT)
    (item,) = panel.where("position_from_end = 1 and series_rows > 60 and target is not null").orderBy("item_id").limit(1).collect()
    newer = spark.createDataFrame(
        [(item.item_id, item.timestamp + dt.timedelta(days=i + 1), item.target + i) for i in range(3)], "item_id string, timestamp date, target double"
    )
    only = spark.createDataFrame([(item.item_id,)], "item_id string")
    history = panel.select("item_id", "timestamp", "target").unionByName(newer)
    found = models.forecast_from_registry(spark, f"{out}/registry", "g", history=history, items=only).orderBy("step").collect()
    assert len(found) == 30 and found[0].timestamp == item.timestamp + dt.timedelta(days=4)

    y = [r.target for r in history.where(F.col("item_id") == item.item_id).orderBy("timestamp").collect()]
    stored = spark.read.parquet(f"{out}/g/1/model").where((F.col("fold") == 1) & (F.col("model") == found[0].model) & (F.col("item_id") == item.item_id))
    expected = np.zeros(30)
    for fit in stored.collect():
        member = states.candidate(fit.member, fit.params)
        member.add(y)
        expected += fit.weight * member.ahead(WEEKDAYS, 7)
    assert [r.mean for r in found] == pytest.approx(expected.tolist())


def test_forecasts_from_few_new_rows_are_spread_over_tasks(spark):
    since = spark.range(64).selectExpr("CAST(id AS STRING) AS item_id", "DATE'2024-01-01' AS timestamp", "1.0D AS target")
    out = states.forecast_from_states(spark.createDataFrame([], states.STATE_SCHEMA), since, 3, every_row=True)
    found = out.withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 64 * 3 and len({r.task for r in found}) > 1


def test_states_are_made_without_a_date_object_for_each_row(spark):
    fits = spark.createDataFrame([("A", "Naive", 1.0, None)], "item_id string, member string, weight double, params map<string,double>")
    days = [dt.date(2024, 2, 28) + dt.timedelta(days=i) for i in (2, 0, 1)]
    history = spark.createDataFrame([("A", day, float(day.day)) for day in days], "item_id string, timestamp date, target double")
    ends = states.end_states(fits, history)
    assert "unix_date" in ends._jdf.queryExecution().optimizedPlan().toString()
    (row,) = ends.collect()
    assert (row["until"], row["state"]["recent"]) == (dt.date(2024, 3, 1), [1.0])
