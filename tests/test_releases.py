"""Stored fits, the registry loop and the backtest views."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from builders import bar, raw_bars

from forecastle.operators import fits, folds, registry, series
from forecastle.plans import models, panels


@pytest.fixture(scope="module")
def panel(spark):
    """Made-up series: two long ones, one shorter than a season, one of a single day, one without prices."""
    rng = np.random.default_rng(5)
    start, rows = dt.date(2024, 1, 1), []
    for item, n in (("A", 230), ("B", 200), ("short", 5), ("day", 1), ("empty", 40)):
        y = 50 + np.cumsum(rng.normal(0.1, 1, n)) + 3 * np.sin(np.arange(n) * 2 * np.pi / 7)
        for i, value in enumerate(y):
            rows.append(bar(item, (start + dt.timedelta(days=i)).isoformat(), None if item == "empty" else float(value)))
    made = series.daily_panel(series.daily_bars(raw_bars(spark, rows)))
    path = tempfile.mkdtemp(prefix="panel-") + "/panel"
    made.write.parquet(path)
    return spark.read.parquet(path)


def by_step(df) -> dict:
    return {(r.item_id, r.step, r.timestamp): r.mean for r in df.collect()}


def test_a_rejected_run_is_registered_with_null_metrics(spark, panel):
    out = tempfile.mkdtemp(prefix="rejected-")
    run = models.backtest(panel, ["Naive"], out)
    models.register_backtest(run, "history", out, f"{out}/registry", "group", 1, threshold=0.0)
    (row,) = spark.read.parquet(f"{out}/registry").collect()
    assert row.status == "Rejected" and row.tags["average_metric"] is None and row.tags["champion_model"] is None
    assert not registry.approve(spark, f"{out}/registry", "group", 1, models.APPROVED_AT)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_champion_backtest_keeps_every_horizon_row(spark, request, tables):
    root = request.getfixturevalue(tables)
    found = models.champion_backtest(spark, root).toPandas()
    rows = panels.daily_step_folds(spark, root)
    expected = rows.where("role = 'test' and is_horizon").select("fold", "item_id", "timestamp", "target").toPandas()
    keys = ["fold", "item_id", "timestamp"]
    assert len(found) == len(expected) == len(found.drop_duplicates(keys))
    assert len(found.merge(expected, on=[*keys, "target"])) == len(expected)
    assert (found.groupby("fold")["model"].nunique() == 1).all()
    trained = rows.where("role = 'train' and target is not null").select("fold", "item_id").distinct().toPandas()
    with_train = found.merge(trained, on=["fold", "item_id"])
    assert with_train["mean"].notna().all() and found["mean"].notna().sum() == len(with_train)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_business_backtest_keeps_every_test_row(spark, request, tables):
    root = request.getfixturevalue(tables)
    found = models.business_backtest(spark, root).toPandas()
    rows = panels.prepare_business_folds(spark, root)
    expected = rows.where("role = 'test'").select("fold", "item_id", "ds").toPandas()
    assert len(found) == len(expected) == len(found.merge(expected, on=["fold", "item_id", "ds"]))
    trained = rows.where("role = 'train' and y is not null").select("fold", "item_id").distinct().toPandas()
    with_train = found.merge(trained, on=["fold", "item_id"])
    assert with_train["mean"].notna().all() and found["mean"].notna().sum() == len(with_train)


def test_requested_items_are_filtered_at_the_scan(spark, sf0001):
    items = models.requested_items(spark, sf0001, "PO-RBDX-M2")
    some = panels.daily_panel_of(spark, sf0001, items=items)
    every = panels.daily_panel_of(spark, sf0001).join(items, "item_id", "left_semi")
    assert sorted(some.select("item_id", "timestamp", "target").collect()) == sorted(
        every.select("item_id", "timestamp", "target").collect()
    )
    plan = some._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join LeftSemi")  # the plan prints from the last step to the scan
    assert folds.step_folds(some).count() > 0
