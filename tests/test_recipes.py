"""Invariants of the preparation recipes."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from builders import RAW_SCHEMA, bar, raw_bars, symbols
from pyspark.sql import functions as F

from forecastle.operators import series
from forecastle.plans import recipes


def _rows(last_close):
    start = dt.date(2024, 1, 1)
    rows = [bar("A", (start + dt.timedelta(days=i)).isoformat(), 10.0 + i % 5) for i in range(80)]
    rows[-1] = bar("A", (start + dt.timedelta(days=79)).isoformat(), last_close)
    rows += [bar("B", (start + dt.timedelta(days=i)).isoformat(), None if i < 60 else 3.0) for i in range(80)]
    return rows


def _prepare(spark, last_close, leak_free):
    syms = symbols(spark, [("A", None, True, False), ("B", None, True, False)])
    out = recipes.prepare_daily(raw_bars(spark, _rows(last_close)), syms, tempfile.mkdtemp(prefix="daily-"),
                                n_folds=2, horizon=30, leak_free=leak_free)
    return out.folds.where(F.col("role") == "train").orderBy("fold", "item_id", "timestamp").collect()


def test_leak_free_training_rows_ignore_test_values(spark):
    low, high = _prepare(spark, 1.0, True), _prepare(spark, 1000.0, True)
    assert low == high and len(low) > 0
    b_train = [r.target for r in low if r.item_id == "B"]
    assert b_train and all(v is None for v in b_train)


def test_default_recipe_scales_over_the_whole_series(spark):
    low, high = _prepare(spark, 1.0, False), _prepare(spark, 1000.0, False)
    assert low != high


def _brute_leak_free(closes, n_folds, horizon):
    """Leak-free folds of one series recomputed directly: cut each fold part first, then fill
    (latest earlier value, else earliest later one) and scale with the training extremes."""
    out = {}
    n = len(closes)
    for k in range(1, n_folds + 1):
        parts = {"train": closes[: max(n - k * horizon, 0)], "test": closes[: max(n - (k - 1) * horizon, 0)]}
        filled = {}
        for role, part in parts.items():
            vals = list(part)
            last = None
            for i, v in enumerate(vals):
                last = v if v is not None else last
                vals[i] = last
            nxt = None
            for i in range(len(vals) - 1, -1, -1):
                nxt = vals[i] if vals[i] is not None else nxt
                vals[i] = nxt
            filled[role] = vals
        train_vals = [v for v in filled["train"] if v is not None]
        lo, hi = (min(train_vals), max(train_vals)) if train_vals else (None, None)
        for role, vals in filled.items():
            for i, v in enumerate(vals):
                if v is None or lo is None:
                    scaled = None
                else:
                    scaled = (v - lo) / ((hi - lo) or 1.0)
                out[(k, role, i)] = scaled
    return out


def test_leak_free_folds_match_a_direct_recompute(spark):
    start = dt.date(2024, 1, 1)
    # Leading gap, inner gaps, a constant stretch and a jump near the end.
    closes = [None] * 12 + [5.0 + (i % 7) for i in range(40)] + [None] * 9 + [7.0] * 20 + [40.0, None, 41.0]
    closes += [None if i % 4 == 0 else 8.0 + i for i in range(30)]
    rows = [bar("S", (start + dt.timedelta(days=i)).isoformat(), c) for i, c in enumerate(closes)]
    syms = symbols(spark, [("S", None, True, False)])
    out = recipes.prepare_daily(raw_bars(spark, rows), syms, tempfile.mkdtemp(prefix="daily-"),
                                n_folds=3, horizon=30, leak_free=True)
    got = {}
    for r in out.folds.collect():
        day = r.timestamp.date() if isinstance(r.timestamp, dt.datetime) else r.timestamp
        got[(r.fold, r.role, (day - start).days)] = r.target
    want = _brute_leak_free(closes, 3, 30)
    assert set(got) == set(want)
    for key, value in want.items():
        if value is None:
            assert got[key] is None, key
        else:
            assert got[key] is not None and abs(got[key] - value) < 1e-9, key


def test_leak_free_business_parts_are_filled_from_their_own_bars(spark):
    """Each fold part equals the whole recipe's grid of a series that ends and starts with that part."""
    end, start = dt.date(2024, 6, 1), dt.date(2024, 1, 1)
    rng = random.Random(4)
    rows = []
    for item in ("A", "B"):
        days = [i for i in range(150) if rng.random() < 0.5 and not 60 < i < 100]
        rows += [
            bar(item, (start + dt.timedelta(days=i)).isoformat(), rng.choice([None, -1.0, 5.0 + i]), rng.choice([None, 4.0 + i]), 9.0, 3.0)
            for i in days
        ]
    rows.append(bar("new", "2024-05-20", 3.0))
    syms = symbols(spark, [(i, None, True, False) for i in ("A", "B", "new")])
    raw = raw_bars(spark, rows)
    out = recipes.prepare_business(raw, syms, tempfile.mkdtemp(prefix="business-"), "2024-01-01", end.isoformat(), 3, leak_free=True)
    got = {(r.fold, r.role, r.item_id, r.ds): (r.open, r.high, r.low, r.y) for r in out.folds.collect()}
    limits = {(r.fold, r.item_id, r.column): (r.data_min, r.data_max) for r in out.scaler.collect()}

    want = {}
    bars = series.business_bars(raw, None, "2024-01-01")
    for fold in (1, 2, 3):
        cut, after = (end - dt.timedelta(days=30 * k) for k in (fold, fold - 1))
        parts = {"train": bars.where(F.col("bar_date") < cut), "test": bars.where((F.col("bar_date") >= cut) & (F.col("bar_date") < after))}
        for role, part in parts.items():
            for r in series.business_grid(part).collect():
                want[(fold, role, r.item_id, r.ds)] = (r.open, r.high, r.low, r.close)
    assert got.keys() == want.keys()
    for (fold, role, item, ds), values in want.items():
        for i, column in enumerate(("open", "high", "low", "y")):
            trained = [v[i] for k, v in want.items() if k[:3] == (fold, "train", item) and v[i] is not None]
            scaled = None
            if trained and values[i] is not None:
                low, high = min(trained), max(trained)
                assert limits[(fold, item, column)] == (low, high)
                scaled = (values[i] - low) / ((high - low) or 1.0)
            assert got[(fold, role, item, ds)][i] == (None if scaled is None else pytest.approx(scaled))


def test_leak_free_scaling_does_not_sort_the_fold_rows(spark):
    panel = spark.range(1, 101).selectExpr(
        "'A' AS item_id", "DATE'2024-01-01' AS timestamp", "id AS pos", "101 - id AS position_from_end", "100L AS series_rows",
        "100L AS first_value_from_end", "CAST(id AS DOUBLE) AS target",
    )
    rows, scaler = recipes._leak_free_folds(panel, 2, 30, True)
    assert "Window" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(tuple(r) for r in scaler.collect()) == [(1, "A", "target", 1.0, 70.0), (2, "A", "target", 1.0, 40.0)]


def test_parts_of_a_series_share_one_search_for_neighbours(spark):
    rows = [bar("A", f"2024-03-{day:02d}", float(day)) for day in (1, 4, 8, 12, 20)]
    cut, end = (F.lit(day).cast("date") for day in ("2024-03-11", "2024-03-30"))
    parts = [(F.lit("before"), None, cut), (F.lit("after"), cut, end)]
    grid = series.business_grid(series.business_bars(raw_bars(spark, rows)), ["close"], parts=parts)
    plan = grid.select("part", "ds", "close")._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan
    assert plan.rindex("Generate") < plan.index("Window")
    found = {(r.part, r.ds.day): r.close for r in grid.collect()}
    assert found["before", 8] == 8.0 and found["after", 13] == pytest.approx(12 + 8 / 6)
    assert sorted(found) == [("after", d) for d in (12, 13, 14, 15, 18, 19, 20)] + [("before", d) for d in (1, 4, 5, 6, 7, 8)]


def test_daily_recipe_counts_removed_keys_and_fold_rows_from_one_read_of_the_raw_rows(spark):
    start = dt.date(2024, 1, 1)
    rows = [bar("A", (start + dt.timedelta(days=i)).isoformat(), 5.0 + i) for i in range(0, 71, 2)]
    rows += [bar("A", "20240103", 99.0, extract_id=2), bar("A", "2024-01-03 00:00:00", 99.0, extract_id=3)]
    rows += [bar("B", "2024-02-01", None), bar("A", "1999-01-01", 1.0), bar("denied", "2024-01-01", 1.0)]
    rows += [bar(None, "2024-01-01", 1.0), bar(None, None, 3.0), bar("A", "no date", 4.0), bar("denied", None, 5.0)]
    syms = symbols(spark, [("A", None, True, False), ("denied", None, False, True)])
    reads = spark.sparkContext.accumulator(0)

    def read(row):
        reads.add(1)
        return row

    raw = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(read), RAW_SCHEMA)
    out = recipes.prepare_daily(raw, syms, tempfile.mkdtemp(prefix="daily-"), n_folds=3, horizon=30)
    assert reads.value == len(rows)
    assert [r.asDict() for r in out.keys_removed.collect()] == [{"null_keys_removed": 4, "repeated_keys_removed": 2}]
    assert sorted(tuple(r) for r in out.scaler.collect()) == [("A", "target", 5.0, 75.0), ("B", "target", None, None)]
    counts = {(r.dataset, r.fold, r.item_id): r.rows for r in out.row_counts.collect()}
    staged = {("stage", None, "A"): 38, ("stage", None, "B"): 1}
    written = out.folds.groupBy("role", "fold", "item_id").count().collect()
    assert counts == staged | {(r.role, r.fold, r.item_id): r["count"] for r in written}
    assert counts["train", 2, "A"] == 11 and ("train", 3, "A") not in counts


def test_rows_that_fold_parts_share_are_filled_and_stored_once(spark):
    days = [1, 4, 8, 12, 20, 28]
    rows = [bar("A", f"2024-03-{day:02d}", float(day)) for day in days]
    cuts = [F.lit(day).cast("date") for day in ("2024-03-29", "2024-03-18")]
    parts = [(F.lit("late"), None, cuts[0]), (F.lit("early"), None, cuts[1])]
    bars = series.business_bars(raw_bars(spark, rows))
    grid = {(r.ds.day, tuple(r.parts)): r.close for r in series.business_grid(bars, ["close"], parts=parts, share_rows=True).collect()}
    shared = {day for day, names in grid if names == ("late", "early")}
    assert shared == {1, 4, 5, 6, 7, 8, 11}
    # The early part ends with the bar of the 12th, so only the late part fills the gap behind it.
    assert grid[12, ("early",)] == grid[12, ("late",)] == 12.0
    assert {day for day, names in grid if names == ("late",)} == {12, 13, 14, 15, 18, 19, 20, 21, 22, 25, 26, 27, 28}
    assert len(grid) == 7 + 1 + 13
