"""Searched per-series models (exponential smoothing grid search, ARIMA) run inside
tasks over the item-partitioned panel.

Each task takes in a few items' series at a time. Their size is bounded by the calendar span (one
row per day), not by how much raw data was delivered. Output rows are one per fold, item and step.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastle.functions import nan_to_null
from forecastle.operators import folds, kernels
from forecastle.operators.kernels import arima_all, arima_search_all, ets_search_all
from forecastle.operators.models import grid_date
from forecastle.operators.series import by_item

# The grouped functions and the kernels they call travel to the Python workers by value, so
# executors need nothing installed beyond NumPy and PyArrow.
cloudpickle.register_pickle_by_value(kernels)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEARCH_SCHEMA = (
    "fold int, item_id string, step int, origin_pos long, mean double, sigma double, "
    "alpha double, beta double, gamma double"
)
ARIMA_SCHEMA = (
    "fold int, item_id string, step int, origin_pos long, mean double, sigma double, "
    "params map<string,double>"
)


# Series that a task fits together.
SERIES_AT_ONCE = 64

# Columns of the results that are not doubles.
ARROW_TYPES = {
    "fold": pa.int32(), "item_id": pa.string(), "origin_pos": pa.int64(), "params": pa.map_(pa.string(), pa.float64())
}


def _series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Each item's rows, from batches that are sorted by item."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        items = batch.column("item_id")
        codes = items.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        for start, end in pairwise([0, *(np.flatnonzero(codes[1:] != codes[:-1]) + 1).tolist(), len(codes)]):
            if held and held[0].column("item_id")[0].as_py() != items[start].as_py():
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _fitted(
    rows: DataFrame, fit: Callable[[list[np.ndarray], list[list[int]]], list[list[dict]]], estimates: list[str], from_fold: int,
    horizon: int, schema: str,
) -> DataFrame:
    """Forecasts by ``fit``, which gets several series with the indexes of their folds' newest training
    rows and returns a result for each of these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batched(_series(batches), SERIES_AT_ONCE):
            keys, values, ends = [], [], []
            for own in group:
                first = own["pos"][0].as_py()
                # Only folds that have training rows.
                origins = map(int, own["origins"][0].as_py().split())
                found = {from_fold + i: o for i, o in enumerate(origins) if o >= first}
                keys += [(fold, own["item_id"][0].as_py(), o) for fold, o in found.items()]
                values.append(own["target"].to_numpy().astype(float))
                ends.append([o - first for o in found.values()])
            results = [r for own in fit(values, ends) for r in own]
            if not results:
                continue
            each = np.arange(len(results)).repeat(horizon)
            made = {name: pa.array(column, ARROW_TYPES[name]).take(each) for name, column in zip(("fold", "item_id", "origin_pos"), zip(*keys))}
            for name in ("sigma", *estimates):
                column = [list(r[name].items()) if name == "params" else r[name] for r in results]
                made[name] = pa.array(column, ARROW_TYPES.get(name, pa.float64()), from_pandas=True).take(each)
            made["step"] = pa.array(np.tile(np.arange(1, horizon + 1), len(results)), pa.int32())
            made["mean"] = pa.array(np.array([r["mean"] for r in results], dtype=float).ravel())
            yield pa.RecordBatch.from_pydict({name: made[name] for name in (c.split()[0] for c in schema.split(", "))})

    return by_item(rows).sortWithinPartitions("item_id", "pos").mapInArrow(run, schema)


def _clean(out: DataFrame, calendar: str) -> DataFrame:
    """Forecast dates from grid positions; NaN from NumPy becomes NULL."""
    for c in ("mean", "sigma"):
        out = out.withColumn(c, nan_to_null(c))
    return out.withColumn("timestamp", grid_date(F.col("origin_pos") + F.col("step"), calendar))


def _by_item(panel: DataFrame, n_folds: int, horizon: int, from_fold: int) -> DataFrame:
    """Series with the fold origins, by default those of step folds. Only first rows carry them, as
    text: Spark takes far longer to hand over a column of lists, even where it is NULL."""
    origins = F.col("origins") if "origins" in panel.columns else folds.step_origins(n_folds, horizon, from_fold)
    first = F.col("pos") == F.col("first_pos") if "first_pos" in panel.columns else F.col("position_from_end") == F.col("series_rows")
    return panel.select("item_id", "pos", "target", F.when(first, F.array_join(origins.cast("array<string>"), " ")).alias("origins"))


def forecast_ets_search(
    panel: DataFrame,
    n_folds: int = 5,
    horizon: int = 30,
    season: int = 7,
    calendar: str = "daily",
    from_fold: int = 1,
) -> DataFrame:
    """Additive exponential smoothing with searched level, trend and season weights, fitted
    per fold on its training prefix and forecast ``horizon`` steps from the fold origin. A column
    ``origins`` of ``panel`` replaces the origins of step folds."""

    def fit(series: list[np.ndarray], origins: list[list[int]]) -> list[list[dict]]:
        return ets_search_all(series, origins, horizon, season)

    rows = _by_item(panel, n_folds, horizon, from_fold)
    out = _fitted(rows, fit, ["alpha", "beta", "gamma"], from_fold, horizon, SEARCH_SCHEMA)
    return _clean(out, calendar)


def forecast_arima(
    panel: DataFrame,
    n_folds: int = 5,
    horizon: int = 30,
    calendar: str = "daily",
    from_fold: int = 1,
    order: tuple[int, int, int] | None = (1, 1, 1),
) -> DataFrame:
    """ARIMA per fold and item by least squares, forecast ``horizon`` steps ahead. Origins as for
    exponential smoothing.

    ``order`` is (p, d, q): lags of the series, differences and lags of the errors. With None each
    fold and item gets the order that suits it best. ``params`` holds the weights by name and ``d``;
    it is empty where no model could be fitted and the newest value is repeated.
    """

    def fit(series: list[np.ndarray], origins: list[list[int]]) -> list[list[dict]]:
        known = [y[: o + 1] for y, own in zip(series, origins) for o in own]
        fits = iter(arima_all(known, horizon, order) if order else arima_search_all(known, horizon))
        return [[next(fits) for _ in own] for own in origins]

    out = _fitted(_by_item(panel, n_folds, horizon, from_fold), fit, ["params"], from_fold, horizon, ARIMA_SCHEMA)
    return _clean(out, calendar)


