"""Fitted candidates that keep up with new prices without being fitted again.

A state is all that a candidate needs to go on from a series' newest row: its smoothed level, its
last season, its last error. It is stored once after training. A later forecast reads the state
and the rows that have arrived since, and is the same whether these come one by one or at once.

One state row per item and member. A single model is its own only member with weight 1; a blend
has one row for each model it is made of, and its quantiles are its members' weighted ones.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastle.operators import kernels
from forecastle.operators.models import NORMAL_QUANTILES
from forecastle.operators.series import by_item

# As for the searched models, the code travels to the Python workers by value.
cloudpickle.register_pickle_by_value(kernels)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_SCHEMA = (
    "item_id string, member string, weight double, until date, params map<string,double>, state map<string,array<double>>"
)
FORECAST_SCHEMA = "item_id string, issued_on date, step int, timestamp date, mean double, " + ", ".join(
    f"{q} double" for q in NORMAL_QUANTILES
)


# Grid rows of a week.
SEASONS = {"daily": 7, "business": 5}


class Candidate:
    """Repeats the newest value. The other candidates build on this one.

    ``seen`` counts the values so far, ``recent`` holds the newest ``keep`` of them, and
    ``squares`` sums the squared errors of the forecasts for the next value.
    """

    keep = 1

    def __init__(self, params: dict[str, float], season: int, alpha: float):
        self.params, self.season, self.alpha = params, season, alpha
        self.seen, self.squares, self.recent = 0, 0.0, []

    def next(self) -> float:
        return self.recent[-1]

    def learn(self, value: float, error: float) -> None:
        """Take in a value that ``next`` missed by ``error``."""

    def add(self, values: Iterable[float]) -> None:
        for value in values:
            error = value - self.next() if self.seen else 0.0
            self.squares += error * error
            self.learn(value, error)
            self.recent = [*self.recent[1 - self.keep :], value] if self.keep > 1 else [value]
            self.seen += 1

    def ahead(self, weekdays: np.ndarray, origin: int) -> np.ndarray:
        """Forecasts for the next ``len(weekdays)`` grid dates; weekdays count from 1 = Sunday."""
        return np.full(len(weekdays), self.recent[-1])

    def spread(self, steps: np.ndarray) -> np.ndarray:
        """The standard deviation of the forecast at each step."""
        return math.sqrt(self.squares / (self.seen - 1)) * np.sqrt(steps) if self.seen > 1 else np.zeros(len(steps))

    def state(self) -> dict[str, list[float]]:
        kept = {k: v for k, v in vars(self).items() if k not in ("params", "season", "alpha", "keep", "weights")}
        return {k: [float(x) for x in (v if isinstance(v, list) else [v])] for k, v in kept.items()}

    def restore(self, state: dict[str, Iterable[float]]) -> None:
        for name, values in state.items():
            values = [float(v) for v in values]
            setattr(self, name, values if isinstance(vars(self)[name], list) else values[0])


class Season(Candidate):
    """Repeats the last season; the newest value while there is less than one."""

    def __init__(self, *args):
        super().__init__(*args)
        self.keep = self.season

    def next(self) -> float:
        return self.recent[0] if len(self.recent) == self.season else self.recent[-1]

    def ahead(self, weekdays: np.ndarray, origin: int) -> np.ndarray:
        whole = len(self.recent) == self.season
        return np.resize(self.recent if whole else self.recent[-1:], len(weekdays))

    def spread(self, steps: np.ndarray) -> np.ndarray:
        return super().spread((steps - 1) // self.season + 1)


class Level(Candidate):
    """Simple exponential smoothing."""

    def __init__(self, *args):
        super().__init__(*args)
        self.level = 0.0

    def next(self) -> float:
        return self.level

    def learn(self, value: float, error: float) -> None:
        self.level = self.level + self.alpha * (value - self.level) if self.seen else value

    def ahead(self, weekdays: np.ndarray, origin: int) -> np.ndarray:
        return np.full(len(weekdays), self.level)


class Theta(Level):
    """The smoothed level plus half of the fitted trend."""

    def drift(self, steps: np.ndarray | int) -> np.ndarray | float:
        return self.params["slope"] / 2 * (steps - 1 + (1 - (1 - self.alpha) ** self.seen) / self.alpha)

    def next(self) -> float:
        return self.level + self.drift(1)

    def ahead(self, weekdays: np.ndarray, origin: int) -> np.ndarray:
        return self.level + self.drift(np.arange(1, len(weekdays) + 1))


class Smoothing(Level):
    """Additive exponential smoothing with level, trend and season."""

    def __init__(self, *args):
        super().__init__(*args)
        self.trend, self.seasonal = 0.0, [0.0] * self.season

    def next(self) -> float:
        return self.level + self.trend + self.seasonal[int(self.seen) % self.season]

    def learn(self, value: float, error: float) -> None:
        if not self.seen:
            self.level = value
            return
        alpha, beta, gamma = (self.params[p] for p in ("alpha", "beta", "gamma"))
        self.level += self.trend + alpha * error
        self.trend += alpha * beta * error
        self.seasonal[int(self.seen) % self.season] += gamma * error

    def ahead(self, weekdays: np.ndarray, origin: int) -> np.ndarray:
        steps = np.arange(1, len(weekdays) + 1)
        return self.level + steps * self.trend + np.array(self.seasonal)[(int(self.seen) - 1 + steps) % self.season]


class Arima(Candidate):
    """ARIMA of any order: the newest differences and errors carry on.

    ``levels`` holds the newest value and its differences up to the ``d``-th, whose newest ``p``
    values are ``changes``.
    """

    def __init__(self, *args):
        super().__init__(*args)
        self.weights = kernels.arima_weights(self.params)
        phi, theta, _, _ = self.weights
        self.levels, self.changes, self.errors = [], [0.0] * len(phi), [0.0] * len(theta)

    def next(self) -> float:
        phi, theta, d, const = self.weights
        return sum(self.levels[:d]) + kernels.arma_next(self.changes, self.errors, phi, theta, const)

    def learn(self, value: float, error: float) -> None:
        phi, theta, d, _ = self.weights
        levels = [value]
        for before in self.levels[:d]:
            levels.append(levels[-1] - before)
        self.levels = levels
        if phi and len(levels) > d:
            self.changes = [*self.changes[1:], levels[d]]
        if theta:
            # The first values have nothing to be compared with.
            self.errors = [*self.errors[1:], error if self.seen >= len(phi) + d else 0.0]

    def ahead(self, weekdays: np.ndarray, origin: int) -> np.ndarray:
        phi, theta, d, const = self.weights
        return kernels.integrate(kernels.arma_ahead(self.changes, self.errors, phi, theta, const, len(weekdays)), self.levels[:d])


class Regressor(Candidate):
    """The regressor shared by all series, which looks back 30 rows.

    Its spread follows from the changes between rows, since forecasting every past row again
    would take as long as the training."""

    keep = 31

    def ahead(self, weekdays: np.ndarray, origin: int) -> np.ndarray:
        return kernels.regressor_path(np.array(self.recent), weekdays, self.params, origin)


CANDIDATES = {
    "Naive": Candidate, "SeasonalNaive": Season, "SES": Level, "Theta": Theta, "ETS": Smoothing, "ARIMA": Arima,
    "DirectTabular": Regressor,
}


def candidate(name: str, params: dict | None, season: int = 7, alpha: float = 0.5) -> Candidate:
    """The named candidate with parameters from its fit; one that could not be fitted repeats the newest value."""
    own = {k: v for k, v in dict(params or {}).items() if v is not None and not math.isnan(v)}
    needs = {"Theta": 1, "ETS": 3, "ARIMA": 1, "DirectTabular": 1}.get(name, 0)
    return (CANDIDATES[name] if len(own) >= needs else Candidate)(own, season, alpha)


def end_states(fits: DataFrame, history: DataFrame, calendar: str = "daily") -> DataFrame:
    """The state of every fit at the end of ``history`` (``item_id, timestamp, target``).

    ``fits`` are those of one fold and model. Items without a fit or without any price have
    no state.
    """

    def run(own: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.dropna(subset="target").sort_values("day")
        made = []
        for fit in own.itertuples() if len(rows) else ():
            moving = candidate(fit.member, fit.params, SEASONS[calendar])
            moving.add(rows["target"].tolist())
            until = np.datetime64(int(rows["day"].iat[-1]), "D").astype(object)
            made.append((fit.item_id, fit.member, fit.weight, until, moving.params, moving.state()))
        return pd.DataFrame(made, columns=["item_id", "member", "weight", "until", "params", "state"])

    own = fits.select("item_id", "member", "weight", "params").groupBy("item_id")
    # Day numbers, because pandas makes an object of every date.
    rows = history.select("item_id", F.unix_date("timestamp").alias("day"), "target").groupBy("item_id")
    return own.cogroup(rows).applyInPandas(run, STATE_SCHEMA)


def rows_since(history: DataFrame, states: DataFrame) -> DataFrame:
    """The rows of ``history`` after each item's state, and all rows of items without a state."""
    ends = states.groupBy("item_id").agg(F.max("until").alias("_until"))
    later = F.col("_until").isNull() | (F.col("timestamp") > F.col("_until"))
    return history.select("item_id", "timestamp", "target").join(ends, "item_id", "left").where(later).drop("_until")


def forecast_from_states(
    states: DataFrame, since: DataFrame, horizon: int = 30, calendar: str = "daily", every_row: bool = False
) -> DataFrame:
    """Forecasts past the newest row of each item, or past every row of ``since`` with ``every_row``.

    ``since`` (``item_id, timestamp, target``) holds the rows after the states' end; earlier ones
    only tell that an item exists. Returns ``item_id, issued_on, step, timestamp, mean`` and
    Gaussian bands ``q10`` to ``q90``, all NULL for items without a state.
    """

    def run(own: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("timestamp")
        members = []
        for row in own.itertuples():
            moving = candidate(row.member, row.params, SEASONS[calendar])
            moving.restore(dict(row.state))
            members.append((row.weight, moving))
        until = own["until"].iat[0] if len(own) else None
        parts = []
        for date, value in zip(rows["timestamp"], rows["target"]):
            if not pd.isna(value) and (until is None or date > until):
                for _, moving in members:
                    moving.add([value])
            if every_row:
                parts.append(_issue(members, date, horizon, calendar))
        if not every_row:
            newest = max([*rows["timestamp"].tail(1), *own["until"].head(1)])
            parts.append(_issue(members, newest, horizon, calendar))
        if not parts:
            return pd.DataFrame(columns=[c.split()[0] for c in FORECAST_SCHEMA.split(", ")])
        out = pd.DataFrame({name: np.concatenate([part[name] for part in parts]) for name in parts[0]})
        out.insert(0, "item_id", (own if len(own) else rows)["item_id"].iat[0])
        return out

    # States and new rows are few bytes for many forecasts, so their tasks must not be merged by size.
    return (
        by_item(states).groupBy("item_id")
        .cogroup(by_item(since.select("item_id", "timestamp", "target")).groupBy("item_id"))
        .applyInPandas(run, FORECAST_SCHEMA)
    )


def _issue(members: list[tuple[float, Candidate]], date: object, horizon: int, calendar: str) -> dict[str, np.ndarray]:
    """The columns of one forecast of ``horizon`` steps after ``date``."""
    steps = np.arange(1, horizon + 1)
    day = np.datetime64(date, "D")
    dates = day + steps if calendar == "daily" else np.busday_offset(day, steps, roll="backward")
    # 1970-01-01 was a Thursday; days count from 1 = Sunday.
    weekdays = (dates.astype(int) + 4) % 7 + 1
    issued = np.full(horizon, day.astype(object), dtype=object)
    out = {"issued_on": issued, "step": steps, "timestamp": dates.astype(object)}
    if not members:
        return out | {name: np.full(horizon, None) for name in ("mean", *NORMAL_QUANTILES)}
    paths = [(w, m.ahead(weekdays, int((day.astype(int) + 4) % 7 + 1)), m.spread(steps)) for w, m in members]
    out["mean"] = sum(w * mean for w, mean, _ in paths)
    z = np.array([*NORMAL_QUANTILES.values()])[:, None]
    return out | dict(zip(NORMAL_QUANTILES, sum(w * (mean + z * spread) for w, mean, spread in paths)))
