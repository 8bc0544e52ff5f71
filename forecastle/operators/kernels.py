"""NumPy kernels run inside tasks, on a few series at a time.

Each kernel gets items' whole series (one row per grid date, bounded by the calendar
span) and the list of fold origins (index of each fold's newest training row). Because every
fold trains on a prefix of the same series, one pass over the series gives each fold's
fitted state and in-sample error at its origin. Kernels that go through a series row by row take
many series in each step, since a NumPy call costs far more than the few numbers of one series.
"""

from __future__ import annotations

import numpy as np

# Parameter grid of the additive exponential smoothing search: level weights, trend weights
# (0 = no trend) and seasonal weights (0 = no season).
ETS_ALPHAS = (0.1, 0.2, 0.3, 0.5, 0.7, 0.9)
ETS_BETAS = (0.0, 0.05, 0.2)
ETS_GAMMAS = (0.0, 0.1, 0.3)

# Relative price changes beyond this count as this much in the shared regressor. Series that
# come near zero would otherwise decide the fit of all.
LARGEST_CHANGE = 0.3


def ets_grid() -> np.ndarray:
    return np.array([(a, b, g) for a in ETS_ALPHAS for b in ETS_BETAS for g in ETS_GAMMAS], dtype=float)


def ets_search(y: np.ndarray, origins: list[int], horizon: int, season: int) -> list[dict]:
    """``ets_search_all`` of one series."""
    return ets_search_all([y], [origins], horizon, season)[0]


def ets_search_all(series: list[np.ndarray], origins: list[list[int]], horizon: int, season: int) -> list[list[dict]]:
    """Additive Holt-Winters in error-correction form, all series and grid points at once.

    ``yhat[t] = l + b + s[t-m]``, ``e = y[t] - yhat``, ``l <- l + b + a*e``,
    ``b <- b + a*beta*e``, ``s[t] <- s[t-m] + gamma*e``; start ``l = y[0]``, ``b = 0``,
    ``s = 0``. For each origin, the grid point with the least squared one-step error up to
    the origin is kept; its forecast is ``l + h*b + s[T + h - m*ceil(h/m)]``.
    """
    grid = ets_grid()
    alpha, beta, gamma = grid[:, 0], grid[:, 1], grid[:, 2]
    # The longest series comes first, so that those still running at any time stand together.
    known = [i for i, y in enumerate(series) if len(y) and not np.isnan(y).all()]
    known.sort(key=lambda i: -len(series[i]))
    lengths = np.array([len(series[i]) for i in known], dtype=int)
    values = np.zeros((lengths.max(initial=1), len(known), 1))
    for column, i in enumerate(known):
        values[: len(series[i]), column, 0] = series[i]
    wanted: dict[int, list[int]] = {}
    for column, i in enumerate(known):
        for origin in set(origins[i]):
            wanted.setdefault(origin, []).append(column)

    level = np.repeat(values[0], len(grid), axis=1)
    trend, sse = np.zeros_like(level), np.zeros_like(level)
    seas = np.zeros((season, *level.shape))
    states: dict[tuple[int, int], tuple] = {}
    for t in range(len(values)):
        if t:
            n = int(np.searchsorted(-lengths, -t))  # series with more than t values
            now, slope, repeated = level[:n], trend[:n], seas[t % season, :n]
            now += slope
            err = values[t, :n] - (now + repeated)
            sse[:n] += err * err
            now += alpha * err
            slope += alpha * beta * err
            repeated += gamma * err
        for c in wanted.get(t, ()):
            states[known[c], t] = (level[c].copy(), trend[c].copy(), seas[:, c].copy(), sse[c].copy())

    steps = np.arange(1, horizon + 1)

    def result(i: int, t: int) -> dict:
        if i not in fitted:
            return dict(origin=t, mean=[np.nan] * horizon, sigma=np.nan, alpha=np.nan, beta=np.nan, gamma=np.nan)
        lv, tr, ss, err_sum = states[i, t]
        best = int(np.argmin(err_sum)) if t > 0 else 0
        mean = lv[best] + steps * tr[best] + ss[(t + steps) % season, best]
        sigma = float(np.sqrt(err_sum[best] / t)) if t > 0 else np.nan
        return dict(origin=t, mean=mean.tolist(), sigma=sigma, alpha=alpha[best], beta=beta[best], gamma=gamma[best])

    fitted = set(known)
    return [[result(i, t) for t in own] for i, own in enumerate(origins)]


def _lstsq(x: np.ndarray, z: np.ndarray) -> np.ndarray | None:
    if x.shape[0] <= x.shape[1]:
        return None
    coef, _, rank, _ = np.linalg.lstsq(x, z, rcond=None)
    return coef if rank == x.shape[1] else None


def differences(y: np.ndarray, d: int) -> list[np.ndarray]:
    """``y`` and its differences up to the ``d``-th."""
    levels = [y]
    for _ in range(d):
        levels.append(np.diff(levels[-1]))
    return levels


def arima_weights(params: dict[str, float]) -> tuple[list[float], list[float], int, float]:
    """AR weights, MA weights, number of differences and constant of an ARIMA model's parameters.

    The weights of lag 1 are called ``phi`` and ``theta``, later ones ``phi2``, ``theta2`` and so on.
    """

    def listed(name: str) -> list[float]:
        names = [name, *(f"{name}{lag}" for lag in range(2, len(params) + 1))]
        return [params[n] for n in names if n in params]

    return listed("phi"), listed("theta"), int(params.get("d", 1)), params.get("const", 0.0)


def _dies_out(weights: np.ndarray) -> bool:
    """Whether ``x[t] = sum(weights[j] * x[t-1-j])`` tends to zero from any start."""
    return bool((np.abs(np.roots([1.0, *-weights])) < 1).all())


def arima(y: np.ndarray, horizon: int, order: tuple[int, int, int] = (1, 1, 1), long_ar: int = 10) -> dict:
    """``arima_all`` of one series."""
    return arima_all([y], horizon, order, long_ar)[0]


def arima_all(series: list[np.ndarray], horizon: int, order: tuple[int, int, int] = (1, 1, 1), long_ar: int = 10) -> list[dict]:
    """An ARIMA model of the given order for each series, with its forecast.

    Falls back to repeating the last value when a fit is singular or not stable and invertible."""
    params = [arima_fit(y, order, long_ar) for y in series]
    paths = iter(arima_paths([y for y, own in zip(series, params) if own], [own for own in params if own], horizon))
    out = []
    for y, own in zip(series, params):
        mean, sigma = next(paths) if own else (np.full(horizon, y[-1]), np.nan)
        out.append(dict(mean=mean.tolist(), params=own, sigma=sigma, fallback=not own))
    return out


def arima_fit(y: np.ndarray, order: tuple[int, int, int], long_ar: int = 10) -> dict[str, float]:
    """Parameters of ARIMA(p, d, q), fitted by the two regressions of Hannan and Rissanen.

    1. Difference ``d`` times; fit a long AR(``long_ar``) by least squares and keep its residuals.
       Without an MA part (``q = 0``) this step is left out.
    2. Regress ``z[t]`` on its own last ``p`` values and the last ``q`` residuals.
    Only for ``d = 0`` do both have a constant. Empty if a fit is singular or not stable and invertible.
    """
    p, d, q = order
    skip = long_ar if q else 0
    if np.isnan(y).any() or len(y) < skip + d + max(p, q) + 2:
        return {}
    z = differences(y, d)[-1]
    n = len(z)

    def lagged(values: np.ndarray, lags: int, start: int) -> list[np.ndarray]:
        return [values[start - j : n - j] for j in range(1, lags + 1)]

    def constant(start: int) -> list[np.ndarray]:
        return [np.ones(n - start)] if d == 0 else []

    resid = np.zeros(n)
    if q:
        lags = np.column_stack(lagged(z, long_ar, long_ar) + constant(long_ar))
        ar = _lstsq(lags, z[long_ar:])
        if ar is None:
            return {}
        resid[long_ar:] = z[long_ar:] - lags @ ar
    start = skip + max(p, q)
    columns = lagged(z, p, start) + lagged(resid, q, start) + constant(start)
    coef = _lstsq(np.column_stack(columns), z[start:]) if columns else np.empty(0)
    if coef is None or not _dies_out(coef[:p]) or not _dies_out(-coef[p : p + q]):
        return {}
    names = [f"{name}{lag if lag > 1 else ''}" for name, lags in (("phi", p), ("theta", q)) for lag in range(1, lags + 1)]
    return dict(zip([*names, "const"], coef.tolist())) | {"d": float(d)}


def arima_path(y: np.ndarray, params: dict[str, float], horizon: int) -> tuple[np.ndarray, float]:
    """``arima_paths`` of one series."""
    return arima_paths([y], [params], horizon)[0]


def arima_paths(series: list[np.ndarray], params: list[dict[str, float]], horizon: int) -> list[tuple[np.ndarray, float]]:
    """For each series, the forecast of an ARIMA model with given parameters, which recurses on the
    differences and is integrated from the last values, and the model's one-step residual spread."""
    weights = [arima_weights(own) for own in params]
    levels = [differences(y, d) for y, (_, _, d, _) in zip(series, weights)]
    unexplained = []
    for (phi, _, d, const), (*_, z) in zip(weights, levels):
        # The first values have nothing to be compared with.
        first = max(len(phi), 1 - d)
        own = z[first:] - const
        for lag, weight in enumerate(phi, 1):
            own = own - weight * z[first - lag : len(z) - lag]
        unexplained.append(own)
    out = []
    for (phi, theta, d, const), level, errors in zip(weights, levels, _errors(unexplained, [theta for _, theta, _, _ in weights])):
        sigma = float(np.sqrt(np.mean(errors**2))) if len(errors) else np.nan
        newest = [0.0] * len(theta) + errors.tolist()
        ahead = arma_ahead(
            level[-1][len(level[-1]) - len(phi) :].tolist(), newest[len(newest) - len(theta) :], phi, theta, const, horizon
        )
        out.append((integrate(ahead, [values[-1] for values in level[:d]]), sigma))
    return out


def _errors(unexplained: list[np.ndarray], thetas: list[list[float]]) -> list[np.ndarray]:
    """What remains of each series once its own earlier errors, weighted by ``thetas``, are taken off."""
    lags = max(map(len, thetas), default=0)
    if not lags:
        return unexplained
    weights = np.zeros((lags, len(thetas)))
    errors = np.zeros((lags + max(map(len, unexplained)), len(thetas)))
    for i, (own, theta) in enumerate(zip(unexplained, thetas)):
        weights[: len(theta), i] = theta
        errors[lags : lags + len(own), i] = own
    for t in range(lags, len(errors)):
        for lag in range(1, lags + 1):
            errors[t] -= weights[lag - 1] * errors[t - lag]
    return [errors[lags : lags + len(own), i].copy() for i, own in enumerate(unexplained)]


def arma_next(values: list[float], errors: list[float], phi: list[float], theta: list[float], const: float) -> float:
    """The value an ARMA process is expected to take after the given ones, the newest being last."""
    for lag, weight in enumerate(phi, 1):
        const += weight * values[-lag]
    for lag, weight in enumerate(theta, 1):
        const += weight * errors[-lag]
    return const


def arma_ahead(
    values: list[float], errors: list[float], phi: list[float], theta: list[float], const: float, horizon: int
) -> np.ndarray:
    """The next ``horizon`` values of an ARMA process, each in place of the one not known yet."""
    values, errors, made = list(values), list(errors), []
    for _ in range(horizon):
        made.append(arma_next(values, errors, phi, theta, const))
        values.append(made[-1])
        errors.append(0.0)
    return np.array(made)


def integrate(ahead: np.ndarray, last: list[float]) -> np.ndarray:
    """Undo differencing: ``last`` has the newest value of the series and of each lower difference."""
    for value in reversed(last):
        ahead = value + np.cumsum(ahead)
    return ahead


# Orders that the search compares. All difference once, so that their errors are comparable.
ARIMA_ORDERS = ((0, 1, 0), (1, 1, 0), (2, 1, 0), (0, 1, 1), (0, 1, 2), (1, 1, 1), (2, 1, 1), (1, 1, 2))


def arima_search(y: np.ndarray, horizon: int, orders: tuple[tuple[int, int, int], ...] = ARIMA_ORDERS) -> dict:
    """``arima_search_all`` of one series."""
    return arima_search_all([y], horizon, orders)[0]


def arima_search_all(
    series: list[np.ndarray], horizon: int, orders: tuple[tuple[int, int, int], ...] = ARIMA_ORDERS
) -> list[dict]:
    """For each series, the ARIMA model among ``orders`` with the least Bayesian information criterion.

    Orders that can't be fitted are left out. The result also has the ``order`` chosen, which is
    None if none could be fitted.
    """
    best = [fit | dict(params={}, fallback=True, order=None) for fit in arima_all(series, horizon, (0, 1, 0))]
    least = [np.inf] * len(series)
    for order in orders:
        for i, fit in enumerate(arima_all(series, horizon, order)):
            if fit["fallback"] or np.isnan(fit["sigma"]):
                continue
            n = len(series[i]) - order[1]
            cost = n * np.log(max(fit["sigma"] ** 2, 1e-300)) + (order[0] + order[2] + (order[1] == 0)) * np.log(n)
            if cost < least[i]:
                best[i], least[i] = fit | dict(order=order), cost
    return best


def regressor_path(y: np.ndarray, weekdays: np.ndarray, coef: dict[str, float], origin: int) -> np.ndarray:
    """The shared regressor's forecast from the newest row, with given coefficients.

    ``weekdays`` has each target date's ``dayofweek`` (1 = Sunday), ``origin`` that of the newest row. A return that the series
    is too short for counts as zero, and larger ones count as ``LARGEST_CHANGE``.
    """
    change = [y[-1] / y[-1 - k] - 1 if len(y) > k and y[-1 - k] != 0 else 0.0 for k in (1, 7, 30)]
    change = np.clip(change, -LARGEST_CHANGE, LARGEST_CHANGE)
    hs = np.arange(1, len(weekdays) + 1) / 30.0
    r1, r7, r30 = change
    relative = coef["one"] + coef["r1"] * r1 + coef["r7"] * r7 + coef["r30"] * r30
    relative = relative + hs * (coef["h"] + coef["h_r7"] * r7 + coef["h_r30"] * r30)
    relative = relative + np.array([coef[f"d{d - 1}"] if d >= 2 else 0.0 for d in weekdays])
    return y[-1] * (1 + relative + (coef[f"o{origin - 1}"] if origin >= 2 else 0.0))


def regressor_sums(y: np.ndarray, groups: np.ndarray, horizon: int) -> np.ndarray:
    """What one series adds to the normal equations of the shared regressor.

    Examples are pairs of a row and one of the next ``horizon`` rows, whose relative change is the
    label. With ``z = (1, r1, r7, r30)`` of the earlier row, the result has for each step and group
    the sums of ``z[i] * z[j]`` (``i <= j``) and of ``z[i]`` times the label. ``groups`` numbers the
    later rows; those with -1 are no labels.
    """

    def bounded(change: np.ndarray) -> np.ndarray:
        return np.fmax(np.fmin(change, LARGEST_CHANGE), -LARGEST_CHANGE)

    n = len(y)
    groups = np.where(np.isnan(y), 0, groups + 1)
    z, complete = np.ones((4, n)), ~np.isnan(y) & (y != 0)
    with np.errstate(all="ignore"):
        for own, back in zip(z[1:], (1, 7, 30)):
            before = np.concatenate([np.full(min(back, n), np.nan), y[:-back]])
            complete &= ~np.isnan(before) & (before != 0)
            own[:] = bounded(y / before - 1)
        z[:, ~complete] = 0.0
        squares = [z[i] * z[j] for i in range(4) for j in range(i, 4)]
        sums = np.zeros((horizon, groups.max(initial=0) + 1, len(squares) + len(z)))
        for h in range(1, min(horizon, n - 1) + 1):
            labels = bounded(y[h:] / y[:-h] - 1)
            columns = [own[:-h] for own in squares] + [own[:-h] * labels for own in z]
            for i, column in enumerate(columns):
                sums[h - 1, :, i] = np.bincount(groups[h:], column, sums.shape[1])
    return sums[:, 1:]
