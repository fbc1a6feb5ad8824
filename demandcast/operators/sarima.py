"""Seasonal ARIMA (p<=2, d=1, q<=2)(1, 1, 1, m) without a constant.

With backshift ``B`` and ``w = (1 - B)(1 - B^m) y``::

    (1 - p1 B - p2 B^2)(1 - P B^m) w[t] = (1 + q1 B + q2 B^2)(1 + Q B^m) e[t]

Residuals run forward over the differenced series with earlier ``w`` and
``e`` taken as 0 (conditional sum of squares).  Forecasts set future ``e`` to
0, extend ``w`` by the same equation and undo both differences.

Fitting minimizes the conditional sum of squares over the six coefficients
with damped Gauss-Newton (Levenberg-Marquardt) steps from a zero start.  A
step that makes the residuals non-finite is rejected; a series whose fit
never becomes finite is reported with status ``failed`` instead of failing
the job.  Series are fitted together: the recursion over time runs once for a
whole stack of them, and each keeps its own damping.  Since earlier ``w`` count
as 0 anyway, zeros before a shorter series bring it to the length of the others.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.series import step_after
from demandcast.operators import grouped

COEFFICIENTS = ["phi1", "phi2", "theta1", "theta2", "sphi", "stheta"]


# Series fitted together in one pass (bounds the memory of a pass).
CHUNK = 64


def difference(y: np.ndarray, m: int) -> np.ndarray:
    """``w[t] = y[t] - y[t-1] - y[t-m] + y[t-m-1]`` for ``t >= m + 1`` (0-based), along the last axis."""
    y = np.asarray(y, dtype=float)
    n = y.shape[-1]
    return y[..., m + 1 :] - y[..., m:-1] - y[..., 1 : n - m] + y[..., : n - m - 1]


def residuals(w: np.ndarray, c: np.ndarray, m: int) -> np.ndarray:
    """Conditional residuals ``e`` of differenced series ``w`` (time last) under coefficients ``c`` (six, last).

    All other axes are matched up as NumPy does, so that one call takes many
    series, many coefficients or both.
    """
    w = np.moveaxis(np.asarray(w, dtype=float), -1, 0)
    p1, p2, q1, q2, sp, sq = np.moveaxis(np.asarray(c, dtype=float), -1, 0)
    n = len(w)
    v = np.broadcast_to(w, (n, *np.broadcast_shapes(w.shape[1:], p1.shape))).copy()
    v[m:] -= sp * w[: n - m] if n > m else 0.0
    e = v.copy()
    e[1:] -= p1 * v[:-1]
    e[2:] -= p2 * v[:-2]
    # The seasonal moving average looks back a whole season, so a season goes at once.
    for t in range(m, n, m):
        e[t : t + m] -= sq * e[t - m : min(t, n - m)]
    if np.any(q1) or np.any(q2):
        e[1:2] -= q1 * e[:1]
        term = np.empty(e.shape[1:])
        for t in range(2, n):
            now = e[t, ...]
            np.multiply(q1, e[t - 1], out=term)
            now -= term
            np.multiply(q2, e[t - 2], out=term)
            now -= term
    return np.moveaxis(e, 0, -1)


def forecast(y: np.ndarray, c: np.ndarray, m: int, horizon: int) -> np.ndarray:
    """Point forecasts ``y[T+1..T+horizon]`` from whole training series (time last)."""
    y = np.asarray(y, dtype=float)
    return _extend(y, difference(y, m), c, m, horizon)


def _extend(y: np.ndarray, w: np.ndarray, c: np.ndarray, m: int, horizon: int) -> np.ndarray:
    """Point forecasts from differenced series ``w`` and at least the last ``m + 1`` values ``y``."""
    e = residuals(w, c, m)
    p1, p2, q1, q2, sp, sq = np.moveaxis(np.asarray(c, dtype=float), -1, 0)
    ar = {1: p1, 2: p2, m: sp, m + 1: -p1 * sp, m + 2: -p2 * sp}
    ma = {1: q1, 2: q2, m: sq, m + 1: q1 * sq, m + 2: q2 * sq}

    # Zeros before the first difference and for the residuals to come.
    def padded(x):
        return np.concatenate([np.zeros((*x.shape[:-1], m + 2)), x, np.zeros((*x.shape[:-1], horizon))], axis=-1)

    first = m + 2 + w.shape[-1]
    w, e = padded(w), padded(e)
    y = np.concatenate([y, np.zeros((*y.shape[:-1], horizon))], axis=-1)
    end = y.shape[-1] - horizon
    for h in range(horizon):
        t, i = end + h, first + h
        w[..., i] = sum(a * w[..., i - k] for k, a in ar.items()) + sum(b * e[..., i - k] for k, b in ma.items())
        y[..., t] = w[..., i] + y[..., t - 1] + y[..., t - m] - y[..., t - m - 1]
    return y[..., end:]


def _solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solutions of many small systems; NaN for those without one."""
    try:
        return np.linalg.solve(a, b[..., None])[..., 0]
    except np.linalg.LinAlgError:
        if len(a) == 1:
            return np.full_like(b, np.nan)
        return np.concatenate([_solve(a[i : i + 1], b[i : i + 1]) for i in range(len(a))])


def fit(y: np.ndarray, m: int, max_iter: int = 60, tol: float = 1e-9):
    """Least conditional sum of squares; returns ``(coefficients, css, ok)``, for one series or a stack of them."""
    y = np.asarray(y, dtype=float)
    if y.ndim == 1:
        c, f, ok = fit(y[None], m, max_iter, tol)
        return c[0], float(f[0]), bool(ok[0])
    with np.errstate(all="ignore"):
        return _fit_stack(difference(y, m), m, max_iter, tol)


def stack_differences(ys: Sequence[np.ndarray], m: int) -> np.ndarray:
    """The differenced series as rows that end together, with zeros before the shorter ones."""
    rows = [difference(y, m) for y in ys]
    out = np.zeros((len(rows), max(map(len, rows))))
    for row, w in zip(out, rows):
        row[len(row) - len(w) :] = w
    return out


def _fit_stack(w: np.ndarray, m: int, max_iter: int = 60, tol: float = 1e-9):
    h = 1e-6
    c = np.zeros((len(w), 6))
    r = residuals(w, c, m)
    f = np.einsum("st,st->s", r, r)
    lam = np.full(len(w), 1e-3)
    converged = np.zeros(len(w), dtype=bool)
    active = np.flatnonzero(np.isfinite(f))
    for _ in range(max_iter):
        if not len(active):
            break
        nudged = residuals(w[active, None], c[active, None] + h * np.eye(6), m)
        jac = (nudged - r[active, None]) / h
        finite = np.isfinite(jac).all(axis=(1, 2))
        active, jac = active[finite], jac[finite]
        jtj = jac @ jac.transpose(0, 2, 1)
        g = np.einsum("sit,st->si", jac, r[active])
        scale = np.einsum("sii->si", jtj) + 1e-12
        # Positions in ``active`` still without a step that lowers the sum of squares.
        trying = np.arange(len(active))
        for _ in range(10):
            if not len(trying):
                break
            s = active[trying]
            damping = (lam[s, None] * scale[trying])[:, :, None] * np.eye(6)
            tried = c[s] + _solve(jtj[trying] + damping, -g[trying])
            r_new = residuals(w[s], tried, m)
            f_new = np.einsum("st,st->s", r_new, r_new)
            better = np.isfinite(f_new) & (f_new < f[s])
            won = s[better]
            converged[won] = (f[won] - f_new[better]) <= tol * np.maximum(f[won], 1e-300)
            c[won], f[won], r[won] = tried[better], f_new[better], r_new[better]
            lam[won] = np.maximum(lam[won] / 3, 1e-12)
            trying = trying[~better]
            lam[active[trying]] *= 10
        converged[active[trying]] = True
        active = active[~converged[active]]
    return c, f, converged & np.isfinite(f)


def _batch_fn(keys, m, horizon, fixed, min_train):
    out_cols = [*keys, "h", "origin", "yhat", *COEFFICIENTS, "css", "status"]

    def without_forecast(series, status):
        """One row for each series, or none where coefficients are fixed."""
        rows = [{**dict(zip(keys, key)), "origin": origin, "status": status} for key, _, origin in series]
        return pd.DataFrame([] if fixed is not None else rows, columns=out_cols)

    def fit_chunk(series):
        w = stack_differences([y for _, y, _ in series], m)
        with np.errstate(all="ignore"):
            if fixed is None:
                coef, css, ok = _fit_stack(w, m)
            else:
                coef = np.tile(np.array(fixed, dtype=float), (len(w), 1))
                css, ok = np.square(residuals(w, coef, m)).sum(axis=1), np.ones(len(w), dtype=bool)
            yhat = _extend(np.stack([y[-m - 1 :] for _, y, _ in series]), w, coef, m, horizon)
        ok = ok & np.isfinite(yhat).all(axis=1)
        done = [one for one, good in zip(series, ok) if good]
        out = {k: np.repeat(np.array([key[i] for key, _, _ in done], dtype=object), horizon) for i, k in enumerate(keys)}
        out["h"] = np.tile(np.arange(1, horizon + 1, dtype="int32"), len(done))
        out["origin"] = np.repeat(np.array([origin for _, _, origin in done], dtype="datetime64[us]"), horizon)
        out["yhat"] = yhat[ok].ravel()
        out.update({name: np.repeat(coef[ok, i], horizon) for i, name in enumerate(COEFFICIENTS)})
        out["css"], out["status"] = np.repeat(css[ok], horizon), "ok"
        return [pd.DataFrame(out)[out_cols], without_forecast([one for one, good in zip(series, ok) if not good], "failed")]

    def fn(rows: pd.DataFrame) -> pd.DataFrame:
        too_short, failed, ready = [], [], []
        for key, part in rows.groupby(keys, sort=False, dropna=False):
            y = part["y"].to_numpy(dtype=float)
            one = (key if isinstance(key, tuple) else (key,), y, part["ts"].iloc[-1])
            if len(y) < min_train:
                too_short.append(one)
            elif not np.all(np.isfinite(y)):
                failed.append(one)
            else:
                ready.append(one)
        outs = [without_forecast(too_short, "too_short"), without_forecast(failed, "failed")]
        ready.sort(key=lambda one: len(one[1]))
        for i in range(0, len(ready), CHUNK):
            outs += fit_chunk(ready[i : i + CHUNK])
        outs = [out for out in outs if len(out)]
        return pd.concat(outs, ignore_index=True) if outs else pd.DataFrame(columns=out_cols)

    return fn


def sarima(
    train: DataFrame,
    keys: Sequence[str],
    season: int,
    horizon: int,
    step_seconds: int,
    fixed: Sequence[float] | None = None,
    min_train: int | None = None,
) -> DataFrame:
    """Fit (or apply ``fixed`` coefficients) per series and forecast ``horizon`` steps.

    Returns ``keys..., h, ts, yhat, phi1, phi2, theta1, theta2, sphi, stheta,
    css, status``.  Series shorter than ``min_train`` (default ``2m + 2``)
    give one ``too_short`` row, or nothing when coefficients are fixed.
    """
    keys = list(keys)
    gkeys = keys or ["_series"]
    data = train.select(*keys, "ts", "y")
    if not keys:
        data = data.withColumn("_series", F.lit(0))
    key_fields = ", ".join(f"`{k}` {data.schema[k].dataType.simpleString()}" for k in gkeys)
    coef_fields = ", ".join(f"{c} double" for c in COEFFICIENTS)
    schema = f"{key_fields}, h int, origin timestamp_ntz, yhat double, {coef_fields}, css double, status string"
    need = min_train if min_train is not None else 2 * season + 2
    fn = _batch_fn(gkeys, season, horizon, fixed, need)
    out = grouped.map_series_batches(data, gkeys, ["ts"], fn, schema)
    out = out.withColumn("ts", F.when(F.col("h").isNotNull(), step_after(F.col("origin"), F.col("h"), step_seconds)))
    return out.select(*keys, "h", "ts", "yhat", *COEFFICIENTS, "css", "status")
