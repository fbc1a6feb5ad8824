"""Additive Holt-Winters (trend and season, undamped) for many series.

Model, with level ``l``, trend ``b``, season ``s`` and period ``m``::

    fit[t] = l[t-1] + b[t-1] + s[t-m]
    l[t]   = a (y[t] - s[t-m]) + (1-a) (l[t-1] + b[t-1])
    b[t]   = b_ (l[t] - l[t-1]) + (1-b_) b[t-1]
    s[t]   = g (y[t] - l[t-1] - b[t-1]) + (1-g) s[t-m]
    yhat[T+h] = l[T] + h b[T] + s[T + h - m ceil(h/m)]

The initial state comes from the first two seasons: ``l0`` is the mean of
season one, ``b0`` the mean of season two minus ``l0`` over ``m``, and the
season terms used at ``t = 1..m`` are ``y[t] - l0``.

Weights are chosen by least one-step squared error over a fixed grid
``a = i/10, b_ = j/10, g = k/10`` with ``0 <= j <= i`` and ``k <= 10 - i``;
ties go to the smaller ``a``, then ``b_``, then ``g``.  One series is one
group of a grouped map; inside it the recursion runs once over time with all
grid points as a NumPy vector, so the cost per series is one pass over its
history.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.series import step_after
from demandcast.operators import grouped


def smoothing_grid(steps: int = 10) -> np.ndarray:
    """Rows ``(alpha, beta, gamma)`` in ascending lexicographic order."""
    rows = [
        (i / steps, j / steps, k / steps)
        for i in range(steps + 1)
        for j in range(i + 1)
        for k in range(steps - i + 1)
    ]
    return np.array(rows, dtype=float)


def run(
    y: np.ndarray,
    m: int,
    params: np.ndarray,
    state: tuple[float, float, np.ndarray] | None = None,
    lengths: Sequence[int] | None = None,
):
    """Run the recursion for every parameter row at once.

    ``y`` is one series (``T``) or a stack of series (``S x T``).  Series of a
    stack may end early: ``lengths`` then says where, the longest first.
    Returns ``(level, trend, season, sse)`` with a leading series axis when
    ``y`` is 2-D; ``season[..., :, j]`` holds the latest season term of
    positions ``t`` with ``t % m == j`` (``t`` counted from 1).
    """
    y = np.asarray(y, dtype=float)
    single = y.ndim == 1
    y2 = y[None, :] if single else y
    params = np.atleast_2d(params)
    a, b_, g = params[:, 0], params[:, 1], params[:, 2]
    if state is not None:
        l0 = np.full(y2.shape[0], float(state[0]))
        b0 = np.full(y2.shape[0], float(state[1]))
        s0 = np.tile(np.asarray(state[2], dtype=float), (y2.shape[0], 1))
    else:
        l0 = y2[:, :m].mean(axis=1)
        b0 = (y2[:, m : 2 * m].mean(axis=1) - l0) / m
        s0 = y2[:, :m] - l0[:, None]
    n_s, n_p = y2.shape[0], params.shape[0]
    level = np.repeat(l0[:, None], n_p, axis=1)
    trend = np.repeat(b0[:, None], n_p, axis=1)
    # season[j] holds the terms of positions t with t % m == j, contiguous per step.
    season = np.empty((m, n_s, n_p))
    for t in range(1, m + 1):
        season[t % m] = s0[:, t - 1][:, None]
    sse = np.zeros((n_s, n_p))
    one_a, one_b, one_g = 1.0 - a, 1.0 - b_, 1.0 - g
    lb = np.empty((n_s, n_p))
    err = np.empty((n_s, n_p))
    tmp = np.empty((n_s, n_p))
    new_level = np.empty((n_s, n_p))
    lengths = np.full(n_s, y2.shape[1]) if lengths is None else np.asarray(lengths)
    buffers, done = (level, new_level, trend, sse, lb, err, tmp), 0
    for end in np.unique(lengths):
        # Series that have ended keep their last level, in whichever buffer it is at the end.
        n = np.count_nonzero(lengths >= end)
        buffers[1][n:] = buffers[0][n:]
        level, new_level, trend, sse, lb, err, tmp = (x[:n] for x in buffers)
        for t in range(done + 1, end + 1):
            s_old = season[t % m, :n]
            yt = y2[:n, t - 1][:, None]
            np.add(level, trend, out=lb)
            np.add(lb, s_old, out=err)
            np.subtract(yt, err, out=err)
            np.multiply(err, err, out=tmp)
            sse += tmp
            # new level = a (y - s_old) + (1 - a) lb
            np.subtract(yt, s_old, out=tmp)
            np.multiply(a, tmp, out=new_level)
            np.multiply(one_a, lb, out=tmp)
            new_level += tmp
            # trend = b (new level - level) + (1 - b) trend
            np.subtract(new_level, level, out=tmp)
            tmp *= b_
            trend *= one_b
            trend += tmp
            # season = g (y - lb) + (1 - g) s_old, written in place of s_old
            np.subtract(yt, lb, out=tmp)
            tmp *= g
            s_old *= one_g
            s_old += tmp
            level, new_level = new_level, level
        if (end - done) % 2:
            buffers = (buffers[1], buffers[0], *buffers[2:])
        done = end
    level, _, trend, sse, *_ = buffers
    season = np.moveaxis(season, 0, 2)
    if single:
        return level[0], trend[0], season[0], sse[0]
    return level, trend, season, sse


def forecast(level: float, trend: float, season_row: np.ndarray, t_last: int, horizon: int) -> np.ndarray:
    """``yhat[T+h]`` for ``h = 1..horizon`` from the final level, trend and season terms."""
    m = len(season_row)
    h = np.arange(1, horizon + 1)
    return level + h * trend + season_row[(t_last + h) % m]


# Series fitted together in one vectorized pass (bounds the memory of a pass).
CHUNK = 32


def _fit_chunk(ys: Sequence[np.ndarray], m: int, horizon: int, fixed, grid: np.ndarray):
    """Fit several series together, the longest first; returns per-series arrays."""
    params = np.atleast_2d(np.array(fixed, dtype=float)) if fixed is not None else grid
    lengths = np.array([len(y) for y in ys])
    stack = np.zeros((len(ys), lengths[0]))
    for row, y in zip(stack, ys):
        row[: len(y)] = y
    level, trend, season, sse = run(stack, m, params, lengths=lengths)
    best = np.zeros(len(ys), dtype=int) if fixed is not None else np.argmin(sse, axis=1)
    rows = np.arange(len(ys))
    lv, tr, se, ss = level[rows, best], trend[rows, best], season[rows, best], sse[rows, best]
    h = np.arange(1, horizon + 1)
    yhat = lv[:, None] + h[None, :] * tr[:, None] + se[rows[:, None], (lengths[:, None] + h[None, :]) % m]
    return params[best], lv, tr, ss, yhat


def _partition_fn(keys, m, horizon, fixed, min_train):
    grid = smoothing_grid()
    out_cols = [*keys, "h", "origin", "yhat", "alpha", "beta", "gamma", "level", "trend", "sse", "status"]

    def fit_series(done: pd.DataFrame) -> pd.DataFrame:
        outs = []
        groups = done.groupby(keys, sort=False, dropna=False)
        ready = []
        for key, part in groups:
            key = key if isinstance(key, tuple) else (key,)
            y = part["y"].to_numpy(dtype=float)
            origin = part["ts"].iloc[-1]
            bad = len(y) < min_train or not np.all(np.isfinite(y))
            if bad:
                if fixed is None:
                    row = dict(zip(keys, key))
                    row.update(h=None, origin=origin, yhat=None, alpha=None, beta=None, gamma=None,
                               level=None, trend=None, sse=None,
                               status="too_short" if len(y) < min_train else "failed")
                    outs.append(pd.DataFrame([row]))
                continue
            ready.append((key, y, origin))
        ready.sort(key=lambda item: -len(item[1]))
        for i in range(0, len(ready), CHUNK):
            chunk = ready[i : i + CHUNK]
            params, lv, tr, ss, yhat = _fit_chunk([c[1] for c in chunk], m, horizon, fixed, grid)
            n = len(chunk)
            block = pd.DataFrame({
                "h": np.tile(np.arange(1, horizon + 1, dtype="int32"), n),
                "origin": np.repeat(np.array([c[2] for c in chunk]), horizon),
                "yhat": yhat.ravel(),
                "alpha": np.repeat(params[:, 0], horizon),
                "beta": np.repeat(params[:, 1], horizon),
                "gamma": np.repeat(params[:, 2], horizon),
                "level": np.repeat(lv, horizon),
                "trend": np.repeat(tr, horizon),
                "sse": np.repeat(ss, horizon),
                "status": "ok",
            })
            for j, k in enumerate(keys):
                block[k] = np.repeat(np.array([c[0][j] for c in chunk], dtype=object), horizon)
            outs.append(block)
        if not outs:
            return pd.DataFrame(columns=out_cols)
        return pd.concat(outs, ignore_index=True)[out_cols]

    return fit_series


def holt_winters(
    train: DataFrame,
    keys: Sequence[str],
    season: int,
    horizon: int,
    step_seconds: int,
    fixed: tuple[float, float, float] | None = None,
) -> DataFrame:
    """Fit per series on ``(keys, ts, y)`` training rows and forecast ``horizon`` steps.

    Returns ``keys..., h, ts, yhat, alpha, beta, gamma, level, trend, sse, status``.
    Series shorter than two seasons get one row with status ``too_short``
    (none at all when ``fixed`` weights are given).

    Rows are hash-partitioned by series and sorted by ``(keys, ts)`` inside
    each partition; each partition is streamed through ``mapInPandas`` and up
    to ``CHUNK`` complete series are fitted together, so a
    task never holds more than one batch plus one chunk in memory.
    """
    keys = list(keys)
    gkeys = keys or ["_series"]
    data = train.select(*keys, "ts", "y")
    if not keys:
        data = data.withColumn("_series", F.lit(0))
    key_fields = ", ".join(f"`{k}` {data.schema[k].dataType.simpleString()}" for k in gkeys)
    schema = (
        f"{key_fields}, h int, origin timestamp_ntz, yhat double, alpha double, beta double, gamma double, "
        "level double, trend double, sse double, status string"
    )
    fn = _partition_fn(gkeys, season, horizon, fixed, 2 * season)
    out = grouped.map_series_batches(data, gkeys, ["ts"], fn, schema)
    out = out.withColumn("ts", F.when(F.col("h").isNotNull(), step_after(F.col("origin"), F.col("h"), step_seconds)))
    cols = [*keys, "h", "ts", "yhat", "alpha", "beta", "gamma", "level", "trend", "sse", "status"]
    return out.select(*cols)
