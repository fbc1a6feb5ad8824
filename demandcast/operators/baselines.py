"""Naive and seasonal-naive forecasts for many series.

Both read only training rows in their default (strict) form.  The
``reference_mode`` seasonal forecast reproduces the common shortcut of
looking up the value one season before each target timestamp in the full
series, which reads held-out actuals once the horizon exceeds the season.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.operators.series import future_grid, step_after


def origins(split: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per series that has a training part: ``(keys, origin, y_origin)``."""
    return split.where(F.col("ts") == F.col("origin")).select(
        *keys, "origin", F.col("y").alias("y_origin")
    )


def naive(split: DataFrame, keys: Sequence[str], horizon: int, step_seconds: int) -> DataFrame:
    """Repeat the last training value for ``h = 1..horizon``.

    ``split`` is a holdout split (``ts, y, is_test, origin``).  Needs no join:
    the origin row carries the value and is expanded to the horizon.
    """
    o = origins(split, keys)
    return future_grid(o, keys, horizon, step_seconds).select(
        *keys, F.col("h").cast("int").alias("h"), "ts", F.col("y_origin").alias("yhat")
    )


def seasonal_naive(
    split: DataFrame,
    keys: Sequence[str],
    horizon: int,
    season: int,
    step_seconds: int,
    reference_mode: bool = False,
) -> DataFrame:
    """Value from one season earlier for ``h = 1..horizon``.

    Strict: ``yhat[T+h] = y[T + h - m*ceil(h/m)]``, always a training row.
    ``reference_mode``: ``y[T + h - m]`` from the full series (test included).
    NULL when the looked-up timestamp has no row.
    """
    o = split.select(*keys, "origin").where(F.col("origin").isNotNull()).distinct()
    grid = future_grid(o, keys, horizon, step_seconds)
    h = F.col("h")
    if reference_mode:
        back = h - F.lit(season)
    else:
        back = h - F.lit(season) * F.ceil(h / F.lit(season))
    grid = grid.withColumn("_src", step_after(F.col("origin"), back, step_seconds))
    src = split.select(*keys, F.col("ts").alias("_src"), F.col("y").alias("yhat"))
    if not reference_mode:
        src = src.where(~F.col("is_test")) if "is_test" in split.columns else src
    return grid.join(src, [*keys, "_src"], "left").select(
        *keys, h.cast("int").alias("h"), "ts", "yhat"
    )


def with_baseline(
    split: DataFrame,
    keys: Sequence[str],
    horizon: int,
    season: int | None,
) -> DataFrame:
    """Add ``h`` and the strict baseline ``yhat`` to the test rows of a split.

    For a series on a regular grid (every step present, as the grid and
    zero-fill steps produce), the value one season back from test step ``h``
    is ``m * ceil(h / m)`` rows earlier, so the strict seasonal-naive forecast
    needs only ``ceil(horizon / m)`` constant-offset lags in the window the
    split already uses: no forecast table and no join back to the actuals.
    With ``season=None`` it is the last-value naive forecast (the origin's
    value).  Training rows get NULL ``h`` and ``yhat``.
    """
    part = Window.partitionBy(*keys) if keys else Window.partitionBy()
    w = part.orderBy("ts")
    h = F.sum(F.col("is_test").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = split.withColumn("h", F.when(F.col("is_test"), h.cast("int")))
    if season is None:
        origin_value = F.max(F.when(F.col("ts") == F.col("origin"), F.col("y"))).over(part)
        yhat = origin_value
    else:
        k = F.ceil(F.col("h") / F.lit(season))
        yhat = None
        for i in range(1, -(-horizon // season) + 1):
            lagged = F.lag("y", i * season).over(w)
            yhat = F.when(k == i, lagged) if yhat is None else yhat.when(k == i, lagged)
    return out.withColumn("yhat", F.when(F.col("is_test") & F.col("origin").isNotNull(), yhat))
