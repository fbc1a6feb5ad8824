"""Lag, trailing rolling and calendar features, and supervised training sets.

Offsets and frames count rows, so the input must already be a regular grid
per series.  All lags and rolling frames share one window specification, so
Spark computes them with a single exchange and a single sort per series.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.columns import CALENDAR


@dataclass(frozen=True)
class FeatureConfig:
    """Which lags, trailing rolling widths and calendar fields to build."""

    lags: tuple[int, ...]
    widths: tuple[int, ...]
    calendar: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        out = [f"lag_{k}" for k in self.lags]
        for w in self.widths:
            out += [f"roll_mean_{w}", f"roll_std_{w}"]
        return out + list(self.calendar)

def _window(keys: Sequence[str]) -> Window:
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy("ts")


def feature_table(df: DataFrame, keys: Sequence[str], cfg: FeatureConfig) -> DataFrame:
    """``keys..., ts, y`` plus the configured features, one row per input row.

    ``lag_k`` is ``y`` from ``k`` rows earlier; ``roll_mean_w``/``roll_std_w``
    are the mean and sample deviation of the ``w`` rows before the current one
    and are NULL unless all ``w`` exist.
    """
    w = _window(keys)
    cols = [F.lag("y", k).over(w).cast("double").alias(f"lag_{k}") for k in cfg.lags]
    for width in cfg.widths:
        frame = w.rowsBetween(-width, -1)
        full = F.count("y").over(frame) == width
        cols.append(F.when(full, F.avg("y").over(frame)).alias(f"roll_mean_{width}"))
        cols.append(F.when(full, F.stddev_samp("y").over(frame)).alias(f"roll_std_{width}"))
    cols += [CALENDAR[c]("ts").alias(c) for c in cfg.calendar]
    return df.select(*keys, "ts", F.col("y").cast("double").alias("y"), *cols)


def complete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``columns`` (removes the lag warm-up)."""
    return df.dropna(how="any", subset=list(columns))


def recursive_training_set(
    features: DataFrame, keys: Sequence[str], cfg: FeatureConfig, horizon: int
) -> DataFrame:
    """Complete training rows (``ts <= origin``) with their own ``y`` as target."""
    split = _with_origin(features, keys, horizon)
    rows = split.where(F.col("ts") <= F.col("origin"))
    return complete(rows.select(*keys, "ts", *cfg.names, F.col("y").alias("target")), [*cfg.names, "target"])


def _with_origin(features: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    rn = F.row_number().over(w.orderBy(F.col("ts").desc()))
    out = features.withColumn("_is_test", rn <= horizon)
    return out.withColumn("origin", F.max(F.when(~F.col("_is_test"), F.col("ts"))).over(w)).drop("_is_test")


def direct_training_set(
    features: DataFrame,
    keys: Sequence[str],
    cfg: FeatureConfig,
    horizon: int,
    reference_mode: bool = False,
) -> DataFrame:
    """Features at ``t`` paired with ``y`` ``h`` rows later, ``h = 1..horizon``.

    Only training rows ``t <= T`` are used.  Strict: keep ``t + h <= T`` so no
    held-out value is ever a label.  ``reference_mode`` takes labels from the
    full series, so the last ``h`` rows of each step carry held-out values.
    Rows with any NULL feature or target are dropped.
    """
    w = _window(keys)
    leads = F.array(*[F.lead("y", h).over(w) for h in range(1, horizon + 1)])
    n_after = F.row_number().over(
        (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(F.col("ts").desc())
    ) - 1
    base = features.select("*", leads.alias("_leads"), n_after.alias("_after"))
    # _after = rows after t; t is a training row when _after >= horizon, and
    # t + h is a training row when _after - h >= horizon.
    base = base.where(F.col("_after") >= horizon)
    exploded = base.select(
        *keys, "ts", *cfg.names, "_after", F.posexplode("_leads").alias("_pos", "target")
    ).withColumn("h", (F.col("_pos") + 1).cast("int"))
    if not reference_mode:
        exploded = exploded.where(F.col("_after") - F.col("h") >= horizon)
    out = exploded.select(*keys, "ts", "h", *cfg.names, "target")
    return complete(out, [*cfg.names, "target"])


def origin_rows(features: DataFrame, split: DataFrame, keys: Sequence[str], cfg: FeatureConfig) -> DataFrame:
    """The feature row at each series' forecast origin (without ``y``)."""
    o = split.where(F.col("origin").isNotNull()).select(*keys, F.col("origin").alias("ts")).distinct()
    f = features.select(*keys, "ts", *cfg.names)
    return f.join(o, [*keys, "ts"], "inner")


# -- the same features over a NumPy history, for roll-outs inside a task ----

def features_at(history: np.ndarray, pos: int, calendar_values: dict, cfg: FeatureConfig) -> np.ndarray:
    """Feature vector of position ``pos`` from ``history[:pos]``.

    Matches :func:`feature_table`: lags count rows back from ``pos``, rolling
    statistics use the ``w`` values before ``pos``.
    """
    out = []
    for k in cfg.lags:
        out.append(history[pos - k] if pos - k >= 0 else np.nan)
    for width in cfg.widths:
        if pos - width >= 0:
            win = history[pos - width : pos]
            out.append(float(np.mean(win)))
            out.append(float(np.std(win, ddof=1)) if width > 1 else np.nan)
        else:
            out += [np.nan, np.nan]
    out += [calendar_values[c] for c in cfg.calendar]
    return np.array(out, dtype=float)


def calendar_of(ts) -> dict:
    """Calendar fields of one timestamp, with Monday = 0."""
    dow = ts.weekday()
    return {"hour": ts.hour, "dow": dow, "is_weekend": int(dow >= 5), "month": ts.month, "day": ts.day}
