"""Boosted trees for all days ahead of a series at once.

One model for each day ahead is costly for thousands of short series.  But the
models of a series learn from the same feature rows and differ in their
targets alone.  So the rows are compared with all cuts once, and every tree of
all models then grows together: a matrix product gives the sums left of each
cut for every model and node.  Trees are not kept, since the row at the origin
is scored while they grow.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.columns import floor_at_zero
from demandcast.operators import grouped
from demandcast.operators.boosting import BoostParams, _cuts, _key_schema
from demandcast.operators.features import FeatureConfig
from demandcast.operators.series import step_after


def _grow(below: np.ndarray, open_cuts: np.ndarray, slopes: np.ndarray, weights: np.ndarray, p: BoostParams) -> np.ndarray:
    """One tree for each model: what it adds to the prediction of every row.

    ``below`` says which rows lie below each cut, ``slopes`` and ``weights``
    have a row for each model.
    """
    models, rows = slopes.shape

    def sums_of(part: np.ndarray) -> np.ndarray:
        return (part.reshape(-1, rows) @ below.T).reshape(*part.shape[:-1], -1)

    def sides(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.stack([part, whole - part], axis=1).reshape(-1, *part.shape[1:])

    own = np.stack([slopes, weights])[None]  # node, slope or weight, model, row
    inside = np.ones((1, models, rows), np.float32)
    left, total = sums_of(own), own.sum(axis=-1)
    for level in range(p.depth):
        right = total[..., None] - left
        gain = left[:, 0] * left[:, 0] / (left[:, 1] + p.l2) + right[:, 0] * right[:, 0] / (right[:, 1] + p.l2)
        split = (left[:, 1] >= p.min_child_weight) & (right[:, 1] >= p.min_child_weight) & open_cuts
        gain = np.where(split, gain, -1)
        best = gain.argmax(axis=-1)
        better = gain.max(axis=-1) > total[:, 0] ** 2 / (total[:, 1] + p.l2) * (1 + 1e-6) + 1e-12
        goes_left = below[best]
        goes_left[~better] = 1
        inside = sides(inside * goes_left, inside)
        if level == p.depth - 1:
            total = sides(np.einsum("ksmn,kmn->ksm", own, goes_left), total)
        else:
            kept = own * goes_left[:, None]
            total, left, own = sides(kept.sum(axis=-1), total), sides(sums_of(kept), left), sides(kept, own)
    leaves = -p.learning_rate * total[:, 0] / (total[:, 1] + p.l2)
    return np.einsum("km,kmn->mn", leaves, inside)


def forecast_steps(x: np.ndarray, y: np.ndarray, horizon: int, p: BoostParams) -> np.ndarray:
    """Forecasts for 1 to ``horizon`` rows after the last one; NaN where a model has nothing to learn from.

    ``x`` are the feature rows of a series and ``y`` its values.  The model for
    ``h`` learns from the complete rows that have a value ``h`` rows later.
    """
    rows = np.flatnonzero(~np.isnan(x).any(axis=1))
    rows = np.union1d(rows, [len(x) - 1])
    later = rows + np.arange(1, horizon + 1)[:, None]
    known = (later < len(y)) & ~np.isnan(x[rows]).any(axis=1)
    targets = np.where(known, y[np.minimum(later, len(y) - 1)], np.nan)
    known &= ~np.isnan(targets)
    count = known.sum(axis=1)
    scale = np.nanmax(np.abs(y), initial=0) or 1.0
    targets = (np.where(known, targets, 0) / scale).astype(np.float32)
    cuts = [_cuts(column[~np.isnan(column)], p.max_bins) for column in x[rows].T]
    feature = np.repeat(np.arange(x.shape[1]), [len(c) for c in cuts])
    made = np.where(count > 0, targets.sum(axis=1) / np.maximum(count, 1), np.nan)[:, None].astype(np.float32)
    made = np.repeat(made, len(rows), axis=1)
    if len(feature):
        below = (x[rows][:, feature].T < np.concatenate(cuts)[:, None]).astype(np.float32)
        learns = known.astype(np.float32)
        rng = np.random.default_rng(p.seed)
        some_columns = max(1, int(x.shape[1] * p.colsample))
        for _ in range(p.n_trees):
            weights = learns * (rng.random(len(rows)) < p.subsample) if p.subsample < 1 else learns
            open_cuts = np.isin(feature, rng.choice(x.shape[1], some_columns, replace=False))
            slopes = np.where(known, made - targets, 0) * weights
            made += _grow(below, open_cuts, slopes.astype(np.float32), weights.astype(np.float32), p)
    return made[:, -1].astype(float) * scale


def direct_forecasts(
    features: DataFrame, keys: Sequence[str], cfg: FeatureConfig, params: BoostParams, horizon: int, step_seconds: int
) -> DataFrame:
    """One boosted model per series and step ahead, each scoring the origin's feature row.

    ``features`` is the feature table of the training rows, whose last one is
    the origin.  Returns ``keys, h, ts, yhat, status``: ``yhat`` is floored at
    0, and NULL with status ``too_short`` for steps without training rows.
    Made for very many short series; importances are not kept.
    """
    names = cfg.names
    schema = f"{_key_schema(features, keys)}, h int, origin timestamp_ntz, yhat double, status string"

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        made = forecast_steps(part[names].to_numpy(float), part["y"].to_numpy(float), horizon, params)
        out = pd.DataFrame({"h": np.arange(1, horizon + 1, dtype="int32"), "yhat": made})
        out["status"] = np.where(np.isnan(made), "too_short", "ok")
        out["origin"] = part["ts"].iloc[-1]
        for key in keys:
            out[key] = part[key].iloc[0]
        return out

    columns = [*keys, "h", "origin", "yhat", "status"]
    made = grouped.map_series(features.select(*keys, "ts", "y", *names), keys, ["ts"], fit, schema, columns)
    made = made.withColumn("ts", step_after(F.col("origin"), F.col("h"), step_seconds))
    return made.select(*keys, "h", "ts", floor_at_zero(F.nanvl("yhat", F.lit(None))).alias("yhat"), "status")
