"""Boosted regression trees for per-series and pooled forecasting.

Per-series models (one per series, or one per series and horizon step) are
small: a few hundred rows.  Training thousands of them through MLlib would
launch Spark jobs per tree, so they are fitted inside the tasks of a grouped
map, several at a time, with a compact histogram booster (squared error, L2
leaf penalty 1, row subsampling and per-tree column sampling, depth-wise
growth).  Groups are seeded deterministically and sorted by time, and a model
does not depend on those fitted beside it, so a retried task reproduces it.

A model pooled over all series is trained with MLlib's distributed
``GBTRegressor`` instead, since its training table grows with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.columns import floor_at_zero
from demandcast.operators.features import FeatureConfig, calendar_of, features_at
from demandcast.operators.series import step_after
from demandcast.operators import grouped


@dataclass(frozen=True)
class BoostParams:
    n_trees: int
    depth: int
    learning_rate: float = 0.05
    subsample: float = 0.8
    colsample: float = 0.8
    seed: int = 42
    l2: float = 1.0
    min_child_weight: float = 1.0
    max_bins: int = 64


@dataclass
class Booster:
    base: float
    feature: np.ndarray  # (trees, internal nodes); -1 sends every row left
    threshold: np.ndarray  # (trees, internal nodes); left when x < threshold
    leaf: np.ndarray  # (trees, leaves)
    depth: int
    gain_sum: np.ndarray  # per feature
    split_count: np.ndarray  # per feature

    def predict(self, X: np.ndarray) -> np.ndarray:
        """Score rows through all trees at once (trees vectorized per level)."""
        X = np.asarray(X, dtype=float)
        n_trees = self.leaf.shape[0]
        trees = np.arange(n_trees)[None, :]
        node = np.zeros((len(X), n_trees), dtype=np.int64)
        rows = np.arange(len(X))[:, None]
        for _ in range(self.depth):
            fi = self.feature[trees, node]
            xv = X[rows, np.maximum(fi, 0)]
            node = 2 * node + 1 + ((fi >= 0) & ~(xv < self.threshold[trees, node]))
        leaves = self.leaf[trees, node - (2**self.depth - 1)]
        return self.base + leaves.sum(axis=1)

    def importance(self) -> np.ndarray:
        """Mean split gain per feature, normalized to sum to 1 (0 if never used).

        A model without any split, as for a constant series, prefers no feature: all share equally.
        """
        mean = np.divide(self.gain_sum, self.split_count, out=np.zeros_like(self.gain_sum), where=self.split_count > 0)
        total = mean.sum()
        return mean / total if total > 0 else np.full(len(mean), 1 / len(mean))


def _cuts(col: np.ndarray, max_bins: int) -> np.ndarray:
    """Distinct values at evenly spaced ranks, ``max_bins`` of them or all if there are fewer.

    The least value is no cut, since nothing lies below it.
    """
    u = np.unique(col)
    if len(u) <= 1:
        return np.empty(0)
    return u[np.unique(np.linspace(1, len(u) - 1, max_bins).round().astype(int))]


# Ordered rows that are added up one by one; the sums of whole piles are then added.
PILE = 32


def _units(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For models of so many rows, the unit of a slope and a number whose addition rounds a weight."""
    magnitude = np.ceil(np.log2(sizes))
    return 2.0 ** -(magnitude + 3), 1.5 * 2.0**magnitude


def _cut_scores(below: np.ndarray, rows: np.ndarray, mean: np.ndarray, total: np.ndarray, p: BoostParams) -> np.ndarray:
    """How good each cut is, from the sums below it; single precision is enough to choose one.

    With slopes counted from the node's mean, the gain of a cut is one fraction.
    """
    left = np.rint(below)
    score = (below - left).astype(np.float32)
    left = left.astype(np.float32)
    mean, total = mean.astype(np.float32), total.astype(np.float32)
    small = None
    if p.min_child_weight > 1 or p.l2 == 0:
        small = np.minimum(left, rows - left) < max(1, p.min_child_weight)
    left += np.float32(p.l2)
    score -= mean * left
    score *= score
    left *= total - left
    score /= left
    if small is not None:
        score[small] = 0
    return score


def _gain(below: np.ndarray, rows: np.ndarray, mean: np.ndarray, total: np.ndarray, p: BoostParams) -> np.ndarray:
    """What the chosen cut of each node takes off the loss, in squared units of the slopes."""
    left = np.rint(below)
    weight = left + p.l2
    best = (below - left - mean * weight) ** 2 / (weight * (total - weight))
    return 0.5 * total * (best - mean * mean * p.l2 / (rows + p.l2))


def fit(X: np.ndarray, y: np.ndarray, p: BoostParams) -> Booster:
    """Fit squared-error boosted trees on a dense, complete feature matrix."""
    return fit_many([np.asarray(X, dtype=float)], [np.asarray(y, dtype=float)], p)[0]


def fit_many(xs: Sequence[np.ndarray], ys: Sequence[np.ndarray], p: BoostParams) -> list[Booster]:
    """One model for each feature matrix of ``xs`` and its targets in ``ys``, the same as if fitted alone.

    Small models cost more in calls than in arithmetic, so the trees of all
    models grow together: a node of any model is one row of the histograms.
    Every tree draws its features once for all models.
    """
    models, n_features = len(xs), xs[0].shape[1]
    sizes = np.array([len(y) for y in ys])
    model_of, place = np.repeat(np.arange(models), sizes), np.concatenate([np.arange(n) for n in sizes])
    every_row = np.arange(len(model_of))
    cuts = [[_cuts(x[:, j], p.max_bins) for j in range(n_features)] for x in xs]
    n_bins = 1 + max(len(c) for own in cuts for c in own)
    bins = np.empty((n_features, len(model_of)), dtype=np.int64)
    cut_values = np.full((models, n_features, n_bins), np.inf)
    for j in range(n_features):
        bins[j] = np.concatenate([np.searchsorted(own[j], x[:, j], side="right") for x, own in zip(xs, cuts)])
        for m, own in enumerate(cuts):
            cut_values[m, j, : len(own[j])] = own[j]

    base = np.array([y.mean() for y in ys])
    scale = np.array([np.abs(y - b).max() for y, b in zip(ys, base)])
    scale[scale == 0] = 1
    target = (np.concatenate(ys) - base[model_of]) / scale[model_of]
    # A row weighs 1 plus its slope in a unit so small that the slopes of a model never add up to a half:
    # one sum then holds the number of rows and, after the point, their slopes.  Weights are rounded so that
    # sums are exact: equally good cuts then tie, in whatever order the rows are added up.
    unit, rounding = _units(sizes)
    row_unit, row_rounding = unit[model_of], rounding[model_of]

    n_int = 2**p.depth - 1
    feat = np.full((models, p.n_trees, n_int), -1, dtype=np.int64)
    thr = np.full((models, p.n_trees, n_int), np.inf)
    leaf = np.zeros((models, p.n_trees, 2**p.depth))
    gain_sum, split_count = np.zeros((models, n_features)), np.zeros((models, n_features))
    n_cols = max(1, int(n_features * p.colsample))
    pred = np.zeros(len(model_of))
    for t in range(p.n_trees):
        rng = np.random.default_rng((p.seed, t))
        cols = np.sort(rng.permutation(n_features)[:n_cols])
        weight = 1 + (pred - target) * row_unit
        weight += row_rounding
        weight -= row_rounding
        if p.subsample < 1:
            weight *= (rng.random(sizes.max()) < p.subsample)[place]
        own_bins, weights = bins[cols], np.tile(weight, n_cols)
        node = model_of
        for d in range(p.depth):
            width = models << d
            nodes, first_cell = np.arange(width), node * n_bins
            cells = own_bins + first_cell
            cells += np.arange(n_cols)[:, None] * (width * n_bins)
            below = np.bincount(cells.ravel(), weights, n_cols * width * n_bins).reshape(n_cols, width, n_bins)
            np.cumsum(below, axis=2, out=below)
            whole = below[0, :, -1]
            rows = np.rint(whole)
            total = rows + 2 * p.l2
            mean = (whole - rows) / total
            scores = _cut_scores(below, rows[:, None], mean[:, None], total[:, None], p)
            cut = scores.argmax(axis=2)
            best = np.take_along_axis(scores, cut[..., None], axis=2)[..., 0]
            c = best.argmax(axis=0)
            cut, best, j = cut[c, nodes], best[c, nodes], cols[c]
            gain = _gain(below[c, nodes, cut], rows, mean, total, p) / np.repeat(unit, 2**d) ** 2
            split = (gain > 1e-8) & (best > 0)
            owner = nodes >> d
            level = slice(2**d - 1, 2 ** (d + 1) - 1)
            feat[:, t, level] = np.where(split, j, -1).reshape(models, -1)
            thr[:, t, level] = np.where(split, cut_values[owner, j, cut], np.inf).reshape(models, -1)
            np.add.at(gain_sum, (owner[split], j[split]), gain[split])
            np.add.at(split_count, (owner[split], j[split]), 1)
            row_bin = bins.ravel().take((j * len(model_of)).take(node) + every_row)
            node = 2 * node + (row_bin > np.where(split, cut, n_bins).take(node))
        whole = np.bincount(node, weight, models * 2**p.depth)
        rows = np.rint(whole)
        step = (rows - whole) / np.repeat(unit, 2**p.depth) / (rows + p.l2) * p.learning_rate
        leaf[:, t] = step.reshape(models, -1) * scale[:, None]
        pred += step.take(node)
    return [Booster(base[m], feat[m], thr[m], leaf[m], p.depth, gain_sum[m], split_count[m]) for m in range(models)]


def fit_targets(x: np.ndarray, targets: np.ndarray, p: BoostParams) -> list[Booster]:
    """One model for each column of ``targets``, all learning from the same feature rows ``x``.

    A target is NaN where its model does not learn from the row.  The models
    are those that :func:`fit_many` gives, but the rows are put in order of
    each feature once for all, and then added up for all models at a time.
    """
    n_rows, models = targets.shape
    n_features = x.shape[1]
    learns = ~np.isnan(targets)
    sizes, place = learns.sum(axis=0), np.maximum(np.cumsum(learns, axis=0) - 1, 0)
    cuts = [[_cuts(x[own, j], p.max_bins) for own in learns.T] for j in range(n_features)]
    n_bins = 1 + max(len(c) for own in cuts for c in own)
    cut_values = np.full((models, n_features, n_bins), np.inf)
    # How many rows lie below each cut, and the place of each row in the order of a feature.
    n_below = np.full((n_features, n_bins, models), n_rows)
    rank = np.empty((n_features, n_rows), dtype=np.int32)
    # The ordered rows stand in columns of PILE; a row of zeros fills the last one.
    piles = -(-n_rows // PILE)
    members = np.full((n_features, piles * PILE), n_rows)
    for j, column in enumerate(x.T):
        members[j, :n_rows] = np.argsort(column, kind="stable")
        rank[j, members[j, :n_rows]] = np.arange(n_rows)
        for m, own in enumerate(cuts[j]):
            cut_values[m, j, : len(own)] = own
            n_below[j, : len(own), m] = np.searchsorted(column[members[j, :n_rows]], own)
    members = members.reshape(n_features, piles, PILE).transpose(0, 2, 1).reshape(n_features, -1)
    pile, height = np.divmod(n_below - 1, PILE)

    ys = [column[own] for column, own in zip(targets.T, learns.T)]
    base = np.array([y.mean() for y in ys])
    scale = np.array([np.abs(y - b).max() for y, b in zip(ys, base)])
    scale[scale == 0] = 1
    target = np.where(learns, (targets - base) / scale, 0)
    unit, rounding = _units(sizes)

    feat = np.full((models, p.n_trees, 2**p.depth - 1), -1, dtype=np.int64)
    thr = np.full(feat.shape, np.inf)
    leaf = np.zeros((models, p.n_trees, 2**p.depth))
    gain_sum, split_count = np.zeros((models, n_features)), np.zeros((models, n_features))
    n_cols = max(1, int(n_features * p.colsample))
    pred = np.zeros(target.shape)
    memory = np.empty(piles * PILE * models * max(1, 2**p.depth // 4))
    for t in range(p.n_trees):
        rng = np.random.default_rng((p.seed, t))
        cols = np.sort(rng.permutation(n_features)[:n_cols])
        weight = 1 + (pred - target) * unit
        weight += rounding
        weight -= rounding
        weight *= learns
        if p.subsample < 1:
            weight *= (rng.random(sizes.max()) < p.subsample)[place]
        inside, before = [np.ones(learns.shape, dtype=bool)], None
        for d in range(p.depth):
            # Only left children are added up; the rest of their parent's sums is the right child's.
            lefts = inside[::2]
            added = np.zeros((n_rows + 1, len(lefts), models))
            for b, mask in enumerate(lefts):
                np.multiply(weight, mask, out=added[:-1, b])
            added = added.reshape(n_rows + 1, -1)
            own_column = np.arange(added.shape[1]).reshape(-1, models)
            ordered = memory[: piles * PILE * added.shape[1]].reshape(-1, added.shape[1])
            below = np.empty((n_cols, n_bins, len(inside) * models))
            cut, best = np.empty((n_cols, below.shape[2]), dtype=np.int64), np.empty((n_cols, below.shape[2]), dtype=np.float32)
            for i, j in enumerate(cols):
                added.take(members[j], axis=0, out=ordered, mode="clip")
                sums = ordered.reshape(PILE, -1)
                for low, high in zip(sums, sums[1:]):
                    high += low
                earlier = np.zeros((piles, added.shape[1]))
                np.cumsum(sums[-1].reshape(piles, -1)[:-1], axis=0, out=earlier[1:])
                at = pile[j][:, None] * added.shape[1] + own_column
                found = earlier.take(at)
                found += sums.take(at + height[j][:, None] * sums.shape[1])
                if d:
                    halves = below[i].reshape(n_bins, len(lefts), 2, models)
                    halves[:, :, 0] = found
                    np.subtract(before[i].reshape(found.shape), found, out=halves[:, :, 1])
                else:
                    below[i] = found[:, 0]
                if i == 0:
                    whole = below[0, -1]
                    rows = np.rint(whole)
                    total = rows + 2 * p.l2
                    mean = (whole - rows) / total
                scores = _cut_scores(below[i], rows, mean, total, p)
                cut[i], best[i] = scores.argmax(axis=0), scores.max(axis=0)
            before, nodes = below, np.arange(below.shape[2])
            owner, c = nodes % models, best.argmax(axis=0)
            cut, best, j = cut[c, nodes], best[c, nodes], cols[c]
            left = below[c, cut, nodes]
            gain = _gain(left, rows, mean, total, p) / unit[owner] ** 2
            split = (gain > 1e-8) & (best > 0)
            at = 2**d - 1 + nodes // models
            feat[owner, t, at] = np.where(split, j, -1)
            thr[owner, t, at] = np.where(split, cut_values[owner, j, cut], np.inf)
            np.add.at(gain_sum, (owner[split], j[split]), gain[split])
            np.add.at(split_count, (owner[split], j[split]), 1)
            right = rank[j] >= np.where(split, n_below[j, cut, owner], n_rows)[:, None]
            right = [mask & side.T for mask, side in zip(inside, right.reshape(-1, models, n_rows))]
            inside = [side for mask, goes in zip(inside, right) for side in (mask ^ goes, goes)]
        left = np.where(split, left, whole).reshape(-1, models)
        whole = np.stack([left, whole.reshape(-1, models) - left], axis=1).reshape(-1, models)
        rows = np.rint(whole)
        step = (rows - whole) / unit / (rows + p.l2) * p.learning_rate
        leaf[:, t] = (step * scale).T
        leaf_of = sum(mask.view(np.uint8) * np.uint8(b) for b, mask in enumerate(inside))
        pred += step.take(leaf_of * np.int64(models) + np.arange(models))
    return [Booster(base[m], feat[m], thr[m], leaf[m], p.depth, gain_sum[m], split_count[m]) for m in range(models)]


# -- grouped jobs ------------------------------------------------------------

# Steps ahead whose direct models are fitted together, from one copy of the series; more would outgrow the caches.
STEPS_PER_TASK = 24
# Series whose models are fitted together.
MODELS_AT_ONCE = 16


def _fit_all(tables: Sequence[tuple[np.ndarray, np.ndarray]], params: BoostParams) -> list[Booster | None]:
    """A model for each pair of features and targets, None where it cannot be fitted; no failure affects another."""
    if not tables:
        return []
    try:
        return fit_many([x for x, _ in tables], [y for _, y in tables], params)
    except Exception:
        return [None] if len(tables) == 1 else [model for table in tables for model in _fit_all([table], params)]


def _fit_steps(x: np.ndarray, targets: np.ndarray, params: BoostParams) -> list[Booster | None]:
    """A model for each column of targets, as in :func:`fit_targets`; None where it cannot be fitted."""
    try:
        return fit_targets(x, targets, params)
    except Exception:
        return _fit_all([(x[~np.isnan(column)], column[~np.isnan(column)]) for column in targets.T], params)


def _key_schema(df: DataFrame, keys: Sequence[str]) -> str:
    return ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)


def direct_forecast(
    features: DataFrame,
    keys: Sequence[str],
    cfg: FeatureConfig,
    params: BoostParams,
    horizon: int,
    step_seconds: int,
) -> DataFrame:
    """One model per ``(series, h)``, each scoring the origin's feature row.

    ``features``: the feature table restricted to training rows
    (``keys, ts, y, features...``); the last one is the origin.  The model for
    ``h`` learns from the complete rows that have a value ``h`` rows later.
    A series is sent once for every ``STEPS_PER_TASK`` steps, and the targets
    are paired inside the task.

    Returns ``keys, h, ts, yhat, status, importance`` where ``yhat`` is
    floored at 0 and ``importance`` is the model's normalized mean split gain
    per feature (in ``cfg.names`` order).
    """
    keys = list(keys)
    gkeys = keys or ["_series"]
    names = cfg.names
    first = F.explode(F.sequence(F.lit(1), F.lit(horizon), F.lit(STEPS_PER_TASK))).alias("_first")
    data = features.select(*keys, "ts", "y", *names, first)
    if not keys:
        data = data.withColumn("_series", F.lit(0))
    schema = f"{_key_schema(data, gkeys)}, h int, origin timestamp_ntz, yhat double, status string, importance array<double>"

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        base = {k: pdf[k].iloc[0] for k in gkeys} | {"origin": pdf["ts"].iloc[-1]}
        x, y = pdf[names].to_numpy(float), pdf["y"].to_numpy(float)
        known = np.flatnonzero(~np.isnan(x).any(axis=1))
        start = int(pdf["_first"].iloc[0])
        steps = range(start, min(start + STEPS_PER_TASK, horizon + 1))
        rows = [{**base, "h": h, "yhat": None, "status": "too_short", "importance": None} for h in steps]
        later = known[:, None] + np.array(steps)
        targets = np.where(later < len(y), y[np.minimum(later, len(y) - 1)], np.nan)
        learns = ~np.isnan(targets).all(axis=0)
        fitted = [row for row, any_target in zip(rows, learns) if any_target]
        for row, model in zip(fitted, _fit_steps(x[known], targets[:, learns], params) if fitted else []):
            yhat = np.nan if model is None else float(model.predict(x[-1:])[0])
            if np.isfinite(yhat):
                row.update(yhat=yhat, status="ok", importance=model.importance().tolist())
            else:
                row["status"] = "failed"
        return pd.DataFrame(rows)

    cols = [*gkeys, "h", "origin", "yhat", "status", "importance"]
    out = grouped.map_series(data, [*gkeys, "_first"], ["ts"], fn, schema, cols)
    out = out.withColumn("ts", step_after(F.col("origin"), F.col("h"), step_seconds))
    return out.select(*keys, "h", "ts", floor_at_zero("yhat").alias("yhat"), "status", "importance")


def roll_out(
    model_predict: Callable[[np.ndarray], float],
    history: np.ndarray,
    timestamps: list,
    step: pd.Timedelta,
    horizon: int,
    cfg: FeatureConfig,
    reference_mode: bool = False,
    floor: float = -np.inf,
) -> np.ndarray:
    """Recursive multi-step forecast from one one-step model.

    Strict: step ``h`` builds the features of timestamp ``T + h`` from the
    history extended by the earlier predictions.  ``reference_mode`` scores
    the features of the last existing row instead and stores the result one
    step later (the output of step 1 is then the fitted value of ``y[T]``).
    Predictions below ``floor`` become ``floor`` before they join the history.
    Only the values that the longest lag or width reaches are kept, so a step
    costs the same however long the history is.
    """
    reach = max([0, *cfg.lags, *cfg.widths]) + 1
    recent, last = np.asarray(history, dtype=float)[-reach:], timestamps[-1]
    out = []
    for _ in range(horizon):
        pos, at = (len(recent) - 1, last) if reference_mode else (len(recent), last + step)
        x = features_at(recent, pos, calendar_of(at), cfg)
        yhat = float(model_predict(x[None, :]))
        yhat = floor if yhat < floor else yhat
        out.append(yhat)
        recent, last = np.append(recent, yhat)[-reach:], last + step
    return np.array(out)


def recursive_forecast(
    features: DataFrame,
    keys: Sequence[str],
    cfg: FeatureConfig,
    params: BoostParams,
    horizon: int,
    step_seconds: int,
    reference_mode: bool = False,
    floor: float = -np.inf,
) -> DataFrame:
    """One one-step model per series, rolled ``horizon`` steps ahead.

    ``features``: the feature table restricted to training rows
    (``keys, ts, y, features...``, ``ts <= origin``).  Returns
    ``keys, h, ts, yhat, status, importance``; ``yhat`` is NULL unless the
    status is ``ok`` and is at least ``floor``.
    """
    keys = list(keys)
    gkeys = keys or ["_series"]
    names = cfg.names
    data = features.select(*keys, "ts", "y", *names)
    if not keys:
        data = data.withColumn("_series", F.lit(0))
    schema = f"{_key_schema(data, gkeys)}, h int, origin timestamp_ntz, yhat double, status string, importance array<double>"
    cols = [*gkeys, "h", "origin", "yhat", "status", "importance"]
    step = pd.Timedelta(seconds=step_seconds)

    def forecasts(part: pd.DataFrame, trained: bool, model: Booster | None) -> pd.DataFrame:
        out = pd.DataFrame({"h": np.arange(1, horizon + 1, dtype="int32")})
        for k in gkeys:
            out[k] = part[k].iloc[0]
        out["origin"] = part["ts"].iloc[-1]
        yhat = np.full(horizon, np.nan)
        if model is not None:
            yhat = roll_out(model.predict, part["y"].to_numpy(float), [part["ts"].iloc[-1]], step, horizon, cfg, reference_mode, floor)
        ok = bool(np.isfinite(yhat).all())
        out["yhat"] = yhat if ok else None
        out["importance"] = [model.importance().tolist()] * horizon if ok else None
        out["status"] = "ok" if ok else "failed" if trained else "too_short"
        return out

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = [part for _, part in pdf.groupby(gkeys, sort=False, dropna=False)]
        made = []
        for i in range(0, len(parts), MODELS_AT_ONCE):
            some = parts[i : i + MODELS_AT_ONCE]
            train = [part.dropna(subset=[*names, "y"]) for part in some]
            models = iter(_fit_all([(t[names].to_numpy(float), t["y"].to_numpy(float)) for t in train if len(t)], params))
            made += [forecasts(part, len(t) > 0, next(models) if len(t) else None) for part, t in zip(some, train)]
        return pd.concat(made, ignore_index=True)[cols]

    out = grouped.map_series_batches(data, gkeys, ["ts"], fn, schema, rows_per_call=10_000)
    out = out.withColumn("ts", step_after(F.col("origin"), F.col("h"), step_seconds))
    return out.select(*keys, "h", "ts", "yhat", "status", "importance")


def importance_table(models: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per model and feature with ``importance`` and ``rank``.

    Rank 1 is the largest importance, ties by feature name ascending.
    """
    from pyspark.sql import Window

    names_arr = F.array(*[F.lit(n) for n in names])
    rows = models.where(F.col("importance").isNotNull()).select(
        *keys, F.explode(F.arrays_zip(names_arr.alias("feature"), F.col("importance").alias("importance"))).alias("z")
    ).select(*keys, F.col("z.feature").alias("feature"), F.col("z.importance").alias("importance"))
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(F.col("importance").desc(), F.col("feature"))
    return rows.withColumn("rank", F.row_number().over(w).cast("int"))


def pooled_partitions(rows: int) -> int:
    """Partitions for a pooled model's training rows.

    A pass over fewer than 25,000 rows costs less than starting its task, and
    500,000 rows fit into a task's memory; between them, 64 partitions are
    enough to share out the work.
    """
    return max(1, min(64, rows // 25_000), -(-rows // 500_000))


def pooled_fit(training: DataFrame, names: Sequence[str], params: BoostParams, order: Sequence[str] = ()):
    """Distributed MLlib boosted trees over a training table of any size.

    MLlib's row subsampling and split sampling depend on which rows each
    partition holds and in what order, so the table is first hash-partitioned
    and sorted by ``order`` (unique row keys): the same rows then always give
    the same model, including after a task retry.  Every level of every tree
    runs a task for each partition, so their number follows from the rows
    alone (see :func:`pooled_partitions`).
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    if order:
        n = pooled_partitions(training.count())
        training = training.repartition(n, *order).sortWithinPartitions(*order)

    assembler = VectorAssembler(inputCols=list(names), outputCol="_features")
    gbt = GBTRegressor(
        featuresCol="_features",
        labelCol="target",
        maxIter=params.n_trees,
        maxDepth=params.depth,
        stepSize=params.learning_rate,
        subsamplingRate=params.subsample,
        featureSubsetStrategy=str(params.colsample),
        seed=params.seed,
        lossType="squared",
        maxBins=64,
        checkpointInterval=10,
    )
    model = gbt.fit(assembler.transform(training))
    return assembler, model
