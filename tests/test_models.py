"""Baselines, Holt-Winters, seasonal ARIMA and boosted trees on built series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from demandcast.operators import baselines, boosting, features, holt_winters, sarima, series

T0 = dt.datetime(2024, 1, 1)


def _series_df(spark, values_by_key, step_hours=1):
    rows = [
        (k, T0 + dt.timedelta(hours=step_hours * i), None if v is None else float(v))
        for k, vals in values_by_key.items()
        for i, v in enumerate(vals)
    ]
    return spark.createDataFrame(rows, "k string, ts timestamp_ntz, y double")


def test_naive_and_seasonal_naive_strict_and_reference(spark):
    df = _series_df(spark, {"s": range(1, 11)})
    split = series.holdout_split(df, ["k"], 4)
    naive = baselines.naive(split, ["k"], 4, 3600).orderBy("h")
    assert [r.yhat for r in naive.collect()] == [6.0] * 4
    strict = baselines.seasonal_naive(split, ["k"], 4, 2, 3600).orderBy("h")
    ref = baselines.seasonal_naive(split, ["k"], 4, 2, 3600, reference_mode=True).orderBy("h")
    assert [r.yhat for r in strict.collect()] == [5.0, 6.0, 5.0, 6.0]
    assert [r.yhat for r in ref.collect()] == [5.0, 6.0, 7.0, 8.0]


def test_seasonal_naive_missing_source_is_null(spark):
    # Training hours 0..5 minus hour 4; season 2 looks back to hour 4 for odd steps.
    vals = {"s": [1, 2, 3, 4, None, 6, 7, 8, 9, 10]}
    df = _series_df(spark, vals).where(F.col("y").isNotNull())
    split = series.holdout_split(df, ["k"], 4)
    out = baselines.seasonal_naive(split, ["k"], 4, 2, 3600).orderBy("h").collect()
    assert out[0].yhat is None and out[1].yhat == 6.0


def test_holt_winters_fixed_case():
    y = np.array([10, 20, 30, 12, 22, 33, 13, 25, 35.0])
    level, trend, season, sse = holt_winters.run(y, 3, np.array([[0.5, 0.1, 0.2]]), (20.0, 0.0, np.array([-10.0, 0, 10])))
    assert level[0] == pytest.approx(24.429210, abs=1e-6)
    assert trend[0] == pytest.approx(0.344780, abs=1e-6)
    assert sse[0] == pytest.approx(11.014567, abs=1e-6)
    fc = holt_winters.forecast(level[0], trend[0], season[0], len(y), 3)
    np.testing.assert_allclose(fc, [15.182439, 25.704522, 35.848465], atol=1e-6)


def _hw_brute(y, m, a, b, g):
    l0 = np.mean(y[:m])
    b0 = (np.mean(y[m : 2 * m]) - l0) / m
    s = {t - m: y[t - 1] - l0 for t in range(1, m + 1)}
    lev, tr, sse = l0, b0, 0.0
    for t in range(1, len(y) + 1):
        fit = lev + tr + s[t - m]
        sse += (y[t - 1] - fit) ** 2
        nl = a * (y[t - 1] - s[t - m]) + (1 - a) * (lev + tr)
        ntr = b * (nl - lev) + (1 - b) * tr
        s[t] = g * (y[t - 1] - lev - tr) + (1 - g) * s[t - m]
        lev, tr = nl, ntr
    return sse


def test_holt_winters_grid_search_matches_brute_force():
    rng = np.random.default_rng(5)
    t = np.arange(120)
    y = 50 + 0.2 * t + 10 * np.sin(2 * np.pi * t / 12) + rng.normal(0, 1, len(t))
    grid = holt_winters.smoothing_grid()
    assert len(grid) == 286
    params, *_rest, sse, _ = (x[0] for x in holt_winters._fit_chunk(y[None, :], 12, 3, None, grid))
    brute = [_hw_brute(y, 12, *p) for p in grid]
    assert sse == pytest.approx(min(brute), rel=1e-9)
    assert tuple(params) == tuple(grid[int(np.argmin(brute))])


def test_holt_winters_job_statuses_and_isolation(spark):
    t = np.arange(120)
    good = 100 + 10 * np.sin(2 * np.pi * t / 24)
    data = {"good": good, "flat": np.full(120, 5.0), "zero": np.zeros(120), "short": good[:30]}
    df = _series_df(spark, data)
    out = holt_winters.holt_winters(df, ["k"], 24, 48, 3600).toPandas()
    assert out[out.k == "short"].status.tolist() == ["too_short"]
    assert out[out.k == "short"].h.isna().all()
    zero = out[out.k == "zero"]
    assert (zero.status == "ok").all() and (zero[["alpha", "beta", "gamma"]] == 0).all().all()
    alone = holt_winters.holt_winters(_series_df(spark, {"good": good}), ["k"], 24, 48, 3600).toPandas()
    np.testing.assert_allclose(
        out[out.k == "good"].sort_values("h").yhat.to_numpy(), alone.sort_values("h").yhat.to_numpy()
    )


def _sarima_brute(y, c, m, horizon):
    p1, p2, q1, q2, sp, sq = c
    y = list(map(float, y))
    n = len(y)
    w = {t: y[t] - y[t - 1] - y[t - m] + y[t - m - 1] for t in range(m + 1, n)}
    e = {}

    def W(t):
        return w.get(t, 0.0)

    def E(t):
        return e.get(t, 0.0)

    def ar(t):
        return p1 * W(t - 1) + p2 * W(t - 2) + sp * W(t - m) - p1 * sp * W(t - m - 1) - p2 * sp * W(t - m - 2)

    def ma(t):
        return q1 * E(t - 1) + q2 * E(t - 2) + sq * E(t - m) + q1 * sq * E(t - m - 1) + q2 * sq * E(t - m - 2)

    for t in range(m + 1, n):
        e[t] = w[t] - ar(t) - ma(t)
    out = []
    for t in range(n, n + horizon):
        w[t] = ar(t) + ma(t)
        e[t] = 0.0
        y.append(w[t] + y[t - 1] + y[t - m] - y[t - m - 1])
        out.append(y[-1])
    return np.array(out)


def test_sarima_fixed_coefficients_match_brute_force():
    rng = np.random.default_rng(2)
    y = 100 + np.cumsum(rng.normal(0, 1, 200)) + 5 * np.sin(2 * np.pi * np.arange(200) / 24)
    c = (0.5, -0.1, -0.3, 0.1, 0.2, -0.5)
    np.testing.assert_allclose(sarima.forecast(y, c, 24, 48), _sarima_brute(y, c, 24, 48), rtol=1e-10)


def test_sarima_noiseless_and_fit_beats_naive():
    t = np.arange(720)
    y = 100 + 0.05 * t + 20 * np.sin(2 * np.pi * t / 24)
    np.testing.assert_allclose(sarima.forecast(y[:672], np.zeros(6), 24, 48), y[672:], atol=1e-8)
    noisy = y + np.random.default_rng(0).normal(0, 2, 720)
    coef, css, ok = sarima.fit(noisy[:672], 24)
    assert ok and np.isfinite(css)
    fc = sarima.forecast(noisy[:672], coef, 24, 48)
    assert np.mean(np.abs(fc - noisy[672:])) < np.mean(np.abs(noisy[671] - noisy[672:]))


def test_sarima_series_of_a_stack_do_not_touch_each_other(spark):
    rng = np.random.default_rng(4)
    t = np.arange(120)
    series_of = {f"s{i}": 50 + i * np.sin(2 * np.pi * t / 7) + rng.normal(0, 1, 120).cumsum() for i in range(5)}
    series_of |= {"flat": np.full(120, 3.0), "gap": np.where(t == 9, np.nan, 1.0), "huge": np.where(t % 2, 1e200, -1e200), "short": np.ones(9)}
    days = pd.date_range("2024-01-01", periods=120)
    rows = pd.concat([pd.DataFrame({"k": k, "ts": days[: len(y)], "y": y}) for k, y in series_of.items()])
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, y double").withColumn("y", F.nanvl("y", F.lit(None)))
    got = sarima.sarima(df, ["k"], 7, 14, 86_400).toPandas()
    assert got.groupby("k").status.first().to_dict() == {
        **{f"s{i}": "ok" for i in range(5)}, "flat": "ok", "gap": "failed", "huge": "failed", "short": "too_short"
    }
    for k in ["s0", "s3", "flat"]:
        coef, css, _ = sarima.fit(series_of[k], 7)
        mine = got[got.k == k].sort_values("h")
        np.testing.assert_allclose(mine.yhat, _sarima_brute(series_of[k], coef, 7, 14), rtol=1e-8)
        np.testing.assert_allclose(mine.css, css, atol=1e-12)


def test_booster_learns_and_importance_sums_to_one():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(400, 5))
    y = 3 * X[:, 0] + np.where(X[:, 1] > 0, 2.0, -2.0) + rng.normal(0, 0.1, 400)
    model = boosting.fit(X[:300], y[:300], boosting.BoostParams(n_trees=200, depth=3))
    err = np.mean(np.abs(model.predict(X[300:]) - y[300:]))
    assert err < 0.5 * np.mean(np.abs(y[300:] - y[:300].mean()))
    imp = model.importance()
    assert (imp >= 0).all() and imp.sum() == pytest.approx(1.0)
    assert imp.argmax() == 0
    again = boosting.fit(X[:300], y[:300], boosting.BoostParams(n_trees=200, depth=3))
    np.testing.assert_array_equal(model.predict(X[300:]), again.predict(X[300:]))


def test_recursive_rollout_strict_and_reference_with_stub_model():
    cfg = features.FeatureConfig(lags=(1,), widths=(), calendar=())
    history = np.arange(1, 7, dtype=float)
    stamps = [pd.Timestamp(T0) + pd.Timedelta(hours=i) for i in range(6)]

    def stub(x):
        return x[0, 0] + 1

    strict = boosting.roll_out(stub, history, stamps, pd.Timedelta(hours=1), 4, cfg)
    ref = boosting.roll_out(stub, history, stamps, pd.Timedelta(hours=1), 4, cfg, reference_mode=True)
    assert strict.tolist() == [7, 8, 9, 10]
    assert ref.tolist() == [6, 7, 7, 8]


@pytest.mark.parametrize("length", [3, 6, 80])
def test_roll_out_equals_one_over_the_whole_history(length):
    cfg = features.FeatureConfig(lags=(1, 5), widths=(3, 4), calendar=("hour",))
    past = np.random.default_rng(6).normal(10, 3, length).tolist()
    stamps = list(pd.date_range("2024-01-01", periods=length, freq="h"))
    got = boosting.roll_out(lambda x: np.nansum(x) / 9, past, stamps, pd.Timedelta(hours=1), 12, cfg)
    for h in range(12):
        at = features.calendar_of(stamps[-1] + pd.Timedelta(hours=h + 1))
        past.append(np.nansum(features.features_at(np.array(past), len(past), at, cfg)) / 9)
    np.testing.assert_allclose(got, past[length:], rtol=1e-12)


def test_numpy_features_agree_with_spark_features(spark):
    cfg = features.FeatureConfig(lags=(1, 2, 5), widths=(3, 4), calendar=("hour", "dow", "is_weekend", "month", "day"))
    vals = np.random.default_rng(4).normal(10, 3, 60)
    df = _series_df(spark, {"s": vals})
    ft = features.feature_table(df, ["k"], cfg).orderBy("ts").toPandas()
    for pos in range(len(vals)):
        mine = features.features_at(vals, pos, features.calendar_of(ft.ts[pos]), cfg)
        np.testing.assert_allclose(mine, ft.loc[pos, cfg.names].to_numpy(dtype=float), rtol=1e-9, equal_nan=True)


def _panel(seed=0, n=3, hours=360):
    rng = np.random.default_rng(seed)
    t = np.arange(hours)
    return {f"s{k}": 100 + 10 * k + 0.05 * t + 20 * np.sin(2 * np.pi * t / 24) + rng.normal(0, 2, hours) for k in range(n)}


def test_recursive_forecast_ignores_test_values(spark):
    cfg = features.FeatureConfig(lags=(1, 2, 24), widths=(6,), calendar=("hour",))
    params = boosting.BoostParams(n_trees=40, depth=3)
    panel = _panel()
    changed = {k: np.concatenate([v[:-48], v[-48:] * 3 + 50]) for k, v in panel.items()}
    outs = []
    for data in (panel, changed):
        df = _series_df(spark, data)
        ft = features.feature_table(df, ["k"], cfg)
        split = series.holdout_split(df, ["k"], 48).select("k", "ts", "origin")
        train = ft.join(split, ["k", "ts"]).where("ts <= origin").drop("origin")
        outs.append(boosting.recursive_forecast(train, ["k"], cfg, params, 48, 3600).orderBy("k", "h").toPandas())
    assert (outs[0].status == "ok").all()
    np.testing.assert_array_equal(outs[0].yhat.to_numpy(float), outs[1].yhat.to_numpy(float))


def test_direct_forecast_ignores_test_values_and_floors(spark):
    cfg = features.FeatureConfig(lags=(1, 2, 24), widths=(6,), calendar=("hour",))
    params = boosting.BoostParams(n_trees=30, depth=3)
    panel = _panel(n=2, hours=240)
    changed = {k: np.concatenate([v[:-12], v[-12:] - 500]) for k, v in panel.items()}
    outs = []
    for data in (panel, changed):
        df = _series_df(spark, data)
        ft = features.feature_table(df, ["k"], cfg)
        split = series.holdout_split(df, ["k"], 12)
        known = features.feature_table(split.where("NOT is_test"), ["k"], cfg)
        outs.append(boosting.direct_forecast(known, ["k"], cfg, params, 12, 3600).orderBy("k", "h").toPandas())
    # The same models from the training table and the origin's features.
    training = features.direct_training_set(ft, ["k"], cfg, 12).orderBy("ts").toPandas()
    origin = features.origin_rows(ft, split, ["k"], cfg).toPandas()
    for r in outs[1].itertuples():
        rows = training[(training.k == r.k) & (training.h == r.h)]
        model = boosting.fit(rows[cfg.names].to_numpy(float), rows.target.to_numpy(float), params)
        want = model.predict(origin[origin.k == r.k][cfg.names].to_numpy(float))[0]
        assert r.yhat == pytest.approx(max(want, 0))
    assert len(outs[0]) == 24 and (outs[0].status == "ok").all()
    assert (outs[0].yhat >= 0).all()
    np.testing.assert_array_equal(outs[0].yhat.to_numpy(float), outs[1].yhat.to_numpy(float))


def test_pooled_model_ignores_test_values(spark):
    cfg = features.FeatureConfig(lags=(1, 2, 24), widths=(6,), calendar=("hour",))
    params = boosting.BoostParams(n_trees=8, depth=3)
    panel = _panel(n=3, hours=200)
    changed = {k: np.concatenate([v[:-24], v[-24:] * 2]) for k, v in panel.items()}
    probe = None
    preds = []
    for data in (panel, changed):
        df = _series_df(spark, data)
        ft = features.feature_table(df, ["k"], cfg)
        split = series.holdout_split(df, ["k"], 24).select("k", "ts", "is_test", "origin")
        rows = features.complete(ft.join(split, ["k", "ts"]), cfg.names)
        train = rows.where("ts <= origin").withColumnRenamed("y", "target")
        assert train.where("is_test").count() == 0
        assembler, model = boosting.pooled_fit(train, cfg.names, params, order=["k", "ts"])
        if probe is None:
            probe = rows.where("is_test").select(*cfg.names).orderBy(*cfg.names)
        out = model.transform(assembler.transform(probe)).select("prediction").toPandas()
        preds.append(out.prediction.to_numpy())
    assert np.all(np.isfinite(preds[0]))
    np.testing.assert_allclose(preds[0], preds[1])


def test_rolling_origin_baselines_match_brute_force(spark, data_root):
    import os

    from demandcast.plans import infrastructure

    d = os.path.join(data_root, "odd")
    got = infrastructure.rolling_origin_baselines(spark, d).toPandas().set_index(["balancer", "model"])
    hourly = infrastructure.hourly_request_totals(spark, d).toPandas()
    H, m = 48, 24
    for b, part in hourly.groupby("balancer"):
        y = part.sort_values("ts")["y"].to_numpy()
        for model in ["naive", "seasonal_naive"]:
            maes = []
            for f in range(1, 5):
                end = len(y) - (f - 1) * H
                start = end - H
                if start <= 0 or end <= 0:
                    continue
                test = y[max(start, 0):end]
                if model == "naive":
                    fc = np.full(len(test), y[start - 1])
                else:
                    hs = np.arange(1, len(test) + 1)
                    src = start - 1 + hs - m * np.ceil(hs / m).astype(int)
                    if (src < 0).any():
                        maes.append(None)
                        continue
                    fc = y[src]
                maes.append(np.mean(np.abs(test - fc)))
            scored = [v for v in maes if v is not None]
            row = got.loc[(b, model)]
            assert row.n_folds == len(scored)
            if scored:
                assert row.mae == pytest.approx(np.mean(scored), rel=1e-9)


def test_pooled_model_depends_on_the_rows_alone(spark):
    """The cluster's size and its shuffle settings change neither the samples nor the trees."""
    rows = [("ab"[i % 2], i, float(i % 7), float(i * i % 11)) for i in range(400)]
    table = spark.createDataFrame(rows, "k string, i int, x double, target double")
    params = boosting.BoostParams(n_trees=3, depth=2, subsample=0.5)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    trees = []
    try:
        for n in ("8", "150"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            trees.append(boosting.pooled_fit(table, ["x"], params, ["k", "i"])[1].toDebugString.split("\n", 1)[1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert trees[0] == trees[1]
    assert [boosting.pooled_partitions(n) for n in (0, 300_000, 20_000_000, 100_000_000)] == [1, 12, 64, 200]


def test_models_fitted_together_equal_those_fitted_alone():
    rng = np.random.default_rng(8)
    params = boosting.BoostParams(n_trees=30, depth=3)
    xs = [rng.normal(size=(n, 4)).round(d) for n, d in [(200, 3), (1, 3), (90, 0), (150, 3)]]
    ys = [x[:, 0] * 5 + x[:, 1] for x in xs]
    ys[3] = ys[3] * np.inf
    together = boosting.fit_many(xs, ys, params)
    for x, y, model in zip(xs[:3], ys, together):
        alone = boosting.fit(x, y, params)
        np.testing.assert_array_equal(model.predict(xs[0]), alone.predict(xs[0]))
        np.testing.assert_array_equal(model.importance(), alone.importance())
    assert np.isnan(together[3].predict(xs[0])).all()


def test_models_on_the_same_rows_equal_those_fitted_alone():
    rng = np.random.default_rng(6)
    x = np.column_stack([rng.normal(size=150), rng.integers(0, 5, 150), np.repeat([0.0, 1.0], [149, 1])])
    y = x[:, 0] * 3 + x[:, 1] + rng.normal(size=150)
    targets = np.column_stack([y, np.append(y[9:], [np.nan] * 9), np.where(np.arange(150) == 70, y, np.nan), y * np.inf])
    targets[40:60, 1] = np.nan
    for params in (boosting.BoostParams(20, 3), boosting.BoostParams(20, 1, subsample=1, min_child_weight=4)):
        together = boosting.fit_targets(x, targets, params)
        for target, model in zip(targets.T[:3], together):
            alone = boosting.fit(x[~np.isnan(target)], target[~np.isnan(target)], params)
            np.testing.assert_array_equal(model.predict(x), alone.predict(x))
            np.testing.assert_array_equal(model.importance(), alone.importance())
        assert np.isnan(together[3].predict(x)).all()


def test_steps_ahead_are_fitted_in_one_pass(spark, monkeypatch):
    made = []
    monkeypatch.setattr(boosting.grouped, "map_series", lambda df, keys, order, fn, *_: made.append((df, keys, fn)) or df.selectExpr("k", "1 h", "ts origin", "1D yhat", "'ok' status", "array(1D) importance"))
    cfg = features.FeatureConfig(lags=(1, 2), widths=(), calendar=("hour",))
    table = features.feature_table(_series_df(spark, _panel(n=1, hours=80)), ["k"], cfg)
    boosting.direct_forecast(table, ["k"], cfg, boosting.BoostParams(4, 2), 24, 3600)
    df, keys, fn = made[0]
    passes, original = [], boosting.fit_targets
    monkeypatch.setattr(boosting, "fit_targets", lambda *a: passes.append(1) or original(*a))
    parts = [fn(part) for _, part in df.orderBy("ts").toPandas().groupby(keys)]
    assert len(passes) == 1 and [h for part in parts for h in part["h"]] == list(range(1, 25))


@pytest.mark.parametrize("model, make, once", [(holt_winters, "_partition_fn", "run"), (sarima, "_batch_fn", "_fit_stack")])
def test_series_of_any_length_are_fitted_in_one_pass(monkeypatch, model, make, once):
    rng = np.random.default_rng(3)
    rows = pd.concat([
        pd.DataFrame({"k": f"s{n}", "ts": pd.date_range("2024-01-01", periods=n, freq="h"), "y": 50 + rng.normal(0, 5, n) + 9 * (np.arange(n) % 7)})
        for n in (90, 61, 75, 75, 44)
    ])
    rows["k"] += (rows.index == 0).cumsum().astype(str)
    passes, original = [], getattr(model, once)
    monkeypatch.setattr(model, once, lambda *a, **b: passes.append(1) or original(*a, **b))
    fit = getattr(model, make)(["k"], 7, 10, None, 20)
    together = fit(rows).sort_values(["k", "h"], ignore_index=True)
    assert len(passes) == 1
    alone = pd.concat([fit(part) for _, part in rows.groupby("k")]).sort_values(["k", "h"], ignore_index=True)
    assert len(together) == 50 and set(together["status"]) == {"ok"}
    pd.testing.assert_frame_equal(together, alone, rtol=1e-6)
