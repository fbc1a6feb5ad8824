"""Forecasts for many products at once: joint boosting, the comparison of models and the reconciled forecast."""

import datetime as dt

import numpy as np
import pytest

from demandcast.operators import boosting, joint_boosting
from demandcast.plans import products


def features_of(y):
    lags = [np.concatenate([np.full(k, np.nan), y[:-k]]) for k in (1, 2, 7)]
    return np.column_stack([*lags, np.arange(len(y)) % 7])


def test_joint_models_equal_single_ones_without_sampling():
    rng = np.random.default_rng(2)
    y = np.where(rng.random(300) < 0.4, rng.integers(1, 5, 300), 0) + 3.0 * (np.arange(300) % 7 == 2)
    params = boosting.BoostParams(60, 3, subsample=1, colsample=1)
    x = features_of(y)
    made = joint_boosting.forecast_steps(x, y, 5, params)
    for h in range(1, 6):
        used = ~np.isnan(x[:-h]).any(axis=1)
        single = boosting.fit(x[:-h][used], y[h:][used], params).predict(x[-1:])[0]
        assert made[h - 1] == pytest.approx(single, rel=1e-3, abs=1e-3)


def test_series_that_are_short_or_flat_have_defined_forecasts():
    params = boosting.BoostParams(5, 2)
    assert np.isnan(joint_boosting.forecast_steps(features_of(np.ones(9)), np.ones(9), 4, params)).tolist() == [False, True, True, True]
    assert joint_boosting.forecast_steps(features_of(np.full(40, 3.0)), np.full(40, 3.0), 4, params) == pytest.approx([3.0] * 4)
    assert joint_boosting.forecast_steps(features_of(np.zeros(40)), np.zeros(40), 4, params) == pytest.approx([0.0] * 4)


@pytest.fixture(scope="module")
def daily(spark):
    rng = np.random.default_rng(5)
    days = [dt.datetime(2011, 1, 1) + dt.timedelta(days=n) for n in range(120)]
    series = {
        "weekly": [10.0 * (n % 7) for n in range(120)],
        "rare": [8.0 if n % 31 == 3 else 0.0 for n in range(120)],
        "never": [0.0] * 120,
        "noisy": rng.integers(0, 40, 120).astype(float).tolist(),
    }
    rows = [(code, day, y) for code, values in series.items() for day, y in zip(days, values)]
    return spark.createDataFrame(rows, "stock_code string, ts timestamp_ntz, y double").repartition(3)


@pytest.fixture(autouse=True)
def few_trees(monkeypatch):
    monkeypatch.setattr(products, "BOOST", boosting.BoostParams(10, 2, max_bins=8))
    monkeypatch.setattr(products.retail, "BOOST", boosting.BoostParams(10, 2, max_bins=8))


def test_each_product_has_one_best_model(spark, daily, tmp_path):
    rows = products.compare_models(daily, str(tmp_path / "run")).collect()
    assert {(r.stock_code, r.model) for r in rows} == {(c, m) for c in ("weekly", "rare", "never", "noisy") for m in products.MODELS}
    forecasts = spark.read.parquet(str(tmp_path / "run" / "forecasts")).collect()
    actual = {(r.stock_code, r.ts): r.y for r in daily.collect()}
    for code in ("weekly", "rare", "never", "noisy"):
        own = {r.model: r for r in rows if r.stock_code == code}
        for model, row in own.items():
            errors = [actual[code, f.ts] - f.yhat for f in forecasts if (f.stock_code, f.model) == (code, model)]
            assert (row.n, row.status, len(errors)) == (14, "ok", 14)
            assert row.mae == pytest.approx(np.mean(np.abs(errors))) and row.rmse == pytest.approx(np.sqrt(np.mean(np.square(errors))))
        best = min(products.MODELS, key=lambda m: (own[m].mae, products.MODELS.index(m)))
        assert [m for m in products.MODELS if own[m].is_best] == [best]
    assert next(r for r in rows if r.stock_code == "never" and r.model == "seasonal_naive").wape is None
    changed = daily.selectExpr("stock_code", "ts", "IF(ts >= '2011-04-17', 999D, y) AS y")
    products.compare_models(changed, str(tmp_path / "changed"))
    again = spark.read.parquet(str(tmp_path / "changed" / "forecasts")).collect()
    assert sorted(again) == sorted(forecasts)  # held-out days change no forecast


def test_products_add_up_to_the_total(spark, daily, tmp_path):
    rows = products.forecast_ahead(daily, str(tmp_path / "run")).collect()
    assert {(r.stock_code, r.h) for r in rows} == {(c, h) for c in ("weekly", "rare", "never", "noisy") for h in range(1, 15)}
    for h in range(1, 15):
        day = [r for r in rows if r.h == h]
        assert {r.ts for r in day} == {dt.datetime(2011, 4, 30) + dt.timedelta(days=h)}
        assert len({r.total for r in day}) == 1 and min(r.yhat for r in day) >= 0
        assert sum(r.yhat for r in day) == pytest.approx(day[0].total)
    assert {r.yhat for r in rows if r.stock_code == "never"} == {0.0}
    assert products.forecast_ahead(daily.limit(0), str(tmp_path / "empty")).count() == 0
