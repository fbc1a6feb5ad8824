"""Repeated holdouts, forecasts beyond the data and the results table; all series are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from demandcast.operators import series
from demandcast.operators.boosting import BoostParams
from demandcast.plans import infrastructure, report, retail

START = dt.datetime(2024, 1, 1)
FEW_TREES = BoostParams(n_trees=5, depth=2)


def _values(n, seed=0):
    t = np.arange(n)
    return 100 + 20 * np.sin(2 * np.pi * t / 24) + np.random.default_rng(seed).normal(0, 3, n)


def _hourly(spark, lengths):
    rows = [(k, START + dt.timedelta(hours=i), float(v)) for k, n in lengths.items() for i, v in enumerate(_values(n))]
    return spark.createDataFrame(rows, "balancer string, ts timestamp_ntz, y double")


def test_rolling_split_takes_rows_up_to_each_holdout(spark):
    df = spark.range(7).selectExpr("'a' AS k", "TIMESTAMP_NTZ'2024-01-01' + make_interval(0, 0, 0, int(id)) AS ts", "id AS y")
    rows = series.rolling_split(df, ["k"], horizon=2, folds=3, stride=1).collect()
    for fold in (1, 2, 3):
        own = sorted((r.y, r.is_test) for r in rows if r.fold == fold)
        end = 7 - (fold - 1)
        assert own == [(y, y >= end - 2) for y in range(end)]
        assert {r.origin.day for r in rows if r.fold == fold} == {end - 2}


def test_models_are_ranked_over_the_folds_that_a_balancer_has(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(infrastructure, "BOOST", FEW_TREES)
    got = infrastructure.rolling_backtest(_hourly(spark, {"long": 300, "two": 200, "short": 100}), str(tmp_path / "out"))
    ranks = got["ranks"].toPandas().set_index(["balancer", "model"])
    assert len(ranks) == 12
    for balancer, n, folds in [("long", 300, 4), ("two", 200, 2)]:
        y = _values(n)
        mae = []
        for fold in range(folds):
            end = n - 48 * fold
            mae.append(np.abs(y[end - 48 : end] - y[end - 49]).mean())
        row = ranks.loc[balancer, "naive"]
        assert row.n_folds == folds
        assert row.mae == pytest.approx(np.mean(mae))
        scored = ranks.loc[balancer].dropna(subset=["mape"]).sort_values("mape")
        assert list(scored["rank"]) == list(range(1, len(scored) + 1))
    assert (ranks.loc["short"].n_folds == 0).all()
    assert ranks.loc["short"][["mae", "rank"]].isna().all(axis=None)


def test_every_balancer_has_a_forecast_beyond_its_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(infrastructure, "BOOST", FEW_TREES)
    lengths = {"long": 300, "short": 100, "one": 1}
    rows = infrastructure.forecast_ahead(_hourly(spark, lengths), str(tmp_path / "out")).toPandas()
    errors = spark.read.parquet(str(tmp_path / "out/rolling/forecasts")).toPandas()
    for balancer, n in lengths.items():
        own = rows[rows.balancer == balancer].sort_values("h")
        last = pd.Timestamp(START) + pd.Timedelta(hours=n - 1)
        assert list(own.h) == list(range(1, 49))
        assert (own.origin == last).all()
        assert (own.ts == last + pd.to_timedelta(own.h, unit="h")).all()
        assert own.yhat.notna().all()
        if balancer == "long":
            past = errors[(errors.balancer == balancer) & (errors.model == own.model.iloc[0])]
            hour = ((past.ts - pd.Timestamp(START)) / pd.Timedelta(hours=1)).astype(int)
            low, high = np.quantile(_values(n)[hour] - past.yhat, [0.05, 0.95])
            assert np.allclose(own.lower - own.yhat, low)
            assert np.allclose(own.upper - own.yhat, high)
        else:
            assert set(own.model) == {"naive"}
            assert own[["lower", "upper"]].isna().all(axis=None)


def test_errors_by_days_ahead(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(retail, "BOOST", FEW_TREES)
    y = np.round(_values(120))
    daily = spark.createDataFrame([(START + dt.timedelta(days=i), float(v)) for i, v in enumerate(y)], "ts timestamp_ntz, y double")
    got = retail.errors_by_step(daily, str(tmp_path / "full")).toPandas().set_index(["strategy", "h"])
    assert len(got) == 42
    assert (got.n == 28).all()
    assert got.notna().all(axis=None)
    for h in range(1, 15):
        e = [y[t + h] - y[t + h - 7 * -(-h // 7)] for t in range(120 - 42, 120 - 14)]
        assert got.loc["seasonal_naive", h].mae == pytest.approx(np.abs(e).mean())
    few = retail.errors_by_step(daily.limit(30), str(tmp_path / "few")).toPandas()
    assert len(few) == 42
    assert few.mae.isna().all()


def test_report_marks_one_winner_for_each_series(spark):
    rows = [
        ("a", "x", 1.23456, 2.0, 10.001), ("a", "base", 1.0, 2.0, 10.004), ("a", "y", None, None, None),
        ("b", "x", 1.0, 1.0, 5.0), ("b", "base", 1.0, 1.0, 5.0), ("c", "base", None, None, None),
    ]
    scores = spark.createDataFrame(rows, "k string, model string, mae double, rmse double, mape double")
    got = {(r.series, r.model): r for r in report.report_rows(scores, "w", "k", "mape", "base", 3).collect()}
    assert {k for k, r in got.items() if r.is_best} == {("a", "x"), ("b", "base")}
    assert (got["a", "x"].mae, got["a", "x"].percent_error, got["a", "y"].baseline_percent_error) == (1.235, 10.0, 10.0)
    assert got["c", "base"].baseline_percent_error is None
