"""Every series gets its rows from boosted forecasts, and every model importances that sum to 1."""

import datetime as dt

import numpy as np
import pytest

from demandcast.operators import boosting, series
from demandcast.plans import energy, infrastructure


def hourly(spark, key):
    start = dt.datetime(2024, 3, 4)
    rows = [(name, start + dt.timedelta(hours=n), float(n % 24)) for name, hours in (("long", 480), ("short", 40)) for n in range(hours)]
    return spark.createDataFrame(rows, f"{key} string, ts timestamp_ntz, y double")


@pytest.mark.parametrize("job", ["recursive", "reference", "direct"])
def test_series_without_training_hours_keep_their_rows(spark, monkeypatch, job):
    for plan in (infrastructure, energy):
        monkeypatch.setattr(plan, "BOOST", boosting.BoostParams(5, 2))
    key = "meter" if job == "direct" else "balancer"
    split = series.holdout_split(hourly(spark, key), [key], 48)
    rows = (energy._direct_forecasts(split) if job == "direct" else infrastructure._recursive_forecasts(split, job == "reference")).collect()
    assert {(r[key], r.h) for r in rows} == {(name, h) for name in ("long", "short") for h in range(1, 49)} and len(rows) == 96
    for r in rows:
        first = dt.datetime(2024, 3, 4) + dt.timedelta(hours=432 if r[key] == "long" else 0)
        assert r.ts == first + dt.timedelta(hours=r.h - 1)
        assert (r.status, r.yhat is None) == (("ok", False) if r[key] == "long" else ("too_short", True))


def test_importances_of_a_flat_series_sum_to_one():
    x = np.random.default_rng(1).random((50, 4))
    flat = boosting.fit(x, np.full(50, 7.0), boosting.BoostParams(5, 2)).importance()
    assert flat.tolist() == [0.25] * 4
    used = boosting.fit(x, x[:, 2], boosting.BoostParams(5, 2, colsample=1)).importance()
    assert used.sum() == pytest.approx(1) and used.argmax() == 2
