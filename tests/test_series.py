"""Hand-worked cases for regularization, resampling, features and metrics."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from demandcast.operators import features, grouped, metrics, series
from demandcast.plans import energy


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_grid_interpolation_and_hourly_sum(spark):
    rows = [
        ("a", ts("2024-01-01 00:49:00"), 10.0),
        ("a", ts("2024-01-01 00:54:00"), 20.0),
        ("a", ts("2024-01-01 01:06:00"), 999.0),  # off the grid anchored at 00:49
        ("a", ts("2024-01-01 01:09:00"), 50.0),
        ("a", ts("2024-01-01 01:14:00"), None),
    ]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v double")
    g = series.regularize(df, ["k"], "t", "v", 300).orderBy("t").toPandas()
    assert g["y_filled"].tolist() == [10.0, 20.0, 30.0, 40.0, 50.0, 50.0]
    assert g["is_observed"].tolist() == [True, True, False, False, True, True]
    hourly = series.resample(series.regularize(df, ["k"], "t", "v", 300), ["k"], "t", "y_filled", "1 hour", "sum")
    assert [r.y for r in hourly.orderBy("ts").collect()] == [60.0, 140.0]


def test_leading_nulls_stay_and_trailing_carry(spark):
    rows = [("a", ts("2024-01-01 00:00:00"), None), ("a", ts("2024-01-01 00:10:00"), 4.0),
            ("a", ts("2024-01-01 00:20:00"), 8.0), ("a", ts("2024-01-01 00:30:00"), None)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v double")
    g = series.regularize(df, ["k"], "t", "v", 300).orderBy("t").toPandas()
    assert g["y_filled"].isna().tolist()[:2] == [True, True]
    assert g["y_filled"].tolist()[2:] == [4.0, 6.0, 8.0, 8.0, 8.0]


def test_interpolation_matches_pandas(spark):
    rng = np.random.default_rng(3)
    rows = []
    for key in ["a", "b"]:
        t = pd.Timestamp("2024-01-01")
        for i in range(200):
            if rng.random() < 0.7:
                rows.append((key, (t + pd.Timedelta(minutes=5 * i)).to_pydatetime(),
                             None if rng.random() < 0.2 else float(rng.integers(0, 100))))
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v double")
    got = series.regularize(df, ["k"], "t", "v", 300).toPandas()
    for key, part in pd.DataFrame(rows, columns=["k", "t", "v"]).groupby("k"):
        s = part.set_index("t")["v"].astype(float).asfreq("5min")
        want = s.interpolate(limit_direction="forward")
        mine = got[got.k == key].set_index("t")["y_filled"].sort_index()
        np.testing.assert_allclose(mine.to_numpy(), want.to_numpy(), equal_nan=True)


def test_day_first_parse_hourly_mean_recent_then_regrid(spark):
    # Made-up meter rows in the raw text layout.
    raw = [
        ("m", "1/2/2007", "00:00:00", "1.0"), ("m", "1/2/2007", "00:01:00", "3.0"),
        ("m", "1/2/2007", "00:02:00", "?"), ("m", "1/2/2007", "01:00:00", "?"),
        ("m", "1/2/2007", "02:00:00", "6.0"), ("m", "1/2/2007", "03:30:00", "8.0"),
    ]
    cols = ["meter", "date", "time", "global_active_power"]
    other = ["global_reactive_power", "voltage", "global_intensity", "sub_metering_1", "sub_metering_2", "sub_metering_3"]
    df = spark.createDataFrame(raw, ", ".join(f"{c} string" for c in cols))
    for c in other:
        df = df.withColumn(c, F.lit("0"))
    parsed = energy.parse_readings(df)
    assert parsed.agg(F.min("ts")).first()[0] == ts("2007-02-01 00:00:00")
    hourly = energy.hourly_mean(parsed).orderBy("ts").toPandas()
    assert hourly["y"].tolist() == [2.0, 6.0, 8.0]
    kept = series.recent_history(hourly_df := energy.hourly_mean(parsed), ["meter"], 3)
    assert kept.count() == 3
    recent = series.regularize(kept.select("meter", "ts", "y"), ["meter"], "ts", "y", 3600).orderBy("ts").toPandas()
    assert recent["y_filled"].tolist() == [2.0, 4.0, 6.0, 8.0]
    assert hourly_df.count() == 3


def test_quarantine_keeps_bad_rows_out(spark):
    # Made-up rows: one unreadable date, one measure that is not a number.
    raw = [("m", "31/2/2007", "00:00:00", "1.0"), ("m", "1/2/2007", "00:01:00", "abc"),
           ("m", "1/2/2007", "00:02:00", " 2.5 "), ("m", "1/2/2007", "00:03:00", "")]
    df = spark.createDataFrame(raw, "meter string, date string, time string, global_active_power string")
    for c in ["global_reactive_power", "voltage", "global_intensity", "sub_metering_1", "sub_metering_2", "sub_metering_3"]:
        df = df.withColumn(c, F.lit("?"))
    good = energy.parse_readings(df).orderBy("ts").toPandas()
    bad = energy.quarantine(df).toPandas()
    assert good["global_active_power"].tolist()[0] == 2.5
    assert math.isnan(good["global_active_power"].tolist()[1])
    assert sorted(bad["time"]) == ["00:00:00", "00:01:00"]


FEATS = features.FeatureConfig(lags=(1,), widths=(3,), calendar=())


def test_features_and_direct_targets(spark):
    y = [1, 2, 4, 8, 16, 32]
    df = spark.createDataFrame(
        [(ts("2024-01-01") + dt.timedelta(days=i), float(v)) for i, v in enumerate(y)], "ts timestamp_ntz, y double"
    )
    ft = features.feature_table(df, [], FEATS).orderBy("ts").toPandas()
    assert ft["lag_1"].tolist()[1:] == [1, 2, 4, 8, 16]
    np.testing.assert_allclose(ft["roll_mean_3"].tolist()[3:], [2.333333, 4.666667, 9.333333], atol=1e-6)
    np.testing.assert_allclose(ft["roll_std_3"].tolist()[3:], [1.527525, 3.055050, 6.110101], atol=1e-6)


def test_direct_training_targets_strict_and_reference(spark):
    df = spark.createDataFrame(
        [(ts("2024-01-01") + dt.timedelta(days=i), float(i + 1)) for i in range(10)], "ts timestamp_ntz, y double"
    )
    cfg = features.FeatureConfig(lags=(1,), widths=(), calendar=())
    ft = features.feature_table(df, [], cfg)
    strict = features.direct_training_set(ft, [], cfg, 4).where("h = 2").orderBy("ts")
    ref = features.direct_training_set(ft, [], cfg, 4, reference_mode=True).where("h = 2").orderBy("ts")
    assert [r.target for r in strict.collect()] == [4.0, 5.0, 6.0]
    assert [r.target for r in ref.collect()] == [4.0, 5.0, 6.0, 7.0, 8.0]


def _scores(spark, y, yhat, shift=False):
    t0 = ts("2024-01-01")
    a = spark.createDataFrame([("s", t0 + dt.timedelta(hours=i), float(v)) for i, v in enumerate(y)], "k string, ts timestamp_ntz, y double")
    f = spark.createDataFrame(
        [("s", t0 + dt.timedelta(hours=i + (1 if shift else 0)), float(v)) for i, v in enumerate(yhat)],
        "k string, ts timestamp_ntz, yhat double",
    )
    return metrics.score(a, f, ["k"], ["mae", "rmse", "mape", "wape"]).first()


def test_metrics(spark):
    r = _scores(spark, [10, 0, 20, 30], [12, 1, 18, 30])
    assert r.n == 4
    assert r.mae == pytest.approx(1.25)
    assert r.rmse == pytest.approx(1.5)
    assert r.wape == pytest.approx(8.333333, abs=1e-6)
    assert r.mape == pytest.approx(25007.5)
    assert _scores(spark, [0, 0], [1, 2]).wape is None
    wrong = _scores(spark, [10, 0, 20, 30], [12, 1, 18, 30], shift=True)
    assert wrong.mae is None and wrong.rmse is None and wrong.n == 3


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "y double")
    r = series.describe(df, []).first()
    assert (r["count"], r["mean"], r["min"], r["max"]) == (4, 2.5, 1.0, 4.0)
    assert r["std"] == pytest.approx(1.290994, abs=1e-6)
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 3.25)


def test_approx_describe_rank_bound(spark, data_root):
    import os

    d = os.path.join(data_root, "sf0.01")
    got = energy.approx_describe_minute_power(spark, d).toPandas()
    minutes = energy.power_valid_minutes(spark, d).toPandas()
    for _, r in got.iterrows():
        vals = np.sort(minutes[minutes.meter == r.meter]["y"].to_numpy())
        n = len(vals)
        assert r["count"] == n and r["min"] == vals[0] and r["max"] == vals[-1]
        assert r["mean"] == pytest.approx(vals.mean())
        for p, q in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            lo, hi = np.searchsorted(vals, q, "left") + 1, np.searchsorted(vals, q, "right")
            assert lo <= hi, "quantile must be one of the readings"
            assert min(abs(k - p * n) for k in (lo, hi)) <= 0.01 * n or lo <= p * n <= hi


def test_current_values_law_repeats_change_only_counts(spark, data_root):
    import os

    from demandcast.plans import infrastructure

    raw = infrastructure.read_request_counts(spark, os.path.join(data_root, "odd"))
    once = series.current_values(raw, ["balancer"], "timestamp", "value", "received_at").toPandas()
    twice = series.current_values(raw.unionByName(raw), ["balancer"], "timestamp", "value", "received_at").toPandas()
    key = ["balancer", "timestamp"]
    a, b = once.sort_values(key).reset_index(drop=True), twice.sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a.drop(columns="n_rows"), b.drop(columns="n_rows"))
    assert (b.n_rows == 2 * a.n_rows).all()


def test_hourly_totals_keep_the_interpolated_sum(spark, data_root):
    import os

    from demandcast.plans import infrastructure

    d = os.path.join(data_root, "odd")
    grid = infrastructure.request_grid_interpolated(spark, d).groupBy("balancer").agg(F.sum("value").alias("s"))
    hourly = infrastructure.hourly_request_totals(spark, d).groupBy("balancer").agg(F.sum("y").alias("s"))
    got = {r.balancer: r.s for r in hourly.collect()}
    for r in grid.collect():
        assert got[r.balancer] == pytest.approx(r.s or 0.0, rel=1e-9)


def test_grid_keeps_its_partitions_for_small_shuffles(spark):
    """Merged into a few tasks, the series of a large table would not fit into their memory."""
    rows = [(str(i), dt.datetime(2024, 3, 4, 0, 5 * j), 1.0) for i in range(40) for j in range(3)]
    table = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v double").groupBy("k", "ts").agg(F.max("v").alias("v"))
    grid = series.regularize(table, ["k"], "ts", "v", 300)
    assert grid.rdd.getNumPartitions() == grouped.partition_count(table)
    assert grid.count() == 120


def test_more_partitions_for_a_larger_table(spark, tmp_path, monkeypatch):
    rows = spark.range(20_000).selectExpr(
        "CAST(id % 50 AS STRING) AS k", "TIMESTAMP_NTZ '2024-01-01' + MAKE_DT_INTERVAL(0, 0, 5 * CAST(id DIV 50 AS INT)) AS ts",
        "CAST(id AS DOUBLE) AS v", "id AS version",
    )
    rows.write.parquet(str(tmp_path / "counts"))
    table = spark.read.parquet(str(tmp_path / "counts"))

    def grid():
        current = series.current_values(table, ["k"], "ts", "v", "version")
        return current, series.regularize(current, ["k"], "ts", "v", 300)

    few = [df.rdd.getNumPartitions() for df in grid()]
    monkeypatch.setattr(grouped, "BYTES_PER_PARTITION", 500)
    current, regular = grid()
    assert min(df.rdd.getNumPartitions() for df in (current, regular)) > 2 * max(few)
    assert regular.agg(F.count("y_filled"), F.sum("y_filled")).first() == (20_000, 199_990_000.0)
