"""Odd inputs of the stream, meter text, daily units and backtests; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from demandcast.functions.columns import parse_day_first, reading_is_bad, reading_value
from demandcast.operators import series
from demandcast.plans import backtest, retail
from demandcast.sources.schemas import REQUEST_COUNTS, RETAIL_LINES
from demandcast.streaming import hourly_requests

NOON = dt.datetime(2024, 3, 4, 12)


def _hours(spark, out):
    return sorted(tuple(r) for r in hourly_requests.hourly_table(spark, str(out)).collect())


@pytest.mark.parametrize("files_per_batch", [50, 2])
def test_stream_takes_any_file_order_and_far_timestamps(spark, tmp_path, files_per_batch):
    rows = []
    for i in range(40):
        ts = NOON + dt.timedelta(minutes=20 * i)
        rows.append(("lb", ts, float(i), ts + dt.timedelta(minutes=6)))
        rows.append(("lb", ts, float(100 + i), ts + dt.timedelta(minutes=9)))
    rows.insert(3, ("lb", NOON + dt.timedelta(days=30), 7.0, NOON))
    table = spark.createDataFrame(rows, REQUEST_COUNTS)
    data = tmp_path / "data" / "request_counts.parquet"
    data.mkdir(parents=True)
    for i in range(5):
        part = spark.createDataFrame(rows[(4 - i) :: 5], REQUEST_COUNTS).coalesce(1)
        part.write.parquet(str(tmp_path / f"part{i}"))
        shutil.copy(next((tmp_path / f"part{i}").glob("*.parquet")), data / f"{i}.parquet")
    whole = hourly_requests.stream_hourly_requests(spark, str(tmp_path / "data"), str(tmp_path / "whole"))
    due = [r for r in sorted(tuple(r) for r in whole.collect())]
    assert len(due) == table.select(F.date_trunc("hour", "timestamp")).distinct().count()
    assert due[0][2] == 100 + 101 + 102
    hourly_requests.run(spark, hourly_requests.read_stream(spark, str(data), files_per_batch=1), str(tmp_path / "single"))
    assert _hours(spark, tmp_path / "single") == due
    hourly_requests.run(spark, hourly_requests.read_stream(spark, str(data), files_per_batch), str(tmp_path / "batched"))
    assert _hours(spark, tmp_path / "batched") == due


def test_meter_text_is_decimal_and_free_of_the_session_zone(spark):
    text = ["1.5", "-2", ".5", "1e3", "?", "", " 3 ", None, "NaN", "Infinity", "1.5d", "2f", "0x1p3"]
    got = spark.createDataFrame([(t,) for t in text], "t string").select(reading_value("t"), reading_is_bad("t")).collect()
    assert [r[0] for r in got] == [1.5, -2, 0.5, 1000, None, None, 3, *[None] * 6]
    assert [bool(r[1]) for r in got] == [False] * 8 + [True] * 5
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        rows = spark.createDataFrame([("1/10/2023", "02:30:00"), ("x", "y"), (None, "02:30:00")], "d string, t string")
        assert [r[0] for r in rows.select(parse_day_first("d", "t")).collect()] == [dt.datetime(2023, 10, 1, 2, 30), None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def _lines(spark, days):
    rows = [("1", "A", " padded ", 2, dt.datetime(*d, 10), 1.0, 1, "UK", "Y1") for d in days]
    return spark.createDataFrame(rows, RETAIL_LINES)


def test_daily_units_span(spark):
    units = lambda days: [(r.ts.date().isoformat(), r.y) for r in retail.daily_units(_lines(spark, days)).orderBy("ts").collect()]
    assert units([]) == []
    assert units([(2009, 12, 5)]) == []
    assert units([(2009, 12, 5), (2010, 1, 2)]) == [("2010-01-01", 0.0), ("2010-01-02", 2.0)]
    assert units([(2011, 11, 29), (2011, 12, 5)]) == [("2011-11-29", 2.0), ("2011-11-30", 0.0)]


def test_backtest_scores_every_series_and_model(spark, tmp_path):
    start = dt.datetime(2024, 1, 1)
    hourly = pd.DataFrame([(k, start + dt.timedelta(hours=i), float(i)) for k, n in (("long", 6), ("short", 2)) for i in range(n)], columns=["k", "ts", "y"])
    split = series.holdout_split(spark.createDataFrame(hourly, "k string, ts timestamp_ntz, y double"), ["k"], 2)
    assert [tuple(r) for r in series.without_training(split, ["k"]).collect()] == [("short", "too_short")]
    test = split.where("is_test AND k = 'long'").select("k", F.row_number().over(series._series_window(["k"]).orderBy("ts")).alias("h"), "ts", "y")
    good = test.select("k", F.lit("naive").alias("model"), "h", "ts", (F.col("y") - 1).alias("yhat"), F.lit("ok").alias("status"))
    bad = spark.createDataFrame([("long", "other", None, None, None, "failed")], good.schema.simpleString()[7:-1].replace(":", " "))
    boosted = test.select("k", "h", F.array(F.lit(0.25), F.lit(0.75)).alias("importance"))
    got = backtest.finish(spark, split, ["k"], [good, bad], boosted, ["a", "b"], ["mae"], {"naive": 1, "other": 3}, str(tmp_path / "out"), 1, ["other"])
    assert {(r.k, r.model, r.n, r.mae, r.status) for r in got["scores"].collect()} == {
        ("long", "naive", 2, 1.0, "ok"), ("long", "other", 0, None, "failed"),
        ("short", "naive", 0, None, "too_short"), ("short", "other", 0, None, "too_short"),
    }
    assert [(r.feature, r.importance) for r in got["importances"].orderBy("rank").collect()] == [("b", 0.75), ("a", 0.25)]
    assert {(r.k, r.label, r.value) for r in got["comparison"].collect()} == {
        ("long", "history", 3.0), ("long", "actual", 4.0), ("long", "actual", 5.0), ("short", "actual", 0.0), ("short", "actual", 1.0)
    }
