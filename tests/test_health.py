"""Series health on made-up periods and against the series it describes."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest

from demandcast.plans import energy, health, infrastructure, retail


def test_profile_counts_gaps_and_zeros(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("a", start + dt.timedelta(hours=i), c == "-", c == "0") for i, c in enumerate("--x-0---x-")]
    periods = spark.createDataFrame(rows, "series string, ts timestamp_ntz, is_empty boolean, is_zero boolean")
    every = spark.createDataFrame([("a",), ("a",), ("none",)], "series string")
    got = {r.series: tuple(r)[1:] for r in health.profile(periods, every).collect()}
    assert got == {"a": (rows[0][1], rows[-1][1], 10, 7, 3, 1), "none": (None, None, 0, 0, 0, 0)}


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
def test_health_agrees_with_the_series(spark, data_root, table_set):
    d = os.path.join(data_root, table_set)
    got = {(r.workload, r.series): r for r in health.series_health(spark, d).collect()}
    assert {s for w, s in got if w == "infrastructure"} == {r[0] for r in infrastructure.read_request_counts(spark, d).select("balancer").distinct().collect()}
    units = retail.daily_units_by_stock_code(spark, d).orderBy("stock_code", "ts").collect()
    for code, days in itertools.groupby(units, key=lambda r: r.stock_code):
        zero = [r.y == 0 for r in days]
        longest = max((len(list(g)) for z, g in itertools.groupby(zero) if z), default=0)
        row = got["retail", code]
        assert (row.n_periods, row.n_empty, row.n_zero, row.longest_empty) == (len(zero), sum(zero), sum(zero), longest)
    hours = energy.hourly_power_mean(spark, d).orderBy("meter", "ts").collect()
    for meter, own in itertools.groupby(hours, key=lambda r: r.meter):
        ts = [r.ts for r in own]
        gaps = [int((b - a).total_seconds() // 3600) - 1 for a, b in itertools.pairwise(ts)]
        row = got["energy", meter]
        assert (row.first_ts, row.last_ts, row.n_empty, row.longest_empty) == (ts[0], ts[-1], sum(gaps), max(gaps, default=0))
        assert row.n_periods == len(ts) + sum(gaps)
