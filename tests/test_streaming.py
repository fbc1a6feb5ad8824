"""Streaming totals and batch merges: restarts, batch sizes and re-applied batches."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from demandcast.sources.schemas import REQUEST_COUNTS
from demandcast.streaming import hourly_power, hourly_requests, upserts


def _requests(seed=0):
    """Made-up request rows with repeats, corrections, NaN, NULL and late arrivals."""
    rng = np.random.default_rng(seed)
    rows = []
    t0 = pd.Timestamp("2024-03-04 00:00:00")
    for b in ["lb-a", "lb-b"]:
        for i in range(60):
            ts = t0 + pd.Timedelta(minutes=5 * i)
            arrive = ts + pd.Timedelta(minutes=6)
            v = float(rng.integers(1, 100))
            rows.append((b, ts, v, arrive))
            if i % 7 == 0:
                rows.append((b, ts, v, arrive))  # exact repeat
            if i % 11 == 0:
                rows.append((b, ts, v + 5, arrive + pd.Timedelta(minutes=30)))  # correction
            if i % 13 == 0:
                rows.append((b, ts, float("nan"), arrive + pd.Timedelta(minutes=40)))
            if i % 17 == 0:
                rows.append((b, ts, v + 1000, arrive + pd.Timedelta(hours=5)))  # too late
    return pd.DataFrame(rows, columns=["balancer", "timestamp", "value", "received_at"]).sort_values("received_at")


def _expected_hourly(pdf):
    end = pdf.timestamp.dt.floor("h") + pd.Timedelta(hours=1)
    on = pdf[pdf.received_at - end <= pd.Timedelta(hours=2)].copy()
    on["v"] = on.value.where(~on.value.isna(), None)
    on = on.sort_values(["received_at", "v"], na_position="first")
    win = on.groupby(["balancer", "timestamp"]).tail(1)
    win = win.assign(hour=win.timestamp.dt.floor("h"))
    g = win.groupby(["balancer", "hour"]).agg(y=("v", lambda s: float(s.fillna(0).sum())), n_slots=("v", "size"))
    return g.reset_index().sort_values(["balancer", "hour"]).reset_index(drop=True)


def _write_parts(pdf, folder, n_parts, prefix):
    """Each part becomes one arriving Parquet file in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(np.array_split(pdf, n_parts)):
        table = pa.Table.from_pandas(part.reset_index(drop=True), preserve_index=False)
        pq.write_table(table, os.path.join(folder, f"{prefix}{i:03d}.parquet"), coerce_timestamps="us")


def _got(spark, out):
    got = hourly_requests.hourly_table(spark, out).toPandas()
    return got.sort_values(["balancer", "hour"]).reset_index(drop=True)


def test_stream_hourly_requests_restart_and_batch_sizes(spark, tmp_path):
    pdf = _requests()
    want = _expected_hourly(pdf)
    src = str(tmp_path / "src")
    half = len(pdf) // 2
    _write_parts(pdf.iloc[:half], src, 3, "a")
    out = str(tmp_path / "out")
    hourly_requests.run(spark, hourly_requests.read_stream(spark, src, files_per_batch=1), out)
    _write_parts(pdf.iloc[half:], src, 4, "b")
    # A restart on the same checkpoint picks up only the new files.
    hourly_requests.run(spark, hourly_requests.read_stream(spark, src, files_per_batch=2), out)
    got = _got(spark, out)
    pd.testing.assert_frame_equal(got[["balancer", "y", "n_slots"]], want[["balancer", "y", "n_slots"]], check_dtype=False)
    assert (got.hour.values == want.hour.values).all()

    one_shot = str(tmp_path / "one")
    hourly_requests.run(spark, hourly_requests.read_stream(spark, src), one_shot)
    pd.testing.assert_frame_equal(_got(spark, one_shot), got)

    late = hourly_requests.late_table(spark, out).count()
    end = pdf.timestamp.dt.floor("h") + pd.Timedelta(hours=1)
    assert late == int((pdf.received_at - end > pd.Timedelta(hours=2)).sum())


def test_a_batch_writes_only_the_hours_it_touches(spark, tmp_path):
    pdf, src, out = _requests(), str(tmp_path / "src"), str(tmp_path / "out")
    _write_parts(pdf, src, 1, "a")
    hourly_requests.run(spark, hourly_requests.read_stream(spark, src), out)
    before = _got(spark, out)
    # Made-up correction of one slot, and the first row of another balancer, without a name, on a day far off.
    at, far = pd.Timestamp("2024-03-04 02:10:00"), pd.Timestamp("1969-12-30 23:59:59")
    fix = [("lb-b", at, 5000.0, at + pd.Timedelta(minutes=100)), (None, far, 1.0, far)]
    _write_parts(pd.DataFrame(fix, columns=pdf.columns), src, 1, "b")
    hourly_requests.run(spark, hourly_requests.read_stream(spark, src), out)
    written = spark.read.parquet(f"{out}/hours/batch_id=1/attempt=*").collect()
    assert {(r.balancer, r.hour) for r in written} == {("lb-b", at.floor("h")), (None, far.floor("h"))}
    want = _expected_hourly(pd.concat([pdf, pd.DataFrame(fix[:1], columns=pdf.columns)]))
    got = _got(spark, out)
    assert got[got.balancer.isna()][["y", "n_slots"]].values.tolist() == [[1.0, 1]]
    got = got[got.balancer.notna()].reset_index(drop=True)
    pd.testing.assert_frame_equal(got[["balancer", "y", "n_slots"]], want[["balancer", "y", "n_slots"]], check_dtype=False)
    assert not got.equals(before)


def test_upsert_request_batches_idempotent_and_order_free(spark, tmp_path):
    pdf = _requests(1)
    pdf["received_at"] = pdf["received_at"] + pd.to_timedelta(np.arange(len(pdf)) % 3, unit="D")
    raw = spark.createDataFrame(pdf, REQUEST_COUNTS)
    days = upserts.arrival_days(raw)
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    for d in days:
        assert upserts.apply_request_batch(spark, raw, a, d)
    assert not upserts.apply_request_batch(spark, raw, a, days[0])  # already applied
    for d in reversed(days):
        upserts.apply_request_batch(spark, raw, b, d)
    ta = upserts.request_table(spark, a).orderBy("balancer", "timestamp").toPandas()
    tb = upserts.request_table(spark, b).orderBy("balancer", "timestamp").toPandas()
    pd.testing.assert_frame_equal(ta, tb)
    assert len(ta) == pdf.groupby(["balancer", "timestamp"]).ngroups
    # All days at once, after a stop behind the first one, and with rows that have no time of arrival.
    c = str(tmp_path / "c")
    upserts.apply_request_batch(spark, raw, c, days[0])
    undated = raw.withColumn("received_at", F.lit(None).cast("timestamp_ntz")).withColumn("value", F.lit(1e9))
    every = raw.unionAll(undated)
    assert upserts.arrival_days(every) == [*days, upserts.NO_DAY]
    assert upserts.apply_request_batches(spark, every, c, upserts.arrival_days(every)) == [*days[1:], upserts.NO_DAY]
    assert upserts.apply_request_batches(spark, every, c, upserts.arrival_days(every)) == []
    pd.testing.assert_frame_equal(ta, upserts.request_table(spark, c).orderBy("balancer", "timestamp").toPandas())


def test_upsert_daily_units_reload_leaves_table_unchanged(spark, tmp_path, data_root):
    from demandcast.plans import retail

    lines = retail.read_retail_lines(spark, os.path.join(data_root, "odd"))
    order = retail.extract_names(lines)
    root = str(tmp_path / "units")
    for s in order:
        upserts.apply_extract(spark, lines, root, s)
    first = upserts.daily_units_table(spark, root, order).orderBy("stock_code", "day").toPandas()
    assert not upserts.apply_extract(spark, lines, root, order[0])
    again = upserts.daily_units_table(spark, root, order).orderBy("stock_code", "day").toPandas()
    pd.testing.assert_frame_equal(first, again)
    assert not first.duplicated(["stock_code", "day"]).any()


def test_stream_hourly_power_counts_resent_minutes(spark, tmp_path):
    # Made-up meter text: two readings in one hour, one re-sent later, one unreadable row.
    rows = [
        ("m1", "1/9/2023", "00:00:00", "1.000"),
        ("m1", "1/9/2023", "00:01:00", "3.000"),
        ("m1", "1/9/2023", "01:00:00", "?"),
        ("m1", "1/9/2023", "00:01:00", "3.000"),
        ("m1", "x/9/2023", "00:02:00", "2.000"),
    ]
    cols = "meter string, date string, time string, global_active_power string"
    src = str(tmp_path / "src")
    os.makedirs(src)
    extra = ["global_reactive_power", "voltage", "global_intensity", "sub_metering_1", "sub_metering_2", "sub_metering_3"]
    for i, chunk in enumerate([rows[:3], rows[3:]]):
        part = pd.DataFrame(chunk, columns=[c.split()[0] for c in cols.split(", ")])
        for c in extra:
            part[c] = "0.0"
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), os.path.join(src, f"p{i}.parquet"))
    out = str(tmp_path / "out")
    hourly_power.run(spark, hourly_power.read_stream(spark, src, files_per_batch=1), out)
    got = hourly_power.hourly_table(spark, out).collect()
    assert len(got) == 1
    assert got[0].ts == dt.datetime(2023, 9, 1, 0, 0)
    assert got[0].n_readings == 3 and abs(got[0].y - 7.0 / 3) < 1e-12
    assert hourly_power.quarantine_table(spark, out).count() == 1
