"""Results do not depend on input row order or on how the input is split into files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from demandcast.plans import energy, infrastructure, retail
from tests.oracle import assert_same


def _shuffled_copy(spark, src_dir, dst_dir, table):
    df = spark.read.parquet(os.path.join(src_dir, f"{table}.parquet"))
    df.orderBy(F.rand(7)).repartition(5).write.parquet(os.path.join(dst_dir, f"{table}.parquet"))


def test_order_and_file_split_do_not_change_results(spark, data_root, tmp_path):
    src = os.path.join(data_root, "odd")
    dst = str(tmp_path)
    for t in ["request_counts", "retail_lines", "power_readings"]:
        _shuffled_copy(spark, src, dst, t)
    for job in [
        infrastructure.hourly_request_totals,
        infrastructure.baseline_scores_infrastructure,
        retail.daily_units_sold,
        retail.baseline_scores_by_country,
        energy.recent_power_hours,
        energy.baseline_scores_energy,
    ]:
        assert_same(job(spark, dst), job(spark, src).toPandas())


def test_session_time_zone_does_not_change_results(spark, data_root, tmp_path):
    from demandcast.streaming import hourly_requests

    # The request span crosses a daylight-saving change in this zone.
    d = os.path.join(data_root, "odd")
    jobs = [infrastructure.hourly_request_totals, infrastructure.late_request_rows, energy.recent_power_hours,
            retail.daily_units_sold]
    want = [job(spark, d).toPandas() for job in jobs]
    want_stream = hourly_requests.stream_hourly_requests(spark, d, str(tmp_path / "utc")).toPandas()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for job, w in zip(jobs, want):
            assert_same(job(spark, d), w)
        assert_same(hourly_requests.stream_hourly_requests(spark, d, str(tmp_path / "ny")), want_stream)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
