"""Gaps and zeros of every series, to look at before forecasting.

Gaps break the regular frequency that the models need, and zeros make
percentage errors misleading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.columns import bucket_start
from demandcast.plans import energy, infrastructure, retail


def profile(periods: DataFrame, every: DataFrame) -> DataFrame:
    """Counts per ``series`` from rows of ``series, ts, is_empty, is_zero``, one for each period.

    ``every`` lists all series; those without periods get zeros.
    """
    by_time = Window.partitionBy("series").orderBy("ts")
    # Empty periods in a row share the number of filled ones before them.
    runs = periods.withColumn("_filled", F.sum((~F.col("is_empty")).cast("int")).over(by_time))
    runs = runs.groupBy("series", "_filled").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_periods"),
        F.count_if("is_empty").alias("n_empty"),
        F.count_if("is_zero").alias("n_zero"),
    )
    found = runs.groupBy("series").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_periods").alias("n_periods"),
        F.sum("n_empty").alias("n_empty"),
        F.max("n_empty").alias("longest_empty"),
        F.sum("n_zero").alias("n_zero"),
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_periods", "n_empty", "longest_empty", "n_zero")]
    return every.distinct().join(found, "series", "left").select("series", "first_ts", "last_ts", *counts)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = infrastructure.hourly_request_totals(spark, data_dir)
    grid = infrastructure.request_grid_5min(spark, data_dir)
    seen = grid.groupBy("balancer", bucket_start("ts", "1 hour").alias("hour")).agg(F.count("value").alias("_seen"))
    seen = seen.withColumnRenamed("hour", "ts")
    return hourly.join(seen, ["balancer", "ts"], "left").select(
        F.col("balancer").alias("series"), "ts", (F.coalesce("_seen", F.lit(0)) == 0).alias("is_empty"), F.coalesce(F.col("y") == 0, F.lit(False)).alias("is_zero")
    )


def _power(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = energy.hourly_power_mean(spark, data_dir)
    following = F.lead("ts").over(Window.partitionBy("meter").orderBy("ts"))
    upto = F.coalesce(F.col("_next") - F.expr("INTERVAL 1 HOUR"), F.col("_own"))
    spread = hours.select("meter", F.col("ts").alias("_own"), "y", following.alias("_next"))
    spread = spread.select("meter", "_own", "y", F.explode(F.sequence("_own", upto, F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    own = F.col("ts") == F.col("_own")
    return spread.select(F.col("meter").alias("series"), "ts", (~own).alias("is_empty"), (own & (F.col("y") == 0)).alias("is_zero"))


def series_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each balancer, product and meter: its span, empty periods, longest gap and zeros."""
    units = retail.daily_units_by_stock_code(spark, data_dir)
    sold = units.select(F.col("stock_code").alias("series"), "ts", (F.col("y") == 0).alias("is_empty"), (F.col("y") == 0).alias("is_zero"))
    parts = [
        ("infrastructure", _requests(spark, data_dir), infrastructure.read_request_counts(spark, data_dir).select(F.col("balancer").alias("series"))),
        ("retail", sold, retail.read_retail_lines(spark, data_dir).select(F.col("stock_code").alias("series"))),
        ("energy", _power(spark, data_dir), energy.read_power_readings(spark, data_dir).select(F.col("meter").alias("series"))),
    ]
    profiles = [profile(periods, every).select(F.lit(name).alias("workload"), "*") for name, periods, every in parts]
    return profiles[0].unionByName(profiles[1]).unionByName(profiles[2]).select(
        "workload", "series", "first_ts", "last_ts", "n_periods", "n_empty", "longest_empty", "n_zero"
    )
