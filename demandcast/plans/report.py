"""One results table for the backtests of all three workloads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.operators.metrics import round_scores
from demandcast.plans import energy, infrastructure, retail


def report_rows(scores: DataFrame, workload: str, series: str | None, metric: str, baseline: str, decimals: int) -> DataFrame:
    """A backtest's scores at report precision, beside the baseline's, with each series' winner marked.

    ``series`` names the key column, or is None for a single series.  The
    winner has the least percent error before rounding; ties go to the
    baseline, then to the model name.  Models without a score never win.
    """
    key = F.lit("all") if series is None else F.col(series)
    rows = scores.select(
        F.lit(workload).alias("workload"), key.alias("series"), "model", F.lit(metric.upper()).alias("metric"), "mae", "rmse", metric
    )
    of_series = Window.partitionBy("series")
    order = of_series.orderBy(F.col(metric).asc_nulls_last(), F.col("model") != baseline, "model")
    best = F.col(metric).isNotNull() & (F.row_number().over(order) == 1)
    rounded = round_scores(rows.withColumn("is_best", best), decimals).withColumnRenamed(metric, "percent_error")
    base = F.max(F.when(F.col("model") == baseline, F.col("percent_error"))).over(of_series)
    return rounded.withColumn("baseline_percent_error", base).select(
        "workload", "series", "model", "metric", "mae", "rmse", "percent_error", "baseline_percent_error", "is_best"
    )


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest scores of every balancer, of total units sold and of every meter, rounded for reading."""
    return reduce(
        DataFrame.unionByName,
        [
            report_rows(infrastructure.backtest_infrastructure(spark, data_dir), "infrastructure", "balancer", "mape", "naive", 3),
            report_rows(retail.backtest_retail(spark, data_dir), "retail", None, "wape", "seasonal_naive", 1),
            report_rows(energy.backtest_energy(spark, data_dir), "energy", "meter", "wape", "seasonal_naive", 3),
        ],
    )
