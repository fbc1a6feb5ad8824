"""Retail units sold: combine extracts, clean, daily series, forecasts, scores.

Invoice lines from several workbook extracts are combined by column name,
cancellations and non-positive lines are removed, and units are totalled per
calendar day, either over everything (one series) or per stock code or
country (one series per product or market).  The last 14 days are held out
and forecast with weekly seasonal-naive, Holt-Winters, seasonal ARIMA and
one boosted model per horizon day.

Partitioning: the daily totals are grouped aggregates with map-side
combine, so the hot stock code (a tenth of all lines) shrinks to one row per
day before any shuffle.  Per-product series are then bounded by the number
of days in the range.  The date-range filter reaches the Parquet scan.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandcast.functions.columns import bucket_start
from demandcast.operators import baselines, boosting, clean, features, metrics, series
from demandcast.operators.holt_winters import holt_winters
from demandcast.operators.sarima import sarima
from demandcast.plans import backtest
from demandcast.session import cut_lineage, new_run_dir, new_version, table_path
from demandcast.sources import readers
from demandcast.sources.schemas import RETAIL_COLUMNS, RETAIL_LINES

log = logging.getLogger(__name__)

# Modelled date range (both ends included).
RANGE_START = "2010-01-01"
RANGE_END = "2011-11-30"
HORIZON = 14
SEASON = 7
STEP_DAY = 86400
FEATURES = features.FeatureConfig(
    lags=(1, 2, 3, 7, 14, 21, 28), widths=(7, 14), calendar=("dow", "is_weekend", "month", "day")
)
BOOST = boosting.BoostParams(n_trees=200, depth=3)
HISTORY_SHOWN = 60
MODELS = ("seasonal_naive", "holt_winters", "sarima", "boosted_direct")


def read_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All invoice lines with the declared schema, columns bound by name."""
    return spark.read.schema(RETAIL_LINES).parquet(table_path(data_dir, "retail_lines"))


def extract_names(lines: DataFrame) -> list[str]:
    """Names of the extracts present, in load order (a handful of values)."""
    return sorted(r[0] for r in lines.select("sheet").distinct().collect() if r[0] is not None)


def combine_extracts(extracts: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; nothing is deduplicated.

    Extracts may order their columns differently or lack some; invoice
    numbers become text.
    """
    out = None
    for e in extracts:
        e = e.select(*[c for c in RETAIL_COLUMNS if c in e.columns])
        out = e if out is None else out.unionByName(e, allowMissingColumns=True)
    cols = [F.col("invoice").cast("string").alias("invoice")] + [F.col(c) for c in RETAIL_COLUMNS[1:]]
    return out.select(*cols)


def combine_retail_extracts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Combine every extract into one headed CSV folder and return the lines as read back.

    A further run with the same ``out_dir`` replaces the combined file.
    """
    lines = read_retail_lines(spark, data_dir)
    extracts = [lines.where(F.col("sheet") == s) for s in extract_names(lines)]
    out = out_dir or new_run_dir(spark, "combine_retail_extracts")
    path = new_version(f"{out.rstrip('/')}/combined_csv")
    readers.write_csv(combine_extracts(extracts), path)
    combined = readers.read_csv(spark, path, StructType([f for f in RETAIL_LINES if f.name in RETAIL_COLUMNS]))
    report = combined.agg(F.count(F.lit(1)), F.min("invoice_date"), F.max("invoice_date")).first()
    log.info("combined %s lines from %s to %s", *report)
    return combined


def clean_lines(lines: DataFrame) -> DataFrame:
    """Cancellations out, then quantity and price both strictly positive."""
    return clean.keep_positive(clean.drop_cancellations(lines), ["quantity", "price"])


def clean_retail_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned lines table and return it as read back.

    A further run with the same ``out_dir`` replaces the table.
    """
    out = out_dir or new_run_dir(spark, "clean_retail_lines")
    path = new_version(f"{out.rstrip('/')}/clean_lines")
    clean_lines(read_retail_lines(spark, data_dir)).write.mode("errorifexists").parquet(path)
    kept = spark.read.parquet(path)
    report = kept.agg(F.count(F.lit(1)), F.min("invoice_date"), F.max("invoice_date")).first()
    log.info("kept %s lines from %s to %s", *report)
    return kept


def drop_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose invoice does not mark a cancellation (upper-case ``C``)."""
    return clean.drop_cancellations(read_retail_lines(spark, data_dir))


def keep_positive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with strictly positive quantity and unit price."""
    return clean.keep_positive(read_retail_lines(spark, data_dir), ["quantity", "price"])


def _in_range(start: str, end: str):
    d = F.col("invoice_date")
    return (d >= F.lit(start).cast("timestamp_ntz")) & (d < F.date_add(F.lit(end), 1).cast("timestamp_ntz"))


def daily_totals(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Units per ``(keys, calendar day)``; ``ts`` is the day at 00:00."""
    return lines.groupBy(*keys, bucket_start("invoice_date", "1 day").alias("ts")).agg(
        F.sum("quantity").cast("double").alias("y")
    )


def daily_units(lines: DataFrame, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """One zero-filled daily series over all lines, within the data's span and the range.

    Without lines, or with none that make the span meet the range, there are no days.
    """
    totals = daily_totals(clean_lines(lines), []).where("ts IS NOT NULL")
    # One row with all days: the lines are read once, for the span and for the totals.
    days = totals.agg(
        F.greatest(F.min("ts"), F.lit(start).cast("timestamp_ntz")).alias("_a"),
        F.least(F.max("ts"), F.lit(end).cast("timestamp_ntz")).alias("_b"),
        F.min("ts").alias("_first"),
        F.map_from_entries(F.collect_list(F.struct("ts", "y"))).alias("_units"),
    ).where("_first IS NOT NULL AND _a <= _b")
    grid = days.select(F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 DAY"))).alias("ts"), "_units")
    return grid.select("ts", F.coalesce(F.try_element_at("_units", F.col("ts")), F.lit(0.0)).alias("y"))


def daily_units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per day over all products and countries, zero-filled and trimmed."""
    return daily_units(read_retail_lines(spark, data_dir))


def daily_units_by(lines: DataFrame, key: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """One zero-filled daily series per ``key`` value over the whole range."""
    kept = clean_lines(lines).where(_in_range(start, end))
    totals = daily_totals(kept, [key])
    a = F.lit(start).cast("timestamp_ntz")
    b = F.lit(end).cast("timestamp_ntz")
    return series.zero_filled_days(totals, [key], F.min(a), F.max(b))


def daily_units_by_stock_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """One zero-filled daily units series per product over the modelled range."""
    return daily_units_by(read_retail_lines(spark, data_dir), "stock_code")


def daily_units_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """One zero-filled daily units series per customer country over the modelled range."""
    return daily_units_by(read_retail_lines(spark, data_dir), "country")


def describe_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of the daily units series."""
    return series.describe(daily_units_sold(spark, data_dir), [])


def _split(spark, data_dir):
    return series.holdout_split(daily_units_sold(spark, data_dir), [], HORIZON)


def _train(spark, data_dir):
    return _split(spark, data_dir).where(~F.col("is_test"))


def seasonal_naive_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same weekday of the last training week for each held-out day."""
    return baselines.seasonal_naive(_split(spark, data_dir), [], HORIZON, SEASON, STEP_DAY)


def seasonal_naive_reference_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value exactly seven days earlier from the full series (reads test days for h > 7)."""
    return baselines.seasonal_naive(_split(spark, data_dir), [], HORIZON, SEASON, STEP_DAY, reference_mode=True)


def baseline_scores_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict weekly seasonal-naive scored on the last 14 days by MAE, RMSE and WAPE."""
    split = baselines.with_baseline(_split(spark, data_dir), [], HORIZON, SEASON)
    return metrics.score_test_rows(split, [], ["mae", "rmse", "wape"])


def weekly_baseline_scores(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Strict weekly seasonal-naive on each series' last 14 days: n, MAE, RMSE, WAPE."""
    split = baselines.with_baseline(series.holdout_split(daily, keys, HORIZON), keys, HORIZON, SEASON)
    return metrics.score_test_rows(split, keys, ["mae", "rmse", "wape"])


def baseline_scores_by_stock_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly seasonal-naive scored on every product's last 14 days."""
    return weekly_baseline_scores(daily_units_by_stock_code(spark, data_dir), ["stock_code"])


def holt_winters_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly-season Holt-Winters on the daily units series, 14-day forecast."""
    hw = holt_winters(_train(spark, data_dir), [], SEASON, HORIZON, STEP_DAY)
    return hw.where(F.col("status") == "ok").select("h", "ts", "yhat", "alpha", "beta", "gamma", "sse")


def weekly_holt_winters_scores(daily: DataFrame, key: str) -> DataFrame:
    """Weekly Holt-Winters per series, scored on its last 14 days, with the chosen weights."""
    split = series.holdout_split(daily, [key], HORIZON)
    # Scores and weights both come from the fits, which are stored so that each runs once.
    hw = cut_lineage(holt_winters(split.where(~F.col("is_test")), [key], SEASON, HORIZON, STEP_DAY))
    actual = split.where(F.col("is_test") & F.col("origin").isNotNull())
    scores = metrics.score(actual, hw.where(F.col("h").isNotNull()), [key], ["mae", "rmse", "wape"])
    params = hw.groupBy(key).agg(F.first("alpha").alias("alpha"), F.first("beta").alias("beta"), F.first("gamma").alias("gamma"))
    return scores.join(params, key, "left").select(key, "n", "mae", "rmse", "wape", "alpha", "beta", "gamma")


def holt_winters_by_stock_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly Holt-Winters per product, scored on its last 14 days."""
    return weekly_holt_winters_scores(daily_units_by_stock_code(spark, data_dir), "stock_code")


def baseline_scores_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly seasonal-naive scored on every market's last 14 days."""
    return weekly_baseline_scores(daily_units_by_country(spark, data_dir), ["country"])


def holt_winters_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly Holt-Winters per market, scored on its last 14 days."""
    return weekly_holt_winters_scores(daily_units_by_country(spark, data_dir), "country")


def best_model_by_stock_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-naive against Holt-Winters per product by WAPE (ties to seasonal-naive)."""
    naive = baseline_scores_by_stock_code(spark, data_dir).select("stock_code", F.col("wape").alias("naive_wape"))
    hw = holt_winters_by_stock_code(spark, data_dir).select("stock_code", F.col("wape").alias("hw_wape"))
    j = naive.join(hw, "stock_code", "full")
    best = (
        F.when(F.col("naive_wape").isNull() & F.col("hw_wape").isNull(), F.lit(None))
        .when(F.col("naive_wape").isNull(), F.lit("holt_winters"))
        .when(F.col("hw_wape").isNull(), F.lit("seasonal_naive"))
        .when(F.col("hw_wape") < F.col("naive_wape"), F.lit("holt_winters"))
        .otherwise(F.lit("seasonal_naive"))
    )
    return j.select("stock_code", best.alias("best_model"), "naive_wape", "hw_wape")


def feature_table_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lags, trailing rolling statistics and calendar fields of units sold."""
    return features.feature_table(daily_units_sold(spark, data_dir), [], FEATURES)


def direct_training_set_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features at ``t`` with units ``h`` days later, labels inside the training part only."""
    return features.direct_training_set(feature_table_retail(spark, data_dir), [], FEATURES, HORIZON)


def direct_training_set_reference_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels shifted on the full series, so held-out days leak in (for comparison)."""
    return features.direct_training_set(feature_table_retail(spark, data_dir), [], FEATURES, HORIZON, reference_mode=True)


def sarima_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """SARIMA(2,1,2)(1,1,1,7) on the training days, 14-day forecast."""
    return sarima(_train(spark, data_dir), [], SEASON, HORIZON, STEP_DAY)


def _boosted(train: DataFrame, steps: int = HORIZON) -> DataFrame:
    """Models for the first ``steps`` days ahead."""
    return boosting.direct_forecast(features.feature_table(train, [], FEATURES), [], FEATURES, BOOST, steps, STEP_DAY)


def direct_boosted_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted model per horizon day, each scoring the origin day's features."""
    return _boosted(_train(spark, data_dir)).select("h", "ts", "yhat", "status")


def feature_importance_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative importance of each feature in the one-day-ahead model."""
    models = _boosted(_train(spark, data_dir), steps=1)
    return boosting.importance_table(models, [], FEATURES.names).select("feature", "importance", "rank")


def run_backtest(spark: SparkSession, daily: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Forecast the held-out days with all four models; write and score them."""
    out = out_dir.rstrip("/")
    split = backtest.write(series.holdout_split(daily, [], HORIZON), f"{out}/split")
    train = split.where(~F.col("is_test"))
    boosted = backtest.write(_boosted(train), f"{out}/boosted_models")
    parts = [
        baselines.seasonal_naive(split, [], HORIZON, SEASON, STEP_DAY).select(
            F.lit("seasonal_naive").alias("model"), "h", "ts", "yhat", F.lit("ok").alias("status")
        ),
        holt_winters(train, [], SEASON, HORIZON, STEP_DAY).select(
            F.lit("holt_winters").alias("model"), "h", "ts", "yhat", "status"
        ),
        sarima(train, [], SEASON, HORIZON, STEP_DAY).select(F.lit("sarima").alias("model"), "h", "ts", "yhat", "status"),
        boosted.select(F.lit("boosted_direct").alias("model"), "h", "ts", "yhat", "status"),
    ]
    return backtest.finish(
        spark, split, [], parts, boosted, FEATURES.names, ["mae", "rmse", "wape"], dict.fromkeys(MODELS, 2 * SEASON), out,
        HISTORY_SHOWN, ["sarima", "holt_winters", "boosted_direct"], short="failed",
    )


def backtest_retail(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The retail 14-day backtest; returns the scoreboard (one row per model)."""
    out = out_dir or new_run_dir(spark, "backtest_retail")
    lines = read_retail_lines(spark, data_dir)
    extracts = [lines.where(F.col("sheet") == s) for s in extract_names(lines)]
    combined = combine_extracts(extracts)
    return run_backtest(spark, daily_units(combined), out)["scores"]


def forecast_comparison_retail(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """History, actuals and model forecasts of daily units on one time axis (chart data)."""
    out = out_dir or new_run_dir(spark, "forecast_comparison_retail")
    return run_backtest(spark, daily_units_sold(spark, data_dir), out)["comparison"]


# Origins of the comparison by days ahead: four weeks, so each step meets every weekday equally often.
ORIGINS = 28


def errors_by_step(daily: DataFrame, out_dir: str) -> DataFrame:
    """Errors of three strategies for 1 to 14 days ahead, from 28 successive origins.

    ``direct`` has a model for each day ahead, ``recursive`` rolls a one-day
    model forward over its own predictions, ``seasonal_naive`` repeats the
    last week.  Each is fitted anew on the days up to each origin.  Scores are
    NULL unless every origin has a forecast for the step.
    """
    out, keys = out_dir.rstrip("/"), ["fold"]
    split = backtest.write(series.rolling_split(daily, [], HORIZON, ORIGINS, 1), f"{out}/split")
    known = features.feature_table(split.where("NOT is_test"), keys, FEATURES)
    forecasts = {
        "seasonal_naive": baselines.seasonal_naive(split, keys, HORIZON, SEASON, STEP_DAY),
        "direct": boosting.direct_forecast(known, keys, FEATURES, BOOST, HORIZON, STEP_DAY),
        "recursive": boosting.recursive_forecast(known, keys, FEATURES, BOOST, HORIZON, STEP_DAY, floor=0.0),
    }
    rows = [f.select(F.lit(name).alias("strategy"), "fold", "h", "ts", "yhat") for name, f in forecasts.items()]
    made = backtest.write(reduce(DataFrame.unionByName, rows), f"{out}/forecasts")
    paired = made.join(split.where("is_test").select("fold", "ts", "y"), ["fold", "ts"])
    names = ["mae", "rmse", "wape"]
    scores = metrics.score_aligned(paired, ["strategy", "h"], names)
    steps = daily.sparkSession.range(1, HORIZON + 1).select(
        F.explode(F.array(*map(F.lit, forecasts))).alias("strategy"), F.col("id").cast("int").alias("h")
    )
    full = F.col("n") == ORIGINS
    return steps.join(scores, ["strategy", "h"], "left").select(
        "strategy", "h", F.coalesce("n", F.lit(0)).cast("long").alias("n"), *[F.when(full, F.col(m)).alias(m) for m in names]
    )


def recursive_vs_direct_retail(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How the error of units-sold forecasts grows with the days ahead, rolled forward or made directly."""
    out = out_dir or new_run_dir(spark, "recursive_vs_direct_retail")
    return errors_by_step(daily_units_sold(spark, data_dir), out)
