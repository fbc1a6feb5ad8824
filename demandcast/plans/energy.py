"""Household power demand: parse meter text, hourly means, forecasts, scores.

Raw readings arrive as text with day-first dates and ``?`` for missing
values.  The job parses them (quarantining unreadable rows), averages the
valid active-power readings per meter and clock hour, keeps each meter's
latest 2,160 observed hours, restores missing hours by interpolation, holds
out the last 48 hours and forecasts them with seasonal-naive, Holt-Winters,
seasonal ARIMA and one boosted model per horizon hour.

Partitioning: parsing is a narrow projection; the hourly mean is a grouped
aggregate with map-side combine, so minute readings never shuffle one by
one.  Everything after it is keyed by ``meter`` on already hourly series.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.columns import parse_day_first, reading_is_bad, reading_value
from demandcast.operators import baselines, boosting, clean, features, metrics, series
from demandcast.operators.holt_winters import holt_winters
from demandcast.operators.sarima import sarima
from demandcast.plans import backtest
from demandcast.session import new_run_dir, new_version, table_path
from demandcast.sources.schemas import POWER_MEASURES, POWER_READINGS

log = logging.getLogger(__name__)

KEYS = ["meter"]
STEP_HOUR = 3600
HORIZON = 48
SEASON = 24
RECENT_HOURS = 2160
FEATURES = features.FeatureConfig(
    lags=(1, 2, 3, 6, 12, 24, 48, 168), widths=(6, 24), calendar=("hour", "dow", "is_weekend")
)
BOOST = boosting.BoostParams(n_trees=200, depth=3)
HISTORY_SHOWN = 96
# Training hours each model needs; direct boosting has its first training row 48 hours ahead of the last one.
MIN_TRAIN = {"seasonal_naive": 24, "holt_winters": 216, "sarima": 216, "boosted_direct": 217}


def read_power_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw meter text with the declared schema, columns bound by name."""
    return spark.read.schema(POWER_READINGS).parquet(table_path(data_dir, "power_readings"))


def _is_bad(raw: DataFrame):
    bad = parse_day_first("date", "time").isNull()
    for m in POWER_MEASURES:
        bad = bad | reading_is_bad(m)
    return bad


def parse_readings(raw: DataFrame) -> DataFrame:
    """Typed minute readings of the readable rows; ``?`` and blanks become NULL."""
    return raw.where(~_is_bad(raw)).select(
        "meter", parse_day_first("date", "time").alias("ts"), *[reading_value(m).alias(m) for m in POWER_MEASURES]
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows whose date, time or a measure cannot be read, unchanged."""
    return raw.where(_is_bad(raw))


def ingest_power_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed readings and quarantined rows; return the readings as read back.

    A further run with the same ``out_dir`` replaces both tables.
    """
    out = (out_dir or new_run_dir(spark, "ingest_power_readings")).rstrip("/")
    raw = read_power_readings(spark, data_dir)
    good, bad = new_version(f"{out}/readings"), new_version(f"{out}/quarantine")
    parse_readings(raw).write.parquet(good)
    quarantine(raw).write.parquet(bad)
    readings = spark.read.parquet(good)
    n_read = raw.count()
    n_written = readings.count()
    n_bad = spark.read.parquet(bad).count()
    log.info("read %s rows, wrote %s readings, quarantined %s", n_read, n_written, n_bad)
    return readings


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed minute readings of every readable row (unreadable rows left out)."""
    return parse_readings(read_power_readings(spark, data_dir))


def power_valid_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute series of non-null active power per meter (repeats kept)."""
    r = readings(spark, data_dir)
    return clean.drop_missing(r, ["global_active_power"]).select(
        "meter", "ts", F.col("global_active_power").alias("y")
    )


def hourly_mean(parsed: DataFrame) -> DataFrame:
    """Mean active power and reading count per meter and clock hour."""
    return series.resample(parsed, KEYS, "ts", "global_active_power", "1 hour", "mean")


def hourly_power_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean active power per meter and clock hour; hours without a reading are absent."""
    return hourly_mean(readings(spark, data_dir))


def recent_hours(hourly: DataFrame) -> DataFrame:
    """Latest 2,160 observed hours per meter, re-gridded hourly and interpolated."""
    kept = series.recent_history(hourly.select("meter", "ts", "y"), KEYS, RECENT_HOURS)
    g = series.regularize(kept, KEYS, "ts", "y", STEP_HOUR)
    return g.select("meter", "ts", F.col("y_filled").alias("y"), "is_imputed")


def recent_power_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's latest 2,160 observed hours, re-gridded hourly with interpolated gaps."""
    return recent_hours(hourly_power_mean(spark, data_dir))


def series_extent_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and valid reading counts and the valid time span per meter."""
    r = readings(spark, data_dir)
    valid = F.col("global_active_power").isNotNull()
    prof = r.groupBy("meter").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.min(F.when(valid, F.col("ts"))).alias("first_ts"),
        F.max(F.when(valid, F.col("ts"))).alias("last_ts"),
    )
    hours = hourly_mean(r).groupBy("meter").agg(F.count(F.lit(1)).alias("n_hours"))
    return prof.join(hours, "meter", "left").select(
        "meter", "n_rows", "n_valid", "first_ts", "last_ts", F.coalesce("n_hours", F.lit(0)).cast("long").alias("n_hours")
    )


def describe_hourly_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of each meter's hourly means."""
    return series.describe(hourly_power_mean(spark, data_dir), KEYS)


def approx_describe_minute_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles of all minute readings per meter, exact count, mean and extremes."""
    return series.approx_describe(power_valid_minutes(spark, data_dir), KEYS)


def _split(spark, data_dir):
    return series.holdout_split(recent_power_hours(spark, data_dir), KEYS, HORIZON)


def _train(spark, data_dir):
    return _split(spark, data_dir).where(~F.col("is_test"))


def holdout_split_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 48 recent hours of each meter are test; ``origin`` is the last training hour."""
    s = _split(spark, data_dir)
    return s.select("meter", "ts", "y", "is_imputed", "is_test", "origin")


def same_hour_yesterday_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recent hour with the value exactly 24 hours earlier (NULL if absent)."""
    r = recent_power_hours(spark, data_dir).select("meter", "ts", "y")
    return series.lookup_shifted(r, KEYS, 24 * STEP_HOUR).select("meter", "ts", "y", "y_prev")


def seasonal_naive_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same hour of the last training day for each of the 48 held-out hours."""
    return baselines.seasonal_naive(_split(spark, data_dir), KEYS, HORIZON, SEASON, STEP_HOUR)


def baseline_scores_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict seasonal-naive scored by MAE, RMSE and WAPE per meter."""
    split = baselines.with_baseline(_split(spark, data_dir), KEYS, HORIZON, SEASON)
    return metrics.score_test_rows(split, KEYS, ["mae", "rmse", "wape"])


def feature_table_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly lags up to one week, trailing rolling statistics and calendar fields per meter."""
    return features.feature_table(recent_power_hours(spark, data_dir), KEYS, FEATURES)


def direct_training_set_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features at ``t`` with mean power ``h`` hours later, labels inside the training part only."""
    return features.direct_training_set(feature_table_energy(spark, data_dir), KEYS, FEATURES, HORIZON)


def origin_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature row each direct model scores: the one at the forecast origin."""
    recent = recent_power_hours(spark, data_dir)
    ft = features.feature_table(recent, KEYS, FEATURES)
    split = series.holdout_split(recent, KEYS, HORIZON)
    return features.origin_rows(ft, split, KEYS, FEATURES)


def holt_winters_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-season Holt-Winters per meter over the smoothing grid, 48-hour forecast."""
    split = _split(spark, data_dir)
    hw = holt_winters(split.where(~F.col("is_test")), KEYS, SEASON, HORIZON, STEP_HOUR)
    hw = hw.unionByName(series.without_training(split, KEYS), allowMissingColumns=True)
    return hw.select("meter", "h", "ts", "yhat", "alpha", "beta", "gamma", "sse", "status")


def sarima_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """SARIMA(2,1,2)(1,1,1,24) per meter on the recent training hours."""
    return sarima(_train(spark, data_dir), KEYS, SEASON, HORIZON, STEP_HOUR)


def _boosted(train: DataFrame, steps: int = HORIZON) -> DataFrame:
    """Models for the first ``steps`` hours ahead."""
    table = features.feature_table(train, KEYS, FEATURES)
    return boosting.direct_forecast(table, KEYS, FEATURES, BOOST, steps, STEP_HOUR)


def _direct_forecasts(split: DataFrame) -> DataFrame:
    """48 rows for every meter of a split, those without training hours included."""
    made = _boosted(split.where("NOT is_test")).select("meter", "h", "ts", "yhat", "status")
    return made.unionByName(series.steps_without_training(split, KEYS, HORIZON, STEP_HOUR))


def direct_boosted_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted model per meter and horizon hour, floored at zero."""
    return _direct_forecasts(holdout_split_power(spark, data_dir))


def feature_importance_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized mean split gain per feature of each meter's one-hour-ahead model."""
    models = _boosted(_train(spark, data_dir), steps=1)
    return boosting.importance_table(models, KEYS, FEATURES.names).select("meter", "feature", "importance", "rank")


def run_backtest(spark: SparkSession, recent: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Forecast each meter's held-out hours with all four models; write and score them."""
    out = out_dir.rstrip("/")
    split = backtest.write(series.holdout_split(recent, KEYS, HORIZON), f"{out}/split")
    train = split.where(~F.col("is_test"))
    boosted = backtest.write(_boosted(train), f"{out}/boosted_models")
    parts = [
        baselines.seasonal_naive(split, KEYS, HORIZON, SEASON, STEP_HOUR).select(
            "meter", F.lit("seasonal_naive").alias("model"), "h", "ts", "yhat", F.lit("ok").alias("status")
        ),
        holt_winters(train, KEYS, SEASON, HORIZON, STEP_HOUR).select(
            "meter", F.lit("holt_winters").alias("model"), "h", "ts", "yhat", "status"
        ),
        sarima(train, KEYS, SEASON, HORIZON, STEP_HOUR).select(
            "meter", F.lit("sarima").alias("model"), "h", "ts", "yhat", "status"
        ),
        boosted.select("meter", F.lit("boosted_direct").alias("model"), "h", "ts", "yhat", "status"),
    ]
    return backtest.finish(
        spark, split, KEYS, parts, boosted, FEATURES.names, ["mae", "rmse", "wape"], MIN_TRAIN, out,
        HISTORY_SHOWN, ["sarima", "holt_winters", "boosted_direct"],
    )


def backtest_energy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-meter 48-hour backtest; returns the scoreboard."""
    out = out_dir or new_run_dir(spark, "backtest_energy")
    return run_backtest(spark, recent_power_hours(spark, data_dir), out)["scores"]


def forecast_comparison_energy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """History, actuals and model forecasts per meter on one time axis (chart data)."""
    out = out_dir or new_run_dir(spark, "forecast_comparison_energy")
    return run_backtest(spark, recent_power_hours(spark, data_dir), out)["comparison"]
