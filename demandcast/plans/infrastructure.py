"""Load-balancer request volume: ingest, regularize, hourly series, baselines.

Raw 5-minute request counts arrive with repeats, redeliveries and
corrections.  The job resolves them to one current value per interval,
conforms every balancer to its own 5-minute grid, interpolates gaps,
totals clock hours, holds out the last 48 hours and scores forecasts.

Partitioning: the current-value step groups by ``(balancer, timestamp)``
after a shuffle on both; every later step is keyed by ``balancer`` and runs
inside one more exchange on that key (grid, interpolation, hourly totals,
lags and rolling statistics are windows or aggregates whose clustering the
balancer partitioning already satisfies).  After the first step a
balancer's rows are its distinct slots, bounded by the fixed time span, so
no task holds more than one span of one series.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.columns import bucket_start, micros_between, nan_to_null, seconds_between
from demandcast.operators import baselines, boosting, features, metrics, series
from demandcast.operators.holt_winters import holt_winters
from demandcast.operators.sarima import sarima
from demandcast.plans import backtest
from demandcast.session import cut_lineage, new_run_dir, new_version, table_path
from demandcast.sources.schemas import REQUEST_COUNTS

KEYS = ["balancer"]
STEP_RAW = 300  # seconds between grid slots of the raw counts
STEP_HOUR = 3600
HORIZON = 48
SEASON = 24
# Lateness allowance after the end of a clock hour for the streaming totals.
LATE_AFTER_SECONDS = 2 * 3600


def read_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw request counts with the declared schema, columns bound by name."""
    return spark.read.schema(REQUEST_COUNTS).parquet(table_path(data_dir, "request_counts"))


def current_counts(raw: DataFrame) -> DataFrame:
    """One current value per ``(balancer, timestamp)``; see ``series.current_values``.

    Raw rows are shuffled on ``(balancer, timestamp)``, so even a balancer holding a large share of
    all rows (through redeliveries) is spread over many tasks; the later
    per-balancer steps only see its distinct slots, bounded by the span.
    """
    return series.current_values(raw, KEYS, "timestamp", "value", "received_at")


def ingest_request_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current-value table and return it as read back from storage.

    A further run with the same ``out_dir`` replaces the table.
    """
    out = out_dir or new_run_dir(spark, "ingest_request_counts")
    path = new_version(f"{out.rstrip('/')}/current_values")
    current_counts(read_request_counts(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _regular(raw: DataFrame) -> DataFrame:
    return series.regularize(current_counts(raw), KEYS, "timestamp", "value", STEP_RAW)


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regular(read_request_counts(spark, data_dir))


def request_grid_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each balancer on its 5-minute grid anchored at its first timestamp."""
    g = _grid(spark, data_dir)
    return g.select("balancer", F.col("timestamp").alias("ts"), "value", "is_observed")


def request_grid_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5-minute grid with gaps filled linearly over position."""
    g = _grid(spark, data_dir)
    return g.select(
        "balancer", F.col("timestamp").alias("ts"), F.col("y_filled").alias("value"), "is_imputed"
    )


def hourly_totals(raw: DataFrame) -> DataFrame:
    """Clock-hour totals of the interpolated grid of raw request counts."""
    return series.resample(_regular(raw), KEYS, "timestamp", "y_filled", "1 hour", "sum")


def hourly_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock-hour totals of the interpolated grid: the infrastructure demand series."""
    return hourly_totals(read_request_counts(spark, data_dir))


def series_extent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage profile per balancer before regularizing."""
    raw = read_request_counts(spark, data_dir)
    prof = raw.groupBy("balancer").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("timestamp").alias("n_timestamps"),
        F.count(F.when(nan_to_null("value").isNull(), 1)).alias("n_null"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    grid = request_grid_5min(spark, data_dir).groupBy("balancer").agg(F.count(F.lit(1)).alias("n_grid"))
    return prof.join(grid, "balancer", "left").select(
        "balancer", "n_rows", "n_timestamps", "n_null", "first_ts", "last_ts",
        F.coalesce("n_grid", F.lit(0)).cast("long").alias("n_grid"),
    )


def describe_hourly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles of each balancer's hourly totals."""
    return series.describe(hourly_request_totals(spark, data_dir), KEYS)


def holdout_split_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 48 hours of each balancer are test; ``origin`` is the last training hour."""
    return series.holdout_split(hourly_request_totals(spark, data_dir), KEYS, HORIZON)


def naive_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last training hour's total repeated for each of the 48 held-out hours."""
    split = holdout_split_requests(spark, data_dir)
    return baselines.naive(split, KEYS, HORIZON, STEP_HOUR)


def baseline_scores_infrastructure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-value naive scored by MAE, RMSE and MAPE per balancer."""
    split = baselines.with_baseline(holdout_split_requests(spark, data_dir), KEYS, HORIZON, None)
    return metrics.score_test_rows(split, KEYS, ["mae", "rmse", "mape"])


def future_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 48 hours after each balancer's latest hour."""
    last = hourly_request_totals(spark, data_dir).groupBy("balancer").agg(F.max("ts").alias("origin"))
    return series.future_grid(last, KEYS, HORIZON, STEP_HOUR).select(
        "balancer", F.col("h").cast("int").alias("h"), "origin", "ts"
    )


def hour_end(ts: str = "timestamp"):
    """End of the clock hour holding ``ts``."""
    return F.timestamp_add("HOUR", F.lit(1), bucket_start(ts, "1 hour"))


def is_late(ts: str = "timestamp", received: str = "received_at"):
    """Arrived more than the allowance after the end of its clock hour."""
    return micros_between(hour_end(ts), F.col(received)) > LATE_AFTER_SECONDS * 1_000_000


def late_request_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that miss their hour's streaming total, with lateness in seconds."""
    raw = read_request_counts(spark, data_dir)
    return raw.where(is_late()).select(
        "balancer", "timestamp", "value", "received_at",
        seconds_between(hour_end(), F.col("received_at")).cast("long").alias("lateness"),
    )


# -- features and models -----------------------------------------------------

FEATURES = features.FeatureConfig(
    lags=(1, 2, 3, 6, 12, 24, 48), widths=(6, 24), calendar=("hour", "dow")
)
BOOST = boosting.BoostParams(n_trees=300, depth=4)
HISTORY_SHOWN = 96
# Training hours each model needs.
MIN_TRAIN = {"naive": 1, "holt_winters": 96, "sarima": 96, "boosted_recursive": 96}
# Given smoothing weights (alpha, beta, gamma) for the fixed-parameter run.
FIXED_HW = (0.5, 0.1, 0.2)
# Given coefficients (phi1, phi2, theta1, theta2, seasonal phi, seasonal theta).
FIXED_SARIMA = (0.5, -0.1, -0.3, 0.1, 0.2, -0.5)


def feature_table_infrastructure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly lags, trailing rolling means and deviations and calendar fields."""
    return features.feature_table(hourly_request_totals(spark, data_dir), KEYS, FEATURES)


def recursive_training_set_infrastructure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete training rows with their own value as the one-step target."""
    return features.recursive_training_set(feature_table_infrastructure(spark, data_dir), KEYS, FEATURES, HORIZON)


def _train(spark, data_dir):
    return holdout_split_requests(spark, data_dir).where(~F.col("is_test"))


def holt_winters_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-season Holt-Winters per balancer over the smoothing grid."""
    split = holdout_split_requests(spark, data_dir)
    hw = holt_winters(split.where(~F.col("is_test")), KEYS, SEASON, HORIZON, STEP_HOUR)
    hw = hw.unionByName(series.without_training(split, KEYS), allowMissingColumns=True)
    return hw.select("balancer", "h", "ts", "yhat", "alpha", "beta", "gamma", "sse", "status")


def holt_winters_fixed_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holt-Winters with the given weights: final state, error and forecast."""
    hw = holt_winters(_train(spark, data_dir), KEYS, SEASON, HORIZON, STEP_HOUR, fixed=FIXED_HW)
    return hw.select("balancer", "h", "ts", "yhat", "level", "trend", "sse")


def sarima_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """SARIMA(2,1,2)(1,1,1,24) per balancer on the training hours."""
    return sarima(_train(spark, data_dir), KEYS, SEASON, HORIZON, STEP_HOUR)


def sarima_fixed_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """48-hour SARIMA forecasts from the given coefficients."""
    out = sarima(_train(spark, data_dir), KEYS, SEASON, HORIZON, STEP_HOUR, fixed=FIXED_SARIMA)
    return out.select("balancer", "h", "ts", "yhat")


def _rolled_forward(train: DataFrame, keys: list[str], reference_mode: bool = False) -> DataFrame:
    """One boosted model per series of training rows, rolled ahead; features only look back."""
    table = features.feature_table(train, keys, FEATURES)
    return boosting.recursive_forecast(table, keys, FEATURES, BOOST, HORIZON, STEP_HOUR, reference_mode)


def _recursive_forecasts(split: DataFrame, reference_mode: bool = False) -> DataFrame:
    """48 rows for every balancer of a split, those without training hours included."""
    made = _rolled_forward(split.where("NOT is_test"), KEYS, reference_mode).select("balancer", "h", "ts", "yhat", "status")
    return made.unionByName(series.steps_without_training(split, KEYS, HORIZON, STEP_HOUR))


def recursive_boosted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One one-step boosted model per balancer rolled 48 hours ahead."""
    return _recursive_forecasts(holdout_split_requests(spark, data_dir))


def recursive_reference_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roll-out one step late: each step scores the last existing row."""
    return _recursive_forecasts(holdout_split_requests(spark, data_dir), reference_mode=True)


def feature_importance_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized mean split gain per feature of each balancer's recursive model."""
    models = _rolled_forward(_train(spark, data_dir), KEYS).where(F.col("h") == 1)
    return boosting.importance_table(models, KEYS, FEATURES.names).select("balancer", "feature", "importance", "rank")


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight most important features per balancer, most important first."""
    imp = feature_importance_requests(spark, data_dir)
    return imp.where(F.col("rank") <= 8).select("balancer", "rank", "feature", "importance")


def pooled_boosted_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """One distributed boosted model over all balancers, scored one step ahead.

    Trains on every balancer's complete training rows (no balancer identity)
    and scores each test hour whose features, built from actual lags, are
    complete.
    """
    hourly = hourly_request_totals(spark, data_dir)
    ft = features.feature_table(hourly, KEYS, FEATURES)
    split = series.holdout_split(hourly, KEYS, HORIZON).select("balancer", "ts", "is_test", "origin")
    # Training iterates over these rows hundreds of times: cut the lineage
    # with a reliable checkpoint so a lost executor re-reads instead of
    # recomputing the whole feature pipeline.
    rows = cut_lineage(features.complete(ft.join(split, KEYS + ["ts"]), FEATURES.names))
    train = rows.where(F.col("ts") <= F.col("origin")).withColumnRenamed("y", "target")
    test = rows.where(F.col("is_test"))
    assembler, model = boosting.pooled_fit(train, FEATURES.names, BOOST, order=["balancer", "ts"])
    scored = model.transform(assembler.transform(test))
    return scored.select("balancer", "ts", "y", F.col("prediction").alias("yhat"))


def fit_models(split: DataFrame, keys: list[str], boosted: DataFrame) -> DataFrame:
    """Forecasts of all four models, ``keys, model, h, ts, yhat, status``; ``boosted`` is already fitted."""
    train = split.where(~F.col("is_test"))
    parts = {
        "naive": baselines.naive(split, keys, HORIZON, STEP_HOUR).withColumn("status", F.lit("ok")),
        "holt_winters": holt_winters(train, keys, SEASON, HORIZON, STEP_HOUR),
        "sarima": sarima(train, keys, SEASON, HORIZON, STEP_HOUR),
        "boosted_recursive": boosted,
    }
    out = [p.select(*keys, F.lit(model).alias("model"), "h", "ts", "yhat", "status") for model, p in parts.items()]
    return reduce(DataFrame.unionByName, out)


def run_backtest(spark: SparkSession, hourly: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Forecast each balancer's held-out hours with all four models; write and score them."""
    out = out_dir.rstrip("/")
    split = backtest.write(series.holdout_split(hourly, KEYS, HORIZON), f"{out}/split")
    boosted = backtest.write(_rolled_forward(split.where(~F.col("is_test")), KEYS), f"{out}/boosted_models")
    return backtest.finish(
        spark, split, KEYS, [fit_models(split, KEYS, boosted)], boosted, FEATURES.names, ["mae", "rmse", "mape"],
        MIN_TRAIN, out, HISTORY_SHOWN, ["sarima", "holt_winters", "boosted_recursive"],
    )


def backtest_infrastructure(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-balancer 48-hour backtest; returns the scoreboard."""
    out = out_dir or new_run_dir(spark, "backtest_infrastructure")
    return run_backtest(spark, hourly_request_totals(spark, data_dir), out)["scores"]


def forecast_comparison_infrastructure(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """History, actuals and model forecasts per balancer on one time axis (chart data)."""
    out = out_dir or new_run_dir(spark, "forecast_comparison_infrastructure")
    return run_backtest(spark, hourly_request_totals(spark, data_dir), out)["comparison"]


# -- rolling-origin evaluation -------------------------------------------------

FOLDS = 4


def rolling_origin_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive and same-hour-yesterday scored on four consecutive 48-hour folds per balancer.

    A single holdout ranks models on one window of two days; averaging over
    several origins gives a steadier comparison.  Scores are computed per
    fold (NULL when a fold lacks a forecast) and averaged over the folds that
    have them; ``n_folds`` counts those folds.
    """
    hourly = hourly_request_totals(spark, data_dir)
    split = series.rolling_split(hourly, KEYS, HORIZON, FOLDS, HORIZON)
    fold_keys = [*KEYS, "fold"]
    parts = []
    for model, season in [("naive", None), ("seasonal_naive", SEASON)]:
        scored = metrics.score_test_rows(baselines.with_baseline(split, fold_keys, HORIZON, season), fold_keys, ["mae", "rmse", "mape"])
        parts.append(scored.withColumn("model", F.lit(model)))
    per_fold = parts[0].unionByName(parts[1])
    return per_fold.groupBy(*KEYS, "model").agg(
        F.count("mae").alias("n_folds"),
        F.avg("mae").alias("mae"),
        F.avg("rmse").alias("rmse"),
        F.avg("mape").alias("mape"),
    )


def rolling_backtest(hourly: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """All four models on four successive 48-hour holdouts per balancer, fitted anew for each.

    Only folds with enough training hours for every model are used.  Writes
    the forecasts and the scores of every fold.  Returns ``forecasts``,
    ``errors`` (``y`` and ``yhat`` of every held-out hour and model) and
    ``ranks``: a row for every balancer and model with its scores averaged
    over the used folds, NULL if a used fold lacks a forecast, and its rank by
    MAPE.
    """
    out, fold_keys = out_dir.rstrip("/"), [*KEYS, "fold"]
    hourly = backtest.write(hourly, f"{out}/hourly")
    n_train = F.sum((~F.col("is_test")).cast("int")).over(Window.partitionBy(*fold_keys))
    split = series.rolling_split(hourly, KEYS, HORIZON, FOLDS, HORIZON).withColumn("_n_train", n_train)
    split = backtest.write(split.where(F.col("_n_train") >= max(MIN_TRAIN.values())).drop("_n_train"), f"{out}/split")

    fitted = fit_models(split, fold_keys, _rolled_forward(split.where(~F.col("is_test")), fold_keys))
    forecasts = backtest.write(fitted.where("h IS NOT NULL").select(*KEYS, "model", "fold", "h", "ts", "yhat"), f"{out}/forecasts")
    model = F.explode(F.array(*map(F.lit, MIN_TRAIN))).alias("model")
    hours = split.where("is_test").select(*fold_keys, "ts", "y", model)
    errors = hours.join(forecasts.drop("h"), [*fold_keys, "model", "ts"], "left")
    names = ["mae", "rmse", "mape"]
    scores = metrics.score_aligned(errors, [*KEYS, "model", "fold"], names)
    scores = backtest.write(scores, f"{out}/fold_scores")

    complete = F.count("mae") == F.count(F.lit(1))
    means = scores.groupBy(*KEYS, "model").agg(
        F.count_if(F.col("n") == HORIZON).cast("int").alias("n_folds"), *[F.when(complete, F.avg(m)).alias(m) for m in names]
    )
    board = hourly.select(*KEYS).distinct().select(*KEYS, model).join(means, [*KEYS, "model"], "left")
    order = F.array_position(F.array(*map(F.lit, MIN_TRAIN)), F.col("model"))
    rank = F.row_number().over(Window.partitionBy(*KEYS).orderBy(F.col("mape").asc_nulls_last(), order))
    ranks = board.select(
        *KEYS, "model", F.coalesce("n_folds", F.lit(0)).alias("n_folds"), *names, F.when(F.col("mape").isNotNull(), rank).alias("rank")
    )
    return {"forecasts": forecasts, "errors": errors, "ranks": ranks}


def rolling_origin_backtest_infrastructure(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank the four models per balancer by their mean scores over four successive 48-hour holdouts."""
    out = out_dir or new_run_dir(spark, "rolling_origin_backtest_infrastructure")
    return rolling_backtest(hourly_request_totals(spark, data_dir), out)["ranks"]


def forecast_ahead(hourly: DataFrame, out_dir: str) -> DataFrame:
    """The 48 hours after each balancer's latest one, by the model that did best on past holdouts.

    A model that gives no forecast is replaced by the next in rank, and
    balancers too short for a holdout get the last value.  ``lower`` and
    ``upper`` add the 5% and 95% quantiles of the model's past errors, NULL
    where it has none.
    """
    out = out_dir.rstrip("/")
    past = rolling_backtest(hourly, f"{out}/rolling")
    latest = F.max("ts").over(Window.partitionBy(*KEYS))
    known = hourly.sparkSession.read.parquet(f"{out}/rolling/hourly")
    known = known.withColumn("is_test", F.lit(False)).withColumn("origin", latest)
    ahead = fit_models(known, KEYS, _rolled_forward(known, KEYS))
    ahead = backtest.write(ahead.where("yhat IS NOT NULL"), f"{out}/forecasts")

    given = ahead.groupBy(*KEYS, "model").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == HORIZON)
    ranked = given.join(past["ranks"], [*KEYS, "model"]).where("rank IS NOT NULL OR model = 'naive'")
    chosen = ranked.groupBy(*KEYS).agg(F.min_by("model", F.coalesce("rank", F.lit(len(MIN_TRAIN)))).alias("model"))
    band = past["errors"].groupBy(*KEYS, "model").agg(
        F.percentile(F.col("y") - F.col("yhat"), F.array(F.lit(0.05), F.lit(0.95))).alias("_band")
    )
    rows = ahead.join(chosen, [*KEYS, "model"]).join(band, [*KEYS, "model"], "left")
    return rows.select(
        *KEYS, "h", series.step_after(F.col("ts"), -F.col("h"), STEP_HOUR).alias("origin"), "ts", "model", "yhat",
        (F.col("yhat") + F.col("_band")[0]).alias("lower"), (F.col("yhat") + F.col("_band")[1]).alias("upper"),
    )


def production_forecast_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each balancer's next 48 hours with an error band, by its best model on past holdouts."""
    out = out_dir or new_run_dir(spark, "production_forecast_requests")
    return forecast_ahead(hourly_request_totals(spark, data_dir), out)
