"""Forecasts of units sold for every product: which model suits each, and the next two weeks.

Thousands of products are forecast in one pass.  Every series has the same
days, so Holt-Winters takes many of them at once, and the boosted models of all
days ahead grow together.  The forecasts for the time after the data use each
product's best model and are scaled to the forecast of the total, which is far
steadier than those of single products.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.columns import floor_at_zero
from demandcast.operators import baselines, features, joint_boosting, metrics, series
from demandcast.operators.boosting import BoostParams
from demandcast.operators.holt_winters import holt_winters
from demandcast.operators.sarima import sarima
from demandcast.plans import backtest, retail
from demandcast.session import new_run_dir

KEYS = ["stock_code"]
MODELS = ("seasonal_naive", "holt_winters", "boosted_direct")
# Products sell few distinct quantities, so fewer cuts than for the total lose little.
BOOST = BoostParams(n_trees=200, depth=3, max_bins=16)


def _forecast(model: str, split: DataFrame) -> DataFrame:
    """``stock_code, model, h, ts, yhat`` of one model, fitted to the training days of each product."""
    train = split.where("NOT is_test")
    if model == "seasonal_naive":
        made = baselines.seasonal_naive(split, KEYS, retail.HORIZON, retail.SEASON, retail.STEP_DAY)
    elif model == "holt_winters":
        made = holt_winters(train, KEYS, retail.SEASON, retail.HORIZON, retail.STEP_DAY)
    else:
        table = features.feature_table(train, KEYS, retail.FEATURES)
        made = joint_boosting.direct_forecasts(table, KEYS, retail.FEATURES, BOOST, retail.HORIZON, retail.STEP_DAY)
    return made.where("yhat IS NOT NULL").select(*KEYS, F.lit(model).alias("model"), "h", "ts", "yhat")


def compare_models(daily: DataFrame, out_dir: str) -> DataFrame:
    """Scores of the three models on each product's last 14 days, the best one marked.

    Writes the forecasts.  A model without a full forecast has status
    ``failed`` and no scores.  The least MAE is best, ties go to the model
    named first in ``MODELS``; a product for which all fail keeps the first.
    """
    out = out_dir.rstrip("/")
    split = backtest.write(series.holdout_split(daily, KEYS, retail.HORIZON), f"{out}/split")
    made = reduce(DataFrame.unionByName, [_forecast(model, split) for model in MODELS])
    made = backtest.write(made, f"{out}/forecasts")
    names = ["mae", "rmse", "wape"]
    models = F.posexplode(F.array(*map(F.lit, MODELS))).alias("_order", "model")
    held_out = split.where("is_test").select(*KEYS, "ts", "y", models)
    paired = held_out.join(made.drop("h"), [*KEYS, "model", "ts"], "left")
    scores = metrics.score_aligned(paired, [*KEYS, "model", "_order"], names)
    best = F.row_number().over(Window.partitionBy(*KEYS).orderBy(F.col("mae").asc_nulls_last(), "_order")) == 1
    status = F.when(F.col("mae").isNotNull(), "ok").otherwise("failed")
    return scores.select(*KEYS, "model", "n", *names, status.alias("status"), best.alias("is_best"))


def backtest_by_stock_code(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three models scored on every product's last 14 days, and which of them did best."""
    out = out_dir or new_run_dir(spark, "backtest_by_stock_code")
    return compare_models(retail.daily_units_by_stock_code(spark, data_dir), out)


def _total_ahead(total: DataFrame, model: str) -> DataFrame:
    """``h, total`` for the 14 days after the data, by a model fitted to all days of the total."""
    if model == "holt_winters":
        made = holt_winters(total, [], retail.SEASON, retail.HORIZON, retail.STEP_DAY)
    elif model == "sarima":
        made = sarima(total, [], retail.SEASON, retail.HORIZON, retail.STEP_DAY)
    elif model == "boosted_direct":
        made = retail._boosted(total)
    else:
        made = baselines.seasonal_naive(total, [], retail.HORIZON, retail.SEASON, retail.STEP_DAY)
    return made.where("yhat IS NOT NULL").select("h", floor_at_zero("yhat").alias("total"))


def forecast_ahead(daily: DataFrame, out_dir: str) -> DataFrame:
    """The 14 days after the data for every product, adding up to the forecast of all units.

    ``base`` is the forecast of the model that did best for the product on the
    days held out, and ``total`` that of the best model for the sum of all
    products; both are fitted to all days and are not negative.  ``yhat`` is the
    product's share of ``base`` on the day, times ``total``.  A model that gives
    no forecast is replaced by the seasonal-naive one.
    """
    out = out_dir.rstrip("/")
    daily = backtest.write(daily, f"{out}/daily")
    best = backtest.write(compare_models(daily, f"{out}/products"), f"{out}/scores").where("is_best").select(*KEYS, "model")
    last = daily.agg(F.max("ts")).first()[0]
    if last is None:
        return daily.select(
            "stock_code", F.lit(0).alias("h"), "ts", F.lit("").alias("model"), *(F.lit(0.0).alias(c) for c in ("base", "total", "yhat"))
        )
    known = daily.withColumn("is_test", F.lit(False)).withColumn("origin", F.lit(last).cast("timestamp_ntz"))

    naive = _forecast("seasonal_naive", known).withColumnRenamed("yhat", "_naive").drop("model")
    fitted = [_forecast(model, known.join(best.where(F.col("model") == model), KEYS, "left_semi")) for model in MODELS[1:]]
    own = reduce(DataFrame.unionByName, fitted).drop("ts")
    base = naive.join(own, [*KEYS, "h"], "left").select(
        *KEYS, "h", "ts", F.coalesce("model", F.lit(MODELS[0])).alias("model"), floor_at_zero(F.coalesce("yhat", "_naive")).alias("base")
    )
    base = backtest.write(base, f"{out}/base")

    total = backtest.write(daily.groupBy("ts").agg(F.sum("y").alias("y")), f"{out}/total")
    board = retail.run_backtest(daily.sparkSession, total, f"{out}/total_backtest")["scores"]
    order = F.array_position(F.array(*map(F.lit, retail.MODELS)), F.col("model"))
    ranked = board.where("mae IS NOT NULL").orderBy("mae", order).first()
    whole = total.withColumn("is_test", F.lit(False)).withColumn("origin", F.lit(last).cast("timestamp_ntz"))
    wanted = _total_ahead(whole, "seasonal_naive").withColumnRenamed("total", "_naive")
    wanted = wanted.join(_total_ahead(whole, ranked.model if ranked else MODELS[0]), "h", "left")
    sums = base.groupBy("h").agg(F.sum("base").alias("_sum"))
    days = wanted.join(sums, "h").select("h", F.coalesce("total", "_naive").alias("total"), "_sum")
    share = F.coalesce(F.try_divide(F.col("base"), F.col("_sum")), F.lit(0.0))
    return base.join(days, "h").select(*KEYS, "h", "ts", "model", "base", "total", (share * F.col("total")).alias("yhat"))


def production_forecast_by_stock_code(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The next 14 days of every product by its best model, scaled to the forecast of all units."""
    out = out_dir or new_run_dir(spark, "production_forecast_by_stock_code")
    return forecast_ahead(retail.daily_units_by_stock_code(spark, data_dir), out)
