"""Scoring forecasts that planners and tools submit for the balancers.

Submissions can be resubmitted (the latest wins), land on half hours that
match no bucket, be null or negative.  Each model's current forecasts are
paired with the actual hourly totals of the balancer's held-out hours, so a
missing forecast shows as a NULL pair and blocks the scores instead of being
skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import metrics
from demandcast.plans import infrastructure
from demandcast.session import table_path
from demandcast.sources.schemas import SUBMITTED_FORECASTS

KEYS = ["balancer"]


def read_submitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted forecasts with the declared schema, columns bound by name."""
    return spark.read.schema(SUBMITTED_FORECASTS).parquet(table_path(data_dir, "submitted_forecasts"))


def current_forecasts(submitted: DataFrame) -> DataFrame:
    """Latest submission per ``(balancer, model, ts)``, ties to the largest id."""
    best = F.max(F.struct("submitted_at", "forecast_id", "yhat"))
    return submitted.groupBy("balancer", "model", "ts").agg(best.alias("_b")).select(
        "balancer", "model", "ts", F.col("_b.yhat").alias("yhat")
    )


def _aligned(spark, data_dir):
    current = current_forecasts(read_submitted(spark, data_dir))
    split = infrastructure.holdout_split_requests(spark, data_dir)
    test = split.where(F.col("is_test")).select("balancer", "ts", "y")
    pairs = current.select("balancer", "model").distinct()
    aligned = test.join(pairs, "balancer").join(current, ["balancer", "model", "ts"], "left")
    return current, test, split, aligned.select("balancer", "model", "ts", "y", "yhat")


def align_submitted_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's current forecast against every held-out hour of its balancer."""
    return _aligned(spark, data_dir)[3]


def scoreboard_submitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE, MAPE and WAPE per balancer and model; missing pairs block scores."""
    current, test, _, aligned = _aligned(spark, data_dir)
    scores = metrics.score_aligned(aligned, ["balancer", "model"], ["mae", "rmse", "mape", "wape"])
    unmatched = (
        current.join(test.select("balancer", "ts", F.lit(True).alias("_hit")), ["balancer", "ts"], "left")
        .groupBy("balancer", "model")
        .agg(F.count(F.when(F.col("_hit").isNull(), 1)).alias("n_unmatched"))
    )
    return unmatched.join(scores, ["balancer", "model"], "left").select(
        "balancer", "model", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "n_unmatched",
        "mae", "rmse", "mape", "wape",
    )


def best_model_submitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per balancer, the submitted model with the lowest MAE against the naive baseline."""
    board = scoreboard_submitted(spark, data_dir)
    best = metrics.best_by(board, KEYS, "model", "mae").select(
        "balancer", F.col("best").alias("best_model"), F.col("best_mae")
    )
    naive = infrastructure.baseline_scores_infrastructure(spark, data_dir).select(
        "balancer", F.col("mae").alias("naive_mae")
    )
    out = best.join(naive, "balancer", "left")
    skill = F.when(F.col("naive_mae").isNotNull() & (F.col("naive_mae") != 0), 1 - F.col("best_mae") / F.col("naive_mae"))
    return out.select("balancer", "best_model", "best_mae", "naive_mae", skill.alias("skill"))
