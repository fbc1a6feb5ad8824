"""Shared end of a holdout backtest: write forecasts, score them, write reports.

Model fits are the expensive part, so their outputs are written once to the
run folder (which also cuts the lineage: a lost executor re-reads the table
instead of refitting) and every report reads them back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import boosting, metrics, series


def write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return it as read back (cuts the lineage)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def comparison_table(
    split: DataFrame, forecasts: DataFrame, keys: Sequence[str], history: int, labels: Sequence[str]
) -> DataFrame:
    """History, actuals and model forecasts on one time axis (a chart's data).

    ``history`` is the number of last training rows shown; the baseline is
    left out by listing only the models to draw in ``labels``.
    """
    keys = list(keys)
    train = split.where(~F.col("is_test"))
    hist = series.recent_history(train, keys, history).select(
        *keys, F.lit("history").alias("label"), "ts", F.col("y").alias("value")
    )
    act = split.where(F.col("is_test")).select(*keys, F.lit("actual").alias("label"), "ts", F.col("y").alias("value"))
    fc = forecasts.where(F.col("model").isin(list(labels)) & F.col("h").isNotNull()).select(
        *keys, F.col("model").alias("label"), "ts", F.col("yhat").alias("value")
    )
    return hist.unionByName(act).unionByName(fc)


def finish(
    spark: SparkSession,
    split: DataFrame,
    keys: Sequence[str],
    parts: Sequence[DataFrame],
    boosted: DataFrame,
    feature_names: Sequence[str],
    metric_names: Sequence[str],
    min_train: dict[str, int],
    out_dir: str,
    history: int,
    labels: Sequence[str],
    short: str = "too_short",
) -> dict[str, DataFrame]:
    """Write forecasts, importances, top 8 and the comparison; return all with scores.

    ``parts``: forecasts per model, each ``keys, model, h, ts, yhat, status``.
    ``boosted``: the boosted model rows with ``importance`` (already written).
    The scores have a row for every series and every model in ``min_train``,
    which says how many training rows each needs.  With fewer, none included,
    the status is ``short``; one failed model never fails the job, it shows
    ``failed``.
    """
    keys = list(keys)
    out = out_dir.rstrip("/")
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    fc = write(union, f"{out}/forecasts")
    n_train = split.groupBy(*keys).agg(F.sum((~F.col("is_test")).cast("int")).alias("_n_train"))
    models = F.explode(F.create_map(*[F.lit(x) for item in min_train.items() for x in item])).alias("model", "_least")
    known = fc.groupBy(*keys, "model").agg(
        F.when(F.max(F.when(F.col("status") == "failed", 1)) == 1, "failed")
        .when(F.max(F.when(F.col("status") == "too_short", 1)) == 1, short)
        .otherwise("ok")
        .alias("_status")
    )
    status = n_train.select(*keys, "_n_train", models).join(known, [*keys, "model"], "left")
    status = status.withColumn(
        "status", F.when(F.col("_n_train") < F.col("_least"), short).otherwise(F.coalesce("_status", F.lit("failed")))
    )
    actual = split.where(F.col("is_test") & F.col("origin").isNotNull())
    scored = metrics.score(actual, fc.where(F.col("h").isNotNull()), keys, metric_names, by=["model"])
    ok = F.col("status") == "ok"
    board = status.join(scored, [*keys, "model"], "left").select(
        *keys,
        "model",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        *[F.when(ok, F.col(m)).alias(m) for m in metric_names],
        "status",
    )
    step1 = boosted.where(F.col("h") == F.lit(1)) if "h" in boosted.columns else boosted
    imp = write(boosting.importance_table(step1, keys, feature_names), f"{out}/importances")
    write(imp.where(F.col("rank") <= 8), f"{out}/top_features")
    cmp = write(comparison_table(split, fc, keys, history, labels), f"{out}/comparison")
    return {"scores": board, "forecasts": fc, "importances": imp, "comparison": cmp}
