"""Forecast scoring: pair forecasts with actuals and aggregate errors.

Forecasts are always joined to actuals on ``(keys, ts)``, never paired by
position, and a missing or NULL forecast makes every score of that series
NULL instead of silently shrinking the denominator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floor on |actual| in the percent error, so zero actuals are kept but finite.
MAPE_FLOOR = 0.001


def align(
    actuals: DataFrame,
    forecasts: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
    ts: str = "ts",
) -> DataFrame:
    """Every actual row paired with the forecast on the same timestamp.

    ``actuals``: ``(keys, ts, y)``; ``forecasts``: ``(keys, by..., ts, yhat)``.
    With ``by`` columns (such as ``model``), each ``(keys, by)`` group present
    in ``forecasts`` is paired with all actual rows of its series, so a model
    that skipped an hour shows a NULL ``yhat`` there.
    """
    keys, by = list(keys), list(by)
    if not keys:
        # A single series: give it a constant key so pairing stays an equi-join.
        out = align(
            actuals.withColumn("_series", F.lit(0)),
            forecasts.withColumn("_series", F.lit(0)),
            ["_series"],
            by,
            ts,
        )
        return out.drop("_series")
    fc = forecasts.select(*keys, *by, ts, "yhat")
    base = actuals.select(*keys, ts, "y")
    if by:
        base = base.join(fc.select(*keys, *by).distinct(), keys)
    return base.join(fc, [*keys, *by, ts], "left").select(*keys, *by, ts, "y", "yhat")


def _error_aggs(metrics: Sequence[str]) -> list[Column]:
    e = F.col("y") - F.col("yhat")
    complete = F.count("yhat") == F.count(F.lit(1))
    exprs = {
        "mae": F.avg(F.abs(e)),
        "rmse": F.sqrt(F.avg(e * e)),
        "mape": F.lit(100.0) * F.avg(F.abs(e) / F.greatest(F.abs(F.col("y")), F.lit(MAPE_FLOOR))),
        "wape": F.lit(100.0) * F.try_divide(F.sum(F.abs(e)), F.sum(F.abs(F.col("y")))),
    }
    return [F.when(complete, exprs[m]).alias(m) for m in metrics]


def score_aligned(
    aligned: DataFrame, group: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """``n`` plus the requested metrics per group of an aligned table."""
    return aligned.groupBy(*group).agg(
        F.count("yhat").alias("n"), *_error_aggs(metrics)
    )


def score_test_rows(split: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Scores per series from a split whose test rows carry their own ``yhat``.

    Only series with a training part (non-NULL ``origin``) are scored.
    """
    rows = split.where(F.col("is_test") & F.col("origin").isNotNull())
    return score_aligned(rows, list(keys), metrics)


def score(
    actuals: DataFrame,
    forecasts: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    by: Sequence[str] = (),
    ts: str = "ts",
) -> DataFrame:
    """MAE, RMSE, MAPE and/or WAPE per series (and ``by`` group)."""
    aligned = align(actuals, forecasts, keys, by, ts)
    return score_aligned(aligned, [*keys, *by], metrics)


def best_by(
    scores: DataFrame,
    keys: Sequence[str],
    name: str,
    metric: str,
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Per series, the ``name`` with the smallest non-null ``metric``.

    Ties go to the names listed in ``prefer`` (in that order), then to the
    name in ascending order.  Series where no score is set get NULL.
    """
    rank = F.lit(len(prefer))
    for i, p in enumerate(reversed(list(prefer))):
        rank = F.when(F.col(name) == p, F.lit(len(prefer) - 1 - i)).otherwise(rank)
    scored = scores.where(F.col(metric).isNotNull())
    best = scored.groupBy(*keys).agg(
        F.min_by(F.col(name), F.struct(F.col(metric), rank, F.col(name))).alias("best"),
        F.min(F.col(metric)).alias("best_" + metric),
    )
    allkeys = scores.select(*keys).distinct()
    return allkeys.join(best, list(keys), "left")


def round_scores(scores: DataFrame, decimals: int = 3, percent_decimals: int = 2) -> DataFrame:
    """Round error columns for reports: MAE and RMSE to ``decimals``, percents to ``percent_decimals``."""
    out = scores
    for c in ("mae", "rmse"):
        if c in scores.columns:
            out = out.withColumn(c, F.round(c, decimals))
    for c in ("mape", "wape"):
        if c in scores.columns:
            out = out.withColumn(c, F.round(c, percent_decimals))
    return out
