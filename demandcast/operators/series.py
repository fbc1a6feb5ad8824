"""Time-series regularization and profiling over many series at once.

A series is a long table ``(keys..., ts, value)``; ``keys`` is a list of zero
or more columns.  Every operator here is a composition of built-in Spark
expressions: grouped aggregates (with map-side partial aggregation), window
functions partitioned by the series keys, and ``sequence`` + ``explode`` to
materialize regular grids.  Work that needs a whole series (interpolation,
row offsets) runs after aggregation, when a series is bounded by its time
span rather than by raw volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.columns import bucket_start, micros_between, nan_to_null
from demandcast.operators import grouped


def _keys(keys: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def _series_window(keys: Sequence[str]) -> Window:
    # With no keys the whole table is one series (one partition), which is
    # only used on already-aggregated daily or hourly series.
    return Window.partitionBy(*_keys(keys)) if keys else Window.partitionBy()


def current_values(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    value: str,
    version: str,
) -> DataFrame:
    """One current row per ``(keys, ts)``: latest ``version`` wins.

    Among rows with the same latest version the larger value wins, NULL (and
    NaN, which is read as NULL) ranking below every number.  ``n_rows`` counts
    all input rows of the key.  A plain grouped ``max`` over a struct, so the
    result does not depend on row order.  Few rows repeat a key, so combining
    them before the shuffle would keep nearly all rows of a file in memory;
    they are shuffled first, into more partitions for a larger input.
    """
    df = df.select(*_keys(keys), ts, value, version)
    df = df.repartition(grouped.partition_count_by_size(df), *_keys(keys), F.col(ts))
    best = F.max(F.struct(F.col(version).alias("v"), nan_to_null(value).alias("x")))
    return (
        df.groupBy(*_keys(keys), F.col(ts))
        .agg(best.alias("_best"), F.count(F.lit(1)).alias("n_rows"))
        .select(
            *_keys(keys),
            F.col(ts),
            F.col("_best.x").alias(value),
            F.col("_best.v").alias(version),
            "n_rows",
        )
    )


def regularize(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    value: str,
    step_seconds: int,
) -> DataFrame:
    """Regular grid per series plus linear interpolation over position.

    The grid of each series starts at its first timestamp (which fixes the
    phase) and runs in steps of ``step_seconds`` to its last on-grid
    timestamp.  Off-grid rows are dropped.  Input must be unique on
    ``(keys, ts)``.

    Returns ``keys..., ts, value, is_observed, y_filled, is_imputed``:
    ``value`` is the observed value at the slot (NULL when missing),
    ``y_filled`` fills NULLs between two known values linearly, keeps leading
    NULLs and carries the last known value forward at the end.

    The window runs over observed rows only; each observed row then expands
    into itself plus the empty slots up to the next observed row, so there is
    no grid-to-data join and the whole operator needs a single exchange on the
    series keys.  Its number of partitions is set: chosen by the size of the
    shuffle, a few tasks would each sort and expand very many series.
    """
    step = int(step_seconds)
    w = _series_window(keys)
    if keys:
        df = df.repartition(grouped.partition_count_by_size(df), *_keys(keys))
    # The running first value in time order is the series' first timestamp;
    # using the ascending order the later windows need saves a separate sort.
    first = F.first(F.col("_t")).over(w.orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    on_grid = (
        df.select(*_keys(keys), F.col(ts).alias("_t"), F.col(value).alias("_v"))
        .withColumn("_first", first)
        .withColumn("_us", micros_between("_first", "_t"))
        .where(F.col("_us") % (step * 1_000_000) == 0)
        .withColumn("_pos", (F.col("_us") / (step * 1_000_000)).cast("long"))
        .drop("_us")
    )
    known = F.when(F.col("_v").isNotNull(), F.struct(F.col("_pos").alias("p"), F.col("_v").alias("v")))
    asc = w.orderBy("_t")
    # A window in the other direction would sort all rows once more and keep both orders in memory.
    over = f"PARTITION BY {', '.join(f'`{k}`' for k in keys)} ORDER BY _t" if keys else "ORDER BY _t"
    with_links = on_grid.withColumn("_known", known).select(
        "*",
        F.lead("_pos").over(asc).alias("_next_pos"),
        F.last("_known", ignorenulls=True)
        .over(asc.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("_prev"),
        F.expr(f"lead(_known) IGNORE NULLS OVER ({over})").alias("_nextk"),
    )
    end_pos = F.coalesce(F.col("_next_pos") - 1, F.col("_pos"))
    slots = with_links.select(
        *_keys(keys),
        "_first",
        "_pos",
        "_v",
        "_prev",
        "_nextk",
        F.explode(F.sequence(F.col("_pos"), end_pos)).alias("_slot"),
    )
    own = F.col("_slot") == F.col("_pos")
    raw = F.when(own, F.col("_v"))
    a, b = F.col("_prev.v"), F.col("_nextk.v")
    i0, i1 = F.col("_prev.p"), F.col("_nextk.p")
    interp = a + (b - a) * (F.col("_slot") - i0) / (i1 - i0)
    filled = (
        F.when(raw.isNotNull(), raw)
        .when(F.col("_prev").isNull(), F.lit(None).cast("double"))
        .when(F.col("_nextk").isNull(), a)
        .otherwise(interp)
    )
    slot_ts = F.timestamp_add("SECOND", F.col("_slot") * step, F.col("_first"))
    return slots.select(
        *_keys(keys),
        slot_ts.alias(ts),
        raw.alias(value),
        own.alias("is_observed"),
        filled.alias("y_filled"),
        raw.isNull().alias("is_imputed"),
    )


def resample(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    value: str,
    width: str,
    how: str,
    out_ts: str = "ts",
    out_value: str = "y",
) -> DataFrame:
    """Tumbling buckets ``[start, start + width)`` labelled by their start.

    ``how="sum"``: total of non-null values, 0 when all are null (every bucket
    of a contiguous grid exists, so no bucket is empty).
    ``how="mean"``: unweighted mean of non-null values plus ``n_readings``;
    buckets without a non-null value are dropped.
    """
    b = bucket_start(ts, width).alias(out_ts)
    buckets = df.groupBy(*_keys(keys), b)
    if how == "sum":
        return buckets.agg(F.coalesce(F.sum(value), F.lit(0.0)).cast("double").alias(out_value))
    if how == "mean":
        return (
            buckets.agg(
                F.avg(value).alias(out_value),
                F.count(value).alias("n_readings"),
            ).where(F.col("n_readings") > 0)
        )
    raise ValueError(f"unknown aggregation {how!r}")


def zero_filled_days(
    totals: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    ts: str = "ts",
    value: str = "y",
) -> DataFrame:
    """Every day from ``start`` to ``end`` (per series) with missing days as 0.

    ``totals`` holds one row per ``(keys, ts)`` day.  ``start`` and ``end`` are
    column expressions evaluated per series over its totals (for example
    ``F.min("ts")`` or a literal date), giving the span to fill.
    """
    spans = totals.groupBy(*_keys(keys)).agg(start.alias("_a"), end.alias("_b"))
    if keys:
        # The span table is tiny but explodes into the full grid: give the
        # explode as many tasks as the cluster has slots.
        spans = spans.repartition(grouped.partition_count(spans), F.xxhash64(*keys))
    grid = spans.select(
        *_keys(keys),
        F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 DAY"))).alias(ts),
    )
    return grid.join(totals, [*keys, ts], "left").select(
        *_keys(keys), F.col(ts), F.coalesce(F.col(value), F.lit(0.0)).cast("double").alias(value)
    )


def holdout_split(
    df: DataFrame, keys: Sequence[str], horizon: int, ts: str = "ts"
) -> DataFrame:
    """Last ``horizon`` rows of each series are test; adds ``is_test`` and ``origin``.

    ``origin`` is the latest training timestamp, NULL when a series has no
    training row.
    """
    w = _series_window(keys)
    rn = F.row_number().over(w.orderBy(F.col(ts).desc()))
    out = df.withColumn("is_test", rn <= horizon)
    return out.withColumn("origin", F.max(F.when(~F.col("is_test"), F.col(ts))).over(w))


def rolling_split(df: DataFrame, keys: Sequence[str], horizon: int, folds: int, stride: int, ts: str = "ts") -> DataFrame:
    """Copies of each series for ``folds`` holdouts, each starting ``stride`` rows before the last one.

    Fold 1 holds out the last ``horizon`` rows, fold 2 those that end
    ``stride`` rows earlier, and so on; each trains on everything before its
    holdout and leaves later rows out.  Adds ``fold``, ``is_test`` and
    ``origin`` (the latest training timestamp, NULL without training rows).
    A row is copied at most ``folds`` times.
    """
    rn = F.row_number().over(_series_window(keys).orderBy(F.col(ts).desc()))
    ranked = df.withColumn("_rn", rn)
    top = F.least(F.lit(folds), F.ceil(F.col("_rn") / F.lit(stride)).cast("int"))
    rows = ranked.select("*", F.explode(F.sequence(F.lit(1), top)).alias("fold"))
    rows = rows.withColumn("is_test", F.col("_rn") <= (F.col("fold") - 1) * stride + horizon)
    fold = _series_window([*keys, "fold"])
    return rows.withColumn("origin", F.max(F.when(~F.col("is_test"), F.col(ts))).over(fold)).drop("_rn")


def without_training(split: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row with status ``too_short`` for each series whose rows are all held out."""
    trained = F.max((~F.col("is_test")).cast("int")).alias("_trained")
    return split.groupBy(*keys).agg(trained).where("_trained = 0").select(*keys, F.lit("too_short").alias("status"))


def steps_without_training(split: DataFrame, keys: Sequence[str], horizon: int, step_seconds: int) -> DataFrame:
    """``horizon`` rows with status ``too_short`` and no ``yhat`` for each series whose rows are all held out.

    Such a series has no origin; its steps are counted from the step before its first row.
    """
    short = split.groupBy(*keys).agg(F.max((~F.col("is_test")).cast("int")).alias("_trained"), F.min("ts").alias("_first"))
    origin = short.where("_trained = 0").select(*keys, step_after(F.col("_first"), F.lit(-1), step_seconds).alias("origin"))
    return future_grid(origin, keys, horizon, step_seconds).select(
        *keys, "h", "ts", F.lit(None).cast("double").alias("yhat"), F.lit("too_short").alias("status")
    )


def recent_history(df: DataFrame, keys: Sequence[str], n: int, ts: str = "ts") -> DataFrame:
    """Keep the latest ``n`` rows of each series."""
    w = _series_window(keys).orderBy(F.col(ts).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def future_grid(
    origins: DataFrame, keys: Sequence[str], horizon: int, step_seconds: int, origin: str = "origin"
) -> DataFrame:
    """``horizon`` rows per series: ``h = 1..horizon``, ``ts = origin + h * step``."""
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    return origins.select("*", h).withColumn(
        "ts", step_after(F.col(origin), F.col("h"), step_seconds)
    )


def step_after(ts: Column, n: Column, step_seconds: int) -> Column:
    """``ts + n * step_seconds``."""
    return F.timestamp_add("SECOND", n * F.lit(step_seconds), ts)


def lookup_shifted(
    df: DataFrame,
    keys: Sequence[str],
    step_seconds: int,
    ts: str = "ts",
    value: str = "y",
    out: str = "y_prev",
) -> DataFrame:
    """Value of the same series exactly ``step_seconds`` earlier, NULL if absent.

    An equi-join on the shifted timestamp, not an as-of match.
    """
    prev = df.select(
        *_keys(keys),
        step_after(F.col(ts), F.lit(1), step_seconds).alias(ts),
        F.col(value).alias(out),
    )
    return df.join(prev, [*keys, ts], "left")


def describe(df: DataFrame, keys: Sequence[str], value: str = "y") -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per series.

    Exact quartiles (linear between closest ranks); the aggregation buffer
    holds the distinct values of one series, which is bounded by its length
    once the series is aggregated to hours or days.
    """
    q = F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return df.groupBy(*_keys(keys)).agg(
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).cast("double").alias("min"),
        q.alias("_q"),
        F.max(value).cast("double").alias("max"),
    ).select(
        *_keys(keys),
        "count",
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        "max",
    )


def approx_describe(
    df: DataFrame, keys: Sequence[str], value: str = "y", accuracy: int = 10_000
) -> DataFrame:
    """Exact count, mean and extremes with sketch-based quartiles.

    ``percentile_approx`` keeps a fixed-size summary per group, so it is cheap
    for raw minute readings of any volume; its rank error is at most
    ``1 / accuracy`` of the count.
    """
    q = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy)
    return df.groupBy(*_keys(keys)).agg(
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        F.min(value).alias("min"),
        q.alias("_q"),
        F.max(value).alias("max"),
    ).select(
        *_keys(keys),
        "count",
        "mean",
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        "max",
    )
