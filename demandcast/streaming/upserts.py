"""Batch merges that update keyed tables instead of duplicating rows.

``upsert_request_corrections`` loads raw request counts, a batch for each
arrival day, into a table keyed by ``(balancer, timestamp)``: a row replaces
the stored one when it arrived later (ties to the larger value, NULL lowest).
``upsert_daily_units`` loads retail extracts in order; each extract restates
every day it covers, replacing that day's per-product totals.

Both record each applied batch with a marker written after the batch's data,
so a rerun after a stop skips what is done, and both merges are order
independent and idempotent: the table is resolved on read from the batches
(merge on read), so re-applying a batch or applying batches out of order
gives the same final table.  The stored table is never rewritten, and all new
arrival days are loaded by one read of the source, however many they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.columns import bucket_start
from demandcast.operators import series
from demandcast.plans import infrastructure, retail
from demandcast.session import new_run_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _mark_applied(spark: SparkSession, root: str, batch: str) -> None:
    """Write the batch's marker file after its data is committed."""
    p, fs = _fs(spark, f"{root}/_applied/{batch}.{uuid.uuid4().hex}.done")
    out = fs.create(p, False)
    out.write(bytearray(batch.encode()))
    out.close()


def _is_applied(spark: SparkSession, root: str, batch: str) -> bool:
    p, fs = _fs(spark, f"{root}/_applied/{batch}.*.done")
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


# -- request counts, one arrival day per batch --------------------------------

# The batch of rows without a time of arrival.
NO_DAY = "unknown"


def _arrival_day() -> Column:
    return F.coalesce(F.to_date("received_at").cast("string"), F.lit(NO_DAY))


def arrival_days(raw: DataFrame) -> list[str]:
    """Calendar days of ``received_at`` present (one short string per day)."""
    return sorted(r.day for r in raw.select(_arrival_day().alias("day")).distinct().collect())


def apply_request_batches(spark: SparkSession, raw: DataFrame, root: str, days: Sequence[str]) -> list[str]:
    """Merge those arrival days that were not applied yet, in one pass over ``raw``; returns them."""
    new = [day for day in days if not _is_applied(spark, root, day)]
    if not new:
        return []
    rows = raw
    if NO_DAY not in new:
        # A range of plain times, unlike the days taken from them, lets the scan skip older parts of the source.
        end = F.date_add(F.lit(max(new)).cast("date"), 1).cast("timestamp_ntz")
        rows = raw.where((F.col("received_at") >= F.lit(min(new)).cast("timestamp_ntz")) & (F.col("received_at") < end))
    batches = rows.withColumn("batch", _arrival_day()).where(F.col("batch").isin(new))
    winners = series.current_values(batches, ["batch", "balancer"], "timestamp", "value", "received_at").drop("n_rows")
    # Rows of a day go together, so that a day is not scattered over a file from each task.
    winners = winners.hint("rebalance", "batch")
    winners.write.mode("errorifexists").partitionBy("batch").parquet(f"{root}/rows/attempt={uuid.uuid4().hex}")
    for day in new:
        _mark_applied(spark, root, day)
    return new


def apply_request_batch(spark: SparkSession, raw: DataFrame, root: str, day: str) -> bool:
    """Merge one arrival day; returns False when it was already applied."""
    return bool(apply_request_batches(spark, raw, root, [day]))


def request_table(spark: SparkSession, root: str) -> DataFrame:
    """The merged table: one row per ``(balancer, timestamp)``."""
    rows = spark.read.parquet(f"{root}/rows/*=*/*=*")
    best = F.max(F.struct("received_at", "value"))
    return rows.groupBy("balancer", "timestamp").agg(best.alias("_b")).select(
        "balancer", "timestamp", F.col("_b.value").alias("value"), F.col("_b.received_at").alias("received_at")
    )


def upsert_request_corrections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every arrival day (skipping applied ones); return the table."""
    root = (out_dir or new_run_dir(spark, "upsert_request_corrections")).rstrip("/")
    raw = infrastructure.read_request_counts(spark, data_dir)
    apply_request_batches(spark, raw, root, arrival_days(raw))
    return request_table(spark, root)


# -- retail extracts restating whole days -------------------------------------

def apply_extract(spark: SparkSession, lines: DataFrame, root: str, sheet: str) -> bool:
    """Load one extract: its daily per-product totals and the days it covers."""
    if _is_applied(spark, root, sheet):
        return False
    ext = lines.where(F.col("sheet") == sheet)
    day = F.to_date(bucket_start("invoice_date", "1 day"))
    totals = retail.clean_lines(ext).groupBy("stock_code", day.alias("day")).agg(
        F.sum("quantity").cast("long").alias("units")
    )
    covered = ext.select(day.alias("day")).where(F.col("day").isNotNull()).distinct()
    attempt = uuid.uuid4().hex
    totals.write.mode("errorifexists").parquet(f"{root}/totals/sheet={sheet}/attempt={attempt}")
    covered.write.mode("errorifexists").parquet(f"{root}/covered/sheet={sheet}/attempt={attempt}")
    _mark_applied(spark, root, sheet)
    return True


def daily_units_table(spark: SparkSession, root: str, order: list[str]) -> DataFrame:
    """Per day, the totals of the last extract (in load ``order``) covering it."""
    rank = F.array_position(F.array(*[F.lit(s) for s in order]), F.col("sheet"))
    covered = spark.read.option("basePath", f"{root}/covered").parquet(f"{root}/covered/sheet=*/attempt=*")
    winner = covered.withColumn("_rank", rank).groupBy("day").agg(F.max("_rank").alias("_rank"))
    totals = spark.read.option("basePath", f"{root}/totals").parquet(f"{root}/totals/sheet=*/attempt=*")
    totals = totals.withColumn("_rank", rank).dropDuplicates(["sheet", "stock_code", "day"])
    return totals.join(winner, ["day", "_rank"]).select("stock_code", "day", "units")


def upsert_daily_units(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every extract in sheet order (skipping loaded ones); return the table."""
    root = (out_dir or new_run_dir(spark, "upsert_daily_units")).rstrip("/")
    lines = retail.read_retail_lines(spark, data_dir)
    order = retail.extract_names(lines)
    for sheet in order:
        apply_extract(spark, lines, root, sheet)
    return daily_units_table(spark, root, order)
