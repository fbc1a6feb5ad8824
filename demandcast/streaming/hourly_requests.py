"""Hourly request totals per balancer, maintained from a stream of raw counts.

Rows are read in arrival order from a folder of Parquet files.  A row
belongs to the clock hour of its timestamp; it is late when it arrives more
than two hours after that hour ends, and late rows go to a side table only.

Each micro-batch keeps, per ``(balancer, timestamp)`` slot, its on-time row
with the latest ``received_at`` (ties to the larger value, NULL and NaN
lowest) and appends it to a slot table stored by day.  It then takes the
totals of the hours that it touched anew from the slots of those days, and
appends them to the hourly table, where the latest batch counts.  So neither
a batch nor a reader goes through slots of other days.  The result depends
neither on the order of the files nor on the batch sizes, and a batch replayed
after a restart changes nothing.  No state is held between batches and no
timestamp, however odd, makes other rows late.  Both queries checkpoint to
the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.columns import bucket_start, nan_to_null
from demandcast.plans.infrastructure import is_late
from demandcast.session import new_run_dir, stream_path
from demandcast.sources.schemas import REQUEST_COUNTS
from demandcast.streaming import tables

SLOT_KEYS = ["balancer", "timestamp"]


def read_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw request counts as a stream of the Parquet files that arrive in ``path``."""
    reader = spark.readStream.schema(REQUEST_COUNTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _latest(rows: DataFrame) -> DataFrame:
    """Per slot the row that arrived last."""
    best = F.max(F.struct("received_at", "value")).alias("_best")
    return rows.groupBy(*SLOT_KEYS).agg(best).select(*SLOT_KEYS, "_best.received_at", "_best.value")


def _hour() -> Column:
    return bucket_start("timestamp", "1 hour").alias("hour")


def _append(batch: DataFrame, batch_id: int, out: str) -> None:
    # Days are plain numbers, since a date far off may have no text that reads back.
    day = F.unix_date(F.to_date("timestamp"))
    slots = _latest(batch.select(*SLOT_KEYS, "received_at", nan_to_null("value").alias("value")))
    slots.withColumn("day", day).hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(f"{out}/slots")
    days = [row.day for row in batch.select(day.alias("day")).distinct().collect()]
    if days:
        slots = _latest(batch.sparkSession.read.schema(slots.schema).parquet(*[f"{out}/slots/day={d}" for d in days]))
    touched = batch.select(F.col("balancer").alias("_balancer"), _hour().alias("_hour")).distinct()
    same = F.col("balancer").eqNullSafe(F.col("_balancer")) & (F.col("hour") == F.col("_hour"))
    totals = slots.select("*", _hour()).join(touched, same, "left_semi").groupBy("balancer", "hour").agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("y"), F.count(F.lit(1)).alias("n_slots")
    )
    tables.append_batch(totals, f"{out}/hours", batch_id)


def run(spark: SparkSession, stream: DataFrame, out_dir: str) -> None:
    """Process all available input (resuming from the checkpoints) and stop."""
    out = out_dir.rstrip("/")
    late_q = (
        stream.where(is_late())
        .writeStream.format("parquet")
        .option("path", f"{out}/late_rows")
        .option("checkpointLocation", f"{out}/checkpoints/late_rows")
        .trigger(availableNow=True)
        .start()
    )
    hours_q = (
        stream.where(~is_late())
        .writeStream.foreachBatch(lambda df, bid: _append(df, bid, out))
        .option("checkpointLocation", f"{out}/checkpoints/hours")
        .trigger(availableNow=True)
        .start()
    )
    late_q.awaitTermination()
    hours_q.awaitTermination()


def hourly_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current hourly totals: ``balancer, hour, y, n_slots``."""
    return tables.current(spark, f"{out_dir.rstrip('/')}/hours", ["balancer", "hour"], ["y", "n_slots"])


def late_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows that arrived too late for their hour's total, unchanged."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/late_rows")


def stream_hourly_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the ``request_counts`` table and return the final hourly totals."""
    out = out_dir or new_run_dir(spark, "stream_hourly_requests")
    run(spark, read_stream(spark, stream_path(data_dir, "request_counts")), out)
    return hourly_table(spark, out)
