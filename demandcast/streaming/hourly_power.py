"""Hourly mean active power per meter, maintained from a stream of raw text.

Readings are parsed as in the batch ingest; unreadable rows go to a
quarantine table.  Every valid reading counts, including minutes re-sent
much later, so the hourly state keeps a running sum and count per
``(meter, hour)`` and is never dropped: a re-sent minute can update any
hour.  That state is one small row per output row.  Both queries checkpoint
to the shared folder, so a restart resumes without loss or double counting,
and the hourly table is written as batch-stamped updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.columns import bucket_start
from demandcast.plans.energy import parse_readings, quarantine
from demandcast.session import new_run_dir, stream_path
from demandcast.sources.schemas import POWER_READINGS
from demandcast.streaming import tables


def read_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw meter text as a stream of the Parquet files that arrive in ``path``."""
    reader = spark.readStream.schema(POWER_READINGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run(spark: SparkSession, stream: DataFrame, out_dir: str) -> None:
    """Process all available input (resuming from the checkpoints) and stop."""
    out = out_dir.rstrip("/")
    bad_q = (
        quarantine(stream)
        .writeStream.format("parquet")
        .option("path", f"{out}/quarantine")
        .option("checkpointLocation", f"{out}/checkpoints/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    parsed = parse_readings(stream).where(F.col("global_active_power").isNotNull())
    hourly = parsed.groupBy("meter", bucket_start("ts", "1 hour").alias("ts")).agg(
        F.sum("global_active_power").alias("total"), F.count("global_active_power").alias("n_readings")
    )
    hourly_q = (
        hourly.writeStream.foreachBatch(lambda df, bid: tables.append_batch(df, f"{out}/hourly_updates", bid))
        .option("checkpointLocation", f"{out}/checkpoints/hourly")
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    bad_q.awaitTermination()
    hourly_q.awaitTermination()


def hourly_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current hourly means: ``meter, ts, y, n_readings``."""
    cur = tables.current(spark, f"{out_dir.rstrip('/')}/hourly_updates", ["meter", "ts"], ["total", "n_readings"])
    return cur.select("meter", "ts", (F.col("total") / F.col("n_readings")).alias("y"), "n_readings")


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows the stream could not read, unchanged."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/quarantine")


def stream_hourly_power(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the ``power_readings`` table and return the final hourly means."""
    out = out_dir or new_run_dir(spark, "stream_hourly_power")
    run(spark, read_stream(spark, stream_path(data_dir, "power_readings")), out)
    return hourly_table(spark, out)
