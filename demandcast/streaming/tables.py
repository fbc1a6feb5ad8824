"""Versioned update tables written by streaming and batch merges.

Each micro-batch (or load batch) appends its changed rows, stamped with the
batch number, into a fresh attempt folder; nothing is ever deleted.  The
current table keeps, per key, the row of the highest batch number.  A batch
replayed after a restart writes the same rows under the same number, so
reading the table gives the same result however often a batch ran, and a
crashed attempt leaves only uncommitted temporary files that readers skip.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows under ``root/batch_id=<n>/attempt=<id>``."""
    path = f"{root.rstrip('/')}/batch_id={int(batch_id)}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)


def current(spark: SparkSession, root: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, the values from the highest batch number (merge on read)."""
    updates = spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/batch_id=*/attempt=*")
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("batch_id"))
    return updates.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in columns])
