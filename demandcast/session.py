"""Session helpers: table paths, the shared work folder and lineage cuts.

Every job that writes a table writes it under the session's checkpoint
folder (``spark.checkpoint.dir``), which on a cluster is the shared,
fault-tolerant location the cluster names.  Nothing here falls back to a
machine-local temporary folder: if the setting is missing the job stops.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The same table as the source of a stream, whether it is one file or a folder of part files.

    A file stream takes folders or patterns, not a single file; this pattern
    matches the table alone.
    """
    return f"{table_path(data_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, read from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example a distributed file system path) before running jobs "
            "that write tables or cut lineage"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root.

    Each run gets its own folder so that no run ever deletes output of
    another; the newest run's tables are the current ones.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/demandcast/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def new_version(root: str) -> str:
    """A fresh folder for the next version of the table kept under ``root``.

    Once it is written it replaces the earlier ones for readers that ask for
    :func:`current_version`; those that still read an earlier one are not disturbed.
    """
    return f"{root}/version-{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, root: str) -> str:
    """The folder of the newest version under ``root`` whose write finished."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/version-*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    return max(mark.getPath().getParent().toString() for mark in found)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (never a local one).

    Used after expensive model fits whose output feeds several consumers, so
    a lost executor recomputes from the checkpoint instead of refitting.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
