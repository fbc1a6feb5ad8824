"""Per-series Python work over sorted partitions.

Model fits are heavy on CPU but light on bytes.  Two things go wrong with a
plain ``groupBy(keys).applyInPandas``: the adaptive planner merges the small
shuffle in front of it into very few tasks (one, for a few thousand series),
and every group pays a fixed Python round trip.  Instead, rows are
hash-partitioned on a hash of the series keys into an explicit number of
partitions (an explicit repartition is kept as asked), sorted by
``(keys, order)`` inside each partition, and streamed through
``mapInPandas``: a series is complete once the next key starts, so a task
holds at most one Arrow batch plus one series, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Stored bytes whose rows one task sorts: about half a million rows of a few columns.
BYTES_PER_PARTITION = 4_000_000


def partition_count(df: DataFrame) -> int:
    """Enough partitions to keep every core busy (and more on a bigger cluster)."""
    spark = df.sparkSession
    return max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def partition_count_by_size(df: DataFrame) -> int:
    """:func:`partition_count`, or more for a large input, so that no task gets more rows as the input grows.

    The size is that of the files read, since Spark's estimate after a join is
    a product.  Sources of unknown size have one beyond any real size, which is
    ignored.
    """
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())]
    return max(partition_count(df), sum(size for size in sizes if size < 10**15) // BYTES_PER_PARTITION)


def spread(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """Hash-partition by the series keys and sort each partition by ``(keys, order)``."""
    n = partition_count(df)
    return df.repartition(n, F.xxhash64(*keys)).sortWithinPartitions(*keys, *order)


def _same_key(pdf: pd.DataFrame, keys: Sequence[str], values: tuple) -> np.ndarray:
    mask = np.ones(len(pdf), dtype=bool)
    for k, v in zip(keys, values):
        col = pdf[k]
        mask &= (col == v).to_numpy() | (col.isna().to_numpy() & pd.isna(v))
    return mask


def complete_groups(batches: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Re-chunk a key-sorted batch stream so no series is split across chunks."""
    carry = None
    for pdf in batches:
        if carry is not None and len(carry):
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if len(pdf) == 0:
            continue
        last = tuple(pdf[k].iloc[-1] for k in keys)
        is_last = _same_key(pdf, keys, last)
        carry = pdf[is_last]
        done = pdf[~is_last]
        if len(done):
            yield done
    if carry is not None and len(carry):
        yield carry


def map_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    columns: Sequence[str],
) -> DataFrame:
    """Apply ``fn`` to every series (all its rows, sorted by ``order``).

    ``fn`` returns a frame with ``columns`` (matching ``schema``).
    """
    keys = list(keys)

    def run(batches):
        for chunk in complete_groups(batches, keys):
            outs = [fn(part) for _, part in chunk.groupby(keys, sort=False, dropna=False)]
            outs = [o for o in outs if len(o)]
            yield pd.concat(outs, ignore_index=True)[list(columns)] if outs else pd.DataFrame(columns=list(columns))

    return spread(df, keys, order).mapInPandas(run, schema)


def map_series_batches(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    rows_per_call: int = 250_000,
) -> DataFrame:
    """Apply ``fn`` to chunks of whole series (for fits vectorized across series).

    Complete series are buffered up to ``rows_per_call`` rows per call, which
    bounds memory while giving the vectorized fit enough series at once.
    """
    keys = list(keys)

    def run(batches):
        buf, size = [], 0
        for chunk in complete_groups(batches, keys):
            buf.append(chunk)
            size += len(chunk)
            if size >= rows_per_call:
                yield fn(pd.concat(buf, ignore_index=True))
                buf, size = [], 0
        if buf:
            yield fn(pd.concat(buf, ignore_index=True))

    return spread(df, keys, order).mapInPandas(run, schema)
