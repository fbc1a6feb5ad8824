"""Row filters for raw transaction lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.columns import nan_to_null


def drop_cancellations(df: DataFrame, invoice: str = "invoice", prefix: str = "C") -> DataFrame:
    """Drop rows whose invoice starts with ``prefix`` (case-sensitive).

    A NULL invoice makes the predicate NULL, so such rows are dropped too.
    The sale that a cancellation refers to is kept.
    """
    return df.where(~F.col(invoice).startswith(prefix))


def keep_positive(df: DataFrame, columns: Sequence[str] = ("quantity", "price")) -> DataFrame:
    """Keep rows where every column is strictly positive; NULL and NaN fail."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & (nan_to_null(c) > 0)
    return df.where(cond)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``."""
    return df.dropna(how="any", subset=list(columns))
