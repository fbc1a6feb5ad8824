"""Token totals by source, language and tokenizer version, kept up to date by deltas.

Totals are sums, so a change of the corpus only adds to them: an insert adds
its document and tokens, a delete takes them away, and a revised count does
both.  Each batch of changes is summed first and stored as a small delta.

A batch counts once however often it is delivered.  Each attempt to store it
has a folder of its own, and becomes part of the totals by a commit record of
one row, which appears in one step.  Of several commits for one batch, readers
take the earliest, so a batch that comes again changes nothing, even if its
content is another.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.tokens import default_vocabulary, token_ids

KEYS = ("source", "lang", "tokenizer")
DELTA_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, attempt string"
COMMIT_SCHEMA = "batch string, attempt string, committed_ns long"


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens``; null texts have no tokens."""
    path = vocabulary or default_vocabulary()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(offsets) for _, _, offsets in token_ids(batch.column(3), path)]
            n_tokens = pa.array(np.concatenate([*sizes, np.zeros(0, np.int64)]), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], n_tokens], ["doc_id", "source", "lang", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), F.col(text).cast("string"))
    counted = rows.mapInArrow(count, "doc_id long, source string, lang string, n_tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), "n_tokens")


def inserts(counted: DataFrame) -> DataFrame:
    """Changes that add counted documents to the totals."""
    return counted.select(*KEYS, F.lit(1).cast("long").alias("documents"), F.col("n_tokens").alias("tokens"))


def deletes(counted: DataFrame) -> DataFrame:
    """Changes that take documents away again; they need the count that was added."""
    return counted.select(*KEYS, F.lit(-1).cast("long").alias("documents"), (-F.col("n_tokens")).alias("tokens"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace earlier counts, sources, languages or tokenizers of documents."""
    return deletes(before).union(inserts(after))


def commit_batch(changes: DataFrame, root: str, batch: str) -> None:
    """Store the sums of ``changes`` as the delta named ``batch``.

    Summing starts where the changes lie, so a source with most of the rows
    is no hot key.  A null count adds no tokens.
    """
    attempt = uuid.uuid4().hex
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"))
    sums.filter("documents <> 0 OR tokens <> 0").withColumn("attempt", F.lit(attempt)).write.parquet(f"{root}/deltas/{attempt}")
    record = changes.sparkSession.createDataFrame([(batch, attempt, time.time_ns())], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{root}/commits")


def totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer after all committed batches.

    Groups whose documents are all gone are left out.
    """
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/commits")
    earliest = F.min(F.struct("committed_ns", "attempt"))
    counted = commits.groupBy("batch").agg(earliest.alias("first")).select("first.attempt")
    deltas = spark.read.schema(DELTA_SCHEMA).parquet(f"{root}/deltas/*")
    sums = deltas.join(counted, "attempt", "left_semi").groupBy(*KEYS)
    return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents <> 0 OR tokens <> 0")
