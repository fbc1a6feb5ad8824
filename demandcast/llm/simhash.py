"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits in four segments of 16.  Two fingerprints that
differ in at most two bits fall into one of two cases: all differing bits lie
in one segment, or one bit lies in each of two segments.  So each fingerprint
is filed four times, each time without one segment, and looked up by the
values within one bit of it in the other segments.  The full distance of
every match is then checked.  Keys have 48 bits, which keeps unrelated
fingerprints apart in very large corpora.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.components import component_labels
from demandcast.session import cut_lineage

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SEGMENT_BITS = 16
_HASHES_AT_ONCE = 1 << 17
MAX_DISTANCE = 2


def fingerprint(text: bytes, width: int = 3, seed: int = 42) -> int:
    """SimHash over shingles of ``width`` words: a bit is set if it is in over half of their hashes."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    width = min(width, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans), np.uint64, len(words) - width + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        some = hashes[at : at + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3) -> DataFrame:
    """``doc_id`` and ``fp``, the 64 bits of the fingerprint as a signed long; 0 for a text without words."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = (fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", width) for x in batch.column(1))
            fps = np.fromiter(bits, np.uint64, len(batch)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps)], ["doc_id", "fp"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").cast("binary"))
    return rows.mapInArrow(compute, "doc_id long, fp long")


def close_pairs(fps: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints at most two bits apart, some of them twice.

    ``fps`` has distinct values in the column ``fp``.
    """
    rest = f"(fp & ~shiftleft({(1 << _SEGMENT_BITS) - 1}L, {_SEGMENT_BITS} * k))"  # the fingerprint without segment k
    own = f"transform(sequence(0, 3), k -> named_struct('left_out', k, 'rest', {rest}))"
    # Of two fingerprints that differ in a bit one has it set; that one looks for the other.
    flipped = f"""flatten(transform(sequence(1, 3), k -> transform(
        filter(sequence(0, {_SEGMENT_BITS} * k - 1), i -> getbit(fp, i) = 1),
        i -> named_struct('left_out', k, 'rest', {rest} ^ shiftleft(1L, i)))))"""
    filed = fps.select(F.col("fp").alias("b"), F.inline(F.expr(own)))
    wanted = fps.select(F.col("fp").alias("a"), F.inline(F.concat(F.expr(own), F.expr(flipped))))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE
    return wanted.join(filed, ["left_out", "rest"]).filter((F.col("a") != F.col("b")) & near).select("a", "b")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the least ``doc_id`` reachable over links of at most two bits.

    Texts without words have fingerprint 0 and are linked like any other.  One
    row comes back for each row of ``docs``; rows without an id get the
    component of their text and are never its least id.  Copies share a
    fingerprint and are linked once, however many there are.
    """
    marked = cut_lineage(fingerprints(docs, doc_id, text, width))
    groups = cut_lineage(marked.groupBy("fp").agg(F.min("doc_id").alias("least_id")))
    labels = component_labels(close_pairs(groups.select("fp")))
    named = groups.join(labels, groups.fp == labels.node, "left").select(
        "fp", "least_id", F.coalesce("component", "fp").alias("component")
    )
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return marked.join(named.join(least, "component").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")
