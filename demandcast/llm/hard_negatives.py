"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are exact inner products of integer vectors.  Several rows are packed
into one vector of 64-bit words: a component of each is raised by a bias, so
that it is not negative, and takes a field of its own in the word.  One
multiplication of a word with an anchor's component then multiplies all its
fields, and once the products of all components are added up the fields hold
the scores of the packed rows.  Fields are as wide as the data need.

Rows are dealt into blocks of a bounded size, and every block meets all
anchors, a few at a time.  A first pass finds each anchor's positives, a second
one the negatives whose scores lie in the range that a positive sets.  A block
passes on no more rows than a result can have, so a vector that very many rows
share makes no large group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_ROWS = 8192
_ANCHORS_AT_ONCE = 64
_UNUSED = np.iinfo(np.int64).min

FOUND_SCHEMA = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def pack_rows(vectors: np.ndarray, bias: int, width: int) -> np.ndarray:
    """Words of 64 bits, a row of them for each component, with a ``width`` bit field for each vector."""
    fields = 64 // width
    padded = np.zeros((-len(vectors) % fields + len(vectors), vectors.shape[1]), np.int64)
    padded[: len(vectors)] = vectors + bias
    by_word = padded.reshape(-1, fields, vectors.shape[1]).astype(np.uint64)
    shifts = np.arange(fields, dtype=np.uint64) * np.uint64(width)
    return np.ascontiguousarray((by_word << shifts[None, :, None]).sum(axis=1, dtype=np.uint64).T)


def packed_scores(anchors: np.ndarray, words: np.ndarray, rows: int, bias: int, width: int) -> np.ndarray:
    """Inner products of each anchor with the first ``rows`` vectors that ``words`` hold."""
    fields = 64 // width
    middle = 1 << (width - 1)  # keeps every field from going below zero and borrowing from the next
    total = np.full((len(anchors), words.shape[1]), sum(middle << (width * f) for f in range(fields)), np.uint64)
    product = np.empty_like(total)
    for factor, word in zip(anchors.T.astype(np.uint64), words, strict=True):
        np.multiply(factor[:, None], word, out=product)
        total += product
    raised = middle + bias * anchors.sum(axis=1)
    scores = np.empty((*total.shape, fields), np.int64)
    for f in range(fields):
        scores[:, :, f] = (total >> np.uint64(width * f)) & np.uint64((1 << width) - 1)
    return scores.reshape(len(anchors), -1)[:, :rows] - raised[:, None]


def _best(scores: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``scores`` and the place of their next highest value, ``count`` times; the first place wins ties."""
    for _ in range(min(count, scores.shape[1])):
        place = scores.argmax(axis=1)
        row = np.flatnonzero(scores[np.arange(len(scores)), place] != _UNUSED)
        yield row, place[row]
        scores[row, place[row]] = _UNUSED


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """A row for each list of integers, filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, size: int, bias: int, width: int, count: int, low: int, high: int) -> DataFrame:
    """What each block has to offer to each anchor, ``count`` rows at most for every result.

    Without ``positives`` an anchor looks for the highest scores of its own
    label, with them for those of other labels in the range that each sets.
    """
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    held = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), *rows.columns)
    asking = anchors.select(every_block.alias("block"), F.lit(True).alias("asks"), *anchors.columns)
    both = held.unionByName(asking, allowMissingColumns=True).repartition(blocks, "block").sortWithinPartitions("block", "asks", "id")
    mining = "positives" in anchors.columns

    def answer(batch: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, words: np.ndarray) -> Iterator[tuple]:
        own_ids, own_labels = (batch.column(c).to_numpy() for c in ("id", "label"))
        scores = packed_scores(_matrix(batch.column("vector"), size), words, len(ids), bias, width)
        same = own_labels[:, None] == labels
        if not mining:
            for row, place in _best(np.where(same & (own_ids[:, None] != ids), scores, _UNUSED), count):
                yield own_ids[row], np.zeros_like(row), np.zeros_like(row), ids[place], scores[row, place]
            return
        found = batch.column("positives")
        last = found.value_lengths().to_numpy(zero_copy_only=False)
        flat_ids, flat_scores = (x.to_numpy(zero_copy_only=False) for x in found.flatten().flatten())
        first = np.cumsum(last) - last
        for n in range(int(last.max(initial=0))):
            row = np.flatnonzero(last > n)
            positive, aim = flat_ids[first[row] + n], flat_scores[first[row] + n]
            # 100 * score >= low * aim and 100 * score <= high * aim, in whole scores
            least, most = -((-low * aim) // 100), (high * aim) // 100
            fits = ~same[row] & (scores[row] >= least[:, None]) & (scores[row] <= most[:, None])
            for k, place in _best(np.where(fits, scores[row], _UNUSED), count):
                yield own_ids[row[k]], positive[k], aim[k], ids[place], scores[row[k], place]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in FOUND_SCHEMA.split(", ")]
        block, parts, packed = None, [], None
        for batch in batches:
            numbers, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((numbers[1:] != numbers[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(numbers)], strict=True):
                if a == b:
                    continue
                if numbers[a] != block:
                    block, parts, packed = numbers[a], [], None
                piece = batch.slice(a, b - a)
                if not asks[a]:
                    parts.append((piece.column("id").to_numpy(), piece.column("label").to_numpy(), _matrix(piece.column("vector"), size)))
                    continue
                if not parts:
                    continue
                if packed is None:
                    ids, labels, vectors = (np.concatenate(x) for x in zip(*parts, strict=True))
                    packed = ids, labels, pack_rows(vectors, bias, width)
                for at in range(0, len(piece), _ANCHORS_AT_ONCE):
                    for columns in answer(piece.slice(at, _ANCHORS_AT_ONCE), *packed):
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return both.mapInArrow(run, FOUND_SCHEMA)


def _highest(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The ``count`` highest scores of each group, with their ``rank``; equal ones by id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_negatives(
    rows: DataFrame,
    is_anchor: Column,
    row_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
) -> DataFrame:
    """For each anchor and each of its positives, the hardest rows of another label.

    Components become ``floor(scale * x)``, and a score is the inner product
    with the anchor.  An anchor's positives are the ``positives`` other rows of
    its label with the highest scores, its negatives the ``negatives`` highest
    of other labels from ``low`` to ``high`` percent of the positive's score,
    both included.  Equal scores go by the lesser id.  ``rank`` counts from 1.

    Rows without an id or label, without a vector, or with a component that is
    null or not finite take no part.  Shorter vectors are filled up with zeros.
    Ids must be unique.  Vectors whose scores could exceed 62 bits are refused.
    """
    x = F.col("vector")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    plain = rows.select(
        F.col(row_id).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    whole = plain.dropna(subset=["id", "label", "vector"]).where(usable)
    whole = whole.withColumn("vector", F.transform(x, lambda v: F.floor(v * scale)))
    size_of = F.aggregate(x, F.lit(0.0), lambda total, v: total + F.abs(v.cast("double")))
    stats = whole.agg(F.count("id"), F.max(F.size(x)), F.max(F.array_max(F.transform(x, F.abs))), F.max(size_of)).first()
    count, size, bias, length = (value or 0 for value in stats)
    width = int(2 * bias * length).bit_length() + 1
    if width > 64:
        raise ValueError(f"components of up to {bias} give scores that do not fit into 64 bits")
    blocks = max(1, math.ceil(count / _BLOCK_ROWS))
    candidates, anchors = whole.drop("anchor"), whole.where("anchor").drop("anchor")
    search = (blocks, size, bias, width)

    near = _highest(_search(candidates, anchors, *search, positives, low, high), ["anchor_id"], positives)
    aims = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("found_id", "score")).alias("positives"))
    found = _search(candidates, anchors.join(aims, "id"), *search, negatives, low, high)
    return _highest(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
