"""Spread documents over shards of nearly equal size without splitting groups of equal texts.

The balance comes from Karmarkar-Karp differencing: start with one partial
partition for each weight, and again and again join the two with the largest
spread, the heavy end of one on the light end of the other.

Groups are first put into parcels by the same method, a bounded number of
groups at a time and in parallel.  Parcels are put into larger ones in the same
way until few enough are left, and the driver then balances those.  Heavy
groups stay alone, and one block of groups is left loose, so that the last
differences can be evened out with fine grains.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from demandcast.session import cut_lineage

_GROUPS_A_BLOCK = 20_000
_PARCELS_A_BLOCK = 64
_ROWS_A_SLOT_RUN = 50_000


def difference(weights: list[int], shards: int) -> list[int]:
    """A shard for each weight, by repeated differencing of the partial partitions with the largest spread."""
    if not weights:
        return []
    # A node is (sums in descending order, left, right, order): where the joined sums went when they were sorted again.
    nodes: list[tuple] = [([w] + [0] * (shards - 1), i, None, None) for i, w in enumerate(weights)]
    heap = [(-w, i) for i, w in enumerate(weights)]
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        sums = [x + y for x, y in zip(nodes[a][0], reversed(nodes[b][0]), strict=True)]
        order = sorted(range(shards), key=sums.__getitem__, reverse=True)
        least = sums[order[-1]]
        heapq.heappush(heap, (least - sums[order[0]], len(nodes)))
        nodes.append(([sums[k] - least for k in order], a, b, order))
    out = [0] * len(weights)
    open_nodes = [(len(nodes) - 1, list(range(shards)))]
    while open_nodes:
        node, names = open_nodes.pop()
        _, a, b, order = nodes[node]
        if order is None:
            out[a] = names[0]
            continue
        joined = [0] * shards
        for name, k in zip(names, order, strict=True):
            joined[k] = name
        open_nodes += [(a, joined), (b, joined[::-1])]
    return out


def _parcels(block: pa.Table) -> pa.Table:
    """Put one block of groups or parcels into parcels; block 0 keeps each as a parcel of its own."""
    number, weights = block["block"][0].as_py(), block["weight"].to_pylist()
    if number == 0:
        label = range(-len(weights), 0)
    else:
        label = [number * _PARCELS_A_BLOCK + k for k in difference(weights, _PARCELS_A_BLOCK)]
    return block.drop_columns("block").append_column("parcel", pa.array(label, pa.int64()))


def _slots(rows: DataFrame, shard: str, by: list[str], total: int) -> DataFrame:
    """Number the rows of each shard without gaps from 0, in runs that tasks number on their own."""
    runs = max(1, math.ceil(total / _ROWS_A_SLOT_RUN))
    rows = rows.withColumn("run", F.pmod(F.xxhash64(*by), F.lit(runs)))
    counts = rows.groupBy(shard, "run").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(shard).orderBy("run")) - F.col("n")
    counts = counts.select(shard, "run", before.alias("before"))
    own = F.row_number().over(Window.partitionBy(shard, "run").orderBy(*by)) - 1
    return rows.withColumn("own", own).join(counts, [shard, "run"]).withColumn("slot", F.col("before") + F.col("own"))


def shard_by_bytes(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    A row's size is the UTF-8 length of its text plus 1; null counts as an
    empty text.  Rows with equal texts form a group and share a shard, so a
    group larger than a shard's due makes that shard larger, and the others
    even.  Slots count the rows of a shard from 0.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = cut_lineage(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(content) + 1).cast("long").alias("size"),
            F.crc32(content.cast("binary")).alias("text_crc32"),
            F.xxhash64(content).alias("a"),
            F.xxhash64(F.lit("second"), content).alias("b"),
        )
    )
    groups = cut_lineage(rows.groupBy("a", "b").agg(F.sum("size").alias("weight")))
    count, weight, total = groups.agg(F.count("*"), F.sum("weight"), F.lit(rows.count())).first()
    blocks = max(1, math.ceil(count / _GROUPS_A_BLOCK))
    heavy = (weight or 0) // (shards * _PARCELS_A_BLOCK)  # so there are at most that many heavy groups
    block = F.when(F.col("weight") > heavy, 0).otherwise(F.pmod("a", F.lit(blocks)))
    placed = cut_lineage(
        groups.withColumn("block", block.cast("long"))
        .groupBy("block")
        .applyInArrow(_parcels, "a long, b long, weight long, parcel long")
    )
    sums = placed.groupBy("parcel").agg(F.sum("weight").alias("weight"))
    joined, parcels = [], (blocks - 1) * _PARCELS_A_BLOCK
    while parcels > _GROUPS_A_BLOCK:
        blocks = math.ceil(parcels / _GROUPS_A_BLOCK)
        block = F.when(F.col("part") < 0, 0).otherwise(F.pmod("part", F.lit(blocks)) + 1)
        larger = sums.withColumnRenamed("parcel", "part").withColumn("block", block.cast("long")).groupBy("block")
        joined.append(cut_lineage(larger.applyInArrow(_parcels, "part long, weight long, parcel long")))
        sums = joined[-1].groupBy("parcel").agg(F.sum("weight").alias("weight"))
        parcels = blocks * _PARCELS_A_BLOCK
    # Bounded: the groups of one block, the heavy ones, and as many parcels as a block has groups.
    sums = sums.orderBy("parcel").toPandas()
    sums["shard"] = np.array(difference(sums.weight.tolist(), shards), np.int32)
    of_parcel = docs.sparkSession.createDataFrame(
        pa.table({"parcel": pa.array(sums.parcel, pa.int64()), "shard": pa.array(sums.shard, pa.int32())})
    )
    for larger in reversed(joined):
        of_parcel = larger.join(of_parcel, "parcel").select(F.col("part").alias("parcel"), "shard")
    of_group = placed.join(of_parcel, "parcel").select("a", "b", "shard")
    found = _slots(rows.join(of_group, ["a", "b"]), "shard", ["doc_id", "size", "text_crc32"], total)
    return found.select("doc_id", "size", "text_crc32", "shard", "slot")
