"""Balanced shards on made-up weights and documents."""

import random
import zlib
from collections import defaultdict

import pytest

from demandcast.llm import sharding


def loads(weights, shards):
    out = [0] * shards
    for w, s in zip(weights, sharding.difference(weights, shards), strict=True):
        out[s] += w
    return out


def test_differencing_is_tight():
    assert sharding.difference([], 3) == []
    assert sorted(loads([8, 7, 6, 5, 4], 2)) == [14, 16]
    rng = random.Random(1)
    weights = [rng.randrange(1, 100_000) for _ in range(4000)]
    got = loads(weights, 16)
    assert sum(got) == sum(weights)
    assert max(got) - min(got) < 100


@pytest.mark.parametrize("copies", [3, 900])
def test_shards_hold_whole_groups_and_gapless_slots(spark, monkeypatch, copies):
    monkeypatch.setattr(sharding, "_GROUPS_A_BLOCK", 300)
    monkeypatch.setattr(sharding, "_ROWS_A_SLOT_RUN", 200)
    rng = random.Random(2)
    texts = ["é" * rng.randrange(1, 400) + str(i) for i in range(1500)] + ["copy " * 30] * copies + [None, "", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as shard", "1 as size")
    docs = docs.union(docs.limit(1)).repartition(4)
    rows = sharding.shard_by_bytes(docs).collect()
    assert len(rows) == len(texts) + 1
    shards, by_text, slots = defaultdict(int), defaultdict(set), defaultdict(list)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        shards[r.shard] += r["size"]
        by_text[raw].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = sorted(shards.values())
    assert len(sizes) == 16
    assert sizes[-2 if copies > 100 else -1] - sizes[0] < 0.01 * sizes[0]


def test_few_parcels_are_left_for_the_last_step(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_GROUPS_A_BLOCK", 300)
    balanced, plain = [], sharding.difference
    monkeypatch.setattr(sharding, "difference", lambda weights, shards: balanced.append(len(weights)) or plain(weights, shards))
    rng = random.Random(3)
    texts = ["x" * rng.randrange(1, 400) + str(i) for i in range(6000)]
    rows = sharding.shard_by_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(6000))
    assert len(balanced) == 1 and balanced[0] < 700
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.shard] += r["size"]
    assert len(sizes) == 16
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * min(sizes.values())


def test_empty_table(spark):
    assert sharding.shard_by_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
