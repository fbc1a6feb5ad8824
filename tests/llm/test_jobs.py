"""Every column of the corpus jobs against plain Python over the smallest tables."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import duckdb
import pytest
import xxhash

from demandcast.llm import jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SHOWN = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(tables):
    return dict(duckdb.sql(f"SELECT doc_id, text FROM '{tables}/documents.parquet'").fetchall())


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_benchmark_contamination(spark, tables, texts):
    items_of = defaultdict(set)
    for item, text in duckdb.sql(f"SELECT item_id, text FROM '{tables}/benchmark.parquet'").fetchall():
        words = WORD.findall(lower(text))
        size = min(13, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            items_of[tuple(words[at : at + size])].add(str(item))
    sizes = {len(window) for window in items_of}
    got = {r.doc_id: r for r in jobs.benchmark_contamination(spark, tables).collect()}
    assert set(got) == set(texts)
    for doc, text in texts.items():
        words, hit, items = WORD.findall(lower(text)), set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                if found := items_of.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        contaminated = bool(hit) and 20 * len(hit) >= len(words)
        assert tuple(got[doc]) == (doc, len(words), len(hit), len(items), digest, contaminated)


def test_simhash_components(spark, tables, texts):
    prints = {}
    for doc, text in texts.items():
        words = SHOWN.findall(lower(text))
        shingles = [" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[doc] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    least = {doc: doc for doc in prints}

    def root(doc):
        while least[doc] != doc:
            doc = least[doc]
        return doc

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = sorted((root(a), root(b)))
                least[y] = x
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.simhash_components(spark, tables).collect()}
    assert got == {doc: (f"{bits:016x}", root(doc)) for doc, bits in prints.items()}


def test_balanced_shards(spark, tables, texts):
    rows = jobs.balanced_shards(spark, tables).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    slots, sizes, shard_of = defaultdict(list), defaultdict(int), {}
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        assert shard_of.setdefault(texts[r.doc_id], r.shard) == r.shard
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = defaultdict(int)
    for text in texts.values():
        groups[text] += len((text or "").encode()) + 1
    assert max(sizes.values()) <= max(max(groups.values()), 1.1 * sum(sizes.values()) / 16)


def test_licensed_documents(spark, tables, texts):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    got = {r.doc_id: r for r in jobs.licensed_documents(spark, tables).collect()}
    assert set(got) == set(texts)
    for doc, text in texts.items():
        words = WORD.findall(lower(text))
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(words)) if tuple(words[at : at + len(phrase)]) == phrase]
        starts = [at for at, _ in places]
        labels = {label for _, label in places}
        assert tuple(got[doc])[:6] == (doc, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert labels <= set(got[doc].labels.split(",")) and 0 <= got[doc].score <= 1
        if "Released under the MIT License." in (text or ""):
            assert "mit" in got[doc].labels.split(",") and got[doc].score == 1
