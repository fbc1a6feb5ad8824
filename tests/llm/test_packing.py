"""Token packing and line frequency against plain Python on texts that the tests make up."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from demandcast.llm import line_frequency, packing
from demandcast.llm.tokens import default_vocabulary, token_ids

ODD = ["Don't", "it's.", "a.b,c", "x,'s", "é́", "<|endoftext|>", "<|ENDOFTEXT|>", "...,", "12,3", " ", "\x85", "ΑΣ", "İ", "ok.", "!.", "a.,"]


def made_up_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \n", "a" * 3000]
    for n in [1, 3, 10, 60, 400, 2500, 6000] * 6:
        words = (rng.choice(ODD) if rng.random() < 0.2 else f"w{rng.choice('abcdefgh')}{rng.randrange(90)}" for _ in range(n))
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts


def test_ids_are_those_of_whole_texts():
    texts = made_up_texts(1)
    whole = Tokenizer.from_file(default_vocabulary())
    column = pa.array(["cut off", *texts]).slice(1)
    for first, ids, offsets in token_ids(column, default_vocabulary()):
        for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            assert ids[a:b].tolist() == whole.encode(texts[first + row] or "", add_special_tokens=False).ids


def test_packed_pieces_restore_every_document(spark):
    texts = made_up_texts(2)
    whole = Tokenizer.from_file(default_vocabulary())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.pack_documents(docs, with_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for doc, text in enumerate(texts):
        pieces = sorted(by_doc[doc], key=lambda r: r.start)
        ids = [x for r in pieces for x in r.ids]
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        total = sum(r.length for r in pieces)
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert total == 4096 or total & (total - 1) == 0
        assert {r.sequence_tokens for r in pieces} == {total}
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_repeat_counts_use_up_the_histogram():
    histogram = np.bincount([30] * 10 + [70] * 10 + [50] * 8, minlength=100)
    found = packing.combinations(np.array([30, 50, 70]), 100, 0)
    assert {tuple(x) for x in found.tolist()} >= {(30, 1, 70, 0), (50, 2, 0, 0)}
    counts = dict(zip(map(tuple, found.tolist()), packing.repeat_counts(found, histogram), strict=True))
    assert sum(n for (a, m, b, c), n in counts.items() if 50 in (a, b, c)) == pytest.approx(4, abs=1)


@pytest.mark.parametrize("seed", [1, 2])
def test_most_documents_stay_whole_and_nothing_is_padded(seed):
    rng = np.random.default_rng(seed)
    sizes = np.minimum(rng.lognormal(6, 1, 3000).astype(int) + 1, 20000)
    sequences = packing.pack(sizes, 4096)
    held = np.zeros(len(sizes), int)
    for s in sequences:
        for doc, _, n in s:
            held[doc] += n
    assert (held == sizes).all()
    pieces = Counter(doc for s in sequences for doc, _, _ in s)
    cut = sum(n > 1 for doc, n in pieces.items() if sizes[doc] <= 4096)
    assert cut < 0.2 * len(sizes)
    assert sum(sum(n for *_, n in s) < 4096 for s in sequences) <= 12


@pytest.mark.parametrize("broadcast_lines", [10**6, 0])
def test_boilerplate_lines_match_plain_python(spark, monkeypatch, broadcast_lines):
    monkeypatch.setattr(line_frequency, "BROADCAST_LINES", broadcast_lines)
    rng = random.Random(4)
    lines = ["", "  ", "Imprint ", " Imprint", "Home | About"] + [f"line {i}" for i in range(25)]
    rows = [(i, rng.choice(["s1", "s1", "s2", None]), "\n".join(rng.choice(lines) for _ in range(rng.randrange(9)))) for i in range(300)]
    rows += [(300, "s1", None), (301, None, "Imprint"), (302, "alone", "Imprint\n"), (5, *rows[5][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 as line", "source as site")
    distinct = {(site, text) for _, site, text in rows}
    pages = Counter(site for site, _ in distinct)
    shown = Counter((site, x) for site, text in distinct for x in {y.strip(" ") for y in (text or "").split("\n")} if x)

    def clean(site, text):
        boilerplate = lambda x: shown[site, x.strip(" ")] > 0.1 * pages[site] and shown[site, x.strip(" ")] >= 3
        return None if text is None else "\n".join(x for x in text.split("\n") if not boilerplate(x))

    got = line_frequency.drop_boilerplate(docs)
    assert got.columns == docs.columns
    assert Counter((r.doc_id, r.source, r.text) for r in got.collect()) == Counter((i, s, clean(s, t)) for i, s, t in rows)
    assert any(clean(s, t) != t for _, s, t in rows)
    assert line_frequency.drop_boilerplate(docs.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_lines(spark):
    copied = "Imprint\nfirst line of the copied page\nsecond line"
    texts = [copied] * 15 + [f"Imprint\nown line {i}" for i in range(30)]
    docs = spark.createDataFrame([(i, "s", t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    got = {r.doc_id: r.text for r in line_frequency.drop_boilerplate(docs).collect()}
    assert got == {i: t.removeprefix("Imprint\n") for i, t in enumerate(texts)}


def test_small_sites_lose_boilerplate_too(spark):
    shown = {"three": 3, "two": 2, "fifty": 6, "below": 5}
    pages = {"three": 3, "two": 2, "fifty": 50, "below": 50}
    rows = [(site, i, f"own line {i}" + "\nImprint" * (i < shown[site])) for site, n in pages.items() for i in range(n)]
    got = line_frequency.drop_boilerplate(spark.createDataFrame(rows, "source string, doc_id long, text string")).collect()
    assert {r.source for r in got if "Imprint" in r.text} == {"two", "below"}


def test_most_windows_come_from_solved_counts():
    sizes = np.random.default_rng(4).lognormal(6, 1, 5000).astype(int) % 4095 + 1
    planned = list(packing.plan_windows(sizes, 4096))
    assert all(times >= 1 and sum(need) <= 128 for need, times in planned)
    assert sum(times for _, times in planned) > 0.8 * len(packing.pack(sizes, 4096))
    held = Counter()
    for need, times in planned:
        held.update({size: need.count(size) * times for size in set(need)})
    waiting = Counter((-(-sizes // 32)).tolist())
    assert sum(min(n, waiting[size]) for size, n in held.items()) > 0.8 * len(sizes)
    assert sum(abs(held[size] - n) for size, n in waiting.items()) < 0.15 * len(sizes)
