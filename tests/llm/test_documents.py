"""Document operators against plain Python versions on small texts that the tests make up."""

import random
import re

import numpy as np
import pytest
import xxhash

from demandcast.llm import phrase_index, repetition, simhash

ALPHABET = ["a", "b", "The", "the", "é", "x" * 30, "line\n", "\n", "<|", "9"]


def made_up_texts(seed: int, count: int = 120) -> list[str | None]:
    """Random word soup with repeats, odd spacing, empty and null texts."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \n\t ", "a", "a a", "same " * 300, "z" * 5000, "\x1c a\x0b\x85b  c"]
    for _ in range(count):
        vocabulary = rng.choice([ALPHABET, [f"w{i}" for i in range(400)]])
        words = [rng.choice(vocabulary) for _ in range(rng.choice([2, 5, 13, 40, 150]))]
        if rng.random() < 0.4:
            at = rng.randrange(len(words))
            words += words[at : at + 40] * rng.choice([1, 2])
        texts.append(rng.choice([" ", "  ", "\n", ", "]).join(words))
    return texts + texts[20:40]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def plain_measures(text: str | None, least: int) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n = len(words)
    longest = [0] * n
    for i in range(n):
        for j in range(i):
            k = 0
            while i + k < n and words[i + k] == words[j + k]:
                k += 1
            longest[i], longest[j] = max(longest[i], k), max(longest[j], k)
    windows = [tuple(words[i : i + 3]) for i in range(n - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    covered = {i + k for i in range(n) if longest[i] >= least for k in range(longest[i])}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated), len(covered), max(longest, default=0)


def test_quality_measures_match_plain_python(spark):
    texts = made_up_texts(1)
    rows = repetition.with_quality(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.text == texts[row.doc_id]
        assert tuple(row.quality[c] for c in repetition.MEASURES) == plain_measures(row.text, 10), row.doc_id
        n, repeat = row.quality.n_words, row.quality.n_repeat_words
        assert row.quality.base_failed == (n < 50 or 2 * repeat > n)
        assert not (row.quality.base_failed and row.quality.kept)


def test_quality_rejects_long_repeats_and_keeps_plain_text(spark):
    plain = [f"word{i}" for i in range(300)]
    texts = [" ".join(plain), " ".join(plain[:200] + plain[:61]), " ".join(plain + plain[:12])]
    kept = {r.doc_id: r.quality.kept for r in repetition.with_quality(documents(spark, texts)).collect()}
    assert kept == {0: True, 1: False, 2: True}


def test_quality_carries_other_columns_and_empty_tables(spark):
    docs = documents(spark, ["a b", None]).selectExpr("*", "1 as n_words", "doc_id % 2 = 0 as kept")
    got = repetition.with_quality(docs)
    assert got.columns == ["doc_id", "text", "n_words", "kept", "quality"]
    assert {(r.doc_id, r.n_words, r.kept) for r in got.collect()} == {(0, 1, True), (1, 1, False)}
    assert repetition.with_quality(docs.limit(0)).count() == 0


def bench_words(text: str | None) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_contamination_matches_plain_python(spark):
    texts = made_up_texts(2)
    rng = random.Random(3)
    items = [(i, " ".join(bench_words(rng.choice(texts))[:n])) for i, n in enumerate([13, 14, 30, 5, 1, 60, 13, 20] * 3)]
    items += [(98, None), (99, ""), (None, "a"), (0, "repeated item")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = bench_words(text)
        if item is not None and words:
            windows.setdefault(item, []).extend(words[i : i + 13] for i in range(max(1, len(words) - 12)))
    got = {r.doc_id: r for r in phrase_index.contamination(documents(spark, texts), benchmark).collect()}
    assert len(got) == len(texts)
    for doc, text in enumerate(texts):
        words, hit, found = bench_words(text), set(), set()
        for item, own in windows.items():
            for w in own:
                for i in range(len(words) - len(w) + 1):
                    if words[i : i + len(w)] == w:
                        hit.update(range(i, i + len(w)))
                        found.add(str(item))
        row = got[doc]
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found)), doc
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_contamination_in_small_chunks_and_without_rows(spark):
    docs = documents(spark, ["one two three four five", "two three", None])
    benchmark = spark.createDataFrame([(1, "one two three four"), (2, "three four five")], "item_id long, text string")
    index = phrase_index.write_index(docs)
    found = phrase_index.matches(index, benchmark, width=2, at_once=1).collect()
    assert {(r.item_id, r.first_word) for r in found} == {("1", 0), ("1", 1), ("1", 2), ("2", 2), ("2", 3)} | {("1", 0)}
    assert phrase_index.contamination(docs.limit(0), benchmark).count() == 0
    assert [r.n_hit for r in phrase_index.contamination(docs, benchmark.limit(0)).collect()] == [0, 0, 0]


def test_matches_are_stored_chunk_by_chunk(spark, capsys):
    index = phrase_index.write_index(documents(spark, ["one two three four five"]))
    benchmark = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    found = phrase_index.matches(index, benchmark, width=2, at_once=1)
    found.explain()
    assert "InArrow" not in capsys.readouterr().out  # a search left in the plan would keep its chunk
    assert found.count() == 3


@pytest.mark.parametrize("slop", [1, 2])
def test_proximity_matches(spark, slop):
    rng = random.Random(slop)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(60)) for _ in range(6)]
    wanted = next(phrase_index.phrases(iter([("i", "a b c"), ("j", "h a a d")]), 13, 100))
    for text in texts:
        row = phrase_index.write_index(documents(spark, [text, text[:9]])).collect()
        words = text.split()
        for block in row:
            first = np.array(block.first_words)
            terms, gaps = np.frombuffer(block.terms, np.uint64), np.frombuffer(block.gaps, np.uint32)
            phrase, start = phrase_index.find(terms, gaps, first, wanted, slop)
            got = {(p, s) for p, s in zip(phrase.tolist(), start.tolist(), strict=True) if s < first[1] and first[1] == 60}
            if first[1] != 60:
                continue
            due = {
                (p, s)
                for p, ask in enumerate(["a b c".split(), "h a a d".split()])
                for s in range(60 - len(ask) + 1)
                if all(w in words[max(0, s + k - slop) : s + k + slop + 1] for k, w in enumerate(ask))
            }
            assert got == due


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))))
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(fps: dict[int, int]) -> dict[int, int]:
    least = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for i, a in fps.items():
            for j, b in fps.items():
                if (a ^ b).bit_count() <= 2 and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_near_duplicates_match_plain_python(spark):
    texts = made_up_texts(4)
    texts += [" ".join([f"long{i}" for i in range(400)] + extra) for extra in (["x"], ["y"], ["z", "q"], [])]
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    fps = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fp % 2**64 for i, r in got.items()} == fps
    assert {i: r.component_id for i, r in got.items()} == plain_components(fps)


def test_every_pair_of_close_fingerprints_is_found(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(12)] + [0, 2**64 - 1]
    fps = set(centres)
    for centre in centres:
        for _ in range(12):
            flipped = centre
            for bit in rng.sample(range(64), rng.choice([1, 1, 2, 3])):
                flipped ^= 1 << bit
            fps.add(flipped)
    signed = [(x - 2**64 if x >> 63 else x,) for x in fps]
    got = {frozenset((r.a % 2**64, r.b % 2**64)) for r in simhash.close_pairs(spark.createDataFrame(signed, "fp long")).collect()}
    assert got == {frozenset((a, b)) for a in fps for b in fps if a != b and (a ^ b).bit_count() <= 2}


def test_near_duplicates_of_empty_table_and_null_ids(spark):
    docs = documents(spark, ["a b c d", "a b c d", None])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    got = simhash.near_duplicates(docs.selectExpr("nullif(doc_id, 0) as doc_id", "text")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(None, 1), (1, 1), (2, 2)}


