"""Removal of repeated strings against plain Python on byte soup that the tests make up."""

import hashlib
import random

import pyarrow as pa
import pytest

from demandcast.llm import substring_dedup


def plain(texts: dict[int, bytes]) -> dict[int, tuple]:
    first: dict[bytes, int] = {}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - 49):
            first.setdefault(texts[doc][i : i + 50], doc)
    out = {}
    for doc, text in texts.items():
        gone = [False] * len(text)
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < doc:
                gone[i : i + 50] = [True] * 50
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        out[doc] = len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()
    return out


def made_up_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    passages = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (44, 49, 50, 51, 70, 130, 400)] + ["=" * 160, "ab" * 90]
    texts: list[str | None] = [None, "", "x" * 49, "x" * 50, "x" * 700]
    for _ in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choice("abcdefg \n") for _ in range(rng.randrange(120))) for _ in range(rng.randrange(1, 7))]
        cut = rng.randrange(30)
        texts.append("".join(parts)[cut:])
    return texts + texts[30:50]


def test_removed_bytes_match_plain_python(spark):
    texts = made_up_texts(7)
    order = random.Random(1).sample(range(len(texts)), len(texts))
    docs = spark.createDataFrame([(i, texts[i]) for i in order], "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == plain({i: (t or "").encode() for i, t in enumerate(texts)})


@pytest.mark.parametrize(("slice_bytes", "runs_at_once", "parts"), [(300, 50, 5), (90, 1, 1), (10_000, 7, 40)])
def test_small_slices_and_chunks_give_the_same_spans(monkeypatch, slice_bytes, runs_at_once, parts):
    monkeypatch.setattr(substring_dedup, "_SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(substring_dedup, "_RUNS_AT_ONCE", runs_at_once)
    texts = [t or "" for t in made_up_texts(slice_bytes)]
    names = [c.split()[0] for c in substring_dedup.ROUTED_SCHEMA.split(", ")]
    routed = []
    for at in range(0, len(texts), 60):
        some = list(range(at, min(at + 60, len(texts))))[::-1]
        batch = pa.RecordBatch.from_arrays([pa.array(some), pa.array([texts[i] for i in some])], ["doc_id", "text"])
        routed += [dict(zip(names, row, strict=True)) for row in substring_dedup._route(batch, parts)]
    spans = [[] for _ in texts]
    for part in {r["part"] for r in routed}:
        for span in substring_dedup._judge(pa.Table.from_pylist([r for r in routed if r["part"] == part])).to_pylist():
            spans[span["span_doc"]].append(span)
    due = plain({i: t.encode() for i, t in enumerate(texts)})
    for doc, text in enumerate(texts):
        removed, count, kept = substring_dedup._cut(text.encode(), spans[doc])
        assert (len(text.encode()), removed, count, hashlib.sha256(kept).hexdigest()) == due[doc], doc


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    passage = "the same long passage stands in every one of these made-up rows"
    rows = [(1, passage), (1, passage), (None, passage), (2, f"new {passage}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as first", "2 as spans")
    got = substring_dedup.remove_repeats(docs, with_text=True).collect()
    assert sorted((str(r.doc_id), bytes(r.kept).decode()) for r in got) == [("1", passage), ("1", passage), ("2", "new "), ("None", passage)]
    assert substring_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_runs_that_differ_in_length_alone_are_told_apart(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(40):
        before, after = ("".join(rng.choice("abcdefgh") for _ in range(30)) for _ in range(2))
        longer = f"{before}{'-' * 42}{after}"
        texts += [f"{before}{'-' * 40}{after}", longer, longer[(cut := rng.randrange(1, 30)) : cut + 72]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == plain({i: t.encode() for i, t in enumerate(texts)})
