"""Revisit resolution and token totals against plain Python on rows that the tests make up."""

import datetime as dt
import random
from collections import Counter

import pytest

from demandcast.llm import revisits, token_rollups

START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize(
    ("url", "due"),
    [
        ("HTTP://Example.ORG:80", "http://example.org/"),
        ("https://example.org:443/A?b=C#d", "https://example.org/A?b=C"),
        ("http://example.org?x=1", "http://example.org/?x=1"),
        ("not a url#x", "not a url"),
        (None, None),
    ],
)
def test_canonical_url(spark, url, due):
    from pyspark.sql import functions as F

    assert spark.createDataFrame([(url,)], "url string").select(revisits.canonical_url(F.col("url"))).first()[0] == due


@pytest.mark.parametrize("slices", [1, 7, 64])
def test_revisits_match_plain_python(spark, slices):
    rng = random.Random(slices)
    rows = []
    for i in range(900):
        url = rng.choice(["http://hot.example/"] * 5 + [f"http://Site{rng.randrange(20)}.example/a#f{i}", None])
        at = None if rng.random() < 0.02 else START + dt.timedelta(seconds=rng.randrange(400))
        headers = {"Date": str(i), "Content-Length": str(i % 7)}
        if rng.random() < 0.8:
            headers["ETag"] = rng.choice(["a", "W/a", "b"])
        if rng.random() < 0.5:
            headers["Last-Modified"] = rng.choice(["x", "y"])
        rows.append((i, url, at, rng.choice([200, 304, 304, 404]), None if rng.random() < 0.03 else headers))
    rows.append(rows[3])
    table = spark.createDataFrame(rows, "capture_id long, url string, captured_at timestamp, status int, headers map<string,string>")
    got = Counter()
    for r in revisits.resolve_revisits(table.selectExpr("*", "1 as slice", "2 as latest").repartition(5), slices).collect():
        got[r.capture_id, r.response_id, r.outcome, tuple(sorted((r.merged_headers or {}).items()))] += 1
    canonical = lambda u: u and u.lower().split("#")[0]
    low = lambda h: {k.lower(): v for k, v in (h or {}).items()}
    due = Counter()
    for i, url, at, status, headers in rows:
        if status != 304:
            continue
        earlier = [r for r in rows if r[3] == 200 and url and at and r[2] and r[1] and canonical(r[1]) == canonical(url) and r[2] < at]
        if not earlier:
            due[i, None, "no_response", ()] += 1
            continue
        response = max(earlier, key=lambda r: (r[2], r[0]))
        own, other = low(headers), low(response[4])
        if "etag" in own and "etag" in other:
            same = own["etag"].removeprefix("W/") == other["etag"].removeprefix("W/")
        elif "last-modified" in own and "last-modified" in other:
            same = own["last-modified"] == other["last-modified"]
        else:
            same = None
        outcome = {None: "no_validator", True: "resolved", False: "changed"}[same]
        merged = other | {k: v for k, v in own.items() if k != "content-length"} if same else {}
        due[i, response[0], outcome, tuple(sorted(merged.items()))] += 1
    assert got == due


def test_no_captures(spark):
    table = spark.createDataFrame([], "capture_id long, url string, captured_at timestamp, status int, headers map<string,string>")
    assert revisits.resolve_revisits(table).count() == 0


def test_totals_follow_changes_and_count_batches_once(spark, tmp_path):
    docs = spark.createDataFrame(
        [(1, "a b c", "s", "en"), (2, "a b", "s", None), (3, None, None, "en"), (4, "a", "s", "en")], "doc_id long, text string, source string, lang string"
    ).selectExpr("*", "5 as n_tokens", "6 as tokens")
    counted = token_rollups.count_tokens(docs, "v1")
    root = str(tmp_path)
    read = lambda: {tuple(r)[:3]: tuple(r)[3:] for r in token_rollups.totals(spark, root).collect()}
    token_rollups.commit_batch(token_rollups.inserts(counted), root, "1")
    before = {("s", "en", "v1"): (2, 4), ("s", None, "v1"): (1, 2), (None, "en", "v1"): (1, 0)}
    assert read() == before
    for _ in range(3):
        token_rollups.commit_batch(token_rollups.deletes(counted.filter("doc_id = 2")), root, "2")
    assert read() == {k: v for k, v in before.items() if k[1]}
    one = counted.filter("doc_id = 1")
    token_rollups.commit_batch(token_rollups.revisions(one, one.selectExpr("source", "lang", "'v2' as tokenizer", "n_tokens + 4 as n_tokens")), root, "3")
    token_rollups.commit_batch(token_rollups.inserts(counted.limit(0)), root, "4")
    assert read() == {("s", "en", "v1"): (1, 1), ("s", "en", "v2"): (1, 7), (None, "en", "v1"): (1, 0)}
    for _ in range(4):  # The first batch comes again with other content.
        token_rollups.commit_batch(token_rollups.inserts(one), root, "1")
    assert read() == {("s", "en", "v1"): (1, 1), ("s", "en", "v2"): (1, 7), (None, "en", "v1"): (1, 0)}
