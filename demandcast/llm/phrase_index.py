"""Positional inverted index of a corpus, and phrase search in it.

The index is split by documents: each row of the stored table holds the
postings of one block of documents, that is for each term the ascending word
positions at which it stands.  A search looks up the terms of a phrase,
starts from the rarest of them in the block, shifts its postings by the
term's place in the phrase, and intersects them with those of the other terms
in turn.  Blocks are searched in parallel and never need each other, so a
very common term or passage makes no large group anywhere.

Phrases come from a benchmark table.  They are read in chunks of a bounded
number, and the stored index is searched once for each chunk.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.text_arrays import LOWER, row_slices, span_hashes, text_bytes, word_spans
from demandcast.session import new_run_dir

#: 0-9, a-z and every byte of a character beyond ASCII.
_WORD = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
_BLOCK_BYTES = 12 << 20

INDEX_SCHEMA = "doc_keys array<long>, doc_ids array<long>, first_words array<long>, terms binary, gaps binary"
MATCH_SCHEMA = "doc_key long, doc_id long, item_id string, first_word long, n_words long"


@dataclass(frozen=True)
class Phrases:
    """Phrases of up to ``width`` terms, a row each, with the item that they come from."""

    terms: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, and each row's first word."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, first_words = word_spans(data, offsets, _WORD)
    return span_hashes(data, starts, ends), first_words


def write_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the postings of all words of ``docs`` in the shared folder and return the table.

    ``doc_keys`` tell rows apart that have the same ``doc_id``.  A block holds
    at most 12 MB of text, or one longer document.  Null texts have no words.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        rows = (context.partitionId() if context else 0) << 33
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for first, last in row_slices(offsets, _BLOCK_BYTES):
                part = batch.slice(first, last - first)
                words, first_words = _terms(part.column(1))
                by_term = np.argsort(words, kind="stable")
                words = words[by_term]
                new = np.concatenate([[True], words[1:] != words[:-1]])[: len(words)]
                # Term number times words in the block plus position: one ascending list holds all postings.
                postings = (np.cumsum(new) - 1) * len(words) + by_term
                gaps = np.diff(postings, prepend=0).astype(np.uint32)
                columns = [
                    pa.array([np.arange(rows, rows + last - first)], pa.list_(pa.int64())),
                    pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                    pa.array([first_words], pa.list_(pa.int64())),
                    pa.array([words[new].tobytes()], pa.binary()),
                    pa.array([gaps.tobytes()], pa.binary()),
                ]
                rows += last - first
                yield pa.RecordBatch.from_arrays(columns, ["doc_keys", "doc_ids", "first_words", "terms", "gaps"])

    path = new_run_dir(docs.sparkSession, "phrase-index")
    rows = docs.select(F.col(doc_id).cast("long"), F.col(text))
    rows.mapInArrow(build, INDEX_SCHEMA).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(path)


def phrases(items: Iterator[tuple[str, str]], width: int, at_once: int) -> Iterator[Phrases]:
    """All windows of ``width`` words of the items, at most ``at_once`` together.

    An item of fewer words, but not none, is one phrase.
    """

    def windows() -> Iterator[tuple[str, np.ndarray]]:
        for item, text in items:
            words, _ = _terms(pa.array([text], pa.string()))
            for at in range(max(1, len(words) - width + 1) if len(words) else 0):
                yield item, words[at : at + width]

    for chunk in itertools.batched(windows(), at_once):
        lengths = np.array([len(w) for _, w in chunk])
        terms = np.zeros((len(chunk), width), np.uint64)
        for row, (_, words) in zip(terms, chunk, strict=True):
            row[: len(words)] = words
        yield Phrases(terms, lengths, np.array([item for item, _ in chunk], object))


def find(terms: np.ndarray, gaps: np.ndarray, first_words: np.ndarray, wanted: Phrases, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrase numbers and the positions at which they start in one block.

    With ``slop`` 0 the phrase stands there word for word.  Otherwise each
    term stands at most ``slop`` words off its place, within the document.
    """
    postings = np.cumsum(gaps, dtype=np.int64)
    n, width = len(postings), wanted.terms.shape[1]
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not n:
        return none
    number = np.minimum(np.searchsorted(terms, wanted.terms), len(terms) - 1)
    used = np.arange(width) < wanted.lengths[:, None]
    there = np.flatnonzero(((terms[number] == wanted.terms) | ~used).all(axis=1))
    if not len(there):
        return none
    number, used, length = number[there], used[there], wanted.lengths[there]
    low, high = np.searchsorted(postings, number * n), np.searchsorted(postings, (number + 1) * n)
    by_count = np.argsort(np.where(used, high - low, n + 1), axis=1, kind="stable")
    row = np.arange(len(there))
    place = by_count[:, 0]
    low, count = low[row, place], (high - low)[row, place]
    phrase = np.repeat(row, count)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
    start = postings[at] - (number[row, place] * n + place)[phrase]
    if slop:
        shifts = np.arange(-slop, slop + 1)
        both = np.unique(np.stack([np.repeat(phrase, len(shifts)), (start[:, None] + shifts).ravel()]), axis=1)
        phrase, start = both
    doc = np.searchsorted(first_words, np.maximum(start, 0), "right") - 1
    inside = (start >= 0) & (start < n)
    inside[inside] &= start[inside] + length[phrase[inside]] <= first_words[doc[inside] + 1]
    phrase, start, doc = phrase[inside], start[inside], doc[inside]
    for turn in range(0 if slop else 1, width):
        place = by_count[phrase, turn]
        due = start + place
        least = np.maximum(due - slop, first_words[doc]) + number[phrase, place] * n
        most = np.minimum(due + slop, first_words[doc + 1] - 1) + number[phrase, place] * n
        near = postings[np.minimum(np.searchsorted(postings, least), n - 1)]
        keep = ((near >= least) & (near <= most)) | (turn >= length[phrase])
        phrase, start, doc = phrase[keep], start[keep], doc[keep]
    return there[phrase], start


def search(index: DataFrame, wanted: Phrases, slop: int = 0) -> DataFrame:
    """Runs of overlapping or touching matches by document and item: first word in the document, and length."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, item_of = np.unique(wanted.items.astype(str), return_inverse=True)
        for block in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
            first_words = np.array(block["first_words"])
            terms, gaps = np.frombuffer(block["terms"], np.uint64), np.frombuffer(block["gaps"], np.uint32)
            phrase, start = find(terms, gaps, first_words, wanted, slop)
            doc = np.searchsorted(first_words, start, "right") - 1
            order = np.lexsort((start, item_of[phrase], doc))
            phrase, start, doc = phrase[order], start[order], doc[order]
            item, stop = item_of[phrase], start + wanted.lengths[phrase]
            group = np.cumsum(np.concatenate([[0], (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])]))[: len(doc)]
            reach = np.maximum.accumulate(stop + group * (len(gaps) + 1)) - group * (len(gaps) + 1)
            new = np.concatenate([[True], (group[1:] != group[:-1]) | (start[1:] > reach[:-1])])[: len(doc)]
            last = np.concatenate([new[1:], [True]])[: len(doc)]
            doc, start, item, stop = doc[new], start[new], item[new], reach[last]
            columns = [
                pa.array(np.array(block["doc_keys"], np.int64)[doc]),
                pa.array([block["doc_ids"][d] for d in doc], pa.int64()),
                pa.array(items[item].tolist(), pa.string()),
                pa.array(start - first_words[doc]),
                pa.array(stop - start),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_key", "doc_id", "item_id", "first_word", "n_words"])

    return index.mapInArrow(look, MATCH_SCHEMA)


def matches(
    index: DataFrame, benchmark: DataFrame, item_id: str = "item_id", text: str = "text", width: int = 13, slop: int = 0, at_once: int = 50_000
) -> DataFrame:
    """Where the ``width``-word windows of the benchmark's texts occur in the indexed documents.

    The driver reads the benchmark in chunks of at most ``at_once`` windows.
    Each chunk goes to the tasks with a search of the whole index, and its
    matches are stored in the shared folder before the next search, so the
    driver never holds more than two chunks.  Rows without an item id or text
    have no windows.
    """
    spark = index.sparkSession
    path = new_run_dir(spark, "phrase-matches")
    spark.createDataFrame([], MATCH_SCHEMA).write.parquet(path)
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text)).dropna().toLocalIterator()
    for wanted in phrases(((r[0], r[1]) for r in rows), width, at_once):
        search(index, wanted, slop).write.mode("append").parquet(path)
    return spark.read.schema(MATCH_SCHEMA).parquet(path)


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, one_in: int = 20) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages, and of which items.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``items`` (sorted as strings)
    and ``contaminated``: some word is hit, and at least one in ``one_in``.
    One row comes back for each row of ``docs``, repeated ids included.
    """
    index = write_index(docs)
    sizes = index.select(
        F.inline(
            F.arrays_zip(
                F.col("doc_keys"),
                F.col("doc_ids"),
                F.expr("transform(slice(first_words, 1, size(doc_keys)), (w, i) -> first_words[i + 1] - w)").alias("n_words"),
            )
        )
    ).toDF("doc_key", "doc_id", "n_words")
    span = F.struct(F.col("first_word").alias("a"), (F.col("first_word") + F.col("n_words")).alias("b"))
    hits = (
        matches(index, benchmark, width=width)
        .groupBy("doc_key")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"), F.array_sort(F.collect_list(span)).alias("spans"))
        .select(
            "doc_key",
            "items",
            F.expr(
                "aggregate(spans, named_struct('n', 0L, 'b', 0L), (s, x) -> named_struct("
                "'n', s.n + greatest(0L, x.b - greatest(x.a, s.b)), 'b', greatest(s.b, x.b))).n"
            ).alias("n_hit"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return sizes.join(hits, "doc_key", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
    )
