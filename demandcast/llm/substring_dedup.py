"""Remove long strings that an earlier document holds too.

A string of ``width`` bytes that stands in two documents has the same least
q-gram in both, by any fixed order of q-grams.  So every document is split
into runs of windows with one least q-gram, and each run, a few dozen bytes
with its context, goes to the part that its q-gram names.  Equal strings meet
there, and each part works alone.

In a part, runs start in buckets by q-gram.  Buckets of one document are done.
Those of the others are refined: places are sorted by their own bucket and by
that of a later offset, which makes buckets of strings twice as long, and the
next step sorts by the numbers of these.  Places that no other document shares
drop out on the way.  The least document id of each last bucket keeps its string.

Runs that repeat inside a task are settled there, so a passage of very many
documents reaches its part once a task.  A q-gram that very many different
contexts share does make a large bucket; longer q-grams make those rarer, at
the price of more runs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.text_arrays import mix, row_slices, text_bytes

WIDTH = 50
_GRAM = 12
#: From buckets of two q-grams on: how far the later place lies, and how long strings are then.
_REFINEMENTS = ((2 * _GRAM, 4 * _GRAM), (WIDTH - 4 * _GRAM, WIDTH))
_WINDOWS = WIDTH - _GRAM + 1  # q-grams in a string, and the most windows in a run
_LONGEST = WIDTH + _WINDOWS - 1
_SLICE_BYTES = 1 << 20
_PART_BYTES = 10 << 20
_RUNS_AT_ONCE = 5_000
_SLOT_BITS = 19
_MOST_PARTITIONS = 20_000  # beyond them a task works through several parts, one at a time

_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
#: Breaks ties between equal q-grams, so that runs in repetitive text stay long.
_TIES = np.random.default_rng(0).permutation(64).astype(np.uint64)

ROUTED_SCHEMA = "part int, doc_ids binary, keys binary, rows binary, starts binary, counts binary, text binary"
SPAN_SCHEMA = "span_doc long, first long, last long"
RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _longer(ids: np.ndarray, step: int) -> np.ndarray:
    """Bucket identifiers of longer strings, from those at each offset and ``step`` bytes later."""
    return ids[:-step] * _FACTORS[step] + ids[step:]


def _gram_ids(text: np.ndarray) -> np.ndarray:
    """Bucket identifiers of the q-grams at every offset."""
    ids = _BYTES[text]
    for step in (1, 2, 4, 4):
        ids = _longer(ids, step)
    return ids


def _full_ids(half: np.ndarray) -> np.ndarray:
    """Bucket identifiers of strings of the full width from those of 24 bytes."""
    return _longer(_longer(half, 24), 2)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def runs(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, least q-gram and identifier of the whole string, of each run."""
    if len(text) < WIDTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    grams = _gram_ids(text)
    order = (mix(grams) & ~np.uint64(63)) | _TIES[np.arange(len(grams)) & 63]
    least = _least(order, _WINDOWS)
    valid = np.ones(len(least), bool)
    ends = offsets[1:]
    for back in range(1, WIDTH):
        at = ends - back
        valid[at[(at >= 0) & (at < len(valid)) & (at >= offsets[:-1])]] = False
    new = valid.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~valid[:-1]
    starts = np.flatnonzero(new)
    count = np.diff(np.concatenate([[0], np.cumsum(valid)])[np.concatenate([starts, [len(valid)]])])
    wide = _full_ids(_longer(grams, 12))
    # The first and last strings of a run hold all its text, but only its length says how they overlap.
    whole = mix(wide[starts] + count.astype(np.uint64)) + wide[starts + count - 1] * _FACTORS[63]
    return starts, count, least[starts] >> np.uint64(6), whole


def _bytes_at(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The strings of up to ``_LONGEST`` bytes at ``starts``, one after the other."""
    padded = np.concatenate([text, np.zeros(_LONGEST, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, _LONGEST)[starts]
    return rows[np.arange(_LONGEST) < lengths[:, None]]


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal keys together, and where each group starts in it."""
    order = np.argsort(keys)
    keys = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])


def _spread(values: np.ndarray, heads: np.ndarray, total: int) -> np.ndarray:
    return np.repeat(values, np.diff(np.concatenate([heads, [total]])))


def _squeeze(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(values.tobytes())


def _restore(squeezed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(squeezed), kind)


def _route(batch: pa.RecordBatch, parts: int) -> Iterator[tuple]:
    """What each part gets of a batch of documents: its runs, with text, and runs that are settled already."""
    ids = batch.column(0).to_numpy()
    data, offsets = text_bytes(batch.column(1))
    found = []
    for first, last in row_slices(offsets, _SLICE_BYTES):
        begin, end = offsets[first], offsets[last]
        for at in range(begin, end, _SLICE_BYTES):  # more than once for a long row alone
            text = data[at : min(end, at + _SLICE_BYTES + WIDTH - 1)]
            bounds = np.clip(offsets[first : last + 1] - at, 0, len(text))
            starts, count, key, whole = runs(text, bounds)
            found.append((starts + at, count, key, whole))
    if not found:
        return
    starts, count, key, whole = (np.concatenate(x) for x in zip(*found, strict=True))
    row = np.searchsorted(offsets, starts, "right") - 1
    order, heads = _groups(whole)
    known = np.zeros(len(starts), bool)
    if len(heads):
        known[order] = ids[row[order]] > _spread(np.minimum.reduceat(ids[row[order]], heads), heads, len(order))
    part = np.where(known, row % parts, key % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((starts, known, part))
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(bounds)).tolist():
        own = order[bounds[p] : bounds[p + 1]]
        sent = own[~known[own]]
        used, rows = np.unique(row[own], return_inverse=True)
        keys = (key[sent] // np.uint64(parts)).astype(np.uint32) & np.uint32(0xFFFFFF)  # enough to tell a part's buckets apart
        text = _bytes_at(data[starts[sent[0]] : starts[sent[-1]] + _LONGEST], starts[sent] - starts[sent[0]], count[sent] + WIDTH - 1) if len(sent) else keys
        columns = (ids[used], keys, rows.astype(np.uint32), np.diff(starts[own] - offsets[row[own]], prepend=0).astype(np.uint32), count[own].astype(np.uint8), text)
        yield p, *map(_squeeze, columns)


def _repeated_windows(text: np.ndarray, starts: np.ndarray, count: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For the windows of some runs, one after the other, whether a lesser document has their string.

    ``text`` holds the runs' bytes one after the other.  Every place points to
    the bucket of the string that starts there, at first that of its q-gram.
    Sorting places by their own bucket and that of a later place gives buckets
    of longer strings, whose numbers the next step sorts by.  Places whose
    bucket has one document point nowhere, which ends all strings over them.
    """
    size = count + WIDTH - 1
    left = np.repeat((starts + size).astype(np.int32), size) - np.arange(len(text), dtype=np.int32)
    doc = np.repeat(doc, size)
    key = _longer(_gram_ids(text), _GRAM)
    # Most windows hold a part that stands nowhere else; only the places of the others need sorting.
    slot = (key >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
    again = np.bincount(slot, minlength=1 << _SLOT_BITS)[slot] > 1
    parts = (0, WIDTH - 4 * _GRAM, 2 * _GRAM, WIDTH - 2 * _GRAM)
    windows = left >= WIDTH
    open_windows = windows[: len(text) - WIDTH + 1].copy()
    for part in parts:
        open_windows &= again[part : part + len(open_windows)]
    needed = np.zeros(len(key), bool)
    for part in parts:
        needed[part : part + len(open_windows)] |= open_windows
    at = np.flatnonzero(needed)
    key = key[at]
    pointer = np.zeros(len(text), np.uint32)
    repeated = np.zeros(len(text), bool)
    for step, width in (*_REFINEMENTS, (0, 0)):
        order, heads = _groups(key)
        if not len(heads):
            break
        at = at[order]
        own = doc[at]
        least = np.minimum.reduceat(own, heads)
        if not width:
            repeated[at] = own > _spread(least, heads, len(at))
            break
        shared = least != np.maximum.reduceat(own, heads)
        number = _spread(np.where(shared, np.arange(1, len(heads) + 1, dtype=np.uint32), np.uint32(0)), heads, len(at))
        at, number = at[number > 0], number[number > 0]
        pointer[:] = 0
        pointer[at] = number
        long = left[at] >= width
        at, number = at[long], number[long]
        later = pointer[at + step]
        at, key = at[later > 0], ((number.astype(np.uint64) << np.uint64(32)) | later)[later > 0]
    return repeated[windows]


def _judge(table: pa.Table) -> pa.Table:
    """Byte spans of one part's documents whose strings a lesser document has."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    held = []
    for blob in table.to_pylist():
        ids, keys = _restore(blob["doc_ids"], np.int64), _restore(blob["keys"], np.uint32)
        doc = ids[_restore(blob["rows"], np.uint32)]
        starts, count = np.cumsum(_restore(blob["starts"], np.uint32), dtype=np.uint32).astype(np.int64), _restore(blob["counts"], np.uint8).astype(np.int64)
        n = len(keys)
        found.append((doc[n:], starts[n:], starts[n:] + count[n:] + WIDTH - 1))
        held.append((keys, doc[:n], starts[:n], count[:n], _restore(blob["text"], np.uint8) if n else np.zeros(0, np.uint8)))
    key, doc, starts, count, text = (np.concatenate(x) for x in zip(*held, strict=True))
    at = np.cumsum(count + WIDTH - 1) - count - WIDTH + 1
    order, heads = _groups(key)
    if len(heads):
        own = doc[order]
        shared = _spread(np.minimum.reduceat(own, heads) != np.maximum.reduceat(own, heads), heads, len(own))
        order, group = order[shared], _spread(heads, heads, len(own))[shared]
        a = 0
        while a < len(order):
            b = int(np.searchsorted(group, group[min(a + _RUNS_AT_ONCE, len(group)) - 1], "right"))
            some, a = order[a:b], b
            length = count[some] + WIDTH - 1
            again = _repeated_windows(_bytes_at(text, at[some], length), np.cumsum(length) - length, count[some], doc[some])
            run = np.repeat(np.arange(len(some)), count[some])
            before = np.concatenate([[False], again[:-1] & (run[1:] == run[:-1])])
            after = np.concatenate([again[1:] & (run[1:] == run[:-1]), [False]])
            place = np.arange(len(run)) - (np.cumsum(count[some]) - count[some])[run] + starts[some][run]
            first, last = again & ~before, again & ~after
            found.append((doc[some][run[first]], place[first], place[last] + WIDTH))
    return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], ["span_doc", "first", "last"])


def _cut(text: bytes, spans: list[dict] | None) -> tuple[int, int, bytes]:
    """Bytes removed, maximal removed runs, and what is left."""
    kept, removed, count, at = [], 0, 0, 0
    end = -1
    for first, last in sorted((s["first"], s["last"]) for s in spans or ()):
        first, last = max(first, end), min(last, len(text))
        if last <= first:
            continue
        count += first > end or end < 0
        kept.append(text[at:first])
        removed, at, end = removed + last - first, last, last
    return removed, count, b"".join([*kept, text[at:]])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", with_text: bool = False) -> DataFrame:
    """Each document without the bytes that lie in a 50-byte string of a document with a lesser id.

    Strings are judged on the texts as they come, not on what is left of
    them, and never cross documents; overlapping strings count.  Returns the
    sizes, the number of maximal removed runs and the SHA-256 of the bytes
    left; with ``with_text`` also those bytes, as ``kept``.  A null text is
    empty.  Rows without an id are returned whole and remove nothing.  Rows
    with one id must hold the same text.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / _PART_BYTES))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in ROUTED_SCHEMA.split(", ")]
        kinds = [pa.int32(), *[pa.binary()] * 6]
        for batch in batches:
            for row in _route(batch, parts):
                yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds, strict=True)], names)

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            small = [pack.compress(x.as_buffer() if x.is_valid else b"") for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(small, pa.binary())], ["doc_id", "small"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for small, spans in zip(batch.column(1), batch.column(2), strict=True):
                whole = unpack.decompress(small.as_buffer())
                removed, count, kept = _cut(whole, spans.as_py())
                rows.append((len(whole), removed, count, hashlib.sha256(kept).hexdigest(), *[kept] * with_text))
            names = [c.split()[0] for c in RESULT_SCHEMA.split(", ")] + ["kept"] * with_text
            columns = zip(*rows, strict=True) if rows else [[]] * (len(names) - 1)
            kinds = [pa.int64()] * 3 + [pa.string()] + [pa.binary()] * with_text
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names)

    routed = texts.dropna(subset=["doc_id"]).mapInArrow(route, ROUTED_SCHEMA)
    # Part numbers are partitions, so that no task gets several parts by chance.
    spans = routed.repartitionById(min(parts, _MOST_PARTITIONS), "part").groupBy("part").applyInArrow(_judge, SPAN_SCHEMA)
    by_doc = spans.groupBy("span_doc").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    small = texts.mapInArrow(squeeze, "doc_id long, small binary")
    joined = small.join(by_doc, F.col("doc_id") == F.col("span_doc"), "left").select("doc_id", "small", "spans")
    return joined.mapInArrow(cut, RESULT_SCHEMA + ", kept binary" * with_text)
