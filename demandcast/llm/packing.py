"""Pack documents into token sequences of a fixed window.

Documents are tokenised where they lie and packed in blocks of a few million
tokens, so packing needs no shuffle and grows with the number of tasks.  In a
block, whole windows are cut from long documents first.  What is left of each
falls into one of a few dozen classes of length.  Shallow combinations of these
classes that fill a window are enumerated, and non-negative least squares finds
how often to use each so that together they use up the histogram of lengths.
The counts are rounded down; documents left over are packed greedily, which
also fills the small gaps.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.text_arrays import row_slices, text_bytes
from demandcast.llm.tokens import default_vocabulary, token_ids

_BLOCK_TOKENS = 3_000_000
_SLICE_BYTES = 2 << 20
_MIDDLE_LENGTHS = 8
_CLASSES = 128
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, sequence_tokens long"
)


def combinations(lengths: np.ndarray, window: int, slack: int) -> np.ndarray:
    """Rows of (length, copies, second length, third length) that fill a window up to ``slack`` tokens.

    ``lengths`` ascend.  A second or third length of 0 stands for none.
    """
    padded = np.concatenate([[0], lengths])

    def largest(room: np.ndarray) -> np.ndarray:
        return padded[np.searchsorted(lengths, room, "right")]

    rows = []
    for copies in (np.ones_like(lengths), np.full_like(lengths, 2), window // lengths):
        room = window - lengths * copies
        a, m, room = lengths[room >= 0], copies[room >= 0], room[room >= 0]
        b = largest(room)
        rows.append(np.stack([a, m, b, largest(room - b)], axis=1))
        for share in range(1, _MIDDLE_LENGTHS + 1):
            b = largest(room * share // (_MIDDLE_LENGTHS + 1))
            rows.append(np.stack([a, m, b, largest(room - b)], axis=1))
    found = np.unique(np.concatenate(rows), axis=0)
    return found[window - (found[:, 0] * found[:, 1] + found[:, 2] + found[:, 3]) <= slack]


def repeat_counts(found: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative x that brings the lengths used by x times each combination closest to the histogram.

    Combinations join one at a time, the most useful first, and leave when
    their count would fall below zero.  So no more of them are used than there
    are lengths, and their counts are high.
    """
    uses = np.zeros((len(histogram), len(found)))
    for lengths, times in ((found[:, 0], found[:, 1]), (found[:, 2], 1), (found[:, 3], 1)):
        np.add.at(uses, (lengths, np.arange(len(found))), times)
    uses[0] = 0  # a length of 0 stands for none
    x, used = np.zeros(len(found)), np.zeros(len(found), bool)
    for _ in range(3 * len(histogram)):
        gain = np.where(used, 0, uses.T @ (histogram - uses @ x))
        if not len(gain) or gain.max() <= 1e-6 * max(1, histogram.max()):
            break
        used[gain.argmax()] = True
        while True:
            best = np.zeros(len(found))
            own = uses[:, used]
            square = own.T @ own + 1e-9 * np.eye(own.shape[1])  # some combinations are sums of others
            best[used] = np.linalg.solve(square, own.T @ histogram)
            below = used & (best <= 1e-9)
            if not below.any():
                break
            share = (x[below] / (x[below] - best[below] + 1e-12)).min()
            x += share * (best - x)
            used &= x > 1e-9
        x = best
    return x


def plan_windows(sizes: np.ndarray, window: int) -> Iterator[tuple[list[int], int]]:
    """Classes of length that fill a window together, and how often; ``sizes`` are all below the window."""
    unit = max(1, window // _CLASSES)
    histogram = np.bincount(-(-sizes // unit), minlength=window // unit + 1)
    found = combinations(np.flatnonzero(histogram), window // unit, 1)
    counts = repeat_counts(found, histogram)
    for k in np.argsort(-counts, kind="stable").tolist():
        a, copies, b, c = found[k].tolist()
        if counts[k] >= 1:
            yield [a] * copies + [x for x in (b, c) if x], int(counts[k])


def pack(sizes: np.ndarray, window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) that hold every token once and need no padding.

    Every sequence has ``window`` tokens, but for the last few, whose lengths
    are powers of two.
    """
    sequences = [[(doc, at, window)] for doc in np.flatnonzero(sizes >= window).tolist() for at in range(0, int(sizes[doc]) - window + 1, window)]
    tails = sizes % window
    unit = max(1, window // _CLASSES)
    of_class: dict[int, list[int]] = defaultdict(list)
    for doc in np.flatnonzero(tails).tolist():
        of_class[-(-int(tails[doc]) // unit)].append(doc)
    open_sequences = []
    for need, times in plan_windows(tails[tails > 0], window) if of_class else ():
        for _ in range(times):
            if any(len(of_class[x]) < need.count(x) for x in {*need}):
                break
            open_sequences.append([(doc, int(tails[doc])) for doc in (of_class[x].pop() for x in need)])
    # What is left over, longest first, fills the gaps and then windows of its own.
    left_over = sorted((int(tails[doc]), doc) for docs in of_class.values() for doc in docs)
    rest = [[doc, int(sizes[doc]) - n, n] for n, doc in left_over]

    def fill(room: int) -> list[tuple[int, int, int]]:
        pieces = []
        while room and rest:
            doc, at, n = rest[-1]
            taken = min(n, room)
            pieces.append((doc, at, taken))
            room -= taken
            if taken == n:
                rest.pop()
            else:
                rest[-1] = [doc, at + taken, n - taken]
        return pieces

    short = []
    for members in open_sequences:
        pieces = [(doc, int(sizes[doc]) - n, n) for doc, n in members]
        gap = window - sum(n for _, n in members)
        left = sum(n for _, _, n in rest[-gap:]) if gap else 0
        if left >= gap:
            sequences.append(pieces + fill(gap))
        else:
            short.append(pieces)
    rest[:0] = [list(piece) for pieces in short for piece in pieces]
    while left := sum(n for _, _, n in rest[-window:]):
        sequences.append(fill(window if left >= window else 1 << (left.bit_length() - 1)))
    return sequences


def pack_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = 4096,
    end_id: int = 2,
    vocabulary: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """A row for each piece of a document and the place that it has in a sequence.

    ``start`` counts the document's ids before the piece, ``offset`` those
    before it in the sequence; ``ids`` come along if ``with_ids`` is set.  A
    document ends with ``end_id``; a null or empty text is that id alone.
    Sequence ids are unique but not gapless.  Sequences of a power of two
    tokens, which end each block, need no padding either.
    """
    path = vocabulary or default_vocabulary()

    def block(ids: list[np.ndarray], names: list, partition: int, sequence: int) -> tuple[pa.RecordBatch, int]:
        sizes = np.array([len(x) for x in ids])
        rows = []
        for pieces in pack(sizes, window):
            offset, total = 0, sum(n for _, _, n in pieces)
            for doc, start, n in pieces:
                own = ids[doc][start : start + n]
                rows.append((names[doc], start, n, zlib.crc32(own), len(ids[doc]), (partition << 33) + sequence, offset, total, own))
                offset += n
            sequence += 1
        *columns, own = zip(*rows, strict=True)
        arrays = [pa.array(c, pa.int64()) for c in columns]
        if with_ids:
            ends = np.cumsum([0, *map(len, own)], dtype=np.int32)
            arrays.append(pa.ListArray.from_arrays(ends, np.concatenate(own).astype(np.int32)))
        names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")] + ["ids"] * with_ids
        return pa.RecordBatch.from_arrays(arrays, names), sequence

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        partition, sequence, held = context.partitionId() if context else 0, 0, 0
        ids: list[np.ndarray] = []
        names: list = []
        for part in (batch.slice(a, b - a) for batch in batches for a, b in row_slices(text_bytes(batch.column(1))[1], _SLICE_BYTES)):
            keys = part.column(0).to_pylist()
            for first, flat, offsets in token_ids(part.column(1), path):
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    ids.append(np.append(flat[a:b], np.uint32(end_id)))
                names += keys[first : first + len(offsets) - 1]
                held += len(flat)
                if held >= _BLOCK_TOKENS:
                    packed, sequence = block(ids, names, partition, sequence)
                    yield packed
                    ids, names, held = [], [], 0
        if ids:
            yield block(ids, names, partition, sequence)[0]

    rows = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    return rows.mapInArrow(run, PIECE_SCHEMA + ", ids array<int>" * with_ids)
