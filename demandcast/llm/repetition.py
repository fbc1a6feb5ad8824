"""Quality rules on how much a document repeats itself.

A suffix array over the words of each document, with the longest common
prefixes of neighbouring suffixes, finds every maximal repeated substring.
The spans of those with enough words are united; a document is rejected when
they cover too much of it or when one of them is too long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from demandcast.llm.text_arrays import WHITESPACE, mix, row_slices, row_sums, span_hashes, text_bytes, word_spans

_SLICE_BYTES = 4 << 20
_BLANK = b" \t\n\x0b\x0c\r"
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat")


@dataclass(frozen=True)
class Limits:
    """What a kept document may have at most, or must have at least."""

    min_words: int = 50
    max_repeat_share: float = 0.5  # words in 3-word windows that occur twice or more
    repeat_words: int = 10  # a repeated substring counts from this many words on
    max_covered_share: float = 0.3  # words inside such substrings
    max_longest_share: float = 0.2  # words of the longest repeated substring


def longest_repeats(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest substring from there that occurs again in its row.

    Suffixes are sorted by prefix doubling; only those that still share their
    prefix with another one are sorted again.  The ranks of every step then
    give the common prefix of neighbours in the suffix array.
    """
    n = len(symbols)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    end = offsets[1:][row]
    key = mix(symbols + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    suffixes, slots = np.arange(n), np.arange(n)
    order, rank, ranks = np.empty(n, np.int64), np.zeros(n, np.int64), []
    while len(slots):
        by_key = np.argsort(key)
        suffixes, key = suffixes[by_key], key[by_key]
        order[slots] = suffixes
        head = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.concatenate([head, [len(key)]]))
        rank[suffixes] = np.repeat(slots[head], size)
        ranks.append(rank.astype(np.int32))
        again = np.repeat(size > 1, size)
        slots, suffixes = slots[again], suffixes[again]
        known = 1 << (len(ranks) - 1)  # words that suffixes of one rank have in common
        later = suffixes + known
        follows = np.where(later < end[suffixes], rank[np.minimum(later, n - 1)] + 1, 0)
        key = (rank[suffixes].astype(np.uint64) << np.uint64(32)) | follows.astype(np.uint64)
    shared = np.flatnonzero(ranks[0][order[:-1]] == ranks[0][order[1:]])
    left, right = order[shared], order[shared + 1]
    common = np.zeros(len(shared), np.int64)
    for step in range(len(ranks) - 1, -1, -1):
        a, b = left + common, right + common
        inside = (a < end[left]) & (b < end[right])
        same = inside & (ranks[step][np.minimum(a, n - 1)] == ranks[step][np.minimum(b, n - 1)])
        common += same.astype(np.int64) << step
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def _covered(longest: np.ndarray, offsets: np.ndarray, least: int, width: int | None = None) -> np.ndarray:
    """Words per row inside repeated substrings of ``least`` words; ``width`` takes only so many of each."""
    starts = np.flatnonzero(longest >= least)
    stops = starts + (longest[starts] if width is None else width)
    depth = np.bincount(starts, minlength=len(longest) + 1) - np.bincount(stops, minlength=len(longest) + 1)
    return row_sums(np.cumsum(depth)[:-1] > 0, offsets)


def _repeated_lines(text: bytes) -> int:
    lines = text.split(b"\n")
    if len(lines) == len(set(lines)):
        return 0
    lines = [line for line in lines if line.strip(_BLANK)]
    return len(lines) - len(set(lines))


def measure(column: pa.Array, limits: Limits) -> dict[str, np.ndarray]:
    """The measures of every text in a string column, by name."""
    data, offsets = text_bytes(column)
    parts = []
    for first, last in row_slices(offsets, _SLICE_BYTES):
        own = offsets[first : last + 1] - offsets[first]
        text = data[offsets[first] : offsets[last]]
        starts, ends, words = word_spans(text, own, ~WHITESPACE)
        longest = longest_repeats(span_hashes(text, starts, ends), words)
        top = np.zeros(last - first, np.int64)
        np.maximum.at(top, np.repeat(np.arange(last - first), np.diff(words)), longest)
        parts.append(
            [
                np.diff(words),
                row_sums(~WHITESPACE[text] & ((text & 0xC0) != 0x80), own),
                row_sums(_SYMBOLS[text], own),
                np.array([_repeated_lines(text[a:b].tobytes()) for a, b in zip(own[:-1], own[1:], strict=True)], np.int64),
                _covered(longest, words, 3, 3),
                _covered(longest, words, limits.repeat_words),
                top,
            ]
        )
    columns = [np.concatenate(x) for x in zip(*parts, strict=True)] or [np.zeros(0, np.int64)] * len(MEASURES)
    return dict(zip(MEASURES, columns, strict=True))


def judge(m: dict[str, np.ndarray], limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """Whether each text fails the base rules, and whether it is kept."""
    n = m["n_words"]
    failed = (n < limits.min_words) | (m["n_repeat_words"] > limits.max_repeat_share * n)
    repeats = (m["n_covered_words"] > limits.max_covered_share * n) | (m["longest_repeat"] > limits.max_longest_share * n)
    return failed, ~failed & ~repeats


def with_quality(
    docs: DataFrame, text: str = "text", out: str = "quality", carry: list[str] | None = None, limits: Limits | None = None
) -> DataFrame:
    """``carry`` (default: every column) and a struct ``out`` with the measures, ``base_failed`` and ``kept``.

    The work is done where a row lies, so nothing is shuffled and no group of
    rows can be too large.  A null or empty text has no words and fails the
    base rules.  Repeated rows are judged alike.  ``out`` must not be the name
    of a carried column.  A text is held whole, with about 100 bytes of working
    memory for each of its words.
    """
    limits = limits or Limits()
    carry = docs.columns if carry is None else carry
    source = docs.select(*[docs[c] for c in carry], docs[text].alias("_judged_text"))
    verdict = [T.StructField(c, T.LongType()) for c in MEASURES]
    verdict += [T.StructField(c, T.BooleanType()) for c in ("base_failed", "kept")]
    schema = T.StructType([*source.schema.fields[:-1], T.StructField(out, T.StructType(verdict))])

    def assess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = measure(batch.column(batch.num_columns - 1), limits)
            failed, kept = judge(m, limits)
            struct = pa.StructArray.from_arrays(
                [pa.array(x) for x in (*m.values(), failed, kept)], [*m, "base_failed", "kept"]
            )
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], struct], [*carry, out])

    return source.mapInArrow(assess, schema)
