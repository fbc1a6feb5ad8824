"""Find licence texts in documents, whole or in parts.

The words of all licence templates make one generalised suffix automaton: each
of its states stands for word sequences that end at the same places of the
templates.  A document is streamed through it word by word, which gives the
matching statistics: how many words up to each one stand together in some
template, and where there.  Long matches that follow each other in the document
and in a template alike are chained, with gaps where words were changed, and a
chain that covers enough of a template makes the text carry its label.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.license_texts import PHRASES, TEMPLATES
from demandcast.llm.text_arrays import LOWER, row_slices, span_hashes, text_bytes, word_spans

#: 0-9, a-z and every byte of a character beyond ASCII.
_WORD = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
_SLICE_BYTES = 4 << 20

SPAN = "struct<label: string, first_word: long, last_word: long, covered: double>"
RESULT_SCHEMA = (
    "doc_id long, n_words long, n_phrases long, first_word long, last_word long, "
    f"phrase_labels array<string>, labels array<string>, score double, spans array<{SPAN}>"
)


@dataclass(frozen=True)
class Limits:
    """What makes a match long, and a chain of matches a licence."""

    match_words: int = 4  # words that a match must have to be chained
    gap_words: int = 12  # words of a document between two matches of a chain
    covered: float = 0.6  # of the template's words


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, and each row's first word."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, first_words = word_spans(data, offsets, _WORD)
    return span_hashes(data, starts, ends), first_words


class TemplateAutomaton:
    """The generalised suffix automaton of some word sequences."""

    def __init__(self, phrases: Sequence[tuple[str, str]], templates: Sequence[tuple[str, str]], match_words: int):
        texts = [p for p, _ in phrases] + [t for _, t in templates]
        hashes, offsets = _words(pa.array(texts, pa.string()))
        self.words, numbers = np.unique(hashes, return_inverse=True)
        self.labels = [label for label, _ in templates]
        self.phrase_labels = [label for _, label in phrases]
        self.sizes = np.diff(offsets)[len(phrases) :].tolist()
        self.following: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        sequences = [numbers[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        ends: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, sequence in enumerate(sequences):
            state = 0
            for at, word in enumerate(sequence):
                state = self._extend(state, word)
                ends[state].append((number, at + 1))
        self.shortest = min([match_words, *(len(s) for s in sequences[: len(phrases)] if s)])
        pairs = {(a, b) for s in sequences for a, b in zip(s, s[1:])}
        self.pairs = np.unique(np.array([a * len(self.words) + b for a, b in pairs], np.int64))
        # A state ends wherever those that it is the link of do.
        places: list[list[tuple[int, int]]] = [[] for _ in self.length]
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            places[state] += ends.get(state, ())
            places[self.link[state]] += places[state]
        first = len(phrases)
        self.places = [[(n - first, end) for n, end in p if n >= first] if size >= match_words else [] for p, size in zip(places, self.length)]
        # The phrases that end where a state does: its own and those of its link, which are shorter.
        self.phrases: list[tuple[tuple[int, int], ...]] = [()] * len(self.length)
        own = defaultdict(list)
        for number, sequence in enumerate(sequences[:first]):
            if sequence:
                own[self._state_of(sequence)].append((len(sequence), number))
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self.phrases[state] = (*own.get(state, ()), *self.phrases[self.link[state]])

    def _state_of(self, sequence: list[int]) -> int:
        state = 0
        for word in sequence:
            state = self.following[state][word]
        return state

    def _add(self, length: int, following: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.following.append(following)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of ``state``'s longest string and ``word``, apart from longer strings that end alike."""
        target = self.following[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.following[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.following[state].get(word) == target:
            self.following[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, word: int) -> int:
        if word in self.following[state]:
            return self._split(state, word)
        new = self._add(self.length[state] + 1, {}, 0)
        while state >= 0 and word not in self.following[state]:
            self.following[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def statistics(self, sequence: list[int]) -> Iterator[tuple[int, int]]:
        """For each word, the length of the longest match that ends there, and its state."""
        state = length = 0
        for word in sequence:
            while state and word not in self.following[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.following[state]:
                state = self.following[state][word]
                length += 1
            yield length, state


def chain_matches(matches: list[tuple[int, int, int]], gap_words: int) -> tuple[int, int, int]:
    """Words of a template that the best chain of matches covers, and the chain's first and last word.

    A match is its first word in the document, that in the template, and its
    words; matches come in document order.  For each end in the template only
    the best chain so far can matter, so there are no more of them than the
    template has words.  Overlaps count once.
    """
    chains: dict[int, tuple[int, int, int]] = {}  # end in the template: covered, first and last word in the document
    best = (0, 0, 0)
    for at, place, size in matches:
        found = (size, at, at + size - 1)
        for end, (covered, first, last) in list(chains.items()):
            if at - last - 1 > gap_words:
                del chains[end]
                continue
            new = size - max(0, last + 1 - at, end - place)
            if new > 0 and first < at:
                found = max(found, (covered + new, first, at + size - 1), key=lambda chain: (chain[0], chain[1]))
        if place + size not in chains or chains[place + size][0] <= found[0]:
            chains[place + size] = found
        best = max(best, found, key=lambda chain: chain[0])
    return best


def _scan(automaton: TemplateAutomaton, limits: Limits, words: np.ndarray, first_words: np.ndarray) -> dict[int, tuple[list, dict]]:
    """By row, the phrases that stand in it and the long matches with each template.

    Words that no two neighbours of a template make end every longer match, so
    only the runs between them are streamed.
    """
    number = np.searchsorted(automaton.words, words)
    number[number == len(automaton.words)] = 0
    known = automaton.words[number] == words if len(automaton.words) else np.zeros(len(words), bool)
    joined = known[:-1] & known[1:]
    pairs = number[:-1][joined] * len(automaton.words) + number[1:][joined]
    joined[joined] = np.isin(pairs, automaton.pairs)
    inner = first_words[(first_words > 0) & (first_words < len(words))]
    joined[inner - 1] = False
    begins, ends = known.copy(), known.copy()
    begins[1:] &= ~joined
    ends[:-1] &= ~joined
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    long = stops - starts >= automaton.shortest
    starts, stops = starts[long], stops[long]
    rows = np.searchsorted(first_words, starts, "right") - 1
    found: dict[int, tuple[list, dict]] = {}
    for row, start, stop in zip(rows.tolist(), starts.tolist(), stops.tolist(), strict=True):
        offset = start - int(first_words[row])
        before, held = 0, 0
        for at, (length, state) in enumerate([*automaton.statistics(number[start:stop].tolist()), (0, 0)], offset):
            if length <= before and before >= limits.match_words:  # the match before cannot grow
                matches = found.setdefault(row, ([], defaultdict(list)))[1]
                for template, end in automaton.places[held]:
                    matches[template].append((at - before, end - before, before))
            for size, phrase in automaton.phrases[state]:
                if size <= length:
                    found.setdefault(row, ([], defaultdict(list)))[0].append((at + 1 - size, phrase))
            before, held = length, state
    return found


def scan_licenses(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    phrases: Sequence[tuple[str, str]] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    limits: Limits | None = None,
) -> DataFrame:
    """The licence phrases and texts that each document holds.

    Words are runs of letters, digits and characters beyond ASCII; case does
    not matter.  ``n_phrases`` counts the places of all ``phrases``, and
    ``first_word`` and ``last_word`` are the least and greatest word at which
    one starts.  ``score`` is the greatest share of a template that matches
    cover; a ``spans`` entry says where the words of a template with at least
    ``limits.covered`` stand.  ``labels`` are those of phrases and spans, each
    once and sorted.

    Documents are scanned where they lie, whole.  A null or empty text has no
    words.  Repeated rows are scanned each.  Phrases without words are never
    found.
    """
    limits = limits or Limits()
    automaton = TemplateAutomaton(phrases, [(label, wording) for label, wording in templates], limits.match_words)
    names = ["doc_id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score", "spans"]
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("covered", pa.float64())])
    kinds = [*[pa.int64()] * 4, *[pa.list_(pa.string())] * 2, pa.float64(), pa.list_(span)]

    def verdict(hits: list[tuple[int, int]], matches: dict[int, list]) -> tuple:
        spans, score = [], 0.0
        for template, places in sorted(matches.items()):
            words, first, last = chain_matches(places, limits.gap_words)
            covered = words / automaton.sizes[template]
            score = max(score, covered)
            if covered >= limits.covered:
                spans.append({"label": automaton.labels[template], "first_word": first, "last_word": last, "covered": covered})
        starts = [at for at, _ in hits]
        own = {automaton.phrase_labels[phrase] for _, phrase in hits}
        labels = own | {s["label"] for s in spans}
        return len(hits), min(starts, default=None), max(starts, default=None), sorted(own), sorted(labels), score, spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for first, last in row_slices(offsets, _SLICE_BYTES):
                part = batch.slice(first, last - first)
                words, first_words = _words(part.column(1))
                found = _scan(automaton, limits, words, first_words)
                rows = [verdict(*found.get(row, ((), {}))) for row in range(len(part))]
                columns = [np.diff(first_words), *zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names)

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(run, RESULT_SCHEMA)
