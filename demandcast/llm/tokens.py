"""Token ids of whole text columns with the ``tokenizers`` library.

Words repeat far more often than texts do, so each distinct word is encoded
once per task slice and remembered by the worker; the ids of the texts are
then put together from those of their words.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from demandcast.llm.text_arrays import LOWER, WHITESPACE, row_slices, text_bytes

_SLICE_BYTES = 6 << 20
_REMEMBERED_WORDS = 600_000
_LETTERS = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
_STOPS = np.isin(np.arange(256), list(b".,"))


def default_vocabulary() -> str:
    """Path of the word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@functools.cache
def _load(path: str) -> tuple[Tokenizer, dict[str, bytes]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path), {}


def _word_ids(path: str, words: list[str]) -> list[bytes]:
    tokenizer, known = _load(path)
    if len(known) > _REMEMBERED_WORDS:
        recent = {w: known[w] for w in words if w in known}
        known.clear()
        known.update(recent)
    new = [w for w in words if w not in known]
    for at in range(0, len(new), 10_000):
        some = new[at : at + 10_000]
        encoded = tokenizer.encode_batch_fast(some, add_special_tokens=False)
        known.update(zip(some, (array("I", x.ids).tobytes() for x in encoded), strict=True))
    return [known[w] for w in words]


def token_ids(column: pa.Array, path: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a string column: first row, ids of all its rows, and offsets between the rows' ids.

    The vocabulary must ignore case, and split at white space and between a
    letter and a stop or comma after it, as those with word ends do.  Null
    texts have no ids.
    """
    data, offsets = text_bytes(column)
    for first, last in row_slices(offsets, _SLICE_BYTES):
        own, text = offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        inside = ~WHITESPACE[text]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | (_STOPS[text[1:]] & _LETTERS[text[:-1]])
        heads = own[:-1][own[:-1] < own[1:]]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        bounds = np.concatenate([[0], np.cumsum(inside, dtype=np.int32)])[np.concatenate([starts, [len(text)]])]
        letters = text[inside]
        letters[bounds[:-1]] = LOWER[letters[bounds[:-1]]]  # words at the start of a sentence are no new words
        packed = pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(letters)
        ).dictionary_encode()
        by_word = _word_ids(path, packed.dictionary.to_pylist())
        sizes = np.fromiter(map(len, by_word), np.int64, len(by_word)) // 4
        flat, at = np.frombuffer(b"".join(by_word), np.uint32), np.cumsum(sizes) - sizes
        word = packed.indices.to_numpy()
        ends = np.cumsum(sizes[word])
        total = int(ends[-1]) if len(ends) else 0
        ids = flat[np.repeat(at[word] - ends + sizes[word], sizes[word]) + np.arange(total)]
        yield first, ids, np.concatenate([[0], ends])[np.searchsorted(starts, own)]
