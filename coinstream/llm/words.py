"""Vectorised word hashing over Arrow text columns.

The text operators look at every word of every document. Doing that word by
word in Python costs more than all other steps together, so the helpers here
work on the raw UTF-8 buffer of an Arrow string column: a word is a run of
bytes outside ``[\\x20\\x09-\\x0D]``, and its 64-bit hash is computed for all
words of a slice with a handful of numpy passes. ASCII letters are folded to
lower case first.

Memory stays bounded: ``slices`` cuts a batch into pieces of about
``SLICE_BYTES`` of text (a single longer document is its own piece).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
_BYTE[65:91] = _BYTE[97:123]
_LONGEST_TABLE = 1 << 12
_POWER = np.cumprod(np.full(_LONGEST_TABLE, 0x2545F4914F6CDD1D, U64))


@dataclass
class Words:
    """The words of some consecutive documents.

    ``hashes`` holds one value per word in text order, ``bounds[i]:bounds[i + 1]``
    are the words of document ``i``; ``starts``/``ends`` are byte offsets into ``data``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def owner(self) -> np.ndarray:
        """Index of the document each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and document offsets of a string column; NULL reads as an empty text."""
    texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch holding about ``limit`` bytes of text each."""
    if not batch.num_rows:
        return
    _, offsets = text_buffer(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1, start + 1)
        yield batch.slice(start, stop - start)
        start = stop


def hash_words(texts: pa.Array, between: np.ndarray = _SPACE) -> Words:
    """Hash every word of every text of the column; ``between`` says which byte values separate words."""
    data, offsets = text_buffer(texts)
    inside = np.empty(len(data) + 1, bool)
    np.logical_not(between[data], out=inside[:-1])
    inside[-1] = False
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[heads]  # a text never continues the previous text's last word
    starts = np.flatnonzero(first)
    if not len(starts):
        return Words(np.zeros(0, U64), np.zeros(len(offsets), np.int64), starts, starts, data)
    last = inside[:-1].copy()
    last &= ~inside[1:]
    tails = offsets[1:][offsets[1:] > 0] - 1
    last[tails] = inside[:-1][tails]
    ends = np.flatnonzero(last) + 1
    lengths = ends - starts
    position = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else \
        np.arange(len(data)) - np.concatenate([np.zeros(starts[0], np.int64),
                                               np.repeat(starts, np.diff(np.append(starts, len(data))))])
    np.minimum(position, _LONGEST_TABLE - 1, out=position)
    if lengths.max() >= _LONGEST_TABLE:
        power = np.cumprod(np.full(int(lengths.max()) + 1, _POWER[0], U64))
        position = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
        np.minimum(position, len(power) - 1, out=position)
    else:
        power = _POWER
    values = _BYTE[data]
    values *= power[position]
    values *= inside[:-1]
    hashes = mix(np.add.reduceat(values, starts) + lengths.astype(U64))
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


_ORDER = mix(np.arange(101, 165, dtype=U64)) | U64(1)


def hash_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words, and the bounds per document.

    A document with fewer words has its whole word sequence as its only run;
    one without words has none.
    """
    counts = np.diff(words.bounds)
    full = np.maximum(counts - size + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(np.where(counts > 0, np.maximum(full, 1), 0))])
    n = len(words.hashes)
    runs = np.zeros(max(n - size + 1, 0), U64)
    for i in range(size):
        runs += words.hashes[i:n - size + 1 + i] * _ORDER[i] if len(runs) else U64(0)
    runs = mix(runs)
    out = np.empty(bounds[-1], U64)
    long_docs = full > 0
    take = np.arange(full.sum()) + np.repeat(words.bounds[:-1][long_docs] - (np.cumsum(full) - full)[long_docs],
                                             full[long_docs])
    where = np.arange(full.sum()) + np.repeat(bounds[:-1][long_docs] - (np.cumsum(full) - full)[long_docs],
                                              full[long_docs])
    out[where] = runs[take]
    for d in np.flatnonzero((counts > 0) & ~long_docs):
        own = words.hashes[words.bounds[d]:words.bounds[d + 1]]
        out[bounds[d]] = mix(np.array([(own * _ORDER[:len(own)]).sum(dtype=U64) + U64(len(own))], U64))[0]
    return out, bounds
