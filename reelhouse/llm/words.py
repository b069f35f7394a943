"""Whole columns of text as NumPy arrays of words and word hashes.

Arrow hands a task its texts as one byte buffer with offsets.  Splitting and
hashing that buffer with array operations costs a few nanoseconds a byte, so
operators built on it spend their time on their own method.  Batches are cut
into slices of bounded size first, which bounds the memory of a task however
long the texts of a batch are; only a single text longer than the bound makes
a larger slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 14

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words that end at ASCII white space only.
UNSPACED = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: Bytes of words made of ASCII letters, digits and anything beyond ASCII.
ALPHANUMERIC = (
    (_BYTES >= 0x80)
    | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
)

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def pack_low_bytes(keys: np.ndarray) -> np.ndarray:
    """The low five bytes of each 64-bit integer, a row per integer."""
    return keys.view(np.uint8).reshape(-1, 8)[:, :5]


def unpack_low_bytes(packed: bytes) -> np.ndarray:
    """The integers below 2**40 whose low five bytes follow each other in ``packed``."""
    rows = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    keys = np.zeros((len(rows), 8), np.uint8)
    keys[:, :5] = rows
    return keys.view(np.uint64).ravel()


@dataclass
class Words:
    """Words of several texts: byte spans in ``data``; text i holds words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in pieces of bounded rows and text bytes."""
    for batch in batches:
        column = batch.column(text).fill_null("")
        sizes = np.diff(np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4)) if len(column) else []
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if i > start and (held + size > SLICE_BYTES or i - start >= SLICE_ROWS):
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if len(column):
            yield batch.slice(start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offset in them; null is empty."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` in each text, with A-Z lower-cased."""
    raw, offsets = text_bytes(texts)
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = word_bytes[raw]
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(_LOWER[raw], starts, ends, np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, eight bytes at a time; equal spans get equal hashes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    length = ends - starts
    out = mix(length.astype(np.uint64) + _STEP)
    rows = np.flatnonzero((length > 0) & (length <= 64))
    at = 0
    while len(rows):
        left = np.minimum(length[rows] - at, 8)
        chunk = eight[starts[rows] + at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - left.astype(np.uint64) * np.uint64(8)))
        out[rows] = mix(out[rows] * _STEP + chunk)
        at += 8
        rows = rows[length[rows] > at]
    for i in np.flatnonzero(length > 64):
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        out[i] = np.frombuffer(digest, "<u8")[0]
    return out


def word_hashes(words: Words) -> np.ndarray:
    return hash_spans(words.data, words.starts, words.ends)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on, text borders ignored."""
    size = max(0, len(hashes) - n + 1)
    out = hashes[:size].copy()
    for k in range(1, n):
        out = mix(out * _STEP + hashes[k : k + size])
    return out


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of each text, as sorted 48-bit hashes, and each text's offset.

    A text of fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    hashes, counts = word_hashes(words), words.counts
    full = np.maximum(counts - n + 1, 0)
    text = np.repeat(np.arange(len(counts)), full)
    place = np.arange(len(text)) - np.repeat(np.cumsum(full) - full, full) + words.first[:-1][text]
    found = ngram_hashes(hashes, n)[place]
    short = np.flatnonzero((counts > 0) & (counts < n))
    whole = np.zeros(len(short), np.uint64)
    for k in range(n - 1):
        more = counts[short] > k
        whole[more] = mix(whole[more] * _STEP + hashes[words.first[:-1][short[more]] + k] + np.uint64(1))
    keys = (np.concatenate([text, short]).astype(np.uint64) << np.uint64(48)) | (
        np.concatenate([found, whole]) >> np.uint64(16)
    )
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    offsets = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64((1 << 48) - 1), offsets
