"""Vectorized word and shingle hashes over the UTF-8 bytes of many texts at once.

A word is a run of bytes other than space and the control characters 9-13, so
``[^\\x20\\x09-\\x0D]+`` of the decoded text. Words are named by 64-bit hashes:
every byte gives a random value, weighted by its place in the word, and the sum
is mixed. Two different words agree by chance once in 2**64 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20  # text handled by one set of NumPy arrays
_MULT = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
#: Space and every ASCII character that is neither a letter nor a digit.
PUNCTUATION = SPACE | np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_BYTE_VALUE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, _BASE, np.uint64))])[:n]


_POWERS = _powers(1024)


@dataclass
class Texts:
    """Consecutive texts as one byte array; text ``k`` is ``data[starts[k]:starts[k + 1]]``."""

    first: int  # position of the first text in its batch
    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1


@dataclass
class Words:
    """The words of some texts, in order: hash, byte range and number of their text."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray  # words of text k are first[k]:first[k + 1]


def chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``chunk_bytes``; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chunk_bytes, "right")) - 1)
        yield Texts(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def find_words(texts: Texts, fold_case: bool = False, between: np.ndarray = SPACE, prefix: int = 0) -> Words:
    """Locate and hash every word; ``fold_case`` reads A-Z as a-z.

    ``between`` marks the bytes that separate words. With ``prefix``, the hash
    covers only that many first characters of each word.
    """
    n = len(texts.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~between[texts.data]
    begins = inside[1:] & ~inside[:-1]  # byte k starts a word
    ends = inside[:-1] & ~inside[1:]  # byte k follows a word
    cuts = texts.starts[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a text's end also ends a word
    begins[cuts] = True
    ends[cuts] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    first = np.searchsorted(start, texts.starts)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    if not len(start):
        return Words(np.zeros(0, np.uint64), start, end, text, first)
    length = end - start
    kept = inside[1:-1]
    place = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    powers = _POWERS if length.max() <= len(_POWERS) else _powers(int(length.max()))
    value = (_FOLDED_VALUE if fold_case else _BYTE_VALUE)[texts.data[kept]] * powers[place]
    if prefix:
        char = np.cumsum((texts.data[kept] & 0xC0) != 0x80)
        value[char - np.repeat(char[np.cumsum(length) - length], length) >= prefix] = 0
    return Words(mix(np.add.reduceat(value, np.cumsum(length) - length)), start, end, text, first)


def hash_words(words: list[str], fold_case: bool = False) -> np.ndarray:
    """The hashes that :func:`find_words` gives these single words."""
    return find_words(next(chunks(pa.array([" ".join(words)]))), fold_case).hash if words else np.zeros(0, np.uint64)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``size`` words within one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _MULT + words.hash[k:k + n]
    at = np.flatnonzero(words.text[:n] == words.text[size - 1:])
    return mix(total[at]), at


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text as one sorted array with offsets.

    A text with fewer than ``size`` words has its whole sequence as its one
    shingle; a text without words has none.
    """
    shingle, at = windows(words, size)
    text = words.text[at]
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            whole[has] = whole[has] * _MULT + words.hash[words.first[short[has]] + k]
        whole = mix(whole + counts[short].astype(np.uint64))
        shingle, text = np.concatenate([shingle, whole]), np.concatenate([text, short])
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
    shingle, text = shingle[new], text[new]
    return shingle, np.searchsorted(text, np.arange(len(counts) + 1))
