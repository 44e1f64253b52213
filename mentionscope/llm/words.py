"""Words and word n-grams of whole texts as NumPy arrays.

Texts are taken in blocks of whole documents (about `BLOCK_BYTES` each, more only if one
text is longer), so the memory of a task does not follow the size of its partition. Every
word becomes a 64-bit hash of its bytes; n-grams are 64-bit hashes of n word hashes.
Null texts have no bytes and therefore no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 16

_RADIX = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_RADIX, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240630).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}

#: Bytes of words that end at ASCII white space.
NOT_SPACE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
#: Bytes of words made of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values = values * np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _powers_of(base: int, size: int) -> np.ndarray:
    """base ** 0 .. base ** (size - 1), kept between blocks."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        known = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if size <= 1 << 22:
            _powers[base] = known
    return known[:size]


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for every span of a sequence of 64-bit values."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers_of(_RADIX, len(values)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(values) + 1)[starts]
    return mix(hashes + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of data[start:end] for every span of bytes."""
    return sequence_hashes(_BYTE_VALUES[data], starts, ends)


@dataclass
class Block:
    """Consecutive documents: their bytes, and where documents and words begin and end."""

    first_row: int
    data: np.ndarray  # bytes of all texts, one after the other
    bounds: np.ndarray  # byte offsets of the documents, one more than there are
    starts: np.ndarray  # of words, in bytes
    ends: np.ndarray
    firsts: np.ndarray  # index of each document's first word, one more than there are

    @property
    def n_docs(self) -> int:
        return len(self.bounds) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.firsts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_docs), self.n_words)

    def room(self) -> np.ndarray:
        """For each word, how many words its document has from there on."""
        return np.repeat(self.firsts[1:], self.n_words) - np.arange(len(self.starts))


def text_blocks(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False,
                block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks of whole documents."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    raw = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        bounds = offsets[row : end + 1] - offsets[row]
        data = raw[offsets[row] : offsets[end]]
        yield _block(row, LOWER[data] if lower else data, bounds, word_bytes)
        row = end


def _block(row: int, data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> Block:
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][np.diff(bounds) > 0]
    begins[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    last = edges[1:] - 1
    closes[last] = inside[last]
    starts = np.flatnonzero(begins)
    return Block(row, data, bounds, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of words[i:i+n] for every i with n words from there on, over document borders too."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total, done, power, size = np.zeros(count, dtype=np.uint64), 0, words, 1
    while True:  # hashes of 1, 2, 4, ... words, joined as the binary digits of n say
        if n & size:
            total = total * np.uint64(pow(_RADIX, size, 1 << 64)) + power[done : done + count]
            done += size
        if 2 * size > n:
            return mix(total)
        power = power[:-size] * np.uint64(pow(_RADIX, size, 1 << 64)) + power[size:]
        size *= 2


def covered(marks: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of `size` words lie in a window of n words whose first word is marked."""
    change = np.zeros(size + n + 1, dtype=np.int32)
    first = np.flatnonzero(marks)
    change[first] += 1
    change[first + n] -= 1
    return np.cumsum(change[:size]) > 0
