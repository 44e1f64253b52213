"""Token ids of whole texts with a public word tokenizer, at the cost of its distinct parts of words.

The tokenizer drops white space and never joins words across it, so the ids of a text are those
of its words one after the other. It also lower-cases words and cuts them into runs of letters, single
digits and runs of other marks. For most words a block is cut all at once; each part is encoded once per
worker and then looked up.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from mentionscope.llm.words import LOWER, NOT_SPACE, Block, span_hashes, text_blocks

#: Parts of words that a worker remembers before it starts anew.
REMEMBERED = 250_000
#: Texts are taken in larger blocks than elsewhere, as each block looks up its distinct parts.
BLOCK_BYTES = 1 << 19

#: What a byte of a plain word belongs to. Plain words have ASCII characters and Latin-1 letters, whose first byte
#: is 0xC3. The tokenizer itself cuts words with others, and those with an apostrophe, which may begin a part like 's.
_LETTERS, _DIGIT, _MARKS, _NOT_PLAIN = range(4)


def _kind(byte: int) -> int:
    if 0x80 <= byte < 0xC0 or byte == 0xC3 or chr(byte).isalpha() and byte < 0x80:
        return _LETTERS
    if chr(byte) in "0123456789":
        return _DIGIT
    return _MARKS if 0x20 < byte < 0x7F and chr(byte) != "'" or not NOT_SPACE[byte] else _NOT_PLAIN


_KIND = np.array([_kind(b) for b in range(256)], dtype=np.uint8)

#: Byte-level vocabularies write a byte as its Latin-1 character, and the unprintable ones from U+0100 on.
_UNPRINTABLE = [b for b in range(256) if b <= 0x20 or 0x7F <= b <= 0xA0 or b == 0xAD]
_BYTE_NAMES = np.arange(256, dtype="<u4")
_BYTE_NAMES[_UNPRINTABLE] = 256 + np.arange(len(_UNPRINTABLE))


def _parts(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The block's bytes with plain words in lower case, which bytes lie in other words, and where parts begin and
    end. A word that is not plain is one part."""
    data, kind = LOWER[block.data], _KIND[block.data]
    second = np.flatnonzero(block.data == 0xC3) + 1
    letter = data[second]
    kind[second[(letter == 0x97) | (letter == 0xB7)]] = _NOT_PLAIN  # the signs for times and divided by
    data[second[letter < 0x9F]] += 0x20
    odd = np.concatenate(([0], np.cumsum(kind == _NOT_PLAIN)))
    odd = odd[block.ends] > odd[block.starts]
    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[block.starts[odd]] += 1
    change[block.ends[odd]] -= 1
    whole = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    data[whole] = block.data[whole]

    begins = kind == _DIGIT
    begins[1:] |= kind[1:] != kind[:-1]
    begins &= NOT_SPACE[block.data] & ~whole
    begins[block.starts] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts, len(data))[1:]
    ends[np.append(np.searchsorted(starts, block.starts[1:]), len(starts))[: len(block.ends)] - 1] = block.ends
    return data, whole, starts, ends


class WordTokenizer:
    """Ids of parts of words, remembered by the parts' hashes."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.parts: dict[int, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of one text as little-endian 32-bit numbers."""
        return b"".join(self.ids(block)[0].tobytes() for block in text_blocks(pa.array([text])))

    def ids(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block's documents, and where each document's begin (one more than there are)."""
        if len(self.parts) > REMEMBERED:
            self.parts.clear()
        data, whole, starts, ends = _parts(block)
        hashes, first, place = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        known = list(map(self.parts.get, hashes.tolist()))
        new = [i for i, ids in enumerate(known) if ids is None]
        if new:
            names, at = _BYTE_NAMES[data].tobytes().decode("utf-32-le"), first[new]
            for i, start, end, odd in zip(new, starts[at].tolist(), ends[at].tolist(), whole[starts[at]].tolist(), strict=True):
                if odd:
                    ids = self.tokenizer.encode(data[start:end].tobytes().decode(), add_special_tokens=False).ids
                else:
                    ids = [token.id for token in self.model.tokenize(names[start:end])]
                known[i] = self.parts[int(hashes[i])] = array("I", ids).tobytes()
        sizes = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // 4
        flat, begins = np.frombuffer(b"".join(known), dtype="<u4"), np.cumsum(sizes) - sizes
        counts = sizes[place]
        after = np.concatenate(([0], np.cumsum(counts)))
        return (flat[np.repeat(begins[place] - after[:-1], counts) + np.arange(after[-1])],
                after[np.searchsorted(starts, block.bounds)])


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """This worker's tokenizer for a vocabulary file."""
    return WordTokenizer(path)
