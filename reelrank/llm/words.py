"""Word and n-gram hashes of whole texts, computed column-wise inside Arrow batches.

Texts are cut into words by a table over their UTF-8 bytes, so every word class here may only
name ASCII characters as separators; ``A-Z`` is lower-cased.  Documents are worked on in blocks
of about a megabyte, which bounds memory whatever the batch holds (one longer text forms a block
of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0xA0761D6478BD642F)


def _table(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators, np.uint8)] = False
    return table


#: Words are runs of anything but ASCII white space.
SPACED = _table(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALNUM = _table(bytes(c for c in range(128) if not chr(c).isalnum()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@dataclass
class Block:
    """Words of the texts ``first`` to ``first + rows``; text i has ``words[bounds[i]:bounds[i+1]]``."""

    first: int
    words: np.ndarray
    bounds: np.ndarray
    text: np.ndarray  # lower-cased bytes of all texts, which begin at ``cuts``
    cuts: np.ndarray
    starts: np.ndarray  # of each word in ``text``
    ends: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def left(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return ends - np.arange(len(self.words))

    def ngrams(self, n: int) -> np.ndarray:
        """Hash of the n words from each position; only valid where ``left() >= n``."""
        return ngrams(self.words, n)

    def heads(self, size: int) -> np.ndarray:
        """Hash of each word's first ``size`` bytes, or of all if it has no more."""
        return span_hashes(self.text, self.starts, np.minimum(self.starts + size, self.ends))

    def characters(self, at: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Offsets in code points, from the beginning of its text, of byte offsets in ``text``."""
        before = np.concatenate([[0], np.cumsum((self.text & 0xC0) != 0x80)])
        return before[at] - before[self.cuts[row]]


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    out = padded[: len(words)].copy()
    for i in range(1, n):
        out = out * _STEP + padded[i : i + len(words)]
    return mix(out + np.uint64(n))


def word_blocks(texts: pa.Array, is_word: np.ndarray) -> Iterator[Block]:
    """Blocks of word hashes for a string column; NULL counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        cuts = offsets[first : last + 1] - offsets[first]
        yield _block(first, _LOWER[data[offsets[first] : offsets[last]]], cuts, is_word)
        first = last


def span_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _powers(1 << max(20, len(text).bit_length()))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up[: len(text)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def _block(first: int, text: np.ndarray, cuts: np.ndarray, is_word: np.ndarray) -> Block:
    inside = is_word[text]
    edge = np.zeros(len(text) + 1, dtype=bool)
    edge[cuts] = True
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:-1]
    end[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return Block(first, span_hashes(text, starts, ends), np.searchsorted(starts, cuts), text, cuts, starts, ends)
