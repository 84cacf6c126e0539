"""Vectorized word hashing over Arrow string batches.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z read as a-z. The functions work on the bytes
of a whole batch at once, so no Python string is made per word or document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
# Bytes hashed at a time; a longer text is hashed alone, whole.
BLOCK_BYTES = 1 << 20
SPACES = [9, 10, 11, 12, 13, 32]

_RNG = np.random.default_rng(20240229)
_BYTE_VALUE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
# Bytes that belong to words: all but white space, or only letters, digits and all beyond ASCII.
ANY_MARK = np.ones(256, dtype=bool)
ANY_MARK[SPACES] = False
LETTERS = np.arange(256) >= 128
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_RADIX = 0x9E3779B97F4A7C15
_RADIX_INVERSE = pow(_RADIX, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, BLOCK_BYTES) + 1
        factors = np.full(size, base, dtype=U64)
        factors[0] = 1
        table = _powers[base] = np.multiply.accumulate(factors)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array, end to end, and the offset of each text; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


class Block(NamedTuple):
    """The words of a stretch of whole texts, rows ``first`` to ``stop`` - 1 of a batch."""

    first: int
    stop: int
    data: np.ndarray  # the bytes of the texts, end to end
    hashes: np.ndarray  # one per word
    at: np.ndarray  # where each text's words start in hashes, and their number at the end
    begin: np.ndarray  # each word's first byte in data
    end: np.ndarray  # and the byte after its last


def _hash_block(first: int, stop: int, data: np.ndarray, starts: np.ndarray, kind: np.ndarray) -> Block:
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Block(first, stop, data, none.astype(U64), np.zeros(len(starts), dtype=np.int64), none, none)
    word = kind[data]
    joined = np.empty(len(data), dtype=bool)  # whether a byte goes on with the word before it
    joined[0] = False
    np.logical_and(word[1:], word[:-1], out=joined[1:])
    joined[starts[starts < len(data)]] = False  # a word never runs on into the next text
    begin = np.flatnonzero(word & ~joined)
    word[:-1] &= ~joined[1:]
    end = np.flatnonzero(word) + 1
    total = np.zeros(len(data) + 1, dtype=U64)
    np.cumsum(_BYTE_VALUE[data] * _power_table(_RADIX, len(data))[: len(data)], out=total[1:])
    hashes = mix((total[end] - total[begin]) * _power_table(_RADIX_INVERSE, len(data))[begin])
    return Block(first, stop, data, hashes, np.searchsorted(begin, starts), begin, end)


def hashed_words(texts: pa.Array, kind: np.ndarray = ANY_MARK) -> Iterator[Block]:
    """The words of every text, in blocks of about a megabyte."""
    data, at = text_bytes(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + BLOCK_BYTES, side="right")) - 1)
        yield _hash_block(row, stop, data[at[row] : at[stop]], at[row : stop + 1] - at[row], kind)
        row = stop


def prefix_hashes(block: Block, length: int) -> np.ndarray:
    """Hash of every word's first ``length`` bytes (of all, if it has fewer)."""
    total = np.zeros(len(block.begin), dtype=U64)
    for k in range(length):
        there = block.begin + k < block.end
        total[there] += _BYTE_VALUE[block.data[block.begin[there] + k]] * _STEPS[k]
    return mix(total)


_STEPS = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * U64(2) + U64(1)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words, by its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=U64)
    total = hashes[:n] * _STEPS[0]
    for k in range(1, width):
        total += hashes[k : k + n] * _STEPS[k]
    return mix(total)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    for block in hashed_words(texts):
        windows = window_hashes(block.hashes, width)
        for i in range(block.first, block.stop):
            a, b = block.at[i - block.first], block.at[i - block.first + 1]
            if b - a >= width:
                found = np.sort(windows[a : b - width + 1])
                keep = np.empty(len(found), dtype=bool)
                keep[0] = True
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield i, found[keep]
            elif b > a:
                yield i, window_hashes(block.hashes[a:b], int(b - a)) + U64(b - a)
            else:
                yield i, np.zeros(0, dtype=U64)
