"""Vectorised access to the words of many texts at once.

Arrow hands a task whole batches of texts. They are copied into blocks of about
a megabyte, each text followed by a gap of spaces, so that one numpy operation
handles hundreds of texts while memory stays bounded by the block size or, if
longer, by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

GAP = 5
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes that end a word: white space, or everything but letters, digits and non-ASCII text.
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEPS = np.array([0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=np.uint64)
_powers = {m: np.ones(1, np.uint64) for m in (_MULTIPLIER, _INVERSE)}


@dataclass
class Block:
    """Rows ``first`` to ``last`` (exclusive) of a batch as one array of lower-cased bytes."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def blocks(texts: pa.Array, size: int = 1 << 20) -> Iterator[Block]:
    """Blocks of ``texts``, ASCII lower-cased; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        own = offsets[first : last + 1]
        starts = own[:-1] - own[0] + 1 + GAP * np.arange(last - first)
        ends = starts + np.diff(own)
        out = np.full(int(ends[-1]) + GAP, 32, np.uint8)
        for at, a, b in zip(starts.tolist(), own[:-1].tolist(), own[1:].tolist()):
            out[at : at + b - a] = data[a:b]
        yield Block(first, last, LOWER[out], starts, ends)
        first = last


def words(block: Block, ends_word: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each text's first word (one more entry closes the last)."""
    inside = ~ends_word[block.data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts = edges[::2]
    return starts, edges[1::2], np.append(np.searchsorted(starts, block.starts), len(starts))


def _power(multiplier: int, n: int) -> np.ndarray:
    if len(_powers[multiplier]) < n:
        steps = np.full(max(n, 1 << 20), multiplier, np.uint64)
        steps[0] = 1
        _powers[multiplier] = np.multiply.accumulate(steps)
    return _powers[multiplier][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every word, from differences of one running polynomial sum."""
    sums = np.zeros(len(block.data) + 1, np.uint64)
    np.cumsum(_BYTES[block.data] * _power(_MULTIPLIER, len(block.data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(block.data))[starts])


def shingles(hashes: np.ndarray, k: int = 5) -> np.ndarray:
    """Hash of every run of ``k`` words; entry i starts at word i."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total += hashes[i : i + n] * _STEPS[i]
    return mix(total)
