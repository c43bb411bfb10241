"""Word positions and hashes of many texts at once, computed on the texts' UTF-8 bytes.

An Arrow string array already holds its texts in one buffer, so words are found and
hashed with a few NumPy passes over that buffer instead of a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
LETTERS_AND_DIGITS = bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
BLOCK_BYTES = 512 << 10

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x2545F4914F6CDD1D
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers: dict[str, np.ndarray] = {}


def byte_mask(chars: bytes) -> np.ndarray:
    mask = np.zeros(256, bool)
    mask[list(chars)] = True
    return mask


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    if not _powers or len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Texts and their words: ``data`` holds the bytes of all texts, text ``i`` being
    ``data[bounds[i]:bounds[i + 1]]``; its words are ``cuts[i]`` to ``cuts[i + 1]``,
    each with its byte range and a hash of its bytes."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    cuts: np.ndarray
    hashes: np.ndarray
    _sums: np.ndarray = field(repr=False)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.cuts)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.counts)

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any byte ranges of ``data``; equal bytes hash alike."""
        _, down = _power_tables(len(self.data) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])


def _as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray, fold_case: bool) -> Words:
    n = len(data)
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.multiply((_LOWER_VALUES if fold_case else _BYTE_VALUES)[data], up[:n], out=sums[1:])
    np.cumsum(sums, out=sums)
    word = inside[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    filled = bounds[:-1][np.diff(bounds) > 0]  # a text's first and last byte border on nothing
    first[filled] |= word[filled]
    lasts = bounds[1:][np.diff(bounds) > 0] - 1
    last[lasts] |= word[lasts]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds), hashes, sums)


def word_blocks(texts: pa.Array, separators: bytes = SPACES, fold_case: bool = False, block_bytes: int | None = None) -> Iterator[Words]:
    """Cut ``texts`` into blocks of whole texts and find the words of each block.

    Words are the longest runs of bytes that aren't ``separators``.  With
    ``fold_case``, A-Z hash as a-z.  A block exceeds ``block_bytes`` only if a single
    text does.  A null text is an empty one.
    """
    data, bounds = _as_bytes(texts)
    inside = ~byte_mask(separators)
    at = 0
    while at < len(bounds) - 1:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + (block_bytes or BLOCK_BYTES), "right")) - 1)
        yield _words(data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at], inside, fold_case)
        at = to


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Rolling hash of each ``n`` consecutive words (none if there are fewer)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = hashes[: len(hashes) - n + 1].copy()
    for k in range(1, n):
        out *= _ODD
        out += hashes[k : len(hashes) - n + 1 + k]
    return out


def sequence_hashes(hashes: np.ndarray, n: int, starts: np.ndarray) -> np.ndarray:
    """Hash of the ``n`` words from each of ``starts`` on, in equal time for every ``n``."""
    up, down = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[starts + n] - sums[starts]) * down[starts])


def covered(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any of the ranges."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0


def sums_between(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two neighbouring cuts."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[cuts])
