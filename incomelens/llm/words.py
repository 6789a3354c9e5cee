"""Hashes of the words of many texts at once.

Words are what stands between ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACES = [9, 10, 11, 12, 13, 32]
_draw = np.random.default_rng(20)
#: A number for each byte; white space has none, and upper-case letters share those of lower-case ones.
_BYTE = _draw.integers(1, 1 << 63, 256, np.uint64)
_BYTE[_SPACES] = 0
_BYTE[65:91] = _BYTE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[_SPACES] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones((2, 1), np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2^64."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, 1 << (n - 1).bit_length()), np.uint64)
        steps[:, 0], steps[0, 1:], steps[1, 1:] = 1, _BASE, _INVERSE
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order, and the position in them where each text ends.

    Null texts have no words.
    """
    texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    # A word starts after white space or where a text starts.
    space = _IS_SPACE[data]
    fresh = np.concatenate(([True], space[:-1]))
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(fresh & ~space)
    powers = _powers_to(len(data))
    sums = np.cumsum(_BYTE[data] * powers[0, : len(data)], dtype=np.uint64)
    before = np.concatenate((np.zeros(1, np.uint64), sums))[starts]
    # White space adds nothing, so a word's sum may run on to the start of the next.
    until = np.append(before[1:], sums[-1])
    return mix((until - before) * powers[1][starts]), np.searchsorted(starts, offsets[1:])
