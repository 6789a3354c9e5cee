"""Parity sketches: find sets that may be similar without comparing all pairs.

Every element of a set flips one bit of a long sketch, so two sketches differ in at most as many bits as the
sets differ in elements. Sets of a band of sizes that are similar enough differ in at most ``d`` elements.
With the sketch cut into more than ``d`` parts, such sets agree in at least one part, and an equality join on
the parts finds them. A part is told by the exclusive or of one 64-bit code for each of its set bits.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from incomelens.llm.words import mix, word_hashes

_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_SPARE = 3  # parts beyond those that have to agree, so that parts without elements can be left out
_GROWTH = 1.5  # of the sizes from band to band


def shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct sequences of ``width`` words.

    A text with fewer words has all its words as its one sequence; a text without words has none.
    """
    words, ends = word_hashes(texts)
    sequences = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        sequences += words[i : i + len(sequences)] * _PLACES[i]
    sequences = mix(sequences)
    sets, start = [], 0
    for end in ends.tolist():
        if end - start >= width:
            sets.append(np.unique(sequences[start : end - width + 1]))
        elif end > start:
            own = (words[start:end] * _PLACES[: end - start]).sum(dtype=np.uint64)
            sets.append(mix(np.array([own + np.uint64(end - start)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
        start = end
    return sets


@cache
def _bands(percent: int, above: int) -> tuple[tuple[int, int], ...]:
    """For each band of sizes up to ``above``: its largest size, and in how many elements similar sets may differ."""
    size = 1
    while (100 - percent) * 2 * (size + 1) // (100 + percent) <= 1:
        size += 1
    bands = []
    while True:
        bands.append((size, (100 - percent) * 2 * size // (100 + percent)))
        if size >= above:
            return tuple(bands)
        size = int(size * _GROWTH) + 1


@cache
def _edges(parts: int) -> np.ndarray:
    return np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)


def _parts(elements: np.ndarray, number: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for each part of the sketch of ``elements``, and which parts have elements."""
    codes = mix(elements + np.uint64(1))
    sums = np.concatenate((np.zeros(1, np.uint64), np.bitwise_xor.accumulate(codes)))
    cuts = np.concatenate(([0], np.searchsorted(elements, _edges(parts)), [len(elements)]))
    place = np.arange(parts, dtype=np.uint64) + np.uint64(number * 1_000_003)
    return mix((sums[cuts[1:]] ^ sums[cuts[:-1]]) + place * _PLACES[0]), cuts[1:] > cuts[:-1]


def sketch_keys(elements: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Keys of which two different sets share one if their overlap is ``percent`` of their union or more.

    A pair is found in the band of its larger set, so a set has keys for each band in which a larger partner
    can lie. Sets of the first band differ in one element at most: they have a key for the whole set and one
    without each element. In other bands the keys are the parts of the sketch.

    Leaving the same elements out of all sets never adds a difference. The sketch is therefore made without
    the ``common`` ones (sorted), and sets that share only these do not meet. Parts left without elements are
    no keys, unless a set has so many of them that they may be all that agrees with a partner: such a set
    also has the parts of the sketch of all its elements, and so has its partner, or they share another key.
    """
    n = len(elements)
    largest = n * 100 // percent  # partner
    rare = elements
    if len(common):
        at = np.minimum(np.searchsorted(common, elements), len(common) - 1)
        rare = elements[common[at] != elements]
    keys = []
    for number, (top, apart) in enumerate(_bands(percent, 1 << max(largest, 1).bit_length())):
        if top < n:
            continue
        if number == 0:
            codes = mix(elements + np.uint64(1))
            whole = np.bitwise_xor.reduce(codes)
            keys.append(np.append(whole ^ codes, whole))
        else:
            parts = apart + 1 + _SPARE + apart // 6
            told, filled = _parts(rare, 2 * number, parts)
            keys.append(told[filled])
            if parts - filled.sum() >= parts - apart:
                told, filled = _parts(elements, 2 * number + 1, parts)
                keys.append(told[filled] if parts - filled.sum() < parts - apart else told)
        if top >= largest:
            break
    return np.concatenate(keys)


SKETCH_BITS = 1024


def folded_sketch(elements: np.ndarray) -> bytes:
    """The whole sketch folded to ``SKETCH_BITS`` bits, which may hide differences but never adds any."""
    flips = np.bincount((mix(elements + np.uint64(7)) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((flips & 1).astype(bool)).tobytes()


def may_be_similar(sketches: tuple, sizes: tuple, percent: int) -> np.ndarray:
    """Whether the sketches leave room for an overlap of ``percent``; arrays of 64-bit words and sizes, by pair."""
    apart = np.bitwise_count(sketches[0] ^ sketches[1]).sum(-1, dtype=np.int64)
    return apart * (100 + percent) <= (100 - percent) * (sizes[0] + sizes[1])
