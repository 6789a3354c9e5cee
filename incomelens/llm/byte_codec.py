"""Encode texts as byte-level BPE ids and decode them, many words at a time.

A split pattern cuts texts into words. Each distinct word is a row of a numpy matrix, padded to the length of
its bucket and holding one symbol for each byte. In every round, all rows merge their leftmost pair of lowest
rank, which a hash table tells, and close the gap, so that the matrix loses one column. Rows without a pair
left are done. The ids are those of the ``tiktoken`` library.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from incomelens.llm.batches import joined, text_slices

#: How the vocabularies' texts were split into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.iinfo(np.int32).max  # the rank of a pair that never merges
_KEPT_WORDS = 200_000
_CELLS = 1 << 19  # symbols of a matrix
_LONG = 2048  # bytes of a word from which a heap takes fewer steps than a matrix


class PairRanks:
    """Ranks by pair of symbols, in a hash table with open addressing."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        left, right = np.array(list(pairs), np.int64).reshape(-1, 2).T
        keys, ranks = left << 32 | right, np.array(list(pairs.values()), np.int32)
        self.bits = np.uint64(62 - (len(pairs) + 1).bit_length())  # at most half full
        self.keys = np.full(1 << (64 - int(self.bits)), -1)
        self.ranks = np.full(len(self.keys), _NONE, np.int32)
        slot, waiting = self._slot(keys), np.arange(len(keys))
        while len(waiting):
            free = waiting[self.keys[slot[waiting]] < 0]
            self.keys[slot[free]] = keys[free]
            waiting = waiting[self.keys[slot[waiting]] != keys[waiting]]
            slot[waiting] = (slot[waiting] + 1) % len(self.keys)
        self.ranks[slot] = ranks

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.bits).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; padding is -1 and merges with nothing."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slot = self._slot(keys)
        found, ranks = self.keys[slot], self.ranks[slot]
        passed = np.flatnonzero((found != keys) & (found >= 0))
        while len(passed):
            slot[passed] = (slot[passed] + 1) % len(self.keys)
            found, ranks[passed] = self.keys[slot[passed]], self.ranks[slot[passed]]
            passed = passed[(found != keys[passed]) & (found >= 0)]
        return ranks.reshape(left.shape)


def _ranges(points: list[int]) -> str:
    """Ascending code points as the inside of a character class."""
    values = np.array(points, np.int64)
    cuts = np.flatnonzero(np.diff(values) > 1) + 1
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in np.split(values, cuts) if len(run))


def _splitters(library) -> tuple:
    """The split pattern, one for texts with newer characters, and a pattern that finds these.

    The ``regex`` module may follow a later version of Unicode than the library. Letters and numbers that the
    library doesn't know are marks to it.
    """
    import regex

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    newer = []
    for kind in (r"\p{L}", r"\p{N}"):
        single = library("classes", pat_str=kind, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        known = set(bytes(single.encode_ordinary(every)).decode())
        newer.append(_ranges([ord(c) for c in regex.findall(kind, every) if c not in known]))
    found = "".join(newer)
    if not found:
        return regex.compile(SPLIT), None, None
    exact = SPLIT.replace(r"[^\s\p{L}\p{N}]", rf"(?:[^\s\p{{L}}\p{{N}}]|[{found}])")
    for kind, own in zip("LN", newer):
        if own:
            exact = exact.replace(rf" ?\p{{{kind}}}+", rf" ?(?:(?![{own}])\p{{{kind}}})+")
    return regex.compile(SPLIT), regex.compile(exact), re.compile(f"[{found}]")


def token_ranks(ranks: bytes) -> dict[bytes, int]:
    """The rank, which is the id, of every token in the content of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


class ByteCodec:
    """The tokens of a vocabulary, from the content of its ``.tiktoken`` file."""

    def __init__(self, ranks: bytes):
        from tiktoken import Encoding

        self.ranks = token_ranks(ranks)
        self.bytes_of = {rank: token for token, rank in self.ranks.items()}
        self.symbols = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left, right] = rank
        self.pairs = PairRanks(pairs)
        self.split, self.split_newer, self.newer = _splitters(Encoding)
        self.words: dict[str, bytes] = {}

    def merge_rows(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row numbers and what is left of the rows once nothing merges, padded with -1."""
        rows = np.arange(len(symbols))
        ranks = self.pairs.find(symbols[:, :-1], symbols[:, 1:])
        while ranks.shape[1]:
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            done = best == _NONE
            if done.any():
                yield rows[done], symbols[done]
                rows, symbols, ranks, at, best = (x[~done] for x in (rows, symbols, ranks, at, best))
                if not len(rows):
                    return
            each = np.arange(len(rows))
            symbols[each, at] = best  # a token's id is its rank
            stay = np.ones(symbols.shape, bool)
            stay[each, at + 1] = False
            symbols = symbols[stay].reshape(len(rows), -1)
            stay = np.ones(ranks.shape, bool)
            stay[each, at] = False
            ranks = ranks[stay].reshape(len(rows), -1)
            for some, pair in ((at > 0, at - 1), (at < ranks.shape[1], at)):
                row, pair = each[some], pair[some]
                ranks[row, pair] = self.pairs.find(symbols[row, pair], symbols[row, pair + 1])
        yield rows, symbols

    def merge_long(self, word: bytes) -> list[int]:
        """The same for one long word, with a heap of its pairs and links between its symbols."""
        symbols: list[int | None] = self.symbols[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))

        def rank(at: int) -> int | None:
            if at < 0 or symbols[at] is None or after[at] == len(symbols):
                return None
            return self.ranks.get(self.bytes_of[symbols[at]] + self.bytes_of[symbols[after[at]]])

        waiting = [(found, at) for at in range(len(symbols)) if (found := rank(at)) is not None]
        heapify(waiting)
        while waiting:
            best, at = heappop(waiting)
            if rank(at) != best:
                continue  # one of the two has merged since
            gone = after[at]
            symbols[at], symbols[gone], after[at] = best, None, after[gone]
            if after[at] < len(symbols):
                before[after[at]] = at
            for pair in (before[at], at):
                if (found := rank(pair)) is not None:
                    heappush(waiting, (found, pair))
        return [symbol for symbol in symbols if symbol is not None]

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of words as little-endian bytes."""
        raw = [word.encode() for word in words]
        known = np.array([self.ranks.get(own, -1) for own in raw], np.int64)
        for i in np.flatnonzero(known >= 0).tolist():
            self.words[words[i]] = int(known[i]).to_bytes(4, "little")
        lengths = np.array([len(own) for own in raw], np.int64)
        for i in np.flatnonzero((known < 0) & (lengths > _LONG)).tolist():
            self.words[words[i]] = np.array(self.merge_long(raw[i]), "<u4").tobytes()
        step = 1 << np.maximum(2, np.log2(np.maximum(lengths, 1)).astype(np.int64) - 1)
        widths = -(-lengths // step) * step
        rest = np.flatnonzero((known < 0) & (lengths <= _LONG))
        rest = rest[np.argsort(widths[rest], kind="stable")]
        for bucket in np.split(rest, np.flatnonzero(np.diff(widths[rest])) + 1):
            width = int(widths[bucket[0]]) if len(bucket) else 1
            for start in range(0, len(bucket), _CELLS // width):
                own = bucket[start : start + _CELLS // width]
                symbols = np.full((len(own), width), -1, np.int32)
                every = np.frombuffer(b"".join([raw[i] for i in own.tolist()]), np.uint8)
                symbols[np.arange(width) < lengths[own, None]] = self.symbols[every]
                for rows, left in self.merge_rows(symbols):
                    ids = left[left >= 0].astype("<u4").tobytes()
                    ends = np.cumsum((left >= 0).sum(1) * 4).tolist()
                    for i, at, end in zip(own[rows].tolist(), [0, *ends], ends):
                        self.words[words[i]] = ids[at:end]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [
            (self.split_newer if self.newer and not text.isascii() and self.newer.search(text) else self.split).findall(text)
            for text in texts
        ]
        if len(self.words) > _KEPT_WORDS:
            self.words.clear()
        self._learn(list(set().union(*split).difference(self.words)))
        return [b"".join([self.words[word] for word in own]) for own in split]


@cache
def _tokens(ranks: bytes) -> pa.BinaryArray:
    """The bytes of every id."""
    by_token = token_ranks(ranks)
    tokens = [b""] * (max(by_token.values()) + 1)
    for token, rank in by_token.items():
        tokens[rank] = token
    return pa.array(tokens, pa.binary())


@cache
def _codec(ranks: bytes) -> ByteCodec:
    """One codec per Python worker and vocabulary."""
    return ByteCodec(ranks)


def encode_bytes(text: Column, ranks: bytes) -> Column:
    """The ids of each text, an array of int; null for null, and no ids for an empty text.

    ``ranks`` is the content of a byte-level ``.tiktoken`` file. Names of special tokens are ordinary text.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec, found = _codec(ranks), []
        for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), 0, 2 << 20):
            found += codec.encode([text or "" for text in part.column(0).to_pylist()])
        ends = np.cumsum([0, *(len(ids) // 4 for ids in found)])
        ids = pa.array(np.frombuffer(b"".join(found), "<i4"))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids, mask=texts.is_null())

    # Otherwise every use of the ids would encode the text anew.
    return encode.asNondeterministic()(text)


def decode_bytes(ids: Column, ranks: bytes) -> Column:
    """The bytes of each array of ids, UTF-8 if they came from a text; null for null."""

    @F.arrow_udf("binary")
    def decode(arrays: pa.Array) -> pa.Array:
        return joined(_tokens(ranks), arrays)

    return decode(ids)


def ids_digest(ids: Column) -> Column:
    """SHA-256 of each array of ids as little-endian unsigned 32-bit integers, in lowercase hex; null for null."""

    @F.arrow_udf("string")
    def digest(arrays: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(a.values.to_numpy().astype("<u4")).hexdigest() if a.is_valid else None for a in arrays], pa.string()
        )

    return digest(ids)
