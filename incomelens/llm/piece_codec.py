"""Encode texts as SentencePiece ids and decode them, many words at a time.

A word is cut into pieces from left to right, as in the Viterbi algorithm: for every position, the piece that
ends there is chosen and a pointer to its start is kept. Words of equal length advance together, and their
substrings are looked up by hash among the sorted hashes of all pieces.

The model has to be of the BPE type without text normalization. Such a model merges the best pair of
neighbours again and again, so the sum of scores does not tell its result. But a cut is its result exactly if
no two neighbouring pieces would have merged differently on their own. Of all pieces that end at a position,
one fits the piece before it, and that one takes the place of the best sum.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from incomelens.llm.batches import joined, text_slices

SPACE = "▁"
_UNIT = re.compile(f"{SPACE}+[^{SPACE}]*")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NO_PAIR = np.iinfo(np.int64).max
_LETTERS_AND_MARKS = re.compile(rf"({SPACE}?[^\W\d_]+)([!-/:-@\[-`{{-~]+)")
_KEPT_PARTS = 250_000


class _Table:
    """Numbers by 64-bit key. A small table of bits answers for most keys that are not there."""

    def __init__(self, entries: dict[int, int], missing: int):
        self.keys = np.array(sorted(entries), np.uint64)
        self.values = np.array([entries[key] for key in self.keys.tolist()], np.int64)
        self.missing = missing
        self.bits = np.zeros(1 << 20, bool)
        self.bits[self._bit(self.keys)] = True

    @staticmethod
    def _bit(keys: np.ndarray) -> np.ndarray:
        return (keys * _BASE) >> np.uint64(44)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(keys.shape, self.missing, np.int64)
        likely = np.nonzero(self.bits[self._bit(keys)])
        wanted = keys[likely]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found[likely] = np.where(self.keys[at] == wanted, self.values[at], self.missing)
        return found


class PieceCodec:
    """The pieces of a model, from the content of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        self.bytes_of = [b""] * size
        self.byte_ids = [source.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.ids: dict[str, int] = {}
        for i in range(size):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.bytes_of[i] = bytes([int(piece[1:-1], 16)])
            elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
                self.ids[piece] = i
                self.bytes_of[i] = piece.replace(SPACE, " ").encode()
        #: Merges are made in this order, equal ones from left to right.
        self.order = {piece: int(-source.get_score(i)) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids), default=1)
        self.unknown = size  # stands for any character that is no piece
        self._learn_merges()
        #: Characters that are never next to each other in a piece never merge, so a word can be split there.
        self.neighbours = {pair for piece in self.ids for pair in pairwise(piece)}
        #: Words of recent texts and their parts, and those of texts before: what stays in use is not learned again.
        self.parts_known: dict[str, bytes] = {}
        self.parts_before: dict[str, bytes] = {}

    def merge(self, symbols: list[str]) -> tuple[list[str], tuple[str, str] | None]:
        """Merge neighbours until no more do; also returns the last pair merged."""
        last = None
        while True:
            best = min(((self.order.get(a + b, _NO_PAIR), i) for i, (a, b) in enumerate(pairwise(symbols))), default=None)
            if best is None or best[0] == _NO_PAIR:
                return symbols, last
            at = best[1]
            last = symbols[at], symbols[at + 1]
            symbols[at : at + 2] = ["".join(last)]

    def _learn_merges(self) -> None:
        """Tables of the pieces that merging can reach: their hashes, and what each was merged from and when."""
        self.parts = np.full((2, self.unknown + 1), -1, np.int64)
        self.made = np.full(self.unknown + 1, -1, np.int64)  # single characters were there from the start
        reached, pairs = {}, {}
        for piece, i in self.ids.items():
            whole, last = self.merge(list(piece))
            if len(whole) == 1:
                reached[self._hash(piece)] = i
                if last:
                    self.parts[:, i] = self.ids[last[0]], self.ids[last[1]]
                    self.made[i] = self.order[piece]
            for cut in range(1, len(piece)):
                one, other = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if one is not None and other is not None:
                    pairs[one << 32 | other] = self.order[piece]
        self.pairs, self.hashed = _Table(pairs, _NO_PAIR), _Table(reached, -1)

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for character in piece:
            value = (value * int(_BASE) + ord(character) + 1) & 0xFFFFFFFFFFFFFFFF
        return value

    def fits(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether pieces stay apart when one is followed by the other.

        The merges of both are undone, latest first. At each stage, the two symbols that touch must not have
        had a merge that came before their own next ones.
        """
        fine = np.ones(len(one), bool)
        next_one = np.full(len(one), _NO_PAIR)
        next_other = next_one.copy()
        rows = np.arange(len(one))
        while len(rows):
            merged = self.pairs[(one << 32 | other).view(np.uint64)]
            fine[rows[(merged < next_one) & (merged <= next_other)]] = False
            made_one, made_other = self.made[one], self.made[other]
            undo_one = made_one > made_other
            next_one, next_other = np.where(undo_one, made_one, next_one), np.where(undo_one, next_other, made_other)
            one, other = np.where(undo_one, self.parts[1][one], one), np.where(undo_one, other, self.parts[0][other])
            going = fine[rows] & (np.maximum(made_one, made_other) >= 0)
            rows, one, other, next_one, next_other = (x[going] for x in (rows, one, other, next_one, next_other))
        return fine

    def _cut(self, words: list[str]) -> list[bytes]:
        """The ids of words of one length."""
        n, m = len(words[0]), len(words)
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(m, n)
        sums = np.zeros((m, n + 1), np.uint64)
        for i in range(n):
            sums[:, i + 1] = sums[:, i] * _BASE + codes[:, i] + np.uint64(1)
        last = np.full((m, n + 1), -1, np.int64)
        back = np.zeros((m, n + 1), np.int64)
        power = np.cumprod(np.full(self.longest, _BASE), dtype=np.uint64)
        for end in range(1, n + 1):
            lengths = np.arange(1, min(self.longest, end) + 1)
            piece = self.hashed[sums[:, end, None] - sums[:, end - lengths] * power[lengths - 1]]
            piece[:, 0] = np.where(piece[:, 0] < 0, self.unknown, piece[:, 0])
            row, column = np.nonzero(piece >= 0)
            piece, length = piece[row, column], lengths[column]
            before = last[row, end - length]
            free = (before < 0) | (before == self.unknown) | (piece == self.unknown)
            fits = free.copy()
            fits[~free] = self.fits(before[~free], piece[~free])
            last[row[fits], end], back[row[fits], end] = piece[fits], length[fits]
        # The pointers lead from the end of a word to its start, so its row is filled from the right.
        ids = np.zeros((m, n), "<i4")
        at, rows, place = np.full(m, n), np.arange(m), n
        starts = np.zeros(m, np.int64)
        while len(rows):
            place -= 1
            ids[rows, place], starts[rows] = last[rows, at], place
            at = at - back[rows, at]
            rows, at = rows[at > 0], at[at > 0]
        data, ends = ids.tobytes(), range(4 * n, 4 * n * m + 1, 4 * n)
        cuts = [data[start:end] for start, end in zip((4 * (starts + n * np.arange(m))).tolist(), ends)]
        for row in np.flatnonzero((ids == self.unknown).any(1)).tolist():
            cuts[row] = self._id_bytes(words[row], ids[row, starts[row] :].tolist())
        return cuts

    def _id_bytes(self, unit: str, cut: list[int]) -> bytes:
        """Ids as little-endian bytes, with the UTF-8 bytes of ``unknown`` characters as pieces of their own."""
        ids, at = [], 0
        for piece in cut:
            if piece == self.unknown:
                ids += [self.byte_ids[byte] for byte in unit[at].encode("utf-8", "replace")]
                at += 1
            else:
                ids.append(piece)
                at += len(self.bytes_of[piece].decode())
        return np.array(ids, "<i4").tobytes()

    def _split(self, unit: str) -> tuple[str, ...]:
        """Letters apart from the marks after them, if they cannot merge."""
        match = None if unit[-1].isalnum() else _LETTERS_AND_MARKS.fullmatch(unit)
        return match.groups() if match and (match[1][-1], match[2][0]) not in self.neighbours else (unit,)

    def _learn_parts(self, parts: set[str]) -> None:
        by_length: dict[int, list[str]] = {}
        for part in parts:
            if part.startswith(SPACE * 2):  # runs of spaces are rare, and merge by another rule among themselves
                cut = [self.ids.get(symbol, self.unknown) for symbol in self.merge(list(part))[0]]
                self.parts_known[part] = self._id_bytes(part, cut)
            else:
                by_length.setdefault(len(part), []).append(part)
        for same in by_length.values():
            for at in range(0, len(same), 8192):
                chosen = same[at : at + 8192]
                self.parts_known.update(zip(chosen, self._cut(chosen)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers. Spaces belong to the word after them."""
        split = [_UNIT.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.parts_known) > _KEPT_PARTS:
            self.parts_known, self.parts_before = {}, self.parts_known
        known = self.parts_known

        def missing(wanted: set[str]) -> set[str]:
            fresh = wanted.difference(known)
            known.update((part, self.parts_before[part]) for part in fresh.intersection(self.parts_before))
            return fresh.difference(self.parts_before)

        parts = {unit: self._split(unit) for unit in missing(set().union(*split))}
        self._learn_parts(missing({part for own in parts.values() for part in own}))
        known.update((unit, b"".join([known[part] for part in own])) for unit, own in parts.items() if len(own) > 1)
        return [b"".join(map(known.__getitem__, own)) for own in split]


@cache
def _piece_bytes(model: bytes) -> pa.BinaryArray:
    """What each id stands for, in UTF-8; nothing for control ids."""
    from sentencepiece import SentencePieceProcessor

    source, found = SentencePieceProcessor(model_proto=model), []
    for i in range(source.get_piece_size()):
        piece = source.id_to_piece(i)
        hidden = source.is_control(i) or source.is_unknown(i) or source.is_unused(i)
        found.append(bytes([int(piece[1:-1], 16)]) if source.is_byte(i) else b"" if hidden else piece.replace(SPACE, " ").encode())
    return pa.array(found, pa.binary())


@cache
def _codec(model: bytes) -> PieceCodec:
    """One codec per Python worker and model."""
    return PieceCodec(model)


def encode_pieces(text: Column, model: bytes) -> Column:
    """The ids of each text, an array of int; null for null, and no ids for an empty text.

    ``model`` is the content of a SentencePiece file.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec, found = _codec(model), []
        for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), 0, 4 << 20):
            found += codec.encode([text or "" for text in part.column(0).to_pylist()])
        ends = np.cumsum([0, *(len(ids) // 4 for ids in found)])
        ids = pa.array(np.frombuffer(b"".join(found), "<i4"))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids, mask=texts.is_null())

    # Otherwise every use of the ids would encode the text anew.
    return encode.asNondeterministic()(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text of each array of ids; null for null. Bytes that are no UTF-8 become replacement characters."""

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        texts = joined(_piece_bytes(model), arrays).to_pylist()
        return pa.array([None if text is None else text.decode("utf-8", "replace")[1:] for text in texts], pa.string())

    return decode(ids)
