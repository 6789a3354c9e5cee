"""Pack tokenized documents into fixed-length training sequences by the sum-of-squares rule.

Each document becomes its token ids and one end token. Documents longer than a sequence are cut into
full pieces and a rest. The pieces are then dealt evenly over groups, and each group is packed on its
own: the next piece goes into the open sequence (or a new one) that leaves the smallest sum of squared
counts of open sequences per remaining gap, which keeps gaps of all sizes in stock. Pieces come largest
first, and once all that remains fits into the open gaps, a new sequence is opened only for a piece that
fits nowhere. A group of 20,000 pieces ends within a few sequences of the smallest possible number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from unicodedata import is_normalized
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from incomelens.llm.batches import text_slices
from incomelens.sources.locations import checkpoint

_LETTERS_AND_MARKS = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]*)")
_KEPT_PARTS = 500_000
_encoders: dict[int, WordEncoder] = {}


class WordEncoder:
    """Token ids of texts as little-endian bytes, with every distinct part of a word tokenized once.

    It serves byte-level tokenizers for lower-cased words that drop white space. Texts are split at plain
    spaces and line feeds only, so any other white space stays with its word and is left to the tokenizer.
    Marks after the letters of a word are looked up apart from them, unless an apostrophe is among them.
    Plain letters go straight to the merges; the steps before them would only find that nothing is to do.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # a special token's name in a text is ordinary text
        self.merges = self.tokenizer.model.tokenize
        self.parts: dict[str, bytes] = {}
        shown = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        #: The character that stands for each byte of UTF-8, learned from characters of all lengths.
        self.letters: dict[int, str] = {}
        for character in map(chr, [*range(0x80, 0xD800, 0x3F), *range(0x10000, 0x110000, 0xFFF)]):
            self.letters |= dict(zip(character.encode(), shown(character)[0][0], strict=True))

    def _part(self, part: str) -> bytes:
        """Ids of letters alone or of anything else without a plain space."""
        lowered = part.lower()
        if not lowered.isalpha() or "Σ" in part or not is_normalized("NFC", part):
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        elif lowered.isascii():
            ids = [token.id for token in self.merges(lowered)]
        else:
            ids = [token.id for token in self.merges(lowered.encode().decode("latin-1").translate(self.letters))]
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        known = self.parts
        if len(known) > _KEPT_PARTS:
            known.clear()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        words: dict[str, bytes] = {}
        for word in set().union(*split):
            match = _LETTERS_AND_MARKS.fullmatch(word)
            found = b""
            for part in match.groups() if match else (word,):
                part = part.lower() if part.isascii() else part
                ids = known.get(part)
                if ids is None:
                    ids = known[part] = self._part(part)
                found += ids
            words[word] = found
        for own in split:
            yield b"".join(map(words.__getitem__, own))


def _encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker and tokenizer: later tasks find the words of earlier ones."""
    key = crc32(definition.encode())
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def token_pieces(docs: DataFrame, definition: str, *, length: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece of a document: ``doc_id, piece, start, length, ids_crc32``.

    ``definition`` is the JSON text of a ``tokenizers`` file. A null text counts as empty: its only
    token is the end token.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            for part in text_slices(batch, 1, 8 << 20):
                rows = []
                for i, ids in enumerate(encoder.encode([text or "" for text in part.column(1).to_pylist()])):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * length)):
                        own = ids[start : start + 4 * length]
                        rows.append((i, piece, start // 4, len(own) // 4, crc32(own)))
                found = np.array(rows, np.int64).T
                keys = part.column(0).take(pa.array(found[0]))
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(found[1], pa.int32()), *map(pa.array, found[2:])],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def sum_of_squares(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packed in the given order.

    ``open_by_gap[g]`` counts the open sequences with room for ``g`` more tokens. Moving one of them
    from gap ``g`` to ``g - size`` changes the sum of squares by ``2 * (open[g - size] - open[g] + 1)``,
    and a new sequence adds ``2 * open[capacity - size] + 1``. Full sequences do not count.
    """
    open_by_gap = np.zeros(capacity + 1, np.int64)
    members: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    made, room, rest = 0, 0, int(sizes.sum())
    for i, size in enumerate(sizes.tolist()):
        before, after = open_by_gap[size:], open_by_gap[: capacity + 1 - size]
        change = np.where(before > 0, 2 * (after - before + 1), np.iinfo(np.int64).max)
        if before[0]:
            change[0] = 1 - 2 * before[0]  # it becomes full
        best = int(change.argmin())
        opened = 2 * after[-1] + 1 if size < capacity else 0
        if before[best] and (room >= rest or change[best] < opened):
            gap = size + best
            number = members[gap].pop()
            open_by_gap[gap] -= 1
        else:
            gap, number = capacity, made
            made += 1
            room += capacity
        sequence[i], offset[i] = number, capacity - gap
        room -= size
        rest -= size
        if gap > size:
            open_by_gap[gap - size] += 1
            members[gap - size].append(number)
    return sequence, offset


def pack_documents(
    docs: DataFrame, definition: str, *, length: int = 2048, end_id: int = 0, group_size: int = 20_000
) -> DataFrame:
    """Place every document of ``docs`` (``doc_id, text``) in sequences of at most ``length`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    ``start`` counts the tokens of the document before the piece, ``offset`` those of the sequence.
    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers.

    Null and empty texts hold the end token alone. Repeated rows are packed once each. Other columns
    are ignored, whatever their names. No documents give no rows. The pieces (a few numbers each) are
    written once, so that a lost executor cannot change how they are grouped. ``group_size`` bounds
    what one task packs; it does not depend on any key, so no key can fill a task.
    """
    pieces = checkpoint(token_pieces(docs, definition, length=length, end_id=end_id))
    groups = max(1, -(-pieces.count() // group_size))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = list(batches)
        if not own:
            return
        table = pa.Table.from_batches(own).sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = sum_of_squares(table["length"].to_numpy(), length)
        sequence += TaskContext.get().partitionId() << 32
        table = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from table.to_batches(max_chunksize=10_000)

    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return pieces.repartition(groups).mapInArrow(pack, f"{schema}, sequence_id long, offset long")
