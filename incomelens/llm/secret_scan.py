"""Find credentials in texts by fixed patterns and by how poorly a tokenizer compresses them.

Words and names were frequent when the vocabulary was learned, so they take few tokens. Random strings
take one token for every one or two characters. A run of key characters that mixes letters and digits and
has few characters per token is therefore reported as ``random``, unless it is shaped like a digest or a
UUID, which identify things and open nothing. Where readable words stand in the same run, as in a path, the
parts between separators are judged on their own.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)"""
)
_ASSIGN_NAMES = ("password", "passwd", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")
#: Hexadecimal lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512, then UUIDs.
_KNOWN = re.compile(
    r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})"
)
_KNOWN_PART = re.compile(rf"(?<![A-Za-z0-9]){_KNOWN.pattern}(?![A-Za-z0-9])")
_PART = re.compile(r"[A-Za-z0-9]+")
_LEAST = 16  # characters of a random string
#: How the vocabulary's texts were split into words.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of what the fixed patterns find, in code points.

    ``assign``: a credential's name, a colon or equals sign and a value of 8 or more characters. ``access``:
    an access key id of 16 or more characters. ``hex``: 32 or more lower-case hexadecimal digits.
    """
    found = []
    lowered = text.lower()
    if any(name in lowered for name in _ASSIGN_NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m["value"]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def find_secrets(docs: DataFrame, ranks: bytes, *, max_chars_per_token: float = 2.0) -> DataFrame:
    """The secrets of every document: ``doc_id, spans``, with spans as ``(kind, start, end)`` by start.

    ``ranks`` is the content of a byte-level ``.tiktoken`` file. Positions count code points, and ends are
    exclusive. A ``random`` span never overlaps one of the fixed patterns. Null and empty texts have no
    spans. Repeated rows are each reported; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("secrets", pat_str=_SPLIT, mergeable_ranks=vocabulary, special_tokens={})

        def is_dense(run: str) -> bool:
            return len(run) <= max_chars_per_token * len(encoding.encode_ordinary(run))

        def is_random(run: str) -> bool:
            return bool(_MIXED.match(run)) and not _KNOWN.fullmatch(run.strip("=-_/+")) and is_dense(run)

        def random_parts(run: str) -> Iterator[tuple[int, int]]:
            """Long parts that are random, and random strings that separators cut into short parts."""
            known = [m.span() for m in _KNOWN_PART.finditer(run)]
            first = last = None
            for m in [*_PART.finditer(run), None]:
                long = m and m.end() - m.start() >= _LEAST
                if m and not long and is_dense(m.group()) and not any(a <= m.start() < b for a, b in known):
                    first, last = m.start() if first is None else first, m.end()
                    continue
                if first is not None and last - first >= _LEAST and is_random(run[first:last]):
                    yield first, last
                first = None
                if long and is_random(m.group()):
                    yield m.span()

        def spans(text: str) -> list[dict]:
            found = pattern_spans(text)
            taken = [(start, end) for start, _, end in found]
            is_free = lambda a, b: not any(a < end and start < b for start, end in taken)
            for m in _RUN.finditer(text):
                if is_random(m.group()) and is_free(*m.span()):
                    found.append((m.start(), 3, m.end()))
                elif _MIXED.match(m.group()):
                    parts = [(m.start() + a, m.start() + b) for a, b in random_parts(m.group())]
                    found += [(a, 3, b) for a, b in parts if is_free(a, b)]
            return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(found)]

        for batch in batches:
            found = [spans(text) if text else [] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _SPANS)], names=["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, spans array<struct<kind: string, start: int, end: int>>"
    )
