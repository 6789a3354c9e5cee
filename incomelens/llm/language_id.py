"""Tell the language of a text from the ranks of its most frequent letter sequences.

A language's profile lists its most frequent sequences of one to three letters (or word edges) by rank. A
text gets a list of its own. For every sequence in it, a language is charged the distance between both
ranks, or the full length of a profile where it lacks the sequence. The language charged least is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
_LONGEST = 3
_LETTER_BITS, _TEXT_BITS = 16, 15  # letters beyond 16 bits share their keys with others
_KEY_BITS = _LONGEST * _LETTER_BITS
_EDGE = 1
_CHUNK = 1 << 20  # characters counted at a time, or one text if it is longer


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[i, l]`` is the rank of sequence ``keys[i]`` in ``languages[l]``, or ``length`` if it is not listed."""

    languages: tuple[str, ...]
    keys: np.ndarray
    ranks: np.ndarray
    length: int


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def count_sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every letter sequence of up to 32,768 texts: number of its text, key and count, by text and key.

    Letters are lower-cased. All that stands between two words counts as one edge.
    """
    lowered = [text.lower() + " " for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4")
    is_letter = _letters()[codes]
    kept = is_letter.copy()
    kept[1:] |= is_letter[:-1]  # the edge after a word
    text = np.repeat(np.arange(len(texts)), [len(text) for text in lowered])[kept]
    codes = np.where(is_letter, codes & (1 << _LETTER_BITS) - 1, _EDGE)[kept].astype(np.int64)
    found = [(text << _KEY_BITS | codes)[codes != _EDGE]]
    key = codes
    for n in range(1, _LONGEST):
        key = key[:-1] << _LETTER_BITS | codes[n:]
        found.append((text[n:] << _KEY_BITS | key)[text[n:] == text[:-n]])
    keys = np.sort(np.concatenate(found))
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return keys >> _KEY_BITS, keys & (1 << _KEY_BITS) - 1, counts


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """The texts in order, in lists of about ``_CHUNK`` characters, each with the number of its first text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= _CHUNK or i - start == (1 << _TEXT_BITS) - 1 or i == len(texts) - 1:
            yield start, [text or "" for text in texts[start : i + 1]]
            start, size = i + 1, 0


def learn_profiles(
    labelled: DataFrame, *, text: str = "text", language: str = "lang", texts_each: int = 2000, length: int = 400
) -> LanguageProfiles:
    """Profiles of the ``length`` most frequent sequences of each language.

    They are learned from about ``texts_each`` random texts of a language, or all if it has fewer. Rows
    without text or language are left out. The driver receives ``length`` rows a language.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang"), F.rand(1).alias("draw"))
    known = known.where("text is not null and lang is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))  # one row a language
    drawn = F.col("draw") * F.col("n") < texts_each
    sample = known.join(F.broadcast(sizes), "lang").where(drawn).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), object)
            for start, texts in _chunks(batch.column(1).to_pylist()):
                number, keys, counts = count_sequences(texts)
                own = pa.array(languages[start : start + len(texts)]).dictionary_encode()
                table = pa.table({"lang": own.take(pa.array(number)).cast(pa.string()), "key": keys, "n": counts})
                yield from table.group_by(["lang", "key"]).aggregate([("n", "sum")]).to_batches()

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "key"))
    top = (
        sample.mapInArrow(count, "lang string, key long, n long")
        .groupBy("lang", "key")
        .agg(F.sum("n").alias("n"))
        .select("lang", "key", (place - 1).alias("rank"))
        .where(F.col("rank") < length)
        .collect()
    )
    languages = tuple(sorted({row["lang"] for row in top}))
    keys = np.array(sorted({row["key"] for row in top}), np.int64)
    ranks = np.full((len(keys) + 1, len(languages)), length, np.int32)  # the last row: listed nowhere
    for row in top:
        ranks[np.searchsorted(keys, row["key"]), languages.index(row["lang"])] = row["rank"]
    return LanguageProfiles(languages, keys, ranks, length)


def _distances(texts: list[str], profiles: LanguageProfiles) -> tuple[np.ndarray, np.ndarray]:
    """Mean charge per sequence of each text for each language, and which texts have letters."""
    text, keys, counts = count_sequences(texts)
    order = np.argsort((text << 32) - counts, kind="stable")  # by text, most frequent first, then by key
    text, keys = text[order], keys[order]
    starts = np.searchsorted(text, np.arange(len(texts)))
    rank = np.arange(len(text)) - starts[text]
    text, keys, rank = (column[rank < profiles.length] for column in (text, keys, rank))
    at = np.searchsorted(profiles.keys, keys)
    at[profiles.keys[np.minimum(at, len(profiles.keys) - 1)] != keys] = len(profiles.keys)
    theirs = profiles.ranks[at]
    charge = np.where(theirs == profiles.length, profiles.length, np.abs(theirs - rank[:, None]))
    listed = np.bincount(text, minlength=len(texts))
    total = [np.bincount(text, charge[:, i], len(texts)) for i in range(len(profiles.languages))]
    return np.stack(total, 1) / np.maximum(listed, 1)[:, None], listed > 0


def identify_language(text: Column, profiles: LanguageProfiles) -> Column:
    """A struct ``lang, score`` for each text.

    ``score`` is 1 minus the mean charge as a share of the largest possible one: 1 if the text's ranks are
    those of the language, 0 if it shares no listed sequence. Null texts, texts without a letter and all
    texts where no language was learned get ``und`` and 0. Of languages charged the same, the first by name
    is taken.
    """

    @F.arrow_udf("lang string, score double")
    def identify(column: pa.Array) -> pa.Array:
        languages, scores = [], []
        for _, texts in _chunks(column.to_pylist()):
            if not profiles.languages:
                languages += [UNKNOWN] * len(texts)
                scores += [0.0] * len(texts)
                continue
            charge, has_letters = _distances(texts, profiles)
            best = charge.argmin(1)
            score = 1 - charge[np.arange(len(texts)), best] / profiles.length
            languages += [profiles.languages[i] if ok else UNKNOWN for i, ok in zip(best, has_letters)]
            scores += np.where(has_letters, score, 0.0).tolist()
        found = [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
        return pa.StructArray.from_arrays(found, ["lang", "score"])

    return identify(text)
