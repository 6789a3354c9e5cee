"""Byte-level BPE ids, hard negatives and ranked search, against plain versions of each."""

from __future__ import annotations

import base64
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from incomelens.llm import hard_negatives, jobs
from incomelens.llm.byte_codec import SPLIT, ByteCodec, decode_bytes, encode_bytes, ids_digest
from incomelens.llm.hard_negatives import bit_planes, inner_products, mine_hard_negatives, subset_sums
from incomelens.llm.lexical_search import search_documents

from .conftest import ODD_TEXTS, sentence


@pytest.fixture(scope="module")
def ranks(tokenizers) -> bytes:
    with open(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(ranks):
    import tiktoken

    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("reference", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})


def test_ids_equal_those_of_the_library(ranks, library):
    draw = random.Random(5)
    letters = [*range(0x20, 0x7F), *range(0x20, 0x30), *range(0xA0, 0x600), *range(0x3040, 0x30A0), *range(0x1F600, 0x1F640)]
    texts = ["".join(chr(draw.choice(letters)) for _ in range(draw.randrange(80))) for _ in range(1500)]
    texts += ["don't 'S 's", " two  spaces ", "\n\n\t x\r\n", "<|endoftext|>", "ab" * 3000, "é" * 2500, " " * 3000, "ก" * 700]
    texts += [" a\n b", "a \nb", "a\n \nb", " a ", "a\u2003 b", "a \x1c b\x1d"]  # white space of all kinds in a row
    texts += ["newer letters ࢏౜ and numbers \U00011de0 of Unicode"]
    codec = ByteCodec(ranks)
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text[:50]


def test_long_and_short_words_merge_alike(ranks):
    codec = ByteCodec(ranks)
    for word in (b"abcabcabc", "größtenteils".encode(), b"aaaaaaaaaaaaaaaaaaaaaaaaaaa"):
        symbols = codec.symbols[np.frombuffer(word, np.uint8)][None]
        (_, left), = codec.merge_rows(symbols)
        assert left[0].tolist() == codec.merge_long(word)


def test_columns_of_ids_decode_to_the_texts(spark, odd_docs, ranks, library):
    docs = odd_docs.withColumn("ids", encode_bytes(F.col("text"), ranks))
    rows = docs.select("text", "ids", ids_digest(F.col("ids")).alias("digest"), decode_bytes(F.col("ids"), ranks).alias("raw"))
    for row in rows.collect():
        if row["text"] is None:
            assert row["ids"] is row["digest"] is row["raw"] is None
        else:
            assert row["ids"] == library.encode_ordinary(row["text"]) and row["raw"].decode() == row["text"]
            assert len(row["digest"]) == 64
    assert odd_docs.limit(0).select(encode_bytes(F.col("text"), ranks)).collect() == []


def test_document_tokens_count_nothing_for_missing_texts(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {row["doc_id"]: row for row in jobs.document_tokens(spark, str(tmp_path)).collect()}
    assert len(rows) == len(ODD_TEXTS) + 1 and rows[0]["n_tokens"] == 0
    assert rows[0]["ids_sha256"] == rows[0]["decoded_sha256"] == rows[1]["ids_sha256"]


def test_subset_sums_give_exact_products():
    draw = np.random.default_rng(3)
    one, other = draw.integers(-300, 300, (5, 24)), draw.integers(-70_000, 70_000, (40, 24))
    assert (inner_products(subset_sums(one), bit_planes(other)) == other @ one.T).all()


def plain_negatives(rows: dict, anchors: set, positives: int = 5, negatives: int = 10) -> list[tuple]:
    found = []
    for anchor in anchors & set(rows):
        label, vector = rows[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, (l, v) in rows.items() if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and -30 * minus <= -100 * s[0] <= -90 * minus]
            found += [(anchor, positive, rank, i, -minus, -own) for rank, (own, i, _) in enumerate(fit[:negatives], 1)]
    return sorted(found)


def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_ROWS", 50)  # several cells
    monkeypatch.setattr(hard_negatives, "_ANCHORS", 7)
    draw = random.Random(8)
    same = [round(draw.gauss(0, 1), 2) for _ in range(11)]
    made = [(i, i % 3, same if i % 4 == 0 else [round(draw.gauss(0, 1), 1) for _ in range(11)], "x") for i in range(220)]
    odd = [(300, None, same, "x"), (310, 1, None, "x"), (320, 1, [None] * 11, "x"), (330, 1, [math.inf] * 11, "x"), (None, 1, same, "x")]
    table = spark.createDataFrame([*made, *odd, made[10]], "vec_id long, label int, embedding array<double>, rank string")
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    rows = {i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector, _ in made}
    want = plain_negatives(rows, set(range(0, 400, 10)))
    assert sorted(map(tuple, found.collect())) == want and len(want) > 500
    assert mine_hard_negatives(table.limit(0), F.lit(True)).collect() == []


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_search(docs: list, items: list, k: int = 10) -> list[tuple]:
    def counted(text):
        return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))

    counts = [(i, counted(text)) for i, text in docs]
    n, total = sum(map(bool, (c for _, c in counts))), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    found = []
    for item, text in items:
        scored = []
        for i, own in counts:
            length = 25 + 75 * own.total() * n // total
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
                * (10**9 * own[term] // (1000 * own[term] + 8 * length))
                for term, times in counted(text).items() if own[term]
            )
            if score > 0 and i is not None:
                scored.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


def test_search_equals_a_full_comparison(spark, odd_docs):
    draw = random.Random(4)
    docs = [(100 + i, sentence(draw, draw.randrange(1, 200), 400)) for i in range(600)]
    docs += [(1000 + i, docs[0][1]) for i in range(90)]  # more copies than fit in a leaf
    docs += [(row["doc_id"], row["text"]) for row in odd_docs.collect()]
    items = [(i, sentence(draw, 12, 400)) for i in range(8)] + [(8, docs[0][1]), (9, "Ünï ÇØDÉ word WORD"), (10, ""), (11, "?!"), (12, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("own"))
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    want = plain_search(docs, items)
    assert sorted(map(tuple, search_documents(table, asked).collect())) == want and len(want) > 80


def test_search_without_documents_or_items(spark, no_docs, odd_docs):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search_documents(no_docs, items).collect() == []
    assert search_documents(odd_docs, items.limit(0)).collect() == []
