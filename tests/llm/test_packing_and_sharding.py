import os
from collections import defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from incomelens.llm.packing import WordEncoder, pack_documents, sum_of_squares
from incomelens.llm.sharding import jump_hash, shard_documents, write_shards
from pyspark.sql import functions as F


def definition(folder):
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_word_encoder_gives_the_ids_of_the_tokenizer(tokenizers):
    texts = ["It's thou'still, I'M ΣΑΣ İstanbul", "é áb x\ty \x1c z", "12ab_c ,, a.b", "", "<|endoftext|>", "ﬁ Ⅷ x²y"]
    plain = Tokenizer.from_str(definition(tokenizers))
    plain.encode_special_tokens = True
    expected = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(b, "<u4").tolist() for b in WordEncoder(definition(tokenizers)).encode(texts)] == expected


def test_every_token_has_one_place(spark, odd_docs, tokenizers):
    rows = pack_documents(odd_docs, definition(tokenizers), length=64, group_size=50).collect()
    plain = Tokenizer.from_str(definition(tokenizers))
    expected = []
    for doc in odd_docs.collect():
        ids = np.array([*plain.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [ids[i : i + 64] for i in range(0, len(ids), 64)]
        expected += [(doc.doc_id, i, 64 * i, len(part), crc32(part.tobytes())) for i, part in enumerate(cuts)]
    assert sorted((tuple(r[:5]) for r in rows), key=str) == sorted(expected, key=str)
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64


def test_packing_wastes_hardly_any_sequence():
    sizes = np.sort(np.random.default_rng(0).integers(1, 2049, 5000))[::-1]
    sequence, _ = sum_of_squares(sizes, 2048)
    assert sequence.max() + 1 <= 1.02 * sizes.sum() / 2048


def test_no_documents(no_docs, tokenizers):
    assert pack_documents(no_docs, definition(tokenizers)).count() == 0
    assert shard_documents(no_docs, 8).count() == 0


def test_one_more_shard_takes_keys_only_for_itself(spark):
    shards = [1, 2, 7, 8, 63, 64, 65, 200]
    keys = spark.range(20_000).select(*[jump_hash(F.col("id"), n).alias(f"s{n}") for n in shards]).toPandas()
    for few, more in zip(shards, shards[1:]):
        moved = keys[keys[f"s{few}"] != keys[f"s{more}"]]
        assert (moved[f"s{more}"] >= few).all()
        assert abs(len(moved) / 20_000 - (more - few) / more) < 0.02
    assert keys["s8"].value_counts().between(2300, 2700).all()


def test_places_in_shards_have_no_gaps(odd_docs, tmp_path):
    rows = shard_documents(odd_docs.repartition(4), 3).collect()
    assert len(rows) == odd_docs.count()
    for shard in range(3):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    texts = {doc.doc_id: (doc.text or "").encode() for doc in odd_docs.collect()}
    assert all((row.size, row.text_crc32) == (len(texts[row.doc_id]) + 1, crc32(texts[row.doc_id])) for row in rows)
    write_shards(odd_docs, str(tmp_path / "out"), 3)
    spark = odd_docs.sparkSession
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(rows)
