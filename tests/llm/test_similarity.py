import random
import re
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa

from incomelens.llm import maxent_lm, near_duplicates
from incomelens.llm.components import connected_components
from incomelens.llm.near_duplicates import near_duplicate_groups
from incomelens.llm.nearest_vectors import nearest_vectors
from incomelens.llm.words import word_hashes
from pyspark.sql import functions as F

from .conftest import sentence

WORD = re.compile("[^\x20\x09-\x0d]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def test_word_hashes():
    texts = ["The cat  sat\n the CAT", None, "", " x", "é\x0bÉ  "]
    hashes, ends = word_hashes(pa.array(texts))
    words = [word for text in texts for word in words_of(text)]
    assert ends.tolist() == np.cumsum([len(words_of(text)) for text in texts]).tolist()
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))


def expected_groups(docs, width, percent):
    """By comparing all pairs."""
    sets = {}
    for i, text in docs:
        words = words_of(text)
        sets[i] = {tuple(words[j : j + width]) for j in range(max(len(words) - width + 1, 1))} if words else set()
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for at, a in enumerate(ids):
        for b in ids[:at]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]:
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {i: (len(sets[i]), top(i)) for i in ids}


def test_groups_equal_those_of_all_pairs(spark, odd_docs):
    draw = random.Random(4)
    common = sentence(draw, 60)
    texts = [None, "", " \n", "one", "One", "one two", "one two", "z " * 300]
    for size in (5, 9, 14, 30, 80, 200):
        for _ in range(12):
            base = sentence(draw, size).split()
            texts.append(" ".join(base))
            for _ in range(draw.randrange(4)):
                copy = list(base)
                for _ in range(draw.randrange(1, 2 + size // 25)):
                    copy[draw.randrange(size)] = f"edit{draw.random()}"
                texts.append(" ".join(copy))
    texts += [f"{sentence(draw, 15)} {common}" for _ in range(40)]  # related, but no near copies
    base = sentence(draw, 150).split()
    for i in range(60):  # one large group, whose members are at all distances
        texts.append(" ".join(f"edit{i}" if draw.random() < 0.006 * (i % 5) else word for word in base))
    docs = list(enumerate(texts))
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    for width, percent in ((4, 85), (5, 80)):
        found = near_duplicate_groups(table, width=width, percent=percent).collect()
        assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == expected_groups(docs, width, percent)


def test_groups_of_odd_rows(odd_docs, no_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert sorted(row.doc_id for row in rows if row.component_id == 3) == [3, 3, 4]
    assert near_duplicate_groups(no_docs).count() == 0


def test_texts_without_id_connect_others(spark):
    draw = random.Random(8)
    first = sentence(draw, 100).split()
    middle = [*first[:-8], *sentence(draw, 8).split()]
    last = [*sentence(draw, 8).split(), *middle[8:]]
    docs = [(7, " ".join(first)), (None, " ".join(middle)), (9, " ".join(last))]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert {row.doc_id: row.component_id for row in near_duplicate_groups(table).collect()} == {7: 7, None: 7, 9: 7}
    alone = near_duplicate_groups(table.where("doc_id is not null")).collect()
    assert {row.doc_id: row.component_id for row in alone} == {7: 7, 9: 9}


def test_nodes_of_very_frequent_keys_stay_together(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_HELD", 20)
    monkeypatch.setattr(near_duplicates, "_BLOCK", 16)
    draw = random.Random(9)
    base = sentence(draw, 200).split()
    docs = [(i, " ".join([*base[:i], f"edit{i}", *base[i + 1 :]])) for i in range(150)]
    docs += [(200 + i, sentence(draw, 30)) for i in range(50)]
    found = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    assert {row.doc_id: row.component_id for row in found} == {i: 0 if i < 200 else i for i, _ in docs}


def test_components_of_a_long_chain(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 501)], "a long, b long")
    assert {(row.node < 300, row.component) for row in connected_components(links).collect()} == {(True, 0), (False, 500)}


def test_nearest_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(1500, 20)) * draw.uniform(0.5, 2, (1500, 1))
    vectors[700:760] = vectors[0]  # repeated vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 20), (9040, [None] + [1.0] * 19), (9060, [float("nan")] * 20), (9080, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for row in nearest_vectors(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for query, near in found.items():
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != query][:20]
        assert len(near) == 20 and near == sorted(near, key=lambda x: (-x[1], x[0]))
        assert all(abs(scores[i] - score) < 1e-9 for i, score in near)
        hits += len({i for i, _ in near} & set(best))
    assert hits >= 0.9 * 20 * len(found)
    assert [i for i, _ in found[0]] == list(range(700, 720))


def test_nearest_vectors_of_unequal_lengths(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(2000, 64))
    vectors[7] *= 100
    for some, least in ((vectors, 0.95), (vectors[:25], 0.8)):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(some)], "vec_id long, embedding array<double>")
        found = {}
        for row in nearest_vectors(table, F.col("vec_id") % 5 == 0).collect():
            found.setdefault(row.query_id, set()).add(row.vec_id)
        assert [len(found[i]) for i in range(0, len(some), 5)] == [20] * (len(some) // 5)
        scores = some @ some.T
        np.fill_diagonal(scores, -np.inf)
        hits = sum(len(near & set(np.argsort(-scores[i])[:20].tolist())) for i, near in found.items())
        assert hits >= least * 20 * len(found)


def test_equal_scores_are_ranked_by_id(spark):
    vectors = np.random.default_rng(6).integers(0, 2, (600, 12)).astype(float)
    vectors[:, 0] = 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for row in nearest_vectors(table, F.col("vec_id") % 50 == 0, probes=1.0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    for query in range(0, 600, 50):
        best = np.lexsort((np.arange(600), -(vectors @ vectors[query])))
        assert found[query] == [i for i in best.tolist() if i != query][:20]


def test_language_model(spark, monkeypatch, odd_docs, no_docs):
    monkeypatch.setattr(maxent_lm, "_KNOWN", 150)  # so that some counts have to be joined
    draw = random.Random(2)
    texts = [None, "", "unseen words"]
    for i in range(3000):  # two kinds of text with words of their own
        texts.append(" ".join(f"{'AB'[i % 2]}{int(100 * draw.random() ** 2)}" for _ in range(60)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = maxent_lm.score_texts(docs, F.col("doc_id") % 10 != 0).collect()
    counts = Counter(word for i, text in enumerate(texts) if i % 10 for word in [*words_of(text), None])
    total, distinct = sum(counts.values()), len(counts)
    for row in rows:
        tokens = [*words_of(texts[row.doc_id]), None]
        base = sum(log10((counts[token] + 0.1) / (total + 0.1 * (distinct + 1))) for token in tokens)
        assert abs(row.base_score - base) < 1e-6
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
    held_out = [row for row in rows if row.doc_id % 10 == 0 and row.n_tokens > 2]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out) + 3 * len(held_out)
    assert all(row.score <= 0 for row in rows)
    assert maxent_lm.score_texts(odd_docs, F.lit(True)).count() == odd_docs.count()
    assert {row.base_score for row in maxent_lm.score_texts(odd_docs, F.lit(False)).collect()} == {0.0}
    assert maxent_lm.score_texts(no_docs, F.lit(True)).count() == 0


def test_language_model_scores_do_not_depend_on_the_split_over_tasks(spark):
    draw = random.Random(8)
    texts = [" ".join(f"{'AB'[i % 2]}{int(300 * draw.random() ** 2)}" for _ in range(40)) for i in range(700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    one, seven = (
        {row.doc_id: row.score for row in maxent_lm.score_texts(docs.repartition(n), F.col("doc_id") % 10 != 0).collect()}
        for n in (1, 7)
    )
    assert len(one) == 700 and all(abs(score - seven[i]) < 1e-6 for i, score in one.items())


def test_language_model_gains_more_from_more_texts(spark):
    draw = random.Random(9)
    after = [draw.sample(range(2000), 3) for _ in range(2000)]  # each word has three that may follow

    def text():
        words = [draw.randrange(2000)]
        while len(words) < 60:
            words.append(draw.choice(after[words[-1]]))
        return " ".join(map(str, words))

    texts = [text() for _ in range(3000)]
    gains = []
    for n in (300, 3000):
        docs = spark.createDataFrame(list(enumerate(texts[:n])), "doc_id long, text string")
        rows = maxent_lm.score_texts(docs, F.col("doc_id") % 10 != 0).where("doc_id % 10 = 0").collect()
        gains.append(sum(row.score - row.base_score for row in rows) / sum(row.n_tokens for row in rows))
    assert gains[1] > gains[0] + 0.3 > 0.3


def test_language_model_probabilities_of_all_words_add_up(spark):
    texts = [(0, "a b a c"), (1, "b a d"), (2, "c a b e e"), (3, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    counts = maxent_lm.count_words(docs)
    model = maxent_lm.train_model(docs, counts)
    for before in ("a", "e a", "new"):
        found = 0
        for word in ["a", "b", "c", "d", "e", None, "unseen"]:
            tokens, text = maxent_lm.text_tokens(pa.array([before if word is None else f"{before} {word}"]))
            at = len(before.split())  # the end of the text, or the word added
            found += np.exp(maxent_lm.log_probabilities(model, tokens, text, maxent_lm._places(model, tokens))[at])
        assert abs(found - 1) < 1e-5
