"""Score texts by a hashed maximum-entropy language model.

Words stand in classes within classes: the words, most frequent first, are cut in two parts of about equal
count, each part again, and so on down to single words. The probability of a word is the product of the choices
that lead to it, each a softmax over two classes. Its weights belong to features of the words before: the last
word, the one before that, and both together. Weights are found by a hash of feature and choice, in a table that
grows with the number of repeated words.

Words are counted over all training texts. The weights start at zero, where the model equals the counts. For each
step, all tasks add up the gradient over all training texts. So the scores depend neither on how the texts are
split over tasks nor on their order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incomelens.llm.batches import text_slices
from incomelens.llm.words import mix, word_hashes
from incomelens.sources.locations import checkpoint

END = np.uint64(1)  # the token after the last word
_KNOWN = 1 << 18  # most frequent words sent to every task; the others form one class, and their counts are joined
_PER_WORD = 8  # weights for each word that training texts repeat
_LEAST_WEIGHTS, _MOST_WEIGHTS = 1 << 16, 1 << 24  # the most take 64 MB in a task, and their gradient 256 MB
_BLOCK = 1 << 12  # weights whose gradient is added up in one row
_BATCH = 1 << 13
_PRIOR = 4.0  # how often a feature has to be seen to count as much as the model so far
_PACK = float(1 << 26)
_UNITS = 256  # in one: expected choices are rounded to these, so that sums are exact in any order


@dataclass(frozen=True)
class WordModel:
    """``words`` are the hashes of known words in order, ``rank`` and ``count`` say how frequent each is."""

    words: np.ndarray
    rank: np.ndarray
    count: np.ndarray
    tokens: int
    distinct: int
    weights: np.ndarray

    def other_total(self) -> float:
        """The count of all words that are not known, smoothed; their shares are taken of it."""
        return float(self.tokens - self.count.sum() + 0.1 * (self.distinct - len(self.words) + 1))

    @cached_property
    def choices(self) -> tuple[np.ndarray, ...]:
        """The tree of classes: for each choice the two next ones, its score by counts and a hash; choices of each word.

        A choice is named by the rank at which it cuts a class in two; 0 stands for a single word. The class of
        all other words comes after the known ones.
        """
        n = len(self.words)
        counts = np.empty(n + 1)
        counts[self.rank], counts[n] = self.count, self.other_total()
        total = np.append(0, np.cumsum(counts))

        def cut(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            middle = np.searchsorted(total, (total[low] + total[high]) / 2)
            return np.where(high - low > 1, np.clip(middle, low + 1, high - 1), 0)

        after, score = np.zeros((n + 1, 2), np.int64), np.zeros(n + 1, np.float32)
        depth, hashes = np.zeros(n + 1, np.int8), np.zeros(n + 1, np.uint64)
        low, high, level = np.zeros(1, np.int64), np.full(1, n + 1), 0
        after[0, 0] = cut(low, high)[0]  # where every word starts
        group, inside = low.astype(np.uint64), np.ones(1, np.uint64)
        while len(low):
            single = high - low == 1
            depth[low[single]] = level
            low, high, group, inside = (values[~single] for values in (low, high, group, inside))
            at = cut(low, high)
            if level % 4 == 0:  # the next four levels share a group of 16 neighbouring weights
                group, inside = mix(at.astype(np.uint64)), np.ones(len(at), np.uint64)
            score[at] = np.log(total[high] - total[at]) - np.log(total[at] - total[low])
            after[at, 0], after[at, 1], hashes[at] = cut(low, at), cut(at, high), group ^ inside
            low, high, group = np.concatenate([low, at]), np.concatenate([at, high]), np.tile(group, 2)
            inside, level = np.concatenate([2 * inside, 2 * inside + 1]), level + 1
        return after.ravel(), score, hashes.view(np.int64), depth


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, each followed by ``END``, and the number of each token's text."""
    words, ends = word_hashes(texts)
    tokens = np.insert(words, ends, END)
    return tokens, np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0) + 1)


def _places(model: WordModel, tokens: np.ndarray) -> np.ndarray:
    """Place of each token in ``model.words``; the number of words if it is not known."""
    n = len(model.words)
    at = np.searchsorted(model.words, tokens)
    at[at == n] = 0
    return np.where(model.words[at] == tokens, at, n) if n else np.zeros(len(tokens), np.int64)


def _features(tokens: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes of the features before each token, one row for each kind."""
    before = np.zeros((3, len(tokens)), np.uint64)  # 0 is before the start
    for distance in (1, 2):
        same = text[distance:] == text[:-distance]
        before[distance - 1, distance:] = np.where(same, tokens[:-distance], 0)
    before[2] = before[0] * np.uint64(0x9E3779B97F4A7C15) + before[1]
    return mix(before + np.arange(1, 4, dtype=np.uint64)[:, None]).view(np.int64)


def _walk(
    model: WordModel, tokens: np.ndarray, text: np.ndarray, place: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Follow all tokens through the classes: tokens, places of their weights, choice, and whether it was the second."""
    after, _, hashes, depth = model.choices
    features, ranks = _features(tokens, text), np.append(model.rank, len(model.words))[place]
    mask = len(model.weights) - 1
    for start in range(0, len(tokens), _BATCH):
        rank = ranks[start : start + _BATCH]
        steps = depth[rank]
        order = np.argsort(-steps, kind="stable")  # those with the longest way first, so that the others end the batch
        token, rank, own = order + start, rank[order], features[:, start : start + _BATCH][:, order]
        at = np.full(len(rank), after[0])
        for left in len(rank) - np.cumsum(np.bincount(steps))[:-1]:
            token, at, rank, own = token[:left], at[:left], rank[:left], own[:, :left]
            slots = (own ^ hashes.take(at)) & mask
            side = rank >= at
            yield token, slots, at, side
            at = after.take(2 * at + side)


def log_probabilities(model: WordModel, tokens: np.ndarray, text: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Natural logarithm for each token; that of their common class for words that are not known."""
    found = np.zeros(len(tokens))
    by_counts = model.choices[1]
    for token, slots, at, second in _walk(model, tokens, text, place):
        score = by_counts.take(at) + model.weights.take(slots).sum(0)
        found[token] -= np.log1p(np.exp(np.minimum(np.where(second, -score, score), 60)))
    return found


def _to_bytes(sums: np.ndarray) -> bytes:
    """Whole numbers with their lowest bytes first, then the next ones: small numbers compress well that way."""
    return sums.astype("<i8").ravel().view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_bytes(data: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").reshape(3, -1)


def _gradient(model: WordModel, texts: Iterator[pa.Array]) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of three sums for each weight: times seen, times with the second side, and ``_UNITS`` expected of it."""
    # Both counts share one number, so that each weight is looked up once.
    packed, waiting = np.zeros(len(model.weights), np.complex128), 0

    def blocks() -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, len(packed), _BLOCK):
            part = packed[start : start + _BLOCK]
            if part.any():
                second, seen = np.divmod(part.real, _PACK)
                yield start, np.stack([seen, second, part.imag])
        packed[:] = 0

    def expected(score: np.ndarray) -> np.ndarray:
        return np.rint(_UNITS / (1 + np.exp(-score))).clip(1, _UNITS - 1)

    by_counts, trained = model.choices[1], model.weights.any()
    expected_by_counts = expected(by_counts)
    for part in texts:
        tokens, text = text_tokens(part)
        if waiting + 3 * len(tokens) >= _PACK:
            yield from blocks()
            waiting = 0
        waiting += 3 * len(tokens)
        for _, slots, at, second in _walk(model, tokens, text, _places(model, tokens)):
            value = np.empty(len(at), np.complex128)
            value.real = second * _PACK + 1
            if trained:
                value.imag = expected(by_counts.take(at) + model.weights.take(slots).sum(0))
            else:
                value.imag = expected_by_counts.take(at)
            for own in slots:
                np.add.at(packed, own, value)
    yield from blocks()


def _step(sums: np.ndarray) -> np.ndarray:
    """The way to each feature's own best weight, if no other weight moved.

    This is the gradient, second side seen less expected, divided by the logarithmic means of both.
    """
    seen, second, expected = sums.astype(np.float64)
    first = seen - second
    share = np.where(seen > 0, expected / _UNITS / np.maximum(seen, 1), 0.5)
    way = np.log((second + _PRIOR * share) / ((seen + _PRIOR) * share))
    return way - np.log((first + _PRIOR * (1 - share)) / ((seen + _PRIOR) * (1 - share)))


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` for every distinct token of the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_tokens(part.column(0))[0] for part in text_slices(batch, 0)]
            words, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _steps(sums: DataFrame) -> DataFrame:
    """``block, step`` from the sums of all tasks. However many tasks there are, one row is held at a time."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            step = _step(total).astype(np.float32).tobytes()
            return pa.RecordBatch.from_arrays([pa.array([current]), pa.array([step])], names=["block", "step"])

        current, total = None, None
        for batch in batches:
            for block, values in zip(batch["block"].to_pylist(), batch["sums"]):
                own = _from_bytes(values.as_buffer())
                if block == current:
                    total += own
                    continue
                if current is not None:
                    yield row()
                current, total = block, own
        if current is not None:
            yield row()

    return sums.repartition("block").sortWithinPartitions("block").mapInArrow(add, "block long, step binary")


def train_model(texts: DataFrame, counts: DataFrame, *, steps: tuple[float, ...] = (0.7,)) -> WordModel:
    """A model of the column ``text`` of ``texts``, whose words ``counts`` has (see ``count_words``).

    Every step reads all texts. Its number says which part of the way to its own best value each weight goes: less
    than all, as the features of a word overlap. The driver holds the ``_KNOWN`` most frequent words and the
    weights, at most ``_MOST_WEIGHTS``.
    """
    total = counts.agg(
        F.sum("n").alias("tokens"), F.count("*").alias("distinct"), F.count_if(F.col("n") > 1).alias("repeated")
    ).first()
    top = counts.orderBy(F.desc("n"), "word").limit(_KNOWN).toArrow()
    words, count = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(words)
    size = 1 << (_PER_WORD * total["repeated"]).bit_length()
    weights = np.zeros(min(max(size, _LEAST_WEIGHTS), _MOST_WEIGHTS), np.float32)
    model = WordModel(words[order], order, count[order], total["tokens"] or 0, total["distinct"], weights)
    context = texts.sparkSession.sparkContext
    for part in steps if model.tokens else ():
        shared = context.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            slices = (part.column(0) for batch in batches for part in text_slices(batch, 0))
            for block, sums in _gradient(shared.value, slices):
                columns = [pa.array([block]), pa.array([_to_bytes(sums)])]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "sums"])

        # Every task sends sums for all weights, so there are as many tasks as can run at once, however long the input.
        parts = texts.select("text").coalesce(max(context.defaultParallelism, 1))
        sums = parts.mapInArrow(learn, "block long, sums binary")
        weights = model.weights.copy()
        for row in _steps(sums).collect():
            weights[row["block"] : row["block"] + _BLOCK] += np.float32(part) * np.frombuffer(row["step"], np.float32)
        model = replace(model, weights=weights)
        shared.unpersist()
    return model


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score all ``docs`` (``doc_id, text``) by a model learned from those where ``training`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. Tokens are the words of a text and
    its end; ``n_known`` counts those seen in training. Scores are logarithms to base 10 of the probability of
    the whole text: ``base_score`` by smoothed word counts alone, ``score`` by the model. A null text is
    empty: its only token is its end. Repeated rows are scored alike. Other columns are ignored. Without
    training texts all words are equally unknown.
    """
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    texts = docs.where("training").select("text")
    counts = checkpoint(count_words(texts))
    model = train_model(texts, counts)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        count = np.append(model.count, 0)
        smoothed = np.log10(count + 0.1)
        smoothed[-1] = 0  # joined later
        for batch in batches:
            for part in text_slices(batch, 1):
                tokens, text = text_tokens(part.column(1))
                place = _places(model, tokens)
                total = lambda values: np.bincount(text, values, part.num_rows)
                logs = log_probabilities(model, tokens, text, place) / np.log(10)
                unknown = place == len(model.words)
                ends = np.cumsum(np.bincount(text[unknown], minlength=part.num_rows))
                rest = pa.ListArray.from_arrays(
                    pa.array(np.append(0, ends), pa.int32()), pa.array(tokens[unknown].view(np.int64))
                )
                columns = [
                    part.column(0),
                    *[pa.array(total(v).astype(np.int64)) for v in (np.ones(len(text)), ~unknown)],
                    pa.array(total(smoothed[place])),
                    pa.array(total(logs)),
                    rest,
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "n_tokens", "n_known", "counted", "modelled", "rest"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, n_known long, counted double, modelled double, rest array<long>"
    scored = docs.select("doc_id", "text").mapInArrow(score, schema)
    scored = checkpoint(scored.withColumn("row", F.monotonically_increasing_id()))
    # Counts of the words that are not among the most frequent.
    rest = scored.select("row", F.explode("rest").alias("word")).join(counts, "word", "left")
    added = rest.groupBy("row").agg(
        F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("logs")
    )
    zero = F.lit(0.0)
    base = F.log10(F.lit(model.tokens + 0.1 * (model.distinct + 1)))
    other = F.log10(F.lit(model.other_total()))
    return scored.join(added, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + F.coalesce("logs", zero) - F.col("n_tokens") * base).alias("base_score"),
        (F.col("modelled") + F.coalesce("logs", zero) - (F.col("n_tokens") - F.col("n_known")) * other).alias("score"),
    )
