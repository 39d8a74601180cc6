"""Scoring texts with a hashed maximum-entropy language model.

Words are sorted into nested classes. The end, the most frequent words and
groups of endings are the first; each group of endings is split by the word's
hash, several times on a large vocabulary. The probability of a word is the
product of a softmax at each of these steps, and of the word's share of its
last group. Every softmax has hashed features of the words before: the last,
the last two, and the one before the last, each together with the step's
class. So context also tells words of one class apart. Weights are trained by
gradient updates on every partition of the corpus at once and then averaged.
The shares in the last groups are add-one smoothed from exact word counts over
the whole corpus.

The last groups and the weights both grow with the square root of the
vocabulary: a billion different words take some 70 MB in every task. Counts of
the most frequent words travel to every task as a table of bounded size. The
others are joined as (document, word) pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import pieces, utf8
from ledgerline.llm.tokens import lower_ascii, mix, span_hashes, word_spans
from ledgerline.operators.sequence import materialise

#: Choices of every softmax; the first one's are the end, frequent words and groups of endings.
WIDTH, FREQUENT, ENDINGS = 16, 7, 8
#: Words whose counts every task holds.
HEAD = 1 << 16
END, START = np.uint64(1), np.uint64(2)


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words' hashes, with A to Z in lower case, their endings' numbers, and where each text's words begin."""
    data, at = utf8(texts)
    data = lower_ascii(data)
    starts, ends, words_at = word_spans(data, at)
    last = data[ends - 1].astype(np.uint32)
    before = np.where(ends - starts > 1, data[np.maximum(ends - 2, 0)], 0).astype(np.uint32)
    return span_hashes(data, starts, ends), (last * 31 + before * 7) % ENDINGS, words_at


@dataclass
class Vocabulary:
    """Exact counts: the training texts, the most frequent words, and the totals of each last group.

    Groups 0 to FREQUENT are the end and the most frequent words. Each ending
    has WIDTH ** ``depth`` groups after them, numbered by the word's last bits.
    """

    texts: int
    depth: int
    words: np.ndarray
    counts: np.ndarray
    frequent: np.ndarray
    group_tokens: np.ndarray
    group_types: np.ndarray

    @property
    def rows(self) -> int:
        """Rows of the weight table: a power of two, growing with the square root of the vocabulary."""
        return 1 << max(14, math.ceil(math.log2(32 * math.sqrt(self.group_types.sum() + 1))))

    def groups(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        splits = WIDTH**self.depth
        other = 1 + FREQUENT + endings.astype(np.int64) * splits + (words & np.uint64(splits - 1)).astype(np.int64)
        if not len(self.frequent):
            return other
        place = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[place] == words, 1 + place, other)

    def head_counts(self, words: np.ndarray) -> np.ndarray:
        """The count of each frequent word, and 0 for others."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, self.counts[place], 0)

    def bias(self) -> np.ndarray:
        """For each class that is split, the log shares of its parts without context; the first is the whole."""
        levels, below = [], self.group_tokens[1 + FREQUENT :]
        for _ in range(self.depth):
            levels.insert(0, below.reshape(-1, WIDTH))
            below = levels[0].sum(axis=1)
        levels.insert(0, np.concatenate([self.group_tokens[: 1 + FREQUENT], below])[None])
        counts = np.concatenate(levels)
        return np.log((counts + 1) / (counts.sum(axis=1, keepdims=True) + WIDTH)).astype(np.float32)


def count_words(docs: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """The table (word, ending, n) of all words in the column ``text``, and what is drawn from it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, endings, _ = read_words(batch.column("text"))
            values, first, n = np.unique(words, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(endings[first].astype(np.int32)), pa.array(n)], ["word", "ending", "n"])

    table = docs.select("text").mapInArrow(count, "word bigint, ending int, n bigint").groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))
    table = materialise(table, "word-counts")
    texts, types = docs.count(), table.count()
    depth = max(1, math.ceil(math.log(math.sqrt(types + 1) / ENDINGS, WIDTH)))
    splits = WIDTH**depth
    group = (F.col("ending") * splits + F.pmod("word", F.lit(splits))).alias("group")
    totals = table.groupBy(group).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("types")).toArrow()
    group_tokens, group_types = np.zeros((2, 1 + FREQUENT + ENDINGS * splits), np.int64)
    at = 1 + FREQUENT + totals["group"].to_numpy()
    group_tokens[at], group_types[at] = totals["n"].to_numpy(), totals["types"].to_numpy()
    head = table.orderBy(F.col("n").desc(), "word").limit(HEAD).toArrow()
    words, counts, endings = head["word"].to_numpy().view(np.uint64), head["n"].to_numpy(), head["ending"].to_numpy()
    # The most frequent words leave their groups for one of their own.
    top = np.argsort(words[:FREQUENT])
    vocabulary = Vocabulary(texts, depth, words[:0], counts[:0], words[:0], group_tokens, group_types)
    left = vocabulary.groups(words[top], endings[top])
    np.subtract.at(group_tokens, left, counts[top])
    np.subtract.at(group_types, left, 1)
    group_tokens[0], group_types[0] = texts, int(texts > 0)
    group_tokens[1 : 1 + len(top)], group_types[1 : 1 + len(top)] = counts[top], 1
    by = np.argsort(words)
    vocabulary.words, vocabulary.counts, vocabulary.frequent = words[by], counts[by], words[top]
    return table, vocabulary


def contexts(words: np.ndarray, groups: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's group, with an end after every text, and the hashes of its three features."""
    n, texts = len(words) + len(at) - 1, np.arange(len(at) - 1)
    place = np.arange(len(words)) + np.repeat(texts, np.diff(at))
    token, group = np.full(n + 2, END, np.uint64), np.zeros(n, np.int64)
    token[place + 2], group[place] = words, groups
    first = at[:-1] + texts  # each text's first token
    token[0] = token[1] = START
    back1, back2 = token[1 : n + 1].copy(), token[:n].copy()
    back1[first] = back2[first] = START
    second = first + 1
    back2[second[second < n]] = START
    return group, np.stack([mix(back1 + np.uint64(11)), mix(back1 * np.uint64(3) + mix(back2)), mix(back2 + np.uint64(13))])


def choices(groups: np.ndarray, features: np.ndarray, depth: int, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The steps from the whole vocabulary down to each token's group.

    Each step gives the tokens it concerns, the class that is split, the part
    that was chosen, and the weight rows of the features.
    """
    splits = WIDTH**depth
    inner = np.flatnonzero(groups > FREQUENT)
    path = groups[inner] - 1 - FREQUENT
    first = groups.copy()
    first[inner] = 1 + FREQUENT + path // splits
    mask = np.uint64(rows - 1)
    yield np.arange(len(groups)), np.zeros(len(groups), np.int64), first, (features & mask).astype(np.int64)
    features, before = features[:, inner], 1
    for level in range(1, depth + 1):
        part = path // WIDTH ** (depth - level)
        node = before + part // WIDTH
        # The class moves each feature to another row.
        turned = (features >> np.uint64(7)) + node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        yield inner, node, part % WIDTH, ((turned ^ (turned >> np.uint64(32))) & mask).astype(np.int64)
        before += ENDINGS * WIDTH ** (level - 1)


def part_scores(weights: np.ndarray, bias: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Each token's scores of all parts, from its rows of ``weights`` and its own ``bias``; a softmax makes them probabilities."""
    scores = weights[features[0]]
    scores += weights[features[1]]
    scores += weights[features[2]]
    scores += bias
    return np.clip(scores, -60, 60, out=scores)


def log_chosen(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The log probability of each token's chosen part."""
    picked = scores[np.arange(len(chosen)), chosen]
    return picked - np.log(np.exp(scores, out=scores) @ np.ones(WIDTH, np.float32))


def train(docs: DataFrame, vocabulary: Vocabulary, rate: float = 0.7, batch_tokens: int = 1 << 13) -> np.ndarray:
    """Weights from one pass over the column ``text``, averaged over the tasks by how often each saw a feature."""
    context = docs.sparkSession.sparkContext
    shared, size = context.broadcast(vocabulary), vocabulary.rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, bias = shared.value, shared.value.bias()
        weights, seen, steps = np.zeros((size, WIDTH), np.float32), np.zeros(size, np.int64), 0
        for batch in batches:
            for part in pieces(batch, "text"):
                words, endings, at = read_words(part.column("text"))
                groups, hashes = contexts(words, known.groups(words, endings), at)
                for first in range(0, len(groups), batch_tokens):
                    steps += 1
                    cut = slice(first, first + batch_tokens)
                    for _, node, chosen, rows in choices(groups[cut], hashes[:, cut], known.depth, size):
                        gradient = part_scores(weights, bias[node], rows)
                        np.exp(gradient, out=gradient)
                        gradient /= -(gradient @ np.ones(WIDTH, np.float32))[:, None]
                        gradient[np.arange(len(chosen)), chosen] += 1
                        for feature in rows.astype(np.min_scalar_type(size - 1)):  # narrow numbers sort faster
                            by = np.argsort(feature, kind="stable")
                            ordered = feature[by]
                            heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
                            if not len(heads):
                                continue
                            times = np.diff(np.append(heads, len(ordered)))
                            step = rate / math.sqrt(1 + steps / 20) / (times + 4)
                            weights[ordered[heads]] += np.add.reduceat(gradient[by], heads, axis=0) * step[:, None].astype(np.float32)
                            seen[ordered[heads]] += times
        used = np.flatnonzero(seen)
        scaled = weights[used] * seen[used, None].astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used]), *(pa.array(scaled[:, k]) for k in range(WIDTH))], ["row", "seen", *names])

    names = [f"w{k}" for k in range(WIDTH)]
    schema = "row bigint, seen bigint, " + ", ".join(f"{c} float" for c in names)
    # A few trainers for each core: every one returns a table of weights, which are summed by row.
    trained = docs.select("text").coalesce(2 * context.defaultParallelism).mapInArrow(run, schema)
    summed = trained.groupBy("row").agg(F.sum("seen").alias("seen"), *[F.sum(c).alias(c) for c in names]).toArrow()
    weights = np.zeros((size, WIDTH), np.float32)
    if summed.num_rows:
        weights[summed["row"].to_numpy()] = np.stack([summed[c].to_numpy() for c in names], 1) / summed["seen"].to_numpy()[:, None]
    return weights


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from ``training`` and score every row of ``docs``; both have the column ``text``.

    Returns ``key``, ``n_tokens`` with the end, ``n_known`` of them that the
    training texts hold, ``train_tokens``, ``base_score``, the log10
    probability under add-one smoothed word counts, and ``score``, that under
    the model. A NULL text is empty: its end is scored. Rows are scored one by
    one, repeated ones too. Without training texts all words are unknown.
    """
    training = training.select(F.col(text).alias("text"))
    table, vocabulary = count_words(training)
    weights = train(training, vocabulary)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((vocabulary, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shared.value
        bias, size = known.bias(), len(weights)
        within = np.log10(known.group_tokens + known.group_types + 1)
        for batch in batches:
            for part in pieces(batch, "text"):
                words, endings, at = read_words(part.column("text"))
                groups, hashes = contexts(words, known.groups(words, endings), at)
                likely = -within[groups]
                for first in range(0, len(groups), 1 << 13):
                    cut = slice(first, first + (1 << 13))
                    for tokens, node, chosen, rows in choices(groups[cut], hashes[:, cut], known.depth, size):
                        likely[first + tokens] += log_chosen(part_scores(weights, bias[node], rows), chosen) / math.log(10)
                counts, texts = known.head_counts(words), np.arange(len(at) - 1)
                total = lambda x, at: np.diff(np.concatenate([[0], np.cumsum(x)])[at])
                rest = np.flatnonzero(counts == 0)
                owner = np.repeat(texts, np.diff(at))[rest]
                by = np.lexsort((words[rest], owner))
                pairs = np.stack([owner[by].astype(np.uint64), words[rest][by]])
                heads = np.flatnonzero(np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(axis=0))) if len(rest) else np.zeros(0, np.int64)
                refs, n = part.column("ref"), len(texts)
                own = [refs, part.column("key"), np.diff(at) + 1, total(np.log10(counts + 1), at), total(counts > 0, at), total(likely, at + np.arange(len(at)))]
                yield pa.RecordBatch.from_arrays([*own[:2], *(pa.array(x) for x in own[2:]), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())], fields)
                if len(heads):
                    m = len(heads)
                    blank = [pa.nulls(m, part.schema.field("key").type), pa.nulls(m, pa.int64()), pa.nulls(m, pa.float64()), pa.nulls(m, pa.int64()), pa.nulls(m, pa.float64())]
                    tail = [pa.array(pairs[1, heads].view(np.int64)), pa.array(np.diff(np.append(heads, len(rest))))]
                    yield pa.RecordBatch.from_arrays([refs.take(pa.array(pairs[0, heads].astype(np.int64))), *blank, *tail], fields)

    fields = ["ref", "key", "tokens", "counts", "known", "model", "word", "n"]
    rows = docs.select(F.monotonically_increasing_id().alias("ref"), F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"ref bigint, key {rows.schema['key'].dataType.simpleString()}, tokens bigint, counts double, known bigint, model double, word bigint, n bigint"
    scored = materialise(rows.mapInArrow(run, schema), "scored-texts")
    # Rarer words: a word that isn't in the table adds log10(0 + 1), which is nothing.
    rare = scored.where("word IS NOT NULL").select("ref", "word", "n").join(table.select("word", F.col("n").alias("c")), "word")
    rare = rare.groupBy("ref").agg(F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("more"), F.sum("n").alias("more_known"))
    joined = scored.where("word IS NULL").join(rare, "ref", "left")
    end = math.log10(vocabulary.texts + 1)
    tokens, types = int(vocabulary.group_tokens.sum()), int(vocabulary.group_types.sum())
    counts = F.col("counts") + F.coalesce("more", F.lit(0.0)) + end
    return joined.select(
        F.col("key").alias(key), F.col("tokens").alias("n_tokens"), (F.col("known") + F.coalesce("more_known", F.lit(0)) + int(vocabulary.texts > 0)).cast("bigint").alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"), (counts - F.col("tokens") * math.log10(tokens + types + 1)).alias("base_score"), (counts + F.col("model")).alias("score"),
    )
