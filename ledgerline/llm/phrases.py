"""Phrases whose words belong together, mined with Rabin-Karp fingerprints.

A prefix polynomial over the hashes of a text's words gives the fingerprint of
every run of words by one subtraction. Tasks count fingerprints, not texts, and
send on for each where one occurrence stands. A phrase can be frequent only if
its parts are, so each length looks only at runs whose parts were frequent.
Then the texts are read once more, to spell out frequent phrases where they
stand. Every occurrence also has a second, independent fingerprint. If these differ
for equal first ones, several phrases have collided. They are told apart and
counted anew by their texts, so all counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import utf8
from ledgerline.llm.sketch import Reached, counted
from ledgerline.llm.tokens import _power as powers
from ledgerline.llm.tokens import lower_ascii, mix, span_hashes, word_spans
from ledgerline.operators.sequence import materialise

#: Bytes that no phrase crosses, besides the end of a text.
BREAK = np.zeros(256, bool)
BREAK[list(b".,;:!?\n\v\f\r")] = True
#: Bytes of text that are worked on at once, and occurrences that are counted at once.
CHUNK, GRAMS = 1 << 22, 1 << 21
#: Shares in which a language's phrases are ranked first.
SHARES = 64


class Runs:
    """The words of some texts, and the fingerprints of all runs of words.

    ``bits`` shortens the fingerprints; that is for testing collisions.
    """

    def __init__(self, data: np.ndarray, at: np.ndarray, seeds: np.ndarray, bits: int = 64):
        breaks = BREAK[data]
        self.data = np.where(breaks, np.uint8(10), lower_ascii(data))
        self.starts, self.ends, index = word_spans(self.data, at)
        self.text = np.repeat(np.arange(len(at) - 1), np.diff(index))
        self.piece = np.cumsum(breaks)[self.starts] + self.text
        self.seeds, self.shift = seeds.view(np.uint64), np.uint64(64 - bits)
        self.sums = [self.prefix(self.data), self.prefix(self.data ^ np.uint8(0x55))]

    def prefix(self, data: np.ndarray) -> np.ndarray:
        """The prefix polynomial over the hashes of all words."""
        total = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(span_hashes(data, self.starts, self.ends) * powers(len(total))[0][: len(total) - 1], out=total[1:])
        return total

    def within(self, size: int) -> np.ndarray:
        """The first words of all runs of ``size`` words that no break interrupts."""
        last = max(size, 1) - 1
        return np.flatnonzero(self.piece[last:] == self.piece[: len(self.piece) - last]) if len(self.piece) > last else np.zeros(0, np.int64)

    def prints(self, first: np.ndarray, size: int, kind: int = 0) -> np.ndarray:
        """Fingerprints of the runs that begin at ``first``; ``kind`` 1 gives the second ones."""
        value = (self.sums[kind][first + size] - self.sums[kind][first]) * powers(len(self.starts) + 1)[1][first]
        value = mix(value + self.seeds[self.text[first]] * np.uint64(2 * size + 1))
        return (value if kind else value >> self.shift).view(np.int64)

    def spell(self, first: int, size: int) -> str:
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[first : first + size], self.ends[first : first + size], strict=True)).decode()


def chunk_end(data: np.ndarray, at: np.ndarray, first: int) -> int:
    """Where a chunk that begins at ``first`` ends: at the last break or end of a text within reach, else at the next."""
    last = first + CHUNK
    if last >= len(data):
        return len(data)
    breaks = np.flatnonzero(BREAK[data[first:last]])
    end = max(int(at[np.searchsorted(at, last, "right") - 1]), first + int(breaks[-1]) + 1 if len(breaks) else 0)
    if end > first:
        return end
    end = int(at[np.searchsorted(at, first, "right")])
    while last < end:
        breaks = np.flatnonzero(BREAK[data[last : last + CHUNK]])
        if len(breaks):
            return min(end, last + int(breaks[0]) + 1)
        last += CHUNK
    return end


def runs(texts: pa.Array, seeds: np.ndarray, bits: int) -> Iterator[tuple[Runs, np.ndarray]]:
    """The runs of words of a batch in chunks, with the numbers of each chunk's texts in the batch."""
    data, at = utf8(texts)
    first = 0
    while first < len(data):
        last = chunk_end(data, at, first)
        low, high = np.searchsorted(at, first, "right") - 1, np.searchsorted(at, last, "left")
        yield Runs(data[first:last], np.clip(at[low : high + 1], first, last) - first, seeds[low:high], bits), np.arange(low, high)
        first = last


def frequent(docs: DataFrame, sizes: Sequence[int], least: int, parts: Reached | None, bits: int) -> DataFrame:
    """Fingerprints of runs of as many words as ``sizes`` names that occur at least ``least`` times.

    Returns (print, n, doc, low, high, level): a text that holds one, the least and
    greatest second fingerprint, and the greatest of ``sizes``. ``parts`` knows the frequent runs of one word
    less. The empty run stands before every word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            prints, docs, checks = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.argsort(prints, kind="stable")
            prints, docs, checks = prints[order], docs[order], checks[order]
            starts = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
            low, high = np.minimum.reduceat(checks, starts), np.maximum.reduceat(checks, starts)
            mixed = low != high
            n = np.diff(np.append(starts, len(prints)))
            out = [np.concatenate([a, b[mixed]]) for a, b in ((prints[starts], prints[starts]), (n, n * 0), (docs[starts], docs[starts]), (low, high))]
            for i in range(0, len(out[0]), 1 << 17):
                yield pa.RecordBatch.from_arrays([pa.array(x[i : i + (1 << 17)]) for x in out], ["print", "n", "doc", "check"])

        for batch in batches:
            names = batch.column(1).to_numpy()
            for words, texts in runs(batch.column(2), batch.column(0).to_numpy(), bits):
                for size in sizes:
                    first = words.within(size)
                    if parts is not None:
                        known = np.zeros(len(words.starts) + 1, bool)
                        inner = words.within(size - 1)
                        known[inner[parts(words.prints(inner, size - 1))]] = True
                        first = first[known[first] & known[first + 1]]
                    if len(first):
                        held.append((words.prints(first, size), names[texts[words.text[first]]], words.prints(first, size, 1)))
                        rows += len(first)
                if rows >= GRAMS:
                    yield from flush()
                    held, rows = [], 0
        if rows:
            yield from flush()

    found = docs.select("seed", "doc", "text").mapInArrow(run, "print bigint, n bigint, doc bigint, check bigint").repartition("print")
    found = found.groupBy("print").agg(F.sum("n").alias("n"), F.min("doc").alias("doc"), F.min("check").alias("low"), F.max("check").alias("high"))
    return materialise(found.where(F.col("n") >= least).withColumn("level", F.lit(max(sizes))), "frequent-fingerprints")


def spelled(docs: DataFrame, most_words: int, wanted: Reached, bits: int, once: bool) -> DataFrame:
    """(lang, phrase, size, print, doc, n) of the runs of words that are ``wanted``, counted by task and phrase.

    With ``once``, a run is wanted in one text alone, by its fingerprint
    together with that text's, and a task reads equal texts once. Otherwise it is
    wanted in all texts.
    """
    names = ["lang", "phrase", "size", "print", "doc", "n"]
    types = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            if once:
                _, new = np.unique(batch.column(1).to_numpy(), return_index=True)
                new = new[~np.isin(batch.column(1).to_numpy()[new], seen)]
                batch = batch.take(pa.array(np.sort(new)))
                seen = np.concatenate([seen, batch.column(1).to_numpy()])
            docs, langs = batch.column(1).to_numpy(), batch.column(3)
            for words, texts in runs(batch.column(2), batch.column(0).to_numpy(), bits):
                found: dict[tuple, int] = {}
                for size in range(most_words + 1):
                    first = words.within(size)
                    prints, doc = words.prints(first, size), docs[texts[words.text[first]]]
                    for i in np.flatnonzero(wanted(prints ^ doc if once else prints)).tolist():
                        at = int(first[i])
                        row = (langs[int(texts[words.text[at]])].as_py(), words.spell(at, size), size, int(prints[i]), int(doc[i]) if once else 0)
                        found[row] = found.get(row, 0) + 1
                columns = [*zip(*found, strict=True), list(found.values())] if found else [()] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select("seed", "doc", "text", "lang").mapInArrow(run, "lang string, phrase string, size int, print bigint, doc bigint, n bigint")


def frequent_phrases(docs: DataFrame, most_words: int = 3, least: int = 10, bits: int = 64) -> DataFrame:
    """(lang, phrase, size, n): every phrase of up to ``most_words`` words that occurs ``least`` times in its language.

    The empty phrase of size 0 counts all words of a language. ``docs`` has the
    columns ``lang`` and ``text``; NULL languages are ``und``, NULL texts are empty.
    """
    lang = F.coalesce("lang", F.lit("und"))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), F.xxhash64(lang, "text").alias("doc"), "text")
    found = level = frequent(docs, (0, 1), least, None, bits)
    for size in range(2, most_words + 1):
        level = frequent(docs, (size,), least, counted(level.select("print"), 1, level.count()), bits)
        found = found.union(level)
    plain, mixed = found.where("low = high"), found.where("low <> high").select("print", "level")
    pointers = counted(plain.select(F.col("print").bitwiseXOR(F.col("doc"))), 1, plain.count())
    level = F.greatest("size", F.lit(1)).alias("level")
    texts = spelled(docs, most_words, pointers, bits, once=True).select("lang", "phrase", "size", "print", "doc", level).distinct()
    out = texts.join(plain.select("print", "doc", "n", "level"), ["print", "doc", "level"]).select("lang", "phrase", "size", "n")
    collided = mixed.count()
    if collided:
        again = spelled(docs, most_words, counted(mixed.select("print"), 1, collided), bits, once=False).withColumn("level", level).join(mixed, ["print", "level"], "left_semi")
        out = out.union(again.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    return materialise(out, "frequent-phrases")


def words_of(phrase: str, first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, size), " ")


def collocations(docs: DataFrame, most_words: int = 3, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``most_words`` words, by how much their parts keep together.

    A phrase that occurs a times is cut in two parts, which occur l and r times;
    its score is a * a / (l * r) in millionths, for the cut where that is lowest.
    Phrases are left out if a longer one that holds them occurs at least ``share``
    percent as often. Ties go to the more frequent phrase, then to the first by
    its bytes. Texts are compared with A to Z in lower case. Repeated documents
    count each time. An empty table gives an empty result.
    """
    known = frequent_phrases(docs, most_words, least)
    some = known.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    count = lambda name: known.select("lang", F.col("phrase").alias(f"part_{name}"), F.col("n").alias(name))

    cuts = some.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"part_l": words_of("phrase", F.lit(1), F.col("k")), "part_r": words_of("phrase", F.col("k") + 1, F.col("size"))})
    cuts = cuts.join(count("l"), ["lang", "part_l"]).join(count("r"), ["lang", "part_r"])
    exact = lambda c: F.col(c).cast("decimal(14,0)")
    score = F.call_function("div", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), exact("l") * exact("r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: words_of("phrase", i, k))))
    longer = some.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    scored = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * share, F.lit(True)))

    # A language may hold most phrases, so its best are found in shares first.
    order = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    scored = scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    for group in (["lang", "share"], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    words = known.where("size = 0").select("lang", "n")
    return scored.join(words, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
