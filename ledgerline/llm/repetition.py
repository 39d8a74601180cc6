"""Quality rules on how much a text repeats itself, from suffix arrays over its words.

All texts of a batch share one suffix array. Its first sorting key is the pair
of text and word, so suffixes of different texts never share a prefix. The
common prefix lengths of neighbouring suffixes give, for every position, the
deepest interval it lies in: the longest substring from there that the text
holds again. The spans of those repeats are united, and a text fails if they
cover too much of it, or if one repeat is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import pieces, utf8
from ledgerline.llm.tokens import span_hashes, word_spans

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
#: Words of a window whose repetition the base rule counts.
WINDOW = 8


def suffix_array(symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort all suffixes by doubling the compared length; return their order and each round's ranks.

    ``symbols`` differ between texts; ``ends`` holds for each position the end
    of its text. In round k, two positions share a rank if their next 2**k
    symbols are equal. Only suffixes that still tie are sorted again.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    sorted_symbols = symbols[order]
    active, rank, step, levels = np.arange(n), np.zeros(n, np.int32), 1, []
    key = sorted_symbols
    while True:
        new = np.ones(len(active), bool)
        new[1:] = key[1:] != key[:-1]
        rank[order[active]] = np.maximum.accumulate(np.where(new, active, 0))
        levels.append(rank.copy())
        alone = new & np.append(new[1:], True)
        active = active[~alone]
        if not len(active):
            return order, levels
        at = order[active]
        later = at + step
        inside = later < ends[at]
        key = (rank[at].astype(np.int64) << 32) + np.where(inside, rank[np.minimum(later, n - 1)] + 1, 0)
        by = np.argsort(key)
        order[active], key = at[by], key[by]
        step *= 2


def repeat_lengths(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each position, the number of symbols from there that its text holds at another place too."""
    n = len(symbols)
    longest = np.zeros(n + 1, np.int64)
    if n < 2:
        return longest[:n]
    order, levels = suffix_array(symbols, ends)
    tied = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    a, b = order[tied], order[tied + 1]
    common = np.zeros(len(tied), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        same = (x < ends[a]) & (y < ends[b])
        same &= levels[k][np.minimum(x, n - 1)] == levels[k][np.minimum(y, n - 1)]
        common[same] += 1 << k
    between = np.zeros(n + 1, np.int64)  # with the suffix before, by place in the order
    between[tied + 1] = common
    longest[order] = np.maximum(between[:-1], between[1:])
    return longest[:n]


def covered(lengths: np.ndarray, least: int, at: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a repeat of at least ``least`` words."""
    starts = np.flatnonzero(lengths >= least)
    change = np.bincount(starts, minlength=len(lengths) + 1) - np.bincount(starts + lengths[starts], minlength=len(lengths) + 1)
    total = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return total[at[1:]] - total[at[:-1]]


def _per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[at[1:]] - total[at[:-1]]


def repeated_lines(data: np.ndarray, at: np.ndarray, words_before: np.ndarray) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of the text."""
    n = len(at) - 1
    breaks = np.flatnonzero(data == 10)
    text_of_break = np.searchsorted(at, breaks, "right") - 1
    starts = np.concatenate([at[:-1], breaks + 1])
    owner = np.concatenate([np.arange(n), text_of_break])
    by = np.lexsort((starts, owner))
    starts, owner = starts[by], owner[by]
    ends = np.append(starts[1:] - 1, 0)
    last = np.append(owner[1:] != owner[:-1], True)
    ends[last] = at[owner[last] + 1]
    full = words_before[ends] > words_before[starts]
    starts, ends, owner = starts[full], ends[full], owner[full]
    keys = np.rec.fromarrays([owner, span_hashes(data, starts, ends)])
    kept = np.unique(keys)["f0"]
    return np.bincount(owner, minlength=n) - np.bincount(kept, minlength=n)


def measure(texts: pa.Array, least_repeat: int) -> dict[str, np.ndarray]:
    """All counts of the rules for each text."""
    data, at = utf8(texts)
    starts, ends, words_at = word_spans(data, at)
    n_words = np.diff(words_at)
    text_ends = np.repeat(words_at[1:], n_words)
    hashes = span_hashes(data, starts, ends)
    # Words are numbered by (text, hash): the order of texts doesn't matter, only that they differ.
    salt = np.repeat(np.arange(len(n_words), dtype=np.uint64) * np.uint64(0xD1342543DE82EF95), n_words)
    lengths = repeat_lengths(hashes ^ salt, text_ends)
    begins = np.zeros(len(data) + 2, bool)
    begins[starts] = True
    words_before = np.concatenate([[0], np.cumsum(begins[:-1])])
    in_word = np.zeros(len(data) + 1, np.int8)
    np.add.at(in_word, starts, 1)
    np.subtract.at(in_word, ends, 1)
    in_word = np.cumsum(in_word[:-1], dtype=np.int8) > 0
    longest = np.zeros(len(n_words), np.int64)
    full = np.flatnonzero(n_words)
    if len(full):
        longest[full] = np.maximum.reduceat(lengths, words_at[:-1][full])
    return {
        "n_words": n_words,
        "word_chars": _per_text(in_word & ((data & 0xC0) != 0x80), at),
        "n_symbols": _per_text(SYMBOLS[data], at),
        "n_dup_lines": repeated_lines(data, at, words_before),
        "n_repeat_words": covered(lengths, WINDOW, words_at),
        "covered_words": covered(lengths, least_repeat, words_at),
        "longest_repeat": longest,
    }


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat")


def repetition_rules(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    least_repeat: int = 5,
    most_covered: float = 0.35,
    longest_repeat: int = 50,
) -> DataFrame:
    """Judge every text of ``docs`` by its size and by how much it repeats itself.

    Returns ``key``, the counts, ``base_failed`` (under 20 words, or over 30 %
    of the words in repeated windows of 8) and ``kept``: false for those and
    for texts with over ``most_covered`` of their words in repeats of at least
    ``least_repeat`` words, or with one repeat of over ``longest_repeat`` words.

    A NULL text counts as empty, and an empty text fails. Repeated rows are
    judged one by one; rows with a NULL key are kept as such. Other columns of
    ``docs`` aren't read.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "_text"):
                counts = measure(part.column("_text"), least_repeat)
                yield pa.RecordBatch.from_arrays([part.column("_key"), *(pa.array(counts[c], pa.int64()) for c in COUNTS)], ["_key", *COUNTS])

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    schema = f"_key {rows.schema['_key'].dataType.simpleString()}, " + ", ".join(f"{c} bigint" for c in COUNTS)
    counted = rows.mapInArrow(judge, schema).withColumnRenamed("_key", key)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    repeats = (F.col("covered_words") > most_covered * F.col("n_words")) | (F.col("longest_repeat") > longest_repeat)
    return counted.withColumns({"base_failed": failed, "kept": ~failed & ~repeats})
