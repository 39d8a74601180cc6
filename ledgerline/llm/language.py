"""Language identification with bit-sliced Bloom filters over character n-grams.

A filter's slot holds one bit per language, so looking up an n-gram's slots and
combining them with AND returns all languages that contain it at once. Summing
a text's bits per language, less what false positives add by chance, gives the
share of its n-grams that each language knows; the greatest decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import pieces, utf8
from ledgerline.llm.tokens import mix

#: Code points in an n-gram.
GRAM = 4
UNKNOWN = "und"
#: Bytes of text whose n-grams are hashed at once; while that lasts, they take about eighty times as much memory.
TEXT_BYTES = 1 << 18
_tables: dict[str, np.ndarray] = {}


def _letters() -> np.ndarray:
    """For each code point the lower-case letter that stands for it, or a space if it is no letter."""
    if "letters" not in _tables:
        table = np.full(0x110000, 32, np.uint32)
        for c in range(0x110000):
            char = chr(c)
            if char.isalpha():
                low = char.lower()
                table[c] = ord(low) if len(low) == 1 else c
        _tables["letters"] = table
    return _tables["letters"]


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed n-grams of all texts, the index at which each text's begin (plus the end), and its letters.

    Everything but letters counts as a space. N-grams don't cross texts, and
    those with two neighbouring spaces are left out.
    """
    data, at = utf8(texts)
    heads = (data & 0xC0) != 0x80
    chars_at = np.concatenate([[0], np.cumsum(heads)])[at]
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    low = _letters()[np.minimum(codes, 0x10FFFF)]
    n = len(low)
    letters = np.concatenate([[0], np.cumsum(low != 32)])[chars_at]
    # A space stands before and after each text.
    padded, owner_at = np.full(n + len(texts) * 2, 32, np.uint32), chars_at + 2 * np.arange(len(chars_at))
    shift = np.repeat(np.arange(len(texts)) * 2 + 1, np.diff(chars_at))
    padded[np.arange(n) + shift] = low
    hashed = padded.astype(np.uint64)
    total = hashed[: len(padded) - GRAM + 1].copy() if len(padded) >= GRAM else np.zeros(0, np.uint64)
    blank = padded == 32
    double = np.append(blank[1:] & blank[:-1], False)
    bad = double[: len(total)].copy()
    for k in range(1, GRAM):
        total = (total << np.uint64(21)) ^ (total >> np.uint64(43)) ^ hashed[k : k + len(total)]
        if k < GRAM - 1:
            bad |= double[k : k + len(total)]
    last = owner_at[1:] - GRAM  # the last place in each text where an n-gram fits
    for k in range(1, GRAM):
        beyond = last + k
        bad[beyond[(beyond >= 0) & (beyond < len(bad))]] = True
    keep = np.flatnonzero(~bad)
    return mix(total[keep]), np.searchsorted(keep, owner_at), np.diff(letters)


@dataclass
class LanguageFilters:
    """The filters of all languages: ``slots`` has one row of bits per slot, 64 languages to a word."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def build(cls, languages: list[str], known: list[np.ndarray], bits_per_gram: int = 32) -> LanguageFilters:
        """Filters over each language's hashed n-grams, sized by the longest list."""
        size = 1 << max(10, int(np.ceil(np.log2(max(1, *map(len, known)) * bits_per_gram))) if known else 10)
        slots = np.zeros((size, max(1, -(-len(languages) // 64))), np.uint64)
        filled = np.zeros(len(languages))
        for i, values in enumerate(known):
            places = np.unique(np.concatenate(cls._places(values, size)))
            slots[places, i // 64] |= np.uint64(1) << np.uint64(i % 64)
            filled[i] = len(places) / size
        return cls(languages, slots, filled**2)

    @staticmethod
    def _places(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        mask = np.uint64(size - 1)
        return (hashes & mask).astype(np.int64), ((hashes >> np.uint64(32)) & mask).astype(np.int64)

    def shares(self, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For each text and language, the share of n-grams that the language contains, corrected for false positives."""
        a, b = self._places(hashes, len(self.slots))
        found = self.slots[a] & self.slots[b]
        n = np.maximum(np.diff(at), 1)
        out = np.zeros((len(at) - 1, len(self.languages)))
        for i, rate in enumerate(self.false_rate):
            bit = (found[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
            hits = np.diff(np.concatenate([[0], np.cumsum(bit, dtype=np.int64)])[at])
            out[:, i] = np.clip((hits / n - rate) / (1 - rate), 0, 1)
        return out


def learn_filters(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = 20_000, least_share: float = 2e-5, seed: int = 3) -> LanguageFilters:
    """Learn which n-grams each language contains, from about ``sample_docs`` labelled rows per language.

    An n-gram belongs to a language if it makes up at least ``least_share`` of
    the language's n-grams, so each language has 1 / least_share of them at
    most. Rows without a text or a language are left out.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters([], np.zeros((1024, 1), np.uint64), np.zeros(0))
    share = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(min(1.0, sample_docs / n)))])
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 4 * TEXT_BYTES):  # larger, as each part's n-grams are counted apart
                hashes, at, _ = grams(part.column("text"))
                names, which = np.unique(np.asarray(part.column("lang").to_pylist(), object), return_inverse=True)
                owner = np.repeat(which, np.diff(at))
                for i, name in enumerate(names):
                    values, n = np.unique(hashes[owner == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counted = rows.where(draw < share[F.col("lang")]).mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counted.join(F.broadcast(totals), "lang").where(F.col("n") >= F.greatest(F.lit(2), F.col("total") * least_share))
    table = common.select("lang", "gram").toArrow()
    names, values = np.asarray(table["lang"].to_pylist(), object), table["gram"].to_numpy().view(np.uint64)
    languages = sorted(sizes)
    return LanguageFilters.build(languages, [values[names == name] for name in languages])


def label(batch: pa.RecordBatch, known: LanguageFilters, text: str, lang_name: str, score_name: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` with each text's language and score, a few texts at a time."""
    for part in pieces(batch, text, TEXT_BYTES):
        hashes, at, letters = grams(part.column(text))
        n = part.num_rows
        shares = known.shares(hashes, at) if known.languages else np.zeros((n, 1))
        best = np.argmax(shares, axis=1)
        valid = (letters > 0) & bool(known.languages)
        names = np.where(valid, np.asarray(known.languages or [UNKNOWN], object)[best], UNKNOWN)
        score = np.where(valid, shares[np.arange(n), best], 0.0)
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(score)], [*part.schema.names, lang_name, score_name])


def identify(docs: DataFrame, filters: LanguageFilters, text: str = "text", lang_name: str = "lang_pred", score_name: str = "score") -> DataFrame:
    """``docs`` with the predicted language of every whole text and a score from 0 to 1.

    The score is the share of the text's n-grams that the language contains. A
    text that is NULL or has no letter is ``und`` with score 0, as is every text
    if nothing was learned. Equal shares go to the first language in order.
    All columns and rows of ``docs`` stay, repeated ones too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from label(batch, shared.value, text, lang_name, score_name)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{fields}, {lang_name} string, {score_name} double")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether the checksum of a key, as text, falls into one of ``folds`` folds."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def predict_languages(docs: DataFrame) -> DataFrame:
    """Learn from three quarters of the documents by key and predict the language of all of them."""
    held = in_fold("doc_id", 4, 2)
    filters = learn_filters(docs.where(~held))
    return identify(docs.select("doc_id", held.alias("held_out"), "text"), filters).drop("text")
