"""Collocations against plain counting, also where fingerprints collide. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import phrases
from ledgerline.llm.phrases import collocations, frequent_phrases, runs

DOCS = "doc_id bigint, lang string, text string, n bigint, rank string"


def split(text: str | None) -> list[list[str]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower)]


def plain_counts(rows, most_words=3):
    counts = defaultdict(Counter)
    for _, lang, text, *_ in rows:
        for words in split(text):
            counts[lang or "und"][()] += len(words)
            for size in range(1, most_words + 1):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(size))))
    return counts


def plain_collocations(rows, least, top):
    out = []
    for lang, f in plain_counts(rows).items():
        some = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in some.items():
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if not any(len(q) > len(p) and 100 * b >= 50 * a and inside(q) for q, b in some.items()):
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, f[()], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return out


@pytest.fixture(scope="module")
def rows():
    random.seed(8)
    words = ["New", "york", "city", "é", "a b", "The", "of", "x" * 300, "\x1c", "Ärger", "to"]
    text = lambda n: "".join(random.choice(words) + random.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "?"]) for _ in range(n))
    out = [(i, random.choice(["en", "en", "en", "de", None]), text(random.randint(0, 60)), 1, "r") for i in range(150)]
    return [*out, (1, "en", "new york city " * 400, 1, "r"), (2, "en", None, None, None), (None, None, "", 1, "r"), (3, "fr", "one two", 1, "r"), *out[:20]]


def test_equals_plain_counting(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    got = [tuple(r) for r in collocations(docs, least=3, top=40).collect()]
    assert sorted(got) == sorted(plain_collocations(rows, 3, 40))
    assert collocations(docs.limit(0)).collect() == []


def test_colliding_fingerprints_are_told_apart(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    want = sorted((lang, " ".join(p), len(p), a) for lang, f in plain_counts(rows).items() for p, a in f.items() if a >= 4)
    assert sorted(tuple(r) for r in frequent_phrases(docs, least=4, bits=9).collect()) == want


def test_long_texts_are_cut_only_at_breaks(monkeypatch, rows):
    monkeypatch.setattr(phrases, "CHUNK", 64)
    texts = [r[2] for r in rows] + ["no break " * 50, "x" * 500 + ". y z"]
    got = Counter()
    for words, _ in runs(pa.array(texts), np.zeros(len(texts), np.int64), 64):
        got.update(words.spell(i, 2) for i in words.within(2).tolist())
    assert got == Counter(" ".join(p) for t in texts for words in split(t) for p in zip(words, words[1:]))
